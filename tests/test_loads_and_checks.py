"""Validated loads, input checks and the stored click summary."""

import csv

import pytest

from coursepulse.plans import queries as q
from coursepulse.sources import loading
from tests.helpers import assert_same, oracle_text


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_input_quality_report_matches_sql(spark, data_dir, folder):
    path = data_dir / folder
    assert_same(q.input_quality_report(spark, str(path)), path, oracle_text("input_quality_report"))


def test_click_totals_merge_matches_sql_and_is_idempotent(spark, data_dir):
    path = data_dir / "sf0.001"
    first = q.click_totals_merge(spark, str(path))
    assert_same(first, path, oracle_text("click_totals_merge"))
    again = q.click_totals_merge(spark, str(path))
    assert sorted(first.collect()) == sorted(again.collect())


def test_load_counts_add_up(spark, data_dir):
    rows = {r["table_name"]: r for r in q.load_course_tables(spark, str(data_dir / "odd")).collect()}
    assert len(rows) == 7
    for r in rows.values():
        assert r["rows_read"] == r["rows_written"] + r["rows_rejected"]


def test_load_rejects_bad_rows_and_repeated_keys(spark, tmp_path):
    # Made-up raw CSV rows for the test: one unconvertible day, one missing key.
    src = tmp_path / "raw"
    src.mkdir()
    files = {
        "courses.csv": "code_module,code_presentation,module_presentation_length,start_date,extra\n"
                       "A,P,30,2020-01-01,x\nB,P,ten,2020-01-01,y\n",
        "vle.csv": "id_site,code_module,code_presentation,activity_type,week_from,week_to\n1,A,P,quiz,,\n",
        "assessments.csv": "code_module,code_presentation,id_assessment,assessment_type,date,weight\n"
                           "A,P,7,Exam,,100\n",
        "studentInfo.csv": "code_module,code_presentation,id_student,gender,region,highest_education,"
                           "imd_band,age_band,num_of_prev_attempts,studied_credits,disability,final_result\n"
                           "A,P,1,F,R,E,I,A,0,60,N,Pass\nA,P,,F,R,E,I,A,0,60,N,Pass\n",
        "studentRegistration.csv": "code_module,code_presentation,id_student,date_registration,"
                                   "date_unregistration\nA,P,1,-5,\n",
        "studentVle.csv": "code_module,code_presentation,id_student,id_site,date,sum_click,logged_at\n"
                          "A,P,1,1,3,2,2020-01-04 10:00:00\nA,P,1,1,3,2,2020-01-04 10:00:00\n",
        "studentAssessment.csv": "id_assessment,id_student,date_submitted,is_banked,score\n7,1,20,0,55\n",
    }
    for name, text in files.items():
        (src / name).write_text(text)
    out = loading.load_course_tables(spark, str(src), str(tmp_path / "out"), fmt="csv")
    rows = {r["table_name"]: (r["rows_read"], r["rows_written"], r["rows_rejected"]) for r in out.collect()}
    assert rows["courses"] == (2, 1, 1)
    assert rows["student_info"] == (2, 1, 1)
    assert rows["student_vle"] == (2, 2, 0)
    reasons = {r["reason"] for r in spark.read.parquet(str(tmp_path / "out" / "_rejected" / "courses")).collect()}
    assert reasons == {"bad_module_presentation_length"}
    again = loading.load_course_tables(spark, str(src), str(tmp_path / "out"), fmt="csv")
    assert sorted(again.collect()) == sorted(out.collect())
    assert spark.read.parquet(str(tmp_path / "out" / "student_vle.parquet")).count() == 2
    features = q.feature_dataset(spark, str(tmp_path / "out")).collect()
    assert [(r["id_student"], r["sum_click"], r["quiz_count"]) for r in features] == [(1, 4, 2)]

    (src / "vle.csv").write_text("id_site,code_module,code_presentation,activity_type,week_from,week_to\n"
                                 "1,A,P,quiz,,\n1,A,P,url,,\n")
    with pytest.raises(loading.DuplicateKeyError):
        loading.load_course_tables(spark, str(src), str(tmp_path / "out2"), fmt="csv")
    assert not (tmp_path / "out2").exists()


def test_click_totals_merge_resumes_after_partial_run(spark, data_dir, tmp_path):
    from pyspark.sql import functions as F

    from coursepulse.sources.tables import read_table
    from coursepulse.streaming.merge import merge_arrival_days

    path = data_dir / "sf0.001"
    clicks = read_table(spark, str(path), "student_vle")
    root = str(tmp_path / "summary")
    # The earlier run ends within a day, so rows reach a day that was merged before.
    cut = clicks.agg(F.percentile_approx(F.unix_micros("logged_at"), 0.5)).collect()[0][0]
    early = clicks.where(F.unix_micros("logged_at") < cut)
    merge_arrival_days(spark, early, root)
    final = merge_arrival_days(spark, clicks, root)
    assert_same(final, path, oracle_text("click_totals_merge"))


def test_text_survives_csv_files(spark, tmp_path):
    # made-up texts with everything that CSV files can get wrong
    texts = ["a,b", 'say "x"', '"', "two\nlines", "dos\r\nlines", "old\rmac", " outer space ", "", None, "None", "NA", "\\", "\t", "Ünï 中"]
    columns = ["extra", "week_to", "activity_type", "code_presentation", "id_site", "code_module", "week_from"]
    with open(tmp_path / "vle.csv", "w", newline="", encoding="utf-8") as f:
        out = csv.writer(f, quoting=csv.QUOTE_NOTNULL, lineterminator="\n")
        out.writerow(columns)
        out.writerows(["x", None, t, "P", i, "A", 3] for i, t in enumerate(texts))
    rows = loading.checked(loading.read_raw(spark, str(tmp_path), "vle", "csv"), "vle").collect()
    assert {r["id_site"]: r["activity_type"] for r in rows} == dict(enumerate(texts))
    assert {(r["week_from"], r["week_to"], r["code_module"], r["_reason"]) for r in rows} == {(3, None, "A", None)}
