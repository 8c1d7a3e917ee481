"""The feature dataset on a small hand-worked case, and its agreement with the single features."""

import datetime as dt

import pytest

from coursepulse.plans import queries as q
from coursepulse.plans.features import feature_dataset
from coursepulse.sources.schemas import SCHEMAS
from coursepulse.sources.tables import CourseTables

START = dt.date(2021, 1, 1)
LOGGED = dt.datetime(2021, 1, 1, 12, 0)


def _df(spark, table, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


@pytest.fixture(scope="module")
def tables(spark):
    # Invented enrolments, materials, clicks and submissions for the test.
    enrolments = [  # student, module, outcome, registration day, leave day
        (1, "A", "Pass", -10, None), (1, "B", "Withdrawn", -5, 9), (2, "A", "Distinction", 14, None),
        (3, "A", "Withdrawn", -20, -1), (4, "A", "Fail", -3, None), (5, "A", "Pass", 15, None),
        (6, "A", "Pass", None, None)]
    info = [(m, "P", s, "F", "R", "E", "I", "A", 0, 60, "N", o) for s, m, o, _, _ in enrolments]
    reg = [(m, "P", s, r, u) for s, m, _, r, u in enrolments]
    vle = [(10, "A", "P", "quiz", None, None), (11, "A", "P", "url", None, None),
           (12, "A", "P", "folder", None, None), (20, "B", "P", "quiz", None, None)]
    clicks = [(m, "P", s, site, day, n, LOGGED) for s, m, site, day, n in [
        (1, "A", 10, -2, 4), (1, "A", 10, 3, 2), (1, "A", 99, 4, 3), (1, "A", 11, 15, 18),
        (1, "A", 12, 16, 7), (1, "B", 20, 5, 5), (2, "A", 10, 15, 6)]]
    assessments = [("A", "P", 100, "Coursework", 10, 50.0), ("A", "P", 101, "Exam", None, 50.0),
                   ("A", "P", 102, "Coursework", None, 0.0), ("B", "P", 200, "Coursework", 8, 100.0)]
    subs = [(100, 1, 8, 0, 40.0), (101, 1, 15, 0, None), (200, 1, 9, 1, 20.0), (102, 2, 5, 0, 39.0),
            (100, 2, 16, 0, 90.0)]
    return CourseTables(
        courses=_df(spark, "courses", [("A", "P", 30, START), ("B", "P", 10, START)]),
        vle=_df(spark, "vle", vle), assessments=_df(spark, "assessments", assessments),
        student_info=_df(spark, "student_info", info),
        student_registration=_df(spark, "student_registration", reg),
        student_vle=_df(spark, "student_vle", clicks),
        student_assessment=_df(spark, "student_assessment", subs))


EXPECTED = {  # feature: values for enrolments (1, A), (1, B), (2, A), (3, A)
    "unique_sites": [2, 1, None, None],
    "nan_vle_activity_indicator": [0, 0, 1, 1],
    "sum_click": [9, 5, None, None],
    "avg_clicks": [0.6, 0.5, None, None],
    "quiz_count": [2, 1, 1, None],
    "url_count": [1, 0, 0, None],
    "quiz_sum_clicks": [6, 5, 6, None],
    "url_sum_clicks": [18, 0, 0, None],
    "quiz_perc_clicks": [2 / 3, 1.0, None, None],
    "url_perc_clicks": [2.0, 0.0, None, None],
    "days_until_submission": [8.5, -1.0, None, None],
    "submited_assessments_count": [2, 1, 1, 0],
    "sum_passed_assessments": [2, 0, 0, None],
    "sum_failed_assessments": [0, 1, 1, None],
    "nan_assessments_indicator": [0, 0, 0, 1],
    "current_mean_score": [30.0, 30.0, 39.0, None],
    "transferred_assessments_count": [3, 3, 1, 0],
    "date_registration": [-10, -5, 14, -20],
}
ORDER = [(1, "A"), (1, "B"), (2, "A"), (3, "A")]


def test_hand_worked_features(tables):
    df = feature_dataset(tables, 15)
    assert len(df.columns) == 24 + 3 * 2
    assert not [c for c in df.columns if c.startswith("folder")]
    rows = {(r["id_student"], r["code_module"]): r for r in df.collect()}
    assert sorted(rows) == sorted(ORDER)
    for feature, values in EXPECTED.items():
        got = [rows[k][feature] for k in ORDER]
        assert got == pytest.approx(values), feature


def test_later_events_change_nothing(spark, tables):
    later = CourseTables(**{**tables.__dict__, "_small": {}})
    extra = spark.createDataFrame([("A", "P", 1, 10, 40, 100, LOGGED)], SCHEMAS["student_vle"])
    later.student_vle = tables.student_vle.unionByName(extra)
    extra_sub = spark.createDataFrame([(100, 1, 30, 0, 5.0)], SCHEMAS["student_assessment"])
    later.student_assessment = tables.student_assessment.unionByName(extra_sub)
    a = sorted(tuple(r) for r in feature_dataset(tables, 15).collect())
    b = sorted(tuple(r) for r in feature_dataset(later, 15).collect())
    assert a == b


def test_one_row_per_enrolment_and_single_click_scan(spark, data_dir):
    tb = CourseTables.read(spark, str(data_dir / "sf0.01"))
    df = feature_dataset(tb, 15, types=["quiz", "url"])
    assert df.count() == df.select("code_module", "code_presentation", "id_student").distinct().count()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("student_vle.parquet") == 1
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan


def test_repartitioned_inputs_give_the_same_rows(spark, data_dir):
    tb = CourseTables.read(spark, str(data_dir / "sf0.001"))
    moved = CourseTables(**{**tb.__dict__, "_small": {}})
    moved.student_vle = tb.student_vle.repartition(7)
    moved.student_info = tb.student_info.repartition(3)
    moved.student_assessment = tb.student_assessment.repartition(5)
    a = sorted(map(tuple, feature_dataset(tb, 15).collect()), key=str)
    b = sorted(map(tuple, feature_dataset(moved, 15).collect()), key=str)
    assert a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feature_dataset_can_be_stored(spark, data_dir, tmp_path, folder):
    features = q.feature_dataset(spark, str(data_dir / folder))
    features.write.parquet(str(tmp_path / "features"))
    stored = spark.read.parquet(str(tmp_path / "features"))
    assert stored.columns == features.columns
    assert "oucontent_count" in stored.columns and len({c.lower() for c in stored.columns}) == len(stored.columns)
