"""Weekly activity, alarms and the reports by group and presentation."""

import random

import pytest
from pyspark.sql import functions as F
from coursepulse.plans import alarms
from coursepulse.plans import queries as q
from coursepulse.sources.tables import CourseTables
from tests.helpers import assert_same, oracle_text


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_weekly_rows_match_sql(spark, data_dir, folder):
    path = data_dir / folder
    assert_same(q.weekly_risk_dataset(spark, str(path)), path, oracle_text("weekly_risk_dataset"))


def test_alarms_ignore_outcomes_of_scored_rows(spark, data_dir):
    path = str(data_dir / "sf0.01")
    weeks = q.weekly_risk_dataset(spark, path).checkpoint()
    info = CourseTables.read(spark, path).student_info
    rows = alarms.next_week_leavers(weeks, info, "2021B").collect()
    own = F.col("code_presentation") == "2021B"
    assert len(rows) == weeks.where(own).count() > 100
    # made-up outcomes for the scored rows
    changed = alarms.next_week_leavers(weeks.withColumn("leaves", F.when(own, 1).otherwise(F.col("leaves"))), info, "2021B")
    again = {tuple(r)[:4]: r["prob_leaves"] for r in changed.collect()}
    assert all(again[tuple(r)[:4]] == pytest.approx(r["prob_leaves"], abs=1e-9) and 0 <= r["prob_leaves"] <= 1 for r in rows)
    lists = {}
    for r in rows:
        lists.setdefault((r["code_module"], r["week"]), []).append(r)
    for alarm in lists.values():
        alarm.sort(key=lambda r: (-r["prob_leaves"], r["id_student"]))
        assert [r["alarm_rank"] for r in alarm] == list(range(1, len(alarm) + 1))
    fit = weeks.join(info.drop("final_result"), ["code_module", "code_presentation", "id_student"]).where(~own & F.col("leaves").isNotNull())
    mean = alarms.leaving_probabilities(fit, fit).agg(F.avg("prob_leaves")).first()[0]
    assert mean == pytest.approx(fit.agg(F.avg("leaves")).first()[0], abs=1e-3)
