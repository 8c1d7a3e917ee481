"""Streaming jobs resume from their checkpoint without losing or double counting rows."""

import datetime as dt

from coursepulse.operators import clicks as ck
from coursepulse.sources.schemas import SCHEMAS
from coursepulse.streaming import features as sf
from coursepulse.streaming.merge import merge_arrival_days
from coursepulse.streaming.store import KeyedTable, PartedTable

# Made-up click rows for the test: two enrolments, a repeated row, a late row,
# a click on day t and one of an enrolment absent from the spine.
T0 = dt.datetime(2021, 1, 1, 12, 0)
CLICKS = [
    ("A", "P", 1, 10, 1, 3, T0),
    ("A", "P", 1, 10, 1, 3, T0),
    ("A", "P", 1, 11, 2, 4, T0 + dt.timedelta(days=1)),
    ("A", "P", 2, 10, 15, 5, T0 + dt.timedelta(days=2)),
    ("A", "P", 2, 12, 3, 1, T0 + dt.timedelta(days=30)),
    ("A", "P", 9, 10, 3, 7, T0 + dt.timedelta(days=3)),
]
INFO = [("A", "P", 1), ("A", "P", 2), ("A", "P", 3)]


def _clicks(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["student_vle"])


def _info(spark):
    return spark.createDataFrame(INFO, "code_module string, code_presentation string, id_student long")


def test_restart_counts_each_row_once(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _clicks(spark, CLICKS[:3]).write.mode("append").parquet(landing)
    first = sf.streaming_click_features(spark, landing, _info(spark), out, ckpt, t=15,
                                        max_files_per_trigger=1)
    assert {r["id_student"]: r["sum_click"] for r in first.collect()} == {1: 10, 2: None, 3: None}
    _clicks(spark, CLICKS[3:]).write.mode("append").parquet(landing)
    resumed = sf.streaming_click_features(spark, landing, _info(spark), out, ckpt, t=15,
                                          max_files_per_trigger=1)
    again = sf.streaming_click_features(spark, landing, _info(spark), out, ckpt, t=15)
    batch_sites = ck.unique_sites(_info(spark), _clicks(spark, CLICKS), 15)
    batch_clicks = ck.total_clicks(_info(spark), _clicks(spark, CLICKS), 15)
    want = sorted(tuple(r) for r in batch_sites.join(batch_clicks, ["code_module", "code_presentation",
                                                                     "id_student"]).collect())
    assert sorted(tuple(r) for r in resumed.collect()) == want
    assert sorted(tuple(r) for r in again.collect()) == want
    assert {r["id_student"]: r["sum_click"] for r in resumed.collect()} == {1: 10, 2: 1, 3: None}


def test_lateness_days(spark):
    df = spark.createDataFrame(
        [(dt.date(2021, 1, 1), 2, dt.datetime(2021, 1, 3, 23, 59)),
         (dt.date(2021, 1, 1), 2, dt.datetime(2021, 1, 4, 0, 0)),
         (dt.date(2021, 1, 1), 2, dt.datetime(2021, 1, 2, 8, 0))],
        "start_date date, date int, logged_at timestamp")
    assert [r[0] for r in df.select(sf.lateness_days()).collect()] == [0, 1, 0]


def test_upserts_keep_the_files_of_other_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], buckets=8)
    assert table.read() is None
    table.upsert(spark.range(100).selectExpr("id as k", "'old' as v"), 0)
    before = table.manifest()["parts"]
    change = spark.createDataFrame([(7, "new"), (500, "new")], "k long, v string")
    table.upsert(change, 1)
    table.upsert(change.selectExpr("k", "'replayed' as v"), 1)
    after = table.manifest()["parts"]
    moved = {p for p in after if before.get(p) != after[p]}
    assert moved == set(table.touched(change)) and len(moved) < len(after) == 8
    rows = {r["k"]: r["v"] for r in KeyedTable(spark, str(tmp_path), ["k"]).read().collect()}
    assert rows == {**dict.fromkeys(range(100), "old"), 7: "new", 500: "new"}
    assert {r["k"] for r in table.holding(change.select("k")).collect()} == {7, 500}
    # another stream counts its own batches
    table.upsert(change.selectExpr("k", "'other' as v"), 0, "second")
    assert table.merged("second", 0) and not table.merged("second", 1)
    assert {r["v"] for r in table.holding(change.select("k")).collect()} == {"other"}


def test_click_summary_notices_any_changed_day_and_leaves_the_others(spark, tmp_path):
    day = dt.timedelta(days=1)
    rows = [("A", "P", s, 10, 1, c, T0 + d * day) for s, c, d in [(1, 3, 0), (2, 5, 0), (1, 4, 1), (3, 1, 2)]]

    def totals(some):
        return {r["id_student"]: r["total_clicks"] for r in merge_arrival_days(spark, _clicks(spark, some), str(tmp_path)).collect()}

    assert totals(rows) == {1: 7, 2: 5, 3: 1}
    parts = PartedTable(spark, str(tmp_path)).manifest()["parts"]
    # the same number of rows and clicks on the first day, but of other students
    swapped = [(*rows[0][:5], 5, T0), (*rows[1][:5], 3, T0), *rows[2:]]
    assert totals(swapped) == {1: 9, 2: 3, 3: 1}
    again = PartedTable(spark, str(tmp_path)).manifest()["parts"]
    assert [d for d in again if again[d] != parts[d]] == ["2021-01-01"]
    assert totals(swapped[:3]) == {1: 9, 2: 3}
    assert totals([]) == {}
