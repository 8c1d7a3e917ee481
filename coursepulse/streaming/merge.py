"""A stored per-enrolment click summary, kept current by merging arrival days.

The click log is taken in batches, one per calendar day of `logged_at` (UTC).
Every day has a stored summary of its own, in its own folder, with the number, the clicks and a
hash of its rows noted in the table's manifest. A run compares these notes with the log and replaces the
summaries of the days that are new or have changed, so rows that reach a day late count once and
days that left the log count no more. Other days keep their files. A commit is atomic (see
`store.PartedTable`): an interrupted run leaves the earlier summaries in force. The totals per
enrolment add up the days.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.columns import ENROLMENT
from coursepulse.streaming.store import PartedTable

EPOCH = datetime.date(1970, 1, 1)
SUMMARY_COLUMNS = [*ENROLMENT, "n_records", "total_clicks", "first_day", "last_day", "last_logged_at"]


def arrival_day() -> F.Column:
    """Calendar day (UTC) of `logged_at`, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros("logged_at") / F.lit(86_400_000_000)).cast("int"))


def summarise(clicks: DataFrame, keys: list[str] = ENROLMENT) -> DataFrame:
    return clicks.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_records"), F.sum("sum_click").cast("long").alias("total_clicks"),
        F.min("date").alias("first_day"), F.max("date").alias("last_day"),
        F.max("logged_at").alias("last_logged_at"))


def merge_arrival_days(spark: SparkSession, clicks: DataFrame, root: str) -> DataFrame:
    """Bring the summaries stored at `root` up to date with `clicks` and return the totals per enrolment.

    The calendar span of the log bounds the list of days, so it is read to the driver.
    """
    table = PartedTable(spark, root)
    dated = clicks.withColumn("arrival_day", arrival_day())
    # the sum of the rows' hashes does not depend on their order and notices repeated rows
    content = F.sum(F.xxhash64(*sorted(clicks.columns)).cast("decimal(38,0)"))
    found = dated.groupBy("arrival_day").agg(F.count(F.lit(1)).alias("n"), F.sum("sum_click").alias("clicks"), content.alias("hash"))
    now = {str(r["arrival_day"]): [r["n"], r["clicks"], str(r["hash"])] for r in found.collect()}
    before = {day: part["notes"] for day, part in table.manifest()["parts"].items()}
    changed = {day: size for day, size in now.items() if before.get(day) != size}
    gone = before.keys() - now.keys()
    if changed or gone:
        days = sorted(map(datetime.date.fromisoformat, changed))
        summary = summarise(dated.where(F.col("arrival_day").isin(days) & _between(days)), [*ENROLMENT, "arrival_day"])
        table.commit(summary.withColumn("part", F.col("arrival_day").cast("string")), changed, gone)
    stored = table.read()
    return (summarise(clicks.limit(0)) if stored is None else stored.groupBy(*ENROLMENT).agg(
        F.sum("n_records").alias("n_records"), F.sum("total_clicks").alias("total_clicks"),
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"),
        F.max("last_logged_at").alias("last_logged_at"))).select(*SUMMARY_COLUMNS)


def _between(days: list[datetime.date]) -> F.Column:
    """Range of `logged_at` around the days, which lets the scan skip files and row groups."""
    if not days:
        return F.lit(False)
    first, last = ((d - EPOCH).days * 86_400 for d in (days[0], days[-1]))
    return ((F.col("logged_at") >= F.timestamp_seconds(F.lit(first)))
            & (F.col("logged_at") < F.timestamp_seconds(F.lit(last + 86_400))))
