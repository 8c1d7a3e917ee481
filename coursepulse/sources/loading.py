"""Validated load of the raw course tables into typed Parquet tables.

Each source is read by column name (CSV with a header line, or Parquet),
extra columns are dropped and a missing column fails the run. Values are
converted with `try_cast`; a row is rejected when a present value does not
convert or a key column is NULL, and rejected rows are quarantined with the
table name and the reason. A repeated key in a table that must be unique fails
the run before anything is written. Outputs replace earlier ones.

Everything is per-row expressions plus one aggregation per unique table, so
the load scales with the cluster; only the per-table counts reach the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.session import file_system
from coursepulse.sources.schemas import CSV_FILE_NAMES, KEY_COLUMNS, SCHEMAS, TABLE_NAMES, UNIQUE_KEYS


#: Tables that grow with use and have no free text.
LOGS = ("student_vle", "student_assessment")
#: Stands for an empty field while a CSV file is parsed, so that quoted empty text is told from it.
NO_TEXT = "\u0001"


class DuplicateKeyError(ValueError):
    """A table that must be unique on its key holds a key twice."""


def read_raw(spark: SparkSession, source: str, table: str, fmt: str = "parquet") -> DataFrame:
    """A table as stored; CSV columns are text.

    In CSV files an empty field is NULL and a quoted empty field is empty text. Quoted text may hold line
    breaks, so files are read whole, each by one task; the logs hold only codes and numbers, and
    their files are split.
    """
    if fmt == "csv":
        path = os.path.join(source, CSV_FILE_NAMES[table])
        fs, p = file_system(spark, path)
        if not fs.exists(p):
            path = os.path.join(source, f"{table}.csv")
        return (spark.read.option("header", True).option("escape", '"').option("nullValue", NO_TEXT)
                .option("multiLine", table not in LOGS).csv(path))
    return spark.read.parquet(os.path.join(source, f"{table}.parquet"))


def checked(raw: DataFrame, table: str) -> DataFrame:
    """Typed columns plus `_reason`: NULL for a usable row, else why it was rejected."""
    schema = SCHEMAS[table]
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{table}: missing columns {missing}")
    typed = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields]
    reasons = [F.when(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull(),
                      F.lit(f"bad_{f.name}")) for f in schema.fields]
    reasons += [F.when(F.col(k).try_cast(schema[k].dataType).isNull(), F.lit(f"null_{k}"))
                for k in KEY_COLUMNS[table]]
    raw_text = F.to_json(F.struct(*[F.col(f.name).cast("string") for f in schema.fields]))
    return raw.select(*typed, F.coalesce(*reasons).alias("_reason"), raw_text.alias("_raw"))


def duplicate_keys(rows: DataFrame, table: str) -> int:
    """Number of keys that occur more than once among usable rows."""
    keys = UNIQUE_KEYS[table]
    return (rows.where(F.col("_reason").isNull()).groupBy(*keys).count()
            .where(F.col("count") > 1).count())


def load_course_tables(spark: SparkSession, source: str, output: str, fmt: str = "parquet") -> DataFrame:
    """Load the seven tables from `source` into `output`, a folder that the feature jobs read; one row of counts per table."""
    raw = {t: read_raw(spark, source, t, fmt) for t in TABLE_NAMES}
    prepared = {t: checked(rows, t) for t, rows in raw.items()}
    for t in UNIQUE_KEYS:
        n = duplicate_keys(prepared[t], t)
        if n:
            raise DuplicateKeyError(f"{t}: {n} repeated keys on {UNIQUE_KEYS[t]}")
    counts = []
    for t, rows in prepared.items():
        good = os.path.join(output, f"{t}.parquet")
        bad = os.path.join(output, "_rejected", t)
        rows.where(F.col("_reason").isNull()).drop("_reason", "_raw").write.mode("overwrite").parquet(good)
        (rows.where(F.col("_reason").isNotNull())
         .select(F.lit(t).alias("table_name"), F.col("_reason").alias("reason"), F.col("_raw").alias("row"))
         .write.mode("overwrite").parquet(bad))
        written = spark.read.parquet(good).count()
        rejected = spark.read.parquet(bad).count()
        counts.append((t, raw[t].count(), written, rejected))
    return spark.createDataFrame(counts, "table_name string, rows_read long, rows_written long, "
                                         "rows_rejected long")
