"""Reading the course tables into typed DataFrames."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.sources.schemas import SCHEMAS

# Row bound under which a table may be broadcast to every task. The course,
# material and assessment catalogues are fixed in size; anything bigger is left
# to the optimizer's own size-based join choice.
BROADCAST_MAX_ROWS = 2_000_000


def typed(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of `table` by name and cast them to the declared types."""
    schema = SCHEMAS[table]
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{table}: missing columns {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one table stored as Parquet at `path/<table>.parquet`, typed by name."""
    return typed(spark.read.parquet(os.path.join(path, f"{table}.parquet")), table)


def broadcast_checked(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after checking that the table holds at most `max_rows` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


@dataclass
class CourseTables:
    """The seven inputs of the feature jobs, as lazy typed DataFrames."""

    courses: DataFrame
    vle: DataFrame
    assessments: DataFrame
    student_info: DataFrame
    student_registration: DataFrame
    student_vle: DataFrame
    student_assessment: DataFrame
    _small: dict = field(default_factory=dict, repr=False)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "CourseTables":
        return cls(**{name: read_table(spark, path, name) for name in SCHEMAS})

    def dimension(self, name: str) -> DataFrame:
        """A catalogue table (courses, vle, assessments), broadcast when its size check passes."""
        if name not in self._small:
            self._small[name] = broadcast_checked(getattr(self, name))
        return self._small[name]
