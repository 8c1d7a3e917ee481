import os
from pathlib import Path

import duckdb
import pytest

from coursepulse.session import local_session

DATA = Path(os.environ["TEST_DATA_DIR"])
TABLES = ["courses", "vle", "assessments", "student_info", "student_registration",
          "student_vle", "student_assessment"]


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=8)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return DATA


def duck(path: Path):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path / (t + '.parquet')}')")
    return con
