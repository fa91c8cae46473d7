import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["click_messages", "activity_lake", "batch_output", "product_lines", "referrer_lines"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="clickpulse-tests-")
    session = (SparkSession.builder.master("local[4]")
               .appName("clickpulse-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.warehouse.dir", os.path.join(work, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir") and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(work, "checkpoints"))
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="clickpulse-case-")


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if hasattr(v, "isoformat"):
        return (v.replace(tzinfo=None) if getattr(v, "tzinfo", None) else v).isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) for x in row)


def rows_of(df):
    return sorted([tuple(_norm(x) for x in r) for r in df.collect()], key=_key)


def sql_rows(con, sql):
    rel = con.sql(sql)
    return rel.columns, sorted([tuple(_norm(x) for x in r) for r in rel.fetchall()], key=_key)
