import glob
import os
import tempfile

import duckdb
import pytest

from sparkrecipes.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session(
        "sparkrecipes-tests",
        master="local[8]",
        shuffle_partitions=8,
        extra_conf={"spark.ui.showConsoleProgress": "false"},
    )
    s.sparkContext.setLogLevel("ERROR")
    # Jobs keep their work under spark.checkpoint.dir; set a scratch one
    # only when the session names none.
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def work(spark):
    """A fresh folder under the checkpoint root for one test."""
    from sparkrecipes.session import work_folder

    return work_folder(spark, "tests")


def duck_for(folder: str):
    con = duckdb.connect()
    for f in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con
