import os

import pyarrow.parquet as pq
import pytest

from moodmill.operators.classifier import fit_model
from moodmill.operators.comments import filter_labelled_comments
from moodmill.operators.features import Featurizer
from moodmill.schemas import BRONZE_COMMENTS, INPUT_TABLES
from moodmill.session import build_session
from moodmill.sources.inputs import input_path
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import (
    TRAINING_COMMENTS,
    create_arrow_table,
    create_dataframe,
    collect_dicts,
)

# Test data is small, so use only the C1 JIT compiler, a small young generation and small memory pages.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn512m"
)
TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": JVM_OPTIONS,
    "spark.buffer.pageSize": "1m",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "ERROR",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession that is deliberately not in UTC, to expose any dependence on the session time zone.

    Failed tasks are retried once, to mimic a cluster.
    """
    session = build_session(
        "local[*,2]",
        {**TEST_SETTINGS, "spark.sql.session.timeZone": "America/New_York"},
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("scratch")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    """Return the sample datasets directory, skipping dependent tests if TEST_DATA_DIR is not set."""
    return os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR does not name the sample data"
    )


@pytest.fixture(scope="session")
def data_dir(spark, samples, tmp_path_factory):
    """Return the path to a copy of a sample dataset with edge-case rows added. TEST_DATA_SET selects a larger one."""
    sample_dir = os.path.join(samples, os.environ.get("TEST_DATA_SET", "sf0.001"))
    output_dir = str(tmp_path_factory.mktemp("data"))
    for name, schema in INPUT_TABLES.items():
        rows = (
            collect_dicts(pq.read_table(input_path(sample_dir, name)))
            + EDGE_CASE_ROWS[name]
        )
        pq.write_table(create_arrow_table(schema, rows), input_path(output_dir, name))
    return output_dir


@pytest.fixture(scope="session")
def tables(data_dir):
    """Return the rows of each table in ``data_dir`` as dicts, keyed by table name."""
    return {
        name: collect_dicts(pq.read_table(input_path(data_dir, name)))
        for name in INPUT_TABLES
    }


@pytest.fixture(scope="session")
def model(spark):
    """Return a small model trained on ``TRAINING_COMMENTS``."""
    return fit_model(
        filter_labelled_comments(
            create_dataframe(spark, BRONZE_COMMENTS, TRAINING_COMMENTS)
        ),
        Featurizer(("the",)),
    )


@pytest.fixture
def path(tmp_path):
    """Return a factory for string paths under the test's temporary directory."""
    return lambda name: str(tmp_path / name)
