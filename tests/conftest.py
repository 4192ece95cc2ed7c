import os
from pathlib import Path

import pytest

from courtlake.runtime import session_builder
from courtlake.sources.bucketed import BucketedTable
from courtlake.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.compare")

# The suite runs thousands of tiny jobs, so compilation dominates the run time.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.driver.extraJavaOptions", FAST_JIT_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        # Use a zone with daylight saving to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Europe/Madrid")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(base_dir / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture(scope="class")
def as_if_huge():
    """Lower the size thresholds so that small inputs exercise the large-table code paths."""
    shards_by_year = dict.fromkeys(range(2020, 2030), 4)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("courtlake.operators.lookup.MAX_BROADCAST_BYTES", 0)
        patch.setattr("courtlake.operators.lookup.MAX_ROWS_PER_KEY", 3)
        patch.setattr("courtlake.operators.sequences.ROWS_PER_STRETCH", 3)
        patch.setattr("courtlake.sources.buckets.CODES_PER_STRIPE", 4)
        patch.setattr("courtlake.sources.files.MAX_FILES_TO_PICK", 1)
        patch.setattr(BucketedTable, "_first_shards", lambda *_: shards_by_year)
        yield
