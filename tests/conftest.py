import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward_market import EdgeCaseMarketGenerator, write_tables
from valuescreen.session import build_session, overridden


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "valuescreen-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the session time zone, so test with one that observes DST.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def market(data_root, tmp_path_factory) -> str:
    """Return a data directory that combines the sf0.001 tables with generated edge-case rows."""
    tables = {
        name: rows
        + pq.read_table(data_root / "sf0.001" / f"{name}.parquet").to_pylist()
        for name, rows in EdgeCaseMarketGenerator(1).tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("market"), tables)


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that groups span several tasks even in small shuffles."""
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def shuffled_rows(spark):
    """Return a function that counts the shuffle records written since its previous call."""
    jvm_context, last_stage_id = spark.sparkContext._jsc.sc(), -1

    def count_shuffle_records() -> int:
        nonlocal last_stage_id
        jvm_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages_newest_first = jvm_context.statusStore().stageList(
            None, False, False, no_quantiles, None
        )
        stage_iter, records_by_stage = stages_newest_first.iterator(), {
            last_stage_id: 0
        }
        while (
            stage_iter.hasNext()
            and (stage := stage_iter.next()).stageId() > last_stage_id
        ):
            records_by_stage[stage.stageId()] = stage.shuffleWriteRecords()
        last_stage_id = max(records_by_stage)
        return sum(records_by_stage.values())

    return count_shuffle_records
