"""Compare each built-in query with its reference SQL on typical and edge-case data."""

import pytest

from tests.awkward_market import write_tables
from tests.compare import assert_matches_sql
from valuescreen.queries import steps
from valuescreen.queries.catalog import discover_queries
from valuescreen.queries.sql import has_sql, load_sql
from valuescreen.schemas import RESULT_LABELS
from valuescreen.session import overridden
from valuescreen.sinks.history import from_display_labels

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]
OUTPUT_QUERIES = [
    "labeled_results",
    "labeled_export",
    "history_files",
    "sql_table_rows",
]
TRACE_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__ == steps.__name__
    and name not in QUERIES_WITH_SQL + OUTPUT_QUERIES
]


@pytest.fixture
def small_partitions(spark):
    """Limit AQE coalescing so larger shuffles keep multiple partitions, as on real data."""
    with overridden(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"}
    ):
        yield


@pytest.mark.usefixtures("small_partitions")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, market, name):
    assert_matches_sql(QUERIES[name](spark, market), load_sql(name), market)


@pytest.mark.parametrize("name", OUTPUT_QUERIES)
def test_output_query_matches_full_market_screen(spark, market, name):
    output_df = QUERIES[name](spark, market)
    assert (output_df.columns == list(RESULT_LABELS.values())) == name.startswith(
        "labeled"
    )
    assert_matches_sql(
        from_display_labels(output_df), load_sql("screen_market"), market
    )


@pytest.mark.parametrize(
    "name",
    [
        "screen_market",
        "screen_funnel",
        "threshold_sweep",
        "portfolio_backtest",
        "screen_point_in_time",
        "max_drawdown",
        "issuer_groups",
        "clipped_industry_pe",
    ],
)
def test_query_matches_reference_sql_on_empty_tables(spark, tmp_path, name):
    empty_market = write_tables(tmp_path, {})
    assert_matches_sql(QUERIES[name](spark, empty_market), load_sql(name), empty_market)
