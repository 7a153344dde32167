"""Tests for the physical plan properties that determine how jobs perform at scale."""

import re

import pytest

from valuescreen import Destination, ScreenConfig, Sources, run_screen, typed_lists
from valuescreen.queries.catalog import discover_queries
from valuescreen.queries.standard import build_market_results
from valuescreen.session import overridden

QUERIES = discover_queries()


@pytest.fixture
def explain(spark, capsys):
    """Yield a function that returns a DataFrame's plan with AQE and auto-broadcast disabled.

    This simulates inputs where no table is small enough to broadcast.
    """

    def get_plan(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    large_table_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "10000",
    }
    with overridden(spark, large_table_conf):
        yield get_plan


def test_screen_scans_each_table_once_and_joins_without_extra_shuffles(
    spark, market, explain
):
    plan = explain(build_market_results(spark, market))
    assert plan.count("FileScan") == 6
    # One shuffle per table, plus one more for earnings, which are first aggregated by fiscal year.
    assert plan.count("Exchange") == 7
    assert not re.search("Python|Pandas|Window", plan)


def test_screen_codegen_methods_fit_jit_size_limit(spark, market, explain):
    codegen_output = explain(build_market_results(spark, market), "codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", codegen_output)
    assert 0 < max(map(int, method_sizes)) <= 8000


def test_building_screen_triggers_no_spark_jobs(spark, market):
    spark.sparkContext.setJobGroup("building", "building a plan")
    build_market_results(spark, market)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("building") == []


def test_stage_scans_only_required_sources(spark, market, explain):
    assert explain(QUERIES["fundamentals"](spark, market)).count("FileScan") == 2
    assert explain(QUERIES["valuation"](spark, market)).count("FileScan") == 3


def test_ticker_filter_is_pushed_down_to_every_scan(
    spark, market, explain, monkeypatch, tmp_path
):
    monkeypatch.setattr("valuescreen.plans.market.materialize", lambda df, _: df)
    requests = typed_lists(spark, ["A, B", "C"])
    sources = Sources.read(spark, market)
    run = run_screen(requests, sources, ScreenConfig(2023), Destination(str(tmp_path)))
    pushed_filters = re.findall(
        r"PushedFilters: \[[^\]]*In\(ticker, \[A,B,C", explain(run.results)
    )
    assert len(pushed_filters) == 5


def test_statement_line_filter_is_pushed_down(spark, market, explain):
    plan = explain(QUERIES["screened_line_cells"](spark, market))
    assert "PushedFilters: [Or(And(EqualTo(statement_kind,income),In(line_item" in plan


def test_scans_use_column_pruning_and_predicate_pushdown(spark, market, explain):
    plan = explain(QUERIES["market_beta"](spark, market))
    assert "GreaterThan(market_cap,0)" in plan and "short_name" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "portfolio_backtest",
        "sector_leaders",
        "trailing_dividend_yield",
        "rolling_pe_band",
        "quotes_with_known_eps",
        "holding_irr",
        "approx_cheap_breadth",
        "co_requested_tickers",
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, market, explain, name
):
    plan = explain(QUERIES[name](spark, market))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python|Pandas", plan)
