"""Backtests of the screen at the start of each past quarter against subsequent performance."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from valuescreen.analytics import backtests, reports
from valuescreen.config import ScreenConfig
from valuescreen.functions.times import add_months
from valuescreen.models import calibration, tuning
from valuescreen.plans.backfill import backfill, screen_at_cutoffs
from valuescreen.queries.standard import CUTOFFS, YEAR
from valuescreen.sources.tables import Sources
from valuescreen.workspace import materialize, create_scratch_path

_A_QUARTER, _A_YEAR = 3, 12


def screen_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the screen for every quarter using only point-in-time data."""
    path = create_scratch_path(spark, "quarters")
    return backfill(
        Sources.read(spark, data_dir), CUTOFFS, ScreenConfig(YEAR), path
    ).select(
        "as_of",
        "ticker",
        "screen_year",
        "price",
        "pe",
        "intrinsic_value",
        "margin_of_safety",
        "preconditions",
        "test_points",
    )


def score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate one-year forward returns by score to check whether higher scores outperform."""
    return backtests.aggregate_returns_by_score(
        _build_outcomes(spark, data_dir, _A_YEAR)
    )


def score_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count score transitions between consecutive quarters."""
    return backtests.count_score_transitions(
        _scores(Sources.read(spark, data_dir), CUTOFFS), CUTOFFS
    )


def score_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rules each company started or stopped passing in the last quarter."""
    last_two_cutoffs = CUTOFFS[-2:]
    scores = materialize(
        _scores(Sources.read(spark, data_dir), last_two_cutoffs), "scores"
    )
    return reports.compare_runs(
        *(scores.where(scores.as_of == cutoff) for cutoff in last_two_cutoffs)
    )


def portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an equal-weighted portfolio of high-scoring companies, rebalanced quarterly."""
    outcomes = _build_outcomes(spark, data_dir, _A_QUARTER)
    return backtests.simulate_portfolio(outcomes, _get_cutoffs_with_outcome(_A_QUARTER))


def learn_test_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each of the ten tests' odds ratios for beating the market over the following year."""
    return calibration.fit_test_odds_ratios(_build_outcomes(spark, data_dir, _A_YEAR))


def tune_screen_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune thresholds walk-forward: select on earlier quarters and evaluate on the next one."""
    return tuning.tune_walk_forward(_build_outcomes(spark, data_dir, _A_QUARTER))


def _get_cutoffs_with_outcome(months: int) -> list[date]:
    return [cutoff for cutoff in CUTOFFS if add_months(cutoff, months) <= CUTOFFS[-1]]


def _scores(sources: Sources, cutoffs: Sequence[date]) -> DataFrame:
    return screen_at_cutoffs(sources, cutoffs, ScreenConfig(YEAR))


def _build_outcomes(spark: SparkSession, data_dir: str, months: int) -> DataFrame:
    sources = Sources.read(spark, data_dir)
    cutoffs = _get_cutoffs_with_outcome(months)
    return backtests.with_growth_factor(
        _scores(sources, cutoffs), sources, cutoffs, months
    )
