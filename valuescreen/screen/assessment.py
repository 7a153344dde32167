"""The screening pipeline as one lazy plan, from per-ticker facts to scored results and rejects."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from valuescreen.config import Limits, ScreenConfig
from valuescreen.functions.numbers import nan_to_null, null_to_nan
from valuescreen.functions.times import timestamp_ntz_literal
from valuescreen.schemas import FEATURE_COLUMNS, RESULT_SCHEMA, RESULT_DOUBLE_COLUMNS
from valuescreen.screen.facts import build_facts
from valuescreen.screen.features import with_features
from valuescreen.screen.rules import (
    build_year_independent_tests,
    count_passed_tests,
    preconditions,
    with_score,
)
from valuescreen.screen.validation import is_screenable, reject_reasons
from valuescreen.screen.valuation import with_valuation
from valuescreen.sources.tables import Sources


class Screening(NamedTuple):
    """Output of a screening run. Each ticker appears in exactly one of the two DataFrames."""

    results: DataFrame
    rejects: DataFrame


def screen_results(
    sources: Sources, config: ScreenConfig, tickers: DataFrame | None = None
) -> DataFrame:
    """Return the 58 result columns for screenable tickers, optionally filtered to ``tickers``."""
    return build_results(build_facts(sources, tickers), config)


def screen_facts(facts: DataFrame, config: ScreenConfig) -> Screening:
    """Split per-ticker facts into scored results and rejected tickers."""
    return Screening(build_results(facts, config), build_rejects(facts, config.strict))


def build_results(facts: DataFrame, config: ScreenConfig) -> DataFrame:
    """Return the 58 result columns for the screenable rows of ``facts``."""
    return score_facts(facts, config).to(RESULT_SCHEMA)


def build_rejects(facts: DataFrame, strict: bool = False) -> DataFrame:
    """Return the tickers that fail validation, with all of their reject ``reasons``."""
    return facts.select("ticker", reject_reasons(strict).alias("reasons")).where(
        "reasons <> ''"
    )


def score_facts(
    facts: DataFrame, config: ScreenConfig, year: Column | None = None
) -> DataFrame:
    """Filter ``facts`` to screenable rows and add the result columns, keeping the input columns.

    If provided, ``year`` is a per-row screening year that overrides ``config.year``.
    """
    year = config.year if year is None else year
    df = with_features(facts.where(is_screenable(config.strict)), year)
    if config.gaps_as_nan:
        df = fill_nulls_with_nan(df)
    df = with_score(
        with_valuation(df, config.limits, config.mean_years), year, config.limits
    )
    if config.gaps_as_nan:
        df = df.withColumns({name: nan_to_null(name) for name in RESULT_DOUBLE_COLUMNS})
    return with_run_timestamp(df, config)


def with_run_timestamp(df: DataFrame, config: ScreenConfig) -> DataFrame:
    """Add the run timestamp as ``last_update``."""
    return df.withColumn("last_update", timestamp_ntz_literal(config.run_at))


def fill_nulls_with_nan(features: DataFrame) -> DataFrame:
    """Replace nulls in double feature columns with NaN, which Spark orders above every number."""
    double_columns = (name for name in FEATURE_COLUMNS if name in RESULT_DOUBLE_COLUMNS)
    return features.withColumns({name: null_to_nan(name) for name in double_columns})


def rescore(
    results: DataFrame, limits: Limits = Limits(), mean_years: int = 3
) -> DataFrame:
    """Recompute valuations and scores from stored results, without reading the source tables.

    The previous score is kept as ``stored_points``. Results do not include their screening year,
    so the dividend record test keeps its stored value.
    """
    return (
        results.withColumnRenamed("test_points", "stored_points")
        .transform(with_valuation, limits, mean_years)
        .withColumns(
            {
                "preconditions": preconditions(limits),
                **build_year_independent_tests(limits),
            }
        )
        .withColumn("test_points", count_passed_tests())
    )
