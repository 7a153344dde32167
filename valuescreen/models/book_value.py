"""Impute missing price-to-book ratios, which the screen would otherwise treat as zero and pass."""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuescreen.analytics.quotes import get_latest_quotes
from valuescreen.functions.numbers import clamp
from valuescreen.models.fitting import fit_linear
from valuescreen.session import run_concurrently
from valuescreen.workspace import materialize

_INPUT_COLUMNS = (
    "current_price",
    "trailing_eps",
    "return_on_equity",
    "dividend_yield",
    "debt_to_equity",
)

# A ratio outside these ranges is more likely a price in the wrong unit than a real valuation.
_VALID_PB_RANGE = (0.1, 40.0)
_VALID_PE_RANGE = (1.0, 200.0)
_MAX_LOG_ESTIMATE = math.log(1000)


def impute(quotes: DataFrame, num_folds: int = 3) -> DataFrame:
    """Return each ticker's latest P/B, its predicted P/B, and the P/B with nulls imputed.

    Tickers are hashed into folds, and each fold is predicted by a log-linear model trained on the
    others. A ticker's own ratio never leaks into its prediction, so the two can be compared fairly.
    """
    latest_quotes = get_latest_quotes(quotes, "price_to_book", *_INPUT_COLUMNS)
    companies = materialize(
        latest_quotes.withColumn("fold", F.pmod(F.hash("ticker"), num_folds)),
        "companies",
    )
    known_pb = F.col("price_to_book")
    features = _features()
    fit_tasks = [
        partial(
            fit_linear,
            companies.where((known_pb > 0) & (F.col("fold") != fold)),
            features,
            label=F.ln(known_pb),
            fallback=F.zeroifnull(_log_implied_pb()),
        )
        for fold in range(num_folds)
    ]
    log_estimate = F.get(
        F.array(*run_concurrently(quotes.sparkSession, fit_tasks)), "fold"
    )
    return (
        companies.withColumn("log_estimate", log_estimate)
        .select(
            "ticker",
            known_pb.alias("known_pb"),
            F.exp(
                clamp(F.col("log_estimate"), -_MAX_LOG_ESTIMATE, _MAX_LOG_ESTIMATE)
            ).alias("predicted_pb"),
        )
        .withColumn("filled_pb", F.coalesce("known_pb", "predicted_pb"))
        .withColumn("imputed", F.isnull("known_pb"))
    )


def _log_if_in_range(value: Column, bounds: tuple[float, float]) -> Column:
    return F.when(value.between(*bounds), F.ln(value))


def _log_implied_pb() -> Column:
    """Return the log of the implied P/B (P/E * ROE), or null if it is out of range."""
    implied_pb = F.try_divide("current_price", "trailing_eps") * F.col(
        "return_on_equity"
    )
    return _log_if_in_range(implied_pb, _VALID_PB_RANGE)


def _features() -> list[Column]:
    """Return the log implied P/B, plus weaker fallback features used only where it is null."""
    log_implied_pb = _log_implied_pb()
    log_roe = _log_if_in_range(F.col("return_on_equity"), (0.001, 10.0))
    log_pe = _log_if_in_range(
        F.try_divide("current_price", "trailing_eps"), _VALID_PE_RANGE
    )
    fallback_features = [
        F.lit(1.0),
        log_roe,
        log_roe.isNull(),
        log_pe,
        log_pe.isNull(),
        clamp(F.col("dividend_yield"), 0.0, 0.2),
        clamp(F.col("debt_to_equity"), 0.0, 500.0),
    ]
    return [
        log_implied_pb,
        *(F.when(log_implied_pb.isNull(), feature) for feature in fallback_features),
    ]
