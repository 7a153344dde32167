"""Validate the screen's fixed constants and equal test weights against observed market data."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuescreen.operators.ordered import OrderedGroups, middle_value
from valuescreen.screen.rules import TESTS
from valuescreen.session import create_local_dataframe

_MAX_NEWTON_STEPS = 200


def fit_sector_multiples(results: DataFrame) -> DataFrame:
    """Regress P/E on five-year growth per sector and return the intercept, slope and R-squared.

    The valuation assumes an intercept of 8.5 and a slope of 2. Outliers are excluded, as are rows
    with zero growth, because 0 is also used for missing values.
    """
    pe = F.col("pe")
    growth = F.col("eps_growth_5y_pct")
    inliers = results.where(
        (pe > 0) & (pe <= 100) & growth.between(-50, 100) & (growth != 0)
    )
    has_growth_variance = F.min(growth) < F.max(growth)
    return inliers.groupBy("sector").agg(
        F.count("*").alias("company_count"),
        F.when(has_growth_variance, F.regr_intercept(pe, growth)).alias(
            "base_multiple"
        ),
        F.when(has_growth_variance, F.regr_slope(pe, growth)).alias("growth_slope"),
        F.when(
            has_growth_variance & (F.min(pe) < F.max(pe)), F.regr_r2(pe, growth)
        ).alias("r_squared"),
    )


def fit_test_odds_ratios(outcomes: DataFrame, l2_penalty: float = 1.0) -> DataFrame:
    """Estimate the ``odds_ratio`` of an above-median return associated with passing each test.

    ``outcomes`` are scored rows with ``as_of`` and ``growth_factor``. Ten tests have only 1,024
    pass/fail patterns, so one aggregation reduces any input to at most that many rows of counts.
    The L2-regularised logistic regression is then solved exactly on the driver.
    """
    pass_flags = F.array(F.lit(1), *(F.expr(f"if({test}, 1, 0)") for test in TESTS))
    examples = outcomes.select(
        "as_of", "ticker", "growth_factor", pass_flags.alias("pattern")
    )
    by_return = OrderedGroups.of(examples, ["as_of"], ["growth_factor", "ticker"])
    median = F.avg(middle_value("growth_factor")).alias("median")
    # Small enough to broadcast: one row per cutoff.
    medians = F.broadcast(by_return.numbered().rows.groupBy("as_of").agg(median))
    counts = (
        by_return.rows.join(medians, "as_of")
        .groupBy("pattern")
        .agg(
            F.count("*").alias("trials"),
            F.expr("count_if(growth_factor > median) AS wins"),
        )
        .collect()
    )
    terms = ("intercept", *TESTS)
    patterns = np.array([row.pattern for row in counts], dtype=np.int64).reshape(
        -1, len(terms)
    )
    trials = np.array([row.trials for row in counts], dtype=np.int64)
    successes = np.array([row.wins for row in counts], dtype=np.int64)
    odds_ratios = np.exp(_fit_logistic_weights(patterns, trials, successes, l2_penalty))
    return create_local_dataframe(
        outcomes.sparkSession,
        "term string, odds_ratio double, example_count bigint",
        zip(terms, odds_ratios.tolist(), (trials @ patterns).tolist()),
    )


def _fit_logistic_weights(
    patterns: np.ndarray, trials: np.ndarray, successes: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Minimise the summed, regularised log loss with Newton's method, damping large steps."""
    weights = np.zeros(patterns.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-patterns @ weights))
        gradient = patterns.T @ (trials * probs - successes) + l2_penalty * weights
        hessian = (patterns.T * (trials * probs * (1 - probs))) @ patterns
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(weights)), gradient)
        weights -= step / max(1.0, np.abs(step).sum())
        if np.abs(step).max() < 1e-12:
            break
    return weights
