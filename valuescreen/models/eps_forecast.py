"""Forecast annual EPS so that companies can be valued before they report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuescreen.functions.numbers import clamp, finite_or_null
from valuescreen.models.fitting import fit_linear
from valuescreen.schemas import EPS_COLUMNS
from valuescreen.screen.facts import build_eps_by_year
from valuescreen.screen.features import with_eps_history
from valuescreen.workspace import materialize

_LAG_EPS_COLUMNS = EPS_COLUMNS[1:4]
_MIN_SCALE = 0.1
# Outliers are clipped to this multiple of the company's recent mean absolute EPS.
_MAX_SCALED_EPS = 4.0


def forecast(earnings: DataFrame, year: int) -> DataFrame:
    """Return ``predicted_eps`` for ``year`` for each ticker that reported the prior three years.

    A single regression is pooled over all companies and earlier years, normalised by each company's
    recent EPS. It captures market drift and mean reversion. Reports from ``year`` onwards are not
    used by the model; ``actual_eps`` is included only for comparison.
    """
    prior_years = F.filter(
        F.map_keys("eps_by_year"), lambda report_year: report_year < year
    )
    targets = build_eps_by_year(earnings).withColumn(
        "year", F.explode(F.array_append(prior_years, year))
    )
    histories = with_eps_history(targets, F.col("year")).select(
        "ticker", "year", *EPS_COLUMNS
    )
    examples = materialize(histories.dropna(subset=_LAG_EPS_COLUMNS), "eps-cases")

    scale = F.greatest(
        sum(F.abs(name) / len(_LAG_EPS_COLUMNS) for name in _LAG_EPS_COLUMNS),
        F.lit(_MIN_SCALE),
    )
    prediction = fit_linear(
        examples.where((F.col("year") < year) & F.isnotnull("eps_0")),
        _features(scale),
        label=clamp(F.col("eps_0") / scale, -_MAX_SCALED_EPS, _MAX_SCALED_EPS),
        fallback=F.col("eps_1") / scale,
    )
    return examples.where(F.col("year") == year).select(
        "ticker",
        F.col("eps_1").alias("previous_eps"),
        F.col("eps_0").alias("actual_eps"),
        F.coalesce(finite_or_null(prediction * scale), "eps_1").alias("predicted_eps"),
    )


def _features(scale: Column) -> list[Column]:
    scaled_lags = [F.col(name) / scale for name in _LAG_EPS_COLUMNS]
    eps_history = F.array_compact(F.array(*EPS_COLUMNS[1:]))
    long_run_mean = F.aggregate(
        eps_history, F.lit(0.0), lambda acc, eps: acc + eps
    ) / F.size(eps_history)
    return [
        *scaled_lags,
        *map(F.abs, scaled_lags),
        F.get(F.sort_array(F.array(*scaled_lags)), 1),
        clamp(long_run_mean / scale, -_MAX_SCALED_EPS, _MAX_SCALED_EPS),
        F.col("eps_1") < 0,
    ]
