"""Predict which dividend payers will cut or skip their dividend next year."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuescreen.analytics.adjustments import get_dividend_payments
from valuescreen.functions.numbers import clamp, finite_or_null, safe_divide
from valuescreen.models.fitting import fit_logistic
from valuescreen.screen.facts import build_eps_by_year
from valuescreen.screen.features import with_eps_history
from valuescreen.workspace import materialize


def predict_dividend_cuts(
    actions: DataFrame, earnings: DataFrame, year: int
) -> DataFrame:
    """Return ``rate``, ``cut_probability`` and ``was_cut`` for each ticker that paid in ``year``.

    A year's rate is its smallest dividend, which excludes special dividends. A cut is a lower or
    missing rate in the following year. A logistic regression is trained on all outcomes known by
    the end of ``year``; later data is only used to populate ``was_cut``.
    """
    payers = _aggregate_yearly_dividends(actions, year).join(
        build_eps_by_year(earnings), "ticker", "left"
    )
    examples = with_eps_history(payers, F.col("year")).select(
        "ticker", "year", "paid", "prior", "was_cut", "eps_0", "eps_1"
    )
    examples = materialize(examples, "dividend-cases")
    probability = fit_logistic(
        examples.where(F.col("year") < year), _features(), F.col("was_cut")
    )
    return examples.where(F.col("year") == year).select(
        "ticker", "paid.rate", "was_cut", probability.alias("cut_probability")
    )


def _aggregate_yearly_dividends(actions: DataFrame, last_year: int) -> DataFrame:
    """Aggregate dividends per ticker and year as ``paid``, and add ``prior`` and ``was_cut``."""
    payments = get_dividend_payments(actions).withColumn("year", F.year("action_date"))
    yearly = (
        payments.where(F.col("year") <= last_year + 1)
        .groupBy("ticker", "year")
        .agg(
            F.struct(
                F.min("dividend").alias("rate"),
                F.sum("dividend").alias("total"),
                F.count("*").alias("payments"),
                F.month(F.max("action_date")).alias("last_month"),
            ).alias("paid")
        )
    )
    window = Window.partitionBy("ticker").orderBy("year")
    next_rate = F.max("paid.rate").over(window.rangeBetween(1, 1))
    adjacent_year_columns = {
        "prior": F.max("paid").over(window.rangeBetween(-1, -1)),
        "was_cut": F.coalesce(next_rate < F.col("paid.rate"), F.lit(True)),
    }
    return yearly.withColumns(adjacent_year_columns).where(F.col("year") <= last_year)


def _features() -> list[Column]:
    """Return risk features derived from earnings, the payout ratio and payment history."""
    eps, prior_eps = F.col("eps_0"), F.col("eps_1")
    return [
        eps.isNull(),
        eps < 0,
        prior_eps < 0,
        eps < prior_eps,
        eps < 0.7 * prior_eps,
        finite_or_null(safe_divide(eps - prior_eps, F.abs(eps) + F.abs(prior_eps))),
        clamp(safe_divide(F.col("paid.total"), eps), 0.0, 2.0),
        F.isnull("prior"),
        F.expr("paid.rate < prior.rate"),
        F.expr("paid.rate > prior.rate"),
        F.expr("paid.payments < prior.payments"),
        F.expr("paid.last_month < prior.last_month"),
    ]
