"""Relative valuation: P/E metrics that complement the screen's fixed threshold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuescreen.analytics.quotes import deduplicate_quotes, get_latest_quotes, with_pe
from valuescreen.config import Limits
from valuescreen.functions.numbers import finite_or_null
from valuescreen.functions.times import truncate_to_day, truncate_to_month
from valuescreen.operators.clipping import sigma_clip
from valuescreen.operators.ordered import OrderedGroups, agg_preceding
from valuescreen.operators.rates import with_yearly_factor

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def compare_to_industry(quotes: DataFrame) -> DataFrame:
    """Rank each company's latest P/E within its industry and compute its price at the median P/E."""
    latest_quotes = get_latest_quotes(
        quotes, "industry_disp", "current_price", "trailing_eps"
    )
    companies = with_pe(latest_quotes.where("industry_disp IS NOT NULL")).select(
        "ticker", F.col("industry_disp").alias("industry"), "pe", "trailing_eps"
    )
    preceding_count = F.col("position") - 1
    # The min over preceding rows gives the highest P/E and the row count before its first occurrence.
    rank_key = F.struct(
        (-F.col("pe")).alias("negated_pe"), preceding_count.alias("cheaper_peers")
    )
    ranked = OrderedGroups.of(companies, ["industry"], ["pe", "ticker"]).numbered()
    peer_stats = ranked.with_median("median_pe", level=agg_preceding(F.min, rank_key))
    is_tied = F.col("level.negated_pe") == -F.col("pe")
    cheaper_count = F.when(is_tied, F.col("level.cheaper_peers")).otherwise(
        preceding_count
    )
    return peer_stats.rows.select(
        "ticker",
        "industry",
        "pe",
        F.col("group_size").alias("peer_count"),
        (cheaper_count / F.col("group_size")).alias("cheaper_share"),
        "median_pe",
        (F.col("median_pe") * F.col("trailing_eps")).alias("peer_price"),
    )


def compute_industry_mean_pe(quotes: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compute the geometric mean P/E per industry and year, after sigma clipping to convergence."""
    pe_quotes = with_pe(quotes).where("industry_disp IS NOT NULL")
    # Fall back to a difference of logs when the ratio is outside the range of a double.
    log_pe = F.coalesce(
        finite_or_null(F.ln("pe")), F.ln("current_price") - F.ln("trailing_eps")
    )
    log_pes = deduplicate_quotes(
        pe_quotes.withColumn("log_pe", log_pe), "industry_disp", "log_pe"
    ).select(
        F.col("industry_disp").alias("industry"),
        F.year(truncate_to_day("fetched_at")).alias("quote_year"),
        "log_pe",
        "quote_id",
    )
    groups = OrderedGroups.of(
        log_pes, ["industry", "quote_year"], ["log_pe", "quote_id"]
    )
    return sigma_clip(groups, sigmas).selectExpr(
        "industry",
        "quote_year",
        "value_count AS quote_count",
        "kept_count",
        "exp(mean) typical_pe",
    )


def estimate_sector_pe_quantiles(quotes: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of P/E per sector and month.

    Shuffles mergeable quantile sketches instead of raw values. The rank error is at most 0.1%.
    """
    pe_quotes = deduplicate_quotes(
        with_pe(quotes).where("sector_disp IS NOT NULL"), "sector_disp", "pe"
    )
    return (
        pe_quotes.groupBy(
            F.col("sector_disp").alias("sector"),
            truncate_to_month("fetched_at").alias("month_start"),
        )
        .agg(
            F.count("*").alias("quote_count"),
            F.percentile_approx("pe", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY).alias("pe"),
        )
        .selectExpr(
            "* EXCEPT (pe)", "pe[0] AS pe_p10", "pe[1] AS pe_p50", "pe[2] AS pe_p90"
        )
    )


def compute_implied_growth(
    quotes: DataFrame,
    years: int = 10,
    discount_rate: float = 0.1,
    limits: Limits = Limits(),
) -> DataFrame:
    """Solve for the annual earnings ``growth_factor`` implied by each company's latest price.

    Earnings grow for ``years`` and are discounted, with a terminal value at the no-growth multiple.
    """
    companies = with_pe(get_latest_quotes(quotes, "current_price", "trailing_eps"))
    cash_flows = F.transform(
        F.sequence(F.lit(1), F.lit(years)),
        lambda year: F.struct(
            F.when(year == years, 1 + limits.base_multiple)
            .otherwise(1.0)
            .alias("amount"),
            year.alias("years"),
        ),
    )
    # Growth and discounting combine into a single net factor on each year's earnings.
    solved = with_yearly_factor(companies, "net_discount", cash_flows, F.col("pe"))
    growth_factor = F.try_divide(F.lit(1 + discount_rate), "net_discount")
    return solved.select("ticker", "pe", growth_factor.alias("growth_factor"))
