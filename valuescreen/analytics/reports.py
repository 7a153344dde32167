"""Reports on the results of a screening run, either newly computed or read from the history."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuescreen.config import Threshold, Limits
from valuescreen.functions.numbers import safe_divide
from valuescreen.functions.text import concat_true_names
from valuescreen.operators.combining import union_all
from valuescreen.operators.ordered import (
    OrderedGroups,
    agg_following,
    agg_preceding,
    agg_over_group,
)
from valuescreen.operators.picking import get_earliest_per_key, get_top_n_per_key
from valuescreen.operators.settings import explode_param_sets, get_param_columns
from valuescreen.screen.features import with_quote_figures
from valuescreen.screen.rules import (
    RULES,
    build_year_independent_tests,
    count_passed_tests,
    preconditions,
)

HIGH_SCORE_THRESHOLD = 7


def rank_bargains(results: DataFrame, issuers: DataFrame | None = None) -> DataFrame:
    """Rank eligible companies at or below their entry price by score, then margin of safety.

    If ``issuers`` maps every ticker to an ``issuer``, only each issuer's best listing is ranked.
    """
    bargains = results.where(
        "preconditions AND price > 0 AND price <= max_entry_price"
    ).select(
        "ticker",
        "company",
        "sector",
        "price",
        "max_entry_price",
        F.try_divide("price", "max_entry_price").alias("entry_ratio"),
        "margin_of_safety",
        "test_points",
    )
    sort_key = F.struct(-F.col("test_points"), -F.col("margin_of_safety"))
    candidates = bargains.withColumn("weakness", sort_key)
    order_by = ["weakness", "ticker"]
    if issuers is not None:
        candidates = get_earliest_per_key(
            candidates.join(issuers, "ticker"), ["issuer"], order_by
        )
    ranked = OrderedGroups.of(candidates, [], order_by).numbered().rows
    return ranked.selectExpr(
        "ticker",
        "position AS place",
        "* EXCEPT (ticker, position, group_size, weakness)",
    )


def compute_price_targets(scores: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Compute the target price and required drop for companies that miss the buy list on price alone.

    ``scores`` is the output of ``assessment.score_facts``, which retains the unrounded ``quote``.
    Market cap and P/B scale with the price. ``target_price`` is the highest whole-cent price at which
    the rounded metrics pass; companies whose market cap would be too low at that price are excluded.
    """

    def get_rounding_boundary(limit: Threshold) -> Column:
        return (F.ceil(F.round(F.lit(limit) * 100, 6)) - 0.5) / 100

    quoted_price = F.col("quote.current_price")
    price_to_book = F.col("quote.price_to_book")
    max_price = F.least(
        "max_entry_price",
        "price",
        get_rounding_boundary(limits.eligible_pe) * F.col("eps_ttm"),
        get_rounding_boundary(limits.eligible_pb)
        * safe_divide(quoted_price, price_to_book),
    )
    # The bound can be off by a cent either way, so apply the screening rules to all three prices.
    candidate_prices = F.array(
        *((F.rint(max_price * 100) + cents) / 100 for cents in (-1, 0, 1))
    )
    repriced_quote = (
        F.col("quote")
        .withField("current_price", F.col("candidate"))
        .withField(
            "price_to_book",
            price_to_book * safe_divide(F.col("candidate"), quoted_price),
        )
        .withField(
            "market_cap",
            F.col("quote.market_cap") * safe_divide(F.col("candidate"), quoted_price),
        )
    )
    is_bargain = preconditions(limits) & F.expr(
        "price > 0 AND price <= max_entry_price"
    )
    return (
        scores.where(~F.coalesce(is_bargain, F.lit(False)))
        .select(
            "*",
            F.col("price").alias("old_price"),
            F.explode(candidate_prices).alias("candidate"),
        )
        .withColumn("quote", repriced_quote)
        .transform(with_quote_figures)
        .where(is_bargain & F.expr("price < old_price"))
        .groupBy("ticker", "company", "test_points", "old_price")
        .agg(F.max("price").alias("target_price"))
        .withColumnRenamed("old_price", "price")
        .withColumn("needed_fall", F.expr("1 - target_price / price"))
    )


def compare_runs(old_results: DataFrame, new_results: DataFrame) -> DataFrame:
    """Return the tickers added, removed or changed between two runs, with the rules that differ."""

    def select_outcomes(results: DataFrame, alias: str) -> DataFrame:
        return results.select("ticker", F.struct("test_points", *RULES).alias(alias))

    def diff_passed_rules(left: str, right: str) -> Column:
        conditions = {
            rule: F.expr(f"{left}.{rule} AND {right}.{rule} IS NOT TRUE")
            for rule in RULES
        }
        return concat_true_names(conditions)

    return (
        select_outcomes(old_results, "old")
        .join(select_outcomes(new_results, "new"), "ticker", "full")
        .select(
            "ticker",
            F.col("old.test_points").alias("old_points"),
            F.col("new.test_points").alias("new_points"),
            diff_passed_rules("new", "old").alias("rules_gained"),
            diff_passed_rules("old", "new").alias("rules_lost"),
        )
        .where(
            "old_points IS DISTINCT FROM new_points OR rules_gained <> '' OR rules_lost <> ''"
        )
    )


def get_top_scorers(results: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` companies per country and sector, with the group's size and mean score."""
    group_keys = ["country", "sector"]
    output_cols = [
        "ticker",
        "company",
        "test_points",
        "margin_of_safety",
        "preconditions",
    ]
    order_by = [F.desc("test_points"), F.desc_nulls_last("margin_of_safety"), "ticker"]
    top_scorers = get_top_n_per_key(
        results.select(*group_keys, *output_cols), group_keys, order_by, n
    )
    group_stats = results.groupBy(*group_keys).agg(
        F.count("*").alias("group_size"),
        F.avg("test_points").alias("group_mean_points"),
    )
    return top_scorers.select(*group_keys, "place", *output_cols).join(
        group_stats, group_keys
    )


def compute_pass_rates(results: DataFrame) -> DataFrame:
    """Compute each rule's pass rate and pass/fail/null counts at market, sector and industry grain."""
    outcomes = results.unpivot(
        ["sector", "industry"], list(RULES), "rule_name", "verdict"
    )
    grouping_sets = [
        ["rule_name"],
        ["sector", "rule_name"],
        ["sector", "industry", "rule_name"],
    ]
    grain = (
        F.when(F.grouping("sector") == 1, "market")
        .when(F.grouping("industry") == 1, "sector")
        .otherwise("industry")
    )
    counts = outcomes.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
        grain.alias("grain"),
        F.count_if("verdict").alias("passed"),
        F.count_if(~F.col("verdict")).alias("failed"),
        F.count_if(F.isnull("verdict")).alias("undecided"),
        (F.count_if("verdict") / F.count("*")).alias("pass_rate"),
    )
    return counts.selectExpr("grain", "* EXCEPT (grain)")


def build_rule_funnel(results: DataFrame) -> DataFrame:
    """For each rule in order, count the tickers that remain, drop out, or fail only that rule."""
    steps = {rule: step_no for step_no, rule in enumerate(RULES, start=1)}
    failed_steps_sql = ", ".join(
        f"if({rule}, NULL, {step_no})" for rule, step_no in steps.items()
    )
    failures = results.selectExpr(
        f"array_compact(array({failed_steps_sql})) AS unmet"
    ).selectExpr(
        f"coalesce(get(unmet, 0), {len(steps) + 1}) AS lost_at",
        "size(unmet) = 1 AS is_sole",
    )
    step_counts = (
        F.struct(
            F.lit(step_no).alias("step_no"),
            F.lit(rule).alias("rule_name"),
            F.expr(f"count_if(lost_at > {step_no})").alias("survivors"),
            F.expr(f"count_if(lost_at = {step_no})").alias("lost"),
            F.expr(f"count_if(lost_at = {step_no} AND is_sole)").alias("sole_blocks"),
        )
        for rule, step_no in steps.items()
    )
    return failures.agg(F.array(*step_counts).alias("steps")).select(F.inline("steps"))


def sweep_thresholds(
    results: DataFrame,
    pe_limits: Sequence[float],
    growth_limits: Sequence[float],
    ratio_limits: Sequence[float],
) -> DataFrame:
    """Summarize score changes for each combination of P/E, growth and current ratio thresholds."""
    param_grid = [
        {"max_pe": pe, "min_growth_pct": growth, "min_current_ratio": current_ratio}
        for pe, growth, current_ratio in product(pe_limits, growth_limits, ratio_limits)
    ]
    limits = replace(Limits(), **get_param_columns(param_grid))
    tests = build_year_independent_tests(limits)
    rescored = (
        explode_param_sets(results, param_grid)
        .withColumns({name: tests[name] for name in ("test2_1", "test5", "test6")})
        .select("setting_no", "test_points", count_passed_tests().alias("points"))
    )
    # Emit a row for every combination, even when no tickers were screened.
    param_set_ids = results.sparkSession.range(len(param_grid)).selectExpr(
        "int(id) AS setting_no"
    )
    totals = (
        union_all([rescored, param_set_ids])
        .groupBy("setting_no")
        .agg(
            F.expr("zeroifnull(sum(points)) AS total_points"),
            F.expr("count_if(points = 10) AS perfect"),
            F.expr("count_if(points > test_points) AS gained"),
            F.expr("count_if(points < test_points) AS lost"),
        )
    )
    return totals.select(
        limits.max_pe.alias("pe_limit"),
        limits.min_growth_pct.alias("growth_limit"),
        limits.min_current_ratio.alias("ratio_limit"),
        *totals.columns[1:],
    )


def compute_capped_weights(
    results: DataFrame,
    min_points: int = HIGH_SCORE_THRESHOLD,
    max_overweight: float = 3.0,
) -> DataFrame:
    """Compute capped market-cap weights for each country's high-scoring companies.

    The cap is ``max_overweight`` times the equal weight. Iteratively redistributing excess weight
    converges with the largest holdings at the cap and the rest proportional to market cap. To avoid
    iterating, each row computes the scale factor that would apply if only the larger holdings were
    capped; the maximum of those factors is the solution.
    """
    holdings = results.where(
        (F.col("test_points") >= min_points) & (F.col("market_cap_bn") > 0)
    )
    holdings = holdings.select(
        "ticker", "country", F.col("market_cap_bn").alias("value")
    )
    market_cap, one = F.col("value"), F.lit(1)
    weight_cap = F.least(F.lit(1.0), max_overweight / F.col("holdings"))
    scale = (1 - F.zeroifnull("larger") * weight_cap) / (
        F.zeroifnull("smaller_value") + market_cap
    )
    scaled = (
        OrderedGroups.of(holdings, ["country"], ["value", "ticker"])
        .with_running(
            smaller_value=agg_preceding(F.sum, market_cap),
            larger=agg_following(F.sum, one),
            holdings=agg_over_group(F.sum, one),
            total_value=agg_over_group(F.sum, market_cap),
        )
        .with_running(scale=agg_over_group(F.max, scale))
    )
    return scaled.rows.select(
        "ticker",
        "country",
        (market_cap / F.col("total_value")).alias("raw_weight"),
        weight_cap.alias("cap"),
        F.least(weight_cap, F.col("scale") * market_cap).alias("weight"),
    )
