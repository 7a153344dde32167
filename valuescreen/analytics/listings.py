"""Listing change history and entity resolution of tickers to issuers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuescreen.analytics.quotes import deduplicate_quotes
from valuescreen.config import Limits
from valuescreen.operators.as_of import Observations, join_as_of
from valuescreen.operators.combining import salted_join
from valuescreen.operators.components import connected_components
from valuescreen.operators.ordered import (
    OrderedGroups,
    agg_following,
    agg_preceding,
    agg_over_group,
)
from valuescreen.operators.picking import get_latest_per_key
from valuescreen.schemas import PROFILE_FIELDS, QUOTE_ORDER, SNAPSHOT_ORDER
from valuescreen.screen.facts import quote_facts, snapshot_facts
from valuescreen.screen.features import with_quote_figures, with_snapshot_figures
from valuescreen.screen.rules import quote_preconditions, snapshot_preconditions
from valuescreen.screen.validation import missing_quote_fields
from valuescreen.workspace import materialize


def build_profile_history(quotes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each ticker's name, sector, industry and country.

    Quotes with an incomplete profile are ignored. A ticker's validity periods are contiguous and
    do not overlap, and the current version has a null ``valid_to``.
    """
    complete_profiles = quotes.dropna(subset=PROFILE_FIELDS).select(
        "ticker", *QUOTE_ORDER, F.struct(*PROFILE_FIELDS).alias("profile")
    )
    unique_profiles = get_latest_per_key(
        complete_profiles, ["ticker", "fetched_at"], ["quote_id"]
    ).drop("quote_id")
    one = F.lit(1)
    versions = (
        OrderedGroups.of(unique_profiles, ["ticker"], ["fetched_at"])
        .with_running(
            previous=agg_preceding(F.max, F.struct("fetched_at", "profile")),
            earlier_quotes=agg_preceding(F.sum, one),
            all_quotes=agg_over_group(F.sum, one),
        )
        .where("previous.profile IS DISTINCT FROM profile")
        .with_running(
            earlier_versions=agg_preceding(F.sum, one),
            following=agg_following(F.min, F.struct("fetched_at", "earlier_quotes")),
        )
    )
    return versions.rows.selectExpr(
        "ticker",
        "int(coalesce(earlier_versions, 0) + 1) AS version_no",
        "profile.*",
        "fetched_at AS valid_from",
        "following.fetched_at AS valid_to",
        "ifnull(following.earlier_quotes, all_quotes) - zeroifnull(earlier_quotes) AS quote_count",
    )


def find_eligibility_periods(
    quotes: DataFrame, snapshots: DataFrame, limits: Limits = Limits()
) -> DataFrame:
    """Find the periods of consecutive quotes in which a ticker met the screen's preconditions.

    Each quote is as-of joined to the latest snapshot. Both sides are reduced to an eligibility
    flag before the join, and each period is keyed by the ineligible quote that ends it.
    """
    passes_quote_checks = (missing_quote_fields() == "") & quote_preconditions(limits)
    flagged_quotes = with_quote_figures(quotes.withColumns(quote_facts())).withColumn(
        "fits", passes_quote_checks
    )
    flagged_snapshots = Observations(
        with_snapshot_figures(snapshots.withColumns(snapshot_facts())),
        "fetched_at",
        {
            "verdict": F.struct(
                *SNAPSHOT_ORDER, snapshot_preconditions(limits).alias("fits")
            )
        },
    )
    unique_quotes = deduplicate_quotes(flagged_quotes, "current_price", "fits")
    is_eligible = F.expr("(fits AND verdict.fits) IS TRUE")
    quote_key = F.struct(*QUOTE_ORDER)
    return (
        join_as_of(unique_quotes, "ticker", QUOTE_ORDER, flagged_snapshots)
        .with_running(ending=agg_following(F.min, F.when(~is_eligible, quote_key)))
        .rows.where(is_eligible)
        .groupBy("ticker", "ending")
        .agg(
            F.min(quote_key).alias("opening"),
            F.count("*").alias("quote_count"),
            F.min("current_price").alias("lowest_price"),
        )
        .selectExpr(
            "opening.quote_id AS first_quote_id",
            "ticker",
            "opening.fetched_at AS started_at",
            "ending.fetched_at AS ended_at",
            "quote_count",
            "lowest_price",
        )
    )


def resolve_issuers(quotes: DataFrame) -> DataFrame:
    """Group tickers that ever shared a name and country, directly or transitively.

    The ``issuer`` is the smallest ticker in the connected component. Tickers sharing a name are
    linked to the smallest one rather than pairwise, so a common name adds one edge per ticker.
    """
    match_keys = ["short_name", "country"]
    trimmed_keys = (
        F.nullif(F.trim(column), F.lit("")).alias(column) for column in match_keys
    )
    listings = materialize(
        quotes.select("ticker", *trimmed_keys).distinct(), "listings"
    )
    complete_listings = listings.dropna()
    min_tickers = complete_listings.groupBy(*match_keys).agg(
        F.min("ticker").alias("first_bearer")
    )
    edges = salted_join(
        complete_listings, min_tickers, match_keys, spread_by=["ticker"]
    )
    components = connected_components(edges, "ticker", "first_bearer")

    members = (
        listings.select("ticker")
        .distinct()
        .join(components, F.expr("ticker = node"), "left")
    )
    members = members.select("ticker", F.coalesce("root", "ticker").alias("issuer"))
    listing_counts = members.groupBy("issuer").agg(F.count("*").alias("listing_count"))
    members_with_counts = salted_join(
        members, listing_counts, ["issuer"], spread_by=["ticker"]
    )
    return members_with_counts.select("ticker", "issuer", "listing_count")
