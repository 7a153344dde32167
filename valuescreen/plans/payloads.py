"""Run the screen directly from raw provider responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuescreen.config import ScreenConfig
from valuescreen.functions.text import concat_true_names
from valuescreen.operators.picking import get_latest_per_key
from valuescreen.plans.delivery import Destination, write_outputs
from valuescreen.schemas import PAYLOAD_ORDER
from valuescreen.screen.assessment import Screening, screen_facts
from valuescreen.screen.facts import build_facts
from valuescreen.sources.payloads import (
    to_source_tables,
    validate_payloads,
    get_invalid_responses,
)
from valuescreen.workspace import materialize

REQUIRED_FEEDS = ("quote", "snapshot", "earnings")


def run_screen_from_payloads(
    payloads: DataFrame, config: ScreenConfig, destination: Destination
) -> Screening:
    """Screen every ticker in ``payloads`` using its latest valid response from each feed.

    Invalid responses are written to ``quarantine``. A ticker missing a valid quote, snapshot or
    earnings response is rejected with the missing feeds as reasons; the other feeds are optional.
    """
    responses = materialize(
        _get_latest_and_invalid_responses(payloads).sortWithinPartitions("feed"),
        "responses",
    )
    facts = materialize(
        build_facts(to_source_tables(responses), _find_missing_feeds(responses)),
        "facts",
    )
    screened = screen_facts(facts.where("lacking = ''"), config)
    missing_feed_rejects = facts.where("lacking <> ''").select(
        "ticker", F.col("lacking").alias("reasons")
    )
    screening = Screening(
        screened.results, screened.rejects.unionByName(missing_feed_rejects)
    )
    write_outputs(
        screening, config, destination, quarantine=get_invalid_responses(responses)
    )
    return screening


def _get_latest_and_invalid_responses(payloads: DataFrame) -> DataFrame:
    """Keep the latest valid response per ticker and feed, and all invalid ones, in one shuffle."""
    invalid_id = F.when(F.isnotnull("reason"), F.col("payload_id"))
    validated = validate_payloads(payloads).withColumn("unusable_id", invalid_id)
    return get_latest_per_key(
        validated, ["ticker", "feed", "unusable_id"], PAYLOAD_ORDER
    ).drop("unusable_id")


def _find_missing_feeds(validated: DataFrame) -> DataFrame:
    missing_flags = {
        f"no_{feed}": F.count_if((F.col("feed") == feed) & F.isnull("reason")) == 0
        for feed in REQUIRED_FEEDS
    }
    return validated.groupBy("ticker").agg(
        concat_true_names(missing_flags).alias("lacking")
    )
