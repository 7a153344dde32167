"""Process a log of requests in one batch, each with its own tickers and year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuescreen.config import ScreenConfig
from valuescreen.functions.times import timestamp_ntz_literal
from valuescreen.operators.combining import salted_join, union_all
from valuescreen.plans.delivery import Destination, enforce_reject_policy
from valuescreen.schemas import RESULT_SCHEMA
from valuescreen.screen.assessment import build_rejects, score_facts, with_run_timestamp
from valuescreen.screen.facts import build_facts
from valuescreen.sources.requests import explode_tickers, with_parsed_year
from valuescreen.sources.tables import Sources
from valuescreen.workspace import materialize


def serve_requests(
    requests: DataFrame,
    sources: Sources,
    config: ScreenConfig,
    destination: Destination,
) -> DataFrame:
    """Return one ``scored`` or ``rejected`` row per ticker for each request with a valid year.

    Each request's year overrides the year in ``config``. The sources are read once, and a ticker is
    scored once per year regardless of how many requests include it. Scored rows are written to
    ``request_history`` and read back by run timestamp. Requests without a valid year are written to
    ``invalid_requests``.
    """
    parsed_requests = with_parsed_year(requests)
    invalid_requests = (
        parsed_requests.where("year IS NULL")
        .drop("year")
        .withColumn("reason", F.lit("invalid_year"))
    )
    requested_tickers = explode_tickers(
        parsed_requests.where("year IS NOT NULL").withColumn(
            "screen_year", F.col("year")
        ),
        "request_id",
        "screen_year",
    )
    years_by_ticker = requested_tickers.groupBy("ticker").agg(
        F.collect_set("screen_year").alias("years")
    )
    facts = materialize(build_facts(sources, years_by_ticker), "facts")
    rejects = build_rejects(facts, config.strict)
    enforce_reject_policy(rejects, config)

    yearly_facts = facts.withColumn("screen_year", F.explode("years"))
    scores = score_facts(yearly_facts, config, F.col("screen_year")).select(
        "screen_year", *RESULT_SCHEMA.names
    )
    request_scores = salted_join(
        requested_tickers, scores, ["ticker", "screen_year"], ["request_id"]
    )
    written_tables = destination.write_all(
        {
            "request_history": request_scores.select(
                "request_id", "screen_year", *RESULT_SCHEMA.names
            ),
            "invalid_requests": invalid_requests,
            "rejects": with_run_timestamp(rejects, config),
        }
    )
    scored_df = written_tables["request_history"].where(
        F.col("last_update") == timestamp_ntz_literal(config.run_at)
    )
    rejected_df = requested_tickers.join(rejects, "ticker", "left_semi").withColumn(
        "status", F.lit("rejected")
    )
    return union_all([scored_df.withColumn("status", F.lit("scored")), rejected_df])
