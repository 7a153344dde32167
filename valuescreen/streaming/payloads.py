"""Streaming jobs that consume raw provider responses."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuescreen.config import ScreenConfig, utc_now
from valuescreen.functions.times import MICROS_PER_SECOND, micros_between, time_bucket
from valuescreen.plans.payloads import REQUIRED_FEEDS
from valuescreen.schemas import PAYLOAD_ORDER
from valuescreen.screen.assessment import screen_facts
from valuescreen.screen.facts import build_facts
from valuescreen.sinks.batch_table import KeyedTable
from valuescreen.sources.payloads import (
    FEEDS,
    to_source_tables,
    validate_payloads,
    get_invalid_responses,
)
from valuescreen.streaming.job import UpsertJob
from valuescreen.workspace import materialize


class LiveScreenJob(UpsertJob):
    """Incrementally updates screening results and writes invalid responses to ``quarantine``.

    The state holds the latest valid response per ticker and feed. Each micro-batch screens only the
    affected tickers, using that state alone. A ticker is included once all required feeds arrive.
    """

    name = "results"
    keys = ("ticker",)

    def __init__(self, spark: SparkSession, job_dir: str, config: ScreenConfig) -> None:
        super().__init__(spark, job_dir)
        self.config = config

    def open_tables(self) -> None:
        super().open_tables()
        self.quarantine = KeyedTable(
            self.spark, f"{self.folder}/quarantine", ["payload_id"]
        )

    def changes(self, raw_df: DataFrame) -> DataFrame:
        # Each invalid response gets its own grouping key, so it cannot overwrite another response.
        validated_df = validate_payloads(raw_df).selectExpr(
            "*",
            "if(reason IS NULL, NULL, payload_id) AS unusable_id",
            "if(reason IS NULL, feed, 'unusable') AS role",
        )
        response = F.struct(
            *PAYLOAD_ORDER, "feed", "payload", "reason", "missing_keys", "content"
        )
        roles = (*FEEDS, "unusable")
        latest_per_role = (
            F.max_by(
                response, F.when(F.col("role") == role, F.struct(*PAYLOAD_ORDER))
            ).alias(role)
            for role in roles
        )
        has_required_feeds = " AND ".join(
            f"{feed} IS NOT NULL" for feed in REQUIRED_FEEDS
        )
        return (
            validated_df.groupBy("ticker", "unusable_id")
            .agg(*latest_per_role)
            .where(f"unusable IS NOT NULL OR {has_required_feeds}")
            .select("ticker", F.inline(F.array_compact(F.array(*roles))))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Each feed is read separately, so materialize to run the upstream stateful query only once.
        responses_df = materialize(batch_df, "responses")
        self.quarantine.upsert(batch_id, get_invalid_responses(responses_df))
        config = replace(self.config, run_at=utc_now())
        results_df, rejects_df = screen_facts(
            build_facts(to_source_tables(responses_df)), config
        )
        # Valid responses pass the standard checks, so a ticker can only be deleted in strict mode.
        self.table.upsert(
            batch_id, results_df, deletions=rejects_df if config.strict else None
        )


class FeedHealthJob(UpsertJob):
    """Tracks each feed's invalid response rate over sliding windows."""

    name = "feed_health"
    keys = ("feed", "window_start")

    window_length = "6 hours"
    window_step = "1 hour"

    def changes(self, raw_df: DataFrame) -> DataFrame:
        window = F.window("fetched_at", self.window_length, self.window_step)
        return (
            _flag_bad_responses(raw_df)
            .groupBy("feed", window)
            .agg(
                F.count("*").alias("payload_count"),
                F.count_if("is_bad").alias("bad_count"),
            )
            .selectExpr(
                "feed",
                "window.start AS window_start",
                "payload_count",
                "bad_count",
                "bad_count / payload_count AS bad_share",
            )
        )


class FetchSessionsJob(UpsertJob):
    """Sessionizes responses by ticker and flags sessions with valid responses from all six feeds.

    Session windows cannot be updated without a watermark. Instead, each micro-batch aggregates its
    responses into time buckets as wide as the session gap, so no bucket spans two sessions, and
    merges them with adjacent stored sessions. A late response can therefore merge two sessions.
    """

    name = "fetch_rounds"
    keys = ("ticker", "started_at")

    max_pause_seconds = 30 * 60

    def changes(self, raw_df: DataFrame) -> DataFrame:
        return _flag_bad_responses(raw_df)

    def read(self) -> DataFrame:
        sessions_df = (
            super().read().withColumn("usable_feeds", F.bit_count("feed_bits"))
        )
        return sessions_df.drop("feed_bits").withColumn(
            "is_complete", sessions_df.usable_feeds == len(FEEDS)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        buckets_df = materialize(self._slots(batch_df), "slots")
        intervals_df = buckets_df.withColumn("is_new", F.lit(True))
        if self.table.batches():
            existing_df = materialize(self.bursts_near(buckets_df), "bursts")
            intervals_df = intervals_df.unionByName(
                existing_df.withColumn("is_new", F.lit(False))
            )
        sessionized_df = self._with_burst_start(intervals_df)
        sessions_df = (
            sessionized_df.groupBy("ticker", F.col("burst_start").alias("started_at"))
            .agg(
                F.max("ended_at").alias("ended_at"),
                F.sum("payload_count").alias("payload_count"),
                F.bit_or("feed_bits").alias("feed_bits"),
                F.bool_or("is_new").alias("has_grown"),
            )
            .where("has_grown")
            .drop("has_grown")
        )
        superseded_df = sessionized_df.where("NOT is_new AND started_at > burst_start")
        self.table.upsert(batch_id, sessions_df, deletions=superseded_df)

    def bursts_near(self, buckets_df: DataFrame) -> DataFrame:
        """Return the stored sessions within the session gap of a new bucket for the same ticker."""
        max_gap = F.expr(f"INTERVAL {self.max_pause_seconds} SECONDS")
        bounds_df = buckets_df.select(
            F.col("ticker").alias("touched"),
            (F.col("started_at") - max_gap).alias("earliest"),
            (F.col("ended_at") + max_gap).alias("latest"),
        )
        join_condition = F.expr(
            "ticker = touched AND ended_at >= earliest AND started_at <= latest"
        )
        return self.table.read().join(bounds_df, join_condition, "left_semi")

    def _slots(self, flagged_df: DataFrame) -> DataFrame:
        """Aggregate by ticker and time bucket, with a bitmask of the feeds with valid responses."""
        bucket = time_bucket(F.col("fetched_at"), self.max_pause_seconds).alias("slot")
        feed_bit = F.coalesce(
            *(F.when(F.col("feed") == feed, 1 << bit) for bit, feed in enumerate(FEEDS))
        )
        buckets_df = flagged_df.groupBy("ticker", bucket).agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            F.count("*").alias("payload_count"),
            F.bit_or(F.when(F.col("is_bad"), 0).otherwise(feed_bit)).alias("feed_bits"),
        )
        return buckets_df.drop("slot")

    def _with_burst_start(self, intervals_df: DataFrame) -> DataFrame:
        ticker_window = Window.partitionBy("ticker").orderBy("started_at")
        preceding_window = ticker_window.rowsBetween(Window.unboundedPreceding, -1)
        gap_micros = micros_between(
            F.max("ended_at").over(preceding_window), F.col("started_at")
        )
        is_same_session = gap_micros <= self.max_pause_seconds * MICROS_PER_SECOND
        session_start = F.when(is_same_session, None).otherwise(F.col("started_at"))
        marked_df = intervals_df.withColumn("burst_start", session_start)
        return marked_df.withColumn(
            "burst_start", F.max("burst_start").over(ticker_window)
        )


def _flag_bad_responses(raw_df: DataFrame) -> DataFrame:
    """Deduplicate responses, replacing the payload with ``is_bad`` to keep the shuffle small."""
    is_bad = F.isnotnull("reason").alias("is_bad")
    flagged_df = validate_payloads(raw_df).select(
        "payload_id", "ticker", "feed", "fetched_at", is_bad
    )
    return flagged_df.dropDuplicates(["payload_id"])
