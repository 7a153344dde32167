"""Streaming jobs that archive and aggregate the quote feed."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from valuescreen.analytics.quotes import get_latest_quotes, filter_priced_quotes
from valuescreen.functions.times import (
    MICROS_PER_SECOND,
    truncate_to_day,
    micros_between,
    truncate_to_month,
    time_bucket,
)
from valuescreen.schemas import (
    DATE,
    QUOTE_FIELDS,
    QUOTE_ORDER,
    SNAPSHOT_FIELDS,
    TABLE_SCHEMAS,
    STRING,
)
from valuescreen.screen.validation import missing_quote_fields
from valuescreen.streaming.job import StreamJob, UpsertJob


class QuoteArchiveJob(StreamJob):
    """Writes each quote exactly once, partitioned by month.

    Complete quotes go to the partition ``quotes/stored_in=archive``. Incomplete quotes go to
    ``quotes/stored_in=rejects`` with the missing fields in ``reasons``. One sink commits both.
    """

    def writer(self, quotes_df: DataFrame) -> DataStreamWriter:
        # Late quotes span many months. Salting each month across a fraction of the cores limits
        # small files without sending the whole current month through a single task.
        num_salts = math.ceil(self.spark.sparkContext.defaultParallelism / 4)
        partitioned_df = (
            quotes_df.dropDuplicates(["quote_id"])
            .withColumn("reasons", F.nullif(missing_quote_fields(), F.lit("")))
            .withColumn(
                "stored_in", F.when(F.isnull("reasons"), "archive").otherwise("rejects")
            )
            .withColumn("month", truncate_to_month("fetched_at"))
            .repartition("stored_in", "month", F.pmod(F.hash("quote_id"), num_salts))
        )
        writer = partitioned_df.writeStream.format("parquet").partitionBy(
            "stored_in", "month"
        )
        return writer.option("path", f"{self.folder}/quotes")

    def read(self) -> DataFrame:
        schema = StructType(list(TABLE_SCHEMAS["stock_quotes"]))
        schema.add("reasons", STRING).add("stored_in", STRING).add("month", DATE)
        return self.spark.read.schema(schema).parquet(f"{self.folder}/quotes")


class LatestQuotesJob(UpsertJob):
    """Maintains the latest full quote per ticker. Older quotes that arrive late have no effect."""

    name = "latest_quotes"
    keys = ("ticker",)

    def changes(self, quotes_df: DataFrame) -> DataFrame:
        return get_latest_quotes(quotes_df, *QUOTE_FIELDS)


class DailyBarsJob(UpsertJob):
    """Maintains daily OHLC bars per ticker, updating them when late quotes arrive."""

    name = "daily_bars"
    keys = ("ticker", "quote_day")

    def changes(self, quotes_df: DataFrame) -> DataFrame:
        sort_key = F.struct(*QUOTE_ORDER)
        return (
            filter_priced_quotes(quotes_df)
            .select("ticker", *QUOTE_ORDER, "current_price")
            .dropDuplicates(["quote_id"])
            .groupBy("ticker", truncate_to_day("fetched_at").alias("quote_day"))
            .agg(
                F.min_by("current_price", sort_key).alias("open_price"),
                F.max("current_price").alias("high_price"),
                F.min("current_price").alias("low_price"),
                F.max_by("current_price", sort_key).alias("close_price"),
                F.count("*").alias("quote_count"),
            )
        )


class QuoteSnapshotJoinJob(StreamJob):
    """Joins each quote to its ticker's snapshots fetched up to ``max_lag_seconds`` later.

    The join key is ticker and time bucket rather than ticker alone. This reduces skew from heavily
    polled tickers and compares each row only with rows that are close in time.
    """

    max_lag_seconds = 300

    def writer(self, quotes_df: DataFrame, snapshots_df: DataFrame) -> DataStreamWriter:
        bucket = time_bucket(F.col("fetched_at"), self.max_lag_seconds)
        bucketed_quotes_df = quotes_df.select(
            "quote_id",
            "ticker",
            bucket.alias("slot"),
            F.col("fetched_at").alias("quoted_at"),
            "current_price",
            "debt_to_equity",
        ).dropDuplicates(["quote_id"])
        bucketed_snapshots_df = snapshots_df.dropDuplicates(["snapshot_id"]).withColumn(
            "slot", F.explode(F.array(bucket, bucket - 1))
        )
        joined_df = (
            bucketed_quotes_df.join(bucketed_snapshots_df, ["ticker", "slot"])
            .select(
                "quote_id",
                "snapshot_id",
                "ticker",
                micros_between(F.col("quoted_at"), F.col("fetched_at")).alias(
                    "lag_micros"
                ),
                "current_price",
                "debt_to_equity",
                *SNAPSHOT_FIELDS,
            )
            .where(
                F.col("lag_micros").between(0, self.max_lag_seconds * MICROS_PER_SECOND)
            )
        )
        return joined_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/pairs"
        )

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/pairs")
