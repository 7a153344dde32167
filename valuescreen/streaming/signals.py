"""Streaming jobs that detect price signals in the quote feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuescreen.analytics.quotes import deduplicate_quotes, filter_priced_quotes
from valuescreen.config import Limits
from valuescreen.functions.times import truncate_to_day
from valuescreen.operators.combining import salted_join
from valuescreen.operators.ordered import OrderedGroups, agg_preceding
from valuescreen.operators.picking import get_earliest_per_key
from valuescreen.schemas import QUOTE_ORDER
from valuescreen.session import run_concurrently
from valuescreen.sinks.batch_table import BatchTable, KeyedTable
from valuescreen.streaming.job import UpsertJob
from valuescreen.workspace import materialize


class EntryAlertsJob(UpsertJob):
    """Maintains one alert per ticker and day: the first quote at or below the entry price.

    ``fix_entry_prices`` persists the entry prices with the job, so they do not change on restart.
    An earlier qualifying quote that arrives late replaces that day's alert.
    """

    name = "alerts"
    keys = ("ticker", "alert_day")

    def open_tables(self) -> None:
        super().open_tables()
        self.entry_prices = BatchTable(self.spark, f"{self.folder}/entry_prices")

    def fix_entry_prices(self, results_df: DataFrame) -> None:
        """Persist the positive entry prices from screening results, unless already initialized."""
        entry_prices_df = results_df.select("ticker", "max_entry_price").where(
            "max_entry_price > 0"
        )
        self.entry_prices.replace(0, entry_prices_df)

    def changes(self, quotes_df: DataFrame) -> DataFrame:
        return filter_priced_quotes(quotes_df).select(
            "ticker", *QUOTE_ORDER, "current_price"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        quotes_df = deduplicate_quotes(batch_df, "current_price")
        candidates_df = (
            salted_join(
                quotes_df, self.entry_prices.read(), ["ticker"], spread_by=["quote_id"]
            )
            .where("current_price <= max_entry_price")
            .withColumn("alert_day", truncate_to_day("fetched_at"))
        )
        alerts_df = get_earliest_per_key(candidates_df, self.keys, QUOTE_ORDER)
        if self.table.batches():
            sort_key = F.struct(*QUOTE_ORDER)
            day_filter = _build_day_filter(
                "alert_day", batch_df.select(truncate_to_day("fetched_at"))
            )
            existing_df = (
                self.table.read()
                .where(day_filter)
                .select(*self.keys, sort_key.alias("raised"))
            )
            joined_df = alerts_df.join(existing_df, list(self.keys), "left")
            alerts_df = joined_df.where(
                F.isnull("raised") | (sort_key < F.col("raised"))
            ).drop("raised")
        self.table.upsert(batch_id, alerts_df)


class PeCrossingsJob(UpsertJob):
    """Maintains a row for each quote at which a ticker's P/E crosses the ``max_pe`` threshold.

    A late quote can fall between any two others, adding or retracting a crossing. The job therefore
    keeps a log of all ratios, sorted by day, and a calendar of each ticker's quoted days. Each
    micro-batch reads only a ticker's affected days and the adjacent quoted days from the log.
    Once the log has ``compact_after`` segments, it is compacted: deduplicated and rewritten sorted.
    """

    name = "crossings"
    keys = ("day", "quote_id")

    compact_after = 32

    def __init__(
        self, spark: SparkSession, job_dir: str, limits: Limits = Limits()
    ) -> None:
        super().__init__(spark, job_dir)
        self.max_pe = limits.max_pe

    def open_tables(self) -> None:
        super().open_tables()
        self.ratios = BatchTable(self.spark, f"{self.folder}/ratios")
        self.calendars = KeyedTable(self.spark, f"{self.folder}/calendars", ["ticker"])

    def changes(self, quotes_df: DataFrame) -> DataFrame:
        pe = F.try_divide("current_price", "trailing_eps").alias("pe")
        day = truncate_to_day("fetched_at").alias("day")
        return (
            filter_priced_quotes(quotes_df)
            .where("trailing_eps <> 0")
            .select("ticker", day, *QUOTE_ORDER, pe)
        )

    def read(self) -> DataFrame:
        return super().read().drop("day")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            [
                lambda: self._log(batch_df, batch_id),
                lambda: self.calendars.upsert(
                    batch_id, self._extended_calendars(batch_df)
                ),
            ],
        )
        days_df = materialize(
            _get_affected_and_adjacent_days(self.calendars.read_batch(batch_id)), "days"
        )
        day_filter = _build_day_filter("day", days_df.select("day"))
        ratios_df = (
            self.ratios.read()
            .where(day_filter)
            .join(days_df, ["ticker", "day"])
            .distinct()
        )
        evaluated_df = (
            OrderedGroups.of(ratios_df, ["ticker"], QUOTE_ORDER)
            .with_running(
                previous=agg_preceding(
                    F.max, F.struct(*QUOTE_ORDER, "pe", "is_touched")
                )
            )
            .rows.where("previous IS NOT NULL AND (is_touched OR previous.is_touched)")
            .withColumns(
                {
                    "previous_pe": F.col("previous.pe"),
                    "passes": F.col("pe") < self.max_pe,
                }
            )
            .select(
                "day", "quote_id", "ticker", "fetched_at", "previous_pe", "pe", "passes"
            )
        )
        is_crossing = F.col("passes") != (F.col("previous_pe") < self.max_pe)
        retracted_df = None
        if self.table.batches():
            existing_df = self.table.read().where(day_filter)
            retracted_df = evaluated_df.where(~is_crossing).join(
                existing_df, list(self.keys), "left_semi"
            )
        self.table.upsert(
            batch_id, evaluated_df.where(is_crossing), deletions=retracted_df
        )

    def _log(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.ratios.pieces() < self.compact_after:
            self.ratios.append(batch_id, batch_df.sortWithinPartitions("day", "ticker"))
        else:
            compacted_df = self.ratios.read().unionByName(batch_df).distinct()
            self.ratios.replace(
                batch_id, compacted_df.orderBy("day", "ticker", "quote_id")
            )

    def _extended_calendars(self, batch_df: DataFrame) -> DataFrame:
        """Return each batch ticker's affected days (``touched``) and all its quoted ``days``."""
        calendars_df = batch_df.groupBy("ticker").agg(
            F.collect_set("day").alias("touched")
        )
        days = F.col("touched")
        if self.calendars.batches():
            calendars_df = calendars_df.join(
                self.calendars.read().drop("touched"), "ticker", "left"
            )
            days = F.array_union(days, F.coalesce("days", days))
        return calendars_df.withColumn("days", F.sort_array(days))


def _get_affected_and_adjacent_days(calendars_df: DataFrame) -> DataFrame:
    day_flags_sql = """transform(days, (day, at) -> struct(
        day,
        array_contains(touched, day) AS is_touched,
        array_contains(touched, get(days, at - 1))
            OR array_contains(touched, get(days, at + 1)) AS is_adjacent))"""
    days_df = calendars_df.select("ticker", F.inline(F.expr(day_flags_sql)))
    return days_df.where("is_touched OR is_adjacent").drop("is_adjacent")


def _build_day_filter(col_name: str, days_df: DataFrame) -> Column:
    """Build an IN filter for Parquet pushdown. The number of calendar days bounds its size."""
    literals = [f"DATE '{day.isoformat()}'" for (day,) in days_df.distinct().collect()]
    return (
        F.expr(f"{col_name} IN ({', '.join(literals)})") if literals else F.lit(False)
    )
