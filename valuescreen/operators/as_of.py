"""Point-in-time lookups, as of each row's own timestamp or a list of cutoff dates."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuescreen.functions.times import truncate_to_day
from valuescreen.operators.combining import union_all
from valuescreen.operators.ordered import OrderedGroups, agg_preceding
from valuescreen.operators.picking import get_max_per_key


class Observations(NamedTuple):
    """Rows whose ``values`` are available from ``known_at`` onwards; lookups take the maximum."""

    rows: DataFrame
    known_at: str
    values: Mapping[str, Column]


def join_as_of(
    df: DataFrame, key: str, order_by: Sequence[str], observations: Observations
) -> OrderedGroups:
    """Add to each row the maximum values observed for its key at or before its timestamp.

    ``order_by`` is the timestamp column followed by a tie-breaker. Rows and observations are
    unioned and ordered rather than joined, so the cost is linear even if a key is hot in both.
    """
    time_col = order_by[0]
    max_values = get_max_per_key(
        observations.rows, [key, observations.known_at], observations.values
    )
    # Observations have a null tie-breaker, so they sort before rows with the same timestamp.
    merged = union_all(
        [df, max_values.withColumnRenamed(observations.known_at, time_col)]
    )
    running_max = {name: agg_preceding(F.max, name) for name in observations.values}
    return (
        OrderedGroups.of(merged, [key], order_by)
        .with_running(**running_max)
        .where(F.isnotnull(order_by[-1]))
    )


def get_max_at_cutoffs(
    observations: Iterable[Observations], key: str, cutoffs: Sequence[date]
) -> DataFrame:
    """Return one row per key and ``as_of`` cutoff with the maximum values seen before that date.

    Each input is scanned once, regardless of the number of cutoffs. Rows are aggregated under the
    first cutoff after their date, and a window over the few resulting rows per key computes the
    running maximum. A key has no row for cutoffs before its first observation.
    """
    if not cutoffs:
        raise ValueError("at least one cutoff is needed")
    date_literals = [f"DATE '{cutoff.isoformat()}'" for cutoff in sorted(set(cutoffs))]
    first_cutoff = F.coalesce(
        *(F.expr(f"if(_known_on < {day}, {day}, NULL)") for day in date_literals)
    )
    updates = union_all(
        get_max_per_key(
            df.withColumn("_known_on", truncate_to_day(known_at))
            .where(f"_known_on < {date_literals[-1]}")
            .withColumn("_from", first_cutoff),
            [key, "_from"],
            values,
        )
        for df, known_at, values in observations
    )
    value_columns = [name for name in updates.columns if name not in (key, "_from")]
    window = Window.partitionBy(key).orderBy("_from")
    intervals = updates.select(
        key,
        "_from",
        F.lead("_from").over(window).alias("_until"),
        *(F.max(name).over(window).alias(name) for name in value_columns),
    )
    return (
        intervals.withColumn("as_of", F.explode(F.array(*map(F.expr, date_literals))))
        .where("as_of >= _from AND (_until IS NULL OR as_of < _until)")
        .select(key, "as_of", *value_columns)
    )
