"""Evaluate a small list of parameter sets in a single pass over the data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ParamSets = Sequence[Mapping[str, float]]


def explode_param_sets(df: DataFrame, param_sets: ParamSets) -> DataFrame:
    """Replicate each row per ``setting_no``. Aggregate directly after to avoid shuffling the copies."""
    return df.withColumn(
        "setting_no", F.explode(F.sequence(F.lit(0), F.lit(len(param_sets) - 1)))
    )


def get_param_columns(param_sets: ParamSets) -> dict[str, Column]:
    """Return a column per parameter that looks up its value by the row's ``setting_no``."""

    def build_param_column(name: str) -> Column:
        # A single string literal, which Spark constant-folds to an array, keeps the query plan small.
        values = F.lit(",".join(repr(float(params[name])) for params in param_sets))
        return F.get(F.split(values, ",").cast("array<double>"), "setting_no")

    return {name: build_param_column(name) for name in param_sets[0]}
