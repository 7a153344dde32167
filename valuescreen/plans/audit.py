"""Audit the source tables for data quality issues that a screening run silently ignores."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuescreen.functions.numbers import nan_to_null
from valuescreen.functions.text import (
    leading_year,
    concat_true_names,
    parse_displayed_number,
    parse_displayed_percent,
    parse_number,
)
from valuescreen.operators.combining import salted_join, union_all
from valuescreen.plans.delivery import Destination
from valuescreen.schemas import CELL_KEY, SNAPSHOT_FIELDS
from valuescreen.screen.facts import LINE_ITEMS
from valuescreen.screen.validation import REQUIRED_QUOTE_FIELDS
from valuescreen.session import run_concurrently
from valuescreen.sources.tables import SOURCE_TABLES, Sources
from valuescreen.workspace import materialize

QUALITY_ISSUES = ("conflicting", "incomplete", "invalid")


class _Expectation(NamedTuple):
    """A table's unique key, its required columns, and the condition that marks a row invalid."""

    identity: Sequence[str]
    required: Sequence[str]
    invalid: Column


def audit(sources: Sources, destination: Destination) -> DataFrame:
    """Write row, duplicate and ``QUALITY_ISSUES`` counts per source and ticker to ``audit``.

    Issues are counted over distinct rows, treating NaN as null. A row is conflicting if a different
    row has the same unique key, incomplete if a value required by the screen is null, and invalid
    if a value is unparseable or out of range. Each source's failing rows are written to
    ``flawed_<source>``, with their ``reasons`` and their number of ``copies``.
    """
    expectations = _build_expectations()
    jobs = [
        partial(_audit_table, name, df, expectations[name], destination)
        for name, df in zip(SOURCE_TABLES, sources)
    ]
    return destination.write(
        "audit", union_all(run_concurrently(sources.quotes.sparkSession, jobs))
    )


def _build_expectations() -> dict[str, _Expectation]:
    def is_unparseable(col_name: str, parser) -> Column:
        return F.isnotnull(col_name) & parser(F.col(col_name)).isNull()

    fetch_key = ("ticker", "fetched_at")
    return {
        "stock_quotes": _Expectation(
            fetch_key, REQUIRED_QUOTE_FIELDS, F.col("current_price") <= 0
        ),
        "screener_snapshots": _Expectation(
            fetch_key,
            SNAPSHOT_FIELDS,
            is_unparseable("eps_past_5y", parse_displayed_percent)
            | is_unparseable("lt_debt_eq", parse_displayed_number),
        ),
        "statement_cells": _Expectation(
            (*CELL_KEY, "fetched_at"),
            ("amount",),
            ~F.col("statement_kind").isin(*LINE_ITEMS),
        ),
        "corporate_actions": _Expectation(
            (), ("dividend", "split_ratio"), F.expr("dividend < 0 OR split_ratio < 0")
        ),
        "annual_earnings": _Expectation(
            (*fetch_key, "fiscal_date_ending"),
            ("fiscal_date_ending", "reported_eps"),
            is_unparseable("fiscal_date_ending", leading_year)
            | is_unparseable("reported_eps", parse_number),
        ),
    }


def _audit_table(
    name: str, rows: DataFrame, expected: _Expectation, destination: Destination
) -> DataFrame:
    normalized_cols = {
        column: nan_to_null(column)
        for column, dtype in rows.dtypes
        if dtype == "double"
    }
    distinct_df = (
        rows.withColumns(normalized_cols)
        .groupBy(*rows.columns)
        .agg(F.count("*").alias("copies"))
    )
    flagged_df = _flag_conflicts(
        materialize(distinct_df, name), expected.identity
    ).withColumns(
        {
            "incomplete": F.expr(
                " OR ".join(f"{column} IS NULL" for column in expected.required)
            ),
            "invalid": expected.invalid,
        }
    )
    reasons = concat_true_names(
        {issue: F.col(issue) for issue in QUALITY_ISSUES}
    ).alias("reasons")
    failed_df = flagged_df.select(*distinct_df.columns, reasons).where("reasons <> ''")
    destination.write(f"flawed_{name}", failed_df)
    return flagged_df.groupBy(F.lit(name).alias("source"), "ticker").agg(
        F.sum("copies").alias("row_count"),
        F.sum(F.col("copies") - 1).alias("repeated"),
        *(F.count_if(issue).alias(issue) for issue in QUALITY_ISSUES),
    )


def _flag_conflicts(distinct_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flag rows that share a key. Wrapping the key in a struct makes the join null-safe."""
    if not keys:
        return distinct_df.withColumn("conflicting", F.lit(False))
    keyed_df = distinct_df.withColumn("identity", F.struct(*keys))
    conflicts_df = keyed_df.groupBy("identity").agg(
        (F.count("*") > 1).alias("conflicting")
    )
    conflicts_df = materialize(conflicts_df.where("conflicting"), "conflicts")
    return salted_join(
        keyed_df, conflicts_df, ["identity"], distinct_df.columns, "left"
    )
