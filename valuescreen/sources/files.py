"""Read and write input tables as directories of JSON Lines or CSV files.

Every record is one line, so large files are splittable and a corrupt record affects no others.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from valuescreen.functions.text import concat_true_names
from valuescreen.schemas import TABLE_SCHEMAS, STRING
from valuescreen.workspace import materialize

FILE_FORMATS = {
    "screen_requests": "json",
    "stock_quotes": "json",
    "screener_snapshots": "json",
    "statement_cells": "csv",
    "corporate_actions": "csv",
    "annual_earnings": "json",
}

_CORRUPT_RECORD_COLUMN = "_unreadable"

# Escape sequences for line breaks in CSV string fields, and for the escape character itself.
_CSV_ESCAPES = (("␛", "␛e"), ("\n", "␛n"), ("\r", "␛r"))

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_WRITE_OPTIONS = {
    "json": _TIMESTAMP_OPTIONS,
    "csv": {**_CSV_DIALECT, **_TIMESTAMP_OPTIONS},
}
_READ_OPTIONS = {
    "json": {"allowNonNumericNumbers": False},
    # In CSV, a null is an empty field and an empty string is "". Spark reads both as null by
    # default, so ``nullValue`` is set to a sentinel that never appears in the data.
    "csv": {**_CSV_DIALECT, "enforceSchema": False, "nullValue": "\0null\0"},
}


class LoadedFiles(NamedTuple):
    """A directory's valid records, and its rejected records with their file, text and reason."""

    records: DataFrame
    unreadable: DataFrame


def write_files(df: DataFrame, name: str, folder: str) -> None:
    """Export an input table losslessly to a new directory in its configured file format."""
    file_format = FILE_FORMATS[name]
    output_df = df.select(*TABLE_SCHEMAS[name].names)
    if file_format == "csv":
        output_df = _replace_in_string_columns(output_df, _CSV_ESCAPES)
    output_df.write.format(file_format).options(**_WRITE_OPTIONS[file_format]).save(
        folder
    )


def load_files(spark: SparkSession, name: str, folder: str) -> LoadedFiles:
    """Parse a directory with the table's declared schema, quarantining invalid records.

    The job fails if a CSV header does not list the table's columns in order. The parsed rows are
    materialized once, which avoids parsing twice and keeps corrupt record detection independent
    of the columns that a downstream job selects.
    """
    schema = TABLE_SCHEMAS[name]
    file_format = FILE_FORMATS[name]
    parsed_df = (
        spark.read.format(file_format)
        .schema(
            StructType([*schema.fields, StructField(_CORRUPT_RECORD_COLUMN, STRING)])
        )
        .options(
            mode="PERMISSIVE",
            columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
            **_READ_OPTIONS[file_format]
        )
        .load(folder)
    )
    missing_fields = concat_true_names(
        {field.name: F.isnull(field.name) for field in schema if not field.nullable}
    )
    reason = F.when(F.isnotnull(_CORRUPT_RECORD_COLUMN), "malformed").when(
        missing_fields != "", F.concat(F.lit("missing "), missing_fields)
    )
    flagged_df = materialize(
        parsed_df.withColumns({"reason": reason, "file": F.col("_metadata.file_path")}),
        name,
    )
    valid_df = flagged_df.where("reason IS NULL").select(*schema.names)
    if file_format == "csv":
        valid_df = _replace_in_string_columns(
            valid_df, [pair[::-1] for pair in reversed(_CSV_ESCAPES)]
        )
    return LoadedFiles(
        records=valid_df,
        unreadable=flagged_df.where("reason IS NOT NULL").select(
            F.lit(name).alias("source"),
            "file",
            F.coalesce(
                _CORRUPT_RECORD_COLUMN, F.to_json(F.struct(*schema.names))
            ).alias("record"),
            "reason",
        ),
    )


def _replace_in_string_columns(
    df: DataFrame, replacements: Sequence[tuple[str, str]]
) -> DataFrame:
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    for old, new in replacements:
        df = df.withColumns(
            {name: F.replace(name, F.lit(old), F.lit(new)) for name in string_columns}
        )
    return df
