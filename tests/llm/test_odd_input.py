"""Contract tests for all text operators: nulls, duplicates, empty tables and extra columns."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import BLANK_TEXTS, TextGenerator
from valuescreen.llm.decontamination import find_contamination
from valuescreen.llm.kneser_ney import train_trigram_model
from valuescreen.llm.language_id import identify_language, train_language_model
from valuescreen.llm.near_duplicates import near_duplicate_groups
from valuescreen.llm.quality import classify_quality
from valuescreen.llm.secret_scan import find_secrets
from valuescreen.llm.sentence_pieces import default_model_path, encode_pieces
from valuescreen.llm.substring_dedup import remove_repeated_passages
from valuescreen.llm.suffix_dedup import remove_repeated_bytes
from valuescreen.llm.toxicity import score_toxicity, train_toxicity
from valuescreen.session import create_local_dataframe

OPERATORS = {
    "n_tokens": lambda docs: encode_pieces(docs, default_model_path()),
    "n_shingles": near_duplicate_groups,
    "n_bytes": remove_repeated_bytes,
    "keep": lambda docs: classify_quality(docs, train_trigram_model(docs), passes=1),
    "score": lambda docs: score_toxicity(
        docs,
        train_toxicity(docs, docs.selectExpr("doc_id", "doc_id % 2 AS toxic", "text")),
    ),
    "kept_text": remove_repeated_passages,
    "secrets": find_secrets,
    "n_hit": lambda docs: find_contamination(
        docs, docs.withColumn("item_id", F.col("doc_id"))
    ),
    "lang_pred": lambda docs: identify_language(docs, train_language_model(docs)),
}
INTERNAL_COLUMN_NAMES = [
    "Computed",
    "joined",
    "key_doc_id",
    "version",
    "count",
    "node",
    "toxic",
    "a.b `c`",
]


@pytest.fixture(scope="module")
def docs(spark):
    text = TextGenerator(1).text(80)
    rows = [(1, text, "xx"), (1, text, "xx"), (1, "other", None), (None, text, "yy")]
    rows += [
        (None, None, None),
        (-(1 << 63), "w" * 300_000, ""),
        ((1 << 63) - 1, "\0 ﻿", "xx"),
    ]
    rows += [
        (doc_id, blank_text, "zz") for doc_id, blank_text in enumerate(BLANK_TEXTS, 2)
    ]
    # These bytes are deliberately invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT 9L, CAST(x'61FF20C3' AS string), 'xx'")
    df = create_local_dataframe(
        spark, "doc_id long, text string, lang string", rows
    ).union(invalid_utf8_df)
    return df.withColumns(
        {name: F.lit("mine") for name in (*INTERNAL_COLUMN_NAMES, *OPERATORS)}
    )


@pytest.mark.parametrize("result", OPERATORS)
def test_populates_result_for_every_row_and_preserves_other_columns(docs, result):
    rows = OPERATORS[result](docs).collect()
    assert sorted(str(row.doc_id) for row in rows) == sorted(
        str(row[0]) for row in docs.collect()
    )
    assert all(row[result] not in (None, "mine") for row in rows)
    assert len({repr(row) for row in rows if row.doc_id == 1}) == 2
    if result != "n_shingles":
        assert {row[name] for row in rows for name in INTERNAL_COLUMN_NAMES} == {"mine"}


@pytest.mark.parametrize("result", OPERATORS)
@pytest.mark.parametrize("rows", ["false", "text IS NULL"], ids=["no rows", "no text"])
def test_preserves_row_count_for_empty_table_or_all_null_text(docs, result, rows):
    assert (
        len(OPERATORS[result](docs.where(rows)).collect()) == docs.where(rows).count()
    )
