"""Tests for reports on the sample tables against SQL, brute-force results or held-out labels."""

import hashlib
import re

import duckdb
import pandas as pd
import pytest

from tests.compare import assert_same_rows
from tests.llm import brute_force
from valuescreen.llm import queries, statements
from valuescreen.llm.__main__ import main
from valuescreen.llm.frames import held_out


def table(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def load_held_out_with_truth(report_df, data_dir: str, table_name: str) -> pd.DataFrame:
    """Join a report's held-out rows to the ground-truth table on doc_id."""
    return (
        report_df.where(held_out())
        .toArrow()
        .to_pandas()
        .merge(table(data_dir, table_name), on="doc_id")
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicates, statements.NEAR_DUPLICATES_SQL),
        (queries.repeated_passages, statements.REPEATED_PASSAGES_SQL),
        (queries.contamination, statements.CONTAMINATION_SQL),
    ],
    ids=["near_duplicates", "repeated_passages", "contamination"],
)
def test_report_matches_reference_sql(spark, medium, query, sql):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(f"{medium}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(sql)
        report_df = query(spark, medium)
        assert report_df.columns == expected.columns
        assert_same_rows(report_df.collect(), expected.fetchall())


def test_repeated_bytes_report_matches_brute_force(spark, small):
    texts = table(small, "documents").set_index("doc_id").text.to_dict()
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (n_bytes, spans, kept_bytes) in brute_force.repeated_bytes(
            texts, 200, False
        ).items()
    ]
    assert_same_rows(queries.repeated_bytes(spark, small).collect(), expected)


def test_secrets_report_has_consistent_spans_counts_and_hashes(spark, medium):
    texts = table(medium, "documents").set_index("doc_id").text
    rows = queries.secrets(spark, medium).collect()
    assert len(rows) == len(texts) and any(row.n_assign for row in rows)
    for row in rows:
        hex_matches = re.finditer("[0-9a-f]{32,}", texts[row.doc_id])
        assert re.findall(r"hex:[\d:]+", row.spans) == [
            f"hex:{m.start()}:{m.end()}" for m in hex_matches
        ]
        pattern_spans = re.findall(r"(?:assign|access|hex):[\d:]+", row.spans)
        assert len(pattern_spans) == row.n_assign + row.n_access + row.n_hex
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        )


def test_cli_writes_tokens_that_round_trip(spark, small, tmp_path):
    main(["sentence_pieces", "--data", small, "--output", f"{tmp_path}/tokens"])
    rows = spark.read.parquet(f"{tmp_path}/tokens").collect()
    assert len(rows) == len(table(small, "documents"))
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in rows)


def test_sentencepiece_parity_is_checked_for_every_document(spark, small):
    rows = queries.sentence_pieces(spark, small).collect()
    assert [row.parity for row in rows] == [True] * len(table(small, "documents"))


def test_quality_filter_keeps_high_quality_and_drops_low_quality(spark, large):
    keep_rate = (
        load_held_out_with_truth(queries.quality(spark, large), large, "labels")
        .groupby("quality")
        .keep.mean()
    )
    assert keep_rate[1] > 0.95 and keep_rate[0] < 0.5


def test_toxicity_predictions_match_held_out_labels(spark, large):
    held_out_pdf = load_held_out_with_truth(
        queries.toxicity(spark, large), large, "labels"
    )
    positive_rate = held_out_pdf.groupby("toxic").predicted.mean()
    assert (
        held_out_pdf.held_out.all()
        and positive_rate[1] > 0.9
        and positive_rate[0] < 0.005
    )


def test_language_detection_accuracy_on_held_out_documents(spark, medium):
    held_out_pdf = load_held_out_with_truth(
        queries.languages(spark, medium), medium, "documents"
    )
    assert (held_out_pdf.lang_pred == held_out_pdf.lang).mean() > 0.97


def test_language_detection_excludes_held_out_documents_from_training(spark, tmp_path):
    docs_df = spark.range(40).selectExpr("id AS doc_id", "'word' AS text")
    docs_df = docs_df.withColumn("lang", held_out().cast("string"))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert {
        row.lang_pred for row in queries.languages(spark, str(tmp_path)).collect()
    } == {"false"}


def test_nearest_neighbours_meet_recall_target(spark, large):
    vectors = (
        table(large, "embeddings").set_index("vec_id").embedding.map(list).to_dict()
    )
    expected = brute_force.find_nearest_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    rows = queries.nearest_neighbours(spark, large).collect()
    scores = {(row.query_id, row.vec_id): row.score for row in rows}
    hits = [
        scores.get((query_id, vec_id)) == pytest.approx(distance, 1e-12)
        for query_id, _, vec_id, distance in expected
    ]
    assert len(rows) == len(expected) and sum(hits) >= 0.9 * len(expected)
