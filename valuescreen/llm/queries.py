"""Queries that run each corpus operator on a data directory's tables and return a compact report.

Text output is reported as its SHA-256 digest so that runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuescreen.llm.chosen_path import SimilarityConfig
from valuescreen.llm.decontamination import find_contamination
from valuescreen.llm.frames import held_out
from valuescreen.llm.kneser_ney import train_trigram_model
from valuescreen.llm.language_id import identify_language, train_language_model
from valuescreen.llm.near_duplicates import near_duplicate_groups
from valuescreen.llm.quality import classify_quality, select_trusted_documents
from valuescreen.llm.secret_scan import SECRET_PATTERNS, find_secrets
from valuescreen.llm.sentence_pieces import default_model_path, encode_pieces
from valuescreen.llm.substring_dedup import remove_repeated_passages
from valuescreen.llm.suffix_dedup import remove_repeated_bytes
from valuescreen.llm.tables import read_corpus_table
from valuescreen.llm.toxicity import score_toxicity, train_toxicity
from valuescreen.llm.vector_search import build_index


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document, checking round-trip decoding and parity with sentencepiece."""
    encoded_df = encode_pieces(
        _read_documents(spark, data_dir), default_model_path(), verify=True
    )
    return encoded_df.select("doc_id", "token_ids", "n_tokens", "round_trip", "parity")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at 80% similarity on four-word shingles."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of repeated 200-byte substrings and report per-document statistics."""
    deduplicated_df = remove_repeated_bytes(
        _read_documents(spark, data_dir), keep_first=False
    )
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _count("removed_spans").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's perplexity and keep flag, training on the documents labelled good."""
    docs = _read_documents(spark, data_dir)
    trusted_df = select_trusted_documents(
        docs, _read_training_labels(spark, data_dir).where("quality = 1")
    )
    classified_df = classify_quality(docs, train_trigram_model(trusted_df))
    return classified_df.select(
        "doc_id", "lang", "perplexity", "max_perplexity", "tier", "keep"
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on the labels outside the 20% holdout set."""
    docs = _read_documents(spark, data_dir)
    scored_df = score_toxicity(
        docs, train_toxicity(docs, _read_training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out().alias("held_out"), "score", predicted)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and report per-document statistics."""
    deduplicated_df = remove_repeated_passages(_read_documents(spark, data_dir))
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a pattern-match digest."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        formatted = F.transform(
            findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)
        )
        return F.array_join(formatted, ",")

    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(_count(filter_by_kind(kind)).alias(f"n_{kind}") for kind in SECRET_PATTERNS),
        F.sha2(format_findings(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_findings(F.col("secrets")).alias("spans"),
        _count(filter_by_kind("entropy")).alias("n_entropy"),
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's ten-word n-gram overlap with the benchmark and the items matched."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the documents outside the 20% holdout set."""
    docs = _read_documents(spark, data_dir)
    predictions_df = identify_language(
        docs, train_language_model(docs.where(~held_out()))
    )
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    return build_index(embeddings_df).search(embeddings_df.where("vec_id % 100 = 0"))


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").where(~held_out())


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _count(array_col: Column | str) -> Column:
    return F.size(array_col).cast("long")
