"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes the previous stage's output and the data directory holding its auxiliary tables.
All stages except the last preserve the input columns. Null and empty texts pass through every stage
and produce no tokens, and an empty input table produces an empty output table.

Usage: spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuescreen.llm.decontamination import drop_contaminated
from valuescreen.llm.frames import held_out, stored, unique_column_name
from valuescreen.llm.near_duplicates import drop_near_duplicates
from valuescreen.llm.secret_scan import mask_secrets
from valuescreen.llm.sentence_pieces import default_model_path, encode_pieces
from valuescreen.llm.tables import read_corpus_table
from valuescreen.llm.toxicity import score_toxicity, train_toxicity
from valuescreen.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop those it scores as toxic."""
    train_labels_df = read_corpus_table(spark, sf_dir, "labels").where(~held_out())
    score_col = unique_column_name(docs, "score")
    scored_df = score_toxicity(docs, train_toxicity(docs, train_labels_df), score_col)
    return scored_df.where(F.col(score_col) < 0.5).drop(score_col)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask the secrets in each text and recompute ``n_chars`` for rows whose text changed."""
    original_text_col = unique_column_name(docs, "original")
    masked_df = mask_secrets(docs.withColumn(original_text_col, F.col("text")))
    if "n_chars" in docs.columns:
        updated_length = F.when(
            F.col("text") != F.col(original_text_col), F.length("text")
        )
        masked_df = masked_df.withColumn(
            "n_chars", updated_length.otherwise(F.col("n_chars"))
        )
    return masked_df.drop(original_text_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token IDs and flag whether they round-trip."""
    return encode_pieces(docs, default_model_path()).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", redact_secrets),
    ("sentence_pieces", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each as a shared Parquet table."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), stage_name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "data_dir", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output_dir", help="new folder for the tokens, as Parquet")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir).write.parquet(
        arguments.output_dir
    )
