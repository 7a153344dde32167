"""Reader for the Parquet tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<table_name>.parquet``, which may be a file or a directory.

    The jobs use ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic),
    ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding).
    """
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")
