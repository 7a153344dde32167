"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from valuescreen.session import create_local_dataframe

BLANK_TEXTS = (None, "", " \t\n\x0b\x0c\r")


def make_documents_df(
    spark: SparkSession, texts: Mapping | Iterable, num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from an ID-to-text mapping, or from texts numbered from 0."""
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return create_local_dataframe(spark, "doc_id long, text string", rows).repartition(
        num_partitions
    )


def index_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into tuples keyed by ``doc_id``, asserting that IDs are unique."""
    rows = df.select("doc_id", *columns).collect()
    values_by_doc_id = {doc_id: tuple(values) for doc_id, *values in rows}
    assert len(values_by_doc_id) == len(rows)
    return values_by_doc_id


class TextGenerator(random.Random):
    """Generates random pseudo-words from a list of syllables."""

    def __init__(self, seed: int, syllables: str = "ba ke li mo nu ra se ti vo zu ñé"):
        super().__init__(seed)
        self.syllables = syllables.split()

    def words(self, num_words: int) -> list[str]:
        return [
            "".join(self.choices(self.syllables, k=self.randint(1, 5)))
            for _ in range(num_words)
        ]

    def text(self, num_words: int) -> str:
        return " ".join(self.words(num_words))

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split()
        for replacement in self.words(num_edits):
            words[self.randrange(len(words))] = replacement
        return " ".join(words)
