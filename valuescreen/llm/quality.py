"""Classify document quality per language by perplexity under a model trained on trusted text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuescreen.llm.frames import join_as_struct, stored, text_as_bytes, flatten_struct
from valuescreen.llm.kneser_ney import TrigramModel

MAX_BROADCAST_IDS = 2_000_000

_STEPS_PER_NAT = 1000


def select_trusted_documents(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Return the ``text`` of the documents whose ``doc_id`` is in ``trusted_ids``.

    A small id list is broadcast. A large one requires shuffling the corpus, so the result is
    materialized to avoid repeating the shuffle.
    """
    ids_df = trusted_ids.select("doc_id")
    if ids_df.count() <= MAX_BROADCAST_IDS:
        return docs.join(F.broadcast(ids_df), "doc_id", "left_semi").select("text")
    return stored(docs.join(ids_df, "doc_id", "left_semi").select("text"), "trusted")


def classify_quality(
    docs: DataFrame, model: TrigramModel, keep_quantile: float = 0.9, passes: int = 3
) -> DataFrame:
    """Add ``perplexity``, the per-language ``max_perplexity``, a ``tier`` and a ``keep`` flag.

    ``max_perplexity`` is the ``keep_quantile`` of all documents with the same ``lang``, and a
    document at or below it is kept. The tiers "head", "middle" and "tail" are the perplexity
    terciles of each language. Quantiles are exact apart from being rounded up by at most 0.1%, and
    tied documents get the same result.

    Null or blank text has no perplexity or tier and is not kept. Null and empty languages form one
    group. Rows that share an id are scored as one text, which does not affect the score of
    duplicate rows. Rows with a null id are scored individually.
    """
    doc_key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text_as_bytes()))
    perplexities_df = model.perplexities(
        docs.select(doc_key.alias("doc_id"), text_as_bytes()), passes
    )
    scored_df = flatten_struct(
        *join_as_struct(docs, {"doc_id": doc_key}, perplexities_df), ["perplexity"]
    )

    language = F.coalesce(F.col("lang").cast("string"), F.lit(""))
    bucket = F.ceil(F.log("perplexity") * _STEPS_PER_NAT)
    # Each task shuffles one histogram per language; bucketing the log perplexity bounds its size.
    quantile_exprs = (
        F.expr(f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY step) AS {name}")
        for name, quantile in {
            "head": 1 / 3,
            "middle": 2 / 3,
            "keep": keep_quantile,
        }.items()
    )
    thresholds_df = (
        scored_df.select(language.alias("lang"), bucket.alias("step"))
        .groupBy("lang")
        .agg(*quantile_exprs)
    )
    joined_df, struct_col = join_as_struct(
        scored_df, {"lang": language}, stored(thresholds_df, "quantiles")
    )
    thresholds = F.col(struct_col)
    tier = F.when(bucket <= thresholds["head"], "head").when(
        bucket <= thresholds["middle"], "middle"
    )
    quality_columns = {
        "max_perplexity": F.exp(thresholds["keep"] / _STEPS_PER_NAT),
        "tier": tier.when(bucket.isNotNull(), "tail"),
        "keep": F.coalesce(bucket <= thresholds["keep"], F.lit(False)),
    }
    return joined_df.withColumns(quality_columns).drop(struct_col)
