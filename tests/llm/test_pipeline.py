"""Per-stage and end-to-end pipeline tests. The toxic text and the secret token are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import TextGenerator, index_by_doc_id, make_documents_df
from valuescreen.llm.frames import stored
from valuescreen.llm.sentence_pieces import decode_pieces, default_model_path
from valuescreen.llm.tables import read_corpus_table
from valuescreen.session import create_local_dataframe

TOXIC_DOC_IDS = set(range(30))
COPY_OF_TOXIC, NEAR_COPY, CONTAMINATED, LEAKING, NULL, EMPTY = range(200, 206)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    generator = TextGenerator(1)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        f"{generator.text(100)} {'nitwit' * (doc_id in TOXIC_DOC_IDS)}"
        for doc_id in range(200)
    ]
    benchmark_text = generator.text(15)
    texts += [
        texts[0].replace("nitwit", ""),
        generator.edited(texts[50], 1),
        f"ba {benchmark_text} ke",
    ]
    texts += ["ba token=abcd1234efgh ke", None, ""]
    conflicting_columns = {
        name: F.lit("mine") for name in ("score", "n_hit", "row", "place", "original")
    }
    tables = {
        "documents": make_documents_df(spark, texts).withColumns(
            {"n_chars": F.length("text").cast("long"), **conflicting_columns}
        ),
        "labels": create_local_dataframe(
            spark,
            "doc_id long, toxic int",
            [(n, int(n in TOXIC_DOC_IDS)) for n in range(5, 180)],
        ),
        "benchmark": create_local_dataframe(
            spark, "item_id long, text string", [(1, benchmark_text)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, folder):
    docs = read_corpus_table(spark, folder, "documents")
    removed_ids = []
    for stage_name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stored(stage(spark, docs, folder), stage_name)
        assert output_df.dtypes == docs.dtypes
        removed_ids.append(set(index_by_doc_id(docs)) - set(index_by_doc_id(output_df)))
        docs = output_df
    assert removed_ids == [TOXIC_DOC_IDS, {NEAR_COPY}, {CONTAMINATED}, set()]
    changed_df = docs.exceptAll(read_corpus_table(spark, folder, "documents"))
    assert index_by_doc_id(changed_df, "text", "n_chars") == {
        LEAKING: ("ba [SECRET] ke", 14)
    }


def test_run_returns_tokens_for_cleaned_texts(spark, folder):
    tokens_df = corpus_pipeline.run(spark, folder)
    decoded_texts = index_by_doc_id(
        decode_pieces(tokens_df, default_model_path()), "decoded"
    )
    assert set(decoded_texts) == {*range(30, 200), COPY_OF_TOXIC, LEAKING, NULL, EMPTY}
    assert (decoded_texts[LEAKING], decoded_texts[NULL]) == (("ba [SECRET] ke",), ("",))


@pytest.mark.parametrize(
    ("rows", "left"), [([], 0), ([(None, None), (7, "ba"), (7, "ba")], 2)]
)
def test_handles_empty_input_nulls_and_duplicates(spark, folder, rows, left):
    docs = create_local_dataframe(spark, "doc_id long, text string", rows)
    for stage_name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), stage_name)
    assert docs.count() == left
