"""Tests for the Parquet history sink, batch tables, the JDBC sink and scratch storage."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import build_company_rows, sources
from tests.compare import assert_same_rows
from valuescreen import ScreenConfig, SqlTable, read_history, screen_results, workspace
from valuescreen.schemas import RESULT_LABELS
from valuescreen.session import create_local_dataframe, overridden
from valuescreen.sinks.batch_table import BatchTable, KeyedTable
from valuescreen.sinks.history import (
    consolidate_history,
    to_display_labels,
    write_history,
)

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.fixture(scope="module")
def results(spark):
    special_char_rows = build_company_rows("007", short_name='Ünï "x" ')
    market = sources(
        spark, special_char_rows, build_company_rows("B", dividends={}, eps={})
    )
    scored_df = screen_results(
        market, ScreenConfig(2023, datetime(2024, 3, 10, 2, 30, 0, 1))
    )
    return workspace.materialize(scored_df, "results")


def test_write_history_supports_append_and_overwrite(spark, results, tmp_path):
    path = str(tmp_path / "history")
    write_history(results, path)
    write_history(results, path)
    assert_same_rows(
        read_history(spark, f"{path}/*.*").collect(), results.collect() * 2
    )
    write_history(results, path, mode="overwrite")
    assert_same_rows(read_history(spark, path).collect(), results.collect())


@pytest.mark.parametrize("case_sensitive", ["false", "true"])
def test_read_history_handles_mixed_column_names_and_labels(
    spark, results, tmp_path, case_sensitive
):
    write_history(results, str(tmp_path))
    to_display_labels(results).write.mode("append").parquet(str(tmp_path))
    with overridden(spark, {"spark.sql.caseSensitive": case_sensitive}):
        assert_same_rows(
            read_history(spark, f"{tmp_path}/*.*").collect(), results.collect() * 2
        )


def test_display_labels_match_dashboard_contract(results):
    assert "|".join(to_display_labels(results).columns) == (
        "Ticker|Company|Sector|Industry|Country|MarketCap(BN)|P/B|Dividend Yield(%)|"
        "Payout Ratio (%)|EPS(ttm)|EPS growth past 5 years(%)|ROE(%)|Current Ratio|LT Debt/Equity|"
        "Total Debt/Equity|Price|LastUpdate|P/E|E/P (%)|PriceToAssets|Total Revenue(M)|"
        "Pretax Income(M)|Total Assets(M)|Current Assets(M)|Current Liabilities(M)|"
        "Long Term Debt(M)|Net Current Assets(M)|First Dividend Record|"
        "Continue Dividends Payment Since|EPS LastYear|EPS LastYear-1|EPS LastYear-2|"
        "EPS LastYear-3|EPS LastYear-4|EPS LastYear-5|EPS LastYear-6|EPS LastYear-7|"
        "EPS LastYear-8|EPS LastYear-9|Recently Years EPS Avg|Older Years EPS Avg|Growth|"
        "Growth(%)|Value|Margin of Safety|Max Entry Price|Preconditions|Test0|Test1|Test2-1|"
        "Test2-2|Test3|Test4|Test5|Test6|Test7|Test8|TestPoints"
    )


def test_consolidate_history_handles_display_labels_and_schema_drift(
    spark, results, tmp_path
):
    float_year = F.coalesce(F.col("dividends_since").cast("double"), F.lit(math.nan))
    batches = {
        "labeled": to_display_labels(results.withColumn("dividends_since", float_year)),
        "drifted": results.drop("eps_9").withColumns(
            {"pb": F.lit(0), "2012.old": F.lit(1.0)}
        ),
    }
    for name, batch_df in batches.items():
        batch_df.write.parquet(str(tmp_path / name))
    consolidate_history(
        spark, [str(tmp_path / name) for name in batches], str(tmp_path / "all")
    )
    expected_drifted_df = results.withColumns({"eps_9": F.lit(None), "pb": F.lit(0.0)})
    consolidated_df = read_history(spark, str(tmp_path / "all"))
    assert_same_rows(
        consolidated_df.collect(), results.collect() + expected_drifted_df.collect()
    )


class TestBatchTable:
    def test_append_skips_duplicate_batches_and_rejects_out_of_order_ids(
        self, spark, tmp_path
    ):
        batch_table = BatchTable(spark, str(tmp_path))
        for batch_id, value in [(2, 1), (2, 99), (10, 2)]:
            batch_table.append(
                batch_id,
                create_local_dataframe(spark, KEY_VALUE_SCHEMA, [("a", value)]),
            )
        assert_same_rows(batch_table.read().collect(), [("a", 1), ("a", 2)])
        with pytest.raises(ValueError):
            batch_table.append(3, create_local_dataframe(spark, KEY_VALUE_SCHEMA, []))

    def test_uncommitted_write_is_ignored_and_can_be_retried(self, spark, tmp_path):
        batch_table = BatchTable(spark, str(tmp_path))
        batch_table.replace(
            0, create_local_dataframe(spark, KEY_VALUE_SCHEMA, [("old", 0)])
        )
        uncommitted_writer = create_local_dataframe(
            spark, KEY_VALUE_SCHEMA, [("half", 1)]
        ).write
        uncommitted_writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        ).parquet(str(tmp_path / "_batch=1" / "_write=whole-0"))
        before_retry_df = batch_table.read()
        batch_table.replace(
            1, create_local_dataframe(spark, KEY_VALUE_SCHEMA, [("new", 1)])
        )
        assert before_retry_df.collect() == [("old", 0)]
        assert batch_table.read().collect() == [("new", 1)]

    @pytest.mark.parametrize("compact_after", [2, 32])
    def test_upserts_and_deletes_match_dict_semantics(
        self, spark, tmp_path, compact_after
    ):
        keyed_table = KeyedTable(spark, str(tmp_path), ["key"], compact_after)
        steps = [
            ({"a": 1, "b": 1, None: 1}, []),
            ({"a": None}, ["b", "absent"]),
            ({"b": 3}, []),
            ({None: 4}, ["a"]),
            ({}, [None]),
        ]
        expected = {}
        for upserts, deleted_keys in steps:
            deletes_df = create_local_dataframe(spark, "key string", zip(deleted_keys))
            keyed_table.upsert(
                keyed_table.next_batch(),
                create_local_dataframe(spark, KEY_VALUE_SCHEMA, upserts.items()),
                deletes_df,
            )
            expected = {
                key: value
                for key, value in (expected | upserts).items()
                if key not in deleted_keys
            }
            assert_same_rows(keyed_table.read().collect(), expected.items())


class TestSqlTable:
    def test_results_round_trip_with_display_labels(self, spark, results):
        sql_table = SqlTable.embedded(spark, 'Mixed "Case"')
        sql_table.append(results)
        non_finite_values = {"eps_0": math.nan, "eps_1": -math.inf}
        sql_table.append(results.fillna(non_finite_values))
        assert_same_rows(sql_table.read(spark).collect(), results.collect() * 2)
        raw_df = spark.read.jdbc(sql_table.url, '"Mixed ""Case"""')
        assert raw_df.columns == list(RESULT_LABELS.values())

    def test_task_retry_does_not_duplicate_rows(self, spark, results, monkeypatch):
        original_insert = SqlTable._insert
        retry_row_counts = [1]

        def insert_with_retry(self, df):
            original_insert(self, df)
            if not df.isEmpty() and retry_row_counts:
                original_insert(self, df.limit(retry_row_counts.pop()))

        monkeypatch.setattr(SqlTable, "_insert", insert_with_retry)
        sql_table = SqlTable.embedded(spark, "Results")
        sql_table.append(results)
        assert not retry_row_counts
        assert_same_rows(sql_table.read(spark).collect(), results.collect())
        tables_df = spark.read.jdbc(sql_table.url, "SYS.SYSTABLES").where(
            "TABLETYPE = 'T'"
        )
        assert [row.TABLENAME for row in tables_df.collect()] == ["Results"]

    def test_repr_omits_credentials(self):
        # Dummy password, used only in this test.
        assert "hunter2" not in repr(SqlTable("jdbc:x", "t", {"password": "hunter2"}))


class TestScratchSpace:
    def test_scratch_path_is_under_checkpoint_dir(self, spark, tmp_path, monkeypatch):
        monkeypatch.setattr(type(spark.conf), "get", lambda *_: str(tmp_path))
        assert workspace.create_scratch_path(spark, "label").startswith(str(tmp_path))

    def test_scope_deletes_only_files_created_within_it(self, spark):
        outer_df = workspace.materialize(spark.range(3), "earlier")
        with workspace.scratch_scope(spark):
            [scoped_file] = workspace.materialize(
                spark.range(3).coalesce(1), "inside"
            ).inputFiles()
            assert workspace.glob_paths(spark, scoped_file)
        assert not workspace.glob_paths(spark, scoped_file)
        assert outer_df.count() == 3

    def test_requires_checkpoint_dir_on_cluster(self, spark, monkeypatch):
        monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
        monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
        monkeypatch.setattr(spark.sparkContext, "master", "yarn")
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            workspace.create_scratch_path(spark, "label")
