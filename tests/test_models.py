"""Tests for estimators and trained models: accuracy on held-out data and no data leakage."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.awkward_market import write_tables
from tests.builders import index_by_ticker, build_company_rows, sources
from tests.compare import assert_same_rows, connect_duckdb
from valuescreen import ScreenConfig, screen_results
from valuescreen.analytics.backtests import with_growth_factor
from valuescreen.analytics.earnings import build_ten_year_history
from valuescreen.models import book_value, dividend_cuts, eps_forecast, styles, tuning
from valuescreen.plans.backfill import screen_at_cutoffs
from valuescreen.queries import backtests, models, prices
from valuescreen.queries.standard import CUTOFFS
from valuescreen.screen.rules import TESTS
from valuescreen.sources.tables import Sources, read_table


@pytest.fixture(scope="module")
def large(data_root) -> str:
    return str(data_root / "sf0.1")


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


class TestEpsForecast:
    def test_beats_previous_year_baseline(self, spark, large):
        history_pdf = to_pandas(
            build_ten_year_history(read_table(spark, large, "annual_earnings"), 2023)
        )
        eligible_pdf = history_pdf.dropna(subset=["eps_1", "eps_2", "eps_3"])
        pdf = to_pandas(models.forecast_eps(spark, large)).merge(
            eligible_pdf, how="outer"
        )
        assert len(pdf) == len(eligible_pdf) and np.isfinite(pdf.predicted_eps).all()
        scale = pdf[["eps_1", "eps_2", "eps_3"]].abs().mean(axis=1).clip(lower=0.1)

        def loss(forecast):
            return (((forecast - pdf.actual_eps) / scale) ** 2).clip(upper=9).mean()

        assert loss(pdf.predicted_eps) < 0.9 * loss(pdf.previous_eps)

    def test_no_leakage_from_forecast_year(self, spark, market):
        earnings_df = read_table(spark, market, "annual_earnings")
        full_rows, past_only_rows = (
            eps_forecast.forecast(df, 2023).drop("actual_eps").collect()
            for df in (earnings_df, earnings_df.where("fiscal_date_ending < '2023'"))
        )
        assert_same_rows(full_rows, past_only_rows)


class TestDividendCuts:
    def test_roc_auc_exceeds_threshold(self, spark, large):
        pdf = to_pandas(models.predict_dividend_cut(spark, large))
        assert pdf.cut_probability.between(0, 1).all()
        positives = pdf.was_cut.sum()
        negatives = (~pdf.was_cut).sum()
        rank_sum = pdf.cut_probability.rank()[pdf.was_cut].sum()
        assert (rank_sum - positives * (positives + 1) / 2) / (
            positives * negatives
        ) > 0.75

    def test_trains_on_full_dividend_history(self, spark):
        def predict_probability(old_dividends: dict) -> float:
            old_company = build_company_rows("OLD", dividends=old_dividends)
            market = sources(
                spark,
                old_company,
                build_company_rows("A", dividends={2021: 1.0, 2022: 1.0}),
            )
            predictions_df = dividend_cuts.predict_dividend_cuts(
                market.actions, market.earnings, 2022
            )
            return predictions_df.first().cut_probability

        assert predict_probability({1970: 1.0, 1971: 1.0}) > predict_probability({})

    def test_labels_are_correct_and_do_not_leak(self, spark, market):
        tables = Sources.read(spark, market)
        full_df = dividend_cuts.predict_dividend_cuts(
            tables.actions, tables.earnings, 2022
        )
        expected_labels = connect_duckdb(market).sql("""
            SELECT ticker, min(dividend) FILTER (year(action_date) = 2022) AS rate,
                   (min(dividend) FILTER (year(action_date) = 2023) < rate) IS NOT FALSE
            FROM corporate_actions WHERE dividend > 0 GROUP BY ticker HAVING rate IS NOT NULL
        """)
        assert_same_rows(
            full_df.drop("cut_probability").collect(), expected_labels.fetchall()
        )
        past_only_df = dividend_cuts.predict_dividend_cuts(
            tables.actions.where("year(action_date) <= 2022"),
            tables.earnings.where("fiscal_date_ending < '2023'"),
            2022,
        )
        assert_same_rows(
            full_df.drop("was_cut").collect(), past_only_df.drop("was_cut").collect()
        )


class TestPriceToBook:
    def test_beats_median_baseline(self, spark, large):
        pdf = to_pandas(models.impute_price_to_book(spark, large))
        assert (pdf.predicted_pb > 0).all() and np.isfinite(pdf.predicted_pb).all()
        assert pdf.imputed.equals(pdf.known_pb.isna())
        assert pdf.filled_pb.equals(pdf.known_pb.fillna(pdf.predicted_pb))
        known_pdf = pdf[pdf.known_pb > 0]

        def median_abs_log_error(estimate):
            return np.log(estimate / known_pdf.known_pb).abs().median()

        assert median_abs_log_error(
            known_pdf.predicted_pb
        ) < 0.4 * median_abs_log_error(known_pdf.known_pb.median())

    def test_no_leakage_from_tickers_own_ratio(self, spark, market):
        quotes_df = read_table(spark, market, "stock_quotes")
        outlier_pb = F.expr("if(ticker = 'T1', 500, price_to_book)")
        perturbed_df = quotes_df.withColumn("price_to_book", outlier_pb)
        original, perturbed = (
            index_by_ticker(book_value.impute(df))["T1"]
            for df in (quotes_df, perturbed_df)
        )
        assert perturbed.known_pb == 500 and perturbed.predicted_pb == pytest.approx(
            original.predicted_pb
        )


class TestStyles:
    @pytest.fixture(scope="class")
    @staticmethod
    def points(large) -> pd.DataFrame:
        relation = connect_duckdb(large).sql("""
            SELECT ticker, 20 * trailing_eps / current_price, price_to_book / 2,
                   50 * coalesce(dividend_yield, 0), 10 * return_on_equity
            FROM stock_quotes
            QUALIFY row_number() OVER (
                PARTITION BY ticker ORDER BY fetched_at DESC, quote_id DESC) = 1
                AND current_price > 0
        """)
        points = pd.DataFrame(
            relation.fetchall(), columns=["ticker", *styles.STYLE_AXES]
        )
        return points.dropna().set_index("ticker").clip(-5, 5)

    def test_clusters_are_compact_and_converged(self, spark, large, points):
        pdf = to_pandas(models.cluster_value_styles(spark, large)).set_index("ticker")
        assert sorted(pdf.index) == sorted(points.index) and set(pdf.style_no) == set(
            range(8)
        )
        features = points.loc[pdf.index]
        centroids = features.groupby(pdf.style_no).mean().to_numpy()
        distances = np.linalg.norm(features.to_numpy()[:, None] - centroids, axis=2)
        assert np.allclose(distances[np.arange(len(pdf)), pdf.style_no], pdf.distance)
        assert (distances.argmin(axis=1) == pdf.style_no).mean() > 0.95
        assert (pdf.distance**2).sum() < 0.45 * (
            (features - features.mean()) ** 2
        ).to_numpy().sum()

    def test_approx_nearest_peers_have_high_recall(self, spark, large, points):
        pdf = to_pandas(models.approx_nearest_peers(spark, large))
        assert (
            len(pdf.drop_duplicates(["ticker", "peer"])) == len(pdf) == 5 * len(points)
        )
        distances = np.linalg.norm(
            points.to_numpy()[:, None] - points.to_numpy(), axis=2
        )
        ticker_idx, peer_idx = (
            points.index.get_indexer(pdf[column]) for column in ("ticker", "peer")
        )
        assert (ticker_idx != peer_idx).all() and np.allclose(
            distances[ticker_idx, peer_idx], pdf.distance
        )
        assert (pdf.distance <= np.sort(distances)[ticker_idx, 5] + 1e-9).mean() > 0.98


def test_quantile_estimates_are_within_their_rank_error(spark, large):
    groups = connect_duckdb(large).sql("""
        SELECT sector_disp, date_trunc('month', fetched_at)::DATE,
               list_sort(list(current_price / trailing_eps))
        FROM (SELECT DISTINCT * FROM stock_quotes)
        WHERE sector_disp IS NOT NULL AND current_price > 0 AND trailing_eps > 0 GROUP BY 1, 2
    """)
    ratios_by_group = {
        (sector, month): ratios for sector, month, ratios in groups.fetchall()
    }
    for sector, month, count, *estimates in prices.approx_pe_quantiles(
        spark, large
    ).collect():
        ratios = ratios_by_group.pop((sector, month))
        assert count == len(ratios)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            min_rank = int((quantile - 0.002) * count) - 1
            max_rank = math.ceil((quantile + 0.002) * count)
            assert (
                ratios[max(min_rank, 0)] <= estimate <= ratios[min(max_rank, count - 1)]
            )
    assert not ratios_by_group


def test_learned_weights_minimise_regularised_log_loss(spark, market):
    tables = Sources.read(spark, market)
    cutoffs = CUTOFFS[:-4]
    scores_df = screen_at_cutoffs(tables, cutoffs, ScreenConfig(2023))
    outcomes_df = with_growth_factor(scores_df, tables, cutoffs, 12).fillna(False)
    train_pdf = to_pandas(outcomes_df.withColumn("intercept", F.lit(True)))
    labels = train_pdf.growth_factor > train_pdf.groupby(
        "as_of"
    ).growth_factor.transform("median")

    model_pdf = to_pandas(backtests.learn_test_weights(spark, market))
    assert list(model_pdf.term) == ["intercept", *TESTS]
    features = train_pdf[model_pdf.term].to_numpy(float)
    weights = np.log(model_pdf.odds_ratio)
    gradient = features.T @ (1 / (1 + np.exp(-features @ weights)) - labels) + weights
    assert np.abs(gradient).max() < 1e-8
    assert list(model_pdf.example_count) == list(features.sum(axis=0))


class TestTuning:
    @pytest.fixture(scope="class")
    @staticmethod
    def outcomes(spark):
        """Return synthetic outcomes in which the growth factor decreases as P/B increases."""
        template_df = screen_results(
            sources(spark, build_company_rows("A")), ScreenConfig(2023)
        )
        return (
            template_df.withColumn(
                "number", F.explode(F.sequence(F.lit(1), F.lit(600)))
            )
            .withColumn("as_of", F.explode(F.lit(CUTOFFS[:4])))
            .withColumns({"pb": F.col("number") / 100, "screen_year": F.lit(2023)})
            .withColumn("growth_factor", 1.3 - F.col("pb") / 10)
        )

    def test_candidate_params_are_evaluated_with_screen_rules(self, outcomes):
        baseline = tuning.get_baseline_params()
        overrides = [
            {},
            {"eligible_pb": 2},
            {"entry_multiple": 11},
            {"max_pe": 9, "min_points": 10},
        ]
        input_df = outcomes.withColumn("merit", F.col("pb"))
        portfolios_df = tuning.portfolios(
            input_df, [baseline | override for override in overrides]
        )
        first_quarter_df = portfolios_df.where(portfolios_df.as_of == CUTOFFS[0]).drop(
            "as_of"
        )
        assert_same_rows(
            first_quarter_df.collect(), [(0, 299, 1.15, 1.5), (1, 199, 1.2, 1.0)]
        )

    def test_reported_factors_are_arithmetic_means(self, outcomes):
        with_outlier_df = outcomes.withColumn(
            "growth_factor", F.expr("if(number = 1, 601D, 1D)")
        )
        for row in tuning.tune_walk_forward(
            with_outlier_df, population=2, generations=1
        ).collect():
            assert (row.market_factor, row.baseline_factor) == pytest.approx(
                (2.0, 899 / 299)
            )

    def test_search_beats_baseline_without_lookahead_bias(self, outcomes):
        def run_search(df):
            return tuning.tune_walk_forward(df, population=24, generations=2).collect()

        original = run_search(outcomes)
        assert all(
            row.tuned_factor > row.baseline_factor > row.market_factor
            for row in original
        )
        inverted_future_growth = F.when(
            outcomes.as_of >= CUTOFFS[2], 2 - outcomes.growth_factor
        )
        perturbed = run_search(
            outcomes.withColumn(
                "growth_factor", F.coalesce(inverted_future_growth, "growth_factor")
            )
        )
        for original_row, perturbed_row in zip(original[:2], perturbed):
            assert all(
                original_row[name] == perturbed_row[name]
                for name in tuning.SEARCH_SPACE
            )
        assert perturbed[1].tuned_factor < perturbed[1].market_factor

    def test_each_quarter_after_first_has_params_within_search_space(
        self, spark, market
    ):
        rows = (
            backtests.tune_screen_thresholds(spark, market).orderBy("as_of").collect()
        )
        assert [row.as_of for row in rows] == CUTOFFS[1:-1]
        for name, (low, high) in tuning.SEARCH_SPACE.items():
            assert all(low <= row[name] <= high for row in rows)


@pytest.mark.parametrize("companies", [0, 1])
@pytest.mark.parametrize(
    "query",
    [
        models.forecast_eps,
        models.predict_dividend_cut,
        models.impute_price_to_book,
        models.cluster_value_styles,
    ],
)
def test_models_handle_empty_and_single_company_input(
    spark, tmp_path, query, companies
):
    tables = build_company_rows("A", dividends={2022: 1.0}) if companies else {}
    rows = query(spark, write_tables(tmp_path, tables)).collect()
    assert len(rows) == companies and all(None not in tuple(row) for row in rows)
