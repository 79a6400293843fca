"""Tests for the error bounds of approximate metrics, quantiles and price profiles."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.brute_force import assert_approx_quantile
from tests.support import day, sample_dir, get_sql_reference_results
from tickerloom.audits.jobs import approx_price_profile
from tickerloom.audits.signals import compute_approx_percentiles
from tickerloom.evaluation.estimates import estimate_metrics
from tickerloom.evaluation.metrics import evaluate, compute_classification_metrics
from tickerloom.evaluation.scored import predicted_class
from tickerloom.features.labels import compute_approx_thresholds
from tickerloom.storage import materialize

N_ROWS = 40_000


def materialize_pandas(spark, pdf):
    return materialize(
        spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))
    )


def test_estimated_metrics_are_within_tolerance_for_edge_case_distributions(spark):
    rng = np.random.default_rng(3)
    probs, draws = rng.random((2, N_ROWS))
    distributions = {
        "smooth": (probs, draws < probs),
        "narrow": (0.5 + probs * 1e-9, draws < probs),
        "rare": (probs, (probs > 0.999) & (draws < 0.5)),
        "tied": (np.where(draws < 0.4, 0.7, probs), draws < probs),
        "striped": (probs, (probs * 1000).astype(int) % 2 == 0),
        "constant": (np.ones(N_ROWS), draws < 0.3),
        "no_positives": (probs, draws < 0),
    }
    pdf = pd.concat(
        pd.DataFrame(
            {"shape": name, "score": scores, "true_label": labels.astype("int32")}
        )
        for name, (scores, labels) in distributions.items()
    )
    scored_df = materialize_pandas(spark, pdf).withColumn(
        "prediction", predicted_class()
    )
    exact_metrics = {
        row["shape"]: row
        for row in compute_classification_metrics(scored_df, ["shape"]).collect()
    }
    estimates = estimate_metrics(scored_df, ["shape"]).collect()
    assert len(estimates) == len(distributions)
    for row in estimates:
        expected = exact_metrics[row["shape"]]
        assert (row.n_rows, row.n_positive) == (expected.n_rows, expected.n_positive)
        assert row.roc_auc == pytest.approx(expected.roc_auc, abs=0.0006)
        assert row.pr_auc == pytest.approx(expected.pr_auc, abs=0.004)
        assert_approx_quantile(
            distributions[row["shape"]][0], row.top10_cutoff, 0.9, 0.001
        )


def test_approx_quantiles_are_within_tolerance_for_large_cross_section(spark):
    values = np.random.default_rng(4).standard_cauchy(N_ROWS).clip(min=-0.5)
    returns_df = materialize_pandas(
        spark, pd.DataFrame({"trade_date": day(0), "ret_1d_ahead": values})
    )
    (thresholds,) = compute_approx_thresholds(returns_df, [1]).collect()
    assert thresholds.n_returns == N_ROWS
    assert_approx_quantile(values, thresholds.median_return, 0.5, 0.001)
    assert_approx_quantile(values, thresholds.q90_return, 0.9, 0.001)

    percentiles = compute_approx_percentiles(returns_df, ["ret_1d_ahead"]).collect()
    assert [row.percent_point for row in percentiles] == list(range(1, 100))
    for row in percentiles:
        assert_approx_quantile(
            values, row.quantile_value, row.percent_point / 100, 0.001
        )


def test_approx_price_profile_is_within_error_bounds(spark):
    lines_pdf = get_sql_reference_results(sample_dir("sf0.01")).frame("daily_prices")
    lines_pdf = lines_pdf.dropna(subset=["ticker", "trade_date"])
    lines_by_year = dict(
        list(lines_pdf.groupby(pd.to_datetime(lines_pdf["trade_date"]).dt.year))
    )
    profile = approx_price_profile(spark, sample_dir("sf0.01")).collect()
    assert {row.trade_year for row in profile} == set(lines_by_year)
    for row in profile:
        year_pdf = lines_by_year[row.trade_year]
        prices = year_pdf["adj_close"][np.isfinite(year_pdf["adj_close"])]
        distinct_keys = year_pdf.drop_duplicates(["ticker", "trade_date"])
        assert (row.n_lines, row.n_prices) == (len(year_pdf), len(prices))
        assert row.n_tickers == pytest.approx(year_pdf["ticker"].nunique(), rel=0.05)
        assert row.n_keys == pytest.approx(len(distinct_keys), rel=0.05)
        assert_approx_quantile(prices, row.median_price, 0.5, 0.01)
