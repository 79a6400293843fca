"""The studies with their standard settings, against NumPy on the made-up market."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests import brute_force
from tickerloom.audits.jobs import signal_premia
from tickerloom.audits.premia import compute_daily_premia, summarize_premia
from tickerloom.columns import MAIN_TARGET
from tickerloom.learning.jobs import feature_set_study, model_selection_study

SIGNALS = ["ret_1d", "ret_20d", "vol_60d", "log_mktcap", "book_to_price"]


def reference_logistic_aucs(rows):
    n_test, areas = len(rows) // 4, []
    for remaining in (3, 2, 1):
        train = rows[: -remaining * n_test]
        test = rows[-remaining * n_test :][:n_test]
        scores = brute_force.logistic_scores(train, test, MAIN_TARGET)
        areas.append(brute_force.pairwise_auc(test[MAIN_TARGET], scores))
    return areas


def test_thin_constant_and_collinear_dates_have_no_premia(experiment, dataset_frame):
    thin, constant, collinear, usable = sorted(set(dataset_frame["trade_date"]))[-4:]
    day = col("trade_date")
    six = dataset_frame[dataset_frame["trade_date"] == thin]["ticker"][:6]
    spoilt = when(day == constant, 0.1).when(day == collinear, 2 * col("ret_1d"))
    rows = experiment.rows.where(
        (day > thin) | ((day == thin) & col("ticker").isin(*six))
    )
    daily = compute_daily_premia(
        rows.withColumn("vol_60d", spoilt.otherwise(col("vol_60d")))
    )
    assert {row.trade_date for row in daily.collect()} == {usable}
    assert {row[4:] for row in summarize_premia(daily).collect()} == {(None, None)}
