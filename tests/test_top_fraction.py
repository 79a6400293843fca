"""Selecting the best fraction and tuning cut-offs, against sorting each group whole."""

import numpy as np
import pandas as pd
import pytest

from tests.support import day, to_sorted_tuples
from tests.test_evaluation import materialize_pandas
from tickerloom.evaluation import jobs, top_fraction
from tickerloom.evaluation.thresholds import tune_thresholds
from tickerloom.operators import joins

N_ROWS = 503


@pytest.fixture(scope="module")
def frame():
    rng = np.random.default_rng(5)
    shapes = {
        "smooth": rng.random(N_ROWS),
        "narrow": 0.5 + rng.random(N_ROWS) * 1e-12,
        "constant": np.ones(N_ROWS),
        "negative": -(10.0 ** rng.integers(-300, 300, N_ROWS)),
        "zeros": rng.choice(
            [0.0, -0.0, 5e-324, -5e-324], N_ROWS, p=[0.2, 0.2, 0.05, 0.55]
        ),
        "single": np.array([0.3]),
    }
    rows = pd.concat(
        pd.DataFrame({"shape": name, "score": it}) for name, it in shapes.items()
    )
    return rows.assign(
        trade_date=[day(int(offset)) for offset in rng.integers(0, 5, len(rows))],
        ticker=rng.permutation(len(rows)).astype(str),
        gain=np.where(rng.random(len(rows)) < 0.2, np.nan, rng.normal(size=len(rows))),
    )


@pytest.mark.parametrize("groups_are_huge", [False, True])
def test_the_selection_equals_a_whole_sort(spark, frame, monkeypatch, groups_are_huge):
    if groups_are_huge:
        monkeypatch.setattr(top_fraction, "TASK_SORT_ROWS", 10)
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    scored = materialize_pandas(spark, frame)
    means = top_fraction.compute_top_means(
        scored, ["shape"], [10, 20, 100], ["gain"]
    ).toPandas()
    picks = (
        top_fraction.get_top_rows(scored, ["shape"], 10)
        .toPandas()
        .sort_values("position")
    )
    ranked = frame.sort_values(["score", "trade_date", "ticker"], ascending=False)
    for shape, group in ranked.groupby("shape"):
        tops = [
            group.head(max(1, len(group) * percent // 100)) for percent in (10, 20, 100)
        ]
        expected = [len(group), *(part["gain"].mean() for part in (group, *tops))]
        np.testing.assert_allclose(means.set_index("shape").loc[shape], expected)
        assert list(picks.loc[picks["shape"] == shape, "ticker"]) == list(
            tops[0]["ticker"]
        )


def test_a_backtest_takes_few_jobs(spark, market_dir):
    context = spark.sparkContext
    context.setJobGroup("backtest", "counted by the test")
    try:
        jobs.top_k_backtest(spark, market_dir).collect()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert len(context.statusTracker().getJobIdsForGroup("backtest")) <= 8


def test_hand_worked_cut_offs(spark):
    history = [(1, 0.9, 1), (1, 0.7, 0), (1, 0.6, 0), (1, 0.4, 1), (1, 0.1, 0)]
    rows = [
        ("m", *row)
        for row in [*history, (3, 0.9, 0), (3, 0.5, 1), (4, 0.45, 1), (4, 0.2, 1)]
    ]
    rows += [("no positives", 1, 0.5, 0), ("no positives", 2, 0.5, 1)]
    scored = spark.createDataFrame(
        rows, "model string, fold int, score double, true_label int"
    )
    # In the first history 0.9 and 0.4 both reach an F1 of two thirds.
    assert to_sorted_tuples(tune_thresholds(scored, ["model"])) == [
        ("m", 3, 5, 0.9, 2 / 3, 2, 1, 0.0, 0.0, 0.0, 2 / 3),
        ("m", 4, 7, 0.4, 2 / 3, 2, 1, 1.0, 0.5, 2 / 3, 0.0),
    ]
