"""Estimate each signal's return premium, controlling for the others (Fama and MacBeth 1973).

One cross-sectional regression is fitted per date. Spark reduces each date's rows, regardless of
count, to a covariance matrix by partial aggregation, so only a small linear system is solved.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_samp,
    expr,
    posexplode,
    sqrt,
    stddev_samp,
    when,
)

from tickerloom.learning.logistic import INTERCEPT
from tickerloom.operators.shape import label_at_index, alias_columns

# Short- and longer-term momentum, volatility, size and value.
PREMIUM_SIGNALS = ("ret_1d", "ret_20d", "vol_60d", "log_mktcap", "book_to_price")
MIN_DETERMINANT = 1e-6
# A standard deviation of daily premia below this is only rounding error.
MIN_SPREAD = 1e-12


def compute_daily_premia(
    dataset: DataFrame,
    signals: Sequence[str] = PREMIUM_SIGNALS,
    outcome: str = "ret_1d_ahead",
) -> DataFrame:
    """Return ``n_rows`` and the ``premium`` per standard deviation, by ``trade_date`` and ``term``.

    A date is skipped if it has no more rows than terms, or if a signal is constant or nearly
    collinear with the others on that date. Rows with a missing signal or outcome are dropped.
    """
    pairs = combinations_with_replacement([*signals, outcome], 2)
    moments = {
        "n_rows": count("*"),
        "mean_outcome": avg(outcome),
        "covariances": array(*(covar_samp(*pair) for pair in pairs)),
        "all_vary": expr(
            " AND ".join(f"min(`{signal}`) < max(`{signal}`)" for signal in signals)
        ),
    }
    solve = partial(_solve_daily_regressions, n_signals=len(signals))
    return (
        dataset.dropna(subset=[*signals, outcome])
        .groupBy("trade_date")
        .agg(*alias_columns(moments))
        .filter(col("all_vary") & (col("n_rows") > len(signals) + 1))
        .mapInArrow(solve, "trade_date date, n_rows long, premia array<double>")
        .select("trade_date", "n_rows", posexplode("premia").alias("term", "premium"))
        .withColumn("term", label_at_index("term", [*signals, INTERCEPT]))
    )


def summarize_premia(daily_premia: DataFrame) -> DataFrame:
    """Return the mean, standard deviation and ``t_value`` of the daily premia for each term."""
    aggregations = {
        "n_dates": count("*"),
        "n_rows": F.sum("n_rows"),
        "mean_premium": avg("premium"),
        "premium_std": stddev_samp("premium"),
    }
    t_value = col("mean_premium") * sqrt("n_dates") / col("premium_std")
    return (
        daily_premia.groupBy("term")
        .agg(*alias_columns(aggregations))
        .withColumn("t_value", when(col("premium_std") >= MIN_SPREAD, t_value))
    )


def _solve_daily_regressions(
    batches: Iterator[pa.RecordBatch], n_signals: int
) -> Iterator[pa.RecordBatch]:
    row_idx, col_idx = np.triu_indices(n_signals + 1)
    for batch in batches:
        upper_triangles = (
            batch["covariances"].flatten().to_numpy().reshape(len(batch), -1)
        )
        covariances = np.empty((len(batch), n_signals + 1, n_signals + 1))
        covariances[:, row_idx, col_idx] = covariances[:, col_idx, row_idx] = (
            upper_triangles
        )
        stddevs = np.sqrt(covariances.diagonal(axis1=1, axis2=2))[:, :-1, None]
        correlations = covariances[:, :-1, :-1] / stddevs / stddevs.mT
        is_solvable = np.linalg.det(correlations) >= MIN_DETERMINANT
        slopes = np.linalg.solve(
            correlations[is_solvable], (covariances[:, :-1, -1:] / stddevs)[is_solvable]
        )
        valid_batch = batch.filter(is_solvable)
        premia = np.column_stack([slopes[..., 0], valid_batch["mean_outcome"]]).tolist()
        columns = [
            valid_batch["trade_date"],
            valid_batch["n_rows"],
            pa.array(premia, pa.list_(pa.float64())),
        ]
        yield pa.record_batch(columns, ["trade_date", "n_rows", "premia"])
