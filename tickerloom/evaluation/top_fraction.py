"""Exact top-percent selection by score within each group, without sorting the whole group.

One aggregation builds a histogram over fixed score buckets for each group and locates the bucket
that contains the cutoff. Higher buckets are included in full from their partial sums. Only the rows
in the cutoff bucket are ranked, in the same order as ``with_score_position``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from tickerloom.columns import KEY_COLUMNS
from tickerloom.evaluation.scored import (
    with_score_position,
    is_in_top_percent,
    ranking_order,
)
from tickerloom.functions.numeric import top_count
from tickerloom.operators.joins import join_stored_summary
from tickerloom.operators.shape import alias_columns
from tickerloom.storage import scratch_path, write_table

# Log-scale buckets with a relative width under 1%. The range of doubles bounds the bucket count.
SCORE_BUCKET_SQL = (
    "IF(score = 0, 0, int(sign(score)) * floor(128 * (ln(abs(score)) + 746)))"
)
# Maximum rows per group to sort in a single task. Above this, the rows are range-partitioned.
TASK_SORT_ROWS = 1_000_000


def compute_top_means(
    scored_df: DataFrame,
    by: Sequence[str],
    percents: Sequence[int],
    columns: Sequence[str],
) -> DataFrame:
    """Return ``n_rows`` and each column's overall and top-percent means for each group.

    The means are named ``<column>_mean`` and ``<column>_top_<percent>``, and ignore nulls.
    """
    terms = {f"{name}_sum": name for name in columns}
    terms |= {f"{name}_count": f"int({name} IS NOT NULL)" for name in columns}
    boundary_df = _rank_selected_rows(
        scored_df,
        by,
        percents,
        terms,
        f"array_contains(cuts, {SCORE_BUCKET_SQL})",
        "n_tied",
    )

    def build_top_sum_sql(term: str, percent: int) -> str:
        boundary_sum = f"sum(IF(position <= room_{percent}, {terms[term]}, NULL))"
        return f"max({term}_above_{percent}) + coalesce({boundary_sum}, 0)"

    agg_exprs = ["max(n_rows) AS n_rows"]
    for name in columns:
        agg_exprs.append(
            f"try_divide(max({name}_sum), max({name}_count)) AS {name}_mean"
        )
        for percent in percents:
            total, count = (
                build_top_sum_sql(f"{name}_{suffix}", percent)
                for suffix in ("sum", "count")
            )
            agg_exprs.append(f"try_divide({total}, {count}) AS {name}_top_{percent}")
    return boundary_df.groupBy(*by).agg(*map(expr, agg_exprs))


def get_top_rows(scored_df: DataFrame, by: Sequence[str], percent: int) -> DataFrame:
    """Return each group's top ``percent`` of rows, with ``position`` and group size ``n_rows``."""
    candidates_df = _rank_selected_rows(
        scored_df, by, [percent], {}, f"{SCORE_BUCKET_SQL} >= cuts[0]", "n_from_cut"
    )
    return candidates_df.filter(is_in_top_percent(percent)).select(
        *scored_df.columns, "position", "n_rows"
    )


def _rank_selected_rows(
    scored_df: DataFrame,
    by: Sequence[str],
    percents: Sequence[int],
    terms: Mapping[str, str],
    wanted: str,
    selected_count_col: str,
) -> DataFrame:
    """Join the group cutoffs, filter on ``wanted`` and rank the remaining rows as ``position``."""
    path = scratch_path(scored_df.sparkSession, "cut-offs")
    cutoffs_df = write_table(
        _compute_bucket_cutoffs(scored_df, by, percents, terms), path
    )
    selected_df = join_stored_summary(
        scored_df, cutoffs_df, path, by, spread=KEY_COLUMNS
    ).filter(wanted)
    if cutoffs_df.filter(col(selected_count_col) > TASK_SORT_ROWS).isEmpty():
        rank_window = Window.partitionBy(*by).orderBy(*ranking_order(scored_df, by))
        return selected_df.withColumn(
            "position", row_number().over(rank_window).cast("long")
        )
    ranked_df = with_score_position(
        selected_df.withColumnRenamed("n_rows", "n_all"), by
    )
    return ranked_df.drop("n_rows").withColumnRenamed("n_all", "n_rows")


def _compute_bucket_cutoffs(
    scored_df: DataFrame,
    by: Sequence[str],
    percents: Sequence[int],
    terms: Mapping[str, str],
) -> DataFrame:
    """Return each group's totals, cutoff buckets (``cuts``), sums above them and remaining quotas."""
    sum_exprs = [
        expr(f"coalesce(sum({sql}), 0) AS {name}") for name, sql in terms.items()
    ]
    group_window = Window.partitionBy(*by)
    window_counts = {
        "n_from": F.sum("rows").over(group_window.orderBy(desc("step"))),
        "n_rows": F.sum("rows").over(group_window),
    }
    cutoff_conditions = {
        p: f"size_{p} BETWEEN n_from - rows + 1 AND n_from" for p in percents
    }
    buckets_df = (
        scored_df.groupBy(*by, expr(SCORE_BUCKET_SQL).alias("step"))
        .agg(F.count("*").alias("rows"), *sum_exprs)
        .withColumns(window_counts)
        .select(
            "*", *alias_columns({f"size_{p}": top_count("n_rows", p) for p in percents})
        )
        .withColumn("is_cut", expr(" OR ".join(cutoff_conditions.values())))
    )
    cutoffs_sql = ", ".join(
        f"max(IF({condition}, step, NULL))" for condition in cutoff_conditions.values()
    )
    agg_exprs = [
        "max(n_rows) AS n_rows",
        f"array({cutoffs_sql}) AS cuts",
        "sum(IF(is_cut, rows, 0)) AS n_tied",
        "max(IF(is_cut, n_from, 0)) AS n_from_cut",
        *(f"sum({name}) AS {name}" for name in terms),
    ]
    for p in percents:
        above_cutoff = f"NOT is_cut AND n_from < size_{p}"
        agg_exprs.append(
            f"max(size_{p}) - sum(IF({above_cutoff}, rows, 0)) AS room_{p}"
        )
        agg_exprs += [
            f"sum(IF({above_cutoff}, {name}, 0)) AS {name}_above_{p}" for name in terms
        ]
    return buckets_df.groupBy(*by).agg(*map(expr, agg_exprs))
