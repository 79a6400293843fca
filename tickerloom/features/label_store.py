"""A label table that is updated incrementally when prices change."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tickerloom.columns import (
    HORIZONS,
    KEY_COLUMNS,
    TIME_ORDER_COLUMNS,
    TOP_PERCENTS,
    forward_return_name,
    target_name,
)
from tickerloom.features.labels import (
    with_forward_returns,
    with_label_date,
    with_labels,
)
from tickerloom.sources.upsert_table import UpsertTable
from tickerloom.storage import materialize


class LabelStore:
    """Stores forward returns, targets and ``label_date`` per ticker and date.

    Each row also records its latest change: ``n_flipped`` counts the targets that flipped, and
    ``change_kind`` is ``inserted``, ``relabelled`` or, if no target flipped, ``repriced``.
    """

    def __init__(
        self, spark: SparkSession, path: str, horizons: Sequence[int] = HORIZONS
    ) -> None:
        self.table = UpsertTable(spark, path, TIME_ORDER_COLUMNS)
        self._horizons = horizons
        self._returns = ["label_date", *map(forward_return_name, horizons)]
        self._targets = [
            target_name(h, top_percent)
            for h in horizons
            for top_percent in TOP_PERCENTS
        ]

    def refresh(self, history_df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Upsert labels from some tickers' current, materialized prices and return the changed rows.

        Each ticker's history must extend to its latest date, and start at either its first date or
        a date with a non-null price. Returns are recomputed for these rows only. Thresholds are
        recomputed only on dates where a return changed, which can relabel any ticker on those dates.
        """
        dated_df = with_label_date(history_df, max(self._horizons))
        returns_df = with_forward_returns(dated_df, self._horizons).select(
            *KEY_COLUMNS, *self._returns
        )
        if not self.table.exists():
            labels_df = with_labels(materialize(returns_df), self._horizons)
            return self.table.upsert(
                self._changes(labels_df, labels_df.limit(0)), batch_id
            )

        previous_df = self.table.lookup(history_df.select(*TIME_ORDER_COLUMNS))
        changed_df = materialize(
            _find_changed_rows(returns_df, previous_df).drop("old")
        )
        existing_df = materialize(self.table.lookup(changed_df.select("trade_date")))
        unchanged_df = existing_df.select(*returns_df.columns).join(
            changed_df, list(KEY_COLUMNS), "left_anti"
        )
        labels_df = with_labels(
            materialize(unchanged_df.unionByName(changed_df)), self._horizons
        )
        return self.table.upsert(self._changes(labels_df, existing_df), batch_id)

    def _changes(self, labels_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        flip_flags = [
            (col(name) != col(f"old.{name}")).cast("int") for name in self._targets
        ]
        change_kind = (
            when(col("old").isNull(), "inserted")
            .when(col("n_flipped") > 0, "relabelled")
            .otherwise("repriced")
        )
        return (
            _find_changed_rows(labels_df, existing_df)
            .withColumn("n_flipped", coalesce(sum(flip_flags), lit(0)))
            .withColumn("change_kind", change_kind)
            .drop("old")
        )


def _find_changed_rows(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return rows that are new or differ from ``existing_df``, with the previous values in ``old``."""
    value_struct = struct(
        *(name for name in incoming_df.columns if name not in KEY_COLUMNS)
    )
    joined_df = incoming_df.join(
        existing_df.select(*KEY_COLUMNS, value_struct.alias("old")),
        list(KEY_COLUMNS),
        "left",
    )
    return joined_df.filter(~value_struct.eqNullSafe(col("old")))
