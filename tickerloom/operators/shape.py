"""Helpers for validating, combining and reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, get, lit, posexplode, struct

from tickerloom.functions.numeric import as_column


def require_columns(df: DataFrame, names: Iterable[str], table_name: str) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing from ``df``."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"{table_name} lacks required columns: {', '.join(missing)}")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def alias_columns(columns: Mapping[str, Column | str]) -> list[Column]:
    """Return the mapping's values as columns, each aliased to its key."""
    return [as_column(value).alias(name) for name, value in columns.items()]


def record(**fields: Column | str) -> Column:
    """Build a struct column from the given fields."""
    return struct(*alias_columns(fields))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression so it is evaluated once per row, however often it is referenced later.

    Predicate pushdown inlines a projected expression into every reference in the filter. Spark does
    not push such filters past a generator, so exploding a one-element array acts as a barrier.
    """
    return explode(array(expr))


def unpivot(
    df: DataFrame, id_columns: Sequence[str], values: Iterable[Column | str]
) -> DataFrame:
    """Unpivot to one row per non-null value, with ``id_columns``, ``measure`` and ``value``.

    ``measure`` is the index into ``values``, since an integer is faster to shuffle and compare than
    a name. Use ``label_at_index`` to map it back to the name.
    """
    value_array = array(*(as_column(value).cast("double") for value in values))
    long_df = df.select(*id_columns, posexplode(value_array).alias("measure", "value"))
    return long_df.filter(col("value").isNotNull())


def label_at_index(index_column: str, labels: Iterable[str | int]) -> Column:
    """Look up the label at the zero-based position given by ``index_column``."""
    return get(lit(list(labels)), col(index_column))
