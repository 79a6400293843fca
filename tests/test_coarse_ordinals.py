"""Tests for assigning coarse chronological ordinals to wide rows using only their key columns."""

import pytest

from tests.support import day
from tickerloom.learning.time_order import with_coarse_ordinal

SCHEMA = "ordinal long, trade_date date, ticker string"


def test_coarse_and_exact_ordinals_fall_on_same_side_of_every_boundary(spark):
    numbered_df = spark.createDataFrame(
        [(n, day(n // 5), "ABCab"[n % 5]) for n in range(20)], SCHEMA
    )
    boundaries = {0, 3, 4, 10, 17, 20}
    df = numbered_df.withColumnRenamed("ordinal", "exact")
    rows = with_coarse_ordinal(df, numbered_df, boundaries).collect()
    assert sorted(row.exact for row in rows) == list(range(20))
    assert all(
        (row.ordinal < boundary) == (row.exact < boundary)
        for row in rows
        for boundary in boundaries
    )


@pytest.mark.parametrize("first", [(day(0), "B"), (day(0), None), (None, "A")])
def test_returns_none_for_null_keys_or_duplicate_keys_across_boundary(spark, first):
    numbered_df = spark.createDataFrame([(0, *first), (1, day(0), "B")], SCHEMA)
    assert with_coarse_ordinal(numbered_df.drop("ordinal"), numbered_df, {1}) is None
