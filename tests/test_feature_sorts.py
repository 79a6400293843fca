"""Tests that feature engineering sorts prices only once, before feature columns widen the rows."""

import re

from tickerloom.columns import KEY_COLUMNS
from tickerloom.features.dataset import with_features


def test_non_broadcast_profile_join_adds_no_extra_sort(spark, capsys):
    prices_df = spark.createDataFrame([], "a string, b date, c double, d double")
    profile_schema = (
        "ticker string, eps double, pb double, low_52w double, high_52w double"
    )
    # Spark has no size statistics for these DataFrames, so it broadcasts neither.
    profiles_df = spark.createDataFrame([], profile_schema)
    with_features(
        prices_df.toDF(*KEY_COLUMNS, "adj_close", "volume"), profiles_df
    ).explain()
    plan = capsys.readouterr().out
    assert "Broadcast" not in plan and len(re.findall(r"\bSort \[", plan)) == 1
