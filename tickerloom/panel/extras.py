"""Build a price panel that preserves any extra columns in the price files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    explode_outer,
    first,
    flatten,
    last,
    map_keys,
    sort_array,
    struct,
    try_element_at,
    when,
)

from tickerloom.columns import KEY_COLUMNS, QUOTE_COLUMNS, STUDY_PERIOD, Period
from tickerloom.operators.dedup import keep_last
from tickerloom.operators.series import forward_fill, full_history_window
from tickerloom.panel.cleaning import filter_to_period


def build_panel_with_extras(
    lines: DataFrame, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Keep the last line per ticker and date, and forward-fill volume and ``extras``.

    Files may have any number of extra columns, so each row stores its own in the parallel arrays
    ``extra_names`` and ``extra_values``. All forward fills share a single shuffle by ticker.
    """
    deduped_df = keep_last(
        filter_to_period(lines, period), KEY_COLUMNS, struct("file_id", "line_no")
    )
    all_extra_names = flatten(
        collect_set(map_keys("extras")).over(full_history_window())
    )
    fill_window = Window.partitionBy("ticker", "name").orderBy("trade_date")
    non_null_entry = when(col("value").isNotNull(), struct("name", "value"))
    return (
        forward_fill(deduped_df, ["volume"])
        .withColumn("names", array_distinct(all_extra_names))
        .withColumn("name", explode_outer("names"))
        .withColumn(
            "value",
            last(try_element_at("extras", "name"), ignorenulls=True).over(fill_window),
        )
        .groupBy(*KEY_COLUMNS)
        .agg(
            *(first(name).alias(name) for name in QUOTE_COLUMNS),
            sort_array(collect_list(non_null_entry)).alias("known"),
        )
        .selectExpr(
            *KEY_COLUMNS,
            *QUOTE_COLUMNS,
            "known.name AS extra_names",
            "known.value AS extra_values",
        )
    )
