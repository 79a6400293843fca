"""Join cleaned prices, point-in-time attributes and the company snapshot into one panel."""

from pyspark.sql import DataFrame

from tickerloom.columns import KEY_COLUMNS, PRICE_COLUMNS
from tickerloom.operators.joins import RIGHT_SUFFIX, asof_join, left_join_suffixed
from tickerloom.operators.series import forward_fill


def join_attributes(prices: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left join attributes to prices on ticker and exact date.

    Attributes published on a non-trading day are missed; ``join_attributes_asof`` includes them.
    """
    return left_join_suffixed(prices, attributes, KEY_COLUMNS)


def join_attributes_asof(prices: DataFrame, attributes: DataFrame) -> DataFrame:
    """As-of join each price row to the latest attribute row, adding its date as ``known_on``."""
    return asof_join(prices, attributes, "known_on")


def forward_fill_attributes(panel: DataFrame) -> DataFrame:
    """Drop a join's suffixed right-side columns and forward-fill all but the keys and prices."""
    columns = [name for name in panel.columns if not name.endswith(RIGHT_SUFFIX)]
    return forward_fill(
        panel.select(*columns),
        [name for name in columns if name not in KEY_COLUMNS + PRICE_COLUMNS],
    )


def join_companies(panel: DataFrame, companies: DataFrame) -> DataFrame:
    """Left join the company columns to the panel on ticker.

    There is no broadcast hint: the company table grows with the panel, so Spark decides by size.
    """
    return panel.join(companies, "ticker", "left")
