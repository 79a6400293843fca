"""Column names and date periods shared across jobs."""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import col


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar dates.

    The period bounds the size of a ticker's history: after deduplication, a ticker has at most
    one row per day in the period, regardless of input size.
    """

    first: date
    last: date

    @classmethod
    def of_years(cls, first_year: int, last_year: int) -> Self:
        """Create a period covering an inclusive range of full calendar years."""
        return cls(date(first_year, 1, 1), date(last_year, 12, 31))

    def covers(self, column: str = "trade_date") -> Column:
        """Return whether the date is within the period, or null for a null date."""
        return col(column).between(self.first, self.last)


STUDY_PERIOD = Period.of_years(2010, 2024)
FEATURE_PERIOD = Period.of_years(2018, 2024)

KEY_COLUMNS = ("ticker", "trade_date")
TIME_ORDER_COLUMNS = ("trade_date", "ticker")

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price", "adj_close")
QUOTE_COLUMNS = (*PRICE_COLUMNS, "volume")
ACCOUNTING_COLUMNS = (
    "reported_eps",
    "revenue",
    "net_income",
    "total_debt",
    "total_equity",
)
SNAPSHOT_COLUMNS = (
    "pe",
    "div_yield",
    "eps",
    "low_52w",
    "high_52w",
    "market_cap",
    "ebitda",
    "ps",
    "pb",
)

# Forward return horizons in rows, and the top percentage of each date's rows labelled 1.
HORIZONS = (1, 5)
TOP_PERCENTS = (50, 10)


def forward_return_name(horizon: int) -> str:
    """Return the column name for the forward return over the next ``horizon`` rows."""
    return f"ret_{horizon}d_ahead"


def target_name(horizon: int, top_percent: int) -> str:
    """Return the name of the column flagging the top ``top_percent`` of daily forward returns."""
    return f"target_{horizon}d_top{top_percent}"


def outcome_names(horizon: int) -> tuple[str, ...]:
    """Return a horizon's forward return column name, followed by its target column names."""
    return (
        forward_return_name(horizon),
        *(target_name(horizon, percent) for percent in TOP_PERCENTS),
    )


RETURN_COLUMN_BY_TARGET = {
    target_name(horizon, percent): forward_return_name(horizon)
    for horizon in HORIZONS
    for percent in TOP_PERCENTS
}
TARGETS = tuple(RETURN_COLUMN_BY_TARGET)
MAIN_TARGET = "target_1d_top50"
OUTCOMES = tuple(name for horizon in HORIZONS for name in outcome_names(horizon))

# Model features by category, in feature vector order.
TECHNICAL_FEATURES = (
    "ret_1d",
    "ret_5d",
    "ret_20d",
    "vol_20d",
    "vol_60d",
    "price_vs_ma10",
    "price_vs_ma50",
    "ema10",
    "ema20",
    "ema50",
    "rsi_14",
    "macd_line",
    "macd_signal",
    "macd_hist",
    "volume_z",
)
RATIO_FEATURES = (
    "log_mktcap",
    "pe",
    "pb",
    "ps",
    "div_yield",
    "ebitda_to_mktcap",
    "price_pos_in_52w",
    "earnings_yield",
    "book_to_price",
    "sales_to_price",
    "roe_proxy",
    "debt_to_equity_proxy",
    "eps_growth_proxy",
)
SECTOR_FEATURES = (
    "log_mktcap_sector_z",
    "pe_sector_z",
    "pb_sector_z",
    "ps_sector_z",
    "ebitda_mktcap_sector_z",
)
RANK_FEATURES = ("mktcap_rank", "pe_rank", "pb_rank", "value_rank")
CALENDAR_FEATURES = ("day_of_week", "month", "is_month_end", "is_quarter_end")
FUNDAMENTAL_FEATURES = (*RATIO_FEATURES, *SECTOR_FEATURES, *RANK_FEATURES)
FEATURES = (*TECHNICAL_FEATURES, *FUNDAMENTAL_FEATURES, *CALENDAR_FEATURES)
