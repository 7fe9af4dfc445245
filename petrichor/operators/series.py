"""Window expressions for daily time series. Offsets count rows, not calendar days.

The input must have at most one row per series and date. Window partition size is then bounded by
the date range (a century is 36,525 rows), regardless of a station's raw row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from petrichor.columns import STATION_KEY


def series_window(
    keys: Sequence[str] = STATION_KEY, date_col: str = "obs_date"
) -> WindowSpec:
    """Return the date-ordered, per-series spec that the other functions take as ``window``."""
    return Window.partitionBy(*keys).orderBy(date_col)


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return a window over all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Return a window over all rows preceding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_window(window: WindowSpec) -> WindowSpec:
    """Return a window over the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def lagged(measure: str, n_rows: int, window: WindowSpec) -> Column:
    """Return the measure lagged by ``n_rows`` rows."""
    return F.lag(measure, n_rows).over(window)


def trend(measure: str, n_rows: int, window: WindowSpec) -> Column:
    """Return the current value minus the value ``n_rows`` rows earlier."""
    return F.col(measure) - lagged(measure, n_rows, window)


def trailing_sum(measure: str, n_rows: int, window: WindowSpec) -> Column:
    """Sum the previous ``n_rows`` rows; null if any of them is missing or null."""
    frame = window.rowsBetween(-n_rows, -1)
    return F.when(F.count(measure).over(frame) == n_rows, F.sum(measure).over(frame))


def trailing_mean(measure: str, n_rows: int, window: WindowSpec) -> Column:
    """Average the previous ``n_rows`` rows; null if any of them is missing or null."""
    return trailing_sum(measure, n_rows, window) / n_rows


def running_count(condition: Column, window: WindowSpec) -> Column:
    """Count the rows matching ``condition``, up to and including the current row."""
    return F.count_if(condition).over(cumulative_window(window))


def forward_fill(value: Column, condition: Column, window: WindowSpec) -> Column:
    """Forward-fill ``value`` from rows matching ``condition``; null before the first match."""
    return F.last(F.when(condition, value), ignorenulls=True).over(
        cumulative_window(window)
    )


def is_last_row(window: WindowSpec) -> Column:
    """Check whether the current row is the last in its series."""
    return F.lead(F.lit(False), 1, True).over(window)


def streak_length(condition: Column, row_number_col: str, window: WindowSpec) -> Column:
    """Count the consecutive rows matching ``condition``, ending at the previous row.

    ``row_number_col`` must hold 1-based row numbers within the series. The first row gets null.
    """
    last_reset = F.max(F.when(condition, 0).otherwise(F.col(row_number_col))).over(
        before(window)
    )
    return F.col(row_number_col) - 1 - last_reset
