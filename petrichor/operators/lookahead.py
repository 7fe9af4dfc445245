"""Point-in-time features, computed only from the data available on each row's date.

Interpolation is the only source of look-ahead. A gap that is still open on a given date has no
later observation, so it is forward-filled instead, including its earlier rows. This affects at most
the last ``MAX_FILLED_ROWS`` rows, so each feature is corrected for just those rows without
replaying the series.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petrichor.columns import (
    DAY_KEY,
    LABEL,
    LAGS,
    MODEL_INPUTS,
    PRESSURE_TRENDS,
    RAW_MEASURES,
    ROLLING_MEANS,
    ROLLING_SUMS,
    WIND_TRENDS,
)
from petrichor.defaults import MAX_FILLED_ROWS, RAIN_THRESHOLD_MM
from petrichor.functions.weather import dew_point, is_wet
from petrichor.operators.features import derive_inputs, next_row_rain_label
from petrichor.operators.series import series_window, is_last_row, lagged


def with_past_only_inputs(
    raw_df: DataFrame, threshold: float = RAIN_THRESHOLD_MM
) -> DataFrame:
    """Build labelled feature rows, each with a ``past`` struct of its point-in-time features."""
    window = series_window()
    gap_cols = {}
    for measure in RAW_MEASURES:
        recent = [
            F.col(measure),
            *(lagged(measure, n + 1, window) for n in range(MAX_FILLED_ROWS)),
        ]
        ages = (F.when(value.isNotNull(), age) for age, value in enumerate(recent))
        gap_cols |= {
            f"_held_{measure}": F.coalesce(*recent),
            f"_open_{measure}": F.coalesce(*ages),
        }

    def in_open_gap(measure: str, n_rows: int) -> Column:
        return F.col(f"_open_{measure}") > n_rows

    def get_correction(measure: str, n_rows: int) -> Column:
        """Return the adjustment that removes look-ahead from the value ``n_rows`` rows back."""
        difference = F.col(f"_held_{measure}") - lagged(measure, n_rows, window)
        return F.when(in_open_gap(measure, n_rows), difference).otherwise(0.0)

    def sum_corrections(measure: str, n_rows: int) -> Column:
        return sum(
            get_correction(measure, n)
            for n in range(1, min(n_rows + 1, MAX_FILLED_ROWS))
        )

    as_of = {name: F.col(name) for name in MODEL_INPUTS}
    as_of |= {measure: F.col(f"_held_{measure}") for measure in RAW_MEASURES}
    for name, (measure, n_rows) in LAGS.items():
        as_of[name] = F.when(in_open_gap(measure, n_rows), as_of[measure]).otherwise(
            as_of[name]
        )
    for name, (measure, n_rows) in (WIND_TRENDS | PRESSURE_TRENDS).items():
        change = as_of[measure] - lagged(measure, n_rows, window)
        as_of[name] = F.when(in_open_gap(measure, n_rows), 0.0).otherwise(change)
    for name, (measure, n_rows) in ROLLING_SUMS.items():
        as_of[name] += sum_corrections(measure, n_rows)
    for name, (measure, n_rows) in ROLLING_MEANS.items():
        as_of[name] += sum_corrections(measure, n_rows) / n_rows
    as_of["dew_point"] = dew_point(
        as_of["temperature_2m_mean"], as_of["relative_humidity_2m_max"]
    )
    for n_rows in range(1, MAX_FILLED_ROWS):
        extended_streak = lagged("rain_streak", n_rows, window) + n_rows
        streak = F.when(
            is_wet(as_of["precipitation_sum"], threshold), extended_streak
        ).otherwise(0)
        is_open = in_open_gap("precipitation_sum", n_rows)
        as_of["rain_streak"] = F.when(is_open, streak).otherwise(as_of["rain_streak"])

    return (
        derive_inputs(raw_df.withColumns(gap_cols), threshold=threshold)
        .select(
            *DAY_KEY,
            *MODEL_INPUTS,
            next_row_rain_label(window, threshold).alias(LABEL),
            F.struct(*(value.alias(name) for name, value in as_of.items())).alias(
                "past"
            ),
            is_last_row(window).alias("_is_last"),
        )
        .filter("NOT _is_last")
        .drop("_is_last")
        .dropna(subset=MODEL_INPUTS)
    )
