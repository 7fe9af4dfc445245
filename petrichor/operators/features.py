"""Feature and label definitions shared by training and serving."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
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
    RUN_KEY,
    STATION_KEY,
    WIND_TRENDS,
)
from petrichor.defaults import RAIN_THRESHOLD_MM
from petrichor.functions.weather import any_null, calendar_features, dew_point, is_wet
from petrichor.operators.interpolation import fill_gaps
from petrichor.operators.series import (
    series_window,
    is_last_row,
    lagged,
    streak_length,
    trailing_mean,
    trailing_sum,
    trend,
)

# Number of leading rows in a series that lack the history to compute every feature.
WARM_UP_ROWS = max(n_rows for _, n_rows in (LAGS | ROLLING_SUMS).values())

# Feature differences below this are rounding errors from floating-point summation order.
INPUT_TOLERANCE = 1e-9


def single_row_inputs() -> dict[str, Column]:
    """Return the calendar and dew point features."""
    dew_point_expr = dew_point(
        F.col("temperature_2m_mean"), F.col("relative_humidity_2m_max")
    )
    return {**calendar_features(F.col("obs_date")), "dew_point": dew_point_expr}


def lag_and_trend_inputs(window: WindowSpec) -> dict[str, Column]:
    """Return precipitation and temperature lags, and wind and pressure trends."""
    return {
        **{name: lagged(*spec, window) for name, spec in LAGS.items()},
        **{
            name: trend(*spec, window)
            for name, spec in (WIND_TRENDS | PRESSURE_TRENDS).items()
        },
    }


def rolling_inputs(window: WindowSpec) -> dict[str, Column]:
    """Return trailing sums and means, excluding the current row."""
    return {
        **{name: trailing_sum(*spec, window) for name, spec in ROLLING_SUMS.items()},
        **{name: trailing_mean(*spec, window) for name, spec in ROLLING_MEANS.items()},
    }


def next_row_rain_label(
    window: WindowSpec, threshold: float = RAIN_THRESHOLD_MM
) -> Column:
    """Return 1 if the next row in the series is wet, or 0 if it is dry or has no reading."""
    return is_wet(F.lead("precipitation_sum").over(window), threshold).cast("int")


def derive_inputs(
    raw_df: DataFrame,
    keys: Sequence[str] = STATION_KEY,
    threshold: float = RAIN_THRESHOLD_MM,
) -> DataFrame:
    """Interpolate gaps, then add ``row_no`` and all derived features, in a single shuffle."""
    window = series_window(keys)
    rain_streak = streak_length(
        is_wet(F.col("precipitation_sum"), threshold), "row_no", window
    )
    feature_exprs = (
        single_row_inputs() | lag_and_trend_inputs(window) | rolling_inputs(window)
    )
    filled_df = fill_gaps(
        raw_df, keys, "obs_date", RAW_MEASURES, row_number_as="row_no"
    )
    return filled_df.withColumns(feature_exprs | {"rain_streak": rain_streak})


def labelled_features(
    raw_df: DataFrame, keep: Sequence[str] = (), threshold: float = RAIN_THRESHOLD_MM
) -> DataFrame:
    """Build training rows, dropping those with a null feature or no next row for the label.

    The columns in ``keep`` pass through unchanged.
    """
    window = series_window()
    return (
        derive_inputs(raw_df, STATION_KEY, threshold)
        .withColumns(
            {
                LABEL: next_row_rain_label(window, threshold),
                "_is_last": is_last_row(window),
            }
        )
        .filter(~F.col("_is_last"))
        .select(*DAY_KEY, *MODEL_INPUTS, "day_of_year", LABEL, *keep)
        .dropna(subset=MODEL_INPUTS)
    )


def unlabelled_features(
    recent_df: DataFrame, keep: Sequence[str] = (), threshold: float = RAIN_THRESHOLD_MM
) -> DataFrame:
    """Build serving rows, dropping those with a null feature.

    Each forecast run is a separate series. The columns in ``keep`` pass through unchanged.
    """
    return (
        derive_inputs(recent_df, RUN_KEY, threshold)
        .select(*RUN_KEY, "obs_date", *MODEL_INPUTS, "day_of_year", *keep)
        .dropna(subset=MODEL_INPUTS)
    )


def count_changed_inputs(struct_col: str) -> Column:
    """Count the features that differ from those in ``struct_col``; null if any value is null."""
    flags = (
        f"int(abs({name} - {struct_col}.{name}) > {INPUT_TOLERANCE})"
        for name in MODEL_INPUTS
    )
    return F.expr(" + ".join(flags))


def with_recompute_bounds(
    raw_df: DataFrame, change_ranges_df: DataFrame, threshold: float = RAIN_THRESHOLD_MM
) -> DataFrame:
    """Add recompute date bounds to each station's (first_change, last_change) range.

    A *barrier* is a dry row with no null measures, which no interpolation or streak can cross.
    Features are therefore affected only from the last barrier before the changes until one warm-up
    period past the first barrier after them. Recomputing them needs input rows starting at a
    barrier one warm-up period earlier and ending one barrier later.
    A bound is null if ``raw_df`` has too few barriers; the range is then unbounded on that side.
    """
    obs_date = F.col("obs_date")
    is_before = obs_date < F.col("first_change")
    is_after = obs_date > F.col("last_change")
    bounds_df = (
        raw_df.dropna(subset=RAW_MEASURES)
        .filter(~is_wet(F.col("precipitation_sum"), threshold))
        .join(change_ranges_df, "station_id")
        .groupBy("station_id")
        .agg(
            F.sort_array(F.collect_list(F.when(is_before, obs_date)), asc=False).alias(
                "earlier"
            ),
            F.sort_array(F.collect_list(F.when(is_after, obs_date))).alias("later"),
        )
        .select(
            "station_id",
            F.get("earlier", WARM_UP_ROWS).alias("needed_from"),
            F.get("earlier", 0).alias("affected_from"),
            F.get("later", WARM_UP_ROWS).alias("affected_until"),
            F.get("later", WARM_UP_ROWS + 1).alias("needed_until"),
        )
    )
    return change_ranges_df.join(bounds_df, "station_id", "left")


def get_changed_date_ranges(changed_days_df: DataFrame) -> DataFrame:
    """Return each station's ``first_change`` and ``last_change`` dates."""
    return changed_days_df.groupBy("station_id").agg(
        F.min("obs_date").alias("first_change"), F.max("obs_date").alias("last_change")
    )


def select_recompute_rows(
    raw_df: DataFrame, changed_days_df: DataFrame, threshold: float = RAIN_THRESHOLD_MM
) -> DataFrame:
    """Select the raw rows needed to recompute all features affected by the changed days.

    Rows whose features may change are flagged as ``affected``; see ``with_recompute_bounds``.
    """

    def in_bounds(prefix: str) -> Column:
        start, end = (
            F.coalesce(f"{prefix}_{suffix}", "obs_date") for suffix in ("from", "until")
        )
        return F.col("obs_date").between(start, end)

    bounds_df = with_recompute_bounds(
        raw_df, get_changed_date_ranges(changed_days_df), threshold
    )
    recompute_df = raw_df.join(bounds_df, "station_id").filter(in_bounds("needed"))
    return recompute_df.select(*raw_df.columns, in_bounds("affected").alias("affected"))


def prune_recompute_rows(
    recompute_df: DataFrame,
    changed_days_df: DataFrame,
    threshold: float = RAIN_THRESHOLD_MM,
) -> DataFrame:
    """Drop ``select_recompute_rows`` rows that lie between two changes and are needed by neither.

    Each change's range is measured in unchanged barriers; see ``with_recompute_bounds``.
    """
    is_dry = ~is_wet(F.col("precipitation_sum"), threshold)
    is_barrier = F.isnull("_changed") & ~any_null(RAW_MEASURES) & is_dry
    frame = (Window.unboundedPreceding, Window.currentRow)
    asc_window = series_window().rowsBetween(*frame)
    desc_window = (
        Window.partitionBy(*STATION_KEY).orderBy(F.desc("obs_date")).rowsBetween(*frame)
    )
    barrier_count = F.col("_barriers")
    count_at_change = F.when(F.col("_changed"), barrier_count)

    def is_near_change(max_ahead: int, max_behind: int) -> Column:
        return F.expr(f"(_ahead <= {max_ahead} OR _behind <= {max_behind}) IS TRUE")

    change_flags_df = changed_days_df.select(
        *DAY_KEY, F.lit(True).alias("_changed")
    ).distinct()
    return (
        recompute_df.join(change_flags_df, list(DAY_KEY), "left")
        .withColumn("_barriers", F.count_if(is_barrier).over(asc_window))
        .withColumn("_behind", barrier_count - F.max(count_at_change).over(asc_window))
        .withColumn("_ahead", F.min(count_at_change).over(desc_window) - barrier_count)
        .filter(is_near_change(WARM_UP_ROWS, WARM_UP_ROWS + 2))
        .withColumn("affected", F.col("affected") & is_near_change(0, WARM_UP_ROWS + 1))
        .select(*recompute_df.columns)
    )
