"""Column names and table schemas shared by all jobs."""

from collections.abc import Iterable

STATION_KEY = ("station_id",)
DAY_KEY = ("station_id", "obs_date")
READING_KEY = ("station_id", "obs_time")
RUN_KEY = ("station_id", "issue_date")
SCORE_KEY = ("model_version", "station_id", "base_date")

LABEL = "next_day_rain"

# Daily and hourly variables provided by the weather service.
DAILY_MEASURES = (
    "temperature_2m_max",
    "temperature_2m_min",
    "temperature_2m_mean",
    "precipitation_sum",
    "wind_speed_10m_max",
    "wind_direction_10m_dominant",
    "precipitation_hours",
    "relative_humidity_2m_max",
    "relative_humidity_2m_min",
    "cloud_cover_mean",
    "surface_pressure_mean",
)
HOURLY_MEASURES = ("temperature_2m", "relative_humidity_2m", "pressure_msl")

# Daily measures aggregated from the morning and afternoon readings.
DAYPART_MEASURES = (
    "hourly_morning_pressure",
    "hourly_morning_humidity",
    "hourly_afternoon_humidity",
    "hourly_pressure_drop",
)
RAW_MEASURES = DAILY_MEASURES + DAYPART_MEASURES

# Lag, trend and rolling features: name -> (measure, lookback in rows).
LAGS = {
    **{
        f"lag_precip_{rows}": ("precipitation_sum", rows)
        for rows in (1, 2, 3, 7, 14, 30)
    },
    **{f"lag_temp_max_{rows}": ("temperature_2m_max", rows) for rows in (1, 2, 3, 7)},
}
WIND_TRENDS = {"wind_trend_3d": ("wind_speed_10m_max", 3)}
PRESSURE_TRENDS = {
    f"pressure_trend_{rows}d": ("surface_pressure_mean", rows) for rows in (1, 3, 7)
}
ROLLING_SUMS = {
    f"rolling_precip_{rows}": ("precipitation_sum", rows) for rows in (7, 30)
}
ROLLING_MEANS = {
    "rolling_temp_7": ("temperature_2m_mean", 7),
    "rolling_humidity_7": ("relative_humidity_2m_max", 7),
}

# The model's 38 input features by group, in design matrix order.
INPUT_GROUPS = {
    "daily": DAILY_MEASURES,
    "calendar": ("month", "sin_doy", "cos_doy"),
    "derived": ("dew_point", "rain_streak", *WIND_TRENDS),
    "lags": tuple(LAGS),
    "rolling": (*ROLLING_SUMS, *ROLLING_MEANS),
    "pressure_trends": tuple(PRESSURE_TRENDS),
    "hourly": DAYPART_MEASURES,
}
MODEL_INPUTS = tuple(name for group in INPUT_GROUPS.values() for name in group)

BOOSTED_MEMBERS = ("weighted", "histogram")
MEMBERS = (*BOOSTED_MEMBERS, "forest")
MEMBER_PROBABILITIES = tuple(f"p_{member}" for member in MEMBERS)


def format_ddl_columns(names: Iterable[str], data_type: str = "double") -> str:
    """Return a DDL string for columns of the same data type."""
    return ", ".join(f"{name} {data_type}" for name in names)


_INPUT_FIELDS = ", ".join(
    f"{name} {'int' if name in ('month', 'rain_streak') else 'double'}"
    for name in MODEL_INPUTS
)

DAILY_SCHEMA = f"station_id bigint, obs_date date, {format_ddl_columns(DAILY_MEASURES)}"
HOURLY_SCHEMA = (
    f"station_id bigint, obs_time timestamp_ntz, {format_ddl_columns(HOURLY_MEASURES)}"
)
RAW_SCHEMA = f"station_id bigint, obs_date date, {format_ddl_columns(RAW_MEASURES)}"
DAYPART_SCHEMA = (
    f"station_id bigint, obs_date date, {format_ddl_columns(DAYPART_MEASURES)}, "
    "n_morning bigint, n_afternoon bigint"
)
FEATURE_SCHEMA = (
    f"station_id bigint, obs_date date, {_INPUT_FIELDS}, day_of_year int, {LABEL} int"
)
FORECAST_SCHEMA = (
    "station_id bigint, prediction_date date, rain_tomorrow boolean, rain_probability_pct double, "
    "temp_high_c int, temp_high_f int, temp_low_c int, temp_low_f int, "
    "model string, based_on_data_up_to date"
)
NODE_SCHEMA = (
    "member_name string, tree_no bigint, node_no bigint, split_feature string, split_at double, "
    "left_no bigint, right_no bigint, leaf_value double, cover double, gain double"
)
