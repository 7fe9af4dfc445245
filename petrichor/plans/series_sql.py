"""DuckDB SQL equivalents of the queries in ``series``."""

from collections.abc import Sequence

from petrichor.columns import DAILY_MEASURES, HOURLY_MEASURES
from petrichor.plans.collection_sql import (
    CURRENT_DAILY,
    CURRENT_HOURLY,
    expand_template,
)


def fill_gaps_sql(
    source_sql: str, keys: str, time_column: str, measures: Sequence[str]
) -> str:
    """Build a query that interpolates missing measures and counts them in ``n_filled``."""
    epoch_expr = (
        "obs_date - DATE '1970-01-01'"
        if time_column == "obs_date"
        else f"epoch_us({time_column})"
    )
    neighbours_template = """
        lag(# IGNORE NULLS) OVER w AS #_a,
        lag(CASE WHEN # IS NOT NULL THEN d END IGNORE NULLS) OVER w AS #_s,
        lead(# IGNORE NULLS) OVER w AS #_b,
        lead(CASE WHEN # IS NOT NULL THEN d END IGNORE NULLS) OVER w AS #_t,
        # IS NULL AND count(#) OVER (w ROWS 3 PRECEDING) > 0 AS #_fills"""
    interpolation_template = """
        CASE WHEN NOT #_fills THEN # WHEN #_b IS NULL THEN #_a
             ELSE (#_b - #_a) / (#_t - #_s) * (d - #_s) + #_a END AS #"""
    return f"""
    SELECT {keys}, {time_column}, {expand_template(interpolation_template, measures)},
           {expand_template("#_fills::INT", measures, " + ")} AS n_filled
    FROM (
        SELECT *, {expand_template(neighbours_template, measures)} FROM (SELECT *, {epoch_expr} AS d FROM ({source_sql}))
        WINDOW w AS (PARTITION BY {keys} ORDER BY {time_column}))
    """


def _trailing_aggregate_sql(agg_function: str, measure: str, window_size: int) -> str:
    frame = f"(w ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)"
    agg_expr = f"{agg_function}({measure}) OVER {frame}"
    return f"CASE count({measure}) OVER {frame} WHEN {window_size} THEN {agg_expr} END"


LAGS_AND_TRENDS = f"""
    {expand_template("lag(precipitation_sum, #) OVER w AS lag_precip_#", ["1", "2", "3", "7", "14", "30"])},
    {expand_template("lag(temperature_2m_max, #) OVER w AS lag_temp_max_#", ["1", "2", "3", "7"])},
    wind_speed_10m_max - lag(wind_speed_10m_max, 3) OVER w AS wind_trend_3d,
    surface_pressure_mean - lag(surface_pressure_mean, 1) OVER w AS pressure_trend_1d,
    surface_pressure_mean - lag(surface_pressure_mean, 3) OVER w AS pressure_trend_3d,
    surface_pressure_mean - lag(surface_pressure_mean, 7) OVER w AS pressure_trend_7d
"""

ROLLING_INPUTS = f"""
    {_trailing_aggregate_sql("sum", "precipitation_sum", 7)} AS rolling_precip_7,
    {_trailing_aggregate_sql("sum", "precipitation_sum", 30)} AS rolling_precip_30,
    {_trailing_aggregate_sql("avg", "temperature_2m_mean", 7)} AS rolling_temp_7,
    {_trailing_aggregate_sql("avg", "relative_humidity_2m_max", 7)} AS rolling_humidity_7
"""

_MAGNUS_TERM = """(
    ln(CASE WHEN relative_humidity_2m_max < 1 THEN 1 ELSE relative_humidity_2m_max END / 100)
    + 17.625 * temperature_2m_mean / nullif(243.04 + temperature_2m_mean, 0))"""

SINGLE_ROW_INPUTS = f"""
    month(obs_date)::INT AS month, dayofyear(obs_date)::INT AS day_of_year,
    sin(2 * pi() * dayofyear(obs_date) / 365) AS sin_doy,
    cos(2 * pi() * dayofyear(obs_date) / 365) AS cos_doy,
    243.04 * {_MAGNUS_TERM} / nullif(17.625 - {_MAGNUS_TERM}, 0) AS dew_point
"""


def wet_runs_sql(source_sql: str, keys: str = "station_id") -> str:
    """Build a query adding a ``wet`` flag, streak ID (``spell``) and running length (``wet_run``)."""
    return f"""
    SELECT *, sum(wet) OVER (PARTITION BY {keys}, spell ORDER BY obs_date)::INT AS wet_run
    FROM (
        SELECT *, sum(1 - wet) OVER (PARTITION BY {keys} ORDER BY obs_date) AS spell
        FROM (SELECT *, coalesce(precipitation_sum > 1, false)::INT AS wet FROM ({source_sql})))
    """


STATION_WINDOW = "WINDOW w AS (PARTITION BY station_id ORDER BY obs_date)"

FILLED_DAILY = fill_gaps_sql(CURRENT_DAILY, "station_id", "obs_date", DAILY_MEASURES)

FILLED_HOURLY = fill_gaps_sql(CURRENT_HOURLY, "station_id", "obs_time", HOURLY_MEASURES)

LAG_TREND_FEATURES = f"SELECT station_id, obs_date, {LAGS_AND_TRENDS} FROM ({CURRENT_DAILY}) {STATION_WINDOW}"

ROLLING_FEATURES = f"SELECT station_id, obs_date, {ROLLING_INPUTS} FROM ({CURRENT_DAILY}) {STATION_WINDOW}"

SEASON_AND_DEW_POINT = (
    f"SELECT station_id, obs_date, {SINGLE_ROW_INPUTS} FROM ({CURRENT_DAILY})"
)

RAIN_STREAK = f"""
SELECT station_id, obs_date, wet, (sum(wet) OVER w)::INT AS wet_days_so_far,
       wet_days_so_far - wet_run AS wet_days_at_last_dry, lag(wet_run) OVER w AS rain_streak
FROM ({wet_runs_sql(CURRENT_DAILY)}) {STATION_WINDOW}
"""

NEXT_DAY_LABEL = f"""
SELECT station_id, obs_date,
       coalesce(lead(precipitation_sum) OVER w > 1, false)::INT AS next_day_rain,
       (lead(obs_date) OVER w - obs_date)::INT AS days_ahead,
       CASE WHEN lead(n_filled) OVER w = 1 THEN 'filled'
            WHEN lead(precipitation_sum) OVER w IS NULL THEN 'missing'
            ELSE 'observed' END AS label_source
FROM ({fill_gaps_sql(CURRENT_DAILY, "station_id", "obs_date", ["precipitation_sum"])}) {STATION_WINDOW}
QUALIFY days_ahead IS NOT NULL
"""
