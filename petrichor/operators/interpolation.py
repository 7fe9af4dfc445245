"""Time-weighted linear interpolation of short gaps.

Each measure is filled independently, and leading nulls are preserved. In every later run of nulls
the first ``limit`` rows are interpolated between the surrounding observations, or forward-filled
if no observation follows. Interpolation therefore uses future values, and bearings are treated as
linear rather than circular quantities.

Both operators first add, per row and measure, the ``value`` and ``clock`` (numeric time) of the
last observation at or before the row and of the first one after it, then apply the same formula.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from petrichor.defaults import MAX_FILLED_ROWS
from petrichor.functions.weather import any_null


def fill_gaps(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    measures: Sequence[str],
    limit: int = MAX_FILLED_ROWS,
    row_number_as: str | None = None,
) -> DataFrame:
    """Interpolate bounded-length series, such as daily ones, and add a per-row ``n_filled`` count.

    ``row_number_as`` also adds a 1-based row number within each series, without an extra pass.
    """
    filled_df = _interpolate_nulls(
        _with_neighbours(rows, keys, time, measures, limit), measures
    )
    row_number_cols = [F.col("_row").alias(row_number_as)] if row_number_as else []
    return filled_df.select(*rows.columns, "n_filled", *row_number_cols)


def fill_gaps_by_day(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    measures: Sequence[str],
    limit: int = MAX_FILLED_ROWS,
) -> DataFrame:
    """Fill sub-daily series of any length like ``fill_gaps``. Keys and times must not be null.

    Readings are only sorted per series and day, which avoids skew from high-volume stations.
    Neighbours on other days come from a window over daily summary rows, and only days that contain
    a gap are searched.
    """
    day_keys = [*keys, "_day"]
    # The join below implies this filter. Applying it to all branches enables shuffle reuse.
    keys_not_null = " AND ".join(f"{name} IS NOT NULL" for name in day_keys)
    dated_df = rows.withColumn("_day", F.to_date(time)).filter(keys_not_null)
    by_day_df = dated_df.repartition(*day_keys)
    cross_day_df = _find_cross_day_neighbours(by_day_df, keys, time, measures)
    gap_days_df = _with_neighbours(
        by_day_df.join(cross_day_df, day_keys), day_keys, time, measures, limit
    )

    exprs = {}
    for measure in measures:
        within_limit = f"_row + _rows_since_{measure} <= {limit}"
        for field in ("value", "clock"):
            prev_col = f"_prev_{field}_{measure}"
            next_col = f"_next_{field}_{measure}"
            exprs[prev_col] = (
                f"coalesce({prev_col}, IF({within_limit}, {prev_col}_beyond, NULL))"
            )
            exprs[next_col] = f"coalesce({next_col}, {next_col}_beyond)"
    neighbours_df = gap_days_df.withColumns(
        {name: F.expr(sql) for name, sql in exprs.items()}
    )
    filled_df = _interpolate_nulls(neighbours_df.filter(any_null(measures)), measures)
    non_null_df = dated_df.filter(~any_null(measures)).withColumn("n_filled", F.lit(0))
    output_cols = [*rows.columns, "n_filled"]
    return filled_df.select(output_cols).union(non_null_df.select(output_cols))


def _window_spec_sql(keys: Sequence[str], order_by: str) -> str:
    return f"PARTITION BY {', '.join(keys)} ORDER BY {order_by}"


def _preceding_window_sql(
    keys: Sequence[str], order_by: str, until: str = "1 PRECEDING"
) -> str:
    return f"({_window_spec_sql(keys, order_by)} ROWS BETWEEN UNBOUNDED PRECEDING AND {until})"


def _following_window_sql(keys: Sequence[str], order_by: str) -> str:
    """Return the SQL for a window over all following rows.

    A descending sort gives an expanding frame; Spark would rescan a shrinking one for every row.
    """
    return _preceding_window_sql(keys, f"{order_by} DESC")


def _if_observed_sql(measure: str, column: str) -> str:
    return f"IF({measure} IS NULL, NULL, {column})"


def _with_numeric_time(rows: DataFrame, time: str) -> DataFrame:
    """Add ``_clock``, the time since the epoch in days or wall-clock microseconds."""
    if isinstance(rows.schema[time].dataType, DateType):
        time_sql = f"unix_date({time})"
    else:
        # Unlike unix_micros, this subtraction is independent of the time zone.
        time_sql = (
            f"CAST({time} - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(18, 6)) * 1000000"
        )
    return rows.selectExpr("*", f"double({time_sql}) AS _clock")


def _with_neighbours(
    rows: DataFrame, keys: Sequence[str], time: str, measures: Sequence[str], limit: int
) -> DataFrame:
    """Add each measure's previous and next observations.

    Also add the row number ``_row``, and ``_reach``, which is ``_clock`` lagged by ``limit`` rows.
    """

    def build_neighbour_exprs(side: str, agg_fn: str, window: str) -> list[str]:
        return [
            *(
                f"last({name}) IGNORE NULLS OVER {window} _{side}_value_{name}"
                for name in measures
            ),
            *(
                f"{agg_fn}({_if_observed_sql(name, '_clock')}) OVER {window} _{side}_clock_{name}"
                for name in measures
            ),
        ]

    return (
        _with_numeric_time(rows, time)
        .selectExpr(
            "*",
            *build_neighbour_exprs("next", "min", _following_window_sql(keys, time)),
        )
        .selectExpr(
            "*",
            *build_neighbour_exprs(
                "prev", "max", _preceding_window_sql(keys, time, until="CURRENT ROW")
            ),
            f"row_number() OVER ({_window_spec_sql(keys, time)}) AS _row",
            f"lag(_clock, {limit}) OVER ({_window_spec_sql(keys, time)}) AS _reach",
        )
    )


def _find_cross_day_neighbours(
    rows: DataFrame, keys: Sequence[str], time: str, measures: Sequence[str]
) -> DataFrame:
    """Find the nearest observations on other days for each day that contains a null.

    Also count the rows between the previous observation and the start of the day.
    """
    preceding = _preceding_window_sql(keys, "_day")
    following = _following_window_sql(keys, "_day")
    agg_exprs = ["count(*) AS _n_rows"]
    window_exprs = []
    for measure in measures:
        time_sql = _if_observed_sql(measure, "_clock")
        for side, agg_fn, window in (
            ("prev", "max", preceding),
            ("next", "min", following),
        ):
            aggs = {
                "value": f"{agg_fn}_by({measure}, {time_sql})",
                "clock": f"{agg_fn}({time_sql})",
            }
            for field, agg_sql in aggs.items():
                name = f"_{side}_{field}_{measure}"
                agg_exprs.append(f"{agg_sql} AS {name}")
                window_exprs.append(
                    f"last({name}) IGNORE NULLS OVER {window} AS {name}_beyond"
                )
        agg_exprs.append(
            f"max({_if_observed_sql(measure, '_row')}) AS _last_row_{measure}"
        )
        last_observed_row = f"max(_offset + _last_row_{measure}) OVER {preceding}"
        window_exprs.append(f"_offset - {last_observed_row} AS _rows_since_{measure}")
    return (
        _with_numeric_time(rows, time)
        .selectExpr(
            "*",
            f"row_number() OVER ({_window_spec_sql([*keys, '_day'], time)}) AS _row",
        )
        .groupBy(*keys, "_day")
        .agg(F.bool_or(any_null(measures)).alias("_has_gap"), *map(F.expr, agg_exprs))
        .selectExpr("*", f"coalesce(sum(_n_rows) OVER {preceding}, 0) AS _offset")
        .selectExpr(*keys, "_day", "_has_gap", *window_exprs)
        .filter("_has_gap")
    )


def _interpolate_nulls(neighbours_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Linearly interpolate nulls between their neighbours, leaving observed values unchanged.

    The formula is kept short on purpose: with 15 measures, a longer one makes Spark generate a
    method too large for the JVM to compile.
    """
    exprs, flags = {}, []
    for measure in measures:
        y0 = f"_prev_value_{measure}"
        t0 = f"_prev_clock_{measure}"
        y1 = f"_next_value_{measure}"
        t1 = f"_next_clock_{measure}"
        slope = f"IF({y1} IS NULL, 0, try_divide({y1} - {y0}, {t1} - {t0}))"
        interpolated = f"{slope} * (_clock - {t0}) + {y0}"
        exprs[measure] = F.expr(
            f"coalesce({measure}, IF({t0} < _reach, NULL, {interpolated}))"
        )
        flags.append(
            f"CASE WHEN {t0} < _reach THEN 0 WHEN {t0} < _clock THEN 1 ELSE 0 END"
        )
    return neighbours_df.withColumns({**exprs, "n_filled": F.expr(" + ".join(flags))})
