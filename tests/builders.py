"""Builders for small synthetic test datasets."""

import json
import uuid
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from petrichor.columns import DAILY_MEASURES, HOURLY_MEASURES, MEMBERS
from petrichor.sources.tables import SCHEMAS


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(days=offset)


def timestamp_at(hours: float) -> datetime:
    return datetime(2024, 1, 1) + timedelta(hours=hours)


def make_df(spark, table_or_schema: str, rows: list[dict]):
    """Create a DataFrame from dicts, filling omitted fields with null."""
    schema = SCHEMAS.get(table_or_schema, table_or_schema)
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def append_to_table(data_dir: str, name: str, rows: list[dict] | pa.Table) -> None:
    """Append rows to an input table as a new Parquet file."""
    folder = Path(data_dir) / f"{name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else _to_arrow_table(SCHEMAS[name], rows)
    pq.write_table(table, folder / f"{uuid.uuid4().hex}.parquet")


def append_history(data_dir: str, daily_rows: list[dict]) -> None:
    """Append daily rows, plus a morning and an afternoon hourly reading for each."""
    append_to_table(data_dir, "daily_obs", daily_rows)
    station_days = [
        ((row["obs_date"] - day(0)).days, row["station_id"]) for row in daily_rows
    ]
    readings = [
        hourly_row(24 * offset + hour, station_id)
        for offset, station_id in station_days
        for hour in (7, 16)
    ]
    append_to_table(data_dir, "hourly_obs", readings)


def read_sample_table(folder: str, name: str) -> pa.Table:
    return pq.read_table(f"{folder}/{name}.parquet")


def daily_row(offset: int, station_id: int = 1, fetched: float = 0, **measures) -> dict:
    keys = {
        "station_id": station_id,
        "obs_date": day(offset),
        "fetched_at": timestamp_at(fetched),
    }
    return keys | dict.fromkeys(DAILY_MEASURES, 10.0) | measures


def hourly_row(
    hours: float, station_id: int = 1, fetched: float = 0, **measures
) -> dict:
    keys = {
        "station_id": station_id,
        "obs_time": timestamp_at(hours),
        "fetched_at": timestamp_at(fetched),
    }
    return keys | dict.fromkeys(HOURLY_MEASURES, 10.0) | measures


def score(
    offset: int, probabilities, label, version: int = 1, scored: float = 0
) -> dict:
    probabilities = (
        probabilities
        if isinstance(probabilities, tuple)
        else (probabilities,) * len(MEMBERS)
    )
    return {
        "station_id": 1,
        "base_date": day(offset),
        "model_version": version,
        "next_day_rain": label,
        "scored_at": timestamp_at(scored),
        **{
            f"p_{member}": probability
            for member, probability in zip(MEMBERS, probabilities)
        },
    }


def payload_row(
    payload_id: int, resolution: str, series: dict, fetched: float = 0, **fields
) -> dict:
    """Build a raw response row compatible with both the archive and forecast schemas."""
    return {
        "payload_id": payload_id,
        "station_id": 1,
        "resolution": resolution,
        "start_date": day(0),
        "end_date": day(0),
        "issue_date": day(0),
        "fetched_at": timestamp_at(fetched),
        "http_status": 200,
        "response_body": json.dumps({resolution: series}),
        **fields,
    }


def daily_series(offsets, **measures) -> dict:
    defaults = {name: [10.0] * len(offsets) for name in DAILY_MEASURES}
    return (
        {"time": [day(offset).isoformat() for offset in offsets]} | defaults | measures
    )


def hourly_series(hours, **measures) -> dict:
    defaults = {name: [10.0] * len(hours) for name in HOURLY_MEASURES}
    return (
        {"time": [f"{timestamp_at(hour):%Y-%m-%dT%H:%M}" for hour in hours]}
        | defaults
        | measures
    )


def forecast_run(
    first_payload_id: int, issue_offset: int, offsets, station_id: int = 1, **measures
) -> list:
    """Build the daily and hourly response rows for one forecast run."""
    run_fields = {"station_id": station_id, "issue_date": day(issue_offset)}
    hours = [24 * offset + hour for offset in offsets for hour in (7, 16)]
    return [
        payload_row(
            first_payload_id, "daily", daily_series(offsets, **measures), **run_fields
        ),
        payload_row(first_payload_id + 1, "hourly", hourly_series(hours), **run_fields),
    ]


def tree_nodes(tree, member: str = "weighted", tree_no: int = 0) -> list[dict]:
    """Flatten nested ``(value, cover)`` or ``(feature, threshold, left, right)`` tuples into rows."""
    nodes = []

    def add_subtree(subtree) -> dict:
        node = {"member_name": member, "tree_no": tree_no, "node_no": len(nodes)}
        nodes.append(node)
        if len(subtree) == 2:
            node.update(
                split_feature="leaf", split_at=0.0, left_no=-1, right_no=-1, gain=0.0
            )
            node.update(leaf_value=float(subtree[0]), cover=float(subtree[1]))
        else:
            left = add_subtree(subtree[2])
            right = add_subtree(subtree[3])
            node.update(
                split_feature=subtree[0], split_at=subtree[1], leaf_value=0.0, gain=1.0
            )
            node.update(left_no=left["node_no"], right_no=right["node_no"])
            node.update(cover=left["cover"] + right["cover"])
        return node

    add_subtree(tree)
    return nodes


def ensemble_nodes(weighted=(0, 1), histogram=(0, 1), forest=(0.5, 1)) -> list[dict]:
    """Build node rows with one tree per ensemble member; by default all three predict 0.5."""
    trees = zip((weighted, histogram, forest), MEMBERS)
    return [node for tree, member in trees for node in tree_nodes(tree, member)]


def _to_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))
