"""Helpers for inspecting and comparing results."""

import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from petrichor.sources.tables import SCHEMAS


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as 'sf0.01'."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.sql(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_list(left.type):
            assert pc.list_value_length(left).equals(pc.list_value_length(right)), name
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        assert left.type == right.type, f"{name}: {left.type} is not {right.type}"
        assert left.is_null().equals(right.is_null()), f"{name}: nulls differ"
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=0, atol=tolerance, err_msg=name
            )
        else:
            assert left.equals(right), f"{name}: values differ"


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect a column into a list, sorted by `order_by` (default: `obs_date`)."""
    sort_keys = [(key, "ascending") for key in order_by or ("obs_date",)]
    return df.toArrow().sort_by(sort_keys)[column].to_pylist()


def roc_auc(labels, scores) -> float:
    """Compute the area under the ROC curve from the rank sum of the positive class."""
    is_positive = np.asarray(labels) == 1
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    return (ranks[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def get_file_mtimes(directory: str) -> dict[str, int]:
    """Map each path under a directory to its modification time, for detecting writes."""
    return {str(path): path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


def simulate_interrupted_write(directory: str) -> None:
    """Delete the _SUCCESS marker so that a completed write appears interrupted."""
    (Path(directory) / "_SUCCESS").unlink()


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that rounding error cannot change the row order."""
    fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])
