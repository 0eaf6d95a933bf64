"""Helpers for comparing results and for building small extracts."""

import json
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from slotcast.sources.files import Location
from slotcast.sources.tables import SCHEMAS, get_declared_types
from slotcast.sources.workspace import FINISHED_MARKER, REPORT_FILE
from slotcast.statements import expand_includes, statement

_ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}
_INJECTED_FAILURES: list[tuple[str, str, Iterator[int]]] = []


def get_sample_data_dir(scale: str) -> str:
    """Return the directory of the sample extracts for a scale factor such as 'sf0.01'."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each extract in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def run_reference_statement(name: str, data_dir: str) -> pa.Table:
    """Run one of the library's reference SQL statements in DuckDB."""
    return connect_duckdb(data_dir).sql(statement(name)).to_arrow_table()


def query(sql: str, data_dir: str) -> pa.Table:
    """Run ad hoc SQL in DuckDB, expanding each ``{name}`` to the library statement of that name."""
    return connect_duckdb(data_dir).sql(expand_includes(sql)).to_arrow_table()


def values(df: DataFrame) -> list:
    """Collect the rows as sorted tuples, or as scalars if there is only one column."""
    rows = sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [value for (value,) in rows] if len(df.columns) == 1 else rows


def make_df(spark: SparkSession, **columns: Iterable) -> DataFrame:
    """Create a DataFrame from the given columns, inferring the schema from their values."""
    return spark.createDataFrame(
        pa.table({name: list(column) for name, column in columns.items()})
    )


def versions(work_dir: str | Path, pattern: str) -> list[Path]:
    """List the committed versions of the workspace outputs that match a glob pattern."""
    return sorted(
        marker.parent
        for marker in Path(work_dir).glob(f"{pattern}/v*/{FINISHED_MARKER}")
    )


def read_saved_report(work_dir: str, name: str) -> dict:
    return json.loads((versions(work_dir, name)[-1] / REPORT_FILE).read_text())


def inject_failure_before_commit(work_dir: str, path_part: str, after: int = 0) -> None:
    """Fail the job in ``work_dir`` once, just before it commits an output whose path contains ``path_part``.

    The first ``after`` matching commits succeed.
    """
    _INJECTED_FAILURES.append((work_dir, path_part, count(-after)))


@contextmanager
def stops_enabled() -> Iterator[None]:
    original_touch = Location.touch

    def touch_or_fail(location: Location) -> None:
        for work_dir, path_part, countdown in _INJECTED_FAILURES:
            if (
                location.path.startswith(work_dir)
                and path_part in location.path
                and next(countdown) == 0
            ):
                raise InterruptedError("the job was stopped")
        original_touch(location)

    with patch.object(Location, "touch", touch_or_fail):
        yield


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order. Doubles are compared with a small tolerance."""
    actual, expected = (_sort_table(table) for table in (actual, expected))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                (left, right) for left, right in pairs if left[name] != right[name]
            )
            raise AssertionError(
                f"column {name} differs: got {actual_row}, expected {expected_row}"
            )


def r2(actual, predicted) -> float:
    return 1 - np.mean((np.asarray(actual) - np.asarray(predicted)) ** 2) / np.var(
        np.asarray(actual)
    )


def predict_least_squares(
    numeric_features: list, categorical_features: pd.DataFrame, target
) -> np.ndarray:
    """Return least-squares predictions from a dense matrix of numeric and one-hot encoded features."""
    matrix = np.column_stack(
        [
            *numeric_features,
            pd.get_dummies(categorical_features.astype(str)).to_numpy(float),
        ]
    )
    return matrix @ np.linalg.lstsq(matrix, np.asarray(target, float))[0]


def write_extract(path: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Write rows of the extract ``name`` as one Parquet file. Columns missing from a row are null."""
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in get_declared_types(name).items()
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_extracts(
    data_dir: Path, base_dir: str | None = None, **tables: Iterable[Mapping]
) -> str:
    """Write the given extracts and return their directory. The rest are copied from ``base_dir``, or left empty."""
    for name in SCHEMAS:
        rows = (
            tables[name]
            if name in tables
            else read_extract(base_dir, name) if base_dir else []
        )
        write_extract(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def read_extract(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def _sort_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    order_by = ", ".join(f'"{field.name}"' for field in fields_floats_last)
    connection = duckdb.connect()
    connection.register("unsorted", table)
    return connection.sql(
        f"SELECT * FROM unsorted ORDER BY {order_by}"
    ).to_arrow_table()
