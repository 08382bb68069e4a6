"""Helpers for building small test tables and comparing results."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from zonecover.sources.tables import SCHEMAS

_DUCKDB_TYPES = {
    "array<array<struct<x:double,y:double>>>": "struct(x double, y double)[][]",
    "array<string>": "string[]",
    "timestamp_ntz": "timestamp",
    "<": "(",
    ">": ")",
    ":": " ",
}


def arrow_table(name: str, rows: Iterable[Mapping] = ()) -> pa.Table:
    """Build an Arrow table with the named table's schema. Omitted columns are null."""
    schema_ddl = SCHEMAS[name]
    for spark_syntax, duckdb_syntax in _DUCKDB_TYPES.items():
        schema_ddl = schema_ddl.replace(spark_syntax, duckdb_syntax)
    conn = duckdb.connect()
    conn.execute(f"CREATE TABLE t ({schema_ddl})")
    return pa.Table.from_pylist(list(rows), conn.table("t").to_arrow_table().schema)


def table(spark: SparkSession, name: str, rows: Iterable[Mapping] = ()) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), SCHEMAS[name])


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> Path:
    """Write every known table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return data_dir


def read_table(data_dir: Path, name: str) -> list[dict]:
    return pq.read_table(data_dir / f"{name}.parquet").to_pylist()


def run_sql(data_dir: Path, query: str) -> list[dict]:
    conn = duckdb.connect()
    for name in SCHEMAS:
        conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return conn.sql(query).to_arrow_table().to_pylist()


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as sorted scalars for a single column."""
    rows = sorted((tuple(row) for row in df.select(*columns).collect()), key=_sort_key)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that the rows match in any order, with a tolerance of 1e-9 for floats."""
    actual = collect_records(actual) if isinstance(actual, DataFrame) else actual

    def sort_rows(rows: list[dict]) -> list[dict]:
        return sorted(
            rows, key=lambda row: _sort_key(row[name] for name in sorted(row))
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        if actual_row != expected_row:
            assert actual_row == {
                name: _approx_if_float(value) for name, value in expected_row.items()
            }
    assert len(actual) == len(expected)


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written so far by this local session."""
    return _get_status_store(spark).executorList(True).head().totalShuffleWrite()


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for the stages run inside the block."""

    def iter_stages_newest_first() -> Iterator:
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            _get_status_store(spark)
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    last_stage_id = next((stage.stageId() for stage in iter_stages_newest_first()), -1)
    new_stages = []
    yield new_stages
    new_stages += takewhile(
        lambda stage: stage.stageId() > last_stage_id, iter_stages_newest_first()
    )


def remove_files(files: DataFrame) -> None:
    """Delete local files created by a test. Intended as a ``delete`` callback."""
    for uri in values(files, "uri"):
        local(uri).unlink()


def ring(*points: tuple[float, float]) -> list[dict]:
    return [{"x": float(x), "y": float(y)} for x, y in points]


def square(x: float, y: float, side: float = 1) -> list[dict]:
    """Return a square as a closed clockwise ring with its lower left corner at ``x``, ``y``."""
    return ring((x, y), (x, y + side), (x + side, y + side), (x + side, y), (x, y))


def shape(*rings: list[dict]) -> dict:
    return {"kind": "Polygon", "rings": list(rings)}


def put_files(directory: Path, files: Mapping[str, bytes]) -> Path:
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content)
    return directory


def get_file_mtimes(directory: Path | str, pattern: str = "*") -> dict[str, int]:
    """Return each file's modification time, so tests can check that it was not rewritten."""
    names = list_relative_files(directory, pattern)
    return {name: (local(directory) / name).stat().st_mtime_ns for name in names}


def list_relative_files(directory: Path | str, pattern: str = "*") -> list[str]:
    root = local(directory)
    return sorted(
        str(path.relative_to(root)) for path in root.rglob(pattern) if path.is_file()
    )


def local(uri: Path | str) -> Path:
    return Path(str(uri).removeprefix("file:"))


def _get_status_store(spark: SparkSession):
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    return jvm_context.statusStore()


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def _sort_key(row: Iterable) -> list:
    return [
        (v is not None, round(v + 1e-7, 5) if isinstance(v, float) else v) for v in row
    ]
