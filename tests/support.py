"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillhouse import schema
from tillhouse.operators.lists import VALUE_ENTRIES
from tillhouse.operators.skew import MAX_GROUP_ROWS
from tillhouse.schema import Table
from tillhouse.sources.snapshots import Snapshot
from tillhouse.sources.tables import table_path

FEEDS = (schema.LINE_CHANGES, schema.PRICE_UPDATES, schema.KEY_CHANGES)
INPUT_TABLES = (*schema.RAW_TABLES, *schema.INGESTED_TABLES, *FEEDS)

# Force small tables through the large-scale code paths. Results must also be independent of the session time zone.
LARGE_SCALE_CONF = {
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    MAX_GROUP_ROWS.setting: 8,
    VALUE_ENTRIES.setting: 24,
}

_written_dfs: ContextVar[list[DataFrame]] = ContextVar("written")

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    schema.ID: pa.int64(),
    schema.ZIP: pa.decimal128(5, 0),
    schema.PRICE: pa.decimal128(6, 2),
}


def get_sample_data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


def create_arrow_table(table: Table, records: Iterable[Sequence]) -> pa.Table:
    arrow_schema = pa.schema(
        (field.name, _ARROW_TYPES[field.sql_type]) for field in table.fields
    )
    return pa.Table.from_pylist(
        [dict(zip(table.columns, record, strict=True)) for record in records],
        arrow_schema,
    )


def create_df(
    spark: SparkSession, table: Table, records: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, records), table.ddl)


def write_data_dir(data_dir: Path, tables: Mapping[Table, Iterable[Sequence]]) -> str:
    """Write all input tables to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            create_arrow_table(table, tables.get(table, ())),
            table_path(str(data_dir), table),
        )
    return str(data_dir)


def rows(result: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sort_rows(zip(*(column.to_pylist() for column in result.toArrow().columns)))


def sort_rows(records: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, records),
        key=lambda record: [(value is not None, value) for value in record],
    )


def plan_of(result: DataFrame) -> str:
    """Return the physical plan as printed by `explain("formatted")`."""
    return result.sparkSession._jvm.PythonSQLUtils.explainString(
        result._jdf.queryExecution(), "formatted"
    )


def broadcast_columns(dfs: Iterable[DataFrame]) -> set[str]:
    """Return the names of all columns broadcast in the physical plans of `dfs`."""
    return {
        name
        for df in dfs
        for columns in get_operator_inputs("BroadcastExchange", df)
        for name in columns
    }


def get_operator_inputs(operator: str, df: DataFrame) -> list[list[str]]:
    """Return the input column names of each `operator` node in the physical plan of `df`."""
    matches = re.findall(rf"\) {operator}\nInput \[\d+\]: (.*)", plan_of(df))
    return [re.findall(r"(\w+)#", columns) for columns in matches]


@contextmanager
def watching_writers() -> Iterator[None]:
    """Temporarily patch `DataFrameWriter` so that `writes_noted` can capture writes in any thread."""

    def with_capture(write: Callable) -> Callable:
        def wrapper(writer: DataFrameWriter, *args, **kwargs):
            _written_dfs.get([]).append(writer._df)
            return write(writer, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as monkeypatch:
        for name in ("parquet", "text"):
            monkeypatch.setattr(
                DataFrameWriter, name, with_capture(getattr(DataFrameWriter, name))
            )
        yield


@contextmanager
def writes_noted() -> Iterator[list[DataFrame]]:
    """Capture the DataFrames written in this context, including scratch tables and writes from parallel steps."""
    token = _written_dfs.set(captured_dfs := [])
    try:
        yield captured_dfs
    finally:
        _written_dfs.reset(token)


def assert_scalable(dfs: Iterable[DataFrame]) -> None:
    for plan in map(plan_of, dfs):
        assert not [
            node
            for node in (
                "CartesianProduct",
                "BroadcastNestedLoopJoin",
                "BatchEvalPython",
            )
            if node in plan
        ]


def collect_tables(snapshot: Snapshot) -> dict[str, list[tuple]]:
    return {name: rows(snapshot.table(name)) for name in snapshot.tables}


def read_export_text(export_dir: Path | str) -> str:
    """Concatenate the contents of an export's non-hidden files in filename order."""
    files = sorted(
        path
        for path in Path(export_dir).iterdir()
        if not path.name.startswith((".", "_"))
    )
    return b"".join(path.read_bytes() for path in files).decode()


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run `sql` in DuckDB against the tables in `data_dir` and return the column names and sorted rows."""
    with duckdb.connect() as conn:
        for table in INPUT_TABLES:
            path = Path(table_path(data_dir, table))
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = conn.sql(sql)
        return list(result.columns), sort_rows(result.fetchall())


def assert_equals_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    actual = rows(result)
    assert result.columns == columns
    if "double" not in dict(result.dtypes).values():
        assert (
            Counter(actual) - Counter(expected) == Counter()
        ), "rows that the SQL does not give"
        assert (
            Counter(expected) - Counter(actual) == Counter()
        ), "rows that only the SQL gives"
        return
    expected_approx = [
        tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)
        for row in expected
    ]
    assert actual == expected_approx


@contextmanager
def started_together(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[dict[str, Future]]:
    """Run `check` concurrently with the parameters of every selected test that uses the fixture.

    Query planning dominates jobs on small tables, so running them concurrently greatly reduces total runtime.
    Yields futures keyed by test name, so each test only needs to retrieve its own result.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    try:
        yield {test.name: pool.submit(check, **test.callspec.params) for test in tests}
    finally:
        pool.shutdown(cancel_futures=True)
