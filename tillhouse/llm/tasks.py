"""Helpers for running NumPy code on size-bounded batches in Spark tasks and materializing intermediate results.

The user-supplied functions take Arrow data and return a mapping from column names to columns.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import run_start_mask, counts_to_offsets
from tillhouse.workspace import Files, materialize, get_shared_folder

Columns = Mapping[str, Any]

# Text processing needs many times the input size in memory, so batches are split into chunks that fit the CPU cache.
BUNDLE_BYTES = 2**20
# Per-row overhead added to the text size. This also caps the number of rows per chunk.
ROW_BYTES = 128

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_applications_with_library: set[str] = set()


def split_batch(
    batch: pa.RecordBatch, column: str, max_bytes: int = BUNDLE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into chunks that each hold less than `max_bytes` of `column`, excluding their last row."""
    sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + ROW_BYTES
    starts = np.flatnonzero(run_start_mask(counts_to_offsets(sizes)[:-1] // max_bytes))
    for start, end in pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` to each Arrow batch of `df` and return the rows it yields."""
    arrow_schema = _prepare_arrow_udf(df.sparkSession, schema)

    def process_batches(batches):
        for batch in batches:
            for columns in func(batch):
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Apply `func` to each size-bounded chunk of `df`, which must have a `text` column."""
    return map_batches(
        df, lambda batch: map(func, split_batch(batch, "text", max_bytes)), schema
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group `df` by `key` and apply `func` to each group. The caller must ensure that groups are small."""
    arrow_schema = _prepare_arrow_udf(df.sparkSession, schema)
    return df.groupBy(key).applyInArrow(
        lambda group: pa.Table.from_pydict(func(group), arrow_schema), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: list[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like `map_groups`, but for two DataFrames cogrouped by `key`."""
    arrow_schema = _prepare_arrow_udf(left.sparkSession, schema)
    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    left, right = (df.toDF(*df.columns).groupBy(*key) for df in (left, right))
    cogrouped = left.cogroup(right)
    return cogrouped.applyInArrow(
        lambda lhs, rhs: pa.Table.from_pydict(func(lhs, rhs), arrow_schema), schema
    )


def with_computed(
    df: DataFrame,
    input_col: str,
    func: Callable[..., Columns],
    schema: str,
    also: tuple[str, ...] = (),
    max_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Add the columns in `schema`, computed chunk by chunk from the string or binary column `input_col`.

    `func` receives that column followed by those named in `also`. As with `withColumns`, a new column
    replaces an existing one of the same name.
    """
    new_fields = StructType.fromDDL(schema)
    names = df.columns
    kept_fields = [
        field for field in df.schema if field.name.lower() not in new_fields.names
    ]

    def append_columns(batch):
        for chunk in split_batch(batch.rename_columns(names), input_col, max_bytes):
            computed = func(*(chunk[name] for name in (input_col, *also)))
            yield {
                **{field.name: chunk[field.name] for field in kept_fields},
                **computed,
            }

    # Use positional names, because Spark would parse a dot in a column name as struct field access.
    renamed_df = df.toDF(*(f"column_{i}" for i in range(len(names))))
    return map_batches(
        renamed_df, append_columns, StructType([*kept_fields, *new_fields])
    )


def materialize_and_cleanup(df: DataFrame) -> DataFrame:
    """Materialize `df` and immediately delete its shuffle files, which are no longer needed."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _prepare_arrow_udf(spark: SparkSession, schema: str | StructType) -> pa.Schema:
    _ship_library(spark)
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def _ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors so that tasks can import it even where it is not installed.

    Skipped if the package was loaded from an archive, in which case the executors already have it.
    """
    package_dir = Path(__file__).parents[1]
    app_id = spark.sparkContext.applicationId
    if app_id in _applications_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    files = Files(spark)
    temp_dir = files.temporary_folder(get_shared_folder(spark))
    zip_path = f"{temp_dir}/{package_dir.name}-{Path(temp_dir).name}.zip"
    files.write_bytes(zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _applications_with_library.add(app_id)
