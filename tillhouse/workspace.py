"""File operations and scratch tables on the cluster's shared storage."""

from __future__ import annotations

import functools
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from contextvars import ContextVar
from itertools import accumulate

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, date_from_unix_date, unix_date
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Rows with long lists are megabytes wide and compress about 10x, and readers decompress thousands of rows
# from a row group at once. Keep row groups small and check their size often to limit memory use.
_LONG_VALUE_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "32",
}
# Parquet v2 stores integers with bit-packed delta encoding.
_NUMERIC_PARQUET_OPTIONS = {"parquet.writer.version": "v2"}
_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampNTZType)

_created_paths: set[str] = set()
_scoped_scratch: ContextVar[str | None] = ContextVar("scoped_scratch", default=None)
_application_scratch: dict[tuple[str, str], str] = {}


class Files:
    """Minimal wrapper around the Hadoop FileSystem API, for any file system that Spark can write to."""

    def __init__(self, spark: SparkSession) -> None:
        self._context = spark.sparkContext
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def absolute(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def sizes(self, path: str) -> dict[str, int]:
        """Return sizes in bytes, keyed by name, for a folder's non-hidden entries or for a single file."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return {}
        entries = {
            entry.getPath().getName(): entry for entry in fs.listStatus(hadoop_path)
        }
        return {
            name: entry.getLen()
            for name, entry in entries.items()
            if not name.startswith(("_", "."))
        }

    def last_match(self, pattern: str) -> str | None:
        """Return the last path in sort order that matches the glob `pattern`, or None if nothing matches."""
        fs, hadoop_path = self._locate(pattern)
        matches = fs.globStatus(hadoop_path)
        return matches[-1].getPath().toString() if matches else None

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def require_absent(self, path: str) -> None:
        if self.exists(path):
            raise FileExistsError(f"{path} exists already")

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target`, which must not exist."""
        self.require_absent(target)
        fs, hadoop_path = self._locate(source)
        if not fs.rename(hadoop_path, self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def move_all(self, targets_by_source: Mapping[str, str]) -> None:
        """Rename files concurrently, since each rename blocks on the file system."""
        with ThreadPoolExecutor(1 + min(len(targets_by_source) // 100, 31)) as pool:
            list(pool.map(self.move, targets_by_source, targets_by_source.values()))

    def concatenate_all(self, parts_by_target: Mapping[str, Sequence[str]]) -> None:
        """Create each target file by concatenating its staged part files, which may be removed in the process.

        HDFS only relinks their blocks. On a mounted file system, one Spark task per target concatenates the parts.
        Python tasks cannot access other file systems, so those copy the data through a small buffer on the driver.
        """
        mounted_parts = {}
        for target, parts in parts_by_target.items():
            fs, first_part = self._locate(parts[0])
            if fs.hasPathCapability(first_part, "fs.capability.paths.concat"):
                self._relink(parts, target)
            elif fs.resolvePath(first_part).toUri().getScheme() == "file":
                mounted_parts[target] = [
                    fs.resolvePath(self._path(part)).toUri().getPath() for part in parts
                ]
            else:
                self._stream(parts, target)
        suffixes = (
            self._join_in_tasks(list(mounted_parts.values())) if mounted_parts else []
        )
        self.move_all(
            {
                parts_by_target[target][0] + suffix: target
                for target, suffix in zip(mounted_parts, suffixes)
            }
        )

    def _join_in_tasks(self, part_lists: Sequence[Sequence[str]]) -> list[str]:
        """Concatenate each list of parts into a file named after its first part plus a suffix. Return the suffixes."""

        def concatenate_parts(parts: Sequence[str]) -> str:
            """Write to a unique file per attempt, so task retries and speculative execution are safe."""
            suffix = f".joined-{uuid.uuid4().hex}"
            with open(parts[0] + suffix, "xb") as output:
                for part in parts:
                    with open(part, "rb") as source:
                        shutil.copyfileobj(source, output)
            return suffix

        return (
            self._context.parallelize(part_lists, len(part_lists))
            .map(concatenate_parts)
            .collect()
        )

    def _relink(self, parts: Sequence[str], target: str) -> None:
        fs, first_part = self._locate(parts[0])
        statuses_to_paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths
        for part in parts[1:]:
            fs.concat(first_part, statuses_to_paths(fs.listStatus(self._path(part))))
        self.move(parts[0], target)

    def _stream(self, parts: Sequence[str], target: str) -> None:
        fs = self._locate(target)[0]
        with closing(fs.create(self._path(target), False)) as output:
            for part in parts:
                with closing(fs.open(self._path(part))) as source:
                    source.transferTo(output)

    def note_as_own(self, path: str) -> None:
        """Record that this run created the file or folder at `path`."""
        _created_paths.add(self.absolute(path))

    def remove_if_own(self, path: str) -> bool:
        """Delete `path` only if this run created it or one of its ancestors. Return whether it was deleted."""
        if _created_paths.isdisjoint(
            accumulate(self.absolute(path).split("/"), "{}/{}".format)
        ):
            return False
        fs, hadoop_path = self._locate(path)
        return fs.delete(hadoop_path, True)

    @contextmanager
    def staging_beside(self, target: str) -> Iterator[str]:
        """Yield a new hidden staging folder next to `target`, and delete it and any remaining contents on exit."""
        fs, hadoop_path = self._locate(target)
        staging_path = self._path(
            fs.makeQualified(hadoop_path).getParent(), f"_staging-{uuid.uuid4().hex}"
        )
        fs.mkdirs(staging_path)
        try:
            yield staging_path.toString()
        finally:
            fs.delete(staging_path, True)

    def temporary_folder(self, parent: str) -> str:
        """Create a folder under `parent` that is deleted when the application exits."""
        fs, hadoop_path = self._locate(f"{parent}/scratch-{uuid.uuid4().hex}")
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return hadoop_path.toString()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder on the cluster's shared storage"
        )
    return f"file:{_get_local_temp_folder().name}"


@functools.cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a local temporary folder that is created on first use and deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="tillhouse-", ignore_cleanup_errors=True)


def resolve_output_folder(spark: SparkSession, output_folder: str | None = None) -> str:
    """Return `output_folder` if given, otherwise a unique path in the shared folder."""
    return output_folder or f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that `materialize` wrote within this context."""
    with Files(spark).staging_beside(f"{get_shared_folder(spark)}/scratch") as folder:
        token = _scoped_scratch.set(folder)
        try:
            yield
        finally:
            _scoped_scratch.reset(token)


def _get_scratch_folder(spark: SparkSession) -> str:
    if scoped_folder := _scoped_scratch.get():
        return scoped_folder
    cache_key = spark.sparkContext.applicationId, get_shared_folder(spark)
    if cache_key not in _application_scratch:
        _application_scratch[cache_key] = Files(spark).temporary_folder(
            get_shared_folder(spark)
        )
    return _application_scratch[cache_key]


def is_narrow(rows: DataFrame) -> bool:
    """Return whether all columns have fixed-width types, which bounds the row size."""
    return all(isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in rows.schema)


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer for a new folder. The path is only exposed once complete, so no _SUCCESS marker is needed."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    return writer.options(
        compression="zstd",
        **(
            _NUMERIC_PARQUET_OPTIONS if is_narrow(rows) else _LONG_VALUE_PARQUET_OPTIONS
        ),
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as Parquet to `path`, which must not exist, and read them back."""
    parquet_writer(rows).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared folder and read them back.

    The result has no lineage, survives executor loss and has accurate size statistics, so joins
    broadcast it exactly when it is small enough. It remains valid until the enclosing
    `scratch_scope` exits or, outside a scope, until the application ends.
    """
    return write_table(
        rows, f"{_get_scratch_folder(rows.sparkSession)}/{uuid.uuid4().hex}"
    )


def materialize_shuffles(rows: DataFrame) -> DataFrame:
    """Eagerly run the shuffle stages of `rows`, so later jobs that read the result reuse the shuffle files.

    Nothing else is written. The rows round-trip through the JVM RDD with dates encoded as epoch days and strings
    as binary, because converting to Java types would alter some values.
    """
    date_cols, string_cols = (
        [name for name, sql_type in rows.dtypes if sql_type == type_name]
        for type_name in ("date", "string")
    )
    encode_exprs = {name: unix_date(name) for name in date_cols} | {
        name: col(name).cast("binary") for name in string_cols
    }
    decode_exprs = {name: date_from_unix_date(name) for name in date_cols} | {
        name: col(name).cast("string") for name in string_cols
    }
    spark = rows.sparkSession
    jdf = rows.withColumns(encode_exprs)._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.javaRDD(), jdf.schema()), spark
    ).withColumns(decode_exprs)
