"""Read text files in parallel while preserving line numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    regexp_replace,
)

from tillhouse.operators.keyed import union_all
from tillhouse.workspace import materialize

BLOCK_KEY = ["file", "block_start"]


def scan_lines(
    spark: SparkSession, path: str, line_sep: str = "\n", pattern: str = "*"
) -> DataFrame:
    """Read the lines of the files at `path` that match `pattern`, with the columns of `with_file_metadata`."""
    return with_file_metadata(
        spark.read.text(path, lineSep=line_sep, pathGlobFilter=pattern)
    )


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return each `line` of a batch or streaming text source with its `file` and input split offset (`block_start`)."""
    return text_df.select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    ).toDF(*BLOCK_KEY, "line")


def with_row_ids(lines: DataFrame) -> DataFrame:
    """Add a unique `row_id` that is consecutive within each block and stable across jobs that read the result.

    Each job would otherwise recompute the input splits, which can change when executors are added or removed.
    A round trip through the JVM RDD pins the partitioning without copying any data.
    """
    spark, jdf = lines.sparkSession, lines._jdf
    pinned_df = DataFrame(
        spark._jsparkSession.createDataFrame(jdf.javaRDD(), jdf.schema()), spark
    )
    return pinned_df.withColumn("row_id", monotonically_increasing_id())


def number_lines(lines: DataFrame, across_files: bool) -> DataFrame:
    """Return `file`, `line_no` and `line`, numbered from 1 per file, or across a folder's files in name order.

    Only the line counts, one row per block, are shuffled together to compute each block's starting line number.
    """
    return number_line_groups([lines], across_files)[0]


def number_line_groups(
    line_groups: Sequence[DataFrame], across_files: bool
) -> list[DataFrame]:
    """Number lines like `number_lines`, across several DataFrames that cover disjoint sets of files."""
    line_groups = [with_row_ids(lines) for lines in line_groups]
    blocks = (
        union_all(line_groups)
        .groupBy(*BLOCK_KEY)
        .agg(F.min("row_id").alias("first_id"), count("*").alias("n_lines"))
    )
    partition_key = (
        regexp_replace("file", "[^/]*$", "") if across_files else col("file")
    )
    lines_before = F.sum("n_lines").over(
        Window.partitionBy(partition_key).orderBy(*BLOCK_KEY)
    ) - col("n_lines")
    offsets = materialize(
        blocks.select(*BLOCK_KEY, (lines_before + 1 - col("first_id")).alias("offset"))
    )
    line_no = (col("row_id") + col("offset")).alias("line_no")
    return [
        lines.join(offsets, BLOCK_KEY).select("file", line_no, "line")
        for lines in line_groups
    ]
