"""Render ordered lists per key as text, without collecting a hot key's entries in a single task.

Rows are counted per key first, and each list is then built with one of three strategies:

- A short list is collected and sorted in one step.
- A hot key's list is first rendered in parallel as sorted runs of consecutive entries. Only the
  rendered runs are then concatenated.
- A list too long for a single value is split into parts of equal length, which callers store or
  write sequentially.

Entries are rendered after the shuffle, so only their compact, typed columns are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    expr,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from tillhouse.functions.values import zero_if_null
from tillhouse.operators.running import partitioned_running_totals
from tillhouse.operators.skew import (
    MAX_GROUP_ROWS,
    Threshold,
    find_hot_keys,
    get_hot_key_counts,
    split_by_keys,
)
from tillhouse.workspace import materialize, materialize_shuffles

# At about 150 bytes per entry, this keeps a rendered list well below Spark's 2 GB limit for one value.
VALUE_ENTRIES = Threshold("spark.tillhouse.maxValueEntries", 2_000_000)


@dataclass(frozen=True)
class ListSpec:
    """Specification of the lists to build.

    Attributes:
        rows: Input data, with one row per list entry.
        key: Column that identifies the list an entry belongs to.
        position: Column that orders a list. Unique within the list, apart from duplicates allowed by `repeats`.
        text: Expression that renders an entry.
        sized_by: Table used to detect hot keys. It is cheap to scan and has at least as many rows per key.
        separator: Delimiter between rendered entries.
        repeats: Whether `rows` may contain exact duplicates, which are removed.
        weight: Optional column that gives the number of entries each row of `sized_by` counts as.
        sums: Columns to sum per list.
        sort_first: Columns that depend only on the key and precede it when the lists are sorted.
        costly: Whether `rows` comes from large joins that the hot and non-hot branches should not each recompute.
    """

    rows: DataFrame
    key: str
    position: str
    text: Column
    sized_by: DataFrame
    separator: str = ","
    repeats: bool = False
    weight: str | None = None
    sums: Sequence[str] = ()
    sort_first: Sequence[str] = ()
    costly: bool = False

    @property
    def list_order(self) -> list[str]:
        return [*self.sort_first, self.key]


@dataclass(frozen=True)
class PreparedLists:
    """Lists that are ready to be joined to their parent rows, which must have the `list_order` columns.

    `short` holds the input rows of the ordinary lists. If the lists of hot keys were rendered separately,
    `parts` holds those lists, and `hot` holds their keys with `n_parts`.
    """

    entries: ListSpec
    short: DataFrame
    hot: DataFrame | None = None
    parts: DataFrame | None = None

    def of(self, parents: DataFrame, in_order: bool = False) -> DataFrame:
        """Return every parent row with its list: 1-based `part_no`, `n_parts`, `n_entries`, `text` and the sums."""
        lists = self.of_ordinary(parents, in_order and self.hot is None)
        lists = lists.withColumns({"part_no": lit(1), "n_parts": lit(1)})
        if self.hot is None:
            return lists
        lists = lists.unionByName(self.of_hot(parents))
        return lists.orderBy(*self.entries.list_order, "part_no") if in_order else lists

    def of_ordinary(self, parents: DataFrame, in_order: bool) -> DataFrame:
        """Return one row per parent with a short or empty list. Range partitioning lets `in_order` reuse the shuffle."""
        spec = self.entries
        group_cols = self.entries.list_order
        if self.hot is not None:
            parents = parents.join(self.hot, spec.key, "left_anti")
        # Union the parents in as extra rows, so a single shuffle both groups the entries and co-locates their parent.
        df = self.short.unionByName(
            parents.select(*group_cols, struct("*").alias("owner")),
            allowMissingColumns=True,
        )
        shuffled = (
            df.repartitionByRange(*group_cols)
            if in_order
            else df.repartition(*group_cols)
        )
        lists = _render_groups(
            spec, shuffled, group_cols, any_value("owner", True).alias("owner")
        ).dropna(subset="owner")
        parent_cols = (
            col("owner")[name].alias(name)
            for name in parents.columns
            if name not in group_cols
        )
        lists = lists.select(*group_cols, *parent_cols, "n_entries", "text", *spec.sums)
        return lists.orderBy(*group_cols) if in_order else lists

    def of_hot(self, parents: DataFrame) -> DataFrame:
        """Join the lists of hot keys to their parent rows, returning one row per part."""
        return self.parts.join(
            materialize(parents.join(self.hot, self.entries.key)), self.entries.key
        )


def prepare_lists(spec: ListSpec, may_split: bool = False) -> PreparedLists:
    """Detect hot keys and render their lists. Without `may_split`, every list is one part regardless of length."""
    hot_keys = find_hot_keys(spec.sized_by, [spec.key], spec.weight)
    if hot_keys is None:
        return PreparedLists(spec, spec.rows)

    max_value_entries = VALUE_ENTRIES.of(spec.rows.sparkSession)
    if hot_keys.total <= max_value_entries:
        # All of these runs would fit in a single task, so they can be shuffled with the short lists.
        non_hot_df, hot_df = hot_keys.partition(spec.rows)
        runs = _render_runs(spec, _assign_runs(spec, hot_df))
        return PreparedLists(
            spec, non_hot_df.unionByName(runs, allowMissingColumns=True)
        )

    non_hot_df, hot_df = hot_keys.partition(_share_shuffles_if_costly(spec, spec.rows))
    hot_df = _assign_runs(spec, hot_df)
    if may_split and hot_keys.largest > max_value_entries:
        hot_df, oversized_df = hot_keys.partition(
            materialize(hot_df), above=max_value_entries
        )
        parts = _render_whole(spec, hot_df).unionByName(
            _render_in_parts(spec, oversized_df)
        )
    else:
        parts = _render_whole(spec, hot_df)
    return _lists_with_hot_parts(spec, non_hot_df, parts)


def prepare_split_lists(spec: ListSpec) -> PreparedLists:
    """Like `prepare_lists`, but split every hot key's list into parts so that no task has to hold all of it."""
    hot_keys = find_hot_keys(spec.sized_by, [spec.key], spec.weight)
    if hot_keys is None:
        return PreparedLists(spec, spec.rows)
    non_hot_df, hot_df = hot_keys.partition(_share_shuffles_if_costly(spec, spec.rows))
    return _lists_with_hot_parts(
        spec,
        non_hot_df,
        _render_in_parts(spec, hot_df.distinct() if spec.repeats else hot_df),
    )


def _share_shuffles_if_costly(spec: ListSpec, df: DataFrame) -> DataFrame:
    return materialize_shuffles(df) if spec.costly else df


def _lists_with_hot_parts(
    spec: ListSpec, non_hot_df: DataFrame, parts: DataFrame
) -> PreparedLists:
    parts = materialize(parts.drop("position"))
    return PreparedLists(
        spec,
        non_hot_df,
        materialize(parts.groupBy(spec.key).agg(F.max("part_no").alias("n_parts"))),
        parts,
    )


def plan_lists_lazily(spec: ListSpec) -> PreparedLists:
    """Build a lazy plan for single-part lists. Nothing is counted or written until an action runs."""
    hot_keys = get_hot_key_counts(spec.sized_by, [spec.key], spec.weight)
    # Broadcast: there is at most one hot key per `MAX_GROUP_ROWS` rows. Spark would only learn that after a full shuffle.
    non_hot_df, hot_df = split_by_keys(spec.rows, broadcast(hot_keys.drop("count")))
    runs = _render_runs(spec, _assign_runs(spec, hot_df))
    return PreparedLists(spec, non_hot_df.unionByName(runs, allowMissingColumns=True))


def _max_chunk_entries(df: DataFrame) -> int:
    """Return the maximum entries per run or part. It is below the group limit because a task holds many chunks at once."""
    return max(MAX_GROUP_ROWS.of(df.sparkSession) // 10, 8)


def _assign_runs(spec: ListSpec, df: DataFrame) -> DataFrame:
    """Sort entries globally and assign them to runs by rank, so gaps between positions do not matter."""
    order_cols = [spec.key, spec.position]
    partitioned = df.repartitionByRange(*order_cols)
    run_id = expr(f"monotonically_increasing_id() div {_max_chunk_entries(df)}")
    return (
        (partitioned.distinct() if spec.repeats else partitioned)
        .sortWithinPartitions(*order_cols)
        .withColumn("run", run_id)
    )


def _render_runs(spec: ListSpec, df: DataFrame) -> DataFrame:
    group_cols = [*spec.list_order, "run"]
    return _render_groups(spec, df.repartition(*group_cols), group_cols).drop("run")


def _render_whole(spec: ListSpec, df: DataFrame) -> DataFrame:
    lists = concat_chunks(
        _render_runs(spec, df), [spec.key], spec.separator, *_sum_aggregates(spec)
    )
    return lists.withColumn("part_no", lit(1))


def _render_in_parts(spec: ListSpec, df: DataFrame) -> DataFrame:
    """Render lists in parts. Entries are assigned by start offset, so large weights leave gaps in the part numbers."""
    weight = col(spec.weight) if spec.weight else lit(1)
    group_cols = [spec.key, "part_no"]
    with_totals = partitioned_running_totals(
        df, [spec.position], {"so_far": weight}, [spec.key]
    )
    numbered = with_totals.withColumn("entry_no", col("so_far") - weight + 1)
    return _render_groups(
        spec,
        numbered.withColumn(
            "part_no", _page_number(_max_chunk_entries(df))
        ).repartition(*group_cols),
        group_cols,
    )


def _page_number(page_size: int) -> Column:
    return expr(f"greatest(entry_no - 1, 0) div {page_size} + 1").cast("int")


def render_pages(spec: ListSpec, parents: DataFrame, page_size: int) -> DataFrame:
    """Paginate each parent's list by `page_size`, returning sorted rows of the key, `page_no`, `n_entries` and `text`.

    A parent without entries gets one empty page. Page numbers are precomputed only for hot keys.
    All other entries are numbered in the task that renders them, so they are shuffled only once.
    """
    key, position = spec.key, spec.position
    df = spec.rows.distinct() if spec.repeats else spec.rows
    hot_keys = find_hot_keys(spec.sized_by, [key])
    df = df if hot_keys is None else _share_shuffles_if_costly(spec, df)
    df = df.unionByName(parents.select(key), allowMissingColumns=True)
    # A parent row has a null position and sorts first, so the running `owned` total flags entries that have a parent.
    counters = {
        "entry_no": col(position).isNotNull().cast("int"),
        "owned": col(position).isNull().cast("int"),
    }
    partition_cols = [key]
    page_no = when(col("owned") > 0, _page_number(page_size))
    if hot_keys is not None:
        non_hot_df, hot_df = hot_keys.partition(df)
        hot_df = partitioned_running_totals(hot_df, [position], counters, [key]).select(
            *df.columns, page_no.alias("hot_page")
        )
        df = non_hot_df.unionByName(
            hot_df.dropna(subset="hot_page"), allowMissingColumns=True
        )
        partition_cols = [key, "hot_page"]
        page_no = coalesce("hot_page", page_no)

    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_counts = {
        name: F.sum(counter).over(window) for name, counter in counters.items()
    }
    paged = (
        df.repartitionByRange(*partition_cols)
        .withColumns(running_counts)
        .withColumn("page_no", page_no)
    )
    group_cols = [*partition_cols, "page_no"]
    return (
        _render_groups(spec, paged.dropna(subset="page_no"), group_cols)
        .orderBy(*group_cols)
        .select(key, "page_no", "n_entries", "text")
    )


def concat_chunks(
    chunks: DataFrame,
    group_cols: Sequence[str],
    separator: str,
    *extra_aggs: Column,
    repeats: bool = False,
) -> DataFrame:
    """Concatenate each group's chunks (`position`, `text`, `n_entries`) into a single chunk, in position order.

    `extra_aggs` are additional aggregates to compute per group.
    """
    collect_fn = collect_set if repeats else collect_list
    chunk = when(col("position").isNotNull(), struct("position", "text", "n_entries"))
    merged_cols = {
        "position": get("pieces.position", 0),
        "text": concat_ws(separator, "pieces.text"),
        "n_entries": aggregate(
            "pieces.n_entries", lit(0).cast("bigint"), lambda acc, n: acc + n
        ),
    }
    grouped = chunks.groupBy(*group_cols).agg(
        sort_array(collect_fn(chunk)).alias("pieces"), *extra_aggs
    )
    return grouped.withColumns(merged_cols).drop("pieces")


def _render_groups(
    spec: ListSpec, df: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Render and concatenate each group's entries, including any runs that are already rendered as chunks."""
    chunk_cols = {
        "position": col(spec.position),
        "text": spec.text,
        "n_entries": lit(1),
    }
    if "text" in df.columns:
        chunk_cols = {
            name: coalesce(name, entry_expr) for name, entry_expr in chunk_cols.items()
        }
    chunks = df.withColumns(chunk_cols)
    return concat_chunks(
        chunks,
        group_cols,
        spec.separator,
        *_sum_aggregates(spec),
        *extra_aggs,
        repeats=spec.repeats,
    )


def _sum_aggregates(spec: ListSpec) -> list[Column]:
    return [zero_if_null(F.sum(name)).alias(name) for name in spec.sums]
