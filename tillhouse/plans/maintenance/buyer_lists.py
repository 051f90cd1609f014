"""Incrementally update stored buyer lists by adding and removing individual buyers.

Even a small batch touches the best-selling products, which account for most order lines. Rebuilding their lists
would join and shuffle all those lines, so only the buyers affected by a batch are looked up.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    isnull,
    lit,
    octet_length,
    regexp_count,
    sort_array,
    struct,
    substring_index,
    when,
)

from tillhouse.operators.keyed import semi_join, approx_semi_join
from tillhouse.operators.lists import VALUE_ENTRIES
from tillhouse.operators.running import with_previous_values
from tillhouse.operators.skew import skew_join, split_by_keys
from tillhouse.plans.maintenance.lines import LINE_KEY
from tillhouse.plans.reports.buyers import BUYER_SEPARATOR, buyer_label
from tillhouse.plans.reports.facts import customer_names
from tillhouse.schema import ID, INSERT
from tillhouse.sources.tables import Shop
from tillhouse.workspace import materialize

_BUYER_KEY = ["product_id", "customer_id"]
_PART_KEY = ["product_id", "part_no"]
_LABEL_SPLIT_PATTERN = f"{BUYER_SEPARATOR}(?=-?[0-9]+ )"
_BATCH_BYTES = 2**23


def apply_list_edits(
    stored: DataFrame, products: DataFrame, edits: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply `edits` to the `stored` rows of `products`. Return the edited rows and the products to rebuild.

    A list is skipped and must be rebuilt if it contains a name that is missing or looks like the start of a label,
    or if it has to be split into parts again.
    """
    text = col("customers")
    n_labels = regexp_count(text, lit(_LABEL_SPLIT_PATTERN)) + (text != "").cast("int")
    first_id = substring_index(text, " ", 1).try_cast(ID).alias("first_id")
    parts = stored.select(
        *_PART_KEY, "n_parts", "n_buyers", n_labels.alias("n_labels"), first_id
    )
    parts = materialize(semi_join(parts, products, ["product_id"]))
    edits_and_parts = _with_part_no(edits, parts).unionByName(
        parts, allowMissingColumns=True
    )

    n_buyers = F.max("n_buyers")
    gained = col("gained")
    is_ambiguous = (F.max("n_labels") != n_buyers) | (
        count_if(gained) != count("label")
    )
    may_overflow = n_buyers + count_if(gained) > VALUE_ENTRIES.of(stored.sparkSession)
    may_be_empty = (F.max("n_parts") > 1) & (count_if(~gained) >= n_buyers)
    flagged_parts = edits_and_parts.groupBy(*_PART_KEY).agg(
        (is_ambiguous | may_overflow | may_be_empty).alias("left_out")
    )
    to_rebuild = materialize(
        flagged_parts.filter("left_out").select("product_id").distinct()
    )

    sorted_edits = sort_array(
        collect_set(when(gained.isNotNull(), struct("customer_id", "label")))
    )
    part_edits = (
        skew_join(edits_and_parts, to_rebuild, "product_id", "left_anti")
        .groupBy(*_PART_KEY)
        .agg(sorted_edits.alias("edits"))
    )
    return (
        _apply_part_edits(approx_semi_join(stored, parts, ["product_id"]), part_edits),
        to_rebuild,
    )


def build_line_change_edits(shop: Shop, changes: DataFrame) -> DataFrame:
    """Build buyer list edits from `changes`, which holds the latest valid change per order line of `shop`."""
    orders = shop.order.select("order_id", "customer_id")
    changed = changes.select(*LINE_KEY, (col("op") == INSERT).alias("gained"))
    changed = materialize(
        changed.join(approx_semi_join(orders, changes, ["order_id"]), "order_id")
    )
    # A buyer whose line is deleted stays listed as long as another of their orders contains the product.
    deleted = changed.filter(~col("gained"))
    orders = materialize(approx_semi_join(orders, deleted, ["customer_id"]))
    lines = approx_semi_join(shop.orderline.select(*LINE_KEY), deleted, ["product_id"])
    existing = approx_semi_join(
        approx_semi_join(lines, orders, ["order_id"]).join(orders, "order_id"),
        deleted,
        _BUYER_KEY,
    )

    gained = bool_or("gained").alias("gained")
    has_unchanged_line = bool_or(isnull("gained")).alias("stays")
    per_line = (
        existing.unionByName(changed, allowMissingColumns=True)
        .groupBy("order_id", *_BUYER_KEY)
        .agg(gained)
    )
    return _with_buyer_labels(
        shop,
        per_line.groupBy(*_BUYER_KEY)
        .agg(gained, has_unchanged_line)
        .filter(~col("stays")),
    )


def build_customer_merge_edits(shop: Shop, lines: DataFrame) -> DataFrame:
    """Build the edits that reassign `lines` to `heir_id`. `lines` must include every line of each `customer_id`."""
    removals = lines.select(*_BUYER_KEY, lit(False).alias("gained"))
    return _with_buyer_labels(
        shop,
        removals.union(lines.select("product_id", "heir_id", lit(True))).distinct(),
    )


def _with_buyer_labels(shop: Shop, buyers: DataFrame) -> DataFrame:
    """Return `buyers` as edits: removals have a null `label`, while `gained` buyers (possibly already listed) get one."""
    buyers = materialize(buyers)
    with_names = buyers.join(
        approx_semi_join(customer_names(shop), buyers, ["customer_id"]), "customer_id"
    )
    return materialize(
        with_names.select(
            *_BUYER_KEY, "gained", when(col("gained"), buyer_label()).alias("label")
        )
    )


def _with_part_no(edits: DataFrame, parts: DataFrame) -> DataFrame:
    """Add `part_no`: the last part of the product's list that starts at or before the customer id, defaulting to 1."""
    later_parts = parts.filter(col("part_no") > 1)
    if later_parts.isEmpty():
        return edits.withColumn("part_no", lit(1))
    boundaries = materialize(
        later_parts.select("product_id", "first_id", "part_no").toDF(
            *_BUYER_KEY, "starts_part"
        )
    )
    single_part_edits, multi_part_edits = split_by_keys(
        edits, boundaries.select("product_id").distinct()
    )
    combined = multi_part_edits.unionByName(boundaries, allowMissingColumns=True)
    assigned = with_previous_values(
        combined,
        ["customer_id", "gained"],
        {"part_no": col("starts_part")},
        per=["product_id"],
    )
    assigned = assigned.dropna(subset="gained").drop("starts_part")
    return single_part_edits.unionByName(assigned, allowMissingColumns=True).fillna(
        {"part_no": 1}
    )


def _apply_part_edits(lists: DataFrame, part_edits: DataFrame) -> DataFrame:
    """Return the rows of `lists` matching `part_edits`, with its sorted `edits` applied. Lists are compressed for the join."""
    columns = lists.columns
    separator = BUYER_SEPARATOR.encode()
    split_pattern = re.compile(_LABEL_SPLIT_PATTERN.encode())

    def replace_columns(batch: pa.RecordBatch, **values: list) -> pa.RecordBatch:
        for name, column in values.items():
            batch = batch.set_column(
                batch.schema.get_field_index(name),
                name,
                pa.array(column, batch[name].type),
            )
        return batch

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            compressed = [
                pa.compress(text.as_buffer(), "zstd", asbytes=True)
                for text in batch["packed"]
            ]
            yield replace_columns(batch, packed=compressed)

    def parse_customer_id(label: bytes) -> int:
        return int(label.partition(b" ")[0])

    def merge_edits(text: bytes, edits: list[dict]) -> list[bytes]:
        old_labels = split_pattern.split(text) if text else []
        new_labels = []
        offset = 0
        for edit in edits:
            new_labels += old_labels[
                offset : bisect_left(
                    old_labels, edit["customer_id"], offset, key=parse_customer_id
                )
            ]
            offset = bisect_right(
                old_labels, edit["customer_id"], offset, key=parse_customer_id
            )
            if edit["label"]:
                new_labels.append(edit["label"].encode())
        return new_labels + old_labels[offset:]

    def edit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, buffered_bytes = [], [], 0
            for end, (compressed, size, edits) in enumerate(
                zip(batch["packed"], batch["n_bytes"], batch["edits"]), 1
            ):
                labels = merge_edits(
                    pa.decompress(
                        compressed.as_buffer(), size.as_py(), "zstd", asbytes=True
                    ),
                    edits.as_py(),
                )
                texts.append(separator.join(labels))
                counts.append(len(labels))
                buffered_bytes += len(texts[-1])
                if buffered_bytes >= _BATCH_BYTES or end == len(batch):
                    yield replace_columns(
                        batch[end - len(texts) : end].select(columns),
                        customers=texts,
                        n_buyers=counts,
                    )
                    texts, counts, buffered_bytes = [], [], 0

    text = col("customers")
    lists = lists.withColumns(
        {
            "packed": text.cast("binary"),
            "n_bytes": octet_length(text),
            "customers": lit(""),
        }
    )
    joined = lists.mapInArrow(compress_batches, lists.schema).join(
        part_edits, _PART_KEY
    )
    return joined.mapInArrow(edit_batches, lists.select(*columns).schema)
