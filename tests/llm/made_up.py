"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXTS_SCHEMA = "doc_id bigint, text string"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two\twords",
    "no\xa0break\u2003here",
    "😀 \x00 ▁",
    "123 ... 456",
)
# Names that collide with the operators' internal columns, plus two that require quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "tag",
    "node",
    "size",
    "weight",
    "start",
    "shard",
    "count",
    "place",
    "score",
    "a.b",
    "c d",
)

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ran", "tu", "ne"),
    "bb": ("sch", "ung", "ei", "ber", "ö", "ne"),
    "cc": ("при", "да", "мо", "ст", "ве", "ль"),
}


def table(spark: SparkSession, records: Iterable[Sequence], ddl: str) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def random_words(rng: Random, n_words: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def random_text(rng: Random, n_words: int, lang: str = "aa") -> str:
    return " ".join(random_words(rng, n_words, lang))


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"slip{rng.randrange(10**6)}"
    return " ".join(words)
