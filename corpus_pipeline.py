"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last
return rows of `docs` with every input column, regardless of its name. An empty input gives an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from tillhouse.llm import language, minhash, mixing, pieces, queries, substrings
from tillhouse.llm.documents import row_without_text, unwrap_rows
from tillhouse.llm.tasks import materialize_and_cleanup

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on `docs` and drop texts with no letters or a low prediction score.

    A null `lang` only excludes a row from training. If no row is labelled, all texts with a letter are kept.
    """
    classifier = language.fit_language_classifier(docs)
    if not classifier.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    predictions_df = classifier.predict(docs.select("text", row_without_text()))
    return unwrap_rows(
        predictions_df.filter(col("score") >= MIN_LANGUAGE_SCORE), {"text": col("text")}
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and near-duplicates (Jaccard >= 0.8 on five-word shingles), keeping the first per group."""
    return minhash.drop_near_duplicates(
        docs, minhash.MinHash(shingle_words=5, threshold=0.8)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 20-word span that occurs earlier in the corpus, and drop documents that this leaves empty."""
    deduped_df = substrings.remove_repeated_passages(
        docs.select("doc_id", "text", row_without_text()), window=20
    )
    retained_df = deduped_df.filter(
        (col("n_removed") == 0) | (col("n_removed") < col("n_words"))
    )
    return _update_char_counts(unwrap_rows(retained_df, {"text": col("text")}))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the same word count with cyclic source weights 1, 2, 3. A document appears at most three times."""
    mix = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    )
    return _update_char_counts(mixing.apply_mix(docs, mix))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count, digests of the ids and decoded text, and a lossless round-trip flag."""
    texts_df = docs.select("doc_id", "lang", "source", "text")
    tokenised_df = queries.with_token_digests(
        pieces.encode_and_decode(
            texts_df, pieces.PieceCodec.load(queries.TOKENIZER_FILE)
        )
    )
    return tokenised_df.withColumn(
        "lossless", col("decoded") == coalesce("text", lit(""))
    ).drop("text", "decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("mix_sources", mix_sources),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents.parquet` in the folder `sf_dir`, with a Parquet table after each."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_cleanup(stage(spark, docs, sf_dir))
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint"))
