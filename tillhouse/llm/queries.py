"""Queries that apply the corpus operators to the tables in a data directory.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic),
`embeddings` (vec_id, embedding, label) and `pages` (page_id, url), each stored as `<name>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    regexp_replace,
    sha2,
    struct,
    trim,
)

from tillhouse.llm import (
    cross_entropy,
    language,
    minhash,
    mixing,
    pieces,
    spherical_caps,
    substrings,
    top_k,
    toxicity,
    urls,
)
from tillhouse.llm.words import WHITESPACE_PATTERN
from tillhouse.operators.skew import Threshold

TOKENIZER_FILE = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (1, 2, 3)
TOXICITY_THRESHOLD = 0.7
# Broadcast up to this many ids. Larger sets use a shuffle join, which also shuffles the document text.
MAX_BROADCAST_IDS = Threshold("spark.tillhouse.maxBroadcastIds", 1_000_000)
# URL filtering rules as (verdict, host, path).
URL_RULES = (
    (urls.ALLOW, "org", "/"),
    (urls.BLOCK, "example.org", "/es/"),
    (urls.BLOCK, "example.org", "/en/1"),
    (urls.ALLOW, "com", "/fr/"),
    (urls.BLOCK, "com", "/de/"),
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def held_out() -> Column:
    """Flag the third of documents held out from classifier training. Documents with a null id are never held out."""
    return (
        (crc32(col("doc_id").cast("string").cast("binary")) % 3)
        .eqNullSafe(1)
        .alias("held_out")
    )


def with_token_digests(tokenised: DataFrame) -> DataFrame:
    """Add SHA-256 digests of `token_ids` and `decoded`."""
    return tokenised.withColumns(
        {"ids_sha256": sha2("token_ids", 256), "decoded_sha256": sha2("decoded", 256)}
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word contribution to a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    docs = read(spark, data_dir, "documents")
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    ).usage()


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    tokenised = pieces.encode_and_decode(
        docs, pieces.PieceCodec.load(TOKENIZER_FILE, tokenizer_dir)
    )
    return with_token_digests(tokenised).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and component, matching on equal label and cosine similarity >= 0.93."""
    return spherical_caps.near_duplicate_vectors(
        read(spark, data_dir, "embeddings"), threshold=0.93
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's most likely language and its probability, training on documents that are not held out."""
    docs = read(spark, data_dir, "documents")
    classifier = language.fit_language_classifier(docs.filter(~held_out()))
    return classifier.predict(docs.select("doc_id", "text")).select(
        "doc_id", held_out(), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, training on labels that are not held out."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity_model(
        docs, read(spark, data_dir, "labels").filter(~held_out())
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return model.score(docs).select(
        "doc_id", held_out(), "score", predicted.alias("predicted"), "log_ratio"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference: target model loss minus full-corpus model loss. Lower is better.

    The target model is trained on the documents labelled with quality 1 that are not held out.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    target_ids = (
        read(spark, data_dir, "labels")
        .filter((col("quality") == 1) & ~held_out())
        .select("doc_id")
    )
    if target_ids.count() <= MAX_BROADCAST_IDS.of(spark):
        target_ids = broadcast(target_ids)
    return cross_entropy.cross_entropy_difference(
        docs, docs.join(target_ids, "doc_id", "left_semi")
    ).select("*", held_out())


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the top 5 matches by integer inner product, using ids divisible by 50 as queries."""
    vectors = top_k.quantise(read(spark, data_dir, "embeddings"), scale=256)
    return top_k.search(
        top_k.build_index(vectors), vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, matching on at least 85% overlap of three-word shingles."""
    minhash_config = minhash.MinHash(shingle_words=3, threshold=0.85)
    return minhash.near_duplicate_groups(
        read(spark, data_dir, "documents"), minhash_config
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest match in `URL_RULES` and verdict. Unmatched pages are allowed."""
    rules = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules_df = (
        spark.range(0, 1, 1, 1).select(inline(rules)).toDF("verdict", "host", "path")
    )
    return urls.apply_url_rules(
        read(spark, data_dir, "pages").select("page_id", "url"), rules_df
    ).drop("url")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows, returning each document's total and removed word counts and a digest of the rest."""
    deduped = substrings.remove_repeated_passages(
        read(spark, data_dir, "documents").select("doc_id", "text"), window=20
    )
    normalised_text = trim(
        regexp_replace(coalesce("text", lit("")), f"{WHITESPACE_PATTERN}+", " ")
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )
