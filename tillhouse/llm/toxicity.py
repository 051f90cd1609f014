"""Toxicity scoring with two Kneser-Ney bigram models, one trained on toxic texts and one on non-toxic texts.

Both models back off to partially shared continuation counts, so a bigram unseen in one class does not get
zero probability there. They also share a vocabulary: the words that are significantly more frequent in toxic
texts. All other words map to a single out-of-vocabulary token; otherwise language and topic would outweigh
the few words that indicate toxicity.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    count,
    log,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    row_sums,
    explode_indices,
    unique_counts,
)
from tillhouse.llm.minhash import MinHash
from tillhouse.llm.tasks import (
    Columns,
    map_texts,
    materialize_and_cleanup,
    with_computed,
)
from tillhouse.llm.words import WordSpans

_BOUNDARY, _OTHER_WORD, _FIRST_WORD = range(3)
_COUNT_BUNDLE_BYTES = 2**22
# Critical value of the G-test at p = 0.001.
_CHI_SQUARED_THRESHOLD = 10.83


@dataclass(frozen=True)
class BigramModel:
    """Sparse bigram models for both classes, storing only the observed `cells` (class, token, next token).

    `kept` is each cell's discounted probability. `left_over` is each context's remaining probability mass,
    which is distributed according to `backoff`.
    """

    cells: pd.Index
    kept: np.ndarray
    left_over: np.ndarray
    backoff: np.ndarray

    def chances(
        self, label: np.ndarray | int, prev_tokens: np.ndarray, tokens: np.ndarray
    ) -> np.ndarray:
        n_tokens = self.backoff.shape[1]
        cell_idx = self.cells.get_indexer(
            (label * n_tokens + prev_tokens) * n_tokens + tokens
        )
        probs = self.left_over[label, prev_tokens] * self.backoff[label, tokens]
        is_observed = cell_idx >= 0
        probs[is_observed] += self.kept[cell_idx[is_observed]]
        return probs


@dataclass(frozen=True)
class ToxicityModel:
    """A hashed vocabulary, its bigram models, and the logistic calibration that maps log ratios to scores."""

    vocabulary: pd.Index
    bigrams: BigramModel
    slope: float = 0.0
    intercept: float = 0.0

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `log_ratio` (toxic minus non-toxic log-likelihood per token of the full `text`) and `score` (0 to 1).

        Both are 0 for a text that is null or has no letters. Rows are scored independently and no other
        column is read. The new columns replace existing ones of the same name.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(self)
        return with_computed(
            docs,
            "text",
            lambda texts: model_bc.value._rate(texts),
            "log_ratio double, score double",
        )

    def _rate(self, texts: pa.Array) -> Columns:
        _, tokens, lengths = _tokenise(texts, self.vocabulary)
        prev_tokens = np.roll(tokens, 1)
        offsets = counts_to_offsets(lengths)
        has_words = lengths > 1
        probs_by_class = (
            self.bigrams.chances(label, prev_tokens, tokens) for label in (0, 1)
        )
        non_toxic_loglik, toxic_loglik = (
            row_sums(np.log(probs), offsets) / lengths for probs in probs_by_class
        )
        ratio = np.where(has_words, toxic_loglik - non_toxic_loglik, 0.0)
        return {
            "log_ratio": ratio,
            "score": _logistic(self.slope * _damp_ratios(ratio) + self.intercept)
            * has_words,
        }


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 500_000,
    *,
    min_lift: float = 5.0,
    discount: float = 0.75,
    shared_uses: float = 5.0,
) -> ToxicityModel:
    """Fit a model on the texts in `docs` that are labelled 1 or 0 in `labels` (`doc_id`, `toxic`).

    At most `max_examples` labelled ids are sampled by hash. The vocabulary contains every word that is at least
    `min_lift` times as frequent in toxic texts, provided the difference is significant (G >= 10.83).
    `shared_uses` is a pseudocount added to every backoff count and split between the classes in proportion to
    their size, which limits the influence of rare words.

    Null ids, labels and texts are ignored, and an id with both labels is treated as toxic. Exact duplicates and
    most near-duplicates count once. If either class has no examples, all texts with words get the same score.
    """
    valid_df = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    sampled_df = broadcast(valid_df.orderBy(xxhash64("doc_id")).limit(max_examples))
    labelled_df = (
        docs.select("doc_id", "text")
        .filter(col("text").isNotNull())
        .join(sampled_df, "doc_id")
    )
    examples = materialize_and_cleanup(_deduplicate_examples(labelled_df))

    vocabulary = _select_discriminative_words(examples, min_lift)
    bigrams = kneser_ney(
        *_count_bigrams(examples, vocabulary),
        len(vocabulary) + _FIRST_WORD,
        discount,
        shared_uses,
    )
    model = ToxicityModel(vocabulary, bigrams)
    scored = (
        model.score(examples)
        .select("log_ratio", "toxic")
        .toArrow()
        .sort_by("log_ratio")
    )
    slope, intercept = _fit_platt_scaling(
        _damp_ratios(scored["log_ratio"].to_numpy()), scored["toxic"].to_numpy()
    )
    return replace(model, slope=slope, intercept=intercept)


def kneser_ney(
    cells: np.ndarray,
    counts: np.ndarray,
    type_counts: np.ndarray,
    n_tokens: int,
    discount: float,
    shared_uses: float,
) -> BigramModel:
    """Estimate interpolated probabilities from the observed `cells`, flat indices over (class, token, next token).

    `counts` is the total number of word pairs in each cell, and `type_counts` is the number of distinct pairs.
    """
    labels, prev_tokens, next_tokens = np.unravel_index(cells, (2, n_tokens, n_tokens))

    def sum_by(values: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return np.bincount(labels * n_tokens + tokens, values, 2 * n_tokens).reshape(
            2, n_tokens
        )

    continuations = sum_by(type_counts, next_tokens)
    continuation_probs = continuations / np.maximum(
        continuations.sum(axis=1, keepdims=True), 1
    )
    backoff = continuation_probs + shared_uses / max(type_counts.sum(), 1)
    probs = (counts - discount * type_counts) / sum_by(counts, prev_tokens)[
        labels, prev_tokens
    ]
    return BigramModel(
        pd.Index(cells),
        probs,
        1 - sum_by(probs, prev_tokens),
        backoff / backoff.sum(axis=1, keepdims=True),
    )


def _deduplicate_examples(labelled_df: DataFrame) -> DataFrame:
    """Keep one text per class and minimum shingle hash.

    Otherwise every word of a heavily duplicated text would appear discriminative.
    """

    def compute_min_hashes(texts: pa.Array) -> Columns:
        shingles, offsets = MinHash().shingles(texts)
        return {
            "least": np.append(shingles.view(np.int64), 0)[offsets[:-1]]
            * (np.diff(offsets) > 0)
        }

    groups = with_computed(
        labelled_df, "text", compute_min_hashes, "least bigint"
    ).groupBy("toxic", "least")
    return groups.agg(F.min("text").alias("text")).drop("least")


def _tokenise(
    texts: pa.Array, vocabulary: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word hashes, token ids and token count per text. A boundary token is appended to every text."""
    words = WordSpans.of_letters(texts)
    hashes, ends = words.hashes(), words.offsets[1:]
    vocab_idx = vocabulary.get_indexer(hashes.view(np.int64))
    tokens = np.where(vocab_idx < 0, _OTHER_WORD, vocab_idx + _FIRST_WORD)
    return (
        np.insert(hashes, ends, 0),
        np.insert(tokens, ends, _BOUNDARY),
        words.counts + 1,
    )


def _select_discriminative_words(examples: DataFrame, min_lift: float) -> pd.Index:
    def compute_doc_freqs(batch: pa.RecordBatch) -> Columns:
        words = WordSpans.of_letters(batch["text"])
        codes, unique_hashes = pd.factorize(words.hashes().view(np.int64))
        word_idx, doc_idx = np.divmod(
            unique_counts(codes * len(batch) + explode_indices(words.counts)[0])[0],
            len(batch),
        )
        counts = np.bincount(
            2 * word_idx + batch["toxic"].to_numpy()[doc_idx],
            minlength=2 * len(unique_hashes),
        )
        return {"word": unique_hashes, "ordinary": counts[::2], "toxic": counts[1::2]}

    sum_exprs = [F.sum(name).alias(name) for name in ("ordinary", "toxic")]
    partial_df = map_texts(
        examples,
        compute_doc_freqs,
        "word bigint, ordinary bigint, toxic bigint",
        _COUNT_BUNDLE_BYTES,
    )
    doc_freqs = materialize_and_cleanup(partial_df.groupBy("word").agg(*sum_exprs))
    totals = doc_freqs.agg(*sum_exprs).first()
    if not all(totals):
        return pd.Index([], np.int64)

    def g_term(name: str) -> Column:
        expected = (col("ordinary") + col("toxic")) * (totals[name] / sum(totals))
        return when(col(name) > 0, 2 * col(name) * log(col(name) / expected)).otherwise(
            0.0
        )

    candidates = doc_freqs.filter(
        col("toxic") / totals.toxic >= min_lift * col("ordinary") / totals.ordinary
    )
    vocab_df = candidates.withColumn("g", g_term("ordinary") + g_term("toxic")).filter(
        col("g") >= _CHI_SQUARED_THRESHOLD
    )
    return pd.Index(np.sort(vocab_df.select("word").toArrow()["word"].to_numpy()))


def _count_bigrams(
    examples: DataFrame, vocabulary: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the cells, counts and type counts for `kneser_ney`.

    Type counts are approximated with a sketch to avoid shuffling individual word pairs.
    """
    shape = 2, len(vocabulary) + _FIRST_WORD, len(vocabulary) + _FIRST_WORD

    def extract_bigrams(batch: pa.RecordBatch) -> Columns:
        hashes, tokens, lengths = _tokenise(batch["text"], vocabulary)
        cells = (
            np.repeat(batch["toxic"].to_numpy(), lengths),
            np.roll(tokens, 1),
            tokens,
        )
        pair_hashes = np.roll(hashes, 1) * GOLDEN_GAMMA + hashes
        return {
            "cell": np.ravel_multi_index(cells, shape),
            "pair": pair_hashes.view(np.int64),
        }

    by_cell = map_texts(examples, extract_bigrams, "cell bigint, pair bigint").groupBy(
        "cell"
    )
    cell_stats = by_cell.agg(
        count("*").alias("count"), approx_count_distinct("pair").alias("types")
    ).toArrow()
    cells, counts, type_counts = (
        column.to_numpy() for column in cell_stats.sort_by("cell").columns
    )
    return cells, counts, np.minimum(type_counts, counts)


def _damp_ratios(ratios: np.ndarray) -> np.ndarray:
    """Compress large ratios logarithmically, preserving order, so a few very short texts cannot skew calibration."""
    return np.arcsinh(50 * ratios)


def _fit_platt_scaling(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept using Newton's method on the log loss with smoothed labels."""
    n_toxic = labels.sum()
    n_non_toxic = len(labels) - labels.sum()
    if not n_toxic or not n_non_toxic:
        return 0.0, float(np.log((n_toxic + 1) / (n_non_toxic + 1)))
    targets = np.where(labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_non_toxic + 2))
    features = np.column_stack([values, np.ones(len(values))])
    coefs = np.zeros(2)
    ridge = 0.01 * np.eye(2)
    for _ in range(50):
        probs = _logistic(features @ coefs)
        hessian = (features.T * probs * (1 - probs)) @ features + ridge
        coefs -= np.linalg.solve(
            hessian, features.T @ (probs - targets) + ridge @ coefs
        )
    return float(coefs[0]), float(coefs[1])


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
