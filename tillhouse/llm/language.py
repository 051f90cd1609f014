"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    lit,
    pmod,
    xxhash64,
)

from tillhouse.llm.arrays import to_list_array, flat, row_sums, unique_counts
from tillhouse.llm.tasks import (
    Columns,
    split_batch,
    map_batches,
    map_groups,
    map_texts,
    materialize_and_cleanup,
    with_computed,
)
from tillhouse.llm.words import SPACE, code_points, fold_letters, is_letter

UNDETERMINED = "und"
# Together with the number of features, this bounds the size of the broadcast model.
MAX_LANGUAGES = 256

_FEATURE_BITS = 18
_N_FEATURES = 2**_FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
_GRAM_MULTIPLIER = np.uint32(0x9E3779B1)
_EXAMPLES_PER_LEARNER = 2000
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader with elastic-net penalties (McMahan et al., 2013), using the paper's notation."""

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.005
    l2: float = 0.01
    epochs: int = 3

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from accumulated gradients `z` and squared gradients `n`. The L1 penalty makes them sparse."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(
        self, examples: list[tuple[np.ndarray, np.ndarray, int]], n_classes: int
    ) -> np.ndarray:
        """Train on (features, values, label) examples and return the feature-by-class weight matrix."""
        all_z, all_n = np.zeros((2, _N_FEATURES, n_classes), np.float32)
        for features, values, label in examples * self.epochs:
            z = all_z.take(features, axis=0)
            n = all_n.take(features, axis=0)
            weights = self.weights(z, n)
            error = _softmax(values @ weights)
            error[label] -= 1
            gradient = np.outer(values, error)
            all_n[features] = updated_n = n + gradient**2
            all_z[features] = (
                z + gradient - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights
            )
        return self.weights(all_z, all_n)


@dataclass(frozen=True)
class LanguageClassifier:
    """A fitted model: its `languages`, per-feature `idf`, feature-by-language `weights` and softmax `temperature`."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, the most likely language of the whole `text`, and `score`, its calibrated probability.

        Texts that are null or contain no letters get `und` and 0, as do all texts if the model has no languages.
        Ties go to the language that sorts first. Rows are scored independently and no other column is read.
        The added columns replace any existing columns of the same name.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        output_schema = "lang_pred string, score double"
        return with_computed(
            docs,
            "text",
            lambda texts: broadcast_model.value._classify(texts),
            output_schema,
        )

    def _logits(self, codepoints: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        features, values, offsets = _tf_idf(codepoints, offsets, self.idf)
        return np.column_stack(
            [
                row_sums(values * column[features], offsets, float)
                for column in self.weights.T
            ]
        )

    def _classify(self, texts: pa.Array) -> Columns:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        codepoints, offsets = code_points(texts)
        has_letters = np.logical_or.reduceat(is_letter(codepoints), offsets[:-1])
        probabilities = _softmax(self._logits(codepoints, offsets) / self.temperature)
        predictions = np.where(
            has_letters,
            np.array(self.languages, object)[probabilities.argmax(axis=1)],
            UNDETERMINED,
        )
        return {
            "lang_pred": predictions,
            "score": probabilities.max(axis=1) * has_letters,
        }


def fit_language_classifier(
    docs: DataFrame, per_language: int = 3000, learner: Ftrl = Ftrl()
) -> LanguageClassifier:
    """Train a classifier that predicts the `lang` column from the `text` column.

    Document frequencies are counted over all labelled rows. The weights are fitted on a hash-based sample of
    at most `per_language` distinct texts per language: `learner` runs on each shard of the sample, and the
    resulting weights are averaged. A fifth of the sample is held out to fit the temperature.
    Rows with a null language or no letters are ignored. If no rows remain, the classifier has no languages.
    """
    labelled = docs.select("text", "lang").filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    counts = count("*").alias("rows"), count_distinct(xxhash64("text")).alias("texts")
    language_stats = sorted(
        labelled.groupBy("lang").agg(*counts).take(MAX_LANGUAGES + 1)
    )
    if len(language_stats) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
    if not language_stats:
        return LanguageClassifier(
            [], np.ones(_N_FEATURES, np.float32), np.zeros((_N_FEATURES, 0), np.float32)
        )

    idf = _inverse_document_frequencies(
        labelled, sum(stats.rows for stats in language_stats)
    )
    sample = materialize_and_cleanup(
        _stratified_sample(
            labelled,
            {stats.lang: stats.texts for stats in language_stats},
            per_language,
        )
    )
    is_holdout = col("nth") % _CALIBRATION_STRIDE == 0
    weights = _fit_weights(
        sample.filter(~is_holdout), idf, len(language_stats), learner
    )
    classifier = LanguageClassifier(
        [stats.lang for stats in language_stats], idf, weights
    )
    return replace(
        classifier, temperature=_fit_temperature(sample.filter(is_holdout), classifier)
    )


def _ngram_counts(
    codepoints: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct hashed n-grams of each text in a batch, their counts, and the per-text offsets."""
    letters = fold_letters(codepoints)
    keep = letters != SPACE
    keep[1:] |= letters[:-1] != SPACE
    keep[offsets[:-1]] = True
    text_keys = np.arange(len(offsets), dtype=np.uint32) << _FEATURE_BITS
    letters = letters[keep]
    text_ids = np.repeat(text_keys[:-1], np.diff(offsets))[keep]

    keys = []
    ngram_hashes = np.ones(len(letters) + 1, np.uint32)
    for shift in range(_MAX_NGRAM_LENGTH):
        ngram_hashes = (ngram_hashes[:-1] ^ letters[shift:]) * _GRAM_MULTIPLIER
        within_text = text_ids[: len(ngram_hashes)] == text_ids[shift:]
        keys.append(
            (text_ids[shift:] | ngram_hashes >> (32 - _FEATURE_BITS))[within_text]
        )
    keys, counts = unique_counts(np.concatenate(keys))
    return (
        (keys % _N_FEATURES).astype(np.intp),
        counts,
        np.searchsorted(keys, text_keys),
    )


def _tf_idf(
    codepoints: np.ndarray, offsets: np.ndarray, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like `_ngram_counts`, but return L2-normalised sublinear TF-IDF values instead of counts."""
    features, counts, offsets = _ngram_counts(codepoints, offsets)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return (
        features,
        values / np.repeat(np.sqrt(row_sums(values**2, offsets)), np.diff(offsets)),
        offsets,
    )


def _inverse_document_frequencies(labelled: DataFrame, n_rows: int) -> np.ndarray:
    def count_document_frequencies(batch):
        counts = np.zeros(_N_FEATURES, np.int64)
        for chunk in split_batch(batch, "text"):
            counts += np.bincount(
                _ngram_counts(*code_points(chunk["text"]))[0], minlength=_N_FEATURES
            )
        yield {"feature": np.flatnonzero(counts), "count": counts[counts > 0]}

    partial_counts = map_batches(
        labelled.select("text"), count_document_frequencies, "feature int, count bigint"
    )
    total_counts = (
        partial_counts.groupBy("feature").agg(F.sum("count").alias("count")).toArrow()
    )
    frequencies = np.zeros(_N_FEATURES)
    frequencies[total_counts["feature"].to_numpy()] = total_counts["count"].to_numpy()
    return (1 + np.log((1 + n_rows) / (1 + frequencies))).astype(np.float32)


def _stratified_sample(
    labelled: DataFrame, n_texts: dict[str, int], per_language: int
) -> DataFrame:
    """Sample the texts with the lowest hash (`draw`) per `label`, ranked as `nth`. Prefiltering limits the shuffle."""
    label = array_position(lit(list(n_texts)), col("lang")).cast("int") - 1
    hashed = labelled.select(
        "text", label.alias("label"), (xxhash64("text") / 2.0**64 + 0.5).alias("draw")
    )
    oversample_size = per_language + 5 * math.sqrt(per_language)
    candidates = hashed.filter(
        col("draw")
        <= lit([oversample_size / n for n in n_texts.values()])[col("label")]
    ).distinct()
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy("draw", "text")
    )
    return candidates.withColumn("nth", row_number).filter(col("nth") <= per_language)


def _fit_weights(
    sample: DataFrame, idf: np.ndarray, n_languages: int, learner: Ftrl
) -> np.ndarray:
    def fit_shard(shard: pa.Table) -> Columns:
        examples = []
        for batch in split_batch(
            shard.sort_by([("draw", "ascending"), ("label", "ascending")]), "text"
        ):
            features, values, offsets = _tf_idf(*code_points(batch["text"]), idf)
            boundaries = offsets[1:-1]
            examples += zip(
                np.split(features, boundaries),
                np.split(values, boundaries),
                batch["label"].to_pylist(),
            )
        weights = learner.learn(examples, n_languages).ravel()
        return {"cell": np.flatnonzero(weights), "weight": weights[weights != 0]}

    n_shards = max(1, math.ceil(sample.count() / _EXAMPLES_PER_LEARNER))
    sharded = sample.withColumn("share", pmod(xxhash64("draw"), lit(n_shards)))
    shard_weights = map_groups(sharded, "share", fit_shard, "cell int, weight float")
    # Sum as decimals so that the result does not depend on row order.
    weight_sum = F.sum(col("weight").cast("decimal(18,8)")).cast("float")
    summed = shard_weights.groupBy("cell").agg(weight_sum.alias("sum")).toArrow()
    weights = np.zeros(_N_FEATURES * n_languages, np.float32)
    weights[summed["cell"].to_numpy()] = summed["sum"].to_numpy() / n_shards
    return np.asfortranarray(weights.reshape(_N_FEATURES, n_languages))


def _fit_temperature(sample: DataFrame, classifier: LanguageClassifier) -> float:
    """Find the temperature that minimises log loss. Label smoothing stops perfect accuracy from driving it to 0."""
    broadcast_model = sample.sparkSession.sparkContext.broadcast(classifier)
    n_languages = len(classifier.languages)

    def compute_logits(batch: pa.RecordBatch) -> Columns:
        logits = broadcast_model.value._logits(*code_points(batch["text"]))
        return {
            "label": batch["label"],
            "logits": to_list_array(
                logits.ravel(), np.arange(len(batch) + 1) * n_languages
            ),
        }

    scored = map_texts(
        sample, compute_logits, "label int, logits array<double>"
    ).toArrow()
    if not len(scored):
        return 1.0
    logits = flat(scored["logits"]).reshape(-1, n_languages)
    targets = (
        np.eye(n_languages)[scored["label"].to_numpy()] * len(scored) + 1 / n_languages
    ) / (len(scored) + 1)

    def loss(temperature: float) -> float:
        return (
            np.logaddexp.reduce(logits / temperature, axis=1).sum()
            - (targets * logits).sum() / temperature
        )

    return float(min(np.geomspace(0.01, 100, 201), key=loss))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
