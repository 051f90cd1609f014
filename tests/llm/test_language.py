from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    SYLLABLES,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import rows
from tillhouse.llm import language
from tillhouse.llm.language import Ftrl, fit_language_classifier

LABELLED_SCHEMA = "text string, lang string"


def generate_examples(seed, n_per_language, shortest=1):
    rng = Random(seed)
    return [
        (random_text(rng, rng.randint(shortest, 30), lang), lang)
        for lang in SYLLABLES
        for _ in range(n_per_language)
    ]


@pytest.fixture(scope="module")
def training():
    edge_cases = [
        (None, "aa"),
        ("", "bb"),
        ("12 + 3", "digits"),
        ("kalo kalo", None),
        *[("ranka", "aa")] * 300,
    ]
    return generate_examples(1, 80) + edge_cases


@pytest.fixture(scope="module")
def classifier(spark, training):
    return fit_language_classifier(
        with_conflicting_columns(table(spark, training, LABELLED_SCHEMA)),
        per_language=60,
    )


def test_predictions_on_unseen_texts_are_accurate_and_calibrated(spark, classifier):
    predictions = rows(
        classifier.predict(
            table(spark, generate_examples(2, 200, shortest=3), LABELLED_SCHEMA)
        )
    )
    accuracy = np.mean([lang == lang_pred for _, lang, lang_pred, _ in predictions])
    assert accuracy > 0.99
    assert np.mean([score for *_, score in predictions]) == pytest.approx(
        accuracy, abs=0.05
    )
    [(_, _, _, ambiguous_score)] = rows(
        classifier.predict(table(spark, [("ne", None)], LABELLED_SCHEMA))
    )
    assert ambiguous_score < 0.9


def test_predict_handles_edge_case_rows(spark, classifier):
    long_text = (
        random_text(Random(3), 50, "aa") + " " + random_text(Random(3), 300_000, "cc")
    )
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 😀 \u0301", "und"),
        *[("SCHÖBER", "bb")] * 2,
        (long_text, "cc"),
    ]
    predictions_df = classifier.predict(
        with_conflicting_columns(table(spark, cases, LABELLED_SCHEMA))
    )
    assert predictions_df.columns == [
        "text",
        "lang",
        *(name for name in CONFLICTING_COLUMNS if name != "score"),
        "lang_pred",
        "score",
    ]
    assert len(results := rows(predictions_df)) == len(cases)
    for _, lang, *_, lang_pred, score in results:
        assert lang_pred == lang and (score == 0 if lang == "und" else 0.5 < score <= 1)
    assert rows(classifier.predict(table(spark, [], LABELLED_SCHEMA))) == []


def test_model_is_independent_of_row_order_and_partitioning(
    huge_spark, training, classifier
):
    retrained = fit_language_classifier(
        table(huge_spark, training[::-1], LABELLED_SCHEMA).repartition(5),
        per_language=60,
    )
    assert retrained.languages == classifier.languages == sorted(SYLLABLES)
    assert (
        np.array_equal(retrained.weights, classifier.weights)
        and retrained.temperature == classifier.temperature
    )


def test_averages_weights_across_learners(spark, training, monkeypatch):
    monkeypatch.setattr(language, "_EXAMPLES_PER_LEARNER", 50)
    averaged_model = fit_language_classifier(table(spark, training, LABELLED_SCHEMA))
    predictions_df = averaged_model.predict(
        table(spark, generate_examples(4, 50, 3), LABELLED_SCHEMA)
    )
    assert predictions_df.filter(col("lang") != col("lang_pred")).isEmpty()


def test_l1_penalty_zeroes_uninformative_feature():
    values = np.float32([1, 0.02])
    weights = Ftrl(l1=0.05).learn(
        [(np.array([label, 2]), values, label) for label in (0, 1) * 20], n_classes=2
    )
    assert weights[0, 0] > 0 > weights[0, 1] and not weights[2:].any()


@pytest.mark.parametrize(
    "labelled, expected", [([], ("und", 0)), ([("kalo", "aa")], ("aa", 1))]
)
def test_handles_zero_or_one_training_language(spark, labelled, expected):
    classifier = fit_language_classifier(table(spark, labelled, LABELLED_SCHEMA))
    assert rows(classifier.predict(table(spark, [("mi",)], "text string"))) == [
        ("mi", *expected)
    ]
