"""Tests for toxicity scoring. The insults are made-up words."""

from itertools import product
from random import Random

import numpy as np
import pytest

from tests.llm.made_up import (
    SYLLABLES,
    TEXTS_SCHEMA,
    random_text,
    random_words,
    table,
    with_conflicting_columns,
)
from tests.support import rows
from tillhouse.llm.toxicity import fit_toxicity_model, kneser_ney

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ("zorgle", "Blargh!", "«quux»")


def generate_corpus(seed, n_docs):
    """Generate (doc_id, text) records. Every fifth text is toxic, and toxic texts are biased towards one language."""
    rng, texts = Random(seed), []
    for doc_id in range(n_docs):
        lang = rng.choices(list(SYLLABLES), (1, 1, 1) if doc_id % 5 else (3, 1, 1))[0]
        words = random_words(rng, rng.randint(30, 120), lang)
        for _ in range(0 if doc_id % 5 else 1 + len(words) // 40):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        texts.append((doc_id, " ".join(words)))
    return texts


@pytest.fixture(scope="module")
def model(spark):
    docs = generate_corpus(1, 400) + [
        (400, None),
        (401, ""),
        (None, "kalo"),
        *[(402, "zorgle innocent")] * 50,
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(402)] * 2 + [
        (None, 1),
        (3, None),
        (402, 1),
    ]
    return fit_toxicity_model(
        with_conflicting_columns(table(spark, docs, TEXTS_SCHEMA)),
        table(spark, labels, LABELS_SCHEMA),
    )


def test_classifies_unseen_texts_regardless_of_language(spark, model):
    scored_rows = rows(model.score(table(spark, generate_corpus(2, 300), TEXTS_SCHEMA)))
    assert [doc_id for doc_id, *_, score in scored_rows if score >= 0.7] == list(
        range(0, 300, 5)
    )


def test_scoring_handles_edge_cases(spark, model):
    text_with_toxic_suffix = random_text(Random(3), 200_000) + " kalo mi zorgle" * 8000
    texts = [
        None,
        "",
        "123 ?",
        "innocent",
        "ZORGLE",
        "quux blargh zorgle",
        text_with_toxic_suffix,
    ]
    docs_df = with_conflicting_columns(
        table(spark, [*enumerate(texts)] * 2, TEXTS_SCHEMA)
    )
    scores = [
        score for _, score in rows(model.score(docs_df).select("doc_id", "score"))
    ]
    assert scores[::2] == scores[1::2]
    assert (
        scores[:6] == [0] * 6
        and scores[6] < 0.3
        and 0.7 < min(scores[8:]) <= max(scores) <= 1
    )
    assert rows(model.score(docs_df.limit(0))) == []


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_scores_are_constant_when_training_data_lacks_a_class(spark, labels):
    docs_df = table(spark, generate_corpus(4, 6), TEXTS_SCHEMA)
    [(score,)] = rows(
        fit_toxicity_model(docs_df, table(spark, labels, LABELS_SCHEMA))
        .score(docs_df)
        .select("score")
        .distinct()
    )
    assert score <= 0.5


def test_kneser_ney_matches_hand_computed_probabilities():
    counts, type_counts = np.array(
        [[[[3, 1], [2, 0]], [[0, 0], [4, 0]]], [[[2, 1], [1, 0]], [[0, 0], [4, 0]]]]
    )
    # The continuation counts are 3, 1 and 4, 0. With one shared pseudocount each, the classes back off to 2/3 and 5/6.
    expected = [
        [[3 / 4, 1 / 4], [11 / 12, 1 / 12]],
        [[5 / 6, 1 / 6], [11 / 12, 1 / 12]],
    ]
    observed = np.flatnonzero(counts)
    bigrams = kneser_ney(
        observed,
        counts.flat[observed],
        type_counts.flat[observed],
        n_tokens=2,
        discount=0.5,
        shared_uses=2,
    )
    assert bigrams.chances(*np.indices(counts.shape).reshape(3, -1)) == pytest.approx(
        np.ravel(expected)
    )


def test_learns_all_discriminative_words_in_large_vocabulary(spark):
    rng = Random(5)
    insults = ["zorg" + "".join(letters) for letters in product("abcdef", repeat=4)]
    shuffled = [word for _ in range(10) for word in rng.sample(insults, len(insults))]
    toxic_texts = [
        " ".join([random_text(rng, 30), *shuffled[start : start + 16]])
        for start in range(0, len(shuffled), 16)
    ]
    texts = toxic_texts + [random_text(rng, 50) for _ in range(2000)]
    labels = [(n, int(n < len(toxic_texts))) for n in range(len(texts))]
    model = fit_toxicity_model(
        table(spark, enumerate(texts), TEXTS_SCHEMA),
        table(spark, labels, LABELS_SCHEMA),
    )
    assert len(model.vocabulary) >= len(insults)
    assert all(
        ratio > 0
        for (ratio,) in rows(
            model.score(table(spark, enumerate(insults), TEXTS_SCHEMA)).select(
                "log_ratio"
            )
        )
    )
