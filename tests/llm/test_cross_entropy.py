from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.brute_force import expected_losses, split_words
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import (
    sort_rows,
    get_operator_inputs,
    plan_of,
    rows,
    watching_writers,
    writes_noted,
)
from tillhouse.llm import cross_entropy
from tillhouse.llm.cross_entropy import cross_entropy_difference


@pytest.mark.parametrize("order", [1, 2, 3])
def test_losses_match_reference_with_many_bundles_and_shards(
    huge_spark, monkeypatch, order
):
    monkeypatch.setattr(cross_entropy, "_BUNDLE_BYTES", 3000)
    huge_spark.conf.set(cross_entropy.MAX_SHARD_TOKENS.setting, 2000)
    rng = Random(order)
    target = [random_text(rng, 40).title() for _ in range(30)] + [None]
    texts = [
        random_text(rng, rng.randint(20, 60), lang) for lang in ("aa", "bb") * 20
    ] + [*EDGE_CASE_TEXTS, "ka lo " * 5000]
    records = [*enumerate(texts), (0, texts[0]), (None, "mi ran")]

    docs = with_conflicting_columns(
        table(huge_spark, records, TEXTS_SCHEMA)
    ).repartition(3)
    actual = rows(
        cross_entropy_difference(
            docs, table(huge_spark, zip(target), "text string"), order, prior_weight=5
        )
    )
    reference = zip(
        records, expected_losses([text for _, text in records], target, order, prior=5)
    )
    expected = sort_rows(
        (doc_id, len(split_words(text)) + 1, *losses, losses[0] - losses[1])
        for (doc_id, text), losses in reference
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert np.array([row[2:] for row in actual]) == pytest.approx(
        np.array([row[2:] for row in expected])
    )
    scores = {doc_id: score for doc_id, *_, score in actual}
    max_in_domain_score = max(scores[n] for n in range(2, 40, 2))
    assert max_in_domain_score < min(scores[n] for n in range(1, 40, 2))
    # Document 0 is also in-domain, but for order > 1 the background model memorizes it from its duplicate.
    assert (scores[0] > max_in_domain_score) == (order > 1)


def assert_losses_match_reference(spark, texts, target, order):
    docs = table(spark, enumerate(texts), TEXTS_SCHEMA)
    target_df = table(spark, zip(target), "text string")
    scored_df = cross_entropy_difference(docs, target_df, order, prior_weight=5)
    actual = np.array(
        rows(scored_df.select("doc_id", "target_loss", "background_loss"))
    )[:, 1:]
    assert actual == pytest.approx(
        np.array(expected_losses(texts, target, order, prior=5))
    )


@pytest.mark.parametrize("order, head_words", [(1, 0), (2, 10), (3, 10)])
def test_losses_match_reference_when_vocabulary_exceeds_broadcast_limit(
    spark, monkeypatch, order, head_words
):
    monkeypatch.setattr(cross_entropy, "_BUNDLE_BYTES", 3000)
    session, rng = spark.newSession(), Random(order)
    session.conf.set(cross_entropy.MAX_SHARD_TOKENS.setting, 200)
    session.conf.set(cross_entropy.MAX_BROADCAST_WORDS.setting, head_words)
    target = [random_text(rng, 40).title() for _ in range(30)] + [None]
    texts = [random_text(rng, 50, lang) for lang in ("aa", "bb") * 20] + [
        *EDGE_CASE_TEXTS,
        "ka lo " * 600,
        " " * 4000,
        "",
    ]
    assert_losses_match_reference(session, texts, target, order)


def test_vocabulary_over_broadcast_limit_adds_no_token_shuffle(spark):
    session = spark.newSession()
    session.conf.set(cross_entropy.MAX_BROADCAST_WORDS.setting, 10)
    known_text, unseen_text = (
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in (("w", 100), ("x", 5000))
    )
    docs = table(session, [(1, f"{known_text} {unseen_text}")], TEXTS_SCHEMA)
    target_df = table(session, [(known_text,)] * 2, "text string")
    with watching_writers(), writes_noted() as written_dfs:
        scored_df = cross_entropy_difference(docs, target_df)
    assert not [
        columns
        for df in written_dfs
        for columns in get_operator_inputs("Exchange", df)
        if "tokens" in columns
    ]
    assert len(scored_df.collect()) == 1 and "ReusedExchange" in plan_of(scored_df)
    (bundles_df,) = (df for df in written_dfs if "open_words" in df.columns)
    assert all(
        90 <= len(words) < 500 for (words,) in rows(bundles_df.select("open_words"))
    )


def test_large_vocabulary_is_not_truncated(spark):
    words = [f"w{n}" for n in range(270_000)]
    target = [
        " ".join(words[start : start + 1000]) for start in range(0, len(words), 1000)
    ] * 2
    assert_losses_match_reference(
        spark, [target[0], " ".join(words[::200]) + " unseen"], target, order=2
    )


@pytest.mark.parametrize("n_ids", [2**20, 2**22, 2**40])
def test_ngram_keys_do_not_collide_for_large_token_ids(n_ids):
    tokens = [
        *Random(0).choices([1, 2, n_ids // 2 + 1, n_ids // 2 + 2, n_ids - 1], k=2000),
        0,
    ]
    keys = (
        cross_entropy._MatchedModels(3, n_ids, n_ids, 1.0, 0, 0, 1)
        .keys(np.array(tokens))
        .ravel()
    )
    padded = [0, 0, *tokens]
    ngrams = [
        tuple(padded[pos + 3 - n : pos + 3])
        for n in (1, 2, 3)
        for pos in range(len(tokens))
    ]
    assert keys.min() >= 0 and len(set(keys)) == len(set(ngrams)) == len(
        set(zip(keys, ngrams))
    )


def test_handles_empty_inputs(spark):
    docs = table(spark, [(1, "ka lo ka"), (2, None)], TEXTS_SCHEMA)
    assert rows(
        cross_entropy_difference(docs, docs.limit(0)).select("doc_id", "score")
    ) == [(1, 0), (2, 0)]
    assert rows(cross_entropy_difference(docs.limit(0), docs)) == []


def test_bundle_payload_size_does_not_grow_with_shard_count():
    tokens = np.append(np.random.default_rng(0).integers(1, 50_000, 200_000), 0)
    bundle = pa.table(
        {
            "in_target": [False],
            "bundle": [0],
            "open_words": [[]],
            **cross_entropy._pack_tokens(tokens),
        }
    )
    models = (
        cross_entropy._MatchedModels(2, 50_000, 50_000, 1.0, 0, 0, n_shards)
        for n_shards in (1, 500)
    )
    single_shard, multi_shard = (model.count(bundle) for model in models)
    assert (
        len(multi_shard["shard"]) == 500
        and multi_shard["gaps"].nbytes < 1.05 * single_shard["gaps"].nbytes
    )


def test_open_words_are_not_shuffled_with_tokens(spark):
    session = spark.newSession()
    session.conf.set(cross_entropy.MAX_BROADCAST_WORDS.setting, 1)
    docs = table(session, [(1, "ka lo ka lo")], TEXTS_SCHEMA)
    shuffle_inputs = get_operator_inputs(
        "Exchange", cross_entropy_difference(docs, docs)
    )
    assert shuffle_inputs and not [
        columns for columns in shuffle_inputs if "open_words" in columns
    ]


@pytest.mark.parametrize("order", [2, 3])
def test_open_words_are_counted_once_at_any_target_position(spark, monkeypatch, order):
    monkeypatch.setattr(cross_entropy, "_BUNDLE_BYTES", 1)
    session = spark.newSession()
    session.conf.set(cross_entropy.MAX_BROADCAST_WORDS.setting, 2)
    target = [
        "ka lo " * 20,
        "mi ka lo ka lo ka lo ran mi lo ka ka lo lo ka ran",
        "ka ka lo lo mi ka lo ka ka",
    ]
    assert_losses_match_reference(session, [*target, "lo mi ka ran"], target, order)
