from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import expected_retained_words, split_words
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    apply_random_edits,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows
from tillhouse.llm import substrings
from tillhouse.llm.substrings import remove_repeated_passages
from tillhouse.llm.suffix_automaton import SuffixAutomaton


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text("ab", max_size=25).map(" ".join), max_size=5), st.integers(1, 6)
)
def test_suffix_automaton_finds_repeated_spans_in_each_text(texts, window):
    passages = [
        (doc_index, text.encode().split()) for doc_index, text in enumerate(texts)
    ]
    automaton = SuffixAutomaton(passages)
    expected = expected_retained_words(dict(enumerate(texts)), window)
    for doc_index, words in passages:
        repeated_positions = {
            pos
            for span in automaton.repeated_spans(doc_index, words, window)
            for pos in range(*span)
        }
        assert [
            word.decode()
            for pos, word in enumerate(words)
            if pos not in repeated_positions
        ] == expected[doc_index]


@pytest.fixture(scope="module")
def texts():
    """Generate near-duplicates, passages near the window size, boilerplate in a third of texts, and periodic texts."""
    rng = Random(1)
    base = random_text(rng, 700)
    boilerplate = random_text(rng, 55)
    long_text = random_text(rng, 30_000)
    corpus = [apply_random_edits(rng, base, rng.randrange(30)) for _ in range(12)]
    corpus += [
        f"{random_text(rng, rng.randrange(300))}\n{boilerplate}\t{random_text(rng, rng.randrange(9))}"
        for _ in range(40)
    ]
    for size in (19, 20, 21):
        passage = random_text(rng, size)
        corpus += [
            f"{random_text(rng, offset)} x{offset} {passage} y{offset}"
            for offset in (0, 236, 250, 254, 255, 256)
        ]
    corpus += ["ha " * size for size in (20, 21, 600)] + [
        "ho hi hu " * 9,
        " ".join(rng.choices("01", k=4000)),
    ]
    corpus += [
        long_text + " " + long_text[:900],
        long_text[-5000:],
        base,
        base,
        base.upper(),
        *EDGE_CASE_TEXTS,
    ]
    return dict(zip(rng.sample(range(-50, 10**4), len(corpus)), corpus))


def assert_matches_brute_force(docs_df, texts, window):
    actual = rows(remove_repeated_passages(docs_df, window))
    assert {
        doc_id: split_words(text) for doc_id, text, *_ in actual
    } == expected_retained_words(texts, window)
    for doc_id, text, n_words, n_removed, spans in actual:
        assert (
            n_words
            == len(split_words(texts[doc_id]))
            == len(split_words(text)) + n_removed
        )
        assert n_removed == sum(span["end"] - span["start"] for span in spans)
        assert n_removed or text == texts[doc_id]


@pytest.mark.parametrize("window", [20, 3])
def test_matches_brute_force_with_broadcast_automata(spark, texts, window):
    assert_matches_brute_force(table(spark, texts.items(), TEXTS_SCHEMA), texts, window)


def test_matches_brute_force_with_small_shards_and_broadcast_disabled(
    huge_spark, texts, monkeypatch
):
    monkeypatch.setattr(substrings, "_BUNDLE_BYTES", 4000)
    monkeypatch.setattr(substrings, "_TEXT_BYTES_PER_SHARD", 20_000)
    huge_spark.conf.set(substrings.MAX_BROADCAST_WORDS.setting, 0)
    huge_spark.conf.set(substrings.MAX_AUTOMATON_WORDS.setting, 150)
    assert_matches_brute_force(
        table(huge_spark, texts.items(), TEXTS_SCHEMA).repartition(3), texts, 20
    )


def test_handles_nulls_duplicates_whitespace_and_empty_input(spark):
    cases = [
        (None, "a b c", "a b c"),
        (1, " a b\nc ", " a b\nc "),
        (1, " a b\nc ", " a b\nc "),
        (1, "x y z\n\nx y z end", "x y z\n\nend"),
        (2, "é\ta  b c\r\nd\n", "é\td\n"),
        (3, "a b c", ""),
        (3, "a b c", ""),
        (4, None, None),
    ]
    docs_df = with_conflicting_columns(
        table(spark, [case[:2] for case in cases], TEXTS_SCHEMA)
    )
    deduplicated_df = remove_repeated_passages(docs_df, window=3).drop(
        "n_words", "n_removed", "removed"
    )
    assert rows(deduplicated_df) == sort_rows(
        (doc_id, expected, *CONFLICTING_COLUMNS) for doc_id, _, expected in cases
    )
    assert rows(remove_repeated_passages(docs_df.limit(0))) == []
