"""Test the encoder and decoder for parity with the sentencepiece library."""

import os
from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows
from tillhouse.llm import pieces
from tillhouse.llm.queries import TOKENIZER_FILE

# Special token ids, UTF-8 lead and continuation bytes, and pieces that start with a space.
EDGE_CASE_TOKEN_IDS = [0, 1, 2, 35, 100, 132, 153, 172, 198, 229, 240, 259, 264, 28705]


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return sentencepiece.SentencePieceProcessor(
        os.path.join(tokenizer_dir, TOKENIZER_FILE)
    )


@pytest.fixture(scope="module")
def codec(tokenizer_dir):
    return pieces.PieceCodec.load(TOKENIZER_FILE, tokenizer_dir)


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def assert_matches_library(codec, library, texts):
    expected = library.encode(texts, add_bos=True, add_eos=True)
    encoded = codec.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == list(map(packed, expected))
    assert codec.decode(encoded).to_pylist() == library.decode(expected)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text() | st.text(" ▁\n\r=-*.aetns<>/é語"), min_size=1, max_size=5))
def test_codec_matches_library_on_arbitrary_text(codec, library, texts):
    assert_matches_library(codec, library, texts)


def test_codec_matches_library_on_vocabulary_concatenations_and_long_repeats(
    codec, library
):
    rng, vocabulary = Random(1), list(codec.ids)
    concatenations = ["".join(rng.choices(vocabulary, k=6)) for _ in range(3000)]
    repeats = [
        pattern * n + suffix
        for pattern in (*" =-a", "ab", "* ")
        for n in (*range(70), 3001)
        for suffix in ("", "x")
    ]
    assert_matches_library(codec, library, vocabulary + concatenations + repeats)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(EDGE_CASE_TOKEN_IDS)), min_size=1))
def test_decode_matches_library_on_arbitrary_ids(codec, library, sequences):
    decoded = codec.decode(pa.array(map(packed, sequences), pa.binary()))
    assert decoded.to_pylist() == [library.decode(ids) for ids in sequences]


@pytest.mark.parametrize("seed", range(5))
def test_backtracking_matches_bpe_merging_with_random_scores(seed):
    rng = Random(seed)
    strings = [
        "".join(letters)
        for length in range(1, 10)
        for letters in product("ab", repeat=length)
    ]
    scores = {
        piece: rng.randrange(6)
        for piece in strings[:62]
        if len(piece) == 1 or rng.random() < 0.6
    }

    def apply_bpe_merges(symbols):
        candidates = [
            (-scores[a + b], pos)
            for pos, (a, b) in enumerate(pairwise(symbols))
            if a + b in scores
        ]
        if not candidates:
            return symbols
        pos = min(candidates)[1]
        return apply_bpe_merges(
            [*symbols[:pos], symbols[pos] + symbols[pos + 1], *symbols[pos + 2 :]]
        )

    assert list(map(pieces.BacktrackingEncoder(scores).split, strings)) == [
        apply_bpe_merges(list(text)) for text in strings
    ]


def test_handles_edge_case_rows_on_spark(spark, codec, library):
    records = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(Random(2), 700_000)]),
        (None, "twice"),
        (None, "twice"),
    ]
    docs = with_conflicting_columns(table(spark, records, TEXTS_SCHEMA)).withColumn(
        "N_Tokens", lit("old")
    )
    ids = [
        library.encode(text or "", add_bos=True, add_eos=True) for _, text in records
    ]
    expected = sort_rows(
        (
            *row,
            *CONFLICTING_COLUMNS,
            packed(token_ids),
            len(token_ids),
            library.decode(token_ids),
        )
        for row, token_ids in zip(records, ids)
    )
    assert rows(pieces.encode_and_decode(docs, codec)) == expected
    assert rows(pieces.decode(pieces.encode(docs, codec), codec)) == expected
    assert rows(pieces.encode(docs.limit(0), codec)) == []
    assert rows(pieces.decode(table(spark, [(None,)], "token_ids binary"), codec)) == [
        (None, "")
    ]


def test_invalid_utf8_is_encoded_as_replacement_characters(codec):
    # Synthetic text with truncated multi-byte characters.
    assert codec.encode(pa.array([b"caf\xc3 \xe2\x96"])) == codec.encode(
        pa.array(["caf\ufffd \ufffd\ufffd"])
    )
