import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import split_words
from tillhouse.llm.arrays import counts_to_offsets, encode_varints, decode_varints
from tillhouse.llm.tasks import split_batch
from tillhouse.llm.words import WordSpans

TEXT_LISTS = st.lists(
    st.none() | st.text("aAzZ@[é\x00\x08\x0e\x1f\xa0 \t\n\x0b\r", max_size=40),
    max_size=6,
)


@settings(deadline=None, database=None)
@given(TEXT_LISTS, st.booleans())
def test_hashes_are_equal_iff_words_are_equal(texts, lowercase):
    spans = WordSpans.between_blanks(
        pa.array(["cut off", *texts], pa.string())[1:], lowercase
    )
    expected = [split_words(text, lowercase) for text in texts]
    assert spans.counts.tolist() == [len(doc_words) for doc_words in expected]
    words = [word for doc_words in expected for word in doc_words]
    hashes = spans.hashes().tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_hash_depends_on_every_byte_of_long_word():
    variants = ["x" * pos + "y" + "x" * (99 - pos) for pos in range(100)]
    assert len(set(WordSpans.between_blanks(pa.array(variants)).hashes())) == 100


def test_letter_tokenizer_ignores_unicode_case_and_punctuation():
    hashes = (
        WordSpans.of_letters(pa.array(["«Élan»,7 ДОМ!", None, "élan дом"]))
        .hashes()
        .tolist()
    )
    assert hashes[:2] == hashes[2:] and len(set(hashes)) == 2


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2**63 - 1))))
def test_varint_encoding_round_trips(int_lists):
    values = np.array(sum(int_lists, []), np.int64)
    offsets = counts_to_offsets([len(row) for row in int_lists])
    assert list(map(list, decode_varints(encode_varints(values, offsets)))) == [
        list(values),
        list(offsets),
    ]


def test_split_batch_preserves_rows_regardless_of_size():
    batch = pa.record_batch({"text": ["x" * 5000, None, *["y" * 300] * 20]})
    chunks = list(split_batch(batch, "text", max_bytes=1000))
    assert pa.Table.from_batches(chunks).equals(pa.table(batch))
    assert max(map(len, chunks)) <= 4
