"""Encoding texts with a merge-type (BPE) SentencePiece model, and decoding them, exactly as that library does.

Merging is not carried out on the text. A sequence of pieces is what merging gives if and only if every two
neighbours, merged afresh from their characters, come out as the same two. The encoder therefore takes the
longest piece that gets on with the one before, and steps back where there is none.

Token ids are stored as little-endian unsigned 32-bit integers end to end, which training code can map as is.
"""

from __future__ import annotations

import functools
import math
import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import to_binary_array, flatten_bytes, row_sums
from tillhouse.llm.tasks import Columns, with_computed

_SPACE_MARKER = "▁"
_REPLACEMENT_CHAR = "�"
_BUNDLE_BYTES = 2**22
_CHUNK_CACHE_SIZE = 2**18
_MAX_CACHED_CHUNK_LENGTH = 64
_PAIR_CACHE_SIZE = 2**18
# Covers whitespace, mixed case and compatibility characters to detect models that normalise their input.
_PROBE_TEXT = "  Unbelievably ﬁne Ｔｅｘｔ,\ttokenised\n 2024 times: Straße, déjà, 東京 \U00010348 "


def encode(docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """Tokenise `text` without truncation, adding `token_ids` (including BOS and EOS) and their count `n_tokens`.

    Null text is encoded as an empty string, and invalid UTF-8 bytes as U+FFFD. Rows are processed independently,
    so duplicates are preserved and other columns may be of any type. Existing columns of the same name are overwritten.
    """
    return _apply_codec(
        docs, "text", codec, _encode_batch, "token_ids binary, n_tokens bigint"
    )


def decode(df: DataFrame, codec: PieceCodec) -> DataFrame:
    """Decode `token_ids` into `decoded`, overwriting that column if present. Null ids decode to an empty string."""
    return _apply_codec(
        df,
        "token_ids",
        codec,
        lambda codec, ids: {"decoded": codec.decode(ids)},
        "decoded string",
    )


def encode_and_decode(docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """Apply `encode` and then `decode` in a single pass."""

    def round_trip(codec: PieceCodec, texts: pa.Array) -> Columns:
        encoded = _encode_batch(codec, texts)
        return {**encoded, "decoded": codec.decode(encoded["token_ids"])}

    return _apply_codec(
        docs,
        "text",
        codec,
        round_trip,
        "token_ids binary, n_tokens bigint, decoded string",
    )


def _encode_batch(codec: PieceCodec, texts: pa.Array) -> Columns:
    ids = codec.encode(texts)
    return {"token_ids": ids, "n_tokens": pc.divide(pc.binary_length(ids), 4)}


def _apply_codec(
    df: DataFrame,
    input_col: str,
    codec: PieceCodec,
    func: Callable[..., Columns],
    schema: str,
) -> DataFrame:
    # A broadcast value lives as long as the worker process, so the codec's caches are reused across tasks.
    broadcast_codec = df.sparkSession.sparkContext.broadcast(codec)
    return with_computed(
        df,
        input_col,
        lambda values: func(broadcast_codec.value, values),
        schema,
        max_bytes=_BUNDLE_BYTES,
    )


class BacktrackingEncoder:
    """Splits a string into BPE pieces, using `scores` as merge priorities. Unknown characters are left unmerged."""

    def __init__(self, scores: dict[str, float]) -> None:
        self._scores = scores
        self._matcher = ahocorasick.Automaton()
        self._next_shorter = {}
        for piece in scores:
            if len(piece) > 1:
                self._matcher.add_word(piece, (len(piece) - 1, piece))
                prefixes = (piece[:length] for length in range(len(piece) - 1, 1, -1))
                self._next_shorter[piece] = next(
                    (prefix for prefix in prefixes if prefix in scores), piece[0]
                )
        self._matcher.make_automaton()
        self._compatible = functools.lru_cache(_PAIR_CACHE_SIZE)(self._survive_merging)

    def split(self, text: str) -> list[str]:
        longest_match = [*text, None]
        for last_index, (distance_to_start, piece) in self._matcher.iter(text):
            longest_match[last_index - distance_to_start] = piece
        # Only one valid sequence leads to any position, so a position that failed once would fail again.
        failed_bitset = bytearray(len(text) // 8 + 1)
        pieces = [""]
        position = 0
        piece = longest_match[0]
        while position < len(text):
            if piece is None:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                position -= len(pieces[-1])
                piece = self._next_shorter.get(pieces.pop())
                continue
            end = position + len(piece)
            if not failed_bitset[end >> 3] >> (end & 7) & 1 and self._compatible(
                pieces[-1], piece
            ):
                pieces.append(piece)
                position, piece = end, longest_match[end]
            else:
                piece = self._next_shorter.get(piece)
        return pieces[1:]

    def _survive_merging(self, left: str, right: str) -> bool:
        """Return whether BPE on `left + right` yields the same two pieces. Merges go by highest score, then leftmost."""
        symbols = list(left + right)
        while len(symbols) > 1:
            scores = [
                self._scores.get(first + second, -math.inf)
                for first, second in pairwise(symbols)
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == ([left, right] if left else [right])


@dataclass(frozen=True)
class PieceCodec:
    """A BPE tokeniser: regular pieces' `ids` and `scores`, 256 fallback `byte_ids`, and decoded bytes per id (`surfaces`)."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    begin_id: int
    end_id: int

    @classmethod
    def load(cls, filename: str, model_dir: str | None = None) -> PieceCodec:
        """Load the model `filename` from `model_dir`, which defaults to the TOKENIZER_DIR environment variable.

        It must be a BPE model with byte fallback and no input normalisation.
        """
        model = sentencepiece.SentencePieceProcessor(
            os.path.join(model_dir or os.environ["TOKENIZER_DIR"], filename)
        )
        ids, byte_ids, surfaces = {}, [], []
        for token_id in range(len(model)):
            piece = model.id_to_piece(token_id).replace(_SPACE_MARKER, " ")
            if model.is_byte(token_id):
                surfaces.append(bytes([len(byte_ids)]))
                byte_ids.append(token_id)
            elif model.is_control(token_id) or model.is_unknown(token_id):
                surfaces.append(model.decode([token_id]).encode())
            else:
                surfaces.append(piece.encode())
                ids[piece] = token_id
        scores = {piece: model.get_score(token_id) for piece, token_id in ids.items()}
        codec = cls(ids, scores, byte_ids, surfaces, model.bos_id(), model.eos_id())
        expected = _pack_token_ids(
            *model.encode(_PROBE_TEXT, add_bos=True, add_eos=True)
        )
        if len(byte_ids) != 256 or codec.encode(
            pa.array([_PROBE_TEXT])
        ).to_pylist() != [expected]:
            raise ValueError(
                f"{filename} is not a merge-type model with byte fallback and without normalisation"
            )
        return codec

    def __reduce__(self):
        return PieceCodec, (
            self.ids,
            self.scores,
            self.byte_ids,
            self.surfaces,
            self.begin_id,
            self.end_id,
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return packed ids per text. Split at boundaries no piece can span, then encode each distinct chunk once."""
        marker = _SPACE_MARKER.encode()
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        prefixed_texts = [
            b" " + text.replace(marker, b" ") if text else b"" for text in raw_texts
        ]
        data, offsets = flatten_bytes(pa.array(prefixed_texts, pa.large_binary()))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, boundaries).dictionary_encode()
        encoded = pa.array(
            map(self._encode_chunk, chunks.dictionary.to_numpy(False)),
            pa.large_binary(),
        )
        ids, chunk_offsets = flatten_bytes(encoded.take(chunks.indices))
        bodies = to_binary_array(
            ids, chunk_offsets[np.searchsorted(boundaries, offsets)]
        )
        bos, eos, separator = (
            pa.scalar(_pack_token_ids(*ids), bodies.type)
            for ids in ([self.begin_id], [self.end_id], [])
        )
        return pc.binary_join_element_wise(bos, bodies, eos, separator)

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of packed ids to text, stripping the leading space added during encoding."""
        data, offsets = flatten_bytes(packed_ids)
        ids = data.view("<u4").copy()
        offsets = offsets // 4
        table, byte_values, is_visible = self._decoding
        raw_bytes = byte_values[ids]
        visible_indices = np.append(np.flatnonzero(is_visible[ids]), len(ids))
        first_visible = visible_indices[np.searchsorted(visible_indices, offsets[:-1])]
        ids[first_visible[first_visible < offsets[1:]]] += len(self.surfaces)
        for row in np.flatnonzero(row_sums(raw_bytes >= 0x80, offsets, np.int64)):
            span = slice(offsets[row], offsets[row + 1])
            sanitised = (
                raw_bytes[span]
                .tobytes()
                .decode(errors="surrogateescape")
                .encode(errors="replace")
            )
            ids[span][np.frombuffer(sanitised, np.uint8) != raw_bytes[span]] = (
                len(table) - 1
            )
        text, token_offsets = flatten_bytes(table.take(ids))
        return to_binary_array(text, token_offsets[offsets]).cast(pa.large_string())

    @functools.cached_property
    def _separable(self) -> np.ndarray:
        """Mask of the byte pairs that are safe to split, as they never occur inside a piece or a UTF-8 character."""
        separable = np.ones((256, 256), bool)
        separable[:, 0x80:0xC0] = False
        for piece in self.ids:
            for pair in pairwise(piece.encode()):
                separable[pair] = False
        return separable.ravel()

    @functools.cached_property
    def _encode_chunk(self) -> Callable[[bytes], bytes]:
        split = BacktrackingEncoder(self.scores).split
        packed_by_piece = {
            piece: _pack_token_ids(token_id) for piece, token_id in self.ids.items()
        }
        surrogate_replacements = dict.fromkeys(range(0xDC80, 0xDD00), _REPLACEMENT_CHAR)

        def encode_byte_fallback(character: str) -> bytes:
            return _pack_token_ids(
                *(self.byte_ids[byte] for byte in character.encode())
            )

        def encode_chunk(chunk: bytes) -> bytes:
            text = chunk.decode(errors="surrogateescape")
            pieces = split(
                text if text.isprintable() else text.translate(surrogate_replacements)
            )
            return b"".join(
                [
                    packed_by_piece.get(piece) or encode_byte_fallback(piece)
                    for piece in pieces
                ]
            )

        encode_cached = functools.lru_cache(_CHUNK_CACHE_SIZE)(encode_chunk)
        return lambda chunk: (
            encode_cached(chunk)
            if len(chunk) <= _MAX_CACHED_CHUNK_LENGTH
            else encode_chunk(chunk)
        )

    @functools.cached_property
    def _decoding(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The decoding table, each id's fallback byte value (or 0), and a mask of the ids that produce output.

        The table holds all surface forms, followed by their start-of-text variants and finally U+FFFD.
        """
        initial_surfaces = list(self.surfaces)
        for piece, token_id in self.ids.items():
            initial_surfaces[token_id] = piece.removeprefix(" ").encode()
        byte_values = np.zeros(len(self.surfaces), np.uint8)
        byte_values[self.byte_ids] = np.arange(256)
        table = pa.array(
            [*self.surfaces, *initial_surfaces, _REPLACEMENT_CHAR.encode()],
            pa.large_binary(),
        )
        return (
            table,
            byte_values,
            np.array([bool(surface) for surface in self.surfaces]),
        )


def _pack_token_ids(*ids: int) -> bytes:
    return b"".join(token_id.to_bytes(4, "little") for token_id in ids)
