"""Byte-level BPE tokenizer that encodes with a priority queue of merge ranks and decodes by concatenation."""

import json
import os
import re
from array import array
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from obslake.llm.columns import (
    nondeterministic_arrow_udf,
    record,
    slices,
    expand_struct,
)
from obslake.llm.ragged import Ragged

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# The characters with the Unicode property White_Space.
_WHITE_SPACE = r"[\t-\r\x{85}\pZ]"
# Contraction suffixes that form a single pre-token with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Per-task size limit of the merge cache, and the Python overhead per entry.
_CACHE_BYTES, _ENTRY_BYTES = 32 << 20, 120
_DECODE_BATCH_SIZE = 256
# (left id, right id) and (rank, position) pairs are each bit-packed into one integer.
_SHIFT = 32
_LOW_BITS_MASK = (1 << _SHIFT) - 1


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE model. It is broadcast, and its size depends only on the model file, not on the data."""

    tokens: list[bytes]  # indexed by token id
    byte_ids: list[int]
    ranks: dict[int, int]  # keyed by packed id pair
    merged_ids: list[int]  # indexed by merge rank
    special_ids: dict[bytes, int]

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Load a `tokenizers` JSON file from `folder`, which defaults to the TOKENIZER_DIR environment variable.

        Raises `ValueError` for anything but plain byte-level BPE. Truncation and padding settings are ignored.
        """
        spec = json.loads(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            )
        )
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{name} is not a plain byte-level BPE model")

        token_to_id = spec["model"]["vocab"]
        alphabet = _byte_alphabet()
        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(alphabet)}
        special_ids = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        id_to_token = {id_: content for content, id_ in special_ids.items()}
        id_to_token |= {
            id_: bytes(symbol_to_byte[symbol] for symbol in token)
            for token, id_ in token_to_id.items()
            if id_ not in id_to_token
        }
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        return cls(
            tokens=[id_to_token.get(id_, b"") for id_ in range(max(id_to_token) + 1)],
            byte_ids=[token_to_id[symbol] for symbol in alphabet],
            ranks={
                token_to_id[left] << _SHIFT | token_to_id[right]: rank
                for rank, (left, right) in enumerate(merges)
            },
            merged_ids=[token_to_id[left + right] for left, right in merges],
            special_ids=special_ids,
        )

    def merge(self, pretoken: bytes) -> list[int]:
        """Apply BPE merges to one pre-token and return its token ids, in O(n log n) for n bytes.

        The symbols form a doubly linked list, and a heap holds every mergeable adjacent pair, ordered by rank and then
        position. Stale entries, whose symbols have changed since they were pushed, are skipped when popped.
        """
        if pretoken in self.special_ids:
            return [self.special_ids[pretoken]]
        get_rank, byte_ids = self.ranks.get, self.byte_ids
        # -1 marks a removed symbol and is the sentinel for both ends; it never appears in a mergeable pair.
        symbols = [byte_ids[byte] for byte in pretoken]
        heap = [
            rank << _SHIFT | pos
            for pos, (left, right) in enumerate(pairwise(symbols))
            if (rank := get_rank(left << _SHIFT | right)) is not None
        ]
        heapify(heap)
        symbols.append(-1)
        prev_pos = list(range(-1, len(pretoken)))
        next_pos = list(range(1, len(pretoken) + 1))
        while heap:
            entry = heappop(heap)
            rank, pos = entry >> _SHIFT, entry & _LOW_BITS_MASK
            second_pos = next_pos[pos]
            if get_rank(symbols[pos] << _SHIFT | symbols[second_pos]) != rank:
                continue
            merged_id = symbols[pos] = self.merged_ids[rank]
            symbols[second_pos] = -1
            left, right = prev_pos[pos], next_pos[second_pos]
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := get_rank(symbols[left] << _SHIFT | merged_id)) is not None:
                heappush(heap, rank << _SHIFT | left)
            if (rank := get_rank(merged_id << _SHIFT | symbols[right])) is not None:
                heappush(heap, rank << _SHIFT | pos)
        return [symbol for symbol in symbols if symbol >= 0]


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Add the token ids of each text, without truncation or a shuffle. A null or empty text yields an empty array.

    Special tokens in the text are encoded as such, but none are inserted. Merges of equal rank apply left to right.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            ids.to_arrow()
            for ids in _encode_batches(batches, Vocabulary(**broadcast_vocab.value))
        )

    return docs.withColumn(
        ids_col, nondeterministic_arrow_udf(encode_texts, "array<int>")(text_col)
    )


def decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    text_col: str = "decoded",
) -> DataFrame:
    """Add the decoded text of each token id array, including special tokens. A null or empty array decodes to ''.

    Null and unknown ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    broadcast_tokens = docs.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = Ragged.from_lists(broadcast_tokens.value, np.uint8)
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                id_lists = batch[start : start + _DECODE_BATCH_SIZE]
                flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
                ids = Ragged.from_lengths(
                    flat_ids, id_lists.value_lengths().fill_null(0).to_numpy()
                )
                yield _decode_token_ids(
                    ids.where((flat_ids >= 0) & (flat_ids < len(tokens))), tokens
                )

    return docs.withColumn(
        text_col, nondeterministic_arrow_udf(decode_ids, "string")(ids_col)
    )


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add `token_ids` and `decoded` like `encode` followed by `decode`, using one Python worker per task, not two."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def round_trip_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = Vocabulary(**broadcast_vocab.value)
        tokens = Ragged.from_lists(model.tokens, np.uint8)
        for ids in _encode_batches(batches, model):
            yield record(
                token_ids=ids.to_arrow(), decoded=_decode_token_ids(ids, tokens)
            )

    return expand_struct(
        docs,
        nondeterministic_arrow_udf(
            round_trip_texts, "token_ids array<int>, decoded string"
        )(text_col),
    )


def _decode_token_ids(ids: Ragged, tokens: Ragged) -> pa.Array:
    return pa.array(
        [row.tobytes().decode(errors="replace") for row in ids.expand(tokens)],
        pa.string(),
    )


class _MergeCache(dict):
    """A cache of packed token ids keyed by pre-token. It is cleared when it exceeds `_CACHE_BYTES`."""

    def __init__(self, model: Vocabulary):
        super().__init__()
        self._merge, self._bytes = model.merge, 0

    def __missing__(self, pretoken: bytes) -> bytes:
        if self._bytes > _CACHE_BYTES:
            self.clear()
            self._bytes = 0
        packed_ids = self[pretoken] = array("i", self._merge(pretoken)).tobytes()
        self._bytes += _ENTRY_BYTES + len(pretoken) + len(packed_ids)
        return packed_ids


def _encode_batches(batches: Iterator[pa.Array], model: Vocabulary) -> Iterator[Ragged]:
    cache = _MergeCache(model)
    for texts in batches:
        for row_slice in slices(texts):
            indices, pretokens = _pretokenize(
                texts[row_slice].fill_null(""), model.special_ids
            )
            packed_ids = [cache[pretoken] for pretoken in pretokens]
            lengths = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // 4
            yield indices.expand(
                Ragged.from_lengths(
                    np.frombuffer(b"".join(packed_ids), np.int32), lengths
                )
            )


def _pretokenize(
    texts: pa.Array, special_tokens: Collection[bytes]
) -> tuple[Ragged, np.ndarray]:
    """Split texts into dictionary-encoded pre-tokens. Returns each text's indices and the distinct pre-tokens."""
    text_bytes = texts.cast(pa.binary()).to_pylist()
    data = b"".join(text_bytes)
    text_offsets = np.cumsum([0, *map(len, text_bytes)])
    special_spans = []
    if special_tokens:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        )
        for start, end in pairwise(text_offsets.tolist()):
            special_spans += [
                match.span() for match in pattern.finditer(data, start, end)
            ]

    offsets = _piece_starts(data, text_offsets, special_spans)
    pretokens = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
    dict_encoded = pretokens.dictionary_encode()
    indices = Ragged(
        dict_encoded.indices.to_numpy(), np.searchsorted(offsets, text_offsets)
    )
    return indices, dict_encoded.dictionary.to_numpy(zero_copy_only=False)


def _piece_starts(
    data: bytes, text_offsets: np.ndarray, special_spans: list[tuple[int, int]]
) -> np.ndarray:
    r"""Return the byte offset of each pre-token in the concatenated texts, followed by the length of the data.

    Merges never cross a pre-token boundary. Between special tokens, the pre-tokens are the matches of the byte-level
    split pattern, vectorized over all texts:
    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
    """
    padded_bytes = np.frombuffer(data + b"\0\0\0", np.uint8)
    is_boundary = np.zeros(len(padded_bytes), bool)
    is_boundary[text_offsets] = True
    is_boundary[np.array(special_spans, np.int64)] = True

    char_offsets = np.flatnonzero(padded_bytes[: len(data)] & 0xC0 != 0x80)
    char_classes = _classify_characters(data)
    is_start = is_boundary.copy()
    is_start[char_offsets[1:][char_classes[1:] != char_classes[:-1]]] = True

    # Split off the last whitespace character before non-whitespace. If it is a space, it prefixes the next pre-token.
    last_whitespace = char_offsets[:-1][
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_boundary[char_offsets[1:]]
    ]
    is_start[last_whitespace] = True
    is_start[last_whitespace[padded_bytes[last_whitespace] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero(is_start & (padded_bytes == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[
                (padded_bytes[matches + offset] == byte)
                & ~is_boundary[matches + offset]
            ]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True

    for start, end in special_spans:
        is_start[start + 1 : end] = False
    return np.flatnonzero(is_start)


def _classify_characters(data: bytes) -> np.ndarray:
    code_points = np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)
    counts = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(counts)
    characters = pa.array(
        [chr(code_point) for code_point in distinct_code_points.tolist()], pa.string()
    )
    is_space = pc.match_substring_regex(characters, _WHITE_SPACE)
    masks = pc.utf8_is_alpha(characters), pc.utf8_is_numeric(characters), is_space
    class_lookup = np.zeros(len(counts), np.uint8)
    class_lookup[distinct_code_points] = np.select(
        [np.asarray(mask, bool) for mask in masks], [_LETTER, _NUMBER, _SPACE], _OTHER
    )
    return class_lookup[code_points]


def _byte_alphabet() -> list[str]:
    """Return each byte's vocabulary symbol: visible Latin-1 characters map to themselves, the rest to U+0100 and up."""
    fallback_chars = map(chr, range(256, 512))
    return [
        (
            chr(byte)
            if chr(byte).isprintable() and byte != ord(" ")
            else next(fallback_chars)
        )
        for byte in range(256)
    ]


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += [
        token[key]
        for token in spec["added_tokens"]
        for key in ("single_word", "lstrip", "rstrip")
    ]
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported)
    )
