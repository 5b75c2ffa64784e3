"""Tokenize batches of texts into words and word n-grams, represented as 64-bit hashes. Null texts yield no tokens."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from obslake.llm.ragged import Ragged, splitmix64, concat_ranges

_SYMBOLS = r"[^\pL\pN\pM]+"
# Scripts that are written without spaces.
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def tokenize_on_whitespace(texts: pa.Array) -> Ragged:
    """Lowercase A-Z and split on ASCII whitespace."""
    indices, chunks = _dictionary_encode_chunks(
        pc.ascii_split_whitespace(pc.ascii_lower(texts))
    )
    indices = indices.where(pc.binary_length(chunks).to_numpy()[indices.values] > 0)
    return Ragged(_hash_words(chunks)[indices.values], indices.offsets)


def tokenize_alphanumeric(texts: pa.Array) -> Ragged:
    """Split into lowercase runs of letters and digits. In scripts without spaces, each character is a token."""

    def normalise(chunks: pa.Array) -> pa.Array:
        cleaned = pc.replace_substring_regex(pc.utf8_lower(chunks), _SYMBOLS, " ")
        return pc.replace_substring_regex(cleaned, _UNSPACED_SCRIPTS, r" \0 ")

    return _tokenize_chunks(texts, normalise)


def tokenize_words_and_symbols(texts: pa.Array) -> Ragged:
    """Split into runs of letters and digits and runs of other visible characters, without normalisation."""
    return _tokenize_chunks(
        texts, lambda chunks: pc.replace_substring_regex(chunks, _SYMBOLS, r" \0 ")
    )


def ngrams(words: Ragged, size: int) -> Ragged:
    """Hash every sequence of `size` consecutive words, in order."""
    counts = np.maximum(words.lengths - size + 1, 0)
    num_windows = max(len(words.values) - size + 1, 0)
    hashes = words.values[:num_windows].astype(np.uint64)
    for offset in range(1, size):
        hashes *= _ODD_MULTIPLIER
        hashes += words.values[offset : offset + num_windows]
    return Ragged.from_lengths(
        splitmix64(hashes[concat_ranges(words.offsets[:-1], counts)]), counts
    )


def shingles(words: Ragged, size: int) -> Ragged:
    """Like `ngrams`, but pad non-empty rows with fewer than `size` words so they yield one shingle."""
    pad_lengths = np.where(words.lengths > 0, np.maximum(size - words.lengths, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
    return ngrams(Ragged.from_lengths(padded, words.lengths + pad_lengths), size)


def _dictionary_encode_chunks(split_texts: pa.ListArray) -> tuple[Ragged, pa.Array]:
    """Return each text's dictionary indices and the dictionary, so each distinct chunk is processed only once."""
    encoded = split_texts.flatten().dictionary_encode()
    lengths = split_texts.value_lengths().fill_null(0).to_numpy()
    return Ragged.from_lengths(encoded.indices.to_numpy(), lengths), encoded.dictionary


def _tokenize_chunks(
    texts: pa.Array, preprocess_fn: Callable[[pa.Array], pa.Array]
) -> Ragged:
    indices, chunks = _dictionary_encode_chunks(pc.utf8_split_whitespace(texts))
    split_chunks = pc.ascii_split_whitespace(preprocess_fn(chunks))
    words = split_chunks.flatten()
    hashes_by_chunk = Ragged.from_lengths(
        _hash_words(words), split_chunks.value_lengths().to_numpy()
    )
    return indices.expand(hashes_by_chunk.where(pc.binary_length(words).to_numpy() > 0))


def _hash_words(words: pa.Array) -> np.ndarray:
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(words))
