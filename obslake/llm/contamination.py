"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

A short item has near-zero Jaccard similarity with a long document that contains it. Items are therefore partitioned by
shingle count, as in LSH Ensemble (Zhu et al., VLDB 2016), and each partition is compared with document windows of a
matching size. This turns the containment threshold into a lower bound on the MinHash collision probability, which
determines the number of hashes per partition. Candidates are verified by exact containment in the whole document, with
each shingle represented as a 64-bit hash. Items shorter than a shingle are partitioned by word count and matched
against document n-grams of the same length.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_set,
    explode,
    sort_array,
    struct,
    xxhash64,
)

from obslake.llm.columns import (
    nondeterministic_arrow_udf,
    map_text_batches,
    record,
    expand_struct,
)
from obslake.llm.matching import join_and_apply_matches, likely_among, row_key
from obslake.llm.ragged import Ragged, splitmix64, concat_ranges
from obslake.llm.words import tokenize_alphanumeric, ngrams
from obslake.operators.joins import salted_join
from obslake.sources.scratch import materialize, materialize_with_metric, staged

# Probability of missing an item exactly at the containment threshold, regardless of where its shingles occur.
FALSE_NEGATIVE_RATE = 1e-6
_MIN_WINDOW = 16
# Approximate size of an item's MinHash signature in the index, measured in shingles.
_SIGNATURE_WEIGHT = 128


class _LshPartition(NamedTuple):
    """LSH parameters for one item partition: `words` per shingle, shingles per `window` and `hashes` per signature."""

    words: int
    window: int
    hashes: int


def flag_contaminated(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    shingle_words: int = 5,
    min_percent: int = 80,
    block_shingles: int = 8_000_000,
) -> DataFrame:
    """Add a `contaminated` flag and a `leaks` array of (item_id, containment) per matched item, sorted by item id.

    `items` has the columns `item_id` and `text`. A document matches an item if it contains at least `min_percent` of
    the item's distinct shingles, at any position. Case and punctuation are ignored. An item with fewer than
    `shingle_words` words is a single shingle and matches wherever those words appear consecutively. Null and empty
    texts never match. Ids on either side may be null or duplicated; a duplicate item is reported once.

    If the items' total measured size is at most `block_shingles`, they are broadcast and only contaminated documents
    are shuffled. Otherwise they are joined to the documents on their MinHashes, in a fixed number of passes.
    """
    leaks_df = _find_leaks(
        docs, items, id_col, text_col, shingle_words, min_percent, block_shingles
    )
    empty_leaks = array().cast(leaks_df.schema["leaks"].dataType)

    def build_columns(leaks: Column) -> dict[str, Column]:
        return {"contaminated": F.size(leaks) > 0, "leaks": leaks}

    join_key = row_key(id_col, text_col)
    return join_and_apply_matches(
        docs,
        join_key,
        leaks_df,
        lambda df, leaks: df.withColumns(build_columns(leaks)),
        build_columns(empty_leaks),
    )


def _find_leaks(
    docs: DataFrame,
    items: DataFrame,
    id_col: str,
    text_col: str,
    size: int,
    min_percent: int,
    block_shingles: int,
) -> DataFrame:
    """Return (key, leaks) for each document that contains at least one item."""
    shingle_struct = map_text_batches(
        "text",
        lambda texts: _shingle_items(texts, size),
        "words int, window bigint, shingles array<bigint>",
    )
    items = (
        items.select("item_id", "text")
        .distinct()
        .withColumn("draw", xxhash64("item_id", "text"))
    )
    items = materialize(
        expand_struct(items, shingle_struct).drop("text").where(F.size("shingles") > 0)
    )
    partitions = _plan_lsh_partitions(items, min_percent)
    items, index_size = materialize_with_metric(
        _with_minhashes(items, partitions),
        F.sum(F.size("shingles") + _SIGNATURE_WEIGHT),
    )
    docs = docs.select(
        row_key(id_col, text_col).alias("key"), col(text_col).alias("text")
    )
    search = _search_by_broadcast if index_size <= block_shingles else _search_by_join
    leaks = sort_array(collect_set("leak")).alias("leaks")
    return materialize(
        search(docs, items, size, min_percent, partitions).groupBy("key").agg(leaks)
    )


def _search_by_broadcast(
    docs: DataFrame,
    items: DataFrame,
    size: int,
    min_percent: int,
    partitions: list[_LshPartition],
) -> DataFrame:
    """Return (key, leak) rows by searching a broadcast index of all items."""
    index = docs.sparkSession.sparkContext.broadcast(
        _build_index(items.toArrow(), partitions)
    )
    return_type = f"array<struct<item_id: {items.schema['item_id'].dataType.simpleString()}, containment: double>>"

    def search_batch(texts: pa.Array) -> pa.Array:
        return _search_index(
            _build_shingles(texts, size, partitions),
            min_percent,
            partitions,
            **index.value,
        )

    leaks_df = docs.select(
        "key", map_text_batches("text", search_batch, return_type).alias("leaks")
    )
    leaks_df = materialize(leaks_df.select("key", explode("leaks").alias("leak")))
    index.unpersist()
    return leaks_df


def _search_by_join(
    docs: DataFrame,
    items: DataFrame,
    size: int,
    min_percent: int,
    partitions: list[_LshPartition],
) -> DataFrame:
    """Return (key, leak) rows by joining on LSH buckets, each combining a partition id with one MinHash."""

    def compute_buckets(texts: pa.Array) -> pa.Array:
        signatures = _window_signatures(
            _build_shingles(texts, size, partitions), partitions
        )
        buckets = (
            Ragged(
                windows.values.ravel() ^ np.uint64(partition_id),
                windows.offsets * windows.values.shape[1],
            )
            for partition_id, windows in enumerate(signatures)
        )
        return reduce(Ragged.followed_by, buckets).distinct().to_arrow()

    def compute_shingles(texts: pa.Array) -> pa.Array:
        return (
            reduce(
                Ragged.followed_by, _build_shingles(texts, size, partitions).values()
            )
            .distinct()
            .to_arrow()
        )

    item_buckets = items.select(
        "draw", "partition", explode("minhashes").alias("minhash")
    )
    item_buckets = item_buckets.select(
        "draw", col("minhash").bitwiseXOR(col("partition")).alias("bucket")
    )
    doc_buckets = docs.select(
        "key",
        map_text_batches("text", compute_buckets, "array<bigint>").alias("buckets"),
    )
    doc_buckets = doc_buckets.select("key", explode("buckets").alias("bucket"))
    with staged(
        likely_among(doc_buckets, col("bucket"), item_buckets.select("bucket"))
    ) as hits:
        candidate_pairs = materialize(
            salted_join(hits, item_buckets, ["bucket"], spread_by=["key"])
            .select("key", "draw")
            .distinct()
        )

    candidate_docs = likely_among(
        docs, col("key"), candidate_pairs.select("key")
    ).dropDuplicates(["key"])
    candidate_docs = candidate_docs.select(
        "key", map_text_batches("text", compute_shingles, "array<bigint>").alias("held")
    )
    candidate_items = salted_join(
        candidate_pairs,
        items.select("draw", "item_id", "shingles"),
        ["draw"],
        spread_by=["key"],
    )
    overlap = F.size(array_intersect("held", "shingles")).cast("bigint")
    total = F.size("shingles").cast("bigint")
    leak = struct("item_id", (overlap / total).alias("containment")).alias("leak")
    return (
        candidate_items.join(candidate_docs.hint("merge"), "key")
        .where(100 * overlap >= min_percent * total)
        .select("key", leak)
    )


def _hash_multipliers(count: int) -> np.ndarray:
    """Return `count` odd multipliers, each of which defines a permutation of the shingle hashes."""
    return splitmix64(np.arange(1, count + 1, dtype=np.uint64)) | 1


def _shingle_items(texts: pa.Array, size: int) -> pa.Array:
    """Return (words, window, shingles) per item. An item under `size` words is one shingle with a window size of 1."""
    words = tokenize_alphanumeric(texts)
    lengths = np.repeat(words.lengths, words.lengths)
    short_shingles = (ngrams(words.where(lengths == n), n) for n in range(1, size))
    shingle_sets = reduce(
        Ragged.followed_by, short_shingles, ngrams(words, size)
    ).distinct()
    window_sizes = np.maximum(
        1 << np.ceil(np.log2(np.maximum(shingle_sets.lengths, 1))).astype(int),
        _MIN_WINDOW,
    )
    window_sizes[words.lengths < size] = 1
    return record(
        words=np.minimum(words.lengths, size).astype(np.int32),
        window=window_sizes,
        shingles=shingle_sets.to_arrow(),
    )


def _plan_lsh_partitions(items: DataFrame, min_percent: int) -> list[_LshPartition]:
    partitions = []
    for words, window, min_shingles in sorted(
        items.groupBy("words", "window").agg(F.min(F.size("shingles"))).collect()
    ):
        # MinHashes collide if the item's minimum-hash shingle is in the document and is also the minimum of its window.
        collision_prob = min_percent / 100 * min_shingles / (min_shingles + window - 1)
        num_hashes = (
            math.ceil(math.log(FALSE_NEGATIVE_RATE) / math.log1p(-collision_prob))
            if window > 1
            else 1
        )
        partitions.append(_LshPartition(words, window, num_hashes))
    return partitions


def _to_uint64_ragged(lists: pa.Array) -> Ragged:
    signed = Ragged.from_arrow(lists)
    return Ragged(signed.values.view(np.uint64), signed.offsets)


def _with_minhashes(items: DataFrame, partitions: list[_LshPartition]) -> DataFrame:
    """Add each item's LSH `partition` id and `minhashes` signature."""

    def compute_signatures(
        item_words: pa.Array, window_sizes: pa.Array, shingles: pa.Array
    ) -> pa.Array:
        shingle_sets = _to_uint64_ragged(shingles)
        partition_ids = np.zeros(len(shingles), np.int64)
        for partition_id, (words, window, _) in enumerate(partitions):
            partition_ids[
                (item_words.to_numpy() == words) & (window_sizes.to_numpy() == window)
            ] = partition_id
        hash_counts = np.array([partition.hashes for partition in partitions], int)[
            partition_ids
        ]
        minhashes = Ragged.from_lengths(
            np.empty(hash_counts.sum(), np.uint64), hash_counts
        )
        for partition_id in np.unique(partition_ids).tolist():
            item_indices = np.flatnonzero(partition_ids == partition_id)
            item_shingles = shingle_sets.take(item_indices)
            starts = minhashes.offsets[item_indices]
            for hash_idx, multiplier in enumerate(
                _hash_multipliers(partitions[partition_id].hashes)
            ):
                minhashes.values[starts + hash_idx] = np.minimum.reduceat(
                    item_shingles.values * multiplier, item_shingles.offsets[:-1]
                )
        return record(partition=partition_ids, minhashes=minhashes.to_arrow())

    signature_struct = nondeterministic_arrow_udf(
        compute_signatures, "partition bigint, minhashes array<bigint>"
    )("words", "window", "shingles")
    return expand_struct(items, signature_struct)


def _build_index(items: pa.Table, partitions: list[_LshPartition]) -> dict:
    shingle_sets, minhashes = (
        _to_uint64_ragged(items[name].combine_chunks())
        for name in ("shingles", "minhashes")
    )
    tables = []
    for partition_id, (*_, num_hashes) in enumerate(partitions):
        item_indices = np.flatnonzero(items["partition"].to_numpy() == partition_id)
        keys = minhashes.take(item_indices).values
        order = np.argsort(keys)
        # Most windows have no match, so prefilter them with a single bitmap lookup.
        bitmap = np.zeros(16 << len(keys).bit_length(), bool)
        bitmap[keys & (len(bitmap) - 1)] = True
        tables.append(
            (
                bitmap,
                keys[order],
                np.repeat(item_indices, num_hashes)[order].astype(np.int32),
            )
        )
    return {
        "item_ids": items["item_id"].combine_chunks(),
        "sets": vars(shingle_sets),
        "tables": tables,
    }


def _build_shingles(
    texts: pa.Array, size: int, partitions: list[_LshPartition]
) -> dict[int, Ragged]:
    """Return the texts' word n-grams keyed by n, for `size` and for the word count of each shorter item."""
    words = tokenize_alphanumeric(texts)
    return {
        n: ngrams(words, n)
        for n in {size, *(partition.words for partition in partitions)}
    }


def _window_minhashes(doc_shingles: Ragged, num_hashes: int) -> Ragged:
    """Compute one MinHash signature per window of `_MIN_WINDOW` shingles in each document."""
    window_counts = -(-doc_shingles.lengths // _MIN_WINDOW)
    starts = np.repeat(
        doc_shingles.offsets[:-1], window_counts
    ) + _MIN_WINDOW * concat_ranges(np.zeros_like(window_counts), window_counts)
    indices = np.minimum(
        starts + np.arange(_MIN_WINDOW)[:, None],
        np.repeat(doc_shingles.offsets[1:] - 1, window_counts),
    )
    windows = doc_shingles.values[indices]
    return Ragged.from_lengths(
        np.stack(
            [
                (windows * multiplier).min(axis=0)
                for multiplier in _hash_multipliers(num_hashes)
            ],
            axis=1,
        ),
        window_counts,
    )


def _window_signatures(
    shingles: dict[int, Ragged], partitions: list[_LshPartition]
) -> Iterator[Ragged]:
    """For each partition, yield the MinHash signature of every window, grouped by document."""
    minhashes = _window_minhashes(
        shingles[max(shingles)],
        max((num_hashes for *_, num_hashes in partitions), default=1),
    )
    shingle_offsets = _MIN_WINDOW * (
        np.arange(len(minhashes.values)) - minhashes.offsets[minhashes.rows]
    )
    for words, window, num_hashes in partitions:
        if window == 1:
            yield Ragged(
                shingles[words].values[:, None] * _hash_multipliers(num_hashes),
                shingles[words].offsets,
            )
        else:
            window_starts = np.flatnonzero(shingle_offsets % window == 0)
            signatures = np.minimum.reduceat(
                minhashes.values[:, :num_hashes], window_starts, axis=0
            )
            yield Ragged(signatures, np.searchsorted(window_starts, minhashes.offsets))


def _search_index(
    shingles: dict[int, Ragged],
    min_percent: int,
    partitions: list[_LshPartition],
    item_ids: pa.Array,
    sets: dict,
    tables: list[tuple],
) -> pa.Array:
    sets = Ragged(**sets)
    doc_shingles = reduce(Ragged.followed_by, shingles.values())

    candidates: dict[int, list[np.ndarray]] = {}
    for windows, (bitmap, keys, postings) in zip(
        _window_signatures(shingles, partitions), tables
    ):
        hits = bitmap[windows.values & (len(bitmap) - 1)].nonzero()
        low, high = (
            np.searchsorted(keys, windows.values[hits], side)
            for side in ("left", "right")
        )
        collisions = np.stack([windows.rows[hits[0]], low, high], axis=1)[low < high]
        for row, start, end in np.unique(collisions, axis=0).tolist():
            candidates.setdefault(row, []).append(postings[start:end])

    leak_counts = np.zeros(len(doc_shingles) + 1, np.int32)
    matched_indices = []
    containments = []
    for row in sorted(candidates):
        item_indices = np.unique(np.concatenate(candidates[row]))
        item_shingles = sets.take(item_indices)
        overlap = item_shingles.sums(np.isin(item_shingles.values, doc_shingles[row]))
        is_contained = 100 * overlap >= min_percent * item_shingles.lengths
        leak_counts[row + 1] = is_contained.sum()
        matched_indices += item_indices[is_contained].tolist()
        containments += (overlap / item_shingles.lengths)[is_contained].tolist()
    leaks = record(
        item_id=item_ids.take(pa.array(matched_indices, pa.int64())),
        containment=pa.array(containments, pa.float64()),
    )
    return pa.ListArray.from_arrays(np.cumsum(leak_counts, dtype=np.int32), leaks)
