"""Passage-level deduplication: remove exact and near duplicates of passages in earlier documents.

1. Extract seeds: word k-mers, downsampled to the minimum hash in each sliding window (minimizers).
2. Join every occurrence of a seed to its first occurrence in the corpus. A passage in a million documents thus
   produces a million matches rather than an all-pairs join.
3. Chain each document's matches per source. Align chains of at least half the minimum passage length word by word.
4. Step 2 can miss a duplicate whose seeds first occurred in separate, earlier fragments. So wherever a long uncovered
   span contains only previously seen seeds, look up every n-gram of the minimum passage length exactly.
5. Near duplicates can be missed in the same way. So wherever previously seen seeds span half a passage near uncovered
   words, compare the excerpt around each seed with all earlier documents containing it, deduplicating excerpts first.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    ceil,
    coalesce,
    collect_list,
    collect_set,
    count,
    count_distinct,
    element_at,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sort_array,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from obslake.llm.chaining import Match, align, chains, merge_seeds
from obslake.llm.columns import (
    nondeterministic_arrow_udf,
    map_text_batches,
    slices,
    expand_struct,
)
from obslake.llm.excerpts import COVERED, OPEN, OUTSIDE, search_excerpts
from obslake.llm.matching import join_and_apply_matches, likely_among, row_key
from obslake.llm.ragged import Ragged, concat_ranges
from obslake.llm.words import ngrams, tokenize_on_whitespace
from obslake.operators.joins import salted_join
from obslake.session import get_shuffle_partitions
from obslake.sources.scratch import materialize, materialize_with_metric, staged

_WORD_BYTES = 4
_MATCHES = pa.list_(pa.struct([(name, pa.int32()) for name in Match._fields]))
_CHAINS = pa.list_(pa.struct({"source_id": pa.int64(), "anchors": _MATCHES}))
_SPANS = pa.list_(pa.struct({"id": pa.int64(), "start": pa.int32(), "end": pa.int32()}))
_PLACES = pa.list_(pa.int32())
_SEEDS = pa.list_(pa.int64())
_CHAIN_RESULT = pa.struct(
    {"chains": _CHAINS, "stretches": _SPANS, "places": _PLACES, "seeds": _SEEDS}
)
# Approximate number of excerpts per block. Each task searches two blocks of the same seed.
_BLOCK_EXCERPTS = 4_096


@dataclass(frozen=True)
class SeedConfig:
    """Passages have at least `min_words` words. Any exact match of `seed_words + window - 1` words shares a seed."""

    min_words: int = 50
    seed_words: int = 8
    window: int = 8

    def __post_init__(self):
        if (
            min(self.seed_words, self.window) < 1
            or self.seed_words + self.window - 1 > self.min_words
        ):
            raise ValueError("a passage of min_words must hold a whole window of seeds")


def find_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    seeding: SeedConfig = SeedConfig(),
) -> DataFrame:
    """Return (key, passages) for rows that share text with a document of smaller integer id; `key.id` is the row's id.

    A passage is (start, end, source_start, source_end, edits, source_id), in zero-based, end-exclusive word offsets.
    Text is split on ASCII whitespace and A-Z is lowercased. A passage has at most one edit per five words. Texts are
    never truncated, and no exact sequence of `min_words` words stays uncovered in two documents. Near duplicates are
    searched for in every earlier document whose shared seeds span half that length and are at most `min_words` apart.
    They can be missed if dense edits leave fewer seeds.
    """
    key = row_key(id_col, text_col)
    docs = docs.select(
        F.col(id_col).cast("bigint").alias("id"),
        key.alias("key"),
        F.col(text_col).alias("text"),
    )
    docs = docs.where("id IS NOT NULL AND text IS NOT NULL")
    with staged(_extract_seeds(docs, seeding)) as seeds:
        chained = materialize(
            _build_chains(_with_first_occurrence(seeds, "seed"), seeding)
        )
        long_chains = chained.select("id", inline("chains"))
        spans = chained.select(inline("stretches")).distinct().groupBy("id")
        spans = materialize(
            spans.agg(collect_list(struct("start", "end")).alias("stretches"))
        )

        candidate_ids = long_chains.select(explode(array("id", "source_id"))).union(
            spans.select("id")
        )
        with staged(
            _words(likely_among(docs, F.col("id"), candidate_ids)).dropDuplicates(
                ["key"]
            )
        ) as words:
            aligned = materialize(_align_chains(long_chains, words, seeding.min_words))
            with staged(
                _find_uncovered_ngrams(spans, words, aligned, seeding.min_words)
            ) as uncovered_ngrams:
                matches = aligned.unionByName(
                    materialize(
                        _find_repeated_ngrams(uncovered_ngrams, seeding.min_words)
                    )
                )
            unresolved_seeds = materialize(
                _find_unresolved_seeds(chained, words, matches, seeding)
            )
        occurrences = materialize(_holders(seeds, unresolved_seeds))

    with staged(_extract_excerpts(docs, occurrences, matches, seeding)) as excerpts:
        matches = matches.unionByName(_find_excerpt_passages(excerpts, seeding))
        passages = sort_array(collect_set(struct(*Match._fields, "source_id")))
        return materialize(matches.groupBy("key").agg(passages.alias("passages")))


def remove_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    seeding: SeedConfig = SeedConfig(),
) -> DataFrame:
    """Remove the passages detected by `find_passages`, and add the `removed_words` and `passages` columns.

    The document with the smallest id keeps the passage, including any repeats within that document. All other text
    keeps its spelling and spacing; a full duplicate becomes empty. Null or short texts and rows with a null id pass
    through unchanged. Rows with the same id are never each other's source, and duplicate rows get the same result.
    """
    matches = find_passages(docs, id_col, text_col, seeding)

    def remove_from_batch(texts: pa.Array, passages: pa.Array) -> pa.Array:
        results = [
            _remove_covered_words(text.as_py(), spans.as_py())
            for text, spans in zip(texts, passages)
        ]
        return pa.array(
            results, pa.struct({text_col: pa.string(), "removed_words": pa.int32()})
        )

    def apply_removals(df: DataFrame, passages: Column) -> DataFrame:
        cleaned = nondeterministic_arrow_udf(
            remove_from_batch, f"`{text_col}` string, removed_words int"
        )(text_col, passages)
        return expand_struct(df, cleaned).withColumn("passages", passages)

    defaults = {
        "removed_words": lit(0),
        "passages": array().cast(matches.schema["passages"].dataType),
    }
    return join_and_apply_matches(
        docs, row_key(id_col, text_col), matches, apply_removals, defaults
    )


def minimizers(hashes: Ragged, window: int) -> np.ndarray:
    """Return the indices in `hashes.values` of the minima of every `window` consecutive values within a text."""
    values = hashes.values
    num_windows = max(len(values) - window + 1, 0)
    minima = values[:num_windows].copy()
    for shift in range(1, window):
        np.minimum(minima, values[shift : shift + num_windows], out=minima)
    is_full_window = np.zeros(num_windows, bool)
    is_full_window[
        concat_ranges(hashes.offsets[:-1], np.maximum(hashes.lengths - window + 1, 0))
    ] = True
    is_minimizer = np.zeros(len(values), bool)
    for shift in range(window):
        is_minimizer[shift : shift + num_windows] |= is_full_window & (
            values[shift : shift + num_windows] == minima
        )
    return np.flatnonzero(is_minimizer)


def _extract_seeds(docs: DataFrame, seeding: SeedConfig) -> DataFrame:
    def extract_minimizers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices(batch["text"]):
                words = tokenize_on_whitespace(batch["text"][row_slice])
                eligible_rows = np.flatnonzero(words.lengths >= seeding.min_words)
                kmers = ngrams(words.take(eligible_rows), seeding.seed_words)
                seed_idx = minimizers(kmers, seeding.window)
                row_idx = kmers.rows[seed_idx]
                ids = batch["id"][row_slice].to_numpy()[eligible_rows[row_idx]]
                positions = (seed_idx - kmers.offsets[row_idx]).astype(np.int32)
                yield pa.record_batch(
                    {
                        "id": ids,
                        "place": positions,
                        "seed": kmers.values[seed_idx].view(np.int64),
                    }
                )

    return docs.select("id", "text").mapInArrow(
        extract_minimizers, "id bigint, place int, seed bigint"
    )


def _with_first_occurrence(df: DataFrame, key: str) -> DataFrame:
    """For each hash shared by multiple documents, join every later (id, place) to the first one as its source."""
    first = F.min(struct("id", "place")).alias("first")
    frequency = count("*").alias("uses")
    shared_keys = (
        df.groupBy(key)
        .agg(first, frequency, F.max("id").alias("last_id"))
        .where("first.id != last_id")
    )
    sources = shared_keys.selectExpr(
        key, "uses", "first.id AS source_id", "first.place AS source_place"
    )
    sources, total = materialize_with_metric(sources, F.sum("uses"))

    # There are fewer than `splits` hot keys, which bounds the broadcast size. Their rows are joined without a shuffle.
    splits = 4 * get_shuffle_partitions(df.sparkSession)
    hot = broadcast(sources.where(f"uses > {total // splits}"))
    cold = sources.where(f"uses <= {total // splits}")
    cold_rows = likely_among(df, F.col(key), cold.select(key)).join(
        hot, key, "left_anti"
    )
    matched = df.join(hot, key).unionByName(cold_rows.join(cold.hint("merge"), key))
    return matched.where("id != source_id OR place != source_place")


def _build_chains(hits: DataFrame, seeding: SeedConfig) -> DataFrame:
    """Return each candidate document's `chains` to align and its spans (`stretches`) for exact n-gram lookup.

    `places` and `seeds` list the hits that could belong to a long chain with a different source. Each group holds one
    document's hits, so its size is bounded by the document's word count.
    """

    def chain_batch(ids: pa.Array, hit_lists: pa.Array) -> pa.Array:
        fields = np.stack(
            [field.to_numpy() for field in hit_lists.flatten().flatten()], axis=1
        )
        hits_by_doc = Ragged.from_lengths(fields, hit_lists.value_lengths().to_numpy())
        results = [
            (
                *_chain_hits(doc_id, doc_hits[:, :3], seeding),
                *_clustered_hits(doc_id, doc_hits, seeding),
            )
            for doc_id, doc_hits in zip(ids.to_pylist(), hits_by_doc)
        ]
        return pa.array(results, _CHAIN_RESULT)

    sorted_hits = sort_array(
        collect_set(struct("place", "source_id", "source_place", "seed"))
    )
    extent = F.max("place") - F.min("place") + seeding.seed_words
    # Repartition first to avoid a map-side partial aggregation, which would not reduce the data.
    grouped = (
        hits.repartition("id")
        .groupBy("id")
        .agg(sorted_hits.alias("hits"), extent.alias("extent"))
    )
    grouped = grouped.where(
        F.col("extent")
        >= min(seeding.min_words // 2, seeding.min_words - 2 * seeding.window)
    )
    chain_result = nondeterministic_arrow_udf(
        chain_batch, from_arrow_type(_CHAIN_RESULT)
    )("id", "hits")
    chained = grouped.select("id", chain_result.alias("found")).select("id", "found.*")
    return chained.where("size(chains) + size(stretches) + size(seeds) > 0")


def _chain_hits(
    doc_id: int, hits: np.ndarray, seeding: SeedConfig
) -> tuple[list, list]:
    """Return the long chains, and the spans that could contain a passage whose seeds have all been seen before.

    If a hit in such a span belongs to no long chain, the surrounding span in its source document is returned too.
    """
    (positions, sources, source_positions), min_words, margin = (
        hits.T,
        seeding.min_words,
        seeding.window - 1,
    )
    gaps = np.flatnonzero(np.diff(positions) > seeding.window)
    starts = np.maximum(positions[np.append(0, gaps + 1)] - margin, 0)
    ends = positions[np.append(gaps, -1)] + seeding.seed_words + margin
    is_long = ends - starts >= min_words
    is_unchained = np.repeat(
        is_long, np.diff(gaps, prepend=-1, append=len(positions) - 1)
    ) & (sources != doc_id)

    long_chains = []
    source_order = np.argsort(sources, kind="stable")
    for hit_idx in np.split(
        source_order, np.flatnonzero(np.diff(sources[source_order])) + 1
    ):
        source_id, doc_pos, src_pos = (
            int(sources[hit_idx[0]]),
            positions[hit_idx],
            source_positions[hit_idx],
        )
        if (
            source_id == doc_id
            or 2 * (np.ptp(src_pos) + seeding.seed_words) < min_words
        ):
            continue
        for chain in chains(
            merge_seeds(zip(doc_pos.tolist(), src_pos.tolist()), seeding.seed_words)
        ):
            if (
                2
                * min(
                    chain[-1].end - chain[0].start,
                    chain[-1].source_end - chain[0].source_start,
                )
                >= min_words
            ):
                long_chains.append((source_id, chain))
                for anchor in chain:
                    overlap = slice(*doc_pos.searchsorted(anchor[:2]))
                    is_unchained[hit_idx[overlap]] &= (
                        doc_pos[overlap] - src_pos[overlap]
                        != anchor.start - anchor.source_start
                    )

    blocks = set(
        zip(
            sources[is_unchained].tolist(),
            (source_positions[is_unchained] // min_words).tolist(),
        )
    )
    source_spans = [
        (source_id, max(i - 1, 0) * min_words, (i + 2) * min_words)
        for source_id, i in sorted(blocks)
    ]
    return (
        long_chains,
        [
            (doc_id, *span)
            for span in zip(starts[is_long].tolist(), ends[is_long].tolist())
        ]
        + source_spans,
    )


def _clustered_hits(
    doc_id: int, hits: np.ndarray, seeding: SeedConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and seeds of hits in clusters spanning at least half a passage, regardless of source."""
    positions, _, _, seeds = hits[hits[:, 1] != doc_id].T
    cluster_starts = np.flatnonzero(
        np.diff(positions, prepend=-np.inf) > seeding.min_words + seeding.seed_words
    )
    cluster_sizes = np.diff(cluster_starts, append=len(positions))
    span_lengths = (
        positions[cluster_starts + cluster_sizes - 1]
        - positions[cluster_starts]
        + seeding.seed_words
    )
    is_clustered = np.repeat(2 * span_lengths >= seeding.min_words, cluster_sizes)
    return positions[is_clustered].astype(np.int32), seeds[is_clustered]


def _words(docs: DataFrame) -> DataFrame:
    """Return (id, key, words), with the word hashes packed as binary so that Spark can slice them."""

    def pack_word_hashes(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.astype(np.uint32).tobytes() for row in tokenize_on_whitespace(texts)],
            pa.binary(),
        )

    return docs.select(
        "id", "key", map_text_batches("text", pack_word_hashes, "binary").alias("words")
    )


def _align_chains(chained: DataFrame, words: DataFrame, min_words: int) -> DataFrame:
    """Return (key, *match, source_id) for each aligned passage. Each chain carries only its own words plus a margin."""
    first_anchor = element_at("anchors", 1)
    last_anchor = element_at("anchors", -1)

    def build_excerpt_cols(prefix: str) -> dict[str, Column]:
        offset = greatest(first_anchor[f"{prefix}start"] - min_words, lit(0))
        length = last_anchor[f"{prefix}end"] + min_words - offset
        packed = substring("words", offset * _WORD_BYTES + 1, length * _WORD_BYTES)
        return {f"{prefix}origin": offset, f"{prefix}excerpt": packed}

    def align_chain(row: dict) -> list[Match]:
        offsets = np.array(
            [
                row["origin"],
                row["origin"],
                row["source_origin"],
                row["source_origin"],
                0,
            ]
        )
        anchors = (
            np.array([list(anchor.values()) for anchor in row["anchors"]]) - offsets
        )
        sequences = (
            np.frombuffer(row[name], np.uint32).tolist()
            for name in ("excerpt", "source_excerpt")
        )
        matches = align([Match(*anchor) for anchor in anchors.tolist()], *sequences)
        return [
            Match(*(offsets + match).tolist())
            for match in matches
            if match.end - match.start >= min_words
        ]

    def align_batch(batch: pa.Array) -> pa.Array:
        return pa.array([align_chain(row.as_py()) for row in batch], _MATCHES)

    doc_excerpts = materialize(
        chained.join(words, "id").withColumns(build_excerpt_cols("")).drop("words")
    )
    joined = salted_join(
        doc_excerpts,
        words.selectExpr("id AS source_id", "words"),
        ["source_id"],
        spread_by=["id"],
    )
    udf_input = struct(
        "anchors",
        "origin",
        "excerpt",
        *(col.alias(name) for name, col in build_excerpt_cols("source_").items()),
    )
    aligned = joined.select(
        "key",
        "source_id",
        nondeterministic_arrow_udf(align_batch, from_arrow_type(_MATCHES))(
            udf_input
        ).alias("found"),
    )
    return aligned.select("key", inline("found"), "source_id")


def _find_uncovered_ngrams(
    spans: DataFrame, words: DataFrame, aligned: DataFrame, min_words: int
) -> DataFrame:
    """Return (id, key, run, place, places) for each distinct `min_words`-gram in `spans` not yet fully covered."""

    def extract_ngrams(row: dict) -> list[tuple[int, int, list[int]]]:
        sequence = np.frombuffer(row["words"], np.uint32)
        uncovered_cumsum = np.append(
            0, np.cumsum(~_coverage_mask(len(sequence), row["covered"] or []))
        )
        has_uncovered = uncovered_cumsum[min_words:] > uncovered_cumsum[:-min_words]
        start_ranges = [
            {"start": span["start"], "end": span["end"] - min_words + 1}
            for span in row["stretches"]
        ]
        positions = np.flatnonzero(
            has_uncovered & _coverage_mask(len(has_uncovered), start_ranges)
        )
        by_hash = {}
        if len(positions):
            hashes = ngrams(
                Ragged.from_lengths(sequence, [len(sequence)]), min_words
            ).values.view(np.int64)
            for ngram_hash, position in zip(
                hashes[positions].tolist(), positions.tolist()
            ):
                by_hash.setdefault(ngram_hash, []).append(position)
        return [
            (ngram_hash, starts[0], starts) for ngram_hash, starts in by_hash.items()
        ]

    result_type = pa.list_(
        pa.struct(
            {"run": pa.int64(), "place": pa.int32(), "places": pa.list_(pa.int32())}
        )
    )

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array([extract_ngrams(row.as_py())], result_type) for row in batch]
        )

    candidates = _with_covered_spans(spans.join(words, "id"), aligned)
    ngrams_col = nondeterministic_arrow_udf(
        extract_batch, from_arrow_type(result_type)
    )(struct("words", "stretches", "covered"))
    return candidates.select("id", "key", ngrams_col.alias("runs")).select(
        "id", "key", inline("runs")
    )


def _find_repeated_ngrams(ngrams_df: DataFrame, min_words: int) -> DataFrame:
    """Return (key, *match, source_id) for n-grams that also occur in an earlier document.

    Only the first and last n-gram starting in each block of `min_words` are kept, as they cover the words of the rest.
    """
    repeats = (
        _with_first_occurrence(ngrams_df, "run")
        .where("id != source_id")
        .withColumn("start", explode("places"))
    )
    fields = ["start", "source_id", "source_place"]
    endpoints = (
        struct(*(agg_fn(name, "start").alias(name) for name in fields))
        for agg_fn in (min_by, max_by)
    )
    grouped = repeats.groupBy("key", floor(F.col("start") / min_words)).agg(
        array(*endpoints).alias("ends")
    )
    return grouped.select("key", inline("ends")).selectExpr(
        "* EXCEPT (source_place)",
        f"start + {min_words} AS end",
        "source_place AS source_start",
        f"source_place + {min_words} AS source_end",
        "0 AS edits",
    )


def _find_unresolved_seeds(
    chained: DataFrame, words: DataFrame, matches: DataFrame, seeding: SeedConfig
) -> DataFrame:
    """Return the distinct seeds of clustered hits that are within `min_words` of an uncovered word."""

    def filter_unresolved(row: dict) -> list[int]:
        if not row["covered"]:
            return row["seeds"]
        uncovered = np.flatnonzero(~_coverage_mask(row["size"], row["covered"]))
        positions = np.array(row["places"])
        start_idx = uncovered.searchsorted(positions - seeding.min_words)
        end_idx = uncovered.searchsorted(
            positions + seeding.seed_words + seeding.min_words
        )
        return np.array(row["seeds"])[end_idx > start_idx].tolist()

    def filter_batch(batch: pa.Array) -> pa.Array:
        return pa.array([filter_unresolved(row.as_py()) for row in batch], _SEEDS)

    coverage = _with_covered_spans(
        words.selectExpr("id", "key", f"length(words) DIV {_WORD_BYTES} AS size"),
        matches,
    )
    candidates = chained.where("size(seeds) > 0").join(coverage, "id", "left")
    seeds = nondeterministic_arrow_udf(filter_batch, from_arrow_type(_SEEDS))(
        struct("places", "seeds", "size", "covered")
    )
    return (
        candidates.select(seeds.alias("seeds"))
        .select(explode("seeds").alias("seed"))
        .distinct()
    )


def _holders(seeds: DataFrame, target_seeds: DataFrame) -> DataFrame:
    """Return (id, places, seeds) for all occurrences of `target_seeds`, including those inside matched passages."""
    hits = likely_among(seeds, F.col("seed"), target_seeds).join(
        target_seeds, "seed", "left_semi"
    )
    hits = (
        hits.repartition("id")
        .groupBy("id")
        .agg(sort_array(collect_set(struct("place", "seed"))).alias("all"))
    )
    return hits.select(
        "id", F.col("all.place").alias("places"), F.col("all.seed").alias("seeds")
    )


def _extract_excerpts(
    docs: DataFrame, occurrences: DataFrame, matches: DataFrame, seeding: SeedConfig
) -> DataFrame:
    """Return (id, key, seed, words, states, places, variant) per distinct excerpt of a row; `variant` is its hash."""
    margin = seeding.min_words
    width = 2 * seeding.min_words + seeding.seed_words
    excerpt_type = pa.struct(
        {
            "seed": pa.int64(),
            "words": pa.binary(),
            "states": pa.binary(),
            "places": _PLACES,
        }
    )
    word_padding = bytes(margin * _WORD_BYTES)
    state_padding = bytes([OUTSIDE] * margin)

    def extract_row_excerpts(row: dict) -> list[tuple]:
        num_words = len(row["words"]) // _WORD_BYTES
        by_excerpt = {}
        states = (
            np.where(_coverage_mask(num_words, row["covered"] or []), COVERED, OPEN)
            .astype(np.uint8)
            .tobytes()
        )
        words = word_padding + row["words"] + word_padding
        states = state_padding + states + state_padding
        for position, seed in _downsample_repeated_seeds(
            row["places"], row["seeds"], max(margin // 2, 1)
        ):
            # Rows with the same id share seed positions, so some may be out of bounds for this row.
            if position + seeding.seed_words <= num_words:
                excerpt_words = words[
                    position * _WORD_BYTES : (position + width) * _WORD_BYTES
                ]
                by_excerpt.setdefault(
                    (seed, excerpt_words, states[position : position + width]), []
                ).append(position)
        return [(*excerpt, positions) for excerpt, positions in by_excerpt.items()]

    def extract_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slices(batch.field("words"), max_rows=256):
                yield pa.array(
                    [extract_row_excerpts(row.as_py()) for row in batch[row_slice]],
                    pa.list_(excerpt_type),
                )

    candidates = _words(likely_among(docs, F.col("id"), occurrences.select("id"))).join(
        occurrences, "id"
    )
    extract_udf = nondeterministic_arrow_udf(
        extract_batches, from_arrow_type(pa.list_(excerpt_type))
    )
    excerpts_col = extract_udf(struct("words", "places", "seeds", "covered")).alias(
        "excerpts"
    )
    excerpts = (
        _with_covered_spans(candidates, matches)
        .select("id", "key", excerpts_col)
        .select("id", "key", inline("excerpts"))
    )
    return excerpts.withColumn("variant", xxhash64("seed", "words", "states"))


def _downsample_repeated_seeds(
    positions: list[int], seeds: list[int], stride: int
) -> Iterator[tuple[int, int]]:
    """Keep the endpoints and every `stride`-th position of each run of identical seeds, as caused by a repeated word.

    An alignment that extends beyond the run crosses an endpoint, and one contained in it is longer than the stride.
    """
    for _, run in groupby(
        enumerate(zip(positions, seeds)), lambda hit: (hit[1][0] - hit[0], hit[1][1])
    ):
        hits = [hit for _, hit in run]
        yield from [*hits[:-1:stride], hits[-1]]


def _find_excerpt_passages(excerpts: DataFrame, seeding: SeedConfig) -> DataFrame:
    """Return (key, *match, source_id) for passages that an excerpt shares with any earlier excerpt of the same seed.

    Of those starting in each block of `min_words`, the first to start and the last to end are kept and cover the rest.
    """
    matches = materialize(_search_variants(excerpts, seeding))
    candidates = likely_among(
        excerpts.select("id", "key", "variant", "places"),
        F.col("variant"),
        matches.select("variant"),
    )
    joined = (
        candidates.join(matches, "variant")
        .where("id > source_id")
        .withColumn("place", explode("places"))
    )
    joined = joined.withColumns(
        {
            name: F.col(name) + F.col("place") - seeding.min_words
            for name in ("start", "end")
        }
    )

    passage = struct(*Match._fields, "source_id")
    start = F.col("start")
    neg_end = -F.col("end")
    endpoints = (
        min_by(passage, struct(*order, "source_id", passage))
        for order in ((start, neg_end), (neg_end, start))
    )
    grouped = joined.groupBy("key", floor(start / seeding.min_words)).agg(
        array(*endpoints).alias("ends")
    )
    return grouped.select("key", inline("ends"))


def _search_variants(excerpts: DataFrame, seeding: SeedConfig) -> DataFrame:
    """Return (variant, *match, source_id), with start and end relative to the excerpt.

    Each seed's variants are hash-partitioned into blocks, and every pair of blocks is compared in one task.
    """
    fields = {
        "variant": pa.int64(),
        **dict.fromkeys(Match._fields, pa.int32()),
        "source_id": pa.int64(),
    }
    result_type = pa.list_(pa.struct(fields))

    def search_group(group: pa.StructArray) -> Iterator[tuple]:
        *numeric_fields, words, states = group.flatten()
        ids, positions, last_ids, variants = (
            field.to_numpy() for field in numeric_fields
        )
        words = np.frombuffer(b"".join(words.to_pylist()), np.uint32).reshape(
            len(ids), -1
        )
        states = np.frombuffer(b"".join(states.to_pylist()), np.uint8).reshape(
            len(ids), -1
        )
        matches = list(
            search_excerpts(ids, words, states, seeding.seed_words, seeding.min_words)
        )
        # Occurrences of a variant in later documents are exact duplicates of its first occurrence.
        for row in np.flatnonzero((last_ids > ids) & (states == OPEN).any(axis=1)):
            in_bounds = np.flatnonzero(states[row] != OUTSIDE).tolist()
            if len(in_bounds) >= seeding.min_words:
                matches.append(
                    (
                        row,
                        row,
                        Match(
                            in_bounds[0],
                            in_bounds[-1] + 1,
                            in_bounds[0],
                            in_bounds[-1] + 1,
                        ),
                    )
                )
        for row, source, (start, end, source_start, source_end, edits) in matches:
            offset = int(positions[source]) - seeding.min_words
            yield int(
                variants[row]
            ), start, end, offset + source_start, offset + source_end, edits, int(
                ids[source]
            )

    def search_batch(groups: pa.Array) -> pa.Array:
        return pa.array(
            [list(search_group(group.values)) for group in groups], result_type
        )

    first = F.min(struct("id", element_at("places", 1).alias("place"))).alias("first")
    deduplicated = excerpts.groupBy("variant", "seed", "words", "states").agg(
        first, F.max("id").alias("last_id")
    )
    block_counts = excerpts.groupBy("seed").agg(
        ceil(count_distinct("variant") / _BLOCK_EXCERPTS).alias("blocks")
    )
    num_blocks = coalesce("blocks", lit(2))
    block_id = pmod("variant", num_blocks)
    paired = deduplicated.join(
        broadcast(block_counts.where("blocks > 2")), "seed", "left"
    )
    paired = paired.withColumn(
        "other", explode(array_remove(F.sequence(lit(0), num_blocks - 1), block_id))
    )
    paired = paired.withColumn(
        "pair", least(block_id, "other") * num_blocks + greatest(block_id, "other")
    )

    variant_list = collect_list(
        struct("first.id", "first.place", "last_id", "variant", "words", "states")
    )
    # An explicit partition count stops AQE from coalescing by data size, which is a poor proxy for compute cost here.
    paired = paired.repartition(
        get_shuffle_partitions(excerpts.sparkSession), "seed", "pair"
    )
    groups = paired.groupBy("seed", "pair").agg(sort_array(variant_list).alias("group"))
    matches = groups.select(
        nondeterministic_arrow_udf(search_batch, from_arrow_type(result_type))(
            "group"
        ).alias("found")
    )
    return matches.select(inline("found")).distinct()


def _with_covered_spans(df: DataFrame, matches: DataFrame) -> DataFrame:
    """Add a `covered` column with the matched passage spans for each row's key, or null if there are none."""
    covered = matches.groupBy("key").agg(
        collect_list(struct("start", "end")).alias("covered")
    )
    return df.join(covered, "key", "left")


def _coverage_mask(size: int, spans: list[dict]) -> np.ndarray:
    is_covered = np.zeros(size, bool)
    for span in spans:
        is_covered[span["start"] : span["end"]] = True
    return is_covered


def _remove_covered_words(
    text: str | None, passages: list[dict]
) -> tuple[str | None, int]:
    """Remove covered words and their trailing whitespace. Return the remaining text and the number of words removed."""
    if not passages:
        return text, 0
    data = np.frombuffer(text.encode(), np.uint8)
    is_word_byte = (data != 32) & ((data < 9) | (data > 13))
    word_numbers = np.cumsum(is_word_byte & ~np.append(False, is_word_byte[:-1]))
    is_removed = np.append(False, _coverage_mask(word_numbers[-1], passages))
    remaining_bytes = data[~is_removed[word_numbers]].tobytes()
    return (
        remaining_bytes.rstrip() if is_removed[-1] else remaining_bytes
    ).decode(), int(is_removed.sum())
