"""Near-duplicate detection using similarity sketches, LSH banding and exact verification.

No step enumerates all pairs in a bucket, so duplicate groups can be arbitrarily large:

1. Deduplicate documents with identical shingle sets.
2. Pair each bucket member with the bucket's minimum id only. A *family* is a connected component of these candidate
   pairs, so all documents that share a band are in the same family.
3. Verify each document's top candidate pairs. Most families end up connected and need no further work.
4. If a family still has several *parts* (connected components of verified edges), run an exact search for edges
   between them. A prefix filter splits the family and prunes documents that cannot have such an edge; the rest are
   compared in pairs of blocks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from obslake.llm.columns import (
    nondeterministic_arrow_udf,
    map_text_batches,
    record,
    unique_column_name,
)
from obslake.llm.matching import certainly_not_among, likely_among
from obslake.llm.ragged import Ragged
from obslake.llm.similarity_sketch import band_hashes
from obslake.llm.words import tokenize_on_whitespace, shingles
from obslake.operators.components import component_labels, label_in_memory
from obslake.operators.joins import lookup_join, salted_join
from obslake.operators.picking import top_n_per_key
from obslake.session import run_concurrently
from obslake.sources.scratch import materialize, materialize_with_metric, staged

# Number of candidate pairs verified per document in step 3. Step 4 finds any edges these miss.
_FIRST_TRIES = 3
# Target number of shingles per block in step 4. Each document counts as at least _LEAST_WEIGHT shingles.
BLOCK_SHINGLES = 250_000
_LEAST_WEIGHT = 250
_COLUMNS_AT_ONCE = 2_048


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are near-duplicates if the Jaccard similarity of their shingle sets is at least `min_percent`.

    Texts are split on ASCII whitespace and only A-Z is lowercased. A text with fewer than `shingle_words` words
    produces a single shingle.
    """

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and min_percent from 1 to 100"
            )

    def hashed_sets(self, texts: pa.Array) -> Ragged:
        return shingles(tokenize_on_whitespace(texts), self.shingle_words).distinct()

    def exact_set(self, text: str) -> set[tuple[bytes, ...]]:
        words = text.encode().lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def holds(
        self, intersection_size: int | np.ndarray, total_size: int | np.ndarray
    ) -> bool | np.ndarray:
        return (intersection_size > 0) & (
            100 * intersection_size
            >= self.min_percent * (total_size - intersection_size)
        )


def group_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    resemblance: SimilarityConfig = SimilarityConfig(),
    *,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Group near-duplicates, returning only the integer id, `n_shingles`, `component_id` and `kept` per input row.

    `component_id` is the minimum id in the connected component, and `kept` flags that document. Identical shingle sets
    are detected by a 128-bit digest; every other match is verified on the words of both full texts. Null texts and
    texts without words have no shingles and never match. Rows with the same id are treated as one document, which can
    match on any of its texts. Rows with a null id never match, get a null component and are kept.
    """
    docs = docs.select(
        F.col(id_col).cast("bigint").alias("node"), F.col(text_col).alias("text")
    )
    with staged(
        docs.select("node", _build_sketch_column(resemblance).alias("set")).select(
            "node", "set.*"
        )
    ) as sketches:
        valid_sketches = sketches.where("node IS NOT NULL AND size > 0")
        exact_duplicates = materialize(
            _link_to_min_node(valid_sketches.select("node", "digest"), "digest")
        )
        unique_sketches = valid_sketches.join(
            exact_duplicates, ["node", "digest"], "left_anti"
        )
        with staged(
            unique_sketches.select("node", explode("bands").alias("bucket"))
        ) as buckets:
            pairs = materialize(
                _link_to_min_node(buckets, "bucket").groupBy("node", "other").count()
            )

        edges = _verify_candidate_pairs(docs, pairs, resemblance, block_shingles)
        labels = materialize(
            component_labels(edges.union(exact_duplicates.select("node", "other")))
        )
        min_nodes = labels.groupBy("label").agg(F.min("node").alias("least"))
        members = lookup_join(labels, min_nodes, ["label"], spread_by=["node"])
        rows = sketches.select("node", "size").join(members, "node", "left")
        component_id = coalesce("least", "node")
        result = rows.select(
            "node", "size", component_id, component_id.eqNullSafe(F.col("node"))
        )
        return materialize(result.toDF(id_col, "n_shingles", "component_id", "kept"))


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    resemblance: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return the rows that `group_near_duplicates` keeps, with all their columns.

    For duplicate ids, keep the row whose text sorts last, breaking ties by the JSON of the other columns in ascending
    order. Each task deduplicates before the shuffle, so an id can have any number of rows. Rows with a null id are
    always kept.
    """
    groups = group_near_duplicates(docs, id_col, text_col, resemblance).toDF(
        "node", "size", "component", "kept"
    )
    duplicates = materialize(
        groups.groupBy("node", "kept")
        .count()
        .where("node IS NOT NULL AND (count > 1 OR NOT kept)")
    )
    key = F.col(id_col).cast("bigint")
    duplicate_ids = duplicates.select("node")
    node_col = unique_column_name(docs, "node")
    rank_col = unique_column_name(docs, "place")

    tiebreaker = struct(
        *(
            F.col(f"`{name.replace('`', '``')}`")
            for name in docs.columns
            if name != text_col
        )
    )
    candidates = likely_among(docs, key, duplicate_ids).withColumn(node_col, key)
    deduplicated = top_n_per_key(
        candidates, [node_col], [desc(text_col), to_json(tiebreaker)], 1, rank_col
    )
    retained = deduplicated.join(
        duplicates.where("NOT kept")
        .select(F.col("node").alias(node_col))
        .hint("merge"),
        node_col,
        "anti",
    )
    return retained.drop(node_col, rank_col).union(
        certainly_not_among(docs, key, duplicate_ids)
    )


def _build_sketch_column(resemblance: SimilarityConfig) -> Column:
    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingle_sets = resemblance.hashed_sets(texts)
        digests = pa.array([xxh3_128_digest(row) for row in shingle_sets], pa.binary())
        bands = band_hashes(shingle_sets, resemblance.min_percent / 100)
        return record(size=shingle_sets.lengths, digest=digests, bands=bands.to_arrow())

    return map_text_batches(
        "text", compute_sketches, "size bigint, digest binary, bands array<bigint>"
    )


def _link_to_min_node(members: DataFrame, key: str) -> DataFrame:
    """Add the minimum node per key to each (node, key) row as `other`, excluding self-pairs."""
    node_bounds = members.groupBy(key).agg(
        F.min("node").alias("other"), F.max("node").alias("last")
    )
    min_nodes = materialize(node_bounds.where("other != last").drop("last"))
    candidates = likely_among(members, F.col(key), min_nodes.select(key))
    return salted_join(candidates, min_nodes, [key], spread_by=["node"]).where(
        "node != other"
    )


def _verify_candidate_pairs(
    docs: DataFrame,
    pairs: DataFrame,
    resemblance: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Return enough verified (node, other) edges to connect all near-duplicates within each candidate family."""
    candidate_nodes = pairs.select(explode(array("node", "other")))
    with staged(
        likely_among(
            docs.where("text IS NOT NULL"), F.col("node"), candidate_nodes
        ).distinct()
    ) as texts:
        top_pairs = top_n_per_key(
            pairs, ["node"], [desc("count"), "other"], _FIRST_TRIES
        ).select("node", "other")
        edges, families = run_concurrently(
            docs.sparkSession,
            lambda: materialize(_verify(top_pairs, texts, resemblance)),
            lambda: materialize(component_labels(pairs).toDF("node", "family")),
        )
        members = families.join(component_labels(edges), "node", "left")
        members = materialize(
            members.select("node", "family", coalesce("label", "node").alias("part"))
        )
        # Skip two-node families, since their only pair has already been checked.
        is_unresolved = (F.min("part") != F.max("part")) & (count("*") > 2)
        unresolved = (
            members.groupBy("family")
            .agg(is_unresolved.alias("is_open"))
            .where("is_open")
            .select("family")
        )
        members = lookup_join(members, unresolved, ["family"], spread_by=["node"]).join(
            texts, "node"
        )
        members, num_unresolved = materialize_with_metric(members, count("*"))
    if not num_unresolved:
        return edges
    return edges.union(
        materialize(
            _compare_blocks(
                _regroup_by_prefix(members, resemblance), resemblance, block_shingles
            )
        )
    )


def _verify(
    pairs: DataFrame, texts: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    def are_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        set_pairs = (
            (resemblance.exact_set(a.as_py()), resemblance.exact_set(b.as_py()))
            for a, b in zip(left, right)
        )
        return pa.array(
            [resemblance.holds(len(a & b), len(a) + len(b)) for a, b in set_pairs],
            pa.bool_(),
        )

    text_pairs = salted_join(
        pairs.join(texts, "node"),
        texts.toDF("other", "other_text"),
        ["other"],
        spread_by=["node"],
    )
    compared = text_pairs.select(
        "node",
        "other",
        nondeterministic_arrow_udf(are_similar, "boolean")("text", "other_text").alias(
            "is_link"
        ),
    )
    return compared.where("is_link").drop("is_link")


def _regroup_by_prefix(members: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    """Return members that may match another part, with their `size` and a `group` shared by any such matching pair.

    Uses prefix filtering (Xiao et al., WWW 2008): with shingles sorted by ascending frequency, the suffix starting at
    the first shared shingle must cover the required overlap in both sets. For threshold t, that is at least
    2t / (1 + t) of the smaller set and t of the larger. Pages that only share a template fail the first bound, since
    their unique shingles sort first.
    """
    min_percent = resemblance.min_percent
    hashes = map_text_batches(
        "text", lambda texts: resemblance.hashed_sets(texts).to_arrow(), "array<bigint>"
    )
    text_hash = xxhash64("text").alias("variant")
    shingle_sets = materialize(
        members.select("family", "part", "node", text_hash, hashes.alias("set"))
    )
    postings = shingle_sets.select(
        "*", size("set").alias("size"), explode("set").alias("shingle")
    )
    postings = postings.select(
        "part", "node", "variant", "size", xxhash64("family", "shingle").alias("key")
    )
    frequencies = postings.groupBy("key").agg(
        count("*").alias("uses"), (F.min("part") != F.max("part")).alias("crosses")
    )
    shared_postings = salted_join(
        postings, frequencies.where("crosses"), ["key"], spread_by=["node"]
    )

    suffix_length = (
        row_number()
        .over(Window.partitionBy("node", "variant").orderBy(desc("uses"), "key"))
        .cast("bigint")
    )
    ranked = shared_postings.select(
        "node", "key", F.col("size").cast("bigint"), suffix_length.alias("ahead")
    )
    probe_prefixes = materialize(
        ranked.where(100 * F.col("ahead") >= min_percent * F.col("size"))
    )
    index_prefixes = probe_prefixes.where(
        (100 + min_percent) * F.col("ahead") >= 2 * min_percent * F.col("size")
    )
    edges = lookup_join(
        probe_prefixes,
        index_prefixes.groupBy("key").agg(F.min("node").alias("other")),
        ["key"],
        spread_by=["node"],
    )
    groups = component_labels(edges.select("node", "other")).toDF("node", "group")
    sizes = shingle_sets.groupBy("node").agg(F.max(size("set")).alias("size"))
    return materialize(members.join(groups, "node").join(sizes, "node"))


def _compare_blocks(
    members: DataFrame, resemblance: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Find (node, other) edges between parts by comparing block pairs, skipping pairs within a group's largest part."""
    part_weights = members.groupBy("group", "part").agg(
        F.sum(greatest("size", lit(_LEAST_WEIGHT))).alias("weight")
    )
    block_counts = part_weights.groupBy("group").agg(
        F.max(struct("weight", "part"))["part"].alias("main_part"),
        ceil(F.max("weight") / block_shingles).alias("main_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias("side_blocks"),
    )
    joined = lookup_join(
        members, block_counts.where("side_blocks > 0"), ["group"], spread_by=["node"]
    )
    is_main = F.col("part") == F.col("main_part")
    node_hash = xxhash64("node")
    num_side_blocks = F.col("side_blocks")
    block_id = when(
        is_main, num_side_blocks + pmod(node_hash, "main_blocks")
    ).otherwise(pmod(node_hash, num_side_blocks))
    paired_blocks = sequence(
        lit(0), num_side_blocks + when(is_main, 0).otherwise(F.col("main_blocks")) - 1
    )
    replicated = joined.select(
        "group",
        "part",
        "text",
        block_id.alias("block"),
        explode(paired_blocks).alias("partner"),
    )
    replicated = replicated.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )

    def compare_block_pair(blocks: pa.Table) -> pa.Table:
        vocab: dict[tuple[bytes, ...], int] = {}
        shingle_sets = (resemblance.exact_set(text.as_py()) for text in blocks["text"])
        encoded = Ragged.from_lists(
            [
                [vocab.setdefault(shingle, len(vocab)) for shingle in row]
                for row in shingle_sets
            ],
            np.int64,
        )
        low, high = (
            np.flatnonzero(blocks["block"].to_numpy() == blocks[col].to_numpy())
            for col in ("low", "high")
        )
        overlaps = _intersection_sizes(
            encoded.take(low), encoded.take(high), np.bincount(encoded.values) > 1
        )
        left, right = resemblance.holds(
            overlaps, encoded.lengths[low, None] + encoded.lengths[high]
        ).nonzero()
        part_ids, part_indices = np.unique(
            blocks["part"].to_numpy(), return_inverse=True
        )
        roots = part_ids[
            label_in_memory(
                len(part_ids), part_indices[low[left]], part_indices[high[right]]
            )
        ]
        return pa.table(
            {"node": part_ids[part_ids != roots], "other": roots[part_ids != roots]}
        )

    return replicated.groupBy("group", "low", "high").applyInArrow(
        compare_block_pair, "node bigint, other bigint"
    )


def _intersection_sizes(
    left: Ragged, right: Ragged, is_repeated: np.ndarray
) -> np.ndarray:
    """Count the repeated elements shared by each pair of left and right sets by multiplying incidence matrices."""
    shared_values = np.intersect1d(left.values, right.values)
    shared_values = shared_values[is_repeated[shared_values]]

    def build_incidence_matrix(sets: Ragged, columns: np.ndarray) -> np.ndarray:
        filtered = sets.where(np.isin(sets.values, columns))
        matrix = np.zeros((len(sets), len(columns)), np.float32)
        matrix[filtered.rows, np.searchsorted(columns, filtered.values)] = 1
        return matrix

    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, len(shared_values), _COLUMNS_AT_ONCE):
        columns = shared_values[start : start + _COLUMNS_AT_ONCE]
        overlaps += (
            build_incidence_matrix(left, columns)
            @ build_incidence_matrix(right, columns).T
        )
    return overlaps
