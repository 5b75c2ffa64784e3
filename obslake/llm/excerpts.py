"""Find matching passages among excerpts that share a seed, without all-pairs alignment.

An alignment starts and ends with a short exact n-gram match (a "tip"), since a shorter match would not offset the cost
of the adjacent edit. An inverted index of tips therefore returns every excerpt that could produce a long enough match.
A frequent line surrounded by unrelated words has no candidates.
"""

from collections.abc import Iterator

import numpy as np

from obslake.llm.chaining import EDIT_COST, Match, align, chains, merge_seeds
from obslake.llm.ragged import Ragged, concat_ranges
from obslake.llm.words import ngrams

# State of a position in an excerpt: out of the text's bounds, already covered by a passage, or not yet covered.
OUTSIDE, COVERED, OPEN = range(3)
_SOURCE_BATCH_SIZE = 64


class _SeedFlank:
    """Tip index over the words on one side of the seed, ordered outwards. Tip n ends n words past the seed."""

    def __init__(self, words: np.ndarray, states: np.ndarray, seed_words: int):
        self._tip_words = min(EDIT_COST, seed_words)
        flank = words[:, seed_words - self._tip_words :]
        tips = ngrams(
            Ragged.from_lengths(flank.ravel(), np.full(len(flank), flank.shape[1])),
            self._tip_words,
        ).values
        in_bounds = states[:, seed_words - 1 :] != OUTSIDE
        self._words = words[:, seed_words:].copy()
        self._sizes = in_bounds[:, 1:].sum(axis=1)
        self._steps = np.arange(in_bounds.shape[1])

        order = np.flatnonzero(in_bounds)
        order = order[np.argsort(tips[order], kind="stable")]
        tips = tips[order]
        rows = order // len(self._steps)
        is_new_tip = np.append(True, tips[1:] != tips[:-1])
        is_new_posting = is_new_tip | (np.diff(rows, prepend=0) != 0)
        posting_indices = np.cumsum(is_new_posting) - 1
        posting_starts = np.maximum.accumulate(posting_indices * is_new_tip)
        # Encode each tip as the start offset of its posting list.
        self._holders = rows[is_new_posting]
        self._codes = np.full(in_bounds.shape, len(self._holders))
        self._codes.flat[order] = posting_starts
        self._farthest = np.zeros(len(self._holders) + 1, np.int32)
        self.earlier = np.zeros(in_bounds.shape, int)
        self.earlier.flat[order] = posting_indices - posting_starts
        self.known = ((self.earlier > 0) * self._steps).max(axis=1)

    def holders(self, row: int, offset: int) -> np.ndarray:
        """Return earlier rows containing any of this row's tips that end more than `offset` words from the seed."""
        if offset >= self.known[row]:
            return self._holders[:0]
        codes, tip_indices = np.unique(
            self._codes[row, offset + 1 :], return_index=True
        )
        return self._holders[
            concat_ranges(codes, self.earlier[row, offset + 1 + tip_indices])
        ]

    def reach(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the farthest tip offset in `row` at which an alignment with each candidate could end."""
        row_codes = self._codes[row]
        prefix_lengths = self._common(row, candidates)
        np.maximum.at(self._farthest, row_codes, self._steps)
        self._farthest[-1] = 0
        is_past_prefix = self._steps >= (prefix_lengths + self._tip_words)[:, None]
        max_offsets = (self._farthest[self._codes[candidates]] * is_past_prefix).max(
            axis=1
        )
        self._farthest[row_codes] = 0
        return np.where(
            max_offsets >= prefix_lengths + self._tip_words, max_offsets, prefix_lengths
        )

    def best_scores(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return an upper bound on the seed-to-tip alignment score for each candidate and tip."""
        words = self._words[row]
        prefix_lengths = self._common(row, candidates)
        # Each occurrence of a word beyond its count in the candidate requires an edit.
        is_missing = np.triu(words[:, None] == words).sum(axis=0) > (
            self._words[candidates, :, None] == words
        ).sum(axis=1)
        missing_counts = np.cumsum(is_missing, axis=1)

        candidate_idx, source_pos, pos = np.nonzero(
            self._codes[candidates, :, None] == self._codes[row, : self._sizes[row] + 1]
        )
        is_past_prefix = (
            np.minimum(pos, source_pos)
            >= prefix_lengths[candidate_idx] + self._tip_words
        )
        candidate_idx = candidate_idx[is_past_prefix]
        source_pos = source_pos[is_past_prefix]
        pos = pos[is_past_prefix]
        min_edits = np.maximum(
            missing_counts[candidate_idx, pos - 1] + np.maximum(source_pos - pos, 0),
            np.maximum(pos - source_pos, 1),
        )
        scores = np.full((len(candidates), len(self._steps)), -np.inf)
        scores[np.arange(len(candidates)), prefix_lengths] = prefix_lengths
        np.maximum.at(
            scores.ravel(),
            candidate_idx * len(self._steps) + pos,
            (pos - EDIT_COST * min_edits).astype(float),
        )
        return scores

    def _common(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the common prefix length per candidate. An alignment ends there or at a tip entirely past it."""
        prefix_lengths = np.logical_and.accumulate(
            self._words[candidates] == self._words[row], axis=1
        ).sum(axis=1)
        return np.minimum(
            prefix_lengths, np.minimum(self._sizes[candidates], self._sizes[row])
        )


def search_excerpts(
    ids: np.ndarray,
    words: np.ndarray,
    states: np.ndarray,
    seed_words: int,
    min_words: int,
) -> Iterator[tuple[int, int, Match]]:
    """Yield (row, source row, match) for passages spanning the seed, until no row with a smaller id adds coverage.

    Rows must be sorted by id, and each must have `min_words` positions on either side of the seed.
    """
    left = _SeedFlank(
        words[:, ::-1][:, min_words:], states[:, ::-1][:, min_words:], seed_words
    )
    right = _SeedFlank(words[:, min_words:], states[:, min_words:], seed_words)
    offsets = np.arange(min_words + 1)
    min_extension = min_words - seed_words
    seed_end = min_words + seed_words

    def find_sources(
        row: int, is_uncovered: np.ndarray, start_row: int
    ) -> Iterator[int]:
        # For each left extension, find the minimum right extension that forms a passage with an uncovered word.
        next_uncovered = np.append(np.flatnonzero(is_uncovered), len(is_uncovered))
        next_uncovered = next_uncovered[
            next_uncovered.searchsorted(min_words - offsets)
        ]
        min_right = np.maximum(
            np.maximum(min_extension - offsets, next_uncovered + 1 - seed_end), 0
        )

        # Such a passage has a tip outside any span that is too short. Pick the span with the rarest tips outside it.
        short_spans = np.flatnonzero(min_right > 0)
        if len(short_spans):
            posting_counts = (
                left.earlier[row].cumsum()[short_spans]
                + right.earlier[row].cumsum()[min_right[short_spans] - 1]
            )
            best_left = short_spans[posting_counts.argmax()]
            candidates = np.unique(
                np.append(
                    left.holders(row, best_left),
                    right.holders(row, min_right[best_left] - 1),
                )
            )
        else:
            candidates = np.arange(row)
        candidates = candidates[
            (candidates >= start_row) & (ids[candidates] < ids[row])
        ]
        if len(candidates):
            candidates = candidates[
                right.reach(row, candidates) >= min_right[left.reach(row, candidates)]
            ]
        is_feasible = min_right <= min_words
        for batch_start in range(0, len(candidates), _SOURCE_BATCH_SIZE):
            batch = candidates[batch_start : batch_start + _SOURCE_BATCH_SIZE]
            right_scores = np.maximum.accumulate(
                right.best_scores(row, batch)[:, ::-1], axis=1
            )[:, ::-1]
            scores = (
                left.best_scores(row, batch)[:, is_feasible]
                + seed_words
                + right_scores[:, min_right[is_feasible]]
            )
            yield from batch[(scores >= 0).any(axis=1)].tolist()

    positions = np.arange(words.shape[1])
    is_reachable = (positions >= min_words - left.known[:, None]) & (
        positions < seed_end + right.known[:, None]
    )
    can_match = (left.known + right.known >= min_extension) & (
        is_reachable & (states == OPEN)
    ).any(axis=1)
    for row in np.flatnonzero(can_match).tolist():
        is_uncovered = states[row] == OPEN
        pending_sources = find_sources(row, is_uncovered, 0)
        while (source := next(pending_sources, None)) is not None:
            for match in _align_at_seed(
                words[[row, source]], states[[row, source]], min_words, seed_words
            ):
                if (
                    match.end - match.start >= min_words
                    and is_uncovered[match.start : match.end].any()
                ):
                    yield row, source, match
                    is_uncovered[match.start : match.end] = False
                    pending_sources = find_sources(row, is_uncovered, source + 1)


def _align_at_seed(
    pair: np.ndarray, states: np.ndarray, seed_start: int, seed_words: int
) -> Iterator[Match]:
    """Yield the seed-anchored alignment of an excerpt with its source, if their seed words are identical."""
    in_bounds = states != OUTSIDE
    offset, source_offset = in_bounds.argmax(axis=1).tolist()
    words, source_words = (row[mask].tolist() for row, mask in zip(pair, in_bounds))
    kmers, source_kmers = ngrams(
        Ragged.from_lengths(pair[in_bounds], in_bounds.sum(axis=1)), seed_words
    )

    # If a k-mer occurs more than once in the source, use the occurrence closest to the seed's diagonal.
    pos, source_pos = np.nonzero(kmers[:, None] == source_kmers)
    order = np.lexsort((np.abs(pos + offset - source_pos - source_offset), pos))
    nearest = order[np.diff(pos[order], prepend=-1) > 0]
    anchors = merge_seeds(
        zip(pos[nearest].tolist(), source_pos[nearest].tolist()), seed_words
    )
    seed_pos = seed_start - offset
    diagonal = source_offset - offset
    for chain in chains(anchors):
        for num_anchors, anchor in enumerate(chain, 1):
            if (
                anchor.start <= seed_pos < anchor.end
                and anchor.start - anchor.source_start == diagonal
            ):
                # A chain can split into several alignments. The others are found through their own seeds.
                matches = list(align(chain, words, source_words))
                match_number = (
                    len(list(align(chain[:num_anchors], words, source_words)))
                    if len(matches) > 1
                    else 1
                )
                for start, end, source_start, source_end, edits in matches[
                    match_number - 1 : match_number
                ]:
                    source_span = (
                        source_start + source_offset,
                        source_end + source_offset,
                    )
                    yield Match(start + offset, end + offset, *source_span, edits)
