"""Collinear chaining of exact matches between two word sequences, and alignment along a chain."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

# Chaining penalty per word skipped in either sequence. A matched word scores 1.
GAP_COST = 0.2
# Alignment penalty per edit. Each word scores 1, so one edit per five words gives a score of zero.
EDIT_COST = 5
# X-drop threshold: an alignment ends once its score has dropped by more than this.
MAX_DROP = 30


class Match(NamedTuple):
    """An alignment of words [start, end) in a text with words [source_start, source_end) in a source text."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int = 0

    @property
    def score(self) -> int:
        return self.end - self.start - EDIT_COST * self.edits


class PrefixMaxTree:
    """A Fenwick tree that answers prefix maximum queries in O(log n)."""

    def __init__(self, size: int, min_value: tuple):
        self._lowest = min_value
        self._nodes = [min_value] * (size + 1)

    def offer(self, idx: int, value: tuple) -> None:
        node = idx + 1
        while node < len(self._nodes):
            self._nodes[node] = max(self._nodes[node], value)
            node += node & -node

    def best_of_first(self, prefix_length: int) -> tuple:
        best = self._lowest
        while prefix_length:
            best = max(best, self._nodes[prefix_length])
            prefix_length -= prefix_length & -prefix_length
        return best


def merge_seeds(hits: Iterable[tuple[int, int]], seed_words: int) -> list[Match]:
    """Merge sorted (position, source position) seed hits into anchors where they overlap or touch on a diagonal."""
    anchors, last_by_diagonal = [], {}
    for pos, source_pos in hits:
        anchor = last_by_diagonal.get(pos - source_pos)
        if anchor is None or pos > anchor[1]:
            anchor = last_by_diagonal[pos - source_pos] = [pos, 0, source_pos, 0]
            anchors.append(anchor)
        anchor[1], anchor[3] = pos + seed_words, source_pos + seed_words
    return [Match(*anchor) for anchor in anchors]


def chain_scores(anchors: Sequence[Match]) -> tuple[list[float], list[int]]:
    """Return the score of the best chain ending at each anchor, and the index of its predecessor (-1 if none).

    `anchors` must be sorted by start. The gap cost separates into one term per anchor, so a sweep along the text can
    insert each anchor that has ended into a tree keyed by source end, and find the best predecessor with a prefix
    maximum query. Runs in O(n log n).
    """
    source_ends = sorted({anchor.source_end for anchor in anchors})
    tree = PrefixMaxTree(len(source_ends), (float("-inf"), -1))
    pending = sorted(
        range(len(anchors)), key=lambda idx: anchors[idx].end, reverse=True
    )
    scores, predecessors = [], []
    for anchor in anchors:
        while anchors[pending[-1]].end <= anchor.start:
            candidate = anchors[idx := pending.pop()]
            value = scores[idx] + GAP_COST * (candidate.end + candidate.source_end)
            tree.offer(bisect_left(source_ends, candidate.source_end), (value, idx))
        value, idx = tree.best_of_first(bisect_right(source_ends, anchor.source_start))
        gain = value - GAP_COST * (anchor.start + anchor.source_start)
        scores.append(anchor.score + max(gain, 0))
        predecessors.append(idx if gain > 0 else -1)
    return scores, predecessors


def chains(anchors: Sequence[Match]) -> Iterator[list[Match]]:
    """Partition the anchors into collinear chains, yielding the highest-scoring chain first."""
    scores, predecessors = chain_scores(anchors)
    visited = [False] * len(anchors)
    for idx in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain = []
        while idx >= 0 and not visited[idx]:
            visited[idx] = True
            chain.append(anchors[idx])
            idx = predecessors[idx]
        if chain:
            yield chain[::-1]


def align(
    chain: Sequence[Match], words: list[int], source: list[int]
) -> Iterator[Match]:
    """Yield the alignments along a chain, each with at most one edit per five words.

    Anchors are verified against the words, gaps between them are aligned by edit distance, and both ends are extended
    where that improves the score. A gap that needs too many edits ends one alignment and starts the next.
    """
    current = None
    for anchor in chain:
        anchor_words = words[anchor.start : anchor.end]
        if (
            len(anchor_words) < anchor.score
            or anchor_words != source[anchor.source_start : anchor.source_end]
        ):
            continue
        if current:
            gap = words[current.end : anchor.start]
            source_gap = source[current.source_end : anchor.source_start]
            max_penalty = len(gap) + min(MAX_DROP, current.score + anchor.score)
            edits = edit_distance(
                gap, source_gap, min(max_penalty // EDIT_COST, MAX_DROP)
            )
            if edits is not None:
                anchor = current._replace(
                    end=anchor.end,
                    source_end=anchor.source_end,
                    edits=current.edits + edits,
                )
            else:
                yield _extend_match(current, words, source)
        current = anchor
    if current:
        yield _extend_match(current, words, source)


def edit_distance(words: list[int], source: list[int], max_edits: int) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds `max_edits`."""
    for edits, wavefront in zip(range(max_edits + 1), _iter_wavefronts(words, source)):
        if wavefront.get(len(source) - len(words)) == len(words):
            return edits
    return None


def _extend_match(match: Match, words: list[int], source: list[int]) -> Match:
    left_extension = _find_best_extension(
        words[: match.start][::-1], source[: match.source_start][::-1]
    )
    right_extension = _find_best_extension(
        words[match.end :], source[match.source_end :]
    )
    return Match(
        match.start - left_extension.end,
        match.end + right_extension.end,
        match.source_start - left_extension.source_end,
        match.source_end + right_extension.source_end,
        match.edits + left_extension.edits + right_extension.edits,
    )


def _find_best_extension(words: list[int], source: list[int]) -> Match:
    """Return the highest-scoring prefix alignment of the two sequences, using X-drop termination."""
    best = Match(0, 0, 0, 0)
    for edits, wavefront in enumerate(_iter_wavefronts(words, source)):
        diagonal = max(wavefront, key=wavefront.get)
        candidate = Match(
            0, wavefront[diagonal], 0, wavefront[diagonal] + diagonal, edits
        )
        if candidate.score > best.score:
            best = candidate
        if candidate.score < best.score - MAX_DROP or candidate.end == len(words):
            return best


def _iter_wavefronts(words: list[int], source: list[int]) -> Iterator[dict[int, int]]:
    """Yield the furthest-reaching position in `words` on each diagonal for 0, 1, 2... edits (Ukkonen, 1985)."""
    start_positions = {0: 0}
    while True:
        wavefront = {}
        for diagonal, pos in start_positions.items():
            end = min(len(words), len(source) - diagonal)
            pos = min(pos, end)
            if pos >= max(0, -diagonal):
                while pos < end and words[pos] == source[pos + diagonal]:
                    pos += 1
                wavefront[diagonal] = pos
        yield wavefront
        start_positions = {
            diagonal: max(
                wavefront.get(diagonal - 1, -2),
                wavefront.get(diagonal, -2) + 1,
                wavefront.get(diagonal + 1, -2) + 1,
            )
            for diagonal in range(min(wavefront) - 1, max(wavefront) + 2)
        }
