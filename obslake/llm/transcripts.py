"""Parse plain-text chat transcripts into turns with roles, and render turns in a canonical format.

Lines are labelled by a hidden Markov model (HMM). A state encodes a role and whether the line starts or continues a
turn. The observations are each line's speaker marker and a few line features, and Viterbi decoding finds the most
likely state sequence. As a result, a quoted marker does not start a turn, and unknown or unnamed speakers still get a
role.
"""

import re
from collections import Counter
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lit,
    regexp_replace,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

from obslake.llm.columns import map_text_batches
from obslake.llm.training import aggregate_counts

ROLES = ("system", "user", "assistant", "tool")

# Common speaker names for each role.
_ROLE_ALIASES = {
    "system": "system sys developer",
    "user": "user human customer client prompter question q me you",
    "assistant": "assistant ai bot chatbot model agent answer response a",
    "tool": "tool function observation",
}
_ROLE_INDEX_BY_ALIAS = {
    word: ROLES.index(role)
    for role, words in _ROLE_ALIASES.items()
    for word in words.split()
}

# Supported speaker marker formats, matched at the start of a line after an optional timestamp.
_SPEAKER_NAME_PATTERN = r"([^\W\d_][\w.'-]{0,23}(?: [\w.'-]{1,24})?)"
_MARKER_PATTERNS = (
    rf"<\|im_start\|>{_SPEAKER_NAME_PATTERN}$",
    rf"<\|{_SPEAKER_NAME_PATTERN}\|>",
    rf"<{_SPEAKER_NAME_PATTERN}>:?",
    rf"\[{_SPEAKER_NAME_PATTERN}\]:?(?!\()",
    rf"#{{1,4}} {_SPEAKER_NAME_PATTERN}(?::|$)",
    rf"\*\*{_SPEAKER_NAME_PATTERN}(?::\*\*|\*\*:)",
    rf"{_SPEAKER_NAME_PATTERN} ?(?::(?!\S)|：)",
)
_MARKER = re.compile(
    rf"(?:\[?\d\d?:\d\d(?::\d\d)?\]? )?(?:{'|'.join(_MARKER_PATTERNS)}) ?"
)
_TURN_START = "<|im_start|>"
_TURN_END = "<|im_end|>"

# State 2r starts a turn of role r, and state 2r + 1 continues it.
_NUM_STATES = 2 * len(ROLES)
# Marker feature values. 0 to 3 are aliases of each role; _STRAY is a marker in a code block or in an unusual style.
_FIRST_NAME, _OTHER_NAME, _STRAY, _UNMARKED, _NONE_AT_ALL = range(
    len(ROLES), len(ROLES) + 5
)
# Spacing feature values: what precedes the line, given whether the transcript's markers usually follow blank lines.
_BLANK, _IN_CODE, _AT_GAP, _BETWEEN_GAPS, _NO_GAPS = range(5)
# Cardinality of each feature: marker, spacing, length bucket and last character.
_FEATURE_SIZES = (_NONE_AT_ALL + 1, 5, 6, 4)
_FEATURE_OFFSETS = np.cumsum([0, *_FEATURE_SIZES])

_TURNS = pa.list_(
    pa.struct({"role": pa.string(), "content": pa.string(), "line": pa.int32()})
)


@dataclass(frozen=True)
class TranscriptModel:
    """Fixed-size HMM transition and emission counts. The last row of `transitions` holds the initial state counts."""

    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def default(cls) -> "TranscriptModel":
        """Return pseudo-counts for typical transcripts, usable without training or as a smoothing prior."""
        # Rows: from system, user, assistant, tool and the start state. Columns: the role of the next turn.
        next_role = np.array(
            [
                [0.2, 20, 1, 0.1],
                [0.1, 1, 20, 0.1],
                [0.1, 20, 1, 1],
                [0.1, 1, 20, 1],
                [4, 15, 1, 0.1],
            ]
        )
        transitions = np.zeros((_NUM_STATES + 1, _NUM_STATES))
        transitions[:, ::2] = np.repeat(next_role, 2, axis=0)[: _NUM_STATES + 1]
        transitions[np.arange(_NUM_STATES), np.arange(_NUM_STATES) | 1] = 20

        emissions = np.full((_NUM_STATES, _FEATURE_OFFSETS[-1]), 10.0)
        markers, spacing = (
            emissions[:, start:end] for start, end in pairwise(_FEATURE_OFFSETS[:3])
        )
        markers[:, :_STRAY] = 0.001
        markers[::2, : len(ROLES)] += 30 * np.eye(len(ROLES))
        markers[::2, _FIRST_NAME:_STRAY] = [
            [0.1, 0.1],
            [10, 0.5],
            [0.1, 10],
            [0.1, 0.1],
        ]
        markers[::2, _STRAY:], markers[1::2, _STRAY:] = [0.2, 1, 10], [3, 40, 10]
        spacing[::2], spacing[1::2] = [0.001, 0.001, 30, 0.3, 20], [10, 3, 3, 15, 20]
        return cls(transitions, emissions)

    def log_probabilities(self) -> tuple[np.ndarray, np.ndarray]:
        totals = np.repeat(
            np.add.reduceat(self.emissions, _FEATURE_OFFSETS[:-1], axis=1),
            _FEATURE_SIZES,
            axis=1,
        )
        with np.errstate(divide="ignore"):
            transitions = np.log(
                self.transitions / self.transitions.sum(axis=1, keepdims=True)
            )
        return transitions, np.log(self.emissions / totals)


class _TranscriptLines(NamedTuple):
    """A transcript's lines starting at the first non-blank one, whose original line number is `skipped`."""

    skipped: int
    texts: list[str]
    marker_ends: list[int]
    features: (
        np.ndarray
    )  # shape (lines, features); values are column indices into the emission matrix


def fit_transcript_model(
    transcripts: DataFrame, text_col: str = "transcript", turns_col: str = "turns"
) -> TranscriptModel:
    """Fit the HMM by adding the counts from all labelled transcripts to the default pseudo-counts.

    `turns_col` is an array of structs with each turn's `role` and zero-based starting `line`.
    Transcripts with no text or turns, or with a turn whose role or line is null or invalid, are skipped.
    """
    prior = TranscriptModel.default()

    def count_batch(examples: pa.RecordBatch) -> np.ndarray:
        transitions = np.zeros_like(prior.transitions, np.int64)
        emissions = np.zeros_like(prior.emissions, np.int64)
        for text, turns in zip(
            examples["text"].to_pylist(), examples["label"].to_pylist()
        ):
            lines = _read_lines(text)
            if (states := _labelled_states(lines, turns)) is not None:
                np.add.at(transitions, (np.append(_NUM_STATES, states[:-1]), states), 1)
                np.add.at(emissions, (states[:, None], lines.features), 1)
        return np.append(transitions, emissions)

    label = transform(
        turns_col,
        lambda turn: struct(turn["role"].alias("role"), turn["line"].alias("line")),
    )
    examples = transcripts.select(
        label.alias("label"), col(text_col).alias("text")
    ).dropna()
    counts = aggregate_counts(
        examples, count_batch, prior.transitions.size + prior.emissions.size
    )
    transitions, emissions = np.split(counts, [prior.transitions.size])
    return TranscriptModel(
        prior.transitions + transitions.reshape(prior.transitions.shape),
        prior.emissions + emissions.reshape(prior.emissions.shape),
    )


def format_transcripts(
    transcripts: DataFrame,
    model: TranscriptModel | None = None,
    text_col: str = "transcript",
) -> DataFrame:
    """Add `turns`, an array of (role, content, line), and `chat`, their ChatML rendering. Requires no shuffle.

    Every line is assigned to a turn, regardless of transcript length. Each turn's speaker marker and surrounding
    whitespace are stripped. A null or blank transcript yields no turns and an empty rendering. Ties between equally
    likely roles are broken by their order in `ROLES`.
    """
    transitions, emissions = (model or TranscriptModel.default()).log_probabilities()

    def parse_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_turns(text, transitions, emissions) for text in texts.to_pylist()],
            _TURNS,
        )

    parsed = transcripts.withColumn(
        "turns", map_text_batches(text_col, parse_batch, from_arrow_type(_TURNS))
    )
    return parsed.withColumn("chat", render_turns(col("turns")))


def render_turns(turns: Column) -> Column:
    """Render an array of (role, content) as ChatML, escaping delimiters in the content to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        content = regexp_replace(
            turn["content"], r"<\|(im_start|im_end)\|>", "< |$1| >"
        )
        return concat_ws(
            "",
            lit(_TURN_START),
            turn["role"],
            lit("\n"),
            content,
            lit(f"{_TURN_END}\n"),
        )

    return array_join(transform(turns, render_turn), "")


def viterbi(transitions: np.ndarray, log_likelihoods: np.ndarray) -> list[int]:
    """Return the most likely state path, given log probabilities shaped (states + start, states) and (steps, states)."""
    scores = transitions[-1] + log_likelihoods[0]
    backpointers = np.zeros(log_likelihoods.shape, np.int8)
    for step in range(1, len(log_likelihoods)):
        path_scores = scores[:, None] + transitions[:-1]
        backpointers[step], scores = (
            path_scores.argmax(axis=0),
            path_scores.max(axis=0) + log_likelihoods[step],
        )
    path = [int(scores.argmax())]
    for step in range(len(log_likelihoods) - 1, 0, -1):
        path.append(int(backpointers[step, path[-1]]))
    return path[::-1]


def _parse_turns(
    text: str, transitions: np.ndarray, emissions: np.ndarray
) -> list[tuple[str, str, int]]:
    lines = _read_lines(text)
    if not lines.texts:
        return []
    states = viterbi(transitions, emissions.T[lines.features].sum(axis=1))
    turn_starts = [index for index, state in enumerate(states) if state % 2 == 0]
    turns = []
    for start, end in pairwise([*turn_starts, len(states)]):
        content = "\n".join(lines.texts[start:end])[lines.marker_ends[start] :]
        content = content.rstrip().removesuffix(_TURN_END).strip()
        turns.append((ROLES[states[start] // 2], content, lines.skipped + start))
    return turns


def _labelled_states(lines: _TranscriptLines, turns: list[dict]) -> np.ndarray | None:
    line_numbers = range(lines.skipped, lines.skipped + len(lines.texts))
    if any(
        turn["role"] not in ROLES
        or turn["line"] is None
        or turn["line"] not in line_numbers
        for turn in turns
    ):
        return None
    turn_starts = sorted(
        {
            turn["line"] - lines.skipped: 2 * ROLES.index(turn["role"])
            for turn in turns
        }.items()
    )
    if not turn_starts or turn_starts[0][0] > 0:
        return None
    start_lines, start_states = np.array(turn_starts).T
    states = np.repeat(start_states + 1, np.diff(start_lines, append=len(line_numbers)))
    states[start_lines] = start_states
    return states


def _read_lines(text: str) -> _TranscriptLines:
    lines = text.replace("\r\n", "\n").split("\n")
    skipped = next(
        (index for index, line in enumerate(lines) if line.strip()), len(lines)
    )
    lines = lines[skipped:]
    in_code = np.zeros(len(lines), bool)
    markers = [_MARKER.match(line) for line in lines]
    fences = [index for index, line in enumerate(lines) if line.count("```") == 1]
    for opening, closing in zip(fences[::2], fences[1::2]):
        in_code[opening + 1 : closing + 1] = True

    speakers = _extract_speaker_features(
        {
            index: match
            for index, match in enumerate(markers)
            if match and not in_code[index]
        }
    )
    follows_blank = [True, *(not line.strip() for line in lines)]
    marker_follows_blank = [follows_blank[index] for index in speakers if index]
    has_blank_separators = 2 * sum(marker_follows_blank) >= len(marker_follows_blank)

    features = []
    for index, line in enumerate(lines):
        marker = (
            speakers.get(index, _STRAY if markers[index] else _UNMARKED)
            if speakers
            else _NONE_AT_ALL
        )
        if not (line := line.strip()):
            spacing = _BLANK
        elif in_code[index]:
            spacing = _IN_CODE
        else:
            spacing = (
                (_AT_GAP if follows_blank[index] else _BETWEEN_GAPS)
                if has_blank_separators
                else _NO_GAPS
            )
        features.append(
            (
                marker,
                spacing,
                min(len(line).bit_length() // 2, 5),
                ".?:".find(line[-1:] or " ") + 1,
            )
        )
    ends = [
        match.end() if index in speakers or _is_role_marker(match) else 0
        for index, match in enumerate(markers)
    ]
    return _TranscriptLines(
        skipped,
        lines,
        ends,
        np.array(features, np.int64).reshape(-1, 4) + _FEATURE_OFFSETS[:-1],
    )


def _extract_speaker_features(markers: dict[int, re.Match]) -> dict[int, int]:
    """Map line indices to marker feature values, for markers in the transcript's dominant style.

    A name that is not a role alias, such as 'Note', counts as a speaker only if there would otherwise be fewer than two.
    """
    style_votes = Counter()
    for index, match in markers.items():
        style_votes[match.lastindex] += (3 if _is_role_marker(match) else 1) + 2 * (
            index == 0
        )
    style = max(style_votes, key=style_votes.get, default=None)
    names = {
        index: match[style].lower()
        for index, match in markers.items()
        if match.lastindex == style
    }

    seen_roles = {_ROLE_INDEX_BY_ALIAS.get(name) for name in names.values()} & {
        ROLES.index("user"),
        ROLES.index("assistant"),
    }
    unknown_counts = Counter(
        name for name in names.values() if name not in _ROLE_INDEX_BY_ALIAS
    )
    is_dialogue = len(names) > 1 or 0 in names
    top_names = (
        dict(unknown_counts.most_common(2 - len(seen_roles))) if is_dialogue else {}
    )
    features = (
        [_OTHER_NAME]
        if ROLES.index("user") in seen_roles
        else [_FIRST_NAME, _OTHER_NAME]
    )
    feature_by_name = _ROLE_INDEX_BY_ALIAS | dict(
        zip((name for name in unknown_counts if name in top_names), features)
    )
    return {
        index: feature_by_name[name]
        for index, name in names.items()
        if name in feature_by_name
    }


def _is_role_marker(marker: re.Match | None) -> bool:
    return bool(marker) and marker[marker.lastindex].lower() in _ROLE_INDEX_BY_ALIAS
