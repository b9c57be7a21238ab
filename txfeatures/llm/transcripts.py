"""Parse plain-text transcripts into turns and render them in a single chat format.

A hidden Markov model has two states per role: one for the opening line of a turn and one for
continuation lines. Each line emits its speaker marker, if detected, and layout features. Markers
are probabilistic evidence, so Viterbi decoding tolerates unknown, missing and quoted markers.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from txfeatures.llm.batches import Batches, map_batches
from txfeatures.llm.corpus import sanitized_text

# Speaker markers: "<|name|>", "[name]", "<name>", "**Name:**", "### Name:" or "Name:", each
# optionally preceded by a timestamp.
_SPEAKER_NAME_PATTERN = r"[^\W\d_][\w.'-]{0,23}(?: [\w.'-]{1,23})?"
_MARKER_PATTERN = re.compile(
    r"(?:\[?\d\d?:\d\d(?::\d\d)?\]? )?"
    rf"(?:<\|({_SPEAKER_NAME_PATTERN})\|>|\[({_SPEAKER_NAME_PATTERN})\]:?|<({_SPEAKER_NAME_PATTERN})>|\*\*({_SPEAKER_NAME_PATTERN})(?::\*\*|\*\*:)"
    rf"|(?:#+ )?({_SPEAKER_NAME_PATTERN}):(?= |$)) ?"
)
_NO_MARKER, _OTHER_MARKER = "", "?"
_FEATURES = ("marker", "length", "ending", "after_blank", "paragraph", "speaker")
_START, _TRANSITION = "start", "transition"
_SMOOTHING = 0.05


@dataclass(frozen=True)
class TranscriptModel:
    """HMM log probabilities. State ``2 * i`` opens a ``roles[i]`` turn; the next continues it."""

    roles: Sequence[str]
    start: np.ndarray
    transitions: np.ndarray
    emissions: Sequence[Mapping[str, np.ndarray]]

    def decode(self, observations: Sequence[tuple[str, ...]]) -> list[int]:
        """Return the most likely state sequence using Viterbi. Ties go to the lower state."""
        scores = np.zeros((len(observations), len(self.start)))
        zero_scores = np.zeros(len(self.start))
        for table, values in zip(self.emissions, zip(*observations)):
            fallback = table.get(_OTHER_MARKER, zero_scores)
            scores += [table.get(value, fallback) for value in values]

        best_scores = self.start + scores[0]
        backpointers = np.zeros(scores.shape, np.int16)
        for line in range(1, len(observations)):
            path_scores = best_scores[:, None] + self.transitions
            backpointers[line] = path_scores.argmax(axis=0)
            best_scores = path_scores.max(axis=0) + scores[line]
        states = [int(best_scores.argmax())]
        for pointers in backpointers[:0:-1]:
            states.append(int(pointers[states[-1]]))
        return states[::-1]


def fit_transcript_model(
    labelled: DataFrame,
    max_roles: int = 16,
    max_markers: int = 1000,
    min_marker_count: int = 3,
) -> TranscriptModel:
    """Fit the model from state and feature counts over all labelled transcripts.

    ``labelled`` has ``text`` and ``openings``, which holds the zero-based starting ``line`` and
    ``role`` of each turn. Turns without a role are ignored. To bound the model size, only the most
    frequent roles and markers are modelled individually; other markers share one estimate.
    """
    by_role = (
        labelled.select(F.explode("openings.role").alias("role"))
        .dropna()
        .groupBy("role")
    )
    top_roles = by_role.count().orderBy(F.desc("count"), "role").take(max_roles)
    roles = sorted(row.role for row in top_roles)

    counts = _count_events(labelled, roles).persist()
    is_marker = (F.col("event") == "marker") & (F.col("value") != _NO_MARKER)
    markers = (
        counts.filter(is_marker).groupBy("value").agg(F.sum("count").alias("count"))
    )
    markers = markers.filter(F.col("count") >= min_marker_count).orderBy(
        F.desc("count"), "value"
    )
    is_rare = is_marker & ~F.col("value").isin(
        [row.value for row in markers.take(max_markers)]
    )
    pooled = counts.withColumn(
        "value", F.when(is_rare, _OTHER_MARKER).otherwise(F.col("value"))
    )
    totals = (
        pooled.groupBy("event", "value", "state")
        .agg(F.sum("count").alias("n"))
        .collect()
    )
    counts.unpersist()
    return _estimate_model(roles, totals)


def parse_transcripts(
    transcripts: DataFrame, model: TranscriptModel, *keys: str
) -> DataFrame:
    """Return each row's ``keys`` and its ``text`` parsed into ``turns`` (``role``, ``content``).

    Only the marker on a turn's opening line and the blank lines around the turn are removed. Null
    or blank text yields no turns. A model without roles yields a single turn with a null role.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    turns_type = pa.list_(pa.struct({"role": pa.string(), "content": pa.string()}))

    def parse_batches(batches: Batches) -> Batches:
        for batch in batches:
            turns = [_turns(text, model) for text in batch["text"].to_pylist()]
            yield pa.record_batch(
                {"keys": batch["keys"], "turns": pa.array(turns, turns_type)}
            )

    input_df = transcripts.select(F.struct(*keys).alias("keys"), sanitized_text())
    key_type = input_df.schema["keys"].dataType.simpleString()
    schema = f"keys {key_type}, turns array<struct<role: string, content: string>>"
    return map_batches(input_df, parse_batches, schema).select("keys.*", "turns")


def render_chat(turns: Column | str) -> Column:
    """Render turns as ChatML, escaping control tokens in the content to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        content = F.regexp_replace(
            turn["content"], r"<\|(im_start|im_end)\|>", "< |$1| >"
        )
        role = F.coalesce(turn["role"], F.lit("unknown"))
        content = F.coalesce(content, F.lit(""))
        return F.concat(
            F.lit("<|im_start|>"), role, F.lit("\n"), content, F.lit("<|im_end|>\n")
        )

    return F.array_join(F.transform(turns, render_turn), "").alias("chat")


def _extract_line_features(
    lines: Sequence[str],
) -> tuple[list[int], list[int], list[tuple[str, ...]]]:
    """Return the line numbers, marker lengths and features of the non-blank lines.

    The ``speaker`` feature records which of the last two speakers a marker matches, capturing
    alternation even between unknown names. Markers inside fenced code blocks are ignored.
    """
    line_numbers = [line_no for line_no, line in enumerate(lines) if line.strip()]
    remaining_chars = [0] * (len(lines) + 1)
    for line_no in reversed(line_numbers):
        remaining_chars[line_no] = remaining_chars[line_no + 1] + len(lines[line_no])
    remaining_fences = sum(line.count("```") % 2 for line in lines)

    marker_lengths = []
    observations = []
    speakers = ["", ""]
    in_code_block = False
    for line_no in line_numbers:
        line = lines[line_no]
        match = None if in_code_block else _MARKER_PATTERN.match(line)
        marker, speaker = _NO_MARKER, "none"
        if match:
            marker = match[match.lastindex].lower()
            speaker = str(speakers.index(marker)) if marker in speakers else "new"
            speakers = [marker, speakers[0]] if marker != speakers[0] else speakers
        after_blank = not in_code_block and (
            line_no == 0 or not remaining_chars[line_no - 1]
        )
        last_char = line.rstrip()[-1]
        marker_lengths.append(match.end() if match else 0)
        observations.append(
            (
                marker,
                str((len(line) - marker_lengths[-1]).bit_length()),
                f"ends in {last_char}" if last_char in ".?!:," else "open",
                str(after_blank),
                str(remaining_chars[line_no].bit_length()) if after_blank else "inside",
                speaker,
            )
        )
        if line.count("```") % 2:
            remaining_fences -= 1
            in_code_block = not in_code_block and remaining_fences > 0
    return line_numbers, marker_lengths, observations


def _split_lines(text: str) -> list[str]:
    return text.replace("\r\n", "\n").split("\n")


def _turns(text: str, model: TranscriptModel) -> list[tuple[str | None, str]]:
    lines = _split_lines(text)
    line_numbers, marker_lengths, observations = _extract_line_features(lines)
    if not line_numbers or not model.roles:
        return [(None, text.strip())] if line_numbers else []
    states = model.decode(observations)
    turn_starts = [
        0,
        *(index for index, state in enumerate(states) if index and state % 2 == 0),
    ]
    turns = []
    for start, end in zip(turn_starts, [*turn_starts[1:], len(states)]):
        content = "\n".join(lines[line_numbers[start] : line_numbers[end - 1] + 1])[
            marker_lengths[start] :
        ]
        turns.append((model.roles[states[start] // 2], content.lstrip("\n")))
    return turns


def _count_events(labelled: DataFrame, roles: Sequence[str]) -> DataFrame:
    """Count starts, transitions from state ``value`` and emissions of ``value`` per ``state``."""
    opening_states = {role: 2 * index for index, role in enumerate(roles)}
    columns = {
        "event": pa.string(),
        "value": pa.string(),
        "state": pa.int32(),
        "count": pa.int64(),
    }

    def count_batch_events(batches: Batches) -> Batches:
        for batch in batches:
            events = Counter()
            for text, openings in zip(
                batch["text"].to_pylist(), batch["openings"].to_pylist()
            ):
                line_roles = {
                    turn["line"]: turn["role"] for turn in openings or () if turn
                }
                line_numbers, _, observations = _extract_line_features(
                    _split_lines(text)
                )
                prev_state = None
                for line_no, features in zip(line_numbers, observations):
                    continuation = None if prev_state is None else prev_state | 1
                    state = (
                        opening_states.get(line_roles[line_no])
                        if line_no in line_roles
                        else continuation
                    )
                    if state is not None:
                        events.update(
                            (*emission, state) for emission in zip(_FEATURES, features)
                        )
                        if prev_state is not None:
                            events[_TRANSITION, str(prev_state), state] += 1
                        elif line_no == line_numbers[0]:
                            events[_START, "", state] += 1
                    prev_state = state
            rows = [(*event, count) for event, count in events.items()]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(columns)))

    input_df = labelled.select(sanitized_text(), "openings")
    return map_batches(
        input_df,
        count_batch_events,
        "event string, value string, state int, count long",
    )


def _estimate_model(roles: Sequence[str], totals: Sequence[Row]) -> TranscriptModel:
    n_states = 2 * len(roles)
    counts: dict[str, dict[str, np.ndarray]] = defaultdict(dict)
    for row in totals:
        counts[row.event].setdefault(row.value, np.zeros(n_states))[row.state] = row.n

    # A state that has emitted many distinct markers is more likely to emit an unseen one.
    markers = counts["marker"]
    n_distinct = sum(
        (count > 0 for name, count in markers.items() if name), np.zeros(n_states)
    )
    markers[_OTHER_MARKER] = markers.get(_OTHER_MARKER, 0) + n_distinct
    markers.setdefault(_NO_MARKER, np.zeros(n_states))

    def to_log_probs(table: Sequence[np.ndarray], axis: int) -> np.ndarray:
        smoothed = np.reshape(table, (len(table), n_states)) + _SMOOTHING
        return np.log(smoothed / smoothed.sum(axis=axis, keepdims=True))

    zeros = np.zeros(n_states)
    feature_counts = [counts[name] for name in _FEATURES]
    return TranscriptModel(
        roles,
        to_log_probs([counts[_START].get("", zeros)], axis=1)[0],
        to_log_probs(
            [counts[_TRANSITION].get(str(state), zeros) for state in range(n_states)],
            axis=1,
        ),
        [
            dict(zip(table, to_log_probs([*table.values()], axis=0)))
            for table in feature_counts
        ],
    )
