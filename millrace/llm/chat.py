"""Format conversations as training text, with round-trip validation against the chat template's grammar.

    conversation = { turn }
    turn         = opening, content, closing                 for a role defined in the template
                 | ROLE_START, content, ROLE_TEXT, content, ROLE_END     for any other role
    content      = { character | "&#" code point ";" }       containing no markers

Each turn is first rendered unescaped and parsed back. If the round trip fails, progressively stricter escaping is
applied until it succeeds. This leaves ordinary text unchanged and ensures that content contains no raw markers.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.llm.corpus import materialize_lookup, map_batches

# Opening and closing markers for each role.
INSTRUCTION_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}

ROLE_START = "[ROLE]"
ROLE_TEXT = "[TEXT]"
ROLE_END = "[/ROLE]"

_ESCAPE = re.compile(r"&#([0-9]{1,4});")

_PARTS_SCHEMA = (
    "conv_id long, section long, part int, is_whole boolean, n_turns long, escaped_turns long, text string, "
    "loss_spans array<struct<start: long, end: long>>"
)
_DIGESTS_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
    "escaped_turns long"
)

_OUTPUT_BATCH_CHARS = 2**20


class Turn(NamedTuple):
    role: str
    text: str


class MalformedChatError(ValueError):
    """Text does not follow the template's grammar."""


class ChatTemplate:
    """Render and parse chat turns. ``markers`` must be distinct ASCII strings, and none may contain another."""

    def __init__(
        self,
        markers: Mapping[str, tuple[str, str]] = INSTRUCTION_MARKERS,
        trained_role: str = "assistant",
    ):
        all_markers = [
            *(marker for pair in markers.values() for marker in pair),
            ROLE_START,
            ROLE_TEXT,
            ROLE_END,
        ]
        has_nested = sum(
            inner in outer for inner in all_markers for outer in all_markers
        ) > len(all_markers)
        if has_nested or not all(
            marker.isascii() and marker[0] not in "&#;0123456789"
            for marker in all_markers
        ):
            raise ValueError(
                "Markers must be ASCII, must not contain one another and must not begin like an escape"
            )
        self.trained_role = trained_role
        self._markers = dict(markers)
        self._roles = {pair: role for role, pair in markers.items()}
        marker_pattern = "|".join(map(re.escape, all_markers))
        self._control = re.compile(f"({marker_pattern})")
        # Escaping levels: nothing, then the first character of each marker, then also literal escape sequences.
        self._conflicts = [
            re.compile(f"(?={lookahead}).", re.DOTALL)
            for lookahead in (
                "(?!)",
                marker_pattern,
                f"{marker_pattern}|{_ESCAPE.pattern}",
            )
        ]

    def render(self, turn: Turn) -> tuple[str, str, str, bool]:
        """Render a turn as ``(prefix, content, suffix, was_escaped)``."""
        for level, pattern in enumerate(self._conflicts):
            role, content = (
                pattern.sub(_escape_match, value) if level else value for value in turn
            )
            prefix, suffix = self._markers.get(turn.role) or (
                ROLE_START + role + ROLE_TEXT,
                ROLE_END,
            )
            if self._reads_as(prefix + content + suffix, turn):
                return prefix, content, suffix, level > 0
        raise MalformedChatError(
            "The markers overlap with content in a way that escaping cannot resolve"
        )

    def parse(self, text: str) -> list[Turn]:
        """Parse rendered text into turns, from left to right without backtracking."""
        unparsed_text, *tokens = self._control.split(text)
        markers, contents = tokens[0::2], tokens[1::2]
        turns, pos = [], 0
        while pos < len(markers) and not unparsed_text:
            if (pair := tuple(markers[pos : pos + 2])) in self._roles:
                turns.append(Turn(self._roles[pair], unescape(contents[pos])))
                pos += 2
            elif markers[pos : pos + 3] == [ROLE_START, ROLE_TEXT, ROLE_END]:
                turns.append(Turn(unescape(contents[pos]), unescape(contents[pos + 1])))
                pos += 3
            else:
                raise MalformedChatError(f"{markers[pos]} opens no well-formed turn")
            unparsed_text = contents[pos - 1]
        if unparsed_text:
            raise MalformedChatError("There is text outside the turns")
        return turns

    def _reads_as(self, text: str, turn: Turn) -> bool:
        try:
            return self.parse(text) == [turn]
        except MalformedChatError:
            return False


def unescape(content: str) -> str:
    return _ESCAPE.sub(lambda match: chr(int(match[1])), content)


def _escape_match(match: re.Match) -> str:
    return f"&#{ord(match[0])};"


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate | None = None,
    section_turns: int = 4096,
    part_chars: int = 2**20,
) -> DataFrame:
    """Render ``conv_id, turn, role, text`` rows as ``text``, with ``loss_spans`` over the trained role's content.

    Spans are half-open ranges of code points. A typical conversation produces one row with ``is_whole`` set. Large
    conversations are partitioned into sections of ``section_turns`` turn numbers, and a new part starts after
    ``part_chars`` characters. To reconstruct the text, concatenate rows ordered by ``section, part``. Individual turns
    are never split.

    Null text and roles are treated as empty strings. Null turn numbers sort last, ties are broken by role and text,
    and duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` form one conversation. Extra columns
    are ignored.
    """
    df = turns_df.select(
        col("conv_id").cast("long"),
        expr(f"coalesce(CAST(turn AS BIGINT) DIV {section_turns}, {2**63 - 1})").alias(
            "section"
        ),
        "turn",
        *(
            make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)
            for name in Turn._fields
        ),
    )
    split_flags_df = df.groupBy(struct("conv_id").alias("key")).agg(
        (F.min("section") < F.max("section")).alias("is_cut")
    )
    flagged_df = df.join(
        materialize_lookup(split_flags_df.where("is_cut"), "cut-chats"),
        struct("conv_id") == col("key"),
        "left",
    )
    sorted_df = (
        flagged_df.repartition("conv_id", "section")
        .sortWithinPartitions(*df.columns)
        .drop("turn", "key")
    )
    return _map_rows(
        sorted_df,
        partial(_render_parts, template or ChatTemplate(), part_chars),
        _PARTS_SCHEMA,
    )


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Compute checksums and counts from the formatted text and spans, returning one row per conversation.

    ``turns_sha256`` hashes each parsed turn's role and text, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text in the loss spans. Single-row conversations are hashed before the shuffle.
    Hashing is sequential, so a split conversation is streamed through a single task, one part at a time.
    """
    template = template or ChatTemplate()
    audited_df = _map_rows(
        formatted_df,
        partial(_digest_whole_rows, template),
        f"{_PARTS_SCHEMA}, digests struct<{_DIGESTS_SCHEMA}>",
    )
    sorted_df = audited_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "part"
    )
    return _map_rows(sorted_df, partial(_digest_split_rows, template), _DIGESTS_SCHEMA)


def _render_parts(
    template: ChatTemplate, part_chars: int, rows: Iterator[dict]
) -> Iterator[dict]:
    for (conv_id, section, is_split), section_rows in groupby(
        rows, itemgetter("conv_id", "section", "is_cut")
    ):
        for part, (chunk, next_chunk) in enumerate(
            pairwise(chain(_chunk_rows(section_rows, part_chars), [None]))
        ):
            rendered = _render_part(
                template, [Turn(row["role"], row["text"]) for row in chunk]
            )
            is_whole = not (is_split or part or next_chunk)
            yield {
                "conv_id": conv_id,
                "section": section,
                "part": part,
                "is_whole": is_whole,
                **rendered,
            }


def _render_part(template: ChatTemplate, turns: list[Turn]) -> dict:
    fragments = []
    spans = []
    offset = 0
    escaped_turns = 0
    for turn in turns:
        prefix, content, suffix, was_escaped = template.render(turn)
        start = offset + len(prefix)
        if turn.role == template.trained_role:
            spans.append({"start": start, "end": start + len(content)})
        fragments += [prefix, content, suffix]
        offset = start + len(content) + len(suffix)
        escaped_turns = escaped_turns + was_escaped
    text = "".join(fragments)
    if template.parse(text) != turns:
        raise MalformedChatError(
            "The markers of neighbouring turns run into one another"
        )
    return {
        "n_turns": len(turns),
        "escaped_turns": escaped_turns,
        "text": text,
        "loss_spans": spans,
    }


def _digest_whole_rows(template: ChatTemplate, rows: Iterator[dict]) -> Iterator[dict]:
    for row in rows:
        yield (
            {"conv_id": row["conv_id"], "digests": _compute_digests(template, [row])}
            if row["is_whole"]
            else row
        )


def _digest_split_rows(template: ChatTemplate, rows: Iterator[dict]) -> Iterator[dict]:
    for (_, digests), parts in groupby(rows, itemgetter("conv_id", "digests")):
        yield digests or _compute_digests(template, parts)


def _compute_digests(template: ChatTemplate, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(
        ["n_turns", "loss_chars", "formatted_chars", "escaped_turns"], 0
    )
    for part in parts:
        for turn in template.parse(part["text"]):
            turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
            totals["n_turns"] += 1
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(part["text"])
        totals["escaped_turns"] += part["escaped_turns"]
        totals["conv_id"] = part["conv_id"]
    return {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **totals,
    }


def _chunk_rows(rows: Iterable[dict], target_chars: int) -> Iterator[list[dict]]:
    """Yield chunks of consecutive rows, flushing at ``target_chars``. Non-string values count as 32 characters."""
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        size += sum(
            len(value) if isinstance(value, str) else 32 for value in row.values()
        )
        if size >= target_chars:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _map_rows(rows: DataFrame, transform, schema: str) -> DataFrame:
    """Apply ``transform`` to each partition as an iterator of dicts, using Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = transform(row for batch in batches for row in batch.to_pylist())
        for chunk in _chunk_rows(results, _OUTPUT_BATCH_CHARS):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return map_batches(rows, transform_batches, schema)
