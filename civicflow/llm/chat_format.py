"""Conversations formatted as training windows with a loss mask.

Every turn is written as ``<turn ROLE>text</turn>``.  Prefix sums of the turns'
sizes choose where windows end: a window takes whole turns while they fit its
budget, begins with the conversation's system turn, repeats a few of the turns
before it for context, and masks what is repeated.  Each assistant text is
therefore a target exactly once.  A turn over the budget gets a window of its own.

Texts can't forge a marker: a backslash is doubled and the ``<`` of a marker
becomes ``\\l``, which :func:`read_windows` undoes.

Turns arrive sorted and are formatted as they stream by, so a very long
conversation needs no more memory than one window.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Budget of a window in tokens, of which repeated history takes a share at most.
WINDOW_TOKENS = 1024
HISTORY_TOKENS = 256
#: Rows of output handed on at a time.
CHUNK = 64

WINDOW_SCHEMA = (
    "window int, text string, first_new int, loss_spans array<struct<start int, end int>>"
)

_SIZED = re.compile(r"\w{1,6}|[^\w\s]")
_MARKER = re.compile(r"<(?=/?turn)")
_ESCAPED = re.compile(r"\\(.)", re.S)
_TURN = re.compile(r"<turn ([^>]*)>(.*?)</turn>", re.S)
_RESTORED = {"\\": "\\", "l": "<", "g": ">"}


def escape(text: str) -> str:
    """A text in which no turn marker can be read."""
    return _MARKER.sub(r"\\l", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _ESCAPED.sub(lambda m: _RESTORED[m[1]], text)


def turn_tokens(text: str) -> int:
    """Estimated tokens of a text: a word counts one for each six characters begun, a symbol one."""
    return sum(1 for _ in _SIZED.finditer(text))


@dataclass
class Turn:
    """A formatted turn: its text, size, and where in it the target stands (empty for other roles)."""

    text: str
    tokens: int
    target: tuple[int, int]


def format_turn(role: str | None, text: str | None) -> Turn:
    """Format one turn; a null role or text counts as empty."""
    role, text = role or "", text or ""
    head = f"<turn {escape(role).replace('>', chr(92) + 'g')}>"
    body = escape(text)
    target = (len(head), len(head) + len(body)) if role == "assistant" else (0, 0)
    return Turn(f"{head}{body}</turn>", turn_tokens(text) + 4, target)


def windows(turns: Iterable[tuple[str | None, str | None]], budget: int = WINDOW_TOKENS, history: int = HISTORY_TOKENS) -> Iterator[dict]:
    """Windows of one conversation, whose turns come as (role, text) in order.

    ``first_new`` is the number of turns at a window's start that it repeats
    from earlier ones.
    """
    system: Turn | None = None
    repeated: list[Turn] = []
    fresh: list[Turn] = []
    filled = number = 0

    def window() -> dict:
        spans, at = [], 0
        for place, turn in enumerate(repeated + fresh):
            if place >= len(repeated) and turn.target[1]:
                spans.append({"start": at + turn.target[0], "end": at + turn.target[1]})
            at += len(turn.text)
        return {
            "window": number, "text": "".join(x.text for x in repeated + fresh), "first_new": len(repeated), "loss_spans": spans,
        }

    for place, (role, text) in enumerate(turns):
        turn = format_turn(role, text)
        if fresh and filled + turn.tokens > budget:
            yield window()
            number += 1
            tail: list[Turn] = []
            room = min(history, budget - turn.tokens - (system.tokens if system else 0))
            for earlier in reversed([x for x in repeated + fresh if x is not system]):
                if earlier.tokens > room:
                    break
                room -= earlier.tokens
                tail.insert(0, earlier)
            repeated, fresh = ([system] if system else []) + tail, []
            filled = sum(x.tokens for x in repeated)
        fresh.append(turn)
        filled += turn.tokens
        if place == 0 and role == "system":
            system = turn
    if fresh:
        yield window()


def _streamed(batches: Iterator[pa.RecordBatch], per_group, names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    """Rows that ``per_group`` makes of each run of rows with one conversation id, a chunk at a time."""
    id_type: list[pa.DataType] = []

    def rows() -> Iterator[tuple]:
        for batch in batches:
            id_type[:] = [batch.schema.field(0).type]
            yield from zip(*(x.to_pylist() for x in batch.columns))

    def chunk(made: list[dict]) -> pa.RecordBatch:
        schema = pa.schema(list(zip(["conv_id", *names], [*id_type, *types])))
        return pa.RecordBatch.from_pylist(made, schema=schema)

    made: list[dict] = []
    for conv_id, own in groupby(rows(), key=lambda row: row[0]):
        for row in per_group(x[1:] for x in own):
            made.append({"conv_id": conv_id, **row})
            if len(made) == CHUNK:
                yield chunk(made)
                made = []
    if made:
        yield chunk(made)


def format_conversations(turns: DataFrame, budget: int = WINDOW_TOKENS, history: int = HISTORY_TOKENS) -> DataFrame:
    """Training windows of all conversations (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``window``, ``text``, ``first_new`` and ``loss_spans``
    (character offsets into ``text``).  Turns with equal numbers are ordered
    system, user, assistant, then by text; repeated rows are turns of their
    own, and rows without a conversation id form one conversation.  The windows
    of a conversation come in order and side by side within a partition.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, types = ["window", "text", "first_new", "loss_spans"], [pa.int32(), pa.string(), pa.int32(), pa.list_(span)]
        return _streamed(batches, lambda own: windows(own, budget, history), names, types)

    rank = F.coalesce(F.array_position(F.array(*map(F.lit, ("system", "user", "assistant"))), F.col("role")), F.lit(0))
    in_order = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", rank, "role", "text"
    )
    return in_order.select("conv_id", "role", "text").mapInArrow(formatted, f"conv_id {kind}, {WINDOW_SCHEMA}")


def read_windows(own: Iterable[tuple[str, int, list[dict]]]) -> Iterator[tuple[int, list[tuple[str, str]], list[str]]]:
    """Read back a conversation's windows (text, first_new, loss_spans).

    Gives each window's length, its new turns as (role, text), and its target texts.
    """
    for text, first_new, spans in own:
        turns = [(unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(text)]
        yield len(text), turns[first_new:], [unescape(text[x["start"] : x["end"]]) for x in spans]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """One row per conversation with digests of what its windows say, to check them against their source.

    ``turns_sha256`` covers each new turn's role and text, a line feed after
    either; ``loss_sha256`` and ``loss_chars`` the texts under the loss mask,
    end to end.  ``formatted`` comes straight from :func:`format_conversations`,
    whose order is relied on.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()

    def digest(own: Iterable[tuple[str, int, list[dict]]]) -> Iterator[dict]:
        said, learned = hashlib.sha256(), hashlib.sha256()
        n_turns = loss_chars = chars = 0
        for length, turns, targets in read_windows(own):
            chars += length
            n_turns += len(turns)
            for role, text in turns:
                said.update(f"{role}\n{text}\n".encode())
            for text in targets:
                loss_chars += len(text)
                learned.update(text.encode())
        yield {
            "n_turns": n_turns, "turns_sha256": said.hexdigest(), "loss_chars": loss_chars,
            "loss_sha256": learned.hexdigest(), "formatted_chars": chars,
        }

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        return _streamed(batches, digest, names, [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()])

    return formatted.select("conv_id", "text", "first_new", "loss_spans").mapInArrow(
        digests,
        f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )
