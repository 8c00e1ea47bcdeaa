r"""Chat formatting: records of many layouts become marked turns with a loss mask.

Records come as JSON in the layouts of their sources: lists of messages, instructions with an
answer, prompts with a completion, single turns.  The set of nested field paths of a record
is hashed, and the hash selects the declared mapping that turns it into canonical turns.

The template writes a turn as ``<|role|>text<|end|>``.  Inside roles and texts ``\`` becomes
``\\`` and ``|`` becomes ``\|``, so a text can hold the template's own marks, or anything that
looks like those of others, without ending its turn, and reads back exactly.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>"
_TURN = re.compile(r"<\|((?:[^\\|]|\\.)*)\|>((?:[^\\|]|\\.)*)<\|end\|>", re.DOTALL)


@dataclass(frozen=True)
class Layout:
    """Where a kind of record keeps its turns.

    ``fields`` are all its field paths, ``[]`` standing for the items of a list.  Turns are either
    the items of the list ``each`` (or the record itself) with a ``role`` and a ``text`` field, or
    the roles in ``fixed``, each with the fields that make up its text.
    """

    fields: tuple[str, ...]
    each: str | None = None
    role: str = "role"
    text: str = "content"
    fixed: tuple[tuple[str, tuple[str, ...]], ...] = ()


LAYOUTS = (
    Layout(("role", "text"), text="text"),
    Layout(("role", "content")),
    Layout(("messages[].role", "messages[].content"), each="messages"),
    Layout(("conversations[].from", "conversations[].value"), each="conversations", role="from", text="value"),
    Layout(("prompt", "completion"), fixed=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout(("prompt", "response"), fixed=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout(("instruction", "output"), fixed=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout(("instruction", "input", "output"), fixed=(("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout(("system", "instruction", "input", "output"),
           fixed=(("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",)))),
)

#: Names that sources give to the roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(value: object, path: str = "") -> Iterator[str]:
    """The paths of all fields that hold no further ones."""
    if isinstance(value, dict) and value:
        for name, inner in value.items():
            yield from field_paths(inner, f"{path}.{name}" if path else name)
    elif isinstance(value, list) and value:
        for inner in value:
            yield from field_paths(inner, f"{path}[]")
    else:
        yield path


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(set(paths))).encode()).hexdigest()[:16]


MAPPINGS = {fingerprint(layout.fields): layout for layout in LAYOUTS}


#: Stands for a record whose layout isn't declared.
UNKNOWN = [(None, None)]


def record_turns(record: str | None) -> list[tuple[str | None, str | None]]:
    """Canonical turns of a JSON record; ``UNKNOWN`` if it isn't JSON or its layout isn't declared."""
    try:
        value = json.loads(record or "")
    except ValueError:
        return UNKNOWN
    layout = MAPPINGS.get(fingerprint(field_paths(value))) if isinstance(value, dict) else None
    if layout is None:
        return UNKNOWN
    if layout.fixed:
        texts = [(role, "\n".join(str(value[f]) for f in fields if value[f])) for role, fields in layout.fixed]
        return [(role, text) for role, text in texts if text or role != "system"]
    items = value[layout.each] if layout.each else [value]
    named = [(str(item.get(layout.role) or ""), item.get(layout.text)) for item in items]
    return [(ROLES.get(role, role), "" if text is None else str(text)) for role, text in named]


def canonical_turns(records: DataFrame) -> DataFrame:
    """Rows ``conv_id``, ``turn``, ``part``, ``role`` and ``text`` from rows ``conv_id``, ``turn`` and ``record``.

    ``part`` counts the turns of one record.  Records of no declared layout give one row with a
    null ``role``, so that they can be told and counted.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, part, role, text) for i, record in enumerate(batch["record"].to_pylist())
                    for part, (role, text) in enumerate(record_turns(record))]
            source, part, role, text = (list(c) for c in zip(*rows)) if rows else ([], [], [], [])
            source = pa.array(source, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"].take(source), batch["turn"].take(source), pa.array(part, pa.int32()),
                 pa.array(role, pa.string()), pa.array(text, pa.string())], ["conv_id", "turn", "part", "role", "text"])

    kinds = {c: records.schema[c].dataType.simpleString() for c in ("conv_id", "turn")}
    return records.select("conv_id", "turn", "record").mapInArrow(
        convert, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, part int, role string, text string")


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_turns(turns: DataFrame) -> DataFrame:
    """Add ``formatted``, the turn in the template, and ``loss_from`` and ``loss_to``.

    The formatted turns of a conversation, in order, make up its training text.  The loss mask
    covers the characters (code points) from ``loss_from`` up to ``loss_to`` of a turn: an
    assistant's text, and nothing of other turns.
    """
    head = F.concat(F.lit("<|"), escape(F.col("role")), F.lit("|>"))
    body = escape(F.col("text"))
    begin = F.length(head)
    end = F.when(F.col("role") == "assistant", begin + F.length(body)).otherwise(begin)
    return turns.filter("role IS NOT NULL").select(
        "conv_id", "turn", "part", F.concat(head, body, F.lit(END)).alias("formatted"),
        begin.alias("loss_from"), end.alias("loss_to"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest what they hold, one row for each ``conv_id``.

    ``turns_sha256`` covers role, newline, text, newline of every turn; ``loss_sha256`` the text under
    the loss mask.  A task streams through its conversations in order and keeps only digests
    and counts of the present one, so a conversation can have any number of turns.  Turns of the same
    number are ordered by what they say.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        current: list | None = None
        kind = None

        def finished(rows: list[list]) -> pa.RecordBatch:
            done = [[i, n, turns.hexdigest(), chars, loss.hexdigest(), size] for i, n, turns, chars, loss, size in rows]
            types = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)

        for batch in batches:
            kind, done = batch["conv_id"].type, []
            for i, text, a, b in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss_from", "loss_to"))):
                if current is None or current[0] != i:
                    if current is not None:
                        done.append(current)
                    current = [i, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, said = map(unescape, _TURN.fullmatch(text).groups())
                learned = unescape(text[a:b])
                current[1] += 1
                current[2].update(f"{role}\n{said}\n".encode())
                current[3] += len(learned)
                current[4].update(learned.encode())
                current[5] += len(text)
            if done:
                yield finished(done)
        if current is not None:
            yield finished([current])

    order = ["conv_id", "turn", "part", "formatted"]
    kind = formatted.schema["conv_id"].dataType.simpleString()
    ordered = formatted.repartition("conv_id").sortWithinPartitions(*order)
    return ordered.select("conv_id", "formatted", "loss_from", "loss_to").mapInArrow(
        digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                "formatted_chars long")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``) and read the result back.

    Null roles and texts count as empty.
    """
    record = F.to_json(F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))
    return read_back(format_turns(canonical_turns(conversations.select("conv_id", "turn", record.alias("record")))))
