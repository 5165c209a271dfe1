"""Chat records of many layouts as canonical turns, and turns as training text.

A record's layout is known by a fingerprint: the hash of its nested field paths.
The fingerprint selects a declarative mapping that says where the turns are.
Further layouts need one more entry in ``LAYOUTS`` and no code.

The training text marks every turn with control strings. The same strings inside
a text are escaped, so a text can't end its own turn, and reading back gives the
original. The spans to learn from cover the assistant's texts alone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant"}


@dataclass(frozen=True)
class Fields:
    """A record whose fields are turns: pairs of role and field name."""

    turns: tuple[tuple[str, str], ...]

    def paths(self) -> str:
        return f"OBJECT<{', '.join(sorted(name for _, name in self.turns))}>"

    def read(self, record: Column) -> Column:
        texts = [(role, F.try_variant_get(record, f"$.{name}", "string")) for role, name in self.turns]
        return F.array(*(F.struct(F.lit(role).alias("role"), text.alias("text")) for role, text in texts))


@dataclass(frozen=True)
class Messages:
    """A record with a list of turns, or, without ``items``, one that is a turn itself."""

    items: str | None
    role: str
    text: str

    def paths(self) -> str:
        turn = f"OBJECT<{', '.join(sorted((self.role, self.text)))}>"
        return f"OBJECT<{self.items}: ARRAY<{turn}>>" if self.items else turn

    def read(self, record: Column) -> Column:
        kind = f"struct<{self.role}:string,{self.text}:string>"
        turns = F.try_variant_get(record, f"$.{self.items}", f"array<{kind}>") if self.items else F.array(F.try_variant_get(record, "$", kind))
        return F.transform(turns, lambda t: F.struct(t[self.role].alias("role"), t[self.text].alias("text")))


LAYOUTS = (
    Messages(None, "role", "text"),
    Messages("messages", "role", "content"),
    Messages("conversations", "from", "value"),
    Fields((("user", "prompt"), ("assistant", "completion"))),
    Fields((("user", "prompt"), ("assistant", "response"))),
    Fields((("user", "question"), ("assistant", "answer"))),
    Fields((("user", "instruction"), ("assistant", "output"))),
    Fields((("system", "instruction"), ("user", "input"), ("assistant", "output"))),
)


def fingerprint(record: Column) -> Column:
    """Hash of a variant's nested field paths; the types of plain values don't count."""
    return F.sha2(F.regexp_replace(F.schema_of_variant(record), r": (?!ARRAY|OBJECT)\w+(\(\d+,\s*\d+\))?", ""), 256)


def canonical_turns(records: DataFrame, layouts=LAYOUTS) -> DataFrame:
    """``conv_id, turn, part, role, text`` of the turns in ``conv_id, turn, record`` (a variant).

    ``part`` numbers the turns of one record. Null roles and texts are empty.
    A record that is null or of an unknown layout gives one row with a null
    ``part``, so that nothing is lost unnoticed.
    """
    turns = F.lit(None).cast("array<struct<role:string,text:string>>")
    found = F.col("fingerprint")
    for layout in layouts:
        key = hashlib.sha256(layout.paths().encode()).hexdigest()
        turns = F.when(found == key, layout.read(F.col("record"))).otherwise(turns)
    rows = records.select("conv_id", "turn", "record", fingerprint(F.col("record")).alias("fingerprint"))
    rows = rows.select("conv_id", "turn", F.posexplode_outer(turns).alias("part", "t"))
    role = F.coalesce("t.role", F.lit(""))
    for name, canonical in ROLE_NAMES.items():
        role = F.when(role == name, canonical).otherwise(role)
    return rows.select("conv_id", "turn", "part", role.alias("role"), F.coalesce("t.text", F.lit("")).alias("text"))


def escaped(text: Column) -> Column:
    """No control string can begin in the result: each ``<|`` is followed by one more bar."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def format_turns(turns: DataFrame) -> DataFrame:
    """Add ``formatted``, a turn's part of the training text, and the span to learn from.

    The conversation's text is the parts in the order of ``turn, part``.
    ``loss_start`` and ``loss_length`` count characters within the part and
    are null where nothing is to be learnt. Line breaks in a role are written ``\\n``.
    """
    role = escaped(F.replace(F.replace(F.col("role"), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))
    head = F.concat(F.lit(TURN_START), role, F.lit("\n"))
    learnt = F.col("role") == "assistant"
    return turns.where("part IS NOT NULL").withColumns(
        {
            "formatted": F.concat(head, escaped(F.col("text")), F.lit(TURN_END + "\n")),
            "loss_start": F.when(learnt, F.char_length(head)),
            "loss_length": F.when(learnt, F.char_length(escaped(F.col("text")))),
        }
    )


def _plain(text: str) -> str:
    return text.replace("<||", "<|")


def parse_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    if not (formatted.startswith(TURN_START) and formatted.endswith(TURN_END + "\n")):
        raise ValueError(f"not a turn: {formatted[:80]!r}")
    role, _, text = formatted[len(TURN_START) : -len(TURN_END) - 1].partition("\n")
    role = re.sub(r"\\([\\n])", lambda m: "\n" if m[1] == "n" else "\\", _plain(role))
    return role, _plain(text)


CONVERSATIONS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def read_conversations(formatted: DataFrame) -> DataFrame:
    """One row per conversation with digests of what its training text says, read back from it.

    Turns stream through in order, so a conversation of any length needs no
    more memory than one batch.
    """
    columns = CONVERSATIONS.replace(" long", "").replace(" string", "").split(", ")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, turns, loss, counts = None, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]

        def done() -> tuple:
            return current[0], counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]

        for batch in batches:
            out = []
            for conv, part, start, length in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_length"))):
                if current != (conv,):
                    if current:
                        out.append(done())
                    current, turns, loss, counts = (conv,), hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                role, text = parse_turn(part)
                turns.update(f"{role}\n{text}\n".encode())
                counts[0] += 1
                counts[2] += len(part)
                if start is not None:
                    learnt = _plain(part[start : start + length])
                    loss.update(learnt.encode())
                    counts[1] += len(learnt)
            yield _batch(out, columns)
        if current:
            yield _batch([done()], columns)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "part", "role", "text")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_length").mapInArrow(read, CONVERSATIONS)


def _batch(rows: list[tuple], columns: list[str]) -> pa.RecordBatch:
    values = zip(*rows) if rows else [[]] * len(columns)
    kinds = [pa.string() if c.endswith("sha256") else pa.int64() for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], names=columns)


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations stored as ``conv_id, turn, role, text`` and read them back."""
    records = rows.select("conv_id", "turn", F.to_variant_object(F.struct("role", "text")).alias("record"))
    return read_conversations(format_turns(canonical_turns(records)))
