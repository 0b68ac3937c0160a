"""Bring conversations of different layouts into one form and format them for training.

A record's layout is told by a fingerprint: a hash of the nested field paths
that hold a value.  Each known fingerprint selects a declarative mapping from
its fields to turns of (role, text).

The template marks every turn as ``<|role|>ROLE<|text|>TEXT<|end|>``.  A control
string inside a role or a text gets a backslash after its first character, and
one that already has backslashes there gets one more, so formatting can be
undone exactly and no text can open or close a turn.

Defined cases: null roles and texts count as empty; an empty list of messages
gives an empty text; a record of an unknown layout gives null.  Rows of turns
are ordered by turn, then role and text, and repeated rows stay.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
# Strings that trainers and chat models read as markup.
CONTROL = r"\|\w+\|>|/?s>|/?INST\]"


@dataclass(frozen=True)
class Layout:
    """A record layout: single fields that are turns by themselves, or a list of messages.

    ``turns`` has (role, field) in order; fields in ``optional`` may be missing.
    ``messages`` is (list field, role field, text field), and ``roles`` renames its roles.
    """

    turns: tuple[tuple[str, str], ...] = ()
    optional: frozenset[str] = frozenset()
    messages: tuple[str, str, str] | None = None
    roles: Mapping[str, str] = field(default_factory=dict)

    def path_sets(self) -> list[list[str]]:
        """Every set of field paths that a record of this layout can show."""
        if self.messages:
            many, role, text = self.messages
            return [sorted([f"{many}[].{role}", f"{many}[].{text}"])]
        fixed = [f for _, f in self.turns if f not in self.optional]
        free = sorted(self.optional)
        return [sorted([*fixed, *some]) for n in range(len(free) + 1) for some in combinations(free, n)]

    def canonical(self, record: Column) -> Column:
        """The record's turns."""
        if self.messages:
            many, role, text = self.messages
            return F.transform(record[many], lambda m: turn(self._renamed(m[role]), m[text]))
        present = {f.split(".")[0] for _, f in self.turns}
        turns = [F.when(_at(record, f).isNotNull(), turn(F.lit(role), _at(record, f))) for role, f in self.turns]
        return F.array_compact(F.array(*turns)) if present else F.array()

    def _renamed(self, role: Column) -> Column:
        for old, new in self.roles.items():
            role = F.when(role == old, new).otherwise(role)
        return role


LAYOUTS = (
    Layout(messages=("messages", "role", "content")),
    Layout(messages=("conversations", "from", "value"), roles={"human": "user", "gpt": "assistant"}),
    Layout(turns=(("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")), optional=frozenset({"system", "input"})),
    Layout(turns=(("system", "system"), ("user", "prompt"), ("assistant", "completion")), optional=frozenset({"system"})),
    Layout(turns=(("system", "system"), ("user", "prompt"), ("assistant", "response")), optional=frozenset({"system"})),
)


def turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _at(record: Column, path: str) -> Column:
    for name in path.split("."):
        record = record[name]
    return record


def field_paths(kind: DataType, record: Column, prefix: str = "") -> list[tuple[str, Column]]:
    """Each nested field path of a record type, with the column that is null where the path holds nothing."""
    found = []
    for f in kind.fields:
        path, value = prefix + f.name, record[f.name]
        if isinstance(f.dataType, StructType):
            found += field_paths(f.dataType, value, f"{path}.")
        elif isinstance(f.dataType, ArrayType) and isinstance(f.dataType.elementType, StructType):
            found += [(f"{path}[].{inner.name}", value) for inner in f.dataType.elementType.fields]
        else:
            found.append((path, value))
    return found


def fingerprint(kind: StructType, record: Column) -> Column:
    """Hash of the field paths that hold a value."""
    paths = sorted(field_paths(kind, record), key=lambda p: p[0])
    return F.xxhash64(F.concat_ws("\n", *[F.when(value.isNotNull(), path) for path, value in paths]))


def canonical_turns(records: DataFrame, record: str, layouts: Sequence[Layout] = LAYOUTS) -> Column:
    """Turns (role, text) of the struct column ``record``, by the layout that its fingerprint selects."""
    kind = records.schema[record].dataType
    known = {path for path, _ in field_paths(kind, F.col(record))}
    mark, turns = fingerprint(kind, F.col(record)), F.lit(None)
    for layout in layouts:
        for paths in layout.path_sets():
            if set(paths) <= known:
                usable = Layout(tuple(t for t in layout.turns if t[1] in known), layout.optional, layout.messages, layout.roles)
                turns = F.when(mark == F.xxhash64(F.lit("\n".join(paths))), usable.canonical(F.col(record))).otherwise(turns)
    return turns


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*(?:{CONTROL}))", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*(?:{CONTROL}))", "$1$2")


def formatted_parts(turns: Column, learn: str = "assistant") -> Column:
    """The formatted text in parts (text, in_loss); the loss mask covers the texts of the role ``learn``."""

    def parts(t: Column) -> Column:
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("in_loss"))
        head = F.concat(F.lit(ROLE), escape(t.role), F.lit(TEXT))
        return F.array(part(head, F.lit(False)), part(escape(t.text), t.role == learn), part(F.lit(END), F.lit(False)))

    return F.flatten(F.transform(turns, parts))


def joined(parts: Column) -> Column:
    return F.array_join(F.transform(parts, lambda p: p.text), "")


def read_turns(formatted: Column) -> Column:
    """Turns (role, text) read back from a formatted text."""
    pieces = F.filter(F.split(formatted, r"<\|end\|>"), lambda p: p != "")

    def back(piece: Column) -> Column:
        sides = F.split(piece, r"<\|text\|>")
        return turn(unescape(F.substr(sides[0], F.lit(len(ROLE) + 1))), unescape(sides[1]))

    return F.transform(pieces, back)


def format_conversations(rows: DataFrame) -> DataFrame:
    """One formatted conversation (``conv_id``, ``parts``, ``formatted``) from rows of ``conv_id``, ``turn``, ``role``, ``text``."""
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    messages = F.transform(ordered, lambda m: F.struct(m.role.alias("role"), m.text.alias("content")))
    records = rows.groupBy("conv_id").agg(F.struct(messages.alias("messages")).alias("record"))
    parts = records.select("conv_id", formatted_parts(canonical_turns(records, "record")).alias("parts"))
    return parts.withColumn("formatted", joined(F.col("parts")))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations and sum up what can be read back: turns, text under the loss mask, length."""
    done = format_conversations(rows).withColumn("turns", read_turns(F.col("formatted")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("parts", lambda p: p.in_loss), lambda p: unescape(p.text)), "")
    return done.withColumn("loss", loss).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
