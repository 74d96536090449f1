"""Chat records of many layouts as training text with a loss mask.

Data sets name the parts of a conversation differently. The nested field paths that
a record has are hashed, and the hash selects one of the declared ``LAYOUTS``, which
says where the turns are. The turns are then written with ``START`` and ``END`` marks.
Marks and other control strings inside texts get a backslash after their first
character, so that no text can pose as a turn, and lose it again when read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "<|im_start|>"
END = "<|im_end|>"
# Strings that tokenizers or chat templates treat as control tokens. Each starts with
# one of "<" and "[", ends with one of ">" and "]", and has none of them between.
CONTROLS = [START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<SYS>", "</SYS>"]
LEARNED_ROLE = "assistant"

_BODIES = "|".join(re.escape(c[1:]) for c in CONTROLS)
_PLAIN = rf"([<\[])(\\*)({_BODIES})"
_ESCAPED = re.compile(rf"([<\[])\\(\\*)({_BODIES})")


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    Either ``turns`` names a list whose items have the fields ``role`` and ``text``,
    or ``parts`` lists turns as a role and the fields that make up its text, joined by
    an empty line. Without both, the record is one turn. ``names`` gives the usual names
    of a layout's own roles.
    """

    turns: str | None = None
    role: str | None = None
    text: str | None = None
    parts: Sequence[tuple[str, tuple[str, ...]]] = ()
    names: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> list[str]:
        if self.parts:
            return [name for _, fields in self.parts for name in fields]
        inside = f"{self.turns}[0]." if self.turns else ""
        return [inside + self.role, inside + self.text]


LAYOUTS = [
    Layout(role="role", text="text"),
    Layout(turns="messages", role="role", text="content"),
    Layout(turns="conversations", role="from", text="value", names={"human": "user", "gpt": "assistant"}),
    Layout(parts=[("user", ("prompt",)), ("assistant", ("completion",))]),
    Layout(parts=[("user", ("prompt",)), ("assistant", ("response",))]),
    Layout(parts=[("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",))]),
    Layout(parts=[("user", ("instruction",)), ("assistant", ("output",))]),
    Layout(parts=[("user", ("instruction", "input")), ("assistant", ("output",))]),
    Layout(parts=[("user", ("question",)), ("assistant", ("answer",))]),
]


def _get(record: Column, path: str, kind: str) -> Column:
    return F.try_variant_get(record, f"$.{path}", kind)


def fingerprint(record: Column) -> Column:
    """Hash of the nested field paths of a VARIANT record that any layout uses; other fields don't matter."""
    known = sorted({path for layout in LAYOUTS for path in layout.paths()})
    present = [F.when(_get(record, path, "variant").isNotNull(), F.lit(path)) for path in known]
    return F.sha2(F.concat_ws(" ", *present), 256)


def canonical_turns(record: Column, print_: Column) -> Column:
    """The turns of a VARIANT record with that fingerprint, as an array of ``role`` and ``text``.

    Null where no layout has exactly the record's field paths. Roles and texts that are
    null or missing are empty.
    """
    found = F.when(F.lit(False), None)
    for layout in LAYOUTS:
        expected = hashlib.sha256(" ".join(sorted(layout.paths())).encode()).hexdigest()
        found = found.when(print_ == expected, _turns(record, layout))
    return found


def _turns(record: Column, layout: Layout) -> Column:
    def turn(item: Column) -> Column:
        role = _get(item, layout.role, "string")
        usual = [F.when(role == own, F.lit(name)) for own, name in layout.names.items()]
        return _turn(F.coalesce(*usual, role, F.lit("")), F.coalesce(_get(item, layout.text, "string"), F.lit("")))

    def said(fields: Sequence[str]) -> Column:
        return F.concat_ws("\n\n", *[F.nullif(_get(record, name, "string"), F.lit("")) for name in fields])

    if layout.parts:
        return F.array(*[_turn(F.lit(role), said(fields)) for role, fields in layout.parts])
    if layout.turns is None:
        return F.array(turn(record))
    return F.transform(_get(record, layout.turns, "array<variant>"), turn)


def _turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def escape(text: Column) -> Column:
    """``text`` with a backslash inside every control string, and one more where some are there."""
    return F.regexp_replace(text, F.lit(_PLAIN), F.lit(r"$1\\$2$3"))


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return _ESCAPED.sub(r"\1\2\3", text) if "\\" in text else text


def format_turns(records: DataFrame, record: str = "record") -> DataFrame:
    """One row per turn of every record, written for training.

    ``record`` is a VARIANT column; all others are kept. Adds ``place`` (of the turn in
    its record), ``formatted``, ``loss_start`` and ``loss_length``: the code points of
    ``formatted`` to learn from, which are the text of an assistant's turn and nothing
    of other turns. The formatted turns of a conversation, end to end, are its text.
    Line feeds in a role become spaces. A record without turns or of no known layout
    gives one row with these four columns null.
    """
    others = [c for c in records.columns if c != record]
    known = records.withColumn("_print", fingerprint(F.col(record)))
    known = known.withColumn("_turns", canonical_turns(F.col(record), F.col("_print")))
    turns = known.select(*others, F.posexplode_outer("_turns").alias("place", "_turn"))
    head = F.concat(F.lit(START), escape(F.translate("_turn.role", "\n", " ")), F.lit("\n"))
    learned = F.col("_turn.role") == LEARNED_ROLE
    return (
        turns.withColumn("_head", head)
        .withColumn("_text", escape(F.col("_turn.text")))
        .select(
            *others,
            "place",
            F.concat("_head", "_text", F.lit(END + "\n")).alias("formatted"),
            F.length("_head").alias("loss_start"),
            F.when(learned, F.length("_text")).when(F.col("_turn").isNotNull(), 0).alias("loss_length"),
        )
    )


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts in formatted text."""
    turns = []
    for piece in formatted.split(END + "\n")[:-1]:
        role, _, text = piece.removeprefix(START).partition("\n")
        turns.append((unescape(role), unescape(text)))
    return turns


def digest_conversations(formatted: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """What can be read back from the formatted turns of each conversation.

    Equal digests of source and output prove that formatting lost nothing. Returns
    ``key``, ``n_turns``, ``turns_sha256`` (of role, line feed, text and line feed of
    every turn), ``loss_chars`` and ``loss_sha256`` (of all text to learn from) and
    ``formatted_chars``. Turns follow ``order``, equal ones their text. Rows without
    ``key`` are one conversation. Conversations stream through sorted partitions, so
    even a huge one needs no memory for more than a batch of its turns.
    """
    rows = formatted.where("formatted is not null").select(
        F.col(key).alias("_key"), *order, "formatted", "loss_start", "loss_length"
    )
    rows = rows.repartition("_key").sortWithinPartitions("_key", *order, "formatted")
    kind = dict(rows.dtypes)["_key"]
    return (
        rows.select("_key", "formatted", "loss_start", "loss_length")
        .mapInArrow(
            _digests,
            f"{key} {kind}, n_turns long, turns_sha256 string, loss_chars long, "
            "loss_sha256 string, formatted_chars long",
        )
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["key", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    open_key, sums = None, None
    for batch in batches:
        done = []
        for key, text, start, length in zip(*(c.to_pylist() for c in batch.columns)):
            if sums is None or key != open_key:
                if sums is not None:
                    done.append(_finished(open_key, sums))
                open_key, sums = key, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            turns = read_turns(text)
            learned = unescape(text[start : start + length])
            sums[0] += len(turns)
            sums[1].update("".join(f"{role}\n{said}\n" for role, said in turns).encode())
            sums[2] += len(learned)
            sums[3].update(learned.encode())
            sums[4] += len(text)
        if done:
            yield _table(done, names, batch.schema.field(0).type)
    if sums is not None:
        yield _table([_finished(open_key, sums)], names, batch.schema.field(0).type)


def _finished(key, sums: list) -> tuple:
    turns, all_text, chars, learned, formatted = sums
    return key, turns, all_text.hexdigest(), chars, learned.hexdigest(), formatted


def _table(rows: list[tuple], names: list[str], key_type: pa.DataType) -> pa.RecordBatch:
    types = [key_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
