"""Chat formatting: any known conversation layout to marked turns with a loss mask.

Layouts are told apart by the fingerprint of their nested field paths. Each
fingerprint selects a declared mapping to canonical turns (role and text), so a
new layout is one more entry in ``LAYOUTS``. Everything is a column expression.

Turns are written as ``<|im_start|>role``, a new line, the text, ``<|im_end|>``
and a new line. A text's own ``<|`` gets a backslash between its two
characters, and one more where backslashes already stand there, so no text can
open or close a turn and every text can be read back unchanged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>"
TURN = "struct<role:string,text:string>"


@dataclass(frozen=True)
class Layout:
    """Field paths below the id column, and the SQL expression of their turns (``None``: one turn a row)."""

    paths: tuple[str, ...]
    turns: str | None


def _exchange(asked: str, answered: str) -> str:
    return f"array(named_struct('role', 'user', 'text', {asked}), named_struct('role', 'assistant', 'text', {answered}))"


LAYOUTS = (
    Layout(("turn", "role", "text"), None),
    Layout(("messages[].role", "messages[].content"), "transform(messages, m -> struct(m.role, m.content))"),
    Layout(("conversations[].from", "conversations[].value"), "transform(conversations, m -> struct(m.from, m.value))"),
    Layout(("instruction", "input", "output"), _exchange("concat_ws('\n\n', instruction, nullif(input, ''))", "output")),
    Layout(("instruction", "output"), _exchange("instruction", "output")),
    Layout(("prompt", "completion"), _exchange("prompt", "completion")),
    Layout(("prompt", "response"), _exchange("prompt", "response")),
)
#: Other names of the standard roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(kind: T.DataType, at: str = "") -> list[str]:
    """The paths of all leaves of a schema; ``[]`` stands for an array's elements."""
    if isinstance(kind, T.StructType):
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{at}.{f.name}" if at else f.name)]
    return field_paths(kind.elementType, f"{at}[]") if isinstance(kind, T.ArrayType) else [at]


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def layouts_of(schema: T.StructType) -> list[Layout]:
    """The declared layouts whose fingerprints the schema's fields have, in their order; further fields do no harm."""
    known = {fingerprint(x.paths): x for x in LAYOUTS}
    paths = set(field_paths(schema))
    found = [known.get(fingerprint(paths.intersection(layout.paths))) for layout in LAYOUTS]
    if not any(found):
        raise ValueError(f"no known conversation layout has the fields {sorted(paths)}")
    return list(dict.fromkeys(filter(None, found)))


def _row_turns(layouts: list[Layout], schema: T.StructType) -> Column:
    """Turns by the first layout whose fields a row all fills, or else by the first of which it fills any."""

    def filled(layout: Layout) -> list[Column]:
        names = dict.fromkeys(p.partition("[")[0].partition(".")[0] for p in layout.paths)
        return [F.size(n) > 0 if isinstance(schema[n].dataType, T.ArrayType) else F.col(n).isNotNull() for n in names]

    def first(joined) -> list[Column]:
        return [F.when(reduce(joined, filled(x)), F.expr(x.turns).cast(f"array<{TURN}>")) for x in layouts]

    return F.coalesce(*first(and_), *first(or_), F.array().cast(f"array<{TURN}>"))


def canonical_turns(conversations: DataFrame, id_col: str) -> DataFrame:
    """(id, turns): each conversation's turns in order.

    In a table that mixes layouts, the fields that a row fills decide for that
    row. One with a turn a row can't be mixed with others.
    """
    layouts = layouts_of(conversations.schema)
    if layouts[0].turns is None:
        rows = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
        grouped = conversations.groupBy(F.col(id_col).alias("id")).agg(rows.alias("rows"))
        return grouped.select("id", F.transform("rows", lambda r: F.struct(r["role"], r["text"])).cast(f"array<{TURN}>").alias("turns"))
    names = F.create_map(*(F.lit(x) for pair in ROLE_NAMES.items() for x in pair))
    turns = _row_turns(layouts, conversations.schema)
    return conversations.select(
        F.col(id_col).alias("id"),
        F.transform(turns, lambda t: F.struct(F.coalesce(names[t["role"]], t["role"]).alias("role"), t["text"].alias("text"))).alias("turns"),
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    r"""A role on one line: backslash as ``\s``, new line as ``\n``."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n")))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\"))


def format_chats(conversations: DataFrame, id_col: str) -> DataFrame:
    """One row per conversation: the id, ``text`` and ``pieces``.

    ``text`` is the formatted conversation. ``pieces`` is the same text cut into
    (text, loss): ``loss`` is true for the texts of assistant turns, without
    their marks. Turns are ordered by ``turn``, then role and text; rows without
    a turn come first. Null roles and texts count as empty, repeated rows are
    repeated turns, and a conversation without turns has an empty text.
    """
    turns = canonical_turns(conversations, id_col)

    def pieces(turn: Column) -> Column:
        role = F.coalesce(turn["role"], F.lit(""))
        parts = (
            (F.concat(F.lit(START), escape_role(role), F.lit("\n")), F.lit(False)),
            (escape(F.coalesce(turn["text"], F.lit(""))), role == "assistant"),
            (F.lit(END + "\n"), F.lit(False)),
        )
        return F.array(*(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts))

    cut = turns.select(F.col("id").alias(id_col), F.flatten(F.transform("turns", pieces)).alias("pieces"))
    return cut.select(id_col, F.array_join("pieces.text", "").alias("text"), "pieces")


def parse_chat(text: Column | str) -> Column:
    """The turns (role, text) of a formatted conversation."""

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        rest = F.length(part) - F.length(role) - 1
        body = F.substring(part, F.length(role) + 2, rest - len(END) - 1)
        return F.struct(unescape_role(role).alias("role"), unescape(body).alias("text"))

    parts = F.split(text, r"<\|im_start\|>")
    return F.transform(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def chat_digests(conversations: DataFrame, id_col: str) -> DataFrame:
    """Format all conversations and summarise what can be read back from the result.

    Columns: the id, ``n_turns``, ``turns_sha256`` (role, new line, text, new line
    of each turn), ``loss_chars`` and ``loss_sha256`` (all text under the loss
    mask) and ``formatted_chars``.
    """
    read = format_chats(conversations, id_col).select(
        id_col,
        parse_chat(F.col("text")).alias("turns"),
        F.array_join(F.transform(F.filter("pieces", lambda p: p["loss"]), lambda p: unescape(p["text"])), "").alias("learned"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        id_col,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.encode(lines, "UTF-8"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.encode("learned", "UTF-8"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
