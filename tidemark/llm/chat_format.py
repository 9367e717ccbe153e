"""Render conversations with any chat template, and find out where each turn went.

The template is a black box: a function from turns to text.  Rendering a
conversation turn by turn shows what each turn adds, so its place is known
without knowing the template.  Some templates change earlier text when a turn
follows; those are found too, because an output then no longer begins with the
one before it.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import prepare

Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

START, END = "<|im_start|>", "<|im_end|>"
LEARNT_ROLES = ("assistant",)


def escape(text: str) -> str:
    """Break up control strings: each ``<|`` gets a backslash in the middle, as do those that have some."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def marked_turns(turns: Sequence[Turn]) -> str:
    """The default template: a start mark, the role, a line break, the text and an end mark for each turn."""
    return "".join(f"{START}{_escape_role(role)}\n{escape(text)}{END}\n" for role, text in turns)


def _escape_role(role: str) -> str:
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def read_turns(formatted: str) -> list[Turn]:
    """Read the turns back from what ``marked_turns`` made."""
    found = re.findall(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", formatted, re.DOTALL)
    return [(unescape(role).replace("%0A", "\n").replace("%25", "%"), unescape(text)) for role, text in found]


@dataclass
class Placed:
    """Where a turn lies in the output: all it added, and its text without marks."""

    start: int
    end: int
    text_start: int
    text_end: int


def place_turns(template: Template, turns: Sequence[Turn], roles: Sequence[str] | None = None) -> tuple[str, list[Placed | None], bool]:
    """Render ``turns`` and place each turn in the output.

    Returns the output, a place for each turn, and whether the template rewrites
    earlier turns.  A turn has no place if what it added was rewritten later, or
    if its output changed the one before.  With ``roles``, only turns of these
    get the bounds of their text; the others' are where the turn begins.

    The marks around a text are what two one-letter texts in its stead have in
    common.
    """
    before, places, rewrites = template([]), [], False
    for i, (role, _) in enumerate(turns):
        output = template(turns[: i + 1])
        if not output.startswith(before):
            rewrites = True
            kept = len(os.path.commonprefix((before, output)))
            places = [p if p and p.end <= kept else None for p in places]
            places.append(None)
        else:
            start, place = len(before), Placed(len(before), len(output), len(before), len(before))
            if roles is None or role in roles:
                probes = [template([*turns[:i], (role, letter)]) for letter in "ab"]
                head = len(os.path.commonprefix(probes))
                tail = len(probes[0]) - head - 1
                if head >= start and output[:head] == probes[0][:head] and output[len(output) - tail :] == probes[0][head + 1 :]:
                    place = Placed(start, len(output), head, len(output) - tail)
            places.append(place)
        before = output
    return before, places, rewrites


def format_conversations(turns: DataFrame, template: Template = marked_turns, roles: Sequence[str] = LEARNT_ROLES) -> DataFrame:
    """Render every conversation of ``turns`` (conv_id, turn, role, text) as one text.

    Returns conv_id, formatted, learnt (the character ranges start, end of the
    texts of ``roles``, for the loss mask) and rewrites_history.  Turns that the
    template moved or changed later are not in learnt.

    Rows are in the order of turn, then role and text, nulls first; repeated rows
    stay.  A null role or text counts as empty.  A null conv_id is a conversation
    of its own.
    """
    prepare(turns.sparkSession)
    rows = turns.groupBy(F.col("conv_id").cast("long")).agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    rows = rows.toDF("conv_id", "turns")

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            texts, learnt, changed = [], [], []
            for row in batch.column("turns"):
                own = [(x["role"] or "", x["text"] or "") for x in row.as_py()]
                text, places, rewrites = place_turns(template, own, roles)
                texts.append(text)
                learnt.append([{"start": p.text_start, "end": p.text_end} for (role, _), p in zip(own, places, strict=True) if p and role in roles])
                changed.append(rewrites)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(texts, pa.string()), pa.array(learnt, span), pa.array(changed, pa.bool_())],
                ["conv_id", "formatted", "learnt", "rewrites_history"],
            )

    return rows.mapInArrow(rendered, "conv_id long, formatted string, learnt array<struct<start: long, end: long>>, rewrites_history boolean")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations by the default template and digest what the output says.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text, line break
    for each turn), loss_chars and loss_sha256 (of the learnt texts, unescaped and
    joined) and formatted_chars, all read back from the formatted text.
    """

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {name: [] for name in ("n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")}
            for text, learnt in zip(batch.column("formatted").to_pylist(), batch.column("learnt").to_pylist(), strict=True):
                found = read_turns(text)
                loss = "".join(unescape(text[x["start"] : x["end"]]) for x in learnt)
                out["n_turns"].append(len(found))
                out["turns_sha256"].append(_sha256("".join(f"{role}\n{said}\n" for role, said in found)))
                out["loss_chars"].append(len(loss))
                out["loss_sha256"].append(_sha256(loss))
                out["formatted_chars"].append(len(text))
            yield pa.RecordBatch.from_pydict({"conv_id": batch.column("conv_id"), **out})

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return format_conversations(turns).select("conv_id", "formatted", "learnt").mapInArrow(digested, schema)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
