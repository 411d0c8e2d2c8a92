"""Conversations as training text: typed content parts between turn markers.

One row per turn goes in, one per turn comes out; a conversation's text is that
of its turns in order. A turn is written as

    <|im_start|>role
    content<|im_end|>
    (line feed)

and its content is flattened from parts by a visitor: text stays, an image, a
recording or a document becomes a placeholder in its place and is recorded with
its reference and the number of tokens that a model expands it to.

Control strings start with ``<|``. Where text holds ``<``, any number of
backslashes and ``|``, one more backslash is put in, so that nothing in it can be
taken for a control string and the original can be restored.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNT_ROLE = "assistant"

#: Tokens that attachments expand to: one for each square of this many pixels, each
#: second of sound, and each page of a document.
PATCH_PIXELS, TOKENS_PER_SECOND, TOKENS_PER_PAGE = 28, 25, 512

PARTS = "array<struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>>"
ATTACHMENTS = "array<struct<kind:string,ref:string,position:long,tokens:long>>"


def escaped(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _role_line(role: str | None) -> str:
    """A role on one line: backslashes and line feeds in it are written as two characters."""
    return escaped((role or "").replace("\\", "\\\\").replace("\n", "\\n"))


def _role_of(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(line))


class Flattener:
    """Visits the parts of one turn in order; ``text`` and ``attachments`` are the result."""

    def __init__(self, position: int = 0):
        self.pieces: list[str] = []
        self.position = position
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['kind'] or 'text'}", self.visit_other)(part)

    def visit_text(self, part: dict) -> None:
        self._add(escaped(part["text"] or ""))

    def visit_image(self, part: dict) -> None:
        across, down = (math.ceil((part[side] or 1) / PATCH_PIXELS) for side in ("width", "height"))
        self._attach(part, across * down)

    def visit_audio(self, part: dict) -> None:
        self._attach(part, math.ceil((part["seconds"] or 0) * TOKENS_PER_SECOND))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part["pages"] or 1) * TOKENS_PER_PAGE)

    def visit_other(self, part: dict) -> None:
        raise ValueError(f"unknown kind of content part: {part['kind']}")

    def _attach(self, part: dict, tokens: int) -> None:
        self.attachments.append({"kind": part["kind"], "ref": part["ref"], "position": self.position, "tokens": tokens})
        self._add(f"<|{part['kind']}|>")

    def _add(self, text: str) -> None:
        self.pieces.append(text)
        self.position += len(text)

    @property
    def text(self) -> str:
        return "".join(self.pieces)


OUT = pa.schema({
    "formatted": pa.string(), "learnt_from": pa.int64(), "learnt_to": pa.int64(),
    "attachments": pa.list_(pa.struct([("kind", pa.string()), ("ref", pa.string()),
                                       ("position", pa.int64()), ("tokens", pa.int64())]))})


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for role, parts in zip(*(batch.column(k).to_pylist() for k in (2, 3))):
            head = f"{START}{_role_line(role)}\n"
            content = Flattener(len(head))
            for part in parts or ():
                content.visit(part)
            learnt = (len(head), len(head) + len(content.text)) if role == LEARNT_ROLE else (0, 0)
            rows.append((f"{head}{content.text}{END}\n", *learnt, content.attachments))
        columns = zip(*rows) if rows else [()] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), *(pa.array(c, t) for c, t in zip(columns, OUT.types))],
            ["conv_id", "turn", *OUT.names])


def format_turns(turns: DataFrame) -> DataFrame:
    """Each row of ``turns`` as training text.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and either ``parts``, of type
    ``PARTS``, or ``text``, which then is the only part. Added to ``conv_id`` and
    ``turn`` come ``formatted``, the characters ``learnt_from`` to ``learnt_to`` of
    it on which a model is trained (the assistant's content; 0 and 0 for others) and
    ``attachments`` with their ``position`` in ``formatted``. A null text or list of
    parts is an empty turn and a null role an empty one. Turns are formatted one by
    one, so a conversation of any length is spread over tasks.
    """
    if "parts" in turns.columns:
        parts = F.col("parts").cast(PARTS)
    else:
        fields = [F.lit("text").alias("kind"), F.col("text").alias("text"),
                  *(F.lit(None).alias(x) for x in ("ref", "width", "height", "seconds", "pages"))]
        parts = F.array(F.struct(*fields)).cast(PARTS)
    kinds = [f"{c} {turns.schema[c].dataType.simpleString()}" for c in ("conv_id", "turn")]
    return turns.select("conv_id", "turn", "role", parts.alias("parts")).mapInArrow(
        _format, f"{', '.join(kinds)}, formatted string, learnt_from long, learnt_to long, attachments {ATTACHMENTS}")


class _Digest:
    """What is read back from the formatted turns of one conversation, turn by turn."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.learnt, self.length = conv_id, 0, 0, 0
        self.all, self.masked = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, learnt_from: int, learnt_to: int) -> None:
        head, _, content = formatted.partition("\n")
        if not head.startswith(START) or not content.endswith(f"{END}\n"):
            raise ValueError(f"not a formatted turn in conversation {self.conv_id}")
        text = unescaped(content[:-len(END) - 1])
        self.all.update(f"{_role_of(head[len(START):])}\n{text}\n".encode())
        learnt = unescaped(formatted[learnt_from:learnt_to])
        self.masked.update(learnt.encode())
        self.turns, self.learnt, self.length = self.turns + 1, self.learnt + len(learnt), self.length + len(formatted)

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.all.hexdigest(), self.learnt, self.masked.hexdigest(), self.length


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, done = None, []

    def out(kind: pa.DataType) -> pa.RecordBatch:
        kinds = (kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*done), kinds)],
            ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = None
    for batch in batches:
        kind = batch.schema.field(0).type
        for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns)):
            if now is None or now.conv_id != conv_id:
                done += [now.row()] if now else []
                now = _Digest(conv_id)
            now.add(*turn)
        if done:
            yield out(kind)
            done = []
    if now:
        done = [now.row()]
        yield out(kind)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Each conversation's digests, read back from its turns as ``format_turns`` gives them.

    Turns follow ``turn`` and, where that repeats, their formatted text. A task reads
    the sorted turns of its conversations as a stream and keeps only running digests,
    so a conversation of any length fits.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
            .select("conv_id", "formatted", "learnt_from", "learnt_to")
            .mapInArrow(_digests, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                  "loss_sha256 string, formatted_chars long"))
