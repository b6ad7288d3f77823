r"""Chat formatting by prefix-target expansion.

Every assistant turn becomes a training example of its own: all turns before
it are context, and only its own text is trained on. Examples of one
conversation share their beginning, so writing each one out in full would take
space that grows with the square of the conversation's length. Instead the
conversation is formatted once, one row per turn, and an example is a prefix of
that text with a loss span. :func:`example_texts` writes examples out in full,
one after another, for trainers.

A turn reads ``### role:\ntext</turn>\n``. Inside roles and texts the marks are
escaped with backslashes, so no text can open or close a turn, and
:func:`unescaped` restores it exactly.

Null roles and texts count as empty. Turns with a null number come first; ties
are ordered by role and text, and repeated rows stay. Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
TURN_END = "</turn>\n"
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)

TURN_COLUMNS = ("conv_id", "position", "example", "text", "start", "loss_start", "loss_end")


def escaped(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    closed = F.replace(doubled, F.lit("</turn>"), F.lit("<\\/turn>"))
    return F.replace(closed, F.lit("##"), F.lit("#\\#"))


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per turn: its formatted text, and its place in the text of the whole conversation.

    ``start`` counts the code points before the turn. On assistant turns
    ``example`` numbers the examples of the conversation from 1, and
    [``loss_start``, ``loss_end``) is the trained span; all earlier text is its
    context. The offsets are running sums, so no task holds a conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    header = F.concat(F.lit("### "), F.replace(escaped(role), F.lit(":\n"), F.lit(":\\\n")), F.lit(":\n"))
    rows = turns.select(
        "conv_id", "turn", role.alias("_role"), text.alias("_raw"),
        F.length(header).cast("long").alias("_header"), F.concat(header, escaped(text), F.lit(TURN_END)).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "_role", "_raw")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    trained = F.col("_role") == TRAINED_ROLE
    placed = rows.select(
        "conv_id", "_role", "_header", "text", F.row_number().over(order).cast("long").alias("position"),
        F.sum(trained.cast("long")).over(so_far).alias("_examples"),
        (F.sum(F.length("text").cast("long")).over(so_far) - F.length("text")).alias("start"))
    return placed.select(
        "conv_id", "position", F.when(trained, F.col("_examples")).alias("example"), "text", "start",
        F.when(trained, F.col("start") + F.col("_header")).alias("loss_start"),
        F.when(trained, F.col("start") + F.length("text") - len(TURN_END)).alias("loss_end"))


def in_reading_order(formatted: DataFrame) -> DataFrame:
    """Each conversation whole in one partition and in order; a sort that the plan already has costs nothing."""
    return formatted.select(*TURN_COLUMNS).sortWithinPartitions("conv_id", "position")


#: Written texts leave a task in batches of about this many characters.
BATCH_CHARS = 1_000_000
WRITTEN_SCHEMA = "conv_id long, example long, text string, loss_start long, loss_end long"


def written_texts(formatted: DataFrame) -> DataFrame:
    """Every example in full, in order, and after them the turns that no reply follows, in a row without ``example``.

    Holds one conversation's text at a time and hands examples on as they are written.
    """
    names = [field.split()[0] for field in WRITTEN_SCHEMA.split(", ")]

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, context, later, done, chars = None, "", [], [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if row["position"] == 1:
                    if later:
                        done.append((current, None, "".join(later), None, None))
                    current, context, later = row["conv_id"], "", []
                later.append(row["text"])
                if row["example"] is not None:
                    context, later = context + "".join(later), []
                    done.append((current, row["example"], context, row["loss_start"], row["loss_end"]))
                    chars += len(context)
                if chars >= BATCH_CHARS:
                    yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*done)))))
                    done, chars = [], 0
        if later:
            done.append((current, None, "".join(later), None, None))
        if done:
            yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*done)))))

    return in_reading_order(formatted).mapInArrow(expand, WRITTEN_SCHEMA)


def example_texts(formatted: DataFrame) -> DataFrame:
    """Every example in full: ``conv_id``, ``example``, ``text`` and the loss span within it."""
    return written_texts(formatted).where("example is not null")


def turn_parts(text: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    role, _, rest = text[len("### "):-len(TURN_END)].partition(":\n")
    return unescaped(role), unescaped(rest)


class _Readback:
    """Running digests of one conversation."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss_chars, self.examples, self.chars, self.context = conv_id, 0, 0, 0, 0, ""
        self.turns_hash, self.loss_hash = hashlib.sha256(), hashlib.sha256()

    def add(self, row: dict) -> None:
        text = new = row["text"]
        if row["example"] is not None:
            if not text.startswith(self.context):
                raise ValueError(f"example {row['example']} of conversation {self.conv_id} lacks earlier turns")
            new, self.context = text[len(self.context):], text
            trained = unescaped(text[row["loss_start"]:row["loss_end"]])
            self.loss_chars += len(trained)
            self.loss_hash.update(trained.encode())
            self.examples += 1
        for turn in new.split(TURN_END)[:-1]:
            role, said = turn_parts(turn + TURN_END)
            self.turns += 1
            self.turns_hash.update(f"{role}\n{said}\n".encode())
        self.chars += len(text)

    def result(self) -> tuple:
        return (self.conv_id, self.turns, self.turns_hash.hexdigest(), self.loss_chars, self.loss_hash.hexdigest(),
                self.chars, self.examples)


DIGEST_SCHEMA = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                 "formatted_chars long, n_examples long")


def read_back(written: DataFrame) -> DataFrame:
    """One row per conversation of :func:`written_texts`, with digests of the turns and of the trained text found there."""
    names = [field.split()[0] for field in DIGEST_SCHEMA.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, done = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if state is None or row["conv_id"] != state.conv_id:
                    if state is not None:
                        done.append(state.result())
                    state = _Readback(row["conv_id"])
                state.add(row)
            if done:
                yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*done)))))
                done = []
        if state is not None:
            yield pa.RecordBatch.from_pydict(dict(zip(names, ([x] for x in state.result()))))

    return written.mapInArrow(read, DIGEST_SCHEMA)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats ``turns``, writes every example in full and reads the texts back: one row per conversation.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn;
    ``loss_sha256`` and ``loss_chars`` cover the text under the loss spans.
    ``formatted_chars`` adds up the examples at full length, and the turns after
    the last reply, which no example uses, once.
    """
    return read_back(written_texts(format_conversations(turns)))
