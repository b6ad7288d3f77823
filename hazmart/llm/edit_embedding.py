"""Document fingerprints that stay alike when a text is edited.

A random walk copies a text character by character and now and then repeats one: at every
step, a coin that depends on the step and on the character tells whether to move on to the
next. All texts share the coins. So two texts give the same copies up to their first
difference, and soon after it they meet again, as whoever is ahead may be the one that
repeats. A few edits thus become a few differing places, which can be compared one by one
(the randomised embedding of edit distance into Hamming distance by Chakraborty, Goldenberg
and Koucky).

Coins of a blank fall so that the walk leaves it at every 32nd step only. Walks that an edit has
set apart by fewer steps meet again at the next blank, where others would stay apart for long.

A fingerprint holds ``BITS`` bits, each a hash of one place of the copy and the characters before it. Places are
drawn so that texts of similar length draw mostly the same ones, from their whole length. A share h of
differing bits is reported as a likeness of 1 - 2 h: 1 for equal texts, about 0 for unrelated ones.

Near-duplicates are found by bands of sampled bits: texts that agree in all bits of a band are candidates. They are
compared by their fingerprints, and then on their whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazmart.llm.hashing import mixed
from hazmart.llm.linking import text_groups

BITS = 512
#: The coins repeat after this many steps, and characters share them in this many kinds.
PERIOD, KINDS = 1 << 11, 64
BLANK_STEPS = 32
#: Characters that a place stands for.
GRAM = 4
#: Near-duplicates share one band at least if a bit in ten differs with a chance of 0.8, and if one in 30 does with 0.99998.
BANDS, BITS_PER_WORD = 20, 3
#: Texts whose fingerprints agree in fewer bits (a likeness of 0.4) are not compared.
LEAST_AGREEMENT = 358
#: Characters that are walked at once, which bounds memory.
PART = 1 << 20
#: Places are drawn below this length; no text gets as long.
_LONGEST = 1 << 48


def _kinds(codes: np.ndarray) -> np.ndarray:
    return (mixed(codes.astype(np.uint64)) % np.uint64(KINDS)).astype(np.uint8)


@cache
def _waits() -> list[bytes]:
    """Per kind of character and step, how many steps pass until the walk has left the character."""
    coins = mixed(np.arange(KINDS * PERIOD, dtype=np.uint64)).reshape(KINDS, PERIOD) >> np.uint64(63) == 1
    coins[:, ::64] = True  # no character lasts longer than 64 steps
    coins[_kinds(np.array([ord(" ")]))[0]] = np.arange(PERIOD) % BLANK_STEPS == BLANK_STEPS - 1
    steps = np.arange(PERIOD)
    heads = np.where(np.concatenate((coins, coins), axis=1), np.arange(2 * PERIOD), 2 * PERIOD)
    following = np.minimum.accumulate(heads[:, ::-1], axis=1)[:, ::-1][:, :PERIOD]
    return [row.tobytes() for row in (following - steps + 1).astype(np.uint8)]


def walk(codes: np.ndarray, done: np.ndarray | None = None) -> np.ndarray:
    """The number of steps after which the walk has left each character of a text (its code points).

    ``done`` are those of its first characters, if they are known.
    """
    parts = [] if done is None else [done]
    waits, last, step = _waits(), PERIOD - 1, int(done[-1]) if done is not None and len(done) else 0
    kinds = _kinds(codes[0 if done is None else len(done):])
    for start in range(0, len(kinds), PART):
        steps: list[int] = []
        add = steps.append
        for row in map(waits.__getitem__, kinds[start:start + PART].tobytes()):
            step += row[step & last]
            add(step)
        parts.append(np.array(steps))
    return np.concatenate(parts)


@cache
def _choices() -> np.ndarray:
    """For every bit, the places it would choose below ever smaller limits, down to zero."""
    bits, rows = np.arange(BITS, dtype=np.uint64), [np.full(BITS, float(_LONGEST))]
    while rows[-1].any():
        chance = (mixed(bits + np.uint64(1000003 * len(rows))) >> np.uint64(11)).astype(float) * 2.0 ** -53
        rows.append(np.floor(chance * rows[-1]))
    return np.stack(rows, axis=1).astype(np.int64)


def places(length: int) -> np.ndarray:
    """``BITS`` places below ``length``, each the same for a share of all lengths that is as large as their ratio.

    Of all places, each bit wants the one with the smallest hash. That one is even among the places below any
    limit, and so is the next choice among those below it, until one lies inside the text.
    """
    choices = _choices()
    return choices[np.arange(BITS), (choices < length).argmax(axis=1)]


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _bits(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    at = places(int(ends[-1]))
    character, gram = np.searchsorted(ends, at, "right"), np.zeros(BITS, np.uint64)
    for before in range(GRAM):
        gram = mixed(gram + codes[np.maximum(character - before, 0)] + np.uint64(1))
    hashed = mixed(gram ^ mixed(at.astype(np.uint64) * np.uint64(BITS) + np.arange(BITS, dtype=np.uint64)))
    return np.packbits((hashed >> np.uint64(63)).astype(np.uint8)).view(np.uint64)


def fingerprints(texts: list[str]) -> list[np.ndarray]:
    """The bits of each text as eight numbers; all zero for an empty text. What a text has in common with the beginning of the first is walked once."""
    found, first, walked = [], np.zeros(0, np.uint32), np.zeros(0, np.int64)
    for text in texts:
        codes = _codes(text)
        size = min(len(codes), len(first))
        differing = np.flatnonzero(codes[:size] != first[:size])
        ends = walk(codes, walked[:differing[0] if len(differing) else size])
        if not found:
            first, walked = codes, ends
        found.append(_bits(codes, ends) if text else np.zeros(BITS // 64, np.uint64))
    return found


def fingerprint(text: str) -> np.ndarray:
    return fingerprints([text])[0]


def with_fingerprints(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """``df`` with the fingerprints of its text columns (null: empty), arrays of eight numbers. ``names`` has the new column's name for each text column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*[batch.column(text) for text in names])
            prints = [fingerprints([x.as_py() or "" for x in row]) for row in rows]
            columns = []
            for i in range(len(names)):
                flat = np.concatenate([np.zeros(0, np.uint64), *[row[i] for row in prints]]).view(np.int64)
                columns.append(pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, BITS // 64, dtype=np.int32), pa.array(flat)))
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *names.values()])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, *[T.StructField(name, T.ArrayType(T.LongType())) for name in names.values()]]))


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    return with_fingerprints(df, {text: name})


def likeness(a: str | Column, b: str | Column) -> Column:
    """How alike two fingerprints are, from 0 to 1."""
    different = F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    return F.greatest(F.lit(0.0), 1 - 2 * different / BITS)


def as_text(bits: str | Column) -> Column:
    """A fingerprint as a string of hexadecimal digits."""
    return F.lower(F.concat_ws("", F.transform(bits, lambda x: F.lpad(F.hex(x), 16, "0"))))


def bands(bits: str) -> Column:
    """For every band a hash of the bits that it samples: ``BITS_PER_WORD`` of each of the eight numbers."""
    rng = np.random.default_rng(12)
    each = []
    for band in range(BANDS):
        masks = [sum(1 << int(bit) for bit in rng.choice(63, BITS_PER_WORD, replace=False)) for _ in range(BITS // 64)]
        each.append(F.xxhash64(F.lit(band), *[F.col(bits)[i].bitwiseAND(F.lit(mask)) for i, mask in enumerate(masks)]))
    return F.array(*each)


def near_duplicates(documents: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """``doc_id``, ``component_id`` (smallest id of its group) and ``kept`` (whether it is that one) of every document.

    ``fingerprints`` holds ``doc_id``, ``text_sha256`` and ``bits`` (:func:`with_fingerprint`) of the same documents. Two
    documents are linked if their runs of five words have a similarity of 0.8 or more. Null and empty texts, and rows
    with a null id, link with nothing; a text of blanks only with its copies. Rows that repeat an id count as one document.
    """
    items = fingerprints.where(F.exists("bits", lambda x: x != 0)).select("doc_id", F.col("text_sha256").alias("content"), F.unhex(as_text("bits")).alias("sketch"), bands("bits").alias("bands"))
    agreement = lambda x, y: BITS - np.bitwise_count(x ^ y).sum(axis=-1, dtype=np.int64)
    return text_groups(documents, items, "uint64", agreement, LEAST_AGREEMENT)
