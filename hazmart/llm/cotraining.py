"""Quality classifier by co-training on two views of a document.

One classifier sees the content (runs of three bytes, words and phrases that
repeat), the other the metadata (source, language, size, layout). Both learn from
the labelled documents. Then, round by round, each labels the unlabelled documents
that it is sure about, and the other one learns from them. In the end both views are
calibrated together on labelled documents that neither has learnt from.

Classifiers are fitted on a bounded sample: at most ``LABELLED`` labelled and ``POOL``
unlabelled documents, picked by a hash of their ids. Every document is then scored in
one pass over the whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazmart.llm.hashing import mixed, shingle_hashes, text_slices, word_hashes
from hazmart.llm.tables import read_table

#: Most documents that classifiers are fitted on.
LABELLED, POOL = 4000, 2000
#: Every fifth labelled document is kept for the calibration.
HELD_OUT = 5
ROUNDS = 3
#: A view is sure of a document from this probability on, and hands on so many of them per class and round.
SURE, HANDED_ON = 0.97, 300
LEAST_QUALITY = 0.5
#: The calibration sees opinions up to this strength (in logits), so that one view's certainty doesn't set the scale.
STRONGEST = 6.0

GRAMS = 1024
CONTENT = GRAMS + 3
_SOURCES, _LANGUAGES, _LAYOUT = 64, 16, 4
METADATA = _SOURCES + _LANGUAGES + _LAYOUT


def _named(column: pa.Array, size: int, salt: int) -> np.ndarray:
    """A hashed place for each name; null is a name of its own."""
    places = {}
    for name in column.unique().to_pylist():
        code = 0 if name is None else int.from_bytes(f"{salt}{name}".encode(), "little") % ((1 << 61) - 1) + 1
        places[name] = int(mixed(np.array([code], np.uint64))[0] % np.uint64(size))
    return np.array([places[x] for x in column.to_pylist()], np.int64)


def _content(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place of every run of three bytes, its text, and three shares per text: words like their neighbour, capitals, and phrases that repeat."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    wide = data.astype(np.uint64)
    grams = (mixed(wide[:-2] | wide[1:-1] << np.uint64(8) | wide[2:] << np.uint64(16)) % np.uint64(GRAMS)).astype(np.int32)
    inside = owner[:-2] == owner[2:]
    words, counts, _ = word_hashes(data, offsets)
    word_owner = np.repeat(np.arange(len(counts)), counts)
    same = np.bincount(word_owner[1:][(words[1:] == words[:-1]) & (word_owner[1:] == word_owner[:-1])], minlength=len(counts))
    capitals = np.bincount(owner[(data >= 65) & (data <= 90)], minlength=len(counts))
    phrases, sizes = shingle_hashes(words, counts, 4)
    # Sorted by text and hash, equal phrases of a text are neighbours.
    keys = np.sort(np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes) << np.uint64(40) | phrases >> np.uint64(24))
    repeats = np.bincount((keys[1:][keys[1:] == keys[:-1]] >> np.uint64(40)).astype(np.int64), minlength=len(counts))
    shares = np.stack([same / np.maximum(counts, 1), capitals / np.maximum(np.diff(offsets), 1), repeats / np.maximum(sizes, 1)], 1)
    return grams[inside], owner[:-2][inside], np.where(counts[:, None] > 0, shares, 0)


def _metadata(batch: pa.RecordBatch, first: int, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    n = len(offsets) - 1
    rows = np.zeros((n, METADATA), np.float32)
    at = np.arange(n)
    rows[at, _named(batch.column("source").slice(first, n), _SOURCES, 1)] = 1
    rows[at, _SOURCES + _named(batch.column("lang").slice(first, n), _LANGUAGES, 2)] = 1
    sizes = np.diff(offsets)
    lines = np.add.reduceat(np.append(data == 10, False), offsets[:-1]) * (sizes > 0) + 1
    rows[:, _SOURCES + _LANGUAGES:] = np.stack([np.log1p(sizes), np.log1p(sizes) ** 2 / 10, np.log1p(lines), np.log1p(sizes / lines)], 1)
    return rows


@dataclass
class View:
    """A linear classifier: its weights for plain features, and the constant."""

    weights: np.ndarray
    constant: float = 0.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.constant


def fit(features: np.ndarray, labels: np.ndarray, penalty: float = 5e-3, steps: int = 150) -> View:
    """Logistic regression on standardised features, by accelerated gradient steps. No rows give no opinion."""
    if not len(labels):
        return View(np.zeros(features.shape[1], np.float32))
    middle, spread = features.mean(0), features.std(0)
    scale = np.where(spread > 1e-7, 1 / np.maximum(spread, 1e-7), 0).astype(np.float32)
    x = (features - middle) * scale
    # The steepest curvature bounds the step; a few power iterations find it.
    v = np.ones(x.shape[1], np.float32)
    for _ in range(8):
        v = x.T @ (x @ v)
        v /= max(float(np.linalg.norm(v)), 1e-12)
    rate = 1 / (0.3 * (float(np.linalg.norm(x @ v)) ** 2 / len(x) + 1) + penalty)
    w, ahead, c, c_ahead = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32), 0.0, 0.0
    for step in range(steps):
        miss = (1 / (1 + np.exp(-np.clip(x @ ahead + c_ahead, -30, 30))) - labels).astype(np.float32)
        w_new = ahead - rate * (x.T @ miss / len(x) + penalty * ahead)
        c_new = c_ahead - rate * float(miss.mean())
        push = step / (step + 3)
        ahead, c_ahead = w_new + push * (w_new - w), c_new + push * (c_new - c)
        w, c = w_new, c_new
    return View(w * scale, c - float((w * scale) @ middle))


@dataclass
class Classifier:
    """Both views, and the weights that calibrate them together."""

    content: View
    metadata: View
    together: View


def sample(documents: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Content features, metadata features and label (-1: none) of the documents to fit on.

    Repeated labels of one document are averaged and rounded; documents without a word are left out.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("_id")).agg(
        F.round(F.avg("quality")).cast("int").alias("label"))
    ids = documents.select(F.col("doc_id").cast("long").alias("_id"))
    picked = known.join(ids, "_id", "left_semi").orderBy(F.xxhash64("_id"), "_id").limit(LABELLED)
    pool = ids.join(known, "_id", "left_anti").select("_id", F.lit(-1).alias("label")).orderBy(F.xxhash64("_id"), "_id").limit(POOL)
    chosen = documents.join(F.broadcast(picked.unionByName(pool)), documents["doc_id"] == F.col("_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                n = len(offsets) - 1
                grams, owner, shares = _content(data, offsets)
                counts = np.bincount(owner.astype(np.int64) * GRAMS + grams, minlength=n * GRAMS).reshape(n, GRAMS)
                content = np.concatenate([counts / np.maximum(counts.sum(1, keepdims=True), 1), shares], 1).astype(np.float32)
                metadata = _metadata(batch, first, data, offsets)
                full = np.flatnonzero(np.diff(offsets) > 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_id").slice(first, n).take(pa.array(full)), batch.column("label").slice(first, n).take(pa.array(full)),
                     pa.array([x.tobytes() for x in content[full]], pa.binary()), pa.array([x.tobytes() for x in metadata[full]], pa.binary())],
                    ["id", "label", "content", "metadata"])

    rows = chosen.select("_id", "label", "text", "source", "lang").mapInArrow(run, "id long, label int, content binary, metadata binary")
    table = rows.toArrow().sort_by("id")
    unpack = lambda name, width: np.frombuffer(b"".join(table[name].to_pylist()), np.float32).reshape(-1, width)
    return unpack("content", CONTENT), unpack("metadata", METADATA), table["label"].to_numpy()


def train(documents: DataFrame, labels: DataFrame) -> Classifier:
    content, metadata, label = sample(documents, labels)
    labelled = np.flatnonzero(label >= 0)
    held_out = labelled[::HELD_OUT]
    learnt = np.setdiff1d(labelled, held_out)
    pool = np.flatnonzero(label < 0)
    views = (content, metadata)
    rows = [learnt, learnt]
    targets = [label[learnt].astype(np.float32)] * 2
    for round_number in range(ROUNDS + 1):
        fitted = [fit(x[r], t) for x, r, t in zip(views, rows, targets)]
        if round_number == ROUNDS or not len(pool):
            break
        for view, other in ((0, 1), (1, 0)):
            chance = 1 / (1 + np.exp(-np.clip(fitted[view].logits(views[view][pool]), -30, 30)))
            for good, sure in ((1.0, chance), (0.0, 1 - chance)):
                best = np.argsort(-sure, kind="stable")[:HANDED_ON * (round_number + 1)]
                new = np.setdiff1d(pool[best[sure[best] >= SURE]], rows[other])
                rows[other] = np.concatenate([rows[other], new])
                targets[other] = np.concatenate([targets[other], np.full(len(new), good, np.float32)])
    logits = np.stack([v.logits(x[held_out]) for v, x in zip(fitted, views)], 1).clip(-STRONGEST, STRONGEST)
    return Classifier(*fitted, fit(logits, label[held_out].astype(np.float32), penalty=1e-2))


SCORES = "doc_id long, quality double, content_quality double, metadata_quality double, kept boolean"


def _scored(model: Classifier, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Scores of the rows of a batch, in order."""
    chance = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    for first, data, offsets in text_slices(batch.column("text")):
        n = len(offsets) - 1
        grams, owner, shares = _content(data, offsets)
        own = np.bincount(owner, model.content.weights[grams], n) / np.maximum(np.bincount(owner, minlength=n), 1)
        logits = np.stack([own + shares @ model.content.weights[GRAMS:] + model.content.constant,
                           model.metadata.logits(_metadata(batch, first, data, offsets))], 1).clip(-STRONGEST, STRONGEST)
        with_words = word_hashes(data, offsets)[1] > 0
        quality = np.where(with_words, chance(model.together.logits(logits)), 0.0)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").slice(first, n), pa.array(quality), pa.array(chance(logits[:, 0])),
             pa.array(chance(logits[:, 1])), pa.array(quality >= LEAST_QUALITY)], [f.split()[0] for f in SCORES.split(", ")])


def score(documents: DataFrame, model: Classifier) -> DataFrame:
    """``doc_id``, ``quality`` (probability), that of each view alone, and ``kept`` of every document. Texts without a word have quality 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _scored(model, batch)

    return documents.select(documents["doc_id"].cast("long"), "text", "source", "lang").mapInArrow(run, SCORES)


def keep_good(documents: DataFrame, model: Classifier) -> DataFrame:
    """The rows of ``documents`` that :func:`score` keeps, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [x.column("kept") for x in _scored(model, batch)]
            yield batch.filter(pa.concat_arrays(kept)) if kept else batch

    return documents.mapInArrow(run, documents.schema)


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    documents = read_table(spark, location, "documents")
    return score(documents, train(documents, read_table(spark, location, "labels")))
