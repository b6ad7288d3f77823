"""Near-duplicate documents by DartMinHash.

Documents are compared by their runs of five words, each weighted by how often it
occurs: similarity is the sum of the smaller weights over the sum of the larger
ones (weighted Jaccard). A sketch of ``COORDINATES`` numbers is drawn so that two
documents agree in a coordinate with exactly that chance:

* Every element owns a region as wide as its weight. Darts hit it at hashed places
  and times, the same ones in every document that has the element.
* Darts are thrown until a time at which the document has a few for each coordinate;
  the larger its weights, the sooner. So a sketch costs about as much as a document is long.
* Every dart belongs to a coordinate, and the earliest of each is kept.

Documents that agree in a whole band of coordinates are candidates. :mod:`hazmart.llm.linking`
compares them by their sketches first. Those whose sketches agree in ``LEAST_AGREEMENT``
coordinates are compared on their whole texts, and linked from a similarity of 0.8.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hazmart.llm.hashing import mixed, shingle_hashes, text_slices, word_hashes
from hazmart.llm.linking import text_groups
from hazmart.llm.tables import checkpointed, read_table

#: Two documents of similarity 0.8 share no band with a chance of 0.00007.
BANDS, BAND_SIZE = 24, 5
COORDINATES = BANDS * BAND_SIZE
#: Coordinates are kept as one byte each, so one in 256 agrees by chance. Two documents of similarity 0.8 agree in fewer coordinates with a chance of 0.00003.
LEAST_AGREEMENT = 77
_DARTS = COORDINATES * (log(COORDINATES) + 4)


def dart_sketches(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, owners: int) -> np.ndarray:
    """One row of ``COORDINATES`` dart hashes per owner; all zero for one without elements.

    ``weights`` are positive and need not be whole: regions are thrown at in cells of
    width one, and darts beyond an element's weight miss.
    """
    cells = np.ceil(weights).astype(np.int64)
    at = np.repeat(np.arange(len(elements)), cells)
    number = np.arange(len(at)) - np.repeat(np.cumsum(cells) - cells, cells)
    cell = mixed(elements[at] + number.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    room = weights[at] - number
    cell_owner = owner[at]
    total = np.bincount(owner, weights, owners)
    sketches = np.zeros((owners, COORDINATES), np.uint64)
    todo, until = total > 0, _DARTS / np.maximum(total, 1e-300)
    while todo.any():
        mine = todo[cell_owner]
        times, darts, spots = _throw(cell[mine], room[mine], cell_owner[mine], until)
        coordinate = spots * COORDINATES + (mixed(darts) % np.uint64(COORDINATES)).astype(np.int64)
        late_first = np.argsort(-times, kind="stable")
        flat = np.zeros(owners * COORDINATES, np.uint64)
        flat[coordinate[late_first]] = darts[late_first]  # of several darts, the earliest is written last
        found = flat.reshape(owners, COORDINATES)
        full = todo & (found != 0).all(axis=1)
        sketches[full] = found[full]
        todo = todo & ~full
        until = until * 2
    return sketches


def _throw(cell: np.ndarray, room: np.ndarray, owner: np.ndarray, until: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All darts that hit before the owner's time is up: time, hash and owner. They hit a cell at random, once per unit of time."""
    time, found, number = np.zeros(len(cell)), [], 0
    while len(cell):
        number += 1
        dart = mixed(cell + np.uint64(number * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        time = time - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
        going = time <= until[owner]
        cell, room, owner, time, dart = cell[going], room[going], owner[going], time[going], dart[going]
        place = (mixed(dart ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> np.uint64(11)).astype(np.float64) * 2.0**-53
        hit = place < room
        found.append((time[hit], dart[hit], owner[hit]))
    if not found:
        return np.zeros(0), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """A hash of each band of every sketch."""
    bands = sketches.reshape(len(sketches), BANDS, BAND_SIZE)
    factors = mixed(np.arange(1, BAND_SIZE + 1, dtype=np.uint64)) | np.uint64(1)
    return mixed((bands * factors).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def document_bands(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``content`` (a hash of the words, equal for equal wordings), ``sketch`` and ``bands``, of documents with a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                words, counts, _ = word_hashes(data, offsets)
                elements, sizes = shingle_hashes(words, counts)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                order = np.lexsort((elements, owner))
                e, o = elements[order], owner[order]
                new = np.ones(len(e), bool)
                new[1:] = (e[1:] != e[:-1]) | (o[1:] != o[:-1])
                starts = np.flatnonzero(new)
                weights = np.diff(np.append(starts, len(e))).astype(np.float64)
                sketches = dart_sketches(e[starts], weights, o[starts], len(counts))
                keys = band_keys(sketches)
                place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
                content = np.zeros((2, len(counts)), np.uint64)
                for row, salt in enumerate((1, 2)):
                    np.add.at(content[row], np.repeat(np.arange(len(counts)), counts),
                              mixed(words + mixed(place.astype(np.uint64) * np.uint64(2) + np.uint64(salt))))
                own = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array(first + own)),
                    pa.array([x.tobytes() for x in content.T[own]], pa.binary()),
                    pa.array([x.tobytes() for x in sketches[own].astype(np.uint8)], pa.binary()),
                    pa.ListArray.from_arrays(np.arange(0, len(own) * BANDS + 1, BANDS, dtype=np.int32), keys[own].view(np.int64).ravel())],
                    ["doc_id", "content", "sketch", "bands"])

    return documents.select(documents["doc_id"].cast("long"), "text").mapInArrow(
        run, "doc_id long, content binary, sketch binary, bands array<long>")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``component_id`` (smallest id of its group) and ``kept`` (whether it is that one) of every document.

    Documents without a word, or with a null id, link with nothing. Rows that repeat a ``doc_id`` count
    as one document if their words agree; else the id belongs to the groups of all of its texts.
    """
    agreement = lambda x, y: (x == y).sum(axis=-1)
    return text_groups(documents, checkpointed(document_bands(documents)), "uint8", agreement, LEAST_AGREEMENT)


def document_groups(spark: SparkSession, location: str) -> DataFrame:
    return near_duplicates(read_table(spark, location, "documents"))
