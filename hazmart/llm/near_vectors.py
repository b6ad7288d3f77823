"""Near-duplicate embeddings by product quantisation.

* Centres of a coarse clustering open inverted lists; every vector joins the list of
  its nearest centre.
* What is left of it, the residual, is cut into subspaces and coded by the nearest of
  ``CODES`` residuals in each. The vector's own coding error is kept.
* A vector looks through its own list and those it lies close enough to. It first reads
  the distance to every coded vector from a table of its distances to all codes, and
  drops those that are too far even if the coding error worked in their favour.
* The rest are compared by exact cosine in double precision.

So the codes lose no link; only the choice of lists can. A list is looked through if
the vector lies within ``REACH`` standard deviations of the border to it, where the
deviation is that of a random step as long as the largest distance of linked vectors.

Equal vectors are compared once, and lists are split into blocks of ``BLOCK`` vectors
that meet in pairs, so that a crowded list is spread over many tasks. A task returns
counts and a spanning tree of its links, not the links.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazmart.llm.components import components
from hazmart.llm.tables import checkpointed, read_table

LEAST_COSINE = 0.95
#: Centres and codes are fitted on at most so many vectors, picked by a hash.
SAMPLE = 20_000
SUBSPACES, CODES = 8, 64
REACH = 3.5
BLOCK = 512
#: About so many lists per square root of the number of vectors, and never more than a quarter of the sample.
LISTS_PER_ROOT = 4


@dataclass
class Index:
    centres: np.ndarray
    codebooks: np.ndarray  # subspace, code, dimension within the subspace
    reach: float

    def lists(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The list of each vector, and whether it has to look through each list."""
        square = np.maximum(1 + (self.centres**2).sum(1) - 2 * vectors @ self.centres.T, 0)
        own = square.argmin(1)
        between = np.sqrt(np.maximum((self.centres**2).sum(1)[:, None] + (self.centres**2).sum(1) - 2 * self.centres @ self.centres.T, 1e-12))
        border = (square - square[np.arange(len(own)), own][:, None]) / (2 * between[own])
        near = border <= self.reach
        near[np.arange(len(own)), own] = True
        return own, near

    def codes(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the residuals, and the distance between each residual and what its codes stand for."""
        parts = split(residuals)
        square = ((parts**2).sum(2)[..., None] + (self.codebooks**2).sum(2)[None] - 2 * np.einsum("nsd,scd->nsc", parts, self.codebooks))
        codes = square.argmin(2)
        return codes.astype(np.uint8), np.sqrt(np.maximum(np.take_along_axis(square, codes[..., None], 2).sum((1, 2)), 0))


def split(vectors: np.ndarray) -> np.ndarray:
    """Vectors as rows of subspaces; zeros fill up the last one."""
    width = -(-vectors.shape[1] // SUBSPACES)
    filled = np.zeros((len(vectors), SUBSPACES * width), np.float32)
    filled[:, :vectors.shape[1]] = vectors
    return filled.reshape(len(vectors), SUBSPACES, width)


def cluster(points: np.ndarray, k: int, rounds: int = 6) -> np.ndarray:
    """Centres of ``k`` clusters, or the points themselves if there are fewer."""
    centres = points[np.random.default_rng(0).permutation(len(points))[:k]].copy()
    for _ in range(rounds):
        own = ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        count = np.bincount(own, minlength=len(centres))
        centres[count > 0] = sums[count > 0] / count[count > 0, None]
    return centres


def train(units: DataFrame, total: int) -> Index:
    """An index for ``total`` vectors, fitted on a sample of ``units``."""
    rows = units.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vec_id", "unit").toArrow().sort_by("vec_id")
    points = np.stack([np.frombuffer(x, np.float32) for x in rows["unit"].to_pylist()])
    lists = 1 << int(np.log2(max(1, min(LISTS_PER_ROOT * total**0.5, len(points) / 4))))
    centres = cluster(points, lists)
    own = ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)
    parts = split(points - centres[own])
    codebooks = [cluster(parts[:, s], CODES) for s in range(SUBSPACES)]
    step = np.sqrt(2 - 2 * LEAST_COSINE) / np.sqrt(points.shape[1])
    return Index(centres, np.stack(codebooks), REACH * float(step))


def _units(raw: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; the largest component is taken out first, so that no square overflows."""
    scaled = raw / np.abs(raw).max(1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def unit_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id``, ``raw`` (its components in double precision) and ``unit`` (scaled to length one) of every vector that can link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, raw, unit = [], [], []
            for vec_id, vector in zip(batch.column("vec_id").to_pylist(), batch.column("embedding")):
                values = vector.values.to_numpy(zero_copy_only=False).astype(np.float64) if vector.is_valid else np.zeros(0)
                largest = np.abs(values).max(initial=0.0)
                if not 0 < largest < np.inf:  # also false for NaN, which nulls become
                    continue
                ids.append(vec_id)
                raw.append(values.tobytes())
                unit.append(_units(values[None]).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(raw, pa.binary()), pa.array(unit, pa.binary())], ["vec_id", "raw", "unit"])

    return embeddings.select(embeddings["vec_id"].cast("long"), "embedding").mapInArrow(run, "vec_id long, raw binary, unit binary")


#: Side 0 looks through the list, side 1 is in it. ``own`` is the list that the vector is in, ``near`` has a bit for each list that it looks through.
_PLACED = "vec_id long, copies long, raw binary, list int, own int, side int, codes binary, error float, near binary"


def placed(units: DataFrame, index: Index) -> DataFrame:
    """Every vector once in its own list, and once as a seeker in every list that it looks through."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                part = batch.slice(start, 2048)
                vectors = np.stack([np.frombuffer(x, np.float32) for x in part.column("unit").to_pylist()])
                own, near = index.lists(vectors)
                codes, errors = index.codes(vectors - index.centres[own])
                who, where = np.nonzero(near)
                at = np.concatenate([np.arange(len(own)), who])
                side = np.repeat([1, 0], [len(own), len(who)])
                rows = part.select(["vec_id", "copies", "raw"]).take(pa.array(at))
                bits = np.packbits(near, axis=1)
                members = lambda table: pa.array([table[i].tobytes() for i in range(len(own))] + [None] * len(who), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(np.concatenate([own, where]), pa.int32()), pa.array(own[at], pa.int32()),
                     pa.array(side, pa.int32()), members(codes), pa.array(errors[at], pa.float32()), members(bits)],
                    [field.split()[0] for field in _PLACED.split(", ")])

    return units.select("vec_id", "copies", "raw", "unit").mapInArrow(run, _PLACED)


def _forest(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id that each id reaches within a matrix of links: as many rows as ids, not links."""
    top = np.iinfo(np.int64).max
    a, b = np.where(linked.any(1), left, top), np.where(linked.any(0), right, top)
    while True:
        new_a = np.minimum(a, np.where(linked, b, top).min(1, initial=top))
        new_b = np.minimum(b, np.where(linked, new_a[:, None], top).min(0, initial=top))
        if (new_a == a).all() and (new_b == b).all():
            break
        a, b = new_a, new_b
    ids, least = np.concatenate([left, right]), np.concatenate([a, b])
    return ids[least < top], least[least < top]


def _compare(index: Index, rows: pd.DataFrame) -> pd.DataFrame:
    """Links between the seekers and the members of one pair of blocks."""
    seekers, members = rows[rows.side == 0], rows[rows.side == 1]
    empty = pd.DataFrame({"vec_id": [], "links": [], "least": []}, dtype="int64")
    if seekers.empty or members.empty:
        return empty
    table = lambda column, kind: np.frombuffer(b"".join(column), kind).reshape(len(column), -1)
    # Distances from each seeker's residual, seen from this list's centre, to all codes.
    parts = split(_units(table(seekers.raw, np.float64)) - index.centres[members.list.iloc[0]])
    tables = (parts**2).sum(2)[..., None] + (index.codebooks**2).sum(2)[None] - 2 * np.einsum("nsd,scd->nsc", parts, index.codebooks)
    codes = table(members.codes, np.uint8)
    square = np.zeros((len(seekers), len(members)), np.float32)
    for s in range(SUBSPACES):
        square += tables[:, s][:, codes[:, s]]
    limit = np.sqrt(2 - 2 * LEAST_COSINE) + members.error.to_numpy() + 1e-3
    maybe = square <= limit**2
    left, right = seekers.vec_id.to_numpy(), members.vec_id.to_numpy()
    # A pair of one list meets twice, and so does one whose vectors look through each other's lists: one meeting counts.
    own, other = seekers.own.to_numpy()[:, None], members.own.to_numpy()
    twice = np.unpackbits(table(members.near, np.uint8), axis=1)[:, own[:, 0]].T > 0
    maybe &= np.where(own == other, left[:, None] < right, ~twice | (own < other))
    some_left, some_right = np.flatnonzero(maybe.any(1)), np.flatnonzero(maybe.any(0))
    if not len(some_left):
        return empty
    exact = lambda frame, at: table(frame.raw.iloc[at], np.float64)
    scaled = lambda x: x / np.abs(x).max(1, keepdims=True)
    a, b = scaled(exact(seekers, some_left)), scaled(exact(members, some_right))
    cosine = (a @ b.T) / np.linalg.norm(a, axis=1)[:, None] / np.linalg.norm(b, axis=1)
    linked = maybe[np.ix_(some_left, some_right)] & (cosine >= LEAST_COSINE)
    left, right = left[some_left], right[some_right]
    ids, least = _forest(linked, left, right)
    counts = pd.concat([pd.Series(linked @ members.copies.to_numpy()[some_right], left),
                        pd.Series(linked.T @ seekers.copies.to_numpy()[some_left], right)]).groupby(level=0).sum()
    result = pd.DataFrame({"vec_id": ids, "least": least}).groupby("vec_id", as_index=False).min()
    return result.assign(links=counts.reindex(result.vec_id).to_numpy())[["vec_id", "links", "least"]]


def near_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links`` (vectors of cosine 0.95 or more), ``component_id`` (smallest id reachable by links) and ``kept``.

    Vectors that are null, zero or hold null or non-finite components link with nothing.
    Vectors of different length never link. Rows that repeat an id are vectors of their own.
    """
    units = checkpointed(unit_vectors(embeddings))
    # One vector for all equal ones, which are linked with each other.
    distinct = checkpointed(units.groupBy("raw").agg(F.min("vec_id").alias("vec_id"), F.first("unit").alias("unit"), F.count("*").alias("copies")))
    copies = units.join(distinct.select("raw", F.col("vec_id").alias("first_id"), "copies"), "raw").select("vec_id", "first_id", "copies")
    found = None
    for (size,) in distinct.select(F.length("unit")).distinct().collect():  # one index for each length of vectors
        own = distinct.where(F.length("unit") == size)
        links = _links(own, train(own, own.count()))
        found = links if found is None else found.unionByName(links)
    ids = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"))
    if found is None:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = checkpointed(found)
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("least").alias("b")).unionByName(
        copies.select(F.col("vec_id").alias("a"), F.col("first_id").alias("b"))))
    counts = found.groupBy(F.col("vec_id").alias("first_id")).agg(F.sum("links").alias("links"))
    linked = copies.join(counts, "first_id", "left").groupBy("vec_id").agg(
        F.max(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component_id", "vec_id")
    return ids.join(linked, "vec_id", "left").join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def _links(distinct: DataFrame, index: Index) -> DataFrame:
    """For every pair of blocks of a list: links of each vector, counting copies, and the smallest id it reaches there."""
    rows = checkpointed(placed(distinct, index))
    sizes = rows.groupBy("list").agg(*[
        F.ceil(F.sum(F.when(F.col("side") == side, 1).otherwise(0)) / BLOCK).cast("int").alias(f"blocks_{side}") for side in (0, 1)])
    # Each seeker's block meets each block of members.
    each = rows.join(sizes, "list").where("blocks_0 > 0 and blocks_1 > 0").withColumn(
        "_own", F.pmod(F.xxhash64("vec_id"), F.when(F.col("side") == 0, F.col("blocks_0")).otherwise(F.col("blocks_1"))).cast("int"))
    met = each.withColumn("_other", F.explode(F.sequence(
        F.lit(0), F.when(F.col("side") == 0, F.col("blocks_1")).otherwise(F.col("blocks_0")) - 1)))
    seeking = F.col("side") == 0
    blocks = met.select("*", F.when(seeking, F.col("_own")).otherwise(F.col("_other")).alias("seekers"),
                        F.when(seeking, F.col("_other")).otherwise(F.col("_own")).alias("members"))
    return blocks.groupBy("list", "seekers", "members").applyInPandas(lambda x: _compare(index, x), "vec_id long, links long, least long")


def vector_groups(spark: SparkSession, location: str) -> DataFrame:
    return near_vectors(read_table(spark, location, "embeddings"))
