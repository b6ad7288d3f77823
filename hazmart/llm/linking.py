"""Groups of documents whose texts are similar, found through bands that their sketches share.

Two texts are similar if their runs of five words, counted as often as they occur, have a similarity of 0.8
or more (common runs over all runs). Documents that share a band are candidates. Comparing all pairs
of a band would take the square of its size, so:

1. All documents of a band are compared with its smallest id. Copies of one text, however many,
   are linked by that alone.
2. Where a band still holds different groups, documents leave it if no text of the band can be similar: too
   many of their runs occur in no other document. So edited copies of one text, each too different
   from all others, are not compared with one another.
3. Bands that hold different groups even then are cut into blocks of bounded size, and every two blocks meet in a
   task. Sketches tell there which documents have a partner in another group that looks alike.
4. Only those are sent with their texts. A task compares the pairs that look most alike first, and leaves out
   pairs that are in one group by then. So it returns fewer links than it has documents.

A pair that shares several bands is compared in the first of them. No candidate that looks alike is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazmart.llm.components import components
from hazmart.llm.hashing import numbered, shingle_hashes, text_slices, word_hashes
from hazmart.llm.tables import checkpointed, of_ids, stored

LEAST_SIMILARITY = 0.8
#: Documents of a band that are compared with one another at once.
BLOCK = 512
#: Bands of so many documents are compared without a look at the runs that only one document has.
FEW = 4

#: How many places of two arrays of sketches agree (along the last axis).
Agreement = Callable[[np.ndarray, np.ndarray], np.ndarray]


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The hashes of every text's runs of five words; repeated runs have different ones."""
    sets = []
    for _, data, offsets in text_slices(texts):
        hashes, sizes = shingle_hashes(*word_hashes(data, offsets)[:2])
        sets += np.split(numbered(hashes, np.repeat(np.arange(len(sizes)), sizes)), np.cumsum(sizes)[:-1])
    return sets


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    low, high = sorted((len(a), len(b)))
    if not low or low < LEAST_SIMILARITY * high:
        return False
    together = np.sort(np.concatenate((a, b)))
    common = int((together[1:] == together[:-1]).sum())
    return common >= LEAST_SIMILARITY * (low + high - common) - 1e-9


def _matrix(rows: pa.Array, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_pylist()), kind).reshape(len(rows), -1)


def link(items: DataFrame, texts: DataFrame, kind: str, agreement: Agreement, least: int) -> DataFrame:
    """Links ``a``, ``b`` that join all similar documents of ``items`` (``id``, ``sketch``, ``bands``) and ``texts`` (``id``, ``text``).

    Sketches are binary arrays of numpy type ``kind``. Texts are compared if ``least`` places or more of their sketches agree.
    """
    keys = items.select("id", F.explode("bands").alias("band")).distinct()
    shared = keys.groupBy("band").agg(F.min("id").alias("least"), F.max("id").alias("_most")).where("least < _most").select("band", "least")
    keys = checkpointed(keys.join(shared, "band"))
    short = F.transform("bands", lambda band: F.shiftright(band, 32).cast("int")).alias("bands")  # enough to tell common bands
    sketches = checkpointed(items.select("id", "sketch", short).join(keys.select("id").distinct(), "id", "left_semi"))
    first = keys.where("id > least").select(F.col("id").alias("a"), F.col("least").alias("b")).distinct()
    links = checkpointed(_similar_pairs(_alike(first, sketches, kind, agreement, least), texts))
    blocks = _blocks(keys, sketches, components(links), texts)
    return links.unionByName(_links_in_blocks(blocks, texts, kind, agreement, least))


def _alike(pairs: DataFrame, sketches: DataFrame, kind: str, agreement: Agreement, least: int) -> DataFrame:

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = agreement(_matrix(batch.column("x"), kind), _matrix(batch.column("y"), kind)) >= least if batch.num_rows else []
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    with_a = pairs.join(sketches.select(F.col("id").alias("a"), F.col("sketch").alias("x")), "a")
    both = with_a.join(sketches.select(F.col("id").alias("b"), F.col("sketch").alias("y")), "b")
    return both.select("a", "b", "x", "y").mapInArrow(run, "a long, b long").distinct()


def _similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs with similar texts. Only texts of documents in a pair are kept and shuffled; of a repeated id, any text may be the similar one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                near = list(map(similar, shingle_sets(part.column("text_a")), shingle_sets(part.column("text_b"))))
                yield part.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    pairs = checkpointed(pairs)
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    own = stored(of_ids(texts, ids), "texts")
    with_a = pairs.join(own.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    both = with_a.join(own.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long").distinct()


def _of_different_groups(grouped: DataFrame) -> DataFrame:
    """The rows of bands that hold more than one group, with the number of documents of the band, ``size``."""
    bands = grouped.groupBy("band").agg(F.min("component").alias("_x"), F.max("component").alias("_y"), F.count("*").alias("size")).where("_x < _y")
    return grouped.join(bands.select("band", "size"), "band")


def _largest_partners(texts: DataFrame) -> DataFrame:
    """``id``, ``runs`` (number of runs of five words) and ``most``: a text of ``texts`` with more runs cannot be similar to this one.

    Of n runs, those that only this text has are missing in the other. With c left, a similarity s needs a text of c (1 + s) / s - n runs or fewer.
    It is null if no text can be. Of a repeated id, ``runs`` is that of the shortest text and ``most`` the largest of all its texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                sets = shingle_sets(part.column("text"))
                sizes = np.array([len(x) for x in sets])
                owner = pa.array(np.repeat(np.arange(len(sets)), sizes))
                yield pa.RecordBatch.from_arrays([part.column("id").take(owner), part.column("content").take(owner), pa.array(np.repeat(sizes, sizes)),
                                                  pa.array(np.concatenate(sets).view(np.int64))], ["id", "content", "runs", "run"])

    each = texts.select("id", "text", F.xxhash64("text").alias("content")).dropDuplicates(["id", "content"])
    runs = each.mapInArrow(run, "id long, content long, runs long, run long")
    text = ["id", "content"]
    alone = runs.groupBy("run").agg(F.count("*").alias("_n"), *[F.min(name).alias(name) for name in text]).where("_n = 1")
    per_text = runs.groupBy(*text).agg(F.first("runs").alias("runs")).join(alone.groupBy(*text).agg(F.count("*").alias("alone")), text, "left")
    shared = F.col("runs") - F.coalesce("alone", F.lit(0))
    most = shared * ((1 + LEAST_SIMILARITY) / LEAST_SIMILARITY) - F.col("runs") + 1e-6
    possible = F.when(most >= F.col("runs") * LEAST_SIMILARITY, most)
    return per_text.groupBy("id").agg(F.min("runs").alias("runs"), F.max(possible).alias("most"))


def _blocks(keys: DataFrame, sketches: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """The documents of bands that hold more than one group, once for each pair of blocks (``band``, ``x``, ``y``) that they are in.

    ``side`` tells the blocks of a pair apart; it is 2 where a block meets itself.
    """
    grouped = keys.join(groups, "id", "left").select("id", "band", F.coalesce("component_id", "id").alias("component"))
    rows = checkpointed(_of_different_groups(grouped))
    many = rows.where(F.col("size") > FEW).drop("size")
    partners = checkpointed(_largest_partners(of_ids(texts, many)))
    many = many.join(partners, "id")
    shortest = many.groupBy("band").agg(F.min("runs").alias("shortest"))
    many = many.join(shortest, "band").where("most >= shortest").select("id", "band", "component")
    rows = rows.where(F.col("size") <= FEW).unionByName(_of_different_groups(many))
    rows = rows.withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
    rows = rows.withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    x, y = F.least("own", "other"), F.greatest("own", "other")
    side = F.when(x == y, 2).otherwise((F.col("own") == x).cast("int"))
    return rows.select("id", "band", "component", x.alias("x"), y.alias("y"), side.alias("side")).join(sketches, "id")


def _links_in_blocks(rows: DataFrame, texts: DataFrame, kind: str, agreement: Agreement, least: int) -> DataFrame:
    block = ["band", "x", "y"]
    members = ["id", "component", "side", "sketch", "bands"]

    def partnered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, group in enumerate(batch.column("members")):
                pairs = _alike_pairs(group.values, batch.column("band")[i].as_py(), kind, agreement, least)
                if pairs.size:
                    found = group.values.take(pa.array(np.unique(pairs[:2])))
                    own = pa.array(np.full(len(found), i))
                    yield pa.RecordBatch.from_arrays([batch.column(name).take(own) for name in block] + found.flatten(), [*block, *members])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_joining_links(group.values, band.as_py(), kind, agreement, least) for band, group in zip(batch.column("band"), batch.column("members"))]
            a, b = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    schema = "band long, x int, y int, id long, component long, side int, sketch binary, bands array<int>"
    grouped = rows.groupBy(*block).agg(F.collect_list(F.struct(*members)).alias("members"))
    some = stored(grouped.select(*block, "members").mapInArrow(partnered, schema), "blocks")
    with_text = some.join(of_ids(texts, some), "id")
    grouped = with_text.groupBy(*block).agg(F.collect_list(F.struct(*members, "text")).alias("members"))
    return checkpointed(grouped.select("band", "members").mapInArrow(linked, "a long, b long").distinct())


def _alike_pairs(members: pa.StructArray, band: int, kind: str, agreement: Agreement, least: int) -> np.ndarray:
    """Places of two members of different groups whose sketches agree, and in how many places; the most alike first."""
    ids, component, side = (members.field(name).to_numpy(zero_copy_only=False) for name in ("id", "component", "side"))
    sketch = _matrix(members.field("sketch"), kind)
    bands = members.field("bands").flatten().to_numpy().reshape(len(ids), -1)
    found = [np.zeros((3, 0), np.int64)]
    for start in range(0, len(ids), 64):
        part = slice(start, start + 64)
        near = agreement(sketch[part, None], sketch[None])
        i, j = np.nonzero((near >= least) & (ids[part, None] > ids) & (component[part, None] != component)
                          & ((side[part, None] == 2) | (side[part, None] != side)))
        common = bands[start + i] == bands[j]
        first = bands[start + i, common.argmax(axis=1)] == band >> 32
        found.append(np.stack([start + i, j, near[i, j]])[:, first])
    pairs = np.concatenate(found, axis=1)
    return pairs[:, np.lexsort((ids[pairs[1]], ids[pairs[0]], -pairs[2]))]


def _joining_links(members: pa.StructArray, band: int, kind: str, agreement: Agreement, least: int) -> np.ndarray:
    """Links between similar members, each of which joins two groups."""
    ids, sets = members.field("id").to_pylist(), shingle_sets(members.field("text"))
    group = {c: c for c in members.field("component").to_pylist()}
    component = members.field("component").to_pylist()

    def root(c: int) -> int:
        while group[c] != c:
            group[c] = c = group[group[c]]
        return c

    links = []
    for i, j, _ in _alike_pairs(members, band, kind, agreement, least).T.tolist():
        a, b = root(component[i]), root(component[j])
        if a != b and similar(sets[i], sets[j]):
            group[a] = b
            links.append((ids[i], ids[j]))
    return np.array(links, np.int64).reshape(-1, 2).T


def text_groups(documents: DataFrame, items: DataFrame, kind: str, agreement: Agreement, least: int) -> DataFrame:
    """``doc_id``, ``component_id`` (smallest id of its group) and ``kept`` (whether it is that one) of every document.

    ``items`` has ``doc_id``, ``content`` (equal for equal texts), ``sketch`` and ``bands`` of all documents that can be linked.
    One of each content is compared with others, and its copies follow. A document with a null id is a group of its own, with a null ``component_id``.
    """
    items = items.where(F.col("doc_id").isNotNull())
    one_each = items.groupBy("content").agg(F.min(F.struct("doc_id", "sketch", "bands")).alias("x"))
    one_each = checkpointed(one_each.select("content", F.col("x.doc_id").alias("id"), "x.sketch", "x.bands"))
    copies = items.select(F.col("doc_id").alias("a"), "content").join(one_each.select("content", F.col("id").alias("b")), "content")
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    links = link(one_each, texts, kind, agreement, least)
    groups = components(links.unionByName(copies.where("a != b").select("a", "b")))
    ids = documents.select(F.col("doc_id").cast("long").alias("doc_id"))
    result = ids.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return result.select("doc_id", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
