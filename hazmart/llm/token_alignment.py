"""How the tokens of two tokenizers line up, over all documents.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, the two are
linked, and the places of all links cut the tokens into groups that cover the same bytes.
How often the corpus links two ids tells which id of one vocabulary stands for which of the other.

Copies of a text have the same links, so the work is done once for each distinct text:

1. Documents are grouped by their full text and counted.
2. Every distinct text is encoded by both tokenizers and aligned.
3. A text's links count as often as it has copies. The measures are joined back to the documents.

No token of either vocabulary holds a space after another character that isn't blank. So texts are cut
there, and a process aligns a word once and remembers it.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hazmart.llm.bpe import slices, token_bytes
from hazmart.llm.tables import checkpointed, join_by_count, read_table, stored

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Characters that are encoded together, which bounds memory.
BATCH_CHARS = 400_000
#: Characters of the words that a process remembers before it starts anew.
KNOWN_CHARS = 3_000_000
#: A last blank stays with its word, as the piece tokenizer gives no token for a blank that it added to nothing.
_WORD_CUT = re.compile(r"(?<=\S)(?= .)", re.DOTALL)
_BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")

def gathered(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``values`` with these starts and sizes, one after the other."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


class Aligner:
    """Aligns texts, each with a space in front, which one tokenizer adds by itself.

    What is known of a word: its number of tokens A, of tokens B and of links (``sizes``), its links as
    ``a << 32 | b``, and its tokens in the order of their groups (``shown``), as places in a list that
    holds every id with each mark that can follow it.
    """

    def __init__(self, byte_path: str, piece_path: str):
        self.byte_tokenizer = Tokenizer.from_file(byte_path)
        self.byte_tokenizer.no_truncation()
        self.byte_tokenizer.no_padding()
        self.byte_tokenizer.encode_special_tokens = True  # their strings in a text are plain text
        self.pieces = SentencePieceProcessor(model_file=piece_path)
        self.bytes = (token_bytes(self.byte_tokenizer),
                      [self._piece_bytes(self.pieces.id_to_piece(i)) for i in range(self.pieces.get_piece_size())])
        self.lengths = [np.array([len(x) for x in table]) for table in self.bytes]
        self.marked = [f"{i}{mark}" for table, marks in zip(self.bytes, (",|", ",;")) for i in range(len(table)) for mark in marks]
        self._forget()

    @staticmethod
    def _piece_bytes(piece: str) -> bytes:
        code = _BYTE_PIECE.fullmatch(piece)
        return bytes([int(code[1], 16)]) if code else piece.replace("▁", " ").encode()

    def _forget(self) -> None:
        self.index: dict[str, int] = {}
        self.known_chars = 0
        self.sizes, self.links, self.shown = np.zeros((0, 3), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _learn(self, words: list[str]) -> None:
        """Encodes and aligns new words, all at once. A word that a tokenizer changes has no tokens."""
        texts = [word.encode() for word in words]
        encoded = ([x.ids for x in self.byte_tokenizer.encode_batch_fast(words, add_special_tokens=False)],
                   self.pieces.encode([word[1:] for word in words], num_threads=1))
        whole = b"".join(texts)
        if any(b"".join([table[i] for i in chain.from_iterable(ids)]) != whole for table, ids in zip(self.bytes, encoded)):
            same = [all(b"".join([table[i] for i in ids[k]]) == text for table, ids in zip(self.bytes, encoded)) for k, text in enumerate(texts)]
            encoded = tuple([x if ok else [] for x, ok in zip(ids, same)] for ids in encoded)
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(ids)) for ids in encoded)
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in encoded)
        end_a, end_b = (np.cumsum(length[ids]) for length, ids in zip(self.lengths, (a, b)))
        partner = np.searchsorted(end_b, end_a)
        last_a = np.flatnonzero(end_b[partner] == end_a)  # places where a token of each side ends
        last_b = partner[last_a]
        is_last_a, is_last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        is_last_a[last_a] = is_last_b[last_b] = 1
        group_a, group_b = np.cumsum(is_last_a) - is_last_a, np.cumsum(is_last_b) - is_last_b
        shown = np.empty(len(a) + len(b), np.int32)
        shown[np.arange(len(a)) + np.append(0, last_b + 1)[group_a]] = 2 * a + is_last_a
        shown[np.arange(len(b)) + (last_a + 1)[group_b]] = 2 * (len(self.bytes[0]) + b) + is_last_b
        links_before = np.append(0, np.cumsum(is_last_a))
        word_ends = np.cumsum(n_a)
        sizes = np.stack([n_a, n_b, links_before[word_ends] - links_before[word_ends - n_a]], axis=1)
        self.index |= zip(words, range(len(self.index), len(self.index) + len(words)))
        self.known_chars += sum(map(len, words))
        self.sizes = np.concatenate((self.sizes, sizes))
        self.links = np.concatenate((self.links, a[last_a] << 32 | b[last_b]))
        self.shown = np.concatenate((self.shown, shown))

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, np.ndarray, str]]:
        """For each text its number of tokens A and B, its links, and its groups as text; nothing for one that is empty or changed by a tokenizer."""
        words = [_WORD_CUT.split(" " + text) if text else [] for text in texts]
        if self.known_chars > KNOWN_CHARS:
            self._forget()
        new = list(set(chain.from_iterable(words)).difference(self.index))
        if new:
            self._learn(new)
        tokens = self.sizes[:, 0] + self.sizes[:, 1]
        first_token, first_link = np.cumsum(tokens) - tokens, np.cumsum(self.sizes[:, 2]) - self.sizes[:, 2]
        for each in words:
            at = np.fromiter(map(self.index.__getitem__, each), np.int64, len(each))
            n_a, n_b, n_links = self.sizes[at].T
            if not n_a.all():
                at = at[:0]
                n_a = n_b = n_links = at
            shown = gathered(self.shown, first_token[at], tokens[at]).tolist()
            yield (int(n_a.sum()), int(n_b.sum()), gathered(self.links, first_link[at], n_links),
                   "".join(map(self.marked.__getitem__, shown))[:-1])


@cache
def aligner(byte_path: str, piece_path: str) -> Aligner:
    """One per Python process, so that words are remembered from batch to batch. Spark's tasks already use all cores."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Aligner(byte_path, piece_path)


def aligned_texts(texts: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """``text_sha256``, ``copies``, the measures of every text of ``texts`` (``text``, ``copies``), and ``links``: its distinct linked ids with their number."""
    link_type = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in slices(batch, "text", BATCH_CHARS):
                rows, pairs, numbers = [], [], []
                for text, (n_a, n_b, links, groups) in zip(part, aligner(byte_path, piece_path).align(part)):
                    each, number = np.unique(links, return_counts=True)
                    pairs.append(each)
                    numbers.append(number)
                    digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
                    rows.append((hashlib.sha256(text.encode()).digest(), n_a, n_b, len(links), digest))
                ids = np.concatenate(pairs)
                links = pa.StructArray.from_arrays(
                    [pa.array(x.astype(np.int32)) for x in (ids >> 32, ids & 0xFFFFFFFF, np.concatenate(numbers))], fields=list(link_type))
                ends = np.cumsum([0, *map(len, pairs)], dtype=np.int32)
                key, n_a, n_b, n_links, digests = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key, pa.binary()), batch.column("copies").slice(first, len(part)), pa.array(n_a, pa.int64()),
                     pa.array(n_b, pa.int64()), pa.array(n_links, pa.int64()), pa.array(digests), pa.ListArray.from_arrays(ends, links)],
                    ["text_sha256", "copies", "n_a", "n_b", "n_links", "groups_sha256", "links"])

    return texts.select("text", "copies").mapInArrow(
        run, "text_sha256 binary, copies long, n_a long, n_b long, n_links long, groups_sha256 string, links array<struct<a:int,b:int,n:int>>")


def link_counts(texts: DataFrame) -> DataFrame:
    """How often the corpus links two ids: ``a``, ``b``, ``count``, ``best`` (no other ``a`` has a higher count for this ``b``), and ``texts`` that do so."""
    each = texts.select("copies", F.inline("links"))
    counts = each.groupBy("a", "b").agg(F.sum(F.col("n") * F.col("copies")).alias("count"), F.count("*").alias("texts"))
    counts = checkpointed(counts)
    highest = counts.groupBy("b").agg(F.max("count").alias("_highest"))
    return counts.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("_highest")).alias("best"), "texts")


def align_documents(documents: DataFrame, byte_path: str, piece_path: str) -> tuple[DataFrame, DataFrame]:
    """The measures of every document, and the counts of all linked ids (:func:`link_counts`).

    A document has ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``, ``n_best`` (links that are the best for
    their id B), ``count_sum`` (the counts of its links) and ``groups_sha256``. Texts that are null, empty or changed
    by a tokenizer have no tokens, and an empty digest. Every row of ``documents`` gives a row, also if its id is null
    or repeated; further columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    distinct = documents.groupBy(text.alias("text")).agg(F.count("*").alias("copies"))
    texts = stored(aligned_texts(distinct, byte_path, piece_path).withColumn("text_id", F.monotonically_increasing_id()), "alignments")
    counts = checkpointed(link_counts(texts))
    linked = join_by_count(texts.select("text_id", F.inline("links")), counts, ["a", "b"], "texts")
    sums = linked.groupBy("text_id").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    measures = checkpointed(texts.drop("links").join(sums, "text_id", "left").select(
        "text_sha256", "copies", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"))
    ids = documents.select(documents["doc_id"].cast("long"), F.unhex(F.sha2(text, 256)).alias("text_sha256"))
    return join_by_count(ids, measures, ["text_sha256"], "copies").drop("text_sha256", "copies"), counts.drop("texts")


def document_alignments(spark: SparkSession, location: str) -> DataFrame:
    """Alignment measures of the table ``documents``, with the tokenizer files in the folder ``TOKENIZER_DIR``."""
    folder = os.environ["TOKENIZER_DIR"]
    documents = read_table(spark, location, "documents")
    return align_documents(documents, os.path.join(folder, BYTE_VOCABULARY), os.path.join(folder, PIECE_VOCABULARY))[0]
