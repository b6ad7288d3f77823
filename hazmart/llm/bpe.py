"""Byte-level BPE over whole texts of any length, by tree concatenation.

A byte-level tokenizer first splits a text into pieces (words, numbers, runs of
marks or blanks) and merges bytes inside each piece. The cost of one piece
grows faster than its length, and a piece can be a whole document: encoded
data, or a script without blanks. So texts are cut where a piece must end
anyway, and a longer piece is halved again and again:

1. The halves are encoded independently, all of them in one parallel batch.
2. At each join, a window of tokens from both sides is encoded again. When its
   first token is one the left side had and its last token is one the right
   side had, every pair of neighbours in the joined sequence is a pair that BPE
   itself produced, and such a sequence is BPE's own. Until then it grows.

The ids equal those of encoding the whole text at once. Null texts count as
empty and get no tokens; repeated rows stay.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from hazmart.llm.tables import read_table

#: Characters that are encoded at once. Longer texts are cut at blanks, longer pieces are halved.
PART_CHARS = 20_000
#: Characters of one library call, which bounds its memory.
BATCH_CHARS = 400_000
FIRST_WINDOW = 4
VOCABULARY = "byte_bpe_50k.json"

#: No piece holds a character that is not blank followed by one that is.
_SAFE_CUT = regex.compile(r"(?<=\S)(?=\s)")
#: The same for the two commonest blanks, which is faster.
_WORD_CUT = re.compile(r"(?=[ \n])(?<=\S)")
#: Characters of the words that a process remembers before it starts anew.
KNOWN_CHARS = 4_000_000

#: The ids of a word or longer part, the same joined by commas, and the bytes that they stand for.
Encoded = tuple[list[int], str, bytes]


class Codec:
    """Encoder and decoder for one tokenizer file."""

    def __init__(self, path: str, part_chars: int = PART_CHARS):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.part_chars = part_chars
        self.bytes = token_bytes(self.tokenizer)
        self.known: dict[str, Encoded] = {}
        self.known_chars = 0
        self.shown = [str(i) for i in range(max(self.tokenizer.get_vocab().values(), default=0) + 1)]
        added = self.tokenizer.get_added_tokens_decoder()
        self.special = regex.compile("|".join(regex.escape(x.content) for x in added.values())) if added else None

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of every text."""
        return [list(chain.from_iterable([x[0] for x in words])) for words in self.encode_words(texts)]

    def encode_words(self, texts: list[str]) -> list[list[Encoded]]:
        """Every text as its encoded words and longer pieces, in order. Parts of all texts share the library's batches."""
        plans = [self._parts(text) for text in texts]
        parts = iter(self._encode_batches([half for plan in plans for piece in plan for half in piece]))
        result = []
        for plan in plans:
            whole: list[Encoded] = []
            for piece in plan:
                encoded = [next(parts) for _ in piece]
                if len(piece) == 1:
                    whole += encoded[0]
                else:
                    whole.append(self._entry(self._tree(piece, [list(chain.from_iterable([x[0] for x in words])) for words in encoded])))
            result.append(whole)
        return result

    def _entry(self, ids: list[int]) -> Encoded:
        return ids, ",".join([self.shown[i] for i in ids]), b"".join([self.bytes[i] for i in ids])

    def _encode_batches(self, parts: list[str]) -> Iterator[list[Encoded]]:
        batch, size = [], 0
        for part in parts:
            batch.append(part)
            size += len(part)
            if size >= BATCH_CHARS:
                yield from self._by_word(batch)
                batch, size = [], 0
        yield from self._by_word(batch)

    def _by_word(self, parts: list[str]) -> Iterator[list[Encoded]]:
        """Each part as its words; only new words go through the library."""
        words = [_WORD_CUT.split(part) for part in parts]
        if self.known_chars > KNOWN_CHARS:
            self.known, self.known_chars = {}, 0
        known = self.known
        new = list(set(chain.from_iterable(words)).difference(known))
        for word, encoded in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            known[word] = self._entry(encoded.ids)
        self.known_chars += sum(map(len, new))
        for each in words:
            yield [known[word] for word in each]

    def _parts(self, text: str) -> list[list[str]]:
        """The text as independent pieces, each a list of one string, or of the leaves of its tree."""
        if len(text) <= self.part_chars:
            return [[text]]
        plan, start = [], 0
        while len(text) - start > self.part_chars:
            cut = self._last_cut(text, start, start + self.part_chars)
            if cut is None:
                found = _SAFE_CUT.search(text, start + self.part_chars)
                cut = found.start() if found else len(text)
                plan += self._unsplit(text[start:cut])
            else:
                plan.append([text[start:cut]])
            start = cut
        return [*plan, [text[start:]]] if start < len(text) else plan

    @staticmethod
    def _last_cut(text: str, start: int, end: int) -> int | None:
        for at in range(end, start, -1):
            if text[at].isspace() and not text[at - 1].isspace():
                return at
        return None

    def _unsplit(self, run: str) -> list[list[str]]:
        """A run without safe cuts, by the tokenizer's own split; special tokens stand alone."""
        plan, end = [], 0
        for special in self.special.finditer(run) if self.special else ():
            plan += [*self._pieces(run[end:special.start()]), [special.group()]]
            end = special.end()
        return plan + self._pieces(run[end:])

    def _pieces(self, run: str) -> list[list[str]]:
        """Groups of whole pieces. Blanks can only lead a run; each piece of them stands alone, as what follows decides its end."""
        plan, start, end = [], 0, 0
        for _, (first, last) in self.tokenizer.pre_tokenizer.pre_tokenize_str(run) if run else ():
            if last - first > self.part_chars or run[last - 1].isspace():
                plan += [[run[start:first]]] if start < first else []
                plan.append(self._halves(run[first:last]))
                start = last
            elif last - start > self.part_chars:
                plan.append([run[start:first]])
                start = first
            end = last
        return plan + ([[run[start:end]]] if start < end else [])

    def _halves(self, piece: str) -> list[str]:
        if len(piece) <= self.part_chars:
            return [piece]
        middle = len(piece) // 2
        return self._halves(piece[:middle]) + self._halves(piece[middle:])

    def _tree(self, leaves: list[str], encoded: list[list[int]]) -> list[int]:
        """Joins neighbours level by level until one sequence is left."""
        while len(encoded) > 1:
            encoded = [self._join(*encoded[i:i + 2]) if i + 1 < len(encoded) else encoded[i]
                       for i in range(0, len(encoded), 2)]
        return encoded[0]

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        n = FIRST_WINDOW
        while True:
            before, after = max(0, len(left) - n), min(len(right), n)
            middle = self._text(left, before, len(left), right, after)
            if middle is not None:
                start, window, end = middle
                again = self.tokenizer.encode(window, add_special_tokens=False).ids
                if (start == 0 or again[0] == left[start]) and (end == len(right) or again[-1] == right[end - 1]):
                    return left[:start] + again + right[end:]
            if before == 0 and after == len(right):
                raise ValueError("the ids of a piece do not decode to its text")
            n *= 2

    def _text(self, left: list[int], before: int, stop: int, right: list[int], after: int) -> tuple[int, str, int] | None:
        """The window's text, its edges moved out to token boundaries that are also character boundaries."""
        sizes = self.bytes
        while before > 0 and sizes[left[before]][0] & 0xC0 == 0x80:
            before -= 1
        while after < len(right) and sizes[right[after]][0] & 0xC0 == 0x80:
            after += 1
        window = b"".join(sizes[x] for x in (*left[before:stop], *right[:after]))
        return before, window.decode(), after

    def decode(self, ids: list[list[int]]) -> list[str]:
        """The text of each list of ids. Bytes that are no text, which only ids from elsewhere give, become U+FFFD."""
        return [b"".join([self.bytes[i] for i in x]).decode(errors="replace") for x in ids]


def token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of every token. Byte-level vocabularies write printable bytes as themselves, others from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {
        chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    table = [b""] * (max(vocabulary.values(), default=-1) + 1)
    for token, at in vocabulary.items():
        table[at] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
    return table


@cache
def codec(path: str) -> Codec:
    """One per Python process: loading a vocabulary takes longer than encoding a page. Spark's tasks already use all cores."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Codec(path)


def slices(batch: pa.RecordBatch, column: str, limit: int) -> Iterator[tuple[int, list[str]]]:
    """Runs of rows whose texts add up to about ``limit`` characters, with the first row's place."""
    first, texts, size = 0, [], 0
    for i, text in enumerate(batch.column(column)):
        texts.append(text.as_py() or "")
        size += len(texts[-1])
        if size >= limit:
            yield first, texts
            first, texts, size = i + 1, [], 0
    if texts:
        yield first, texts


def encode_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch, "text", BATCH_CHARS):
                ids = codec(vocabulary).encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), pa.array(ids, pa.list_(pa.int32()))],
                    ["doc_id", "ids"])

    return documents.select(documents["doc_id"].cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` they stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 128):
                part = batch.slice(start, 128)
                texts = codec(vocabulary).decode(part.column("ids").to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def token_digests(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Per document the number of tokens, and SHA-256 digests of its ids and of the text decoded from them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch, "text", BATCH_CHARS):
                encoded = codec(vocabulary).encode_words(texts)
                ids = [",".join([x[1] for x in words]) for words in encoded]
                decoded = [b"".join([x[2] for x in words]).decode(errors="replace") for words in encoded]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(first, len(texts)),
                    "n_tokens": pa.array([sum([len(x[0]) for x in words]) for words in encoded], pa.int64()),
                    "ids_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in ids],
                    "decoded_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in decoded]})

    return documents.select(documents["doc_id"].cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_tokens(spark: SparkSession, location: str) -> DataFrame:
    return token_digests(read_table(spark, location, "documents"), vocabulary_path())
