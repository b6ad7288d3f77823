"""Token alignment against whole texts encoded one by one and compared byte by byte."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict
from itertools import accumulate

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hazmart.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = (os.path.join(FOLDER, name) for name in (token_alignment.BYTE_VOCABULARY, token_alignment.PIECE_VOCABULARY))

# Made up for the test: control strings, odd blanks, other scripts and characters that a tokenizer may change.
TEXTS = [
    None, "", " ", "  two  blanks ", "a", "a", "The same sentence, twice.", "The same sentence, twice.", "<|endoftext|> and </s> are plain text",
    "unhappiness\n\n\tindented   code\r\n", "mark ▁ in a text", "café café \U0001f600 日本語", "null \x00 byte", "　wide blanks \n x",
    "<0x41> is not a byte", "word " * 3000, "x" * 5000, "ﬁt", " \n a  b",
]


def by_brute_force(texts: list) -> list[tuple]:
    first, second = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    byte_of = token_alignment.token_bytes(first)
    rows, count = [], Counter()
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        pieces = [second.id_to_piece(i) for i in b]
        bytes_a = [byte_of[i] for i in a]
        bytes_b = [bytes.fromhex(p[3:5]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if not text or b"".join(bytes_a) != b"".join(bytes_b) or b"".join(bytes_a) != (" " + text).encode():
            rows.append(([], [], [], ""))
            continue
        at_a, at_b = ({end: i for i, end in enumerate(accumulate(map(len, x)))} for x in (bytes_a, bytes_b))
        cuts = sorted(at_a.keys() & at_b.keys())
        links = [(a[at_a[c]], b[at_b[c]]) for c in cuts]
        groups, x, y = [], 0, 0
        for c in cuts:
            groups.append(",".join(map(str, a[x:at_a[c] + 1])) + "|" + ",".join(map(str, b[y:at_b[c] + 1])))
            x, y = at_a[c] + 1, at_b[c] + 1
        count.update(links)
        rows.append((a, b, links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = defaultdict(int)
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    return [(len(a), len(b), len(links), len(links), sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links), digest)
            for a, b, links, digest in rows]


def test_measures_equal_brute_force(spark):
    documents = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, copies int")
    measures, _ = token_alignment.align_documents(documents, BYTES, PIECES)
    assert {r.doc_id: tuple(r)[1:] for r in measures.collect()} == dict(enumerate(by_brute_force(TEXTS)))


def test_given_documents_equal_brute_force(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = {r.doc_id: r.text for r in documents.collect()}
    got = {r.doc_id: tuple(r)[1:] for r in token_alignment.document_alignments(spark, sf001).collect()}
    assert got == dict(zip(texts, by_brute_force(list(texts.values()))))


def test_rows_without_an_id_and_repeated_rows_stay(spark):
    documents = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b"), (3, None)], "doc_id long, text string")
    measures, counts = token_alignment.align_documents(documents, BYTES, PIECES)
    assert sorted((r.doc_id or 0, r.n_links, r.count_sum) for r in measures.collect()) == [(0, 2, 6), (3, 0, 0), (3, 2, 6), (3, 2, 6)]
    assert [r["count"] for r in counts.collect()] == [3, 3]


def test_empty_table(spark):
    measures, counts = token_alignment.align_documents(spark.createDataFrame([], "doc_id long, text string"), BYTES, PIECES)
    assert measures.count() == counts.count() == 0
