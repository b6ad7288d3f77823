"""Secret scans against a plain statement of the known patterns, and against strings that are random or not."""

from __future__ import annotations

import hashlib
import random
import re
import string

from hazmart.llm import secrets

# Made-up credentials.
TEXTS = [None, "", "password = hunter2x", "PassWord: 'abc'", "secret: token: abcdefg", "api_key=\"A.b/c+d=\" tokEN=  x",
         "AKIA" + "Z" * 16, "AKIA" + "Z" * 15, "AKIAAKIA" + "9" * 20 + "b", "0123456789abcdef" * 2, "g" + "a" * 23 + "G", "ſecret=abcdefgh",
         "İ \U0001f600 token=abcdef, " + "f" * 24, "passwd" * 3 + "=qwertz", "toKen=abcdefghi"]


def plain(text: str) -> list[tuple[int, int, int]]:
    letters = lambda word: "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in word)
    words = "|".join(map(letters, ("password", "passwd", "secret", "token", "api_?key")))
    found = [(m.start(), 0, m.end()) for m in re.finditer(
        rf"""({words})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_known_patterns(spark):
    rng = random.Random(3)
    parts = ["secret", "token", "AKIA", "api_key", "=", ": ", "'", "a1b2c3", "ABCDEF0123456789", "deadbeef" * 3, " ", "é", "."]
    texts = TEXTS + ["".join(rng.choices(parts, k=30)) for _ in range(300)]
    for text in texts:
        assert secrets.base_spans(text or "") == plain(text or ""), text


def test_report_columns(spark, scratch):
    spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id int, text string, spans string").write.parquet(
        f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in secrets.document_secrets(spark, scratch).collect()}
    for i, text in enumerate(TEXTS):
        base = ",".join(f"{secrets.KINDS[k]}:{s}:{e}" for s, k, e in plain(text or ""))
        assert got[i].base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert (got[i].n_assign, got[i].n_access, got[i].n_hex) == tuple(sum(k == n for _, k, _ in plain(text or "")) for n in range(3))
        assert set(filter(None, base.split(","))) <= set(got[i].spans.split(","))


def test_random_strings_are_found_and_words_are_not(spark):
    rng = random.Random(7)
    key = lambda n: "".join(rng.choices(string.ascii_letters + string.digits, k=n))
    keys = [f"see {key(40)} here" for _ in range(200)]
    words = ["Donaudampfschifffahrtsgesellschaft", "some_long_identifier_in_a_program", "path/to/some/other/folder/file",
             "AAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAA", "-" * 60, "1234567890" * 4, "internationalization-and-localization"] * 30
    rows = [(i, t) for i, t in enumerate(keys + words)]
    found = {r.doc_id for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r.spans}
    assert len([i for i in found if i < 200]) >= 190
    assert not [i for i in found if i >= 200 and rows[i][1] != "1234567890" * 4]


def test_redaction(spark):
    rows = [(1, "a token=abcdef z", "s", 16), (2, "clean", "s", 5), (3, None, None, None), (4, "é AKIA" + "Q" * 20, "s", 26),
            (5, "secret=" + "ab12" * 8, "s", 39)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    got = {r.doc_id: r for r in secrets.redacted(docs).collect()}
    assert secrets.redacted(docs).columns == docs.columns
    assert {i: r.text for i, r in got.items()} == {1: "a [secret] z", 2: "clean", 3: None, 4: "é [secret]", 5: "[secret]"}
    assert got[1].n_chars == len("a [secret] z") and got[2].n_chars == 5


def test_empty_table(spark):
    assert secrets.find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
