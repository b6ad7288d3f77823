"""Quality rules: statistics against a plain count, and verdicts against texts of known quality."""

from __future__ import annotations

import random
import re
from collections import Counter

from hazmart.llm import rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text: str) -> dict:
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    twice = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if twice[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(c in "#*$%&|<>" for c in text),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered),
            "base_failed": len(words) < 20 or 100 * len(covered) > 30 * len(words)}


def test_statistics_equal_a_plain_count(spark):
    rng = random.Random(1)
    texts = [None, "", " ", "\n\n", "a b \x0b c\x1c", "x " * 7, "x " * 8, "x " * 9, "a b c d e f g h " * 2, "one\ntwo\none\n \ntwo\rone\n",
             "é# <b>|</b> $$ \U0001f600", "w " * 3000 + "end"]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(60))) + rng.choice(["", "\n"]) for _ in range(150)]
    texts += ["\n".join(" ".join(rng.choices(["aa", "b", "#", "é"], k=3)) for _ in range(rng.randrange(12))) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = rules.judge(docs).collect()
    assert len(got) == len(texts)
    for row in got:
        expected = plain(texts[row.doc_id] or "")
        assert {k: row[k] for k in expected} == expected, texts[row.doc_id]
        assert not (row.base_failed and row.kept)


def test_good_texts_stay_and_bad_ones_go(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(2, 9)))
    good = [".\n".join(" ".join(word() for _ in range(12)).capitalize() for _ in range(6)) for _ in range(300)]
    bad = [" ".join(word().upper() + "!!" for _ in range(60)) for _ in range(25)]
    bad += [" ".join(word() + rng.choice(["###", "$$$"]) for _ in range(60)) for _ in range(25)]
    rows = [(i, t) for i, t in enumerate(good + bad)]
    kept = {r.doc_id for r in rules.judge(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r.kept}
    assert kept == set(range(len(good)))


def test_empty_table(spark):
    assert rules.judge(spark.createDataFrame([], "doc_id long, text string")).count() == 0
