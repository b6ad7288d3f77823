"""Finding secrets in documents: known patterns, and a battery of randomness tests.

Keys and tokens without a known form still look random. A long run of key
characters is tested in the encoding that its characters suggest:

* its characters spread evenly over the alphabet (chi-squared),
* low and high characters alternate as often as chance has it (runs test),
* neighbours are uncorrelated (serial correlation).

A run that passes all three may be random, or just too short to tell. So it is
also compared with ordinary text, whose characters repeat more and change
between lower case, upper case and digits less often. The p-values of that
comparison are ranked among all candidates of similar length in the corpus, and
the Benjamini-Hochberg rule keeps the share of false findings in each length
class below ``FALSE_SHARE``.

Null texts count as empty; repeated rows and extra columns stay out of the way.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from hazmart.llm.tables import checkpointed, read_table, with_row_numbers

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile("AKIA[A-Z0-9]+")
_HEX = re.compile("[0-9a-f]{24,}")
_WORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")
_RUN = re.compile(r"[A-Za-z0-9+/_-]{20,}")

#: Inferred encodings, narrowest first: name, alphabet in code order.
_LOWER, _UPPER, _DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
ALPHABETS = [("hex", _DIGITS + "abcdef"), ("HEX", _DIGITS + "ABCDEF"), ("base32", _UPPER + "234567"),
             ("base36", _DIGITS + _LOWER), ("BASE36", _DIGITS + _UPPER), ("base62", _DIGITS + _UPPER + _LOWER),
             ("base64", _UPPER + _LOWER + _DIGITS + "+/"), ("base64url", _UPPER + _LOWER + _DIGITS + "-_")]
#: A random string fails one of the three tests by chance this often.
ALPHA = 0.003
FALSE_SHARE = 0.01
#: In ordinary text: how often two characters are equal, and how often the kind of character changes.
TEXT_REPEATS, TEXT_CHANGES = 0.065, 0.12
#: Length classes share one false-discovery limit each.
LENGTH_CLASSES = (24, 32, 40, 48, 64, 96, 128, 256)
#: Steps of -log10 p in the ranking.
STEP, STEPS = 0.25, 400


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of every match of the known patterns."""
    spans = []
    lowered = text.lower()
    if any(word in lowered for word in _WORDS):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return sorted(spans + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)])


def two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def looks_random(text: str, alphabet: str) -> bool:
    """Whether none of the three tests speaks against a random string over ``alphabet``."""
    n, k = len(text), len(alphabet)
    expected = n / k
    chi2 = sum(c * c for c in Counter(text).values()) / expected - n
    # Wilson-Hilferty: the cube root of chi-squared over its degrees of freedom is close to normal.
    spread = ((max(chi2, 0.0) / (k - 1)) ** (1 / 3) - (1 - 2 / (9 * (k - 1)))) / math.sqrt(2 / (9 * (k - 1)))
    if two_sided(spread) < ALPHA:
        return False
    codes = [alphabet.index(c) for c in text]
    high = [c >= k / 2 for c in codes]
    n1 = sum(high)
    n0 = n - n1
    if not n0 or not n1:
        return False
    mean = 1 + 2 * n0 * n1 / n
    variance = (mean - 1) * (mean - 2) / (n - 1)
    runs = 1 + sum(a != b for a, b in zip(high, high[1:]))
    if variance <= 0 or two_sided((runs - mean) / math.sqrt(variance)) < ALPHA:
        return False
    middle = sum(codes) / n
    square = sum((c - middle) ** 2 for c in codes)
    serial = sum((a - middle) * (b - middle) for a, b in zip(codes, codes[1:])) / square
    return two_sided((serial + 1 / n) * math.sqrt(n)) >= ALPHA


def unlike_text(text: str) -> float:
    """-log10 of the chance that ordinary text repeats characters so little and changes their kind so often."""
    n = len(text)
    pairs = n * (n - 1) / 2
    equal = sum(c * (c - 1) / 2 for c in Counter(text).values())
    repeats = (equal - pairs * TEXT_REPEATS) / math.sqrt(pairs * TEXT_REPEATS + n * n * TEXT_REPEATS / 20)
    kinds = [0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3 for c in text]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    switching = (changes - (n - 1) * TEXT_CHANGES) / math.sqrt((n - 1) * TEXT_CHANGES)
    together = (switching - repeats) / math.sqrt(2)
    p = math.erfc(together / math.sqrt(2)) / 2
    return -math.log10(p) if p > 0 else STEP * STEPS


def candidates(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Runs outside the known patterns that look random: start, end, length class and rank step."""
    found = []
    for run in _RUN.finditer(text):
        start, end = run.span()
        if any(s < end and start < e for s, _, e in taken):
            continue
        body = run.group()
        alphabet = next((a for _, a in ALPHABETS if set(body) <= set(a)), None)
        if alphabet and looks_random(body, alphabet):
            found.append((start, end, sum(len(body) >= x for x in LENGTH_CLASSES),
                          max(0, min(STEPS, int(unlike_text(body) / STEP)))))
    return found


SCAN_SCHEMA = ("doc_id long, base array<struct<start:int,kind:int,end:int>>, "
               "tested array<struct<start:int,end:int,length_class:int,step:int>>")


def scan(documents: DataFrame) -> DataFrame:
    """Per document the spans of the known patterns, and the candidates that passed the battery."""
    base_type = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
    tested_type = pa.list_(pa.struct([(n, pa.int32()) for n in ("start", "end", "length_class", "step")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, tested = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                spans = base_spans(text)
                base.append([dict(zip(("start", "kind", "end"), x)) for x in spans])
                tested.append([dict(zip(("start", "end", "length_class", "step"), x)) for x in candidates(text, spans)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(base, base_type), pa.array(tested, tested_type)], ["doc_id", "base", "tested"])

    return documents.select(documents["doc_id"].cast("long"), "text").mapInArrow(run, SCAN_SCHEMA)


def rank_limits(scanned: DataFrame) -> list[tuple[int, int]]:
    """Per length class the lowest rank step that the false-discovery limit allows.

    Works on counts per class and step: at most ``len(LENGTH_CLASSES) + 1`` times ``STEPS + 1`` rows, whatever the corpus.
    """
    counts = scanned.select(F.explode("tested").alias("t")).groupBy("t.length_class", "t.step").agg(F.count("*").alias("n"))
    by_class = Window.partitionBy("length_class")
    ranked = counts.select(
        "length_class", "step", F.sum("n").over(by_class).alias("all"),
        F.sum("n").over(by_class.orderBy(F.desc("step"))).alias("rank"))
    allowed = F.pow(F.lit(10.0), -F.col("step") * STEP) * F.col("all") <= FALSE_SHARE * F.col("rank")
    rows = ranked.where(allowed).groupBy("length_class").agg(F.min("step").alias("least")).collect()
    return [(r.length_class, r.least) for r in rows]


def find_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``: all findings of a document, ordered by start, then kind.

    ``kind`` is a position in ``KINDS``; starts and ends count code points.
    """
    scanned = checkpointed(scan(documents))
    kept = F.lit(False)
    found = F.col("tested")
    limits = rank_limits(scanned)

    def significant(run: Column) -> Column:
        result = kept
        for length_class, least in limits:
            result = result | ((run["length_class"] == length_class) & (run["step"] >= least))
        return result

    random = F.transform(F.filter(found, significant), lambda x: F.struct(
        x["start"].alias("start"), F.lit(KINDS.index("random")).alias("kind"), x["end"].alias("end")))
    return scanned.select("doc_id", "base", F.array_sort(F.concat("base", random)).alias("spans"))


def _joined(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, location: str) -> DataFrame:
    """Per document the number of findings of each known pattern, a digest of their spans, and all spans."""
    found = find_secrets(read_table(spark, location, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(_joined(F.col("base")), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def redacted(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``documents`` with every finding replaced by ``mark``, and ``n_chars`` counted anew where the text changed.

    Overlapping findings are replaced together. Rows without findings stay as they are. Every row is redacted
    by the findings of its own text, whether its id is null or repeated.
    """
    rows = with_row_numbers(documents)
    spans = find_secrets(rows.select(F.col("_row").alias("doc_id"), "text")).where(F.size("spans") > 0)
    spans = spans.select(F.col("doc_id").alias("_row"), F.col("spans").alias("_spans"))
    marked = F.aggregate(
        "_spans", F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda so_far, x: F.struct(
            F.when(x["start"] >= so_far["at"], F.concat(
                so_far["done"], F.substring(F.col("text"), so_far["at"] + 1, x["start"] - so_far["at"]), F.lit(mark)))
            .otherwise(so_far["done"]).alias("done"),
            F.greatest(so_far["at"], x["end"]).alias("at")),
        lambda last: F.concat(last["done"], F.substring(F.col("text"), last["at"] + 1, F.length("text"))))
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(marked)
    joined = rows.join(spans, "_row", "left").withColumn("_text", text)
    size = F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(F.length("_text").cast("long"))
    return joined.withColumn("n_chars", size).withColumn("text", F.col("_text")).select(*documents.columns)
