r"""Quality rules under weak supervision.

Each rule votes that a text is good (1) or bad (-1), or abstains (0). No rule has
to be right: expectation maximisation estimates from the votes alone how often each
rule votes either way on good and on bad texts, and combines the votes into the
probability that a text is good. Texts below ``LEAST_QUALITY`` are not kept, nor are
those that fail the base rules.

The estimation works on counts of equal vote patterns, of which there are at most
three to the power of the number of rules, whatever the corpus. All of it is
DataFrame operations. Words are runs of characters other than ASCII blanks. Null
texts count as empty; repeated rows and extra columns change nothing.
"""

from __future__ import annotations

from functools import reduce
from math import log
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazmart.llm.tables import checkpointed, read_table

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
LEAST_QUALITY = 0.5
ROUNDS = 25

RULES = ("symbols", "marks", "plain_words", "word_length", "repeated_words", "repeated_lines", "same_neighbours")


def text_statistics(documents: DataFrame) -> DataFrame:
    """Counts per document that the rules judge by, one pass over the texts.

    ``n_repeat_words`` counts the words in windows of eight words that occur twice or
    more in the text, the first occurrence included. Windows are compared by a 64-bit hash.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    # Most characters are letters: without them, the other characters are counted on a fraction of the text.
    rows = rows.withColumns({
        "_rest": F.regexp_replace("text", r"[\p{L}\p{M}.,;:?]+", ""),
        "words": F.array_remove(F.split("text", BLANKS), "")})
    windows = rows.withColumn("_hashes", F.transform("words", lambda w: F.xxhash64(w)))
    # Hashes of two, four and eight words: each step joins two neighbouring windows of the step before.
    for name, before, width in (("_two", "_hashes", 1), ("_four", "_two", 2), ("_windows", "_four", 4)):
        windows = windows.withColumn(name, F.zip_with(*_shifted(before, width), lambda a, b: F.xxhash64(a, b)))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    in_rest = lambda pattern: (F.length("_rest") - F.length(F.regexp_replace("_rest", pattern, ""))).cast("long")
    counted = windows.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), (F.length("text") - in_rest(BLANKS)).cast("long").alias("word_chars"),
        in_rest(f"[{SYMBOLS}]+").alias("n_symbols"), lines.alias("_lines"), "_windows",
        F.size(F.filter(F.zip_with(*_shifted("_hashes", 1), lambda a, b: a == b), lambda same: same)).cast("long").alias("n_same_neighbours"),
        # Characters that ordinary prose has few of, and words with a character other than letters and stops.
        F.length(F.regexp_replace("_rest", r"[\p{N}\s'-]+", "")).cast("long").alias("n_marks"),
        F.size(F.array_remove(F.split("_rest", BLANKS), "")).cast("long").alias("n_odd_words"))
    return _with_repeat_words(counted).select(
        "doc_id", "n_words", "word_chars", "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size("_lines").cast("long").alias("n_lines"), "n_repeat_words", "n_same_neighbours", "n_marks", "n_odd_words")


def _shifted(array: str, by: int) -> tuple[Column, Column]:
    """The array without its last ``by`` elements, and without its first."""
    left = F.greatest(F.size(array) - by, F.lit(0))
    return F.slice(array, 1, left), F.slice(array, by + 1, left)


def _with_repeat_words(rows: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``, the words covered by the windows whose hash occurs more than once.

    Only texts with such a window sort theirs: sorted by hash and place, equal windows are neighbours.
    """
    repeats = F.size("_windows") > F.size(F.array_distinct("_windows"))
    sorted_windows = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("_sorted", F.when(repeats, sorted_windows))
    equal = F.zip_with(*_shifted("_sorted", 1), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    places = F.sort_array(F.array_distinct(F.flatten(F.filter(equal, lambda pair: pair.isNotNull()))))
    covered = F.aggregate(
        places, F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda so_far, i: F.struct(
            (so_far["words"] + i + WINDOW - F.greatest(so_far["end"], i)).alias("words"), (i + WINDOW).alias("end")),
        lambda x: x["words"])
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))


def votes(statistics: DataFrame) -> DataFrame:
    """Adds one column per rule: -1 for bad, 1 for good, 0 (no opinion) in between and on texts of few words."""
    words = F.greatest("n_words", F.lit(1))
    share = lambda column: F.col(column) / words
    vote = lambda value, good, bad: F.when(value > bad, -1).when(value <= good, 1).otherwise(0)
    length = F.col("word_chars") / words
    rules = {
        "symbols": vote(share("n_symbols"), 0.05, 0.1),
        "marks": vote(share("n_marks"), 0.1, 0.2),
        "plain_words": vote(share("n_odd_words"), 0.2, 0.3),
        "word_length": F.when((length < 2) | (length > 20), -1).when((length > 3) & (length < 12), 1).otherwise(0),
        "repeated_words": vote(share("n_repeat_words"), 0.05, 0.15),
        "repeated_lines": vote(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), 0.1, 0.2),
        "same_neighbours": vote(share("n_same_neighbours"), 0.05, 0.1)}
    return statistics.withColumns(
        {f"vote_{name}": F.when(F.col("n_words") >= LEAST_WORDS, rules[name]).otherwise(0) for name in RULES})


#: First guess of how often a rule votes "bad" on good and on bad texts, and of the share of good texts. The
#: guess also counts as so many texts, as a share of all, which keeps "good" and "bad" from changing places.
FIRST_GUESS = (0.02, 0.4)
FIRST_SHARE = 0.85
GUESS_WEIGHT = 0.05


def estimate(patterns: DataFrame) -> tuple[float, dict[str, tuple[float, float]]]:
    """Share of good texts, and how often each rule, when it votes, says "bad" of good and of bad texts.

    ``patterns`` has the votes and ``n``, how many texts vote so. What reaches the
    driver in a round is a handful of numbers for each rule.
    """
    # Sums of a weight over all texts, over those that a rule calls bad, and over those that it votes on.
    conditions = ["true"] + [f"vote_{rule} {test}" for rule in RULES for test in ("< 0", "!= 0")]
    sums = [F.expr(f"coalesce(sum(weight) filter (where {condition}), 0D)") for condition in conditions]
    share, errors = FIRST_SHARE, dict.fromkeys(RULES, FIRST_GUESS)
    everything = patterns.withColumn("weight", F.col("n").cast("double")).agg(*sums).first()
    n = everything[0]
    for _ in range(ROUNDS if n else 0):
        good = patterns.withColumn("weight", F.col("n") * quality(share, errors)).agg(*sums).first()
        bad = [x - y for x, y in zip(everything, good)]
        guess = GUESS_WEIGHT * n + 1
        before, share = share, min(max(good[0] / n, 0.001), 0.999)
        errors = {rule: tuple((found[2 * i + 1] + guess * FIRST_GUESS[kind]) / (found[2 * i + 2] + guess)
                              for kind, found in enumerate((good, bad))) for i, rule in enumerate(RULES)}
        if abs(before - share) < 1e-5:
            break
    return share, errors


def quality(share: float, errors: dict[str, tuple[float, float]]) -> Column:
    """Probability that a text with these votes is good."""
    prior = log(share / (1 - share)) / len(RULES)

    def evidence(rule: str) -> Column:
        on_good, on_bad = errors[rule]
        by_vote = (log(on_good / on_bad), 0.0, log((1 - on_good) / (1 - on_bad)))
        # In an array, the numbers stay out of the generated code, which every round can then use again.
        return F.get(F.array(*[F.lit(prior + x) for x in by_vote]), F.col(f"vote_{rule}") + 1)

    return 1 / (1 + F.exp(-reduce(add, map(evidence, RULES))))


def judge(documents: DataFrame) -> DataFrame:
    """The statistics of every document, ``base_failed``, its ``quality`` and whether it is ``kept``.

    The base rules fail a text of fewer than twenty words, and one with over 30 % of its words in repeated windows.
    """
    voted = checkpointed(votes(text_statistics(documents)))
    columns = [f"vote_{rule}" for rule in RULES]
    # Short texts say nothing about the rules. Patterns are few, so one task reads them in every round.
    patterns = voted.where(F.col("n_words") >= LEAST_WORDS).groupBy(*columns).agg(F.count("*").alias("n"))
    patterns = checkpointed(patterns.repartition(1))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return voted.withColumns({"base_failed": failed, "quality": quality(*estimate(patterns))}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= LEAST_QUALITY))


def document_verdicts(spark: SparkSession, location: str) -> DataFrame:
    return judge(read_table(spark, location, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
