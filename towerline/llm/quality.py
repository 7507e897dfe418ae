"""Quality rules: fixed limits on word counts and repeats, then a learned decision list.

The list is learned by sequential covering.  A rule starts empty and grows by the threshold
condition that best singles out low-quality documents, then loses conditions that do not
help on documents set aside for pruning.  The documents it covers are removed and the next
rule is learned, until none is precise enough.  The rules become one ordered Spark
``CASE WHEN``, so applying them needs no Python.
"""

from __future__ import annotations

from itertools import pairwise
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from towerline.llm.tables import WORD, documents
from towerline.sources.tables import read_table

LEAST_WORDS = 50
# Percent of words that may lie in repeated windows.
MOST_REPEATED = 50
WINDOW = 3
SYMBOLS = "#*$%&|<>"
# Labelled documents that the rules are learned from, at most.
SAMPLE = 20_000
# Share of low-quality documents among those a rule covers, on the pruning set.
PRECISION = 0.95
LEAST_COVERED = 10
MOST_CONDITIONS = 3
THRESHOLDS = 40

# What the learned rules look at: shares and averages, so that a text's length alone says little.
FEATURES = {
    "word_length": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
    "upper_case": "n_upper / word_chars",
    "marks_per_word": "n_marks / n_words",
    "digits": "n_digits / word_chars",
}

Condition = tuple[str, bool, float]  # feature, whether it must be above, threshold


def _count(characters: str) -> Column:
    """How many characters of a class the text has."""
    return F.length(F.regexp_replace("text", f"[^{characters}]+", "")).cast("long")


def _settled(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with columns that are computed once per row.

    Plain columns may be copied into the expressions that use them, and then be computed
    again for every element of an array; the output of a generator is not.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def word_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` with the counts of every whole text; a null text has no words and no lines."""
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    words = _settled(texts, words=F.regexp_extract_all("text", F.lit(WORD), F.lit(0)),
                     lines=F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)))
    # Each window becomes one number: its hash above, its place in the low bits.  Sorted, equal windows are neighbours.
    count = F.greatest(F.size("words") - WINDOW + 1, F.lit(0))
    windows = F.arrays_zip(*[F.slice("words", i + 1, count).alias(f"w{i}") for i in range(WINDOW)])
    counted = _settled(words, bits=F.length(F.bin(count)), windows=windows).select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count(SYMBOLS).alias("n_symbols"), F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _count("A-Z").alias("n_upper"), _count("!?").alias("n_marks"), _count("0-9").alias("n_digits"),
        "bits", "windows")
    placed = F.transform("windows", lambda w, at: F.call_function(
        "shiftleft", F.xxhash64(*[w[f"w{i}"] for i in range(WINDOW)]), F.col("bits")) + at)
    sorted_windows = _settled(counted, sorted=F.sort_array(placed)).drop("windows")
    hashed = lambda x: F.call_function("shiftright", x, F.col("bits"))
    later = F.greatest(F.size("sorted") - 1, F.lit(0))
    pairs = F.zip_with(F.slice("sorted", 1, later), F.slice("sorted", 2, later),
                       lambda a, b: F.when(hashed(a) == hashed(b), F.array(a, b)))
    place = lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1)
    repeated = F.array_distinct(F.flatten(F.transform(
        F.flatten(F.array_compact(pairs)), lambda x: F.array(*[place(x) + i for i in range(WINDOW)]))))
    return sorted_windows.withColumn("n_repeat_words", F.size(repeated).cast("long")).drop("sorted", "bits")


def base_failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def with_features(statistics: DataFrame) -> DataFrame:
    return statistics.withColumns({name: F.coalesce(F.expr(f"try_divide({parts.replace(' / ', ', ')})"), F.lit(0.0))
                                   for name, parts in FEATURES.items()})


def _holds(row: dict, rule: list[Condition]) -> bool:
    return all(row[name] > limit if above else row[name] <= limit for name, above, limit in rule)


def _covered(rows: list[dict], rule: list[Condition]) -> tuple[int, int]:
    """How many low-quality and other rows a rule covers."""
    bad = [row["bad"] for row in rows if _holds(row, rule)]
    return sum(bad), len(bad) - sum(bad)


def _grow(rows: list[dict]) -> list[Condition]:
    """Add the condition with the largest information gain until only low-quality rows are covered."""
    rule: list[Condition] = []
    while len(rule) < MOST_CONDITIONS:
        bad, good = _covered(rows, [])
        if not bad or not good:
            break
        best: tuple[float, Condition | None] = (0.0, None)
        for name in FEATURES:
            values = sorted(row[name] for row in rows)
            steps = sorted({values[i * (len(values) - 1) // THRESHOLDS] for i in range(THRESHOLDS + 1)})
            for limit in [(low + high) / 2 for low, high in pairwise(steps)]:
                for above in (True, False):
                    p, n = _covered(rows, [(name, above, limit)])
                    if p:
                        gain = p * (log2(p / (p + n)) - log2(bad / (bad + good)))
                        best = max(best, (gain, (name, above, limit)), key=lambda b: b[0])
        if best[1] is None:
            break
        rule.append(best[1])
        rows = [row for row in rows if _holds(row, rule)]
    return rule


def _worth(rows: list[dict], rule: list[Condition]) -> float:
    bad, good = _covered(rows, rule)
    return (bad - good) / max(1, bad + good)


def learn_rules(rows: list[dict]) -> list[list[Condition]]:
    """Rules that low-quality documents meet, in order, from rows with the features and ``bad`` (0 or 1).

    Every third row prunes.  Without labels of both kinds there are no rules.
    """
    rules: list[list[Condition]] = []
    grow, prune = [r for i, r in enumerate(rows) if i % 3], rows[::3]
    while rule := _grow(grow):
        while len(rule) > 1 and _worth(prune, rule[:-1]) >= _worth(prune, rule):
            rule = rule[:-1]
        bad, good = _covered(grow + prune, rule)
        unseen, spoilt = _covered(prune, rule)
        if bad < LEAST_COVERED or bad < PRECISION * (bad + good) or unseen < PRECISION * (unseen + spoilt):
            break
        rules.append(rule)
        grow, prune = [r for r in grow if not _holds(r, rule)], [r for r in prune if not _holds(r, rule)]
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """Whether a document is good: false from the first rule that it meets."""
    decision = F.when(F.lit(False), False)
    for rule in rules:
        met = F.lit(True)
        for name, above, limit in rule:
            met &= F.col(name) > limit if above else F.col(name) <= limit
        decision = decision.when(met, False)
    return decision.otherwise(True)


def quality_rules(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> list[list[Condition]]:
    """Rules learned from at most ``sample`` labelled documents, chosen by a hash of their ids."""
    chosen = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = with_features(word_statistics(docs.join(F.broadcast(chosen), "doc_id", "left_semi")).where(~base_failed()))
    seen = (rows.join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id")
            .select((F.col("quality") == 0).cast("int").alias("bad"), *FEATURES))
    return learn_rules([r.asDict() for r in seen.collect()])


def judge(docs: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """The statistics of every document, whether the fixed limits fail it, and whether it is kept.

    A null or empty text has no words and so fails the limits.  Repeated rows get the same verdict.
    """
    return (with_features(word_statistics(docs)).withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & verdict(rules)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics and verdict of every document."""
    docs = documents(spark, folder)
    return judge(docs, quality_rules(docs, read_table(spark, folder, "labels"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
