"""Language of whole documents, as a mixture of languages.

A document may hold several languages.  Its character trigrams are seen as drawn from a
mixture of the learned languages, and expectation-maximisation estimates each language's
share.  Languages are then added in order of their shares while the likelihood gains
more than a penalty for each.  The predicted language has the largest share of
the set chosen, and that share is the score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from towerline.llm.tables import documents

UNKNOWN = "und"
# Labelled documents that the trigram counts of one language are learned from, about.
SAMPLE_PER_LANGUAGE = 3_000
TRIGRAMS = 1 << 14
ROUNDS = 12
# Nats that a further language must add, per log of the number of trigrams.
PENALTY = 6.0
# A document that has less of its main language than this is not accepted.
LEAST_SHARE = 0.5
_OTHERS = re.compile(r"[\W\d_]+")


def trigrams(text: str | None) -> np.ndarray:
    """The text's letter trigrams, words padded with spaces, as numbers below ``TRIGRAMS``."""
    letters = _OTHERS.sub(" ", text or "").lower()
    if not any(map(str.isalpha, letters)):
        return np.zeros(0, np.int64)
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le", "replace"), "<u4")
    mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
    mixed ^= mixed >> np.uint32(15)
    return (mixed * np.uint32(0x27D4EB2F) >> np.uint32(18)).astype(np.int64)


def shares(counts: np.ndarray, likelihood: np.ndarray) -> tuple[np.ndarray, float]:
    """Each language's share of the trigrams, and the log-likelihood they reach."""
    weights = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    for _ in range(ROUNDS if len(weights) > 1 else 0):
        weights = weights * (likelihood.T @ (counts / (likelihood @ weights))) / counts.sum()
    return weights, float(counts @ np.log(likelihood @ weights))


def predict(text: str | None, languages: list[str], likelihood: np.ndarray) -> tuple[str, float]:
    """The language with the largest share of the text, and that share.

    Null texts, texts without a letter and texts for which nothing was learned give ``und`` and 0.
    """
    found = trigrams(text)
    if not len(found) or not languages:
        return UNKNOWN, 0.0
    counts = np.bincount(found)
    present = np.flatnonzero(counts)
    counts, rows = counts[present].astype(float), likelihood[present]
    order = np.argsort(-shares(counts, rows)[0], kind="stable")
    chosen, best = shares(counts, rows[:, order[:1]])
    for size in range(2, len(order) + 1):
        more, reached = shares(counts, rows[:, order[:size]])
        if reached - best <= PENALTY * np.log(len(found) + 1):
            break
        chosen, best = more, reached
    return languages[order[int(np.argmax(chosen))]], float(min(1.0, chosen.max()))


def held_out() -> Column:
    """Documents that nothing is learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def learn(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """The languages in ``labelled`` (``doc_id, text, lang``) and the likelihood of each trigram in each.

    About ``per_language`` documents of each language are read, chosen by a hash of their ids.
    """
    labelled = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return [], np.zeros((TRIGRAMS, 0))
    part = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / sizes[lang]))])
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < part[F.col("lang")] * 1_000_000)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                totals[lang] = totals.get(lang, 0) + np.bincount(trigrams(text), minlength=TRIGRAMS)
        for lang, counts in totals.items():
            found = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found)), pa.array(found), pa.array(counts[found])],
                                             ["lang", "trigram", "n"])

    counts = np.full((TRIGRAMS, len(languages)), 0.5)
    for row in (sample.select("text", "lang").mapInArrow(each, "lang string, trigram bigint, n bigint")
                .groupBy("lang", "trigram").agg(F.sum("n").alias("n")).toLocalIterator()):
        counts[row["trigram"], languages.index(row["lang"])] += row["n"]
    return languages, counts / counts.sum(axis=0)


def predict_languages(docs: DataFrame, languages: list[str], likelihood: np.ndarray) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; the text alone decides."""
    model = (languages, likelihood)
    columns = docs.columns

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [predict(t.as_py(), *model) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                [*columns, "lang_pred", "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(each, f"{fields}, lang_pred string, score double")


def with_known_language(docs: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """``docs`` without those that have no letter or no main language.

    If no language could be learned, every document with a letter stays.
    """
    model = learn(docs.where(~held_out()))
    if not model[0]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = predict_languages(docs.select(F.struct(*docs.columns).alias("row"), "text"), *model)
    return rows.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_share)).select("row.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    docs = documents(spark, folder)
    model = learn(docs.where(~held_out()))
    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    return predict_languages(rows, *model).select("doc_id", "held_out", "lang_pred", "score")
