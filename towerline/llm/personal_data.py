"""Personal data in texts: fixed patterns, made consistent over each document.

Patterns find e-mail and IP addresses, card and phone numbers.  A document often repeats such
data in a form that no pattern knows, for example a phone number without its country code.  A skip-chain
conditional random field finds those repeats.  Its nodes are the words with a digit or an @; groups
of digits that can be one number are one node.
Neighbouring words share a potential, and so do distant words with the same digits or
letters.  Words inside a pattern's match are known to be personal; loopy message passing
spreads that to the others.  Those that are personal with high probability become
spans of the kind ``mention``.

The weights come from a sample of the documents themselves, by pseudo-likelihood: how well
a word's form and its neighbours foretell whether a pattern matches it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import atanh, exp, tanh

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerline.llm.tables import documents

KINDS = ("email", "ip", "card", "phone")
MENTION = "mention"
# Documents that the weights are learned from, about.
SAMPLE = 5_000
PROBABILITY = 0.9
STRONGEST = 1 - 1e-12
ROUNDS = 20
# Words further apart than this do not influence each other as neighbours.
NEAR = 40
# Repeats are told by the first or last digits of a number, or by all letters of a word, if it has so many.
LEAST_DIGITS, LEAST_LETTERS = 7, 6
# No number has more digits than a card's.
MOST_DIGITS = 19
# The field of a word that is known to be personal.
KNOWN = 8.0

# Each pattern starts at the first character of a run, which gives the leftmost matches in one pass.
_AT = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"\S+")
_NODE = re.compile(r"[0-9@]")
_GROUP = re.compile(r"[+(]*[0-9][0-9().-]*")

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    for found in _AT.finditer(text):
        start = found.start()
        while start > free and _LOCAL.match(text, start - 1, start):
            start -= 1
        if start < found.start():
            yield start, found.end()
            free = found.end()


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def base_spans(text: str) -> list[Span]:
    """What the patterns find, by kind and place; matches that fail a kind's check are dropped."""
    spans: list[Span] = [("email", *span) for span in _emails(text)] if "@" in text else []
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in found[0].split(".")):
            spans.append(("ip", found.start(), found.end()))
    for found in _CARD.finditer(text):
        if found.end() - found.start() >= 16:
            digits = _digits(found[0])
            if 16 <= len(digits) <= 19 and _passes_luhn(digits):
                spans.append(("card", found.start(), found.end()))
    for found in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(_digits(found[0])) <= 15:
            spans.append(("phone", found.start(), found.end()))
    return spans


def _words(text: str, covered: list[tuple[int, int]]) -> Iterator[tuple[int, int, bool]]:
    """Start and end of each word with a digit or an @, and whether a pattern's match covers it.

    Groups of digits with one character between them are one word, unless they have too many digits for a
    number or a match ends between them.
    """
    run: list[tuple[int, int, int]] = []  # start, end, number of the match or -1

    def joined() -> Iterator[tuple[int, int, bool]]:
        if len(run) > 1 and len(_digits(text[run[0][0]:run[-1][1]])) <= MOST_DIGITS:
            yield run[0][0], run[-1][1], run[0][2] >= 0
        else:
            yield from ((start, end, match >= 0) for start, end, match in run)

    at = 0
    for found in _WORD.finditer(text):
        if not _NODE.search(found[0]):
            continue
        word = found[0].strip(".,;:!?()[]{}<>\"'")
        start = found.start() + found[0].index(word)
        end = start + len(word)
        while at < len(covered) and covered[at][1] <= start:
            at += 1
        match = at if at < len(covered) and covered[at][0] < end else -1
        if not (run and _GROUP.fullmatch(word) and _GROUP.fullmatch(text, *run[-1][:2]) and match == run[-1][2]
                and text[run[-1][1]:start] in (" ", "\xa0", ") ", " (")):
            yield from joined()
            run = []
        run.append((start, end, match))
    yield from joined()


class Field:
    """The words of a document that may be personal, with their links."""

    def __init__(self, text: str, spans: list[Span]):
        covered = sorted((start, end) for _, start, end in spans)
        self.words: list[tuple[int, int]] = []
        self.forms: list[tuple[int, ...]] = []
        self.known: list[bool] = []
        self.near: list[tuple[int, int]] = []
        self.alike: list[tuple[int, int]] = []
        latest: dict[str, int] = {}
        for start, end, known in _words(text, covered):
            word = text[start:end]
            digits = _digits(word)
            i = len(self.words)
            letters = sum(map(str.isalpha, word))
            self.words.append((start, end))
            self.known.append(known)
            self.forms.append((1, len(digits) >= LEAST_DIGITS, "@" in word, "+" in word, "." in word, letters > 0, letters > len(digits)))
            if i and start - self.words[i - 1][1] <= NEAR:
                self.near.append((i - 1, i))
            plain = "".join(filter(str.isalnum, word)).lower()
            # The last digits tell most repeats; the first ones tell a number that was cut short.
            keys = (digits[-LEAST_DIGITS:], f"{digits[:LEAST_DIGITS]}-") if len(digits) >= LEAST_DIGITS and not letters else (plain,)
            if len(keys[0]) >= (LEAST_DIGITS if keys[0].isdigit() else LEAST_LETTERS):
                self.alike += [(j, i) for j in sorted({latest[key] for key in keys if key in latest})]
                latest.update(dict.fromkeys(keys, i))

    def patterns(self) -> Iterator[tuple[int, ...]]:
        """Each word's form, the sum of its neighbours' and repeats' labels (1 or -1), and whether it is known."""
        sums = [[0, 0] for _ in self.words]
        for kind, links in enumerate((self.near, self.alike)):
            for i, j in links:
                sums[i][kind] += 1 if self.known[j] else -1
                sums[j][kind] += 1 if self.known[i] else -1
        for form, total, known in zip(self.forms, sums, self.known, strict=True):
            yield (*map(int, form), *total, int(known))

    def probabilities(self, weights: list[float]) -> list[float]:
        """How probably each word is personal, by passing messages along all links until they settle."""
        fields = [KNOWN if known else sum(w * x for w, x in zip(weights, form, strict=False)) / 2
                  for form, known in zip(self.forms, self.known, strict=True)]
        # A link of strength 1 would pass on a certainty that atanh cannot hold.
        near, alike = (max(-STRONGEST, min(STRONGEST, tanh(weight))) for weight in weights[-2:])
        links = [(i, j, near) for i, j in self.near] + [(i, j, alike) for i, j in self.alike]
        sent = [[0.0, 0.0] for _ in links]  # to the second word, to the first
        totals = fields.copy()
        for _ in range(ROUNDS):
            change = 0.0
            for link, (i, j, strength) in enumerate(links):
                forth, back = sent[link]
                new = (atanh(strength * tanh(totals[i] - back)), atanh(strength * tanh(totals[j] - forth)))
                totals[j] += new[0] - forth
                totals[i] += new[1] - back
                change = max(change, abs(new[0] - forth), abs(new[1] - back))
                sent[link] = list(new)
            if change < 1e-4:
                break
        return [1 / (1 + exp(-2 * max(-300.0, min(300.0, t)))) for t in totals]


def personal_spans(text: str | None, weights: list[float]) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and the mentions that the field adds."""
    if not text or not _NODE.search(text):
        return [], []
    base = base_spans(text)
    field = Field(text, base)
    repeats = {i for link in field.alike for i in link}
    found = field.probabilities(weights) if repeats else []
    return base, [(MENTION, *field.words[i]) for i in sorted(repeats) if not field.known[i] and found[i] >= PROBABILITY]


def learn_weights(docs: DataFrame, sample: int = SAMPLE) -> list[float]:
    """Weights of the word forms, then of neighbours and of repeats, from about ``sample`` documents."""
    size = docs.count()
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(1_000_000 * min(1.0, sample / max(1, size))))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0).to_pylist():
                spans = base_spans(text or "")
                if spans:
                    yield pa.RecordBatch.from_arrays([pa.array(list(map(list, Field(text, spans).patterns())), pa.list_(pa.int32()))], ["pattern"])

    # Forms are yes or no and the sums are small, so there are few distinct patterns.
    rows = (chosen.select(F.col("text").cast("string")).mapInArrow(each, "pattern array<int>")
            .groupBy("pattern").count().orderBy("pattern").collect())
    if not rows:
        return [0.0] * 9
    table = np.array([r["pattern"] for r in rows], float)
    counts = np.array([r["count"] for r in rows], float)
    inputs, known = table[:, :-1] * ([1] * 7 + [2, 2]), table[:, -1]
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):  # Newton's method with a small penalty
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (counts * (known - chance)) - weights
        weights += np.linalg.solve((inputs.T * (counts * chance * (1 - chance))) @ inputs + np.eye(len(weights)), slope)
    return weights.tolist()


def find_personal_data(docs: DataFrame, weights: list[float]) -> DataFrame:
    """``doc_id, spans`` for every row; ``spans`` holds ``kind, start, end`` in code points, ``end`` exclusive.

    Spans are in order of kind, then start; mentions come last.  A null or empty text has none.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), span, strict=True)) for part in personal_spans(text.as_py(), weights) for span in part]
                     for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    rows = docs.select("doc_id", F.col("text").cast("string"))
    return rows.mapInArrow(each, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                                 "spans array<struct<kind: string, start: int, end: int>>")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    docs = documents(spark, folder)
    found = find_personal_data(docs, learn_weights(docs))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = {f"n_{kind}": (F.size("spans") - F.size(F.array_remove(F.col("spans.kind"), kind))).cast("long")
               for kind in KINDS}
    return found.withColumns(of_kind).select(
        "doc_id", *of_kind, F.sha2(written(F.filter("spans", lambda s: s["kind"] != MENTION)), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"))
