"""Stretches of words that repeat with a fixed period, as broken generators and scrapers leave them.

A run is a stretch of words in which words ``period`` places apart are identical, and which
cannot be made longer on either side.  "a b a b a b a b" is a run of length 8 and period 2.

The words of a text go through a suffix automaton.  Its links form a tree in which the path
from a state to the root holds all endings of the text so far.  Every state remembers where it
last ended.  Appending a word recolours one such path with the new end.  A link-cut tree keeps
the path as a few segments of one colour each: the longest ending of a segment, ``reach`` words,
was last seen ``period`` words earlier.  If it is at least ``period`` long, the two occurrences
touch: the last ``2 * period`` words are a square, and the run around it starts ``reach + period``
words back.  Each further word of the run reports the same start again.

Ordinary prose holds no runs, so texts are first cut: inside a run of period q every word stands
at most q places from another copy of itself.  Only stretches long enough for that go through
the automaton, and every run lies in one of them as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_TIMES = 4

Run = tuple[int, int, int]


def automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton of ``words``: longest length and link of every state, and the state after each word.

    State 1 is the start; 0 stands for none.
    """
    longest, links, steps, ends = [0, 0], [0, 0], [{}, {}], []
    last = 1
    for word in words:
        state = len(longest)
        longest.append(longest[last] + 1)
        links.append(1)
        steps.append({})
        at = last
        while at and word not in steps[at]:
            steps[at][word] = state
            at = links[at]
        if at:
            found = steps[at][word]
            if longest[found] != longest[at] + 1:
                split = len(longest)
                longest.append(longest[at] + 1)
                links.append(links[found])
                steps.append(steps[found].copy())
                while at and steps[at].get(word) == found:
                    steps[at][word] = split
                    at = links[at]
                links[found] = split
                found = split
            links[state] = found
        ends.append(state)
        last = state
    return longest, links, ends


def repetitions(words: list[int]) -> Iterator[Run]:
    """``start, length, period`` of every run with at least two periods, each with its smallest period."""
    longest, links, ends = automaton(words)
    # Each path of one colour is a splay tree ordered by depth, and the colour lies at its top node.
    # ``up`` of a top node is the state above the path.
    up = [0 if link == 1 else link for link in links]
    left, right, colour = [0] * len(up), [0] * len(up), [0] * len(up)

    def rotate(x: int) -> None:
        p = up[x]
        g = up[p]
        if left[p] == x:
            child = left[p] = right[x]
            right[x] = p
        else:
            child = right[p] = left[x]
            left[x] = p
        if child:
            up[child] = p
        if left[g] == p:
            left[g] = x
        elif right[g] == p:
            right[g] = x
        up[p], up[x] = x, g

    def lift(x: int) -> None:
        top = x
        while (p := up[x]) and (left[p] == x or right[p] == x):
            top, g = p, up[p]
            if g and (left[g] == p or right[g] == p):
                top = g
                rotate(p if (left[g] == p) == (left[p] == x) else x)
            rotate(x)
        colour[x] = colour[top]

    until: dict[tuple[int, int], int] = {}
    for end, state in enumerate(ends, 1):
        below = 0
        while state:
            lift(state)
            if right[state]:
                colour[right[state]] = colour[state]
            right[state] = below
            before, above = colour[state], up[state]
            period, reach = end - before, longest[state]
            # A period that shorter endings already have a smaller one for is a multiple of it.
            if before and longest[above] < period <= reach:
                until[end - reach - period, period] = end
            below, state = state, above
        colour[below] = end
    for (start, period), end in until.items():
        yield start, end - start, period


def stretches(words: np.ndarray, min_words: int, min_times: int) -> list[tuple[int, int]]:
    """Disjoint stretches ``start, end`` that together hold every run as a whole.

    A run with a period of up to ``reach`` words has copies that close all along.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    gaps = np.where(np.diff(words[order]) == 0, np.diff(order), n)
    nearest = np.full(n, n)
    nearest[order[1:]] = gaps
    nearest[order[:-1]] = np.minimum(nearest[order[:-1]], gaps)
    found, reach = [], 1
    while (least := max(min_words, min_times * (reach // 2 + 1))) <= n:
        breaks = np.concatenate(([-1], np.flatnonzero(nearest > reach), [n]))
        long = np.flatnonzero(np.diff(breaks) > least)
        found += zip((breaks[long] + 1).tolist(), breaks[long + 1].tolist(), strict=True)
        reach *= 2
    merged: list[tuple[int, int]] = []
    for start, end in sorted(found):
        if merged and start < merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def word_runs(words: list[bytes], min_words: int = MIN_WORDS, min_times: int = MIN_TIMES) -> list[Run]:
    """Runs of at least ``min_words`` words and ``min_times`` periods (two or more), by start, then period."""
    if len(words) < min_words:
        return []
    # Each word is numbered by its first place.
    ids = np.fromiter(map({}.setdefault, words, range(len(words))), np.int64, len(words))
    return sorted((start + at, length, period)
                  for start, end in stretches(ids, min_words, min_times)
                  for at, length, period in repetitions(ids[start:end].tolist())
                  if length >= max(min_words, min_times * period))


def without_repeats(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words that no run contains after its first period."""
    if not runs:
        return words
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(keep).tolist()]


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_times: int = MIN_TIMES) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``docs``.

    ``runs`` lists each run's ``start, length, period`` in words, by start, then period.  ``collapsed`` is
    the text with one period of each run left and its words joined by single spaces.  Null and empty
    texts have no runs and an empty ``collapsed``.  Repeated rows and null ids are returned as they come.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for text in batch.column(1):
                words = (text.as_py() or b"").split()
                found = word_runs(words, min_words, min_times)
                runs.append([dict(zip(("start", "length", "period"), r, strict=True)) for r in found])
                texts.append(b" ".join(without_repeats(words, found)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(runs, pa.list_(run)), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.col("text").cast("string").cast("binary"))
            .mapInArrow(each, f"doc_id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"))


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest run, and digests of all runs and of the collapsed text.

    The longest run is the first one of the greatest length, with the smallest period.  Without
    runs its four columns are null, and ``runs_sha256`` is the digest of nothing.
    """
    first = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    found = periodic_runs(docs).withColumn("_longest", first)
    length, period = F.col("_longest.length"), -F.col("_longest.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.start")).alias("start"), length.alias("length"), period.alias("period"),
        F.call_function("div", length * 1000, period).alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
