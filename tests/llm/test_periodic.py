"""Periodic runs against trying every period at every place."""

import random

import pytest

from towerline.llm.periodic import periodic_runs, run_summary, without_repeats, word_runs


def _plain(words, min_words, min_times):
    found = []
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            if length >= max(min_words, min_times * q) and not any(
                    words[i:j + q - r] == words[i + r:j + q] for r in range(1, q)):
                found.append((i, length, q))
            i = j + 1
    return sorted(found)


@pytest.mark.parametrize("min_words, min_times", [(6, 4), (2, 2), (9, 3)])
def test_runs_equal_trying_every_period(min_words, min_times):
    rng = random.Random(min_words)
    for _ in range(1500):
        n, letters, period = rng.randint(0, 60), rng.choice([1, 2, 2, 3, 6]), rng.randint(1, 9)
        words = [b"%d" % rng.randrange(letters) for _ in range(n)]
        start = rng.randint(0, n)
        for i in range(start + period, min(n, start + rng.randint(0, 8) * period)):
            words[i] = words[i - period]
        assert word_runs(words, min_words, min_times) == _plain(words, min_words, min_times)


def test_long_runs_and_nested_ones():
    assert word_runs([b"a"] * 30_000) == [(0, 30_000, 1)]
    words = ([b"a"] * 6 + [b"b"]) * 5
    runs = word_runs(words)
    assert runs == sorted([(0, 35, 7)] + [(i * 7, 6, 1) for i in range(5)])
    assert without_repeats(words, runs) == [b"a", b"b"]


def test_odd_rows(spark):
    texts = [None, "", " \t\n", "one", "a b " * 4, "A b a b a b a b", "é é " * 6]
    rows = [(None if i == 3 else i, t, 5, "x") for i, t in enumerate(texts + texts[4:5])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, start int, runs string")
    found = {r.doc_id: (r.runs, r.collapsed) for r in periodic_runs(docs).collect()}
    assert found == {0: ([], ""), 1: ([], ""), 2: ([], ""), None: ([], "one"), 4: ([(0, 8, 2)], "a b"), 7: ([(0, 8, 2)], "a b"),
                     5: ([], "A b a b a b a b"), 6: ([(0, 6, 1)], "é é")}
    assert run_summary(docs.where("false")).count() == 0
    assert run_summary(docs).where("doc_id = 4").select("n_runs", "start", "length", "period", "exponent_milli").first() == (1, 0, 8, 2, 4000)
