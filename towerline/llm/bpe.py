"""Byte-pair encoding by a deterministic automaton over tokens, and decoding by its arc labels.

The automaton accepts exactly the token sequences that the merges produce.  It starts
as one that allows every sequence of single symbols.  Each merge ``a b -> c``, in order, adds
a gadget: the path ``a b`` is cut, and an arc ``c`` leads from where ``a`` could start to
where ``b`` could end.  Every token is thus its own state, and whether ``w`` may follow ``u``
depends only on the gadgets that built the two, newest first.  The full table would hold the
square of the vocabulary, so each arc is settled when it is first walked and kept.

A word has one accepted path.  The encoder walks the table from the word's start, longest
arcs first, and never enters a position twice.  Texts are cleaned and split by the
tokenizer file's own rules, and words seen before are looked up.
"""

from __future__ import annotations

import gc
import hashlib
import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from towerline.llm.tables import documents

TOKENIZER_FILE = "word_bpe_49k.json"
# Unicode white space.  Every tokenizer here starts a new piece where a run of it begins, so texts
# can be cut there and encoded part by part.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNK = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
# A chunk of these letters is one word under every tokenizer here, spelt letter by letter.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PLAIN = re.compile(f" ?[{LETTERS}]+")
# Stands for the word-end mark of a vocabulary; no word holds a line break.
WORD_END = "\n"
# Chunks whose tokens a Python worker remembers, twice; about 200 bytes each.
REMEMBERED = 200_000
# Documents whose ids are held at a time.
ROWS = 256


class Remembered:
    """Tokens by chunk, as bytes.  When the newer half is full, it becomes the older half, which goes."""

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]], most: int = REMEMBERED):
        self.encode, self.most = encode, most
        self.newer: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def tokens(self, text: str) -> np.ndarray:
        chunks = CHUNK.findall(text)
        newer, older = self.newer, self.older
        missing = []
        for chunk in set(chunks).difference(newer):
            found = older.get(chunk)
            if found is None:
                missing.append(chunk)
            else:
                newer[chunk] = found
        for chunk, ids in zip(missing, self.encode(missing), strict=True):
            newer[chunk] = array("I", ids).tobytes()
        if len(newer) > self.most:
            self.newer, self.older = {}, newer
        return np.frombuffer(b"".join(map(newer.__getitem__, chunks)), np.uint32)


class Automaton:
    """The tokens a list of merges produces, as states with arcs to the tokens that may follow."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]], word_end: str = ""):
        def named(token: str) -> str:
            return token.removesuffix(word_end) + WORD_END if word_end and token.endswith(word_end) else token

        self.ended = bool(word_end)
        self.arcs: dict[int, bool] = {}
        self.rank: dict[tuple[int, int], int] = {}
        # made[c] = (step, a, b) of the gadget that added c.  Single symbols were there at step -1.
        self.made: dict[int, tuple[int, int, int]] = {}
        self.tokens = {named(t): i for t, i in vocabulary.items() if len(named(t).removesuffix(WORD_END)) == 1}
        for step, (a, b) in enumerate(merges):
            whole = vocabulary[a + b]
            self.rank.setdefault((vocabulary[a], vocabulary[b]), step)
            if whole not in self.made:
                self.made[whole] = (step, vocabulary[a], vocabulary[b])
                self.tokens[named(a + b)] = whole
        # The longest token that starts with each three symbols.
        self.longest: dict[str, int] = {}
        for token in self.tokens:
            self.longest[token[:3]] = max(len(token), self.longest.get(token[:3], 0))

    def follows(self, u: int, w: int) -> bool:
        """Whether ``w`` may follow ``u``: undo the later gadget of the two until a cut path or two symbols remain."""
        first, last, step = u, w, len(self.rank) + 1
        while True:
            if self.rank.get((first, last), step) < step:
                return False
            made_first, made_last = self.made.get(first, (-1, 0, 0)), self.made.get(last, (-1, 0, 0))
            if made_first[0] == made_last[0] == -1:
                return True
            if made_first[0] >= made_last[0]:
                # An arc out of c is one that left b before this gadget cut a path.
                step, _, first = made_first
                if made_last[0] == step:
                    last = made_last[1]
            else:
                # An arc into c starts where a could after the cut, so a run of one symbol pairs from the left.
                step, last, _ = made_last
                step += 1

    def encode(self, word: str) -> list[int]:
        """The tokens of one word.  Symbols that the vocabulary lacks are left out, and their neighbours meet."""
        if self.ended and word:
            word += WORD_END
        path = self._walk(word)
        if path is None:
            last = word[-2:] if self.ended else word[-1:]
            path = self._walk("".join(c for c in word[:-len(last)] if c in self.tokens) + last * (last in self.tokens))
        return path or []

    def _walk(self, word: str) -> list[int] | None:
        tokens, arcs, longest, end = self.tokens, self.arcs, self.longest, len(word)
        inside_mark = end - 1 if word.endswith(WORD_END) else -1
        # Where the path has been, the state it had there, and the next stop to try from there.
        path: list[tuple[int, int, int]] = []
        entered = bytearray(end + 1)
        at, state, stop = 0, -1, min(end, longest.get(word[:3], 2))
        while at < end:
            while stop > at:
                token = tokens.get(word[at:stop])
                if token is not None and not entered[stop] and stop != inside_mark:
                    arc = state << 32 | token
                    allowed = arcs.get(arc)
                    if allowed is None:
                        allowed = arcs[arc] = state < 0 or self.follows(state, token)
                    if allowed:
                        break
                stop -= 1
            if stop > at:
                path.append((at, state, stop - 1))
                entered[stop] = 1
                at, state = stop, token
                stop = min(end, at + longest.get(word[at:at + 3], 2))
            elif path:
                at, state, stop = path.pop()
            else:
                return None
        return [p[1] for p in path[1:]] + [state] if path else []


class Codec:
    """Encodes and decodes texts by the rules of one tokenizer file.

    The tokens of single words come from the automaton, or from ``word_tokens`` if that is given.
    """

    def __init__(self, rules: str, word_tokens: Callable[[str], list[int]] | None = None):
        self.library = Tokenizer.from_str(rules)
        model, added = json.loads(rules)["model"], self.library.get_added_tokens_decoder()
        if word_tokens is None:
            merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
            word_tokens = Automaton(model["vocab"], merges, model.get("end_of_word_suffix") or "").encode
        self.labels = {i: token for token, i in model["vocab"].items()} | {i: t.content for i, t in added.items()}
        self.special = {t.content: i for i, t in added.items()}
        # Special tokens are found in the raw text, the longest first.
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if added else None
        self.word_tokens = word_tokens
        self.remembered = Remembered(self._chunks)
        # How each letter and the space before a word are written in words; empty if a special token could hide in letters.
        plain = [] if any(map(PLAIN.fullmatch, self.special)) else re.findall(f"[ {LETTERS}]", "".join(map(chr, range(256))))
        self.spelling = {ord(c): "".join(word for word, _ in self._words(self._clean(c))) for c in plain}

    def _words(self, part: str) -> list[tuple[str, tuple[int, int]]]:
        return self.library.pre_tokenizer.pre_tokenize_str(part)

    def _clean(self, part: str) -> str:
        return self.library.normalizer.normalize_str(part) if self.library.normalizer else part

    def _chunks(self, chunks: list[str]) -> Iterator[list[int]]:
        """The tokens of each chunk.  Only chunks with more than plain letters have to be cleaned and split."""
        plain = [bool(self.spelling and PLAIN.fullmatch(chunk)) for chunk in chunks]
        others = self._split([chunk for chunk, letters in zip(chunks, plain, strict=True) if not letters])
        for chunk, letters in zip(chunks, plain, strict=True):
            yield self.word_tokens(chunk.translate(self.spelling)) if letters else next(others)

    def _split(self, chunks: list[str]) -> Iterator[list[int]]:
        """The tokens of each chunk.  Chunks are cleaned and split together where they still come apart afterwards."""
        together = self._clean("".join(chunks))
        parts = CHUNK.findall(together)
        spaced = all(c[0].isspace() for c in chunks[1:]) and not (self.cut and self.cut.search("".join(chunks)))
        if not spaced or len(parts) != len(chunks):
            yield from map(self._chunk, chunks)
            return
        words, end = iter(self._words(together)), 0
        word, (at, _) = next(words, ("", (len(together), 0)))
        for part in parts:
            end += len(part)
            found: list[int] = []
            while at < end:
                found += self.word_tokens(word)
                word, (at, _) = next(words, ("", (len(together), 0)))
            yield found

    def _chunk(self, chunk: str) -> list[int]:
        found: list[int] = []
        for part in self.cut.split(chunk) if self.cut else [chunk]:
            if part in self.special:
                found.append(self.special[part])
            elif part:
                for word, _ in self._words(self._clean(part)):
                    found += self.word_tokens(word)
        return found

    def encode(self, text: str | None) -> list[int]:
        return self.remembered.tokens(text or "").tolist()

    def decode(self, tokens: list[int]) -> str:
        """The labels of the tokens, put together as the tokenizer file says, or with spaces if it does not say."""
        labels = map(self.labels.__getitem__, tokens)
        return self.library.decoder.decode(list(labels)) if self.library.decoder else " ".join(labels)


def lasting(built: Codec) -> Codec:
    """``built``, whose tables the garbage collector no longer visits, as a worker keeps them to its end."""
    gc.freeze()
    return built


@lru_cache(maxsize=2)
def codec(rules: str) -> Codec:
    """The codec of a tokenizer file's content; a Python worker builds it once."""
    return lasting(Codec(rules))


def tokenizer_rules(path: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The content of a tokenizer file, by default ``name`` in the folder ``TOKENIZER_DIR`` names.

    The content goes to the executors with the job, so only the driver needs the file.
    """
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], name)).read_text(encoding="utf-8")


def _ddl(df: DataFrame, *columns: str) -> str:
    return ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in columns)


def encode_documents(docs: DataFrame, rules: str) -> DataFrame:
    """``doc_id, ids`` for every row: the token ids of its whole text, none for a null or empty one."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = codec(rules)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                ids = [known.remembered.tokens(text.as_py() or "").view(np.int32) for text in part.column(1)]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], ["doc_id", "ids"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(each, f"{_ddl(rows, 'doc_id')}, ids array<int>")


def decode_documents(encoded: DataFrame, rules: str) -> DataFrame:
    """``doc_id, text`` for every row of ``doc_id, ids``."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = codec(rules)
        for batch in batches:
            texts = [known.decode(ids.as_py() or []) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(each, f"{_ddl(encoded, 'doc_id')}, text string")


def token_digests(docs: DataFrame, rules: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: what encoding and decoding every text gives, as digests."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = codec(rules)
        digits = {i: str(i) for i in known.labels}
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids = known.encode(text.as_py())
                rows.append((len(ids), hashlib.sha256(" ".join(map(digits.__getitem__, ids)).encode()).hexdigest(),
                             hashlib.sha256(known.decode(ids).encode()).hexdigest()))
            counts, encoded, decoded = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(each, f"{_ddl(rows, 'doc_id')}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's tokens and of the text they decode to."""
    return token_digests(documents(spark, folder), tokenizer_rules())
