"""Token ids as compact binary streams: frequent tokens take one byte.

Ids are replaced by their rank in the corpus, the most frequent first, and ranks are
written in one, two, three or four bytes.  The bytes of a document's ranks are kept apart from
its control bytes, which hold four two-bit lengths each.  A reader looks up the
lengths and offsets of each control byte in a table and gathers all ranks at once.

A token file is a folder with three Parquet tables, so any store that Spark reaches can hold
it and failed tasks leave nothing behind:

- ``ranks``: ``rank, id, count``;
- ``documents``: ``part, doc_id, start, n_tokens, control, data``, parts and rows in order of
  ``doc_id``, with ``start`` the number of ids before the document in its part;
- ``parts``: ``part, part_start``, the number of ids before each part.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from towerline.llm.bpe import Codec, lasting, tokenizer_rules
from towerline.llm.tables import documents, stored
from towerline.session import new_work_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
# Bytes of each of the four ranks that a control byte describes.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit ranks."""
    lengths = 1 + (ranks > 0xFF) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[:len(ranks)] = lengths - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    wide = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)
    return control.tobytes(), wide[np.arange(4) < lengths[:, None]].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ranks that ``pack`` was given."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    wide = np.zeros((count, 4), np.uint8)
    wide[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return wide.view("<u4").reshape(-1)


@lru_cache(maxsize=2)
def _codec(rules: str) -> Codec:
    """Splits texts by the tokenizer file's rules and leaves each new word to the library."""
    model = Tokenizer.from_str(rules).model
    return lasting(Codec(rules, lambda word: [token.id for token in model.tokenize(word)]))


def id_type(rules: str) -> str:
    """Little-endian integers that hold every id of a tokenizer file."""
    return "<u2" if Tokenizer.from_str(rules).get_vocab_size() <= 1 << 16 else "<u4"


def encoded_documents(docs: DataFrame, rules: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id, n_tokens, ids``: the ids of every whole text and the end id, as integers of ``id_type``.

    A null or empty text has the end id alone.  Repeated rows and null ids are returned as they come.
    """
    kind = id_type(rules)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _codec(rules).remembered
        for batch in batches:
            ids = [np.append(known.tokens(t.as_py() or ""), end_id).astype(kind) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) for x in ids], pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())],
                ["doc_id", "n_tokens", "ids"])

    rows = docs.select("doc_id", F.col("text").cast("string"))
    return rows.mapInArrow(each, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens bigint, ids binary")


def token_ranks(encoded: DataFrame, kind: str) -> DataFrame:
    """``rank, id, count`` of every id that occurs, the most frequent first."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                new = np.bincount(np.frombuffer(ids.as_buffer(), kind), minlength=len(counts))
                new[:len(counts)] += counts
                counts = new
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["id", "count"])

    # One row per entry of the vocabulary at most.
    totals = encoded.select("ids").mapInArrow(each, "id bigint, count bigint").groupBy("id").agg(F.sum("count").alias("count"))
    rows = sorted(totals.collect(), key=lambda r: (-r["count"], r["id"]))
    return encoded.sparkSession.createDataFrame(
        [(rank, r["id"], r["count"]) for rank, r in enumerate(rows)], "rank bigint, id bigint, count bigint")


def _ids_by_rank(ranks: DataFrame) -> np.ndarray:
    return np.array([r["id"] for r in ranks.orderBy("rank").collect()], "<u4")


def write_token_files(encoded: DataFrame, kind: str, target: str) -> None:
    """Write ``doc_id, n_tokens, ids``, integers of type ``kind``, as a token file at ``target``, which must not exist yet."""
    ranks = token_ranks(encoded, kind)
    ranks.coalesce(1).write.parquet(f"{target}/ranks")
    by_rank = _ids_by_rank(ranks)
    rank_of = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in batches:
            counts = batch.column("n_tokens").to_numpy()
            packed = [pack(rank_of[np.frombuffer(ids.as_buffer(), kind)]) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("part"), batch.column("doc_id"), pa.array(start + np.cumsum(counts) - counts), batch.column("n_tokens"),
                 pa.array([p[0] for p in packed], pa.binary()), pa.array([p[1] for p in packed], pa.binary())],
                ["part", "doc_id", "start", "n_tokens", "control", "data"])
            start += int(counts.sum())

    doc_id = encoded.schema["doc_id"].dataType.simpleString()
    (encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids").withColumn("part", F.spark_partition_id())
     .mapInArrow(each, f"part int, doc_id {doc_id}, start bigint, n_tokens bigint, control binary, data binary")
     .write.option("compression", "zstd").parquet(f"{target}/documents"))
    sums = encoded.sparkSession.read.parquet(f"{target}/documents").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    sums.select("part", F.coalesce(before, F.lit(0)).alias("part_start")).write.parquet(f"{target}/parts")


def read_token_files(spark: SparkSession, target: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian 32-bit integers.
    """
    by_rank = _ids_by_rank(spark.read.parquet(f"{target}/ranks"))
    packed = spark.read.parquet(f"{target}/documents")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [by_rank[unpack(control.as_py(), data.as_py(), n.as_py())].tobytes() for n, control, data in
                   zip(batch.column("n_tokens"), batch.column("control"), batch.column("data"), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("part", "doc_id", "start", "n_tokens")]
                                             + [pa.array(ids, pa.binary())], ["part", "doc_id", "start", "n_tokens", "ids"])

    kind = packed.schema["doc_id"].dataType.simpleString()
    read = packed.mapInArrow(each, f"part int, doc_id {kind}, start bigint, n_tokens bigint, ids binary")
    return (read.join(F.broadcast(spark.read.parquet(f"{target}/parts")), "part")
            .select("doc_id", (F.col("start") + F.col("part_start")).alias("start"), "n_tokens", "ids"))


def document_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's ids, as read back from the token file written for them."""
    rules = tokenizer_rules(name=TOKENIZER_FILE)
    encoded = stored(encoded_documents(documents(spark, folder), rules), "token-ids")
    target = new_work_dir(spark, "token-file")
    write_token_files(encoded, id_type(rules), target)
    return read_token_files(spark, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
