"""Near-duplicate documents by SimHash fingerprints, compared in bit-sliced blocks.

Every document gets a 64-bit fingerprint of its word shingles.  Documents whose
fingerprints differ in at most ``max_bits`` bits are linked, and so are documents
that a chain of links joins.

Only distinct fingerprints are compared, so copies of one text cost nothing.  The
64 bits are cut into blocks.  Two fingerprints within the distance agree on all but
``max_bits`` blocks, so each fingerprint is filed once for every choice of blocks to
leave out.  Members of a file differ only in the bits left out, which bounds its size
(65,536 at two bits) whatever the corpus holds.

Inside a file the fingerprints are stored vertically: one integer per bit position
holds that bit of every member.  One query then updates the distances to all members
with a few bitwise operations per position, and stops when all are too far.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerline.llm.tables import documents, stored
from towerline.operators.broadcast import MAX_BROADCAST_IDS, bounded_broadcast
from towerline.operators.graph import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
BLOCKS = 8
HASH_SEED = 42
# Hashes whose bits are counted at a time, which bounds the memory of one long text.
HASH_BATCH = 1 << 16
LINK_BATCH = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of a text; 0 when it has no word."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths) - 1
    size = min(shingle_words, len(words))
    spans = list(zip((ends - lengths + 1)[:len(words) - size + 1].tolist(), ends[size - 1:].tolist(), strict=True))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(spans), HASH_BATCH):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED)
                           for a, b in spans[at:at + HASH_BATCH]], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(spans)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fp`` for every row; ``fp`` holds the 64 bits as a signed long."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(each, f"doc_id {kind}, fp bigint")


def linked(members: np.ndarray, max_bits: int) -> list[tuple[int, int, int]]:
    """Links that join the members within ``max_bits`` of each other, directly or in a chain.

    ``members`` are distinct unsigned fingerprints.  Each becomes a query once, against the members
    that no earlier query reached, so a group of n gets n - 1 links ``root, query, found``: the query
    is close to what it found, and the root started the group.
    """
    n = len(members)
    differing = int(np.bitwise_or.reduce(members ^ members[0]))
    bits = np.unpackbits(members.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    planes = {bit: int.from_bytes(plane.tobytes(), "little")
              for bit, plane in enumerate(np.packbits(bits, axis=0, bitorder="little").T) if differing >> bit & 1}
    everyone = (1 << n) - 1
    width = max_bits.bit_length()
    # Counters start so high that they overflow at max_bits + 1 differences.
    start = [everyone if ((1 << width) - max_bits - 1) >> j & 1 else 0 for j in range(width)]
    left, links = everyone, []
    while left:
        root = (left & -left).bit_length() - 1
        left ^= 1 << root
        queue = [root]
        while queue and left:
            asked = queue.pop()
            query = int(members[asked])
            counters, far = start.copy(), everyone ^ left
            for bit, plane in planes.items():
                carry = plane ^ everyone if query >> bit & 1 else plane
                for j in range(width):
                    counters[j], carry = counters[j] ^ carry, counters[j] & carry
                far |= carry
                if far == everyone:
                    break
            near = everyone ^ far
            left ^= near
            while near:
                found = (near & -near).bit_length() - 1
                near &= near - 1
                queue.append(found)
                links.append((int(members[root]), query, int(members[found])))
    return links


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> DataFrame:
    """Links ``root, a, b`` between distinct fingerprints that give the same groups as all close pairs.

    ``a`` and ``b`` are close, and ``root`` is a member of their group.  The bits are cut into ``blocks``.
    """
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in pairwise(cuts)]
    masks = [((1 << 64) - 1) ^ sum(out) for out in combinations(parts, max_bits)]
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    files = F.explode(F.array(*[F.struct(F.lit(i).alias("file"), F.col("fp").bitwiseAND(F.lit(m)).alias("shared"))
                                for i, m in enumerate(signed)]))
    filed = distinct.select("fp", files.alias("_f")).select("_f.file", "_f.shared", "fp")
    # Most fingerprints are alone in their files, so members are counted before any are listed.
    # Most files of two hold a pair that only shares these blocks.
    filled = stored(filed.groupBy("file", "shared")
                    .agg(F.min("fp").alias("low"), F.max("fp").alias("high"), F.count(F.lit(1)).alias("members"))
                    .where((F.col("members") > 2) | (F.col("members") == 2)
                           & (F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= max_bits)), "fingerprint-files")
    larger = bounded_broadcast(filled.where(F.col("members") > 2).select("file", "shared"), MAX_BROADCAST_IDS)
    shared = (filed.join(larger, ["file", "shared"]).groupBy("file", "shared").agg(F.collect_list("fp").alias("fps")).select("fps")
              .unionByName(filled.where(F.col("members") == 2).select(F.array("low", "high").alias("fps"))))

    def rows(links: list[tuple[int, int, int]]) -> pa.RecordBatch:
        found = np.array(links, np.uint64).reshape(-1, 3).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(found[:, i]) for i in range(3)], ["root", "a", "b"])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = []
        for batch in batches:
            ends = batch.column(0).offsets.to_numpy()
            members = batch.column(0).values.to_numpy().view(np.uint64)
            for start, end in pairwise(ends.tolist()):
                links += linked(members[start:end], max_bits)
                if len(links) >= LINK_BATCH:
                    yield rows(links)
                    links = []
        yield rows(links)

    return shared.mapInArrow(each, "root bigint, a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the least ``doc_id`` that links reach from the row, itself included.
    Null and empty texts have the fingerprint 0 and are linked like any other.  Rows with a
    null ``doc_id`` are compared too, but never name a group unless no member has an id.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    groups = connected_components(docs.sparkSession, fingerprint_links(distinct, max_bits).select("root", "b").distinct(), "root", "b")
    least = (groups.join(distinct, F.col("node") == F.col("fp")).groupBy("component")
             .agg(F.min("least").alias("group_least")))
    named = groups.join(least, "component").select(F.col("node").alias("fp"), "group_least")
    ids = distinct.join(named, "fp", "left").select(
        "fp", F.coalesce("group_least", "least").alias("component_id"))
    return prints.join(ids, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the least ``doc_id``.

    Rows that share an id are told apart by their texts.  Rows without an id cannot be named as copies and all stay.
    """
    text_hash = F.xxhash64(F.col("text").cast("string")).alias("_text_hash")
    rows = docs.select(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", text_hash)).alias("doc_id"), "text")
    kept = (near_duplicates(rows, shingle_words, max_bits).where(F.col("doc_id") == F.col("component_id"))
            .select("doc_id.*").distinct())
    return (docs.select("*", text_hash).join(kept, ["doc_id", "_text_hash"], "left_semi")
            .dropDuplicates(["doc_id", "_text_hash"]).select(*docs.columns)
            .unionByName(docs.where(F.col("doc_id").isNull())))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return near_duplicates(documents(spark, folder))
