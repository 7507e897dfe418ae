"""Exact deduplication as a stream with keyed state on disk.

Texts are equal when they match after lower-casing A to Z.  A stream of documents keeps
one entry per distinct text: its digest, the document that stays (the largest
``doc_id``) with the file and row that hold it, and how many documents had it.  The
entries never expire, and they live in a RocksDB state store, so copies are found
however far apart they arrive.  A stopped stream goes on where it was.

A digest that several documents share is only a hint.  Their texts are then compared in
full with the text at the entry's location, and where a digest covers different texts,
those are grouped by the texts themselves.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from towerline.llm.tables import stored
from towerline.operators.broadcast import MAX_BROADCAST_IDS, bounded_broadcast
from towerline.session import new_work_dir
from towerline.sources.tables import table_path

# State on disk, without the 4 MB that every partition's store would otherwise set aside at once.
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """The text that copies share; null counts as empty."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), ascii_uppercase, ascii_lowercase)


def text_digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _located(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """``digest, sha, text, at``: ``at`` orders documents by id and names the file and row of each."""
    text = normalised(F.col("text"))
    return docs.select(digest(text).alias("digest"), F.sha2(text, 256).alias("sha"), text.alias("text"),
                       F.struct("doc_id", F.col("_metadata.file_name").alias("file"),
                                F.col("_metadata.row_index").alias("row")).alias("at"))


def start_text_index(stream: DataFrame, target: str, checkpoint: str,
                     digest: Callable[[Column], Column] = text_digest, trigger: dict | None = None) -> StreamingQuery:
    """Keep the index of distinct texts current as document files arrive.

    Each micro-batch writes the entries that it changed under ``batch_id=N``; a batch that is
    run again replaces its own files.
    """
    entries = _located(stream, digest).groupBy("digest").agg(F.max("at").alias("keeper"), F.count(F.lit(1)).alias("size"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    spark = stream.sparkSession
    before = {key: spark.conf.get(key, None) for key in _STATE_STORE}
    for key, value in _STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        return (entries.writeStream.outputMode("update").foreachBatch(write)
                .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def read_text_index(spark: SparkSession, target: str) -> DataFrame:
    """The newest entry of each digest: ``digest, keeper, size``."""
    return (spark.read.parquet(target).groupBy("digest")
            .agg(F.max_by(F.struct("keeper", "size"), "batch_id").alias("e")).select("digest", "e.*"))


def exact_duplicates(spark: SparkSession, path: str, digest: Callable[[Column], Column] = text_digest,
                     files_per_batch: int | None = None) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of the Parquet table at ``path``.

    One row of each group of equal texts is kept: the one with the largest ``doc_id``, null being
    the least, and of rows that repeat it the last.  Null and empty texts are equal.  An empty table
    gives no rows.
    """
    docs = spark.read.parquet(path)
    if docs.isEmpty():
        return _verdicts(_located(docs, digest).withColumns({"keeper": F.col("at"), "size": F.lit(1)}))
    reader = spark.readStream.schema(docs.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    work = new_work_dir(spark, "text-index")
    # As a pattern, the path may name a single file as well as a folder of files.
    pattern = f"{path[:-1]}[{path[-1]}]"
    start_text_index(reader.parquet(pattern), f"{work}/index", f"{work}/state", digest).awaitTermination()
    index = stored(read_text_index(spark, f"{work}/index"), "text-index-entries")

    shared = index.where(F.col("size") > 1)
    hits = stored(_located(docs, digest).join(bounded_broadcast(shared, MAX_BROADCAST_IDS), "digest"), "text-hits")
    held = hits.where(F.col("at") == F.col("keeper")).select("digest", F.col("text").alias("held"))
    clashes = stored(hits.join(held, "digest").where(F.col("text") != F.col("held")).select("digest").distinct(),
                     "text-clashes")
    rows = _located(docs, digest).drop("text").join(index, "digest")
    if clashes.isEmpty():
        return _verdicts(rows)
    by_text = (hits.join(clashes, "digest", "left_semi").groupBy("text")
               .agg(F.max("at").alias("keeper"), F.count(F.lit(1)).alias("size")))
    apart = hits.join(clashes, "digest", "left_semi").select("digest", "sha", "text", "at").join(by_text, "text").drop("text")
    return _verdicts(rows.join(clashes, "digest", "left_anti").unionByName(apart))


def _verdicts(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("at.doc_id").alias("doc_id"), F.col("keeper.doc_id").alias("keep_id"),
                       F.col("size").cast("long").alias("group_size"), (F.col("at") == F.col("keeper")).alias("kept"),
                       F.col("sha").alias("text_sha256"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays, for every document."""
    return exact_duplicates(spark, table_path(folder, "documents"))
