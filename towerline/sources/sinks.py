"""Table writers: appends, idempotent appends, replaced partitions and versioned upserts.

Tables are folders of Parquet files.  A table that is updated in place writes
each state to a new folder and then publishes it, as a row of the small table
``published``.  Readers take the highest published version, so they never see
a write that stopped half-way, and the next write does not meet its files.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from towerline.operators.broadcast import bounded_broadcast

_PUBLISHED = StructType([StructField("version", LongType()), StructField("folder", StringType())])
# What Spark reports for a folder that is missing or holds no Parquet file.
_NO_TABLE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def try_read(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet.

    With ``schema``, partition columns keep their declared types (a load
    stamp such as ``01`` stays text instead of becoming a number).
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in _NO_TABLE:
            raise
        return None


def by_partition(df: DataFrame, partition_by: tuple[str, ...]) -> DataFrame:
    """``df`` with the rows of each table partition in few tasks, and so in few files.

    Adaptive execution splits large partitions and puts small ones together.
    """
    return df.hint("rebalance", *partition_by)


def append(df: DataFrame, target: str, partition_by: tuple[str, ...] = ()) -> None:
    """Append rows to a table without deduplication."""
    if partition_by:
        by_partition(df, partition_by).write.mode("append").partitionBy(*partition_by).parquet(target)
    else:
        df.write.mode("append").parquet(target)


def append_missing(spark: SparkSession, df: DataFrame, target: str, key: str) -> None:
    """Append the rows of ``df`` whose ``key`` is not yet in ``target``.

    Keys are compared null-safely, so a null key is written once.  Running
    again after a stop therefore completes the table without repeating rows.
    """
    existing = try_read(spark, target)
    new = df
    if existing is not None:
        seen = existing.select(F.col(key).alias("_seen_key")).distinct()
        new = df.join(seen, df[key].eqNullSafe(seen["_seen_key"]), "left_anti")
    new.write.mode("append").parquet(target)


def _versions(df: DataFrame, partition_by: tuple[str, ...]) -> StructType:
    return StructType([*_PUBLISHED.fields, *[StructField(c, df.schema[c].dataType) for c in partition_by]])


def replace_partitions(df: DataFrame, target: str, partition_by: tuple[str, ...],
                       listed: DataFrame | None = None) -> None:
    """Replace the partitions present in ``df`` all at once; others stay as they are.

    ``listed`` names further partitions to replace: those without a row in ``df``
    become empty.  The rows are written to a folder of their own first.  One small
    file then publishes that folder for all replaced partitions, so readers of
    ``read_partitions`` see either all old or all new ones, also after a stop.
    Superseded files stay until someone removes them.
    """
    spark = df.sparkSession
    folder = uuid.uuid4().hex
    by_partition(df, partition_by).write.partitionBy(*partition_by).parquet(f"{target}/data/folder={folder}")
    # Read back, so that values are named the way the folders hold them.
    written = try_read(spark, f"{target}/data/folder={folder}", df.schema)
    replaced = [part.select(*partition_by) for part in (written, listed) if part is not None]
    versions = try_read(spark, f"{target}/published", _versions(df, partition_by))
    newest = None if versions is None else versions.agg(F.max("version")).first()[0]
    (reduce(DataFrame.unionByName, replaced, df.select(*partition_by).limit(0)).distinct()
     .select(F.lit((newest or 0) + 1).cast("long").alias("version"), F.lit(folder).alias("folder"), *partition_by)
     .coalesce(1).write.mode("append").parquet(f"{target}/published"))


def read_partitions(spark: SparkSession, target: str, schema: StructType, partition_by: tuple[str, ...]) -> DataFrame:
    """The newest published rows of each partition of a table written by ``replace_partitions``."""
    empty = spark.createDataFrame([], schema)
    versions = try_read(spark, f"{target}/published", _versions(empty, partition_by))
    if versions is None:
        return empty
    current = (versions.groupBy(*partition_by).agg(F.max_by("folder", F.struct("version", "folder")).alias("folder"))
               .select("folder", *[F.col(c).alias(f"_current_{c}") for c in partition_by]))
    folders = [row.folder for row in current.select("folder").distinct().collect()]
    rows = try_read(spark, f"{target}/data", StructType([*schema.fields, StructField("folder", StringType())]))
    if rows is None:
        return empty
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_current_{c}")) for c in partition_by])
    return (rows.where(F.col("folder").isin(folders)).alias("r")
            .join(bounded_broadcast(current.alias("c")), (F.col("r.folder") == F.col("c.folder")) & same, "left_semi")
            .select(*schema.fieldNames()))


def _newest(spark: SparkSession, base: str) -> Row | None:
    published = try_read(spark, f"{base}/published", _PUBLISHED)
    return None if published is None else published.orderBy(F.desc("version"), "folder").first()


def latest_version(spark: SparkSession, base: str) -> int | None:
    newest = _newest(spark, base)
    return None if newest is None else newest.version


def read_current(spark: SparkSession, base: str) -> DataFrame | None:
    """The newest published version of a versioned table."""
    newest = _newest(spark, base)
    return None if newest is None else spark.read.parquet(f"{base}/{newest.folder}")


def write_version(spark: SparkSession, df: DataFrame, base: str) -> int:
    """Write ``df`` as the next version of a versioned table; returns its number."""
    version = (latest_version(spark, base) or 0) + 1
    folder = f"data/{uuid.uuid4().hex}"
    df.write.parquet(f"{base}/{folder}")
    spark.createDataFrame([(version, folder)], _PUBLISHED).coalesce(1).write.mode("append").parquet(f"{base}/published")
    return version


def upsert(spark: SparkSession, updates: DataFrame, base: str, key: str) -> int:
    """Merge ``updates`` into a versioned table by ``key``.

    Rows with a key in ``updates`` are replaced, new keys are inserted, and
    rows whose key is absent from ``updates`` are kept.  Keys compare
    null-safely.  The merged state becomes a new version.
    """
    current = read_current(spark, base)
    merged = updates
    if current is not None:
        incoming = updates.select(F.col(key).alias("_new_key")).distinct()
        kept = current.join(incoming, current[key].eqNullSafe(incoming["_new_key"]), "left_anti")
        merged = kept.unionByName(updates.select(*current.columns))
    return write_version(spark, merged, base)


def conform(df: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Match columns to a target schema by name and convert them to its types.

    Returns the converted rows, and the rows of ``df`` with a value that does not
    convert, unchanged and with the names of those columns in ``not_converted``.
    Columns the target lacks are dropped; target columns missing from ``df`` are null.
    """
    present = [f for f in schema.fields if f.name in df.columns]
    failed = F.array_compact(F.array(F.lit(None).cast("string"), *[
        F.when(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull(), F.lit(f.name)) for f in present]))
    converted = df.where(F.size(failed) == 0).select(*[
        (F.col(f.name).try_cast(f.dataType) if f in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields])
    return converted, df.where(F.size(failed) > 0).withColumn("not_converted", failed)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
                batch_size: int = 10_000) -> None:
    """Append rows to an existing relational table, in batches, from the executors.

    Rows are not deduplicated; each task opens its own connection.
    """
    (df.write.mode("append")
       .option("batchsize", batch_size)
       .jdbc(url, table, properties=properties))
