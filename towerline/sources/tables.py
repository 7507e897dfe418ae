"""Access to the tables of one data folder or database.

In a folder, each table is a Parquet dataset named ``<folder>/<table>.parquet``.
``catalog:<database>`` in place of a folder names a database of Spark's catalog.
Either way, column pruning and filter pushdown reach the files.

Tables that are often joined by subscriber can be kept bucketed by it in the
catalog; Spark then joins them without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Names of the project's own tables.
USAGE = "userflow"
COHORT = "cohort"
MANIFEST = "manifest_lines"
PINGS = "pings"
GUESS_PINGS = "guess_pings"
CELLS = "cell_catalog"
WEIGHTS = "category_weights"
POSITIONS = "cell_positions"
PROFILES = "profiles"
FEED_FILES = "feed_files"
# Starts the name of a database given in place of a folder.
CATALOG = "catalog:"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one table of a data folder, or of a database named ``catalog:<database>``."""
    if base_dir.startswith(CATALOG):
        return spark.table(f"{base_dir.removeprefix(CATALOG)}.{name}")
    return spark.read.parquet(table_path(base_dir, name))


def save_bucketed(df: DataFrame, table: str, by: str, buckets: int, path: str | None = None) -> None:
    """Save ``df`` as the catalog table ``table``, bucketed and sorted by the column ``by``.

    Two tables with equal numbers of buckets join by these columns without a shuffle.  ``path``
    keeps the files outside the warehouse.  An existing table is an error.
    """
    # One task per bucket, and so one file.
    writer = df.repartition(buckets, by).write.bucketBy(buckets, by).sortBy(by)
    (writer.option("path", path) if path else writer).saveAsTable(table)


class Tables:
    """The tables of one data folder or database, read lazily by name."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)

    def path(self, name: str) -> str:
        return table_path(self.base_dir, name)


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table of a data folder as a stream of its files.

    The schema is taken from the table as it is now.  A table that is a folder of
    files is watched itself; for one that is a single file, the data folder is.
    """
    table = read_table(spark, base_dir, name)
    reader = spark.readStream.schema(table.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if any(f"/{name}.parquet/" in file for file in table.inputFiles()):
        return reader.parquet(table_path(base_dir, name))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
