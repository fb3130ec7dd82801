"""Writers for raw files, Parquet datasets and catalog tables.

Partitioned writes replace only the partitions present in the new data
(dynamic partition overwrite), so a region with no new rows keeps its previous
output. Catalog writes register an existing table folder before the first write,
because appending to an unregistered name would otherwise replace old rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from trendlake.functions.json import indented

WRITE_MODES = ("append", "overwrite", "overwrite_partitions")


def write_raw_videos(df: DataFrame, path: str, partition_by: str = "region") -> None:
    """Raw chart CSV: header row, every value in double quotes, one folder per region.

    Leading and trailing spaces are kept; only the regions present are replaced.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_by)
     .option("header", True).option("quoteAll", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("lineSep", "\n")
     .csv(path))


def write_category_documents(df: DataFrame, path: str, text_col: str = "body", partition_by: str = "region") -> None:
    """One indented JSON document per region folder, replacing only the regions present.

    ``df`` holds one row per region; a failed fetch ('{}') and broken JSON are written as received.
    """
    (df.select(indented(text_col).alias(text_col), partition_by).repartition(partition_by)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_by).text(path))


def write_partitioned_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                              mode: str = "append") -> None:
    """Parquet dataset; ``overwrite_partitions`` replaces only the partitions present."""
    writer = df.write
    if mode == "overwrite_partitions":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _folder_schema(spark: SparkSession, path: str) -> T.StructType | None:
    try:
        return spark.read.parquet(path).schema
    except AnalysisException:
        return None


def ensure_database(spark: SparkSession, table: str, path: str | None = None) -> None:
    """Create the table's database if needed, next to the table's folder rather than in the
    working directory."""
    if "." not in table:
        return
    database = table.rsplit(".", 1)[0]
    location = f" LOCATION '{path.rstrip('/').rsplit('/', 1)[0]}/_catalog/{database}.db'" if path else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{location}")


def register_table(spark: SparkSession, table: str, path: str, partition_by: list[str] | None = None) -> bool:
    """Register an existing Parquet folder as ``table`` (if not registered yet).

    Returns True when the table exists afterwards. Partitions already in the
    folder are discovered.
    """
    ensure_database(spark, table, path)
    if spark.catalog.tableExists(table):
        return True
    if _folder_schema(spark, path) is None:
        return False
    spark.catalog.createTable(table, path=path, source="parquet")
    if partition_by:
        spark.catalog.recoverPartitions(table)
    return True


def _evolve_schema(spark: SparkSession, table: str, df: DataFrame) -> None:
    """Add the new columns of ``df`` to ``table``; reject changed types."""
    current = {f.name.lower(): f for f in spark.table(table).schema.fields}
    added = []
    for f in df.schema.fields:
        existing = current.get(f.name.lower())
        if existing is None:
            added.append(f)
        elif existing.dataType != f.dataType:
            raise ValueError(f"column {f.name} of {table} is {existing.dataType.simpleString()}, "
                             f"new rows carry {f.dataType.simpleString()}")
    if added:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")


def write_catalog_table(df: DataFrame, table: str, path: str, mode: str = "append",
                        partition_by: list[str] | None = None, evolve: bool = True) -> None:
    """Write Parquet rows to a catalog table stored at ``path``.

    ``append`` keeps existing rows (registering the folder first) and, with
    ``evolve``, adds new columns to the table schema; ``overwrite`` replaces the
    table; ``overwrite_partitions`` replaces only the partitions present in ``df``.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}")
    spark = df.sparkSession
    exists = register_table(spark, table, path, partition_by)
    if mode == "overwrite":
        writer = df.write.mode("overwrite").format("parquet").option("path", path)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(table)
        return
    if exists and evolve:
        _evolve_schema(spark, table, df)
    if mode == "append":
        if exists:
            present = {c.lower() for c in df.columns}
            fields = spark.table(table).schema.fields
            df = df.select(*[F.col(f.name) if f.name.lower() in present else F.lit(None).cast(f.dataType).alias(f.name)
                             for f in fields])
        writer = df.write.mode("append").format("parquet").option("path", path)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(table)
        return
    write_partitioned_parquet(df, path, partition_by, "overwrite_partitions")
    if not register_table(spark, table, path, partition_by):
        # Nothing was written and nothing was there: create the table without rows.
        writer = df.limit(0).write.format("parquet").option("path", path).mode("append")
        (writer.partitionBy(*partition_by) if partition_by else writer).saveAsTable(table)
    if partition_by:
        spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def write_evolving_table(df: DataFrame, table: str, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows that may carry new columns: the table schema gains them, old rows read NULL."""
    write_catalog_table(df, table, path, mode="append", partition_by=partition_by, evolve=True)
