"""Reading the Parquet tables that hold landed exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table of ``tables_dir``, stored as ``<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def landed_files(table: DataFrame) -> DataFrame:
    """The files of a landed table that hold rows, with the time each was last changed. Reads no column."""
    meta = F.col("_metadata")
    return table.select(meta["file_path"].alias("path"), meta["file_modification_time"].alias("changed_at")).distinct()


def rows_of_files(table: DataFrame, files: DataFrame) -> DataFrame:
    """The rows of a landed table that stand in ``files`` (:func:`landed_files`); other files are not opened.

    The paths are collected to the driver, which lists every file of the table anyway.
    """
    paths = [row.path for row in files.select("path").collect()]
    return table.where(F.col("_metadata.file_path").isin(paths))


def table_names(spark: SparkSession, tables_dir: str) -> list[str]:
    """Names of the ``<name>.parquet`` tables in ``tables_dir`` (any Hadoop file system)."""
    jvm = spark._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{tables_dir.rstrip('/')}/*.parquet")
    fs = pattern.getFileSystem(spark._jsc.hadoopConfiguration())
    statuses = fs.globStatus(pattern) or []
    return sorted(s.getPath().getName()[: -len(".parquet")] for s in statuses)


def query_tables(spark: SparkSession, tables_dir: str, query: str, args: dict | None = None) -> DataFrame:
    """Run SQL over the tables of ``tables_dir``, each registered as a temporary view.

    ``args`` are bound as named parameters (``:name`` in the query), so values
    never need to be pasted into SQL text. The views read lazily, so the
    query's filters and column choices reach the Parquet scans. They are gone
    from the session when the result is returned, which doesn't need them.
    """
    names = table_names(spark, tables_dir)
    try:
        for name in names:
            read_table(spark, tables_dir, name).createOrReplaceTempView(name)
        return spark.sql(query, args=args or {})
    finally:
        for name in names:
            spark.catalog.dropTempView(name)
