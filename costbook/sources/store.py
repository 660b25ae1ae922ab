"""Stored tables in the session's catalog, and the writes into them.

Tables are Parquet tables of a catalog database, partitioned by month or year
where a job only changes recent rows. A merge is computed into a staging table
first and then inserted over the partitions it touches, so it never overwrites
what it reads and leaves all other partitions alone. If a run dies half way,
running it again gives the same tables.

Tables that are merged into by key can be bucketed by key columns that are
never null. A merge then shuffles the batch only: each task joins one bucket of
the stored partitions with its share of the batch and writes that bucket again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from costbook.session import new_run_dir

PROCESSED_AT = "_processed_at"
PARTITION = "_part"
OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
# Off, a join on more columns than a table is bucketed by still uses the buckets.
ALL_JOIN_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"


def new_database(spark: SparkSession, job: str) -> str:
    """A database for one run of a job, in the shared folder."""
    name = f"costbook_{job}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{new_run_dir(spark, job)}'")
    return name


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in the shared folder, for results that a run reads more than once."""
    path = f"{new_run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Database:
    """The stored tables of one catalog database, which is created if need be."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")

    @property
    def location(self) -> str:
        return self.spark.catalog.getDatabase(self.name).locationUri

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.name}.{table}")

    def read(self, table: str, schema: StructType | None = None, partitions: Sequence[str] | None = None) -> DataFrame:
        """A stored table, or only some of its partitions; an empty frame of ``schema`` if there is no such table."""
        if schema is not None and not self.exists(table):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.table(f"{self.name}.{table}")
        if partitions is not None:
            rows = rows.where(F.col(PARTITION).isin(list(partitions)))
        return rows.drop(PARTITION)

    def replace(self, table: str, rows: DataFrame, partition: Column | None = None, bucket_by: Sequence[str] = ()) -> DataFrame:
        """Make ``rows`` the whole table; returns it as stored. ``bucket_by`` counts when the table is new."""
        return self._insert(table, rows, partition, "static", bucket_by=bucket_by)

    def replace_partitions(
        self, table: str, rows: DataFrame, partition: Column, emptied: Sequence[str] = (), bucket_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the partitions that ``rows`` fall in; returns the table.

        Partitions named in ``emptied`` for which there are no rows lose those they had.
        """
        return self._insert(table, rows, partition, "dynamic", emptied, bucket_by)

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Add ``rows`` to a table without partitions, as they are; returns it."""
        rows.write.mode("append").saveAsTable(f"{self.name}.{table}")
        return self.read(table)

    def _insert(
        self, table: str, rows: DataFrame, partition: Column | None, mode: str, emptied: Sequence[str] = (), bucket_by: Sequence[str] = ()
    ) -> DataFrame:
        if partition is not None:
            rows = rows.withColumn(PARTITION, partition.cast("string"))
        if not self.exists(table):
            self._create(table, rows, partition is not None, bucket_by)
            return self.read(table)
        # rows merged into a bucketed table come out of the join bucket by bucket, as they are to be written
        spread = partition is not None and not bucket_by
        with self._settings({OVERWRITE_MODE: mode, ALL_JOIN_KEYS: "false"}), self._staged(rows.hint("rebalance", PARTITION) if spread else rows) as staged:
            target = self.spark.table(f"{self.name}.{table}")
            fresh = staged.hint("rebalance", PARTITION) if spread else staged
            fresh.select(*target.columns).write.insertInto(f"{self.name}.{table}", overwrite=True)
            if emptied:
                none = self.spark.createDataFrame([], target.drop(PARTITION).schema)
                for value in sorted(set(emptied) - {row[0] for row in staged.select(PARTITION).distinct().collect()}):
                    self.spark.sql(f"INSERT OVERWRITE {self.name}.{table} PARTITION ({PARTITION} = '{value}') SELECT * FROM {{none}}", none=none)
        return self.read(table)

    def _create(self, table: str, rows: DataFrame, partitioned: bool, bucket_by: Sequence[str]) -> None:
        """The table's first write. It gets as many buckets as the session's shuffles have partitions."""
        if bucket_by:
            buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            writer = rows.repartition(buckets, *bucket_by).write.bucketBy(buckets, *bucket_by).sortBy(*bucket_by)
        else:
            writer = (rows.hint("rebalance", PARTITION) if partitioned else rows).write
        (writer.partitionBy(PARTITION) if partitioned else writer).saveAsTable(f"{self.name}.{table}")

    @contextmanager
    def _staged(self, rows: DataFrame) -> Iterator[DataFrame]:
        name = f"{self.name}.staged_{uuid.uuid4().hex[:12]}"
        rows.write.saveAsTable(name)
        try:
            yield self.spark.table(name)
        finally:
            self.spark.sql(f"DROP TABLE {name}")

    @contextmanager
    def _settings(self, values: dict[str, str]) -> Iterator[None]:
        before = {name: self.spark.conf.get(name) for name in values}
        try:
            for name, value in values.items():
                self.spark.conf.set(name, value)
            yield
        finally:
            for name, value in before.items():
                self.spark.conf.set(name, value)


def stamp_processed_at(df: DataFrame, run_ts: str | Column | None = None) -> DataFrame:
    """Give every row of a batch the same ``_processed_at``.

    ``run_ts`` is a timestamp literal or column; by default it is the query's
    ``current_timestamp()``, which Spark evaluates once per query.
    """
    if run_ts is None:
        value = F.current_timestamp()
    elif isinstance(run_ts, Column):
        value = run_ts
    else:
        value = F.lit(run_ts).cast("timestamp")
    return df.withColumn(PROCESSED_AT, value)


def last_per_key(batch: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Keep one row per key: the last one by ``order_by`` (ties: arbitrary)."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order_by])
    return batch.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: list[str],
    order_by: list[str] | None = None,
    run_ts: str | Column | None = None,
    stamp: bool = True,
    never_null: Sequence[str] = (),
) -> DataFrame:
    """Keyed merge of ``batch`` into ``target``.

    New keys are inserted. For keys already in the target only the columns the
    batch supplies are overwritten, even with NULL; the others keep their
    stored value. When the batch repeats a key the last row by ``order_by``
    wins. Keys compare null-safely, but for those named in ``never_null``,
    whose plain comparison lets Spark join bucketed tables without a shuffle. With ``stamp`` the merged rows get a new
    ``_processed_at`` and untouched rows keep theirs. Applying the same batch
    twice gives the same rows as applying it once.
    """
    if order_by:
        batch = last_per_key(batch, keys, order_by)
    supplied = [c for c in batch.columns if c not in keys and c != PROCESSED_AT]
    target_cols = [c for c in target.columns if c not in keys]
    out_cols = target_cols + [c for c in supplied if c not in target_cols]
    if stamp and PROCESSED_AT not in out_cols:
        out_cols.append(PROCESSED_AT)

    t = target.select(
        *[F.col(k).alias(f"_t_{k}") for k in keys], *[F.col(c).alias(f"_t_{c}") for c in target_cols]
    )
    b = batch.select(
        *[F.col(k).alias(f"_b_{k}") for k in keys],
        *[F.col(c).alias(f"_b_{c}") for c in supplied],
        F.lit(True).alias("_matched"),
    )
    cond = [
        F.col(f"_t_{k}") == F.col(f"_b_{k}") if k in never_null else F.col(f"_t_{k}").eqNullSafe(F.col(f"_b_{k}")) for k in keys
    ]
    joined = t.join(b, cond, "full_outer")
    matched = F.coalesce(F.col("_matched"), F.lit(False))

    out = [F.when(matched, F.col(f"_b_{k}")).otherwise(F.col(f"_t_{k}")).alias(k) for k in keys]
    stamp_value = None
    if stamp:
        if run_ts is None:
            stamp_value = F.current_timestamp()
        elif isinstance(run_ts, Column):
            stamp_value = run_ts
        else:
            stamp_value = F.lit(run_ts).cast("timestamp")
    for c in out_cols:
        if c == PROCESSED_AT and stamp:
            old = F.col(f"_t_{c}") if c in target_cols else F.lit(None).cast("timestamp")
            out.append(F.when(matched, stamp_value).otherwise(old).alias(c))
        elif c in supplied:
            old = F.col(f"_t_{c}") if c in target_cols else F.lit(None)
            out.append(F.when(matched, F.col(f"_b_{c}")).otherwise(old).alias(c))
        else:
            out.append(F.col(f"_t_{c}").alias(c))
    return joined.select(*out)


def merge_into(
    database: Database,
    table: str,
    batch: DataFrame,
    keys: list[str],
    partition: Column,
    order_by: list[str] | None = None,
    run_ts: str | Column | None = None,
    bucket_by: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``batch`` into a stored table; returns the table after the write.

    A table's first write is the batch itself (one row per key, stamped),
    which is what merging into an empty table gives, without the join.
    ``partition`` is a text expression that every key maps to one value of,
    such as the month of a transaction's date. Only the partitions the batch
    touches are read, merged and written. The touched values are collected to
    the driver: they are partition values, a handful per run, not rows.
    ``bucket_by`` names keys without nulls; the stored rows of a table that was
    created with them are not shuffled.
    """
    if not database.exists(table):
        first = stamp_processed_at(last_per_key(batch, keys, order_by) if order_by else batch, run_ts)
        return database.replace_partitions(table, first, partition, bucket_by=bucket_by)
    current = database.read(table, partitions=_values(batch, partition))
    merged = upsert(current, batch, keys, order_by, run_ts, never_null=bucket_by)
    return database.replace_partitions(table, merged, partition, bucket_by=bucket_by)


def _values(rows: DataFrame, partition: Column) -> list[str]:
    return [row[0] for row in rows.select(partition.cast("string")).distinct().collect()]


def replace_groups(
    database: Database, table: str, batch: DataFrame, groups: DataFrame, partition: Column, run_ts: str | Column | None = None
) -> DataFrame:
    """Replace all stored rows of ``groups`` (distinct keys and their ``date``) by the rows of ``batch``.

    A group without rows in the batch disappears from the table. ``partition``
    is an expression over ``date``; only the partitions of the groups are read
    and written. Returns the table after the write.
    """
    fresh = stamp_processed_at(batch, run_ts)
    if not database.exists(table):
        return database.replace_partitions(table, fresh, partition)
    keys = [c for c in groups.columns if c != "date"]
    touched = _values(groups, partition)
    kept = database.read(table, partitions=touched).join(groups.select(*keys), keys, "left_anti")
    return database.replace_partitions(table, kept.unionByName(fresh), partition, emptied=touched)


def write_report_csv(df: DataFrame, path: str) -> None:
    """Write a report as CSV with a header, text as it is. A rerun replaces the report at ``path``."""
    df.write.mode("overwrite").csv(path, header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_report_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back a report written by :func:`write_report_csv` with its declared types."""
    return spark.read.option("header", True).option("enforceSchema", False).schema(schema).csv(path)
