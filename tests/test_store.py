"""Keyed upserts, appends, stored tables and CSV round trips."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from costbook.sources.store import Database, merge_into, read_report_csv, replace_groups, stamp_processed_at, upsert, write_report_csv

TARGET = "k long, a string, b double"


def rows(df, cols=("k", "a", "b")):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_upsert_inserts_and_overwrites_only_supplied_columns(spark):
    target = spark.createDataFrame([(1, "x", 1.0), (2, "y", 2.0)], TARGET)
    batch = spark.createDataFrame([(2, None), (3, 9.0)], "k long, b double")
    merged = upsert(target, batch, ["k"], stamp=False)
    assert rows(merged) == [(1, "x", 1.0), (2, "y", None), (3, None, 9.0)]


def test_upsert_twice_equals_once(spark):
    target = spark.createDataFrame([(1, "x", 1.0)], TARGET)
    batch = spark.createDataFrame([(1, "z", 5.0), (4, "w", 4.0)], TARGET)
    once = upsert(target, batch, ["k"], stamp=False)
    twice = upsert(once, batch, ["k"], stamp=False)
    assert rows(once) == rows(twice)


def test_last_batch_duplicate_wins(spark):
    target = spark.createDataFrame([], TARGET)
    batch = spark.createDataFrame([(1, "old", 1.0, 1), (1, "new", 2.0, 2)], "k long, a string, b double, n long")
    merged = upsert(target, batch, ["k"], order_by=["n"], stamp=False)
    assert rows(merged) == [(1, "new", 2.0)]


def test_null_keys_match_null_safely(spark):
    target = spark.createDataFrame([(None, "x", 1.0)], TARGET)
    batch = spark.createDataFrame([(None, "y", 2.0)], TARGET)
    assert rows(upsert(target, batch, ["k"], stamp=False)) == [(None, "y", 2.0)]


def test_stamp_marks_only_merged_rows(spark):
    old = dt.datetime(2020, 1, 1)
    target = stamp_processed_at(spark.createDataFrame([(1, "x", 1.0), (2, "y", 2.0)], TARGET), old)
    batch = spark.createDataFrame([(2, "z", 3.0)], TARGET)
    merged = {r.k: r._processed_at for r in upsert(target, batch, ["k"], run_ts="2025-01-01 00:00:00").collect()}
    assert merged[1] == old and merged[2] == dt.datetime(2025, 1, 1)


def test_append_keeps_repeats(spark, database):
    stored = Database(spark, database)
    batch = spark.createDataFrame([(1, "a")], "k long, a string")
    stored.append("t", batch)
    assert stored.append("t", batch).count() == 2


def test_a_table_can_be_replaced_by_what_it_holds(spark, database):
    stored = Database(spark, database)
    assert not stored.exists("t") and stored.read("t", StructType([StructField("k", LongType())])).count() == 0
    first = stored.replace("t", spark.createDataFrame([(1, "a", 1.0)], TARGET))
    merged = upsert(first, spark.createDataFrame([(2, "b", 2.0)], TARGET), ["k"], stamp=False)
    assert rows(stored.replace("t", merged)) == [(1, "a", 1.0), (2, "b", 2.0)]
    assert [table.name for table in spark.catalog.listTables(database)] == ["t"]  # nothing is left of the staging table


def test_csv_report_round_trip_and_rerun(spark, scratch_dir):
    schema = StructType(
        [StructField("k", LongType()), StructField("a", StringType()), StructField("b", DoubleType())]
    )
    path = f"{scratch_dir}/report.csv"
    df = spark.createDataFrame([(1, "x, with comma", 0.1 + 0.2), (2, None, -1e-12)], schema)
    write_report_csv(df, path)
    write_report_csv(df, path)
    assert rows(read_report_csv(spark, path, schema)) == rows(df)
    assert spark.read.option("header", True).csv(path).count() == 2


def _files(stored, table, value):
    folder = f"{stored.location}/{table}/_part={value}".removeprefix("file:")
    return sorted(os.listdir(folder)) if os.path.isdir(folder) else []


def test_partitioned_merge_rewrites_only_touched_partitions(spark, database):
    stored = Database(spark, database)
    month = F.substring("a", 1, 7)
    first = spark.createDataFrame([(1, "2024-01-x", 1.0), (2, "2024-02-x", 2.0)], TARGET)
    merge_into(stored, "t", first, ["k"], month, run_ts="2024-03-01 00:00:00")
    january, february = _files(stored, "t", "2024-01"), _files(stored, "t", "2024-02")
    second = spark.createDataFrame([(2, "2024-02-x", 5.0), (3, "2024-02-y", 3.0)], TARGET)
    after = rows(merge_into(stored, "t", second, ["k"], month, run_ts="2024-04-01 00:00:00"))
    assert after == [(1, "2024-01-x", 1.0), (2, "2024-02-x", 5.0), (3, "2024-02-y", 3.0)]
    assert january and _files(stored, "t", "2024-01") == january and _files(stored, "t", "2024-02") != february
    assert rows(merge_into(stored, "t", second, ["k"], month)) == after
    fresh = spark.createDataFrame([(4, "2024-05-z", 4.0)], TARGET)
    assert len(merge_into(stored, "t", fresh, ["k"], month).collect()) == 4


def _shuffles_above_scan(df, table):
    """Shuffles on the way from the scan of a stored table to the result."""
    plan = df._jdf.queryExecution().executedPlan()

    def walk(node, above):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return walk(node.executedPlan(), above)
        children = [node.children().apply(i) for i in range(node.children().size())]
        if not children:
            return [above] if table in node.toString() else []
        return [n for child in children for n in walk(child, above + (name == "Exchange"))]

    return walk(plan, 0)


def test_merge_into_buckets_shuffles_the_batch_only(spark, database):
    stored = Database(spark, database)
    year = F.coalesce(F.date_format("date", "yyyy"), F.lit("undated"))
    keys = ["date", "asset"]
    old = spark.sql("SELECT DATE '2024-01-01' + CAST(id % 500 AS INT) AS date, concat('A', id % 7) AS asset, CAST(id AS DOUBLE) AS value FROM range(3500)")
    old = old.unionByName(spark.sql("SELECT CAST(NULL AS DATE) AS date, 'A1' AS asset, 1.0D AS value"))
    merge_into(stored, "t", old, keys, year, bucket_by=["asset"])
    files = _files(stored, "t", "2025")
    batch = spark.sql("SELECT DATE '2024-01-01' AS date, concat('A', id) AS asset, -1.0D AS value FROM range(9)").unionByName(
        spark.sql("SELECT CAST(NULL AS DATE) AS date, 'A1' AS asset, 2.0D AS value")
    )
    with stored._settings({"spark.sql.requireAllClusterKeysForCoPartition": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert _shuffles_above_scan(upsert(stored.read("t"), batch, keys, never_null=["asset"]), f"{database}.t") == [0]
        assert _shuffles_above_scan(upsert(stored.read("t"), batch, keys), f"{database}.t") == [1]
    after = merge_into(stored, "t", batch, keys, year, bucket_by=["asset"])
    assert after.count() == 3503 and after.where("value = -1").count() == 9
    assert [r.value for r in after.where("date is null").collect()] == [2.0]
    assert _files(stored, "t", "2025") == files
    assert rows(merge_into(stored, "t", batch, keys, year, bucket_by=["asset"]).na.fill({"value": 0}), ("asset", "value")) == rows(after, ("asset", "value"))


def test_replaced_groups_can_empty_a_partition(spark, database):
    stored = Database(spark, database)
    month = F.date_format("date", "yyyy-MM")
    old = spark.sql("SELECT * FROM VALUES (1, DATE '2024-01-05', 1.0D), (1, DATE '2024-01-06', 2.0D), (2, DATE '2024-02-01', 3.0D) AS t(k, date, b)")
    replace_groups(stored, "t", old, old.select("k", "date"), month)
    moved = spark.sql("SELECT 1 AS k, DATE '2024-02-09' AS date, 9.0D AS b")
    after = replace_groups(stored, "t", moved, old.where("k = 1").select("k", "date").union(moved.select("k", "date")), month)
    assert rows(after, ("k", "b")) == [(1, 9.0), (2, 3.0)]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"


def test_stamp_gives_a_whole_batch_one_timestamp(spark, tables_mid):
    from costbook.plans.exchange import stamp_processed_at as stamp_postings

    stamped = stamp_postings(spark, tables_mid)
    postings = spark.read.parquet(f"{tables_mid}/fiat_postings.parquet")
    assert stamped.count() == postings.count()
    assert stamped.select("_processed_at").distinct().count() == 1
    fixed = stamp_postings(spark, tables_mid, run_ts="2025-01-02 03:04:05").select("_processed_at").distinct()
    assert [r[0] for r in fixed.collect()] == [dt.datetime(2025, 1, 2, 3, 4, 5)]
