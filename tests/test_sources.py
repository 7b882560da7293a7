"""Typed reads, JDBC reads, ingestion and dimension snapshots."""

import datetime as dt
import os

import pytest
from fixtures import audit_rows, tables

from auditlens.schemas import SCHEMAS
from auditlens.sources.ingest import checked_dimension, clean_log, ingest_log, read_snapshot, write_snapshot
from auditlens.sources.jdbc import read_jdbc_table
from auditlens.sources.tables import MissingColumnsError, read_table


def test_read_table_conforms_types(spark, scratch):
    path = os.path.join(scratch, "qa.parquet")
    # Same columns with narrower integer types, as another exporter might write them.
    spark.createDataFrame([(1, 2, 3, "Data", dt.datetime(2024, 1, 1), 5, "x")],
                          "identifier int, query_id int, run_by int, run_type string, time_of_exec timestamp_ntz, "
                          "time_to_finish int, query_sql string").write.parquet(path)
    df = read_table(spark, path, "query_audit")
    assert df.schema.simpleString() == SCHEMAS["query_audit"].simpleString().replace(" not null", "")
    assert df.first().identifier == 1


def test_missing_column_fails(spark):
    raw = spark.createDataFrame([(1, 2)], "identifier long, query_id long")
    with pytest.raises(MissingColumnsError):
        clean_log(raw, "query_audit")


def test_bad_value_fails(spark):
    t = tables(spark)
    raw = t.query_audit.withColumn("time_to_finish", t.query_audit.query_sql)
    with pytest.raises(Exception, match="cannot cast"):
        clean_log(raw, "query_audit").collect()


def test_clean_log_removes_replays_only(spark):
    t = tables(spark)
    clean = clean_log(t.query_audit, "query_audit")
    assert clean.count() == len({r[0] for r in audit_rows()})
    assert clean.columns[-1] == "report_date"
    slow = clean_log(t.slow_log, "slow_log")
    assert slow.count() == t.slow_log.count() - 1


def test_ingest_is_incremental(spark, scratch):
    t = tables(spark)
    path = os.path.join(scratch, "audit")
    first = t.query_audit.where("identifier <= 8")
    assert ingest_log(spark, first, "query_audit", path)
    ingest_log(spark, first, "query_audit", path)  # the same export again
    ingest_log(spark, t.query_audit, "query_audit", path)  # an overlapping export
    stored = spark.read.parquet(path)
    assert stored.count() == len({r[0] for r in audit_rows()})
    assert stored.select("identifier").distinct().count() == stored.count()
    slow_path = os.path.join(scratch, "slow")
    ingest_log(spark, t.slow_log, "slow_log", slow_path)
    ingest_log(spark, t.slow_log, "slow_log", slow_path)
    assert spark.read.parquet(slow_path).count() == t.slow_log.distinct().count()


def test_dimension_snapshot(spark, scratch):
    t = tables(spark)
    path = os.path.join(scratch, "users")
    write_snapshot(checked_dimension(t.users, "users"), path, "1")
    write_snapshot(checked_dimension(t.users.where("identifier < 3"), "users"), path, "2")
    assert read_snapshot(spark, path).count() == 2
    # A write that stopped before its manifest, or while writing it, changes nothing for readers.
    t.users.limit(1).write.parquet(os.path.join(path, "snapshots", "3"))
    os.makedirs(os.path.join(path, "manifests", "3"))
    with open(os.path.join(path, "manifests", "3", "part-0.txt"), "w") as unfinished:
        unfinished.write("curr")
    assert read_snapshot(spark, path).count() == 2
    with pytest.raises(Exception, match="(?i)exists"):
        write_snapshot(t.users, path, "2")
    with pytest.raises(Exception, match="NULL or repeats"):
        checked_dimension(t.users.unionByName(t.users), "users").collect()


def test_jdbc_partitioned_read(spark, scratch):
    t = tables(spark)
    url = f"jdbc:derby:{os.path.join(scratch, 'db')};create=true"
    options = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    # Derby has no timestamp_ntz; the table stores plain timestamps.
    source = t.api_calls.selectExpr("identifier", "user_id", "method", "url", "response_code",
                                    "cast(call_start_time as timestamp) as call_start_time",
                                    "cast(call_end_time as timestamp) as call_end_time")
    source.write.format("jdbc").option("url", url).option("dbtable", "API_CALLS").options(**options).save()
    df = read_jdbc_table(spark, url, "API_CALLS", "api_calls", options, "IDENTIFIER", 1, 6, 3)
    assert df.rdd.getNumPartitions() == 3
    assert sorted(r.identifier for r in df.collect()) == sorted(r.identifier for r in t.api_calls.collect())


def test_reports_on_ingested_tables_prune_partitions(spark, scratch, data_root):
    import contextlib
    import io

    from auditlens.plans import reports
    from auditlens.sources.tables import read_clean_tables, read_tables

    raw = read_tables(spark, os.path.join(data_root, "odd"))
    for name in ("query_audit", "api_calls", "slow_log"):
        ingest_log(spark, getattr(raw, name), name, os.path.join(scratch, name))
    for name in ("users", "saved_queries"):
        write_snapshot(checked_dimension(getattr(raw, name), name), os.path.join(scratch, name), "1")
    clean = read_clean_tables(spark, scratch)
    as_of = "2024-03-11"
    got = reports.most_run_saved_queries(clean.query_audit, clean.users, clean.saved_queries, as_of)
    want = reports.most_run_saved_queries(raw.query_audit, raw.users, raw.saved_queries, as_of)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        got.explain("formatted")
    assert "PartitionFilters: [isnotnull(report_date" in out.getvalue()
    assert "report_date#" in out.getvalue() and "2024-03-10" in out.getvalue()


def test_loading_twice_adds_nothing(spark, scratch, data_root):
    from auditlens.__main__ import main

    folder = os.path.join(data_root, "odd")
    stored = []
    for _ in range(2):
        assert main(["load", folder, scratch]) == 0
        stored.append({name: spark.read.parquet(os.path.join(scratch, name)).count() for name in ("query_audit", "api_calls", "slow_log")})
    assert stored[0] == stored[1]
    assert read_snapshot(spark, os.path.join(scratch, "users")).count() == spark.read.parquet(f"{folder}/users.parquet").count()
    audit = spark.read.parquet(f"{folder}/query_audit.parquet")
    assert stored[0]["query_audit"] == audit.select("identifier").distinct().count()
    assert len(os.listdir(os.path.join(scratch, "users", "manifests"))) == 2
    days = audit.selectExpr("date(time_of_exec)").distinct().count()
    assert len([name for name in os.listdir(os.path.join(scratch, "query_audit")) if name.startswith("report_date=")]) == days
