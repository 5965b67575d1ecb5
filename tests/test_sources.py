"""File round trips: CSV in the source dialect, write-once staging and snapshots."""

from __future__ import annotations

import codecs
import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremora import schemas
from tremora.sources.csv import csv_scan_declared, csv_scan_inferred, csv_scan_strings
from tremora.sources.snapshot import SnapshotPublisher, publish_snapshot, read_snapshot
from tremora.sources.splittable import read_csv_inferred, read_csv_records
from tremora.sources.staging import read_runs, stage_read, stage_run, stage_write, write_all
from tremora.workspace import folder_names, run_folder


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _write_cp1250(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with codecs.open(path, "w", encoding="cp1250") as f:
        f.write(text)


def test_declared_scan_decodes_code_page_and_quoted_newlines(spark):
    path = _local(run_folder(spark, "test-csv")) + "/countries.csv"
    # Rows made up for the test: marked letters, a quoted line break, a doubled quote,
    # a non-integer area and a trailing extra column.
    _write_cp1250(path, 'country_code,country_name,country_area\n'
                        'HR,Šibenik,100\n'
                        'XX,"Two\nLines",abc\n'
                        'QQ,"Say ""hi""",7,extra\n'
                        'SP," spaced ",\n')
    rows = {r.country_code: r for r in csv_scan_declared(spark, path, schemas.COUNTRIES).collect()}
    assert rows["HR"].country_name == "Šibenik" and rows["HR"].country_area == 100
    assert rows["XX"].country_name == "Two\nLines" and rows["XX"].country_area is None
    assert rows["QQ"].country_name == 'Say "hi"' and rows["QQ"].country_area == 7
    assert rows["SP"].country_name == " spaced " and rows["SP"].country_area is None


def test_string_and_inferred_scans(spark):
    path = _local(run_folder(spark, "test-csv")) + "/states.csv"
    # A state row made up for the test.
    _write_cp1250(path, 'Type,Name,Abbreviation,Population\nState, Kawenda ,KN,"10,562,244"\n')
    r = csv_scan_strings(spark, path).first()
    assert (r.Name, r.Abbreviation, r.Population) == (" Kawenda ", "KN", "10,562,244")
    path2 = _local(run_folder(spark, "test-csv")) + "/panel.csv"
    _write_cp1250(path2, "country_name,year,rate\nA,1995,1.5\nB,1996,\n")
    df = csv_scan_inferred(spark, path2)
    assert dict(df.dtypes) == {"country_name": "string", "year": "int", "rate": "double"}


def test_write_once_keeps_first_result(spark):
    target = run_folder(spark, "test-stage") + "/t"
    a = spark.createDataFrame([("A", "Alpha", 1)], schemas.COUNTRIES)
    b = a.withColumn("country_area", F.lit(0))
    stage_write(a, target, "csv")
    stage_write(b, target, "csv")
    assert [tuple(r) for r in stage_read(spark, target, schemas.COUNTRIES, "csv").collect()] == [("A", "Alpha", 1)]


def test_write_once_leaves_empty_folder_and_reader_refuses_it(spark):
    target = _local(run_folder(spark, "test-stage")) + "/empty"
    os.makedirs(target)
    stage_write(spark.createDataFrame([("A", "Alpha", 1)], schemas.COUNTRIES), target)
    assert os.listdir(target) == []
    try:
        stage_read(spark, target, schemas.COUNTRIES)
    except FileNotFoundError:
        pass
    else:
        raise AssertionError("an uncommitted folder must not be read")


def test_staged_csv_keeps_large_counts(spark):
    target = run_folder(spark, "test-stage") + "/arrivals"
    df = spark.createDataFrame([(2000, 12345678.0, "Čelpraova"), (2001, None, "B")], schemas.ARRIVALS)
    stage_write(df, target, "csv")
    assert sorted(stage_read(spark, target, schemas.ARRIVALS, "csv").collect()) == sorted(df.collect())


def test_snapshot_replaces_collection(spark):
    target = run_folder(spark, "test-snap") + "/c"
    s = schemas.NUM_QUAKES_HIGH_MAG
    publish_snapshot(spark.createDataFrame([("A", 1, 1), ("B", None, 2)], s), target)
    publish_snapshot(spark.createDataFrame([("C", 3, None)], s), target)
    assert [tuple(r) for r in read_snapshot(spark, target, s).collect()] == [("C", 3, None)]


def test_splittable_reader_equals_single_task_reader(spark):
    rng = random.Random(7)
    # Records made up for the test: marked letters, quoted commas, doubled quotes and
    # line breaks (LF and CRLF) inside quoted fields, across many small splits.
    words = ["Šibenik", "Łódź", "a,b", 'say "hi"', "x\ny", "p\r\nq", " pad ", "", "plain"]
    lines = ["id_num,name,note"]
    for i in range(3000):
        cells = []
        for _ in range(2):
            w = rng.choice(words)
            cells.append('"' + w.replace('"', '""') + '"' if any(c in w for c in ',"\n\r ') or w == "" else w)
        lines.append(f"{i}," + ",".join(cells))
    path = _local(run_folder(spark, "test-split")) + "/big.csv"
    _write_cp1250(path, "\n".join(lines) + "\n")
    schema = schemas._struct(("id_num", schemas.L), ("name", schemas.S), ("note", schemas.S))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        split_rows = read_csv_records(spark, path, schema).collect()
        n_splits = spark.read.text(path).rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    single = csv_scan_declared(spark, path, schema).collect()
    assert n_splits > 10
    assert len(split_rows) == 3000
    key = lambda r: r.id_num
    assert sorted(split_rows, key=key) == sorted(single, key=key)


def test_write_all_releases_cache_on_failure(spark):
    df = spark.createDataFrame([(1,)], "x int")
    seen = []

    def broken(d):
        seen.append(d.is_cached)
        raise RuntimeError("writer failed")

    try:
        write_all(df, [broken])
    except RuntimeError:
        pass
    assert seen == [True] and not df.is_cached


def test_splittable_reader_joins_records_longer_than_a_split(spark):
    # Made up for the test: a header with a line break, fields far longer than a split, and an
    # unclosed quote at the end of the second file.
    folder = _local(run_folder(spark, "test-split"))
    notes = {i: "\n".join(f"{i} line, {n}" for n in range(2000 if i % 7 == 0 else 2)) for i in range(40)}
    _write_cp1250(f"{folder}/a.csv", 'id_num,"no\nte"\n' + "".join(f'{i},"{t}"\n' for i, t in notes.items()))
    _write_cp1250(f"{folder}/b.csv", 'id_num,note\n100,plain\n101,"open\nend')
    schema = schemas._struct(("id_num", schemas.L), ("note", schemas.S))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        got = {r.id_num: r.note for r in read_csv_records(spark, folder, schema).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert {i: t for i, t in got.items() if i != 101} == notes | {100: "plain"}
    assert "open\nend" in got[101]


def test_splittable_reader_shuffles_no_whole_records(spark):
    path = _local(run_folder(spark, "test-split")) + "/cat.csv"
    _write_cp1250(path, "id_num,name\n1,a\n")
    df = read_csv_records(spark, path, schemas._struct(("id_num", schemas.L), ("name", schemas.S)))
    whole = df._jdf.queryExecution().executedPlan().toString().split("BroadcastExchange")[0]
    assert "MapInArrow" in whole and "Exchange hashpartitioning" not in whole


def test_splittable_reader_binds_by_position(spark):
    path = _local(run_folder(spark, "test-split")) + "/cat.csv"
    # Rows made up for the test: a trailing extra column, a non-numeric record number,
    # a short row, a blank line and a CRLF line end.
    _write_cp1250(path, 'id_num,name,note,extra\r\n'
                        '1,Šibenik,"a\nb",ignored\r\n'
                        'x2,bad id,n\r\n'
                        '\r\n'
                        '3,short\r\n')
    schema = schemas._struct(("id_num", schemas.L), ("name", schemas.S), ("note", schemas.S))
    rows = sorted(read_csv_records(spark, path, schema).collect(), key=lambda r: (r.name or ""))
    assert [tuple(r) for r in rows] == [(None, "bad id", "n"), (3, "short", None), (1, "Šibenik", "a\nb")]


def _breaking(spark, schema):
    """Rows of one value, then an error in the same task, made up for the tests."""
    fails = spark.range(1).select(F.when(F.col("id") == 0, F.raise_error(F.lit("broken off"))).cast("long").alias("n"))
    return spark.range(5000).select(F.col("id").alias("n")).union(fails).coalesce(1).selectExpr("n AS " + schema.names[0])


def test_failed_publication_keeps_the_earlier_version(spark):
    target, schema = f"{run_folder(spark, 'test-versions')}/t", T.StructType([T.StructField("n", T.LongType())])
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, target, schema)
    publish_snapshot(spark.range(3).toDF("n"), target)
    before = read_snapshot(spark, target, schema)
    with pytest.raises(Exception, match="broken off"):
        publish_snapshot(_breaking(spark, schema), target)
    assert read_snapshot(spark, target, schema).count() == 3
    publish_snapshot(read_snapshot(spark, target, schema).where("n > 0"), target)  # from what it replaces
    assert (read_snapshot(spark, target, schema).count(), before.count()) == (2, 3)


def test_publisher_removes_only_its_own_old_versions(spark):
    target, schema = f"{run_folder(spark, 'test-publisher')}/t", T.StructType([T.StructField("n", T.LongType())])
    first = publish_snapshot(spark.range(1).toDF("n"), target)
    publisher = SnapshotPublisher(target, keep=2)
    for n in range(2, 6):
        publisher.publish(spark.range(n).toDF("n"))
    assert read_snapshot(spark, target, schema).count() == 5
    assert sorted(n for n in folder_names(spark, target) if n.startswith("version-")) == sorted(
        p.rpartition("/")[2] for p in [first, *publisher.made])


def test_failed_staging_can_be_repeated(spark):
    folder, schema = run_folder(spark, "test-restage"), T.StructType([T.StructField("n", T.LongType())])
    with pytest.raises(Exception, match="broken off"):
        stage_write(_breaking(spark, schema), f"{folder}/n")
    with pytest.raises(FileNotFoundError):
        stage_read(spark, f"{folder}/n", schema)
    stage_write(spark.range(3).toDF("n"), f"{folder}/n")
    stage_write(spark.range(9).toDF("n"), f"{folder}/n")
    assert stage_read(spark, f"{folder}/n").count() == 3
    assert folder_names(spark, folder) == ["n"]


def test_staged_csv_reads_back_with_its_own_types(spark):
    rows = [(1, "007", 1.5, dt.date(2020, 1, 2), " é\nb "), (2, None, None, None, '"q\\')]
    df = spark.createDataFrame(rows, "a int, b string, c double, d date, e string")
    target = f"{run_folder(spark, 'test-types')}/t"
    stage_write(df, target, "csv")
    got = stage_read(spark, target, format="csv")
    assert got.dtypes == df.dtypes and sorted(got.collect()) == sorted(df.collect())


def test_runs_with_different_columns_read_as_one_table(spark):
    path = f"{run_folder(spark, 'test-runs')}/t"
    with pytest.raises(FileNotFoundError):
        read_runs(spark, path)
    stage_run(spark.createDataFrame([(1, "4.0")], "n int, mag string"), path, "csv")
    stage_run(spark.createDataFrame([("x", 2**40, 1)], "place string, n long, k int"), path, "csv")
    stage_run(spark.createDataFrame([(2, "05")], "n int, mag string"), path, "csv")
    stage_run(spark.createDataFrame([(0.5,)], "k double"), path, "csv")
    got = read_runs(spark, path, "csv")
    assert got.dtypes == [("k", "double"), ("mag", "string"), ("n", "bigint"), ("place", "string")]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        [(None, "4.0", 1, None), (1.0, None, 2**40, "x"), (None, "05", 2, None), (0.5, None, None, None)], key=repr)


def test_types_inferred_over_splits_equal_those_of_one_task(spark):
    path = run_folder(spark, "test-inferred")
    rng = random.Random(3)
    rows = ["i,big,x,day,at,yes,mixed,text,none"]
    for i in range(4000):
        note = f'"line {i}\nmore, ""quoted"""' if i % 3 else " é "
        rows.append(f"{i},{i * 10**9},{i if i % 2 else i + 0.5},2020-01-0{i % 9 + 1},2020-01-01T00:00:0{i % 9},"
                    f"{rng.choice(['true', 'false'])},{i if i < 3999 else 'x'},{note},")
    _write_cp1250(f"{_local(path)}/a.csv", "\n".join(rows) + "\n")
    whole = csv_scan_inferred(spark, path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40000")
    try:
        split = read_csv_inferred(spark, path)
        assert split.dtypes == whole.dtypes and spark.read.text(path).rdd.getNumPartitions() > 3
        assert sorted(split.collect()) == sorted(whole.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    _write_cp1250(f"{_local(path)}-empty/a.csv", "a,b\n")
    assert read_csv_inferred(spark, f"{path}-empty").dtypes == csv_scan_inferred(spark, f"{path}-empty").dtypes
