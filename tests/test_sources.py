"""Readers and writers: JSON arrays, numeric text, CSV, report documents, keyed merges."""

import contextlib
import io
import json
import os
import re
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from spindle.plans import census, jobs
from spindle.sources import keyed_table
from spindle.sources import files
from spindle.sources.keyed_table import merge_into, read_keyed


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_json_arrays_missing_fields_and_bad_file(spark, tmp_path):
    # Made-up student exports for the test.
    _write(str(tmp_path / "a" / "1.json"), json.dumps([{"id": 1, "name": "Ann", "birthday": "2001-05-04T00:00:00", "sex": "F", "room": 3}]))
    _write(str(tmp_path / "a" / "2.json"), json.dumps([{"id": 2, "name": "Bo"}, {"id": 3, "birthday": "2001-13-01", "room": 4}]))
    rows = sorted(files.read_students_json(spark, str(tmp_path / "a")).collect())
    assert [(r.id, r.name, str(r.birthday), r.sex, r.room_id) for r in rows] == [
        (1, "Ann", "2001-05-04", "F", 3),
        (2, "Bo", "None", None, None),
        (3, None, "None", None, 4),
    ]
    _write(str(tmp_path / "b" / "bad.json"), '[{"id": 1, "name": ')
    with pytest.raises(Exception):
        files.read_students_json(spark, str(tmp_path / "b")).collect()


def test_numeric_text_skips_comments_and_blanks(spark, tmp_path):
    _write(str(tmp_path / "n" / "a.txt"), "# lengths\n1,2.5, 3\n\n  \n4\n")
    _write(str(tmp_path / "n" / "b.txt"), "5,6,7,8,9,10,11,12,13,14\n")
    got = sorted(r.value for r in files.read_numeric_text(spark, str(tmp_path / "n")).collect())
    assert got == [1.0, 2.5, 3.0, 4.0] + [float(x) for x in range(5, 15)]


def test_census_csv_reads_typed_clean_rows_and_stops_on_missing_path(spark, tmp_path):
    header = "age, workclass, fnlwgt, education, education-num, marital-status, occupation, relationship, race, sex, capital-gain, capital-loss, hours-per-week, native-country, salary"
    # Made-up census lines in the extract's comma-and-blank format.
    lines = [
        "39, State-gov, 77516, Bachelors, 13, Never-married, Adm-clerical, Not-in-family, White, Male, 2174, 0, 40, United-States, <=50K",
        "50, ?, 83311, Bachelors, 13, Married-civ-spouse, Exec-managerial, Husband, White, Male, 0, 0, , United-States, >50K.\t",
    ]
    _write(str(tmp_path / "c" / "part.csv"), "\n".join([header] + lines) + "\n")
    rows = census.read_census_csv(spark, str(tmp_path / "c")).orderBy("age").collect()
    assert rows[0].workclass == "State-gov" and rows[0].capital_gain == 2174
    assert rows[1].workclass == "?" and rows[1].hours_per_week is None and rows[1].salary == ">50K."
    with pytest.raises(Exception):
        census.read_census_csv(spark, str(tmp_path / "missing")).collect()


def _room_files(tmp_path, rooms, students):
    _write(str(tmp_path / "rooms" / "r.json"), json.dumps(rooms))
    _write(str(tmp_path / "students" / "s.json"), json.dumps(students))
    return str(tmp_path / "students"), str(tmp_path / "rooms")


# Made-up rooms and students for the export tests.
ROOMS = [{"id": 1, "name": "Room #1"}, {"id": 2, "name": "Room <2>"}]
STUDENTS = [
    {"id": 10, "name": "A", "birthday": "2000-01-01T00:00:00.000000", "sex": "M", "room": 1},
    {"id": 11, "name": "B", "birthday": "2004-06-30T00:00:00.000000", "sex": "F", "room": 1},
    {"id": 12, "name": "C", "birthday": "1999-02-03T00:00:00.000000", "sex": "M", "room": 9},
]


def _joined(folder):
    """The document: part files in name order."""
    return "".join(open(os.path.join(folder, f)).read() for f in sorted(os.listdir(folder)) if f.startswith("part-"))


def test_room_report_document_json_and_xml(spark, tmp_path):
    students, rooms = _room_files(tmp_path, ROOMS, STUDENTS)
    out = str(tmp_path / "doc-json")
    counts = {r.report: r.row_count for r in jobs.room_report_job(spark, students, rooms, out, "json").collect()}
    assert counts == {"rooms_with_student_count": 2, "min_avg_age_rooms": 1, "max_age_diff_rooms": 1, "mixed_gender_rooms": 1}
    doc = json.loads(_joined(out))
    assert list(doc) == ["rooms_with_student_count", "min_avg_age_rooms", "max_age_diff_rooms", "mixed_gender_rooms"]
    assert doc["min_avg_age_rooms"][0]["average_age"] == 23.0
    assert doc["rooms_with_student_count"] == [{"room_name": "Room #1", "student_count": 2}, {"room_name": "Room <2>", "student_count": 0}]
    out_xml = str(tmp_path / "doc-xml")
    jobs.room_report_job(spark, students, rooms, out_xml, "xml")
    root = ET.fromstring(_joined(out_xml))
    assert root.tag == "results"
    assert [c.tag for c in root] == ["rooms-with-student-count", "min-avg-age-rooms", "max-age-diff-rooms", "mixed-gender-rooms"]
    assert len(root.find("rooms-with-student-count").findall("item")) == 2


def test_room_report_is_empty_when_a_rule_fails(spark, tmp_path):
    students, rooms = _room_files(tmp_path, ROOMS + [{"id": 1, "name": "again"}], STUDENTS)
    out = str(tmp_path / "doc")
    counts = {r.report: r.row_count for r in jobs.room_report_job(spark, students, rooms, out).collect()}
    assert set(counts.values()) == {0}
    assert json.loads(_joined(out)) == {name: [] for name in jobs.ROOM_SECTIONS}


def test_merge_keeps_latest_and_is_idempotent(spark, tmp_path):
    schema = "k bigint, v string, ts timestamp_ntz"
    b1 = spark.createDataFrame([(1, "a", None), (2, "b", None)], schema).withColumn("ts", F.lit("2024-01-01").cast("timestamp_ntz"))
    b2 = spark.createDataFrame([(1, "a2", None), (3, "c", None)], schema).withColumn("ts", F.lit("2024-02-01").cast("timestamp_ntz"))
    stale = spark.createDataFrame([(2, "old", None)], schema).withColumn("ts", F.lit("2023-01-01").cast("timestamp_ntz"))
    path = str(tmp_path / "keyed")
    for batch in (b1, b2, b2, stale):
        merge_into(batch, path, "k", "ts", buckets=4)
    got = sorted((r.k, r.v) for r in read_keyed(spark, path).collect())
    assert got == [(1, "a2"), (2, "b"), (3, "c")]


def test_quarantine_splits_payments_once(spark, tmp_path):
    from spindle.plans import quality

    payment = spark.createDataFrame(
        [(1, 1, 1, 10, "1.00", None), (1, 1, 1, 10, "1.00", None), (2, 1, 1, None, "2.00", None), (3, 1, 1, 99, "3.00", None)],
        "payment_id bigint, customer_id bigint, staff_id bigint, rental_id bigint, amount string, payment_date string",
    ).withColumn("amount", F.col("amount").cast("decimal(7,2)"))
    rental = spark.createDataFrame([(10,)], "rental_id bigint")
    clean, quarantine = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    quality.quarantine_payments(payment, rental, clean, quarantine)
    assert [r.payment_id for r in spark.read.parquet(clean).collect()] == [1]
    got = sorted((r.payment_id, r.reason) for r in spark.read.parquet(quarantine).collect())
    assert got == [(2, "no_rental_id"), (3, "unknown_rental")]


def test_report_folders_in_every_format(spark, tmp_path):
    from spindle.sources.exports import write_report_folders

    reports = {
        "a_b": spark.createDataFrame([(1, "x&y"), (2, None)], "id bigint, name string"),
        "empty": spark.createDataFrame([], "id bigint"),
    }
    for fmt in ("json", "xml", "parquet"):
        counts = write_report_folders(reports, str(tmp_path / fmt), fmt)
        assert counts == {"a_b": 2, "empty": 0}
    # A rerun replaces the earlier output.
    assert write_report_folders(reports, str(tmp_path / "json"), "json") == {"a_b": 2, "empty": 0}


def test_merge_rewrites_only_touched_buckets(spark, tmp_path):
    path = str(tmp_path / "keyed-many")
    merge_into(spark.range(200).select(F.col("id").alias("k"), F.lit("a").alias("v")), path, "k", None, buckets=16)
    merge_into(spark.createDataFrame([(5, "b"), (500, "c")], "k bigint, v string"), path, "k", None, buckets=16)
    rows = {r.k: r.v for r in read_keyed(spark, path).collect()}
    assert len(rows) == 201 and rows[5] == "a" and rows[500] == "c"


def test_catalog_loads_append_and_replay_safely(spark, tmp_path):
    from spindle.sources.keyed_table import load_catalog

    # Made-up store rows for two deliveries.
    first = {"film": spark.createDataFrame([(1, "A"), (2, "B")], "film_id bigint, title string")}
    second = {"film": spark.createDataFrame([(3, "C")], "film_id bigint, title string")}
    loc = str(tmp_path / "catalog")
    assert load_catalog(spark, first, "store_a", loc, "load-1").first().row_count == 2
    assert load_catalog(spark, second, "store_a", loc, "load-2").first().row_count == 3
    assert load_catalog(spark, second, "store_a", loc, "load-2").first().row_count == 3
    assert sorted(r.film_id for r in spark.table("store_a.film").collect()) == [1, 2, 3]


def test_census_csv_rejects_a_header_in_another_order(spark, tmp_path):
    header = "workclass, age, fnlwgt, education, education-num, marital-status, occupation, relationship, race, sex, capital-gain, capital-loss, hours-per-week, native-country, salary"
    _write(str(tmp_path / "c" / "part.csv"), header + "\n")
    with pytest.raises(ValueError, match="header"):
        census.read_census_csv(spark, str(tmp_path / "c"))


@pytest.mark.parametrize("fmt", ["json", "xml"])
def test_documents_of_many_parts_read_back(spark, tmp_path, fmt):
    from spindle.sources.exports import read_report_document, write_report_document

    many = spark.range(500).select((F.col("id") * 7 % 500).alias("k")).repartition(7).orderBy(F.desc("k"))
    names = [" <a> & ", "b\nc", "é", "x}", None]
    reports = {
        "ranked_rows": many,
        "none": many.where("k < 0"),
        "named": spark.createDataFrame([(n,) for n in names], "name string"),
    }
    path = str(tmp_path / fmt)
    assert write_report_document(reports, path, fmt) == {"ranked_rows": 500, "none": 0, "named": 5}
    if fmt == "json":
        doc = json.loads(_joined(path))
        assert [r["k"] for r in doc["ranked_rows"]] == list(range(499, -1, -1)) and doc["none"] == []
    else:
        doc = ET.fromstring(_joined(path))
        assert [int(x.find("k").text) for x in doc.find("ranked-rows")] == list(range(499, -1, -1))
    rows = read_report_document(spark, path, "k bigint, name string", fmt).collect()
    assert sorted(r.k for r in rows if r.report == "ranked_rows") == list(range(500))
    assert {r.name for r in rows if r.report == "named"} == set(names) and len(rows) == 505


def test_range_merge_leaves_untouched_ranges_alone(spark, tmp_path):
    path = str(tmp_path / "keyed-ranges")
    merge_into(
        spark.range(3000).select(F.col("id").alias("k"), F.lit("a").alias("v"), F.lit(1).alias("n")),
        path, "k", "n", key_range=1000,
    )
    old_files = {d: sorted(os.listdir(os.path.join(path, d))) for d in os.listdir(path) if d.startswith("_bucket=")}
    assert sorted(old_files) == ["_bucket=0", "_bucket=1", "_bucket=2"]
    merge_into(spark.createDataFrame([(2500, "b", 2), (3100, "c", 2)], "k bigint, v string, n int"), path, "k", "n", key_range=1000)
    new_files = {d: sorted(os.listdir(os.path.join(path, d))) for d in os.listdir(path) if d.startswith("_bucket=")}
    assert new_files["_bucket=0"] == old_files["_bucket=0"] and new_files["_bucket=1"] == old_files["_bucket=1"]
    assert new_files["_bucket=2"] != old_files["_bucket=2"] and "_bucket=3" in new_files
    rows = {r.k: r.v for r in read_keyed(spark, path).collect()}
    assert len(rows) == 3001 and rows[2500] == "b" and rows[3100] == "c" and rows[10] == "a"


def test_tagged_merge_finishes_an_interrupted_swap(spark, tmp_path):
    path = str(tmp_path / "keyed-tagged")
    schema = "k bigint, v string, n int"
    merge_into(spark.createDataFrame([(i, "a", 1) for i in range(10)], schema), path, "k", "n", batch_tag="b0")
    # Made-up leftover of a run that staged batch b1 and died before swapping it in.
    staged = spark.createDataFrame([(i, "z", 2, 0) for i in range(10)], schema + ", _bucket bigint")
    staged.write.parquet(os.path.join(path, "_staging", "b1"))
    batch = spark.createDataFrame([(5, "b", 3)], schema)
    merge_into(batch, path, "k", "n", batch_tag="b1")
    # The swap is finished and the batch merged; merging it again changes nothing.
    for _ in range(2):
        rows = {r.k: r.v for r in read_keyed(spark, path).collect()}
        assert rows == {i: "b" if i == 5 else "z" for i in range(10)}
        merge_into(batch, path, "k", "n", batch_tag="b1")


def test_command_line_lists_and_rejects_names(capsys):
    from spindle.__main__ import main

    main(["--list"])
    names = capsys.readouterr().out.split()
    assert "top_revenue_category" in names and "census_age_profile" in names
    with pytest.raises(SystemExit):
        main(["no_such_query", "/x", "/y"])


def test_bucketed_catalog_tables_join_without_a_shuffle(spark, tmp_path):
    from spindle.sources.keyed_table import load_catalog

    # Made-up rentals and payments sharing rental ids.
    rental = spark.range(200).select(F.col("id").alias("rental_id"), (F.col("id") % 7).alias("inventory_id"))
    payment = spark.range(400).select(F.col("id").alias("payment_id"), (F.col("id") % 200).alias("rental_id"))
    tables = {"rental": rental, "payment": payment}
    buckets = {"rental": ("rental_id", 8), "payment": ("rental_id", 8)}
    load_catalog(spark, tables, "store_b", str(tmp_path / "cat"), "l1", bucket_by=buckets)
    joined = spark.table("store_b.payment_data").join(spark.table("store_b.rental_data"), "rental_id")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        joined.explain()
    assert "Exchange" not in buf.getvalue()
    assert joined.count() == 400


def test_a_bucketed_load_writes_one_file_per_bucket(spark, tmp_path):
    from spindle.sources.keyed_table import load_catalog

    rental = spark.range(4000).select(F.col("id").alias("rental_id")).repartition(16)
    for load in (1, 2):
        load_catalog(spark, {"rental": rental}, "store_d", str(tmp_path / "cat"), f"l{load}", bucket_by={"rental": ("rental_id", 8)})
        files = [f for _, _, names in os.walk(tmp_path / "cat" / "rental_data") for f in names if f.endswith(".parquet")]
        assert len(files) == 8 * load


def test_a_tag_used_again_after_a_crash_loses_no_rows(spark, tmp_path):
    path, schema = str(tmp_path / "t"), "k long, v string, n long"
    merge_into(spark.createDataFrame([(i, "a", 1) for i in range(10)], schema), path, "k", "n", batch_tag="b0")
    # A run that died between staging and swapping.
    staged = spark.createDataFrame([(i, "b" if i == 1 else "a", 2) for i in range(10)], schema).selectExpr("*", "0L AS _bucket")
    staged.write.parquet(os.path.join(path, "_staging", "b1"))
    merge_into(spark.createDataFrame([(77, "new", 1)], schema), path, "k", "n", batch_tag="b1")
    rows = {r.k: r.v for r in read_keyed(spark, path).collect()}
    assert rows == {i: "b" if i == 1 else "a" for i in range(10)} | {77: "new"}
    assert not os.path.exists(os.path.join(path, "_staging", "b1"))


def test_a_merge_writes_few_files_per_range(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.range(20_000).selectExpr("id AS k", "id % 7 AS v").repartition(16)
    merge_into(rows, path, "k", key_range=1_000)
    ranges = [d for d in os.listdir(path) if d.startswith("_bucket")]
    files = [f for d in ranges for f in os.listdir(os.path.join(path, d)) if f.endswith(".parquet")]
    assert len(ranges) == 20 and len(files) <= 20 + 8


def test_merging_moves_rows_once(spark, tmp_path):
    plans = []

    def latest(rows):
        merged = keyed_table.latest_per_key(rows, [keyed_table.BUCKET_COL, "id"], "at")
        plans.append(merged._jdf.queryExecution().executedPlan().toString())
        return merged

    for at in (1, 2):
        batch = spark.range(100).selectExpr("id", f"{at}L as at")
        keyed_table.merge_into(batch, str(tmp_path / "t"), "id", "at", key_range=10, batch_tag=f"b{at}", combine=latest)
    assert [p.count("Exchange rangepartitioning") for p in plans] == [1, 1]
    # Only the list of touched partitions is gathered by hash, not the rows by their ids.
    assert not any(re.search(r"hashpartitioning\([^)]*\bid#", p) for p in plans)
    assert {(r.id, r.at) for r in keyed_table.read_keyed(spark, str(tmp_path / "t")).collect()} == {(i, 2) for i in range(100)}
