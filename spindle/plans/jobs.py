"""End-to-end jobs: read raw files, validate, run a workload's reports, write them.

Each job returns a small ``(report, row_count)`` table describing what it
wrote. Report output replaces earlier output of the same job, so a rerun
never appends.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.plans import census, rentals, rooms
from spindle.session import new_work_dir
from spindle.sources.exports import (
    counts_table,
    read_report_document,
    round_measures,
    write_report_document,
    write_report_folders,
)
from spindle.sources.files import Paths, read_json_arrays
from spindle.sources.tables import RENTAL_TABLES, ROOMS, STUDENTS, read_table

# ---------------------------------------------------------------- rentals

# The seven rental reports of the job, in order.
RENTAL_REPORTS = (
    "films_per_category",
    "top_actors_by_rentals",
    "top_revenue_category",
    "films_not_in_inventory",
    "top_actors_in_category",
    "city_customer_activity",
    "top_category_by_hours",
)


def rental_reports(t: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven rental reports with default parameters over a mapping of the store tables."""
    return {
        "films_per_category": rentals.films_per_category(t["film_category"], t["category"]),
        "top_actors_by_rentals": rentals.top_actors_by_rentals(
            t["rental"], t["inventory"], t["film_actor"], t["actor"]
        ),
        "top_revenue_category": rentals.top_revenue_category(
            t["payment"], t["rental"], t["inventory"], t["film_category"], t["category"]
        ),
        "films_not_in_inventory": rentals.films_not_in_inventory(t["film"], t["inventory"]),
        "top_actors_in_category": rentals.top_actors_in_category(
            t["category"], t["film_category"], t["film_actor"], t["actor"]
        ),
        "city_customer_activity": rentals.city_customer_activity(t["renter"]),
        "top_category_by_hours": rentals.top_category_by_hours(
            t["rental"], t["inventory"], t["film_category"], t["category"], t["renter"]
        ),
    }


def rental_reports_job(spark: SparkSession, tables_dir: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Read the store tables with their declared schemas, run the seven reports, write each to its folder."""
    tables = {name: read_table(spark, tables_dir, name) for name in RENTAL_TABLES}
    counts = write_report_folders(rental_reports(tables), out_dir, fmt)
    return counts_table(spark, counts)


def rental_reports_from_catalog(spark: SparkSession, database: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """The seven rental reports over catalog tables loaded by :func:`spindle.sources.keyed_table.load_catalog`.

    When the catalog buckets payment and rental alike on ``rental_id``, the
    per-rental de-duplication, the per-rental payment sums and their join
    run inside the buckets, without shuffling either table.
    """
    tables = {name: spark.table(f"`{database}`.`{name}`") for name in RENTAL_TABLES}
    counts = write_report_folders(rental_reports(tables), out_dir, fmt)
    return counts_table(spark, counts)


# ---------------------------------------------------------------- census


def census_answers_job(spark: SparkSession, csv_paths: Paths, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Read the census CSV extract, clean it and write the fourteen answers, one folder each.

    The CSV is parsed and cleaned once into Parquet below the shared folder;
    the fourteen reports then read only the columns each needs from it
    instead of parsing the text fourteen times.
    """
    staged = new_work_dir(spark, "census-clean")
    census.read_census_csv(spark, csv_paths).write.mode("overwrite").parquet(staged)
    answers = census.census_answers(spark.read.parquet(staged))
    counts = write_report_folders(answers, out_dir, fmt)
    return counts_table(spark, counts)


# ---------------------------------------------------------------- rooms

# Sections of the report document, in order.
ROOM_SECTIONS = ("rooms_with_student_count", "min_avg_age_rooms", "max_age_diff_rooms", "mixed_gender_rooms")
# Fields that items of any section have.
ROOM_ITEM = "room_name string, student_count bigint, average_age double, age_difference_days double"


def room_sections(
    rooms_df: DataFrame, students_df: DataFrame, as_of: dt.datetime | dt.date | str
) -> dict[str, DataFrame]:
    """The four sections in the order of their rows; measures are rounded to 2 places after ranking."""
    if isinstance(as_of, dt.date) and not isinstance(as_of, dt.datetime):
        as_of = dt.datetime.combine(as_of, dt.time())
    counts = rooms.students_per_room(rooms_df, students_df).orderBy("room_id")
    youngest = rooms.youngest_rooms(rooms_df, students_df, as_of=as_of).orderBy("average_age", "room_id")
    oldest = rooms.room_oldest_resident(rooms_df, students_df, as_of=as_of).orderBy(F.desc("oldest_age_days"), "room_id")
    mixed = rooms.mixed_sex_rooms(rooms_df, students_df).orderBy("room_id")
    sections = (
        counts.select("room_name", "student_count"),
        youngest.select("room_name", "average_age"),
        oldest.select("room_name", F.col("oldest_age_days").alias("age_difference_days")),
        mixed.select("room_name"),
    )
    return {name: round_measures(df) for name, df in zip(ROOM_SECTIONS, sections)}


def _load_rooms(
    spark: SparkSession, students_paths: Paths, rooms_paths: Paths, as_of: dt.datetime | dt.date | str
) -> dict[str, DataFrame]:
    """Validate both exports, load them as Parquet and return the sections; all are empty if a rule fails."""
    rooms_df = read_json_arrays(spark, rooms_paths, ROOMS)
    students_df = read_json_arrays(spark, students_paths, STUDENTS)
    verdict = rooms.room_load_validation(rooms_df, students_df).agg(F.bool_and("valid").alias("ok")).first()
    if not verdict.ok:
        return {name: spark.createDataFrame([], "room_name string") for name in ROOM_SECTIONS}
    # The JSON is parsed once; the sections then read only the columns they need.
    loaded = new_work_dir(spark, "room-load")
    rooms_df.write.parquet(f"{loaded}/rooms")
    students_df.write.parquet(f"{loaded}/students")
    return room_sections(
        spark.read.schema(ROOMS).parquet(f"{loaded}/rooms"), spark.read.schema(STUDENTS).parquet(f"{loaded}/students"), as_of
    )


def room_report_job(
    spark: SparkSession,
    students_paths: Paths,
    rooms_paths: Paths,
    out_path: str,
    fmt: str = "json",
    as_of: dt.datetime | dt.date | str = rooms.DEFAULT_AS_OF,
) -> DataFrame:
    """Read both JSON exports, validate them, and write the four room reports as one document.

    Validation (unique non-null ids, names, sex and a valid birthday; orphan
    rooms allowed) runs before anything is loaded. If a rule fails, nothing is
    loaded and the document's four sections are empty.
    """
    sections = _load_rooms(spark, students_paths, rooms_paths, as_of)
    return counts_table(spark, write_report_document(sections, out_path, fmt))


def room_report_items(
    spark: SparkSession,
    students_paths: Paths,
    rooms_paths: Paths,
    out_dir: str,
    as_of: dt.datetime | dt.date | str = rooms.DEFAULT_AS_OF,
) -> DataFrame:
    """Write the room report as ``<out_dir>/json`` and ``<out_dir>/xml`` and return what both hold.

    One row per item: ``format``, ``report`` and the item's fields, as read
    back from the documents.
    """
    sections = _load_rooms(spark, students_paths, rooms_paths, as_of)
    items = []
    for fmt in ("json", "xml"):
        write_report_document(sections, f"{out_dir}/{fmt}", fmt)
        items.append(read_report_document(spark, f"{out_dir}/{fmt}", ROOM_ITEM, fmt).select(F.lit(fmt).alias("format"), "*"))
    return items[0].unionAll(items[1])


# ---------------------------------------------------------------- SQL over the store


def parameterized_sql(
    spark: SparkSession, tables: Mapping[str, DataFrame], sql: str, args: Mapping | Sequence | None = None
) -> DataFrame:
    """Run caller SQL with bound values (``:name`` or ``?`` markers) over the given tables.

    Each table is visible under its name as a temporary view; values are
    bound by Spark, never pasted into the text.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args)


# Revenue per store between two payment dates, with the range bound as parameters.
STORE_REVENUE_BETWEEN_SQL = """
SELECT i.store_id, count(DISTINCT p.payment_id) AS payments, sum(p.amount) AS revenue
FROM (SELECT DISTINCT payment_id, rental_id, amount, payment_date FROM payment) p
JOIN (SELECT DISTINCT rental_id, inventory_id FROM rental) r ON r.rental_id = p.rental_id
JOIN inventory i ON i.inventory_id = r.inventory_id
WHERE substr(p.payment_date, 1, 10) >= :start_day AND substr(p.payment_date, 1, 10) < :end_day
GROUP BY i.store_id
"""
