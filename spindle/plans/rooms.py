"""Student-housing reports over the rooms and students exports.

Shared rules: exact repeated rows count once; a room id listed with several
names takes the least non-null name by code point; a student id listed with
several rooms counts in each; students whose room is NULL or unknown are
ignored. A birthday is the ``yyyy-MM-dd`` text before its first ``T``; any
other text gives no date. Ages are measured against an explicit ``as_of``
so results do not depend on the wall clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spindle.functions.dates import (
    age_in_days,
    as_date_literal,
    as_timestamp_literal,
    calendar_year_age,
    date_span_days,
    iso_date_prefix,
)
from spindle.operators.relational import top_k
from spindle.session import ensure_checkpoint_dir

DEFAULT_AS_OF = dt.datetime(2025, 9, 1, 12, 0, 0)


def room_names(rooms: DataFrame) -> DataFrame:
    """One row per room id: ``room_id``, ``room_name`` (least non-null name)."""
    return rooms.groupBy(F.col("id").alias("room_id")).agg(F.min("name").alias("room_name"))


def by_room(students: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregates of the students of each ``room_id``, unknown rooms included.

    Rooms are summed up inside each task before anything moves, so a room with
    very many students costs its task no more than others; joins with
    ``room_names`` then meet one row per room and drop unknown rooms.
    """
    with_birth = students.withColumn("birth_date", iso_date_prefix("birthday"))
    return with_birth.where(F.col("room").isNotNull()).groupBy(F.col("room").alias("room_id")).agg(*aggregates)


def students_per_room(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Distinct students per room, empty rooms included with 0."""
    counts = by_room(students, F.count_distinct("id").alias("student_count"))
    return (
        room_names(rooms)
        .join(counts, "room_id", "left")
        .select("room_id", "room_name", F.coalesce("student_count", F.lit(0)).alias("student_count"))
    )


def rooms_by_name_occupancy(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Students per room name: distinct (room, student) pairs over rooms sharing the name."""
    return (
        students_per_room(rooms, students)
        .groupBy("room_name")
        .agg(F.sum("student_count").cast("bigint").alias("student_count"))
    )


def youngest_rooms(
    rooms: DataFrame, students: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, k: int = 5
) -> DataFrame:
    """The ``k`` rooms with the lowest mean calendar-year age, ties broken by lower room id."""
    as_of_col = as_date_literal(as_of)
    # Only here do exact repeats of a row matter, so only here are they dropped first.
    age = F.avg(calendar_year_age("birth_date", as_of_col))
    ages = by_room(students.distinct(), age.alias("average_age")).where(F.col("average_age").isNotNull())
    named = ages.join(room_names(rooms), "room_id").select("room_id", "room_name", "average_age")
    return top_k(named, k, ["average_age", "room_id"])


def room_age_spread(rooms: DataFrame, students: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rooms with the widest span in days between birthdays, ties by lower room id."""
    span = date_span_days(F.min("birth_date"), F.max("birth_date"))
    spans = by_room(students, span.alias("age_difference_days")).where(F.col("age_difference_days").isNotNull())
    named = spans.join(room_names(rooms), "room_id").select("room_id", "room_name", "age_difference_days")
    return top_k(named, k, [F.desc("age_difference_days"), "room_id"])


def room_oldest_resident(
    rooms: DataFrame, students: DataFrame, as_of: dt.datetime | str = DEFAULT_AS_OF, k: int = 5
) -> DataFrame:
    """The ``k`` rooms whose oldest student is oldest, as fractional days at ``as_of``."""
    as_of_col = as_timestamp_literal(as_of)
    oldest = (
        by_room(students, F.min("birth_date").alias("first_birthday"))
        .where(F.col("first_birthday").isNotNull())
        .select("room_id", age_in_days("first_birthday", as_of_col).alias("oldest_age_days"))
    )
    named = oldest.join(room_names(rooms), "room_id").select("room_id", "room_name", "oldest_age_days")
    return top_k(named, k, [F.desc("oldest_age_days"), "room_id"])


def mixed_sex_rooms(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Rooms whose students hold more than one distinct non-null ``sex`` value (compared exactly)."""
    sexes = by_room(students, F.count_distinct("sex").alias("unique_sex_count"))
    counts = sexes.where(F.col("unique_sex_count") > 1)
    return counts.join(room_names(rooms), "room_id").select("room_id", "room_name", "unique_sex_count")


def student_birth_dates(students: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Every student row with its parsed birth date and calendar-year age at ``as_of``."""
    birth = iso_date_prefix("birthday")
    return students.select(
        "id",
        "birthday",
        birth.alias("birth_date"),
        calendar_year_age(birth, as_date_literal(as_of)).alias("calendar_age"),
    )


# Rules checked before loading, as (table, rule) in report order.
VALIDATION_RULES: tuple[tuple[str, str], ...] = (
    ("rooms", "duplicate_id"),
    ("rooms", "null_id"),
    ("rooms", "null_name"),
    ("students", "duplicate_id"),
    ("students", "null_id"),
    ("students", "null_name"),
    ("students", "null_sex"),
    ("students", "bad_birthday"),
    ("students", "orphan_room"),
)
# Rules that are reported but do not block a load.
ADVISORY_RULES = frozenset({"orphan_room"})


def _rule_hits(df: DataFrame, table: str, rules: dict[str, F.Column]) -> DataFrame:
    """Violations per rule for row-level predicates, in one scan."""
    tags = F.array(*[F.when(cond, F.lit(rule)) for rule, cond in rules.items()])
    return (
        df.select(F.explode(F.filter(tags, lambda x: x.isNotNull())).alias("rule"))
        .groupBy("rule")
        .agg(F.count("*").alias("violations"))
        .select(F.lit(table).alias("table_name"), "rule", "violations")
    )


def _duplicate_rows(df: DataFrame, table: str) -> DataFrame:
    """Rows whose non-null id also appears in another row (exact repeats included)."""
    return (
        df.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") > 1)
        .agg(F.sum("n").alias("violations"))
        .select(F.lit(table).alias("table_name"), F.lit("duplicate_id").alias("rule"), "violations")
    )


def room_load_validation(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Violation counts for every load rule, zero counts included, and the overall verdict.

    ``valid`` is true only when every rule except ``orphan_room`` has no
    violation. Orphan rooms are reported but do not block a load.
    """
    spark = rooms.sparkSession
    room_ids = rooms.select(F.col("id").alias("room")).where(F.col("room").isNotNull()).distinct()
    orphans = (
        students.where(F.col("room").isNotNull())
        .join(room_ids, "room", "left_anti")
        .agg(F.count("*").alias("violations"))
        .select(F.lit("students").alias("table_name"), F.lit("orphan_room").alias("rule"), "violations")
    )
    hits = (
        _rule_hits(
            rooms,
            "rooms",
            {"null_id": F.col("id").isNull(), "null_name": F.col("name").isNull()},
        )
        .unionByName(
            _rule_hits(
                students,
                "students",
                {
                    "null_id": F.col("id").isNull(),
                    "null_name": F.col("name").isNull(),
                    "null_sex": F.col("sex").isNull(),
                    "bad_birthday": iso_date_prefix("birthday").isNull(),
                },
            )
        )
        .unionByName(_duplicate_rows(rooms, "rooms"))
        .unionByName(_duplicate_rows(students, "students"))
        .unionByName(orphans)
    )
    rules = spark.createDataFrame(list(VALIDATION_RULES), "table_name string, rule string")
    counts = (
        rules.join(hits, ["table_name", "rule"], "left")
        .groupBy("table_name", "rule")
        .agg(F.coalesce(F.sum("violations"), F.lit(0)).cast("bigint").alias("violations"))
    )
    # The verdict spans all nine rule rows; a frame over that fixed-size
    # result is a single tiny task.
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocking = F.when(~F.col("rule").isin(*ADVISORY_RULES), F.col("violations")).otherwise(F.lit(0))
    return counts.select(
        "table_name", "rule", "violations", (F.max(blocking).over(everything) == 0).alias("valid")
    )


# Reference SQL (DuckDB) for the reports above, with as_of pinned to its default.
_ROOMS_SQL = r"""
WITH rn AS (SELECT id AS room_id, min(name) AS room_name FROM rooms GROUP BY id),
s AS (SELECT DISTINCT * FROM students),
hs AS (
  SELECT s.id, s.name, s.sex, s.room AS room_id,
    CASE WHEN regexp_full_match(split_part(s.birthday, 'T', 1), '\d{4}-\d{2}-\d{2}')
         THEN CAST(try_strptime(split_part(s.birthday, 'T', 1), '%Y-%m-%d') AS DATE) END AS birth_date
  FROM s WHERE s.room IN (SELECT id FROM rooms))
"""

STUDENTS_PER_ROOM_SQL = (
    _ROOMS_SQL
    + """
SELECT rn.room_id, rn.room_name, COUNT(DISTINCT hs.id) AS student_count
FROM rn LEFT JOIN hs ON hs.room_id = rn.room_id GROUP BY rn.room_id, rn.room_name
"""
)

ROOMS_BY_NAME_OCCUPANCY_SQL = (
    _ROOMS_SQL
    + """
SELECT rn.room_name, COUNT(DISTINCT (hs.room_id, hs.id)) FILTER (WHERE hs.id IS NOT NULL) AS student_count
FROM rn LEFT JOIN hs ON hs.room_id = rn.room_id GROUP BY rn.room_name
"""
)

YOUNGEST_ROOMS_SQL = (
    _ROOMS_SQL
    + """
SELECT rn.room_id, rn.room_name, AVG(2025 - year(hs.birth_date)) AS average_age
FROM hs JOIN rn ON rn.room_id = hs.room_id WHERE hs.birth_date IS NOT NULL
GROUP BY rn.room_id, rn.room_name ORDER BY average_age, rn.room_id LIMIT 5
"""
)

ROOM_AGE_SPREAD_SQL = (
    _ROOMS_SQL
    + """
SELECT rn.room_id, rn.room_name, datediff('day', MIN(hs.birth_date), MAX(hs.birth_date)) AS age_difference_days
FROM hs JOIN rn ON rn.room_id = hs.room_id WHERE hs.birth_date IS NOT NULL
GROUP BY rn.room_id, rn.room_name ORDER BY age_difference_days DESC, rn.room_id LIMIT 5
"""
)

ROOM_OLDEST_RESIDENT_SQL = (
    _ROOMS_SQL
    + """
SELECT rn.room_id, rn.room_name,
  MAX((epoch_us(TIMESTAMP '2025-09-01 12:00:00') - epoch_us(CAST(hs.birth_date AS TIMESTAMP))) / 86400000000.0) AS oldest_age_days
FROM hs JOIN rn ON rn.room_id = hs.room_id WHERE hs.birth_date IS NOT NULL
GROUP BY rn.room_id, rn.room_name ORDER BY oldest_age_days DESC, rn.room_id LIMIT 5
"""
)

MIXED_SEX_ROOMS_SQL = (
    _ROOMS_SQL
    + """
SELECT rn.room_id, rn.room_name, COUNT(DISTINCT hs.sex) AS unique_sex_count
FROM hs JOIN rn ON rn.room_id = hs.room_id
GROUP BY rn.room_id, rn.room_name HAVING COUNT(DISTINCT hs.sex) > 1
"""
)

STUDENT_BIRTH_DATES_SQL = r"""
SELECT id, birthday, bd AS birth_date, 2025 - year(bd) AS calendar_age FROM (
  SELECT id, birthday,
    CASE WHEN regexp_full_match(split_part(birthday, 'T', 1), '\d{4}-\d{2}-\d{2}')
         THEN CAST(try_strptime(split_part(birthday, 'T', 1), '%Y-%m-%d') AS DATE) END AS bd
  FROM students)
"""

ROOM_LOAD_VALIDATION_SQL = r"""
WITH counts AS (
  SELECT 'rooms' AS table_name, 'duplicate_id' AS rule,
    (SELECT COALESCE(SUM(n), 0) FROM (SELECT id, COUNT(*) n FROM rooms WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) AS violations
  UNION ALL SELECT 'rooms', 'null_id', (SELECT COUNT(*) FROM rooms WHERE id IS NULL)
  UNION ALL SELECT 'rooms', 'null_name', (SELECT COUNT(*) FROM rooms WHERE name IS NULL)
  UNION ALL SELECT 'students', 'duplicate_id',
    (SELECT COALESCE(SUM(n), 0) FROM (SELECT id, COUNT(*) n FROM students WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1))
  UNION ALL SELECT 'students', 'null_id', (SELECT COUNT(*) FROM students WHERE id IS NULL)
  UNION ALL SELECT 'students', 'null_name', (SELECT COUNT(*) FROM students WHERE name IS NULL)
  UNION ALL SELECT 'students', 'null_sex', (SELECT COUNT(*) FROM students WHERE sex IS NULL)
  UNION ALL SELECT 'students', 'bad_birthday', (SELECT COUNT(*) FROM students WHERE NOT COALESCE(
      regexp_full_match(split_part(birthday, 'T', 1), '\d{4}-\d{2}-\d{2}')
      AND try_strptime(split_part(birthday, 'T', 1), '%Y-%m-%d') IS NOT NULL, false))
  UNION ALL SELECT 'students', 'orphan_room',
    (SELECT COUNT(*) FROM students WHERE room IS NOT NULL AND room NOT IN (SELECT id FROM rooms WHERE id IS NOT NULL)))
SELECT table_name, rule, CAST(violations AS BIGINT) AS violations,
  (SELECT MAX(violations) FROM counts WHERE rule <> 'orphan_room') = 0 AS valid
FROM counts
"""


def _checked_rows(df: DataFrame, table: str, rules: dict[str, F.Column]) -> DataFrame:
    """Each distinct row once, with its ``copies`` and the ``reasons`` not to load it."""
    distinct = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    clashes = distinct.groupBy("id").agg(F.count("*").alias("rows")).where("rows > 1").select("id", F.lit(True).alias("clash"))
    rules = {"duplicate_id": F.col("clash").isNotNull(), **rules}
    reasons = F.array_compact(F.array(*(F.when(rules[name], F.lit(name)) for name in sorted(rules))))
    return distinct.join(clashes, "id", "left").select(F.lit(table).alias("table_name"), *df.columns, "copies", reasons.alias("reasons"))


def room_load_quarantine(rooms: DataFrame, students: DataFrame, path: str) -> DataFrame:
    """Load the rows that break no rule and set the others aside; return what became of each distinct row.

    Below ``path``, ``loaded/<table>`` takes the good rows without copies and ``set_aside/<table>``
    the others with their ``reasons`` and ``copies``. A rerun replaces both. Of rows that share an
    id but differ, none is loaded, as none is known to be right.
    """
    ensure_checkpoint_dir(rooms.sparkSession)
    no_name = {"null_name": F.col("name").isNull()}
    no_details = {"null_sex": F.col("sex").isNull(), "bad_birthday": iso_date_prefix("birthday").isNull()}
    told = []
    for table, df, rules in (("rooms", rooms, no_name), ("students", students, no_name | no_details)):
        rows = _checked_rows(df, table, rules).checkpoint()
        good = F.size("reasons") == 0
        rows.where(good).select(*df.columns).write.mode("overwrite").parquet(f"{path}/loaded/{table}")
        rows.where(~good).drop("table_name").write.mode("overwrite").parquet(f"{path}/set_aside/{table}")
        told.append(rows.select("table_name", "id", "name", "copies", good.alias("loaded"), "reasons"))
    return told[0].union(told[1])


ROOM_LOAD_QUARANTINE_SQL = r"""
WITH r AS (SELECT id, name, count(*) AS copies FROM rooms GROUP BY ALL),
s AS (SELECT *, count(*) AS copies FROM students GROUP BY ALL),
x AS (
  SELECT 'rooms' AS table_name, id, name, copies, [CASE WHEN count(*) OVER (PARTITION BY id) > 1 THEN 'duplicate_id' END,
    CASE WHEN name IS NULL THEN 'null_name' END] AS reasons FROM r
  UNION ALL
  SELECT 'students', id, name, copies, [CASE WHEN NOT coalesce(regexp_full_match(split_part(birthday, 'T', 1), '\d{4}-\d{2}-\d{2}')
      AND try_strptime(split_part(birthday, 'T', 1), '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_birthday' END,
    CASE WHEN count(*) OVER (PARTITION BY id) > 1 THEN 'duplicate_id' END,
    CASE WHEN name IS NULL THEN 'null_name' END, CASE WHEN sex IS NULL THEN 'null_sex' END] FROM s)
SELECT table_name, id, name, copies, len(list_filter(reasons, lambda y: y IS NOT NULL)) = 0 AS loaded,
  list_filter(reasons, lambda y: y IS NOT NULL) AS reasons FROM x
"""
