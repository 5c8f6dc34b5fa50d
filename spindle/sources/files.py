"""File sources: JSON record arrays, headerless numeric text, JSON records.

Every reader takes a declared schema, so nothing is inferred from a sample,
and stops on malformed input (``FAILFAST``) instead of silently producing
NULL rows. Paths may be one path, a folder or a list; each file is read by
its own task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spindle.functions.dates import iso_date_prefix
from spindle.sources.tables import ROOMS, STUDENTS

Paths = str | Sequence[str]


def _paths(paths: Paths) -> str | list[str]:
    return paths if isinstance(paths, str) else list(paths)


def read_json_arrays(spark: SparkSession, paths: Paths, schema: T.StructType) -> DataFrame:
    """Read files that each hold one JSON array of objects; one row per object.

    A whole file is one parse unit (an array cannot be split), so many
    moderate files parallelise and one huge file does not; JSON Lines files
    are accepted too. Folders are searched recursively. Fields missing from
    an object read as NULL, and a file that is not valid JSON stops the read.
    """
    return (
        spark.read.schema(schema)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .option("recursiveFileLookup", True)
        .json(_paths(paths))
    )


def read_json_lines(spark: SparkSession, paths: Paths, schema: T.StructType) -> DataFrame:
    """Read JSON Lines files (one object per line) with a declared schema; splittable."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(_paths(paths))


def read_students_json(spark: SparkSession, paths: Paths) -> DataFrame:
    """Students from JSON record arrays: ``id, name, birthday date, sex, room_id``.

    ``birthday`` is the ``yyyy-MM-dd`` date before the first ``T`` (NULL when
    it is not a valid date); ``room`` is renamed ``room_id``.
    """
    raw = read_json_arrays(spark, paths, STUDENTS)
    return raw.select(
        "id", "name", iso_date_prefix("birthday").alias("birthday"), "sex", F.col("room").alias("room_id")
    )


def read_rooms_json(spark: SparkSession, paths: Paths) -> DataFrame:
    """Rooms from JSON record arrays: ``id, name``."""
    return read_json_arrays(spark, paths, ROOMS)


def read_numeric_text(spark: SparkSession, paths: Paths) -> DataFrame:
    """Comma-separated numbers from headerless text files as ``value double``.

    Lines may hold one or many numbers; blank lines and lines starting with
    ``#`` are skipped. Text that is not a number stops the job (ANSI cast).
    """
    lines = spark.read.text(_paths(paths))
    body = F.trim(F.col("value"))
    kept = lines.where((body != "") & ~body.startswith("#"))
    cells = kept.select(F.explode(F.split(F.col("value"), ",")).alias("cell"))
    return cells.select(F.trim(F.col("cell")).cast("double").alias("value"))


def with_row_number(df: DataFrame, name: str) -> DataFrame:
    """Rows of a table read from Parquet files, each with a number of its own as ``name``, rising in stored order.

    The number is made of the row's file and its place there, so it never depends on how a read
    splits the files. One row per file is sent to the tasks.
    """
    placed = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    paths = sorted(r[0] for r in placed.select("_file").distinct().collect())
    starts = df.sparkSession.createDataFrame([(path, n << 40) for n, path in enumerate(paths)], "_file string, _start long")
    return placed.join(F.broadcast(starts), "_file").select(*df.columns, (F.col("_start") + F.col("_place")).alias(name))
