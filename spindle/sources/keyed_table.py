"""Keyed Parquet tables that take merged deliveries, and an all-or-nothing catalog load.

Merges rewrite only the partitions a batch touches. By default the table is
partitioned by ranges of the key (``floor(key / key_range)``): store ids
grow with time, so a delivery touches mostly the newest ranges and old data
is never rewritten. For keys without such order, hash buckets
(``pmod(xxhash64(key), buckets)``) spread rows evenly instead. The existing
rows of the touched partitions are read by partition pruning, combined with
the batch, reduced to one row per key, staged, and written back with
dynamic partition overwrite. Replaying a batch yields the same rows; with a
batch tag, the staged content also survives a crash in the middle of the
swap (see :func:`merge_into`).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spindle.session import ensure_checkpoint_dir

BUCKET_COL = "_bucket"
DEFAULT_KEY_RANGE = 1_000_000


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None before anything was written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def latest_per_key(df: DataFrame, key: str | list[str], order: str | None) -> DataFrame:
    """One row per ``key`` (one column or more): the row with the greatest ``order`` (any row when ``order`` is None).

    Rows tied on ``(key, order)`` must be exact copies. The reduction is a
    grouped ``max_by`` with map-side partial aggregation.
    """
    keys = [key] if isinstance(key, str) else key
    if order is None:
        return df.dropDuplicates(keys)
    cols = df.columns
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_row"))
    return best.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def finished(spark: SparkSession, marker: str) -> bool:
    """Whether a job that writes ``marker``'s folder finished (its ``_SUCCESS`` file exists)."""
    try:
        spark.read.text(f"{marker}/_SUCCESS")
        return True
    except AnalysisException:
        return False


def merge_into(
    batch: DataFrame,
    path: str,
    key: str,
    order: str | None = None,
    buckets: int | None = None,
    key_range: int = DEFAULT_KEY_RANGE,
    batch_tag: str | None = None,
    combine: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Merge ``batch`` into the keyed table at ``path``, keeping the latest row per key.

    ``combine``, when given, decides instead what stays of the stored and
    delivered rows of the touched partitions; it must keep all columns. Rows
    reach it in ranges of partition and key, so grouping by both moves none.

    Partitions are key ranges of ``key_range`` ids, or ``buckets`` hash
    buckets when given. Only partitions that receive batch rows are
    rewritten; their list has one entry per touched partition (bounded by
    the batch's key span, or by ``buckets``), so broadcasting it is bounded.
    A table keeps the layout it was created with.

    With a ``batch_tag`` the new content of the touched partitions is first
    written to ``<path>/_staging/<batch_tag>``, swapped in, and removed. If a
    run dies during the swap, the next call with the same tag first finishes
    it from the staged content and then merges its own batch as usual, so a
    tag used again for other rows loses none. Without a tag the content is
    staged with ``checkpoint()``.
    """
    spark = batch.sparkSession
    ensure_checkpoint_dir(spark)
    staging = f"{path.rstrip('/')}/_staging/{batch_tag}" if batch_tag else None
    if staging and finished(spark, staging) and not finished(spark, f"{staging}/_applied"):
        _swap_in(spark.read.parquet(staging), path)
        spark.createDataFrame([(batch_tag,)], "tag string").write.mode("overwrite").text(f"{staging}/_applied")
    if buckets:
        part = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))
    else:
        part = F.floor(F.col(key) / F.lit(key_range))
    tagged = batch.withColumn(BUCKET_COL, part.cast("bigint"))
    existing = read_or_none(spark, path)
    combine = combine or (lambda rows: latest_per_key(rows, [BUCKET_COL, key], order))
    if existing is None:
        rows = tagged
    else:
        touched = tagged.select(BUCKET_COL).distinct()
        current = existing.join(F.broadcast(touched), BUCKET_COL, "left_semi").select(*tagged.columns)
        rows = current.unionByName(tagged)
    merged = combine(rows.repartitionByRange(BUCKET_COL, key))
    if staging:
        merged.write.mode("overwrite").parquet(staging)
        _swap_in(spark.read.parquet(staging), path)
        _remove(spark, staging)
    else:
        _swap_in(merged.checkpoint(), path)


def _swap_in(staged: DataFrame, path: str) -> None:
    """Replace the partitions that ``staged`` has rows for.

    Rows were staged in ranges of partition and key, so a partition gets few
    files however many tasks there are.
    """
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET_COL)
        .parquet(path)
    )


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run wrote."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a keyed table, without its bucket column."""
    return spark.read.parquet(path).drop(BUCKET_COL)


# ---------------------------------------------------------------- catalog load

LOADS_TABLE = "_loads"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def load_catalog(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    database: str,
    location: str,
    load_id: str,
    bucket_by: Mapping[str, tuple[str, int]] | None = None,
) -> DataFrame:
    """Append every input table to the catalog table of the same name, all or nothing.

    Each catalog table ``<name>`` is a view over ``<name>_data``, a Parquet
    table partitioned by ``load_id``, that shows only loads listed in the
    ``_loads`` table. A load first writes every table's partition (replacing
    any partial attempt with the same ``load_id``), then records its id in
    ``_loads``; only that last small write makes it visible. Re-running a
    load id that is already recorded changes nothing, so a restart after a
    stop neither doubles nor half-applies a load. Returns ``(table_name,
    row_count)`` of what the catalog now shows.

    ``bucket_by`` maps a table to ``(column, buckets)``: its files are
    bucketed and sorted by that column, so tables bucketed alike on a join
    key (payment and rental on ``rental_id``) join, and group on that key,
    without a shuffle. A table keeps the layout it was created with.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{LOADS_TABLE}` (load_id string) USING parquet")
    for name, df in tables.items():
        bucketing = ""
        if bucket_by and name in bucket_by:
            col, n = bucket_by[name]
            bucketing = f" CLUSTERED BY (`{col}`) SORTED BY (`{col}`) INTO {int(n)} BUCKETS"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}_data` ({_ddl(df.schema)}, load_id string) "
            f"USING parquet PARTITIONED BY (load_id){bucketing}"
        )
        spark.catalog.recoverPartitions(f"`{database}`.`{name}_data`")
    done = spark.table(f"`{database}`.`{LOADS_TABLE}`").where(F.col("load_id") == load_id).limit(1).count()
    if not done:
        for name, df in tables.items():
            # A static partition spec replaces only this load's partition, so
            # a retried load overwrites its own partial attempt and nothing else.
            view = f"_load_{name}"
            if bucket_by and name in bucket_by:
                # One task per bucket, by the hash that buckets use, so a load adds one file to each.
                df = df.repartition(int(bucket_by[name][1]), bucket_by[name][0])
            df.createOrReplaceTempView(view)
            cols = ", ".join(f"`{c}`" for c in df.columns)
            spark.sql(
                f"INSERT OVERWRITE TABLE `{database}`.`{name}_data` PARTITION (load_id = :load_id) "
                f"SELECT {cols} FROM `{view}`",
                args={"load_id": load_id},
            )
            spark.catalog.dropTempView(view)
        spark.createDataFrame([(load_id,)], "load_id string").write.insertInto(f"`{database}`.`{LOADS_TABLE}`")
    counts = []
    for name, df in tables.items():
        cols = ", ".join(f"`{c}`" for c in df.columns)
        spark.sql(
            f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT {cols} FROM `{database}`.`{name}_data` "
            f"WHERE load_id IN (SELECT load_id FROM `{database}`.`{LOADS_TABLE}`)"
        )
        counts.append((name, spark.table(f"`{database}`.`{name}`").count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
