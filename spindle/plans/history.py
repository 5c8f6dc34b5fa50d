"""Rentals through time: the wide rental table, rental versions, and revenue kept current as rentals change."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spindle.functions.dates import elapsed_hours, parse_timestamp
from spindle.plans.rentals import payments_per_rental, unique_payments, unique_rentals
from spindle.sources.keyed_table import BUCKET_COL, finished, latest_per_key, merge_into, read_or_none

# ---------------------------------------------------------------- wide rental table

FACT_SCHEMA = (
    "rental_id bigint, customer_id bigint, inventory_id bigint, store_id bigint, film_id bigint, title string, "
    "category_ids array<bigint>, city_id bigint, city string, rental_hours double, payments bigint, "
    "paid decimal(17,2), rental_month date"
)


def rental_facts(t: Mapping[str, DataFrame]) -> DataFrame:
    """Each rental once, with its copy, film, categories, city, hours and money paid.

    Copies meet their film before rentals meet copies, so each large table is
    joined once per key. What has no match is null; no rental is dropped.
    """
    categories = t["film_category"].groupBy("film_id").agg(F.array_sort(F.collect_set("category_id")).alias("category_ids"))
    copies = (
        t["inventory"].select("inventory_id", "store_id", "film_id")
        .join(t["film"].select("film_id", "title", F.lit(True).alias("known")), "film_id", "left")
        .join(categories, "film_id", "left")
        # The categories of a film that the catalogue lacks say nothing.
        .withColumn("category_ids", F.when(F.col("known"), F.col("category_ids")))
    )
    renters = t["renter"].select("customer_id", "city_id", "city")
    paid = payments_per_rental(t["payment"]).select("rental_id", "payments", F.col("revenue").cast("decimal(17,2)").alias("paid"))
    rentals = unique_rentals(t["rental"].select("rental_id", "rental_date", "return_date", "customer_id", "inventory_id"))
    wide = rentals.join(paid, "rental_id", "left").join(copies, "inventory_id", "left").join(renters, "customer_id", "left")
    return wide.select(
        "rental_id",
        F.trunc("rental_date", "month").alias("rental_month"),
        "customer_id",
        "inventory_id",
        "store_id",
        "film_id",
        "title",
        F.coalesce("category_ids", F.array().cast("array<bigint>")).alias("category_ids"),
        "city_id",
        "city",
        elapsed_hours("rental_date", "return_date").alias("rental_hours"),
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        "paid",
    )


def write_rental_facts(spark: SparkSession, t: Mapping[str, DataFrame], path: str) -> DataFrame:
    """Write ``rental_facts`` with one folder per month, replacing an earlier table, and return what was written."""
    facts = rental_facts(t)
    # Ranges of month and id give a month few files, and a busy month several tasks.
    facts.repartitionByRange("rental_month", "rental_id").write.mode("overwrite").partitionBy("rental_month").parquet(path)
    return spark.read.schema(FACT_SCHEMA).parquet(path).select(*facts.columns)


RENTAL_FACT_TABLE_SQL = """
WITH r AS (SELECT DISTINCT rental_id, rental_date, return_date, customer_id, inventory_id FROM rental),
p AS (SELECT rental_id, count(*) AS payments, sum(amount) AS paid
  FROM (SELECT DISTINCT payment_id, rental_id, amount FROM payment) GROUP BY rental_id),
c AS (SELECT film_id, list_sort(list(DISTINCT category_id)) AS ids FROM film_category GROUP BY film_id)
SELECT r.rental_id, CAST(date_trunc('month', r.rental_date) AS DATE) AS rental_month, r.customer_id, r.inventory_id,
  i.store_id, i.film_id, f.title, CASE WHEN f.film_id IS NULL THEN [] ELSE coalesce(c.ids, []) END AS category_ids,
  n.city_id, n.city, (epoch_us(r.return_date) - epoch_us(r.rental_date)) / 3600000000.0 AS rental_hours,
  coalesce(p.payments, 0) AS payments, p.paid
FROM r LEFT JOIN inventory i ON i.inventory_id = r.inventory_id LEFT JOIN film f ON f.film_id = i.film_id
LEFT JOIN c ON c.film_id = i.film_id LEFT JOIN renter n ON n.customer_id = r.customer_id
LEFT JOIN p ON p.rental_id = r.rental_id
"""

# ---------------------------------------------------------------- rental versions


def _with_periods(versions: DataFrame) -> DataFrame:
    """One row per rental and ``valid_from``, each valid until the rental's next one.

    A rental has few versions, so the window never holds many rows. Of two
    versions with one time, the returned one counts.
    """
    state = F.max(F.struct(F.col("return_date").isNotNull().alias("returned"), "return_date", "inventory_id")).alias("state")
    once = versions.groupBy(BUCKET_COL, "rental_id", "valid_from").agg(state)
    following = F.lead("valid_from").over(Window.partitionBy(BUCKET_COL, "rental_id").orderBy("valid_from"))
    return once.select(
        "rental_id",
        "valid_from",
        following.alias("valid_to"),
        "state.inventory_id",
        "state.return_date",
        following.isNull().alias("is_current"),
        BUCKET_COL,
    )


def merge_rental_versions(rentals: DataFrame, path: str, batch_tag: str | None = None) -> None:
    """Add delivered rentals as versions, each valid from its ``last_update``, to the history at ``path``.

    Only the ranges of ids that the delivery touches are rewritten. Deliveries
    may come in any order and more than once.
    """
    none = F.lit(None)
    versions = rentals.select(
        "rental_id",
        F.col("last_update").alias("valid_from"),
        none.cast("timestamp_ntz").alias("valid_to"),
        "inventory_id",
        "return_date",
        none.cast("boolean").alias("is_current"),
    )
    merge_into(versions, path, "rental_id", batch_tag=batch_tag, combine=_with_periods)


def recorded_versions(rental: DataFrame | None, rental_change: DataFrame | None) -> DataFrame:
    """What was recorded of rentals, in both tables: ``rental_id, version, deleted`` and the values.

    ``version`` puts a rental's records in order: by ``last_update``, then changes after
    the rental table, then by ``change_id``.
    """

    def records(df: DataFrame, changed: bool, number: F.Column, deleted: F.Column) -> DataFrame:
        version = F.struct(F.col("last_update").alias("at"), F.lit(changed).alias("changed"), number.cast("bigint").alias("change_id"))
        return df.select("rental_id", version.alias("version"), deleted.alias("deleted"), "inventory_id", "rental_date", "return_date")

    parts = [] if rental is None else [records(rental, False, F.lit(0), F.lit(False))]
    parts += [] if rental_change is None else [records(rental_change, True, F.col("change_id"), F.col("op") == "delete")]
    return parts[0] if len(parts) == 1 else parts[0].union(parts[1])


def payment_rental_version(payment: DataFrame, rental: DataFrame, rental_change: DataFrame) -> DataFrame:
    """Each payment with what the records said about its rental at the time it was paid.

    Payments and versions of a rental are put in one order, in which each payment takes the last
    version before it. One rental has few of either. Payments that name no rental or no time skip that.
    """
    versions = recorded_versions(rental, rental_change).select(
        "rental_id", F.col("version.at").alias("at"), "version", F.struct(F.col("version.at").alias("recorded_at"), "inventory_id", "return_date", "deleted").alias("held")
    )
    pays = unique_payments(payment.select("payment_id", "rental_id", "payment_date")).select("payment_id", "rental_id", parse_timestamp("payment_date").alias("paid_at"))
    whole = F.col("rental_id").isNotNull() & F.col("paid_at").isNotNull()
    lined = versions.unionByName(pays.where(whole).withColumn("at", F.col("paid_at")), allowMissingColumns=True)
    order = Window.partitionBy("rental_id").orderBy("at", F.col("payment_id").isNotNull(), "version").rowsBetween(Window.unboundedPreceding, 0)
    found = lined.withColumn("held", F.last("held", ignorenulls=True).over(order)).where("payment_id is not null")
    columns = "payment_id", "rental_id", "paid_at"
    return found.select(*columns, "held.*").unionByName(pays.where(~whole).select(*columns), allowMissingColumns=True)


PAYMENT_RENTAL_VERSION_SQL = r"""
WITH v AS (
  SELECT rental_id, last_update, inventory_id, return_date, false AS deleted, 0 AS changed, 0 AS change_id FROM rental
  UNION ALL SELECT rental_id, last_update, inventory_id, return_date, op = 'delete', 1, change_id FROM rental_change),
o AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY rental_id, last_update ORDER BY changed DESC, change_id DESC) = 1),
p AS (SELECT DISTINCT payment_id, rental_id,
  CASE WHEN regexp_full_match(payment_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
    THEN try_cast(replace(payment_date, 'T', ' ') AS TIMESTAMP) END AS paid_at FROM payment)
SELECT p.payment_id, p.rental_id, p.paid_at, o.last_update AS recorded_at, o.inventory_id, o.return_date, o.deleted
FROM p ASOF LEFT JOIN o ON o.rental_id = p.rental_id AND o.last_update <= p.paid_at
"""

# ---------------------------------------------------------------- revenue kept current

TOTALS_SCHEMA = "store_id bigint, rental_month date, rentals bigint, payments bigint, revenue decimal(17,2)"


VERSIONS_SCHEMA = (
    "rental_id bigint, version struct<at:timestamp_ntz,changed:boolean,change_id:bigint>, deleted boolean, "
    "inventory_id bigint, rental_date timestamp_ntz, return_date timestamp_ntz"
)


@contextmanager
def _delivered_versions(spark: SparkSession, path: str, parts: int) -> Iterator[str]:
    """The name, for a while, of the table at ``path/versions``, a folder per delivery, each in ``parts`` buckets of rentals.

    Rows of a rental stand in one bucket, so joins and groups by rental move none.
    """
    name = f"rental_versions_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE TABLE {name} ({VERSIONS_SCHEMA}, delivery string) USING parquet PARTITIONED BY (delivery) "
        f"CLUSTERED BY (rental_id) INTO {int(parts)} BUCKETS LOCATION '{path}/versions'"
    )
    try:
        if read_or_none(spark, f"{path}/versions") is not None:
            spark.catalog.recoverPartitions(name)
        yield name
    finally:
        spark.sql(f"DROP TABLE {name}")  # the files stay


def refresh_store_revenue(versions: DataFrame, inventory: DataFrame, paid: DataFrame, path: str, batch_tag: str, parts: int = 200) -> DataFrame:
    """Take delivered ``versions`` of rentals into the tables below ``path``; return rentals and revenue per store and month.

    ``versions`` keeps the latest version of each rental in each delivery, deleted ones
    included, so that a late older one changes nothing; a delivery adds its own rows and rewrites
    none. For every rental that a delivery changes, what its old version added to the totals is
    taken away and what the new one adds is put in; ``changes`` keeps these differences per
    delivery, and ``totals`` is their sum. ``paid`` has the payments and revenue of each rental.
    Rentals are kept in ``parts`` parts, which must be the same for every delivery.

    A delivery counts once per ``batch_tag``, so a run that died anywhere can be repeated.
    Deliveries may come in any order and more than once, also under another tag.
    """
    spark = versions.sparkSession
    changes = f"{path}/changes"
    if not finished(spark, f"{changes}/{batch_tag}"):
        with _delivered_versions(spark, path, parts) as table:
            columns = [c for c in spark.table(table).columns if c != "delivery"]
            latest = latest_per_key(versions.select(*columns).repartition(parts, "rental_id"), "rental_id", "version")
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (delivery = :tag) SELECT * FROM {{latest}}", args={"tag": batch_tag}, latest=latest)
            new = spark.table(table).where(F.col("delivery") == batch_tag)
            held = spark.table(table).where(F.col("delivery") != batch_tag).join(new.select("rental_id"), "rental_id", "left_semi")
            value = F.struct("inventory_id", "rental_date", "deleted")
            old = held.groupBy("rental_id").agg(F.max(F.struct("version", value.alias("value"))).alias("old"))
            changed = new.join(old, "rental_id", "left").where("old is null or version > old.version")
            sides = F.array(F.struct(F.lit(1).alias("sign"), value.alias("v")), F.struct(F.lit(-1).alias("sign"), F.col("old.value").alias("v")))
            moved = changed.select("rental_id", F.explode(sides).alias("side")).select("rental_id", "side.sign", "side.v.*").where("not deleted")
            signed = {"rentals": F.lit(1), "payments": F.coalesce("payments", F.lit(0)), "revenue": F.coalesce("revenue", F.lit(0))}
            sums = [F.sum(F.col("sign") * value).alias(name) for name, value in signed.items()]
            month = F.trunc("rental_date", "month").alias("rental_month")
            per_copy = moved.join(paid, "rental_id", "left").groupBy("inventory_id", month).agg(*sums)
            counted = per_copy.join(inventory.select("inventory_id", "store_id"), "inventory_id")
            _sums(counted).write.mode("overwrite").parquet(f"{changes}/{batch_tag}")
    every = spark.read.schema(TOTALS_SCHEMA).option("recursiveFileLookup", "true").parquet(changes)
    _sums(every).where("rentals > 0").write.mode("overwrite").parquet(f"{path}/totals")
    return spark.read.schema(TOTALS_SCHEMA).parquet(f"{path}/totals")


def _sums(counted: DataFrame) -> DataFrame:
    """Rentals, payments and revenue per store and month."""
    sums = [F.sum(name).cast(kind).alias(name) for name, kind in (("rentals", "bigint"), ("payments", "bigint"), ("revenue", "decimal(17,2)"))]
    return counted.groupBy("store_id", "rental_month").agg(*sums)


def write_current_rentals(spark: SparkSession, path: str, parts: int = 200) -> DataFrame:
    """Write the current version of each rental that is not deleted, from all deliveries, to ``path/rentals`` and return them."""
    with _delivered_versions(spark, path, parts) as table:
        latest = latest_per_key(spark.table(table).drop("delivery"), "rental_id", "version")
        latest.where("not deleted").drop("deleted").write.mode("overwrite").parquet(f"{path}/rentals")
    return spark.read.parquet(f"{path}/rentals")
