"""Data-quality checks on the rental store: orphans, late records, date parsing.

Each check classifies rows with one join against the distinct keys of the
referenced table, so both the clean and the quarantined rows come from the
same pass and no row is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.functions.dates import elapsed_hours, parse_timestamp
from spindle.operators.relational import labelled_union
from spindle.plans.rentals import unique_payments, unique_rentals
from spindle.session import ensure_checkpoint_dir


def payment_time_parse(payment: DataFrame) -> DataFrame:
    """Every distinct payment with its date text parsed as a zone-less timestamp (NULL if malformed)."""
    return unique_payments(payment.select("payment_id", "payment_date")).select(
        "payment_id", "payment_date", parse_timestamp("payment_date").alias("paid_at")
    )


PAYMENT_TIME_PARSE_SQL = r"""
SELECT DISTINCT payment_id, payment_date,
  CASE WHEN regexp_full_match(payment_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
       THEN try_cast(replace(payment_date, 'T', ' ') AS TIMESTAMP) END AS paid_at
FROM payment
"""


def classify_payments(payment: DataFrame, rental: DataFrame) -> DataFrame:
    """Distinct payments with ``reason``: NULL when tied to a rental, else why not."""
    known = rental.select("rental_id").distinct().withColumn("_known", F.lit(True))
    pays = unique_payments(payment)
    # Payments without a rental id skip the join: NULL keys would otherwise
    # all hash to one shuffle partition.
    keyed = pays.where(F.col("rental_id").isNotNull()).join(known, "rental_id", "left")
    tied = keyed.select(
        *pays.columns, F.when(F.col("_known").isNull(), F.lit("unknown_rental")).alias("reason")
    )
    unkeyed = pays.where(F.col("rental_id").isNull()).select(*pays.columns, F.lit("no_rental_id").alias("reason"))
    return tied.unionByName(unkeyed)


def payment_orphans(payment: DataFrame, rental: DataFrame) -> DataFrame:
    """Payments that cannot be tied to a rental, with the reason."""
    return (
        classify_payments(payment, rental)
        .where(F.col("reason").isNotNull())
        .select("payment_id", "rental_id", "amount", "reason")
    )


def quarantine_payments(payment: DataFrame, rental: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write tied payments to ``clean_path`` and orphans to ``quarantine_path`` (Parquet, replaced).

    The classification is computed once and both outputs are filtered from
    a checkpointed copy, so the two writes see exactly the same rows.
    """
    ensure_checkpoint_dir(payment.sparkSession)
    classified = classify_payments(payment, rental).checkpoint()
    classified.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean_path)
    classified.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)


PAYMENT_ORPHANS_SQL = """
SELECT DISTINCT payment_id, rental_id, amount,
  CASE WHEN rental_id IS NULL THEN 'no_rental_id' ELSE 'unknown_rental' END AS reason
FROM payment p
WHERE rental_id IS NULL OR NOT EXISTS (SELECT 1 FROM rental r WHERE r.rental_id = p.rental_id)
"""


def rental_orphans(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Rentals whose copy is unknown, or that were returned before being rented."""
    copies = inventory.select("inventory_id").distinct().withColumn("_known", F.lit(True))
    rentals = unique_rentals(rental.select("rental_id", "inventory_id", "rental_date", "return_date"))
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_copy"))
        .when(F.col("return_date") < F.col("rental_date"), F.lit("returned_before_rented"))
    )
    return (
        rentals.join(copies, "inventory_id", "left")
        .select("rental_id", "inventory_id", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


RENTAL_ORPHANS_SQL = """
SELECT DISTINCT rental_id, inventory_id,
  CASE WHEN NOT EXISTS (SELECT 1 FROM inventory i WHERE i.inventory_id = r.inventory_id) THEN 'unknown_copy'
       ELSE 'returned_before_rented' END AS reason
FROM rental r
WHERE NOT EXISTS (SELECT 1 FROM inventory i WHERE i.inventory_id = r.inventory_id)
   OR return_date < rental_date
"""


def late_rental_rows(rental: DataFrame, max_delay_hours: float = 24) -> DataFrame:
    """Rentals recorded more than ``max_delay_hours`` after their last event (return, else rental)."""
    rentals = unique_rentals(rental.select("rental_id", "rental_date", "return_date", "last_update"))
    event = F.coalesce(F.col("return_date"), F.col("rental_date"))
    return (
        rentals.select("rental_id", "rental_date", elapsed_hours(event, F.col("last_update")).alias("delay_hours"))
        .where(F.col("delay_hours") > max_delay_hours)
    )


LATE_RENTAL_ROWS_SQL = """
SELECT DISTINCT rental_id, rental_date,
  (epoch_us(last_update) - epoch_us(coalesce(return_date, rental_date))) / 3600000000.0 AS delay_hours
FROM rental
WHERE (epoch_us(last_update) - epoch_us(coalesce(return_date, rental_date))) / 3600000000.0 > 24
"""


#: Links between the store's tables: child table, its column, and the parent with a column of that name.
STORE_LINKS = (
    ("film_actor", "actor_id", "actor"),
    ("film_actor", "film_id", "film"),
    ("film_category", "film_id", "film"),
    ("film_category", "category_id", "category"),
    ("inventory", "film_id", "film"),
    ("rental", "inventory_id", "inventory"),
    ("rental", "customer_id", "renter"),
    ("payment", "customer_id", "renter"),
    ("payment", "rental_id", "rental"),
)


def store_integrity(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of each child table, and how many have no value or none that the parent knows.

    Children are counted per value before they meet the parent's values, so a
    value that most rows share moves once per task.
    """
    links = []
    for child, column, parent in STORE_LINKS:
        values = tables[child].groupBy(F.col(column).alias("value")).agg(F.count("*").alias("rows"))
        known = tables[parent].select(F.col(column).alias("value"), F.lit(True).alias("known")).distinct()
        orphan = F.col("known").isNull() & F.col("value").isNotNull()
        count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0))
        totals = values.join(known, "value", "left").agg(
            count(F.lit(True)).alias("child_rows"),
            count(F.col("value").isNull()).alias("null_rows"),
            count(orphan).alias("orphan_rows"),
            F.count_if(orphan).alias("orphan_values"),
        )
        links.append((child, totals.withColumns({"child_column": F.lit(column), "parent_table": F.lit(parent)})))
    names = ("child_table", "child_column", "parent_table", "child_rows", "null_rows", "orphan_rows", "orphan_values")
    return labelled_union(links, "child_table").select(*names)


RENTAL_STORE_INTEGRITY_SQL = " UNION ALL ".join(
    f"""SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table, count(*) AS child_rows,
  count(*) FILTER (WHERE {column} IS NULL) AS null_rows, count(*) FILTER (WHERE {column} NOT IN (SELECT {column} FROM {parent})) AS orphan_rows,
  count(DISTINCT {column}) FILTER (WHERE {column} NOT IN (SELECT {column} FROM {parent})) AS orphan_values FROM {child}"""
    for child, column, parent in STORE_LINKS
)
