"""Per-customer ordered histories: store runs, payments after a zero, first maximum.

A customer's history is ordered by time or id. One customer account holds a
large share of all rentals and payments, so none of these plans windows over
a whole long history: these are cut into blocks (a day of rentals, a range of
payment ids) and stitched with one summary row per block
(:mod:`spindle.operators.sequences`). Ordinary histories are one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindle.operators.relational import parts_for
from spindle.operators.sequences import max_after_marker, replace_first_max, run_length_encode
from spindle.plans.rentals import unique_payments

# Payment ids per block when a customer's payments are cut into id ranges.
PAYMENT_ID_BLOCK = 1_000_000
# Rows up to which a customer's history is ordered in one piece.
LONG_HISTORY = 100_000


def with_block(df: DataFrame, group: str, block: Column, long_history: int) -> DataFrame:
    """``df`` with ``_block``: ``block`` (a bigint) for groups of over ``long_history`` rows, else 0."""
    long = df.groupBy(group).agg(F.count("*").alias("_rows")).where(F.col("_rows") > long_history).select(group, F.lit(True).alias("_long"))
    # At most one group per ``long_history`` rows is long, which bounds what is sent to every task.
    return df.join(F.broadcast(long), group, "left").withColumn("_block", F.when(F.col("_long"), block).otherwise(0)).drop("_long")


def renter_store_runs(
    rental: DataFrame, inventory: DataFrame, block: str = "day", long_history: int = LONG_HISTORY
) -> DataFrame:
    """Run-length encoding of each customer's rentals by the store of the rented copy.

    Rentals count once per ``rental_id`` and are ordered by ``rental_date``
    then ``rental_id``; a copy missing from inventory has store NULL, and
    NULLs form runs like any value. ``block`` is the date unit that cuts a
    history of over ``long_history`` rows into independently processed pieces. Copies of a rental share
    customer and date, so one shuffle by (customer, block) serves both the
    de-duplication and the runs.
    """
    since = F.unix_seconds(F.date_trunc(block, F.col("rental_date")).cast("timestamp"))
    rentals = (
        with_block(rental.select("rental_id", "customer_id", "rental_date", "inventory_id"), "customer_id", since, long_history)
        .join(inventory.select("inventory_id", "store_id"), "inventory_id", "left")
        .repartition(parts_for(rental), "customer_id", "_block")
        .dropDuplicates(["customer_id", "_block", "rental_id"])
    )
    runs = run_length_encode(rentals, ["customer_id"], ["rental_date", "rental_id"], "_block", "store_id")
    return runs.select("customer_id", "run_no", "store_id", "run_length")


RENTER_STORE_RUNS_SQL = """
WITH r AS (SELECT DISTINCT rental_id, customer_id, rental_date, inventory_id FROM rental),
s AS (SELECT r.*, i.store_id FROM r LEFT JOIN inventory i ON i.inventory_id = r.inventory_id),
f AS (SELECT *, CASE WHEN row_number() OVER w = 1 THEN 1
                     WHEN lag(store_id) OVER w IS NOT DISTINCT FROM store_id THEN 0 ELSE 1 END AS new_run
      FROM s WINDOW w AS (PARTITION BY customer_id ORDER BY rental_date, rental_id)),
n AS (SELECT *, sum(new_run) OVER (PARTITION BY customer_id ORDER BY rental_date, rental_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no FROM f)
SELECT customer_id, CAST(run_no AS BIGINT) AS run_no, any_value(store_id) AS store_id, count(*) AS run_length
FROM n GROUP BY customer_id, run_no
"""


def max_payment_after_zero(
    payment: DataFrame, block_size: int = PAYMENT_ID_BLOCK, long_history: int = LONG_HISTORY
) -> DataFrame:
    """Per customer, the largest payment directly following a zero payment (by payment_id); NULL if none.

    Copies of a payment share customer and id range, so one shuffle by
    (customer, id range) serves both the de-duplication and the ordered scan.
    """
    ids = F.floor(F.col("payment_id") / F.lit(block_size))
    pays = (
        with_block(payment.select("payment_id", "customer_id", "amount"), "customer_id", ids, long_history)
        .repartition(parts_for(payment), "customer_id", "_block")
        .dropDuplicates(["customer_id", "_block", "payment_id"])
    )
    out = max_after_marker(pays, ["customer_id"], ["payment_id"], "_block", "amount", 0, "max_after_zero")
    return out.select("customer_id", F.col("max_after_zero").cast("decimal(7,2)").alias("max_after_zero"))


MAX_PAYMENT_AFTER_ZERO_SQL = """
WITH p AS (SELECT DISTINCT payment_id, customer_id, amount FROM payment),
l AS (SELECT *, lag(amount) OVER (PARTITION BY customer_id ORDER BY payment_id) AS prev FROM p)
SELECT customer_id, max(amount) FILTER (WHERE prev = 0) AS max_after_zero FROM l GROUP BY customer_id
"""


def zero_first_max_payment(payment: DataFrame) -> DataFrame:
    """Every payment, with each customer's first (lowest payment_id) largest amount set to 0.00."""
    pays = unique_payments(payment.select("payment_id", "customer_id", "amount"))
    out = replace_first_max(pays, ["customer_id"], "payment_id", "amount", F.lit(0))
    return out.select("payment_id", "customer_id", "amount")


ZERO_FIRST_MAX_PAYMENT_SQL = """
WITH p AS (SELECT DISTINCT payment_id, customer_id, amount FROM payment),
t AS (SELECT customer_id, arg_min(payment_id, payment_id) FILTER (WHERE amount = m) AS target
      FROM (SELECT *, max(amount) OVER (PARTITION BY customer_id) AS m FROM p) GROUP BY customer_id)
SELECT p.payment_id, p.customer_id,
       CASE WHEN p.payment_id = t.target THEN CAST(0 AS DECIMAL(7,2)) ELSE p.amount END AS amount
FROM p JOIN t ON t.customer_id = p.customer_id
"""
