"""Numeric reports on the store tables: distributions, vectors and small matrices.

Film attributes become vectors, per-store and per-category counts become
the factors of an outer product, payment hand-offs between staff become a
count matrix per store, and film lengths are compared with a target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindle.functions.recode import negate_in_range
from spindle.operators.matrices import containment_semi_join, diagonal_product, nearest_neighbours, outer_product, pairwise_distance
from spindle.plans.rentals import film_category_pairs, unique_payments, unique_rentals


def film_duration_negate(film: DataFrame, lo: float = 3, hi: float = 8) -> DataFrame:
    """Rental durations with the sign flipped where ``lo < duration < hi``."""
    return film.select("film_id", negate_in_range("rental_duration", lo, hi).alias("value"))


FILM_DURATION_NEGATE_SQL = """
SELECT film_id, CASE WHEN rental_duration > 3 AND rental_duration < 8 THEN -rental_duration
                     ELSE rental_duration END AS value FROM film
"""


def payment_head_rows(payment: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` payment rows by payment_id, repeats kept (a per-task top-n and one small merge)."""
    return payment.orderBy("payment_id").limit(n)


PAYMENT_HEAD_ROWS_SQL = "SELECT * FROM payment ORDER BY payment_id LIMIT 5"


def distribution_vs_threshold(values: DataFrame, col: str, threshold: float) -> DataFrame:
    """Compare the non-null values of ``col`` with ``threshold`` in one aggregation.

    With ``n`` values of which ``k`` are at most the threshold:
    ``mean_excess`` = mean - threshold; ``median`` (exact, midpoint for even
    n); ``crossing_percentile`` = 100k/n; ``crossing_value`` = lo + (1 - k/n)
    (hi - lo) with lo the largest value at most the threshold and hi the
    smallest above it (hi when k = 0); both crossing columns are NULL when
    k = n; ``pct_above`` = 100(n - k)/n; ``std`` has divisor n.
    """
    v = F.col(col).cast("double")
    t = F.lit(float(threshold))
    stats = values.select(v.alias("v")).where(F.col("v").isNotNull()).agg(
        F.count("*").alias("n"),
        F.count_if(F.col("v") <= t).alias("k"),
        F.avg("v").alias("mean"),
        F.median("v").alias("median"),
        F.max(F.when(F.col("v") <= t, F.col("v"))).alias("lo"),
        F.min(F.when(F.col("v") > t, F.col("v"))).alias("hi"),
        F.stddev_pop("v").alias("std"),
    )
    n = F.col("n").cast("double")
    k = F.col("k").cast("double")
    below_all = (F.col("k") == F.col("n")) | (F.col("n") == 0)
    frac = F.try_divide(k, n)
    crossing = F.when(F.col("k") == 0, F.col("hi")).otherwise(
        F.col("lo") + (F.lit(1.0) - frac) * (F.col("hi") - F.col("lo"))
    )
    return stats.select(
        (F.col("mean") - t).alias("mean_excess"),
        F.col("median").cast("double").alias("median"),
        F.when(~below_all, frac * 100.0).alias("crossing_percentile"),
        F.when(~below_all, crossing).alias("crossing_value"),
        F.try_divide((n - k) * 100.0, n).alias("pct_above"),
        F.col("std").alias("std"),
    )


def film_length_vs_threshold(film: DataFrame, threshold: float = 60) -> DataFrame:
    return distribution_vs_threshold(film, "length", threshold)


FILM_LENGTH_VS_THRESHOLD_SQL = """
WITH v AS (SELECT CAST(length AS DOUBLE) AS v FROM film WHERE length IS NOT NULL),
s AS (SELECT count(*) AS n, count(*) FILTER (WHERE v <= 60) AS k, avg(v) AS mean, median(v) AS med,
             max(v) FILTER (WHERE v <= 60) AS lo, min(v) FILTER (WHERE v > 60) AS hi, stddev_pop(v) AS std FROM v)
SELECT mean - 60 AS mean_excess, med AS median,
  CASE WHEN k < n THEN 100.0 * k / n END AS crossing_percentile,
  CASE WHEN k < n THEN CASE WHEN k = 0 THEN hi ELSE lo + (1 - k / n) * (hi - lo) END END AS crossing_value,
  CASE WHEN n > 0 THEN 100.0 * (n - k) / n END AS pct_above, std
FROM s
"""


def _film_vectors(film: DataFrame) -> Column:
    return F.array(
        F.col("rental_duration").cast("double"),
        F.col("length").cast("double"),
        F.col("rental_rate").cast("double"),
        F.col("replacement_cost").cast("double"),
    )


def film_pair_distance(film: DataFrame, x_year: int = 2025, y_year: int = 2024) -> DataFrame:
    """Euclidean distance between every ``x_year`` film and every ``y_year`` film.

    Vectors are (rental_duration, length, rental_rate, replacement_cost);
    films without a length are left out. The output has one row per pair by
    definition; each side is one release year of the catalogue.
    """
    vecs = film.where(F.col("length").isNotNull()).select("film_id", "release_year", _film_vectors(film).alias("vec"))
    xs = vecs.where(F.col("release_year") == x_year)
    ys = vecs.where(F.col("release_year") == y_year)
    return pairwise_distance(xs, ys, "film_id", "film_id", "vec")


FILM_PAIR_DISTANCE_SQL = """
WITH f AS (SELECT film_id, release_year, CAST(rental_duration AS DOUBLE) AS d, CAST(length AS DOUBLE) AS l,
                  CAST(rental_rate AS DOUBLE) AS r, CAST(replacement_cost AS DOUBLE) AS c
           FROM film WHERE length IS NOT NULL)
SELECT x.film_id AS x_id, y.film_id AS y_id,
       sqrt((x.d - y.d) ^ 2 + (x.l - y.l) ^ 2 + (x.r - y.r) ^ 2 + (x.c - y.c) ^ 2) AS distance
FROM f x, f y WHERE x.release_year = 2025 AND y.release_year = 2024
"""


def nearest_films(film: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` films most like each by rental duration, length, rental rate and replacement cost."""
    # Length and cost vary most, so they make the grid.
    return nearest_neighbours(film, "film_id", ["length", "replacement_cost", "rental_duration", "rental_rate"], k)


NEAREST_FILMS_SQL = """
WITH f AS (SELECT film_id, rental_duration AS a, length AS b, rental_rate AS c, replacement_cost AS d FROM film
  WHERE rental_duration + length + rental_rate + replacement_cost IS NOT NULL),
p AS (SELECT x.film_id, y.film_id AS neighbour_id,
    (x.a - y.a) * (x.a - y.a) + (x.b - y.b) * (x.b - y.b) + (x.c - y.c) * (x.c - y.c) + (x.d - y.d) * (x.d - y.d) AS s
  FROM f x JOIN f y ON x.film_id <> y.film_id)
SELECT film_id, row_number() OVER (PARTITION BY film_id ORDER BY s, neighbour_id) AS place, neighbour_id, sqrt(s) AS distance
FROM p QUALIFY place <= 5
"""


def store_category_outer_product(inventory: DataFrame, film_category: DataFrame) -> DataFrame:
    """Outer product of copies per store and distinct films per category.

    Both factors are aggregated first, so the cross join sees one row per
    store and one per category.
    """
    x = inventory.groupBy("store_id").agg(F.count("*").alias("copies"))
    y = film_category_pairs(film_category).groupBy("category_id").agg(F.count("*").alias("films"))
    return outer_product(x, y, "store_id", "category_id", "copies", "films", "value")


STORE_CATEGORY_OUTER_PRODUCT_SQL = """
WITH x AS (SELECT store_id, count(*) AS copies FROM inventory GROUP BY store_id),
y AS (SELECT category_id, count(DISTINCT film_id) AS films FROM film_category GROUP BY category_id)
SELECT store_id, category_id, copies * films AS value FROM x, y
"""


def staff_handoff_diagonal_product(payment: DataFrame, rental: DataFrame, renter: DataFrame) -> DataFrame:
    """Per renter store: product of the non-zero diagonal of the (rental staff, payment staff) count matrix.

    Cells are counted per (customer, rental staff, payment staff) before the
    renter's store is looked up, so the renter join sees a handful of rows
    per customer however many payments the customer made.
    """
    pays = unique_payments(payment.select("payment_id", "customer_id", "staff_id", "rental_id")).where(
        F.col("rental_id").isNotNull()
    )
    rentals = unique_rentals(rental.select("rental_id", F.col("staff_id").alias("rental_staff")))
    per_customer = (
        pays.join(rentals, "rental_id")
        .groupBy("customer_id", F.col("rental_staff").alias("i"), F.col("staff_id").alias("j"))
        .agg(F.count("*").alias("value"))
    )
    cells = (
        per_customer.join(renter.select("customer_id", "store_id"), "customer_id")
        .groupBy("store_id", "i", "j")
        .agg(F.sum("value").alias("value"))
    )
    return diagonal_product(cells, ["store_id"])


STAFF_HANDOFF_DIAGONAL_PRODUCT_SQL = """
WITH p AS (SELECT DISTINCT payment_id, customer_id, staff_id, rental_id FROM payment WHERE rental_id IS NOT NULL),
r AS (SELECT DISTINCT rental_id, staff_id FROM rental),
cells AS (SELECT c.store_id, r.staff_id AS i, p.staff_id AS j, count(*) AS v
          FROM p JOIN r ON r.rental_id = p.rental_id JOIN renter c ON c.customer_id = p.customer_id
          GROUP BY 1, 2, 3)
SELECT store_id, coalesce(product(CAST(v AS DOUBLE)) FILTER (WHERE i = j AND v <> 0), 1.0) AS diagonal_product
FROM cells GROUP BY store_id
"""


def customer_category_cover(rental: DataFrame, inventory: DataFrame, film_category: DataFrame) -> DataFrame:
    """Customers whose rented categories include every category of at least one multi-category film."""
    cats = film_category_pairs(film_category)
    # Copies of a rental share customer and copy, so the distinct
    # (customer, copy) pairs need no separate de-duplication by rental_id;
    # the operator makes the (customer, category) pairs distinct.
    rented_copies = rental.select("customer_id", "inventory_id").distinct()
    customer_cats = (
        rented_copies.join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .join(cats, "film_id")
        .select("customer_id", "category_id")
    )
    multi = cats.groupBy("film_id").agg(F.count("*").alias("_n")).where(F.col("_n") >= 2).select("film_id")
    film_sets = cats.join(multi, "film_id", "left_semi")
    return containment_semi_join(customer_cats, "customer_id", film_sets, "film_id", "category_id")


CUSTOMER_CATEGORY_COVER_SQL = """
WITH r AS (SELECT DISTINCT rental_id, customer_id, inventory_id FROM rental),
fc AS (SELECT DISTINCT film_id, category_id FROM film_category),
cc AS (SELECT DISTINCT r.customer_id, fc.category_id FROM r JOIN inventory i ON i.inventory_id = r.inventory_id
       JOIN fc ON fc.film_id = i.film_id),
fs AS (SELECT film_id, count(*) AS size FROM fc GROUP BY film_id HAVING count(*) >= 2),
hits AS (SELECT cc.customer_id, fc.film_id, count(*) AS h FROM fc JOIN fs ON fs.film_id = fc.film_id
         JOIN cc ON cc.category_id = fc.category_id GROUP BY 1, 2)
SELECT DISTINCT hits.customer_id FROM hits JOIN fs ON fs.film_id = hits.film_id WHERE hits.h = fs.size
"""
