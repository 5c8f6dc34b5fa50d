"""Film-rental store reports.

Shared rules: a rental counts once per ``rental_id`` and a payment once per
``payment_id`` (repeats are exact copies); a repeated bridge pair
(film/category, actor/film) counts once; a row whose id finds no match in the
next table drops out; a film in two categories credits each in full.

Plans aggregate the large fact tables (payment, rental) down to the key of
the next dimension before every join, so each join sees at most one row per
key of the smaller side and shuffles shrink step by step. Dimensions are left
to adaptive execution, which broadcasts a side only when its measured size is
under ``spark.sql.adaptive.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.functions.dates import elapsed_hours, micros_between, parse_timestamp
from spindle.operators.quantiles import exact_percentiles
from spindle.operators.relational import dense_top_n, parts_for, top_k, top_per_group

# City segments as (label, kind, pattern): a renter's city is in the first
# when it starts with "A", in the second when it contains "-". Matching is
# case-sensitive and a city can be in both.
CITY_SEGMENTS: tuple[tuple[str, str, str], ...] = (
    ('City starts with "A"', "prefix", "A"),
    ('City contains "-"', "contains", "-"),
)

MICROS_PER_HOUR = 3_600_000_000.0


# --------------------------------------------------------------------------
# Shared inputs
# --------------------------------------------------------------------------


def unique_rentals(rental: DataFrame) -> DataFrame:
    """One row per ``rental_id``."""
    return rental.dropDuplicates(["rental_id"])


def unique_payments(payment: DataFrame) -> DataFrame:
    """One row per ``payment_id``."""
    return payment.dropDuplicates(["payment_id"])


def film_category_pairs(film_category: DataFrame) -> DataFrame:
    return film_category.select("film_id", "category_id").distinct()


def film_actor_pairs(film_actor: DataFrame) -> DataFrame:
    return film_actor.select("actor_id", "film_id").distinct()


def _category_names(category: DataFrame) -> DataFrame:
    return category.select("category_id", F.col("name").alias("category_name"))


def payments_per_rental(payment: DataFrame, *extra: F.Column, parts: int | None = None) -> DataFrame:
    """Exact revenue and distinct payments per rental (and per ``extra`` keys derived from a payment).

    Rows equal in ``payment_id`` are copies and share a rental, so one
    shuffle by ``rental_id`` serves both the de-duplication and the sum: the
    per-payment and per-rental aggregates run in the same tasks. A rental
    has only a few payments, so no partition grows with a hot customer, and
    there are as many ``parts`` as the rows need, so none grows with the table.
    """
    pays = payment.where(F.col("rental_id").isNotNull()).repartition(parts or parts_for(payment), "rental_id")
    extra_cols = list(extra)
    once = pays.groupBy("rental_id", "payment_id").agg(
        F.first("amount").alias("amount"), *[F.first(c).alias(f"_x{i}") for i, c in enumerate(extra_cols)]
    )
    keys = ["rental_id"] + [f"_x{i}" for i in range(len(extra_cols))]
    return once.groupBy(*keys).agg(F.sum("amount").alias("revenue"), F.count("*").alias("payments"))


def payments_per_copy(payment: DataFrame, rental: DataFrame, **extra: F.Column) -> DataFrame:
    """Exact revenue and distinct payments per copy (and per ``extra`` keys derived from a payment).

    Payments and rentals meet in parts of a bounded number of rows, by one shuffle each.
    """
    parts = parts_for(payment, rental)
    paid = payments_per_rental(payment, *extra.values(), parts=parts).withColumnsRenamed({f"_x{i}": name for i, name in enumerate(extra)})
    rentals = unique_rentals(rental.select("rental_id", "inventory_id").repartition(parts, "rental_id"))
    return paid.join(rentals, "rental_id").groupBy("inventory_id", *extra).agg(F.sum("revenue").alias("revenue"), F.sum("payments").alias("payments"))


def revenue_per_film(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Exact decimal revenue and distinct payments per film.

    Payments are reduced per rental in one shuffle (:func:`payments_per_rental`),
    then summed per copy and per film with map-side partial aggregation, so
    a copy or customer holding a large share of payments never lands whole
    in one task.
    """
    per_copy = payments_per_copy(payment.select("payment_id", "rental_id", "amount"), rental)
    return (
        per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id")
        .agg(F.sum("revenue").alias("revenue"), F.sum("payments").alias("payments"))
    )


def rentals_per_film(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Distinct rentals per film; rentals of copies missing from inventory drop out."""
    per_copy = (
        unique_rentals(rental.select("rental_id", "inventory_id"))
        .groupBy("inventory_id")
        .agg(F.count("*").alias("rentals"))
    )
    return (
        per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id")
        .agg(F.sum("rentals").alias("rentals"))
    )


# --------------------------------------------------------------------------
# Films per category
# --------------------------------------------------------------------------


def films_per_category(film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Films per category id, most first; categories without films are absent."""
    counts = film_category_pairs(film_category).groupBy("category_id").agg(
        F.count("*").alias("movie_count")
    )
    return (
        counts.join(_category_names(category), "category_id")
        .select("category_id", "category_name", "movie_count")
        .orderBy(F.desc("movie_count"), "category_id")
    )


def films_per_category_by_name(film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Films per category name; a film in two same-named categories counts once."""
    named = film_category_pairs(film_category).join(_category_names(category), "category_id")
    return (
        named.groupBy("category_name")
        .agg(F.count_distinct("film_id").alias("movie_count"))
        .orderBy(F.desc("movie_count"), "category_name")
    )


FILMS_PER_CATEGORY_SQL = """
SELECT fc.category_id, c.name AS category_name, COUNT(DISTINCT fc.film_id) AS movie_count
FROM film_category fc JOIN category c ON c.category_id = fc.category_id
GROUP BY fc.category_id, c.name
"""

FILMS_PER_CATEGORY_BY_NAME_SQL = """
SELECT c.name AS category_name, COUNT(DISTINCT fc.film_id) AS movie_count
FROM film_category fc JOIN category c ON c.category_id = fc.category_id
GROUP BY c.name
"""


# --------------------------------------------------------------------------
# Actors
# --------------------------------------------------------------------------


def top_actors_by_rentals(
    rental: DataFrame, inventory: DataFrame, film_actor: DataFrame, actor: DataFrame, k: int = 10
) -> DataFrame:
    """The ``k`` actors whose films were rented most, ties broken by lower ``actor_id``.

    Rentals are counted per film first (one row per film), then fanned out to
    the film's actors and summed; a rental maps to exactly one film, so the
    sum equals the distinct rental count per actor.
    """
    per_actor = (
        rentals_per_film(rental, inventory)
        .join(film_actor_pairs(film_actor), "film_id")
        .groupBy("actor_id")
        .agg(F.sum("rentals").alias("rental_count"))
    )
    named = per_actor.join(actor.select("actor_id", "first_name", "last_name"), "actor_id")
    return top_k(
        named.select("actor_id", "first_name", "last_name", "rental_count"),
        k,
        [F.desc("rental_count"), "actor_id"],
    )


TOP_ACTORS_BY_RENTALS_SQL = """
WITH r AS (SELECT DISTINCT rental_id, inventory_id FROM rental),
fa AS (SELECT DISTINCT actor_id, film_id FROM film_actor),
per_actor AS (
  SELECT fa.actor_id, COUNT(DISTINCT r.rental_id) AS rental_count
  FROM r JOIN inventory i ON i.inventory_id = r.inventory_id
  JOIN fa ON fa.film_id = i.film_id
  GROUP BY fa.actor_id)
SELECT a.actor_id, a.first_name, a.last_name, p.rental_count
FROM per_actor p JOIN actor a ON a.actor_id = p.actor_id
ORDER BY p.rental_count DESC, a.actor_id
LIMIT 10
"""


def top_actors_in_category(
    category: DataFrame,
    film_category: DataFrame,
    film_actor: DataFrame,
    actor: DataFrame,
    category_name: str = "Children",
    n: int = 3,
) -> DataFrame:
    """Actors at the ``n`` highest film counts within one category name, all ties kept.

    The category's films are found with a semi join against the matching
    category ids (no round trip through the driver), and the top counts are
    kept with a bounded dense top-n.
    """
    ids = category.where(F.col("name") == category_name).select("category_id")
    films = film_category_pairs(film_category).join(ids, "category_id", "left_semi").select("film_id").distinct()
    counts = (
        film_actor_pairs(film_actor)
        .join(films, "film_id", "left_semi")
        .groupBy("actor_id")
        .agg(F.count("*").alias("film_count"))
    )
    named = counts.join(actor.select("actor_id", "first_name", "last_name"), "actor_id")
    return dense_top_n(named, "film_count", n).select("actor_id", "first_name", "last_name", "film_count")


TOP_ACTORS_IN_CATEGORY_SQL = """
WITH films AS (
  SELECT DISTINCT fc.film_id FROM film_category fc
  JOIN category c ON c.category_id = fc.category_id WHERE c.name = 'Children'),
counts AS (
  SELECT fa.actor_id, COUNT(DISTINCT fa.film_id) AS film_count
  FROM film_actor fa JOIN films f ON f.film_id = fa.film_id GROUP BY fa.actor_id),
named AS (
  SELECT a.actor_id, a.first_name, a.last_name, c.film_count
  FROM counts c JOIN actor a ON a.actor_id = c.actor_id),
ranked AS (SELECT *, DENSE_RANK() OVER (ORDER BY film_count DESC) AS dr FROM named)
SELECT actor_id, first_name, last_name, film_count FROM ranked WHERE dr <= 3
"""


# --------------------------------------------------------------------------
# Revenue
# --------------------------------------------------------------------------


def category_revenue(
    payment: DataFrame, rental: DataFrame, inventory: DataFrame, film_category: DataFrame
) -> DataFrame:
    """Exact revenue and payments per category id (a film's revenue credits each of its categories)."""
    return (
        revenue_per_film(payment, rental, inventory)
        .join(film_category_pairs(film_category), "film_id")
        .groupBy("category_id")
        .agg(F.sum("revenue").alias("total_revenue"), F.sum("payments").alias("payments"))
    )


def top_revenue_category(
    payment: DataFrame,
    rental: DataFrame,
    inventory: DataFrame,
    film_category: DataFrame,
    category: DataFrame,
    k: int = 1,
) -> DataFrame:
    """The ``k`` categories that took the most money, ties broken by lower ``category_id``."""
    totals = category_revenue(payment, rental, inventory, film_category)
    named = totals.join(_category_names(category), "category_id").select(
        "category_id", "category_name", F.col("total_revenue").cast("decimal(17,2)").alias("total_revenue")
    )
    return top_k(named, k, [F.desc("total_revenue"), "category_id"])


def top_revenue_category_by_name(
    payment: DataFrame,
    rental: DataFrame,
    inventory: DataFrame,
    film_category: DataFrame,
    category: DataFrame,
    k: int = 1,
) -> DataFrame:
    """The ``k`` category names that took the most money; a payment counts once per name."""
    film_names = (
        film_category_pairs(film_category)
        .join(_category_names(category), "category_id")
        .select("film_id", "category_name")
        .distinct()
    )
    totals = (
        revenue_per_film(payment, rental, inventory)
        .join(film_names, "film_id")
        .groupBy("category_name")
        .agg(F.sum("revenue").cast("decimal(17,2)").alias("total_revenue"))
    )
    return top_k(totals, k, [F.desc("total_revenue"), "category_name"])


_PAID_FILMS_SQL = """
WITH p AS (SELECT DISTINCT payment_id, rental_id, amount FROM payment WHERE rental_id IS NOT NULL),
r AS (SELECT DISTINCT rental_id, inventory_id FROM rental),
paid AS (
  SELECT p.payment_id, p.amount, i.film_id
  FROM p JOIN r ON r.rental_id = p.rental_id JOIN inventory i ON i.inventory_id = r.inventory_id),
fc AS (SELECT DISTINCT film_id, category_id FROM film_category)
"""

TOP_REVENUE_CATEGORY_SQL = (
    _PAID_FILMS_SQL
    + """
SELECT fc.category_id, c.name AS category_name, SUM(paid.amount) AS total_revenue
FROM paid JOIN fc ON fc.film_id = paid.film_id JOIN category c ON c.category_id = fc.category_id
GROUP BY fc.category_id, c.name
ORDER BY total_revenue DESC, fc.category_id
LIMIT 1
"""
)

TOP_REVENUE_CATEGORY_BY_NAME_SQL = (
    _PAID_FILMS_SQL
    + """,
named AS (SELECT DISTINCT paid.payment_id, paid.amount, c.name
  FROM paid JOIN fc ON fc.film_id = paid.film_id JOIN category c ON c.category_id = fc.category_id)
SELECT name AS category_name, SUM(amount) AS total_revenue
FROM named GROUP BY name ORDER BY total_revenue DESC, category_name LIMIT 1
"""
)


def category_monthly_revenue(
    payment: DataFrame,
    rental: DataFrame,
    inventory: DataFrame,
    film_category: DataFrame,
    category: DataFrame,
) -> DataFrame:
    """Distinct payments and exact revenue per (category, calendar month of payment).

    Payments are summed per (rental, month) before walking the rental, copy
    and film joins, so each join carries one row per key and month.
    """
    month = F.trunc(parse_timestamp("payment_date").cast("date"), "month")
    per_film = (
        payments_per_copy(payment.select("payment_id", "rental_id", "amount", "payment_date"), rental, month=month)
        .where(F.col("month").isNotNull())
        .join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id", "month")
        .agg(F.sum("revenue").alias("revenue"), F.sum("payments").alias("payments"))
    )
    per_cat = (
        per_film.join(film_category_pairs(film_category), "film_id")
        .groupBy("category_id", "month")
        .agg(F.sum("revenue").alias("revenue"), F.sum("payments").alias("payments"))
    )
    return per_cat.join(_category_names(category), "category_id").select(
        "category_id",
        "month",
        "category_name",
        F.col("payments").cast("bigint").alias("payments"),
        F.col("revenue").cast("decimal(17,2)").alias("revenue"),
    )


CATEGORY_MONTHLY_REVENUE_SQL = """
WITH p AS (SELECT DISTINCT payment_id, rental_id, amount, payment_date FROM payment WHERE rental_id IS NOT NULL),
pt AS (SELECT *, CASE WHEN regexp_full_match(payment_date, '\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?')
            THEN try_cast(replace(payment_date, 'T', ' ') AS TIMESTAMP) END AS paid_at FROM p),
r AS (SELECT DISTINCT rental_id, inventory_id FROM rental),
fc AS (SELECT DISTINCT film_id, category_id FROM film_category)
SELECT fc.category_id, CAST(date_trunc('month', pt.paid_at) AS DATE) AS month, c.name AS category_name,
       COUNT(DISTINCT pt.payment_id) AS payments, SUM(pt.amount) AS revenue
FROM pt JOIN r ON r.rental_id = pt.rental_id JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN fc ON fc.film_id = i.film_id JOIN category c ON c.category_id = fc.category_id
WHERE pt.paid_at IS NOT NULL
GROUP BY 1, 2, 3
"""


# --------------------------------------------------------------------------
# Inventory
# --------------------------------------------------------------------------


def films_not_in_inventory(film: DataFrame, inventory: DataFrame) -> DataFrame:
    """Films with no copy in any store; films sharing a title stay separate rows."""
    return film.select("film_id", "title").join(inventory.select("film_id"), "film_id", "left_anti")


FILMS_NOT_IN_INVENTORY_SQL = """
SELECT f.film_id, f.title FROM film f
WHERE NOT EXISTS (SELECT 1 FROM inventory i WHERE i.film_id = f.film_id)
"""


# --------------------------------------------------------------------------
# Customers and cities
# --------------------------------------------------------------------------


def _activity_aggs():
    return [
        F.count_if(F.col("active") == 1).alias("active_customers"),
        F.count_if(F.col("active") == 0).alias("inactive_customers"),
    ]


def city_customer_activity(renter: DataFrame) -> DataFrame:
    """Active (1) and inactive (0) renters per city id, most inactive first; other values count as neither."""
    return (
        renter.groupBy("city_id")
        .agg(F.min("city").alias("city"), *_activity_aggs())
        .orderBy(F.desc("inactive_customers"), "city_id")
    )


def city_customer_activity_by_name(renter: DataFrame) -> DataFrame:
    """Active and inactive renters per city name, merging cities that share a name."""
    return renter.groupBy("city").agg(*_activity_aggs()).orderBy(F.desc("inactive_customers"), "city")


CITY_CUSTOMER_ACTIVITY_SQL = """
SELECT city_id, min(city) AS city,
       count(*) FILTER (WHERE active = 1) AS active_customers,
       count(*) FILTER (WHERE active = 0) AS inactive_customers
FROM renter GROUP BY city_id
"""

CITY_CUSTOMER_ACTIVITY_BY_NAME_SQL = """
SELECT city,
       count(*) FILTER (WHERE active = 1) AS active_customers,
       count(*) FILTER (WHERE active = 0) AS inactive_customers
FROM renter GROUP BY city
"""


def renter_activity_summary(renter: DataFrame, rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Per renter: distinct rentals and payments, exact money paid, first and last rental time."""
    rentals = (
        unique_rentals(rental.select("rental_id", "customer_id", "rental_date"))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("rentals"),
            F.min("rental_date").alias("first_rental"),
            F.max("rental_date").alias("last_rental"),
        )
    )
    pays = (
        unique_payments(payment.select("payment_id", "customer_id", "amount"))
        .groupBy("customer_id")
        .agg(F.count("*").alias("payments"), F.sum("amount").alias("total_paid"))
    )
    return (
        renter.select("customer_id")
        .join(rentals, "customer_id", "left")
        .join(pays, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
            F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
            F.col("total_paid").cast("decimal(17,2)").alias("total_paid"),
            "first_rental",
            "last_rental",
        )
    )


RENTER_ACTIVITY_SUMMARY_SQL = """
WITH r AS (SELECT customer_id, COUNT(DISTINCT rental_id) AS rentals,
                  MIN(rental_date) AS first_rental, MAX(rental_date) AS last_rental
           FROM rental GROUP BY customer_id),
p AS (SELECT customer_id, COUNT(*) AS payments, SUM(amount) AS total_paid
      FROM (SELECT DISTINCT payment_id, customer_id, amount FROM payment) GROUP BY customer_id)
SELECT c.customer_id, COALESCE(r.rentals, 0) AS rentals, COALESCE(p.payments, 0) AS payments,
       p.total_paid, r.first_rental, r.last_rental
FROM renter c LEFT JOIN r ON r.customer_id = c.customer_id LEFT JOIN p ON p.customer_id = c.customer_id
"""


# --------------------------------------------------------------------------
# Rental hours
# --------------------------------------------------------------------------


def rental_hours(rental: DataFrame) -> DataFrame:
    """Length of each rental in fractional hours; NULL while the copy is out."""
    return unique_rentals(rental.select("rental_id", "rental_date", "return_date")).select(
        "rental_id", elapsed_hours("rental_date", "return_date").alias("rental_hours")
    )


RENTAL_HOURS_SQL = """
SELECT DISTINCT rental_id,
  (epoch_us(return_date) - epoch_us(rental_date)) / 3600000000.0 AS rental_hours
FROM rental
"""


def _store_hours(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    hours = unique_rentals(rental.select("rental_id", "inventory_id", "rental_date", "return_date")).select(
        "inventory_id", elapsed_hours("rental_date", "return_date").alias("hours")
    )
    return hours.where(F.col("hours").isNotNull()).join(
        inventory.select("inventory_id", "store_id"), "inventory_id"
    )


def rental_hours_percentiles(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of rental hours per store (linear interpolation).

    Hours are continuous, so nearly every value is distinct; the exact
    percentiles come from a range-partitioned sort that spreads each store
    over many tasks (:func:`spindle.operators.quantiles.exact_percentiles`).
    :func:`approx_rental_hours_quantiles` answers the same question from
    bounded sketches.
    """
    return exact_percentiles(_store_hours(rental, inventory), ["store_id"], "hours", [0.5, 0.9], ["p50", "p90"])


def approx_rental_hours_quantiles(
    rental: DataFrame, inventory: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 90th percentile of rental hours per store, with exact counts.

    ``percentile_approx`` keeps a bounded sketch per store and merges
    sketches across partitions; its rank error is at most ``n / accuracy``.
    """
    return _store_hours(rental, inventory).groupBy("store_id").agg(
        F.count("*").alias("n"),
        F.percentile_approx("hours", 0.5, accuracy).cast("double").alias("p50"),
        F.percentile_approx("hours", 0.9, accuracy).cast("double").alias("p90"),
    )


RENTAL_HOURS_PERCENTILES_SQL = """
WITH r AS (SELECT DISTINCT rental_id, inventory_id,
             (epoch_us(return_date) - epoch_us(rental_date)) / 3600000000.0 AS hours FROM rental)
SELECT i.store_id, COUNT(*) AS n,
       quantile_cont(r.hours, 0.5) AS p50, quantile_cont(r.hours, 0.9) AS p90
FROM r JOIN inventory i ON i.inventory_id = r.inventory_id
WHERE r.hours IS NOT NULL GROUP BY i.store_id
"""


def _segment_labels(city_col: str = "city"):
    """Array of the segment labels a city belongs to (possibly empty)."""
    city = F.col(city_col)
    labels = []
    for label, kind, pattern in CITY_SEGMENTS:
        cond = city.startswith(pattern) if kind == "prefix" else city.contains(pattern)
        labels.append(F.when(cond, F.lit(label)))
    return F.filter(F.array(*labels), lambda x: x.isNotNull())


def _returned_rentals(rental: DataFrame) -> DataFrame:
    """Microseconds of returned rentals summed per (customer, copy).

    Summing before the renter and copy joins leaves one row per pair, so a
    customer with a large share of all rentals brings at most one row per
    copy they rented into the joins.
    """
    # Copies of a rental row share customer and copy, so one shuffle by the
    # pair serves both the per-rental de-duplication and the per-pair sum; a
    # (customer, copy) pair holds only a few rentals, so no task grows hot.
    returned = rental.where(F.col("return_date").isNotNull()).select(
        "rental_id",
        "inventory_id",
        "customer_id",
        micros_between("rental_date", "return_date").cast("decimal(38,0)").alias("micros"),
    )
    once = (
        returned.repartition("customer_id", "inventory_id")
        .groupBy("customer_id", "inventory_id", "rental_id")
        .agg(F.first("micros").alias("micros"))
    )
    return once.groupBy("customer_id", "inventory_id").agg(F.sum("micros").alias("micros"))


def _film_category_names(film_category: DataFrame, category: DataFrame) -> DataFrame:
    return film_category_pairs(film_category).join(_category_names(category), "category_id").select(
        "film_id", "category_name", "category_id"
    )


def top_category_by_hours(
    rental: DataFrame,
    inventory: DataFrame,
    film_category: DataFrame,
    category: DataFrame,
    renter: DataFrame,
) -> DataFrame:
    """Per city segment, the category name with the most rental hours over all the segment's cities.

    Renters are tagged with their segments once; returned rentals are summed
    per (segment, copy), then per (segment, film) before reaching categories,
    so the hours are aggregated once for both segments.
    """
    segs = renter.select("customer_id", F.explode(_segment_labels()).alias("city_filter_type"))
    per_copy = (
        _returned_rentals(rental)
        .join(segs, "customer_id")
        .groupBy("city_filter_type", "inventory_id")
        .agg(F.sum("micros").alias("micros"))
    )
    per_film = (
        per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("city_filter_type", "film_id")
        .agg(F.sum("micros").alias("micros"))
    )
    per_cat = (
        per_film.join(_film_category_names(film_category, category), "film_id")
        .groupBy("city_filter_type", "category_name")
        .agg(F.sum("micros").alias("micros"))
        .select(
            "city_filter_type",
            "category_name",
            (F.col("micros").cast("double") / MICROS_PER_HOUR).alias("total_hours"),
            "micros",
        )
    )
    best = top_per_group(per_cat, ["city_filter_type"], [F.desc("micros"), "category_name"])
    return best.select("city_filter_type", "category_name", "total_hours")


def top_city_category_by_hours(
    rental: DataFrame,
    inventory: DataFrame,
    film_category: DataFrame,
    category: DataFrame,
    renter: DataFrame,
) -> DataFrame:
    """Per city segment, the single (category name, city name) pair with the most rental hours."""
    cities = renter.select("customer_id", "city").where(F.size(_segment_labels()) > 0)
    per_copy = (
        _returned_rentals(rental)
        .join(cities, "customer_id")
        .groupBy("city", "inventory_id")
        .agg(F.sum("micros").alias("micros"))
    )
    per_film = (
        per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("city", "film_id")
        .agg(F.sum("micros").alias("micros"))
    )
    per_pair = (
        per_film.join(_film_category_names(film_category, category), "film_id")
        .groupBy("category_name", "city")
        .agg(F.sum("micros").alias("micros"))
        .select("*", F.explode(_segment_labels()).alias("city_filter_type"))
    )
    best = top_per_group(per_pair, ["city_filter_type"], [F.desc("micros"), "category_name", "city"])
    return best.select(
        "category_name",
        "city_filter_type",
        (F.col("micros").cast("double") / MICROS_PER_HOUR).alias("total_rental_hours"),
    )


_HOURS_SQL = """
WITH r AS (SELECT DISTINCT rental_id, inventory_id, customer_id,
             epoch_us(return_date) - epoch_us(rental_date) AS micros
           FROM rental WHERE return_date IS NOT NULL),
fc AS (SELECT DISTINCT film_id, category_id FROM film_category),
tagged AS (
  SELECT c.name AS category_name, cu.city, r.micros
  FROM r JOIN inventory i ON i.inventory_id = r.inventory_id
  JOIN fc ON fc.film_id = i.film_id JOIN category c ON c.category_id = fc.category_id
  JOIN renter cu ON cu.customer_id = r.customer_id),
seg AS (
  SELECT 'City starts with "A"' AS city_filter_type, * FROM tagged WHERE starts_with(city, 'A')
  UNION ALL
  SELECT 'City contains "-"', * FROM tagged WHERE contains(city, '-'))
"""

TOP_CATEGORY_BY_HOURS_SQL = (
    _HOURS_SQL
    + """,
sums AS (SELECT city_filter_type, category_name, SUM(micros) AS micros FROM seg GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY city_filter_type ORDER BY micros DESC, category_name) AS rn FROM sums)
SELECT city_filter_type, category_name, CAST(micros AS DOUBLE) / 3600000000.0 AS total_hours
FROM ranked WHERE rn = 1
"""
)

TOP_CITY_CATEGORY_BY_HOURS_SQL = (
    _HOURS_SQL
    + """,
sums AS (SELECT city_filter_type, category_name, city, SUM(micros) AS micros FROM seg GROUP BY 1, 2, 3),
ranked AS (SELECT *, row_number() OVER (PARTITION BY city_filter_type ORDER BY micros DESC, category_name, city) AS rn FROM sums)
SELECT category_name, city_filter_type, CAST(micros AS DOUBLE) / 3600000000.0 AS total_rental_hours
FROM ranked WHERE rn = 1
"""
)
