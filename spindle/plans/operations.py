"""Store operations: overdue and double-booked rentals, revenue mix and subtotals, cohorts, lifetime value, daily copy utilization.

Same counting rules as the other store reports: rentals once per
``rental_id``, payments once per ``payment_id``, bridge pairs once, a film
in two categories credited in full to each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spindle.functions.dates import as_timestamp_literal, elapsed_hours, parse_timestamp
from spindle.operators.relational import aligned_ratio, labelled_union
from spindle.plans.rentals import film_category_pairs, payments_per_copy, unique_payments, unique_rentals

# Moment at which still-open rentals are judged: the end of the data's range.
OPEN_RENTALS_AS_OF = dt.datetime(2026, 1, 1)


def overdue_rentals(
    rental: DataFrame, inventory: DataFrame, film: DataFrame, as_of: dt.datetime | str = OPEN_RENTALS_AS_OF
) -> DataFrame:
    """Rentals kept longer than their film's rental duration.

    A rental is due ``rental_duration`` days after ``rental_date``; it is
    overdue when its return (or ``as_of`` while still out) comes later.
    Rentals whose copy or film is unknown drop out. Returns ``rental_id,
    store_id, film_id, due_at, overdue_hours, still_out``.
    """
    end_of_day = as_timestamp_literal(as_of)
    rentals = unique_rentals(rental.select("rental_id", "inventory_id", "rental_date", "return_date"))
    films = film.select("film_id", "rental_duration")
    joined = rentals.join(inventory.select("inventory_id", "store_id", "film_id"), "inventory_id").join(
        films, "film_id"
    )
    due = F.timestamp_add("DAY", F.col("rental_duration"), F.col("rental_date"))
    ended = F.coalesce(F.col("return_date"), end_of_day)
    return (
        joined.select(
            "rental_id",
            "store_id",
            "film_id",
            due.alias("due_at"),
            elapsed_hours(due, ended).alias("overdue_hours"),
            F.col("return_date").isNull().alias("still_out"),
        )
        .where(F.col("overdue_hours") > 0)
    )


OVERDUE_RENTALS_SQL = """
WITH r AS (SELECT DISTINCT rental_id, inventory_id, rental_date, return_date FROM rental),
j AS (SELECT r.rental_id, i.store_id, i.film_id, r.rental_date + f.rental_duration * INTERVAL 1 DAY AS due_at,
             coalesce(r.return_date, TIMESTAMP '2026-01-01 00:00:00') AS ended, r.return_date IS NULL AS still_out
      FROM r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id)
SELECT rental_id, store_id, film_id, due_at, (epoch_us(ended) - epoch_us(due_at)) / 3600000000.0 AS overdue_hours,
       still_out
FROM j WHERE epoch_us(ended) > epoch_us(due_at)
"""


def store_category_revenue_share(
    payment: DataFrame, rental: DataFrame, inventory: DataFrame, film_category: DataFrame, category: DataFrame
) -> DataFrame:
    """Per store and category: exact revenue and its share of the store's revenue.

    A store's revenue counts each payment once (through rental and copy);
    a film in two categories credits both, so shares of a store can add up
    to more than 1.
    """
    per_copy = payments_per_copy(payment.select("payment_id", "rental_id", "amount"), rental).join(
        inventory.select("inventory_id", "store_id", "film_id"), "inventory_id"
    )
    per_film = per_copy.groupBy("store_id", "film_id").agg(F.sum("revenue").alias("revenue"))
    store_totals = per_film.groupBy("store_id").agg(F.sum("revenue").alias("store_revenue"))
    per_cat = (
        per_film.join(film_category_pairs(film_category), "film_id")
        .groupBy("store_id", "category_id")
        .agg(F.sum("revenue").alias("revenue"))
    )
    names = category.select("category_id", F.col("name").alias("category_name"))
    return (
        per_cat.join(store_totals, "store_id")
        .join(names, "category_id")
        .select(
            "store_id",
            "category_id",
            "category_name",
            F.col("revenue").cast("decimal(17,2)").alias("revenue"),
            F.try_divide(F.col("revenue").cast("double"), F.col("store_revenue").cast("double")).alias("share"),
        )
    )


STORE_CATEGORY_REVENUE_SHARE_SQL = """
WITH p AS (SELECT DISTINCT payment_id, rental_id, amount FROM payment WHERE rental_id IS NOT NULL),
r AS (SELECT DISTINCT rental_id, inventory_id FROM rental),
paid AS (SELECT p.payment_id, p.amount, i.store_id, i.film_id
         FROM p JOIN r ON r.rental_id = p.rental_id JOIN inventory i ON i.inventory_id = r.inventory_id),
fc AS (SELECT DISTINCT film_id, category_id FROM film_category),
st AS (SELECT store_id, sum(amount) AS total FROM paid GROUP BY store_id),
sc AS (SELECT paid.store_id, fc.category_id, sum(paid.amount) AS revenue
       FROM paid JOIN fc ON fc.film_id = paid.film_id GROUP BY 1, 2)
SELECT sc.store_id, sc.category_id, c.name AS category_name, sc.revenue,
       CASE WHEN st.total <> 0 THEN CAST(sc.revenue AS DOUBLE) / CAST(st.total AS DOUBLE) END AS share
FROM sc JOIN st ON st.store_id = sc.store_id JOIN category c ON c.category_id = sc.category_id
"""


def renter_cohort_retention(rental: DataFrame) -> DataFrame:
    """Share of each monthly cohort of renters who rent again n months later.

    A renter's cohort is the month of their first rental. For every cohort
    and month offset with activity: renters active in that month, the
    cohort's size and their ratio. Renters are reduced to distinct
    (customer, month) pairs first, so a heavy renter adds at most one row per
    month.
    """
    months = (
        rental.select("customer_id", F.trunc(F.col("rental_date").cast("date"), "month").alias("month"))
        .distinct()
    )
    firsts = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = firsts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    active = (
        months.join(firsts, "customer_id")
        .select("cohort_month", F.months_between("month", "cohort_month").cast("bigint").alias("months_since"))
        .groupBy("cohort_month", "months_since")
        .agg(F.count("*").alias("active_customers"))
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


RENTER_COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', rental_date) AS DATE) AS month FROM rental),
f AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month),
a AS (SELECT f.cohort_month, datediff('month', f.cohort_month, m.month) AS months_since, count(*) AS active_customers
      FROM m JOIN f ON f.customer_id = m.customer_id GROUP BY 1, 2)
SELECT a.cohort_month, a.months_since, a.active_customers, s.cohort_size,
       a.active_customers / s.cohort_size AS retention
FROM a JOIN s ON s.cohort_month = a.cohort_month
"""


def store_daily_utilization(
    rental: DataFrame, inventory: DataFrame, as_of: dt.datetime | str = OPEN_RENTALS_AS_OF
) -> DataFrame:
    """Per store and calendar day: copies out on rent, copies held, and their ratio.

    A rental occupies its copy on every day from the rental date to the
    return date (or ``as_of`` while out), both included; a rental returned
    before it was rented occupies nothing, and copies missing from inventory
    drop out. Each copy's rentals are merged into spans that don't overlap;
    a span adds a copy to its store on its first day and takes it away after
    its last, and running sums of these changes give the copies out.
    """
    end = F.to_date(F.coalesce(F.col("return_date"), as_timestamp_literal(as_of)))
    start = F.to_date(F.col("rental_date"))
    rentals = unique_rentals(rental.select("rental_id", "inventory_id", "rental_date", "return_date"))
    # One row per copy and first day, so even a copy with very many rentals has few.
    spans = (
        rentals.select("inventory_id", start.alias("_from"), end.alias("_to"))
        .where(F.col("_to") >= F.col("_from"))
        .groupBy("inventory_id", "_from")
        .agg(F.max("_to").alias("_to"))
    )
    earlier = Window.partitionBy("inventory_id").orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest("_from", F.date_add(F.max("_to").over(earlier), 1))
    spans = spans.withColumn("_from", fresh).where(F.col("_to") >= F.col("_from"))
    change = F.explode(F.array(
        F.struct(F.col("_from").alias("day"), F.lit(1).alias("change")),
        F.struct(F.date_add("_to", 1).alias("day"), F.lit(-1).alias("change")),
    ))
    stores = inventory.select("inventory_id", "store_id").distinct()
    changes = spans.join(stores, "inventory_id").select("store_id", change.alias("_c")).groupBy("store_id", "_c.day").agg(F.sum("_c.change").alias("change"))
    by_day = Window.partitionBy("store_id").orderBy("day")
    levels = changes.select("store_id", "day", F.sum("change").over(by_day).alias("copies_out"), F.lead("day").over(by_day).alias("_next"))
    steady = F.explode(F.sequence("day", F.date_sub("_next", 1)))
    out = levels.where("copies_out > 0").select("store_id", steady.alias("day"), "copies_out")
    held = inventory.groupBy("store_id").agg(F.count("*").alias("copies"))
    return out.join(held, "store_id").select(
        "store_id", "day", "copies_out", "copies", (F.col("copies_out") / F.col("copies")).alias("utilization")
    )


STORE_DAILY_UTILIZATION_SQL = """
WITH r AS (SELECT DISTINCT rental_id, inventory_id, rental_date, return_date FROM rental),
s AS (SELECT i.store_id, r.inventory_id, CAST(r.rental_date AS DATE) AS d0,
             CAST(coalesce(r.return_date, TIMESTAMP '2026-01-01 00:00:00') AS DATE) AS d1
      FROM r JOIN inventory i ON i.inventory_id = r.inventory_id),
d AS (SELECT store_id, inventory_id, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day
      FROM s WHERE d1 >= d0),
o AS (SELECT store_id, day, count(DISTINCT inventory_id) AS copies_out FROM d GROUP BY 1, 2),
h AS (SELECT store_id, count(*) AS copies FROM inventory GROUP BY store_id)
SELECT o.store_id, o.day, o.copies_out, h.copies, o.copies_out / h.copies AS utilization
FROM o JOIN h ON h.store_id = o.store_id
"""


def renter_lifetime_value(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Each renter's payments by month since the month of their first rental.

    Payments count once per ``payment_id``, by their own ``customer_id`` and
    the calendar month of ``payment_date`` (unparseable dates drop out);
    ``months_since`` is negative for payments before the first rental.
    Payments are summed per (customer, month) before meeting the
    one-row-per-customer table of first rental months, so a heavy customer
    adds one row per month to the join.
    """
    firsts = rental.groupBy("customer_id").agg(
        F.trunc(F.min("rental_date").cast("date"), "month").alias("first_month")
    )
    month = F.trunc(parse_timestamp("payment_date").cast("date"), "month")
    monthly = (
        unique_payments(payment.select("payment_id", "customer_id", "amount", "payment_date"))
        .select("customer_id", "amount", month.alias("month"))
        .where(F.col("month").isNotNull())
        .groupBy("customer_id", "month")
        .agg(F.count("*").alias("payments"), F.sum("amount").alias("revenue"))
    )
    return monthly.join(firsts, "customer_id").select(
        "customer_id",
        F.months_between("month", "first_month").cast("bigint").alias("months_since"),
        "payments",
        F.col("revenue").cast("decimal(17,2)").alias("revenue"),
    )


RENTER_LIFETIME_VALUE_SQL = r"""
WITH f AS (SELECT customer_id, CAST(date_trunc('month', min(rental_date)) AS DATE) AS first_month
           FROM rental GROUP BY customer_id),
p AS (SELECT DISTINCT payment_id, customer_id, amount, payment_date FROM payment),
m AS (SELECT customer_id, amount,
        CASE WHEN regexp_full_match(payment_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
             THEN CAST(date_trunc('month', try_cast(replace(payment_date, 'T', ' ') AS TIMESTAMP)) AS DATE) END AS month
      FROM p),
g AS (SELECT customer_id, month, count(*) AS payments, sum(amount) AS revenue FROM m
      WHERE month IS NOT NULL GROUP BY 1, 2)
SELECT g.customer_id, datediff('month', f.first_month, g.month) AS months_since, g.payments, g.revenue
FROM g JOIN f ON f.customer_id = g.customer_id
"""


def film_rental_growth(rental: DataFrame, inventory: DataFrame, base_year: int = 2024, year: int = 2025) -> DataFrame:
    """Each film's rentals in two years and their ratio, NULL when either year has none."""
    rentals = unique_rentals(rental.select("rental_id", "rental_date", "inventory_id"))
    per_copy = rentals.groupBy("inventory_id", F.year("rental_date").alias("year")).agg(F.count("*").alias("n"))
    per_film = per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id").groupBy("film_id", "year").agg(F.sum("n").alias("n"))
    one_year = lambda y, name: per_film.where(F.col("year") == y).select("film_id", F.col("n").alias(name))
    both = aligned_ratio(one_year(year, "year_rentals"), one_year(base_year, "base_rentals"), "film_id", "year_rentals", "base_rentals", "ratio")
    return both.select("film_id", F.coalesce("base_rentals", F.lit(0)).alias("base_rentals"), F.coalesce("year_rentals", F.lit(0)).alias("year_rentals"), "ratio")


FILM_RENTAL_GROWTH_SQL = """
WITH r AS (SELECT DISTINCT rental_id, inventory_id, year(rental_date) AS y FROM rental),
f AS (SELECT film_id, count(*) FILTER (WHERE y = 2024) AS base_rentals, count(*) FILTER (WHERE y = 2025) AS year_rentals
  FROM r JOIN inventory USING (inventory_id) WHERE y IN (2024, 2025) GROUP BY film_id)
SELECT film_id, base_rentals, year_rentals,
  CASE WHEN base_rentals > 0 AND year_rentals > 0 THEN year_rentals / base_rentals END AS ratio FROM f
"""


def store_leaderboards(
    payment: DataFrame, rental: DataFrame, inventory: DataFrame, film: DataFrame, renter: DataFrame, k: int = 10
) -> DataFrame:
    """The ``k`` films, renters and cities with the most revenue in each store, ranked separately.

    Payments shrink to one sum per copy and customer before the boards part, so
    the three rankings share one pass over payments and rentals.
    """
    copies = unique_rentals(rental.select("rental_id", "inventory_id"))
    paid = unique_payments(payment.select("payment_id", "rental_id", "customer_id", "amount"))
    sums = paid.groupBy("rental_id", "customer_id").agg(F.sum("amount").alias("revenue")).join(copies, "rental_id")
    sums = sums.groupBy("inventory_id", "customer_id").agg(F.sum("revenue").alias("revenue"))
    sums = sums.join(inventory.select("inventory_id", "store_id", "film_id"), "inventory_id")
    people = renter.select("customer_id", "city_id", F.concat_ws(" ", "first_name", "last_name").alias("name"))
    cities = renter.groupBy("city_id").agg(F.min("city").alias("name"))
    by_customer = sums.groupBy("store_id", "customer_id").agg(F.sum("revenue").alias("revenue")).join(people, "customer_id")
    boards = {
        "film": sums.join(film.select("film_id", F.col("title").alias("name")), "film_id").withColumnRenamed("film_id", "id"),
        "renter": by_customer.withColumnRenamed("customer_id", "id"),
        "city": by_customer.drop("name").join(cities, "city_id").withColumnRenamed("city_id", "id"),
    }
    totals = [(board, rows.groupBy("store_id", "id", "name").agg(F.sum("revenue").alias("revenue"))) for board, rows in boards.items()]
    order = Window.partitionBy("store_id", "board").orderBy(F.desc("revenue"), "id")
    placed = labelled_union(totals, "board").withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
    return placed.select("store_id", "board", F.col("place").cast("bigint").alias("place"), "id", "name", F.col("revenue").cast("decimal(17,2)").alias("revenue"))


STORE_LEADERBOARDS_SQL = """
WITH p AS (SELECT DISTINCT payment_id, rental_id, customer_id, amount FROM payment),
r AS (SELECT DISTINCT rental_id, inventory_id FROM rental),
s AS (SELECT i.store_id, i.film_id, p.customer_id, p.amount FROM p JOIN r USING (rental_id) JOIN inventory i USING (inventory_id)),
b AS (SELECT store_id, 'film' AS board, film_id AS id, title AS name, amount FROM s JOIN film USING (film_id)
  UNION ALL SELECT s.store_id, 'renter', s.customer_id, c.first_name || ' ' || c.last_name, amount FROM s JOIN renter c USING (customer_id)
  UNION ALL SELECT s.store_id, 'city', c.city_id, (SELECT min(city) FROM renter n WHERE n.city_id = c.city_id), amount FROM s JOIN renter c USING (customer_id)),
t AS (SELECT store_id, board, id, name, sum(amount) AS revenue FROM b GROUP BY ALL),
o AS (SELECT *, row_number() OVER (PARTITION BY store_id, board ORDER BY revenue DESC, id) AS place FROM t)
SELECT store_id, board, place, id, name, revenue FROM o WHERE place <= 10
"""


def double_booked_rentals(rental: DataFrame) -> DataFrame:
    """Rentals that began while earlier rentals of the same copy were still out, and how many were.

    Along a copy's history each rental adds one and each return takes one away; a return frees
    the copy for a rental at that very moment. Histories are summed up month by month, so
    a copy number that much of the store shares by mistake is spread over many tasks.
    """
    once = unique_rentals(rental.select("rental_id", "inventory_id", "rental_date", "return_date"))
    back = F.greatest("return_date", "rental_date")  # a return before the rental counts as one at its start
    out = F.struct(F.col("rental_date").alias("at"), F.lit(True).alias("own"), F.lit(False).alias("returned"), F.lit(1).alias("step"))
    home = F.struct(back.alias("at"), (back == F.col("rental_date")).alias("own"), F.lit(True).alias("returned"), F.lit(-1).alias("step"))
    moves = once.select("rental_id", "inventory_id", F.explode(F.when(F.col("return_date").isNull(), F.array(out)).otherwise(F.array(out, home))).alias("m"))
    moves = moves.select("rental_id", "inventory_id", "m.*", F.trunc("m.at", "month").alias("month"))
    months = moves.groupBy("inventory_id", "month").agg(F.sum("step").alias("change"))
    before = Window.partitionBy("inventory_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = months.select("inventory_id", "month", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    order = Window.partitionBy("inventory_id", "month").orderBy("at", "own", "rental_id", "returned").rowsBetween(Window.unboundedPreceding, -1)
    rows = moves.withColumn("so_far", F.coalesce(F.sum("step").over(order), F.lit(0))).where("not returned").join(carried, ["inventory_id", "month"])
    out_already = (F.col("so_far") + F.col("carried")).alias("already_out")
    return rows.select("rental_id", "inventory_id", F.col("at").alias("rental_date"), out_already).where("already_out > 0")


DOUBLE_BOOKED_RENTALS_SQL = """
WITH r AS (SELECT DISTINCT rental_id, inventory_id, rental_date, return_date FROM rental)
SELECT r.rental_id, r.inventory_id, r.rental_date, count(*) AS already_out
FROM r JOIN r e ON e.inventory_id = r.inventory_id
  AND (e.rental_date < r.rental_date OR e.rental_date = r.rental_date AND e.rental_id < r.rental_id)
  AND (e.return_date IS NULL OR e.return_date > r.rental_date)
GROUP BY ALL
"""


def revenue_subtotals(payment: DataFrame, rental: DataFrame, inventory: DataFrame, film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Payments and revenue by store, category and month, with every subtotal; null stands for all.

    Payments are first summed up by store, film and month. A film in two categories counts in
    full in the rows of each, but once in rows over all categories, which come from the films.
    """
    month = F.trunc(parse_timestamp("payment_date").cast("date"), "month")
    per_copy = payments_per_copy(payment.select("payment_id", "rental_id", "amount", "payment_date"), rental, month=month).where("month is not null")
    sums = F.sum("payments").alias("payments"), F.sum("revenue").alias("revenue")
    films = per_copy.join(inventory.select("inventory_id", "store_id", "film_id"), "inventory_id").groupBy("store_id", "film_id", "month").agg(*sums)
    every = films.cube("store_id", "month").agg(*sums).withColumns({"category_id": F.lit(None).cast("bigint"), "category_name": F.lit(None).cast("string")})
    names = category.select("category_id", F.col("name").alias("category_name"))
    known = film_category_pairs(film_category).join(names.select("category_id"), "category_id", "left_semi")
    per_category = films.join(known, "film_id").groupBy("category_id", "store_id", "month").agg(*sums)
    kept = [["category_id", *rest] for rest in (["store_id", "month"], ["store_id"], ["month"], [])]
    split = per_category.groupingSets(kept, "category_id", "store_id", "month").agg(*sums).join(names, "category_id")
    columns = "store_id", "category_id", "month", "category_name", "payments", F.col("revenue").cast("decimal(17,2)").alias("revenue")
    return every.where("payments > 0").select(*columns).union(split.select(*columns))


REVENUE_SUBTOTALS_SQL = r"""
WITH p AS (SELECT DISTINCT payment_id, rental_id, amount, CAST(date_trunc('month',
    CASE WHEN regexp_full_match(payment_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
      THEN try_cast(replace(payment_date, 'T', ' ') AS TIMESTAMP) END) AS DATE) AS month FROM payment),
b AS (SELECT p.payment_id, p.amount, p.month, i.store_id, i.film_id FROM p
  JOIN (SELECT DISTINCT rental_id, inventory_id FROM rental) r ON r.rental_id = p.rental_id
  JOIN inventory i ON i.inventory_id = r.inventory_id WHERE p.month IS NOT NULL),
c AS (SELECT b.*, k.category_id, k.name FROM b JOIN (SELECT DISTINCT film_id, category_id FROM film_category) f ON f.film_id = b.film_id
  JOIN category k ON k.category_id = f.category_id)
SELECT store_id, NULL AS category_id, month, NULL AS category_name, count(*) AS payments, sum(amount) AS revenue
FROM b GROUP BY CUBE (store_id, month) HAVING count(*) > 0
UNION ALL
SELECT store_id, category_id, month, name, count(*), sum(amount)
FROM c GROUP BY GROUPING SETS ((category_id, name, store_id, month), (category_id, name, store_id), (category_id, name, month), (category_id, name))
HAVING count(*) > 0
"""
