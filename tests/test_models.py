"""Model queries: held-out accuracy, cluster quality and recommendation rules."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spindle.plans import models
from spindle.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, f"{data_root}/sf0.01")


def test_classifier_beats_majority_class(tables):
    scored = models.census_salary_classifier(tables.census)
    stats = scored.agg(
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("acc"),
        F.avg("label").alias("high_share"),
        F.count("*").alias("n"),
    ).first()
    majority = max(stats.high_share, 1 - stats.high_share)
    assert stats.n > 500
    assert stats.acc > majority + 0.02


def test_split_is_stable_and_disjoint(spark):
    df = spark.range(2000).withColumn("v", F.col("id") % 7)
    a = models.hash_split(df).where("is_test").select("id")
    b = models.hash_split(df.repartition(5)).where("is_test").select("id")
    assert sorted(r.id for r in a.collect()) == sorted(r.id for r in b.collect())
    assert 300 < a.count() < 500


def test_segments_improve_on_one_cluster(tables):
    seg = models.census_segments(tables.census, k=4)
    rows = seg.agg(
        F.min("segment").alias("lo"), F.max("segment").alias("hi"), F.sum(F.col("distance_to_centre") ** 2).alias("wss")
    ).first()
    assert rows.lo >= 0 and rows.hi <= 3
    n = tables.census.count()
    # Features are standardised, so one cluster around the mean costs about n per feature.
    assert rows.wss < 0.8 * n * len(models.SEGMENT_FEATURES)
    assert seg.count() == n


def test_recommendations_are_unseen_ranked_and_bounded(tables):
    recs = models.film_recommendations(tables.rental, tables.inventory, tables.film, k=5)
    seen = (
        tables.rental.join(tables.inventory, "inventory_id").select("customer_id", "film_id").distinct()
    )
    assert recs.join(seen, ["customer_id", "film_id"]).count() == 0
    per = recs.groupBy("customer_id").agg(F.count("*").alias("n"), F.max("rank").alias("r")).collect()
    assert per and all(p.n == p.r and p.n <= 5 for p in per)
    assert recs.join(tables.film, "film_id", "left_anti").count() == 0


def test_recommendations_find_more_held_out_films_than_popularity(spark):
    # Made-up renters of five tastes with 30 films each, and ids beyond 32 bits; four films of each renter are held out.
    pick, base = random.Random(5), 1 << 40
    rented = {base + c: [base + f for f in pick.sample(range(c % 5 * 30, c % 5 * 30 + 30), 14)] for c in range(300)}
    rows = [(n, c, f) for n, (c, f) in enumerate((c, f) for c, films in rented.items() for f in films[4:])]
    rental = spark.createDataFrame(rows, "rental_id long, customer_id long, inventory_id long")
    film = spark.range(base, base + 150).withColumnRenamed("id", "film_id")
    found = models.film_recommendations(rental, film.withColumn("inventory_id", F.col("film_id")), film).collect()
    assert Counter(r.customer_id for r in found) == dict.fromkeys(rented, 5)
    hits = sum(r.film_id in rented[r.customer_id][:4] for r in found)

    popular = [f for f, _ in Counter(f for _, _, f in rows).most_common()]
    by_popularity = 0
    for films in rented.values():
        by_popularity += sum(f in films[:4] for f in [f for f in popular if f not in films[4:]][:5])
    assert hits > 3 * by_popularity


def test_no_rentals_give_no_recommendations(tables):
    assert models.film_recommendations(tables.rental.limit(0), tables.inventory, tables.film).count() == 0


def test_who_rented_all_films_gets_none(spark):
    # Made-up: customer 1 rented all eight films, customer 2 only one.
    rental = spark.createDataFrame([(i, 1, i) for i in range(8)] + [(9, 2, 3)], "rental_id long, customer_id long, inventory_id long")
    film = spark.range(8).withColumnRenamed("id", "film_id")
    found = models.film_recommendations(rental, film.withColumn("inventory_id", F.col("film_id")), film).collect()
    assert Counter(r.customer_id for r in found) == {2: 5}
