"""Operator properties: block stitching, exact fallbacks and brute-force comparisons."""

import pytest
from pyspark.sql import functions as F

from oracle_check import assert_matches, duck
from spindle.operators import relational
from spindle.operators.matrices import containment_semi_join, pairwise_distance
from spindle.operators.sequences import run_length_encode
from spindle.plans import audience, numeric, rentals, series
from spindle.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def test_store_runs_do_not_depend_on_blocks(spark, base):
    t = Tables(spark, base)
    for unit in ("hour", "year"):
        assert_matches(series.renter_store_runs(t.rental, t.inventory, block=unit, long_history=20), series.RENTER_STORE_RUNS_SQL, base)


def test_payment_blocks_stitch(spark, base):
    t = Tables(spark, base)
    for size in (1, 3, 50):
        assert_matches(
            series.max_payment_after_zero(t.payment, block_size=size, long_history=20), series.MAX_PAYMENT_AFTER_ZERO_SQL, base
        )


def test_only_long_histories_are_cut(spark):
    df = spark.range(40).select(F.when(F.col("id") < 30, 1).otherwise(F.col("id")).alias("g"), "id")
    blocks = series.with_block(df, "g", F.floor(F.col("id") / 10) + 1, long_history=20).groupBy("g").agg(F.collect_set("_block").alias("b"))
    assert {r.g: sorted(r.b) for r in blocks.collect()} == {1: [1, 2, 3]} | {g: [0] for g in range(30, 40)}


def test_run_length_decodes_to_input(spark):
    rows = [(1, p, v) for p, v in enumerate([1, 1, 2, 1, None, None, 3])] + [(2, 0, None), (3, 0, 5), (3, 1, 5)]
    df = spark.createDataFrame(rows, "s bigint, pos bigint, v bigint")
    runs = run_length_encode(df, ["s"], ["pos"], F.floor(F.col("pos") / 2), "v").collect()
    decoded = {}
    for r in sorted(runs, key=lambda r: (r.s, r.run_no)):
        decoded.setdefault(r.s, []).extend([r.v] * r.run_length)
    assert decoded == {1: [1, 1, 2, 1, None, None, 3], 2: [None], 3: [5, 5]}
    assert sorted((r.s, r.run_no) for r in runs) == [(1, 1), (1, 2), (1, 3), (1, 4), (1, 5), (2, 1), (3, 1)]


def test_containment_follows_any_one_set(spark):
    left = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (3, 3), (3, 4), (3, 5)], "k bigint, e bigint")
    right = spark.createDataFrame([(10, 1), (10, 2), (11, 4), (11, 5), (12, 9)], "r bigint, e bigint")
    got = sorted(r.k for r in containment_semi_join(left, "k", right, "r", "e").collect())
    assert got == [1, 3]


def test_distance_rejects_unequal_lengths(spark):
    x = spark.createDataFrame([(1, [0.0, 0.0])], "id bigint, vec array<double>")
    y = spark.createDataFrame([(2, [3.0, 4.0]), (3, [1.0])], "id bigint, vec array<double>")
    with pytest.raises(Exception, match="differ in length"):
        pairwise_distance(x, y, "id", "id", "vec").collect()
    ok = pairwise_distance(x, y.where("id = 2"), "id", "id", "vec").collect()
    assert [(r.x_id, r.y_id, r.distance) for r in ok] == [(1, 2, 5.0)]


def _union_find(pairs):
    parent = {}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    by_film = {}
    for actor, film in pairs:
        parent.setdefault(actor, actor)
        by_film.setdefault(film, []).append(actor)
    for actors in by_film.values():
        for a in actors[1:]:
            ra, rb = find(actors[0]), find(a)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = {a: find(a) for a in parent}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return {a: (c, sizes[c]) for a, c in comp.items()}


def test_costar_components_match_union_find(spark, base):
    pairs = duck(base).execute("SELECT actor_id, film_id FROM film_actor").fetchall()
    want = _union_find(pairs)
    got = {
        r.actor_id: (r.component_id, r.component_size)
        for r in audience.actor_costar_components(Tables(spark, base).film_actor).collect()
    }
    assert got == want


def test_distinct_renters_within_five_percent(spark, base):
    exact = {f: n for f, n in duck(base).execute(audience.EXACT_RENTERS_PER_FILM_SQL).fetchall()}
    t = Tables(spark, base)
    got = {r.film_id: r.renters_estimate for r in audience.approx_distinct_renters_per_film(t.rental, t.inventory).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[f] - exact[f]) <= 0.05 * exact[f] for f in exact)


def test_relational_helpers_against_brute_force(spark):
    from spindle.operators.relational import (
        aligned_ratio,
        dense_top_n,
        filter_groups,
        labelled_union,
        multiset_equal,
        rows_at_max,
        top_k,
    )

    rows = [(1, "a", 5), (2, "a", 7), (3, "b", 7), (4, "b", 2), (5, "c", 1), (6, "c", None)]
    df = spark.createDataFrame(rows, "id bigint, g string, v bigint")
    assert [r.id for r in top_k(df, 2, [F.desc("v"), "id"]).collect()] == [2, 3]
    assert sorted(r.id for r in dense_top_n(df, "v", 2).collect()) == [1, 2, 3]
    assert sorted(r.id for r in rows_at_max(df, "v").collect()) == [2, 3]
    kept = filter_groups(df, ["g"], F.col("_m") > 4, F.max("v").alias("_m"))
    assert sorted(r.id for r in kept.collect()) == [1, 2, 3, 4]
    num = spark.createDataFrame([("x", 1), ("y", 4)], "k string, n bigint")
    den = spark.createDataFrame([("x", 2), ("z", 3), ("y", 0)], "k string, d bigint")
    ratios = {r.k: r.r for r in aligned_ratio(num, den, "k", "n", "d", "r").collect()}
    assert ratios == {"x": 0.5, "y": None, "z": None}
    both = labelled_union([("one", df.limit(1).select("id")), ("two", df.where("id = 6").select("id"))], "label")
    assert sorted((r.label, r.id) for r in both.collect()) == [("one", 1), ("two", 6)]
    shuffled = df.repartition(3).orderBy(F.rand(5))
    assert multiset_equal(df, shuffled).first().same
    assert not multiset_equal(df, df.union(df.limit(1))).first().same


def test_exact_percentiles_match_numpy_for_any_partitioning(spark):
    import numpy as np

    from spindle.operators.quantiles import exact_percentiles

    rng = np.random.default_rng(4)
    groups = {"hot": rng.exponential(5.0, 3000), "one": np.array([2.5]), "two": np.array([1.0, 4.0])}
    rows = [(g, float(v)) for g, vs in groups.items() for v in vs] + [("hot", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    for parts in (1, 7, 32):
        got = {r.g: (r.n, r.p50, r.p90) for r in exact_percentiles(df, ["g"], "v", [0.5, 0.9], ["p50", "p90"], parts).collect()}
        for g, vs in groups.items():
            n, p50, p90 = got[g]
            assert n == len(vs)
            assert p50 == pytest.approx(np.percentile(vs, 50), rel=1e-12)
            assert p90 == pytest.approx(np.percentile(vs, 90), rel=1e-12)


def test_approx_hour_quantiles_are_data_values_near_the_exact_rank(spark, base):
    from spindle.plans import rentals

    t = Tables(spark, base)
    values = duck(base).execute(
        """SELECT i.store_id, list((epoch_us(r.return_date) - epoch_us(r.rental_date)) / 3600000000.0)
           FROM (SELECT DISTINCT rental_id, inventory_id, rental_date, return_date FROM rental) r
           JOIN inventory i ON i.inventory_id = r.inventory_id
           WHERE r.return_date IS NOT NULL GROUP BY i.store_id"""
    ).fetchall()
    got = {r.store_id: r for r in rentals.approx_rental_hours_quantiles(t.rental, t.inventory).collect()}
    assert got.keys() == {s for s, _ in values}
    for store, vs in values:
        vs = sorted(vs)
        n = len(vs)
        row = got[store]
        assert row.n == n
        for p, q in ((0.5, row.p50), (0.9, row.p90)):
            ranks = [i for i, v in enumerate(vs) if abs(v - q) <= 1e-9 * max(1.0, abs(v))]
            assert ranks, f"{q} is not a value of store {store}"
            assert min(abs(i - p * (n - 1)) for i in ranks) <= 0.01 * n


def test_parameterized_sql_binds_values(spark, base):
    from spindle.plans import jobs
    from spindle.sources.tables import RENTAL_TABLES

    t = Tables(spark, base)
    tables = {name: getattr(t, name) for name in RENTAL_TABLES}
    got = jobs.parameterized_sql(
        spark, tables, jobs.STORE_REVENUE_BETWEEN_SQL, {"start_day": "2024-03-01", "end_day": "2024-09-01"}
    )
    literal = jobs.STORE_REVENUE_BETWEEN_SQL.replace(":start_day", "'2024-03-01'").replace(":end_day", "'2024-09-01'")
    assert_matches(got, literal, base)


def test_components_of_a_long_chain_settle_quickly(spark, monkeypatch):
    from spindle.operators.graph import connected_components

    # Member i and i + 1 share group i: one component with a diameter of 1000.
    chain = spark.range(1000).select(F.col("id").alias("m"), F.col("id").alias("g")).union(
        spark.range(1000).select((F.col("id") + 1).alias("m"), F.col("id").alias("g"))
    )
    # Each round writes one checkpoint, after one for the links.
    kept, plain = [], type(chain).checkpoint
    monkeypatch.setattr(type(chain), "checkpoint", lambda df, *args: kept.append(1) or plain(df, *args))
    out = connected_components(chain, "m", "g")
    assert len(kept) <= 41
    row = out.agg(F.countDistinct("component_id").alias("c"), F.min("component_size").alias("s")).first()
    assert (row.c, row.s) == (1, 1001)


def test_a_hot_series_is_spread_over_many_tasks(spark):
    from spindle.operators.sequences import run_length_encode

    # Made-up history: one group holds 20,000 rows over 200 blocks, others one row each.
    hot = spark.range(20000).select(F.lit(1).alias("s"), F.col("id").alias("pos"), (F.col("id") % 3).alias("v"))
    cold = spark.range(2, 500).select(F.col("id").alias("s"), F.lit(0).alias("pos"), F.lit(0).alias("v"))
    df = hot.unionByName(cold).withColumn("blk", F.floor(F.col("pos") / 100))
    spread = (
        df.repartition(16, "s", "blk")
        .where(F.col("s") == 1)
        .select(F.spark_partition_id().alias("p"))
        .distinct()
        .count()
    )
    assert spread > 8
    runs = run_length_encode(df.repartition(16, "s", "blk"), ["s"], ["pos"], "blk", "v")
    assert runs.where("s = 1").count() == 20000
    assert runs.where("s = 1").agg(F.max("run_no")).first()[0] == 20000


def test_tasks_hold_no_more_rows_of_a_larger_table(spark, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_PART", 20)
    # Made-up payments and rentals, one each.
    pays = spark.range(1000).selectExpr("id payment_id", "id rental_id", "cast(1 as decimal(7,2)) amount")
    largest = rentals.payments_per_rental(pays).groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert largest <= 60
    assert rentals.payments_per_copy(pays, pays.selectExpr("rental_id", "rental_id % 2 inventory_id")).agg(F.sum("payments")).first()[0] == 1000
    history = spark.range(1000).selectExpr("id rental_id", "id % 500 customer_id", "id inventory_id", "timestamp_ntz '2024-05-01 09:00:00' rental_date")
    runs = series.renter_store_runs(history, spark.createDataFrame([], "inventory_id long, store_id long"))
    assert "hashpartitioning(customer_id#" in (plan := runs._jdf.queryExecution().executedPlan().toString()) and ", 50)" in plan
    assert runs.agg(F.sum("run_length")).first()[0] == 1000
