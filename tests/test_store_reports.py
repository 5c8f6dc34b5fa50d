import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle_check import assert_matches
from spindle.functions.dates import parse_timestamp
from spindle.operators.matrices import nearest_neighbours
from spindle.plans import census, history, numeric, operations, quality, queries
from spindle.sources.tables import CENSUS


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    ("name", "sql"),
    [
        ("film_rental_growth", operations.FILM_RENTAL_GROWTH_SQL),
        ("store_leaderboards", operations.STORE_LEADERBOARDS_SQL),
        ("rental_store_integrity", quality.RENTAL_STORE_INTEGRITY_SQL),
        ("rental_fact_table", history.RENTAL_FACT_TABLE_SQL),
        ("nearest_films", numeric.NEAREST_FILMS_SQL),
        ("customer_category_cover", numeric.CUSTOMER_CATEGORY_COVER_SQL),
        ("payment_orphans", quality.PAYMENT_ORPHANS_SQL),
    ],
)
def test_matches_reference_sql(spark, data_root, folder, name, sql):
    base = f"{data_root}/{folder}"
    assert_matches(getattr(queries, name)(spark, base), sql, base)


def test_a_time_must_end_its_text(spark):
    texts = spark.createDataFrame([("2024-01-01 00:00:00",), ("2024-01-01 00:00:00\n",)], "t string")
    assert [r[0] for r in texts.select(parse_timestamp("t")).collect()] == [dt.datetime(2024, 1, 1), None]


def test_longest_week_of_nobody_is_one_row(spark):
    assert [tuple(r) for r in census.census_max_hours(spark.createDataFrame([], CENSUS)).collect()] == [(None, 0, None)]


def test_every_census_file_needs_the_same_header(spark, tmp_path):
    names = [n.replace("_", "-") for n in CENSUS.fieldNames()]
    row = ", ".join("7" if f.dataType.simpleString() == "bigint" else "x" for f in CENSUS.fields)
    (tmp_path / "a.csv").write_text(", ".join(names) + f"\n{row}\n")
    assert census.read_census_csv(spark, str(tmp_path)).count() == 1
    swapped = [names[2], names[1], names[0], *names[3:]]
    (tmp_path / "b.csv").write_text(", ".join(swapped) + f"\n{row}\n")
    with pytest.raises(Exception, match="header"):
        census.read_census_csv(spark, str(tmp_path)).collect()


def test_nearest_points_of_a_dense_crowd_and_far_ones(spark):
    # A dense square, and a few points far from it and from each other.
    places = [(i, i % 60, i // 60) for i in range(3000)] + [(3000 + i, 10**5 * (i + 1), 7) for i in range(4)]
    points = spark.createDataFrame(places, "id long, a long, b long").selectExpr("id", "a / 100 as a", "b / 100 as b")
    found = {(r.id, r.place): r.neighbour_id for r in nearest_neighbours(points, "id", ["a", "b"], 3).collect()}
    at = np.array(places)
    for i, a, b in places[::97] + places[-4:]:
        far = (at[:, 1] - a) ** 2 + (at[:, 2] - b) ** 2
        near = [j for j in np.lexsort((at[:, 0], far)) if j != i][:3]
        assert [found[i, n] for n in (1, 2, 3)] == near
    assert len(found) == 3 * len(places)


def test_a_delivery_of_changes_rewrites_no_earlier_rows(spark, tmp_path):
    def versions(*rows):
        changes = "change_id long, rental_id long, op string, inventory_id long, last_update timestamp_ntz"
        df = spark.createDataFrame([(*r[:4], dt.datetime(2024, 1, r[4])) for r in rows], changes)
        return history.recorded_versions(None, df.withColumns({"rental_date": F.lit("2024-01-01").cast("timestamp_ntz"), "return_date": F.lit(None).cast("timestamp_ntz")}))

    inventory = spark.createDataFrame([(1, 1), (2, 2)], "inventory_id long, store_id long")
    paid = spark.createDataFrame([(1, Decimal(5), 1), (2, Decimal(7), 2)], "rental_id long, revenue decimal(17,2), payments long")
    deliveries = [
        ("first", versions((1, 1, "insert", 1, 1), (2, 2, "insert", 1, 1), (3, 3, "insert", 2, 1)), {(1, 2, 3, 12), (2, 1, 0, 0)}),
        ("moved", versions((5, 1, "update", 2, 5)), {(1, 1, 2, 7), (2, 2, 1, 5)}),
        ("late", versions((4, 1, "update", 1, 3)), {(1, 1, 2, 7), (2, 2, 1, 5)}),
        ("gone", versions((6, 2, "delete", 1, 6)), {(2, 2, 1, 5)}),
        ("gone", versions((6, 2, "delete", 1, 6)), {(2, 2, 1, 5)}),
        ("late again", versions((2, 2, "insert", 1, 1), (4, 1, "update", 1, 3)), {(2, 2, 1, 5)}),
    ]
    written = set()
    for tag, delivered, expected in deliveries:
        totals = history.refresh_store_revenue(delivered, inventory, paid, str(tmp_path), tag, 3)
        assert {(r.store_id, r.rentals, r.payments, r.revenue) for r in totals.collect()} == expected
        files = {f for f in tmp_path.rglob("part-*") if f.parent.name != "totals"}
        assert written <= files
        written = files
    assert {(r.rental_id, r.inventory_id) for r in history.write_current_rentals(spark, str(tmp_path), 3).collect()} == {(1, 2), (3, 2)}
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("rental_versions_")]
