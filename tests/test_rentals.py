import pytest

from oracle_check import assert_matches
from spindle.plans import queries, rentals

CASES = [
    ("films_per_category", rentals.FILMS_PER_CATEGORY_SQL),
    ("films_per_category_by_name", rentals.FILMS_PER_CATEGORY_BY_NAME_SQL),
    ("top_actors_by_rentals", rentals.TOP_ACTORS_BY_RENTALS_SQL),
    ("top_actors_in_category", rentals.TOP_ACTORS_IN_CATEGORY_SQL),
    ("top_revenue_category", rentals.TOP_REVENUE_CATEGORY_SQL),
    ("top_revenue_category_by_name", rentals.TOP_REVENUE_CATEGORY_BY_NAME_SQL),
    ("category_monthly_revenue", rentals.CATEGORY_MONTHLY_REVENUE_SQL),
    ("films_not_in_inventory", rentals.FILMS_NOT_IN_INVENTORY_SQL),
    ("city_customer_activity", rentals.CITY_CUSTOMER_ACTIVITY_SQL),
    ("city_customer_activity_by_name", rentals.CITY_CUSTOMER_ACTIVITY_BY_NAME_SQL),
    ("renter_activity_summary", rentals.RENTER_ACTIVITY_SUMMARY_SQL),
    ("rental_hours", rentals.RENTAL_HOURS_SQL),
    ("rental_hours_percentiles", rentals.RENTAL_HOURS_PERCENTILES_SQL),
    ("top_category_by_hours", rentals.TOP_CATEGORY_BY_HOURS_SQL),
    ("top_city_category_by_hours", rentals.TOP_CITY_CATEGORY_BY_HOURS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, sql):
    base = f"{data_root}/{folder}"
    assert_matches(getattr(queries, name)(spark, base), sql, base)
