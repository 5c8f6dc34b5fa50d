import pytest

from oracle_check import assert_matches
from spindle.plans import numeric, operations, quality, queries, series

CASES = [
    ("renter_store_runs", series.RENTER_STORE_RUNS_SQL),
    ("max_payment_after_zero", series.MAX_PAYMENT_AFTER_ZERO_SQL),
    ("zero_first_max_payment", series.ZERO_FIRST_MAX_PAYMENT_SQL),
    ("film_duration_negate", numeric.FILM_DURATION_NEGATE_SQL),
    ("payment_head_rows", numeric.PAYMENT_HEAD_ROWS_SQL),
    ("film_length_vs_threshold", numeric.FILM_LENGTH_VS_THRESHOLD_SQL),
    ("film_pair_distance", numeric.FILM_PAIR_DISTANCE_SQL),
    ("store_category_outer_product", numeric.STORE_CATEGORY_OUTER_PRODUCT_SQL),
    ("staff_handoff_diagonal_product", numeric.STAFF_HANDOFF_DIAGONAL_PRODUCT_SQL),
    ("customer_category_cover", numeric.CUSTOMER_CATEGORY_COVER_SQL),
    ("payment_time_parse", quality.PAYMENT_TIME_PARSE_SQL),
    ("payment_orphans", quality.PAYMENT_ORPHANS_SQL),
    ("rental_orphans", quality.RENTAL_ORPHANS_SQL),
    ("late_rental_rows", quality.LATE_RENTAL_ROWS_SQL),
    ("overdue_rentals", operations.OVERDUE_RENTALS_SQL),
    ("store_category_revenue_share", operations.STORE_CATEGORY_REVENUE_SHARE_SQL),
    ("renter_cohort_retention", operations.RENTER_COHORT_RETENTION_SQL),
    ("store_daily_utilization", operations.STORE_DAILY_UTILIZATION_SQL),
    ("renter_lifetime_value", operations.RENTER_LIFETIME_VALUE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, sql):
    base = f"{data_root}/{folder}"
    assert_matches(getattr(queries, name)(spark, base), sql, base)
