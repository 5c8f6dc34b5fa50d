"""Named queries over a folder of workload tables.

Each function takes ``(spark, base_dir)``, reads the tables it needs from
``<base_dir>/<table>.parquet`` with their declared schemas and returns the
report as a lazy DataFrame. Parameters take the documented defaults. Jobs,
catalog loads and model fits do their work when called (writing below the
session's shared folder) and return a small summary or the scored rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from spindle.plans import audience, census, history, jobs, models, numeric, operations, quality, rentals, rooms, series
from spindle.session import new_work_dir, shared_dir
from spindle.sources import keyed_table
from spindle.sources.tables import RENTAL_TABLES, Tables


def _t(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir)


# ---------------------------------------------------------------- rentals


def films_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return rentals.films_per_category(t.film_category, t.category)


def films_per_category_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return rentals.films_per_category_by_name(t.film_category, t.category)


def top_actors_by_rentals(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return rentals.top_actors_by_rentals(t.rental, t.inventory, t.film_actor, t.actor)


def top_actors_in_category(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return rentals.top_actors_in_category(t.category, t.film_category, t.film_actor, t.actor)


def top_revenue_category(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return rentals.top_revenue_category(t.payment, t.rental, t.inventory, t.film_category, t.category)


def top_revenue_category_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return rentals.top_revenue_category_by_name(t.payment, t.rental, t.inventory, t.film_category, t.category)


def category_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return rentals.category_monthly_revenue(t.payment, t.rental, t.inventory, t.film_category, t.category)


def films_not_in_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return rentals.films_not_in_inventory(t.film, t.inventory)


def city_customer_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return rentals.city_customer_activity(_t(spark, base_dir).renter)


def city_customer_activity_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    return rentals.city_customer_activity_by_name(_t(spark, base_dir).renter)


def renter_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return rentals.renter_activity_summary(t.renter, t.rental, t.payment)


def rental_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return rentals.rental_hours(_t(spark, base_dir).rental)


def rental_hours_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return rentals.rental_hours_percentiles(t.rental, t.inventory)


def approx_rental_hours_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return rentals.approx_rental_hours_quantiles(t.rental, t.inventory)


def top_category_by_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return rentals.top_category_by_hours(t.rental, t.inventory, t.film_category, t.category, t.renter)


def top_city_category_by_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return rentals.top_city_category_by_hours(t.rental, t.inventory, t.film_category, t.category, t.renter)


# ---------------------------------------------------------------- rooms


def students_per_room(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return rooms.students_per_room(t.rooms, t.students)


def rooms_by_name_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return rooms.rooms_by_name_occupancy(t.rooms, t.students)


def youngest_rooms(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return rooms.youngest_rooms(t.rooms, t.students)


def room_age_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return rooms.room_age_spread(t.rooms, t.students)


def room_oldest_resident(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return rooms.room_oldest_resident(t.rooms, t.students)


def mixed_sex_rooms(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return rooms.mixed_sex_rooms(t.rooms, t.students)


def student_birth_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return rooms.student_birth_dates(_t(spark, base_dir).students)


def room_load_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return rooms.room_load_validation(t.rooms, t.students)


# ---------------------------------------------------------------- census


def census_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return census.census_clean(_t(spark, base_dir).census)


def census_sex_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return census.census_sex_counts(_t(spark, base_dir).census)


def census_mean_age(spark: SparkSession, base_dir: str) -> DataFrame:
    return census.census_mean_age(_t(spark, base_dir).census)


def census_country_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return census.census_country_share(_t(spark, base_dir).census)


def census_age_by_salary(spark: SparkSession, base_dir: str) -> DataFrame:
    return census.census_age_by_salary(_t(spark, base_dir).census)


def census_high_earner_education(spark: SparkSession, base_dir: str) -> DataFrame:
    return census.census_high_earner_education(_t(spark, base_dir).census)


def census_age_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return census.census_age_profile(_t(spark, base_dir).census)


def census_group_max_age(spark: SparkSession, base_dir: str) -> DataFrame:
    return census.census_group_max_age(_t(spark, base_dir).census)


def census_marital_earnings(spark: SparkSession, base_dir: str) -> DataFrame:
    return census.census_marital_earnings(_t(spark, base_dir).census)


def census_max_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return census.census_max_hours(_t(spark, base_dir).census)


def census_hours_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return census.census_hours_pivot(_t(spark, base_dir).census)


def census_age_group_earnings(spark: SparkSession, base_dir: str) -> DataFrame:
    return census.census_age_group_earnings(_t(spark, base_dir).census)


def census_top_age_group(spark: SparkSession, base_dir: str) -> DataFrame:
    return census.census_top_age_group(_t(spark, base_dir).census)


def census_occupation_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return census.census_occupation_filter(_t(spark, base_dir).census)


def census_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return census.census_column_profile(_t(spark, base_dir).census)


def census_non_constant_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return census.census_non_constant_rows(_t(spark, base_dir).census)


def census_distinct_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return census.census_distinct_rows(_t(spark, base_dir).census)


# ---------------------------------------------------------------- histories, numbers, quality


def renter_store_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return series.renter_store_runs(t.rental, t.inventory)


def max_payment_after_zero(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.max_payment_after_zero(_t(spark, base_dir).payment)


def zero_first_max_payment(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.zero_first_max_payment(_t(spark, base_dir).payment)


def film_duration_negate(spark: SparkSession, base_dir: str) -> DataFrame:
    return numeric.film_duration_negate(_t(spark, base_dir).film)


def payment_head_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return numeric.payment_head_rows(_t(spark, base_dir).payment)


def film_length_vs_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    return numeric.film_length_vs_threshold(_t(spark, base_dir).film)


def film_pair_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    return numeric.film_pair_distance(_t(spark, base_dir).film)


def nearest_films(spark: SparkSession, base_dir: str) -> DataFrame:
    return numeric.nearest_films(_t(spark, base_dir).film)


def store_category_outer_product(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return numeric.store_category_outer_product(t.inventory, t.film_category)


def staff_handoff_diagonal_product(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return numeric.staff_handoff_diagonal_product(t.payment, t.rental, t.renter)


def customer_category_cover(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return numeric.customer_category_cover(t.rental, t.inventory, t.film_category)


def payment_time_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.payment_time_parse(_t(spark, base_dir).payment)


def payment_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined payments, written apart from the clean ones, as read back."""
    t = _t(spark, base_dir)
    folder = new_work_dir(spark, "payments")
    quality.quarantine_payments(t.payment, t.rental, f"{folder}/clean", f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine").select("payment_id", "rental_id", "amount", "reason")


def rental_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return quality.rental_orphans(t.rental, t.inventory)


def late_rental_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.late_rental_rows(_t(spark, base_dir).rental)


def approx_distinct_renters_per_film(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return audience.approx_distinct_renters_per_film(t.rental, t.inventory)


def actor_costar_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return audience.actor_costar_components(_t(spark, base_dir).film_actor)


# ---------------------------------------------------------------- jobs over the store tables


def rental_reports_job(spark: SparkSession, base_dir: str) -> DataFrame:
    # One output folder per source folder, so a rerun replaces its reports.
    tag = hashlib.sha1(base_dir.encode()).hexdigest()[:12]
    return jobs.rental_reports_job(spark, base_dir, f"{shared_dir(spark)}/rental-reports-{tag}")


def rental_fact_table(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    tag = hashlib.sha1(base_dir.encode()).hexdigest()[:12]
    return history.write_rental_facts(
        spark, {name: getattr(t, name) for name in RENTAL_TABLES}, f"{shared_dir(spark)}/rental-facts-{tag}"
    )


def rental_catalog_load(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    tables = {name: getattr(t, name) for name in RENTAL_TABLES}
    # One catalog per source folder; loading the same folder again is a replay.
    # Payments and rentals are bucketed alike on rental_id so reports over the
    # catalog join and de-duplicate them without shuffles.
    tag = hashlib.sha1(base_dir.encode()).hexdigest()[:12]
    location = f"{shared_dir(spark)}/catalog-{tag}"
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = {"rental": ("rental_id", n), "payment": ("rental_id", n)}
    return keyed_table.load_catalog(
        spark, tables, f"rental_store_{tag}", location, f"load-{tag}", bucket_by=buckets
    )


def parameterized_rental_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    tables = {name: getattr(t, name) for name in RENTAL_TABLES}
    return jobs.parameterized_sql(
        spark, tables, jobs.STORE_REVENUE_BETWEEN_SQL, {"start_day": "2024-01-01", "end_day": "2025-01-01"}
    )


# ---------------------------------------------------------------- models


def census_salary_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.census_salary_classifier(_t(spark, base_dir).census)


def census_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.census_segments(_t(spark, base_dir).census)


def film_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return models.film_recommendations(t.rental, t.inventory, t.film)


# ---------------------------------------------------------------- store operations


def overdue_rentals(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return operations.overdue_rentals(t.rental, t.inventory, t.film)


def store_category_revenue_share(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return operations.store_category_revenue_share(t.payment, t.rental, t.inventory, t.film_category, t.category)


def renter_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return operations.renter_cohort_retention(_t(spark, base_dir).rental)


def renter_lifetime_value(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return operations.renter_lifetime_value(t.rental, t.payment)


def store_daily_utilization(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return operations.store_daily_utilization(t.rental, t.inventory)


def film_rental_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return operations.film_rental_growth(t.rental, t.inventory)


def store_leaderboards(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return operations.store_leaderboards(t.payment, t.rental, t.inventory, t.film, t.renter)


def rental_store_integrity(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return quality.store_integrity({name: getattr(t, name) for name in RENTAL_TABLES})


def census_age_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return census.census_age_groups(_t(spark, base_dir).census)


def census_occupation_members(spark: SparkSession, base_dir: str) -> DataFrame:
    return census.census_occupation_members(_t(spark, base_dir).census)


def census_longest_week_people(spark: SparkSession, base_dir: str) -> DataFrame:
    return census.census_longest_week_people(_t(spark, base_dir).census)


def double_booked_rentals(spark: SparkSession, base_dir: str) -> DataFrame:
    return operations.double_booked_rentals(_t(spark, base_dir).rental)


def revenue_subtotals(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return operations.revenue_subtotals(t.payment, t.rental, t.inventory, t.film_category, t.category)


def payment_rental_version(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return history.payment_rental_version(t.payment, t.rental, t.rental_change)


def room_load_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return rooms.room_load_quarantine(t.rooms, t.students, new_work_dir(spark, "room-load"))


# ---------------------------------------------------------------- renters and actors


def actor_centrality(spark: SparkSession, base_dir: str) -> DataFrame:
    return audience.actor_centrality(_t(spark, base_dir).film_actor)


def renter_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    return audience.renter_spells(_t(spark, base_dir).rental)


def films_rented_together(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return audience.films_rented_together(t.rental, t.inventory)


def signup_people(spark: SparkSession, base_dir: str) -> DataFrame:
    return audience.signup_people(_t(spark, base_dir).signup)
