import pytest

from oracle_check import assert_matches
from spindle.plans import census, queries

NAMES = [
    "census_clean",
    "census_sex_counts",
    "census_mean_age",
    "census_country_share",
    "census_age_by_salary",
    "census_high_earner_education",
    "census_age_profile",
    "census_group_max_age",
    "census_marital_earnings",
    "census_max_hours",
    "census_hours_pivot",
    "census_age_group_earnings",
    "census_top_age_group",
    "census_occupation_filter",
    "census_column_profile",
    "census_non_constant_rows",
    "census_distinct_rows",
    "census_age_groups",
    "census_occupation_members",
    "census_longest_week_people",
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, folder, name):
    base = f"{data_root}/{folder}"
    assert_matches(getattr(queries, name)(spark, base), getattr(census, name.upper() + "_SQL"), base)
