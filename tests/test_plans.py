"""Plan shape: no Python in any query, cross products only where the output is all pairs, pruned scans."""

import contextlib
import io
import re

import pytest

from spindle.plans import history, queries
from spindle.sources.tables import RENTAL_TABLES, read_table

# Queries that run jobs, train models or stream when called; their plans are
# checked through the operators they use.
EAGER = {
    "rental_reports_job",
    "rental_catalog_load",
    "census_salary_classifier",
    "census_segments",
    "film_recommendations",
    "actor_costar_components",
    "rental_hours_percentiles",
    "rental_fact_table",
}
# Outputs that hold one row per pair by definition.
ALL_PAIRS = {"film_pair_distance", "store_category_outer_product"}
# Outputs that carry every column of a wide table.
WHOLE_ROWS = {
    "census_clean",
    "census_distinct_rows",
    "census_column_profile",
    "census_age_groups",
    "census_longest_week_people",
    "census_occupation_members",
}

LAZY = sorted(
    n for n, f in vars(queries).items() if callable(f) and not n.startswith("_") and f.__module__ == queries.__name__
    and n not in EAGER
)


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", LAZY)
def test_plan_shape(spark, data_root, name):
    plan = _plan(getattr(queries, name)(spark, f"{data_root}/sf0.001"))
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython", plan)
    if name not in ALL_PAIRS:
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if name not in WHOLE_ROWS:
        # The widest tables (film, renter, census) have 11 to 15 columns; no
        # report needs more than a handful of them.
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan):
            assert schema.count(":") <= 8, schema


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(queries.top_revenue_category(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<payment_id:bigint,rental_id:bigint,amount:decimal(7,2)>" in plan
    assert "ReadSchema: struct<rental_id:bigint,inventory_id:bigint>" in plan


def test_segment_filter_reaches_the_scan(spark, data_root):
    plan = _plan(queries.top_actors_in_category(spark, f"{data_root}/sf0.001"))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(name,Children\)", plan)


def test_wide_rental_table_reads_only_what_it_writes(spark, data_root):
    plan = _plan(history.rental_facts({n: read_table(spark, f"{data_root}/sf0.001", n) for n in RENTAL_TABLES}))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert all(schema.count(":") <= 5 for schema in re.findall(r"ReadSchema: struct<(.*)>", plan))


def test_percentiles_shuffle_sorted_values_once(spark, data_root):
    plan = _plan(queries.rental_hours_percentiles(spark, f"{data_root}/sf0.001"))
    # The sorted values are scanned where they are; few wanted places come to them.
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
