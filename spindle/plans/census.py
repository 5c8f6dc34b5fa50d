"""Census demographic reports.

Every report reads the cleaned extract: all text values lose leading and
trailing white space of any Unicode kind, case and inner characters stay.
Repeated rows count each time (the extract has no key). A high earner has
``salary`` exactly ``>50K`` after cleaning; the variant ``>50K.`` is a class
of its own. Group keys that are NULL are left out; ``?`` is an ordinary value.

All reports are single-pass aggregations with map-side partial aggregation,
so a group holding a third of all rows (``United-States``, ``White``) is
pre-reduced in every task before the shuffle. Exact percentiles keep one
counter per distinct value of the group (ages: at most about a hundred), so
their memory does not grow with the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from spindle.functions.recode import range_bucket
from spindle.functions.text import WHITESPACE, strip_string_columns
from spindle.operators.relational import filter_groups, rows_at_max
from spindle.sources.tables import CENSUS

HIGH_EARNER = ">50K"
LOW_EARNER = "<=50K"
# Qualifications counted as higher education.
HIGHER_EDUCATION = ("Bachelors", "Prof-school", "Assoc-acdm", "Assoc-voc", "Masters", "Doctorate")


def _is_high() -> Column:
    return F.col("salary") == HIGH_EARNER


def census_clean(census: DataFrame) -> DataFrame:
    """The extract with white space stripped from every header and text value."""
    return strip_string_columns(census)


def read_census_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read census CSV files (header line, ``, `` separated) into the typed, cleaned table.

    Nothing is inferred. The first header must name the declared columns in
    order, once stripped and with ``-`` read as ``_``; every other file must
    have the same header. An empty field is
    NULL, ``?`` stays text, and a missing path, a header that names other
    columns or a line that does not fit the schema stops the read.
    """
    names = _header_names(spark, paths)
    schema = StructType([StructField(n, f.dataType) for n, f in zip(names, CENSUS.fields)])
    raw = (
        spark.read.schema(schema)
        .option("enforceSchema", False)
        .option("header", True)
        .option("sep", ",")
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .option("mode", "FAILFAST")
        .option("recursiveFileLookup", True)
        .csv(list(paths) if not isinstance(paths, str) else paths)
    )
    return census_clean(raw.toDF(*CENSUS.fieldNames()))


def normalize_header(name: str) -> str:
    """A raw census header as a column name: stripped, with ``-`` turned into ``_``."""
    return name.strip(WHITESPACE).replace("-", "_")


def _header_names(spark: SparkSession, paths: str | Sequence[str]) -> list[str]:
    """The stripped names in the first line of the input; raises unless they are the census columns in order."""
    reader = spark.read.option("recursiveFileLookup", True)
    first = reader.text(list(paths) if not isinstance(paths, str) else paths).first()
    if first is None:
        return CENSUS.fieldNames()
    names = [normalize_header(n) for n in first.value.split(",")]
    if names != CENSUS.fieldNames():
        raise ValueError(f"census header names {names}, expected {CENSUS.fieldNames()}")
    return [n.strip(WHITESPACE) for n in first.value.split(",")]


def census_sex_counts(census: DataFrame) -> DataFrame:
    """People per non-null sex value."""
    clean = census_clean(census.select("sex"))
    return clean.where(F.col("sex").isNotNull()).groupBy("sex").agg(F.count("*").alias("n"))


def census_mean_age(census: DataFrame, sex: str = "Male") -> DataFrame:
    """One row: mean non-null age of the rows of one sex (NULL if none)."""
    clean = census_clean(census.select("sex", "age"))
    return clean.where(F.col("sex") == sex).agg(F.avg("age").alias("mean_age"))


def census_country_share(census: DataFrame, country: str = "United-States") -> DataFrame:
    """One row: share of all rows born in ``country``; NULL for an empty table."""
    clean = census_clean(census.select("native_country"))
    return clean.agg(
        F.try_divide(
            F.count_if(F.col("native_country") == country).cast("double"), F.count("*").cast("double")
        ).alias("share")
    )


def census_age_by_salary(census: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of age per salary class as spelled."""
    clean = census_clean(census.select("salary", "age"))
    return (
        clean.where(F.col("salary").isNotNull())
        .groupBy("salary")
        .agg(F.avg("age").alias("mean_age"), F.stddev_samp("age").alias("std_age"))
    )


def census_high_earner_education(
    census: DataFrame, levels: Sequence[str] = HIGHER_EDUCATION
) -> DataFrame:
    """One row: whether every high earner's education is one of ``levels``.

    True when there are no high earners; a NULL education counts as outside
    the list.
    """
    clean = census_clean(census.select("salary", "education"))
    inside = F.coalesce(F.col("education").isin(*levels), F.lit(False))
    return clean.where(_is_high()).agg(
        F.coalesce(F.bool_and(inside), F.lit(True)).alias("all_higher_education")
    )


def census_age_profile(census: DataFrame) -> DataFrame:
    """Per (race, sex): count, mean, sample std, min, exact quartiles and max of the non-null ages."""
    clean = census_clean(census.select("race", "sex", "age"))
    age = F.col("age")
    quartiles = F.percentile(age, [0.25, 0.5, 0.75])
    return (
        clean.where(F.col("race").isNotNull() & F.col("sex").isNotNull() & age.isNotNull())
        .groupBy("race", "sex")
        .agg(
            F.count(age).alias("n"),
            F.avg(age).alias("mean"),
            F.stddev_samp(age).alias("std"),
            F.min(age).alias("min"),
            quartiles.alias("_q"),
            F.max(age).alias("max"),
        )
        .select(
            "race",
            "sex",
            "n",
            "mean",
            "std",
            "min",
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p75"),
            "max",
        )
    )


def census_group_max_age(census: DataFrame, race: str = "Asian-Pac-Islander", sex: str = "Male") -> DataFrame:
    """One row: the largest age in one (race, sex) group; NULL if the group is absent."""
    clean = census_clean(census.select("race", "sex", "age"))
    return clean.where((F.col("race") == race) & (F.col("sex") == sex)).agg(F.max("age").alias("max_age"))


def census_marital_earnings(census: DataFrame, sex: str = "Male") -> DataFrame:
    """High-earner share of married and of single people of one sex, and the higher group.

    Married means a marital status starting with ``Married``; any other
    non-null status is single. A tie or an empty group reports ``Single``.
    """
    clean = census_clean(census.select("sex", "marital_status", "salary"))
    status = F.col("marital_status")
    married = status.startswith("Married")
    single = status.isNotNull() & ~married
    high = _is_high()

    def share(group: Column) -> Column:
        return F.try_divide(F.count_if(group & high).cast("double"), F.count_if(group).cast("double"))

    shares = clean.where(F.col("sex") == sex).agg(
        share(married).alias("married_share"), share(single).alias("single_share")
    )
    return shares.select(
        "married_share",
        "single_share",
        F.when(F.col("married_share") > F.col("single_share"), F.lit("Married"))
        .otherwise(F.lit("Single"))
        .alias("higher_group"),
    )


def census_max_hours(census: DataFrame) -> DataFrame:
    """One row: the longest week, how many work it, and the percentage of them earning high.

    Without any hours the longest week and the percentage are NULL and nobody works it.

    Rows are counted per distinct hours value (at most about a hundred groups
    after the partial aggregation), then the top group is taken.
    """
    clean = census_clean(census.select("hours_per_week", "salary"))
    per_hours = (
        clean.where(F.col("hours_per_week").isNotNull())
        .groupBy("hours_per_week")
        .agg(F.count("*").alias("people"), F.count_if(_is_high()).alias("high"))
    )
    top = per_hours.agg(F.max(F.struct("hours_per_week", "people", "high")).alias("top"))
    return top.select(
        F.col("top.hours_per_week").alias("max_hours"),
        F.coalesce("top.people", F.lit(0)).alias("people"),
        (F.col("top.high") * F.lit(100.0) / F.col("top.people")).alias("pct_high_earners"),
    )


def pivot_mean(
    df: DataFrame, key: str, pivot_col: str, values: Sequence[tuple[str, str]], measure: str
) -> DataFrame:
    """Mean of ``measure`` per ``key`` with each listed pivot value as a column.

    ``values`` pairs a pivot value with its output column name. Listing the
    values keeps the output schema fixed and avoids a pass to discover them;
    rows with other pivot values still create their key's row.
    """
    pivoted = df.groupBy(key).pivot(pivot_col, [v for v, _ in values]).agg(F.avg(measure))
    return pivoted.select(key, *[F.col(f"`{v}`").alias(name) for v, name in values])


def census_hours_pivot(census: DataFrame) -> DataFrame:
    """Mean weekly hours per country, with the two salary classes as columns."""
    clean = census_clean(census.select("native_country", "salary", "hours_per_week"))
    return pivot_mean(
        clean.where(F.col("native_country").isNotNull()),
        "native_country",
        "salary",
        [(LOW_EARNER, "le_50k"), (HIGH_EARNER, "gt_50k")],
        "hours_per_week",
    )


def census_age_group_earnings(census: DataFrame) -> DataFrame:
    """High earners, people and high-earner share per age group (share NULL without high earners)."""
    clean = census_clean(census.select("age", "salary"))
    counts = (
        clean.select(range_bucket("age").alias("age_group"), _is_high().alias("_high"))
        .groupBy("age_group")
        .agg(F.count_if("_high").alias("high_earners"), F.count("*").alias("people"))
    )
    return counts.select(
        "age_group",
        "high_earners",
        "people",
        F.when(F.col("high_earners") > 0, F.col("high_earners") / F.col("people")).alias("share"),
    )


def census_top_age_group(census: DataFrame) -> DataFrame:
    """The age group with the highest non-null share, ties broken by lower name."""
    groups = census_age_group_earnings(census).where(F.col("share").isNotNull())
    return groups.orderBy(F.desc("share"), "age_group").limit(1).select("age_group", "share")


def census_occupation_filter(census: DataFrame, max_mean_age: float = 40, min_hours: float = 5) -> DataFrame:
    """Head count of occupations whose mean age is at most ``max_mean_age`` and shortest week exceeds ``min_hours``.

    The group test and the count come from one aggregation, so no row is
    joined back.
    """
    clean = census_clean(census.select("occupation", "age", "hours_per_week"))
    return (
        clean.where(F.col("occupation").isNotNull())
        .groupBy("occupation")
        .agg(F.avg("age").alias("_mean_age"), F.min("hours_per_week").alias("_min_hours"), F.count("*").alias("n"))
        .where((F.col("_mean_age") <= max_mean_age) & (F.col("_min_hours") > min_hours))
        .select("occupation", "n")
    )


def census_age_groups(census: DataFrame) -> DataFrame:
    """Every census row with the age group of the person."""
    return census_clean(census).withColumn("age_group", range_bucket("age"))


def census_occupation_members(census: DataFrame, max_mean_age: float = 40, min_hours: float = 5) -> DataFrame:
    """All people in the occupations that ``census_occupation_filter`` counts."""
    clean = census_clean(census)
    passes = (F.col("_mean_age") <= max_mean_age) & (F.col("_min_hours") > min_hours)
    members = filter_groups(
        clean, ["occupation"], passes, F.avg("age").alias("_mean_age"), F.min("hours_per_week").alias("_min_hours")
    )
    return members.select(*clean.columns)


def census_longest_week_people(census: DataFrame) -> DataFrame:
    """All people who work the longest week of the table."""
    clean = census_clean(census)
    return rows_at_max(clean, "hours_per_week").select(*clean.columns)


def table_profile(df: DataFrame) -> DataFrame:
    """Per column, in table order: its type name, non-null count and the table's row count.

    All counts come from one aggregation pass; the single result row is then
    unpacked into one row per column.
    """
    counts = [F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(df.schema.fields)]
    one = df.agg(F.count("*").alias("_rows"), *counts)
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"c{i}").alias("non_null"),
            F.col("_rows").alias("row_count"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return one.select(F.inline(F.array(*entries)))


def census_column_profile(census: DataFrame) -> DataFrame:
    return table_profile(census)


def non_constant_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose ``cols`` hold at least two distinct values (NULL is a value); repeats stay."""
    return df.select(*cols).where(F.size(F.array_distinct(F.array(*cols))) > 1)


def census_non_constant_rows(census: DataFrame) -> DataFrame:
    return non_constant_rows(census, ["capital_gain", "capital_loss", "education_num"])


def census_distinct_rows(census: DataFrame) -> DataFrame:
    """One row per distinct census row, compared exactly as stored."""
    return census.distinct()


# Questions of the census job, in order, as (report name, question).
CENSUS_QUESTIONS: tuple[tuple[str, str], ...] = (
    ("census_sex_counts", "How many men and women are represented?"),
    ("census_mean_age", "What is the average age of men?"),
    ("census_country_share", "What share of people were born in the United States?"),
    ("census_age_by_salary", "Mean and standard deviation of age by income class"),
    ("census_high_earner_education", "Do all high earners have higher education?"),
    ("census_age_profile", "Age statistics for each race and sex"),
    ("census_group_max_age", "Maximum age of Asian-Pac-Islander men"),
    ("census_marital_earnings", "Do married or single men earn high more often?"),
    ("census_max_hours", "Longest week, how many work it, and their high-earner percentage"),
    ("census_hours_pivot", "Mean weekly hours by country and income class"),
    ("census_age_group_earnings", "High-earner share per age group"),
    ("census_top_age_group", "Which age group earns high most often?"),
    ("census_occupation_filter", "Occupations with mean age at most 40 and no week of 5 hours or less"),
    ("census_age_groups", "Age group of each person"),
)


def census_answers(census: DataFrame) -> dict[str, DataFrame]:
    """The fourteen answers over one cleaned extract, by report name.

    Each report cleans the columns that it reads, which changes nothing on
    rows already clean.
    """
    clean = census_clean(census)
    reports = {
        "census_sex_counts": census_sex_counts,
        "census_mean_age": census_mean_age,
        "census_country_share": census_country_share,
        "census_age_by_salary": census_age_by_salary,
        "census_high_earner_education": census_high_earner_education,
        "census_age_profile": census_age_profile,
        "census_group_max_age": census_group_max_age,
        "census_marital_earnings": census_marital_earnings,
        "census_max_hours": census_max_hours,
        "census_hours_pivot": census_hours_pivot,
        "census_age_group_earnings": census_age_group_earnings,
        "census_top_age_group": census_top_age_group,
        "census_occupation_filter": census_occupation_filter,
        "census_age_groups": census_age_groups,
    }
    return {name: reports[name](clean) for name, _ in CENSUS_QUESTIONS}


# ----------------------------------------------------------------- reference SQL (DuckDB)

_WS_SQL = "'" + WHITESPACE + "'"
_TEXT_COLS = (
    "workclass",
    "education",
    "marital_status",
    "occupation",
    "relationship",
    "race",
    "sex",
    "native_country",
    "salary",
)
_CLEAN_SQL = (
    "WITH c AS (SELECT age, fnlwgt, education_num, capital_gain, capital_loss, hours_per_week, "
    + ", ".join(f"trim({col}, {_WS_SQL}) AS {col}" for col in _TEXT_COLS)
    + " FROM census)\n"
)

CENSUS_CLEAN_SQL = (
    _CLEAN_SQL
    + "SELECT age, workclass, fnlwgt, education, education_num, marital_status, occupation, relationship,"
    " race, sex, capital_gain, capital_loss, hours_per_week, native_country, salary FROM c"
)

CENSUS_SEX_COUNTS_SQL = _CLEAN_SQL + "SELECT sex, count(*) AS n FROM c WHERE sex IS NOT NULL GROUP BY sex"

CENSUS_MEAN_AGE_SQL = _CLEAN_SQL + "SELECT avg(age) AS mean_age FROM c WHERE sex = 'Male'"

CENSUS_COUNTRY_SHARE_SQL = (
    _CLEAN_SQL
    + "SELECT CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE native_country = 'United-States') / count(*) END"
    " AS share FROM c"
)

CENSUS_AGE_BY_SALARY_SQL = (
    _CLEAN_SQL
    + "SELECT salary, avg(age) AS mean_age, stddev_samp(age) AS std_age FROM c WHERE salary IS NOT NULL GROUP BY salary"
)

CENSUS_HIGH_EARNER_EDUCATION_SQL = (
    _CLEAN_SQL
    + "SELECT coalesce(bool_and(coalesce(education IN ('Bachelors', 'Prof-school', 'Assoc-acdm', 'Assoc-voc',"
    " 'Masters', 'Doctorate'), false)), true) AS all_higher_education FROM c WHERE salary = '>50K'"
)

CENSUS_AGE_PROFILE_SQL = (
    _CLEAN_SQL
    + "SELECT race, sex, count(age) AS n, avg(age) AS mean, stddev_samp(age) AS std, min(age) AS min,"
    " quantile_cont(age, 0.25) AS p25, quantile_cont(age, 0.5) AS p50, quantile_cont(age, 0.75) AS p75,"
    " max(age) AS max FROM c WHERE race IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL GROUP BY race, sex"
)

CENSUS_GROUP_MAX_AGE_SQL = (
    _CLEAN_SQL + "SELECT max(age) AS max_age FROM c WHERE race = 'Asian-Pac-Islander' AND sex = 'Male'"
)

CENSUS_MARITAL_EARNINGS_SQL = (
    _CLEAN_SQL
    + """, s AS (SELECT
  CASE WHEN count(*) FILTER (WHERE starts_with(marital_status, 'Married')) > 0 THEN
    count(*) FILTER (WHERE starts_with(marital_status, 'Married') AND salary = '>50K')
    / count(*) FILTER (WHERE starts_with(marital_status, 'Married')) END AS married_share,
  CASE WHEN count(*) FILTER (WHERE NOT starts_with(marital_status, 'Married')) > 0 THEN
    count(*) FILTER (WHERE NOT starts_with(marital_status, 'Married') AND salary = '>50K')
    / count(*) FILTER (WHERE NOT starts_with(marital_status, 'Married')) END AS single_share
  FROM c WHERE sex = 'Male')
SELECT married_share, single_share,
  CASE WHEN married_share > single_share THEN 'Married' ELSE 'Single' END AS higher_group FROM s"""
)

CENSUS_MAX_HOURS_SQL = (
    _CLEAN_SQL
    + """SELECT hours_per_week AS max_hours, count(*) AS people,
  100.0 * count(*) FILTER (WHERE salary = '>50K') / count(*) AS pct_high_earners
FROM c WHERE hours_per_week = (SELECT max(hours_per_week) FROM c) GROUP BY hours_per_week"""
)

CENSUS_HOURS_PIVOT_SQL = (
    _CLEAN_SQL
    + """SELECT native_country, avg(hours_per_week) FILTER (WHERE salary = '<=50K') AS le_50k,
  avg(hours_per_week) FILTER (WHERE salary = '>50K') AS gt_50k
FROM c WHERE native_country IS NOT NULL GROUP BY native_country"""
)

_AGE_GROUPS_SQL = (
    _CLEAN_SQL
    + """, g AS (SELECT CASE WHEN age >= 16 AND age <= 35 THEN 'young' WHEN age > 35 AND age <= 70 THEN 'adult'
  WHEN age > 70 AND age <= 100 THEN 'retiree' ELSE 'other' END AS age_group,
  count(*) FILTER (WHERE salary = '>50K') AS high_earners, count(*) AS people FROM c GROUP BY 1),
gs AS (SELECT age_group, high_earners, people,
  CASE WHEN high_earners > 0 THEN high_earners / people END AS share FROM g)
"""
)

CENSUS_AGE_GROUP_EARNINGS_SQL = _AGE_GROUPS_SQL + "SELECT * FROM gs"

CENSUS_TOP_AGE_GROUP_SQL = (
    _AGE_GROUPS_SQL + "SELECT age_group, share FROM gs WHERE share IS NOT NULL ORDER BY share DESC, age_group LIMIT 1"
)

CENSUS_OCCUPATION_FILTER_SQL = (
    _CLEAN_SQL
    + """SELECT occupation, count(*) AS n FROM c WHERE occupation IS NOT NULL GROUP BY occupation
HAVING avg(age) <= 40 AND min(hours_per_week) > 5"""
)

CENSUS_COLUMN_PROFILE_SQL = """
SELECT column_name,
  CASE WHEN column_type = 'BIGINT' THEN 'bigint' ELSE 'string' END AS data_type,
  non_null, row_count
FROM (UNPIVOT (SELECT count(*) AS row_count, count(age) AS age, count(workclass) AS workclass,
    count(fnlwgt) AS fnlwgt, count(education) AS education, count(education_num) AS education_num,
    count(marital_status) AS marital_status, count(occupation) AS occupation,
    count(relationship) AS relationship, count(race) AS race, count(sex) AS sex,
    count(capital_gain) AS capital_gain, count(capital_loss) AS capital_loss,
    count(hours_per_week) AS hours_per_week, count(native_country) AS native_country,
    count(salary) AS salary FROM census)
  ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE non_null) u
JOIN (SELECT column_name AS cn, column_type FROM (DESCRIBE census)) d ON d.cn = u.column_name
"""

CENSUS_NON_CONSTANT_ROWS_SQL = """
SELECT capital_gain, capital_loss, education_num FROM census
WHERE NOT (capital_gain IS NOT DISTINCT FROM capital_loss AND capital_loss IS NOT DISTINCT FROM education_num)
"""

CENSUS_DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM census"

CENSUS_AGE_GROUPS_SQL = (
    _CLEAN_SQL
    + """SELECT age, workclass, fnlwgt, education, education_num, marital_status, occupation, relationship,
  race, sex, capital_gain, capital_loss, hours_per_week, native_country, salary,
  CASE WHEN age BETWEEN 16 AND 35 THEN 'young' WHEN age BETWEEN 36 AND 70 THEN 'adult'
       WHEN age BETWEEN 71 AND 100 THEN 'retiree' ELSE 'other' END AS age_group FROM c"""
)

CENSUS_OCCUPATION_MEMBERS_SQL = (
    CENSUS_CLEAN_SQL
    + " WHERE occupation IN (SELECT occupation FROM c GROUP BY occupation HAVING avg(age) <= 40 AND min(hours_per_week) > 5)"
)

CENSUS_LONGEST_WEEK_PEOPLE_SQL = CENSUS_CLEAN_SQL + " WHERE hours_per_week = (SELECT max(hours_per_week) FROM c)"
