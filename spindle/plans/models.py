"""Models on the workload tables: income classifier, census segments, film recommendations.

All three train with Spark ML on distributed data: features are assembled by
built-in transformers, fitting runs as Spark jobs, and scoring is a plain
projection. Train/test splits are decided by a hash of each row's content,
so they do not depend on partitioning and repeated rows land on the same
side.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    Imputer,
    Normalizer,
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spindle.plans.census import census_clean
from spindle.plans.rentals import unique_rentals
from spindle.session import ensure_checkpoint_dir

CENSUS_CATEGORICAL = (
    "workclass",
    "education",
    "marital_status",
    "occupation",
    "relationship",
    "race",
    "sex",
    "native_country",
)
CENSUS_NUMERIC = ("age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week")
SEGMENT_FEATURES = ("age", "hours_per_week", "education_num", "capital_gain", "capital_loss")


def hash_split(df: DataFrame, test_percent: int = 20, seed: int = 7) -> DataFrame:
    """Add ``is_test``: a stable pseudo-random ``test_percent`` share of rows chosen by content hash."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]), F.lit(100))
    return df.withColumn("is_test", bucket < test_percent)


def income_label(salary: F.Column) -> F.Column:
    """1.0 for the high income class (``>50K``, also spelled ``>50K.``), 0.0 for the low one, else NULL."""
    base = F.regexp_replace(salary, r"\.$", "")
    return F.when(base == ">50K", 1.0).when(base == "<=50K", 0.0)


def census_salary_classifier(census: DataFrame, test_percent: int = 20) -> DataFrame:
    """Train logistic regression on most rows and score the held-out rest.

    Text columns are indexed (unseen and missing values get their own slot)
    and one-hot encoded; numbers are median-imputed. Returns the held-out
    rows' features that matter for reading the result, the true label, the
    predicted label and the probability of the high class.
    """
    data = census_clean(census).withColumn("label", income_label(F.col("salary")))
    data = hash_split(data.where(F.col("label").isNotNull()), test_percent)
    indexed = [f"{c}_idx" for c in CENSUS_CATEGORICAL]
    onehot = [f"{c}_vec" for c in CENSUS_CATEGORICAL]
    imputed = [f"{c}_num" for c in CENSUS_NUMERIC]
    stages = [
        StringIndexer(inputCols=list(CENSUS_CATEGORICAL), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=onehot, handleInvalid="keep"),
        Imputer(inputCols=list(CENSUS_NUMERIC), outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=onehot + imputed, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=False),
        LogisticRegression(maxIter=50, regParam=0.01),
    ]
    typed = data
    for c in CENSUS_NUMERIC:
        typed = typed.withColumn(c, F.col(c).cast("double"))
    train = typed.where(~F.col("is_test"))
    test = typed.where(F.col("is_test"))
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test)
    return scored.select(
        "age",
        "education",
        "occupation",
        "hours_per_week",
        "salary",
        F.col("label").cast("int").alias("label"),
        F.col("prediction").cast("int").alias("prediction"),
        vector_to_array("probability")[1].alias("p_high"),
    )


def census_segments(census: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """Cluster people by age, hours, education number and capital columns with k-means.

    Features are median-imputed and standardised so capital amounts do not
    dominate; returns every row's features, its ``segment`` and its
    distance to that segment's centre.
    """
    data = census.select(*[F.col(c).cast("double").alias(c) for c in SEGMENT_FEATURES])
    filled = [f"{c}_f" for c in SEGMENT_FEATURES]
    prep = Pipeline(
        stages=[
            Imputer(inputCols=list(SEGMENT_FEATURES), outputCols=filled, strategy="median"),
            VectorAssembler(inputCols=filled, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        ]
    ).fit(data)
    prepared = prep.transform(data)
    model = KMeans(k=k, seed=seed, maxIter=40).fit(prepared)
    centers = model.clusterCenters()
    scored = model.transform(prepared)
    center_col = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
    vec = vector_to_array("features")
    own = F.element_at(center_col, F.col("prediction") + 1)
    dist = F.sqrt(F.aggregate(F.zip_with(vec, own, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x))
    return scored.select(
        *SEGMENT_FEATURES, F.col("prediction").cast("int").alias("segment"), dist.alias("distance_to_centre")
    )


def film_recommendations(
    rental: DataFrame,
    inventory: DataFrame,
    film: DataFrame,
    k: int = 5,
    groups: int = 16,
    prior: int = 10,
    fit_customers: int = 200_000,
    seed: int = 3,
) -> DataFrame:
    """``customer_id, film_id, score, rank``: ``k`` films for each customer that similar customers rented.

    Customers are grouped by the films they rented, rare films weighing more: k-means is fitted
    on about ``fit_customers`` of them and places all; with fewer than ``groups`` different
    tastes all are one group. ``score`` is the share of a group that rented a film; ``prior``
    customers of average taste are added to each group, so small groups lean on everybody's
    choice. Each customer gets the first films of the group's ranking that they haven't
    rented, fewer than ``k`` only if they rented nearly all films.

    A customer with n rented films looks at the first n + ``k`` places, so the work grows
    with the rentals and not with customers times films.
    """
    ensure_checkpoint_dir(rental.sparkSession)
    seen = (
        unique_rentals(rental.select("rental_id", "customer_id", "inventory_id"))
        .join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .join(film.select("film_id"), "film_id", "left_semi")
        .select("customer_id", "film_id")
        .distinct()
        .checkpoint()
    )
    customers = seen.groupBy("customer_id").agg(F.sort_array(F.collect_list(F.col("film_id").cast("string"))).alias("films"))
    total = customers.count()
    if not total:
        return seen.select("customer_id", "film_id", F.lit(0.0).alias("score"), F.lit(0).alias("rank"))
    hashed = [HashingTF(inputCol="films", outputCol="counts", numFeatures=4096), IDF(inputCol="counts", outputCol="weights")]
    chosen = customers.where(F.pmod(F.xxhash64(F.lit(seed), "customer_id"), F.lit(total)) < fit_customers)
    taste = Pipeline(stages=[*hashed, Normalizer(inputCol="weights", outputCol="taste")]).fit(chosen)
    placed = taste.transform(customers).withColumn("group", F.lit(0))
    if taste.transform(chosen).select("taste").distinct().limit(groups).count() == groups:  # k-means needs a point for each group
        model = KMeans(featuresCol="taste", predictionCol="group", k=groups, seed=seed).fit(taste.transform(chosen))
        placed = model.transform(placed.drop("group"))
    grouped = placed.select("customer_id", "group", F.size("films").alias("n_seen")).checkpoint()

    members = grouped.groupBy("group").agg(F.count("*").alias("members"))
    renters = seen.join(grouped, "customer_id").groupBy("group", "film_id").agg(F.count("*").alias("renters"))
    # Every film in every group: the groups are few, whatever the number of customers.
    overall = renters.groupBy("film_id").agg((F.sum("renters") / total).alias("share"))
    every = overall.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).join(members, "group")
    liked = every.join(renters, ["group", "film_id"], "left").select(
        "group", "film_id", ((F.coalesce("renters", F.lit(0)) + prior * F.col("share")) / (F.col("members") + prior)).alias("score")
    )
    by_score = Window.partitionBy("group").orderBy(F.desc("score"), "film_id")
    ranking = liked.withColumn("place", F.row_number().over(by_score))

    places = grouped.select("customer_id", "group", F.explode(F.sequence(F.lit(1), F.col("n_seen") + k)).alias("place"))
    unseen = places.join(ranking, ["group", "place"]).join(seen, ["customer_id", "film_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy("place"))
    return unseen.select("customer_id", "film_id", "score", rank.alias("rank")).where(F.col("rank") <= k)
