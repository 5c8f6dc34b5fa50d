"""Declared schemas of the three workloads and a reader that applies them.

Tables are read with an explicit schema, never by inference, so a file that
drifts from the model fails at the scan instead of producing silently retyped
columns. Timestamps are zone-less (``TIMESTAMP_NTZ``) and money is decimal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ROOMS = _schema(("id", _L), ("name", _S))
STUDENTS = _schema(("id", _L), ("name", _S), ("birthday", _S), ("sex", _S), ("room", _L))

CATEGORY = _schema(("category_id", _L), ("name", _S), ("last_update", _TS))
FILM = _schema(
    ("film_id", _L),
    ("title", _S),
    ("description", _S),
    ("release_year", _L),
    ("rental_duration", _L),
    ("rental_rate", T.DecimalType(4, 2)),
    ("length", _L),
    ("replacement_cost", T.DecimalType(5, 2)),
    ("rating", _S),
    ("special_features", T.ArrayType(_S)),
    ("last_update", _TS),
)
ACTOR = _schema(("actor_id", _L), ("first_name", _S), ("last_name", _S), ("last_update", _TS))
FILM_ACTOR = _schema(("actor_id", _L), ("film_id", _L), ("last_update", _TS))
FILM_CATEGORY = _schema(("film_id", _L), ("category_id", _L), ("last_update", _TS))
INVENTORY = _schema(("inventory_id", _L), ("film_id", _L), ("store_id", _L), ("last_update", _TS))
RENTER = _schema(
    ("customer_id", _L),
    ("store_id", _L),
    ("first_name", _S),
    ("last_name", _S),
    ("email", _S),
    ("address_id", _L),
    ("address", _S),
    ("district", _S),
    ("city_id", _L),
    ("city", _S),
    ("active", _L),
    ("create_date", _TS),
)
RENTAL = _schema(
    ("rental_id", _L),
    ("rental_date", _TS),
    ("inventory_id", _L),
    ("customer_id", _L),
    ("return_date", _TS),
    ("staff_id", _L),
    ("last_update", _TS),
)
PAYMENT = _schema(
    ("payment_id", _L),
    ("customer_id", _L),
    ("staff_id", _L),
    ("rental_id", _L),
    ("amount", T.DecimalType(7, 2)),
    ("payment_date", _S),
)
RENTAL_CHANGE = _schema(
    ("change_id", _L),
    ("op", _S),
    ("rental_id", _L),
    ("rental_date", _TS),
    ("inventory_id", _L),
    ("customer_id", _L),
    ("return_date", _TS),
    ("staff_id", _L),
    ("last_update", _TS),
)
SIGNUP = _schema(
    ("signup_id", _L),
    ("store_id", _L),
    ("first_name", _S),
    ("last_name", _S),
    ("birth_date", T.DateType()),
    ("email", _S),
    ("city", _S),
    ("signed_at", _TS),
)
CENSUS = _schema(
    ("age", _L),
    ("workclass", _S),
    ("fnlwgt", _L),
    ("education", _S),
    ("education_num", _L),
    ("marital_status", _S),
    ("occupation", _S),
    ("relationship", _S),
    ("race", _S),
    ("sex", _S),
    ("capital_gain", _L),
    ("capital_loss", _L),
    ("hours_per_week", _L),
    ("native_country", _S),
    ("salary", _S),
)

SCHEMAS: dict[str, T.StructType] = {
    "rooms": ROOMS,
    "students": STUDENTS,
    "rooms_clean": ROOMS,
    "students_clean": STUDENTS,
    "category": CATEGORY,
    "film": FILM,
    "actor": ACTOR,
    "film_actor": FILM_ACTOR,
    "film_category": FILM_CATEGORY,
    "inventory": INVENTORY,
    "renter": RENTER,
    "rental": RENTAL,
    "payment": PAYMENT,
    "rental_change": RENTAL_CHANGE,
    "signup": SIGNUP,
    "census": CENSUS,
}

RENTAL_TABLES = (
    "category",
    "film",
    "actor",
    "film_actor",
    "film_category",
    "inventory",
    "renter",
    "rental",
    "payment",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one workload table stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor for the tables under one folder: ``Tables(spark, d).rental``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
