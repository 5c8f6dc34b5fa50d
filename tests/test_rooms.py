import pytest

from oracle_check import assert_matches
from spindle.plans import queries, rooms

CASES = [
    ("students_per_room", rooms.STUDENTS_PER_ROOM_SQL),
    ("rooms_by_name_occupancy", rooms.ROOMS_BY_NAME_OCCUPANCY_SQL),
    ("youngest_rooms", rooms.YOUNGEST_ROOMS_SQL),
    ("room_age_spread", rooms.ROOM_AGE_SPREAD_SQL),
    ("room_oldest_resident", rooms.ROOM_OLDEST_RESIDENT_SQL),
    ("mixed_sex_rooms", rooms.MIXED_SEX_ROOMS_SQL),
    ("student_birth_dates", rooms.STUDENT_BIRTH_DATES_SQL),
    ("room_load_validation", rooms.ROOM_LOAD_VALIDATION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, sql):
    base = f"{data_root}/{folder}"
    assert_matches(getattr(queries, name)(spark, base), sql, base)


def test_empty_rooms_count_zero(spark):
    room_rows = spark.createDataFrame([(1, "A"), (2, "B"), (2, "B"), (3, None)], "id bigint, name string")
    student_rows = spark.createDataFrame(
        [
            (10, "x", "2001-05-04T00:00:00", "M", 1),
            (10, "x", "2001-05-04T00:00:00", "M", 1),
            (11, "y", "2002-13-01", "F", 1),
            (12, "z", None, "f", 9),
        ],
        "id bigint, name string, birthday string, sex string, room bigint",
    )
    got = {r.room_id: r.student_count for r in rooms.students_per_room(room_rows, student_rows).collect()}
    assert got == {1: 2, 2: 0, 3: 0}


def test_birthday_forms(spark):
    # Made-up birthday texts covering the exported forms and broken ones.
    texts = [
        ("2001-05-04T00:00:00.000000", "2001-05-04"),
        ("2001-05-04", "2001-05-04"),
        ("2001-05-04T10:00:00+02:00", "2001-05-04"),
        ("04/05/2001", None),
        ("2001-13-01", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "id bigint, birthday string")
    got = {
        r.id: (r.birth_date.isoformat() if r.birth_date else None)
        for r in rooms.student_birth_dates(df).collect()
    }
    assert got == {i: want for i, (_, want) in enumerate(texts)}
