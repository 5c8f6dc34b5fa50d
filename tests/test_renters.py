from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from oracle_check import assert_matches
from spindle.functions.text import WHITESPACE
from spindle.plans import audience, history, operations, queries, rooms

CASES = [
    ("double_booked_rentals", operations.DOUBLE_BOOKED_RENTALS_SQL),
    ("revenue_subtotals", operations.REVENUE_SUBTOTALS_SQL),
    ("payment_rental_version", history.PAYMENT_RENTAL_VERSION_SQL),
    ("room_load_quarantine", rooms.ROOM_LOAD_QUARANTINE_SQL),
    ("renter_spells", audience.RENTER_SPELLS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, sql):
    base = f"{data_root}/{folder}"
    assert_matches(getattr(queries, name)(spark, base), sql, base)


def test_returned_copies_are_free_at_once(spark):
    rows = [(1, "01", "05"), (2, "05", "07"), (3, "06", None), (4, "06", "02"), (5, "06", "08"), (6, "09", "10")]
    day = lambda d: f"timestamp_ntz'2024-01-{d}'" if d else "cast(null as timestamp_ntz)"
    rental = spark.sql(" union all ".join(f"select {i}L rental_id, 7L inventory_id, {day(a)} rental_date, {day(b)} return_date" for i, a, b in rows))
    found = {r.rental_id: r.already_out for r in operations.double_booked_rentals(rental).collect()}
    assert found == {3: 1, 4: 2, 5: 2, 6: 1}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_centrality_solves_its_equation(spark, data_root, folder):
    film_actor = spark.read.parquet(f"{data_root}/{folder}/film_actor.parquet")
    casts = defaultdict(set)
    for row in film_actor.collect():
        casts[row.film_id].add(row.actor_id)
    actors = sorted(set().union(*casts.values()))
    place = {a: i for i, a in enumerate(actors)}
    ties = np.zeros((len(actors), len(actors)))
    for cast in casts.values():
        for a, b in combinations(cast, 2):
            ties[place[a], place[b]] += 1
            ties[place[b], place[a]] += 1
    total = ties.sum(axis=0)
    step = np.where(total > 0, ties / np.maximum(total, 1), 1 / len(actors))
    exact = np.linalg.solve(np.eye(len(actors)) - 0.85 * step, np.full(len(actors), 0.15 / len(actors)))
    found = {r.actor_id: (r.costars, r.score) for r in audience.actor_centrality(film_actor).collect()}
    assert {a: c for a, (c, _) in found.items()} == {a: int((ties[place[a]] > 0).sum()) for a in actors}
    assert np.allclose([found[a][1] for a in actors], exact, rtol=5e-4)


def test_film_sets_match_counting_them_level_by_level(spark, data_root):
    base, least = f"{data_root}/odd", 30
    rental, inventory = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("rental", "inventory"))
    film = {r.inventory_id: r.film_id for r in inventory.collect()}
    renters = defaultdict(set)
    for row in rental.collect():
        if row.inventory_id in film:
            renters[film[row.inventory_id]].add(row.customer_id)
    level = {(f,): who for f, who in renters.items() if len(who) >= least}
    single, wanted = dict(level), {}
    while level:
        level = {s + f: who & more for s, who in level.items() for f, more in single.items() if f[0] > s[-1] and len(who & more) >= least}
        wanted.update({s: len(who) for s, who in level.items()})
    found = audience.films_rented_together(rental, inventory, least).collect()
    assert wanted and {tuple(r.films): r.renters for r in found} == wanted and len(found) == len(wanted)
    assert audience.films_rented_together(rental, inventory, 10**6).count() == 0


def test_film_sets_with_a_renter_of_most_films(spark):
    # Renter 0 has every film; each other one has two neighbouring films.
    n = 4000
    rental = spark.range(n).selectExpr("explode(array(struct(0L c, id f), struct(id + 1 c, id f), struct(id + 1 c, id + 1 f))) x").selectExpr("x.c customer_id", "x.f inventory_id")
    inventory = spark.range(n).selectExpr("id inventory_id", "id film_id")
    found = {tuple(r.films): r.renters for r in audience.films_rented_together(rental, inventory, 2).collect()}
    assert found == {(i, i + 1): 2 for i in range(n - 1)}


def test_pairs_that_seldom_repeat_are_made_in_small_parts(spark):
    renters = spark.range(1000).selectExpr("id renter", "101L count")  # 5,050 pairs each
    assert audience._pair_parts(renters, 10_000) == 21
    assert audience._pair_parts(renters, 2000) is None
    assert audience._pair_parts(renters.limit(0), 10_000) is None


def test_film_sets_with_repeated_rentals_and_no_customer(spark):
    # Copies 0 to 2 are of films 0 to 2, copy 3 is of film 0 too, copy 9 is unknown; one renter has no id.
    rows = [(c, i) for c in (None, None, 1, 2) for i in (0, 1, 3)] + [(1, 2), (2, 2), (2, 9), (3, 9)]
    rental = spark.createDataFrame(rows, "customer_id bigint, inventory_id bigint")
    inventory = spark.createDataFrame([(0, 0), (1, 1), (2, 2), (3, 0)], "inventory_id bigint, film_id bigint")
    found = {tuple(r.films): r.renters for r in audience.films_rented_together(rental, inventory, 2).collect()}
    assert found == {(0, 1): 3, (0, 2): 2, (1, 2): 2, (0, 1, 2): 2}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_signup_people_match_comparing_all_names(spark, data_root, folder):
    forms = spark.read.parquet(f"{data_root}/{folder}/signup.parquet")
    clean = lambda name: " ".join("".join(" " if c in WHITESPACE else c for c in name or "").split(" ")).lower().split()
    days = defaultdict(list)
    person = {}
    for row in forms.collect():
        person[row.signup_id] = row.signup_id
        if row.birth_date and clean(row.first_name) and clean(row.last_name):
            days[row.birth_date].append((row.signup_id, " ".join(clean(row.first_name) + clean(row.last_name))))
    for day in days.values():
        for (a, x), (b, y) in combinations(day, 2):
            if abs(len(x) - len(y)) <= 2 and person[a] != person[b] and edits(x, y) <= 2:
                new, old = sorted((person[a], person[b]))
                person.update({i: new for i, _ in day if person[i] == old})
    sizes = defaultdict(int)
    for p in person.values():
        sizes[p] += 1
    found = {r.signup_id: (r.person_id, r.signups) for r in audience.signup_people(forms).collect()}
    assert max(sizes.values()) > 1 and found == {i: (p, sizes[p]) for i, p in person.items()}


def test_crowded_birth_dates_give_the_same_people(spark, data_root):
    forms = spark.read.parquet(f"{data_root}/odd/signup.parquet")
    people = lambda crowd: {tuple(r) for r in audience.signup_people(forms, crowd).collect()}
    assert people(1) == people(10**6)
