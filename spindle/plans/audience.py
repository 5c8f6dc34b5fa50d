"""Renters and what they watch: films per renter, spells of renting, people behind sign-ups, and the co-star graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spindle.functions.dates import MICROS_PER_HOUR, micros_between, wall_micros
from spindle.functions.text import WHITESPACE
from spindle.operators.graph import connected_components, shared_group_rank
from spindle.operators.relational import ROWS_PER_PART
from spindle.plans.rentals import film_actor_pairs, unique_rentals
from spindle.session import ensure_checkpoint_dir

# log2 of the HyperLogLog bucket count: 2^14 buckets give a relative
# standard error near 0.8%, so a 5% error is more than six standard errors.
HLL_LG_K = 14


def approx_distinct_renters_per_film(rental: DataFrame, inventory: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct customers who rented each film.

    A HyperLogLog sketch of customer ids is built per copy (map-side partial
    aggregation, so a hot copy or customer never travels whole), copies are
    tied to films, and the copy sketches are merged per film. Repeated rental
    rows are exact copies and cannot change a distinct count, so no
    de-duplication shuffle is needed. Rentals of copies missing from
    inventory drop out.
    """
    per_copy = rental.groupBy("inventory_id").agg(F.hll_sketch_agg("customer_id", lg_k).alias("sketch"))
    per_film = (
        per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )
    return per_film.select("film_id", F.hll_sketch_estimate("sketch").cast("double").alias("renters_estimate"))


EXACT_RENTERS_PER_FILM_SQL = """
SELECT i.film_id, CAST(count(DISTINCT r.customer_id) AS DOUBLE) AS renters_estimate
FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id GROUP BY i.film_id
"""


def actor_costar_components(film_actor: DataFrame) -> DataFrame:
    """Connected components of actors linked by shared films; ids are each component's smallest actor."""
    return connected_components(film_actor_pairs(film_actor), "actor_id", "film_id")



def actor_centrality(film_actor: DataFrame) -> DataFrame:
    """Per actor, other actors who share a film, and a score of how central the actor is among them.

    Distinct co-stars are counted over pairs of a cast, which stay few as casts do.
    """
    cast = film_actor_pairs(film_actor)
    other = cast.select("film_id", F.col("actor_id").alias("other_id"))
    pairs = cast.join(other, "film_id").where("actor_id <> other_id").select("actor_id", "other_id").distinct()
    costars = pairs.groupBy("actor_id").agg(F.count("*").alias("costars"))
    ranked = shared_group_rank(cast, "actor_id", "film_id")
    return ranked.join(costars, "actor_id", "left").select("actor_id", F.coalesce("costars", F.lit(0)).cast("bigint").alias("costars"), "score")


def renter_spells(rental: DataFrame, max_gap_hours: int = 168) -> DataFrame:
    """Each renter's history cut wherever more than ``max_gap_hours`` pass between two rentals.

    Rentals within one stretch of that length belong together anyway, so they are summed up
    first; however often a renter rents, only a row per stretch is put in order.
    """
    gap = max_gap_hours * MICROS_PER_HOUR
    stretch = F.floor(wall_micros("rental_date") / F.lit(gap)).alias("stretch")
    once = unique_rentals(rental.select("rental_id", "customer_id", "rental_date"))
    parts = once.groupBy("customer_id", stretch).agg(F.min("rental_date").alias("first"), F.max("rental_date").alias("last"), F.count("*").alias("n"))
    order = Window.partitionBy("customer_id").orderBy("stretch")
    opens = F.coalesce(micros_between(F.lag("last").over(order), "first") > gap, F.lit(True))
    return (
        parts.withColumn("opens", opens.cast("int"))
        .withColumn("spell", F.sum("opens").over(order))
        .groupBy("customer_id", "spell")
        .agg(F.min("first").alias("first_rental"), F.max("last").alias("last_rental"), F.sum("n").alias("rentals"))
        .drop("spell")
    )


RENTER_SPELLS_SQL = """
WITH r AS (SELECT DISTINCT rental_id, customer_id, rental_date FROM rental),
g AS (SELECT *, coalesce(rental_date - lag(rental_date) OVER w > INTERVAL 168 HOUR, true) AS opens
  FROM r WINDOW w AS (PARTITION BY customer_id ORDER BY rental_date, rental_id)),
s AS (SELECT *, count_if(opens) OVER (PARTITION BY customer_id ORDER BY rental_date, rental_id) AS spell FROM g)
SELECT customer_id, min(rental_date) AS first_rental, max(rental_date) AS last_rental, count(*) AS rentals
FROM s GROUP BY customer_id, spell
"""


def _pair_parts(renters: DataFrame, films: int) -> int | None:
    """Parts to spread ``renters`` over so that none makes too many pairs of their ``count`` films at once.

    A task holds each different pair once. If there are more pairs than ``films`` can form, they
    repeat, and large tasks send fewer of them on; the planner then chooses the parts (None).
    """
    pairs = renters.agg(F.sum(F.expr("count * (count - 1) div 2"))).first()[0] or 0
    return -(-pairs // ROWS_PER_PART) if 0 < pairs < films * (films - 1) // 2 else None


def films_rented_together(rental: DataFrame, inventory: DataFrame, min_renters: int = 20) -> DataFrame:
    """Every set of two or more films that at least ``min_renters`` renters have all rented, and how many have.

    Pairs are counted first, and larger sets grow from them a film at a time. The few renters of
    most films, at most half of ``min_renters``, don't take part in making pairs, as one of them
    may have rented most of the catalogue. Enough of the others must have a pair in any case, and
    only such pairs are looked up in what these few rented.
    """
    ensure_checkpoint_dir(rental.sparkSession)
    seen = rental.select("customer_id", "inventory_id").distinct().join(inventory.select("inventory_id", "film_id"), "inventory_id")
    # Rentals without a customer count as one renter's, so their renter needs a value that joins.
    pairs = seen.select(F.coalesce(F.col("customer_id").cast("string"), F.lit("")).alias("renter"), "film_id").distinct()
    often = pairs.groupBy("film_id").count().where(F.col("count") >= min_renters).select("film_id")
    rented = pairs.join(often, "film_id").select("renter", "film_id").checkpoint()

    few = min_renters // 2
    films = rented.groupBy("renter").count().checkpoint()
    busiest = films.orderBy(F.desc("count"), "renter").limit(few).select("renter").checkpoint()
    others = rented.join(F.broadcast(busiest), "renter", "left_anti")
    catalogue = rented.agg(F.approx_count_distinct("film_id")).first()[0]
    parts = _pair_parts(films.join(F.broadcast(busiest), "renter", "left_anti"), catalogue)
    if parts:
        others = others.repartition(parts, "renter")
    first, second = (others.select("renter", F.col("film_id").alias(x)) for x in ("film", "next"))
    sets = first.join(second, "renter").where("film < next").groupBy("film", "next").agg(F.count("*").alias("renters")).where(F.col("renters") >= min_renters - few)
    theirs = rented.join(F.broadcast(busiest), "renter", "left_semi").groupBy("film_id").agg(F.collect_list("renter").alias("who"))
    for x in ("film", "next"):
        sets = sets.join(theirs.select(F.col("film_id").alias(x), F.col("who").alias(f"{x}_who")), x, "left")
    shared = F.coalesce(F.array_size(F.array_intersect("film_who", "next_who")), F.lit(0))
    sets = sets.select("film", "next", (F.col("renters") + shared).alias("renters")).where(F.col("renters") >= min_renters).checkpoint()

    def who_has(having: DataFrame, longer: DataFrame) -> DataFrame:
        """Of the renters that have ``films``, those who also have ``next``, with the longer set."""
        asked = having.join(longer, "films").join(rented.withColumnRenamed("film_id", "next"), ["renter", "next"], "left_semi")
        return asked.select("renter", F.array_append("films", F.col("next")).alias("films"))

    links = sets.select("film", "next")
    having = who_has(rented.select("renter", F.array("film_id").alias("films")), links.select(F.array("film").alias("films"), "next"))
    sets = sets.select(F.array("film", "next").alias("films"), "renters")
    found = sets
    while True:
        longer = sets.select("films", F.element_at("films", -1).alias("film")).join(links, "film").select("films", "next")
        # A set can only be frequent if it is without its first film.
        rest = F.array_append(F.slice("films", 2, F.size("films")), F.col("next"))
        longer = longer.withColumn("rest", rest).join(sets.select(F.col("films").alias("rest")), "rest", "left_semi").drop("rest").checkpoint()
        if longer.isEmpty():
            return found
        grown = who_has(having, longer).checkpoint()
        sets = grown.groupBy("films").agg(F.count("*").alias("renters")).where(F.col("renters") >= min_renters).checkpoint()
        having = grown.join(sets, "films", "left_semi")
        found = found.union(sets)


def _full_name(first: Column, last: Column) -> Column:
    """Both names in lower case with single blanks; null if either is missing or blank."""
    names = [F.btrim(F.regexp_replace(F.lower(x), f"[{WHITESPACE}]+", " ")) for x in (first, last)]
    return F.when((names[0] != "") & (names[1] != ""), F.concat_ws(" ", *names))


def _without_two(text: Column) -> Column:
    """``text`` and what is left of it without any one or two of its characters."""
    places = F.sequence(F.lit(1), F.length(text))
    one = lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))
    two = lambda i, j: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, j - i - 1), F.substring(text, j + 1, F.length(text)))
    later = lambda i: F.filter(places, lambda j: j > i)
    pairs = F.flatten(F.transform(places, lambda i: F.transform(later(i), lambda j: two(i, j))))
    return F.array_distinct(F.concat(F.array(text), F.transform(places, one), pairs))


def signup_people(signup: DataFrame, crowd: int = 1000) -> DataFrame:
    """Per sign-up form, the person behind it: forms with one birth date and names at most two edits apart, directly or through others.

    Names of one birth date are compared with each other. Where a date, such as a placeholder,
    has more than ``crowd`` names, they meet by what is left of them instead: two names that near
    to each other are equal once at most two characters are taken from each.
    """
    ensure_checkpoint_dir(signup.sparkSession)
    forms = signup.select("signup_id", "birth_date", _full_name(F.col("first_name"), F.col("last_name")).alias("full_name"))
    names = forms.where("birth_date is not null and full_name is not null").groupBy("birth_date", "full_name").agg(F.min("signup_id").alias("first_id"), F.count("*").alias("forms")).checkpoint()
    dates = names.groupBy("birth_date").agg(F.count("*").alias("names")).where("names > 1")
    shared = names.join(dates, "birth_date").select("first_id", "full_name", "birth_date", "names")
    near = []
    for part, key in ((shared.where(F.col("names") <= crowd), F.lit(0)), (shared.where(F.col("names") > crowd), F.explode(_without_two(F.col("full_name"))))):
        keys = part.select("first_id", "full_name", "birth_date", key.alias("left")).select("first_id", "full_name", "birth_date", F.xxhash64("birth_date", "left").alias("key"))
        other = keys.select(F.col("first_id").alias("other_id"), F.col("full_name").alias("other_name"), "key", F.col("birth_date").alias("other_date"))
        # The planner doesn't know how many keys a name has, and would send them all to every task.
        pairs = keys.hint("merge").join(other, "key").where((F.col("other_id") < F.col("first_id")) & (F.col("birth_date") == F.col("other_date")))
        near.append(pairs.where(F.levenshtein("full_name", "other_name", 2) >= 0).select("first_id", "other_id"))
    near = near[0].union(near[1].distinct())
    links = near.select("first_id", "other_id").union(names.select("first_id", "first_id"))
    people = connected_components(links, "first_id", "other_id").select("first_id", F.col("component_id").alias("person_id"))
    known = names.join(people, "first_id")
    known = known.join(known.groupBy("person_id").agg(F.sum("forms").alias("signups")), "person_id").select("birth_date", "full_name", "person_id", "signups")
    return forms.join(known, ["birth_date", "full_name"], "left").select(
        "signup_id", F.coalesce("person_id", "signup_id").alias("person_id"), F.coalesce("signups", F.lit(1)).cast("bigint").alias("signups")
    )
