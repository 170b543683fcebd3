"""Imputation of missing customer fields with plausible values.

Non-null values are preserved, nulls with no candidate stay null, and the same ``KeyedRandom`` gives the same result.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import shop
from salesmart.functions.calendar import Period
from salesmart.functions.customers import last_adult_birthdate, tier_of
from salesmart.functions.draws import KeyedRandom
from salesmart.operators.rows import all_not_null, drop_incomplete
from salesmart.operators.sampling import WeightedSampler, with_weight_ranges
from salesmart.schemas import NAME_FIELDS
from salesmart.scratch import materialize
from salesmart.sources.sheets import get_populated_cities

REGISTRATION_PERIOD = Period(shop.OPENING_DAY, shop.ANALYSIS_END)


def build_city_weight_ranges(cities: DataFrame) -> DataFrame:
    """Return each city's cumulative population range, in sheet order, along with the ``total`` population."""
    candidates = get_populated_cities(cities)
    total = candidates.agg(F.sum("population")).scalar()
    return with_weight_ranges(
        candidates, F.col("population"), ["sheet_row"]
    ).withColumn("total", total)


def assign_cities(people: DataFrame, cities: DataFrame, rng: KeyedRandom) -> DataFrame:
    """Assign each person a new ``city_row``, ``region`` and ``city`` by population-weighted sampling."""
    sampler = WeightedSampler(
        get_populated_cities(cities), ["sheet_row"], weight=F.col("population")
    )
    return sampler.fill(
        people.drop("region", "city"),
        {"city_row": "sheet_row", "region": "region", "city": "city"},
        rng,
    )


def fill_places(people: DataFrame, cities: DataFrame, rng: KeyedRandom) -> DataFrame:
    """Impute province and city by sampling one city, weighted by population, that matches whichever is known."""
    null_string = F.lit(None).cast("string")
    match_keys = [
        F.struct(region.alias("given_region"), city.alias("given_city"))
        for region, city in [
            (F.col("region"), null_string),
            (null_string, F.col("city")),
            (null_string, null_string),
        ]
    ]
    candidates = get_populated_cities(cities).select(
        "*", F.inline(F.array(*match_keys))
    )
    sampler = WeightedSampler(
        candidates, ["sheet_row"], ["given_region", "given_city"], F.col("population")
    )
    return sampler.fill(
        people,
        {"region": "region", "city": "city"},
        rng,
        [F.col("region"), F.col("city")],
    )


def fill_addresses(
    people: DataFrame, addresses: DataFrame, rng: KeyedRandom
) -> DataFrame:
    """Impute addresses from known ones in the same province and city, recording each row's outcome in ``status``."""
    sampler = WeightedSampler(
        drop_incomplete(addresses), ["sheet_row"], ["region", "city"]
    )
    flagged = people.withColumn("status", F.when(F.col("address").isNotNull(), "kept"))
    filled = sampler.fill(
        flagged, {"address": "address"}, rng, [F.col("region"), F.col("city")]
    )
    fill_status = F.when(F.col("address").isNull(), "no_donor").otherwise("filled")
    return filled.withColumn("status", F.coalesce("status", fill_status))


def fill_names(
    people: DataFrame, person_names: DataFrame, rng: KeyedRandom
) -> DataFrame:
    """Impute name fields from the name lookup, using a single ``drawn_gender`` per person."""
    sampler = WeightedSampler(
        drop_incomplete(person_names), ["sheet_row"], ["kind", "gender"]
    )
    people = people.withColumn(
        "drawn_gender",
        F.when(~all_not_null(NAME_FIELDS), rng.one_of("gender", shop.GENDERS)),
    )
    for field in NAME_FIELDS:
        people = sampler.fill(
            people, {field: "spelling"}, rng, [F.lit(field), F.col("drawn_gender")]
        )
    return people


def fill_dates(
    people: DataFrame,
    rng: KeyedRandom,
    registration_period: Period = REGISTRATION_PERIOD,
    earliest_birthdate: date = shop.EARLIEST_BIRTHDATE,
) -> DataFrame:
    """Impute registration times within a period, then birth dates such that the person is an adult at registration."""
    birthdate = rng.day(
        "birthdate", F.lit(earliest_birthdate), last_adult_birthdate("registered_at")
    )
    return (
        people.withColumn("registration_filled", F.col("registered_at").isNull())
        .withColumn(
            "registered_at",
            F.coalesce(
                "registered_at", rng.second("registered_at", registration_period)
            ),
        )
        .withColumn(
            "birthdate_filled", F.col("birthdate").isNull() & birthdate.isNotNull()
        )
        .withColumn("birthdate", F.coalesce("birthdate", birthdate))
    )


def fill_categories(people: DataFrame, rng: KeyedRandom) -> DataFrame:
    """Impute categories by mapping a uniform random score to a tier."""
    score = rng.below("category", shop.MAX_TIER_SCORE + 1)
    return people.withColumn("category", F.coalesce("category", tier_of(score)))


def fill_customer_fields(
    people: DataFrame,
    cities: DataFrame,
    addresses: DataFrame,
    person_names: DataFrame,
    rng: KeyedRandom,
    registration_period: Period = REGISTRATION_PERIOD,
) -> DataFrame:
    """Impute all missing customer fields in dependency order."""
    # Materialize here: with all the joins in one stage, the generated code is too large for the JVM to compile.
    filled = materialize(
        fill_addresses(fill_places(people, cities, rng), addresses, rng)
    )
    filled = fill_dates(fill_names(filled, person_names, rng), rng, registration_period)
    return fill_categories(filled, rng).select(*people.columns)
