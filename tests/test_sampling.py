"""Tests that seeded sampling has the expected distributions, preserves existing values and ignores partitioning."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from salesmart import shop
from salesmart.enrichment import people
from salesmart.enrichment.privacy import shuffle_columns
from salesmart.functions.draws import KeyedRandom
from salesmart.operators import sampling
from salesmart.queries import enrichment
from salesmart.queries.customers import customers_under_quota
from salesmart.schemas import NAME_FIELDS, PERSON_FIELDS, LOCATION_FIELDS
from salesmart.scratch import create_inline_table
from salesmart.sources.dataset import Dataset
from salesmart.sources.sheets import get_populated_cities
from tests.helpers import assert_counts_near, rows_of, collect_column

DICE = KeyedRandom(1, ("id",))


def is_adult(birthdate, as_of):
    return (birthdate.year + 18, birthdate.month, birthdate.day) <= (
        as_of.year,
        as_of.month,
        as_of.day,
    )


def test_weighted_sampler_samples_by_weight_within_each_group(
    spark, without_broadcasts
):
    candidates = [
        ("x", "a", 50),
        ("x", "b", 3),
        ("x", "c", 1),
        ("x", "d", 46),
        ("y", "e", 7),
    ]
    candidates_df = create_inline_table(
        spark, candidates, "kind string, name string, size int"
    )
    sampler = sampling.WeightedSampler(candidates_df, ["name"], ["kind"], F.col("size"))
    df = spark.range(30_000).withColumn(
        "kind", F.get(F.lit(["x", "y", "z"]), (F.col("id") / 10_000).cast("int"))
    )
    counts = Counter(
        rows_of(
            sampler.fill(df, {"name": "name"}, DICE, [F.col("kind")]), "kind", "name"
        )
    )
    expected = {("x", "a"): 5000, ("x", "b"): 300, ("x", "c"): 100, ("x", "d"): 4600}
    assert counts.total() == 30_000
    assert_counts_near(counts, {**expected, ("y", "e"): 10_000, ("z", None): 10_000})


def test_cities_are_assigned_in_proportion_to_population(spark, data_dir):
    data = Dataset(spark, data_dir)
    cities = rows_of(get_populated_cities(data.table("cities")))
    assigned = rows_of(enrichment.assign_cities(spark, data_dir))
    per_capita = len(assigned) / sum(city[3] for city in cities)
    assert [row[0] for row in assigned] == collect_column(data.customers, "id")
    assert_counts_near(
        Counter(row[1:] for row in assigned),
        {city[:3]: city[3] * per_capita for city in cities},
    )


def test_imputed_names_match_sampled_gender(spark, data_dir):
    data = Dataset(spark, data_dir)
    candidates = defaultdict(list)
    for kind, gender, spelling in rows_of(
        data.table("person_names").dropna(), "kind", "gender", "spelling"
    ):
        candidates[kind, gender].append(spelling)
    imputed = rows_of(enrichment.fill_names(spark, data_dir))
    for (_, *original), (_, *names, gender) in zip(
        rows_of(data.customers, "id", *NAME_FIELDS), imputed, strict=True
    ):
        assert gender in (shop.GENDERS if None in original else [None])
        for kind, old, new in zip(NAME_FIELDS, original, names, strict=True):
            assert new in (
                [old] if old is not None else candidates[kind, gender] or [None]
            )
    gender_counts = Counter(row[-1] for row in imputed if row[-1])
    assert_counts_near(
        gender_counts, dict.fromkeys(shop.GENDERS, gender_counts.total() / 2)
    )


def test_imputed_addresses_come_from_the_same_city(spark, data_dir):
    data = Dataset(spark, data_dir)
    donors = defaultdict(list)
    for region, city, address in rows_of(
        data.table("addresses").dropna(), *LOCATION_FIELDS
    ):
        donors[region, city].append(address)
    imputed = rows_of(enrichment.fill_addresses(spark, data_dir))
    for original, row in zip(
        rows_of(data.customers, "id", *LOCATION_FIELDS), imputed, strict=True
    ):
        if original[3] is None and donors[original[1:3]]:
            assert row in [
                (*original[:3], address, "filled") for address in donors[original[1:3]]
            ]
        else:
            assert row == (*original, "no_donor" if original[3] is None else "kept")


def test_imputed_dates_satisfy_business_rules(spark, data_dir):
    original = rows_of(
        Dataset(spark, data_dir).customers, "id", "registered_at", "birthdate"
    )
    imputed = rows_of(enrichment.fill_customer_dates(spark, data_dir))
    for (_, old_time, old_birth), row in zip(original, imputed, strict=True):
        _, time, birth, time_imputed, birth_imputed = row
        assert time_imputed == (old_time is None)
        assert birth_imputed == (
            old_birth is None and is_adult(shop.EARLIEST_BIRTHDATE, time)
        )
        assert (
            datetime(2023, 1, 1) <= time < datetime(2024, 9, 1)
            if time_imputed
            else time == old_time
        )
        assert (
            birth >= shop.EARLIEST_BIRTHDATE and is_adult(birth, time)
            if birth_imputed
            else birth == old_birth
        )


def test_imputed_dates_and_categories_follow_expected_distributions(spark):
    row_count = 60_900
    types = {"registered_at": "timestamp_ntz", "birthdate": "date", "category": "int"}
    nulls_df = spark.range(row_count).withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in types.items()}
    )
    imputed_df = people.fill_categories(people.fill_dates(nulls_df, DICE), DICE)
    days = [shop.OPENING_DAY + timedelta(days=day) for day in range(609)]
    assert_counts_near(
        Counter(time.date() for time in collect_column(imputed_df, "registered_at")),
        dict.fromkeys(days, 100),
    )
    expected_tier_counts = {
        tier: row_count * weight / 101
        for tier, weight in enumerate([11, 20, 50, 17, 3])
    }
    assert_counts_near(
        Counter(collect_column(imputed_df, "category")), expected_tier_counts
    )

    registered_df = nulls_df.withColumn(
        "registered_at", F.lit("1955-09-03 12:00:00").cast("timestamp_ntz")
    )
    birthdate_counts = Counter(
        collect_column(people.fill_dates(registered_df, DICE), "birthdate")
    )
    assert_counts_near(
        birthdate_counts, {date(1937, 9, day): row_count / 3 for day in (1, 2, 3)}
    )


def test_signup_imputation_preserves_existing_values_and_fills_nulls_consistently(
    spark, data_dir
):
    data = Dataset(spark, data_dir)
    cities = rows_of(get_populated_cities(data.table("cities")), "region", "city")
    addresses = set(rows_of(data.table("addresses").dropna(), *LOCATION_FIELDS))
    cities_with_addresses = {address[:2] for address in addresses}
    imputed = rows_of(enrichment.complete_signups(spark, data_dir))
    for old, new in zip(rows_of(data.table("signups")), imputed, strict=True):
        assert all(
            original in (None, value) for original, value in zip(old, new, strict=True)
        )
        matching_cities = [
            city
            for city in cities
            if old[4] in (None, city[0]) and old[5] in (None, city[1])
        ]
        assert new[4:6] in (matching_cities or [old[4:6]])
        if old[6] is None:
            assert (
                new[4:7] in addresses
                if new[4:6] in cities_with_addresses
                else new[6] is None
            )
        assert None not in new[8:]


def test_imputation_depends_on_seed_but_not_partitioning(spark, sample_dir):
    signups, *lookups = map(
        Dataset(spark, sample_dir).table,
        ("signups", "cities", "addresses", "person_names"),
    )

    def impute(seed, transform):
        result_df = people.fill_customer_fields(
            *map(transform, (signups, *lookups)), KeyedRandom(seed, ("signup_no",))
        )
        return rows_of(result_df, "signup_no", *PERSON_FIELDS)

    baseline = impute(1, lambda df: df)
    assert impute(1, lambda df: df.repartition(5)) == baseline
    assert impute(2, lambda df: df) != baseline


def test_quota_sample_matches_requested_total_and_respects_quotas(spark, data_dir):
    sampled = rows_of(enrichment.quota_sample(spark, data_dir))
    assert [row[:2] for row in sampled] == rows_of(
        customers_under_quota(spark, data_dir), "customer_id", "remaining"
    )
    assert all(0 <= draws <= remaining for _, remaining, draws in sampled)
    assert sum(row[2] for row in sampled) == sum(row[1] for row in sampled) // 4


def test_larger_quota_does_not_increase_probability_per_draw(spark):
    df = spark.range(20_000).withColumn(
        "quota", F.when(F.col("id") < 10_000, 1).otherwise(9)
    )
    sampled = rows_of(sampling.quota_sample(df, "id", "quota", 12_000, seed=1))
    selected_by_quota = Counter(quota for _, quota, draws in sampled if draws)
    assert_counts_near(
        selected_by_quota, dict.fromkeys([1, 9], selected_by_quota.total() / 2)
    )
    assert (
        rows_of(sampling.quota_sample(df.repartition(7), "id", "quota", 12_000, seed=1))
        == sampled
    )


def test_quotas_can_be_exhausted_but_not_exceeded(spark, monkeypatch):
    monkeypatch.setattr(sampling, "REPEATS_PER_CHUNK", 4)
    df = create_inline_table(
        spark, [(1, 0), (2, 1), (3, 9), (4, None), (5, -2)], "id int, quota int"
    )
    assert rows_of(
        sampling.quota_sample(df, "id", "quota", 10, seed=1).filter("draws > 0")
    ) == [(2, 1, 1), (3, 9, 9)]
    with pytest.raises(ValueError, match="cannot make 11 draws"):
        sampling.quota_sample(df, "id", "quota", 11, seed=1)


def test_quota_sample_is_independent_of_chunk_size(spark, monkeypatch):
    df = spark.range(40).withColumn("quota", F.col("id"))
    baseline = rows_of(sampling.quota_sample(df, "id", "quota", 500, seed=1))
    monkeypatch.setattr(sampling, "REPEATS_PER_CHUNK", 7)
    assert rows_of(sampling.quota_sample(df, "id", "quota", 500, seed=1)) == baseline


def test_name_shuffle_permutes_values_and_preserves_counts_and_nulls(spark, data_dir):
    customers = Dataset(spark, data_dir).customers
    before = rows_of(customers, "id", *NAME_FIELDS)
    after = rows_of(enrichment.shuffle_customer_names(spark, data_dir))
    for old, new in list(zip(zip(*before), zip(*after), strict=True))[1:]:
        assert Counter(old) == Counter(new) and [name is None for name in old] == [
            name is None for name in new
        ]
        counts = Counter(name for name in old if name is not None)
        unchanged = sum(
            old_name == new_name
            for old_name, new_name in zip(old, new, strict=True)
            if old_name is not None
        )
        assert_counts_near(
            Counter(kept=unchanged),
            {"kept": sum(count**2 for count in counts.values()) / counts.total()},
        )
    assert (
        rows_of(
            shuffle_columns(
                customers.repartition(5), "id", NAME_FIELDS, enrichment.SEED
            )
        )
        == after
    )
    assert rows_of(shuffle_columns(customers, "id", NAME_FIELDS, seed=2)) != after
