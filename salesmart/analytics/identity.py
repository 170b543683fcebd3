"""Identity resolution: find accounts that belong to the same person."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.analytics.customers import with_lifetime_sales
from salesmart.functions.parsing import normalize_text_or_null
from salesmart.operators.components import connected_components
from salesmart.operators.lookup import Lookup
from salesmart.operators.rows import drop_incomplete
from salesmart.schemas import NAME_FIELDS
from salesmart.scratch import materialize, materialize_to_parquet

MATCH_FIELDS = (*NAME_FIELDS, "birthdate", "address")


def link_accounts(customers: DataFrame) -> DataFrame:
    """Return edges between accounts that differ in at most one of the ``MATCH_FIELDS``.

    Each account gets one match key per omitted field. Accounts that share a key are linked to the
    lowest id rather than pairwise, which gives the same components with one edge per account and key.
    """
    normalized = customers.select(
        "id",
        *(
            normalize_text_or_null(F.col(name).cast("string")).alias(name)
            for name in MATCH_FIELDS
        ),
    )
    key_variants = (
        F.struct(
            F.lit(variant).alias("variant"),
            *(F.col(name).alias(f"detail_{n}") for n, name in enumerate(key_fields)),
        )
        for variant, key_fields in enumerate(
            combinations(MATCH_FIELDS, len(MATCH_FIELDS) - 1)
        )
    )
    account_keys = drop_incomplete(
        normalized.select("id", F.inline(F.array(*key_variants)))
    )
    key_columns = account_keys.columns[1:]
    shared_keys = account_keys.groupBy(*key_columns).agg(
        F.min("id").alias("lowest_id"), F.count("*").alias("accounts")
    )
    shared_keys = materialize(
        shared_keys.filter(F.col("accounts") > 1).drop("accounts")
    )
    return (
        Lookup(shared_keys, *key_columns)
        .attach_matching(account_keys)
        .select("id", "lowest_id")
    )


def resolve_identities(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Map each account to a ``person_id`` using connected components, with that person's account and order counts."""
    components = connected_components(link_accounts(customers)).withColumnRenamed(
        "node", "customer_id"
    )
    accounts = materialize_to_parquet(
        with_lifetime_sales(customers, sales)
        .join(components, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("root", "customer_id").alias("person_id"),
            "orders_count",
        )
    )
    person_totals = accounts.groupBy("person_id").agg(
        F.count("*").alias("accounts"), F.sum("orders_count").alias("orders")
    )
    return (
        Lookup(materialize(person_totals.filter(F.col("accounts") > 1)), "person_id")
        .attach(accounts)
        .select(
            "customer_id",
            "person_id",
            F.coalesce("accounts", F.lit(1)).alias("accounts"),
            F.coalesce("orders", "orders_count").alias("person_orders"),
        )
    )
