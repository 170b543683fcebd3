"""Customer table maintenance: cascading deletes, period reloads and signup upserts."""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.enrichment.people import REGISTRATION_PERIOD, fill_customer_fields
from salesmart.functions.calendar import Period, month_start
from salesmart.functions.draws import KeyedRandom
from salesmart.functions.parsing import normalize_text
from salesmart.operators.lookup import Lookup
from salesmart.operators.ordering import with_row_number
from salesmart.operators.rows import get_max_id, union_all
from salesmart.plans.orders import ORDERS
from salesmart.schemas import (
    CUSTOMER_SCHEMA,
    MAX_LENGTHS,
    NAME_FIELDS,
    PERSON_FIELDS,
    LOCATION_FIELDS,
    SIGNUP_SCHEMA,
)
from salesmart.scratch import materialize, materialize_to_parquet
from salesmart.sources.warehouse import Table, TableSpec, Warehouse

# ``signup_no`` references the customer's source signup, if known.
CUSTOMERS = TableSpec(
    "customers",
    f"{CUSTOMER_SCHEMA}, signup_no bigint, cohort date",
    partition_by="cohort",
)
REJECTED_SIGNUPS = TableSpec("unloadable_signups", f"{SIGNUP_SCHEMA}, reason string")
UNIDENTIFIED_SIGNUPS = TableSpec("unidentified_signups", SIGNUP_SCHEMA)
COMPLETED_SIGNUPS = TableSpec("completed_signups", SIGNUP_SCHEMA)


def store_customers(warehouse: Warehouse, customers: DataFrame) -> Table:
    """Overwrite the customer table with ``customers``."""
    return warehouse.store(
        CUSTOMERS, _with_cohort(customers).withColumn("signup_no", F.lit(None))
    )


def impute_signups(
    warehouse: Warehouse,
    signups: DataFrame,
    cities: DataFrame,
    addresses: DataFrame,
    person_names: DataFrame,
    seed: int,
    registration_period: Period = REGISTRATION_PERIOD,
) -> Table:
    """Impute missing signup fields from the lookup tables and store the result. Deterministic for a given seed."""
    imputed = fill_customer_fields(
        signups,
        cities,
        addresses,
        person_names,
        KeyedRandom(seed, ("signup_no",)),
        registration_period,
    )
    return warehouse.store(COMPLETED_SIGNUPS, imputed)


def delete_customers(
    warehouse: Warehouse, condition: Column, replacements: DataFrame | None = None
) -> None:
    """Delete customers matching ``condition``, cascade to their sales, and insert any ``replacements``.

    Sales are deleted first, so an interrupted run leaves no orphans and a retry still finds the customers to delete.
    Only affected partitions are rewritten.
    """
    customers = warehouse.table(CUSTOMERS)
    orders = warehouse.table(ORDERS)
    condition = F.coalesce(condition, F.lit(False))
    to_delete = customers.read().filter(condition)
    ids_to_delete = Lookup(
        materialize(to_delete.select(F.col("id").alias("customer_id"))), "customer_id"
    )
    if weeks := orders.partitions_of(
        ids_to_delete.attach_matching(orders.read().select("customer_id", "run_date"))
    ):
        orders.replace(
            ids_to_delete.unmatched(orders.read(weeks)),
            weeks,
            clustered=ids_to_delete.is_small,
        )
    to_insert = [] if replacements is None else [replacements]
    if cohorts := customers.partitions_of(union_all(to_delete, *to_insert)):
        customers.replace(
            union_all(customers.read(cohorts).filter(~condition), *to_insert), cohorts
        )


def reload_customers(warehouse: Warehouse, signups: DataFrame, period: Period) -> None:
    """Delete the customers registered in ``period`` and their sales, then load the period's signups.

    New ids continue from the maximum id before the delete, so ids are not reused. Invalid signups
    are written to ``REJECTED_SIGNUPS`` with a rejection reason.
    """
    too_long = reduce(
        or_,
        (
            F.length(field) > MAX_LENGTHS[field]
            for field in (*NAME_FIELDS, *LOCATION_FIELDS)
        ),
    )
    reason = (
        F.when(F.col("registered_at").isNull(), "undated")
        .when(~period.holds("registered_at"), "out_of_range")
        .when(too_long, "too_long")
    )
    warehouse.store(
        REJECTED_SIGNUPS,
        signups.withColumn("reason", reason).filter(reason.isNotNull()),
    )
    new_customers = _build_new_customer_rows(
        warehouse.table(CUSTOMERS), signups.filter(reason.isNull())
    )
    delete_customers(
        warehouse, period.holds("registered_at"), materialize(new_customers)
    )


def upsert_customers(warehouse: Warehouse, signups: DataFrame) -> DataFrame:
    """Upsert each person's latest signup and return the ``id`` and ``action`` of every change.

    The natural key is the three name fields (case-insensitive) plus birth date. If the signup has an
    address, all matching customers are updated with its location; unmatched signups are inserted.
    Signups with an incomplete key are written to ``UNIDENTIFIED_SIGNUPS``.
    """
    customers = warehouse.table(CUSTOMERS)
    warehouse.store(UNIDENTIFIED_SIGNUPS, signups.filter(~_has_person_key()))
    latest_signups = materialize_to_parquet(
        _with_person_key(signups)
        .groupBy("person")
        .agg(F.max_by(F.struct(*signups.columns), "signup_no").alias("signup"))
        .select("person", "signup.*")
    )
    location_lookup = Lookup(
        latest_signups.select("person", *LOCATION_FIELDS), "person"
    )
    matched = materialize_to_parquet(
        location_lookup.attach_matching(
            _with_person_key(customers.read()).drop(*LOCATION_FIELDS)
        )
    )
    updated = (
        matched.filter(F.col("address").isNotNull())
        .drop("person")
        .withColumn("action", F.lit("updated"))
    )
    unmatched_signups = materialize(
        latest_signups.join(matched.select("person").distinct(), "person", "left_anti")
    )
    inserted = materialize(
        _build_new_customer_rows(customers, unmatched_signups)
    ).withColumn("action", F.lit("inserted"))
    changes = union_all(updated, inserted)
    customers.upsert(changes, ["id"])
    return changes.select("id", "action")


def _build_new_customer_rows(customers: Table, signups: DataFrame) -> DataFrame:
    """Convert signups to customer rows, assigning the next sequential ids in ``signup_no`` order."""
    records = signups.select("signup_no", *PERSON_FIELDS)
    return _with_cohort(
        with_row_number(
            records, "id", ["signup_no"], after=get_max_id(customers.read())
        )
    )


def _with_cohort(df: DataFrame) -> DataFrame:
    return df.withColumn("cohort", month_start("registered_at"))


def _has_person_key() -> Column:
    names_present = (
        F.coalesce(F.trim(field), F.lit("")) != "" for field in NAME_FIELDS
    )
    return reduce(and_, names_present, F.col("birthdate").isNotNull())


def _with_person_key(df: DataFrame) -> DataFrame:
    person_key = F.struct(
        *(normalize_text(field).alias(field) for field in NAME_FIELDS), "birthdate"
    )
    return df.filter(_has_person_key()).withColumn("person", person_key)
