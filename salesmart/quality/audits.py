"""Audits of stored data: key constraints, business rules, source reconciliation and type narrowing risks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import shop
from salesmart.analytics.customers import with_lifetime_sales
from salesmart.functions.calendar import run_date_of, timestamp_ntz_literal
from salesmart.functions.customers import (
    has_known_tier,
    registered_as_minor,
    sales_cap,
    sales_region,
)
from salesmart.functions.measures import money_sum, safe_divide
from salesmart.operators.lookup import Lookup
from salesmart.operators.ordering import nulls_last, with_row_number
from salesmart.operators.rows import (
    all_not_null,
    deduplicate,
    drop_incomplete,
    find_orphan_keys,
    find_duplicate_keys,
    union_all,
    value_counts,
)
from salesmart.schemas import SALE_FIELDS, WEEKLY_KEY
from salesmart.scratch import materialize, materialize_to_parquet

INT16_RANGE = (-(2**15), 2**15 - 1)

# At or above this amount, adjacent 32-bit floats are more than a cent apart.
FLOAT32_CENT_LIMIT = 2**17

# A duplicate count is significant if it exceeds the baseline by this many standard deviations plus this many rows.
Z_SCORE_THRESHOLD = 4


def find_key_violations(
    sales_tables: Mapping[str, DataFrame], customers: DataFrame, goods: DataFrame
) -> DataFrame:
    """Find foreign key violations in each table of typed sales, and duplicate product keys in the price list."""
    violations = [
        ("goods", "repeated_product", find_duplicate_keys(goods, "product_id"))
    ]
    for source, sales in sales_tables.items():
        violations.append(
            (
                source,
                "unknown_customer",
                find_orphan_keys(sales, "customer_id", customers, "id"),
            )
        )
        violations.append(
            (
                source,
                "unknown_product",
                find_orphan_keys(sales, "product_id", goods, "product_id"),
            )
        )
    return union_all(
        *(
            keys.select(
                F.lit(source).alias("source"),
                F.lit(rule).alias("rule"),
                keys[0].cast("string").alias("key_value"),
                "row_count",
            )
            for source, rule, keys in violations
        )
    )


def reconcile_sales(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Match delivered sales one-to-one with complete stored sales, and summarize by week of sale and region."""
    combined = union_all(
        delivered.select(*SALE_FIELDS, F.lit(1).alias("in_files")),
        drop_incomplete(stored).select(*SALE_FIELDS, F.lit(0).alias("in_files")),
    )
    counts = combined.groupBy(*SALE_FIELDS).agg(
        F.sum("in_files").alias("delivered"),
        F.sum(1 - F.col("in_files")).alias("stored"),
    )
    matched_count = F.least("delivered", "stored")
    return counts.groupBy(run_date_of("sale_time").alias("run_date"), "region").agg(
        F.sum(matched_count).alias("matched_rows"),
        F.sum(F.col("delivered") - matched_count).alias("file_only_rows"),
        F.sum(F.col("stored") - matched_count).alias("stored_only_rows"),
        money_sum((F.col("delivered") - F.col("stored")) * F.col("sale_amount")).alias(
            "amount_difference"
        ),
    )


def find_double_loaded_weeks(sales: DataFrame) -> DataFrame:
    """Measure the excess rows and revenue from duplicates per week and region, and flag double-loaded files.

    A few duplicates are normal. A known region is flagged ``loaded_twice`` if most of its distinct sales for
    the week are duplicated, at a rate significantly above the baseline from normal weeks.
    """
    duplicate_count = F.col("copies") - 1
    weekly_stats = materialize(
        deduplicate(drop_incomplete(sales))
        .groupBy(run_date_of("sale_time").alias("run_date"), "region")
        .agg(
            F.sum("copies").alias("sale_count"),
            F.sum(duplicate_count).alias("surplus_rows"),
            money_sum(duplicate_count * F.col("sale_amount")).alias("surplus_amount"),
            F.count_if(duplicate_count > 0).alias("repeated"),
            F.count("*").alias("different"),
        )
    )
    duplicate_rate = safe_divide("repeated", "different")
    baseline = weekly_stats.filter(duplicate_rate <= 0.5).agg(
        safe_divide(F.sum("repeated"), F.sum("different"))
    )
    expected = F.col("different") * (baseline.first()[0] or 0.0)
    is_significant = F.col("repeated") > expected + Z_SCORE_THRESHOLD * (
        F.sqrt(expected) + 1
    )
    loaded_twice = (
        F.col("region").isin(*shop.REGIONS) & (duplicate_rate > 0.5) & is_significant
    )
    return weekly_stats.withColumns(
        {"repeated_share": duplicate_rate, "loaded_twice": loaded_twice}
    ).drop("repeated", "different")


def find_narrow_type_risks(weekly_aggregates: DataFrame) -> DataFrame:
    """Find weekly aggregates whose quantity would overflow int16 or whose amount could lose cents as float32."""
    flagged = weekly_aggregates.select(
        *WEEKLY_KEY,
        "quantity",
        "sale_amount",
        (~F.col("quantity").between(*INT16_RANGE)).alias("quantity_overflows"),
        (F.abs("sale_amount") >= FLOAT32_CENT_LIMIT).alias("cents_at_risk"),
    )
    return flagged.filter(F.col("quantity_overflows") | F.col("cents_at_risk"))


def audit_customer_rules(
    customers: DataFrame, sales: DataFrame, cities: DataFrame
) -> DataFrame:
    """Return one row per customer and violated ``rule``. Null inputs do not count as violations."""
    first_sales = sales.groupBy(F.col("customer_id").alias("id")).agg(
        F.min("sale_time").alias("first_sale")
    )
    city_lookup = Lookup(
        cities.select("region", "city", F.lit(True).alias("is_listed")).distinct(),
        "region",
        "city",
    )
    rules = {
        "under_18": registered_as_minor(),
        "over_87": F.col("birthdate") < shop.EARLIEST_BIRTHDATE,
        "before_opening": F.col("registered_at")
        < timestamp_ntz_literal(shop.OPENING_DAY),
        "bad_category": ~has_known_tier(),
        "unknown_city": all_not_null(["region", "city"]) & F.col("is_listed").isNull(),
        "sale_before_registration": F.col("first_sale") < F.col("registered_at"),
    }
    violations = F.array(
        *(F.when(condition, rule) for rule, condition in rules.items())
    )
    return (
        city_lookup.attach(
            customers.select(
                "id", "region", "city", "birthdate", "registered_at", "category"
            )
        )
        .join(first_sales, "id", "left")
        .select(F.col("id").alias("customer_id"), F.explode(violations).alias("rule"))
        .filter(F.col("rule").isNotNull())
    )


def find_misspelt_provinces(
    customers: DataFrame, sales: DataFrame, cities: DataFrame
) -> DataFrame:
    """Find customer provinces missing from ``cities``, with any listed match ignoring case and non-letters.

    Sales regions are matched exactly, so a case or punctuation error assigns a customer to the default region.
    """
    match_key = F.lower(F.regexp_replace("region", r"[^\p{L}]", "")).alias("letters")
    known_provinces = cities.select("region", F.lit(True).alias("is_listed")).distinct()
    canonical_provinces = cities.groupBy(match_key).agg(
        F.min_by("region", "sheet_row").alias("listed_province")
    )
    return (
        drop_incomplete(with_lifetime_sales(customers, sales), "region")
        .groupBy("region")
        .agg(F.count("*").alias("customers"), money_sum().alias("sale_amount"))
        .join(known_provinces, "region", "left")
        .filter(F.col("is_listed").isNull())
        .select("*", match_key)
        .join(canonical_provinces.filter(F.col("letters") != ""), "letters", "left")
        .select(
            F.col("region").alias("province"),
            "listed_province",
            sales_region("region").alias("sales_region"),
            F.when(
                F.col("listed_province").isNotNull(), sales_region("listed_province")
            ).alias("listed_sales_region"),
            "customers",
            "sale_amount",
        )
    )


def find_sales_over_quota(
    customers: DataFrame, sales: DataFrame, per_tier: int = shop.SALES_PER_TIER
) -> DataFrame:
    """Rank each customer's sales by time and return those beyond the cap for the customer's tier.

    Sales are counted first, so only those of customers over their cap need sorting.
    """
    caps = customers.select(
        F.col("id").alias("customer_id"), sales_cap(per_tier).alias("cap")
    )
    over_cap = caps.join(value_counts(sales, "customer_id"), "customer_id").filter(
        F.col("row_count") > F.col("cap")
    )
    columns = ["id", "customer_id", "sale_time", "sale_amount"]
    candidate_sales = Lookup(
        materialize(over_cap.drop("row_count")), "customer_id"
    ).attach_matching(sales.select(*columns))
    ranked = with_row_number(
        materialize_to_parquet(candidate_sales),
        "sale_number",
        [*nulls_last("sale_time"), "id"],
        ["customer_id"],
    )
    return ranked.filter(F.col("sale_number") > F.col("cap")).select(
        *columns, "cap", "sale_number"
    )
