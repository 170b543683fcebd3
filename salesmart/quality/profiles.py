"""Field-level profiling of raw deliveries to diagnose incomplete rows."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import seconds_between, timestamp_ntz_literal
from salesmart.functions.measures import count_or_zero
from salesmart.functions.parsing import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    is_empty,
    parse_time,
    parse_sale_fields,
    matches_pattern,
)
from salesmart.operators.rows import union_all
from salesmart.schedule import Schedule
from salesmart.schemas import SALE_FIELDS
from salesmart.sources.landing import Landing

# Bit flags for the types a value can be parsed as, narrowest first.
TYPE_BITS = {"integer": 1, "decimal": 2, "timestamp": 4}

# The inferred types compatible with each non-string field.
COMPATIBLE_TYPES = {
    "customer_id": ["integer"],
    "quantity": ["integer"],
    "sale_amount": ["integer", "decimal"],
    "sale_time": ["timestamp"],
}


def profile_field_quality(landing: Landing, schedule: Schedule) -> DataFrame:
    """Return empty, valid, malformed and distinct valid value counts, plus maximum length, per run date and field."""
    parsed_fields = parse_sale_fields()
    # Any one-to-one encoding works for distinct counts, and integers are the cheapest to compute.
    integer_encodings = {
        "customer_id": parsed_fields["customer_id"],
        "quantity": parsed_fields["quantity"],
        "sale_amount": parsed_fields["sale_amount"] * 100,
        "sale_time": seconds_between(
            timestamp_ntz_literal(date.min), parsed_fields["sale_time"]
        ),
    }
    rows = landing.rows_of(landing.latest(schedule).select("file_id", "run_date"))
    unpivoted = union_all(
        *(
            rows.select(
                "run_date",
                F.lit(field).alias("field"),
                integer_encodings.get(field, F.lit(None))
                .cast("bigint")
                .alias("number"),
                (F.lit(None) if field in integer_encodings else parsed_fields[field])
                .cast("string")
                .alias("text"),
                is_empty(field).alias("is_empty"),
                F.length(field).alias("length"),
            )
            for field in SALE_FIELDS
        )
    )
    value_stats = unpivoted.groupBy(
        "run_date", "field", "number", "text", "is_empty"
    ).agg(F.count("*").alias("rows"), F.max("length").alias("length"))
    is_valid = F.col("number").isNotNull() | F.col("text").isNotNull()

    def count_rows_where(condition: Column) -> Column:
        return count_or_zero(F.sum(F.when(condition, F.col("rows"))))

    return value_stats.groupBy("run_date", "field").agg(
        count_rows_where(F.col("is_empty")).alias("empty_rows"),
        count_rows_where(is_valid).alias("valid_rows"),
        count_rows_where(~is_valid & ~F.col("is_empty")).alias("malformed_rows"),
        F.count_if(is_valid).alias("distinct_values"),
        count_or_zero(F.max("length")).alias("max_length"),
    )


def infer_file_schemas(df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each field per delivery, and flag drift from the declared schema."""
    field_summaries = [
        F.struct(
            F.lit(field).alias("field"),
            F.count_if(~is_empty(field)).alias("value_count"),
            F.bit_and(_parseable_type_mask(field)).alias("fitting"),
            F.lit(COMPATIBLE_TYPES.get(field)).cast("array<string>").alias("suitable"),
        )
        for field in SALE_FIELDS
    ]
    inferred_type = F.when(F.col("value_count") == 0, "empty")
    for type_name, bit in TYPE_BITS.items():
        inferred_type = inferred_type.when(
            F.col("fitting").bitwiseAND(bit) != 0, type_name
        )
    inferred_type = inferred_type.otherwise("string")
    drifted = F.col("suitable").isNotNull() & ~F.array_contains(
        "suitable", inferred_type
    )
    return (
        df.groupBy("file_id")
        .agg(F.array(*field_summaries).alias("fields"))
        .select("file_id", F.inline("fields"))
        .select(
            "file_id",
            "field",
            "value_count",
            inferred_type.alias("inferred_type"),
            drifted.alias("drifted"),
        )
    )


def _parseable_type_mask(field: str) -> Column:
    """Return the ``TYPE_BITS`` bitmask of the types a value can be parsed as, or null for an empty value."""
    raw_value = F.col(field)
    return (
        F.when(
            matches_pattern(raw_value, INTEGER_PATTERN),
            TYPE_BITS["integer"] | TYPE_BITS["decimal"],
        )
        .when(matches_pattern(raw_value, DECIMAL_PATTERN), TYPE_BITS["decimal"])
        .when(parse_time(raw_value).isNotNull(), TYPE_BITS["timestamp"])
        .when(~is_empty(field), 0)
    )
