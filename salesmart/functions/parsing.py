"""Strict parsing of raw text into typed values. Invalid input returns null and never raises an error.

A plain cast is too lenient here: it would accept ``1e3`` as an amount and ``2024-05`` as a timestamp.
Each value must first match a format pattern; the cast then validates numeric ranges and calendar dates.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.schemas import MAX_LENGTHS

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?"
TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)


def matches_pattern(text: Column, pattern: str) -> Column:
    """Return whether the entire text matches ``pattern``, ignoring leading and trailing spaces."""
    return text.rlike(rf"\A *{pattern} *\z")


def _parse(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(matches_pattern(text, pattern), text.try_cast(data_type))


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer from ASCII digits with an optional sign."""
    return _parse(text, INTEGER_PATTERN, "int")


def parse_bigint(text: Column) -> Column:
    """Parse a 64-bit integer from ASCII digits with an optional sign."""
    return _parse(text, INTEGER_PATTERN, "bigint")


def parse_amount(text: Column) -> Column:
    """Parse an amount with a point as the decimal separator, rounding to the nearest cent (half away from zero)."""
    return _parse(text, DECIMAL_PATTERN, "decimal(18,2)")


def parse_price(text: Column) -> Column:
    """Parse a price with either a comma or a point as the decimal separator."""
    return parse_amount(F.translate(text, ",", "."))


def parse_time(text: Column) -> Column:
    """Parse a valid timestamp in ``YYYY-MM-DD HH:MM:SS`` format."""
    return _parse(text, TIMESTAMP_PATTERN, "timestamp_ntz")


def parse_bounded_text(text: Column, max_length: int) -> Column:
    """Return the text unchanged if it has 1 to ``max_length`` characters, otherwise null."""
    return F.when(F.length(text).between(1, max_length), text)


def parse_sale_fields() -> dict[str, Column]:
    """Return a parsing expression for each of the six text fields of a raw sale record, in file order."""
    return {
        "customer_id": parse_bigint(F.col("customer_id")),
        "product_id": parse_bounded_text(
            F.col("product_id"), MAX_LENGTHS["product_id"]
        ),
        "quantity": parse_int(F.col("quantity")),
        "sale_amount": parse_amount(F.col("sale_amount")),
        "region": parse_bounded_text(F.col("region"), MAX_LENGTHS["region"]),
        "sale_time": parse_time(F.col("sale_time")),
    }


def is_empty(field: str) -> Column:
    """Return whether a text field is null or an empty string."""
    return F.col(field).isNull() | (F.col(field) == "")


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text for comparing manually entered names."""
    return F.lower(F.trim(text))


def normalize_text_or_null(text: Column | str) -> Column:
    """Apply ``normalize_text``, converting blank text to null so that it never matches."""
    return F.nullif(normalize_text(text), F.lit(""))
