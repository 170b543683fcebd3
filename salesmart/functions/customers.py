"""Customer business rules: age, sales region, tier and sales cap."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart import shop


def age_in_years(birthdate: Column | str, on: Column | str) -> Column:
    """Return the age in completed years on a given date. A 29 February birthday falls on 1 March in non-leap years."""
    as_of = F.to_date(on)
    is_before_birthday = F.month(as_of) * 100 + F.day(as_of) < F.month(
        birthdate
    ) * 100 + F.day(birthdate)
    return F.year(as_of) - F.year(birthdate) - is_before_birthday.cast("int")


def registered_as_minor() -> Column:
    """Return whether a customer was a minor on their registration date, or null if either date is null."""
    return age_in_years("birthdate", "registered_at") < shop.ADULT_AGE


def last_adult_birthdate(on: Column | str) -> Column:
    """Return the latest possible birth date of someone who is an adult on a given date."""
    return F.add_months(F.to_date(on), -12 * shop.ADULT_AGE)


def sales_region(
    province: Column | str,
    regions: Mapping[str, str] = shop.PROVINCE_REGIONS,
    default: str = shop.DEFAULT_REGION,
) -> Column:
    """Map a province to its sales region by exact match. Unmapped and null provinces fall back to ``default``."""
    region_map = F.map_from_arrays(F.lit(list(regions)), F.lit(list(regions.values())))
    return F.coalesce(
        F.try_element_at(region_map.cast("map<string,string>"), province),
        F.lit(default),
    )


def tier_of(score: Column, bounds: Sequence[int] = shop.TIER_SCORE_BOUNDS) -> Column:
    """Return a score's tier, defined as the number of bounds it exceeds."""
    return sum(((score > bound).cast("int") for bound in bounds), F.lit(0))


def has_known_tier() -> Column:
    """Return whether ``category`` is a defined tier, or null if ``category`` is null."""
    return F.col("category").isin(*shop.CATEGORIES)


def sales_cap(sales_per_tier: int = shop.SALES_PER_TIER) -> Column:
    """Return the maximum number of lifetime sales allowed for a customer's ``category``."""
    return F.col("category").cast("bigint") * sales_per_tier
