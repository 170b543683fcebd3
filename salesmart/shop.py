"""The shop's business settings, used as defaults for job arguments."""

from datetime import date, time
from typing import NamedTuple

# Sales regions; each sends one file a week.
REGIONS = ("North", "South", "East", "West")

# Maps provinces to sales regions; unlisted provinces use the default region.
PROVINCE_REGIONS = {
    "Нижегородская обл": "North",
    "Рязанская обл": "West",
    "респ Татарстан": "South",
}
DEFAULT_REGION = "East"

# The load runs every Tuesday at this time and covers the previous week.
FIRST_RUN = date(2023, 8, 15)
LAST_RUN = date(2024, 9, 17)
RUN_TIME = time(12, 45)

# Minimum percentage of complete rows required to load a file.
MIN_COMPLETE_PERCENT = 95

# The shop's opening date and the one-year analysis period (end date exclusive).
OPENING_DAY = date(2023, 1, 1)
ANALYSIS_START = date(2023, 9, 1)
ANALYSIS_END = date(2024, 9, 1)

# Customers are scored as of the Monday after the last week of the analysis period.
SCORING_DAY = date(2024, 9, 2)

# Business targets for the end of the analysis period.
CUSTOMER_TARGET = 142_900
SALES_TARGET = 1_000_000

# Minimum customer age at registration and maximum age at the end of the analysis period.
ADULT_AGE = 18
MAX_AGE = 87
EARLIEST_BIRTHDATE = ANALYSIS_END.replace(year=ANALYSIS_END.year - MAX_AGE)

# Gender codes used in the name lists: male, female.
GENDERS = ("м", "ж")

# Inclusive quantity range of a typical sale.
USUAL_QUANTITY = (1, 15)


class Tier(NamedTuple):
    """A customer category with its expected share of customers and range of lifetime sales."""

    category: int
    share: float
    fewest_sales: int
    most_sales: int


TIERS = (
    Tier(0, 0.10, 0, 0),
    Tier(1, 0.20, 1, 5),
    Tier(2, 0.50, 6, 10),
    Tier(3, 0.17, 11, 15),
    Tier(4, 0.03, 15, 20),
)
CATEGORIES = tuple(tier.category for tier in TIERS)

# Number of sales a customer is allowed per category level.
SALES_PER_TIER = 5

# Scores range from 0 to the maximum; the bounds are the inclusive upper limits of tiers 0 to 3.
MAX_TIER_SCORE = 100
TIER_SCORE_BOUNDS = (10, 30, 80, 97)
