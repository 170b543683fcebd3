"""Reconcile the staging and serving tables with the stored sales."""

from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.measures import (
    money_or_zero,
    money_sum,
    count_or_zero,
    safe_divide,
)
from salesmart.plans.serving import publish_to_serving, stage_aggregates
from salesmart.quality.published_runs import audit_published_runs
from salesmart.schemas import WEEKLY_KEY
from salesmart.scratch import materialize_inline
from salesmart.sources.warehouse import Table


class RepairResult(NamedTuple):
    """The restaged and republished run dates. Every restaged date is also republished."""

    restaged: list[date]
    republished: list[date]


def repair_published_runs(
    sales: Table,
    staging: Table,
    serving: Table,
    load_at: datetime | Column | None = None,
) -> RepairResult:
    """Restage run dates whose staged aggregates do not match their sales, and republish all that failed the audit.

    Affected dates are derived from stored data alone, so an interrupted job is safe to rerun. Other partitions
    and the sales table are not modified.
    """
    mismatched_runs = materialize_inline(
        audit_published_runs(sales.read(), staging.read(), serving.read()).filter(
            "NOT agrees"
        )
    ).collect()
    restaged = sorted(run.run_date for run in mismatched_runs if run.staging_mismatches)
    republished = sorted(run.run_date for run in mismatched_runs)
    if restaged:
        aggregates = (
            sales.read(restaged)
            .groupBy(*WEEKLY_KEY)
            .agg(
                count_or_zero(F.sum("quantity")).alias("quantity"),
                money_or_zero(money_sum()).alias("sale_amount"),
                safe_divide(money_sum(), F.count("sale_amount")).alias("aov"),
            )
        )
        stage_aggregates(staging, aggregates, restaged)
    if republished:
        publish_to_serving(staging.read(republished), serving, republished, load_at)
    return RepairResult(restaged, republished)
