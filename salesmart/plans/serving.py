"""Stage weekly aggregates and publish them to the dashboard serving table with a load timestamp."""

from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.measures import sale_measures
from salesmart.operators.ids import run_scoped_id
from salesmart.schemas import WEEKLY_AGGREGATE_SCHEMA
from salesmart.session import get_shuffle_partitions
from salesmart.sources.warehouse import Table, TableSpec

STAGING = TableSpec(
    "weekly_staging", f"id bigint, {WEEKLY_AGGREGATE_SCHEMA}", partition_by="run_date"
)
SERVING = TableSpec(
    "weekly_serving",
    f"{WEEKLY_AGGREGATE_SCHEMA}, load_at timestamp",
    partition_by="run_date",
    sort_by=("region", "product_id"),
)


def stage_aggregates(
    staging: Table, aggregates: DataFrame, run_dates: Collection = ()
) -> None:
    """Overwrite the staging partitions present in ``aggregates``, and clear any ``run_dates`` with no aggregates."""
    num_partitions = get_shuffle_partitions(aggregates.sparkSession)
    staging.replace(
        aggregates.coalesce(num_partitions).withColumn(
            "id", run_scoped_id(num_partitions)
        ),
        run_dates,
    )


def publish_to_serving(
    staged: DataFrame,
    serving: Table,
    run_dates: Collection,
    load_at: datetime | Column | None = None,
) -> None:
    """Overwrite the serving partitions for ``run_dates`` with ``staged`` rows, adding ``load_at`` (default: now).

    The rows may come from the staging table or from a relational database.
    """
    serving.replace(
        staged.withColumn(
            "load_at", F.lit(datetime.now(UTC) if load_at is None else load_at)
        ),
        run_dates,
    )


def summarize_published_runs(serving: Table) -> DataFrame:
    """Return the row count, quantity and revenue for each run date in the serving table."""
    return (
        serving.read()
        .groupBy("run_date")
        .agg(*sale_measures())
        .withColumnRenamed("sale_count", "aggregate_rows")
    )
