"""CLI for running scheduled jobs and named queries. A failed job exits with a non-zero status."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from salesmart import shop
from salesmart.enrichment.people import REGISTRATION_PERIOD
from salesmart.functions.calendar import Period
from salesmart.plans import customers, orders
from salesmart.plans.exports import export_weekly_files
from salesmart.plans.relational import DatabaseWarehouse
from salesmart.plans.repairs import repair_published_runs
from salesmart.plans.serving import SERVING, STAGING, summarize_published_runs
from salesmart.plans.weekly_load import SALES, WeeklyLoad
from salesmart.quality.gate import get_accepted_sales
from salesmart.quality.published_runs import audit_published_runs
from salesmart.queries.listing import all_queries
from salesmart.schedule import Schedule
from salesmart.session import build_session
from salesmart.sources.database import CONNECTIONS, Database
from salesmart.sources.dataset import Dataset
from salesmart.sources.landing import Landing
from salesmart.sources.warehouse import Table, Warehouse
from salesmart.streaming.deliveries import FileIngest


class Arguments(argparse.Namespace):
    """Parsed command-line arguments and the objects lazily built from them."""

    @cached_property
    def spark(self) -> SparkSession:
        """Build the session. Commands with a target persist tables in a metastore, kept under the target if local."""
        spark_conf = {}
        if "target" in self:
            spark_conf["spark.sql.catalogImplementation"] = "hive"
            if self.local:
                metastore_dir = Path(self.target, "_metastore").resolve()
                spark_conf["spark.hadoop.javax.jdo.option.ConnectionURL"] = (
                    f"jdbc:derby:{metastore_dir}/catalog;create=true"
                )
                spark_conf["spark.sql.warehouse.dir"] = str(metastore_dir)
        return build_session(self.local, spark_conf)

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.target, self.database)

    @cached_property
    def load_tables(self) -> list[Table]:
        return [self.warehouse.table(spec) for spec in (SALES, STAGING, SERVING)]

    @cached_property
    def mirror(self) -> DatabaseWarehouse | None:
        properties = (
            json.loads(self.jdbc_properties.read_text(encoding="utf-8"))
            if self.jdbc_properties
            else {}
        )
        jdbc_urls = (self.jdbc_url, self.serving_jdbc_url or self.jdbc_url)
        databases = (
            Database(self.spark, url, properties, self.jdbc_connections)
            for url in jdbc_urls
        )
        return DatabaseWarehouse(*databases) if self.jdbc_url else None

    @cached_property
    def dataset(self) -> Dataset:
        return Dataset(self.spark, self.data)

    @cached_property
    def schedule(self) -> Schedule:
        return Schedule.between(self.first, self.last)

    @cached_property
    def period(self) -> Period:
        period = Period(self.start, self.end)
        return period.including_end() if self.include_end else period

    @cached_property
    def delivered_sales(self) -> DataFrame:
        return get_accepted_sales(
            Landing.from_folder(self.spark, self.landing, self.schedule), self.schedule
        )


def run_week(args: Arguments) -> None:
    """Load one run date from the landing folder to the serving table."""
    _load(args, Schedule((args.run_date,)))


def backfill(args: Arguments) -> None:
    """Load every run date in a date range."""
    _load(
        args,
        args.schedule,
        only_pending=args.only_pending,
        weeks_per_pass=args.weeks_per_pass,
    )


def ingest(args: Arguments) -> None:
    """Run streaming ingestion on a landing folder that has a delivery log."""
    job = FileIngest(args.warehouse, args.schedule, args.landing)
    if args.every:
        job.start(job.deliveries(), every=args.every).awaitTermination()
    else:
        job.catch_up(job.deliveries())


def audit_runs(args: Arguments) -> None:
    """Report run dates with mismatches between sales, staging and serving, and fail if there are any."""
    mismatched_runs = (
        audit_published_runs(*(table.read() for table in args.load_tables))
        .filter("NOT agrees")
        .collect()
    )
    for run in sorted(mismatched_runs):
        print(
            f"{run.run_date}: {run.staging_mismatches} staging and {run.serving_mismatches} serving mismatches"
        )
    if mismatched_runs:
        raise SystemExit(1)


def repair_runs(args: Arguments) -> None:
    """Restage and republish run dates with mismatches between sales, staging and serving."""
    repairs = repair_published_runs(*args.load_tables)
    for run_date in repairs.republished:
        print(
            f"{run_date}: {'restaged' if run_date in repairs.restaged else 'republished'}"
        )


def export(args: Arguments) -> None:
    """Export the order history as one CSV delivery per region and week, overwriting previous exports."""
    export_weekly_files(args.warehouse.table(orders.ORDERS).read(), args.output)


def drop_runs(args: Arguments) -> None:
    """Drop the given run date partitions from the serving table."""
    serving = args.warehouse.table(SERVING)
    serving.drop(args.run_dates)
    summarize_published_runs(serving).orderBy("run_date").show(
        len(serving.partitions())
    )


def import_tables(args: Arguments) -> None:
    """Import a data folder's customers and sales as the warehouse's customer table and order history."""
    customers.store_customers(args.warehouse, args.dataset.customers)
    orders.store_orders(args.warehouse, args.dataset.sales)


def reload_orders(args: Arguments) -> None:
    """Overwrite a period of the order history with sales from the accepted files."""
    orders.reload_orders(args.warehouse, args.delivered_sales, args.period)


def merge_sales(args: Arguments) -> None:
    """Insert sales from the accepted files that are not yet in the order history."""
    orders.merge_new_sales(
        args.warehouse,
        args.delivered_sales,
        args.warehouse.table(customers.CUSTOMERS).read(),
    )


def reload_customers(args: Arguments) -> None:
    """Replace the customers registered in a period, and their sales, with that period's signups."""
    customers.reload_customers(
        args.warehouse, args.dataset.table("signups"), args.period
    )


def upsert_customers(args: Arguments) -> None:
    """Upsert a data folder's signups into the customer table."""
    customers.upsert_customers(args.warehouse, args.dataset.table("signups")).groupBy(
        "action"
    ).count().show()


def complete_signups(args: Arguments) -> None:
    """Impute missing values in a data folder's signups from its lookup tables and store the result."""
    inputs = map(args.dataset.table, ("signups", "cities", "addresses", "person_names"))
    customers.impute_signups(
        args.warehouse, *inputs, args.seed, Period(*args.registered)
    )


def query(args: Arguments) -> None:
    """Run a query on a data folder, and preview its result or write it as Parquet."""
    result = all_queries()[args.name](args.spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.orderBy(*result.columns).show(args.rows, truncate=40)


def list_queries(_: Arguments) -> None:
    """List all queries with their descriptions."""
    for name, query_fn in all_queries().items():
        print(f"{name:30}{inspect.getdoc(query_fn)}")


def _load(args: Arguments, schedule: Schedule, **options) -> None:
    job = WeeklyLoad(args.landing, args.warehouse, args.min_percent, mirror=args.mirror)
    job.run(schedule, **options)
    job.summary(schedule).orderBy("run_date").show(len(schedule.run_dates))


def _build_parser() -> argparse.ArgumentParser:
    iso_date = date.fromisoformat
    target, landing, data, load, runs, period = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    target.add_argument("--target", required=True, help="the warehouse's folder")
    target.add_argument(
        "--database",
        help="the warehouse's name in the catalog; derived from its folder by default",
    )
    landing.add_argument(
        "--landing",
        required=True,
        help="the folder that regions deliver their files to",
    )
    data.add_argument("--data", required=True, help="a folder of Parquet tables")
    load.add_argument(
        "--min-percent",
        type=int,
        default=shop.MIN_COMPLETE_PERCENT,
        help="complete rows a file needs",
    )
    load.add_argument(
        "--jdbc-url",
        help="a relational database that gets the sales and aggregates as well",
    )
    load.add_argument("--serving-jdbc-url", help="another one for the serving table")
    load.add_argument(
        "--jdbc-connections",
        type=int,
        default=CONNECTIONS,
        help="parallel connections to each",
    )
    load.add_argument(
        "--jdbc-properties",
        type=Path,
        metavar="FILE",
        help="their user and password, as a JSON object",
    )
    runs.add_argument(
        "--first", type=iso_date, default=shop.FIRST_RUN, help="the first run date"
    )
    runs.add_argument(
        "--last", type=iso_date, default=shop.LAST_RUN, help="the last run date"
    )
    period.add_argument("start", type=iso_date, help="the first day of the period")
    period.add_argument("end", type=iso_date, help="the day after its last")
    period.add_argument(
        "--include-end",
        action="store_true",
        help="also take the instant at which the period ends",
    )

    parser = argparse.ArgumentParser(prog="salesmart", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        handler: Callable[[Arguments], None], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command(run_week, landing, target, load).add_argument(
        "run_date", type=iso_date, help="a Tuesday"
    )
    command = add_command(backfill, landing, target, load, runs)
    command.add_argument(
        "--only-pending",
        action="store_true",
        help="skip finished dates without new deliveries",
    )
    command.add_argument(
        "--weeks-per-pass",
        type=int,
        help="publish after this many dates instead of at the end",
    )
    command = add_command(ingest, landing, target, runs)
    command.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, and look for files this often",
    )
    add_command(drop_runs, target).add_argument("run_dates", type=iso_date, nargs="+")
    add_command(audit_runs, target)
    add_command(repair_runs, target)
    add_command(export, target).add_argument(
        "--output", required=True, help="the export folder"
    )
    add_command(import_tables, data, target)
    add_command(reload_orders, period, landing, target, runs)
    add_command(merge_sales, landing, target, runs)
    add_command(reload_customers, period, data, target)
    add_command(upsert_customers, data, target)
    command = add_command(complete_signups, data, target)
    command.add_argument("--seed", type=int, required=True)
    command.add_argument(
        "--registered",
        type=iso_date,
        nargs=2,
        default=REGISTRATION_PERIOD,
        metavar=("START", "END"),
    )
    command = add_command(query, data)
    command.add_argument("name", choices=all_queries(), metavar="NAME")
    command.add_argument("--output", help="a new folder for the whole result")
    command.add_argument(
        "--rows", type=int, default=10, help="the length of the preview"
    )
    add_command(list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected command."""
    args = _build_parser().parse_args(argv, Arguments())
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("salesmart").setLevel(logging.INFO)
    args.run(args)
