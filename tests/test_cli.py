"""Tests for the CLI, run on the shared Spark session and in subprocesses."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

from salesmart import cli
from salesmart.plans.customers import CUSTOMERS
from salesmart.plans.orders import ORDERS
from tests.awkward_data import write_tables
from tests.helpers import make_person, rows_of, make_sale, write_landing_csv

SALE_CSV_LINE = "1,007,2,21.00,North,2023-09-11 00:00:00"


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def test_loads_drops_and_repairs_weekly_run(tmp_path, warehouse, capsys):
    write_landing_csv(tmp_path / "landing", "North_2023_38.csv", SALE_CSV_LINE)
    cli.main(
        [
            "run-week",
            "2023-09-19",
            "--landing",
            str(tmp_path / "landing"),
            "--target",
            warehouse.folder,
        ]
    )
    assert "21.00" in capsys.readouterr().out
    cli.main(["drop-runs", "2023-09-19", "--target", warehouse.folder])
    assert "21.00" not in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["audit-runs", "--target", warehouse.folder])
    cli.main(["repair-runs", "--target", warehouse.folder])
    assert "2023-09-19: republished" in capsys.readouterr().out
    cli.main(["audit-runs", "--target", warehouse.folder])


def test_second_process_reopens_warehouse_and_overwrites_only_changed_week(tmp_path):
    def run_cli(*args):
        path_args = [
            "--landing",
            str(tmp_path / "landing"),
            "--target",
            str(tmp_path / "warehouse"),
        ]
        command = [sys.executable, "-m", "salesmart", "--local", "2", *args, *path_args]
        env = os.environ | {"PYTHONPATH": str(Path(cli.__file__).parents[1])}
        return subprocess.run(
            command, cwd=tmp_path, env=env, capture_output=True, text=True, check=True
        ).stdout

    backfill_args = [
        "backfill",
        "--first",
        "2023-09-12",
        "--last",
        "2023-09-19",
        "--only-pending",
    ]
    for week in (37, 38):
        write_landing_csv(tmp_path / "landing", f"North_2023_{week}.csv", SALE_CSV_LINE)
    run_cli(*backfill_args)
    write_landing_csv(
        tmp_path / "landing", "North_2023_38.csv", SALE_CSV_LINE, SALE_CSV_LINE
    )
    assert "|2023-09-12|1|1|1|21.00|\n|2023-09-19|2|2|1|42.00|" in run_cli(
        *backfill_args
    ).replace(" ", "")


def test_import_upsert_merge_and_export_end_to_end(spark, tmp_path, warehouse):
    tables = {
        "shop_customers": [make_person(0)],
        "shop_orders": [make_sale(5, customer=0)],
        "signups": [make_person(9, "Валя")],
    }
    path_args = ["--data", write_tables(tmp_path, tables), "--target", warehouse.folder]
    write_landing_csv(tmp_path / "landing", "North_2023_38.csv", SALE_CSV_LINE)
    cli.main(["import-tables", *path_args])
    cli.main(["upsert-customers", *path_args])
    cli.main(
        [
            "merge-sales",
            "--landing",
            str(tmp_path / "landing"),
            "--target",
            warehouse.folder,
        ]
    )
    assert rows_of(warehouse.table(CUSTOMERS).read(), "id", "signup_no") == [
        (0, None),
        (1, 9),
    ]
    assert rows_of(warehouse.table(ORDERS).read(), "id", "customer_id") == [
        (5, 0),
        (6, 1),
    ]
    cli.main(
        ["export", "--target", warehouse.folder, "--output", str(tmp_path / "out")]
    )
    assert sorted(os.listdir(tmp_path / "out")) == [
        "North_2023_37.csv",
        "North_2023_38.csv",
    ]


def test_reload_orders_supports_inclusive_end(tmp_path, warehouse):
    write_landing_csv(tmp_path / "landing", "North_2023_38.csv", SALE_CSV_LINE)
    path_args = ["--landing", str(tmp_path / "landing"), "--target", warehouse.folder]
    cli.main(["reload-orders", "2023-09-04", "2023-09-11", "--include-end", *path_args])
    assert rows_of(warehouse.table(ORDERS).read(), "id", "product_id") == [(1, "007")]


def test_lists_previews_and_writes_queries(spark, sample_dir, tmp_path, capsys):
    cli.main(["list-queries"])
    assert "sales_totals" in capsys.readouterr().out
    cli.main(["query", "sales_totals", "--data", sample_dir, "--rows", "3"])
    assert "only showing top 3 rows" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "tier_profile",
            "--data",
            sample_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 5
