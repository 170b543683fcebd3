"""Tests for physical plan properties that affect performance at scale."""

import re
from datetime import date

from salesmart.operators.rows import find_orphan_keys
from salesmart.quality.gate import validate_files, read_validated_sales
from salesmart.queries import customers, enrichment, sales
from salesmart.schedule import Schedule
from salesmart.session import setting
from salesmart.sources.dataset import Dataset
from salesmart.sources.landing import Landing
from tests.helpers import get_physical_plan


def test_weekly_sales_uses_one_shuffle_with_partial_aggregation(spark, sample_dir):
    plan = get_physical_plan(sales.weekly_sales(spark, sample_dir))
    assert plan.count("Exchange") == 1
    assert "partial_sum" in plan
    assert "PushedFilters: [IsNotNull(" in plan


def test_customer_activity_prunes_columns_and_aggregates_before_join(spark, sample_dir):
    plan = get_physical_plan(customers.customer_activity(spark, sample_dir))
    assert "ReadSchema: struct<customer_id:bigint>" in plan
    assert plan.index("Join") < plan.index("partial_count")


def test_find_orphan_keys_aggregates_before_join(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    plan = get_physical_plan(
        find_orphan_keys(dataset.sales, "customer_id", dataset.customers, "id")
    )
    assert plan.index("Join") < plan.index("partial_count")


def test_top_products_applies_window_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(sales.top_products_weekly(spark, sample_dir)),
    )


def test_price_list_is_broadcast_only_below_threshold(spark, sample_dir):
    assert "BroadcastHashJoin" in get_physical_plan(
        enrichment.price_sales(spark, sample_dir)
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1k"):
        plan = get_physical_plan(enrichment.price_sales(spark, sample_dir))
    assert re.search(r"SortMergeJoin \[product_id#\d+, _salt", plan)


def test_weighted_sampling_uses_one_equi_join_and_no_shuffle(spark, sample_dir):
    plan = get_physical_plan(enrichment.assign_cities(spark, sample_dir))
    assert re.findall(r"\w+Join", plan) == ["BroadcastHashJoin"]
    assert "Exchange hashpartitioning" not in plan


def test_weekly_read_prunes_partitions_parses_once_and_avoids_shuffle(
    spark, awkward_dir, tmp_path
):
    Dataset(spark, awkward_dir).archive.deliver_to(str(tmp_path))
    landing = Landing.from_folder(spark, str(tmp_path))
    plan = get_physical_plan(
        read_validated_sales(
            landing, validate_files(landing, Schedule((date(2024, 5, 14),)))
        )
    )
    assert re.search(r"PartitionFilters: \[file_id#\d+L IN \(8,11\)", plan)
    assert plan.count("RLIKE(sale_time") == 1
    assert "Exchange hashpartitioning" not in plan
