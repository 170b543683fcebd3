"""Tests that the models beat simple baselines on held-out data, avoid data leakage and handle edge cases."""

from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart import schemas, shop
from salesmart.models.demand import forecast_demand
from salesmart.models.recommendations import recommend_products
from salesmart.models.repeat_purchase import predict_repeat_purchase
from salesmart.models.segments import segment_customers
from salesmart.models.tiers import predict_tiers
from salesmart.queries import models
from salesmart.scratch import create_inline_table
from salesmart.sources.dataset import Dataset
from tests.helpers import (
    make_person,
    rows_of,
    make_sale,
    create_sales_df,
    collect_column,
)


def test_forecasts_beat_naive_last_week_baseline(spark, large_dir):
    sales = Dataset(spark, large_dir).sales.where(
        "quantity BETWEEN 1 AND 15 AND product_id IS NOT NULL"
    )
    last_week = sales.where("sale_time >= '2024-07-22' AND sale_time < '2024-07-29'")
    result = models.forecast_product_demand(spark, large_dir).toPandas()
    baseline = result.product_id.map(
        dict(last_week.groupBy("product_id").sum("quantity").collect())
    ).fillna(0)
    total_abs_error = (result.forecast_quantity - result.actual_quantity).abs().sum()
    assert total_abs_error <= 0.9 * (baseline - result.actual_quantity).abs().sum()
    assert result.forecast_quantity.sum() == pytest.approx(
        result.actual_quantity.sum(), rel=0.2
    )


def test_forecasts_use_post_cutoff_sales_only_as_actuals(spark, data_dir):
    sales = Dataset(spark, data_dir).sales
    result = forecast_demand(sales, date(2024, 4, 29))
    pre_cutoff_result = forecast_demand(
        sales.where("sale_time < '2024-04-29'"), date(2024, 4, 29)
    )
    assert rows_of(result.drop("actual_quantity")) == rows_of(
        pre_cutoff_result.drop("actual_quantity")
    )
    second_week = sales.where(
        "sale_time >= '2024-05-06' AND sale_time < '2024-05-13' AND quantity BETWEEN 1 AND 15"
    )
    quantity_by_product = dict(
        second_week.groupBy("product_id").sum("quantity").collect()
    )
    for product, _, forecast, actual in rows_of(
        result.where("run_date = '2024-05-14'")
    ):
        assert 0 <= forecast < float("inf")
        assert actual == quantity_by_product.get(product, 0)


def test_tier_predictions_beat_majority_baseline_without_label_leakage(
    spark, large_dir
):
    dataset = Dataset(spark, large_dir)
    labels = dict(rows_of(dataset.customers, "id", "category"))
    result = rows_of(models.predict_customer_tier(spark, large_dir))
    held_out = [
        (labels[id], predicted) for id, split, predicted in result if split == "test"
    ]
    majority_count = Counter(actual for actual, _ in held_out).most_common(1)[0][1]
    assert sum(
        actual == predicted for actual, predicted in held_out
    ) >= majority_count + 0.15 * len(held_out)

    masked_customers = dataset.customers.withColumn(
        "category", F.expr("if(id % 5 = 0 AND category BETWEEN 0 AND 4, 0, category)")
    )
    assert (
        rows_of(predict_tiers(masked_customers.repartition(3), dataset.sales)) == result
    )


def test_predicts_valid_tier_for_every_customer(spark, awkward_dir):
    result = models.predict_customer_tier(spark, awkward_dir)
    assert collect_column(result, "customer_id") == collect_column(
        Dataset(spark, awkward_dir).customers, "id"
    )
    assert set(collect_column(result, "predicted_category")) <= set(shop.CATEGORIES)


def test_repeat_purchase_model_meets_auc_and_calibration_thresholds(spark, sample_dir):
    result = models.predict_repeat_purchase(spark, sample_dir).toPandas()
    num_buyers = result.bought.sum()
    auc = (result.probability.rank()[result.bought].mean() - (num_buyers + 1) / 2) / (
        len(result) - num_buyers
    )
    assert auc >= 0.7
    assert result.probability.mean() == pytest.approx(result.bought.mean(), abs=0.07)


def test_repeat_purchase_probabilities_ignore_post_cutoff_sales(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    probabilities, pre_cutoff_probabilities = (
        dict(
            rows_of(
                predict_repeat_purchase(dataset.customers, sales, date(2024, 3, 4)),
                "customer_id",
                "probability",
            )
        )
        for sales in (dataset.sales, dataset.sales.where("sale_time < '2024-03-04'"))
    )
    assert probabilities == pytest.approx(pre_cutoff_probabilities, abs=1e-9)
    assert 0 <= min(probabilities.values()) < max(probabilities.values()) <= 1


def test_segments_are_compact_and_ordered_by_monetary_value(spark, sample_dir):
    result = models.segment_customers(spark, sample_dir).toPandas()
    features = np.log1p(result[["recency_days", "frequency", "monetary"]].astype(float))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(result.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.sort_values("monetary").index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == result.segment).mean() >= 0.98
    assert (
        squared_distances[result.index, result.segment].sum()
        <= 0.35 * (features.to_numpy() ** 2).sum()
    )


@pytest.mark.parametrize(
    ("amounts", "expected"), [(["5"], [0]), (["900", "5", "5"], [1, 0, 0])]
)
def test_assigns_one_segment_per_rfm_profile_when_fewer_profiles_than_segments(
    spark, amounts, expected
):
    sales = create_sales_df(
        spark,
        *(
            make_sale(id, customer=id, amount=amount)
            for id, amount in enumerate(amounts)
        )
    )
    assert rows_of(
        segment_customers(sales, shop.SCORING_DAY), "customer_id", "segment"
    ) == list(enumerate(expected))


def test_single_training_tier_is_predicted_for_all_customers(spark):
    customers = create_inline_table(
        spark,
        [make_person(1, category=0), make_person(2, category=None)],
        schemas.CUSTOMER_SCHEMA,
    )
    assert rows_of(predict_tiers(customers, create_sales_df(spark))) == [
        (1, "train", 0),
        (2, "unlabelled", 0),
    ]


def split_purchases_at_cutoff(spark, data_dir, cutoff):
    history, held_out = defaultdict(set), set()
    sales = (
        Dataset(spark, data_dir)
        .sales.select("customer_id", "product_id", "sale_time")
        .dropna()
    )
    for customer, product, time in rows_of(sales):
        if time < cutoff:
            history[customer].add(product)
        else:
            held_out.add((customer, product))
    return history, held_out


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    history, held_out = split_purchases_at_cutoff(
        spark, large_dir, datetime(2024, 6, 3)
    )
    buyer_counts = Counter(product for basket in history.values() for product in basket)
    popular_products = [product for product, _ in buyer_counts.most_common()]
    baseline = {
        (customer, product)
        for customer, basket in history.items()
        for product in islice(
            (product for product in popular_products if product not in basket), 5
        )
    }
    recommended = set(
        rows_of(
            models.recommend_products(spark, large_dir), "customer_id", "product_id"
        )
    )
    assert len(recommended) == len(baseline)
    assert len(recommended & held_out) >= 1.3 * len(baseline & held_out)


def test_recommends_up_to_five_unpurchased_products_per_buyer(spark, awkward_dir):
    history, _ = split_purchases_at_cutoff(spark, awkward_dir, datetime(2024, 6, 3))
    sold_products = set().union(*history.values())
    recommendations = defaultdict(dict)
    for customer, position, product in rows_of(
        models.recommend_products(spark, awkward_dir)
    ):
        recommendations[customer][product] = position
    for customer, basket in history.items():
        assert recommendations[customer].keys() <= sold_products - basket
        assert (
            list(recommendations[customer].values())
            == [1, 2, 3, 4, 5][: len(sold_products - basket)]
        )


def test_recommendations_ignore_post_cutoff_sales(spark, sample_dir):
    sales = Dataset(spark, sample_dir).sales
    cutoff = date(2024, 6, 3)
    pre_cutoff_sales = sales.where("sale_time < '2024-06-03'").repartition(3)
    assert rows_of(recommend_products(sales, cutoff)) == rows_of(
        recommend_products(pre_cutoff_sales, cutoff)
    )


def test_top_k_recommendations_match_prefix_of_full_ranking(spark, awkward_dir):
    sales = Dataset(spark, awkward_dir).sales
    cutoff = date(2024, 6, 3)
    top_k, full_ranking = (
        recommend_products(sales, cutoff, count, groups=3, sweeps=1)
        for count in (2, 100)
    )
    assert rows_of(top_k) == rows_of(full_ranking.where("position <= 2"))


def test_anomaly_scoring_flags_outliers_and_few_normal_sales(spark, sample_dir):
    result = (
        models.score_unusual_sales(spark, sample_dir).toPandas().sort_values("rank")
    )
    is_outlier = ~result.quantity.between(0, 1000) | ~result.region.isin(shop.REGIONS)
    assert list(result["rank"]) == list(
        range(1, Dataset(spark, sample_dir).sales.dropna().count() + 1)
    )
    assert result.score.is_monotonic_decreasing
    assert is_outlier.any() and result.suspicious[is_outlier].all()
    assert result["rank"][is_outlier].max() < 0.05 * len(result)
    known_product_ids = collect_column(
        Dataset(spark, sample_dir).table("goods"), "product_id"
    )
    assert result.suspicious[~result.product_id.isin(known_product_ids)].all()
    assert result.suspicious.mean() < 0.1
    assert (result.reason.notna() == result.suspicious).all()


def test_anomaly_scoring_handles_edge_case_values(
    spark, awkward_dir, without_broadcasts
):
    result = models.score_unusual_sales(spark, awkward_dir)
    assert collect_column(result.where("score >= 0"), "id") == collect_column(
        Dataset(spark, awkward_dir).sales.dropna(), "id"
    )
