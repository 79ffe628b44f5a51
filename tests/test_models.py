"""Model-based reports meet their quality thresholds on held-out orders."""

import os
import random

import pytest
from pyspark.sql import functions as F

from souk import jobs
from souk.plans.text import complaint_topics
from souk.plans import models
from souk.warehouse import Warehouse


def auc(labels, scores):
    pairs = sorted(zip(scores, labels))
    pos = sum(labels)
    neg = len(labels) - pos
    rank_sum, i = 0.0, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        avg_rank = (i + j + 1) / 2
        rank_sum += avg_rank * sum(label for _, label in pairs[i:j])
        i = j
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, os.environ.get("MODEL_SAMPLE", "sf0.1"))


def test_low_review_classifier_auc(spark, source):
    rows = jobs.low_review_classifier(spark, source).collect()
    assert rows and all(0.0 <= r.p_low <= 1.0 for r in rows)
    assert all(r.order_id[-1] in models.HOLDOUT_SUFFIXES for r in rows)
    assert auc([r.label for r in rows], [r.p_low for r in rows]) >= 0.68


def test_delivery_regression_beats_mean(spark, source):
    fact = Warehouse(spark, source).order_fact.where(F.col("delivery_days") >= 0)
    train_mean = fact.where(~models.is_holdout()).agg(F.avg("delivery_days")).first()[0]
    rows = jobs.delivery_days_regression(spark, source).collect()
    rmse = (sum((r.predicted_days - r.actual_days) ** 2 for r in rows) / len(rows)) ** 0.5
    base = (sum((train_mean - r.actual_days) ** 2 for r in rows) / len(rows)) ** 0.5
    assert rmse <= 0.95 * base


def test_segments_and_recommendations(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    seg = jobs.rfm_kmeans_segments(spark, source)
    assert seg.select("customer_unique_id").distinct().count() == seg.count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= set(range(models.SEGMENTS))
    recs = jobs.product_recommendations(spark, source)
    w = Warehouse(spark, source)
    bought = (
        w.order_fact.select("order_id", "customer_unique_id")
        .join(w.stg_order_items.select("order_id", "product_id"), "order_id")
        .select("customer_unique_id", "product_id")
    )
    assert recs.join(bought, ["customer_unique_id", "product_id"], "left_semi").count() == 0
    assert recs.groupBy("customer_unique_id").count().where("count > 10").count() == 0
    forecast = jobs.monthly_revenue_forecast(spark, source).collect()
    assert len(forecast) == models.FORECAST_MONTHS


def test_recommendations_agree_with_a_full_ranking(spark, data_dir):
    w = Warehouse(spark, os.path.join(data_dir, "sf0.01"))
    fact, items = w.order_fact, w.stg_order_items
    pairs = lambda df: {(r.customer_unique_id, r.product_id) for r in df.collect()}
    # With every product offered to each taste, all products are ranked for all persons.
    full = pairs(models.product_recommendations(fact, items, tastes=2, per_taste=1_000_000))
    found = pairs(models.product_recommendations(fact, items))
    assert len(found) == len(full)
    assert len(found & full) >= 0.95 * len(full)


def test_only_products_from_shared_orders_are_joined_to_persons(spark, data_dir, monkeypatch):
    w = Warehouse(spark, os.path.join(data_dir, "sf0.001"))
    scored, transform = [], models.ALSModel.transform
    monkeypatch.setattr(models.ALSModel, "transform", lambda model, df: scored.append(df) or transform(model, df))
    found = models.product_recommendations(w.order_fact, w.stg_order_items)
    bought = w.order_fact.join(w.stg_order_items.select("order_id", "product_id"), "order_id").select("customer_unique_id", "product_id")
    # Popular products and those for a taste are scored in place.
    assert found.count() > 0
    assert scored[0].count() <= models.RECOMMENDATIONS_PER_PERSON * bought.distinct().count()


def test_complaint_topics_tell_subjects_apart(spark):
    # Comments made up for the test: three subjects, praise, and a word that all hold.
    subjects = ["late delivery weeks waiting carrier", "broken glass box damaged cracked", "refund money invoice charged twice"]
    rng = random.Random(2)
    rows = [("1", " ".join(["item", *rng.sample(s.split(), 4)])) for k, s in enumerate(subjects) for _ in range(60 - 15 * k)]
    rows += [("5", "item great love perfect")] * 100 + [("1", None), ("2", ""), ("2", "ok"), ("9", "late"), ("3", "late")]
    reviews = spark.createDataFrame(rows, "review_score string, review_comment_message string")
    found = complaint_topics(reviews, topics=3).collect()
    assert [(r.topic, r.reviews) for r in found] == [(1, 60), (2, 45), (3, 30)]
    assert [set(r.words[:5]) for r in found] == [set(s.split()) for s in subjects]
    assert complaint_topics(reviews.repartition(7), topics=3).collect() == found
    assert complaint_topics(reviews.limit(0)).count() == 0
