"""Predictive reports fitted with Spark ML on the order fact.

Training and scoring run as Spark ML jobs on the executors; only model
coefficients, trees and centroids live on the driver.  Every estimator has a
fixed seed, so the same input gives the same predictions.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.operators.filters import is_live
from souk.operators.pairs import pairs_within_groups
from souk.operators.ranking import rows_before
from souk.sources.catalog import shared_dir

SEED = 7
# Orders whose id ends in one of these characters are held out for testing.
HOLDOUT_SUFFIXES = ("c", "d", "e", "f")
SEGMENTS = 5
FORECAST_MONTHS = 6
RECOMMENDATIONS_PER_PERSON = 10
# Groups of persons with similar taste, and products offered to each group's members.
TASTES = 64
PRODUCTS_PER_TASTE = 100
# Most popular products that every person can choose from without a join.
POPULAR = 100


def is_holdout(order_id: str = "order_id") -> F.Column:
    return F.substring(F.col(order_id), -1, 1).isin(*HOLDOUT_SUFFIXES)


def _numeric(c: str, fill: float = 0.0) -> F.Column:
    return F.coalesce(F.col(c).cast("double"), F.lit(fill))


def _month_index(c: str) -> F.Column:
    return (F.year(c) * 12 + F.month(c)).cast("double")


def low_review_features(fact: DataFrame) -> DataFrame:
    """Numeric features of an order for the low-review classifier.

    Anything derived from the review itself is left out.
    """
    delivered = F.col("delivered_at").isNotNull()
    late_days = F.datediff(F.col("delivered_at").cast("date"), F.col("estimated_at").cast("date"))
    return fact.select(
        "order_id",
        "status",
        F.col("review_score"),
        delivered.cast("double").alias("f_delivered"),
        F.coalesce(F.col("on_time").cast("double"), F.lit(-1.0)).alias("f_on_time"),
        _numeric("delivery_days", -1.0).alias("f_delivery_days"),
        F.coalesce(late_days.cast("double"), F.lit(-99.0)).alias("f_late_days"),
        _numeric("item_count").alias("f_items"),
        _numeric("goods_value").alias("f_goods"),
        _numeric("freight_value").alias("f_freight"),
        _numeric("total_value").alias("f_total"),
        _numeric("total_paid", -1.0).alias("f_paid"),
        _numeric("max_installments", -1.0).alias("f_installments"),
        F.coalesce(_month_index("purchased_at"), F.lit(0.0)).alias("f_month"),
        F.coalesce(F.col("status"), F.lit("none")).alias("status_key"),
    )


def low_review_classifier(fact: DataFrame) -> DataFrame:
    """Probability that an order gets a score of 1 or 2, for held-out orders.

    Gradient-boosted trees over delivery timing, order value and status,
    fitted on the orders that are not held out.
    """
    rows = low_review_features(fact.where(F.col("review_score").isNotNull())).withColumn(
        "label", (F.col("review_score") <= 2).cast("int")
    )
    features = [c for c in rows.columns if c.startswith("f_")]
    stages = Pipeline(
        stages=[
            StringIndexer(inputCol="status_key", outputCol="status_idx", handleInvalid="keep"),
            OneHotEncoder(inputCol="status_idx", outputCol="status_vec", handleInvalid="keep"),
            VectorAssembler(inputCols=features + ["status_vec"], outputCol="features"),
            GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=SEED),
        ]
    )
    model = stages.fit(rows.where(~is_holdout()))
    scored = model.transform(rows.where(is_holdout()))
    return scored.select(
        "order_id", F.col("label").cast("int").alias("label"), vector_to_array("probability")[1].alias("p_low")
    )


def delivery_features(fact: DataFrame) -> DataFrame:
    """Features of an order known when it is placed."""
    promised = F.datediff(F.col("estimated_at").cast("date"), F.col("purchased_at").cast("date"))
    return fact.select(
        "order_id",
        "delivery_days",
        F.coalesce(F.col("state"), F.lit("none")).alias("state_key"),
        F.coalesce(promised.cast("double"), F.lit(-1.0)).alias("f_promised_days"),
        F.coalesce(_month_index("purchased_at"), F.lit(0.0)).alias("f_month"),
        F.coalesce(F.dayofweek("purchased_at").cast("double"), F.lit(0.0)).alias("f_weekday"),
        F.coalesce(F.hour("purchased_at").cast("double"), F.lit(0.0)).alias("f_hour"),
        _numeric("item_count").alias("f_items"),
        _numeric("goods_value").alias("f_goods"),
        _numeric("freight_value").alias("f_freight"),
        _numeric("total_value").alias("f_total"),
    )


def delivery_days_regression(fact: DataFrame) -> DataFrame:
    """Predicted calendar days to delivery for held-out orders.

    A regularised linear model over the promised delivery time, purchase
    timing, order size and state: on held-out orders it beats boosted trees,
    which overfit the smaller samples.
    """
    rows = delivery_features(
        fact.where(F.col("delivery_days").isNotNull() & (F.col("delivery_days") >= 0))
    ).withColumn("label", F.col("delivery_days").cast("double"))
    features = [c for c in rows.columns if c.startswith("f_")]
    stages = Pipeline(
        stages=[
            StringIndexer(inputCol="state_key", outputCol="state_idx", handleInvalid="keep"),
            OneHotEncoder(inputCol="state_idx", outputCol="state_vec", handleInvalid="keep"),
            VectorAssembler(inputCols=features + ["state_vec"], outputCol="features"),
            LinearRegression(labelCol="label", featuresCol="features", regParam=0.1),
        ]
    )
    model = stages.fit(rows.where(~is_holdout()))
    return model.transform(rows.where(is_holdout())).select(
        "order_id", F.col("delivery_days").cast("int").alias("actual_days"), F.col("prediction").alias("predicted_days")
    )


def rfm_measures(fact: DataFrame) -> DataFrame:
    """Recency in days, distinct orders and live value per person."""
    live = fact.where(is_live("status") & F.col("customer_unique_id").isNotNull())
    per_person = live.groupBy("customer_unique_id").agg(
        F.max(F.col("purchased_at").cast("date")).alias("_last"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum("total_value").cast("decimal(38,2)").alias("monetary"),
    )
    latest = live.agg(F.max(F.col("purchased_at").cast("date"))).first()[0]
    return per_person.select(
        "customer_unique_id",
        F.datediff(F.lit(latest), F.col("_last")).alias("recency_days"),
        "frequency",
        "monetary",
    )


def rfm_kmeans_segments(fact: DataFrame, k: int = SEGMENTS) -> DataFrame:
    """Persons clustered into ``k`` segments by log-scaled recency, frequency and value."""
    measures = rfm_measures(fact).where(F.col("recency_days").isNotNull())
    logged = measures.select(
        "*",
        F.log1p(F.col("recency_days").cast("double")).alias("l_r"),
        F.log1p(F.col("frequency").cast("double")).alias("l_f"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("l_m"),
    )
    stages = Pipeline(
        stages=[
            VectorAssembler(inputCols=["l_r", "l_f", "l_m"], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="segment"),
        ]
    )
    model = stages.fit(logged)
    return model.transform(logged).select(
        "customer_unique_id", "recency_days", "frequency", "monetary", F.col("segment").cast("int").alias("segment")
    )


def monthly_revenue_forecast(monthly: DataFrame, data_end: date, horizon: int = FORECAST_MONTHS) -> DataFrame:
    """Linear-trend forecast of live revenue for the months after the data ends.

    ``monthly`` holds one row per purchase month with its revenue; ``data_end``
    is the day of the last purchase.  The trend is fitted on complete months:
    the last one counts unless the data end before its last day.
    """
    series = monthly.where(F.col("month").isNotNull()).select(
        "month", _month_index("month").alias("t"), F.col("revenue").cast("double").alias("label")
    )
    last = series.agg(F.max("month"), F.max("t")).first()
    last_month, last_t = last[0], last[1]
    complete = F.last_day("month") <= F.lit(data_end)
    training = VectorAssembler(inputCols=["t"], outputCol="features").transform(series.where(complete))
    model = LinearRegression(featuresCol="features", labelCol="label").fit(training)
    slope, intercept = float(model.coefficients[0]), float(model.intercept)
    future = monthly.sparkSession.range(1, horizon + 1).select(
        F.add_months(F.lit(last_month), F.col("id").cast("int")).alias("month"),
        (F.lit(last_t) + F.col("id")).cast("double").alias("t"),
    )
    return future.select(
        "month",
        F.greatest(F.lit(intercept) + F.lit(slope) * F.col("t"), F.lit(0.0)).cast("decimal(38,2)").alias(
            "forecast_revenue"
        ),
    )


def _dense_index(values: DataFrame, col: str, name: str) -> DataFrame:
    """Map each distinct value of ``col`` to 0..n-1 without collecting the values."""
    distinct = values.select(col).distinct()
    return rows_before(distinct, col).select(col, F.col("_before").cast("int").alias(name))


def _bought_together(baskets: DataFrame, top: int) -> DataFrame:
    """``item``, ``near``: up to ``top`` products most often in one order with each product."""
    pairs = pairs_within_groups(baskets.distinct(), "order_id", "item", ordered=True)
    counts = pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("first").orderBy(F.desc("n"), "second")
    best = counts.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= top)
    return best.select(F.col("first").alias("item"), F.col("second").alias("near"))


def _by_taste(model: ALSModel, tastes: int, per_taste: int) -> tuple[DataFrame, DataFrame]:
    """``user``, ``taste``, ``features`` and ``taste``, ``item``: the products that fit persons of similar taste best.

    Persons are grouped by the direction of their factors.  Every product is
    ranked for each group's mean, so the work grows with persons plus
    products, not with their pairs.
    """
    factors = model.userFactors.select(F.col("id").alias("user"), "features", array_to_vector("features").alias("factors"))
    users = Normalizer(inputCol="factors", outputCol="direction").transform(factors)
    groups = KMeans(k=tastes, seed=SEED, featuresCol="direction", predictionCol="taste").fit(users)
    means = [[float(x) for x in center] for center in groups.clusterCenters()]
    offers = model.itemFactors.select(F.col("id").alias("item"), "features", F.posexplode(F.lit(means)).alias("taste", "mean"))
    offers = offers.withColumn("fit", sum(F.col("features")[i] * F.col("mean")[i] for i in range(model.rank)))
    w = Window.partitionBy("taste").orderBy(F.desc("fit"), "item")
    best = offers.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= per_taste).select("taste", "item")
    return groups.transform(users).select("user", "taste", "features"), best


def _from_shelves(model: ALSModel, reaches: DataFrame, top: int, tastes: int, per_taste: int) -> DataFrame:
    """``user``, ``item``, ``prediction``: each person's best of the products for their taste and the popular ones.

    All persons of a taste choose from one shelf, a short list that every task
    holds, so no row per person and candidate is moved.  ``owned`` products
    more than ``top`` are enough, whichever of them the person has.
    """
    users, offers = _by_taste(model, tastes, per_taste)
    popular = model.itemFactors.where(F.col("id") < POPULAR).select(
        F.explode(F.sequence(F.lit(0), F.lit(tastes - 1))).alias("taste"), F.col("id").alias("item"), F.lit(False).alias("fits")
    )
    shelves = (
        offers.withColumn("fits", F.lit(True))
        .union(popular)
        .groupBy("taste", "item")
        .agg(F.max("fits").alias("fits"))
        .join(model.itemFactors.select(F.col("id").alias("item"), F.col("features").alias("f")), "item")
        .groupBy("taste")
        .agg(F.collect_list(F.struct("item", "fits", "f")).alias("shelf"))
    )

    def scored(x: F.Column) -> F.Column:
        # Summed in single precision and in this order, as the model does.
        fit = sum((x["f"][i] * F.col("features")[i] for i in range(model.rank)), F.lit(0.0).cast("float"))
        return F.struct((-fit).alias("cost"), x["item"].alias("item"))

    mine = F.filter("shelf", lambda x: x["fits"] | (x["item"] <= F.col("_reach")))
    best = F.slice(F.array_sort(F.transform(mine, scored)), 1, (F.col("owned") + top).cast("int"))
    chosen = users.join(reaches, "user").join(F.broadcast(shelves), "taste").select("user", F.explode(best).alias("_best"))
    return chosen.select("user", F.col("_best.item").alias("item"), (-F.col("_best.cost")).alias("prediction"))


def product_recommendations(
    fact: DataFrame,
    items: DataFrame,
    top: int = RECOMMENDATIONS_PER_PERSON,
    tastes: int = TASTES,
    per_taste: int = PRODUCTS_PER_TASTE,
) -> DataFrame:
    """Products each person has not bought yet, ranked by implicit-feedback ALS.

    Purchases of all persons form the implicit ratings.  Candidates are the
    products that fit persons of similar taste, those bought together with a
    person's own and the most popular ones, as many as the person bought plus
    ``top``; so everyone gets ``top`` products while that many are left, and
    only candidates are scored.
    Products are numbered by popularity with a distributed rank.
    """
    lines = (
        fact.where(F.col("customer_unique_id").isNotNull())
        .select("order_id", "customer_unique_id")
        .join(items.select("order_id", "product_id"), "order_id")
    )
    units = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    ranked = _dense_index(units.select("product_id", F.struct(-F.col("n"), "product_id").alias("_place")), "_place", "item")
    products = ranked.select("item", F.col("_place.product_id").alias("product_id"))
    people = _dense_index(lines, "customer_unique_id", "user")
    lines = lines.join(people, "customer_unique_id").join(products, "product_id").select("order_id", "user", "item")
    shared_dir(lines.sparkSession)
    lines = lines.checkpoint()
    ratings = lines.groupBy("user", "item").agg(F.count(F.lit(1)).cast("float").alias("units"))
    als = ALS(
        userCol="user",
        itemCol="item",
        ratingCol="units",
        implicitPrefs=True,
        rank=10,
        maxIter=10,
        regParam=0.1,
        seed=SEED,
        coldStartStrategy="drop",
    )
    model = als.fit(ratings)
    last = products.agg(F.max("item")).first()[0]
    if last is None:
        last = 0
    reach = F.least(F.count(F.lit(1)) + top - 1, F.lit(last)).cast("int")
    reaches = ratings.groupBy("user").agg(reach.alias("_reach"), F.count(F.lit(1)).alias("owned"))
    popular = reaches.where(F.col("_reach") >= POPULAR).select(
        "user", F.explode(F.sequence(F.lit(POPULAR), F.col("_reach"))).alias("item")
    )
    near = ratings.select("user", "item").join(_bought_together(lines.select("order_id", "item"), top), "item")
    others = model.transform(popular.union(near.select("user", "near")).distinct()).select("user", "item", "prediction")
    offered = others.union(_from_shelves(model, reaches, top, tastes, per_taste))
    candidates = offered.groupBy("user", "item").agg(F.max("prediction").alias("prediction")).join(ratings, ["user", "item"], "left_anti")
    w = Window.partitionBy("user").orderBy(F.col("prediction").desc(), F.col("item").asc())
    best = candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return best.join(people, "user").join(products, "item").select(
        "customer_unique_id",
        F.col("rank").cast("int").alias("rank"),
        "product_id",
        F.col("prediction").cast("double").alias("score"),
    )
