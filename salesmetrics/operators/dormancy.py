"""Which seller-customer pairs are about to go dormant.

Reactivation lists customers after they have gone quiet.  This model ranks
pairs before that happens.  Training looks back from a cutoff day
``horizon_days`` before the latest operation day: the features are what the
pair looked like on the cutoff day, and the label is whether it then made no
purchase during the horizon.  A logistic regression on standardized
features is fitted with Spark ML (distributed), checked on a held-out share
of pairs, and applied to the pairs as they stand on the latest day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmetrics.functions import revenue_amount, seller_key
from salesmetrics.operators.base import PreparedSales
from salesmetrics.session import saved

FEATURES = ["recency_days", "purchases", "revenue", "tenure_days", "active_months", "avg_gap_days"]
DEFAULT_HORIZON_DAYS = 90
HOLDOUT_BUCKETS = 5  # one in five pairs, chosen by hash, is held out


@dataclass
class DormancyModel:
    model: PipelineModel | None
    holdout_auc: float | None
    training_pairs: int


def pair_days(p: PreparedSales) -> DataFrame:
    """Per seller-customer pair and calendar day: purchases and revenue.

    One scan of the transactions, aggregated by raw spelling first; every
    feature and label below is read from this table.
    """
    spelled = (
        p.raw.where(F.col("customer_no").isNotNull())
        .groupBy(*p.scope, "seller", "customer_no", F.to_date("op_ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(revenue_amount("revenue")).alias("rev"),
        )
        .withColumn("seller_key", seller_key("seller"))
    )
    return spelled.groupBy(*p.keys, "customer_no", "day").agg(
        F.sum("n").alias("n"), F.sum("rev").alias("rev")
    )


def pair_features(days: DataFrame, keys: list[str], as_of_day: F.Column) -> DataFrame:
    """Per pair, purchase history features from the days up to ``as_of_day``."""
    seen = days.where(F.col("day") <= as_of_day)
    g = seen.groupBy(*keys, "customer_no").agg(
        F.max("day").alias("last"),
        F.min("day").alias("first"),
        F.sum("n").alias("purchases"),
        F.sum("rev").cast("double").alias("revenue"),
        F.count_distinct(F.trunc("day", "month")).alias("active_months"),
    )
    tenure = F.datediff("last", "first").cast("double")
    return g.select(
        *keys,
        "customer_no",
        F.datediff(as_of_day, F.col("last")).cast("double").alias("recency_days"),
        F.col("purchases").cast("double").alias("purchases"),
        "revenue",
        F.datediff(as_of_day, F.col("first")).cast("double").alias("tenure_days"),
        F.col("active_months").cast("double").alias("active_months"),
        (tenure / F.greatest(F.col("purchases") - 1, F.lit(1))).alias("avg_gap_days"),
    )


def training_set(days: DataFrame, keys: list[str], horizon_days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Features at the cutoff day and the label: 1 when the pair did not buy during the horizon."""
    latest = days.agg(F.max("day")).scalar()
    cutoff = F.date_sub(latest, horizon_days)
    feats = pair_features(days, keys, cutoff)
    bought = (
        days.where((F.col("day") > cutoff) & (F.col("day") <= latest))
        .select(*keys, "customer_no")
        .distinct()
        .withColumn("_bought", F.lit(True))
    )
    labelled = feats.join(bought, [*keys, "customer_no"], "left")
    return labelled.withColumn("label", F.when(F.col("_bought"), 0.0).otherwise(1.0)).drop("_bought")


def _holdout(df: DataFrame, keys: list[str]) -> F.Column:
    return F.pmod(F.xxhash64(*keys, "customer_no"), F.lit(HOLDOUT_BUCKETS)) == 0


def fit_dormancy(days: DataFrame, keys: list[str], horizon_days: int = DEFAULT_HORIZON_DAYS) -> DormancyModel:
    """Fit on four fifths of the labelled pairs and measure AUC on the rest.

    Nothing can be learnt from a history in which no pair, or every pair, went dormant: then there is no model.

    The labelled set is saved once, since the scaler, the regression and the
    evaluation each read it.
    """
    data = saved(training_set(days, keys, horizon_days), "dormancy_training")
    train = data.where(~_holdout(data, keys))
    test = data.where(_holdout(data, keys))
    if train.select("label").distinct().count() < 2:
        return DormancyModel(model=None, holdout_auc=None, training_pairs=train.count())
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw", handleInvalid="keep"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(
        model.transform(test)
    )
    return DormancyModel(model=model, holdout_auc=float(auc), training_pairs=train.count())


def score_pairs(days: DataFrame, keys: list[str], fitted: DormancyModel) -> DataFrame:
    """Probability of going dormant for every pair as it stands on the latest day; null without a model."""
    feats = pair_features(days, keys, days.agg(F.max("day")).scalar())
    if fitted.model is None:
        return feats.select(*keys, "customer_no", *FEATURES, *(F.lit(None).cast("double").alias(c) for c in ("dormancy_probability", "holdout_auc")))
    scored = fitted.model.transform(feats)
    return scored.select(
        *keys,
        "customer_no",
        *FEATURES,
        vector_to_array("probability")[1].alias("dormancy_probability"),
        F.lit(fitted.holdout_auc).alias("holdout_auc"),
    )
