"""Spark ML models over the merged fact: penalty risk scoring and facility profile clustering.

Features come from per-(facility, measure) windows over earlier reporting windows only, so every
training example and every scored pair sees the past of its own target window and nothing later.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.plans.trends import WIDE_MEASURES
from starmart.plans.views import PENALTY_THRESHOLD
from starmart.plans.warehouse import Warehouse
from starmart.sources.parquet import kept

RISK_FEATURES = ("prev_ratio", "prior_mean_ratio", "prior_reported", "prior_penalized_share", "prev_expected_rate", "prev_discharges")
PROFILE_CLUSTERS = 4
PROFILE_SEED = 7
# A facility without a reported result for a condition is placed at the neutral ratio.
NEUTRAL_RATIO = 1.0


def risk_examples(w: Warehouse, threshold: Decimal = PENALTY_THRESHOLD) -> DataFrame:
    """One row per reported (facility, measure, window) that has an earlier reported window, with
    features from earlier windows only and ``label`` = ratio above ``threshold`` in its own window."""
    ratio = F.col("excess_readmission_ratio")
    reported = w.fact.where("is_reported").select(
        "facility_id",
        "measure_id",
        "start_date",
        ratio.cast("double").alias("ratio"),
        (ratio > F.lit(threshold)).cast("double").alias("label"),
        F.col("expected_readmission_rate").cast("double").alias("expected"),
        F.col("number_of_discharges").cast("double").alias("discharges"),
    )
    pair = Window.partitionBy("facility_id", "measure_id").orderBy("start_date")
    prior = pair.rowsBetween(Window.unboundedPreceding, -1)
    feats = (
        reported.withColumn("prev_ratio", F.lag("ratio").over(pair))
        .withColumn("prior_mean_ratio", F.avg("ratio").over(prior))
        .withColumn("prior_reported", F.count("ratio").over(prior).cast("double"))
        .withColumn("prior_penalized_share", F.avg("label").over(prior))
        .withColumn("prev_expected_rate", F.lag("expected").over(pair))
        .withColumn("prev_discharges", F.coalesce(F.lag("discharges").over(pair), F.lit(0.0)))
        .where(F.col("prior_reported") >= 1)
    )
    return feats.fillna(0.0, subset=["prev_expected_rate"]).join(
        w.measures().select("measure_id", "measure_code"), "measure_id"
    )


def risk_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="measure_code", outputCol="measure_index", handleInvalid="keep"),
            OneHotEncoder(inputCols=["measure_index"], outputCols=["measure_vector"], handleInvalid="keep"),
            VectorAssembler(inputCols=[*RISK_FEATURES, "measure_vector"], outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
        ]
    )


def train_and_score(w: Warehouse, model_path: str | None = None) -> tuple[PipelineModel, DataFrame]:
    """Train on windows before the latest one and score the latest window's reported pairs.

    The latest window is the greatest start_date of the fact. Returns the fitted model (saved to
    ``model_path`` when given) and rows (facility_id, measure_code, score, label).
    """
    examples = kept(risk_examples(w), "risk_examples")  # every step of the fit reads them
    latest = (w.fact if w.dated_rows is None else w.dated_rows).agg(F.max("start_date")).first()[0]
    model = risk_pipeline().fit(examples.where(F.col("start_date") < F.lit(latest)))
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(examples.where(F.col("start_date") == F.lit(latest)))
    return model, scored.select(
        "facility_id", "measure_code", vector_to_array("probability")[1].alias("score"), "label"
    )


def facility_profiles(w: Warehouse) -> DataFrame:
    """Per facility, the mean reported ratio of each of the six conditions across windows."""
    f = w.fact.where("is_reported").join(w.measures(), "measure_id")
    ratio = F.col("excess_readmission_ratio").cast("double")
    means = [F.avg(F.when(F.col("measure_code") == code, ratio)).alias(name) for code, name in WIDE_MEASURES]
    return f.groupBy("facility_id").agg(F.count(F.lit(1)).alias("reported_results"), *means)


def facility_profile_clusters(w: Warehouse, k: int = PROFILE_CLUSTERS, seed: int = PROFILE_SEED) -> DataFrame:
    """K-means clusters of facilities' six-condition ratio profiles (missing conditions neutral)."""
    names = [name for _, name in WIDE_MEASURES]
    profiles = facility_profiles(w)
    filled = profiles.fillna(NEUTRAL_RATIO, subset=names)
    assembled = VectorAssembler(inputCols=names, outputCol="features").transform(filled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(assembled)
    return model.transform(assembled).select(
        "facility_id", F.col("cluster").cast("int"), "reported_results", *[F.col(n).alias(f"mean_{n}") for n in names]
    )
