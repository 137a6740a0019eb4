"""Broker high-risk classifier on Spark ML.

Features are seven numeric golden-record fields, standardised with their
mean and population standard deviation (+1e-8); the label is 1 for the HIGH
and CRITICAL fraud classes. The model is a feed-forward network (hidden
layers of 32 and 16 units, two-class softmax output, i.e. a sigmoid of the
logit difference) trained full-batch with L-BFGS; gradients are aggregated
across executors, so training scales with the number of brokers.

A saved model is a directory ``<models>/<name>/v<k>`` holding the fitted
pipeline (standardisation with its constants, assembler, network) plus a
``meta`` table with the feature list, means and deviations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulmark.operators.ranking import top_k
from haulmark.sources.landing import list_children

FEATURES = (
    "credit_score",
    "avg_days_to_pay",
    "total_invoices",
    "avg_invoice_amount",
    "disputed_invoices",
    "unique_lanes",
    "composite_risk_score",
)
HIGH_RISK_LEVELS = ("HIGH", "CRITICAL")
STD_EPSILON = 1e-8


def risk_label(golden: DataFrame) -> DataFrame:
    label = F.when(F.col("fraud_risk_level").isin(*HIGH_RISK_LEVELS), 1).otherwise(0).cast("int")
    return golden.select("broker_id", "fraud_risk_level", label.alias("label"))


def risk_features(golden: DataFrame) -> DataFrame:
    """Seven features as doubles plus the label; rows with a NULL feature are left out."""
    label = F.when(F.col("fraud_risk_level").isin(*HIGH_RISK_LEVELS), 1).otherwise(0).cast("int")
    rows = golden.select(
        "broker_id", *[F.col(f).cast("double").alias(f) for f in FEATURES], label.alias("label")
    )
    return rows.dropna(subset=list(FEATURES))


def feature_stats(features: DataFrame) -> DataFrame:
    """Mean and population std (+1e-8) per feature, one row per feature name."""
    aggs = []
    for f in FEATURES:
        aggs += [F.avg(f).alias(f"{f}__mean"), F.stddev_pop(f).alias(f"{f}__std")]
    wide = features.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(
            F.lit(f).alias("feature"),
            F.col(f"{f}__mean").alias("mean"),
            (F.col(f"{f}__std") + F.lit(STD_EPSILON)).alias("std"),
        )
        for f in FEATURES
    ]))
    return wide.select(stack.alias("s")).select("s.feature", "s.mean", "s.std")


def _standardise_sql(stats: dict[str, tuple[float, float]]) -> str:
    cols = ", ".join(
        f"(`{f}` - ({stats[f][0]!r})) / ({stats[f][1]!r}) AS `{f}__z`" for f in FEATURES
    )
    return f"SELECT *, {cols} FROM __THIS__"


@dataclass(frozen=True)
class TrainedModel:
    version: str
    path: str
    model: PipelineModel


def train(
    features: DataFrame,
    models_root: str,
    name: str = "broker_risk",
    hidden: tuple[int, ...] = (32, 16),
    max_iter: int = 200,
    seed: int = 42,
) -> TrainedModel:
    """Fit the standardise -> assemble -> network pipeline and save it as a new version."""
    spark = features.sparkSession
    # the seven (mean, std) pairs become constants of the saved pipeline
    stats_rows = feature_stats(features).collect()
    stats = {r["feature"]: (float(r["mean"]), float(r["std"])) for r in stats_rows}
    pipeline = Pipeline(stages=[
        SQLTransformer(statement=_standardise_sql(stats)),
        VectorAssembler(inputCols=[f"{f}__z" for f in FEATURES], outputCol="features_z"),
        MultilayerPerceptronClassifier(
            featuresCol="features_z", labelCol="label", layers=[len(FEATURES), *hidden, 2],
            maxIter=max_iter, seed=seed, solver="l-bfgs", tol=1e-9,
        ),
    ])
    model = pipeline.fit(features.withColumn("label", F.col("label").cast("double")))
    base = f"{models_root.rstrip('/')}/{name}"
    taken = [int(n[1:]) for n in list_children(spark, base) if n.startswith("v") and n[1:].isdigit()]
    version = f"v{max(taken, default=0) + 1}"
    path = f"{base}/{version}"
    model.write().overwrite().save(f"{path}/pipeline")
    meta = spark.createDataFrame(
        [(f, stats[f][0], stats[f][1], i) for i, f in enumerate(FEATURES)],
        T.StructType([
            T.StructField("feature", T.StringType()),
            T.StructField("mean", T.DoubleType()),
            T.StructField("std", T.DoubleType()),
            T.StructField("position", T.IntegerType()),
        ]),
    )
    meta.write.mode("overwrite").parquet(f"{path}/meta")
    return TrainedModel(f"{name}/{version}", path, model)


def latest_version_path(spark, models_root: str, name: str = "broker_risk") -> str | None:
    """Folder of the highest saved version of model ``name``, or None."""
    base = f"{models_root.rstrip('/')}/{name}"
    taken = [int(n[1:]) for n in list_children(spark, base) if n.startswith("v") and n[1:].isdigit()]
    return f"{base}/v{max(taken)}" if taken else None


def load(path: str) -> PipelineModel:
    return PipelineModel.load(f"{path.rstrip('/')}/pipeline")


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """P(label = 1), prediction (probability > 0.5) and label per broker."""
    out = model.transform(features.withColumn("label", F.col("label").cast("double")))
    p1 = vector_to_array(F.col("probability")).getItem(1)
    return out.select(
        "broker_id",
        p1.alias("probability"),
        (p1 > F.lit(0.5)).cast("int").alias("prediction"),
        F.col("label").cast("int").alias("label"),
    )


def training_summary(trained: TrainedModel, features: DataFrame) -> DataFrame:
    scored = score(trained.model, features)
    return scored.agg(
        F.count(F.lit(1)).alias("train_rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("train_accuracy"),
    ).select(
        F.lit(trained.version).alias("model_version"),
        F.array(*[F.lit(f) for f in FEATURES]).alias("features"),
        "train_rows",
        "train_accuracy",
    )


def confusion(scores: DataFrame) -> DataFrame:
    accuracy = scores.agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double"))
    ).scalar()
    return scores.groupBy("label", "prediction").agg(
        F.count(F.lit(1)).alias("pair_count")
    ).select("label", "prediction", "pair_count", accuracy.alias("accuracy"))


def top_risk(scores: DataFrame, brokers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most likely high-risk brokers, with their names from ``brokers``."""
    ranked = top_k(scores, [F.col("probability").desc(), F.col("broker_id").asc()], k)
    names = brokers.select("broker_id", "broker_name")
    return ranked.join(names, "broker_id", "left").select(
        "rank", "broker_id", "broker_name", "probability", "label"
    ).orderBy("rank")
