"""A score separating panel-confirmed variants from likely artifacts.

Label: the record's variant is in the known-site panel (alleles compared
case-insensitively).  Features: site quality and the INFO annotations QD, MQ,
FS, MQRankSum, ReadPosRankSum, FractionInformativeReads and DP, each with a
missing-value indicator.  A gradient-boosted tree model from Spark ML is
trained on records whose ``record_id % 5 != 0`` and scores every record; the
held-out fifth measures it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusflow.operators.panel import known_site_annotation
from locusflow.operators.records import info_columns
from locusflow.session import stored
from locusflow.sources.records import unique_records

FEATURES = ("qual", "qd", "mq", "fs", "mq_rank_sum", "read_pos_rank_sum", "fraction_informative_reads", "dp")


def artifact_features(records: DataFrame, known: DataFrame) -> DataFrame:
    """``record_id, label, <features>, <feature>_missing`` per distinct record with a position."""
    feats = unique_records(records.where(F.col("pos").isNotNull()).select("record_id", "qual", *info_columns()))
    labels = known_site_annotation(records, known).select("record_id", F.col("known").cast("double").alias("label"))
    out = feats.join(labels, "record_id")
    for c in FEATURES:
        out = out.withColumn(f"{c}_missing", F.col(c).isNull().cast("double")).withColumn(
            c, F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        )
    return out


def variant_artifact_scores(records: DataFrame, known: DataFrame, holdout_mod: int = 5, seed: int = 7) -> DataFrame:
    """``record_id, score``: probability of being a panel variant, in [0, 1]."""
    data = stored(artifact_features(records, known), "artifact_features")  # training reads it many times
    inputs = list(FEATURES) + [f"{c}_missing" for c in FEATURES]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="features"),
            GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=seed),
        ]
    )
    train = data.where(F.col("record_id") % holdout_mod != 0)
    model = pipeline.fit(train)
    scored = model.transform(data)
    return scored.select("record_id", F.get(vector_to_array("probability"), 1).alias("score"))


def holdout_auc(scores: DataFrame, records: DataFrame, known: DataFrame, holdout_mod: int = 5) -> float:
    """Area under the ROC curve of the score on the held-out records."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    labels = known_site_annotation(records, known).select("record_id", F.col("known").cast("double").alias("label"))
    held = scores.join(labels, "record_id").where(F.col("record_id") % holdout_mod == 0)
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(held)
