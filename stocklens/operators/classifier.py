"""A stockout classifier: predict the delivered stockout flag of a pair-day.

Features are the day's stock, its reorder point and lead time, the stock relative to the threshold,
and the pair's mean sales over the previous seven days (a date-range window per pair, so the
feature never sees the day it predicts). Training and scoring run as Spark ML jobs: a logistic
regression fitted by distributed L-BFGS over the partitions, with classes weighted by their
frequency because stockout days are rare. The last fifth of the calendar is held out and scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklens.schema import PAIR
from stocklens.session import materialize

MEASURES = ("stock", "reorder_point", "lead_time", "stock_ratio", "recent_sales")
FEATURES = (*MEASURES, "unknown")
SCORED = "sku_id string, warehouse_id string, date date, stockout_flag int, probability double, predicted_flag int"


def stockout_features(rows: DataFrame, recent_days: int = 7) -> DataFrame:
    """Per pair-day with a known flag: the features and the label.

    An unknown measure counts as 0, and ``unknown`` tells how many there are, so every day is scored.
    """
    day = F.unix_date("date")
    recent = Window.partitionBy(*PAIR).orderBy(day).rangeBetween(-recent_days, -1)
    features = rows.select(
        *PAIR,
        "date",
        F.col("inventory_level").cast("double").alias("stock"),
        F.col("reorder_point").cast("double").alias("reorder_point"),
        F.col("supplier_lead_time_days").cast("double").alias("lead_time"),
        F.try_divide(F.col("inventory_level").cast("double"), F.col("reorder_point").cast("double")).alias("stock_ratio"),
        F.avg("units_sold").over(recent).alias("recent_sales"),
        F.col("stockout_flag").cast("double").alias("label"),
    ).filter(F.col("label").isin(0.0, 1.0))
    unknown = sum((F.col(m).isNull().cast("double") for m in MEASURES), F.lit(0.0))
    return features.withColumn("unknown", unknown).fillna(0.0, subset=list(MEASURES))


def holdout_split(features: DataFrame, holdout_fraction: float = 0.2):
    """Split by calendar: days after the cutoff are held out.

    The cutoff is the day at ``1 - holdout_fraction`` of the span between the first and last day.
    """
    span = features.agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    cutoff = span.select(
        F.date_add("_first", (F.datediff("_last", "_first") * (1 - holdout_fraction)).cast("int")).alias("_cut")
    ).scalar()
    return features.filter(F.col("date") <= cutoff), features.filter(F.col("date") > cutoff)


def _weighted(train: DataFrame) -> DataFrame:
    rate = train.agg(F.avg("label").alias("_rate"))
    # The positive rate is one aggregate row, broadcast to the training rows.
    return train.crossJoin(F.broadcast(rate)).withColumn(
        "weight",
        F.when(F.col("label") == 1.0, 0.5 / F.greatest(F.col("_rate"), F.lit(1e-9))).otherwise(
            0.5 / F.greatest(1 - F.col("_rate"), F.lit(1e-9))
        ),
    ).drop("_rate")


def fit_stockout_model(train: DataFrame):
    """Fit the scaled logistic regression on class-weighted training rows."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=50, regParam=0.001)
    return Pipeline(stages=[assembler, scaler, model]).fit(_weighted(train))


def stockout_classifier(rows: DataFrame, holdout_fraction: float = 0.2) -> DataFrame:
    """Held-out pair-days scored by a model trained on the earlier days.

    Returns pair, date, the delivered flag, the predicted probability of a stockout and the
    predicted flag. Without days to learn from there is nothing to score, and no rows are returned.
    """
    # The split, each step of the fit and the scoring read the features again.
    features = materialize(stockout_features(rows))
    train, test = holdout_split(features, holdout_fraction)
    if train.isEmpty():
        return rows.sparkSession.createDataFrame([], SCORED)
    model = fit_stockout_model(train)
    scored = model.transform(test)
    return scored.select(
        *PAIR,
        "date",
        F.col("label").cast("int").alias("stockout_flag"),
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("int").alias("predicted_flag"),
    )


def holdout_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of held-out scores."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="stockout_flag", metricName="areaUnderROC")
    return evaluator.evaluate(scored.select(F.col("probability"), F.col("stockout_flag").cast("double")))
