"""Rejection risk: a logistic regression, trained with Spark ML, that scores open timesheets.

Decided rows (Approved or Rejected) are the training set; Pending and Processing rows
are scored with the probability of rejection. Features are the rule outcomes of each
row (the eight checks and the two rule flags), a few numeric measures (hours, rate,
relative pay variance, approval latency) and whether the employee is on the roster.
Training runs on the executors (L-BFGS over partitions); nothing but the fitted
coefficients reaches the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowaudit import preset
from rowaudit.functions import rules
from rowaudit.functions.columns import iso_date, present_double
from rowaudit.operators.joins import HOT_KEY_ROWS, flag_held
from rowaudit.operators.summaries import fail_column

DECIDED = ("Approved", "Rejected")
OPEN = ("Pending", "Processing")
POSITIVE = "Rejected"


def risk_features(failures: DataFrame, roster_ids: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Numeric feature columns (prefixed ``f_``) for every row of a table with check failures."""
    t = flag_held(failures, "employee_id", roster_ids, "employee_id", "__on", hot_rows)
    hours, rate, pay = present_double("hours_worked"), present_double("hourly_rate"), present_double("calculated_pay")
    expected = hours * rate
    variance = F.when(F.abs(expected) > 0, (pay - expected) / F.abs(expected))
    latency = F.datediff(iso_date("approved_date"), iso_date("submitted_date"))
    feats = {f"f_{n}": F.col(fail_column(n)).cast("double") for n in preset.CHECK_NAMES}
    feats.update({
        "f_not_reconciled": (~rules.reconciles_flag("calculated_pay", "hours_worked", "hourly_rate")).cast("double"),
        "f_bad_sequence": (~rules.sequence_flag("submitted_date", "approved_date")).cast("double"),
        "f_hours": F.coalesce(F.least(F.greatest(hours, F.lit(-20.0)), F.lit(120.0)), F.lit(0.0)),
        "f_rate": F.coalesce(rate, F.lit(0.0)),
        "f_pay_variance": F.coalesce(F.least(F.greatest(variance, F.lit(-1.0)), F.lit(1.0)), F.lit(0.0)),
        "f_latency": F.coalesce(F.least(F.greatest(latency, F.lit(-30)), F.lit(30)).cast("double"), F.lit(0.0)),
        "f_on_roster": F.col("__on").cast("double"),
    })
    return t.withColumns(feats).drop("__on")


def feature_names(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("f_")]


def training_rows(features: DataFrame) -> DataFrame:
    return (features.where(F.col("pay_status").isin(list(DECIDED)))
            .withColumn("label", (F.col("pay_status") == POSITIVE).cast("double")))


def fit(train: DataFrame, reg: float = 0.01) -> PipelineModel:
    """Fit a regularised logistic regression; it standardises the features internally."""
    names = feature_names(train)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=25,
                           standardization=True),
    ])
    return pipeline.fit(train)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``rejection_probability`` to ``rows``."""
    scored = model.transform(rows)
    return scored.withColumn("rejection_probability", vector_to_array("probability")[1])


def holdout_split(df: DataFrame, seed: int, test_share: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """Deterministic split on a seeded hash of row_id (independent of partitioning)."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("row_id")), F.lit(1000))
    cut = int(round(test_share * 1000))
    return df.where(bucket >= cut), df.where(bucket < cut)


def holdout_auc(labelled: DataFrame, seed: int = 7) -> float:
    """Area under the ROC curve of a model trained on the rest, on a held-out share."""
    train, test = holdout_split(labelled, seed)
    model = fit(train)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                              metricName="areaUnderROC")
    return float(evaluator.evaluate(model.transform(test)))
