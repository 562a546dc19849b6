"""Late-delivery risk of new order lines, learned from earlier months."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insight_engine.functions.expressions import month_start
from insight_engine.operators.reshape import whole_table
from insight_engine.plans.supply import order_date
from insight_engine.session import fresh_dir, saved
from insight_engine.sources.tables import read_table

RISK_FACTORS = ("shipping_mode", "order_region", "category_name")
PENALTY = 0.0005
"""Weight of the summed squares of all indicator weights beside the mean log loss."""


def _indicators(training: DataFrame) -> Pipeline:
    """One 0/1 column for each value of each factor; a value that training lacks has none."""
    index = [f"{f}_index" for f in RISK_FACTORS]
    shown = [f"{f}_shown" for f in RISK_FACTORS]
    return Pipeline(stages=[StringIndexer(inputCols=list(RISK_FACTORS), outputCols=index, handleInvalid="keep",
                                          stringOrderType="alphabetAsc"),
                            OneHotEncoder(inputCols=index, outputCols=shown, dropLast=True),
                            VectorAssembler(inputCols=shown, outputCol="indicators")]).fit(training)


def score_late_risk(training: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(``lines`` with ``late_probability``, the model's ``factor``, ``value`` and ``weight``).

    ``training`` holds each combination of factors and outcome (``late``, 0 or 1) once, with its number of lines
    (``times``).  With a single outcome every probability is that outcome; without training lines it is absent.
    """
    spark, model_schema = lines.sparkSession, "factor string, value string, weight double"
    outcomes = [r[0] for r in training.select("late").distinct().collect()]
    if len(outcomes) < 2:
        known = F.lit(float(outcomes[0]) if outcomes else None).cast("double")
        return lines.withColumn("late_probability", known), spark.createDataFrame([], model_schema)
    encode = _indicators(training)
    # MLlib halves the penalty and, without standardisation, leaves the weights on the indicators' own scale.
    fit = LogisticRegression(featuresCol="indicators", labelCol="late", weightCol="times", regParam=2 * PENALTY, elasticNetParam=0.0,
                             standardization=False, tol=1e-12, maxIter=10_000).fit(encode.transform(training))
    values = [(f, v) for f, labels in zip(RISK_FACTORS, encode.stages[0].labelsArray) for v in labels]
    weights = [("intercept", None, float(fit.intercept)), *[(f, v, float(w)) for (f, v), w in zip(values, fit.coefficients)]]
    scored = fit.transform(encode.transform(lines)).withColumn("late_probability", vector_to_array("probability")[1])
    return scored.select(*lines.columns, "late_probability"), spark.createDataFrame(weights, model_schema)


def late_risk_model(shipments: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Late-delivery probability of every line of the latest order month, from the lines of all earlier months.

    Copies of a line count once.  Writes the ``model`` and its ``evaluation`` (mean log loss on the scored lines with a known
    outcome, beside that of always predicting the training share) under ``out_dir``, a new folder below the
    checkpoint folder when not given.  Existing tables are never replaced.
    """
    out = out_dir or fresh_dir(shipments.sparkSession, "late-risk")
    lines = saved(shipments.dropDuplicates(["order_item_id"])
                  .select("order_item_id", "late_delivery_risk", *RISK_FACTORS, month_start(order_date()).alias("month")), "risk-lines")
    latest = whole_table(lines, F.max("month"))
    training = saved(lines.where((F.col("month") < latest) & F.col("late_delivery_risk").isNotNull())
                     .groupBy(*RISK_FACTORS, (F.col("late_delivery_risk") == 1).cast("double").alias("late"))
                     .agg(F.count(F.lit(1)).cast("double").alias("times")), "risk-training")
    scored, model = score_late_risk(training, lines.where(F.col("month") == latest))
    scored = saved(scored.select("order_item_id", "late_delivery_risk", "late_probability"), "risk-scores")
    model.write.mode("errorifexists").parquet(f"{out}/model")
    share = whole_table(training, F.try_divide(F.sum(F.col("late") * F.col("times")), F.sum("times")))

    def loss(chance):
        return F.avg(-F.log(F.greatest(F.when(F.col("late_delivery_risk") == 1, chance).otherwise(1 - chance), F.lit(1e-15))))

    (scored.where(F.col("late_delivery_risk").isNotNull()).withColumn("share", share)
     .agg(F.count(F.lit(1)).alias("lines"), loss(F.col("late_probability")).alias("log_loss"), loss(F.col("share")).alias("share_log_loss"))
     .write.mode("errorifexists").parquet(f"{out}/evaluation"))
    return scored


def run_late_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_risk_model(read_table(spark, data_dir, "shipments"))
