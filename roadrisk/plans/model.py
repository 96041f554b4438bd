"""Which road, time and layout factors predict injury or death.

Each national record becomes one example: its road type, three layout
attributes, kind of accident, hour of day, day of week and speed limit, and
the label "somebody was hurt or killed".  A Spark ML pipeline one-hot encodes
the factors and fits a logistic regression on a split by a hash of the
accident id, so repeated records fall on one side and reruns agree; the
held-out part measures it (area under the ROC curve), and every record gets
its predicted risk.  Training is Spark's distributed optimiser; nothing is
collected but the fitted coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import parse_datetime
from ..operators.casualties import harm_by_accident
from ..sources.tables import read_table

CATEGORICAL = ("road_type", "layout_1", "layout_2", "layout_3", "nature", "hour", "weekday",
               "speed_band")


def accident_examples(reports: DataFrame, drivers: DataFrame, passengers: DataFrame) -> DataFrame:
    """One row per national record: factors as text (missing -> 'unknown')
    and ``label`` 1.0 when a driver or passenger was hurt or killed."""
    t = parse_datetime(F.col("occurred_raw"), ":")
    harm = harm_by_accident(drivers, passengers)
    rows = reports.join(harm, "accident_id", "left")
    text = {c: F.coalesce(F.col(c), F.lit("unknown")) for c in CATEGORICAL[:5]}
    return rows.select(
        "accident_id",
        *[v.alias(k) for k, v in text.items()],
        F.coalesce(F.hour(t).cast("string"), F.lit("unknown")).alias("hour"),
        F.coalesce(F.dayofweek(t).cast("string"), F.lit("unknown")).alias("weekday"),
        F.coalesce(F.col("speed_limit").cast("string"), F.lit("unknown")).alias("speed_band"),
        (F.coalesce(F.col("casualties"), F.lit(0)) > 0).cast("double").alias("label"))


def factor_pipeline(reg_param: float = 0.01) -> Pipeline:
    """Indexing, one-hot encoding, assembly and logistic regression, as one pipeline."""
    # One indexer for all factors: the label counts of every column in one pass.
    idx = StringIndexer(inputCols=list(CATEGORICAL), outputCols=[f"{c}_i" for c in CATEGORICAL],
                        handleInvalid="keep")
    hot = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL],
                        outputCols=[f"{c}_v" for c in CATEGORICAL], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                            maxIter=50)
    return Pipeline(stages=[idx, hot, vec, lr])


def fit_factor_model(examples: DataFrame, train_fraction: float = 0.8, seed: int = 7):
    """Fit on a seeded split; return (model, scored examples with ``split``,
    held-out area under the ROC curve)."""
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("accident_id")), F.lit(10_000)) / 10_000
    tagged = examples.withColumn("split", F.when(draw < train_fraction, "train").otherwise("test"))
    model = factor_pipeline().fit(tagged.where(F.col("split") == "train"))
    scored = model.transform(tagged).withColumn(
        "risk", vector_to_array(F.col("probability"))[1])
    held_out = scored.where(F.col("split") == "test")
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(held_out)
    return model, scored, auc


def factor_weights(model: PipelineModel) -> list[tuple[str, str, float]]:
    """(factor, value, coefficient) for every one-hot slot of the fitted model."""
    lr = model.stages[-1]
    coefs = lr.coefficients.toArray()
    out, pos = [], 0
    for name, labels in zip(CATEGORICAL, model.stages[0].labelsArray):
        for label in list(labels) + ["<other>"]:
            out.append((name, label, float(coefs[pos])))
            pos += 1
    return out


def accident_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every national record scored with its predicted risk of injury or death."""
    examples = accident_examples(read_table(spark, data_dir, "accident_reports"),
                                 read_table(spark, data_dir, "accident_drivers"),
                                 read_table(spark, data_dir, "accident_passengers"))
    _, scored, auc = fit_factor_model(examples)
    return scored.select("accident_id", *CATEGORICAL, "label", "split", "risk",
                         F.lit(auc).alias("held_out_auc"))


FACTORS = ("nature", "road_type", "layout_1", "layout_2", "layout_3", "speed_limit", "hour")


def accident_harm_factors(spark: SparkSession, data_dir: str, penalty: float = 0.001) -> DataFrame:
    """Per value of each factor: accidents, harmful accidents, and the odds
    ratio of harm with all other factors accounted for.

    One logistic regression has a weight for every value, missing ones
    included, and penalises squared weights, so no value is the baseline."""
    reports = read_table(spark, data_dir, "accident_reports")
    harm = harm_by_accident(read_table(spark, data_dir, "accident_drivers"),
                            read_table(spark, data_dir, "accident_passengers"))
    hour = F.hour(parse_datetime(F.col("occurred_raw"), ":"))
    # A mark before the text keeps a missing value apart from every text.
    marked = {c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("none"))
              for c in FACTORS}
    rows = (reports.withColumn("hour", hour).join(harm, "accident_id", "left")
            .select(*[marked[c].alias(c) for c in FACTORS],
                    (F.coalesce("casualties", F.lit(0)) > 0).cast("double").alias("label"))
            .cache())
    index = StringIndexer(inputCols=list(FACTORS), outputCols=[f"{c}_i" for c in FACTORS])
    hot = OneHotEncoder(inputCols=index.getOutputCols(), outputCols=[f"{c}_v" for c in FACTORS],
                        dropLast=False)
    vector = VectorAssembler(inputCols=hot.getOutputCols(), outputCol="features")
    regression = LogisticRegression(featuresCol="features", labelCol="label", regParam=penalty,
                                    standardization=False, tol=1e-10, maxIter=500)
    model = Pipeline(stages=[index, hot, vector, regression]).fit(rows)
    # As many weights as factor values, not rows.
    values = [(c, v) for c, labels in zip(FACTORS, model.stages[0].labelsArray) for v in labels]
    weights = spark.createDataFrame(
        [(c, v, float(w)) for (c, v), w in zip(values, model.stages[-1].coefficients.toArray())],
        "factor string, marked string, weight double")
    counts = (rows.select("label", F.inline(F.array(*[
        F.struct(F.lit(c).alias("factor"), F.col(c).alias("marked")) for c in FACTORS])))
        .groupBy("factor", "marked").agg(F.count(F.lit(1)).alias("accidents"),
                                         F.count_if(F.col("label") == 1).alias("harmful")))
    return counts.join(weights, ["factor", "marked"]).select(
        "factor", F.when(F.col("marked") != "none", F.substr("marked", F.lit(2))).alias("value"),
        "accidents", "harmful", F.exp("weight").alias("odds_ratio"))
