"""Learn a plan's market type (group or individual) from its id, id type and name.

The published plan_market_type is missing or oddly cased for some plans. A
logistic regression over three kinds of features predicts it:

- the form of the id (EIN, HIOS or other), since EIN ids mostly belong to
  group plans and HIOS ids to individual ones;
- the declared id type, upper-cased;
- hashed word tokens of the lower-cased plan name (metal tiers, HSA, ...).

Training and scoring run as Spark ML stages, distributed over the plans.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF,
    OneHotEncoder,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocweave.operators.quality import EIN_FORM, HIOS_FORM

PLAN_KEY = ["insurer", "plan_id", "plan_id_type", "plan_name"]


def labeled_plans(edges: DataFrame) -> DataFrame:
    """Distinct plans with their majority published market type ('group' on ties) and holdout flag."""
    mt = F.col("plan_market_type")
    g = (
        edges.where(F.col("plan_id").isNotNull())
        .groupBy(*PLAN_KEY)
        .agg(
            F.count(F.when(mt == "group", 1)).alias("g"),
            F.count(F.when(mt == "individual", 1)).alias("i"),
        )
    )
    label = (
        F.when((F.col("g") == 0) & (F.col("i") == 0), F.lit(None).cast("string"))
        .when(F.col("g") >= F.col("i"), "group")
        .otherwise("individual")
    )
    holdout = F.substring(F.col("plan_id"), -1, 1).isin("0", "5")
    return g.select(*PLAN_KEY, label.alias("label"), holdout.alias("holdout"))


def with_features(plans: DataFrame) -> DataFrame:
    pid = F.col("plan_id")
    form = (
        F.when(pid.rlike(EIN_FORM), "ein").when(pid.rlike(HIOS_FORM), "hios").otherwise("other")
    )
    return plans.withColumn("id_form", form).withColumn(
        "id_type", F.coalesce(F.upper(F.trim("plan_id_type")), F.lit("NULL"))
    ).withColumn("name_text", F.lower(F.coalesce("plan_name", F.lit(""))))


def _pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCols=["id_form", "id_type"], outputCols=["form_ix", "type_ix"],
                          handleInvalid="keep"),
            OneHotEncoder(inputCols=["form_ix", "type_ix"], outputCols=["form_vec", "type_vec"],
                          handleInvalid="keep"),
            RegexTokenizer(inputCol="name_text", outputCol="words", pattern=r"[^\p{L}\p{N}]+"),
            HashingTF(inputCol="words", outputCol="name_vec", numFeatures=1 << 12),
            VectorAssembler(inputCols=["form_vec", "type_vec", "name_vec"], outputCol="features"),
            StringIndexer(inputCol="label", outputCol="y", handleInvalid="skip"),
            LogisticRegression(featuresCol="features", labelCol="y", maxIter=50, regParam=0.01),
        ]
    )


def plan_market_type_classifier(edges: DataFrame) -> DataFrame:
    """Predicted market type for plans that are held out or unlabeled.

    The model trains only on labeled plans outside the holdout and sees only
    plan_id, plan_id_type and plan_name.
    """
    plans = with_features(labeled_plans(edges))
    train = plans.where(F.col("label").isNotNull() & ~F.col("holdout"))
    model = _pipeline().fit(train)
    label_stage = model.stages[-2]
    classes = list(label_stage.labels)
    # The label indexer would skip unlabeled rows, so scoring runs the
    # feature stages and the model only.
    scored = plans.where(F.col("holdout") | F.col("label").isNull())
    for stage in [*model.stages[:5], model.stages[-1]]:
        scored = stage.transform(scored)
    predicted = F.element_at(F.array(*[F.lit(c) for c in classes]), F.col("prediction").cast("int") + 1)
    return scored.select(*PLAN_KEY, "label", "holdout", predicted.alias("predicted"))
