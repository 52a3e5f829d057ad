"""Logistic regression model of heart disease, evaluated on a holdout set."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from gaugehouse.operators.ordered import running_total
from gaugehouse.operators.reshape import union_by_name
from gaugehouse.plans.health.examinations import PLAUSIBLE_RANGES
from gaugehouse.sources.reports import FileFormat, Report, publish_report
from gaugehouse.sources.tables import TableSource, create_inline_table
from gaugehouse.sources.versions import VersionStore
from gaugehouse.workspace import materialize

# Hold out one in N people. Splitting by person prevents repeat examinations from leaking between train and test.
HOLDOUT_MODULUS = 5

# SQL expression and valid range for each feature. Out-of-range values are treated as data entry errors.
PREDICTORS = {
    "years": ("age / 365", 10, 110),
    "male": ("CAST(lower(trim(sex)) = 'male' AS INT)", 0, 1),
    "body_mass": ("try_divide(weight * 10000, pow(height, 2))", 12, 70),
    "systolic": ("ap_hi", *PLAUSIBLE_RANGES["ap_hi"]),
    "diastolic": ("ap_lo", *PLAUSIBLE_RANGES["ap_lo"]),
    "cholesterol_level": ("cholesterol", 1, 3),
    "glucose_level": ("gluc", 1, 3),
    "smokes": ("smoke", 0, 1),
    "drinks": ("alco", 0, 1),
    "exercises": ("active", 0, 1),
}


def split_train_test(examinations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split examinations with a valid ``cardio`` label into training and holdout sets by person."""
    labelled = examinations.filter(col("cardio").isin(0, 1))
    is_holdout = col("person_id") % HOLDOUT_MODULUS == 0
    return labelled.filter(~is_holdout), labelled.filter(is_holdout)


def train(examinations: DataFrame) -> PipelineModel:
    """Fit a pipeline on raw examinations, imputing null and out-of-range features with the training mean."""
    feature_exprs = {
        name: f"CASE WHEN {expr} BETWEEN {low} AND {high} THEN {expr} END"
        for name, (expr, low, high) in PREDICTORS.items()
    }
    mean_exprs = [
        f"coalesce(avg({expr}), 0) AS {name}" for name, expr in feature_exprs.items()
    ]
    means = examinations.selectExpr(*mean_exprs).first()
    imputation_sql = ", ".join(
        f"coalesce({expr}, {means[name]}D) AS {name}"
        for name, expr in feature_exprs.items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {imputation_sql} FROM __THIS__"),
        VectorAssembler(inputCols=list(PREDICTORS), outputCol="features"),
        LogisticRegression(
            labelCol="cardio", family="binomial", regParam=1e-3, tol=1e-5
        ),
    ]
    # Laplace smoothing: one mean-imputed row per class avoids probabilities of 0 or 1 when a class is absent.
    prior = create_inline_table(
        examinations.sparkSession, [(0,), (1,)], "cardio bigint"
    )
    return Pipeline(stages=stages).fit(union_by_name([examinations, prior]))


def save_model(spark: SparkSession, model: PipelineModel, location: str) -> None:
    """Save ``model`` and commit it as the current version at ``location``."""
    versions = VersionStore(spark, location)
    version = versions.next()
    model.save(versions.folder(version))
    versions.commit(version, {"predictors": list(PREDICTORS)})


def load_model(spark: SparkSession, location: str) -> PipelineModel:
    """Load the latest committed model version from ``location``."""
    versions = VersionStore(spark, location)
    current = versions.current()
    if current is None:
        raise FileNotFoundError(f"no model has been saved at {location}")
    return PipelineModel.load(versions.folder(current[0]))


def score(model: PipelineModel, examinations: DataFrame) -> DataFrame:
    """Add a ``risk`` column with the predicted probability of heart disease."""
    return model.transform(examinations).select(
        *examinations.columns, vector_to_array("probability")[1].alias("risk")
    )


def evaluate_model(scores: DataFrame) -> DataFrame:
    """Return one row with ``rows, observed_share, mean_risk`` and the exact ``area_under_roc`` (ties count as 0.5)."""
    positives = col("sick")
    negatives = col("healthy")
    counts_by_score = scores.groupBy("risk").agg(
        F.sum("cardio").alias("sick"), F.sum(1 - col("cardio")).alias("healthy")
    )
    cumulative_counts = running_total(
        counts_by_score, negatives, ["risk"], "healthy_so_far"
    )
    row_count = F.sum(positives + negatives)
    concordant_pairs = F.sum(positives * (col("healthy_so_far") - negatives / 2))
    return cumulative_counts.agg(
        coalesce(row_count, lit(0)).alias("rows"),
        (F.sum(positives) / row_count).alias("observed_share"),
        (F.sum(col("risk") * (positives + negatives)) / row_count).alias("mean_risk"),
        try_divide(
            concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("area_under_roc"),
    )


def publish_risk_model(
    source: TableSource, output: str, file_format: FileFormat = "parquet"
) -> Report:
    """Train and save a heart disease model, and publish its holdout scores and evaluation metrics.

    The model is saved under ``model``, and the report with the ``scores`` and ``quality`` tables under ``held_out``.
    Scoring uses the reloaded model, which also verifies the saved artifact.
    """
    train_df, test_df = split_train_test(source.table("health_survey"))
    save_model(train_df.sparkSession, train(train_df), f"{output}/model")
    model = load_model(train_df.sparkSession, f"{output}/model")
    scores = materialize(score(model, test_df).select("person_id", "cardio", "risk"))
    return publish_report(
        {"scores": scores, "quality": evaluate_model(scores)},
        f"{output}/held_out",
        file_format,
    )
