"""Predict whether a guest who has just opened the form will submit it."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanbook.sources.landed import read_table
from spanbook.sources.scratch import materialise

TRAINING_CUTOFF = date(2025, 11, 1)

# Categorical features of a session's first run, with the possible values of each.
_FEATURE_CATEGORIES = {
    "hour": range(24),
    "weekday": range(7),
    "named": ("true", "false", "null"),
    "chosen": ("true", "false"),
}


def predict_submits(runs: DataFrame, training_cutoff: date) -> DataFrame:
    """Predict the submit probability of sessions that start on or after ``training_cutoff``.

    Trains a logistic regression on earlier sessions. The features are the first run's hour and
    weekday, whether a name was entered and whether a fruit was already selected.
    """
    sessions = materialise(_build_session_features(runs))
    is_train = F.col("ran_at").cast("date") < training_cutoff
    train_counts = materialise(
        sessions.filter(is_train).groupBy(*_FEATURE_CATEGORIES, "did_submit").count()
    )
    scored = _with_probability(sessions.filter(~is_train), train_counts)
    return scored.select("session_id", "did_submit", "submit_probability")


def _build_session_features(runs: DataFrame) -> DataFrame:
    """Return each session's ``did_submit`` label and its first run's timestamp and features."""
    has_name = (F.trim("name_on_order") != "").alias("named")
    has_selection = F.coalesce(F.array_size("selections") > 0, F.lit(False)).alias(
        "chosen"
    )
    return (
        runs.dropna(subset="session_id")
        .groupBy("session_id")
        .agg(
            F.min(F.struct("ran_at", "run_id", has_name, has_selection)).alias("first"),
            (F.count_if("submitted") > 0).alias("did_submit"),
        )
        .select("session_id", "did_submit", "first.*")
        .withColumns({"hour": F.hour("ran_at"), "weekday": F.weekday("ran_at")})
    )


def _with_probability(sessions: DataFrame, train_counts: DataFrame) -> DataFrame:
    """Fit on ``train_counts`` (session counts by features and label) and score ``sessions``."""
    labels = [
        float(row.did_submit)
        for row in train_counts.select("did_submit").distinct().collect()
    ]
    if len(labels) < 2:
        return sessions.withColumn(
            "submit_probability", F.lit(max(labels, default=0.5))
        )
    train_df = _one_hot_encode(train_counts).withColumn(
        "label", F.col("did_submit").cast("double")
    )
    model = LogisticRegression(weightCol="count", regParam=0.01, tol=1e-4).fit(train_df)
    scored = model.transform(_one_hot_encode(sessions))
    return scored.withColumn(
        "submit_probability", vector_to_array(F.col("probability"))[1]
    )


def _one_hot_encode(df: DataFrame) -> DataFrame:
    vocabulary = [
        f"{feat}={value}"
        for feat, values in _FEATURE_CATEGORIES.items()
        for value in values
    ]
    tokens = F.array(
        *[F.format_string(f"{feat}=%s", feat) for feat in _FEATURE_CATEGORIES]
    )
    encoder = CountVectorizerModel.from_vocabulary(vocabulary, "tokens", "features")
    return encoder.transform(df.withColumn("tokens", tokens))


def form_submit_model(
    spark: SparkSession, data_dir: str, training_cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each session's submit probability from its first form run."""
    return predict_submits(read_table(spark, data_dir, "form_runs"), training_cutoff)
