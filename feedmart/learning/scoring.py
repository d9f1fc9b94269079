"""Train, publish and apply a binary classifier."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators.frames import cached
from feedmart.sources.versions import VersionedFolder

NEUTRAL_SCORE = 0.5


def train(
    examples: DataFrame, label_col: str, model_dir: str, penalty: float, iterations: int
) -> LogisticRegressionModel | None:
    """Fit, publish and return a logistic regression of boolean ``label_col`` on ``features``.

    Return None and publish nothing unless the examples contain both classes.
    """
    with cached(
        examples.select("features", F.col(label_col).cast("double").alias("label"))
    ) as training_df:
        if not training_df.agg(F.min("label") < F.max("label")).first()[0]:
            return None
        model = LogisticRegression(regParam=penalty, maxIter=iterations).fit(
            training_df
        )
    model_store = VersionedFolder(examples.sparkSession, model_dir)
    version = model_store.draft()
    model.save(version.path)
    model_store.publish(version)
    # Reload the model to drop its training summary, which cannot be serialized into tasks.
    return LogisticRegressionModel.load(version.path)


def load_published_model(
    spark: SparkSession, model_dir: str
) -> LogisticRegressionModel:
    """Load the latest published model for scoring new rows."""
    return LogisticRegressionModel.load(
        VersionedFolder(spark, model_dir).published().path
    )


def score(df: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Replace ``features`` with the model's ``score``, or with 0.5 if there is no model."""
    passthrough_cols = df.drop("features").columns
    if model is None:
        return df.select(*passthrough_cols, F.lit(NEUTRAL_SCORE).alias("score"))
    positive_probability = vector_to_array(F.col("probability"))[1]
    return model.transform(df).select(
        *passthrough_cols, positive_probability.alias("score")
    )
