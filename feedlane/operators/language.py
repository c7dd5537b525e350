"""Language identification from post text with a Spark ML pipeline."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlane.operators.posts import first_message

log = logging.getLogger(__name__)

# Character 1- to 3-grams of the lower-cased, space-padded text, plus words.
FEATURE_SQL = """
SELECT *, concat(
    transform(sequence(1, greatest(char_length(padded) - 2, 1)), i -> substr(padded, i, 3)),
    transform(sequence(1, greatest(char_length(padded) - 1, 1)), i -> substr(padded, i, 2)),
    split(padded, '')) AS grams
FROM (SELECT *, concat(' ', regexp_replace(lower(text), '\\\\s+', ' '), ' ') AS padded FROM __THIS__)
"""


def labelled_posts(decoded: DataFrame) -> DataFrame:
    """One row per post (first message) with a usable text and language label."""
    usable = decoded.filter(F.col("text").isNotNull() & F.col("lang").isNotNull()
                            & (F.col("lang") != "und"))
    return first_message(usable, ["text", "lang"])


def language_pipeline(num_features: int = 1 << 18) -> Pipeline:
    indexer = StringIndexer(inputCol="lang", outputCol="label", handleInvalid="keep")
    return Pipeline(stages=[
        indexer,
        SQLTransformer(statement=FEATURE_SQL),
        HashingTF(inputCol="grams", outputCol="features", numFeatures=num_features),
        NaiveBayes(modelType="multinomial", smoothing=0.5),
    ])


def train_language_model(train: DataFrame) -> PipelineModel:
    return language_pipeline().fit(train)


def guess_languages(model: PipelineModel, posts: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    scored = model.transform(posts.withColumn("lang", F.lit(labels[0])))
    to_label = IndexToString(inputCol="prediction", outputCol="guess", labels=labels)
    return to_label.transform(scored).select("id", "guess")


def language_guess_model(decoded: DataFrame, folder: str,
                         holdout_mod: int = 10) -> tuple[DataFrame, float]:
    """Train on posts with id % holdout_mod != 0 and guess the rest.

    Returns the guesses for held-out posts and the held-out accuracy.  The model and the
    guesses are stored in ``folder``.  Without posts to train on there are no guesses.
    """
    spark = decoded.sparkSession
    posts = labelled_posts(decoded).persist()
    held = F.col("id") % holdout_mod == 0
    if posts.filter(~held).isEmpty():
        posts.unpersist()
        return spark.createDataFrame([], "id long, guess string"), 0.0
    model = train_language_model(posts.filter(~held))
    model.write().save(f"{folder}/model")
    guess_languages(model, posts.filter(held).select("id", "text")).write.parquet(f"{folder}/guesses")
    guesses = spark.read.schema("id long, guess string").parquet(f"{folder}/guesses")
    acc_row = guesses.join(posts.filter(held).select("id", "lang"), "id").agg(
        F.avg((F.col("guess") == F.col("lang")).cast("double")).alias("acc")).first()
    posts.unpersist()
    accuracy = float(acc_row["acc"]) if acc_row["acc"] is not None else 0.0
    log.info("language model held-out accuracy %.4f", accuracy)
    return guesses, accuracy
