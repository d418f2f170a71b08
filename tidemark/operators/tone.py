"""A text model for the tone of news, learned from extracts that readers labelled.

The words of a text are hashed to features, and a multinomial logistic regression
gives the chance of each tone.  All of it is Spark ML, so articles are scored where
they lie.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import letter_tokens

TONES = ("NEGATIVE", "NEUTRAL", "POSITIVE")


def fit_tone(labelled: DataFrame, features: int = 1 << 15, penalty: float = 0.001) -> PipelineModel:
    """Learn from ``text`` and ``label``; unsure readings and texts that readers labelled differently are left out."""
    sure = labelled.where(F.col("label").isin(*TONES)).groupBy("text").agg(F.min("label").alias("label"), F.max("label").alias("other")).where("label = other")
    rows = sure.select(letter_tokens("text").alias("terms"), (F.array_position(F.array(*map(F.lit, TONES)), F.col("label")) - 1).cast("double").alias("tone"))
    steps = [HashingTF(inputCol="terms", outputCol="features", numFeatures=features, binary=True),
             LogisticRegression(labelCol="tone", regParam=penalty, family="multinomial", maxIter=100)]
    return Pipeline(stages=steps).fit(rows)


def tone_scores(texts: DataFrame, model: PipelineModel, *keep: str) -> DataFrame:
    """``keep`` of every row with model_score, the chance of a positive tone less that of a negative one, and the likeliest tone.

    An empty or null text has no words and gets the tone most usual among the labels.
    """
    p = vector_to_array("probability")
    found = model.transform(texts.select(*keep, letter_tokens("text").alias("terms")))
    return found.select(*keep, (p[2] - p[0]).alias("model_score"), F.element_at(F.array(*map(F.lit, TONES)), F.col("prediction").cast("int") + 1).alias("model_label"))
