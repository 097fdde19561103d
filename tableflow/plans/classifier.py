"""Close-likelihood classifier for questions, trained with Spark ML.

A question is labelled closed when its closing date normalises to a date.
Features are hashed term frequencies of the title and the tag-stripped body,
weighted by IDF, plus a few numeric signals (score, body length, number of
code blocks, title length, whether the owner id is known).  An L1-regularised
logistic regression is trained on a deterministic 80% of the questions (split
by a hash of the row, so reruns agree) and scores all; the L1
penalty keeps only the terms that help, so uninformative text does not
drown the numeric signals.

Everything runs as Spark ML stages: hashing needs no vocabulary pass, IDF and
the regression are distributed aggregates, and only the regression's compact
feature vectors are cached for its iterations.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.functions.casts import lenient_date, lenient_int
from tableflow.sources.tables import read_table

HELD_OUT_PERCENT = 20
NUM_TEXT_FEATURES = 1 << 12


def question_features(questions: DataFrame) -> DataFrame:
    """Label and raw feature columns of every question row."""
    body = F.coalesce(F.col("Body"), F.lit(""))
    title = F.coalesce(F.col("Title"), F.lit(""))
    text = F.lower(F.concat_ws(" ", title, F.regexp_replace(body, r"<[^>]*>", " ")))
    return questions.select(
        "Id",
        F.when(lenient_date("ClosedDate").isNotNull(), 1.0).otherwise(0.0).alias("label"),
        text.alias("text"),
        F.coalesce(F.col("Score"), F.lit(0)).cast("double").alias("score"),
        F.log1p(F.length(body)).cast("double").alias("body_length"),
        ((F.length(body) - F.length(F.regexp_replace(body, "<code>", ""))) / 6).cast("double").alias("code_blocks"),
        F.length(title).cast("double").alias("title_length"),
        F.when(lenient_int("OwnerUserId").isNotNull(), 1.0).otherwise(0.0).alias("known_owner"),
        (F.abs(F.xxhash64("Id", "Title", "CreationDate")) % 100 < HELD_OUT_PERCENT).alias("held_out"),
    )


def close_pipeline() -> Pipeline:
    """Tokenise, hash, weight by IDF, assemble with numeric signals, regress."""
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}_]+", minTokenLength=2),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=NUM_TEXT_FEATURES),
            IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2),
            VectorAssembler(
                inputCols=["tfidf", "score", "body_length", "code_blocks", "title_length", "known_owner"],
                outputCol="features",
            ),
            # L1 regularisation drops the hashed terms that carry no signal.
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.01, elasticNetParam=1.0),
        ]
    )


def train_close_model(features: DataFrame) -> PipelineModel:
    """Fit the pipeline on the training rows of ``features``.

    The raw text is not cached: IDF needs one pass, and the regression
    caches its own compact (label, feature vector) rows for its iterations.
    """
    return close_pipeline().fit(features.filter(~F.col("held_out")))


def score_questions(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Id, label, close probability and whether the row was held out, for each row of ``features``."""
    scored = model.transform(features)
    return scored.select(
        "Id",
        F.col("label").cast("int").alias("closed"),
        vector_to_array("probability").getItem(1).alias("close_probability"),
        F.col("prediction").cast("int").alias("predicted_closed"),
        "held_out",
    )


def question_close_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on 80% of the questions and score all of them; ``held_out`` marks those not trained on."""
    features = question_features(read_table(spark, tables_dir, "questions"))
    model = train_close_model(features)
    return score_questions(model, features)
