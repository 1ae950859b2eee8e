"""Learning which messages are automated or bulk mail from hand labels.

A Spark ML pipeline: the sender, subject and X-From headers become
prefixed tokens (``f:noreply``, ``s:digest``...), hashed into a sparse
vector and fed to a logistic regression.  Features come only from the
message text, so identical messages always score the same.  Training,
five-fold cross-validation and scoring are all distributed; the model is
saved with the standard ML writer.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailframe.operators import messages as Mo

FOLDS = 5


def message_features(raw: DataFrame) -> DataFrame:
    """(src_seq, tokens): prefixed header tokens for every record with a message."""
    h = Mo.with_headers(raw)

    def toks(col: str, prefix: str) -> F.Column:
        words = F.regexp_extract_all(F.lower(F.col(col)), F.lit(r"[\p{L}\p{Nd}]+"), 0)
        return F.transform(words, lambda w: F.concat(F.lit(prefix), w))

    tokens = F.concat(toks("from_hdr", "f:"), toks("subject", "s:"), toks("x_from", "x:"),
                      F.array(F.concat(F.lit("has_irt:"), (F.col("in_reply_to") != "").cast("string"))))
    return h.select("src_seq", tokens.alias("tokens"))


def _pipeline() -> Pipeline:
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 16, binary=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=25)
    return Pipeline(stages=[tf, lr])


def _score(model: PipelineModel, feats: DataFrame) -> DataFrame:
    out = model.transform(feats)
    return out.select("src_seq", vector_to_array("probability")[1].alias("score"), *[
        c for c in out.columns if c == "label"])


def balanced_accuracy(scored: DataFrame) -> DataFrame:
    pred = F.col("score") >= 0.5
    per = scored.groupBy("label").agg(F.avg((pred == (F.col("label") == 1.0)).cast("double")).alias("rate"))
    return per.agg(F.avg("rate").alias("balanced_accuracy"), F.count(F.lit(1)).alias("classes"))


@dataclass
class ClassifierRun:
    scores: DataFrame
    cross_validated: DataFrame
    model: PipelineModel


def train_and_score(raw: DataFrame, labels: DataFrame, folds: int = FOLDS) -> ClassifierRun:
    feats = message_features(raw)
    train = (labels.filter(F.col("is_auto").isNotNull())
             .select("src_seq", F.col("is_auto").cast("double").alias("label"))
             .join(feats, "src_seq"))
    train = train.withColumn("fold", F.pmod(F.xxhash64("src_seq"), F.lit(folds))).cache()

    def fold(k: int):
        part = train.filter(F.col("fold") != k)
        if part.select("label").distinct().count() < 2:
            return None
        return _score(_pipeline().fit(part), train.filter(F.col("fold") == k))

    # the folds are independent jobs; the scheduler runs them side by side
    with ThreadPoolExecutor(max_workers=folds) as pool:
        held_out = [h for h in pool.map(fold, range(folds)) if h is not None]
    if held_out:
        cv_scores = held_out[0]
        for h in held_out[1:]:
            cv_scores = cv_scores.unionByName(h)
        cv = balanced_accuracy(cv_scores)
    else:
        cv = train.sparkSession.createDataFrame([], "balanced_accuracy double, classes long")
    model = _pipeline().fit(train)
    scores = _score(model, feats).select(
        "src_seq", "score", (F.col("score") >= 0.5).alias("is_auto_pred"))
    return ClassifierRun(scores, cv, model)
