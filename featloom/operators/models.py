"""Model fitting on feature tables: layout, boosting, cross-fitting and scoring.

Training frames are laid out canonically (hash partitioned on the key and
sorted within partitions) before a fit, so a fixed seed gives the same model
whatever the input order or partitioning, and they are checkpointed so
that the many passes of an iterative learner read a short lineage.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featloom.session import checkpoint_dir

FEATURES = "features"
PARTITION_ROWS = 20_000


def canonical(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Hash partition on the key, sort within partitions, and checkpoint.

    Partitions follow from the number of rows alone, not from the session, so the same
    table gives the same model on every cluster, and a small one costs few tasks.
    """
    checkpoint_dir(df.sparkSession)
    if partitions is None:
        df = df.checkpoint(eager=True)
    n = partitions or -(-df.count() // PARTITION_ROWS) or 1
    return df.repartition(n, key).sortWithinPartitions(key).checkpoint(eager=True)


def assemble(df: DataFrame, key: str, feature_cols: Sequence[str],
             keep: Sequence[str] = ()) -> DataFrame:
    """``(key, keep..., features)`` with nulls in features filled with 0 first."""
    filled = df.select(key, *keep, *[F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(0.0)).alias(c)
                                     for c in feature_cols])
    vec = VectorAssembler(inputCols=list(feature_cols), outputCol=FEATURES)
    return vec.transform(filled).select(key, *keep, FEATURES)


def feature_columns(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    return [c for c in df.columns if c not in set(exclude)]


def gbt(max_iter: int, max_depth: int, step: float, seed: int = 42, subsample: float = 1.0,
        feature_subset: str = "all", weight_col: str | None = None) -> GBTClassifier:
    """A binary boosted-tree classifier with the given settings."""
    params = dict(featuresCol=FEATURES, labelCol="label", maxIter=max_iter, maxDepth=max_depth,
                  stepSize=step, seed=seed, subsamplingRate=subsample,
                  featureSubsetStrategy=feature_subset, maxBins=64)
    if weight_col:
        params["weightCol"] = weight_col
    return GBTClassifier(**params)


def positive_probability(predictions: DataFrame, out: str = "score") -> DataFrame:
    """Replaces the model columns with the probability of class 1."""
    return predictions.withColumn(out, vector_to_array("probability")[1]).drop(
        "rawPrediction", "probability", "prediction", FEATURES)


def cross_fit(train: DataFrame, score: DataFrame, key: str, k: int,
              estimator: GBTClassifier):
    """Out-of-fold scores for ``train`` and fold-mean scores for ``score``.

    ``train`` has ``(key, label, fold, features[, weight])``; ``score`` has
    ``(key, features)``. Fold model f is fit on the other folds; it scores fold f and every row of
    ``score``. Folds are fit concurrently. Returns ``(oof, roster, models)`` where
    ``oof`` is ``(key, label, fold, score)`` and ``roster`` ``(key, score)``.
    """
    train = canonical(train, key)
    score = canonical(score, key)

    def fit(f: int):
        return estimator.fit(train.where(F.col("fold") != f))

    with ThreadPoolExecutor(max_workers=k) as pool:
        models = list(pool.map(fit, range(k)))
    oof_parts, roster_parts = [], []
    for f, model in enumerate(models):
        oof_parts.append(positive_probability(model.transform(train.where(F.col("fold") == f)))
                         .select(key, "label", "fold", "score"))
        roster_parts.append(positive_probability(model.transform(score))
                            .select(key, "score", F.lit(f).alias("fold")))
    oof = oof_parts[0]
    for p in oof_parts[1:]:
        oof = oof.unionByName(p)
    roster = roster_parts[0]
    for p in roster_parts[1:]:
        roster = roster.unionByName(p)
    roster = roster.groupBy(key).agg(F.avg("score").alias("score"))
    return oof, roster, models
