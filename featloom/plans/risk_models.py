"""Boosted fraud models: training, cross-fitting, blending and tuning.

Every job scores the untagged roster of ``risk_tags`` and writes its outputs
(predictions as ``UID,Tag`` CSV with a header, a metric report, the fitted
model) under an output folder, by default a named folder under the
session's shared checkpoint folder.
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featloom.operators import folds as fold_ops
from featloom.operators import boosting, metrics, models
from featloom.operators.blend import blend_scores
from featloom.operators.ranking import ranked
from featloom.plans import user_features
from featloom.plans.account_profiles import user_activity_contrast, user_outcome_counts
from featloom.session import dataset_dir
from featloom.sources.sinks import (latest_run, materialize, new_run, path_exists, write_predictions,
                                    write_report)
from featloom.sources.tables import RISK_TAGS, read_table

SEED = 42
# Of the baseline model, and so of the searches that tune it: held-out loss ends nearly all of them earlier.
BASELINE_ROUNDS = 3000
BASELINE_PATIENCE = 50


def _out(spark: SparkSession, name: str, data_dir: str, out_dir: str | None) -> str:
    return out_dir or dataset_dir(spark, name, data_dir)


def _split_roster(spark, data_dir, features: DataFrame):
    """(tagged rows with label, untagged roster rows), features left-joined from the tags."""
    tags = read_table(spark, data_dir, RISK_TAGS)
    joined = tags.join(features, "uid", "left")
    cols = models.feature_columns(features, ["uid"])
    tagged = (models.assemble(joined.where(F.col("tag").isNotNull()), "uid", cols, keep=["tag"])
              .select("uid", F.col("tag").cast("double").alias("label"), models.FEATURES))
    roster = models.assemble(joined.where(F.col("tag").isNull()), "uid", cols)
    return tagged, roster


def _oof_report(oof: DataFrame) -> list[tuple[str, float | None]]:
    bm = metrics.binary_metrics(oof.withColumn("label", F.col("label").cast("int"))).first()
    wt = metrics.weighted_tpr(metrics.roc_points(
        oof.withColumn("label", F.col("label").cast("int")), "uid")).first()
    return [("log_loss", bm["log_loss"]), ("auc", bm["auc"]), ("accuracy", bm["accuracy"]),
            ("weighted_tpr", wt["weighted_tpr"])]


def risk_out_of_fold_scores(spark: SparkSession, data_dir: str, rounds: int = 30) -> DataFrame:
    """Cross-fit a boosted model on activity counts: out-of-fold and fold-mean scores."""
    tags = read_table(spark, data_dir, RISK_TAGS)
    contrast = user_activity_contrast(spark, data_dir)
    outcomes = user_outcome_counts(spark, data_dir)
    feats = ["op_cnt", "trans_cnt", "cnt_diff", "cnt_ratio", "fail_cnt", "success_cnt"]
    table = tags.join(contrast, "uid", "left").join(outcomes, "uid", "left")
    tagged = fold_ops.stratified_folds(
        table.where(F.col("tag").isNotNull()).withColumn("label", F.col("tag")), "uid", "label",
        5, SEED)
    train = models.assemble(tagged, "uid", feats, keep=["label", "fold"]).withColumn(
        "label", F.col("label").cast("double"))
    roster_rows = table.where(F.col("tag").isNull())
    roster = models.assemble(roster_rows, "uid", feats)
    oof, mean, _ = models.cross_fit(
        train, roster, "uid", 5, models.gbt(rounds, 3, 0.1, SEED))
    out = (oof.select("uid", F.col("label").cast("int").alias("label"),
                      F.col("fold").cast("int"), "score")
           .unionByName(mean.select("uid", F.lit(None).cast("int").alias("label"),
                                    F.lit(None).cast("int").alias("fold"), "score")))
    return out


def baseline_risk_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Boosted model on the baseline features: hold-out accuracy, then roster scores.

    The hold-out half is the second half of the tagged accounts by account id. It also shows how many
    rounds pay; the model that scores the roster learns from all tagged accounts with as many.
    """
    base = _out(spark, "baseline_risk_model", data_dir, out_dir)
    out = new_run(base)
    features = materialize(spark, base, "features",
                           lambda: user_features.baseline_user_features(spark, data_dir), True, out)
    tagged, roster = _split_roster(spark, data_dir, features)
    order = ranked(tagged, [F.col("uid").asc()], rank_col="_pos")
    half = math.ceil(order.count() / 2)
    train = models.canonical(order.withColumn("fold", (F.col("_pos") > half).cast("int")).drop("_pos"), "uid")
    settings = replace(_baseline_settings(spark, data_dir), stop="half")
    check, whole = boosting.boost(train, "uid", [replace(settings, held=1), settings])
    accuracy = _held_accuracy(train, [check])[0]
    boosting.save_models(spark, [whole], f"{out}/model")
    reloaded = boosting.load_models(spark, f"{out}/model", [settings])
    scores = roster.select("uid", boosting.class_probabilities(F.col(models.FEATURES), reloaded)[1].alias("tag"))
    write_predictions(scores, f"{out}/predictions", {"uid": "UID", "tag": "Tag"})
    write_report(spark, f"{out}/report", [("holdout_accuracy", accuracy),
                                          ("positive_weight", settings.positive_weight)])
    return spark.read.option("header", True).csv(f"{out}/predictions").select(
        F.col("UID").cast("long").alias("uid"), F.col("Tag").cast("double").alias("tag"))


def _behaviour_scores(spark, data_dir, base: str, out: str, rounds: int, refresh: bool):
    vocabulary = materialize(spark, base, "vocabulary",
                             lambda: user_features.behaviour_vocabulary(spark, data_dir), refresh, out)
    if not path_exists(spark, f"{out}/vocabulary"):  # taken from an earlier run: keep it beside this model too
        vocabulary.write.parquet(f"{out}/vocabulary")
    features = materialize(spark, base, "features_and_counts",
                           lambda: user_features.behaviour_user_features(spark, data_dir, vocabulary),
                           refresh, out)
    tagged, roster = _split_roster(spark, data_dir, features)
    tagged = models.canonical(tagged.withColumn("fold", F.lit(0)), "uid")
    settings = [boosting.Settings(rounds, 4, 0.05, positive_weight=0.3)]
    boosting.save_models(spark, boosting.boost(tagged, "uid", settings), f"{out}/model")
    score = boosting.class_probabilities(F.col(models.FEATURES), boosting.load_models(spark, f"{out}/model", settings))[1]
    train_scores = tagged.select("uid", F.col("label").cast("int").alias("label"), score.alias("score"))
    train_tpr = metrics.weighted_tpr(metrics.roc_points(train_scores, "uid")).first()
    write_report(spark, f"{out}/report", [("training_weighted_tpr", train_tpr["weighted_tpr"])])
    return roster.select("uid", score.alias("tag"))


def behaviour_risk_model(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         rounds: int = 400, refresh: bool = False) -> DataFrame:
    """Boosted model on the behaviour features of all tagged accounts, scoring the roster.

    Settings: 400 rounds, 16 leaves (depth 4), learning rate 0.05,
    weight 0.3 on positive rows; the training weighted TPR is reported. The
    feature table is materialised and reused on a rerun unless ``refresh``.
    """
    base = _out(spark, "behaviour_risk_model", data_dir, out_dir)
    out = new_run(base)
    scores = _behaviour_scores(spark, data_dir, base, out, rounds, refresh)
    write_predictions(scores, f"{out}/predictions", {"uid": "UID", "tag": "Tag"})
    return spark.read.option("header", True).csv(f"{out}/predictions").select(
        F.col("UID").cast("long").alias("uid"), F.col("Tag").cast("double").alias("tag"))


def _cross_fit_model(spark, data_dir, features: DataFrame, out: str, max_rounds: int):
    """Five fold models of up to 128 leaves, each ending by its own fold."""
    tagged, roster = _split_roster(spark, data_dir, features)
    tagged = models.canonical(fold_ops.stratified_folds(tagged, "uid", "label", 5, SEED), "uid")
    settings = [boosting.Settings(max_rounds, 7, 0.1, held=fold, stop=f"fold {fold}") for fold in range(5)]
    fitted = boosting.boost(tagged, "uid", settings)
    boosting.save_models(spark, fitted, f"{out}/model")
    vector = F.col(models.FEATURES)
    tagged.select("uid", F.col("label").cast("int").alias("label"), "fold",
                  boosting.class_probabilities(vector, fitted, F.col("fold"))[1].alias("score")).write.parquet(f"{out}/out_of_fold")
    write_report(spark, f"{out}/report", _oof_report(spark.read.parquet(f"{out}/out_of_fold")))
    scores = roster.select("uid", boosting.class_probabilities(vector, fitted)[1].alias("tag"))
    write_predictions(scores, f"{out}/predictions", {"uid": "UID", "tag": "Tag"})
    return spark.read.option("header", True).csv(f"{out}/predictions").select(
        F.col("UID").cast("long").alias("uid"), F.col("Tag").cast("double").alias("tag"))


def graph_risk_model(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     max_rounds: int = 5000) -> DataFrame:
    """Five-fold cross-fit on the graph features with early stopping on each held-out fold.

    Roster scores are the mean of the five fold models; out-of-fold log loss
    and weighted TPR are reported.
    """
    base = _out(spark, "graph_risk_model", data_dir, out_dir)
    out = new_run(base)
    features = materialize(spark, base, "features",
                           lambda: user_features.graph_user_features(spark, data_dir), True, out)
    return _cross_fit_model(spark, data_dir, features, out, max_rounds)


def neighbourhood_risk_model(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             max_rounds: int = 5000) -> DataFrame:
    """Five-fold cross-fit on the neighbourhood features with early stopping."""
    base = _out(spark, "neighbourhood_risk_model", data_dir, out_dir)
    out = new_run(base)
    features = materialize(spark, base, "features",
                           lambda: user_features.neighbourhood_user_features(spark, data_dir),
                           True, out)
    return _cross_fit_model(spark, data_dir, features, out, max_rounds)


def risk_ensemble(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Final fraud score: the behaviour and graph model scores blended on the account id."""
    out = new_run(_out(spark, "risk_ensemble", data_dir, out_dir))
    p1 = behaviour_risk_model(spark, data_dir, f"{out}/behaviour", refresh=True)
    p2 = graph_risk_model(spark, data_dir, f"{out}/graph")
    both = p1.select("uid", F.col("tag").alias("p1")).join(
        p2.select("uid", F.col("tag").alias("p2")), "uid")
    blended = blend_scores(both).select("uid", "tag")
    write_predictions(blended, f"{out}/predictions", {"uid": "UID", "tag": "Tag"})
    return spark.read.option("header", True).csv(f"{out}/predictions").select(
        F.col("UID").cast("long").alias("uid"), F.col("Tag").cast("double").alias("tag"))


def risk_feature_importance(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How much each feature and each block of features contributes to the behaviour and the graph model.

    Both models are trained as they are for scoring. A feature's ``gain`` is its share of the improvement by all splits,
    for the graph model the mean over its fold models; features without a split have 0.
    """
    out = new_run(_out(spark, "risk_feature_importance", data_dir, out_dir))
    behaviour_risk_model(spark, data_dir, f"{out}/behaviour", refresh=True)
    graph_risk_model(spark, data_dir, f"{out}/graph")
    found = []
    for model, table, block_of in (("behaviour", "features_and_counts", user_features.behaviour_block), ("graph", "features", user_features.graph_block)):
        run = latest_run(spark, f"{out}/{model}", "model")
        names = models.feature_columns(spark.read.parquet(f"{run}/{table}"), ["uid"])
        features = spark.createDataFrame([(n, name, block_of(name)) for n, name in enumerate(names)], "number int, feature string, block string")
        shares = boosting.gain_shares(spark.read.parquet(f"{run}/model"))
        found.append(features.join(shares, "number", "left").select(F.lit(model).alias("model"), "feature", "block", F.coalesce("gain", F.lit(0.0)).alias("gain")))
    both = found[0].unionByName(found[1])
    order = Window.partitionBy("model").orderBy(F.desc("gain"), "feature")
    return both.select("model", "feature", "block", "gain", F.sum("gain").over(Window.partitionBy("model", "block")).alias("block_gain"),
                       F.row_number().over(order).alias("rank"))


def _positive_weight(tags: DataFrame, label: str) -> float:
    """Negatives to positives; 1 without positives."""
    positives, negatives = metrics.class_totals(tags, label)
    return negatives / positives if positives else 1.0


def _baseline_settings(spark: SparkSession, data_dir: str) -> boosting.Settings:
    """Depth 3, learning rate 0.01, half of rows and columns for each tree, positives weighted by their rarity."""
    weight = _positive_weight(read_table(spark, data_dir, RISK_TAGS), "tag")
    return boosting.Settings(BASELINE_ROUNDS, 3, 0.01, rows=0.5, columns=0.5, positive_weight=weight, patience=BASELINE_PATIENCE)


def _baseline_training(spark, data_dir, k: int):
    features = user_features.baseline_user_features(spark, data_dir)
    tagged, _ = _split_roster(spark, data_dir, features)
    return models.canonical(fold_ops.stratified_folds(tagged, "uid", "label", k, SEED), "uid")


def _held_accuracy(train: DataFrame, fitted: list[boosting.Boosted]) -> list[float]:
    """For each model, the share of the rows of its held fold that it tells right at 0.5, in one pass over the rows."""
    vector, right = F.col(models.FEATURES), []
    for n, model in enumerate(fitted):
        hit = (boosting.class_probabilities(vector, [model])[1] >= 0.5) == (F.col("label") == 1)
        right.append(F.avg(F.when(F.col("fold") == model.settings.held, hit.cast("double"))).alias(f"m{n}"))
    return list(train.agg(*right).first())


def learning_rate_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validated accuracy of the baseline model over learning rates 0.01-0.09.

    All 45 models grow together; those of one rate end together, when more rounds don't lower their held-out loss.
    """
    train, settings = _baseline_training(spark, data_dir, 5), _baseline_settings(spark, data_dir)
    rates = [round(0.01 * i, 2) for i in range(1, 10)]
    fitted = boosting.boost(train, "uid", [replace(settings, step=rate, held=fold, stop=f"rate {rate}") for rate in rates for fold in range(5)])
    accuracy, rows = _held_accuracy(train, fitted), []
    for n, rate in enumerate(rates):
        own = accuracy[5 * n:5 * n + 5]
        mean = sum(own) / 5
        rows.append((rate, mean, math.sqrt(sum((a - mean) ** 2 for a in own) / 4)))
    best = max(rows, key=lambda row: (row[1], -row[0]))[0]
    return spark.createDataFrame([(*row, row[0] == best) for row in rows],
                                 "learning_rate double, mean_accuracy double, std_accuracy double, chosen boolean")


# Coordinate search: each setting in turn, with its candidate values.
COORDINATE_GRID = [
    ("depth", [2, 3, 4, 5, 6]),
    ("least_weight", [1e-3, 1.0, 3.0, 5.0]),
    ("least_gain", [0.0, 0.1, 0.5, 1.0]),
    ("rows", [0.5, 0.6, 0.7, 0.8, 0.9, 1.0]),
    ("columns", [0.5, 0.6, 0.7, 0.8, 0.9, 1.0]),
    ("l1", [0.0, 0.01, 0.1, 1.0]),
    ("l2", [0.1, 1.0, 3.0, 10.0]),
]
SEARCH_STEP = 0.1


def coordinate_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune seven parameters of the boosted trees one at a time on a fixed hold-out split of the tagged accounts.

    Each parameter keeps its first best hold-out accuracy before the next is swept; the candidates of one
    grow together, each until more rounds don't lower its held-out loss.
    """
    train = _baseline_training(spark, data_dir, 2)
    current = replace(_baseline_settings(spark, data_dir), step=SEARCH_STEP, held=1, patience=30)
    rows = []
    for step, (name, values) in enumerate(COORDINATE_GRID):
        fitted = boosting.boost(train, "uid", [replace(current, stop=str(v), **{name: v}) for v in values])
        scores = _held_accuracy(train, fitted)
        best = max(range(len(values)), key=lambda i: (scores[i], -i))
        current = replace(current, **{name: values[best]})
        rows += [(step, name, str(v), float(a), i == best) for i, (v, a) in enumerate(zip(values, scores))]
    return spark.createDataFrame(
        rows, "step int, parameter string, value string, holdout_accuracy double, chosen boolean")


def boosting_round_curve(spark: SparkSession, data_dir: str, max_rounds: int = 10_000,
                         patience: int = 200) -> DataFrame:
    """Three-fold held-out log loss and out-of-fold weighted TPR of the baseline model by round.

    Rows stop ``patience`` rounds after the round of lowest mean loss, or at
    ``max_rounds``.
    """
    return _round_curve(_baseline_training(spark, data_dir, 3), 3, replace(_baseline_settings(spark, data_dir), rounds=max_rounds,
                                                                            patience=patience))


def _round_curve(train: DataFrame, k: int, settings: boosting.Settings) -> DataFrame:
    """The curve over ``k`` folds; the held-out loss counts every row alike."""
    fitted = boosting.boost(train, "uid", [replace(settings, held=fold, stop="folds") for fold in range(k)], trim=False)
    best = boosting.best_round(fitted)
    rows = []
    for r, losses in enumerate(zip(*(m.losses for m in fitted)), 1):
        mean = sum(losses) / k
        rows.append((r, mean, math.sqrt(sum((loss - mean) ** 2 for loss in losses) / (k - 1)), r == best))
    staged = boosting.staged_scores(F.col(models.FEATURES), fitted, F.col("fold"))
    stages = train.select("uid", F.col("label").cast("int").alias("label"), staged.alias("scores"))
    totals = metrics.class_totals(train)
    # The target rates lie among the highest scores of a round; the other rows needn't be sorted.
    floors = metrics.target_floors(stages, "scores", totals[1])
    scores = stages.select("uid", "label", F.posexplode("scores").alias("round", "score")).withColumn("round", F.col("round") + 1)
    scores = scores.join(F.broadcast(floors), "round").where(F.col("score") >= F.col("floor") * (1 - 1e-9)).drop("floor")
    per_round = metrics.weighted_tpr(metrics.roc_points_by(scores, "uid", ["round"], totals=totals), ["round"])
    curve = train.sparkSession.createDataFrame(rows, "round int, mean_loss double, std_loss double, best boolean")
    return (curve.join(per_round.select("round", "weighted_tpr"), "round", "left")
            .select("round", "mean_loss", "std_loss", "weighted_tpr", "best"))
