"""Age-class models of device owners from their active-app lists."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featloom.functions import columns as C
from featloom.operators import boosting, embeddings, items, learners, models
from featloom.operators import folds as folds_op
from featloom.operators.naive_bayes import multinomial_nb
from featloom.operators.wide import fill_features
from featloom.plans import app_features, owner_profiles, validation
from featloom.plans.app_features import (APP_SEP, APP_TOKEN_COUNTS_SQL, PACKAGE_SEP,
                                         SEQUENCE_LENGTH)
from featloom.session import dataset_dir, work_dir
from featloom.sources.sinks import materialize, new_run, write_predictions, write_report
from featloom.sources.tables import (AGE_LABELS, DEVICE_LABELS, DEVICE_PACKAGES, USER_APP_ACTIVED,
                                     read_table)

AGE_CLASSES = [1, 2, 3, 4, 5, 6]


def age_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed-form multinomial naive Bayes age probabilities of the unlabelled owners."""
    counts = items.token_counts(read_table(spark, data_dir, USER_APP_ACTIVED), "uid", "appid")
    labels = read_table(spark, data_dir, AGE_LABELS)
    return multinomial_nb(counts, labels, "uid", "age", AGE_CLASSES)


AGE_NAIVE_BAYES_SQL = f"""
WITH c AS ({APP_TOKEN_COUNTS_SQL}),
lab AS (SELECT uid, age FROM age_labels WHERE age IS NOT NULL),
v AS (SELECT count(DISTINCT token) AS v FROM c),
pri AS (SELECT age, count(*) * 1.0 / (SELECT count(*) FROM lab) AS prior FROM lab GROUP BY age),
nct AS (SELECT lab.age, c.token, sum(c.n) AS nct FROM c JOIN lab USING (uid) GROUP BY ALL),
nc AS (SELECT age, sum(nct) AS nc FROM nct GROUP BY age),
cls AS (SELECT pri.age, pri.prior, coalesce(nc.nc, 0) AS nc FROM pri LEFT JOIN nc USING (age)),
u AS (SELECT uid FROM age_labels WHERE age IS NULL),
tot AS (SELECT u.uid, coalesce(sum(c.n), 0) AS ntot FROM u LEFT JOIN c USING (uid) GROUP BY u.uid),
tk AS (SELECT c.uid, nct.age, sum(c.n * ln(nct.nct + 1)) AS t
       FROM c JOIN u USING (uid) JOIN nct USING (token) GROUP BY ALL),
s AS (SELECT tot.uid, cls.age, ln(cls.prior) - tot.ntot * ln(cls.nc + v.v) + coalesce(tk.t, 0) AS s
      FROM tot CROSS JOIN cls CROSS JOIN v
      LEFT JOIN tk ON tk.uid = tot.uid AND tk.age = cls.age),
e AS (SELECT uid, age, exp(s - max(s) OVER (PARTITION BY uid)) AS e FROM s),
p AS (SELECT uid, age, e / sum(e) OVER (PARTITION BY uid) AS p FROM e)
SELECT uid, CAST(first(age ORDER BY p DESC, age ASC) AS INTEGER) AS label,
       {', '.join(f'coalesce(max(p) FILTER (WHERE age = {c}), 0.0) AS p_{c}' for c in AGE_CLASSES)}
FROM p GROUP BY uid"""


# --- topics, item vectors and pooled embeddings --------------------------------------------

APP_TOPICS = 10
DEVICE_TOPICS = 5
VECTOR_SIZE = 128


def _app_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, USER_APP_ACTIVED)


def app_count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse app token-count vectors of every owner of the active-app lists."""
    tokens = F.coalesce(C.word_tokens("appid"), F.array().cast("array<string>"))
    vectors, _ = embeddings.count_vectors(_app_lists(spark, data_dir), "uid", tokens)
    return vectors


def app_topics(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A 10-topic mixture for every owner, from a topic model fit on all owners' token counts."""
    return embeddings.topic_mixtures(app_count_vectors(spark, data_dir), "uid", APP_TOPICS, seed)


def device_topics(spark: SparkSession, data_dir: str, seed: int = 666) -> DataFrame:
    """A 5-topic mixture for every device, from its package token counts (learning offset 50)."""
    packages = read_table(spark, data_dir, DEVICE_PACKAGES)
    tokens = F.coalesce(C.word_tokens("apps"), F.array().cast("array<string>"))
    vectors, _ = embeddings.count_vectors(packages, "device_id", tokens)
    return embeddings.topic_mixtures(vectors, "device_id", DEVICE_TOPICS, seed,
                                     learning_offset=50.0)


def _sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return _app_lists(spark, data_dir).select(
        "uid", C.split_list("appid", APP_SEP).alias("sentence"))


def app_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 128-dimensional skip-gram vector for every app id seen at least three times."""
    _, table = embeddings.item_vectors(_sentences(spark, data_dir), "uid", "sentence",
                                       VECTOR_SIZE)
    return table


def _pooled(spark: SparkSession, data_dir: str, vectors: DataFrame) -> DataFrame:
    lists = _app_lists(spark, data_dir)
    dictionary = items.element_dictionary(lists, "appid", APP_SEP)
    seqs = items.id_sequences(lists, "uid", "appid", APP_SEP, dictionary, SEQUENCE_LENGTH)
    positions = (seqs.select("uid", F.explode("ids").alias("token_id"))
                 .where(F.col("token_id") > 0)
                 .join(dictionary.select("token", "token_id"), "token_id")
                 .select("uid", "token"))
    return embeddings.pool_vectors(positions, "uid", vectors, lists, VECTOR_SIZE)


def pooled_app_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, mean and max of the app vectors over each owner's 100-id sequence."""
    return _pooled(spark, data_dir, app_vectors(spark, data_dir))


def age_nn_model(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 max_iter: int = 100) -> DataFrame:
    """Age-class probabilities from a 200-200 feed-forward classifier over pooled app vectors.

    The item vectors and the fitted classifier are saved; the output is
    produced by the reloaded classifier from the saved vectors.
    """
    out = new_run(out_dir or work_dir(spark, "age_nn_model"))
    _, table = embeddings.item_vectors(_sentences(spark, data_dir), "uid", "sentence",
                                       VECTOR_SIZE)
    table.write.parquet(f"{out}/app_vectors")
    pooled = _pooled(spark, data_dir, spark.read.parquet(f"{out}/app_vectors"))
    labels = read_table(spark, data_dir, AGE_LABELS)
    rows = labels.join(pooled, "uid", "left")
    zeros = F.array_repeat(F.lit(0.0), VECTOR_SIZE)
    feats = F.concat(*[F.coalesce(F.col(c), zeros) for c in ("emb_sum", "emb_mean", "emb_max")])
    data = rows.select("uid", "age", array_to_vector(feats).alias(models.FEATURES))
    train = models.canonical(data.where(F.col("age").isNotNull())
                             .withColumn("label", (F.col("age") - 1).cast("double")), "uid")
    model = learners.fit_mlp(train, [3 * VECTOR_SIZE, 200, 200, len(AGE_CLASSES)], max_iter=max_iter)
    model.save(f"{out}/model")
    reloaded = MultilayerPerceptronClassificationModel.load(f"{out}/model")
    probs = vector_to_array("probability")
    scored = reloaded.transform(data).select("uid", *[probs[i].alias(f"p_{c}")
                                                      for i, c in enumerate(AGE_CLASSES)])
    scored.write.option("header", True).csv(f"{out}/probabilities")
    return scored


# --- stacked learners and boosted age models ---------------------------------------------

STACK_FOLDS = 10
# Far above the patience of early stopping, which ends nearly every fit.
MOST_ROUNDS = 5000


def _age_vectors(spark: SparkSession, data_dir: str):
    """(labelled rows with 0-based label and fold, unlabelled rows) of token-count vectors.

    Owners without a list get the empty (all-zero) count vector.
    """
    labels = read_table(spark, data_dir, AGE_LABELS)
    lists = _app_lists(spark, data_dir)
    rows = labels.join(lists, "uid", "left").withColumn(
        "_tokens", F.coalesce(C.word_tokens("appid"), F.array().cast("array<string>")))
    vectors, _ = embeddings.count_vectors(rows, "uid", F.col("_tokens"))
    rows = labels.join(vectors, "uid")
    labelled = folds_op.stratified_folds(
        rows.where(F.col("age").isNotNull()).withColumn("label", (F.col("age") - 1)),
        "uid", "label", STACK_FOLDS, 42).withColumn("label", F.col("label").cast("double"))
    unlabelled = rows.where(F.col("age").isNull()).select("uid", models.FEATURES)
    return labelled.select("uid", "label", "fold", models.FEATURES), unlabelled


def age_stacking_features(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          refresh: bool = False) -> DataFrame:
    """Out-of-fold predictions of seven linear and naive Bayes learners on app token counts.

    Ten stratified folds; labelled owners get the class predicted by the fold
    model that did not see them, unlabelled owners the mean of the ten fold
    models' classes. The table is saved and reused on a rerun.
    """
    base = out_dir or dataset_dir(spark, "age_stacking_features", data_dir)

    def build():
        labelled, unlabelled = _age_vectors(spark, data_dir)
        return learners.stack_out_of_fold(labelled, unlabelled, "uid", STACK_FOLDS,
                                          len(AGE_CLASSES))
    table = materialize(spark, base, "stacked", build, refresh, new_run(base))
    return table.select("uid", *learners.STACK_LEARNERS)


def _age_feature_table(spark: SparkSession, data_dir: str, base: str, refresh: bool) -> DataFrame:
    """Profile codes, scaled behaviour, stacked outputs and topics per owner, missing as 0."""
    def build():
        labels = read_table(spark, data_dir, AGE_LABELS)
        codes = owner_profiles.profile_label_codes(spark, data_dir)
        scaled = owner_profiles.behavior_minmax(spark, data_dir)
        stacked = age_stacking_features(spark, data_dir, refresh=refresh)
        topics = app_topics(spark, data_dir).select(
            "uid", *[F.col("topics")[i].alias(f"topic_{i}") for i in range(APP_TOPICS)])
        table = (labels.join(codes, "uid", "left").join(scaled, "uid", "left")
                 .join(stacked, "uid", "left").join(topics, "uid", "left"))
        return fill_features(table, "uid", 0.0)
    return materialize(spark, base, "features", build, refresh, new_run(base))


def _settings(classes: int, **changed) -> boosting.Settings:
    return boosting.Settings(MOST_ROUNDS, 4, 0.1, classes=classes, **changed)


def _predicted(rows: DataFrame, p: Column, *keep: str) -> DataFrame:
    """``(keep..., p, predicted)``: class probabilities and the number of the most probable class, from 1."""
    return rows.select(*keep, p.alias("p")).withColumn("predicted", F.array_position("p", F.array_max("p")).cast("int"))


def _cross_fit_predictions(labelled: DataFrame, unlabelled: DataFrame, k: int) -> DataFrame:
    """``(uid, age, fold, p, predicted)``: labelled owners by the fold model that didn't see them, others by one of all."""
    of_folds, whole = boosting.cross_fit(labelled, "uid", k, _settings(len(AGE_CLASSES)))
    seen = labelled.withColumn("age", (F.col("label") + 1).cast("int"))
    rest = unlabelled.withColumns({"age": F.lit(None).cast("int"), "fold": F.lit(None).cast("int")})
    vector, keep = F.col(models.FEATURES), ("uid", "age", "fold")
    return _predicted(seen, boosting.class_probabilities(vector, of_folds, F.col("fold")), *keep).unionByName(
        _predicted(rest, boosting.class_probabilities(vector, [whole]), *keep))


def _report(predictions: DataFrame) -> DataFrame:
    labelled = predictions.where(F.col("fold").isNotNull())
    return learners.fold_report(labelled.select("fold", F.col("age").alias("label"), F.col("predicted").alias("prediction")))


def _age_training(spark, data_dir, table: DataFrame, k: int):
    cols = [c for c in table.columns if c not in ("uid", "age")]
    vec = models.assemble(table, "uid", cols, keep=["age"])
    labelled = folds_op.stratified_folds(
        vec.where(F.col("age") > 0).withColumn("label", F.col("age") - 1), "uid", "label", k, 42)
    labelled = models.canonical(labelled.withColumn("label", F.col("label").cast("double")), "uid")
    labels = read_table(spark, data_dir, AGE_LABELS)
    unlabelled = vec.join(labels.where(F.col("age").isNull()).select("uid"), "uid", "left_semi")
    return labelled, unlabelled


def age_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None, refresh: bool = False) -> DataFrame:
    """Every owner's age-class probabilities, ``(uid, age, fold, p, predicted)``, saved and shared by the jobs below.

    Labelled owners are predicted by the one of ten fold models that didn't learn from them, the others by a model of
    all labelled owners. All have the number of rounds with the lowest loss over the folds.
    """
    base = out_dir or dataset_dir(spark, "age_prediction", data_dir)
    run = new_run(base)

    def build():
        table = _age_feature_table(spark, data_dir, base, refresh)
        return _cross_fit_predictions(*_age_training(spark, data_dir, table, STACK_FOLDS), STACK_FOLDS)
    return materialize(spark, base, "predictions_by_fold", build, refresh, run)


def age_cv_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, refresh: bool = False) -> DataFrame:
    """Ten-fold cross-validated accuracy and MSE (on class numbers) of the age model."""
    return _report(age_predictions(spark, data_dir, out_dir, refresh))


def age_confusion_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None, refresh: bool = False) -> DataFrame:
    """How often the age model takes owners of each class for each class: always 36 rows."""
    cells = spark.createDataFrame([(a, b) for a in AGE_CLASSES for b in AGE_CLASSES], "age int, predicted int")
    counts = (age_predictions(spark, data_dir, out_dir, refresh).where(F.col("fold").isNotNull())
              .groupBy("age", "predicted").agg(F.count("*").alias("n")))
    n_age = counts.groupBy("age").agg(F.sum("n").alias("n_age"))
    return (cells.join(counts, ["age", "predicted"], "left").join(n_age, "age", "left")
            .select("age", "predicted", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("n_age", F.lit(0)).alias("n_age"))
            .withColumn("share", F.try_divide("n", "n_age")))


def age_prediction(spark: SparkSession, data_dir: str, out_dir: str | None = None, refresh: bool = False) -> DataFrame:
    """Age class of every unlabelled owner from a boosted multiclass model.

    Features and predictions are saved and reused on a rerun; the ten-fold report is
    written next to the predictions (``id,label`` with a header).
    """
    out = new_run(out_dir or dataset_dir(spark, "age_prediction", data_dir))
    predictions = age_predictions(spark, data_dir, out_dir, refresh)
    _report(predictions).write.option("header", True).csv(f"{out}/cv_report")
    write_predictions(predictions.where(F.col("fold").isNull()), f"{out}/predictions", {"uid": "id", "predicted": "label"})
    return spark.read.option("header", True).csv(f"{out}/predictions").select(
        F.col("id").cast("long"), F.col("label").cast("int"))


def _roster_columns(predictions: DataFrame) -> DataFrame:
    return predictions.select(F.col("uid").alias("id"), F.col("predicted").alias("label"),
                              *[F.col("p")[i].alias(f"p_{c}") for i, c in enumerate(AGE_CLASSES)])


def age_count_vector_model(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           refresh: bool = False) -> DataFrame:
    """Age class and probabilities from the stacked token-count learners alone.

    A five-fold accuracy and MSE report is written next to the predictions.
    """
    out = new_run(out_dir or work_dir(spark, "age_count_vector_model"))
    labels = read_table(spark, data_dir, AGE_LABELS)
    stacked = age_stacking_features(spark, data_dir, refresh=refresh)
    table = fill_features(labels.join(stacked, "uid", "left"), "uid", 0.0)
    _cross_fit_predictions(*_age_training(spark, data_dir, table, 5), 5).write.parquet(f"{out}/predictions_by_fold")
    predictions = spark.read.parquet(f"{out}/predictions_by_fold")
    _report(predictions).write.option("header", True).csv(f"{out}/cv_report")
    preds = _roster_columns(predictions.where(F.col("fold").isNull()))
    write_predictions(preds, f"{out}/predictions", {c: c for c in preds.columns})
    return preds


def _log_loss(truth: Column) -> Column:
    return F.avg(-F.log(F.least(F.greatest(truth, F.lit(1e-15)), F.lit(1 - 1e-15))))


def age_sequence_boosting(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bagged boosting on the 100 padded app-id positions, cross-fit with five folds.

    Settings: 40% of features and 63.2% of rows per tree. Roster
    probabilities are the mean of the five fold models; per-fold accuracy and
    log loss are written as a report.
    """
    out = new_run(out_dir or work_dir(spark, "age_sequence_boosting"))
    lists = _app_lists(spark, data_dir)
    dictionary = items.element_dictionary(lists, "appid", APP_SEP)
    seqs = items.id_sequences(lists, "uid", "appid", APP_SEP, dictionary, SEQUENCE_LENGTH)
    labels = read_table(spark, data_dir, AGE_LABELS)
    table = labels.join(seqs.select("uid", *[F.col("ids")[i].alias(f"pos_{i}")
                                             for i in range(SEQUENCE_LENGTH)]), "uid", "left")
    table = fill_features(table, "uid", 0.0)
    labelled, unlabelled = _age_training(spark, data_dir, table, 5)
    fitted, _ = boosting.cross_fit(labelled, "uid", 5, _settings(len(AGE_CLASSES), rows=0.632, columns=0.4))
    vector = F.col(models.FEATURES)
    held = _predicted(labelled, boosting.class_probabilities(vector, fitted, F.col("fold")), "label", "fold")
    (held.groupBy("fold").agg(F.avg((F.col("predicted") == F.col("label") + 1).cast("double")).alias("accuracy"),
                              _log_loss(F.col("p")[F.col("label").cast("int")]).alias("log_loss"))
     .write.option("header", True).csv(f"{out}/fold_report"))
    return _roster_columns(_predicted(unlabelled, boosting.class_probabilities(vector, fitted), "uid"))


# The 22 sex-age classes: sex 1-2 by age 0-10, in this column order.
SEX_AGE_CLASSES = [f"{s}-{a}" for s in (1, 2) for a in range(11)]


def sex_age_prediction(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Probabilities of the 22 sex-age classes of every unlabelled device.

    Features: package count, TF-IDF sum and the 5-topic mixture. A model of the 70% training part of the
    labelled devices shows on the others how many rounds pay; its log loss there is written as a
    report. The model that scores is fit on all labelled devices with as many.
    """
    out = new_run(out_dir or work_dir(spark, "sex_age_prediction"))
    packages = read_table(spark, data_dir, DEVICE_PACKAGES)
    counts = packages.select("device_id", F.size(C.split_list("apps", PACKAGE_SEP, True))
                             .cast("double").alias("n_apps"))
    sums = app_features.device_tfidf_sums(spark, data_dir).select("device_id", "tfidf_sum")
    topics = device_topics(spark, data_dir).select(
        "device_id", *[F.col("topics")[i].alias(f"topic_{i}") for i in range(DEVICE_TOPICS)])
    labels = owner_profiles.sex_age_labels(spark, data_dir)
    class_index = F.array_position(F.array(*[F.lit(c) for c in SEX_AGE_CLASSES]), F.col("label"))
    table = (read_table(spark, data_dir, DEVICE_LABELS).select("device_id").join(counts, "device_id", "left")
             .join(sums, "device_id", "left").join(topics, "device_id", "left")
             .join(labels.select("device_id", "label"), "device_id", "left"))
    cols = ["n_apps", "tfidf_sum", *[f"topic_{i}" for i in range(DEVICE_TOPICS)]]
    vec = models.assemble(table.withColumn("_cls", class_index - 1), "device_id", cols,
                          keep=["_cls"])
    split = validation.holdout_split(spark, data_dir)
    labelled = (vec.where(F.col("_cls") >= 0).join(split, "device_id")
                .select("device_id", F.col("_cls").cast("double").alias("label"), F.col("holdout").cast("int").alias("fold"),
                        models.FEATURES))
    settings = _settings(len(SEX_AGE_CLASSES), stop="hold-out")
    check, whole = boosting.boost(labelled, "device_id", [replace(settings, held=1), settings])
    loss = check.losses[len(check.trees) - 1] if check.losses else None
    write_report(spark, f"{out}/report", [("holdout_log_loss", loss)])
    unlabelled = vec.where(F.col("_cls").isNull())
    names = [f"p_{c.replace('-', '_')}" for c in SEX_AGE_CLASSES]
    probs = _predicted(unlabelled, boosting.class_probabilities(F.col(models.FEATURES), [whole]), "device_id").select(
        "device_id", *[F.col("p")[i].alias(n) for i, n in enumerate(names)])
    probs.write.option("header", True).csv(f"{out}/probabilities")
    return probs
