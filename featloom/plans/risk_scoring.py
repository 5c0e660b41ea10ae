"""Fraud-task labels, training matrix, ranking metrics and score blending."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featloom.functions import columns as C
from featloom.operators import metrics
from featloom.operators.blend import blend_scores
from featloom.plans.account_profiles import log_counts, user_outcome_counts
from featloom.plans.sqltext import hour_sql
from featloom.sources.tables import OPERATION_LOG, RISK_TAGS, read_table


def risk_class_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance of the tagged accounts and the negatives-to-positives weight."""
    tags = read_table(spark, data_dir, RISK_TAGS)
    counts = tags.agg(
        F.count("tag").alias("n_tagged"), F.count(F.when(F.col("tag") == 1, 1)).alias("n_pos"),
        F.count(F.when(F.col("tag") == 0, 1)).alias("n_neg"),
        F.count(F.when(F.col("tag").isNull(), 1)).alias("n_roster"))
    return counts.withColumn("pos_weight", F.try_divide(F.col("n_neg").cast("double"),
                                                        F.col("n_pos")))


RISK_CLASS_RATIO_SQL = """
SELECT count(tag) AS n_tagged, count(*) FILTER (WHERE tag = 1) AS n_pos,
       count(*) FILTER (WHERE tag = 0) AS n_neg, count(*) FILTER (WHERE tag IS NULL) AS n_roster,
       CASE WHEN count(*) FILTER (WHERE tag = 1) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE tag = 0) * 1.0 / count(*) FILTER (WHERE tag = 1) END
         AS pos_weight
FROM risk_tags"""


def risk_training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags and roster attached to per-account activity counts, absent counts as 0."""
    tags = read_table(spark, data_dir, RISK_TAGS)
    op, tr = log_counts(spark, data_dir)
    outcomes = user_outcome_counts(spark, data_dir)
    joined = tags.join(op, "uid", "left").join(tr, "uid", "left").join(outcomes, "uid", "left")
    return joined.select(
        "uid", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                 for c in ("op_cnt", "trans_cnt", "fail_cnt", "success_cnt")],
        F.col("tag").alias("label"), F.col("tag").isNotNull().alias("is_train"))


RISK_TRAINING_MATRIX_SQL = """
WITH op AS (SELECT uid, count(*) AS c,
                   count(*) FILTER (WHERE success = 0 AND mode IS NOT NULL) AS f,
                   count(*) FILTER (WHERE success = 1 AND mode IS NOT NULL) AS s
            FROM operation_log GROUP BY uid),
tr AS (SELECT uid, count(*) AS c FROM transaction_log GROUP BY uid)
SELECT t.uid, coalesce(op.c, 0) AS op_cnt, coalesce(tr.c, 0) AS trans_cnt,
       coalesce(op.f, 0) AS fail_cnt, coalesce(op.s, 0) AS success_cnt, t.tag AS label,
       t.tag IS NOT NULL AS is_train
FROM risk_tags t LEFT JOIN op USING (uid) LEFT JOIN tr USING (uid)"""


def night_activity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A simple rule score per tagged account: smoothed share of night-time operations.

    ``(night + 1) / (n + 2)`` with night the operations at hours 23 and 0-6,
    0.5 for accounts without operations; ``label`` is the tag.
    """
    tags = read_table(spark, data_dir, RISK_TAGS).where(F.col("tag").isNotNull())
    ops = read_table(spark, data_dir, OPERATION_LOG, ["uid", "time"])
    hour = C.hour_of("time")
    per = ops.groupBy("uid").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when((hour == 23) | hour.between(0, 6), 1)).alias("night"))
    return (tags.join(per, "uid", "left")
            .select("uid", F.col("tag").alias("label"),
                    F.when(F.col("n").isNull(), F.lit(0.5))
                    .otherwise((F.col("night") + 1.0) / (F.col("n") + 2.0)).alias("score")))


_SCORES_SQL = f"""
SELECT t.uid, t.tag AS label,
       CASE WHEN o.n IS NULL THEN 0.5 ELSE (o.night + 1.0) / (o.n + 2.0) END AS score
FROM risk_tags t LEFT JOIN (
  SELECT uid, count(*) AS n, count(*) FILTER (WHERE h = 23 OR h BETWEEN 0 AND 6) AS night
  FROM (SELECT uid, {hour_sql()} AS h FROM operation_log) GROUP BY uid) o USING (uid)
WHERE t.tag IS NOT NULL"""


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running TPR and FPR of tagged accounts ranked by the night-activity score."""
    scores = night_activity_scores(spark, data_dir)
    return metrics.roc_points(scores, "uid").select(
        "uid", "label", "score", F.col("rank").cast("long"), "tp", "fp", "tpr", "fpr")


ROC_CURVE_POINTS_SQL = f"""
WITH s AS ({_SCORES_SQL}),
r AS (SELECT *, row_number() OVER w AS rank,
             sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) OVER w AS tp,
             sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) OVER w AS fp
      FROM s WINDOW w AS (ORDER BY score DESC, uid ASC ROWS UNBOUNDED PRECEDING)),
tot AS (SELECT count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n
        FROM s)
SELECT uid, label, score, rank, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CASE WHEN p > 0 THEN tp * 1.0 / p END AS tpr, CASE WHEN n > 0 THEN fp * 1.0 / n END AS fpr
FROM r, tot"""


def weighted_tpr(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fraud target metric of the night-activity ranking."""
    return metrics.weighted_tpr(roc_curve_points(spark, data_dir))


WEIGHTED_TPR_SQL = f"""
WITH r AS ({ROC_CURVE_POINTS_SQL}),
x AS (SELECT first(tpr ORDER BY abs(fpr - 0.001), rank) AS tpr_0001,
             first(tpr ORDER BY abs(fpr - 0.005), rank) AS tpr_0005,
             first(tpr ORDER BY abs(fpr - 0.01), rank) AS tpr_001
      FROM r WHERE tpr IS NOT NULL AND fpr IS NOT NULL)
SELECT tpr_0001, tpr_0005, tpr_001, 0.4 * tpr_0001 + 0.3 * tpr_0005 + 0.3 * tpr_001 AS weighted_tpr
FROM x"""


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy at 0.5, log loss and AUC of the night-activity score against the tags."""
    return metrics.binary_metrics(night_activity_scores(spark, data_dir))


BINARY_METRICS_SQL = f"""
WITH s AS ({_SCORES_SQL}),
rk AS (SELECT *, (rank() OVER (ORDER BY score) * 2 + count(*) OVER (PARTITION BY score) - 1)
                 / 2.0 AS r FROM s),
t AS (SELECT count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n FROM s)
SELECT (SELECT count(*) FROM s) AS n,
       (SELECT avg(CAST((score >= 0.5) = (label = 1) AS DOUBLE)) FROM s) AS accuracy,
       (SELECT avg(-(label * ln(least(greatest(score, 1e-15), 1 - 1e-15)) +
                     (1 - label) * ln(1 - least(greatest(score, 1e-15), 1 - 1e-15)))) FROM s)
         AS log_loss,
       CASE WHEN t.p = 0 OR t.n = 0 THEN NULL
            ELSE ((SELECT sum(r) FROM rk WHERE label = 1) - t.p * (t.p + 1) / 2.0) / (t.p * t.n)
       END AS auc
FROM t"""


def score_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend of two activity-based scores of the untagged accounts."""
    tags = read_table(spark, data_dir, RISK_TAGS).where(F.col("tag").isNull()).select("uid")
    op, tr = log_counts(spark, data_dir)
    scores = (tags.join(op, "uid", "left").join(tr, "uid", "left")
              .select("uid", (1.0 / (1 + F.coalesce("op_cnt", F.lit(0)))).alias("p1"),
                      (1.0 / (1 + F.coalesce("trans_cnt", F.lit(0)))).alias("p2")))
    return blend_scores(scores).select("uid", "p1", "p2", "tag")


SCORE_BLEND_SQL = """
WITH r AS (SELECT t.uid, 1.0 / (1 + coalesce(o.c, 0)) AS p1, 1.0 / (1 + coalesce(x.c, 0)) AS p2
           FROM risk_tags t
           LEFT JOIN (SELECT uid, count(*) AS c FROM operation_log GROUP BY uid) o USING (uid)
           LEFT JOIN (SELECT uid, count(*) AS c FROM transaction_log GROUP BY uid) x USING (uid)
           WHERE t.tag IS NULL),
m AS (SELECT avg(p1) AS m1, avg(p2) AS m2 FROM r)
SELECT uid, p1, p2, pow(p1, 0.4) * pow(p2 * m1 / m2, 0.5) AS tag FROM r, m"""
