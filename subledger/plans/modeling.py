"""Churn and renewal models on Spark ML.

The churn propensity and renewal likelihood models are scored by cross-fitting:
rows are split into folds by a hash of their key, and each fold is scored by a
model trained on the other folds, so every reported score comes from a model
that never saw that row's label. A final model fit on all labelled rows is saved
for later scoring, together with the held-out area under the ROC curve.

The churn early warning model moves forward in time instead: each dated snapshot
is scored by a model that knows only outcomes of its own day and before.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subledger.functions import as_date
from subledger.operators import renewals as rn
from subledger.operators import snapshots as snap
from subledger.operators import subscribers as subs
from subledger.plans.params import DEFAULT_AS_OF
from subledger.plans.tables import publish_table, warehouse_root
from subledger.session import apply_job_settings, checkpoint_root
from subledger.sources import as_sources

log = logging.getLogger("subledger.modeling")

FOLDS = 3

# Snapshot columns usable as churn features: engagement counters, billing
# amounts and flags. Ids, names and free text are left out.
_STATS_NUMERIC = (
    "activity_rating", "bestseller_tier", "stripe_plan_amount", "stripe_plan_interval_count",
    "stripe_plan_quantity", "num_invoices_paid", "total_revenue_refunded",
    "total_revenue_generated", "links_clicked", "num_emails_opened", "num_subs_gifted",
    "days_active_last_30d", "num_emails_received", "num_emails_received_last_30d",
    "num_email_opens", "num_email_opens_last_30d", "num_unique_web_posts_seen",
    "num_unique_web_posts_seen_last_30d", "num_web_post_views", "num_comments",
    "num_shares", "num_emails_dropped",
)
_STATS_FLAGS = (
    "is_subscribed", "is_founding", "is_paying_regular_member", "is_lifetime", "is_comp",
    "is_bitcoin", "is_gift", "is_free_trial", "is_group_parent", "is_group_member",
    "is_paused", "root_enabled", "user_has_publication",
)


HASHED_TEXTS = 1024

# Categorical snapshot columns, cleaned (trimmed, blank to NULL, lower-cased)
# and hashed for the churn model.
_STATS_CATEGORIES = (
    "membership_state", "subscription_type", "subscription_interval", "payment_source",
    "paid_attribution", "free_attribution", "country", "state", "locale", "time_zone",
    "stripe_plan_currency", "sections_enabled",
)


def _stats_features(stats: DataFrame, as_of) -> tuple[DataFrame, list[str]]:
    t = as_date(as_of)
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"f_{c}")
            for c in _STATS_NUMERIC]
    cols += [F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(f"f_{c}")
             for c in _STATS_FLAGS]
    age = [("last_opened_at", "f_days_since_open"), ("subscription_created_at", "f_age_days"),
           ("last_payment_at", "f_days_since_payment"), ("unsubscribed_at", "f_days_since_unsub")]
    cols += [F.coalesce(F.datediff(F.lit(t), F.to_date(c)).cast("double"), F.lit(-1.0)).alias(a)
             for c, a in age]
    cols.append(subs.engagement_score(t).alias("f_engagement_score"))
    cols += [F.coalesce(F.lower(F.nullif(F.trim(c), F.lit(""))), F.lit("(none)")).alias(f"c_{c}")
             for c in _STATS_CATEGORIES]
    out = stats.select("subscription_id", "user_id", *cols)
    return out, [c for c in out.columns if c.startswith(("f_", "c_"))]


def _fold(key: str):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(FOLDS))


def _model(features: list[str]) -> Pipeline:
    """Gradient-boosted trees over numeric features (renewal likelihood)."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=20, maxDepth=4,
                      seed=7),
    ])


def _linear_model(features: list[str]) -> Pipeline:
    """Elastic-net logistic regression over scaled numeric and hashed
    categorical features (churn propensity).

    Hashing gives any number of distinct texts a fixed width, without a pass
    that gathers them.
    """
    categorical = [f for f in features if f.startswith("c_")]
    numeric = [f for f in features if not f.startswith("c_")]
    return Pipeline(stages=[
        FeatureHasher(inputCols=categorical, outputCol="texts_vec", numFeatures=HASHED_TEXTS),
        VectorAssembler(inputCols=[*numeric, "texts_vec"], outputCol="raw_features",
                        handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", maxIter=100,
                           regParam=0.05, elasticNetParam=0.5),
    ])


def _score(model, df: DataFrame) -> DataFrame:
    scored = model.transform(df).withColumn(
        "score", vector_to_array(F.col("probability"))[1])
    extra = [c for c in scored.columns
             if c in ("features", "raw_features", "rawPrediction", "probability", "prediction")
             or c.endswith(("_idx", "_vec"))]
    return scored.drop(*extra)


def cross_fit(labelled: DataFrame, key: str, features: list[str], make=_model) -> DataFrame:
    """Score every labelled row with a model trained on the other folds.

    Rows with the same ``key`` share a fold. Keyed by user, no user's label is
    learned from for their own score.
    """
    data = labelled.withColumn("__fold", _fold(key))
    parts = []
    for k in range(FOLDS):
        model = make(features).fit(data.filter(F.col("__fold") != k))
        parts.append(_score(model, data.filter(F.col("__fold") == k)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.drop("__fold")


def held_out_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of the cross-fitted scores against the labels."""
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="score",
                                              metricName="areaUnderROC")
    return float(evaluator.evaluate(scored.withColumn("label", F.col("label").cast("double"))))


def _new_run(spark: SparkSession, name: str, target: str | None) -> str:
    """A folder of its own for a run's models, so a failed run never leaves none."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{(target or warehouse_root(spark)).rstrip('/')}/models/{name}/{now}-{uuid.uuid4().hex[:8]}"


def _save(spark: SparkSession, model, name: str, auc: float, target: str | None) -> str:
    path = _new_run(spark, name, target)
    model.write().save(f"{path}/model")
    spark.createDataFrame([(name, auc)], "model string, held_out_auc double").write.json(f"{path}/metrics")
    log.info("model %s saved to %s, held-out AUC %.4f", name, path, auc)
    return path


def churn_propensity_model(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                           target: str | None = None) -> DataFrame:
    """Score every subscription's likelihood of belonging to a churning user.

    The label is 1 when any churn record of the same user carries a churn
    time. Features are the snapshot's engagement counters, billing amounts,
    flags, ages, the engagement score and cleaned categorical attributes.
    """
    apply_job_settings(spark)
    src = as_sources(spark, source_dir)
    feats, names = _stats_features(src.subscription_stats, as_of)
    churned = (src.churned_subscriptions
               .filter(F.col("user_id").isNotNull() & F.col("last_seen_at").isNotNull())
               .select(F.col("user_id").alias("churned_user")).distinct()
               .withColumn("label", F.lit(1)))
    data = (feats.join(churned, F.col("user_id") == F.col("churned_user"), "left")
            .withColumn("label", F.coalesce(F.col("label"), F.lit(0)).cast("double"))
            .drop("churned_user"))
    # Every fold fit, the final fit and the scoring read the features: build
    # them once and keep them in the checkpoint folder.
    checkpoint_root(spark)
    data = data.checkpoint(eager=True)
    scored = cross_fit(data, "user_id", names, _linear_model)
    auc = held_out_auc(scored)
    _save(spark, _linear_model(names).fit(data), "churn_propensity", auc, target)
    return scored.select("subscription_id", "user_id",
                         F.col("label").cast("int").alias("churn_label"),
                         F.col("score").alias("churn_score"))


def _term_features(facts: DataFrame, stats: DataFrame, as_of) -> tuple[DataFrame, list[str]]:
    """Per fact row: the term itself, the user's earlier terms and their profile.

    Earlier terms are those ending on an earlier day. They are counted from
    per-(user, end day) totals with a running sum over days, so a user's
    window holds at most one row per calendar day however many terms the
    user has.
    """
    t = as_date(as_of)
    expired_before = (F.col("end_dt") < F.lit(t))
    rows = facts.select(
        "expiring_user_invoice_id", "user_id", "end_dt", "renewed",
        F.when(F.col("period_type") == "annual", 1.0).otherwise(0.0).alias("f_annual"),
        F.coalesce(F.col("expiring_value").cast("double"), F.lit(0.0)).alias("f_value"),
        expired_before.alias("__expired"))
    per_day = rows.groupBy(F.col("user_id").alias("d_user"), F.col("end_dt").alias("d_day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("__expired"), F.col("renewed")).otherwise(0)).alias("r"))
    earlier = (Window.partitionBy("d_user").orderBy("d_day")
               .rowsBetween(Window.unboundedPreceding, -1))
    per_day = per_day.select(
        "d_user", "d_day",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).cast("double").alias("f_prior_terms"),
        F.coalesce(F.sum("r").over(earlier), F.lit(0)).cast("double")
         .alias("f_prior_renewals"))
    hist = rows.join(per_day, (F.col("user_id").eqNullSafe(F.col("d_user")))
                     & (F.col("end_dt") == F.col("d_day")), "left").drop("d_user", "d_day")
    per_user = stats.filter(F.col("user_id").isNotNull()).groupBy(
        F.col("user_id").alias("s_user")).agg(
        F.avg(subs.engagement_score(t)).alias("f_engagement_score"),
        F.count(F.lit(1)).cast("double").alias("f_subscriptions"),
        F.max(F.col("is_paying_regular_member").cast("double")).alias("f_paying"),
        F.max(F.coalesce(F.col("days_active_last_30d"), F.lit(0)).cast("double"))
         .alias("f_active_days"))
    out = hist.join(per_user, F.col("user_id") == F.col("s_user"), "left").drop("s_user")
    out = out.fillna(-1.0, subset=["f_engagement_score", "f_subscriptions", "f_paying",
                                   "f_active_days"])
    return out, [c for c in out.columns if c.startswith("f_")]


def renewal_likelihood_model(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                             target: str | None = None) -> DataFrame:
    """Score every renewal fact's likelihood of renewing.

    Expired terms carry their outcome as the label and are cross-fitted;
    upcoming terms (no label yet) are scored by the model fit on all expired
    terms. Nothing from the renewing invoice is used as a feature.
    """
    apply_job_settings(spark)
    src = as_sources(spark, source_dir)
    facts = rn.renewal_facts_from_invoices(src.user_invoices, as_of)
    feats, names = _term_features(facts, src.subscription_stats, as_of)
    # The features sit on top of renewal matching; build them once for all
    # fits and the scoring.
    checkpoint_root(spark)
    feats = feats.checkpoint(eager=True)
    labelled = feats.filter(F.col("__expired")).withColumn("label",
                                                           F.col("renewed").cast("double"))
    upcoming = feats.filter(~F.col("__expired")).withColumn("label",
                                                            F.lit(None).cast("double"))
    scored = cross_fit(labelled, "user_id", names)
    auc = held_out_auc(scored)
    final = _model(names).fit(labelled)
    _save(spark, final, "renewal_likelihood", auc, target)
    out = scored.unionByName(_score(final, upcoming))
    return out.select("expiring_user_invoice_id", "user_id",
                      F.col("label").cast("int").alias("label"),
                      F.col("score").alias("renew_score"))


def labelled_snapshots(snapshots: DataFrame, churned: DataFrame, as_of,
                       horizon_days: int) -> tuple[DataFrame, list[str]]:
    """One row per subscription and snapshot date: its features and whether the user churned soon after.

    ``label`` is 1 if the user was last seen within ``horizon_days`` days after
    the snapshot, and NULL if that time isn't over by ``as_of``. Features come from
    the snapshot and the one before it.
    """
    t = as_date(as_of)
    date = F.col("snapshot_date")
    by_date = Window.partitionBy("subscription_id").orderBy("snapshot_date")

    def number(c) -> Column:
        return F.coalesce((F.col(c) if isinstance(c, str) else c).cast("double"), F.lit(-1.0))

    active, score = F.col("days_active_last_30d"), F.col("engagement")
    rows = (snap.current_snapshots(snapshots).withColumn("engagement", subs.engagement_score(date))
            .select("subscription_id", "snapshot_date", "user_id",
                    *[number(c).alias(f"f_{c}") for c in (
                        "days_active_last_30d", "num_emails_received_last_30d", "num_email_opens_last_30d",
                        "num_unique_web_posts_seen_last_30d", "stripe_plan_amount", "is_paying_regular_member",
                        "engagement")],
                    active.isNull().cast("double").alias("f_active_unknown"),
                    F.least(number(F.datediff(date, F.to_date("last_opened_at"))), F.lit(365.0))
                     .alias("f_days_since_open"),
                    F.coalesce((active - F.lag(active).over(by_date)).cast("double"), F.lit(0.0))
                     .alias("f_active_change"),
                    F.coalesce(score - F.lag(score).over(by_date), F.lit(0.0)).alias("f_score_change"),
                    *[F.coalesce(c, F.lit("(none)")).alias(f"c_{c}")
                      for c in ("membership_state", "stripe_plan_interval")]))
    # At most one entry per calendar day and user.
    left = (churned.filter(F.col("user_id").isNotNull() & F.col("last_seen_at").isNotNull())
            .groupBy(F.col("user_id").alias("left_user"))
            .agg(F.collect_set(F.to_date("last_seen_at")).alias("left_on")))
    soon = F.exists("left_on", lambda day: (day > date) & (day <= F.date_add(date, horizon_days)))
    label = F.when(F.date_add(date, horizon_days) <= F.lit(t), F.coalesce(soon, F.lit(False)).cast("double"))
    out = (rows.join(left, F.col("user_id") == F.col("left_user"), "left")
           .withColumn("label", label).drop("left_user", "left_on"))
    return out, [c for c in out.columns if c.startswith(("f_", "c_"))]


def _warning_model(features: list[str]) -> Pipeline:
    categorical = [f for f in features if f.startswith("c_")]
    numeric = [f for f in features if not f.startswith("c_")]
    return Pipeline(stages=[
        FeatureHasher(inputCols=categorical, outputCol="texts_vec", numFeatures=64),
        VectorAssembler(inputCols=[*numeric, "texts_vec"], outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.001)])


def training_dates(dates: list[dt.date], horizon_days: int) -> dict[dt.date, list[dt.date]]:
    """For each snapshot date that can be scored, the dates whose outcome was known by then."""
    known = {d: [e for e in dates if e + dt.timedelta(days=horizon_days) <= d] for d in dates}
    return {d: earlier for d, earlier in known.items() if earlier}


def churn_early_warning_model(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                              horizon_days: int = 90, target: str | None = None) -> DataFrame:
    """Score every dated snapshot's likelihood of churn within ``horizon_days`` days.

    The model for a date is fit on the snapshots at least ``horizon_days`` days
    older, whose outcome was known on that date; dates without such snapshots
    get no score. Each date's model is saved, and the area under the ROC curve
    per date is published as ``quality.churn_early_warning``.
    """
    apply_job_settings(spark)
    src = as_sources(spark, source_dir)
    data, names = labelled_snapshots(src.subscription_snapshots, src.churned_subscriptions, as_of, horizon_days)
    # Every date's fit reads the rows of the dates before it.
    checkpoint_root(spark)
    data = data.checkpoint(eager=True)
    labels = {r.snapshot_date: r.classes for r in data.groupBy("snapshot_date").agg(
        F.countDistinct("label").alias("classes")).collect()}
    path = _new_run(spark, "churn_early_warning", target)
    parts, quality = {}, []
    for date, earlier in training_dates(sorted(labels), horizon_days).items():
        known = data.filter(F.col("snapshot_date").isin(earlier) & F.col("label").isNotNull())
        if known.isEmpty():
            continue
        model = _warning_model(names).fit(known)
        model.write().save(f"{path}/{date}")
        parts[date] = _score(model, data.filter(F.col("snapshot_date") == F.lit(date)))
        if labels[date] == 2:
            quality.append((date, held_out_auc(parts[date].filter(F.col("label").isNotNull()))))
    publish_table(spark, spark.createDataFrame(quality, "snapshot_date date, auc double"),
                  "quality", "churn_early_warning", root=target)
    out = data.filter(~F.col("snapshot_date").isin(list(parts))).withColumn("score", F.lit(None).cast("double"))
    for rows in parts.values():
        out = out.unionByName(rows)
    return out.select("subscription_id", "snapshot_date", "user_id",
                      F.col("label").cast("int").alias("churn_label"), F.col("score").alias("churn_score"))
