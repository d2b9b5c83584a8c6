"""Cross-fitted models: one scored row per key, held-out quality bars."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from subledger.plans import modeling
from subledger.plans.tables import read_table
from subledger.sources import Sources, conform


def _auc(df, label, score):
    labelled = df.filter(F.col(label).isNotNull()).withColumn("l", F.col(label).cast("double"))
    return BinaryClassificationEvaluator(labelCol="l", rawPredictionCol=score).evaluate(labelled)


def test_churn_propensity(spark, sf001, tmp_path):
    out = modeling.churn_propensity_model(spark, sf001, target=str(tmp_path))
    rows = out.count()
    assert rows == out.select("subscription_id").distinct().count()
    assert out.filter((F.col("churn_score") < 0) | (F.col("churn_score") > 1)).count() == 0
    assert _auc(out, "churn_label", "churn_score") >= 0.65
    assert len(list((tmp_path / "models" / "churn_propensity").glob("*/model"))) == 1


def test_renewal_likelihood(spark, sf001, tmp_path):
    out = modeling.renewal_likelihood_model(spark, sf001, target=str(tmp_path))
    assert out.count() == out.select("expiring_user_invoice_id").distinct().count()
    assert out.filter(F.col("label").isNull()).count() > 0
    assert out.filter(F.col("renew_score").isNull()).count() == 0
    assert _auc(out, "label", "renew_score") >= 0.6
    assert len(list((tmp_path / "models" / "renewal_likelihood").glob("*/metrics"))) == 1


def test_early_warning(spark, sf001, tmp_path):
    out = modeling.churn_early_warning_model(spark, sf001, target=str(tmp_path)).cache()
    assert out.count() == out.select("subscription_id", "snapshot_date").distinct().count()
    scored = out.groupBy("snapshot_date").agg(F.count("churn_score").alias("scores"), F.count("*").alias("rows"))
    dates = {r.snapshot_date: (r.scores, r.rows) for r in scored.collect()}
    # The first outcomes are known 90 days after the first snapshot.
    assert all(n == (0 if date < min(dates) + dt.timedelta(days=90) else rows)
               for date, (n, rows) in dates.items())
    assert _auc(out.filter("churn_score IS NOT NULL"), "churn_label", "churn_score") >= 0.75
    report = read_table(spark, str(tmp_path), "quality", "churn_early_warning")
    assert report.count() > 0 and len(list((tmp_path / "models" / "churn_early_warning").glob("*/*"))) == 9


def test_early_warning_knows_only_the_past():
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=30 * k) for k in range(6)]
    known = modeling.training_dates(days, 90)
    assert known == {days[3]: days[:1], days[4]: days[:2], days[5]: days[:3]}


def test_early_warning_scores_ignore_later_rows(spark, sf0001, tmp_path):
    """Scores of a date stay as they are when every later snapshot and churn record is gone."""
    src = Sources(spark, sf0001)
    day = dt.date(2025, 5, 31)

    def scores(source):
        rows = modeling.churn_early_warning_model(spark, source, target=str(tmp_path))
        return {r.subscription_id: r.churn_score
                for r in rows.filter(F.col("snapshot_date") == F.lit(day)).collect()}

    past = Sources(spark, sf0001)
    past._frames = {
        "subscription_snapshots": src.subscription_snapshots.filter(F.col("snapshot_date") <= F.lit(day)),
        "churned_subscriptions": src.churned_subscriptions.filter(F.to_date("last_seen_at") <= F.lit(day))}
    before, after = scores(past), scores(src)
    assert before.keys() == after.keys()
    assert all(abs(before[k] - after[k]) < 1e-6 for k in before)


def test_churn_labels_by_date(spark):
    """Made-up subscriptions: users last seen on the first, the last and the day after the horizon."""
    day = dt.date(2025, 1, 31)
    snapshots = conform(spark.createDataFrame(
        [(i, i, None if i == 5 else i, day) for i in range(1, 6)] + [(9, 1, 1, dt.date(2025, 11, 30))],
        "snapshot_id long, subscription_id long, user_id long, snapshot_date date"),
        "subscription_snapshots", complete=False)
    seen = [(1, 0), (2, 1), (3, 90), (4, 91), (None, 5)]
    churned = conform(spark.createDataFrame(
        [(u, dt.datetime(2025, 1, 31, 23) + dt.timedelta(days=n)) for u, n in seen],
        "user_id long, last_seen_at timestamp_ntz"), "churned_subscriptions", complete=False)
    rows, _ = modeling.labelled_snapshots(snapshots, churned, dt.date(2025, 12, 31), 90)
    assert {(r.subscription_id, str(r.snapshot_date)): r.label for r in rows.collect()} == {
        (1, "2025-01-31"): 0, (2, "2025-01-31"): 1, (3, "2025-01-31"): 1, (4, "2025-01-31"): 0,
        (5, "2025-01-31"): 0, (1, "2025-11-30"): None}
