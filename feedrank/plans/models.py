"""Learned signals over the catalog and the score history, with Spark ML.

Both models are logistic regressions fitted by Spark ML over features built
with DataFrame operations (windows per id over the daily history, one row per
id and day), so training and scoring are distributed like the rest of the
pipeline. Each returns its predictions and can report a held-out evaluation:
a deterministic split by id hash (classifier) or by date (forecast).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedrank.plans import history as hist
from feedrank.plans.pipeline import VulnPipeline
from feedrank.session import checkpoint_dir

HOLDOUT_BUCKETS = 5
# Category label of entries without a vendor name.
NO_VENDOR = "(no vendor)"


def _holdout(c: str) -> F.Column:
    """One id in five, chosen by hash, is held out for evaluation."""
    return F.pmod(F.xxhash64(F.col(c)), F.lit(HOLDOUT_BUCKETS)) == 0


def materialised(df: DataFrame) -> DataFrame:
    """Checkpoint a feature table once, so optimiser iterations do not recompute its plan."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _probability(pred: DataFrame, name: str) -> DataFrame:
    return pred.withColumn(name, vector_to_array("probability")[1])


@dataclass
class Fitted:
    """A fitted model with the rows it was trained on and the held-out rows."""

    model: PipelineModel
    train: DataFrame
    test: DataFrame

    def auc(self) -> float:
        """Area under the ROC curve on the held-out rows."""
        scored = self.model.transform(self.test)
        return BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)


# ransomware links ----------------------------------------------------------------
def ransomware_features(p: VulnPipeline) -> DataFrame:
    """One row per trusted entry: vendor, weaknesses, score, age and snapshot history."""
    obs, _ = hist.catalog_observations(p)
    listed = obs.groupBy("cve_id").agg(
        F.countDistinct("_source_file").alias("snapshots_listed"),
        F.countDistinct("due_date").alias("due_dates_seen"),
    )
    trends = hist.score_trends(hist.score_history(p), p.silver_catalog).select(
        "cve_id", "net_change", "max_score", "days_scored"
    )
    base = p.enriched.join(listed, "cve_id", "left").join(trends, "cve_id", "left")
    return base.select(
        "cve_id",
        F.coalesce("vendor_project", F.lit(NO_VENDOR)).alias("vendor"),
        "cwes",
        F.coalesce("epss_score", F.lit(-1.0)).alias("score"),
        F.coalesce("epss_percentile", F.lit(-1.0)).alias("percentile"),
        F.col("epss_score").isNull().cast("double").alias("unscored"),
        F.coalesce("days_since_added", F.lit(0)).cast("double").alias("age_days"),
        F.coalesce("snapshots_listed", F.lit(0)).cast("double").alias("snapshots_listed"),
        F.coalesce("due_dates_seen", F.lit(0)).cast("double").alias("due_dates_seen"),
        F.coalesce("net_change", F.lit(0.0)).alias("net_change"),
        F.coalesce("max_score", F.lit(-1.0)).alias("max_score"),
        F.coalesce("days_scored", F.lit(0)).cast("double").alias("days_scored"),
        F.when(F.col("known_ransomware_use"), 1.0).when(~F.col("known_ransomware_use"), 0.0).alias("label"),
        "known_ransomware_use",
    )


def _ransomware_pipeline() -> Pipeline:
    numeric = ["score", "percentile", "unscored", "age_days", "snapshots_listed", "due_dates_seen",
               "net_change", "max_score", "days_scored"]
    return Pipeline(
        stages=[
            StringIndexer(inputCol="vendor", outputCol="vendor_idx", handleInvalid="keep"),
            OneHotEncoder(inputCol="vendor_idx", outputCol="vendor_vec", handleInvalid="keep"),
            CountVectorizer(inputCol="cwes", outputCol="cwe_vec", minDF=2.0, binary=True),
            VectorAssembler(inputCols=["vendor_vec", "cwe_vec", *numeric], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.05, maxIter=50),
        ]
    )


def fit_ransomware(p: VulnPipeline) -> Fitted:
    """Fit on four in five labelled entries, holding out the rest by id hash."""
    labelled = materialised(ransomware_features(p)).where(F.col("label").isNotNull())
    train = labelled.where(~_holdout("cve_id"))
    test = labelled.where(_holdout("cve_id"))
    return Fitted(_ransomware_pipeline().fit(train), train, test)


def ransomware_candidates(p: VulnPipeline) -> DataFrame:
    """Entries not flagged as ransomware-linked, with the fitted probability that they are."""
    feats = materialised(ransomware_features(p))
    model = _ransomware_pipeline().fit(feats.where(F.col("label").isNotNull()))
    unflagged = feats.where(~F.coalesce(F.col("known_ransomware_use"), F.lit(False)))
    scored = _probability(model.transform(unflagged), "ransomware_probability")
    return scored.select(
        "cve_id",
        F.nullif(F.col("vendor"), F.lit(NO_VENDOR)).alias("vendor_project"),
        F.when(F.col("score") >= 0, F.col("score")).alias("epss_score"),
        "known_ransomware_use",
        "ransomware_probability",
    )


# score rises -----------------------------------------------------------------------
HORIZON_DAYS = 7


def rise_features(p: VulnPipeline, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Per catalog id and score date: recent score path features and whether it rose ``horizon`` days on.

    ``label`` is 1 when the score on the id's first date at least ``horizon``
    days later is higher, 0 when not, NULL when no such date exists yet.
    """
    daily = hist.score_history(p).join(p.silver_catalog.select("cve_id"), "cve_id", "left_semi")
    day = F.unix_date("score_date")
    by_id = Window.partitionBy("cve_id").orderBy("score_date")
    recent = by_id.rowsBetween(-6, 0)
    ahead = Window.partitionBy("cve_id").orderBy(day).rangeBetween(horizon, Window.unboundedFollowing)
    feats = daily.select(
        "cve_id",
        "score_date",
        "epss_score",
        F.coalesce("epss_percentile", F.lit(-1.0)).alias("percentile"),
        (F.col("epss_score") - F.lag("epss_score", 1).over(by_id)).alias("d1"),
        (F.col("epss_score") - F.lag("epss_score", 6).over(by_id)).alias("d6"),
        F.avg("epss_score").over(recent).alias("mean7"),
        F.stddev_pop("epss_score").over(recent).alias("sd7"),
        (F.col("model_version") != F.lag("model_version", 1).over(by_id)).cast("double").alias("model_changed"),
        F.first("epss_score").over(ahead).alias("future"),
    )
    filled = feats.fillna(0.0, subset=["d1", "d6", "sd7", "model_changed"])
    return filled.withColumn(
        "label",
        F.when(F.col("future").isNull(), F.lit(None).cast("double")).otherwise(
            (F.col("future") > F.col("epss_score")).cast("double")
        ),
    )


def _rise_pipeline() -> Pipeline:
    cols = ["epss_score", "percentile", "d1", "d6", "mean7", "sd7", "model_changed"]
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
        ]
    )


def fit_rise(p: VulnPipeline, horizon: int = HORIZON_DAYS) -> Fitted:
    """Fit on earlier dates, hold out the last labelled week."""
    labelled = materialised(rise_features(p, horizon)).where(F.col("label").isNotNull())
    cutoff = labelled.select(F.date_sub(F.max("score_date"), horizon)).scalar()
    train = labelled.where(F.col("score_date") < cutoff)
    test = labelled.where(F.col("score_date") >= cutoff)
    return Fitted(_rise_pipeline().fit(train), train, test)


def rise_forecast(p: VulnPipeline, horizon: int = HORIZON_DAYS) -> DataFrame:
    """For each catalog id's latest score: the fitted probability it is higher ``horizon`` days on."""
    feats = materialised(rise_features(p, horizon))
    model = _rise_pipeline().fit(feats.where(F.col("label").isNotNull()))
    latest_day = Window.partitionBy("cve_id")
    newest = feats.withColumn("_last", F.max("score_date").over(latest_day)).where(
        F.col("score_date") == F.col("_last")
    )
    scored = _probability(model.transform(newest), "rise_probability")
    return scored.join(p.silver_catalog.select("cve_id", "vendor_project"), "cve_id").select(
        "cve_id",
        "vendor_project",
        "score_date",
        "epss_score",
        F.lit(horizon).alias("horizon_days"),
        "rise_probability",
    )
