"""Model-based queries: fill in missing site categories, segment phones by usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.operators.aggregates import traffic_totals
from lineflow.operators.learn import frequency_classifier, kmeans_fixed_point
from lineflow.plans.inputs import good_traffic, typed_access
from lineflow.session import checkpoint_root, intermediates_removed, materialize, new_run_dir

# Held-out split of the labelled lines: every fifth line_id is kept for evaluation.
HOLDOUT_MODULUS = 5


def _host_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = typed_access(spark, data_dir, ["host", "category"]).where(F.col("host").isNotNull())
    return rows.withColumn("domain", F.substring_index("host", ".", -2))  # the last two labels


def _split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    rows = materialize(_host_features(spark, data_dir))
    labelled = rows.where(F.col("category").isNotNull())
    held = F.pmod(F.col("line_id"), F.lit(HOLDOUT_MODULUS)) == 0
    return labelled.where(~held), labelled.where(held), rows.where(F.col("category").isNull())


@intermediates_removed()
def category_from_host(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Predicted category for every typed good line with a host and no category.

    Writes the predictions and, beside them, the held-out report (accuracy next to the
    majority-class accuracy) under ``output``; returns the predictions.
    """
    output = output or new_run_dir(spark, "category_from_host")
    train, held, target = _split(spark, data_dir)
    pred = frequency_classifier(train, target, ["host", "domain"], "category")
    pred.select("line_id", F.col("prediction").alias("category")).write.mode("errorifexists").parquet(
        f"{output}/predictions"
    )
    _report(train, held).write.mode("errorifexists").parquet(f"{output}/report")
    return spark.read.parquet(f"{output}/predictions")


def category_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the host classifier next to always guessing the majority."""
    train, held, _ = _split(spark, data_dir)
    return _report(train, held)


def _report(train: DataFrame, held: DataFrame) -> DataFrame:
    scored = frequency_classifier(train, held.withColumnRenamed("category", "truth"),
                                  ["host", "domain"], "category")
    majority = frequency_classifier(train, held.withColumnRenamed("category", "truth"), [], "category")
    acc = scored.agg(
        F.count(F.lit(1)).alias("held_out"),
        F.avg((F.col("prediction") == F.col("truth")).cast("double")).alias("accuracy"),
    )
    base = majority.agg(F.avg((F.col("prediction") == F.col("truth")).cast("double"))).scalar()
    return acc.select("held_out", "accuracy", base.alias("majority_accuracy"))


FEATURES = ("x_up", "x_down", "x_lines")


def phone_usage_clusters(spark: SparkSession, data_dir: str, k_max: int = 8) -> DataFrame:
    """Eight usage groups of phones by log traffic and log line count (k-means)."""
    checkpoint_root(spark)
    per = traffic_totals(good_traffic(spark, data_dir), "phone", lines=True)
    pts = per.select(
        "phone",
        F.log1p(F.greatest("up", F.lit(0)).cast("double")).alias("x_up"),
        F.log1p(F.greatest("down", F.lit(0)).cast("double")).alias("x_down"),
        F.log1p(F.col("lines").cast("double")).alias("x_lines"),
    ).checkpoint()
    k = min(k_max, pts.select(*FEATURES).distinct().count())
    if k == 0:
        return pts.select("phone", F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("double").alias("distance"))
    clustered, _ = kmeans_fixed_point(pts, list(FEATURES), k)
    return clustered.select("phone", "cluster", "distance")
