"""Marketing segments: members clustered by what they spend and how their
activities are mixed.

Features per member come from the bill and its charge lines: gym fee,
number of activities, gross extras, discounts, the average extra per
activity, and the share of the member's activities that are club-wide
(held by very many members) rather than niche.  They are standardised and
clustered with Spark ML's k-means (k-means|| initialisation, fixed seed),
which trains with distributed passes over the feature rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gymledger.operators.base import existing_pairs
from gymledger.operators.billing import member_bills

FEATURES = ["base_fee", "n_activities", "extras_gross", "discount_total", "avg_extra",
            "popular_share"]


def member_features(members: DataFrame, member_types: DataFrame, enrollments: DataFrame,
                    activities: DataFrame, popular_share_of_members: float = 0.05
                    ) -> DataFrame:
    """One row per member: the numeric features as doubles, 0 for amounts that
    have no price.

    An activity counts as popular when it holds at least
    ``popular_share_of_members`` of the enrolled members (sizes are one
    aggregate per activity; the threshold needs one count)."""
    pairs = existing_pairs(enrollments, members, activities)
    enrolled = pairs.select("member_id").distinct().count()
    popular = (pairs.groupBy("activity_id").agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") >= F.lit(popular_share_of_members * enrolled))
               .select("activity_id", F.lit(1).alias("_popular")))
    mix = (pairs.join(popular, "activity_id", "left").groupBy("member_id")
           .agg(F.avg(F.coalesce("_popular", F.lit(0))).alias("popular_share")))
    bills = member_bills(members, member_types, enrollments, activities)
    amounts = ["base_fee", "extras_gross", "discount_total"]
    return (bills.withColumns({c: F.coalesce(c, F.lit(0)) for c in amounts})
            .join(mix, "member_id", "left")
            .select("member_id", "member_type",
                    F.col("base_fee").cast("double").alias("base_fee"),
                    F.col("n_activities").cast("double").alias("n_activities"),
                    F.col("extras_gross").cast("double").alias("extras_gross"),
                    F.col("discount_total").cast("double").alias("discount_total"),
                    F.when(F.col("n_activities") > 0,
                           F.col("extras_gross").cast("double") / F.col("n_activities"))
                    .otherwise(0.0).alias("avg_extra"),
                    F.coalesce("popular_share", F.lit(0.0)).cast("double")
                    .alias("popular_share")))


def member_segments(members: DataFrame, member_types: DataFrame, enrollments: DataFrame,
                    activities: DataFrame, k: int = 5, seed: int = 17) -> DataFrame:
    """member_id, segment (0..k-1) and the features the segment was found from."""
    features = member_features(members, member_types, enrollments, activities).checkpoint()
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True, withStd=True),
        KMeans(featuresCol="_scaled", predictionCol="segment", k=k, seed=seed, maxIter=40)])
    model = pipeline.fit(features)
    return (model.transform(features)
            .select("member_id", "member_type", F.col("segment").cast("int").alias("segment"),
                    *FEATURES))
