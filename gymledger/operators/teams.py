"""Teaching teams: activities linked through shared professors, directly or
through a chain of them, i.e. the connected components of the bipartite
professor-activity graph.

Components are found by min-label propagation with pointer jumping, as
DataFrame joins and aggregations:

* every activity starts with its own id as label;
* a professor takes the smallest label among its activities, and an
  activity the smallest label among its professors (and its own);
* pointer jumping: labels are activity ids, so an activity's label is
  replaced by the label its label currently holds, which halves the
  remaining distance on long chains.

Labels only decrease and each is the id of an activity in the same
component, so when a round changes nothing every activity holds the
smallest activity_id of its component.  Each round's labels are written to
the session's checkpoint folder, which cuts the lineage and lets a lost
executor's work be recomputed from the last round rather than from scratch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gymledger.session import shared_dir


def teaching_edges(teaching: DataFrame, professors: DataFrame,
                   activities: DataFrame) -> DataFrame:
    """Distinct teaching pairs whose professor and activity both exist."""
    return (teaching.select("professor_id", "activity_id").distinct()
            .join(professors.select("professor_id"), "professor_id", "left_semi")
            .join(activities.select("activity_id"), "activity_id", "left_semi"))


def _round(edges: DataFrame, labels: DataFrame) -> DataFrame:
    prof_label = (edges.join(labels, "activity_id")
                  .groupBy("professor_id").agg(F.min("label").alias("plabel")))
    spread = (edges.join(prof_label, "professor_id")
              .groupBy("activity_id").agg(F.min("plabel").alias("nlabel")))
    stepped = (labels.join(spread, "activity_id", "left")
               .select("activity_id", F.least("label", F.coalesce("nlabel", "label"))
                       .alias("label")))
    hop = stepped.select(F.col("activity_id").alias("label"), F.col("label").alias("hop"))
    return (stepped.join(hop, "label", "left")
            .select("activity_id", F.least("label", F.coalesce("hop", "label")).alias("label")))


def component_labels(edges: DataFrame) -> DataFrame:
    """activity_id and label (smallest activity_id of its component) for every
    activity with an edge."""
    spark = edges.sparkSession
    shared_dir(spark)
    edges = edges.checkpoint()
    labels = (edges.select("activity_id").distinct()
              .withColumn("label", F.col("activity_id")).checkpoint())
    while True:
        nxt = _round(edges, labels).checkpoint()
        changed = (nxt.join(labels.withColumnRenamed("label", "old"), "activity_id")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = nxt
        if not changed:
            return labels


def teaching_groups(teaching: DataFrame, professors: DataFrame,
                    activities: DataFrame) -> DataFrame:
    """Per activity with a teaching pair: its group (smallest activity_id in
    the component) and the group's activity and professor counts."""
    edges = teaching_edges(teaching, professors, activities)
    labels = component_labels(edges)
    activity_counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_activities"))
    professor_counts = (edges.join(labels, "activity_id")
                        .select("label", "professor_id").distinct()
                        .groupBy("label").agg(F.count(F.lit(1)).alias("group_professors")))
    return (labels.join(activity_counts, "label").join(professor_counts, "label")
            .select("activity_id", F.col("label").alias("group_id"),
                    F.col("group_activities").cast("bigint").alias("group_activities"),
                    F.col("group_professors").cast("bigint").alias("group_professors")))
