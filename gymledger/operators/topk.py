"""Top-k per group with SQL ``rank`` semantics, safe for huge groups.

A plain ``rank() OVER (PARTITION BY g ORDER BY v DESC)`` sorts a whole group
in one task; a membership type holding half the members would land in one
task.  Instead each group is first split into ``buckets`` by a hash of a
unique row id, the rank <= k rows of each bucket are kept, and the final
rank runs over those candidates only.  A row of global rank r <= k has rank
<= r inside its bucket, and so do all rows ranked above it, so the
candidates contain every answer and rank among themselves exactly as in the
whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, group_cols: list[str], order_col: str, k: int,
                    row_id: str, buckets: int = 64, ascending: bool = False) -> DataFrame:
    """Rows with rank <= k within each group (equal values share a rank and
    the next rank skips), with the rank in an INT column ``rank``."""
    order = F.col(order_col).asc() if ascending else F.col(order_col).desc()
    bucket = F.pmod(F.xxhash64(F.col(row_id)), F.lit(buckets))
    local = Window.partitionBy(*group_cols, "_bucket").orderBy(order)
    candidates = (df.withColumn("_bucket", bucket)
                  .withColumn("_local_rank", F.rank().over(local))
                  .where(F.col("_local_rank") <= k)
                  .drop("_bucket", "_local_rank"))
    final = Window.partitionBy(*group_cols).orderBy(order)
    return (candidates.withColumn("rank", F.rank().over(final).cast("int"))
            .where(F.col("rank") <= k))
