"""Hard negatives for contrastive training: rows of another label that score
almost as high with an anchor as its positives do.

Scores are exact inner products of integers.  A matrix product would multiply
every component of every candidate by itself; here the components of several
candidates, biased so that none is negative, are packed into separate fields of
one wide integer.  One multiplication per anchor component then serves all of
them, and the sums are read from the fields.  A double holds integers of 53 bits
exactly, so the packed products run as ordinary matrix products; components
too large for that are multiplied as Python integers.

Anchors are a query set.  They are broadcast in blocks of bounded size, and the
tasks run each block against all rows, once for the positives and once for the
negatives that the positives' scores bound.  Only the best few rows per anchor
and task are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gymledger.llm.common import staged, staged_path
from gymledger.session import run_dir

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
# A negative's score in percent of the positive's.
LOWEST_PERCENT, HIGHEST_PERCENT = 50, 95
# Components of the anchors that are broadcast at once.
BLOCK_COMPONENTS = 2_000_000
# Anchors and candidates scored at once within a task.
ANCHORS_AT_ONCE, ROWS_AT_ONCE = 512, 4096
EXACT_BITS = 53
NONE = np.iinfo(np.int64).min
FOUND = "query long, score long, id long"
RESULT = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
          "negative_score long")


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of integer rows, anchors by rows."""
    low_anchor, low_row, size = int(anchors.min()), int(rows.min()), anchors.shape[1]
    highest = size * (int(anchors.max()) - low_anchor) * (int(rows.max()) - low_row)
    width = max(1, highest.bit_length())
    fields = max(1, EXACT_BITS // width)
    kind = np.float64 if width <= EXACT_BITS else object
    left = anchors.astype(kind) - low_anchor
    right = np.zeros((-(-len(rows) // fields) * fields, size), kind)
    right[:len(rows)] = rows.astype(kind) - low_row
    wide = sum(right[field::fields] * (1 << width * field) for field in range(fields))
    products = left @ wide.T
    if kind is np.float64:
        products = products.astype(np.int64)
    sums = np.empty((len(anchors), len(right)), products.dtype)
    for field in range(fields):
        sums[:, field::fields] = (products >> width * field) & ((1 << width) - 1)
    # what the biases have added to the products
    biases = (low_row * left.sum(axis=1)[:, None] + low_anchor * right.sum(axis=1)
              + size * low_anchor * low_row)
    return (sums + biases.astype(sums.dtype))[:, :len(rows)].astype(np.int64)


def matrix(vectors: pd.Series, size: int) -> np.ndarray:
    """Vectors as rows of ``size`` components; missing ones are 0."""
    rows = np.zeros((len(vectors), size), np.int64)
    for i, vector in enumerate(vectors):
        rows[i, :len(vector)] = vector[:size]
    return rows


class Best:
    """The ``most`` best rows found so far for each of some queries: highest
    scores first, then smallest ids."""

    def __init__(self, queries: int, most: int):
        self.scores = np.full((queries, most), NONE)
        self.ids = np.zeros((queries, most), np.int64)

    def add(self, queries: slice | np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer rows in order of their ids; a score of ``NONE`` is no offer.
        Overwrites ``scores``."""
        most, lines = self.scores.shape[1], np.arange(len(scores))
        found = [(self.scores[queries], self.ids[queries])]
        for _ in range(min(most, len(ids))):
            top = scores.argmax(axis=1)
            found.append((scores[lines, top][:, None], ids[top][:, None]))
            scores[lines, top] = NONE
        top_scores, top_ids = map(np.hstack, zip(*found))
        # ~x reverses the order of all integers
        order = np.lexsort((top_ids, ~top_scores))[:, :most]
        self.scores[queries] = np.take_along_axis(top_scores, order, 1)
        self.ids[queries] = np.take_along_axis(top_ids, order, 1)

    def rows(self) -> pd.DataFrame:
        query, place = np.nonzero(self.scores != NONE)
        return pd.DataFrame({"query": query, "score": self.scores[query, place],
                             "id": self.ids[query, place]})


class Anchors:
    """A block of anchors, as matrices."""

    def __init__(self, block: pd.DataFrame):
        self.ids = block["id"].to_numpy()
        self.names, self.labels = np.unique(block["label"], return_inverse=True)
        self.vectors = matrix(block["vector"], max(map(len, block["vector"])))

    def scored(self, batches: Iterator[pd.DataFrame]
               ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Parts of all pairs of an anchor and a row: the anchors' places, the
        scores, whether the labels are equal, and the rows' ids, ascending."""
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.iloc[start:start + ROWS_AT_ONCE].sort_values("id")
                ids, vectors = rows["id"].to_numpy(), matrix(rows["vector"], self.vectors.shape[1])
                labels = pd.Index(self.names).get_indexer(rows["label"])
                for first in range(0, len(self.ids), ANCHORS_AT_ONCE):
                    part = slice(first, first + ANCHORS_AT_ONCE)
                    yield (part, packed_scores(self.vectors[part], vectors),
                           self.labels[part][:, None] == labels, ids)


def positives_of(shared: Broadcast, most: int) -> Callable:
    """Search rows for the best ones of each anchor's own label."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors: Anchors = shared.value
        best = Best(len(anchors.ids), most)
        for part, scores, alike, ids in anchors.scored(batches):
            alike &= anchors.ids[part][:, None] != ids
            best.add(part, np.where(alike, scores, NONE), ids)
        yield best.rows()

    return search


def negatives_of(shared: Broadcast, positives: pd.DataFrame, most: int, lowest: int, highest: int
                 ) -> Callable:
    """Search rows for the best ones of other labels within each positive's
    bounds.  ``positives`` are in order of their anchors."""
    owners, against = positives["query"].to_numpy(), positives["score"].to_numpy()
    # 100 * score between these percentages of the positive's score
    least, greatest = -(-lowest * against // 100), highest * against // 100

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors: Anchors = shared.value
        best = Best(len(owners), most)
        turn = np.arange(len(owners)) - np.searchsorted(owners, owners)
        for part, scores, alike, ids in anchors.scored(batches):
            scores[alike] = NONE
            start, end = np.searchsorted(owners, (part.start, part.stop))
            for place in range(turn[start:end].max(initial=-1) + 1):
                pairs = start + np.flatnonzero(turn[start:end] == place)
                own = scores[owners[pairs] - part.start]
                fits = (own >= least[pairs][:, None]) & (own <= greatest[pairs][:, None])
                best.add(pairs, np.where(fits, own, NONE), ids)
        found = best.rows()
        pair = positives.iloc[found["query"]]
        yield found.assign(anchor_id=anchors.ids[pair["query"]], positive_id=pair["id"].to_numpy(),
                           positive_score=pair["score"].to_numpy())

    return search


def ranked(found: DataFrame, most: int) -> DataFrame:
    """The best rows per query over all tasks, with their ``rank``."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def usable(vectors: DataFrame, is_anchor: Column, id_col: str, label_col: str, vector_col: str,
           scale: int) -> DataFrame:
    """``id``, ``label``, ``anchor`` and integer ``vector`` of the complete rows."""
    number = F.transform(vector_col, lambda x: x.cast("double"))
    finite = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
        F.transform(number, lambda x: F.floor(x * scale)).alias("vector"))


def anchor_blocks(rows: DataFrame) -> Iterator[Anchors]:
    """The anchors in blocks of about ``BLOCK_COMPONENTS`` components."""
    anchors = rows.filter("anchor")
    components = anchors.agg(F.sum(F.size("vector"))).first()[0] or 0
    blocks = -(-components // BLOCK_COMPONENTS)
    spread = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(max(blocks, 1)))
    path = staged_path(anchors.withColumn("block", spread), "anchors", partition_by=["block"])
    for block in range(blocks):
        found = rows.sparkSession.read.parquet(path).filter(F.col("block") == block).toPandas()
        if len(found):
            yield Anchors(found)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "id",
                   label_col: str = "label", vector_col: str = "embedding", scale: int = SCALE,
                   positives: int = POSITIVES, negatives: int = NEGATIVES,
                   lowest: int = LOWEST_PERCENT, highest: int = HIGHEST_PERCENT) -> DataFrame:
    """Hard negatives of the rows that ``is_anchor`` selects.

    Components count as ``floor(scale * x)`` and scores are inner products;
    higher scores come first, then smaller ids.  An anchor's positives are its
    first ``positives`` other rows of the same label.  For each of them the
    result has the first ``negatives`` rows of other labels that score from
    ``lowest`` to ``highest`` percent of it: ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Rows with a NULL id, label or vector, or with a NULL or non-finite component,
    take no part.  Shorter vectors end in zeros.  Rows that repeat an id are rows
    of their own, but no partners of an anchor with that id.  Scores must fit 64
    bits.
    """
    spark = vectors.sparkSession
    rows = staged(usable(vectors, is_anchor, id_col, label_col, vector_col, scale), "vectors")
    candidates, output = rows.drop("anchor"), run_dir(spark, "hard-negatives")
    empty = spark.createDataFrame([], RESULT)
    empty.write.parquet(output)
    for anchors in anchor_blocks(rows):
        shared = spark.sparkContext.broadcast(anchors)
        best = ranked(candidates.mapInPandas(positives_of(shared, positives), FOUND), positives)
        pairs = best.select("query", "score", "id").toPandas().sort_values(["query", "id"])
        found = candidates.mapInPandas(negatives_of(shared, pairs, negatives, lowest, highest),
                                       f"{FOUND}, anchor_id long, positive_id long, positive_score long")
        ranked(found, negatives).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.mode("append").parquet(output)
    return spark.read.schema(RESULT).parquet(output)
