"""Mine hard negatives with an R-tree: rows of another label that score nearly as high as a positive.

Vectors are packed into tiles by sorting and cutting them along one coordinate
after another, and within a tile into boxes the same way. The bounds of a box
give each coordinate an interval, and so an interval for the inner product with
an anchor. Every anchor visits the boxes of a tile in the order of the best
score they may hold. It passes over boxes outside its score window and those
whose best score is below the k-th found. Anchors that want the same box next
are scored together.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemill.llm.exact_integers import LARGEST, exact_products, integer_matrix, is_finite
from tidemill.sources.tables import read_source
from tidemill.workspace import store

SCALE = 256
TILE_VECTORS = 8192
BOX_VECTORS = 128
#: Anchors sent to a tile together, and those searched at once there.
ANCHOR_BLOCK = 4096
ANCHOR_RUN = 256
NOTHING = -LARGEST


def packed_tiles(vectors: DataFrame) -> DataFrame:
    """``tile, vec_id, label, embedding`` as a stored table with tiles of nearly equal size.

    Slabs along the first coordinate are cut along the second. Equal vectors are
    told apart by their ids, so many copies of one spread over several tiles.
    """
    tiles = max(1, -(-vectors.count() // TILE_VECTORS))
    first = vectors.select("*", F.coalesce(F.get("embedding", F.lit(0)), F.lit(0.0)).cast("double").alias("x"))
    slabs = math.isqrt(tiles - 1) + 1
    cuts = first.approxQuantile("x", [i / slabs for i in range(1, slabs)], 0.001) if slabs > 1 else []
    slab = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col("x"))) if cuts else F.lit(0)
    dealt = first.withColumn("slab", slab).repartitionByRange(tiles, "slab", F.get("embedding", F.lit(1)), "vec_id")
    return store(dealt.select(F.spark_partition_id().alias("tile"), "vec_id", "label", "embedding"), "vector-tiles")


def boxes_of(vectors: np.ndarray, rows: np.ndarray, coordinate: int = 0) -> list[np.ndarray]:
    """Rows cut into halves along one coordinate after another until they fit a box."""
    if len(rows) <= BOX_VECTORS or not vectors.shape[1]:
        return [rows]
    order = rows[np.argsort(vectors[rows, coordinate % vectors.shape[1]], kind="stable")]
    middle = len(order) // 2
    return [box for half in (order[:middle], order[middle:]) for box in boxes_of(vectors, half, coordinate + 1)]


class Tile:
    """The vectors of one tile in their boxes."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.boxes = boxes_of(vectors, np.arange(len(ids)), 2)  # tiles were cut along the first two coordinates
        self.least = np.array([vectors[box].min(axis=0) for box in self.boxes], dtype=np.float64)
        self.most = np.array([vectors[box].max(axis=0) for box in self.boxes], dtype=np.float64)

    def score_intervals(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest inner product that each anchor can have with a vector of each box."""
        positive, negative = np.maximum(anchors, 0).astype(np.float64), np.minimum(anchors, 0).astype(np.float64)
        lowest = positive @ self.least.T + negative @ self.most.T
        highest = positive @ self.most.T + negative @ self.least.T
        # wider by more than float64 sums can be off
        slack = np.abs(anchors).astype(np.float64) @ np.maximum(np.abs(self.least), np.abs(self.most)).T * 2.0**-40
        return lowest - slack, highest + slack

    def search(
        self, anchors: np.ndarray, own: np.ndarray, labels: np.ndarray, window: tuple[np.ndarray, np.ndarray], same_label: bool, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """The k best scores and ids for each anchor within its score window; unfilled places hold ``NOTHING``.

        Rows of the anchor's label count, or only those of other labels, never rows of its own id.
        """
        low, high = window
        lowest, highest = self.score_intervals(anchors)
        hopeful = np.minimum(highest, high[:, None])
        hopeful[(highest < low[:, None]) | (lowest > high[:, None])] = -np.inf
        queue = np.argsort(-hopeful, axis=1, kind="stable")
        scores = np.full((len(anchors), k), NOTHING)
        ids = np.full((len(anchors), k), LARGEST)
        waiting = np.arange(len(anchors))
        for turn in range(len(self.boxes)):
            best = hopeful[waiting, queue[waiting, turn]]
            # equal scores may still hold a smaller id
            waiting = waiting[(best > -np.inf) & (best >= scores[waiting, -1])]
            if not len(waiting):
                break
            wanted = queue[waiting, turn]
            for box in np.unique(wanted):
                self._visit(self.boxes[box], waiting[wanted == box], anchors, own, labels, window, same_label, scores, ids)
        return scores, ids

    def _visit(self, rows, asking, anchors, own, labels, window, same_label, scores, ids) -> None:
        """Score a box's rows for the anchors ``asking`` and merge them into their best."""
        low, high = window
        found = exact_products(anchors[asking], self.vectors[rows])
        fits = (self.labels[rows] == labels[asking, None]) == same_label
        fits &= (self.ids[rows] != own[asking, None]) & (found >= low[asking, None]) & (found <= high[asking, None])
        found[~fits] = NOTHING
        better = fits.any(axis=1) & (found.max(axis=1) >= scores[asking, -1])
        asking, found = asking[better], found[better]
        if not len(asking):
            return
        k = scores.shape[1]
        all_scores = np.concatenate([scores[asking], found], axis=1)
        all_ids = np.concatenate([ids[asking], np.where(fits[better], self.ids[rows], LARGEST)], axis=1)
        order = np.lexsort((all_ids, -all_scores), axis=-1)[:, :k]
        scores[asking] = np.take_along_axis(all_scores, order, axis=1)
        ids[asking] = np.take_along_axis(all_ids, order, axis=1)


def _search_tiles(tiles: DataFrame, asked: DataFrame, same_label: bool, k: int) -> DataFrame:
    """``ask, vec_id, score, rank``: the k best rows over all tiles for each row of ``asked``.

    ``asked`` holds ``ask, vec_id, label, embedding, low, high``.
    """
    n_tiles = tiles.agg(F.max("tile")).first()[0]
    n_blocks = max(1, -(-asked.count() // ANCHOR_BLOCK))
    every: Callable = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    stored = tiles.withColumn("block", every(n_blocks))
    asking = asked.withColumn("tile", every((n_tiles or 0) + 1)).withColumn("block", F.pmod(F.xxhash64("ask"), F.lit(n_blocks)).cast("int"))

    def searched(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and anchors.num_rows:
            width = max(max(t["embedding"].combine_chunks().value_lengths().to_numpy().max() for t in (rows, anchors)), 1)
            column = lambda table, name: table[name].to_numpy().astype(np.int64)
            tile = Tile(column(rows, "vec_id"), column(rows, "label"), integer_matrix(rows["embedding"], SCALE, width))
            vectors = integer_matrix(anchors["embedding"], SCALE, width)
            asks, own, labels, low, high = (column(anchors, name) for name in ("ask", "vec_id", "label", "low", "high"))
            for first in range(0, len(asks), ANCHOR_RUN):
                run = slice(first, first + ANCHOR_RUN)
                scores, ids = tile.search(vectors[run], own[run], labels[run], (low[run], high[run]), same_label, k)
                filled = ids < LARGEST
                found.append((np.repeat(asks[run], filled.sum(axis=1)), ids[filled], scores[filled]))
        columns = zip(*found) if found else ([np.array([], dtype=np.int64)],) * 3
        return pa.table({name: np.concatenate(parts) for name, parts in zip(("ask", "vec_id", "score"), columns)})

    keys = ["tile", "block"]
    best = stored.groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInArrow(searched, "ask long, vec_id long, score long")
    by_score = Window.partitionBy("ask").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5, least_percent: int = 80, most_percent: int = 100
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``is_anchor`` is a condition on ``vec_id``. An anchor's positives are its best
    other rows of the same label, and a positive's hard negatives the best rows of
    other labels that score between ``least_percent`` and ``most_percent`` of it.
    Ties go to the smaller id. Rows without an id or a label take no part, nor do
    vectors that are null or hold a null or non-finite component. Rows that repeat
    an anchor's id are not its partners, and anchors equal in everything ask once.
    Shorter vectors end in zeros; scores beyond a long count as the nearest long.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding")
    tiles = packed_tiles(rows.where("vec_id is not null and label is not null").where(is_finite("embedding")))
    anchors = tiles.where(is_anchor).select("vec_id", "label", "embedding").distinct()
    anchors = store(anchors.withColumn("anchor", F.monotonically_increasing_id()), "anchors")
    any_score = anchors.withColumn("low", F.lit(-LARGEST)).withColumn("high", F.lit(LARGEST)).withColumnRenamed("anchor", "ask")
    found = _search_tiles(tiles, any_score, same_label=True, k=positives).select(
        F.col("ask").alias("anchor"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    pairs = store(found.withColumn("ask", F.monotonically_increasing_id()), "positives")
    # the smallest and the largest score of the window, in exact arithmetic
    part = lambda percent, rounded: rounded(F.col("positive_score").cast("decimal(20,0)") * percent / 100).cast("decimal(22,0)")
    in_long = lambda bound: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), bound)).cast("long")
    asked = pairs.join(anchors, "anchor").select(
        "ask", "vec_id", "label", "embedding",
        in_long(part(least_percent, F.ceil)).alias("low"), in_long(part(most_percent, F.floor)).alias("high"),
    )
    mined = _search_tiles(tiles, store(asked, "score-windows"), same_label=False, k=negatives)
    return (
        mined.select("ask", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
        .join(pairs, "ask").join(anchors.select("anchor", F.col("vec_id").alias("anchor_id")), "anchor")
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )


def hard_negatives_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector, with every seventh label moved on by one, as wrong labels are in practice."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_source(spark, tables_dir, "embeddings").withColumn("label", moved)
    return hard_negatives(vectors, "vec_id % 100 = 0")
