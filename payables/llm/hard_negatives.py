"""Hard negatives for contrastive training, found with cover trees.

For each anchor and each of its nearest rows of the same label (its positives),
the nearest rows of other labels are wanted whose score lies in a window below
the positive's.  Scores are inner products of fixed-point vectors, so they are
whole numbers and ties are real ties.

Candidates are dealt into shards of bounded size, and each task builds a cover
tree over one shard.  The vectors get one more component that makes their norms
equal; distances between them then order like inner products, and the covering
radius of a node bounds the scores of everything below it.  A search descends
best bound first, skips nodes that lie outside the window, and scores what is
left exactly.  Anchors come in blocks, each of which meets every shard.
"""

from __future__ import annotations

from functools import partial
from heapq import heappop, heappush, heappushpop
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payables.functions.storage import WorkingTables

#: Rows in a shard of candidates, and anchors in a block, on average.
SHARD_ROWS = 4096
BLOCK_ROWS = 16384
#: Rows up to which a node is not split further.
LEAF_ROWS = 64
#: Share of the largest norm by which radii are widened against rounding.
SLACK = 1e-6

_FOUND = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("other_id", pa.int64()), ("score", pa.int64())])
_FOUND_DDL = "anchor_id long, positive_id long, other_id long, score long"


class CoverTree:
    """A cover tree over the rows of ``points``, searched by inner product.

    Each level covers the rows of a node by balls of half its radius around
    some of these rows.  A node is the balls below it (``children``, with the
    row in the middle of each and its radius) and ``members``, rows of its own.
    """

    def __init__(self, points: np.ndarray, ids: np.ndarray) -> None:
        self.points, self.ids = points, ids
        squares = np.einsum("ij,ij->i", points, points)
        self._largest = squares.max(initial=0)
        self._lifted = np.column_stack([points, np.sqrt(self._largest - squares)])
        self.nodes: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        waiting = [(np.arange(len(points)), None)]
        while waiting:
            rows, parent = waiting.pop()
            if parent is not None:
                self.nodes[parent[0]][0][parent[1]] = len(self.nodes)
            distances = self._distances(rows, rows[:1]) if len(rows) > LEAF_ROWS else np.zeros(1)
            balls = self._cover(rows, distances.max() / 2) if distances.max() > 0 else [(rows, 0.0)]
            single = [ball for ball, _ in balls if len(balls) == 1 or len(ball) == 1]
            balls = [(ball, radius) for ball, radius in balls if len(balls) > 1 and len(ball) > 1]
            waiting += [(ball, (len(self.nodes), i)) for i, (ball, _) in enumerate(balls)]
            middles = np.array([ball[0] for ball, _ in balls], np.int64)
            radii = np.array([radius for _, radius in balls]) + SLACK * np.sqrt(self._largest)
            members = np.concatenate(single) if single else np.zeros(0, np.int64)
            self.nodes.append((np.zeros(len(balls), np.int64), middles, radii, members))

    def _distances(self, rows: np.ndarray, middle: np.ndarray) -> np.ndarray:
        products = self._lifted[rows] @ self._lifted[middle[0]]
        return np.sqrt(np.maximum(0, 2 * (self._largest - products)))

    def _cover(self, rows: np.ndarray, radius: float) -> list[tuple[np.ndarray, float]]:
        balls = []
        while len(rows):
            distances = self._distances(rows, rows)
            # The middle lies in its ball whatever rounding makes of its distance to itself.
            distances[0] = 0
            near = distances <= radius
            balls.append((rows[near], distances[near].max()))
            rows = rows[~near]
        return balls

    def search(self, query: np.ndarray, low: float, high: float, count: int, wanted: np.ndarray) -> list[tuple[int, int]]:
        """The ``count`` best ``(score, id)`` among ``wanted`` rows with scores from ``low`` to ``high``; ties by smaller id."""
        length = np.sqrt(query @ query)
        best: list[tuple[float, int]] = []
        waiting = [(-np.inf, 0)]
        while waiting:
            bound, node = heappop(waiting)
            if len(best) == count and -bound < best[0][0]:
                break
            children, middles, radii, members = self.nodes[node]
            if len(members):
                scores = self.points[members] @ query
                fits = (scores >= max(low, best[0][0] if len(best) == count else low)) & (scores <= high) & wanted[members]
                scores, ids = scores[fits], self.ids[members[fits]]
                if len(scores) > count:
                    first = np.lexsort((ids, -scores))[:count]
                    scores, ids = scores[first], ids[first]
                for score, found in zip(scores.tolist(), ids.tolist()):
                    if len(best) < count:
                        heappush(best, (score, -found))
                    else:
                        heappushpop(best, (score, -found))
            if len(children):
                scores, reach = self.points[middles] @ query, radii * length
                upper = np.minimum(scores + reach, high)
                inside = (upper >= low) & (scores - reach <= high)
                for bound, child in zip(upper[inside].tolist(), children[inside].tolist()):
                    heappush(waiting, (-bound, child))
        return [(int(score), -found) for score, found in sorted(best, reverse=True)]


def _fixed_point(column: pa.ChunkedArray, scale: int, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones end in zeros."""
    lists = column.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width))
    out[np.arange(width) < lengths[:, None]] = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return out


def _search_shard(anchors: pa.Table, rows: pa.Table, count: int, scale: int, percent: tuple[int, int] | None) -> pa.Table:
    """The best rows of one shard for each anchor: of its own label, or, in the window of each positive, of others."""
    found = []
    if anchors.num_rows and rows.num_rows:
        width = max(int(np.diff(t.column("vector").combine_chunks().offsets.to_numpy()).max()) for t in (anchors, rows))
        ids, labels = rows.column("id").to_numpy(), rows.column("label").to_numpy()
        tree = CoverTree(_fixed_point(rows.column("vector"), scale, width), ids)
        queries = _fixed_point(anchors.column("vector"), scale, width)
        for query, anchor, label, positives in zip(queries, *(anchors.column(c).to_pylist() for c in ("id", "label", "positives"))):
            if percent is None:
                best = tree.search(query, -np.inf, np.inf, count, (labels == label) & (ids != anchor))
                found += [(anchor, None, other, score) for score, other in best]
                continue
            others = labels != label
            for positive in positives:
                low, high = -(-percent[0] * positive["score"] // 100), percent[1] * positive["score"] // 100
                best = tree.search(query, low, high, count, others) if low <= high else []
                found += [(anchor, positive["id"], other, score) for score, other in best]
    columns = zip(*found) if found else [[]] * len(_FOUND)
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _FOUND)], schema=_FOUND)


def _best(anchors: DataFrame, rows: DataFrame, shards: int, blocks: int, keys: list[str], count: int, **search) -> DataFrame:
    """The first ``count`` rows over all shards for each value of ``keys``, with their ``rank``."""
    def dealt(parts: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(parts)).cast("int")

    def all_of(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    left = anchors.withColumn("block", dealt(blocks, 1)).withColumn("shard", all_of(shards)).groupBy("block", "shard")
    right = rows.withColumn("shard", dealt(shards, 2)).withColumn("block", all_of(blocks)).groupBy("block", "shard")
    found = left.cogroup(right).applyInArrow(partial(_search_shard, count=count, **search), _FOUND_DDL)
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for each hard negative.

    Components are first taken ``scale`` times and rounded down.  An anchor's
    positives are its ``positives`` best other rows of the same label; for each,
    the ``negatives`` best rows of other labels are returned whose score is from
    ``percent[0]`` to ``percent[1]`` percent of the positive's.  Higher scores
    come first, then smaller ids.  Fewer are returned where there are fewer; a
    positive with a negative score has an empty window.

    Rows with a NULL id, label or vector, or with a NULL or non-finite
    component, take no part.  Rows of one id count once, as the one with the
    smallest label and vector.  Shorter vectors count as if they ended in zeros.
    Scores are exact up to 2**53.  Other columns are ignored.
    """
    vector = F.col(vector_column).cast("array<double>")
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & F.coalesce(whole, F.lit(False))
    marked = F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")
    rows = vectors.where(usable).select(
        F.col(id_column).cast("long").alias("id"), F.struct(F.col(label_column).cast("long").alias("label"), F.col(vector_column).alias("vector"), marked).alias("row")
    )
    tables = WorkingTables(vectors.sparkSession, "negatives")
    rows = tables.save(rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "rows")
    none = F.lit(None).cast("array<struct<id: long, score: long>>")
    anchors = rows.where("is_anchor").select("id", "label", "vector", none.alias("positives"))
    parts = {"shards": ceil(rows.count() / SHARD_ROWS) or 1, "blocks": ceil(anchors.count() / BLOCK_ROWS) or 1, "scale": scale}
    rows = rows.select("id", "label", "vector")
    near = tables.save(_best(anchors, rows, keys=["anchor_id"], count=positives, percent=None, **parts), "positives")
    scored = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(F.col("other_id").alias("id"), "score")).alias("positives"))
    asking = tables.save(anchors.drop("positives").join(scored, "id"), "anchors")
    found = _best(asking, rows, keys=["anchor_id", "positive_id"], count=negatives, percent=percent, **parts)
    scores = near.select("anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
