"""Mine hard negatives: vectors of another label that score almost as high as an anchor's positives."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.passes import bounded_parts, written_in_turn
from cohortlens.llm.storage import checkpointed

#: Vector components that are sent to all tasks at once; more anchors take further passes.
PASS_COMPONENTS = 1 << 20
#: Anchors of one spanning tree, and vectors whose scores are bounded at a time.
TREE_ANCHORS, CHUNK_ROWS = 512, 2048
#: Scaled components are held within this range, so that scores of up to 8,192 components are exact.
MOST = float(1 << 20)

_FOUND = "anchor_id bigint, positive_score bigint, vec_id bigint, score bigint"


class Anchors(NamedTuple):
    """The anchors of one pass; each tree lists (anchor, its parent or -1, their distance), parents first."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    trees: list[list[tuple[int, int, float]]]


def spanning_tree(points: np.ndarray) -> list[tuple[int, int, float]]:
    """Minimum spanning tree as (point, parent, distance), each parent before its children."""
    distance, parent = np.full(len(points), np.inf), np.full(len(points), -1)
    left, node, tree = np.ones(len(points), bool), 0, []
    for _ in range(len(points)):
        tree.append((node, int(parent[node]), float(distance[node])))
        left[node] = False
        away = np.linalg.norm(points - points[node], axis=1)
        closer = left & (away < distance)
        distance[closer], parent[closer] = away[closer], node
        node = int(np.argmin(np.where(left, distance, np.inf)))
    return tree


def _matrix(vectors: pa.Array, scale: float, width: int | None = None) -> np.ndarray:
    """Scaled whole-number components; shorter vectors end in zeros, longer ones are cut to ``width``."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = np.clip(np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)), -MOST, MOST)
    width = max(lengths, default=0) if width is None else width
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    out, place = np.zeros((len(lengths), width)), np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    own = place < width
    out[np.repeat(np.arange(len(lengths)), lengths)[own], place[own]] = values[own]
    return out


def _anchors(rows: pa.Table, scale: float) -> Anchors:
    rows = rows.sort_by([("label", "ascending"), ("id", "ascending")]).combine_chunks()
    vectors = _matrix(rows["vector"].combine_chunks(), scale)
    starts = range(0, len(vectors), TREE_ANCHORS)
    trees = [[(s + i, s + p if p >= 0 else -1, d) for i, p, d in spanning_tree(vectors[s : s + TREE_ANCHORS])] for s in starts]
    return Anchors(rows["id"].to_numpy(), rows["label"].to_numpy(), vectors, trees)


class _Search:
    """The ``most`` best vectors of each score window of each anchor, over all chunks of a task."""

    def __init__(self, anchors: Anchors, low: np.ndarray, high: np.ndarray, same_label: bool, most: int):
        self.anchors, self.low, self.high, self.same_label, self.most = anchors, low.copy(), high, same_label, most
        self.best: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def scan(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        # By Cauchy-Schwarz, two anchors' scores of a vector differ by their distance times its norm at most.
        norm = np.sqrt(np.einsum("ij,ij->i", vectors, vectors)) * (1 + 1e-9)
        for tree in self.anchors.trees:
            bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
            for anchor, parent, distance in tree:
                point = self.anchors.vectors[anchor]
                wanted = (labels == self.anchors.labels[anchor]) == self.same_label
                if self.same_label:
                    wanted &= ids != self.anchors.ids[anchor]
                if parent >= 0:
                    lower, upper = bounds[parent][0] - distance * norm, bounds[parent][1] + distance * norm
                    wanted &= (upper >= self.low[anchor].min() - 0.5) & (lower <= self.high[anchor].max() + 0.5)
                at = np.flatnonzero(wanted)
                if parent < 0 or 4 * len(at) > len(ids):  # all at once costs less than picking many rows
                    lower = upper = vectors @ point
                    scores = lower[at]
                else:
                    scores = vectors[at] @ point
                    lower[at] = upper[at] = scores
                bounds[anchor] = lower, upper
                self._keep(anchor, ids[at], scores)

    def _keep(self, anchor: int, ids: np.ndarray, scores: np.ndarray) -> None:
        for window in range(self.low.shape[1]):
            inside = np.flatnonzero((scores >= self.low[anchor, window]) & (scores <= self.high[anchor, window]))
            if len(inside):
                own_ids, own_scores = ids[inside], scores[inside]
                if before := self.best.get((anchor, window)):
                    own_ids, own_scores = np.append(before[0], own_ids), np.append(before[1], own_scores)
                order = np.lexsort((own_ids, -own_scores))[: self.most]
                self.best[anchor, window] = own_ids[order], own_scores[order]
                if len(order) == self.most:  # nothing below the last one can enter any more
                    self.low[anchor, window] = own_scores[order[-1]]


def _search(vectors: DataFrame, anchors: Anchors, windows: dict[int, list[int]] | None, most: int, percent: int, scale: float) -> DataFrame:
    """Each anchor's best vectors: of its own label, or of others in the window below each score in ``windows``."""
    n_windows = 1 if windows is None else max(map(len, windows.values()), default=1)
    low, high = np.full((len(anchors.ids), n_windows), np.inf), np.full((len(anchors.ids), n_windows), -np.inf)
    below = np.zeros(low.shape, np.int64)
    if windows is None:
        low, high = high, low
    else:
        for i, anchor in enumerate(anchors.ids.tolist()):
            for k, score in enumerate(windows.get(anchor, [])):
                low[i, k], high[i, k], below[i, k] = -(-percent * score // 100), score, score
    shared = vectors.sparkSession.sparkContext.broadcast((anchors, low, high, below))

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, low, high, below = shared.value
        search = _Search(anchors, low, high, windows is None, most)
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK_ROWS):
                part = batch.slice(at, CHUNK_ROWS)
                search.scan(part["id"].to_numpy(), part["label"].to_numpy(), _matrix(part["vector"], scale, anchors.vectors.shape[1]))
        keys = list(search.best)
        n = [len(search.best[k][0]) for k in keys]
        place = np.array(keys, np.int64).reshape(-1, 2).repeat(n, axis=0)
        join = lambda which: np.concatenate([search.best[k][which] for k in keys] or [np.zeros(0)]).astype(np.int64)
        columns = [anchors.ids[place[:, 0]], below[place[:, 0], place[:, 1]], join(0), join(1)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "positive_score", "vec_id", "score"])

    found = vectors.mapInArrow(of_task, _FOUND)
    first = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= most)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: float = 256.0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """For each anchor and positive, the best vectors of another label that score a little lower or the same.

    Components are multiplied by ``scale`` and rounded down; a score is the inner product
    of two vectors of such whole numbers. An anchor's positives are the best other vectors
    of its label. A negative's score is at least ``least_percent`` of the positive's and at
    most equal to it, so a positive below zero has none. Equal scores come by ascending id.

    The anchors, in passes of bounded size, go to all tasks with a minimum spanning tree
    over them. Along the tree, a vector's score at a parent and the length of the edge
    bound its score at the child, and only vectors whose bounds meet a wanted window are
    scored. Every vector is compared with every anchor in this way.

    Rows with a null id, label or vector, or with a component that is null or not finite,
    take no part. Shorter vectors count as ending in zeros. Rows that repeat an id are
    one anchor, the one with the least label and vector, but candidates of their own.
    Labels are whole numbers. Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score, and no rows for an empty table or no anchors.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    columns = {"id": F.col(id_column).cast("bigint"), "label": F.col(label_column).cast("bigint"), "vector": F.col(vector_column).cast("array<double>")}
    usable = vectors.select(*(c.alias(name) for name, c in columns.items()), is_anchor.alias("is_anchor"))
    usable = usable.where("id is not null and label is not null and vector is not null").where(F.forall("vector", finite))
    rows = usable.select("id", "label", "vector")
    chosen = usable.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own"))
    chosen = checkpointed(chosen.select("id", "own.label", "own.vector"))

    def mined(held: DataFrame) -> DataFrame:
        anchors = _anchors(held.toArrow(), scale)
        nearest = _search(rows, anchors, None, positives, least_percent, scale)
        nearest = checkpointed(nearest.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
        windows: dict[int, list[int]] = {}
        for anchor, score in nearest.where("positive_score >= 0").select("anchor_id", "positive_score").distinct().toLocalIterator():
            windows.setdefault(anchor, []).append(score)
        found = _search(rows, anchors, windows, negatives, least_percent, scale)
        found = nearest.join(found.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}), ["anchor_id", "positive_score"])
        return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

    parts = bounded_parts(chosen, "id", F.size("vector") + 8, PASS_COMPONENTS)
    return written_in_turn(vectors.sparkSession, map(mined, parts))
