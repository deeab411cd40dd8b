"""Hard negatives for contrastive training, found with cover trees.

For an anchor and one of its positives, a hard negative is a row of another label that
scores almost as high as the positive.  Scores are inner products, which a tree of
distances can't bound directly.  So each candidate gets one more component that brings all
of them to the same length; then a higher inner product is a smaller distance.

A block of candidates forms a cover tree: every node covers its rows within a radius that
shrinks from level to level.  The distance of an anchor from a node's centre bounds the
scores of all its rows from above and below.  An anchor descends to the most promising node
first, skips nodes whose scores lie outside its windows, and stops when no node can improve
its best finds.  The rows of a leaf are scored exactly.  Rows that lie too far apart for the
next radius stay together in a leaf, so unclustered vectors cost no more than a plain scan.

Blocks of candidates and packs of anchors have bounded sizes and meet in a grid, so each task
holds one of either, however many rows there are.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeboard.llm.tables import store

BLOCK_ROWS = PACK_ROWS = 4096
#: Visiting a node costs about as much as scoring this many rows, so fewer aren't split up.
LEAF_ROWS = 128
SHRINK = 0.7
FOUND = ["anchor", "window", "id", "score"]
WIDEST = 1 << 62


def products(rows: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """The inner product of each row with ``vector``, in the one thread that a task has."""
    return np.einsum("ij,j->i", rows, vector)


@dataclass
class Node:
    """Rows ``begin`` to ``end`` of the ordered candidates lie within ``radius`` of ``centre``."""

    begin: int
    end: int
    centre: int
    radius: float
    children: list[int]


def cover_tree(points: np.ndarray, leaf_rows: int = LEAF_ROWS) -> tuple[np.ndarray, list[Node], float]:
    """An order of the points, the nodes over it (the first is the root) and the common squared length."""
    squares = np.einsum("ij,ij->i", points, points)
    length = float(squares.max(initial=0.0))
    lifted = np.column_stack([points, np.sqrt(length - squares)])
    order, nodes = np.arange(len(points)), []

    def covered(rows: np.ndarray, radius: float, most: int) -> list[tuple[np.ndarray, float]] | None:
        """Groups of rows within ``radius`` of their first one, or None if there are more than ``most``."""
        groups = []
        while len(rows):
            if len(groups) == most:
                return None
            away = np.sqrt(np.maximum(2 * length - 2 * products(lifted[rows], lifted[rows[0]]), 0))
            away[0] = 0
            near = away <= radius
            groups.append((rows[near], float(away[near].max())))
            rows = rows[~near]
        return groups

    waiting = [(0, rows, radius, -1) for rows, radius in covered(order, np.inf, 1) or []]
    while waiting:
        begin, rows, radius, parent = waiting.pop()
        order[begin : begin + len(rows)] = rows
        nodes.append(Node(begin, begin + len(rows), int(rows[0]), radius, []))
        if parent >= 0:
            nodes[parent].children.append(len(nodes) - 1)
        if len(rows) > leaf_rows and radius > 1e-6 * np.sqrt(length):
            own = len(nodes) - 1
            for group, reach in covered(rows, SHRINK * radius, len(rows) // leaf_rows) or []:
                waiting.append((begin, group, reach, own))
                begin += len(group)
    return order, nodes, length


def best_in_windows(
    nodes: list[Node], upper: np.ndarray, lower: np.ndarray, scored: Callable[[int, int], tuple[np.ndarray, np.ndarray]],
    windows: list[tuple[int, int]], k: int,
) -> list[list[tuple[int, int]]]:
    """For each window (low, high) the ``k`` highest scores in it, as (-score, id) in order.

    ``upper`` and ``lower`` bound the scores of each node; ``scored`` gives ids and exact
    scores of those rows of a leaf that may be returned.
    """
    best: list[list[tuple[int, int]]] = [[] for _ in windows]
    floor = [low for low, _ in windows]
    heap = [(-upper[0], 0)]
    while heap and -heap[0][0] >= min(floor):
        bound, i = heapq.heappop(heap)
        if not any(-bound >= least and lower[i] <= high for least, (_, high) in zip(floor, windows, strict=True)):
            continue
        if nodes[i].children:
            for child in nodes[i].children:
                heapq.heappush(heap, (-upper[child], child))
            continue
        ids, scores = scored(nodes[i].begin, nodes[i].end)
        for w, (_, high) in enumerate(windows):
            inside = np.flatnonzero((scores >= floor[w]) & (scores <= high))
            if len(inside) > k:
                kth = np.partition(scores[inside], -k)[-k]
                inside = inside[scores[inside] >= kth]
            best[w] = sorted(best[w] + list(zip((-scores[inside]).tolist(), ids[inside].tolist(), strict=True)))[:k]
            if len(best[w]) == k:
                floor[w] = -best[w][-1][0]
    return best


def searched(same_label: bool, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Search a pack of anchors in a block of candidates."""

    def vectors(table: pa.Table) -> np.ndarray:
        return table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(table), -1)

    def run(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int, int]] = []
        if len(anchors) and len(candidates):
            asked, points = vectors(anchors), vectors(candidates)
            ids, labels = (candidates.column(c).to_numpy() for c in ("id", "label"))
            largest = max(int(np.abs(asked).max(initial=0)), int(np.abs(points).max(initial=0)))
            # Sums below 2^53 are exact in floating point, which is faster.
            exact = np.float64 if largest**2 * max(points.shape[1], 1) < 1 << 53 else np.int64
            order, nodes, length = cover_tree(points.astype(np.float64))
            centres, radius = points[[n.centre for n in nodes]].astype(exact), np.array([n.radius for n in nodes])
            points, ids, labels = points[order].astype(exact), ids[order], labels[order]
            for row, query in zip(anchors.drop_columns("vector").to_pylist(), asked.astype(exact), strict=True):
                both = float(np.square(query.astype(np.float64)).sum()) + length
                away = np.sqrt(np.maximum(both - 2.0 * products(centres, query), 0))
                slack = 1e-9 * both + 1e-6
                upper = (both - np.maximum(away - radius, 0) ** 2) / 2 + slack
                lower = (both - (away + radius) ** 2) / 2 - slack

                def scored(begin: int, end: int, row: dict = row, query: np.ndarray = query) -> tuple[np.ndarray, np.ndarray]:
                    wanted = ((labels[begin:end] == row["label"]) == same_label) & (ids[begin:end] != row["id"])
                    return ids[begin:end][wanted], products(points[begin:end], query)[wanted].astype(np.int64)

                windows = [(w["low"], w["high"]) for w in row["windows"]]
                for w, best in zip(row["windows"], best_in_windows(nodes, upper, lower, scored, windows, k), strict=True):
                    found += [(row["anchor"], w["window"], i, -minus) for minus, i in best]
        columns = np.array(found, np.int64).reshape(-1, len(FOUND))
        return pa.table({name: pa.array(columns[:, i]) for i, name in enumerate(FOUND)})

    return run


def best_rows(anchors: DataFrame, candidates: DataFrame, blocks: int, packs: int, same_label: bool, k: int) -> DataFrame:
    """(anchor, window, id, score, rank): the ``k`` best rows in each window of an anchor."""
    # Each anchor visits every block, each candidate every pack of anchors.
    asked = anchors.withColumn("pack", F.pmod(F.xxhash64("anchor"), F.lit(packs))).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    rows = candidates.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn("pack", F.explode(F.sequence(F.lit(0), F.lit(packs - 1))))
    cells = [df.groupBy(F.size("vector").alias("width"), F.col("block").cast("long"), F.col("pack").cast("long")) for df in (asked, rows)]
    found = cells[0].cogroup(cells[1]).applyInArrow(searched(same_label, k), ", ".join(f"{c} long" for c in FOUND))
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hundredth(x: Column) -> Column:
    """A whole number divided by 100 and rounded down."""
    return (x - F.pmod(x, F.lit(100))) / 100


def hard_negatives(
    rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
    positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100, scale: int = 256,
) -> DataFrame:
    """Rows of another label that score from ``low`` to ``high`` percent of an anchor's positives.

    Components count as ``floor(scale * x)``, so that scores are whole numbers.  The best rows
    of an anchor's own label are its positives.  Returns ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``: for each
    anchor and positive the best negatives in the range.  Ties go to the smaller id.

    Rows with a null id or label, a null vector or a component that is null or not finite take
    no part.  Vectors of different lengths never meet.  Rows that repeat an anchor's id are
    neither its positives nor its negatives; if several are anchors, each is searched for
    alone.  Anchors without positives or without negatives in the range have no rows; an empty
    table gives an empty result.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.filter(finite & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    usable = usable.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), is_anchor.alias("is_anchor"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
    )
    usable = store(usable, "vectors")
    anchors = store(usable.filter("is_anchor").withColumn("anchor", F.monotonically_increasing_id()), "anchors")
    blocks, packs = (-(-max(df.count(), 1) // most) for df, most in ((usable, BLOCK_ROWS), (anchors, PACK_ROWS)))

    anywhere = F.struct(F.lit(0).cast("long").alias("window"), F.lit(-WIDEST).alias("low"), F.lit(WIDEST).alias("high"))
    own = store(best_rows(anchors.withColumn("windows", F.array(anywhere)), usable, blocks, packs, True, positives), "positives")
    own = own.select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("window"))
    score = F.col("window")
    near = F.struct("window", (-hundredth(-low * score)).cast("long").alias("low"), hundredth(high * score).cast("long").alias("high"))
    windows = own.groupBy("anchor").agg(F.collect_set(near).alias("windows"))  # no more than there are positives
    other = best_rows(anchors.join(windows, "anchor"), usable, blocks, packs, False, negatives)
    names = anchors.select("anchor", F.col("id").alias("anchor_id"))
    return own.join(other, ["anchor", "window"]).join(names, "anchor").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), score.alias("positive_score"), F.col("score").alias("negative_score"),
    )
