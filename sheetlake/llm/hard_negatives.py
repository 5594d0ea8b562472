"""Hard negatives for contrastive training, found with Fagin's threshold algorithm.

An anchor's positives are the nearest rows of its label.  Its hard negatives are
rows of other labels that score almost as high as a positive.  Both are found the
same way: a block of candidates keeps one sorted list per dimension.  An anchor
reads every list from the end that suits the sign of its own component, and each
row it meets is scored in full.  What it has not met yet can score no more than the
last values read allow; once this threshold lies below the lowest score wanted,
nothing better is left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package
from .staging import staged

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
# A negative scores at least this share of the positive, in percent.
CLOSE_PERCENT = 80
# Rows of a block of anchors and of a block of candidates; both together take about 15 MB at 64 dimensions.
ANCHOR_BLOCK = 1024
CANDIDATE_BLOCK = 16384
# Entries read from each sorted list at first; each further step reads as many as all before.
FIRST_READ = 32


class SortedLists:
    """Candidates of one block, sorted by id, with a sorted list per dimension."""

    def __init__(self, vectors: np.ndarray, labels: np.ndarray, ids: np.ndarray):
        self.vectors, self.labels, self.ids = vectors, labels, ids
        self.order = np.argsort(vectors, axis=0, kind="stable").T
        self.values = np.take_along_axis(vectors.T, self.order, axis=1)

    def search(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[float, float]],
               k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per window ``(low, high)`` the positions and scores of the ``k`` highest allowed scores within it.

        Ties go to the smaller position.
        """
        count, used = len(self.ids), np.flatnonzero(anchor)
        unseen = allowed.copy()
        rows, scores = np.empty(0, np.int64), np.empty(0, anchor.dtype)
        read, step = 0, FIRST_READ
        while True:
            if read + step >= count or not len(used):
                met, threshold = np.flatnonzero(unseen), None
            else:
                up, down = used[anchor[used] > 0], used[anchor[used] < 0]
                far = read + step
                met = np.concatenate([self.order[up, count - far:count - read].ravel(), self.order[down, read:far].ravel()])
                met = np.unique(met[unseen[met]])
                threshold = anchor[up] @ self.values[up, count - far] + anchor[down] @ self.values[down, far - 1]
            unseen[met] = False
            rows, scores = np.append(rows, met), np.append(scores, self.vectors[met] @ anchor)
            found, done = [], True
            for low, high in windows:
                inside = np.flatnonzero((scores >= low) & (scores <= high))
                if len(inside) > k:
                    # Keep all that tie with the k-th.
                    floor = np.partition(scores[inside], len(inside) - k)[len(inside) - k]
                    inside = inside[scores[inside] >= floor]
                inside = inside[np.lexsort((rows[inside], -scores[inside]))][:k]
                found.append((rows[inside], scores[inside]))
                # Unseen rows matter while they may reach the k-th score, or the window at all.
                lowest = scores[inside[-1]] if len(inside) == k else low
                done &= threshold is None or threshold < lowest
            if done:
                return found
            read, step = read + step, read + step


def _dealt(rows: DataFrame, own: str, blocks: int, other: str, copies: int) -> DataFrame:
    """Deal rows into blocks by their id, once for every block of the other side."""
    return rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(
        other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))


def _search(anchors: DataFrame, candidates: DataFrame, sizes: tuple[int, int], same_label: bool, k: int) -> DataFrame:
    """``anchor_id, window, vec_id, score`` of the best rows per anchor and window of scores.

    ``anchors`` has ``id, label, v, windows``: an array of structs ``name, low, high``.
    """
    anchor_blocks, candidate_blocks = (max(1, -(-n // size)) for n, size in zip(
        sizes, (ANCHOR_BLOCK, CANDIDATE_BLOCK), strict=True))
    none = F.lit(None).cast(anchors.schema["windows"].dataType)
    both = _dealt(anchors, "ab", anchor_blocks, "cb", candidate_blocks).unionByName(
        _dealt(candidates.withColumn("windows", none), "cb", candidate_blocks, "ab", anchor_blocks))

    def matrix(part: pa.Table) -> np.ndarray:
        return np.concatenate([np.asarray(c.flatten()) for c in part["v"].chunks]).reshape(part.num_rows, -1)

    def search_blocks(table: pa.Table) -> pa.Table:
        out: dict[str, list] = {"anchor_id": [], "window": [], "vec_id": [], "score": []}
        asking = table["windows"].is_valid()
        wanted, block = table.filter(asking), table.filter(pc.invert(asking)).sort_by("id")
        if wanted.num_rows and block.num_rows:
            queries, vectors = matrix(wanted), matrix(block)
            ids, labels = np.asarray(block["id"]), np.asarray(block["label"])
            lists = SortedLists(vectors, labels, ids)
            for row, anchor in zip(wanted.select(["id", "label", "windows"]).to_pylist(), queries, strict=True):
                allowed = (labels == row["label"]) == same_label
                allowed &= ids != row["id"]
                windows = row["windows"]
                found = lists.search(anchor, allowed, [(w["low"], w["high"]) for w in windows], k)
                for window, (rows, scores) in zip(windows, found, strict=True):
                    out["anchor_id"] += [row["id"]] * len(rows)
                    out["window"] += [window["name"]] * len(rows)
                    out["vec_id"] += ids[rows].tolist()
                    out["score"] += scores.astype(np.int64).tolist()
        return pa.table({name: pa.array(values, pa.int64()) for name, values in out.items()})

    found = both.withColumn("length", F.size("v")).groupBy("ab", "cb", "length").applyInArrow(
        search_blocks, "anchor_id long, window long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(df: DataFrame, key: str, label: str, vector: str, is_anchor: Column, scale: float = SCALE) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components become ``floor(scale * x)`` and a score is the whole-numbered
    inner product with the anchor; higher scores come first, ties by the smaller
    id.  Each anchor (``is_anchor`` refers to the column ``id``) has its first
    five rows of the same label as positives, and each positive the first five rows of
    other labels that score from 80 to 100 percent of it.  Rows without id or
    label take no part, nor do vectors that are null, empty or hold null or
    non-finite components.  Vectors of other lengths are not compared, a repeated id counts once
    (with its smallest vector and label), and an empty table gives an empty result.
    Scores are exact below 2^53.
    """
    ship_package(df.sparkSession)
    v = F.col(f"`{vector}`").cast("array<double>")
    rows = df.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{label}`").cast("long").alias("label"), v.alias("v"))
    rows = rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("v") > 0)
                       & F.coalesce(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))),
                                    F.lit(False)))
    rows = rows.groupBy("id").agg(F.min(F.struct("v", "label")).alias("row")).select(
        "id", "row.label", F.transform("row.v", lambda x: F.floor(x * scale).cast("double")).alias("v"))
    rows = staged(rows, "labelled-vectors")
    anchors = rows.filter(is_anchor)
    sizes = anchors.count(), rows.count()

    everything = F.array(F.struct(F.lit(0).cast("long").alias("name"), F.lit(float("-inf")).alias("low"),
                                  F.lit(float("inf")).alias("high")))
    positives = staged(_search(anchors.withColumn("windows", everything), rows, sizes, True, POSITIVES)
                       .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
                       "positives")
    # The lowest whole score that is close enough; no score lies in the window of a negative positive.
    low = F.ceil(F.col("positive_score").cast("decimal(20,0)") * CLOSE_PERCENT / 100)
    window = F.struct(F.col("positive_id").alias("name"), low.cast("double").alias("low"),
                      F.col("positive_score").cast("double").alias("high"))
    windows = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(window).alias("windows"))
    negatives = _search(anchors.join(windows, "id"), rows, sizes, False, NEGATIVES)
    return (negatives.select("anchor_id", F.col("window").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
                             F.col("score").alias("negative_score"))
            .join(positives, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
