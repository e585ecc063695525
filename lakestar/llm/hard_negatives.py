"""Rows of other labels that score almost as high against an anchor as its own positives.

Vectors are compared by Fagin's threshold algorithm. Each shard lists its rows by every
dimension. An anchor reads a list from the top where its component is positive and from the
bottom where it is negative; each row met is scored in full at once. No unread row can score
more than the anchor does with the next value of every list, so reading ends when that sum
falls below what the anchor has found. Anchors are taken many at a time, share what they
read, and leave as they finish; only the best of each task are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestar.llm.tables import save

SCALE = 256
# Larger whole-number components could make a score overflow.
LARGEST = 1 << 27
# Rows in a shard, rows in a task, anchors that read together, and numbers broadcast at a time.
SHARD, TASK, TOGETHER, BLOCK = 8192, 65_536, 128, 4_000_000
ANY, NONE = 1 << 62, 1 - (1 << 63)  # stand for no bound on scores, and for no score


class SortedLists:
    """Rows of a shard and their order by each dimension, smallest first."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.order = np.argsort(vectors, axis=0)
        self.values = np.take_along_axis(vectors, self.order, axis=0)

    def most_ahead(self, anchors: np.ndarray, depth: int) -> np.ndarray:
        """What a row could score at most that no list has shown down to ``depth``."""
        if depth >= len(self.ids):
            return np.full(len(anchors), NONE)
        return np.maximum(anchors, 0) @ self.values[-1 - depth] + np.minimum(anchors, 0) @ self.values[depth]

    def read(self, anchors: np.ndarray, start: int, end: int) -> np.ndarray:
        """Rows that the lists show between two depths, from the ends these anchors read from."""
        up, down = (anchors >= 0).any(0), (anchors < 0).any(0)
        top = self.order[max(0, len(self.ids) - end) : len(self.ids) - start, up]
        return np.unique(np.concatenate([top.ravel(), self.order[start:end, down].ravel()]))


class Probes:
    """Anchors, each looking for the best ``k`` scores from ``low`` to ``high``."""

    def __init__(self, table: pa.Table, k: int, same_label: bool):
        self.k, self.same_label = k, same_label
        for name in ("own", "label", "low", "high"):
            setattr(self, name, table[name].to_numpy())
        self.vectors = _matrix(table["q"].combine_chunks(), len(table))
        self.floor = self.low.copy()  # lowest score that still counts
        self.score = np.full((len(table), k), NONE)  # what each has found, best first
        self.id = np.zeros((len(table), k), np.int64)

    def search(self, shard: SortedLists) -> None:
        """Add the shard's rows to what the probes have found."""
        for first in range(0, len(self.own), TOGETHER):
            who = np.arange(first, min(first + TOGETHER, len(self.own)))
            seen = np.zeros(len(shard.ids), bool)
            depth, stretch = 0, max(1, len(shard.ids) // 1024)
            while len(who):
                rows = shard.read(self.vectors[who], depth, depth + stretch)
                rows = rows[~seen[rows]]
                seen[rows] = True
                self._score(shard, rows, who)
                depth, stretch = depth + stretch, 3 * stretch
                who = who[shard.most_ahead(self.vectors[who], depth) >= self.floor[who]]

    def _score(self, shard: SortedLists, rows: np.ndarray, who: np.ndarray) -> None:
        vectors, anchors = shard.vectors[rows], self.vectors[who]
        bound = max(1, anchors.shape[1]) * float(np.abs(vectors).max(initial=0)) * float(np.abs(anchors).max(initial=0))
        if bound < 1 << 53:  # sums are whole numbers that doubles hold exactly
            scores = (anchors.astype(float) @ vectors.astype(float).T).astype(np.int64)
        else:
            scores = anchors @ vectors.T
        fits = (self.label[who][:, None] == shard.labels[rows]) == self.same_label
        fits &= (scores >= self.floor[who][:, None]) & (scores <= self.high[who][:, None])
        fits &= self.own[who][:, None] != shard.ids[rows]
        at, row = np.nonzero(fits)
        if len(at) == 0:
            return
        own = slice(who[0], who[-1] + 1)
        known = np.repeat(np.arange(own.start, own.stop), self.k)
        probe = np.append(known, who[at])
        score = np.append(self.score[own], scores[at, row])
        ids = np.append(self.id[own], shard.ids[rows][row])
        order = np.lexsort((ids, -score, probe))
        place = np.arange(len(order)) - np.searchsorted(probe[order], probe[order])
        order = order[place < self.k]
        self.score[own], self.id[own] = score[order].reshape(-1, self.k), ids[order].reshape(-1, self.k)
        self.floor[own] = np.maximum(self.low[own], self.score[own, -1])


def _matrix(lists: pa.Array, rows: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(rows, -1)


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[SortedLists]:
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= SHARD:
            yield _lists(held)
            held, n = [], 0
    if n:
        yield _lists(held)


def _lists(batches: list[pa.RecordBatch]) -> SortedLists:
    table = pa.Table.from_batches(batches).combine_chunks()
    return SortedLists(table["id"].to_numpy(), table["label"].to_numpy(), _matrix(table["q"].combine_chunks(), len(table)))


def _best(rows: DataFrame, probes: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best ``rows`` for each of ``probes``: its ``probe`` id, ``rank``, ``id`` and ``score``."""
    spark = rows.sparkSession
    blocks = 1 + probes.agg(F.coalesce(F.sum(F.size("q")), F.lit(0))).first()[0] // BLOCK
    found = []
    for block in range(blocks):
        mine = probes.where(F.pmod(F.xxhash64("probe"), F.lit(blocks)) == block).select("probe", "own", "label", "low", "high", "q")
        table = mine.toArrow()
        names = table["probe"].combine_chunks()
        shared = spark.sparkContext.broadcast((table.drop(["probe"]), names))

        def search(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterable[pa.RecordBatch]:
            table, names = shared.value
            if len(table) == 0:
                return
            probes = Probes(table, k, same_label)
            for shard in _shards(batches):
                probes.search(shard)
            probe, place = np.nonzero(probes.score > NONE)
            columns = [names.take(pa.array(probe)), pa.array(probes.score[probe, place]), pa.array(probes.id[probe, place])]
            yield pa.RecordBatch.from_arrays(columns, ["probe", "score", "id"])

        schema = f"probe {mine.schema['probe'].dataType.simpleString()}, score bigint, id bigint"
        found.append(rows.select("id", "label", "q").mapInArrow(search, schema))
    order = Window.partitionBy("probe").orderBy(F.desc("score"), "id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k)


def whole_numbers(vectors: DataFrame, scale: int) -> DataFrame:
    """``id``, ``label`` and ``q``, the components times ``scale`` rounded down; one row per id."""
    part = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")))
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) * scale < LARGEST, F.lit(False)))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound)
    rows = rows.select(F.col("vec_id").cast("bigint").alias("id"), F.col("label").cast("bigint").alias("label"), part.alias("q"))
    n, longest = rows.agg(F.count("*"), F.max(F.size("q"))).first()
    zeros = F.array_repeat(F.lit(0).cast("bigint"), F.lit(longest or 0) - F.size("q"))
    # Tasks of equal size, however the table was stored.
    tasks = max(1 + n // TASK, min(n // SHARD, vectors.sparkSession.sparkContext.defaultParallelism))
    rows = rows.withColumn("q", F.concat("q", zeros)).repartition(tasks, "id")
    return save(rows.groupBy("id").agg(F.min(F.struct("label", "q")).alias("r")).select("id", "r.*"), "vectors")


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = SCALE
) -> DataFrame:
    """Hard negatives for each anchor of ``vectors`` (``vec_id``, ``embedding``, ``label``) and its positives.

    A row's score is its inner product with the anchor, both in whole numbers: components
    times ``scale``, rounded down. Positives are the best other rows with the anchor's label.
    For each, the best rows of other labels are returned that score at least
    ``least_percent`` of the positive's score and no more than it; equal scores come in the
    order of ids. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    ``is_anchor`` is a condition on ``vec_id``. Rows take no part if id, label or vector is
    null, or a component is null, not finite or 2**27 or more after scaling. Of rows with
    one id, the one with the smallest label and vector counts. Shorter vectors are filled up
    with zeros. Further columns are ignored.
    """
    rows = whole_numbers(vectors, scale)
    anchors = rows.withColumnRenamed("id", "vec_id").where(is_anchor).withColumnRenamed("vec_id", "own")
    any_score = [F.lit(-ANY).alias("low"), F.lit(ANY).alias("high")]
    near = _best(rows, anchors.select(F.col("own").alias("probe"), "*", *any_score), positives, True)
    near = save(near.select(F.col("probe").alias("own"), F.col("id").alias("positive_id"), F.col("score").alias("high")), "positives")
    # A negative score has no numbers between a part of it and itself.
    windows = near.where("high >= 0").withColumn("low", F.expr(f"({least_percent} * high + 99) div 100"))
    probe = F.struct(F.col("own").alias("anchor_id"), "positive_id", F.col("high").alias("positive_score")).alias("probe")
    windows = windows.join(anchors, "own").select(probe, "own", "label", "low", "high", "q")
    found = _best(rows, windows, negatives, False)
    return found.select(
        "probe.anchor_id",
        "probe.positive_id",
        "rank",
        F.col("id").alias("negative_id"),
        "probe.positive_score",
        F.col("score").alias("negative_score"),
    )
