"""Best documents for each of many queries, by the words they share.

Documents are indexed in shards. For each word of the queries, a shard lists its documents
by the word's impact on their score, highest first. A query reads its lists from the top, a
stretch at a time (the NRA method: no list is ever looked up by document). What was read
gives each document a lower bound; the next impacts of the lists where it has not been seen
give an upper one. Reading ends when all documents that can still be among the best have
equal bounds, so scores and ties are exact.

Queries are taken in blocks of bounded size. Only the best of each task are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestar.llm.tables import NO_ID, row_id, save
from lakestar.llm.wordhash import ALNUM_LOWER, slices, words

TOP = 10
# Characters of query text searched at a time, and bytes of document text in one shard.
BLOCK_CHARS = 8_000_000
SHARD_BYTES = 16 << 20
# Places read from each list at first; every later stretch doubles what was read.
STRETCH = 64

SHARD = (
    "docs bigint, words bigint, doc_id array<bigint>, size array<bigint>, "
    "doc array<int>, term array<int>, times array<int>, terms array<int>, held_by array<int>"
)


class Queries:
    """A block of queries as word numbers, each with how often the query has it."""

    def __init__(self, texts: list[str | None]):
        found = words(pa.array(texts, pa.string()), ALNUM_LOWER)
        self.vocabulary, ids = np.unique(found.hashes, return_inverse=True)
        bounds = zip(found.first, found.first[1:])
        self.words = [np.unique(ids[a:b], return_counts=True) for a, b in bounds]

    def index(self, column: pa.Array) -> list:
        """One shard: its words, and for each document the query words it holds."""
        found = words(column, ALNUM_LOWER)
        size, n = found.count(), max(1, len(self.vocabulary))
        doc, term, times = np.zeros((3, 0), np.int64)
        if len(self.vocabulary):
            at = np.minimum(np.searchsorted(self.vocabulary, found.hashes), n - 1)
            known = self.vocabulary[at] == found.hashes
            pairs, times = np.unique(np.repeat(np.arange(len(size)), size)[known] * n + at[known], return_counts=True)
            doc, term = pairs // n, pairs % n
        terms, held_by = np.unique(term, return_counts=True)
        return [int((size > 0).sum()), int(size.sum()), size, doc, term, times, terms, held_by]


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All numbers from each ``start``, ``size`` of them, one range after the other."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


@dataclass
class Shard:
    """Impact-sorted lists of a shard, one after the other."""

    n: int  # documents
    doc: np.ndarray
    impact: np.ndarray
    first: np.ndarray  # where each word's list starts, plus the total

    @classmethod
    def build(cls, size, doc, term, times, weight, docs: int, total: int) -> Shard:
        length = 25 + 75 * size * docs // max(1, total)
        impact = weight[term] * (1_000_000_000 * times // (1000 * times + 8 * length[doc]))
        order = np.lexsort((-impact, term))
        first = np.searchsorted(term[order], np.arange(len(weight) + 1))
        return cls(len(size), doc[order], impact[order], first)

    def best(self, terms: np.ndarray, repeats: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that can be among the ``k`` best with ``least`` or more, and their scores."""
        start, size = self.first[terms], self.first[terms + 1] - self.first[terms]
        lower = np.zeros(self.n, np.int64)
        depth, wanted = np.zeros_like(size), size > 0
        seen_doc, seen_list = np.zeros((2, 0), np.int64)
        stretch = STRETCH
        while True:
            to = np.where(wanted, np.minimum(size, stretch), depth)
            rows, lists = ranges(start + depth, to - depth), np.repeat(np.arange(len(terms)), to - depth)
            docs = self.doc[rows]
            np.add.at(lower, docs, self.impact[rows] * repeats[lists])
            seen_doc, seen_list = np.append(seen_doc, docs), np.append(seen_list, lists)
            depth, stretch = to, 2 * stretch
            # The most that each list can still add to a document not yet seen in it.
            ahead = np.zeros(len(terms), np.int64)
            more = depth < size
            ahead[more] = self.impact[(start + depth)[more]] * repeats[more]
            upper = lower + ahead.sum()
            if ahead.any():
                np.subtract.at(upper, seen_doc, ahead[seen_list])
            if self.n > k:
                least = max(least, int(np.partition(lower, self.n - k)[self.n - k]))
            able = upper >= least
            if (upper[able] == lower[able]).all():
                found = np.flatnonzero(able)
                return found, lower[found]
            # Lists in which every such document has been seen need no more reading.
            wanted = (ahead > 0) & (np.bincount(seen_list[able[seen_doc]], minlength=len(terms)) < able.sum())


def _keep_best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _blocks(queries: DataFrame, chars: int) -> Iterator[list]:
    """Queries, about ``chars`` characters at a time."""
    block, size = [], 0
    for row in queries.toLocalIterator():
        block.append(row)
        size += len(row[1] or "") + 1
        if size >= chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def _search_block(docs: DataFrame, texts: list[str | None], k: int) -> DataFrame:
    """(``query``, ``doc_id``, ``score``) of each task's best documents; queries by position."""
    spark = docs.sparkSession
    queries = Queries(texts)
    shared = spark.sparkContext.broadcast(queries)

    def index(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SHARD_BYTES):
                n, total, *lists = shared.value.index(part.column("text"))
                lists = [part.column("doc_id").to_numpy(zero_copy_only=False), *lists]
                kinds = [pa.int64()] * 2 + [pa.int32()] * 5
                arrays = [pa.array([v], pa.list_(kind)) for v, kind in zip(lists, kinds)]
                names = [field.split()[0] for field in SHARD.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([total]), *arrays], names)

    shards = save(docs.select(row_id().alias("doc_id"), "text").mapInArrow(index, SHARD), "shards")
    n, total = shards.agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    held = shards.select(F.explode(F.arrays_zip("terms", "held_by")).alias("t")).groupBy("t.terms").agg(F.sum("t.held_by"))
    weight = np.zeros(len(queries.vocabulary), np.int64)
    for term, held_by in held.collect():  # at most one row per word of the block
        weight[term] = math.floor(1000 * math.log((2 * n + 2) / (2 * held_by + 1)))
    weights = spark.sparkContext.broadcast(weight)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(texts)
        for batch in batches:
            for i in range(batch.num_rows):
                ids, *lists = (
                    batch.column(c)[i].values.to_numpy(zero_copy_only=False).astype(np.int64)
                    for c in ("doc_id", "size", "doc", "term", "times")
                )
                shard = Shard.build(*lists, weights.value, n, total)
                for q, (terms, repeats) in enumerate(shared.value.words):
                    known, scores = best[q]
                    found, new = shard.best(terms, repeats, k, max(1, scores[-1] if len(scores) == k else 1))
                    if len(found):
                        best[q] = _keep_best(np.append(known, ids[found]), np.append(scores, new), k)
        query = np.repeat(np.arange(len(texts)), [len(ids) for ids, _ in best])
        columns = [query, *(np.concatenate([b[c] for b in best]) for c in (0, 1))] if len(query) else [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])

    columns = shards.select("doc_id", "size", "doc", "term", "times")
    return columns.mapInArrow(search, "query bigint, doc_id bigint, score bigint")


def search_documents(docs: DataFrame, queries: DataFrame, k: int = TOP, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The ``k`` best of ``docs`` (``doc_id``, ``text``) for each of ``queries`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores rank by
    ``doc_id``, null ids last. A word's weight falls with the number of documents that have
    it, its impact rises with its occurrences and falls with the document's length. Only
    documents with a score above 0 are found, so null and empty texts on either side match
    nothing. Every row of ``docs`` is a document of its own, repeated ones too. Repeated
    queries count once; different queries with one ``item_id`` are ranked apart. Further
    columns are ignored.
    """
    spark = docs.sparkSession
    queries = queries.select("item_id", "text").distinct()
    one = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    found = spark.createDataFrame([], f"item_id {queries.schema[0].dataType.simpleString()}, rank int, doc_id bigint, score bigint")
    for block in _blocks(queries, block_chars):
        names = spark.createDataFrame([(q, row[0]) for q, row in enumerate(block)], f"query bigint, item_id {queries.schema[0].dataType.simpleString()}")
        best = _search_block(docs, [row[1] for row in block], k).withColumn("rank", F.row_number().over(one)).where(F.col("rank") <= k)
        doc_id = F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id")
        found = found.unionByName(best.join(F.broadcast(names), "query").select("item_id", "rank", doc_id, "score"))
    return found


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return search_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
