"""Benchmark decontamination with suffix arrays over shards of the training text.

Every task turns the documents it reads into shards of a few megabytes, sorts the
shard's word suffixes, and binary-searches every suffix of the benchmark items in
them. That yields the longest verbatim match of each document, where it starts, and
every place where a window of benchmark words occurs. Nothing is shuffled.

Suffixes that cannot match are left out before sorting: a match is a run of words
that all occur in the benchmark, at least as long as the shortest window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.llm.tables import add_columns
from lakestar.llm.wordhash import ALNUM_LOWER, words

WINDOW = 13
# Benchmark characters searched at a time; a longer benchmark is searched in blocks.
BLOCK_CHARS = 16_000_000


class SuffixArray:
    """Word suffixes of a shard in order of their first ``depth`` words.

    Words are positive numbers; 0 ends a run and matches nothing.
    """

    def __init__(self, tokens: np.ndarray, depth: int):
        rank, step = tokens.astype(np.int64), 1
        while step < depth:
            ahead = np.zeros_like(rank)
            ahead[:-step or None] = rank[step:]
            rank, step = np.unique(rank * (int(rank.max(initial=0)) + 1) + ahead, return_inverse=True)[1], step * 2
        self.order = np.argsort(rank, kind="stable")
        self.tokens = np.concatenate([tokens, np.zeros(depth + 1, tokens.dtype)])

    def narrow(self, lo: np.ndarray, hi: np.ndarray, depth: int, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Within sorted ranges [lo, hi), the suffixes whose word at ``depth`` is ``word``."""
        out = []
        for bound in (word, word + 1):
            a, b = lo.copy(), hi.copy()
            while len(open_ := np.flatnonzero(a < b)):
                mid = (a[open_] + b[open_]) >> 1
                less = self.tokens[self.order[mid] + depth] < bound[open_]
                a[open_[less]] = mid[less] + 1
                b[open_[~less]] = mid[~less]
            out.append(a)
        return out[0], out[1]


class Benchmark:
    """Words of a block of benchmark items, ready to be searched for."""

    def __init__(self, texts: list[str | None], window: int):
        found = words(pa.array(texts, pa.string()), ALNUM_LOWER)
        sizes = found.count()
        self.vocabulary, ids = np.unique(found.hashes, return_inverse=True)
        self.item = np.repeat(np.arange(len(texts)), sizes)
        self.tokens = (ids + 1).astype(np.int32)
        # Words from each one to the end of its item, and the length of its item's windows.
        self.left = np.repeat(found.first[1:], sizes) - np.arange(len(ids))
        self.need = np.minimum(np.repeat(sizes, sizes), window)
        self.shortest, self.longest = int(self.need.min(initial=window)), int(sizes.max(initial=0))
        self.filter = np.zeros(1 << 20, bool)
        self.filter[self.vocabulary & np.uint64((1 << 20) - 1)] = True

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """Word numbers of a text; 0 for words that no item has."""
        out = np.zeros(len(hashes), np.int32)
        maybe = np.flatnonzero(self.filter[hashes & np.uint64((1 << 20) - 1)])
        at = np.minimum(np.searchsorted(self.vocabulary, hashes[maybe]), len(self.vocabulary) - 1)
        same = self.vocabulary[at] == hashes[maybe]
        out[maybe[same]] = at[same] + 1
        return out

    def search(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Find the items in a shard of texts.

        Returns which words lie in an occurring window, (text, item) pairs, and for each
        text the length and first word of its longest verbatim match.
        """
        n_texts = len(first) - 1
        hit, pairs = np.zeros(len(hashes), bool), np.zeros((0, 2), np.int64)
        longest, at = np.zeros(n_texts, np.int64), np.full(n_texts, -1)
        if len(self.tokens) == 0 or len(hashes) == 0:
            return hit, pairs, longest, at
        ids = self.ids(hashes)
        text = np.repeat(np.arange(n_texts), np.diff(first))
        new = np.ones(len(ids), bool)  # does a run of known words, inside one text, start here?
        new[1:] = (ids[1:] == 0) | (ids[:-1] == 0) | (text[1:] != text[:-1])
        begin = np.flatnonzero(new)
        size = np.diff(np.append(begin, len(ids)))
        long_run = (size >= self.shortest) & (ids[begin] > 0)
        begin, size = begin[long_run], size[long_run]
        if len(begin) == 0:
            return hit, pairs, longest, at
        # Those runs, each followed by a 0, and the word each place stands for.
        place = np.repeat(begin - np.concatenate([[0], np.cumsum(size + 1)[:-1]]), size + 1) + np.arange((size + 1).sum())
        tokens = ids[np.minimum(place, len(ids) - 1)]
        tokens[np.cumsum(size + 1) - 1] = 0
        suffixes = SuffixArray(tokens, self.longest)

        query = np.arange(len(self.tokens))
        lo, hi = np.zeros(len(query), np.int64), np.full(len(query), len(tokens))
        windows = []
        for depth in range(self.longest):
            lo, hi = suffixes.narrow(lo, hi, depth, self.tokens[query + depth])
            found = lo < hi
            query, lo, hi = query[found], lo[found], hi[found]
            if len(query) == 0:
                break
            whole = self.need[query] == depth + 1
            windows.append((query[whole], lo[whole], hi[whole], depth + 1))
            # Ranges only shrink, so the last length written to a place is its longest match.
            for a, b in np.unique(np.stack([lo, hi], 1), axis=0):
                where = place[suffixes.order[a:b]]
                own = text[where]
                better = longest[own] < depth + 1
                longest[own[better]], at[own[better]] = depth + 1, where[better] - first[own[better]]
            more = self.left[query] > depth + 1
            query, lo, hi = query[more], lo[more], hi[more]

        edge = np.zeros(len(hashes) + 1, np.int64)
        found_pairs = []
        for query, lo, hi, length in windows:
            if len(query) == 0:
                continue
            many = hi - lo
            rows = np.repeat(lo - np.concatenate([[0], np.cumsum(many)[:-1]]), many) + np.arange(many.sum())
            where = place[suffixes.order[rows]]
            np.add.at(edge, where, 1)
            np.add.at(edge, where + length, -1)
            found_pairs.append(np.stack([text[where], np.repeat(self.item[query], many)], 1))
        hit = np.cumsum(edge[:-1]) > 0
        if found_pairs:
            pairs = np.unique(np.concatenate(found_pairs), axis=0)
        return hit, pairs, longest, at


def _blocks(benchmark: DataFrame, chars: int):
    """(ids, texts) of the items, at most about ``chars`` characters at a time."""
    ids, texts, size = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
        if size >= chars:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids or size == 0:
        yield ids, texts


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, drop: tuple[str, ...] = (), block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Documents with what they share word for word with ``benchmark`` (``item_id``, ``text``).

    New columns: ``n_words``; ``hits``, the word ranges (``start``, ``end`` exclusive)
    inside occurring windows; ``n_hit``, words in them; ``items``, ids of the items they
    come from as sorted strings; ``longest`` and ``longest_at``, length and first word of
    the longest verbatim match (0 and -1 without one; matches shorter than every window are not sought).
    A window is ``window`` consecutive words, or all words of a shorter item. Words are runs
    of ASCII letters and digits and non-ASCII characters, with A-Z lower-cased. Null and
    empty texts have no words and match nothing; items without words match nothing;
    repeated rows are kept, each with its own result. Columns in ``drop`` are left out.
    """
    spark = docs.sparkSession
    schema = "_n bigint, _hits array<struct<start:int,end:int>>, _items array<string>, _longest int, _at int"
    found = []
    blocks = _blocks(benchmark, block_chars)
    block = next(blocks)
    while block is not None:
        following = next(blocks, None)
        shared = spark.sparkContext.broadcast((block[0], Benchmark(block[1], window)))

        def compute(part: pa.RecordBatch, shared=shared) -> list:
            ids, items = shared.value
            text = words(part.column("text"), ALNUM_LOWER)
            hit, pairs, longest, at = items.search(text.hashes, text.first)
            names: list[list] = [[] for _ in range(part.num_rows)]
            for row, item in pairs:
                names[row].append(ids[item])
            ranges: list[list] = [[] for _ in range(part.num_rows)]
            for row in np.unique(np.repeat(np.arange(part.num_rows), text.count())[hit]):
                own = hit[text.first[row] : text.first[row + 1]].astype(np.int8)
                turn = np.flatnonzero(np.diff(own, prepend=0, append=0))
                ranges[row] = [{"start": int(a), "end": int(b)} for a, b in zip(turn[::2], turn[1::2])]
            return [text.count(), ranges, names, longest, at]

        docs = add_columns(docs, compute, schema, drop if following is None else ())
        docs = docs.withColumn(f"_found{len(found)}", F.struct("_hits", "_items", "_longest", "_at"))
        found.append(F.col(f"_found{len(found)}"))
        docs = docs.withColumn("n_words", F.col("_n")).drop("_n", "_hits", "_items", "_longest", "_at")
        block = following
    best = F.array_max(F.array(*[F.struct(f["_longest"].alias("n"), f["_at"].alias("at")) for f in found]))
    start, end = "r.start", "r.end"
    covered = F.expr(
        # Ranges come in order, so each adds what lies beyond the furthest end so far.
        f"aggregate(_ranges, named_struct('n', 0L, 'to', 0), (s, r) -> named_struct("
        f"'n', s.n + greatest({end} - greatest({start}, s.to), 0), 'to', greatest(s.to, {end})), s -> s.n)"
    )
    return (
        docs.withColumn("_ranges", F.array_sort(F.flatten(F.array(*[f["_hits"] for f in found]))))
        .withColumn("n_hit", covered)
        .withColumn("items", F.array_sort(F.array_distinct(F.flatten(F.array(*[f["_items"] for f in found])))))
        .withColumn("longest", best["n"])
        .withColumn("longest_at", best["at"])
        .withColumnRenamed("_ranges", "hits")
        .drop(*[f"_found{i}" for i in range(len(found))])
    )


def is_contaminated() -> F.Column:
    """A document counts as contaminated when a twentieth of its words lie in benchmark windows."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that are not contaminated, with their columns as they were."""
    return benchmark_overlap(docs.withColumn("_row", F.struct(*docs.columns)), benchmark, window).where(
        ~is_contaminated()
    ).select("_row.*")


def benchmark_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark overlap of every document: word counts, items found, and the verdict."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = benchmark_overlap(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), drop=("text",))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        "longest",
        "longest_at",
    )
