"""Removal of long word runs that occur more than once, by De Bruijn compaction.

Every ``window`` consecutive words of a document are an edge of a De Bruijn graph over
the corpus; an edge that occurs twice marks repeated text. Listing all edges would copy
each word ``window`` times, so edges are compacted to paths first:

1. Each window is assigned to its *anchor*, the eight words in it with the smallest
   hash. Equal windows have equal anchors. Consecutive windows with the same anchor form
   a path, about fifteen edges long.
2. A path whose whole text occurs again does not branch: all its edges are repeated.
3. Where paths through one anchor differ, the graph branches. One copy of each such path
   is taken apart into its edges, found through its document and position, and the
   edges are compared one by one.

Counting is always per distinct path or edge, so text shared by very many documents is
aggregated before it is shuffled.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.llm.tables import add_columns, join_counted, save, text_key
from lakestar.llm.wordhash import PLAIN, Words, spans, words

WINDOW = 35
ANCHOR = 8


def _path_arrays(text: Words, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Paths of all texts: text number, first window, number of windows, anchor hash, text hash."""
    count = text.count()
    starts = np.maximum(count - window + 1, 0)
    total = int(starts.sum())
    if total == 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    own = np.repeat(np.arange(len(count)), starts)
    at = np.arange(total) - np.repeat(np.cumsum(starts) - starts, starts) + text.first[own]
    grams = spans(text.hashes, np.arange(len(text.hashes) - anchor + 1), anchor)
    choices = np.lib.stride_tricks.sliding_window_view(grams, window - anchor + 1)
    least = np.empty(total, np.int64)
    for lo in range(0, total, 1 << 16):  # first of the smallest, so equal windows agree
        least[lo : lo + (1 << 16)] = choices[at[lo : lo + (1 << 16)]].argmin(axis=1)
    place = at + least
    new = np.ones(total, bool)
    new[1:] = (place[1:] != place[:-1]) | (own[1:] != own[:-1])
    begin = np.flatnonzero(new)
    size = np.diff(np.append(begin, total))
    whole = spans(text.hashes, at[begin], size + window - 1)
    return own[begin], at[begin] - text.first[own[begin]], size, grams[place[begin]].view(np.int64), whole.view(np.int64)


def _structs(rows: int, owner: np.ndarray, **fields: np.ndarray) -> pa.Array:
    """One list of structs per row, from columns sorted by the row that owns them."""
    bound = np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32)
    kinds = {"start": np.int32, "size": np.int32}
    items = pa.StructArray.from_arrays([pa.array(v.astype(kinds.get(k, np.int64))) for k, v in fields.items()], list(fields))
    return pa.ListArray.from_arrays(pa.array(bound), items)


def repeated_ranges(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """Word ranges covered by windows that also start somewhere else.

    Returns ``doc_id``, ``text_key`` and ``ranges``, a list of (``start``, ``size``) in
    words, for every distinct document row that has any. Words are runs of anything but
    ASCII white space. Rows repeated as a whole count as other places. Null texts have no words.
    """
    docs = docs.select("doc_id", "text", text_key().alias("text_key"))

    def find_paths(part: pa.RecordBatch) -> list:
        own, start, size, gram, whole = _path_arrays(words(part.column("text"), PLAIN), window, anchor)
        return [_structs(part.num_rows, own, start=start, size=size, anchor=gram, path=whole)]

    schema = "p array<struct<start:int,size:int,anchor:bigint,path:bigint>>"
    places = add_columns(docs, find_paths, schema, ("text",)).select("doc_id", "text_key", F.inline("p"))
    paths = places.groupBy("anchor", "path").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "text_key", "start", "size")).alias("at")
    )
    anchors = paths.groupBy("anchor").agg(F.count(F.lit(1)).alias("forms"), F.sum("n").alias("total"))
    repeated = save(paths.join(anchors.where("total > 1"), "anchor"), "paths")

    whole = join_counted(places, repeated.where("n > 1").select("anchor", "path", "n"), ["anchor", "path"], "n")
    whole = whole.select("doc_id", "text_key", "start", "size")

    # Branches: edges of one copy per path, each counted as often as its path occurs.
    branches = repeated.where("forms > 1").groupBy("at.doc_id", "at.text_key")
    branches = branches.agg(F.collect_list(F.struct("at.start", "at.size", "n", "anchor")).alias("b"))
    same_row = [docs["doc_id"].eqNullSafe(branches["doc_id"]), docs["text_key"] == branches["text_key"]]
    texts = docs.join(branches, same_row).select(docs["doc_id"], docs["text_key"], "text", "b")

    def take_apart(part: pa.RecordBatch) -> list:
        text = words(part.column("text"), PLAIN)
        lists = part.column("b")
        own = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy())
        start, size, n, gram = (f.to_numpy(zero_copy_only=False) for f in lists.flatten().flatten())
        own_, n_, gram_ = (np.repeat(v, size) for v in (own, n, gram))
        at = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
        edge = spans(text.hashes, text.first[own_] + at, window).view(np.int64)
        return [_structs(part.num_rows, own_, start=at, n=n_, anchor=gram_, edge=edge)]

    schema = "e array<struct<start:int,n:bigint,anchor:bigint,edge:bigint>>"
    edges = add_columns(texts, take_apart, schema, ("text", "b"))
    # A repeated row comes back once per copy, though its path was counted with all of them.
    edges = edges.dropDuplicates(["doc_id", "text_key"]).select("doc_id", "text_key", F.inline("e"))
    edges = save(edges, "edges")
    met = edges.groupBy("anchor", "edge").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("places"))
    met = save(met.where("n > 1").select("anchor", "edge", "places"), "repeated")
    single = join_counted(edges, met, ["anchor", "edge"], "places").where("n = 1")
    single = single.select("doc_id", "text_key", "start", F.lit(1).alias("size"))

    covered = F.struct("start", (F.col("size") + (window - 1)).alias("size"))
    return whole.unionByName(single).groupBy("doc_id", "text_key").agg(F.collect_set(covered).alias("ranges"))


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents without the word runs that occur elsewhere.

    Adds ``n_words``, ``n_removed`` and ``kept_text``, the words left over joined by single
    spaces. Every copy of a repeated run goes, the first one too. Null ids and texts,
    repeated rows and further columns are kept; columns named like a new one are replaced.
    """
    ranges = repeated_ranges(docs, window).toDF("_id", "_key", "_ranges")
    tagged = docs.withColumn("_text_key", text_key())
    same_row = [tagged["doc_id"].eqNullSafe(ranges["_id"]), tagged["_text_key"] == ranges["_key"]]
    rows = tagged.join(ranges, same_row, "left").drop("_id", "_key", "_text_key")

    def cut(part: pa.RecordBatch) -> list:
        text = words(part.column("text"), PLAIN)
        count, removed, kept = text.count(), [], []
        raw = text.data.tobytes()
        for i, own in enumerate(part.column("_ranges").to_pylist()):
            lo, n = text.first[i], count[i]
            edge = np.zeros(n + 1, np.int64)
            for r in own or ():
                edge[r["start"]] += 1
                edge[r["start"] + r["size"]] -= 1
            stays = np.cumsum(edge[:n]) == 0
            removed.append(n - int(stays.sum()))
            if own:
                at = lo + np.flatnonzero(stays)
                kept.append(b" ".join([raw[a:b] for a, b in zip(text.start[at], text.end[at])]))
            else:
                kept.append(b" ".join(raw[text.offsets[i] : text.offsets[i + 1]].split()))
        return [count, removed, pa.array(kept, pa.binary()).cast(pa.string())]

    return add_columns(rows, cut, "n_words bigint, n_removed bigint, kept_text string", ("_ranges",))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the number of words in repeated passages and a digest of the rest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    out = remove_repeats(docs)
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
