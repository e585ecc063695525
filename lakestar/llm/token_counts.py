"""Greedy word-piece counts in one pass over each word, without building the pieces.

The vocabulary's trie gets, for every node, a failure link and the number of pieces that are
settled when matching leaves the node through it. Following a word byte by byte then counts
its longest-match pieces in linear time: no byte is read twice, and no piece is cut out.
Each distinct word of a batch is followed once, all of them side by side.
"""

from __future__ import annotations

import base64
import os
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lakestar.llm.tables import add_columns
from lakestar.llm.wordhash import PLAIN, words

# Longer words are followed one by one.
SIDE_BY_SIDE = 64


def read_vocabulary(path: str) -> list[bytes]:
    """Pieces of a rank file: one base64 piece and its rank per line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class PieceCounter:
    """Longest-match automaton over ``pieces`` and all single bytes.

    Words are matched with ``before`` in front, as vocabularies keep the space with the word.
    """

    def __init__(self, pieces: list[bytes], before: bytes = b" "):
        self.before = before
        nodes: list[dict[int, int]] = [{}]
        ends = {0}
        for piece in {*pieces, *(bytes([b]) for b in range(256))} - {b""}:
            at = 0
            for byte in piece:
                if byte not in nodes[at]:
                    nodes[at][byte] = len(nodes)
                    nodes.append({})
                at = nodes[at][byte]
            ends.add(at)
        fail, pops = np.zeros(len(nodes), np.int32), np.zeros(len(nodes), np.int32)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in nodes[parent].items():
                queue.append(node)
                if node in ends:  # the whole path is a piece
                    fail[node], pops[node] = 0, 1
                    continue
                # Settle what the parent's path settles, then go on with this byte.
                at, n = fail[parent], pops[parent]
                while byte not in nodes[at]:
                    at, n = fail[at], n + pops[at]
                fail[node], pops[node] = nodes[at][byte], n
        self.fail, self.pops, self.next = fail, pops, nodes
        steps = sorted((node << 8 | byte, to) for node, out in enumerate(nodes) for byte, to in out.items())
        self.keys, self.to = np.array([s[0] for s in steps]), np.array([s[1] for s in steps])

    def count(self, word: bytes) -> int:
        at = n = 0
        for byte in self.before + word:
            while byte not in self.next[at]:
                at, n = self.fail[at], n + self.pops[at]
            at = self.next[at][byte]
        while at:
            at, n = self.fail[at], n + self.pops[at]
        return int(n)

    def count_all(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Pieces of the words at ``data[start:end]``."""
        n, at = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        size = end - start
        for i in np.flatnonzero(size > SIDE_BY_SIDE):
            n[i] = self.count(data[start[i] : end[i]].tobytes())
        open_ = np.flatnonzero(size <= SIDE_BY_SIDE)
        for step in range(-len(self.before), int(size[open_].max(initial=0))):
            open_ = open_[size[open_] > step]
            byte = data[start[open_] + step] if step >= 0 else np.full(len(open_), self.before[step])
            todo, byte = open_, byte.astype(np.int64)
            while len(todo):
                key = at[todo] << 8 | byte
                found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                hit = self.keys[found] == key
                at[todo[hit]] = self.to[found[hit]]
                todo, byte = todo[~hit], byte[~hit]
                n[todo] += self.pops[at[todo]]
                at[todo] = self.fail[at[todo]]
        left = np.flatnonzero(at)
        while len(left):
            n[left] += self.pops[at[left]]
            at[left] = self.fail[at[left]]
            left = left[at[left] > 0]
        return n


def count_tokens(docs: DataFrame, vocabulary: list[bytes], drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``n_words`` and ``n_tokens``, the greedy longest-match pieces of all words.

    Words are runs of anything but ASCII white space; bytes that start no longer piece are
    pieces themselves. Null and empty texts have none. All rows and other columns stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceCounter(vocabulary))

    def compute(part: pa.RecordBatch) -> list:
        text = words(part.column("text"), PLAIN)
        _, first, which = np.unique(text.hashes, return_index=True, return_inverse=True)
        pieces = shared.value.count_all(text.data, text.start[first], text.end[first])
        sums = np.concatenate([[0], np.cumsum(pieces[which])])
        return [text.count(), np.diff(sums[text.first])]

    return add_columns(docs, compute, "n_words bigint, n_tokens bigint", drop)


def document_tokens(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Words and tokens of every document; the vocabulary defaults to one in ``TOKENIZER_DIR``."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, read_vocabulary(path), ("text",))
