"""Quality classifier trained without hand-made labels.

Simple heuristics vote on every document: good, bad, or no opinion. How reliable each one is
follows from how they agree, by expectation-maximisation over the counts of vote
combinations, of which there are at most 3 to the number of heuristics. The resulting
probabilities then train a linear scorer over hashed words and word shapes, which also judges
documents that the heuristics say little about.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.llm.tables import add_columns, text_key
from lakestar.llm.wordhash import PLAIN, Words, mix, spans, words

# Share of words from which a heuristic calls a text bad, and up to which it calls it good.
HEURISTICS = {
    "symbols": (0.20, 0.05),  # words with signs that prose seldom has
    "fragments": (0.20, 0.05),  # words without a letter or digit, as in tables
    "shouting": (0.50, 0.10),  # words of capitals only
    "marks": (0.30, 0.05),  # words that end in several punctuation marks
    "repeats": (0.40, 0.10),  # word triples that came before in the text
    "stutter": (0.15, 0.02),  # words equal to the one before
}
# Texts with fewer words get no vote.
LEAST_WORDS = 8
# Texts that the scorer is fitted on, about; chosen by a hash of id and text.
SAMPLE = 8_000
WIDTH = 1024
ACCEPT = 0.5

_SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#$%&*|@~^<>{}[]\\=+_/"])
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_LOWER = np.isin(np.arange(256), np.arange(97, 123)) | (np.arange(256) >= 128)
_DIGIT = np.isin(np.arange(256), np.arange(48, 58))
_MARKS = np.isin(np.arange(256), [ord(c) for c in "!?.,;:-#$%&*"])


def _signals(text: Words) -> tuple[np.ndarray, np.ndarray]:
    """Share of words (per text) that show each heuristic's sign, and a shape number per word."""
    count, total = text.count(), len(text.hashes)
    within = lambda table: np.diff(np.concatenate([[0], np.cumsum(table[text.data])])[np.stack([text.start, text.end])], axis=0)[0]
    last = text.data[text.end - 1] if total else text.data[:0]
    before = text.data[np.maximum(text.end - 2, text.start)] if total else last
    symbol, upper, lower = within(_SYMBOLS) > 0, within(_UPPER), within(_LOWER)
    bare = upper + lower + within(_DIGIT) == 0
    marks = _MARKS[last] & _MARKS[before] & (text.end - text.start > 1)
    shout = (upper > 1) & (lower == 0)
    inner = np.ones(total, bool)
    inner[text.first[:-1][count > 0]] = False
    same = np.zeros(total, bool)
    same[1:] = (text.hashes[1:] == text.hashes[:-1]) & inner[1:]
    triple = np.flatnonzero(np.repeat(text.first[1:], count) - np.arange(total) >= 3)
    own = np.repeat(np.arange(len(count)), count)[triple]
    seen = np.zeros(total, bool)
    if len(triple):
        keys = mix(spans(text.hashes, triple, 3) + own.astype(np.uint64))
        seen[triple] = True
        seen[triple[np.unique(keys, return_index=True)[1]]] = False
    share = []
    for sign in (symbol, bare, shout, marks, seen, same):
        sums = np.concatenate([[0], np.cumsum(sign)])
        share.append(np.diff(sums[text.first]) / np.maximum(count, 1))
    shape = symbol + 2 * shout + 4 * marks + 8 * same + 16 * ((upper > 0) & ~shout) + 32 * _MARKS[last]
    return np.stack(share, 1), shape


def _votes(share: np.ndarray, count: np.ndarray) -> np.ndarray:
    """0 no opinion, 1 good, 2 bad, per text and heuristic."""
    bad, good = np.array(list(HEURISTICS.values())).T
    return np.where(count[:, None] < LEAST_WORDS, 0, np.where(share >= bad, 2, np.where(share <= good, 1, 0)))


def _features(text: Words, share: np.ndarray, shape: np.ndarray) -> np.ndarray:
    """Hashed features of each text: its words, their shapes, and how strong each sign is."""
    count = text.count()
    own, each = np.repeat(np.arange(len(count)), count), np.repeat(1 / np.maximum(count, 1), count)
    slot = lambda keys: (mix(keys.astype(np.uint64)) % np.uint64(WIDTH)).astype(np.int64)
    level = np.minimum(share * 10, 9).astype(np.int64) + 10 * np.arange(share.shape[1]) + 1000
    at = np.concatenate([own * WIDTH + slot(text.hashes), own * WIDTH + slot(shape), (np.arange(len(count))[:, None] * WIDTH + slot(level)).ravel()])
    weight = np.concatenate([each, each, np.ones(level.size)])
    return np.bincount(at, weight, len(count) * WIDTH).reshape(len(count), WIDTH)


def label_model(votes: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Probability that each vote combination marks a good text.

    ``votes`` has one combination per row and ``n`` how often it occurs. Classes start from the
    belief that heuristics call few good texts bad; their accuracies are then estimated.
    """
    given = np.empty((2, votes.shape[1], 2))  # [bad, good] x heuristic x [votes good, votes bad]
    given[:] = np.array([[0.5, 0.5], [0.98, 0.02]])[:, None]
    prior = np.array([0.2, 0.8])
    hot = np.eye(3)[votes][:, :, 1:]  # having no opinion says nothing
    for _ in range(100):
        joint = np.log(prior) + np.einsum("kjv,cjv->kc", hot, np.log(given))
        post = np.exp(joint - joint.max(1, keepdims=True))
        post /= post.sum(1, keepdims=True)
        mass = post * n[:, None]
        prior = (mass.sum(0) + 1) / (n.sum() + 2)
        given = np.einsum("kc,kjv->cjv", mass, hot) + 0.5
        given /= given.sum(2, keepdims=True)
    return post[:, 1]


@dataclass
class QualityModel:
    good: dict[int, float]  # vote combination, as a number in base 3 -> probability of a good text
    weights: np.ndarray
    base: float

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(features @ self.weights + self.base)))


_PLACES = 3 ** np.arange(len(HEURISTICS))


def _fit(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities ``y`` by accelerated gradient steps."""
    x, y = np.concatenate([x, np.ones((len(x), 1))], 1).astype(np.float32), y.astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    rate = np.float32(4 * len(x) / max(1e-9, np.linalg.norm(x.T @ x, 2)))
    for i in range(200):
        p = 1 / (1 + np.exp(-x @ ahead))
        new = ahead - rate * (x.T @ (p - y) / np.float32(len(x)) + np.float32(1e-4) * ahead)
        ahead, w = new + np.float32(i / (i + 3)) * (new - w), new
    return w[:-1], float(w[-1])


def train_quality_model(docs: DataFrame) -> QualityModel:
    """Estimate the heuristics over all documents and fit the scorer on a sample of them."""
    docs = docs.select(text_key().alias("text_key"), "doc_id", "text")

    def combination(part: pa.RecordBatch) -> list:
        text = words(part.column("text"), PLAIN)
        return [_votes(_signals(text)[0], text.count()) @ _PLACES]

    seen = add_columns(docs.select("text"), combination, "votes int", ("text",)).groupBy("votes").count().collect()
    if not seen:
        return QualityModel({}, np.zeros(WIDTH), 1.0)
    codes, n = np.array([r[0] for r in seen]), np.array([r[1] for r in seen])
    good = dict(zip(codes.tolist(), label_model(codes[:, None] // _PLACES % 3, n).tolist()))

    def examples(part: pa.RecordBatch) -> list:
        text = words(part.column("text"), PLAIN)
        share, shape = _signals(text)
        rows = _features(text, share, shape).astype(np.float32)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * WIDTH), pa.array(rows.ravel()))
        return [_votes(share, text.count()) @ _PLACES, lists]

    share = min(1.0, SAMPLE / int(n.sum()))
    sample = docs.where(F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(1 << 30)) < int(share * (1 << 30)))
    found = add_columns(sample.select("text"), examples, "votes int, x array<float>", ("text",)).toArrow()
    x = found["x"].combine_chunks().flatten().to_numpy().reshape(-1, WIDTH)
    return QualityModel(good, *_fit(x, np.array([good[v] for v in found["votes"].to_pylist()])))


def score_quality(docs: DataFrame, model: QualityModel, drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``quality``, the scorer's probability of a good text, and ``label_quality``, the heuristics'.

    Null and empty texts have neither words nor votes; both values then follow from the
    share of good texts. Other columns and all rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(part: pa.RecordBatch) -> list:
        text = words(part.column("text"), PLAIN)
        share, shape = _signals(text)
        votes = _votes(share, text.count()) @ _PLACES
        good = [shared.value.good.get(v, 0.5) for v in votes.tolist()]
        return [shared.value.score(_features(text, share, shape)), good]

    return add_columns(docs, compute, "quality double, label_quality double", drop)


def accept_good(docs: DataFrame) -> DataFrame:
    """The documents that the quality classifier accepts, with their columns as they were."""
    scored = score_quality(docs.select("text", F.struct(*docs.columns).alias("_row")), train_quality_model(docs), ("text",))
    return scored.where(F.col("quality") >= ACCEPT).select("_row.*")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document and whether the classifier accepts it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    scored = score_quality(docs, train_quality_model(docs), ("text",))
    return scored.withColumn("accepted", F.col("quality") >= ACCEPT)
