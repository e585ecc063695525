"""Toxicity scores from a weighted lexicon, matched by an Aho-Corasick automaton.

Texts are folded first: case, accents, look-alike letters of other scripts and digits used
as letters all become plain Latin letters. The lexicon holds beginnings of words and whole
words with their log-odds in toxic against other labelled texts; an entry that extends
another one, such as an exception phrase, overrides it. A text's score depends on the summed
weight of its matches for its length.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.llm.tables import add_columns, save
from lakestar.llm.wordhash import slices

# Labelled texts learned from, at most; those with the smallest hash of their id.
SAMPLE = 20_000
# Log-odds from which a beginning of a word counts as toxic, and texts it must be in.
LEAST_ODDS, LEAST_TEXTS = 2.5, 4
SHORTEST, LONGEST = 3, 12

# Letters of other scripts that look like Latin ones, and digits and signs written for letters.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "ӏ": "l", "м": "m",
    "н": "h", "о": "o", "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "β": "b", "ε": "e", "ι": "i",
    "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ł": "l", "ø": "o", "đ": "d",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}


def _folding() -> dict[int, str]:
    """Character -> plain letters, or a space; other scripts stay as they are."""
    table = {}
    for code in [*range(0x250), *range(0x370, 0x530), *range(0x1E00, 0x1F00), *range(0x2000, 0x2070), *range(0xFF01, 0xFF5F)]:
        plain = unicodedata.normalize("NFKD", chr(code)).casefold()
        plain = "".join(LOOKALIKES.get(c, c) for c in plain if not unicodedata.combining(c))
        table[code] = plain if plain.isalpha() else " "
    return table | {code: None for code in (0xAD, 0x200B, 0x200C, 0x200D, 0x2060)}  # invisible


_FOLD = _folding()


def fold(text: str | None) -> str:
    """Plain lower-case words with one space before, between and after them."""
    return f" {' '.join((text or '').translate(_FOLD).split())} "


def _beginnings(words: Iterable[str]) -> set[str]:
    out = set()
    for w in words:
        out.update(w[:k] for k in range(SHORTEST, min(len(w), LONGEST) + 1))
        out.add(w + " ")
    return out


@dataclass
class Lexicon:
    weights: dict[str, float]  # entries without the space before them
    slope: float = 0.0
    base: float = 0.0

    def density(self, texts: Iterable[str | None]) -> np.ndarray:
        """Weight of all matches for the number of words, longest entry first at each word."""
        if not self.weights:
            return np.array([0.0 for _ in texts])
        if not hasattr(self, "_automaton"):
            self._automaton = ahocorasick.Automaton()
            for entry, weight in self.weights.items():
                # Spaces are doubled, so a whole word leaves one to the next word.
                whole = " " if entry.endswith(" ") else ""
                self._automaton.add_word(" " + entry.strip().replace(" ", "  ") + whole, weight)
            self._automaton.make_automaton()
        out = []
        for text in texts:
            folded = fold(text).replace(" ", "  ")
            hits = sum(weight for _, weight in self._automaton.iter_long(folded))
            out.append(np.log1p(100 * hits / (folded.count(" ") / 2 + 10)))
        return np.array(out)

    def score(self, density: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.base + self.slope * density)))

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "_automaton"}


def _fit_line(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and base of a logistic curve, slightly drawn towards no slope."""
    features, w = np.stack([x, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-features @ w))
        curve = (features * (p * (1 - p))[:, None]).T @ features + np.diag([0.01, 0.01])
        w -= np.linalg.solve(curve, features.T @ (p - y) + 0.01 * w)
    return float(w[0]), float(w[1])


def learn_lexicon(docs: DataFrame, labels: DataFrame, exceptions: tuple[str, ...] = ()) -> Lexicon:
    """Learn from ``labels`` (``doc_id``, ``toxic``); ``exceptions`` are phrases that never count.

    The sample of labelled texts bounds the lexicon; every entry that passes the thresholds is kept.

    Rows with a null id or label are left out. Without toxic labels every text scores low.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(SAMPLE)
    rows = save(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=1 << 20):
                seen = (Counter(), Counter())
                for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist()):
                    seen[toxic > 0].update(_beginnings(set(fold(text).split())))
                entries = list(seen[0].keys() | seen[1].keys())
                columns = [entries, [seen[1][e] for e in entries], [seen[0][e] for e in entries]]
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), *map(pa.array, columns[1:])], ["entry", "toxic", "other"])

    n_toxic, n = rows.agg(F.count_if(F.col("toxic") > 0), F.count(F.lit(1))).first()
    counts = rows.mapInArrow(count, "entry string, toxic bigint, other bigint").groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    odds = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("other") + 0.5) / (n - n_toxic + 1))
    counts = save(counts.where(f"toxic + other >= {LEAST_TEXTS}").withColumn("odds", odds), "entries")
    is_toxic = (F.col("toxic") >= LEAST_TEXTS) & (F.col("odds") > LEAST_ODDS)
    entries = save(counts.where(is_toxic), "lexicon")
    # Longer forms of an entry that are common in other texts.
    longer = counts.where(~is_toxic).withColumn("start", F.explode(F.expr(f"transform(sequence({SHORTEST}, greatest(length(entry) - 1, {SHORTEST})), k -> left(entry, k))")))
    longer = longer.join(F.broadcast(entries.select(F.col("entry").alias("start"))), "start").where("entry != start")
    longer = longer.select("entry", "toxic", "other").distinct()
    weights = {r.entry: 0.0 for r in longer.collect()} | {r.entry: r.odds for r in entries.collect()}
    lexicon = Lexicon(weights | {fold(e)[1:]: 0.0 for e in exceptions})

    density = lambda part: [lexicon.density(part.column("text").to_pylist())]
    seen = add_columns(rows, density, "density double", ("text",)).toPandas()
    lexicon.slope, lexicon.base = _fit_line(seen["density"].to_numpy(float), (seen["toxic"] > 0).to_numpy(float))
    return lexicon


def score_toxicity(docs: DataFrame, lexicon: Lexicon, drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``score``, from 0 to 1; null and empty texts get that of a text without matches."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    compute = lambda part: [shared.value.score(shared.value.density(part.column("text").to_pylist()))]
    return add_columns(docs, compute, "score double", drop)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; ``held_out`` marks the rest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    lexicon = learn_lexicon(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out))
    scored = score_toxicity(docs, lexicon, ("text",))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
