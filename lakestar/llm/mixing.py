"""Mixing sources to target weights by balanced (cube-method) sampling.

Every document of a source is taken the same number of whole times, and once more with
the inclusion probability that is left over. Which documents get the extra copy is drawn
by the cube method: probabilities of three documents at a time move along the direction
that changes neither the expected number of words nor the number of documents, until one
of them is 0 or 1. Rows stream through that flight in blocks of a source, so no source
has to fit into a task; what each block leaves open flies again per source.

The landing problem that remains holds a few open documents and, kept back from the
start, two documents of every size class. It picks those that close the gap in words.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.llm.tables import save
from lakestar.operators.keys import global_rank

# Weights of the sources in the order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
# No document and no source is taken more often than this.
MOST = 3
# Documents that fly together.
BLOCK = 5_000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size`` in words.

    Targets share the size of all sources by weight. One above ``most`` times its source's
    size stops there, and the excess goes to the others by weight until none is above.
    Sources are weighed in code-point order, a null source last.
    """
    ranked = global_rank(sources, [F.col("source").asc_nulls_last()], "_rank")
    every = F.array(*[F.lit(float(w)) for w in weights])
    ranked = ranked.withColumn("_w", F.get(every, F.pmod(F.col("_rank") - 1, F.lit(len(weights))).cast("int")))
    ranked = save(ranked.withColumn("_cap", F.col("source_size") * float(most)), "sources")
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, -1
    while True:  # ends when no further source reaches its cap
        full = F.col("_w") * level > F.col("_cap") if capped >= 0 else F.lit(False)
        held, weight, now = ranked.agg(
            F.sum(F.when(full, F.col("_cap")).otherwise(0.0)), F.sum(F.when(~full, F.col("_w"))), F.count_if(full)
        ).first()
        if now == capped or not weight:
            break
        level, capped = (total - held) / weight, now
    return ranked.withColumn("target", F.least("_cap", F.col("_w") * level)).drop("_rank", "_w", "_cap")


class _Flight:
    """Probabilities of up to three open documents on their way to 0 or 1."""

    def __init__(self):
        self.open: list[list] = []  # row number, size, probability
        self.seed = 0x2545F4914F6CDD1D

    def _draw(self, key: int) -> float:
        self.seed = (self.seed * 6364136223846793005 + (key | 1)) & ((1 << 64) - 1)
        return (self.seed >> 11) / (1 << 53)

    def add(self, row: int, size: int, p: float, key: int) -> list[tuple[int, float]]:
        """Let a document join; returns (row, 0 or 1) of those that are decided now."""
        self.open.append([row, size, p])
        if len(self.open) < 3:
            return []
        (_, a, _), (_, b, _), (_, c, _) = self.open
        way = (c - b, a - c, b - a) if a != b or b != c else (1, -1, 0)
        ahead = min(((1 - x[2]) / u if u > 0 else -x[2] / u) for x, u in zip(self.open, way) if u)
        back = min((x[2] / u if u > 0 else (x[2] - 1) / u) for x, u in zip(self.open, way) if u)
        step = ahead if self._draw(key) * (ahead + back) < back else -back
        done = []
        for x, u in zip(self.open, way):
            x[2] += step * u
            if x[2] < 1e-9 or x[2] > 1 - 1e-9:
                done.append((x[0], float(round(x[2]))))
        self.open = [x for x in self.open if 1e-9 <= x[2] <= 1 - 1e-9]
        return done


def _fly(units: DataFrame) -> DataFrame:
    """Decide all but two documents of each (``source``, ``block``); ``p`` becomes 0 or 1."""
    rows = units.repartition("source", "block").sortWithinPartitions("source", "block", F.desc("size"), "draw", "row_key")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        flight, group, waiting = _Flight(), None, []
        for batch in batches:
            table = batch.to_pandas()
            # Documents that were open at the end of the last batch come first again.
            table = pd.concat([*waiting, table], ignore_index=True) if waiting else table
            for i, x in enumerate(flight.open):
                x[0] = i
            held, p = len(flight.open), table["p"].to_numpy(copy=True)
            source, block = table["source"].tolist(), table["block"].tolist()
            size, draw = table["size"].tolist(), table["draw"].tolist()
            for i in range(held, len(table)):
                if (source[i], block[i]) != group:
                    for row, _, left in flight.open:
                        p[row] = left
                    flight, group = _Flight(), (source[i], block[i])
                for row, value in flight.add(i, size[i], p[i], draw[i]):
                    p[row] = value
            table["p"] = p
            still = [x[0] for x in flight.open]
            for row, _, left in flight.open:
                table.loc[row, "p"] = left
            waiting = [table.iloc[still]] if still else []
            yield pa.RecordBatch.from_pandas(table.drop(index=still), schema=batch.schema, preserve_index=False)
        if waiting:
            yield pa.RecordBatch.from_pandas(waiting[0], schema=batch.schema, preserve_index=False)

    return rows.mapInArrow(run, rows.schema)


def _land(group: pd.DataFrame) -> pd.DataFrame:
    """Take, from the largest down, every open document that still fits into the gap."""
    group = group.sort_values(["size", "draw", "row_key"], ascending=[False, True, True])
    gap, p = float(group["gap"].iloc[0]), np.zeros(len(group))
    for i, size in enumerate(group["size"]):
        if 0 < size <= gap + (size / 2 if i == len(group) - 1 else 0):
            p[i], gap = 1.0, gap - size
    return group.drop(columns="gap").assign(p=p)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """How often to take each document so that sources reach their target words.

    Returns one row per document: ``doc_id``, ``row_key`` (a hash of the whole row), ``size``
    in words, ``source``, ``source_size``, ``target`` (both of its source) and ``copies``, 0
    to ``most``. Draws depend on the rows alone, so reruns agree. Null and empty texts have
    size 0 and are taken only as whole copies of their source; a null source is a source.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")
    rows = docs.select("doc_id", F.xxhash64(*docs.columns).alias("row_key"), "source", size)
    rows = save(rows.withColumn("draw", F.xxhash64("row_key", F.lit(1))), "sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    targets = save(source_targets(sources, weights, most), "targets")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("whole", F.floor(ratio + 1e-12)).withColumn("p", F.greatest(ratio - F.col("whole"), F.lit(0.0)))
    by_source = rows["source"].eqNullSafe(targets["source"])
    units = rows.join(targets, by_source).drop(targets["source"])
    units = units.withColumn("block", F.pmod("draw", F.ceil(F.col("n") / BLOCK))).drop("n")
    fixed = (F.col("p") <= 1e-9) | (F.col("size") == 0)

    # Two documents of each size class wait for the landing.
    classes = rows.where("size > 0").groupBy("source", F.floor(F.log2("size")).alias("c"))
    kept_back = classes.agg(F.array(F.min("draw"), F.max("draw")).alias("d")).select("source", F.explode("d").alias("draw"))
    kept_back = kept_back.distinct().withColumnsRenamed({"source": "_source", "draw": "_draw"}).withColumn("back", F.lit(True))
    same = units["source"].eqNullSafe(kept_back["_source"]) & (units["draw"] == kept_back["_draw"])
    units = units.join(kept_back, same, "left").drop("_source", "_draw").withColumn("back", F.coalesce("back", F.lit(False)))
    units = save(units.withColumn("p", F.when(fixed, F.lit(0.0)).otherwise(F.col("p"))), "units")

    flying = F.col("p").between(1e-9, 1 - 1e-9) & ~F.col("back")
    first = save(_fly(units.where(flying)), "flight")
    again = save(_fly(first.where(flying).withColumn("block", F.lit(0).cast("bigint"))), "flight")
    decided = units.where("p = 0").unionByName(first.where(~flying)).unionByName(again.where(~flying))
    open_ = again.where(flying).unionByName(units.where("back and p > 0"))

    taken = decided.groupBy("source").agg(F.sum(F.col("p") * F.col("size")).alias("taken"))
    taken = taken.withColumnRenamed("source", "_source")
    gap = F.col("target") - F.col("whole") * F.col("source_size") - F.coalesce("taken", F.lit(0.0))
    open_ = open_.join(taken, open_["source"].eqNullSafe(taken["_source"]), "left").withColumn("gap", gap)
    landed = open_.drop("_source", "taken").groupBy("source").applyInPandas(_land, units.schema)
    copies = (F.col("whole") + F.col("p")).cast("int").alias("copies")
    return decided.unionByName(landed).select("doc_id", "row_key", "size", "source", "source_size", "target", copies)


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """The documents of the mix with ``copies``, how often each is taken.

    Rows equal in every column come once, with their copies added up.
    """
    taken = mix_sources(docs, weights, most).groupBy("row_key").agg(F.sum("copies").alias("_copies")).where("_copies > 0")
    keyed = docs.withColumn("_row_key", F.xxhash64(*docs.columns))
    out = keyed.join(taken, keyed["_row_key"] == taken["row_key"]).dropDuplicates(["_row_key"])
    return out.select(*[docs[c] for c in docs.columns if c.lower() != "copies"], F.col("_copies").alias("copies"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the number of its words in the mix."""
    mix = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mix.select("doc_id", "size", "source_size", "target", taken, "source", "copies")
