"""Near-duplicate groups by MinHash with tensored banding.

Each document's set of five-word shingles gets a few *marks*, each made of two minhash
values. A table key combines two marks, so 16 marks (32 minhash values) serve 120
tables, where separate tables would need 480 values. Two sets of similarity 0.75 share
a mark with probability 0.56 and a table with probability 0.99996.

Documents with equal sets form one class from the start; only classes are compared.
Within a table's bucket each class is first compared with one centre, the class whose marks
are the most common, which joins dense groups of near copies without listing their pairs.
What is still apart in some bucket afterwards is compared in blocks of a few hundred sets,
which gives links but never lists the pairs. Every link is confirmed on full sets.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.llm.tables import NO_ID, add_columns, flag_possible, join_counted, row_id, save, text_key
from lakestar.llm.wordhash import PLAIN_LOWER, mix, spans, words
from lakestar.operators.components import connected_components

SHINGLE = 5
MARKS = 16
# Links need 100 * |intersection| >= PERCENT * |union|.
PERCENT = 75
# Shingles in a block of sets that are compared with each other, about.
BLOCK = 200_000

_SCALE = mix(np.arange(1, 2 * MARKS + 1, dtype=np.uint64)) | np.uint64(1)


def _shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, sorted per text, and where each text's begin."""
    text = words(column, PLAIN_LOWER)
    count = text.count()
    size = np.repeat(np.minimum(count, SHINGLE), count)
    left = np.repeat(text.first[1:], count) - np.arange(len(text.hashes))
    start = np.flatnonzero(left >= size)
    hashes = spans(text.hashes, start, size[start])
    bound = np.searchsorted(start, text.first)
    sets = [np.unique(hashes[a:b]) for a, b in zip(bound[:-1], bound[1:])]
    return (np.concatenate(sets) if sets else hashes), np.cumsum([0, *map(len, sets)])


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _lists(values: np.ndarray, bound: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bound.astype(np.int32)), pa.array(_signed(values)))


def _signature(part: pa.RecordBatch) -> list:
    sets, bound = _shingle_sets(part.column("text"))
    size = np.diff(bound)
    full = np.flatnonzero(size)
    n = part.num_rows
    digest, marks = np.zeros((2, n), np.uint64), np.zeros((n, MARKS), np.uint64)
    if len(full):
        at = bound[full]
        digest[0, full] = np.add.reduceat(mix(sets), at)
        digest[1, full] = np.add.reduceat(mix(sets ^ np.uint64(0x5851F42D4C957F2D)), at)
        least = [np.minimum.reduceat(sets * a, at) for a in _SCALE]
        for i in range(MARKS):
            marks[full, i] = mix(least[2 * i] + mix(least[2 * i + 1]))
    each = np.arange(n + 1) * MARKS
    return [size, _signed(digest[0]), _signed(digest[1]), _lists(marks.ravel(), each)]


def _candidates(classes: DataFrame) -> DataFrame:
    """(``key``, ``node``, ``common``) for every table bucket that holds several classes.

    ``common`` says how many classes share the marks of ``node``.

    A bucket needs two shared marks, so marks that only one class has are dropped before
    any pair of marks is formed.
    """
    marks = classes.select("node", F.posexplode("marks").alias("i", "mark"))
    shared = save(marks.groupBy("i", "mark").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "marks")
    own = join_counted(marks, shared, ["i", "mark"], "n").groupBy("node")
    own = own.agg(F.sort_array(F.collect_list(F.struct("i", "mark"))).alias("m"), F.sum("n").alias("common"))
    own = own.where(F.size("m") > 1)
    keys = "flatten(transform(m, (a, i) -> transform(slice(m, i + 2, size(m)), b -> xxhash64(a, b))))"
    tables = save(own.select("node", "common", F.explode(F.expr(keys)).alias("key")), "tables")
    several = save(tables.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "buckets")
    return save(join_counted(tables, several, ["key"], "n").select("key", "node", "common"), "members")


def _confirm(sets: DataFrame) -> DataFrame:
    """Links (``src``, ``dst``) between sets and the centres they are paired with.

    A set is compared with the one of its ``src``, if it has any. It travels once, next to
    one copy of the ``src`` set per task. Rows stream through in order, so a task holds one
    ``src`` set at a time, and a ``src`` with very many partners is spread over all tasks.
    """
    tasks = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    task = F.pmod(F.xxhash64("node"), F.lit(tasks)).alias("task")
    paired = sets.where("src is not null")
    centres = sets.where("centre").select(F.col("node").alias("src"), "shingles")
    rows = (
        paired.select("src", task, F.lit(1).alias("turn"), F.col("node").alias("dst"), "shingles")
        .unionByName(
            paired.select("src", task)
            .distinct()
            .join(centres, "src")
            .select("src", "task", F.lit(0).alias("turn"), F.col("src").alias("dst"), "shingles")
        )
        .repartition("src", "task")
        .sortWithinPartitions("src", "task", "turn")
    )

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        base = np.zeros(0, np.uint64)
        for batch in batches:
            turn, sets_ = batch.column("turn").to_numpy(), batch.column("shingles")
            flat = sets_.flatten().to_numpy().view(np.uint64)  # the order they are sorted in
            bound = np.concatenate([[0], np.cumsum(sets_.value_lengths().to_numpy())])
            linked = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                own_ = flat[bound[i] : bound[i + 1]]
                if turn[i] == 0:
                    base = own_.copy()
                    continue
                small, large = (own_, base) if len(own_) < len(base) else (base, own_)
                if 100 * len(small) < PERCENT * len(large):
                    continue
                at = np.minimum(np.searchsorted(large, small), len(large) - 1)
                both = int((large[at] == small).sum())
                linked[i] = 100 * both >= PERCENT * (len(small) + len(large) - both)
            yield batch.select(["src", "dst"]).filter(pa.array(linked))

    return rows.mapInArrow(compare, rows.select("src", "dst").schema)


def _centre_pairs(members: DataFrame) -> DataFrame:
    """Pair every class with the most common of its buckets' centres."""
    centre = F.max(F.struct("common", "node")).alias("c")
    centres = members.groupBy("key").agg(centre, F.count(F.lit(1)).alias("n"))
    others = join_counted(members, save(centres, "centres"), ["key"], "n").where("node != c.node")
    return others.groupBy(F.col("node").alias("dst")).agg(F.max("c").alias("best")).select(F.col("best.node").alias("src"), "dst")


def _remaining_links(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between classes that share a bucket and are still apart.

    Groups that meet in a bucket form a family. Its largest group stands still, and every
    class outside it looks for partners in the whole family: both sides are dealt into
    blocks, and each pair of blocks is one small piece of work.
    """
    groups = members.groupBy("key", "label").agg(F.count(F.lit(1)).alias("n"))
    main = groups.groupBy("key").agg(F.max(F.struct("n", "label")).alias("main"), F.count(F.lit(1)).alias("groups"))
    meeting = groups.join(main.where("groups > 1"), "key").select(F.col("label").alias("src"), F.col("main.label").alias("dst"))
    meeting = save(meeting.distinct(), "meeting")
    families = connected_components(meeting.select(F.explode(F.array("src", "dst")).alias("node")), meeting)
    families = families.toDF("label", "family")

    size = F.size("shingles").cast("bigint")
    inside = save(members.select("node", "label").distinct().join(families, "label").join(sets.select("node", size.alias("size")), "node"), "families")
    largest = inside.groupBy("family", "label").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
    largest = largest.groupBy("family").agg(F.max_by(F.struct("label", "size"), F.struct("n", "label")).alias("main"), F.sum("size").alias("size"), F.sum("n").alias("n"))
    blocks = lambda shingles: F.ceil(shingles / BLOCK).cast("int")
    largest = largest.select("family", "n", F.col("main.label").alias("main"), blocks(F.col("size")).alias("all"), blocks(F.col("size") - F.col("main.size")).alias("out"))
    dealt = join_counted(inside, save(largest, "largest"), ["family"], "n").withColumn("h", F.xxhash64("node"))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    place = lambda n: F.pmod("h", n).cast("int")
    asking = dealt.where("label != main").select("node", "label", "family", F.lit(0).alias("turn"), place("out").alias("a"), each("all").alias("b"))
    asked = dealt.where("out > 0").select("node", "label", "family", F.lit(1).alias("turn"), each("out").alias("a"), place("all").alias("b"))
    rows = asking.unionByName(asked).join(sets, "node").withColumn("label", F.xxhash64("label"))
    rows = rows.repartition("family", "a", "b").sortWithinPartitions("family", "a", "b", "turn")
    rows = rows.select("node", "label", "turn", "shingles")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        asking, index, last = [], None, 1
        for batch in batches:
            turn, label, nodes = (batch.column(c).to_pylist() for c in ("turn", "label", "node"))
            flat = batch.column("shingles").flatten().to_numpy().view(np.uint64)
            bound = np.concatenate([[0], np.cumsum(batch.column("shingles").value_lengths().to_numpy())])
            found = []
            for i in range(batch.num_rows):
                own = flat[bound[i] : bound[i + 1]]
                if turn[i] == 0:
                    if last == 1:  # the next pair of blocks begins
                        asking, index = [], None
                    asking.append((nodes[i], label[i], own.copy()))
                elif asking:
                    if index is None:
                        sizes = np.array([len(a[2]) for a in asking])
                        keys = np.concatenate([a[2] for a in asking])
                        order = np.argsort(keys)
                        labels = np.array([a[1] for a in asking])
                        index = keys[order], np.repeat(np.arange(len(asking)), sizes)[order]
                    lo, hi = np.searchsorted(index[0], own, "left"), np.searchsorted(index[0], own, "right")
                    many = hi - lo
                    at = np.repeat(lo - np.cumsum(many) + many, many) + np.arange(many.sum())
                    both = np.bincount(index[1][at], minlength=len(asking))
                    close = (100 * both >= PERCENT * (sizes + len(own) - both)) & (labels != label[i])
                    found += [(asking[k][0], nodes[i]) for k in np.flatnonzero(close)]
                last = turn[i]
            kind = batch.schema.field("node").type
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], kind) for k in (0, 1)], ["src", "dst"])

    node = rows.schema["node"].dataType.simpleString()
    return rows.mapInArrow(compare, f"src {node}, dst {node}")


def near_duplicates(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group documents whose shingle sets are linked, directly or through others.

    Returns ``rows`` (``doc_id``, ``text_key``, ``n_shingles``, ``d1``, ``d2``), one per
    document, and ``classes``, one per distinct shingle set: ``d1``, ``d2``, its number of
    documents ``n``, its first document ``at``, and ``node`` and ``root``, which are equal
    for the first class of each group; ``root.id`` is the smallest ``doc_id`` of the group.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text of fewer
    than five words is one shingle. Null and empty texts have no shingles: they are in
    ``rows`` with ``n_shingles`` 0 and in no class. Null ids count after all others.
    """
    docs = docs.select("doc_id", "text", text_key().alias("text_key"))
    signed = add_columns(docs, _signature, "n_shingles bigint, d1 bigint, d2 bigint, marks array<bigint>", ("text",))
    rows = save(signed, "signatures")
    first = F.min(F.struct(row_id().alias("id"), "text_key"))
    classes = (
        rows.where("n_shingles > 0")
        .groupBy("d1", "d2")
        .agg(first.alias("at"), F.count(F.lit(1)).alias("n"), F.first("marks").alias("marks"))
        .withColumn("node", F.struct(F.col("at.id").alias("id"), F.col("d1").alias("d")))
    )
    classes = save(classes, "classes")
    members = _candidates(classes)
    pairs = save(_centre_pairs(members), "pairs")
    centres = pairs.select(F.col("src").alias("node"), F.lit(True).alias("centre")).distinct()
    near = members.select("node").distinct().join(classes, "node").select("node", "at.*")
    near = near.join(pairs.withColumnRenamed("dst", "node"), "node", "left").join(centres, "node", "left")
    near = save(near, "near")

    texts = flag_possible(docs.withColumn("id", row_id()), near, ["id", "text_key"]).where("possible")
    texts = texts.join(near, ["id", "text_key"])
    as_sets = lambda part: [_lists(*_shingle_sets(part.column("text")))]
    sets = save(add_columns(texts.select("node", "src", "centre", "text"), as_sets, "shingles array<bigint>", ("text",)), "sets")

    links = save(_confirm(sets), "links")
    groups = save(connected_components(near, links), "groups")
    links = links.unionByName(save(_remaining_links(members.join(groups, "node"), sets), "links"))
    labels = connected_components(near, links)
    roots = labels.withColumnRenamed("label", "root")
    classes = classes.drop("marks").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    return rows.drop("marks"), save(classes, "roots")


def deduplicate(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id; columns stay.

    Texts without words are kept, once per id.
    """
    rows, classes = near_duplicates(docs)
    firsts = classes.where("node = root").select("at.id", "at.text_key")
    rows = rows.withColumn("id", row_id())
    empty = rows.where("n_shingles = 0").select("id", "text_key")
    copied = classes.where("n > 1 or node != root").select("d1", "d2", "n")
    copies = join_counted(rows.where("n_shingles > 0"), copied, ["d1", "d2"], "n").select("id", "text_key")
    tagged = docs.select(
        F.struct(*docs.columns).alias("row"), row_id().alias("id"), text_key().alias("text_key")
    )
    # Documents without any copy stay where they are; only the others are looked up.
    tagged = flag_possible(tagged, copies.unionByName(empty), ["id", "text_key"])
    kept = tagged.where("possible").join(firsts.unionByName(empty).distinct(), ["id", "text_key"])
    kept = kept.dropDuplicates(["id", "text_key"])
    return kept.select("row.*").unionByName(tagged.where("not possible").select("row.*"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the smallest id of its near-duplicate group."""
    rows, classes = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    grouped = join_counted(rows, classes.select("d1", "d2", "n", "root"), ["d1", "d2"], "n")
    alone = rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    component = F.when(F.col("root.id") != NO_ID, F.col("root.id")).alias("component_id")
    out = grouped.where("n_shingles > 0").select("doc_id", "n_shingles", component).unionByName(alone)
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
