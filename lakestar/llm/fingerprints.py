"""SimHash fingerprints of 128 bits, and a search for all of them within a Hamming radius.

Every term of a text votes on every bit of the fingerprint, for or against it as the
term's own hash says, with the square of the term's length as weight: long terms are
rare, short ones are in every text. Similar texts so get fingerprints that differ in few
bits. The search cuts fingerprints into seven blocks. Two fingerprints within 20 bits differ
in at most two bits of some block, as three in each would make 21. So every block is looked
up as it is and with each one or two of its bits flipped, which finds all of them.

Everything is native DataFrame work.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.llm.tables import row_id, save, text_key
from lakestar.operators.keys import global_rank

BITS = 128
# Near copies seldom differ in more bits than this, unrelated texts seldom in fewer than 30.
RADIUS = 20
BLOCKS = 7
# Terms longer than this weigh no more; two 31-bit vote counts then share a number for
# texts of up to 20 million terms.
LONGEST = 10
_HALVES = (1 << 32) + 1


def fingerprint(texts: DataFrame, keys: list[str]) -> DataFrame:
    """Fingerprint column ``text`` of each row; returns ``keys`` with ``high`` and ``low``.

    ``keys`` identify a row. Terms are runs of anything but white space. Equal texts have
    equal fingerprints, and a text without terms has 0.
    """
    terms = texts.select(*keys, F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("term"))
    size = F.least(F.length("term"), F.lit(LONGEST)).cast("bigint")
    terms = terms.select(
        *keys, (size * size).alias("w"), F.xxhash64("term").alias("high"), F.xxhash64("term", F.lit(1)).alias("low")
    )
    # One sum counts the votes for bit i and, in its upper half, for bit i + 32.
    votes = [
        F.sum(F.shiftrightunsigned(half, i).bitwiseAND(F.lit(_HALVES)) * F.col("w")).alias(f"{half}{i}")
        for half in ("high", "low")
        for i in range(32)
    ]
    counted = terms.groupBy(*keys).agg(F.sum("w").alias("all"), *votes)

    def bits(half: str) -> Column:
        out = []
        for i in range(32):
            sums = F.col(f"{half}{i}")
            for at, count in ((i, sums.bitwiseAND(F.lit((1 << 32) - 1))), (i + 32, F.shiftrightunsigned(sums, 32))):
                out.append(F.when(count * 2 > F.col("all"), F.shiftleft(F.lit(1).cast("bigint"), at)).otherwise(0))
        return reduce(Column.bitwiseOR, out)

    return counted.select(*keys, bits("high").alias("high"), bits("low").alias("low"))


def distance(a: str, b: str) -> Column:
    """Bits in which two fingerprints differ, given the prefixes of their columns."""
    one = lambda half: F.bit_count(F.col(a + half).bitwiseXOR(F.col(b + half)))
    return one("high") + one("low")


def _blocks(high: Column, low: Column) -> list[tuple[int, Column]]:
    """Width and value of the fingerprint's blocks, which are nearly equally wide."""
    edges = [round(i * BITS / BLOCKS) for i in range(BLOCKS + 1)]
    out = []
    for lo, hi in zip(edges, edges[1:]):
        parts = []
        for half, base in ((low, 0), (high, 64)):
            a, b = max(lo, base) - base, min(hi, base + 64) - base
            if a < b:
                bits = F.shiftrightunsigned(half, a).bitwiseAND(F.lit((1 << (b - a)) - 1).cast("bigint"))
                parts.append(F.shiftleft(bits, a + base - lo))
        out.append((hi - lo, reduce(Column.bitwiseOR, parts)))
    return out


def _flips(width: int, most: int) -> Column:
    """Every choice of at most ``most`` bits of a block, as an array of masks."""
    masks = [sum(1 << bit for bit in some) for n in range(most + 1) for some in combinations(range(width), n)]
    return F.expr(f"array({', '.join(f'{m}L' for m in masks)})")


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs of a query and a fingerprint that differ in at most ``radius`` bits.

    Both sides have distinct (``high``, ``low``) rows. Returns ``q_high``, ``q_low``, the
    columns of ``prints`` and ``bits``, once per pair; a query that is in ``prints`` finds itself.
    """
    # Bits that may differ in each block; with one more in every block they add up to radius + 1.
    # A block with -1 is not needed.
    most = [(radius + 1 + i) // BLOCKS - 1 for i in range(BLOCKS)]
    used = lambda high, low: [(i, n, *block) for i, (n, block) in enumerate(zip(most, _blocks(high, low))) if n >= 0]
    own = used(F.col("high"), F.col("low"))
    index = prints.select("*", F.inline(F.array(*[F.struct(F.lit(i).alias("block"), value.alias("value")) for i, _, _, value in own])))
    asked = queries.select(
        F.col("high").alias("q_high"),
        F.col("low").alias("q_low"),
        F.inline(F.array(*[F.struct(F.lit(i).alias("block"), value.alias("value"), _flips(width, n).alias("flips")) for i, n, width, value in own])),
    )
    asked = asked.withColumn("flip", F.explode("flips")).select(
        "q_high", "q_low", F.col("block").alias("q_block"), F.col("value").bitwiseXOR(F.col("flip")).alias("q_value")
    )
    # A pair can meet in several blocks; the first one counts.
    differ = used(F.col("q_high").bitwiseXOR(F.col("high")), F.col("q_low").bitwiseXOR(F.col("low")))
    first = F.coalesce(*[F.when(F.bit_count(value) <= n, F.lit(i)) for i, n, _, value in differ])
    same = (F.col("q_block") == F.col("block")) & (F.col("q_value") == F.col("value"))
    found = asked.join(index.hint("merge"), same & (distance("q_", "") <= radius) & (first == F.col("block")))
    return found.select("q_high", "q_low", *prints.columns, distance("q_", "").alias("bits"))


def _hex() -> Column:
    return F.lower(F.concat(*[F.lpad(F.hex(half), 16, "0") for half in ("high", "low")]))


def text_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint next to those of its edited text and of the next document.

    The edited text ends with the beginning of the next document in place of its last
    quarter, so its fingerprint should be much closer than the next document's. For ids
    divisible by 20, ``n_near`` counts the documents within the search radius, itself included.

    Null texts are empty. Rows equal in id and text share one place in the order of
    documents; null ids come last.

    Tables with a row per document are joined by sorting. Their files can be far smaller
    than their rows, so Spark would take them for small and collect them to send them round.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", row_id().alias("id"), text_key().alias("key"), text)
    places = docs.select("id", "key", F.length("text").alias("n_chars")).groupBy("id", "key").agg(
        F.first("n_chars").alias("n_chars"), F.count(F.lit(1)).alias("rows")
    )
    order = save(global_rank(places, ["id", "key"], "place"), "order")
    last = order.count()
    following = F.when(F.col("place") == last, F.lit(1)).otherwise(F.col("place") + 1)
    after = order.select(F.col("place").alias("after"), F.col("id").alias("next_id"), F.col("key").alias("next_key"))
    order = save(order.withColumn("after", following).join(after.hint("merge"), "after"), "order")

    wanted = order.select(F.col("next_id").alias("id"), F.col("next_key").alias("key"), F.col("id").alias("for_id"), F.col("key").alias("for_key"), F.floor(F.col("n_chars") / 4).alias("n"))
    texts = docs.select("id", "key", "text")
    heads = texts.join(wanted.hint("merge"), ["id", "key"]).select(
        F.col("for_id").alias("id"), F.col("for_key").alias("key"), "n", F.substring("text", F.lit(1), F.col("n").cast("int")).alias("head")
    )
    kept = F.substring("text", F.lit(1), (F.length("text") - F.col("n")).cast("int"))
    pairs = texts.join(heads.hint("merge"), ["id", "key"]).select("id", "key", "text", F.concat(kept, "head").alias("edited"))
    versions = F.inline(F.array(F.struct(F.lit(0).alias("v"), F.col("text")), F.struct(F.lit(1).alias("v"), F.col("edited").alias("text"))))
    digests = F.when(F.col("v") == 1, F.sha2("text", 256)).alias("sha")
    # Rows repeated as a whole would vote more than once; all votes scale alike, so bits stay.
    both = pairs.select("id", "key", versions).select("id", "key", "v", digests, "text")
    prints = save(fingerprint(both, ["id", "key", "v", "sha"]), "prints")

    own = prints.where("v = 0").select("id", "key", "high", "low")
    edited = prints.where("v = 1").select("id", "key", "sha", F.col("high").alias("e_high"), F.col("low").alias("e_low"), _hex().alias("edited_fingerprint"))
    nexts = own.toDF("next_id", "next_key", "n_high", "n_low")
    joined = order.join(own.hint("merge"), ["id", "key"]).join(edited.hint("merge"), ["id", "key"])
    joined = joined.join(nexts.hint("merge"), ["next_id", "next_key"])

    classes = save(joined.groupBy("high", "low").agg(F.sum("rows").alias("n"), F.max(F.col("id") % 20 == 0).alias("asked")), "fingerprints")
    found = within_radius(classes.where("asked"), classes.select("high", "low", "n"))
    near = found.groupBy(F.col("q_high").alias("high"), F.col("q_low").alias("low")).agg(F.sum("n").alias("n_near"))
    joined = joined.join(near.hint("merge"), ["high", "low"], "left")
    likeness = lambda other: 1 - distance("", other) / F.lit(float(BITS))
    out = joined.select(
        F.when(F.col("id") != (1 << 63) - 1, F.col("id")).alias("doc_id"),
        F.col("n_chars").cast("bigint").alias("n_chars"),
        F.col("sha").alias("edited_sha256"),
        _hex().alias("fingerprint"),
        "edited_fingerprint",
        likeness("e_").alias("near_edited"),
        likeness("n_").alias("near_next"),
        F.when(F.col("id") % 20 == 0, F.col("n_near")).alias("n_near"),
        "rows",
    )
    return out.withColumn("_", F.explode(F.sequence(F.lit(1).cast("bigint"), "rows"))).drop("_", "rows")
