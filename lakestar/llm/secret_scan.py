"""Secrets in text, judged by how many owners share them.

Candidates are credentials assigned to a name, cloud access keys, long hexadecimal
strings, and other long tokens that mix letters and digits. Their hashes are counted over
the whole corpus by distinct repositories and owners: a value that many owners hold is a
copied example, one that few hold looks like a live credential. Everything is native
DataFrame work, and values leave the scan only as hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.llm.tables import join_counted, save, text_key

# Kinds in the order in which spans at the same place are listed:
# name, pattern, group holding the value, and the value's least length.
KINDS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    ("owned", r"[A-Za-z0-9+/_=-]{20,}", 0, 20),
)
BASE = 3
# A value that this many owners hold is a copied example.
EXAMPLE_OWNERS = 5
MASK = "<secret>"


def _matches(kind: int) -> Column:
    """Matches of a kind in column ``t`` with code-point positions, as an array of structs.

    The text between matches gives the positions, as Spark returns only matched strings.
    """
    _, pattern, group, least = KINDS[kind]
    p = "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"
    found = F.expr(
        f"""filter(
          aggregate(
            transform(arrays_zip(split(t, {p}, -1), regexp_extract_all(t, {p}, 0), regexp_extract_all(t, {p}, {group})),
              z -> struct(z.`0` as gap, z.`1` as m, z.`2` as v)),
            named_struct('at', 0, 'l', cast(array() as array<struct<start:int,kind:int,end:int,value:int,hash:bigint>>)),
            (s, x) -> named_struct(
              'at', s.at + length(x.gap) + coalesce(length(x.m), 0),
              'l', if(x.m is null or length(x.v) < {least}, s.l, array_append(s.l, named_struct(
                'start', s.at + length(x.gap), 'kind', {kind}, 'end', s.at + length(x.gap) + length(x.m),
                'value', s.at + length(x.gap) + length(x.m) - length(x.v),
                'hash', if({kind} < {BASE} or x.v rlike '[0-9]' and x.v rlike '[A-Za-z]', xxhash64(x.v), null))))),
            s -> s.l),
          x -> x.hash is not null)"""
    )
    return F.when(F.col("t").rlike(pattern), found).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int,value:int,hash:bigint>>"))


def scan(docs: DataFrame) -> DataFrame:
    """Candidate secrets of every document, with how many repositories and owners hold them.

    ``docs`` has ``doc_id``, ``text`` and ``source``, where a source ``owner/repository``
    names both and any other source is its own owner. Returns one row per document:
    ``doc_id``, ``text_key`` and ``found``, a list of (``start``, ``kind``, ``end``, ``value``, ``hash``,
    ``live``) by start and kind. Positions count code points, ``end`` is exclusive, ``value`` is
    where the secret itself starts, ``kind`` indexes ``KINDS``. Tokens of the last kind are
    listed only where no other kind matches and only if they are live. Null texts are
    empty, a null source counts as an owner, and repeated rows are repeated.
    """
    text = F.coalesce("text", F.lit(""))
    source = F.coalesce("source", F.lit(""))
    rows = docs.select("doc_id", text_key().alias("text_key"), source.alias("source"), text.alias("t"))
    rows = rows.select("doc_id", "text_key", "source", *[_matches(k).alias(f"k{k}") for k in range(len(KINDS))])
    base = F.concat("k0", "k1", "k2")
    other = F.expr("filter(k3, x -> not exists(concat(k0, k1, k2), b -> b.start < x.end and x.start < b.end))")
    rows = save(rows.select("doc_id", "text_key", "source", F.array_sort(F.concat(base, other)).alias("spans")), "secrets")

    each = rows.select("doc_id", "text_key", "source", F.inline("spans"))
    owner = F.substring_index("source", "/", 1).alias("owner")
    held = each.groupBy("hash", "source", owner).agg(F.count(F.lit(1)).alias("n"))
    use = held.groupBy("hash", "owner").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("repositories"))
    use = use.groupBy("hash").agg(
        F.sum("n").alias("n"), F.sum("repositories").alias("repositories"), F.count(F.lit(1)).alias("owners")
    )
    judged = join_counted(each, save(use, "owners"), ["hash"], "n")
    live = (F.col("owners") < EXAMPLE_OWNERS).alias("live")
    judged = judged.select("doc_id", "text_key", F.struct("start", "kind", "end", "value", "hash", live, "owners", "repositories").alias("x"))
    judged = judged.where((F.col("x.kind") < BASE) | F.col("x.live"))
    lists = judged.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set("x")).alias("found")).toDF("_id", "_key", "found")
    none = F.array().cast(lists.schema["found"].dataType)
    same = rows["doc_id"].eqNullSafe(lists["_id"]) & (rows["text_key"] == lists["_key"])
    return rows.join(lists, same, "left").select("doc_id", "text_key", F.coalesce("found", none).alias("found"))


def mask_live_secrets(docs: DataFrame) -> DataFrame:
    """Documents with the value of every live-looking secret replaced by ``<secret>``; copied examples stay."""
    found = scan(docs).select("doc_id", "text_key", F.expr("filter(found, x -> x.live)").alias("_live"))
    found = found.where(F.size("_live") > 0).dropDuplicates(["doc_id", "text_key"]).toDF("_id", "_key", "_live")
    keyed = docs.withColumn("_text_key", text_key())
    same = keyed["doc_id"].eqNullSafe(found["_id"]) & (keyed["_text_key"] == found["_key"])
    masked = F.expr(
        f"""aggregate(array_sort(transform(_live, x -> struct(x.value as a, x.end as b))),
          named_struct('at', 0, 'out', cast(array() as array<string>)),
          (s, x) -> if(x.b <= s.at, s, named_struct('at', x.b, 'out',
            if(x.a < s.at, s.out, concat(s.out, array(substring(text, s.at + 1, x.a - s.at), '{MASK}'))))),
          s -> concat(array_join(s.out, ''), substring(text, s.at + 1)))"""
    )
    text = F.when(F.col("_live").isNull(), F.col("text")).otherwise(masked)
    return keyed.join(found, same, "left").withColumn("text", text).select(*docs.columns)


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, where they are, and how many look live."""
    rows = scan(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    names = ", ".join(f"'{k[0]}'" for k in KINDS)
    listed = "array_join(transform({}, x -> concat_ws(':', array({})[x.kind], x.start, x.end)), ',')"
    count = lambda k: F.expr(f"cast(size(filter(found, x -> x.kind = {k})) as bigint)").alias(f"n_{KINDS[k][0]}")
    return rows.select(
        "doc_id",
        *[count(k) for k in range(BASE)],
        F.sha2(F.expr(listed.format(f"filter(found, x -> x.kind < {BASE})", names)), 256).alias("base_sha256"),
        F.expr(listed.format("found", names)).alias("spans"),
        F.expr("cast(size(filter(found, x -> x.live)) as bigint)").alias("n_live"),
    )
