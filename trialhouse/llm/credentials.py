"""Secrets in texts: single matches, and credentials whose parts lie apart.

Strong patterns are reported wherever they match. An unlabelled key or an endpoint
says little alone, so it is reported only together with its other parts: a key if
an access identifier lies in its scope, an endpoint if such a key does. Everything
is built-in column functions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds in the order of the report, each with a pattern that matches whole values only.
STRONG = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{12,}", "hex": r"[0-9a-f]{32,}"}
WEAK = {
    "key": r"(?<![\w+/-])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{40}(?![\w+/=-])",
    "endpoint": r"""https?://[^\s"'<>]+""",
}
KINDS = [*STRONG, *WEAK]
#: Characters between two parts of one credential, at most.
SCOPE = 400


def match_spans(text: Column, kind: str, pattern: str) -> Column:
    """The pattern's matches in the text as structs (start, rank of the kind, end), in characters.

    Texts between the matches and the matches themselves give the positions by
    their running length, summed within stretches of 64 matches so that the work
    stays in proportion to their number.
    """
    run = 64
    matches, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    pairs = F.transform(F.arrays_zip(F.slice(between, 1, F.size(between) - 1).alias("a"), matches.alias("b")), lambda p: F.struct(F.length(p["a"]).alias("gap"), F.length(p["b"]).alias("size")))

    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), lambda at, p: at + p["gap"] + p["size"])

    def spans(found: Column) -> Column:
        stretches = F.transform(F.sequence(F.lit(0), F.floor((F.size(found) - 1) / run).cast("int")), lambda k: F.slice(found, k * run + 1, run))
        begins = F.aggregate(stretches, F.array(F.lit(0)), lambda out, part: F.concat(out, F.array(F.element_at(out, -1) + total(part))))
        return F.flatten(F.transform(stretches, lambda part, k: F.transform(part, lambda p, i: F.struct(
            (begins[k] + total(F.slice(part, 1, i)) + p["gap"]).alias("start"),
            F.lit(KINDS.index(kind)).alias("rank"),
            (begins[k] + total(F.slice(part, 1, i + 1))).alias("end"),
        ))))

    kept = F.element_at(F.transform(F.array(pairs), spans), 1)
    if kind == "assign":
        values = F.regexp_extract_all(text, F.lit(pattern), F.lit(2))
        kept = F.filter(kept, lambda _, i: F.length(values[i]) >= 8)
    return F.when(text.rlike(pattern), kept).otherwise(F.array().cast("array<struct<start:int,rank:int,end:int>>"))


def linked_parts(docs: DataFrame) -> DataFrame:
    """Weak candidates whose other parts lie in their scope: (doc_id, digest, linked spans).

    Parts meet by an equality join on the document and a stretch of text that one lies
    in and the other lies in or next to, then by their distance.
    """
    text = F.col("text")
    parts = (
        docs.where(text.contains("AKIA"))
        .select("doc_id", "digest", F.explode(F.concat(*[match_spans(text, kind, (STRONG | WEAK)[kind]) for kind in ("access", *WEAK)])).alias("part"))
        .select("doc_id", "digest", "part.*")
        .distinct()
    )

    def near(found: DataFrame, others: DataFrame) -> DataFrame:
        stretches = lambda beside: F.explode(F.sequence(F.floor(F.col("start") / SCOPE) - beside, F.floor(F.col("end") / SCOPE) + beside))
        a = found.withColumn("stretch", stretches(0)).alias("a")
        b = others.withColumn("stretch", stretches(1)).alias("b")
        meet = F.expr(f"a.doc_id <=> b.doc_id and a.digest = b.digest and a.stretch = b.stretch and a.start - b.end <= {SCOPE} and b.start - a.end <= {SCOPE}")
        return a.join(b, meet, "left_semi").drop("stretch")

    of = lambda kind: parts.where(F.col("rank") == KINDS.index(kind))
    keys = near(of("key"), of("access"))
    linked = keys.unionByName(near(of("endpoint"), keys))
    return linked.groupBy("doc_id", "digest").agg(F.collect_set(F.struct("start", "rank", "end")).alias("linked"))


def find_credentials(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text) its strong matches and linked parts.

    ``strong`` and ``linked`` hold structs (start, rank in ``KINDS``, end) by start, in
    characters, end exclusive. A null text is read as an empty one, without matches.
    Repeated rows are reported each; other columns are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.xxhash64("text"))
    strong = texts.select("doc_id", "digest", F.array_sort(F.concat(*[match_spans(F.col("text"), kind, p) for kind, p in STRONG.items()])).alias("strong"))
    linked = linked_parts(texts).withColumnRenamed("doc_id", "of").withColumnRenamed("digest", "of_digest")
    both = strong.join(linked, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("of_digest")), "left")
    return both.select("doc_id", "strong", F.array_sort(F.coalesce("linked", F.array().cast("array<struct<start:int,rank:int,end:int>>"))).alias("linked"))


def credential_report(docs: DataFrame) -> DataFrame:
    """Counts per strong kind, a digest of the strong spans and all spans as text."""
    names = F.array(*map(F.lit, KINDS))
    shown = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["rank"]], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("strong", lambda s: s["rank"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return find_credentials(docs).select(
        "doc_id", *map(count, STRONG), F.sha2(shown(F.col("strong")), 256).alias("base_sha256"), shown(F.array_sort(F.concat("strong", "linked"))).alias("spans")
    )
