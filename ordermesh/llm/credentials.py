"""Secrets in texts, told apart by who owns them across the corpus.

Fixed patterns find candidates: assignments to password-like names, access key
ids, long hexadecimal strings, and opaque tokens of mixed letters and digits.
A hash of every candidate's value is counted over the distinct repositories and
owners that hold it. A value copied by many owners is an example from some
manual; one that a single owner holds looks live. Only Spark's own functions
run, and the values themselves never leave the row they were found in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermesh.sources import sinks

NAMES = r"(?:password|passwd|secret|token|api_?key)"
#: Pattern of each kind; group 1 is the secret value. Runs are maximal, so a minimum length drops whole matches only.
PATTERNS = {
    "assign": rf"""(?i:{NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{16,})",
    "hex": r"([0-9a-f]{24,})",
    "opaque": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])([A-Za-z0-9+/_-]{20,}+)",
}
KINDS = tuple(PATTERNS)
BASE = KINDS[:3]
#: Characters of the shortest assigned value; a shorter one still takes up its match.
ASSIGNED = 6
_ANY = rf"(?i:{NAMES})|AKIA[A-Z0-9]{{16}}|[0-9a-f]{{24}}|{PATTERNS['opaque']}"


def _spans(text: Column, kind: str) -> Column:
    """The kind's matches in order: (start, rank of the kind, end, hash of the value), in code points."""
    rank, pattern = KINDS.index(kind), F.lit(PATTERNS[kind])
    parts = F.arrays_zip(F.split(text, PATTERNS[kind], -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"), F.regexp_extract_all(text, pattern, F.lit(1)).alias("value"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,value:bigint,fits:boolean>>")

    def add(seen: Column, x: Column) -> Column:
        start = seen["at"] + F.length(x["gap"])
        end = start + F.length(x["match"])
        fits = {"assign": F.length(x["value"]) >= ASSIGNED, "opaque": x["value"].rlike("[a-z]") & x["value"].rlike("[A-Z]")}.get(kind, F.lit(True))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.xxhash64(x["value"]).alias("value"), fits.alias("fits"))
        return F.struct(F.coalesce(end, start).alias("at"), F.when(x["match"].isNull(), seen["spans"]).otherwise(F.concat(seen["spans"], F.array(span))).alias("spans"))

    return F.filter(F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda seen: seen["spans"]), lambda s: s["fits"])


def _joined(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["rank"]], s["start"], s["end"])), ",")


def find(docs: DataFrame, repository: str = "doc_id", owner: str = "source", copied_by: int = 3) -> DataFrame:
    """One row per document: (doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_live, n_copied).

    The counts and the digest cover the spans of the first three kinds;
    ``spans`` adds opaque tokens that a single owner holds and that touch no
    other span. Both list ``kind:start:end`` by start, then kind. ``n_live``
    counts the listed spans whose value fewer than ``copied_by`` owners hold,
    ``n_copied`` the rest. A NULL owner or repository is one of its own. A NULL
    or empty text has no spans; repeated rows give repeated results, an empty
    table none; a NULL doc_id is carried through and other columns are ignored.
    """
    sinks.work_root(docs.sparkSession)
    text = F.col("text")
    base = F.array_sort(F.concat(*(_spans(text, k) for k in BASE)))
    free = lambda o: ~F.exists("base", lambda b: (b["start"] < o["end"]) & (o["start"] < b["end"]))
    some = docs.select("doc_id", F.col(repository).alias("repository"), F.col(owner).alias("owner"), F.when(text.rlike(_ANY), text).alias("text"))
    found = some.withColumn("base", F.when(text.isNotNull(), base)).withColumn("opaque", F.when(text.isNotNull(), F.filter(_spans(text, "opaque"), free)))
    found = found.select(F.monotonically_increasing_id().alias("row"), "doc_id", "repository", "owner", "base", "opaque").checkpoint()

    spans = found.where("base IS NOT NULL").select("row", "repository", "owner", F.explode(F.concat("base", "opaque")).alias("span")).withColumn("value", F.col("span.value"))
    holders = spans.select("value", "owner", "repository").distinct().groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    holders = holders.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    judged = spans.join(holders, "value").where((F.col("span.rank") < len(BASE)) | (F.col("owners") == 1))
    copied = F.col("owners") >= copied_by
    listed = judged.groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("spans"), F.count_if(~copied).alias("n_live"), F.count_if(copied).alias("n_copied"))

    count = lambda kind: F.coalesce(F.size(F.filter("base", lambda s: s["rank"] == KINDS.index(kind))), F.lit(0)).cast("bigint").alias(f"n_{kind}")
    return found.select("row", "doc_id", *(F.when(F.col("base").isNull(), 0).otherwise(count(k)).cast("bigint").alias(f"n_{k}") for k in BASE), F.sha2(F.coalesce(_joined(F.col("base")), F.lit("")), 256).alias("base_sha256")).join(
        listed, "row", "left"
    ).select("doc_id", *(f"n_{k}" for k in BASE), "base_sha256", F.coalesce(_joined(F.col("spans")), F.lit("")).alias("spans"), F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_copied", F.lit(0)).alias("n_copied"))
