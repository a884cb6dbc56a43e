"""Line de-duplication across a corpus, up to one changed, added or missing word.

The deletion neighbourhood of a line is the line with any one of its words left
out. Two lines that differ in one word share a member of it, and a line with a
word more than another has that other line in its own. So hashed neighbourhoods
are joined for equality instead of comparing lines with each other. Only lines
that share half their words in place with another line can have such a
partner, and only those are spread out. Short lines are compared for equality
only. Only Spark's own functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermesh.sources import sinks

#: Lines with fewer words only count as repeated when all words are equal: one changed word makes them another line.
LEAST_WORDS = 5
#: Documents with lines to look at again that are sent to every task; beyond it, texts are shuffled to them instead.
SENT_ROWS = 200_000
#: Bits of a word's hash; their sum over a line of millions of words fits 64.
_SUMMED_BITS = (1 << 40) - 1


_GAP = r"[\x20\t\r\x0B\f]"


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _words(line: Column) -> Column:
    return F.filter(F.split(line, f"{_GAP}+"), lambda w: w != "")


def _blank(line: Column) -> Column:
    return ~line.rlike(f"[^{_GAP[1:]}")


def _total(hashes: Column) -> Column:
    return F.aggregate(hashes, F.lit(0).cast("bigint"), lambda total, h: total + h)


def _shared(keyed: DataFrame, key: str) -> DataFrame:
    """The rows whose key another line has too; both sides read one exchange."""
    keyed = keyed.repartition(key)
    several = keyed.groupBy(key).agg(F.min("line").alias("low"), F.max("line").alias("high")).where("low <> high").select(key)
    return keyed.join(several, key, "left_semi")


def _near_lines(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """(line) of every distinct line with an earlier one within one word of it."""
    wanted = _shared(firsts.where("a IS NOT NULL").select("line", F.explode(F.array("a", "b", "c")).alias("half")), "half").select("line").distinct()
    wanted = wanted.join(firsts.select("line", "doc_id", "number"), "line").groupBy("doc_id").agg(F.collect_list(F.struct("line", "number")).alias("wanted")).checkpoint()
    if wanted.count() <= SENT_ROWS:
        wanted = F.broadcast(wanted)
    read = docs.select("doc_id", _lines(F.col("text")).alias("lines")).join(wanted, "doc_id")
    read = read.select("doc_id", F.explode(F.transform("wanted", lambda w: F.struct(w["line"].alias("line"), w["number"].alias("number"), F.get("lines", w["number"]).alias("text")))).alias("x"))
    # A repeated doc_id can have other texts.
    near = read.select("x.line", F.struct("doc_id", "x.number").alias("place"), "x.text").where(F.xxhash64(_words(F.col("text"))) == F.col("line")).dropDuplicates(["line"]).checkpoint()
    near = near.select("line", "place", _words(F.col("text")).alias("words"))

    # Taking a word's hash from the sum of all leaves the hash of the line without it.
    here = lambda word, at: F.xxhash64(word, at).bitwiseAND(F.lit(_SUMMED_BITS))
    without = near.select("line", "words", _total(F.transform("words", here)).alias("total"))
    without = without.select("line", F.explode(F.transform("words", lambda w, at: F.xxhash64(F.size("words"), at, F.col("total") - here(w, at)))).alias("key"))
    changed = _shared(without, "key").join(near.select("line", "place"), "line")
    first = changed.groupBy("key").agg(F.min(F.struct("place", "line")).alias("first"))
    changed = changed.join(first, "key").select("line", F.col("first.line").alias("other")).where("line <> other")

    # A missing word moves those after it, so these hashes leave out the places; the words themselves are compared below.
    anywhere = lambda word: F.xxhash64(word).bitwiseAND(F.lit(_SUMMED_BITS))
    bag = near.select("line", "words", _total(F.transform("words", anywhere)).alias("total"))
    longer = bag.select("line", F.explode(F.array_distinct(F.transform("words", lambda w: F.xxhash64(F.size("words") - 1, F.col("total") - anywhere(w))))).alias("key"))
    longer = longer.join(bag.select(F.col("line").alias("other"), F.xxhash64(F.size("words"), F.col("total")).alias("key")), "key").select("line", "other")

    pairs = changed.unionByName(longer).distinct().join(near, "line").join(near.select(*(F.col(c).alias(o) for c, o in (("line", "other"), ("place", "other_place"), ("words", "others")))), "other")
    differs = lambda a, b: F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False))
    shorter = F.least(F.size("words"), F.size("others"))
    same = lambda a, b: F.when(differs(a, b) == 0, shorter).otherwise(differs(a, b) - 1)
    matched = F.least(shorter, same(F.col("words"), F.col("others")) + same(F.reverse("words"), F.reverse("others")))
    pairs = pairs.where(F.greatest(F.size("words"), F.size("others")) - matched <= 1)
    return pairs.select(F.when(F.col("place") > F.col("other_place"), F.col("line")).otherwise(F.col("other")).alias("line")).distinct()


def deduplicate(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with every repeated line left out of ``text``, and ``n_lines_removed``.

    A line stays where it occurs first, by doc_id and place in the text. One of
    ``least_words`` words or more also goes if an earlier such line differs from
    it in at most one changed, added or missing word. White space within a line
    does not count. Lines without a word stay: they part paragraphs. A text whose lines all go becomes empty; a NULL
    text stays NULL, and rows with a NULL doc_id keep their whole text. Rows that
    share a doc_id and a text are treated alike. All other columns are kept.
    """
    sinks.work_root(docs.sparkSession)
    lines = docs.where("doc_id IS NOT NULL").select("doc_id", F.posexplode(_lines(F.col("text"))).alias("number", "text"))
    lines = lines.where(~_blank(F.col("text"))).select("doc_id", "number", _words(F.col("text")).alias("words")).withColumn("n", F.size("words"))
    # A word's edit leaves the first or the last half of a line as it is; lines of neighbouring lengths need one more cut.
    half = lambda kind, words, size: F.when(F.col("n") >= least_words, F.xxhash64(F.lit(kind), size, words))
    first = lambda size: half(0, F.slice("words", F.lit(1), size), size)
    last = lambda size: half(1, F.slice("words", F.col("n") - size + 1, size), size)
    low, high = F.floor(F.col("n") / 2).cast("int"), F.ceil(F.col("n") / 2).cast("int")
    keyed = lines.select("doc_id", "number", F.xxhash64("words").alias("line"), first(low).alias("a"), last(high).alias("b"), F.when(low == high, first(low - 1)).otherwise(last(low)).alias("c"))
    firsts = keyed.groupBy("line").agg(F.min(F.struct("doc_id", "number")).alias("first"), *(F.min(c).alias(c) for c in "abc"))
    firsts = firsts.select("line", "first.*", "a", "b", "c").checkpoint()
    kept = firsts.join(_near_lines(docs, firsts), "line", "left_anti").groupBy("doc_id").agg(F.collect_list("number").alias("_kept"))

    split = docs.select(*(_lines(F.col(c)).alias("text") if c == "text" else F.col(c) for c in docs.columns))  # once, below the join
    joined = split.join(kept.withColumnRenamed("doc_id", "_doc"), F.col("doc_id") == F.col("_doc"), "left")
    every = F.transform("text", lambda line, i: F.when(_blank(line), i))
    stay = F.array_sort(F.array_union(F.array_compact(every), F.coalesce("_kept", F.array().cast("array<int>"))))
    rest = F.array_join(F.when(F.col("doc_id").isNull(), F.col("text")).otherwise(F.transform(stay, lambda i: F.get("text", i))), "\n")
    removed = F.when(F.col("doc_id").isNull() | F.col("text").isNull(), 0).otherwise(F.size("text") - F.size(stay)).alias("n_lines_removed")
    return joined.select(*(rest.alias(c) if c == "text" else F.col(c) for c in docs.columns), removed)
