"""Rules that tell running text from junk, compiled from a threshold table.

Each row of the table names a measure of a text and the range it has to lie in.
All measures and all rules become columns of one Spark projection: no user
function runs, nothing is shuffled, and a document is judged where it is read.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs of characters other than these.
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
#: Words of a window whose second occurrence counts as repetition.
WINDOW = 5

#: Frequent function words of English, German, Spanish and French.
STOP_WORDS = (
    "the of and to in a is that for it on as with was at by from or an be this are which but not have "
    "der die das und zu den von mit ist ein eine auf im nicht des dem sich als auch "
    "la de que el en los del las por con para una su un no lo y "
    "le les et du dans qui est une au ce pas pour"
).split()


class Rule(NamedTuple):
    """A text of ``from_words`` words or more fails if ``measure`` per ``per`` lies outside ``low`` to ``high``."""

    name: str
    measure: str
    per: str | None = None
    low: float | None = None
    high: float | None = None
    from_words: int = 0


#: Measures are the counts of :func:`measured`.
RULES = (
    Rule("too short", "n_words", low=10),
    Rule("repeated words", "n_repeat_words", "n_words", high=0.2),
    Rule("odd word length", "word_chars", "n_words", low=2, high=12),
    Rule("many symbols", "n_symbols", "n_words", high=0.1),
    Rule("few stop words", "n_stop_words", "n_words", low=0.05, from_words=50),
    Rule("repeated lines", "n_dup_lines", "n_lines", high=0.4),
    Rule("unfinished lines", "n_ended_lines", "n_lines", low=0.1, from_words=50),
)
#: The rules that every table of thresholds keeps.
BASE = RULES[:2]


def _let(value: Column, then) -> Column:
    """``then(value)`` with the value computed once, although functions inside use it for every element."""
    return F.transform(F.array(value), then)[0]


def _covered(windows: Column) -> Column:
    """Words inside windows that occur twice or more, of all windows as sorted (hash, place) pairs."""
    same = lambda x, other: F.coalesce(other["hash"] == x["hash"], F.lit(False))
    twice = _let(windows, lambda all_: F.filter(all_, lambda x, i: same(x, F.get(all_, i - 1)) | same(x, F.get(all_, i + 1))))
    places = F.sort_array(F.transform(twice, lambda x: x["place"]))
    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
    add = lambda seen, at: F.struct(at.alias("last"), (seen["n"] + F.least(F.lit(WINDOW), at - seen["last"])).alias("n"))
    return F.aggregate(places, start, add, lambda seen: seen["n"])


def _repeated(words: Column) -> Column:
    """How many words lie in windows that the text holds twice or more."""
    window = lambda all_, i: F.struct(F.xxhash64(*(F.get(all_, i + k) for k in range(WINDOW))).alias("hash"), i.alias("place"))
    windows = _let(words, lambda all_: F.transform(F.sequence(F.lit(0), F.size(all_) - WINDOW), lambda i: window(all_, i)))
    # Few texts repeat themselves; only those are sorted.
    count = _let(windows, lambda w: F.when(F.size(F.array_distinct(F.transform(w, lambda x: x["hash"]))) < F.size(w), _covered(F.sort_array(w))).otherwise(0))
    return F.when(F.size(words) > WINDOW, count).otherwise(0)


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id`` and the counts that rules can name, for every row of ``docs``."""
    whole = F.coalesce(F.col(text), F.lit(""))
    split = docs.select("doc_id", whole.alias("text"), F.array_remove(F.split(whole, SPACES), "").alias("words"), F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    plain = lambda w: F.lower(F.btrim(w, F.lit(".,;:!?\"()")))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOLS)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _repeated(F.col("words")),
        "n_stop_words": F.size(F.filter("words", lambda w: plain(w).isin(STOP_WORDS))),
        "n_lines": F.size("lines"),
        "n_ended_lines": F.size(F.filter("lines", lambda x: F.rtrim(x).rlike(r"""[.!?:"']\z"""))),
    }
    return split.select("doc_id", *(c.cast("bigint").alias(name) for name, c in counts.items()))


def _fails(rule: Rule) -> Column:
    """Whether a row of counts breaks the rule; compared in whole numbers, so that a bound itself passes."""
    per = F.col(rule.per) if rule.per else F.lit(1)

    def beyond(bound: float, sign: int) -> Column:
        exact = Fraction(str(bound))
        return sign * (F.col(rule.measure) * exact.denominator - per * exact.numerator) > 0

    outside = [beyond(b, sign) for b, sign in ((rule.low, -1), (rule.high, 1)) if b is not None]
    return reduce(Column.__or__, outside, F.lit(False)) & (F.col("n_words") >= rule.from_words)


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """(doc_id, counts of :func:`measured`, failed, base_failed, kept) for every row of ``docs``.

    ``failed`` lists the names of the rules that the text breaks. ``base_failed``
    says whether it breaks one of :data:`BASE`, which hold whatever ``rules``
    say; ``kept`` whether it breaks none of either. A NULL text counts as empty
    and so as too short. Repeated rows give repeated results, a NULL doc_id is
    carried through, an empty table gives none; other columns are ignored.
    """
    counts = measured(docs, text)
    base = reduce(Column.__or__, map(_fails, BASE))
    failed = F.array_compact(F.array(*(F.when(_fails(r), F.lit(r.name)) for r in dict.fromkeys((*BASE, *rules)))))
    return counts.select("*", failed.alias("failed"), base.alias("base_failed")).withColumn("kept", F.size("failed") == 0)
