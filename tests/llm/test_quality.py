"""Quality rules against plain counting, over texts made up for these tests."""

import random
import re
from collections import Counter

from ordermesh.llm import quality

WORD = re.compile("[^\x20\x09-\x0d]+")


def counted(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
    repeated = {k + i for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for i in range(5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_plain_counting(spark):
    rng = random.Random(5)
    parts = ["a", "b", "is", "the", "#x", "é|", "漢字", "<p>", " ", "\n", "\t", "\x0b", " ", "same line here\n"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", " ", "\n", ""]) for _ in range(rng.choice([0, 3, 12, 40, 200]))) for _ in range(150)]
    texts += [None, "", "  ", "one two three four five", "a a a a a a", "the end of it " * 5_000, "\n\n\x85\n"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(None, "x", "clash")], "doc_id bigint, text string, kept string")
    found = {r["doc_id"]: r for r in quality.judge(docs).collect()}
    assert len(found) == len(texts) + 1
    for i, text in enumerate(texts):
        r = found[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == counted(text)
        assert r["base_failed"] == (r["n_words"] < 10 or 100 * r["n_repeat_words"] > 20 * r["n_words"])
        assert r["kept"] == (not r["failed"]) and not (r["kept"] and r["base_failed"])


def test_thresholds_are_a_parameter(spark):
    docs = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(20))), (2, "short text"), (3, " ".join("x" * (i + 1) for i in range(20)))], "doc_id bigint, text string")
    rules = (quality.Rule("long words", "word_chars", "n_words", high=2.6),)
    assert {r["doc_id"]: r["failed"] for r in quality.judge(docs, rules).collect()} == {1: [], 2: ["too short", "long words"], 3: ["long words"]}
    assert quality.judge(docs.limit(0)).count() == 0


def test_judgement_is_one_projection(spark):
    plan = quality.judge(spark.range(3).selectExpr("id AS doc_id", "'a b' AS text"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "Arrow" not in plan
