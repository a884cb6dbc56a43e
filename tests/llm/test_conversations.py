"""Repair of conversations against trying all edits, over turns made up for these tests."""

import hashlib
import random

import pytest

from ordermesh.llm import conversations

SPACES = " \t\n\x0b\f\r"
TURN = "conv_id bigint, turn bigint, role string, text string, report string"
#: Role that may follow each state: nothing yet, or the last role's initial.
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def in_order(rows):
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))


def with_insertions(best):
    for _ in range(4):
        for state, (cost, edits) in list(best.items()):
            to = FOLLOWS[state]
            best[to] = min(best.get(to, (1 << 30, "")), (cost + 3, edits + "I"))
    return best


def cheapest(rows):
    """The report on one conversation, from the best whole text of edits for every state."""
    best, seen, counts = {"": (0, "")}, set(), {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        end = text.strip(SPACES)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        new = {}
        for state, (cost, edits) in with_insertions(best).items():
            ways = [(state, cost + 4, "D")]
            if fault not in ("blank", "duplicate"):
                cost += 3 * (fault == "truncated")
                ways.append((FOLLOWS[state], cost + 3, "R"))
                if role[:1] == FOLLOWS[state] or (role[:1] == "s" and state == ""):
                    ways.append((role[:1], cost, "K"))
            for to, total, edit in ways:
                new[to] = min(new.get(to, (1 << 30, "")), (total, edits + edit))
        best = new
    best = with_insertions(best)
    cost, audit = min(best[s] for s in ("", "a") if s in best)
    kept, state, turns = [], "", iter(rows)
    for edit in audit:
        _, role, text = (None, "", "") if edit == "I" else next(turns)
        if edit != "D":
            state = role[:1] if edit == "K" else FOLLOWS[state]
            kept.append((role if edit == "K" else NAMES[state], text))
    days = {t for t, _, _ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:], strict=False)]
    gaps = max(days) - min(days) + 1 - len(days) if days else 0
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
    return (gaps, *counts.values(), sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, digest), kept


def made_up(seed):
    rng = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Well?", "and then", "So. ", " \n", "", None, "Ünd ▁."]
    turn = lambda: (rng.choice([None, rng.randrange(12)]) if rng.random() < 0.2 else rng.randrange(40), rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"{rng.random()}.")
    rows = {c: [turn() for _ in range(rng.choice([0, 1, 2, 5, 9, 30]))] for c in [None, *range(25)]}
    rows[3] = [(5, "user", "Again.")] * 40  # copies of one turn only
    rows[4] = [(k, ("user", "assistant")[k % 2], f"{k}.") for k in range(60)]
    return rows


@pytest.mark.parametrize("longest", [3, 4096])
def test_repairs_equal_trying_all_edits(spark, longest):
    rows = made_up(longest)
    turns = spark.createDataFrame([(c, *t, "clash") for c, ts in rows.items() for t in ts], TURN).repartition(5)
    found = conversations.repair(turns, spark.createDataFrame([(c,) for c in rows], "conv_id bigint"), longest).collect()
    reports = {r["conv_id"]: tuple(r["report"]) for r in found if r["report"]}
    assert len(reports) == sum(r["report"] is not None for r in found) == len(rows)
    for conv, own in rows.items():
        report, kept = cheapest(in_order(own))
        assert reports[conv] == report
        parts = sorted((r for r in found if r["conv_id"] == conv), key=lambda r: r["part"])
        assert [tuple(t) for p in parts for t in p["turns"]] == kept


def test_no_turns_give_no_rows(spark):
    assert conversations.repair(spark.createDataFrame([], TURN)).count() == 0


def test_rules_cover_frequent_neighbours(spark):
    rules = conversations.make_rules(spark.createDataFrame([("uaua" * 8,), ("suaua",), ("x",)], "symbols string"))
    assert len(rules.compress("ua" * 16)) <= 2
    assert conversations.make_rules(spark.createDataFrame([("u",)], "symbols string")).rules == ()
