"""Signatures and sketches of shingle sets, and groups that one task cannot hold."""

import numpy as np
import pytest

from ordermesh.llm import similar
from ordermesh.llm.texts import Ragged


def ragged(sets):
    return Ragged(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))


def made_up_set(rng, size):
    return np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))


def barely_similar(rng, own, percent):
    """A random set whose similarity to ``own`` is ``percent`` or a little more."""
    kept = own[rng.permutation(len(own))[rng.integers(0, len(own) * (100 - percent) // 100 + 1) :]]
    most = len(kept) * 100 // percent - len(own)
    return np.unique(np.concatenate([kept, made_up_set(rng, int(rng.choice([most, rng.integers(0, most + 1)])))]))


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_signature_and_pass_the_sketches(percent):
    rng = np.random.default_rng(percent)
    for _ in range(600):
        a = made_up_set(rng, int(np.exp(rng.uniform(0, 8))) + 1)
        b = barely_similar(rng, a, percent)
        shared = len(np.intersect1d(a, b))
        assert 100 * shared >= percent * (len(a) + len(b) - shared)
        pair = ragged([a, b])
        signed, drawn = similar.signatures(pair, percent), similar.sketches(pair)
        assert np.array_equal(a, b) or np.intersect1d(signed[0], signed[1]).size
        rows = similar.folded([drawn[0].tobytes(), drawn[1].tobytes()])
        assert similar.sketched_families(rows, np.diff(pair.offsets), percent).tolist() == [0, 0]


@pytest.mark.parametrize("size", [300, 2_000, 8_000, 30_000])
def test_unrelated_sets_of_like_size_stay_apart(size):
    rng = np.random.default_rng(size)
    sets = ragged([made_up_set(rng, int(size * rng.uniform(0.85, 1))) for _ in range(20)])
    signed = similar.signatures(sets, 80)
    assert len(np.unique(signed.values)) == len(signed.values)
    drawn = similar.sketches(sets)
    rows = similar.folded([drawn[i].tobytes() for i in range(len(drawn))])
    assert similar.sketched_families(rows, np.diff(sets.offsets), 80).tolist() == list(range(20))


def test_groups_larger_than_a_task_are_cut(spark, monkeypatch):
    """60 variants of one text, each similar to its neighbours, in slices of about ten."""
    monkeypatch.setattr(similar, "GROUP_SKETCHES", 10)
    monkeypatch.setattr(similar, "FAMILY_SHINGLES", 1_000)
    words = [f"w{i}" for i in range(400)]
    rows = [(k, " ".join(words[k * 4 : k * 4 + 100])) for k in range(60)] + [(100 + k, " ".join(f"v{k}x{i}" for i in range(100))) for k in range(20)]
    got = {r["doc_id"]: r["component_id"] for r in similar.join(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {k: 0 for k in range(60)} | {100 + k: 100 + k for k in range(20)}


def test_rows_link_by_text_whatever_their_ids(spark):
    """Ids that come again with another text, and a row without an id between two others."""
    text = lambda name, first: " ".join(f"{name}{i}" for i in range(first, first + 100))
    rows = [(5, text("a", 0)), (5, text("b", 0)), (3, text("b", 4)), (9, text("a", 4)), (3, text("c", 0)), (7, text("d", 0)), (None, text("d", 8)), (8, text("d", 16)), (None, text("e", 0))]
    got = [(r["doc_id"], r["n_shingles"], r["component_id"]) for r in similar.join(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()]
    want = [(5, 5), (5, 3), (3, 3), (9, 5), (3, 3), (7, 7), (None, 7), (8, 7), (None, None)]
    assert sorted(got, key=str) == sorted(((i, 96, c) for i, c in want), key=str)
