"""Token alignment against whole texts encoded by the tokenizers' own libraries, over made-up texts."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ordermesh.llm import alignment, perfect


def expected(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_LEVEL))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECES))
    letters = alignment.byte_letters()
    out = []
    for text in texts:
        ours = a.encode(f" {text}", add_special_tokens=False) if text else None
        theirs = b.encode(text) if text else []
        spell_a = [bytes(letters[c] for c in t) for t in ours.tokens] if text else []
        pieces = b.id_to_piece(theirs)
        spell_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(theirs, pieces, strict=True)]
        if not text or b"".join(spell_a) != f" {text}".encode() or b"".join(spell_b) != f" {text}".encode():
            out.append([])
            continue
        groups, i, j, at_a, at_b = [([], [])], 0, 0, 0, 0
        while i < len(spell_a) or j < len(spell_b):
            if at_a <= at_b and i < len(spell_a):
                groups[-1][0].append(ours.ids[i])
                at_a, i = at_a + len(spell_a[i]), i + 1
            else:
                groups[-1][1].append(theirs[j])
                at_b, j = at_b + len(spell_b[j]), j + 1
            if at_a == at_b:
                groups.append(([], []))
        out.append(groups[:-1])
    links = [Counter((x, y) for g in groups for x in g[0] for y in g[1]) for groups in out]
    docs = Counter(pair for found in links for pair in found)
    most = defaultdict(int)
    for (x, _), n in docs.items():
        most[x] = max(most[x], n)
    join = lambda ids: ",".join(map(str, ids))
    return [
        (
            sum(len(g[0]) for g in groups),
            sum(len(g[1]) for g in groups),
            len(groups),
            sum(found.values()),
            ";".join(f"{join(g[0])}|{join(g[1])}" for g in groups),
            sum(n for pair, n in found.items() if docs[pair] == most[pair[0]]),
            sum(n * docs[pair] for pair, n in found.items()),
        )
        for groups, found in zip(out, links, strict=True)
    ]


@pytest.mark.parametrize("held", [alignment.HELD_PAIRS, 0])
def test_alignment_equals_whole_texts(spark, held):
    rng = random.Random(held)
    parts = ["the", "Alignment", "don't", "x" * 40, "été", "漢字かな", "🙂🙃", "<|endoftext|>", "</s>", "<0x41>", "  ", "\n\n", "\t", " ", "1234567", "\x00", "\x1c", "a b", "…", "é", "Ünge", "\r\n", "​"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", " ", "", "."]) for _ in range(rng.choice([1, 4, 15, 60]))) for _ in range(120)]
    texts += [None, "", " ", "   ", "a literal ▁ here", "▁", "same text", "same text", "漢字" * 3_000, " leading", "trailing ", "word " * 20_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id bigint, text string, groups string").repartition(4)
    found = {r["doc_id"]: tuple(r)[1:] for r in alignment.align(docs, held_pairs=held).collect()}
    for i, row in enumerate(expected(texts)):
        assert found[i] == row, repr(texts[i])[:200]


def test_no_documents(spark):
    assert alignment.align(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
    assert alignment.align(spark.createDataFrame([(None, None), (None, "")], "doc_id bigint, text string")).count() == 2


def test_perfect_hash_gives_every_key_its_own_place(spark, monkeypatch):
    monkeypatch.setattr(perfect, "SHARD_KEYS", 5_000)
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 31, 20_000))
    hashed = perfect.build(spark.createDataFrame([(int(k),) for k in keys], "pair bigint"), len(keys))
    assert sorted(hashed.places(keys)) == list(range(len(keys)))
    assert set(hashed.places(np.setdiff1d(np.arange(5_000), keys))) == {-1}
