"""Corpus operators against brute-force versions, over small rows made up for these tests."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

import corpus_pipeline
from ordermesh.llm import counts, credentials, graphs, languages, leaks, lines, pages, personal, pieces, similar, vectors
from ordermesh.llm.tagger import Tagger

ODD = [(None, "a b c d e f g"), (901, None), (902, ""), (903, " \n\t "), (904, "xy z " * 15_000), (905, "é ▁  漢字 \u0000 end")]
DOCS = "doc_id bigint, text string, lang string, source string, row string, value string"


def made_up_docs(spark, seed=1, n=60):
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeilnorst") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    base = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 120))) for _ in range(n // 3)]
    rows = [(i, t) for i, t in enumerate(base)]
    for i in range(len(base), n):
        own = rng.choice(base).split(" ")
        for _ in range(rng.randint(0, 3)):
            own[rng.randrange(len(own))] = rng.choice(words)
        rows.append((i, " ".join(own)))
    rows += ODD
    return spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 4}", "clash", None) for i, t in rows], DOCS)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_equal_comparing_all(spark, size, percent):
    docs = made_up_docs(spark)
    got = by_id(similar.join(docs, size, percent))
    sets = {}
    for r in docs.where("doc_id IS NOT NULL").collect():
        w = [x for x in re.split("[\x20\x09-\x0d]+", r["text"] or "") if x]
        sets[r["doc_id"]] = {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    label[a] = min(label[a], label[b])
    assert {i: got[i]["component_id"] for i in sets} == label
    assert {i: got[i]["n_shingles"] for i in sets} == {i: len(s) for i, s in sets.items()}


@pytest.mark.parametrize("from_files", [True, False])
def test_one_row_of_each_group_of_copies_stays(spark, tmp_path, from_files):
    text = lambda k: " ".join(f"w{k}x{i}" for i in range(60))
    rows = [(4, text(1)), (4, text(1)), (3, text(1) + " more"), (None, text(1)), (None, text(2)), (None, text(2)), (7, text(3)), (7, text(4)), (8, text(4))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    if from_files:
        docs.write.parquet(str(tmp_path / "docs"))
        docs = spark.read.parquet(str(tmp_path / "docs"))
    kept = corpus_pipeline.drop_similar_documents(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[2], rows[4], rows[6], rows[7]], key=str)


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (5, 5)], "a bigint, b bigint")
    assert {r["id"]: r["component"] for r in graphs.components(links).collect()} == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_vectors_equal_comparing_all(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(30, 16))
    rows = [(i, (base[i % 30] + (i >= 30) * rng.normal(scale=0.05, size=16)).tolist()) for i in range(90)]
    odd = [(200, None), (201, [0.0] * 16), (202, [float("nan")] * 16), (203, rows[3][1]), (204, [1.0, None])]
    got = {r["vec_id"]: r for r in vectors.link(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")).collect()}
    good = rows + [odd[3]]
    unit = np.array([v for _, v in good])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    assert [got[i]["n_links"] for i, _ in good] == ((unit @ unit.T >= 0.95).sum(1) - 1).tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in (200, 201, 202, 204))


def test_lines_keep_the_earliest(spark):
    rows = [(1, "one two three four five six\nshort"), (2, "one two three four FIVE six\nshort\nnew words are in this line"), (3, "one two three four five six seven"), (4, "six five four three two one"), (5, None), (None, "one two three four five six")]
    got = by_id(lines.deduplicate(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert [got[i]["text"] for i in (1, 2, 3, 4, 5, None)] == [rows[0][1], "new words are in this line", "", rows[3][1], None, rows[5][1]]


def test_short_lines_go_when_repeated_word_for_word(spark):
    rows = [(1, "All rights reserved.\n\nIntro"), (2, "Some rights reserved.\n \n\tAll  rights reserved.\n\nIntro"), (3, "Intro two\nIntro\nIntro two")]
    got = by_id(lines.deduplicate(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert [(got[i]["text"], got[i]["n_lines_removed"]) for i in (1, 2, 3)] == [(rows[0][1], 0), ("Some rights reserved.\n \n", 2), ("Intro two", 2)]


def test_secrets_by_owner(spark):
    live, example = "Zx81" + "kQ7" * 7, "Ab12" + "cD3" * 7  # made-up values
    rows = [(1, f"see {live} here", "s1"), *((i, f"see {example} here; password = hunter22", f"s{i}") for i in range(2, 7)), (9, None, None)]
    got = by_id(credentials.find(spark.createDataFrame(rows, "doc_id bigint, text string, source string")))
    assert got[1]["spans"] == f"opaque:4:{4 + len(live)}" and got[1]["n_live"] == 1
    assert got[2]["n_assign"] == 1 and "opaque" not in got[2]["spans"] and got[2]["n_copied"] == 1
    assert got[9]["spans"] == ""


def test_tagger_gradient_and_held_out_accuracy():
    small = Tagger(9, hidden=3, embedded=3)
    small.weights = {k: v.astype(np.float64) for k, v in small.weights.items()}
    x, y = (a[:, :16] for a in personal.windows_of(personal.labelled_examples(5, 3)))
    _, grads = small.loss(x, y)
    for name, g in grads.items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        values = []
        for step in (0.01, -0.02):
            small.weights[name][at] += step
            values.append(small.loss(x, y)[0])
        small.weights[name][at] += 0.01
        assert abs((values[0] - values[1]) / 0.02 - g[at]) < 0.01 * max(1, abs(g[at]))
    held_out = personal.labelled_examples(500, 99)
    found = personal.tagged_spans([t for t, _ in held_out], personal.trained_tagger())
    right = sum(len(set(a) & set(b)) for a, (_, b) in zip(found, held_out, strict=True))
    assert right > 0.95 * sum(map(len, found)) and right > 0.95 * sum(len(s) for _, s in held_out)


def test_item_in_a_long_document(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    item = " ".join(word() for _ in range(30))
    rows = [(1, " ".join(word() for _ in range(9000)) + " " + item.upper() + " " + word()), (2, " ".join(word() for _ in range(500))), *ODD]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id bigint, text string")
    assert [tuple(r) for r in leaks.find(docs, items).collect()] == [(1, 7, 1.0)]
    assert leaks.remove(docs, items).count() == len(rows) - 1


def test_every_short_item_is_found():
    rng = random.Random(8)
    text = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    items = [text(5 + i % 5) for i in range(1000)]
    docs = [f"{text(40 + i % 16)} {item} {text(40)}" for i, item in enumerate(items)]
    found = leaks.matches(pa.array(docs), leaks.sketch_items(list(range(1000)), items), 0.8)
    assert found == [(i, i, 1.0) for i in range(1000)]
    alone = leaks.matches(pa.array(docs), leaks.sketch_items([0], items[:1]), 0.8)
    assert alone == [(0, 0, 1.0)]


def test_language_of_held_out_texts(spark):
    rng = random.Random(5)
    text = lambda parts: " ".join("".join(rng.choice(parts) for _ in range(3)) for _ in range(30))
    rows = [(i, text(["ba", "de", "ki"] if i % 2 else ["zu", "xo", "wy"]), "aa" if i % 2 else "bb") for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    got = by_id(languages.predict(spark.createDataFrame([*rows[40:], (900, None, None), (901, "12 !", None)], docs.schema), languages.fit(docs.where("doc_id < 40"))))
    assert all(got[i]["lang_pred"] == lang for i, _, lang in rows[40:])
    assert got[900]["lang_pred"] == got[901]["lang_pred"] == "und"


def test_texts_in_unknown_languages_go(spark):
    rng = random.Random(6)
    text = lambda parts, n=30: " ".join("".join(rng.choice(parts) for _ in range(3)) for _ in range(n))
    known = {"aa": ["ba", "de", "ki"], "bb": ["zu", "xo", "wy"]}
    rows = [(i, text(known[lang]), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    rows += [(100, text(known["bb"]), None), (101, "Ann", None), (102, text(["фы", "ва", "про"]), None), (103, text(["gu", "lo", "mi"]), None), (104, text(["漢字", "仮名"], 4), "aa"), (105, None, "aa"), (106, "12 !", "aa")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    got = by_id(languages.keep_identified(docs, languages.fit(docs.where("doc_id < 80"))))
    assert sorted(got) == [*range(80), 100, 101] and got[100]["lang"] == "bb"


def test_article_of_a_page():
    page = "<html><head><title>t</title></head><body><nav><a>Menu</a></nav><div class='side-bar sidebar'>x</div><article><h1>A &amp; B</h1><p>First,<br>line.<p>Second <b>one</b>.</article><div class=comments><p>Nice!</p></div><script>'</p>'</script></body>"
    assert pages.main_text(page) == "A & B\n\nFirst, line.\n\nSecond one."
    assert pages.main_text(None) == pages.main_text("") == ""


@pytest.mark.parametrize("paragraphs", [1, 3, 30])
@pytest.mark.parametrize("outer", ["article", "main", "div id=story"])
def test_article_keeps_its_short_parts(outer, paragraphs):
    body = ["A long paragraph, with commas, of the body that goes on; and on, until it ends here."] * paragraphs
    parts = ["A title", "The lead says it in one sentence.", *body, "A last section, with a single paragraph, stands on its own; it is short, but it counts."]
    page = "<body><div id=page>Skip to content<div class=menu>Home</div><ul><li>News<li>Sport</ul>"
    page += f"<{outer}><h1>{parts[0]}</h1><p>{parts[1]}</p><div class=body>{''.join(f'<p>{x}</p>' for x in body)}</div><section id=last><p>{parts[-1]}</p></section></{outer.split()[0]}><div>Imprint</div></div></body>"
    assert pages.main_text(page) == "\n\n".join(parts)


def test_pieces_round_trip(spark):
    docs = made_up_docs(spark, n=12)
    assert all(r["exact"] for r in pieces.encode(docs).collect())
    back = by_id(pieces.decode(pieces.encode(docs)))
    assert all(back[r["doc_id"]]["text"] == (r["text"] or "") for r in docs.collect())


def test_remembered_words_stay_few():
    own = pieces.Encoder(pieces.read_model())
    for start in range(0, 360_000, 30_000):
        own.encode([" ".join(f"w{n:09}" for n in range(start, start + 30_000))])  # made-up words, each seen once
    assert sum(map(len, own.known)) < 2_500_000


def test_chunks_give_the_ids_of_the_tokenizer(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)
    expected = sentencepiece.SentencePieceProcessor(model_file=path).encode
    own = pieces.encoder(pieces.read_model(path))
    monkeypatch.setattr(pieces, "CHUNK", 60)
    rng = random.Random(5)
    texts = ["the quick brown fox jumps over the lazy dog again and again " * 3, "unbrokenwordswithoutanyspace" * 9, "a    b" + " " * 150 + "\n\n漢字é" * 30]
    texts += ["".join(rng.choice("etaoin shr  ") for _ in range(400)) for _ in range(30)]
    for text in texts:
        assert own.encode([text])[0].tolist() == expected(text)
        parts = [pieces.Chunk(own, piece, start, stop) for _, piece, start, stop in pieces.chunks(text, own.longest)]
        states = pieces.boundary_states([p.matrix() for p in parts])
        found = b"".join(p.trace(a, b)[0] for p, a, b in zip(parts, states, states[1:], strict=False))
        assert np.frombuffer(found, np.int32).tolist() == expected(text)


def test_counts_follow_edits():
    count = counts.counter(counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], counts.VOCABULARY)))
    rng = random.Random(4)
    for _ in range(200):
        text = "".join(rng.choice("ab 'st\n é9.") for _ in range(rng.choice([0, 3, 900])))
        tree = counts.TokenTree.over(*counts.leaves(text, count))
        for _ in range(4):
            start = rng.randint(0, len(text) + 1)
            tree, text, _ = tree.edited(text, start, start + rng.choice([0, 1, 60]), "".join(rng.choice("ab 'st\n") for _ in range(rng.choice([0, 2, 300]))), count)
            assert tree.total == len(count.encoding.encode_ordinary(text))


def test_empty_tables_give_no_rows(spark):
    docs = made_up_docs(spark).limit(0)
    results = [similar.join(docs), lines.deduplicate(docs), credentials.find(docs), personal.find(docs), pieces.encode(docs), vectors.link(spark.createDataFrame([], "vec_id bigint, embedding array<float>"))]
    assert [r.count() for r in results] == [0] * len(results)
