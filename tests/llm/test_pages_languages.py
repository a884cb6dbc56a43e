"""Main texts and languages on unusual input, all of it made up for these tests."""

import random
import time

import pytest

import corpus_pipeline
from ordermesh.llm import languages, pages

TEXT = "A long paragraph, with commas and stops. It goes on for a while, as articles do."


def test_labels_inside_the_article_do_not_remove_its_text():
    page = (
        "<body><header><h1>Site</h1></header><nav>Home, About</nav><article><header><h1>Title</h1></header>"
        f"<p>{TEXT}</p><h2 id='share-of-the-market'>Share</h2><section id='discussion'><h2>Discussion</h2><p>{TEXT}</p><p>{TEXT}</p></section>"
        f"<p class='notice-period'>Notice.</p><div class='ad-box'>Buy now</div><div id='comments'><p>{TEXT}</p></div></article><footer>End</footer></body>"
    )
    assert pages.main_text(page).split("\n\n") == ["Title", TEXT, "Share", "Discussion", TEXT, TEXT, "Notice."]


@pytest.mark.parametrize("piece", ["<div>a", '<p title=">">a', '<p ">"', "</section><div>b", "<b x='", "<p>a"])
def test_time_grows_with_the_page_only(piece):
    def seconds(n):
        start = time.process_time()
        pages.main_text(piece * n)
        return time.process_time() - start

    assert seconds(32_000) < 12 * max(seconds(8_000), 0.05)


def test_pages_are_extracted_whole(spark):
    rows = [(1, "u", f"<article><p>{TEXT}</p></article>"), (1, "u", f"<article><p>{TEXT}</p></article>"), (None, None, None), (2, "v", "")]
    found = pages.extract(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, "u", TEXT, len(TEXT))] * 2 + [(None, None, "", 0), (2, "v", "", 0)], key=str)


def test_no_labelled_text(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12", None), (3, None, "en")], "doc_id bigint, text string, lang string")
    filters = languages.fit(docs)
    assert {tuple(r) for r in languages.predict(docs, filters).collect()} == {(i, "und", 0.0) for i in (1, 2, 3)}
    assert [tuple(r) for r in languages.keep_identified(docs, filters).collect()] == [(1, "some words", "und")]
    assert languages.predict(docs.limit(0), languages.fit(docs.limit(0))).count() == 0


def test_more_languages_than_a_table_holds(spark):
    rng = random.Random(3)
    rows = []
    for k in range(70):
        letters = [chr(0x4E00 + 12 * k + i) for i in range(12)]
        for _ in range(10):
            rows.append((len(rows), " ".join("".join(rng.choices(letters, k=3)) for _ in range(60)), f"l{k:02}"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = languages.predict(docs, languages.fit(docs)).join(docs, "doc_id")
    assert found.where("lang = lang_pred").count() > 0.95 * len(rows)


@pytest.mark.parametrize("labelled", [True, False])
def test_pipeline_on_empty_and_unlabelled_documents(spark, tmp_path, labelled):
    rows = [] if labelled else [(1, TEXT, None, "s", 80), (2, f"{TEXT} {TEXT}", None, "s", 161)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(rows)
