"""Page text, archives, vector search and the ordinal classifiers, on small made-up tables."""

from __future__ import annotations

import io
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedline.llm import main_text, ordinal, quality, top_vectors, toxicity, warc

#: A made-up page with every kind of part that is not the article.
PAGE = """<!DOCTYPE html><html><head><title>Not this</title><style>p{}</style><script>var t="</p><p>no";</script></head><body>
<header>Site name</header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
<div id="content"><article><h1>A &amp; B</h1><p>First,   with <b>bold</b>
words&nbsp;and <a href="/x">a link</a>, quite long enough to count as a paragraph.<p>Second one, not closed
<ul><li>One<li>Two</ul><form><p>Your name</p><input></form><p>Caf&eacute; &lt;b&gt;</p></article>
<aside>More</aside><div class="comments"><p>A reader, who says much, and more, and more, and even more than the article.</p></div></div>
<div class="ad">Buy this, now, today, or never.</div><footer>&copy; us</footer>"""


def test_main_text_leaves_out_what_is_not_the_article():
    assert main_text.main_text(PAGE).split("\n") == [
        "A & B", "First, with bold words and a link, quite long enough to count as a paragraph.", "Second one, not closed",
        "One", "Two", "Café <b>"]


ARTICLE = [f"Paragraph {i} of the article, with commas, and enough words to count." for i in range(4)]


@pytest.mark.parametrize("wrapper", ['<div class="layout no-sidebar">', '<div class="post has-comments">', '<div class="research share-page">', "<form>", "<div>"])
def test_main_text_goes_by_score_not_by_names(wrapper):
    """Wrappers named like other parts hold the article; parts without telling names or tags around it go."""
    page = (f'<body><div class="topbar">Call us</div><div class="strip">Open today</div>{wrapper}<h1>Title</h1>'
            + "".join(f"<p>{p}" for p in ARTICLE) + '<div class="comment-list"><article><p>Me, too, and more, and more.</article></div>'
            + wrapper.replace("<", "</", 1).split(" ")[0].rstrip(">") + '><div class="fineprint">Terms apply</div><div class="teasers"><p>Read this</div>'
            + '<div class="legal">All rights reserved</div>')
    assert main_text.main_text(page).split("\n") == ["Title", *ARTICLE]


def test_main_text_keeps_titles_and_short_sections_beside_the_longest():
    page = "<div><h1>Title</h1><div>" + "".join(f"<p>{p}</p>" for p in ARTICLE) + "</div><h2>More</h2><div><p>Short</p></div></div>"
    assert main_text.main_text(page).split("\n") == ["Title", *ARTICLE, "More", "Short"]


def test_main_text_of_a_page_that_never_closes_its_elements():
    assert main_text.main_text("<div>" * 20_000 + f"<p>{ARTICLE[0]}") == ARTICLE[0]


@pytest.mark.parametrize("html, text", [(None, ""), ("", ""), ("just text", "just text"), ("<p>a<br>b", "a b"), ("<nav>x</nav>", ""),
                                        ("<p>" + "w " * 50_000, "w " * 49_999 + "w"), ("<div></div><!-- x", ""), ("<p>a<!-- x <p>b", "a"), ("<p>a<di", "a"),
                                        ('<script>var s="<!--";</script><p>a', "a"), ('<p title="<!--">a', "a"),
                                        ("<textarea><!--</textarea><p>a", "a"), ("<!--><p>a", "a"), ("<p>a<!-- x --!><p>b", "a\nb")])
def test_main_text_of_odd_pages(html, text):
    assert main_text.main_text(html) == text


LONG = "A long paragraph, with commas, that goes on and on, " * 8


@pytest.mark.parametrize("html", [
    "<div><h1>Title</h1><div>{long}</div><div><p>Short part</p></div></div>",
    "<div><h1>Title</h1><section><div>{long}</div></section><section><div><p>Short part</div></section></div>",
    "<main><h1>Title</h1><article><section>{long}</section></article><section><p>Short part</section></main><div>Not in main</div>",
    "<div>Title<div>{long}</div><h2>Short part</h2></div>"])
def test_main_text_keeps_titles_and_short_sections(html):
    """Made-up pages whose sections differ in length, with unmarked links beside them."""
    page = html.format(long=f"<p>{LONG}</p>" * 10) + '<div><a href="/1">Elsewhere</a></div>'
    assert main_text.main_text(page).split("\n") == ["Title", *[LONG.strip()] * 10, "Short part"]


def test_text_column(spark):
    rows = spark.createDataFrame([(1, PAGE), (2, None)], "page_id long, html string")
    assert [r[0][:5] for r in rows.orderBy("page_id").select(main_text.extract("html")).collect()] == ["A & B", ""]
    assert rows.limit(0).select(main_text.extract("html")).collect() == []


def test_archives_give_back_every_page(spark):
    same = "<p>same</p>"
    rows = [(1, "http://a/é b", same), (2, None, same), (5, "http://a/2", None), (3, "http://a/3", ""), (4, "u", "long " * 300_000), (None, "n", "own"), (9, "x", same)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("payload", F.lit("clash"))
    archives = warc.write_archives(pages, "2026-01-01T00:00:00Z", archive_bytes=500)
    got = {r.page_id: r for r in warc.read_archives(spark, archives).collect()}
    assert len(got) == len(rows)
    last = {same: 9, "": 5}
    for page, url, html in rows:
        r, payload = got[page], (html or "").encode()
        refers = last.get(html or "", page)
        assert (r.url, r.payload_bytes, r.payload_digest) == (url, len(payload), warc.digest(payload))
        assert (r.record_type, r.refers_to) == (("response", None) if refers == page else ("revisit", refers))
        assert r.payload is None if refers != page else bytes(r.payload) == payload
    assert warc.read_archives(spark, warc.write_archives(pages.limit(0), "2026-01-01T00:00:00Z")).collect() == []


def test_damaged_records_are_refused(tmp_path):
    whole = warc.record(1, "u", b"payload", None, "2026-01-01T00:00:00Z") + warc.record(2, "u", b"other", None, "2026-01-01T00:00:00Z")
    path = tmp_path / "a.warc.gz"
    path.write_bytes(whole[:-20])
    with pytest.raises(ValueError, match="ends inside"), path.open("rb") as source:
        list(warc.members(source))
    path.write_bytes(whole)
    with path.open("rb") as source:
        first, second = warc.members(source)
    assert warc.parse(second)["payload"] == b"other"
    with pytest.raises(ValueError, match="digest"):
        warc.parse(first.replace(b"payload\r\n", b"pAyload\r\n"))
    with pytest.raises(ValueError, match="as long"):
        warc.parse(first[:-6])


def test_an_archive_cut_anywhere_in_a_record_is_refused(tmp_path):
    first = warc.record(1, "u", b"payload", None, "2026-01-01T00:00:00Z")
    second = warc.record(2, "u", b"other", None, "2026-01-01T00:00:00Z")
    for kept in range(1, len(second)):
        path = tmp_path / f"{kept}.warc.gz"
        path.write_bytes(first + second[:kept])
        with pytest.raises(ValueError, match="ends inside"), path.open("rb") as source:
            list(warc.members(source))


@pytest.mark.parametrize("url", ["http://a/b%20c", "http://a/b c?d=é", "http://a/\r\nX: y", " a ", "", None])
def test_urls_come_back_unchanged(url):
    member, = warc.members(io.BytesIO(warc.record(1, url, b"x", None, "2026-01-01T00:00:00Z")))
    assert warc.parse(member)["url"] == url


def test_an_archive_with_missing_records_is_refused(spark):
    pages = spark.createDataFrame([(1, "u", "a"), (2, "u", "b")], "page_id long, url string, html string")
    archives = warc.write_archives(pages, "2026-01-01T00:00:00Z")
    assert warc.read_archives(spark, archives).count() == 2
    with pytest.raises(Exception, match="instead of"):
        warc.read_archives(spark, archives.withColumn("records", F.col("records") + 1)).collect()


def test_a_repeated_query_is_answered_once(spark):
    vectors = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(9)], "vec_id long, vector array<double>")
    got = top_vectors.top_vectors(vectors, vectors.where("vec_id = 3").unionAll(vectors.where("vec_id = 3")), 4).collect()
    assert sorted((r.rank, r.vec_id) for r in got) == [(1, 8), (2, 7), (3, 6), (4, 5)]


def test_search_equals_scoring_every_vector(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in np.round(rng.normal(size=12), 1)]) for i in range(700)]
    rows += [(700, None), (701, [None] * 12), (702, [float("nan")] * 12), (703, [float("inf")] * 12), (704, rows[0][1]), (705, rows[0][1]), (706, [1.0, 2.0]), (707, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("vector", top_vectors.scaled("embedding"))
    got = top_vectors.top_vectors(vectors, vectors.where("vec_id % 50 = 0 or vec_id = 706"), 5).collect()
    whole = {i: np.floor(np.array(v) * 256) for i, v in rows if v and None not in v and np.isfinite(v).all()}
    wanted = set()
    for q in [*range(0, 700, 50), 706]:
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        wanted |= {(q, n, i, -s) for n, (s, i) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in got} == wanted and len(got) == len(wanted)
    assert top_vectors.top_vectors(vectors.limit(0), vectors.limit(0)).collect() == []


def test_ordinal_model_orders_grades():
    rng = np.random.default_rng(2)
    values = rng.normal(size=(900, 4))
    hidden = values @ [2.0, -1.0, 0.0, 0.5] + rng.logistic(size=900) * 0.2
    grades = np.digitize(hidden, [-1.5, 0.2, 2.0])
    rows, features = np.divmod(np.arange(values[:600].size), 4)
    model = ordinal.fit(rows, features, values[:600].ravel(), grades[:600], 4, l1=1e-5, steps=2000)
    assert (np.diff(model.thresholds) > 0).all()
    tails = model.tails(values[600:] @ model.weights)
    assert (np.diff(tails, axis=1) <= 0).all()
    assert np.mean((tails >= 0.5).sum(axis=1) == grades[600:]) > 0.85
    assert np.abs(model.expected(values[600:] @ model.weights) - grades[600:]).mean() < 0.35


def held_out(spark, sf, grade, part=0):
    """Documents, four fifths of the labels to train on, and the true grades of the others."""
    folder = f"{os.environ['TEST_DATA_DIR']}/{sf}"
    documents, labels = (spark.read.parquet(f"{folder}/{n}.parquet") for n in ("documents", "labels"))
    fifth = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == part
    return documents, labels.where(~fifth), labels.where(fifth).select("doc_id", F.col(grade).alias("truth"))


def test_toxicity_of_documents_that_were_not_trained_on(spark):
    """Every labelled document is held out once: a fifth holds too few toxic ones to tell 92% from 95%."""
    got = []
    for part in range(5):
        documents, known, rest = held_out(spark, "sf0.1", "toxic", part)
        got += toxicity.severity(documents.join(rest, "doc_id"), documents, known).select("truth", "toxic").collect()
    assert len(got) > 3_900
    caught = [r.toxic for r in got if r.truth == 1]
    clean = [r.toxic for r in got if r.truth == 0]
    assert np.mean(caught) > 0.93 and np.mean(clean) < 0.01


def test_quality_of_documents_that_were_not_trained_on(spark):
    documents, known, rest = held_out(spark, "sf0.1", "quality")
    got = quality.expected_grade(documents, documents, known).join(rest, "doc_id").select("truth", "selected").collect()
    assert np.mean([r.selected == (r.truth == 1) for r in got]) > 0.97


def test_quality_of_texts_that_differ_only_in_vocabulary(spark):
    """Made-up texts of words of four letters, so that all have the same shapes."""
    pick, words = random.Random(6), (["spam", "pill", "sale", "cash", "deal", "loan"], ["tree", "bird", "lake", "hill", "moss", "fern"])
    both = ["this", "that", "with", "from", "some", "more"]
    rows = [(i, " ".join(pick.choice(pick.choice((both, words[i % 2]))) for _ in range(30)), i % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    got = quality.expected_grade(table, table, table.where("doc_id < 300").select("doc_id", "quality")).where("doc_id >= 300").collect()
    assert np.mean([r.selected == (r.quality == 1) for r in got]) > 0.95


def test_severity_of_more_than_two_grades(spark):
    """Made-up grades: a text is as severe as its worst word."""
    pick, words = random.Random(1), ["calm", "rude", "nasty", "vile"]
    rows = [(i, " ".join([words[i % 4]] + [f"w{pick.randrange(50)}" for _ in range(9)]), i % 4) for i in range(400)]
    rows += [(400, None, None), (401, "", 0), (402, "vile", -1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int").withColumn("severity", F.lit("clash"))
    got = {r.doc_id: r for r in toxicity.severity(table, table, table.select("doc_id", "toxic")).collect()}
    means = [np.mean([got[i].severity for i in range(g, 400, 4)]) for g in range(4)]
    assert means == sorted(means) and means[3] - means[0] > 1.5 and len(got[0].grade_chances) == 3


@pytest.mark.parametrize("grade, column", [(toxicity.severity, "toxic"), (quality.expected_grade, "selected")])
def test_grading_without_labels(spark, grade, column):
    table = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert [r[column] for r in grade(table, table, labels).collect()] == [False, False]
    assert grade(table.limit(0), table, labels).collect() == []
