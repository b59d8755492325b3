"""The main text of small made-up pages in several layouts."""

import pytest

from ledgerloom.llm.main_text import extract, main_text, page_main_text, tag_weights

MENU = "<nav><ul>" + "".join(f'<li><a href="/{i}">Entry</a></li>' for i in range(6)) + "</ul></nav>"
ARTICLE = "<article><h1>A title</h1><p>First &amp; <b>bold</b> line\n of  words.<br><p>The second&nbsp;one, somewhat longer.</article>"
MARKED = f"<html><head><title>Not this</title><style>p{{}}</style><script>var a='</p>';</script></head><body>{MENU}<div class=ad>Buy more of it</div>{ARTICLE}<footer>&copy; us</footer></body></html>"
TEXT = "A title\nFirst & bold line of words.\nThe second one, somewhat longer."

PLAIN = """<body class="home no-sidebar"><div><a href="/">Home</a> | <a href="/n">News</a> | <a href="/s">Sport</a></div>
<div id="story"><h1>A title</h1><div class="share-buttons">Tell all your friends about this</div>
<p>The text begins here with <a href="#">a link</a> in it and goes on for a while.
<div class="ad-slot"><p>A long advert that goes on and on and wants to be read by everyone</div>
<ul><li>one entry of a list<li>and another one</ul><p>The text ends here, after a few more words.</div>
<section class="comments"><h2>Comments</h2><article><p>A reader has a lot to say about all of this, far more than
the article itself, and says it again and again.</article></section>
<table><tr><td><a>Terms</a><td><a>Privacy</a></table></body>"""
PLAIN_TEXT = "A title\nThe text begins here with a link in it and goes on for a while.\none entry of a list\nand another one\nThe text ends here, after a few more words."

SCHEMA = "page_id long, url string, html string, text string, n_chars string"


@pytest.fixture(scope="module")
def pages(spark):
    odd = [None, "", "  ", "plain words only", "1 < 2 &lt;b&gt;", '<a title="never closed>text', "<script>never closed <p>text", MENU]
    return spark.createDataFrame([(i if i else None, "u", h, "x", "y") for i, h in enumerate([*odd, MARKED, PLAIN, MARKED])], SCHEMA)


def test_articles_are_found_with_learned_weights(spark, pages, tmp_path):
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: r for r in page_main_text(spark, str(tmp_path)).collect()}
    assert found[8].text == found[10].text == TEXT
    assert found[9].text == PLAIN_TEXT
    assert [found[i].text for i in (None, 1, 2, 3, 4, 5, 6, 7)] == ["", "", "", "plain words only", "1 < 2 <b>", "", "", ""]
    assert all(r.n_chars == len(r.text) for r in found.values())


def test_usual_weights_do_without_labelled_pages(pages):
    assert tag_weights(pages.where("page_id < 8")) == {}
    assert tag_weights(pages.limit(0)) == {}
    assert extract(PLAIN, {}) == PLAIN_TEXT
    assert main_text(pages.limit(0)).columns == ["page_id", "url", "text", "n_chars"]
    assert main_text(pages.limit(0)).collect() == []


def test_weights_tell_menus_from_paragraphs(pages):
    weights = tag_weights(pages)
    assert weights["li"] < weights["p"] < 0


def test_a_form_around_the_page_is_no_form():
    text = extract("<form><div class=menu>Some entries</div><h1>Title</h1><div>All text of this page is in a form.</div><select><option>a b c</select></form>", {})
    assert text == "Title\nAll text of this page is in a form."


@pytest.mark.parametrize("part", ["<", '<a "', "<div class=nav>", "<p>", "</p>", "<!--", "&", "<b a='"])
def test_long_broken_pages_take_linear_time(part):
    assert "end" not in extract(part * 100_000, {})
