"""Main text of web pages made up for the tests."""

from __future__ import annotations

import time

from funnelchurn.llm.main_text import extract_main_text, main_text

LONG = "This is the first part of the story, and it has more than enough of the words that all texts have."
MORE = "It goes on with what the people of the town said to us when we were there for the whole of a day."


def test_article_without_its_surroundings():
    assert main_text(f"""<!DOCTYPE html><html><head><title>No</title><style>p {{}}</style></head><body>
        <header><a href=/>Site</a> <p>Motto of the site</p></header>
        <nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav>
        <div class="cookie-notice">{LONG}</div><div id=ad-1>{LONG}</div>
        <article><header><h1>A &amp; B</h1></header><p>By&nbsp;<a href=x>N. N.</a></p>
        <p>{LONG}<br>Next\n line. <b>Bold</b>ly<p>{MORE}
        <form><label>Mail</label><input><button>Send</button></form>
        <aside>{MORE}</aside><script>var a = "</p><p>{LONG}";</script><p hidden>{LONG}</p>
        <p>Short end.</p><section class="comments"><p>{LONG}</p></section></article>
        <div class="sidebar"><p>{LONG}</p></div><footer>{LONG}</footer></body></html>""") == \
        f"A & B By N. N. {LONG} Next line. Boldly {MORE} Short end."


def test_blocks_are_judged_by_their_text_without_an_article_element():
    links = "".join(f'<a href="/{i}">Topic number {i}</a> ' for i in range(20))
    assert main_text(f"""<body><div>{links}</div><h2>Title</h2><div>{LONG}</div><div>A line.</div>
        <div>{MORE}</div><div>{links}</div><div>Contact</div><div>{links}</div>
        <div>&copy; 2024 Some Company</div>""") == f"Title {LONG} A line. {MORE}"


def test_pages_with_little_or_broken_markup():
    assert main_text("Hello &lt;world&gt;") == "Hello <world>"
    assert main_text("<body><nav>Menu</nav><p>Hello.</p>") == "Hello."
    assert main_text(f"<form id=page><div><h1>T</h1><p>{LONG}</p></div></form>") == f"T {LONG}"
    assert main_text(f"<form><nav>x</nav><article><p>{LONG}</p></article></form>") == LONG
    assert main_text(f"<div class='with-sidebar'><p>{LONG}</p></div>") == LONG
    assert main_text("<p>a</i></b></nav>b<!-- <p>no</p> -->c<p title='>'>d") == "abc d"
    assert main_text("<nav>Menu</nav><footer>End</footer>") == main_text("<!-- open <p>text") == ""


def test_broken_pages_take_linear_time():
    start = time.time()
    for part in ("<", "<a ", "<!--", "<p>", "</p>", "<b x='", '<b x="', "&", "<script>", "<div><i></b>"):
        main_text(part * 50_000)
    assert time.time() - start < 60


def test_odd_rows_and_columns(spark):
    rows = [(1, None, "u", "old"), (1, None, "u", "old"), (None, "", None, None), (2, "<p>Hi</p>", "v", "x"),
            (3, f"<p>{LONG}</p>" * 5000, "w", None)]
    pages = spark.createDataFrame(rows, "page_id int, html string, url string, text string")
    found = extract_main_text(pages)
    assert found.columns == pages.columns
    assert [r.text for r in found.collect()] == ["", "", "", "Hi", " ".join([LONG] * 5000)]
    assert extract_main_text(pages.limit(0)).count() == 0
