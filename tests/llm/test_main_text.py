"""Main text of small made-up pages."""

import time

import pytest

from ledgerline.llm.main_text import main_text, page_texts

PROSE = "This is the first part of the article and it has quite a few of the words that all prose is made of."
MORE = "Then the story goes on for a while, with more of the same, so that the length is not in doubt for anyone."

PAGES = {
    None: "", "": "", "just text": "just text",
    f"<p>{PROSE}<p>Short.<p>{MORE}": f"{PROSE}\n\nShort.\n\n{MORE}",
    f"<body><nav><ul><li><a href=/>Home</a></ul></nav><article><h1>A &amp; B</h1><p><b>{PROSE}<br>\n x<p>End.</article>"
    f"<aside>{MORE}</aside><footer>&copy; us</footer>": f"A & B\n\n{PROSE} x\n\nEnd.",
    f"<div class='cookie-notice'>{MORE}</div><div><h2>Title</h2><p>{PROSE}</p></div><div id=comments><p>{MORE}</p></div>":
        f"Title\n\n{PROSE}",
    f"<script>var t = '<p>{MORE}</p>';</script><style>p {{}}</style><!-- <p>no</p> --><p title='a > b'>{PROSE}</p>"
    f"<form><p>{MORE}</p></form>": PROSE,
    f"<main><p>{PROSE}</p><div class=ad>{MORE}</div><section class='comments'><article>{MORE}</article></section></main>": PROSE,
    f"<nav><a href=x>Left open</a><article><p>{PROSE}</article>": PROSE,
    f"<table><tr><td>{PROSE}</td><td>cell</td></tr></table>": f"{PROSE} cell",
    f"<div><h1>Title</h1><p>{PROSE}</p><p>Short.</p><p>{MORE}</p><p>{PROSE}</p><p>{MORE}</p></div>"
    "<article><h3>Other news</h3><p>A few words on it.</p></article>"
    "<article><h3>More news</h3><p>This is what the other story is about and why it is of use.</p></article>":
        f"Title\n\n{PROSE}\n\nShort.\n\n{MORE}\n\n{PROSE}\n\n{MORE}",
    f"<p>{MORE}</p><article><p>{PROSE}</p><p><a href=x>Read this too</a></p><p>{MORE}</p><p>End.</p></article><footer>us</footer>":
        f"{MORE}\n\n{PROSE}\n\n{MORE}\n\nEnd.",
    f"<nav>Menu</nav><main><h1>Title</h1><article><p>{PROSE}</p></article><p>One.</p><p>Two.</p></main><footer>us</footer>":
        f"Title\n\n{PROSE}\n\nOne.\n\nTwo.",
    "<p>Hello</p><article><h1>Title</h1><p>Only short.</p></article>": "Title\n\nOnly short.",
    "<p>unclosed <b attribute='": "unclosed <b attribute='",
}


@pytest.mark.parametrize("page", PAGES)
def test_page(page):
    assert main_text(page) == PAGES[page]


RUSSIAN = "Старый дом стоял на холме, и никто в деревне не помнил, когда его построили. Дети играли там каждый день."


@pytest.mark.parametrize("around", ['<div class="content-sidebar-wrap">', '<div id="page" class="site no-sidebar">',
                                    '<div class="category-legal">', '<div class="sidebar">', "<div>"])
def test_names_of_a_wrapper_lose_no_article(around):
    page = (f"<nav><a href=/>Home</a></nav>{around}<article><header class='entry-header'><h1>Title</h1></header><p>{PROSE}</p>"
            f"<p>{MORE}</p></article><div class='comments-area'><p>{MORE}</p></div></div><footer>us</footer>")
    assert main_text(page) == f"Title\n\n{PROSE}\n\n{MORE}"


def test_a_language_without_listed_function_words():
    page = f"<nav><a href=/>Дом</a></nav><div><p>{RUSSIAN}</p><p>{RUSSIAN}</p></div><footer>Все права защищены</footer>"
    assert main_text(page) == f"{RUSSIAN}\n\n{RUSSIAN}"


@pytest.mark.parametrize("part", ["<a '", "<a \"' ", "<!", "<div><p>x", "</x>", "<div></span>", "<b>x", "<div class='comment'>"])
def test_time_grows_with_the_length_of_broken_pages(part):
    def seconds(n):
        start = time.process_time()
        main_text(part * n)
        return time.process_time() - start

    seconds(1000)
    # Ten times the page takes about ten times as long; a square law would take a hundred times.
    assert seconds(50_000) < 40 * max(seconds(5_000), 0.005)


def test_pages_table(spark):
    rows = [(i, None if i % 2 else "http://x.example", p, 1) for i, p in enumerate(PAGES)]
    got = page_texts(spark.createDataFrame(rows, "page_id long, url string, html string, text int"))
    assert {r.page_id: (r.text, r.n_chars) for r in got.collect()} == {
        i: (t, len(t)) for i, t in enumerate(PAGES.values())}
    assert page_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_a_very_long_page():
    assert main_text("<div>" * 3000 + f"<p>{PROSE}</p>" * 3000).count(PROSE) == 3000
