"""Main text of pages written for the test."""

from __future__ import annotations

import time

import pytest

from gymledger.llm import main_text

ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script>
</head><body class="has-sidebar"><header>Site</header><nav><ul><li><a href=/a>Menu one</a></li></ul></nav>
<div class="cookie-notice">We use cookies, and we say so at length, again and again.</div>
<article><header><h1>Caf&eacute; &amp; bar</h1></header><p><b>Bold start.<br><p>First  para,
with a <a href=x>link</a>.</p><ul><li>one<li>two</ul><div class="ad">Buy, buy, buy now.</div>
<p>Eath.</p><p>Last one; done.</article><section id="comments"><p>I disagree, strongly, with all this.</p>
</section><form><p>Your name, please.</p></form><footer>&copy; us &middot; all rights, reserved.</footer></body></html>"""

PLAIN = ("<body><div id=menu><a>Home</a></div><div><div><h2>Head</h2><p>Some text, with commas, here."
         "</p><p>More text, it goes on.</p></div></div><div class=sidebar><p>Side, text.</p></div>")


@pytest.mark.parametrize("html, blocks", [
    (ARTICLE, ["Café & bar", "Bold start.", "First para, with a link.", "one", "two", "Eath.",
               "Last one; done."]),
    (PLAIN, ["Head", "Some text, with commas, here.", "More text, it goes on."]),
    ("", []), ("just text &lt;b&gt;", ["just text <b>"]), ("<p>unfinished <b", ["unfinished <b"]),
    ("<nav>only a menu</nav>", []), ("</p></div>x", ["x"]),
])
def test_blocks(html, blocks):
    assert main_text.main_blocks(html) == blocks


def test_pages(spark):
    rows = [(1, ARTICLE), (2, None), (2, None), (3, ""), (4, "<p>" + "word, " * 100_000)]
    pages = spark.createDataFrame(rows, "page_id long, html string").selectExpr(
        "*", "'clash' AS main_text")
    got = main_text.extract(pages)
    assert got.columns == pages.columns
    texts = sorted((r.page_id, len(r.main_text)) for r in got.collect())
    assert texts == [(1, len("\n\n".join(main_text.main_blocks(ARTICLE)))), (2, 0), (2, 0), (3, 0),
                     (4, 599_999)]
    assert main_text.extract(pages.filter("false")).count() == 0


SENTENCE = "The coach opened the hall early, and everyone was there before seven. "


def test_article_text_outside_the_longest_element_stays():
    lead, rest = SENTENCE * 4, [f"{i}. {SENTENCE * 8}".strip() for i in range(6)]
    inner = "".join(f"<p>{text}</p>" for text in rest)
    for element in ("div", "section"):
        page = (f"<body><div><p>Log in</p></div><article><h1>Title</h1><p>{lead}</p>"
                f"<{element}>{inner}</{element}></article></body>")
        assert main_text.main_blocks(page) == ["Title", lead.strip(), *rest]


def test_a_class_word_does_not_remove_most_of_a_page():
    text = (SENTENCE * 8).strip()
    page = (f'<body><div class="layout has-sidebar"><div><p>{text}</p><p>{text}</p></div>'
            f'<div class="sidebar"><p>{SENTENCE}</p></div></div></body>')
    assert main_text.main_blocks(page) == [text, text]
    talk = "".join(f"<p>{text}</p>" for _ in range(6))
    page = f'<body><div><p>{text}</p></div><div class="comments">{talk}</div></body>'
    assert main_text.main_blocks(page) == [text]


def test_a_form_around_the_page_and_an_open_head():
    text = (SENTENCE * 8).strip()
    page = (f"<html><head><title>T</title><body><form action=/><div><a href=/>Home</a></div>"
            f"<article><p>{text}</p></article></form></body>")
    assert main_text.main_blocks(page) == [text]
    assert main_text.main_blocks(f"<head><title>T</title><p>{text}</p>") == [text]


def test_a_notice_longer_than_the_article():
    notice = f'<div class="cookie-notice"><p>{SENTENCE * 9}</p></div>'
    article = f"<p>{SENTENCE}</p>"
    for page in (f"<body>{notice}<article>{article}</article>",
                 f"<body><article>{notice}{article}</article>"):
        assert main_text.main_blocks(page) == [SENTENCE.strip()]


def test_an_article_built_of_widgets():
    text = (SENTENCE * 8).strip()
    page = (f'<article><h1>Title</h1><div class="page-widget-container"><p>{text}</p></div>'
            '<div class="share"><p>Tell your friends.</p></div></article>')
    assert main_text.main_blocks(page) == ["Title", text]


def test_deep_pages_take_no_longer_per_element():
    for tag in ("<div>", '<div class="ad">', "<center>", "<b>"):
        began = time.process_time()
        main_text.main_blocks(f"{tag}x" * 10_000)
        assert time.process_time() - began < 1
