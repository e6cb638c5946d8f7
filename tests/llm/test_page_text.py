"""Main text of small pages with every kind of boilerplate around it."""

import html
import itertools
import re
import time

import pytest

from building_analytics.llm.page_text import extract, main_text, second_pass

LONG = "The house by the river was quiet and the lamp was still on in the window that faced the stone bridge."
AROUND = [
    "<nav><ul><li><a href='/'>Home</a></li><li><a href='/a'>About us</a></li></ul></nav>",
    f"<div class='ad'>{LONG}</div>",
    f"<aside><h2>More</h2><p>{LONG}</p></aside>",
    f'<div id="cookie-notice"><p>{LONG}</p><button>OK</button></div>',
    f"<form><label>Mail</label><input value='x>y'><p>{LONG}</p></form>",
    f"<section class='comments'><article><p>{LONG}</p></article></section>",
    f"<header><h1>Site</h1><p>{LONG}</p></header>",
    f"<footer>&copy; site &middot; {LONG}</footer>",
    f"<script>var t = '<p>{LONG}</p>';</script><style>p {{ margin: 0 }}</style><!-- <p>{LONG}</p> -->",
]


@pytest.mark.parametrize("around", AROUND)
def test_article_without_its_surroundings(around):
    # A header inside an article is the article's own.
    inside = "" if around.startswith("<header>") else around
    page = (
        f"<!DOCTYPE html><html><head><title>T</title></head><body>{around}<article><h1>A  title</h1>\n<p><b>Wh.<br>x &amp;lt; &eacute;\n y"
        f"<p>{LONG}</p><p>Wh wh wh wh</p>{inside}<p>1 < 2</p></article>{around}</body></html>"
    )
    assert main_text(page) == f"A title\nWh. x &lt; é y\n{LONG}\nWh wh wh wh\n1 < 2"


def test_page_without_article_element():
    menu = "<ul>" + "<li><a href='#'>The menu of the house</a></li>" * 9 + "</ul>"
    page = f"<body>{menu}<div><h2>River</h2><p>{LONG}</p><p>Short end.</p></div><div>{'Buy lamps now! ' * 9}</div>{menu}</body>"
    assert main_text(page) == f"River\n{LONG}\nShort end."


@pytest.mark.parametrize(
    "frame",
    [
        "<div class='content has-sidebar'>{}</div>",
        "<div class='no-sidebar'>{}</div>",
        "<div class='sidebar-right'>{}<div class='sidebar'>Other things to read</div></div>",
        "<form id='page'>{}</form>",
    ],
)
@pytest.mark.parametrize("element", ["article", "main", "div"])
def test_marked_wrapper_around_the_main_text(frame, element):
    page = frame.format(f"<{element}><p>{LONG}</p></{element}>")
    assert main_text(f"<body><nav>{LONG}</nav>{page}<footer>{LONG}</footer></body>") == LONG


def test_link_list_inside_an_article():
    links = "<ul>" + "<li><a href='#'>The lamps of the house</a></li>" * 5 + "</ul>"
    page = f"<article><h1><a href='#'>River</a></h1><p>{LONG}</p><p>Short middle.</p>{links}<p>Short end.</p></article>"
    assert main_text(page) == f"River\n{LONG}\nShort middle.\nShort end."


def test_main_text_beside_teaser_articles():
    teasers = "<article><h3><a href='#'>Another house</a></h3><p><a href='#'>Read on about the house</a></p></article>" * 3
    page = f"<body><div><h1>River</h1><p>{LONG}</p><p>Short end.</p></div><div>{teasers}</div><div>Since 1990</div></body>"
    assert main_text(page) == f"River\n{LONG}\nShort end."


RUSSIAN = "Дом у реки был тихим, и лампа всё ещё горела в окне, которое выходило на старый каменный мост через реку."
CHINESE = "河边的房子很安静，窗前的灯还亮着，窗户正对着那座古老的石桥。" * 3
POLISH = "Dom nad rzeką był cichy, a lampa wciąż paliła się w oknie, które wychodziło na stary kamienny most."
CODE = "for (int i = 0; i &lt; rows.length; i++) { total += rows[i].width * rows[i].height; count[i] = total; }"


@pytest.mark.parametrize("text", [RUSSIAN, CHINESE, POLISH])
def test_languages_without_known_stop_words(text):
    menu = "<ul>" + "<li><a href='#'>Dom Дом 房子</a></li>" * 9 + "</ul>"
    assert main_text(f"<body>{menu}<div><p>{text}</p><p>{text}</p></div>{menu}</body>") == f"{text}\n{text}"


@pytest.mark.parametrize("block", [f"<pre>{CODE}</pre>", f"<p><code>{CODE}</code></p>", f"<table><tr><td>{CODE}</td></tr></table>", f"<p>{RUSSIAN}</p>"])
def test_long_blocks_without_stop_words_on_an_english_page(block):
    text = html.unescape(re.sub("<[^>]*>", "", block))
    assert main_text(f"<body><div><p>{LONG}</p>{block}<p>{LONG}</p></div></body>") == f"{LONG}\n{text}\n{LONG}"


def test_head_without_end_tag():
    for after in ("<body>", "<div>", "<p>", ""):
        assert main_text(f"<html><head><meta charset='utf-8'><title>T</title><style>p {{}}</style>\n{after}{LONG}") == LONG


@pytest.mark.parametrize("page", [None, "", " \n", "<", "<<<>>", "<p", "<!-- open", "<script>x", "</p></div>", "<a href='x"])
def test_broken_pages(page):
    assert isinstance(main_text(page), str)


@pytest.mark.parametrize(
    "inside",
    [
        "<header class='entry-header'><h1>{}</h1></header>",
        "<div class='post-header'><p>{}</p></div>",
        "<h2 id='related-work'>{}</h2>",
        "<section id='search'><h2>{}</h2></section>",
        "<p title=it's>{}</p>",
        "<p title=\"it's > all\" class=lead>{}</p>",
        "<p><math><mi>{}</mi><annotation>x^2</annotation></math></p>",
    ],
)
def test_parts_of_an_article(inside):
    page = f"<body><article>{inside.format('River &amp; bridge')}<p>{LONG}</p></article><p class='it'>It's over</p></body>"
    assert main_text(page) == f"River & bridge\n{LONG}"


@pytest.mark.parametrize("unit", ["<a ", "<i>a</b>", "<a b='", "<a b=\">\" ", "<div>", "</div>", "<p", "<!", "&amp", "<li><p>x", "<a b=c", "<div class='ad'>x"])
def test_broken_pages_take_linear_time(unit):
    began = time.process_time()
    main_text(unit * (1_000_000 // len(unit)))
    assert time.process_time() - began < 20


def plain_second_pass(labels, article, default):
    """Labels by looking for the nearest decided neighbour on each side."""
    out = []
    for i, label in enumerate(labels):
        left = next(((i - j, labels[j]) for j in range(i, -1, -1) if labels[j] is not None), None)
        right = next(((j - i, labels[j]) for j in range(i, len(labels)) if labels[j] is not None), None)
        sides = [s for s in (left, right) if s]
        if not sides:
            out.append(default)
        elif article:
            out.append(len(sides) < 2 or any(s[1] for s in sides))
        else:
            nearest = min(s[0] for s in sides)
            out.append(any(s[1] for s in sides if s[0] == nearest))
    return out


@pytest.mark.parametrize("article", [True, False])
def test_second_pass_matches_a_plain_search(article):
    for labels in itertools.chain.from_iterable(itertools.product([True, False, None], repeat=n) for n in range(1, 7)):
        for default in (True, False):
            assert second_pass(list(labels), article, default) == plain_second_pass(labels, article, default), labels


def test_table(spark):
    page = f"<article><p>{LONG}</p></article>"
    rows = [(1, "u", page, "z"), (1, "u", page, "z"), (2, None, None, "z"), (3, "v", "<article>" + "<p>word</p>" * 20_000 + "</article>", "z")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    got = sorted((r["page_id"], r["url"] or "", r["text"]) for r in extract(pages).collect())
    assert got == [(1, "u", LONG), (1, "u", LONG), (2, "", ""), (3, "v", "\n".join(["word"] * 20_000))]
    assert extract(pages.limit(0)).count() == 0


def test_pages_of_the_corpus_give_their_articles(spark, sf01):
    for row in spark.read.parquet(f"{sf01}/pages.parquet").collect():
        article = row["html"].split("<article>")[1].split("</article>")[0]
        for mark in ("<h1>", "<p>", "</h1>", "</p>"):
            article = article.replace(mark, "\n")
        lines = (" ".join(html.unescape(re.sub("<br>", " ", line).replace("<b>", "")).split()) for line in article.split("\n"))
        joined = " ".join(filter(None, lines))
        assert " ".join(main_text(row["html"]).split()) == joined
