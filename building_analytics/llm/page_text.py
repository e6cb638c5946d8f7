"""Main text of web pages, by rules over blocks in two passes.

A page is cut into blocks of text. The first pass rejects menus, footers, adverts
and the like, and decides every other block by its link density, its length and,
where the page's language is a known one, its share of stop words. Short blocks stay open. In the second pass they take the
label of their nearest decided neighbours in the same section. An article element
is a hint in both passes: inside it, doubtful blocks count as text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from building_analytics.llm.arrow_tasks import map_slices

#: Elements whose content is never text of the page.
HIDDEN = frozenset("head title script style noscript template iframe object svg canvas annotation select textarea button datalist audio video".split())
#: Of these, the ones whose content is not markup: it ends only at the element's own end tag.
RAW = frozenset("script style title textarea noscript iframe".split())
#: Elements that a head may hold; anything else ends it, also without its end tag.
IN_HEAD = frozenset("base basefont bgsound link meta noscript script style template title".split())
#: Elements that hold boilerplate.
BOILERPLATE = frozenset("nav footer aside menu dialog".split())
#: Elements that begin and end a block.
BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that hold code or data, which have few stop words in any language.
VERBATIM = frozenset("pre code samp kbd td th".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in class, id and role that mark boilerplate, and those that mark the main text.
MARKED = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsored|promo|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|sidebar|"
    r"menu|nav|navbar|navigation|breadcrumbs?|footer|header|masthead|comments?|disqus|replies|respond|related|recommended|share|sharing|"
    r"social|widget|pagination|pager|toolbar|complementary|contentinfo|search)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Words in a class that tell how a wrapper is laid out (``has-sidebar``), not what it is.
_LAYOUT = re.compile(r"(?<![^\s_-])(?:has|no|with|without)[_-]\S+", re.IGNORECASE)
#: Share of the page's text from which a marked wrapper is the page's frame.
FRAME = 0.8
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS_BY_LANGUAGE = [
    frozenset(words.split())
    for words in (
        "the of and to in a is that it for was on are as with be by this from or an at not which have",
        "der die das und ist zu den von mit des ein eine nicht auf im in für als auch sich dem",
        "le la les de du et un une est des dans que qui pour pas sur au par en ce",
        "el la los las de que en y a es un una por con para no su se lo del al",
    )
]
STOP_WORDS = frozenset().union(*STOP_WORDS_BY_LANGUAGE)

#: Characters below which a block alone proves nothing.
SHORT = 70
#: Share of characters in links above which a block is a menu.
LINKED = 0.5
#: Share of stop words from which a block outside an article is running text, and from which it may be.
STOP_HIGH, STOP_LOW = 0.3, 0.15
#: Share of one language's stop words in a page's long blocks from which the page is in that language.
COVERED = 0.2

_WORD = re.compile(r"[^\W\d_]+")
_LATIN = re.compile(r"[a-z\u00df-\u024f]")
#: A tag. A quote opens a value only right after the equals sign.
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>|<[!?][^>]*+>""")
#: A tag up to the first ``>``, quoted or not.
_PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?][^>]*+>")
#: Broken tags after which a page's quotes are no longer trusted; each costs a look through the rest of the page.
_BROKEN_TAGS = 8
_MARKS = re.compile(r"""\b(class|id|role)\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
#: Marks that an article's own parts carry too, such as the wrapper of its title.
_OWN = re.compile(r"(?<![^\s_-])(?:header|masthead)(?![^\s_-])", re.IGNORECASE)


@dataclass
class Block:
    """Text between two block borders and where it stands."""

    text: str
    linked: int
    section: int
    article: bool
    boilerplate: bool
    heading: bool
    verbatim: bool


@dataclass
class Wrapper:
    """An element that is boilerplate by its marks, or a form, unless it frames the page's main text."""

    parent: int
    mains: int = 0
    articles: int = 0
    size: int = 0


def _marked(name: str, attributes: str, article: bool) -> bool:
    """Whether class, id or role mark an element as boilerplate.

    In an article, headers are its own, and ids of headings and sections are made from titles.
    """
    for attribute, *values in (m.groups() for m in _MARKS.finditer(attributes)) if attributes else ():
        value = next(filter(None, values), "")
        if article:
            if attribute.lower() == "id" and (name in HEADINGS or name == "section"):
                continue
            value = _OWN.sub(" ", value)
        if MARKED.search(value) and MARKED.search(_LAYOUT.sub(" ", value)):
            return True
    return False


def _boilerplate_wrappers(wrappers: list[Wrapper]) -> list[bool]:
    """Which wrappers are boilerplate; the first one is the page itself.

    A wrapper is not if it holds the ``main`` element or the page's only article, or nearly
    all text of a page without an article elsewhere. What a boilerplate wrapper holds is boilerplate too.
    """
    apart = wrappers[0].mains + wrappers[0].articles > 0
    for wrapper in reversed(wrappers[1:]):
        outer = wrappers[wrapper.parent]
        outer.mains += wrapper.mains
        outer.articles += wrapper.articles
        outer.size += wrapper.size
    page = wrappers[0]
    out = [False]
    for w in wrappers[1:]:
        frame = w.mains or w.articles == page.articles == 1 and not page.mains or not apart and w.size > FRAME * page.size
        out.append(out[w.parent] or not frame)
    return out


def blocks(page: str) -> list[Block]:
    """All visible blocks of a page in order, with character references decoded and white space collapsed."""
    found: list[Block] = []
    parts: list[tuple[str, bool, bool]] = []
    # Open elements: name, and whether they are hidden, boilerplate, an article, a link, verbatim; their section and innermost wrapper.
    stack: list[tuple[str, bool, bool, bool, bool, bool, int, int]] = [("", False, False, False, False, False, 0, 0)]
    wrappers, wrapper_of = [Wrapper(0)], []
    sections = at = broken = 0
    opened: Counter[str] = Counter()
    last_end = page.rfind(">")

    def close_until(depth: int) -> None:
        opened.subtract(element[0] for element in stack[depth:])
        del stack[depth:]

    def close_block() -> None:
        text = " ".join(html.unescape("".join(t for t, _, _ in parts)).split())
        if text:
            linked = len(" ".join(html.unescape(" ".join(t for t, link, _ in parts if link)).split()))
            verbatim = 2 * sum(len(t) for t, _, exact in parts if exact) > sum(len(t) for t, _, _ in parts)
            _, _, boilerplate, article, _, _, section, wrapper = stack[-1]
            wrapper_of.append(wrapper)
            if not boilerplate:
                wrappers[wrapper].size += len(text) - linked
            found.append(Block(text, linked, section, article, boilerplate, stack[-1][0] in HEADINGS, verbatim))
        parts.clear()

    while at < len(page):
        start = page.find("<", at)
        text = page[at : start if start >= 0 else len(page)]
        if stack[-1][0] == "head" and text.strip():
            close_until(-1)
        if text and not stack[-1][1]:
            parts.append((text, stack[-1][4], stack[-1][5]))
        if start < 0:
            break
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(page)
            continue
        tag = None
        if start < last_end:
            tag = _TAG.match(page, start) if broken < _BROKEN_TAGS else None
            if not tag:
                tag = _PLAIN_TAG.match(page, start)
                broken += tag is not None
        if not tag:
            if not stack[-1][1]:
                parts.append(("<", stack[-1][4], stack[-1][5]))
            at = start + 1
            continue
        at = tag.end()
        closing, name, attributes = tag.groups()
        if not name:
            continue
        name = name.lower()
        if name in BLOCK:
            close_block()
        elif name == "br":
            parts.append((" ", False, False))
        if closing:
            if opened[name]:
                close_until(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name))
            continue
        if stack[-1][0] == "head" and name not in IN_HEAD:
            close_until(-1)
        if name in VOID or attributes.endswith("/") and name not in BLOCK:
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        _, hidden, boilerplate, article, link, verbatim, section, wrapper = stack[-1]
        verbatim = name in VERBATIM or verbatim and name not in BLOCK
        main = name in ("article", "main")
        apart = name in BOILERPLATE or name == "header" and not article
        wraps = not apart and (name == "form" or not main and name not in ("html", "body") and _marked(name, attributes, article))
        if main or apart or wraps:
            sections += 1
            section = sections
        if wraps:
            wrappers.append(Wrapper(wrapper))
            wrapper = len(wrappers) - 1
        elif main and not (article or boilerplate or hidden):
            wrappers[wrapper].mains += name == "main"
            wrappers[wrapper].articles += name == "article"
        if name in ("p", "li") and stack[-1][0] == name:
            close_until(-1)
        hidden = hidden or name in HIDDEN
        opened[name] += 1
        stack.append((name, hidden, boilerplate or apart, article or main, link or name == "a", verbatim, section, wrapper))
    close_block()
    for block, apart in zip(found, map(_boilerplate_wrappers(wrappers).__getitem__, wrapper_of)):
        block.boilerplate |= apart
    return found


def _runs(block: Block) -> bool:
    return not block.boilerplate and len(block.text) >= SHORT and block.linked <= LINKED * len(block.text)


def covered(found: list[Block]) -> bool:
    """Whether a page's running text is in a language whose stop words are known."""
    words = Counter(_WORD.findall(" ".join(b.text for b in found if _runs(b) and not b.verbatim).lower()))
    return max(sum(words[w] for w in known) for known in STOP_WORDS_BY_LANGUAGE) >= COVERED * max(1, words.total())


def first_pass(block: Block, by_stop_words: bool = True) -> bool | None:
    """Whether a block is main text; None if it is too short or too mixed to tell.

    Stop words are not asked for in code and data, in other scripts than Latin, and without ``by_stop_words``.
    """
    if block.boilerplate:
        return False
    if block.linked > LINKED * len(block.text):
        # The headline of an article often links to the article.
        return None if block.article and block.heading else False
    if len(block.text) < SHORT:
        return None
    if block.verbatim or not by_stop_words:
        return True
    words = _WORD.findall(block.text.lower())
    share = sum(w in STOP_WORDS for w in words) / max(1, len(words))
    if share >= (STOP_LOW if block.article else STOP_HIGH):
        return True
    if share >= STOP_LOW:
        return None
    letters = "".join(words)
    if 2 * len(_LATIN.findall(letters)) < len(letters):
        return True
    return None if block.article else False


def second_pass(labels: list[bool | None], article: bool = False, default: bool = True) -> list[bool]:
    """Open labels replaced by that of the nearest decided neighbour; true where both sides are equally near and disagree.

    In an article, an open block is rejected only between two rejected ones. Without any decided block, all are ``default``.
    """

    def nearest(order: range) -> list[tuple[float, bool | None]]:
        out, distance, label = [(float("inf"), None)] * len(labels), float("inf"), None
        for i in order:
            distance, label = (0, labels[i]) if labels[i] is not None else (distance + 1, label)
            out[i] = (distance, label)
        return out

    def settled(a: tuple[float, bool | None], b: tuple[float, bool | None]) -> bool:
        if a[1] is b[1] is None:
            return default
        if article:
            return not (a[1] is b[1] is False)
        return True if a[0] == b[0] and a[1] != b[1] else min(a, b, key=lambda x: x[0])[1]

    return [settled(a, b) for a, b in zip(nearest(range(len(labels))), nearest(range(len(labels) - 1, -1, -1)))]


def main_text(page: str | None) -> str:
    """Main text of a page, one line per block; empty for NULL, for an empty page and for one without main text."""
    found = blocks(page or "")
    # Beside an article, short blocks need running text next to them.
    alone = not any(b.article and not b.boilerplate for b in found)
    by_stop_words = covered(found)
    lines = []
    for (article, _), group in groupby(found, key=lambda b: (b.article, b.section if b.article else 0)):
        section = list(group)
        labels = second_pass([first_pass(b, by_stop_words) for b in section], article, article or alone)
        kept = [b for b, keep in zip(section, labels) if keep]
        # An article of which only linked headlines are left is a teaser.
        if any(b.linked <= LINKED * len(b.text) for b in kept):
            lines += [b.text for b in kept]
    return "\n".join(lines)


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Id, url and ``text`` (the main text) of every row of ``pages``.

    The text is empty for NULL, for an empty page and for one without main text. Repeated rows are kept; other columns are not read.
    """

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = pa.array([main_text(page.as_py()) for page in batch.column("html")], pa.string())
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["id", "url", "text"])

    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).cast("string").alias("html"))
    kinds = source.schema
    schema = f"id {kinds['id'].dataType.simpleString()}, url {kinds['url'].dataType.simpleString()}, text string"
    return map_slices(source, step, schema, "html").withColumnsRenamed({"id": id_col, "url": url_col})
