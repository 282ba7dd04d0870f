"""The main text of web pages, found by the distribution of text over their lines.

A page is cut into lines at the borders of its block elements, so that nested borders
leave empty lines between texts. Menus, forms, adverts and other parts that name
themselves by their tag, class or role are blanked. The lengths of the remaining lines
are summed over a sliding window: the main text starts where the sums surge and ends
where they dive to nothing, and all lines between the two are kept.

Where a page declares its article (``article``, then ``main``, then a class such as
``entry-content``), lines outside it are blanked too and any text makes a surge.
Elsewhere, words inside links do not count and a surge takes ``SURGE`` characters, or
half of the page's highest sum if the whole page is shorter.

NULL, empty and textless pages have an empty text. Unclosed tags, cut-off pages and
stray ``<`` characters are read as browsers read them.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .textrows import map_texts

#: Lines in a window, and the characters in it from which a main text starts.
WINDOW = 5
SURGE = 80

#: Elements that start a new line.
BLOCKS = frozenset(
    "address article aside blockquote body button canvas caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe legend li main menu nav "
    "noscript object ol optgroup option p pre search section select summary svg table tbody td template tfoot th thead "
    "tr ul video audio".split()
)
#: Elements that end where the next of their kind starts.
SELF_ENDING = frozenset("p li dd dt td th tr option".split())
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
#: Elements that hold no text of an article.
ASIDE = frozenset(
    "head nav footer aside form menu search dialog button select svg template noscript canvas object video audio".split()
)
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar toolbar".split())
#: Words in a class or id that name such parts.
ASIDE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs comment comments "
    "commentlist consent cookie cookies copyright disclaimer disqus footer gdpr header login masthead menu modal nav "
    "navbar navigation newsletter notice notices pager pagination popup promo promoted promotion recommended related "
    "replies respond search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget "
    "widgets".split()
)
#: Words beside them in names that describe the whole page, such as ``has-sidebar``.
WHOLE_PAGE = frozenset("has with without no wrapper layout".split())
CONTENT_NAMES = frozenset(
    "article article-body article-content articlebody content entry-content main main-content post-body post-content "
    "story-body".split()
)

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+[^>]*+)>?", re.DOTALL
)
_RAW_END = {name: re.compile(rf"</{name}(?=[\s/>]|\Z)", re.IGNORECASE) for name in RAW}
_ATTRIBUTE = re.compile(r"""([^\s"'=/>]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_NAME_PARTS = re.compile(r"[-_]+")

ELSEWHERE, CONTENT, MAIN, ARTICLE = range(4)


def _attributes(text: str) -> dict[str, str]:
    return {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(text)}


def _is_aside(tag: str, given: dict[str, str], names: list[str]) -> bool:
    """Whether an element's attributes set it apart from the article."""
    if given.get("role", "").lower() in ASIDE_ROLES or given.get("aria-hidden") == "true":
        return True
    if "display:none" in given.get("style", "").replace(" ", "").lower():
        return True
    if tag in ("html", "body", "main"):
        return False
    for name in names:
        parts = set(_NAME_PARTS.split(name))
        if tag == "article":
            parts &= {"comment", "comments"}
        if parts & ASIDE_NAMES and not parts & WHOLE_PAGE:
            return True
    return False


def _place(tag: str, given: dict[str, str], names: list[str]) -> int:
    """Which declared part of the page an element opens."""
    if tag == "article" or given.get("itemprop", "").lower() == "articlebody":
        return ARTICLE
    if tag == "main" or given.get("role") == "main":
        return MAIN
    return CONTENT if CONTENT_NAMES.intersection(names) else ELSEWHERE


def page_lines(page: str, by_name: bool = True) -> list[tuple[str, int, int]]:
    """The page's lines: text, its characters outside links, and its declared part.

    Lines of parts that are set apart are empty. With ``by_name`` false, only tags set
    parts apart, not classes and roles.
    """
    lines: list[tuple[str, int, int]] = []
    held: list[str] = []
    plain = 0
    stack: list[tuple[str, bool, int, bool]] = []  # each open block, and the state around it
    opened: dict[str, int] = {}
    aside, place, in_link = False, ELSEWHERE, False
    at = 0

    def end_line() -> None:
        nonlocal plain
        text = " ".join(unescape("".join(held)).split())
        lines.append((text, plain if text else 0, place))
        held.clear()
        plain = 0

    def take(text: str) -> None:
        nonlocal plain
        if text and not aside:
            held.append(text)
            if not in_link:
                plain += len(text.strip())

    def close() -> str:
        nonlocal aside, place, in_link
        name, aside, place, in_link = stack.pop()
        opened[name] -= 1
        return name

    while tag := _TAG.search(page, at):
        take(page[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if tag[1]:
            if name == "a":
                in_link = False
            elif name in BLOCKS:
                end_line()
                if opened.get(name):
                    while close() != name:
                        pass
            continue
        if name in RAW:
            end = _RAW_END[name].search(page, at)
            at = end.start() if end else len(page)
        elif name == "br":
            take(" ")
        elif name == "a":
            in_link = True
        elif name in BLOCKS:
            end_line()
            if stack and (stack[-1][0] == "p" or (name in SELF_ENDING and stack[-1][0] == name)):
                close()
            if name in ("hr", "iframe"):
                continue
            stack.append((name, aside, place, in_link))
            opened[name] = opened.get(name, 0) + 1
            given = _attributes(tag[3]) if "=" in tag[3] else {}
            names = f"{given.get('class', '')} {given.get('id', '')}".lower().split() if given else []
            in_article = place == ARTICLE
            place = max(place, _place(name, given, names))
            aside = aside or name in ASIDE or (name == "header" and not in_article) or (by_name and _is_aside(name, given, names))
            in_link = False
    take(page[at:])
    end_line()
    return lines


def between_surges_and_dives(weights: list[int], surge: int, window: int = WINDOW) -> list[tuple[int, int]]:
    """Stretches of lines from where the window's sum reaches ``surge`` to where it is nothing."""
    sums, total = [0] * len(weights), 0
    for i in range(len(weights) - 1, -1, -1):
        total += weights[i] - (weights[i + window] if i + window < len(weights) else 0)
        sums[i] = total
    found, i = [], 0
    while i < len(weights):
        if not weights[i] or sums[i] < surge:
            i += 1
            continue
        start = i
        while i < len(weights) and sums[i]:
            i += 1
        found.append((start, i))
    return found


def main_text(page: str) -> str:
    """The main text of one page, its lines joined by one space."""
    lines = page_lines(page)
    if not any(plain for _, plain, _ in lines):
        lines = page_lines(page, by_name=False)
    declared = max((place for text, _, place in lines if text), default=ELSEWHERE)
    if declared:
        weights = [len(text) if place == declared else 0 for text, _, place in lines]
        stretches = between_surges_and_dives(weights, 1)
    else:
        weights = [plain for _, plain, _ in lines]
        highest = max((sum(weights[i : i + WINDOW]) for i in range(len(weights))), default=0)
        stretches = between_surges_and_dives(weights, max(1, min(SURGE, highest // 2)))
    return " ".join(
        text for start, end in stretches for text, _, place in lines[start:end] if text and place >= declared
    )


def extract_main_texts(pages: DataFrame, carried: list[str], html: str = "html") -> DataFrame:
    """The columns ``carried`` of every page, and its main ``text`` with its length ``n_chars``."""

    def work() -> Callable[[list], dict]:
        def apply(values: list) -> dict:
            texts = [main_text(v.decode("utf-8", "replace")) if v else "" for v in values]
            return {"text": texts, "n_chars": [len(t) for t in texts]}

        return apply

    added = T.StructType([T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])
    return map_texts(pages, carried, added, work, html)
