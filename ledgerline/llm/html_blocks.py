"""Cut raw HTML into text blocks, each with the branch of the page it hangs on.

This is a reader for real pages, not a validator: unclosed and crossed tags, truncated
pages and stray angle brackets all give text.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass
from functools import lru_cache

# Elements that never hold text of an article.
SILENT = "script|style|noscript|template|textarea|title|select|svg|iframe|object|canvas"
FURNITURE_TAGS = frozenset("head nav footer aside form button dialog menu option label".split())
FURNITURE_ROLES = frozenset(
    "navigation banner contentinfo complementary search alert alertdialog dialog form menu".split())
# Words in class names and ids that mark a part of the page around the article.
FURNITURE_NAMES = frozenset("""
    ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner
    nav navbar navigation menu submenu breadcrumb breadcrumbs sidebar aside footer header masthead
    cookie cookies consent gdpr notice notification alert disclaimer popup modal overlay newsletter
    subscribe subscription signup login search share sharing social related recommended
    comment comments disqus reply replies respond discussion pagination pager widget widgets toolbar
    copyright""".split())
# A container whose whole name is made of these words holds readers' comments, but "comment"
# alone may also be a remark of the author.
COMMENT_NAMES = frozenset("comment comments disqus".split())
_COMMENT_PARTS = COMMENT_NAMES | frozenset("area container list section thread wrapper".split())

_BLOCK_TAGS = frozenset("""
    address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol
    option p pre section summary table tbody td tfoot th thead tr ul""".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split())
# A new element of these kinds ends an open one of the same kind, up to a container.
_SELF_ENDING = {"p": "p", "li": "li", "dt": "dd dt", "dd": "dd dt", "tr": "tr td th", "td": "td th",
                "th": "td th", "option": "option"}
_CONTAINERS = frozenset("""
    html body main article section aside nav header footer form div table ul ol dl blockquote
    figure details fieldset""".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<silent>{SILENT})\b[^>]*>.*?(?:</(?P=silent)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>"
    r"|<[/!?a-zA-Z][^>]*(?:>|\Z)", re.S | re.I)
_ATTRIBUTE = re.compile(r"""([^\s/=][^\s/=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(frozen=True)
class Node:
    """One open element: its tag, label in the site's tree, and what it is for.

    ``furniture`` has no text of the article.  ``doubtful`` is a part of an article that is
    named like furniture; a name alone is no proof there.
    """

    tag: str
    label: str
    furniture: bool
    article: bool
    doubtful: bool


@dataclass
class Block:
    branch: str
    text: str
    in_article: bool
    doubtful: bool


@lru_cache(maxsize=20_000)
def read_node(tag: str, rest: str, within_article: bool) -> Node:
    """Judge an element by its tag and attributes."""
    values: dict[str, str] = {}
    for m in _ATTRIBUTE.finditer(rest):
        values.setdefault(m[1].lower(), m[2] or m[3] or m[4] or "")
    names = [n for k in ("class", "id") for n in values.get(k, "").split()]
    parts = [[p.lower() for p in _NAME_PART.findall(n)] for n in names]
    role = values.get("role", "").lower()
    article = tag in ("article", "main") or role == "main"
    outer = article or tag in ("html", "body")
    # The id of a heading is made from its words.
    named = not outer and tag not in _HEADINGS and any(
        FURNITURE_NAMES & set(p) and p[0] not in ("has", "with", "no", "without")
        for p in parts if p)
    comments = named and tag in _CONTAINERS and any(
        COMMENT_NAMES & set(p) and _COMMENT_PARTS >= set(p) and p != ["comment"] for p in parts)
    title_part = tag == "header" or any("header" in p for p in parts)
    unseen = "hidden" in values or re.search(r"display\s*:\s*none", values.get("style", ""), re.I)
    furniture = bool(unseen or comments or not outer and (
        tag in FURNITURE_TAGS or role in FURNITURE_ROLES
        or (named or tag == "header") and not within_article))
    label = tag + "".join(f".{n}" for n in sorted(values.get("class", "").split()))
    return Node(tag, label, furniture, article, named and within_article and not title_part)


def text_blocks(page: str) -> list[Block]:
    """Text blocks of a page in order, without those in menus, adverts and the like.

    Character references are decoded and white space is turned into single spaces.
    """
    blocks: list[Block] = []
    stack: list[Node] = []
    pieces: list[str] = []
    silent = articles = doubts = 0

    def end_block() -> None:
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                blocks.append(Block("/".join(n.label for n in stack if n.tag in _BLOCK_TAGS), text,
                                    articles > 0, doubts > 0))
            pieces.clear()

    def close(depth: int) -> None:
        nonlocal silent, articles, doubts
        for node in stack[depth:]:
            silent -= node.furniture
            articles -= node.article
            doubts -= node.doubtful
        del stack[depth:]

    at = 0
    for token in _TOKEN.finditer(page):
        if not silent and token.start() > at:
            pieces.append(page[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in _BLOCK_TAGS:
            end_block()
        if token["close"]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == tag), None)
            if depth is not None:
                close(depth)
        elif tag in _VOID_TAGS:
            if not silent:
                pieces.append(" ")
        else:
            if tag in _SELF_ENDING:
                ends = _SELF_ENDING[tag].split()
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i].tag in ends:
                        close(i)
                        break
                    if stack[i].tag in _CONTAINERS:
                        break
            node = read_node(tag, token["rest"], articles > 0)
            if not token["rest"].endswith("/") or tag in _BLOCK_TAGS:
                stack.append(node)
                silent += node.furniture
                articles += node.article
                doubts += node.doubtful
    if not silent:
        pieces.append(page[at:])
    end_block()
    return blocks
