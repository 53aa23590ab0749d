"""Main text of web pages, from the container that the pages of a host agree on.

Navigation, advertisements, comments and the like are set aside by tag or name. Every page then proposes a container. An
article or main element that holds most of the remaining headings and paragraphs is one. On other pages
it is an element with most of the text, if there is only loose text outside it, the same on different pages. Containers are named
by the tags and classes on their way, with digits generalised, so that pages made from one
template propose the same name, and each page gives the text inside the container that its host's pages propose most.
A page without it, or with more articles than it holds, is judged by itself.
"""

from __future__ import annotations

import html
import os
import re
from collections import defaultdict
from dataclasses import dataclass

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.runtime import ship_package

BROADCAST_HOSTS = 100_000
MOST_OF_TEXT = 0.6

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|template|noscript|textarea|svg|iframe|select|button|object)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[/!?a-z][^>]*+(?:>|\Z)", re.IGNORECASE | re.DOTALL)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]++))", re.IGNORECASE)

# Names of containers in a main element, and in a main or article element.
MARKED = (re.compile(r"/main(?![^./])"), re.compile(r"/(?:main|article)(?![^./])"))
CONTAINERS = {"html", "body", "main", "article", "section", "div", "td", "center"}
# Elements that never belong to an article, and the roles that start the class names and ids of such elements.
ASIDE = {"head", "nav", "footer", "aside", "form", "menu", "dialog"}
ASIDE_NAMES = {"ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
               "cookie", "cookies", "disclaimer", "disqus", "footer", "header", "login", "masthead", "menu", "nav", "navbar", "navigation",
               "newsletter", "notice", "popup", "promo", "promotion", "related", "reply", "replies", "search", "share", "sharing", "sidebar",
               "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
COMMENT_NAMES = {"comment", "comments", "disqus", "replies", "reply"}
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
PROSE = {*HEADINGS, "p", "li", "dt", "dd", "blockquote", "pre", "figcaption"}
ROLE = re.compile(r"[^a-z]*(?:site[^a-z]+)?([a-z]+)")
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
          "mark", "q", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}


@dataclass(frozen=True)
class Block:
    """White-space-normalised text of one block, the name of the container around it, and whether it
    is a heading, paragraph or the like rather than loose text."""

    container: str
    text: str
    prose: bool


def _names(attributes: str) -> list[str]:
    """Classes, then ids and roles, in lower case."""
    found = [(kind.lower(), (a or b or c).lower().split()) for kind, a, b, c in ATTRIBUTE.findall(attributes)]
    return [name for wanted in ("class", "id", "role") for kind, names in found if kind == wanted for name in names]


def _roles(names: list[str]) -> set[str]:
    return {match[1] for name in names if (match := ROLE.match(name))}


def _is_comment(tag: str, names: list[str]) -> bool:
    return tag not in ("html", "body", "main", *HEADINGS) and bool(_roles(names) & COMMENT_NAMES)


def _is_aside_tag(tag: str, inside_article: bool) -> bool:
    return (tag in ASIDE and tag != "form") or (tag == "header" and not inside_article)


def _has_aside_name(tag: str, names: list[str], inside_article: bool) -> bool:
    """Whether an element is named as one beside the article, like ``sidebar-left`` or ``site-header``. Forms count
    as such; headings do not, since their ids repeat their text, nor does the header of an article."""
    if tag in ("html", "body", "main", "article", *HEADINGS):
        return False
    roles = _roles(names)
    return tag == "form" or bool(roles & (ASIDE_NAMES - {"header"} if inside_article else ASIDE_NAMES))


def blocks(page: str | None) -> list[Block]:
    """Text blocks of a page in order, without those set aside by tag or name. An element that is only named
    so stays if it holds most of the text: of the article and main elements, or of a page without them. Comments stay
    only if there are no headings or paragraphs besides."""
    found: list[tuple[Block, tuple[int, ...]]] = []
    # Tag, container name, and the numbers of the elements around that are set aside by name; None inside one set aside by tag.
    stack: list[tuple[str, str, tuple[int, ...] | None]] = []
    text: list[str] = []
    name, around, prose, at, named = "", (), False, 0, 0
    comments: set[int] = set()

    def close() -> None:
        words = html.unescape("".join(text)).split()
        text.clear()
        if words:
            found.append((Block(name, " ".join(words), prose), around))

    page = page or ""
    for match in MARKUP.finditer(page):
        if around is not None:
            text.append(page[at:match.start()])
        at = match.end()
        tag = (match["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            close()
            if tag not in VOID:
                prose = tag in PROSE and not match["end"]
        if match["end"]:
            if any(tag == opened for opened, *_ in stack):
                # An inline element that is set aside ends its own text only.
                close()
                while stack.pop()[0] != tag:
                    pass
        elif tag not in VOID:
            if tag not in INLINE:
                # A new block ends an open paragraph, and the body ends an open head.
                while stack and (stack[-1][0] == "p" or (tag == "body" and stack[-1][0] == "head")):
                    stack.pop()
                name, around = stack[-1][1:] if stack else ("", ())
            names = _names(match["attributes"]) if match["attributes"] else []
            inside_article = bool(re.search(r"\b(?:article|main)\b", name))
            inner, beside = name, around
            if around is None or _is_aside_tag(tag, inside_article):
                beside = None
            elif (comment := _is_comment(tag, names)) or _has_aside_name(tag, names, inside_article):
                beside, named = (*around, named), named + 1
                if comment:
                    comments.add(named - 1)
            if beside != () or tag in CONTAINERS or tag == "p":
                if beside != around:
                    close()
                if tag in CONTAINERS and tag not in ("html", "body"):
                    inner = f"{name}/{'.'.join([tag, *(re.sub(r'[0-9]+', '#', n) for n in names)])}"
                stack.append((tag, inner, beside))
        name, around = stack[-1][1:] if stack else ("", ())
    if around is not None:
        text.append(page[at:])
    close()
    others = [(block, around) for block, around in found if comments.isdisjoint(around)]
    return _without_asides(others if any(block.prose for block, _ in others) else found)


def _without_asides(found: list[tuple[Block, tuple[int, ...]]]) -> list[Block]:
    """Leave out the blocks inside elements that are named as asides and do not hold most of the text."""
    counted = [(b, around) for b, around in found if MARKED[-1].search(b.container)] or found
    held: dict[int, int] = defaultdict(int)
    for block, around in counted:
        for element in around:
            held[element] += len(block.text)
    most = sum(len(b.text) for b, _ in counted) / 2
    return [b for b, around in found if all(held[element] > most for element in around)]


def _inside(block: Block, container: str) -> bool:
    return block.container == container or block.container.startswith(f"{container}/")


def _marked(found: list[Block]) -> list[Block]:
    """Blocks in the main element, or else in all article elements, if these hold most of the prose."""
    for elements in MARKED:
        inside = [b for b in found if elements.search(b.container)]
        outside = sum(len(b.text) for b in found if b.prose and not elements.search(b.container))
        if inside and sum(len(b.text) for b in inside) >= outside:
            return inside
    return []


def _marked_element(found: list[Block]) -> str:
    """Name of the innermost article or main element that holds all the given blocks; empty if there is none."""
    shared = os.path.commonprefix([f"{block.container}/".split("/") for block in found])
    while shared and not MARKED[-1].search(f"/{shared[-1]}"):
        shared.pop()
    return "/".join(shared)


def proposed_container(page: str | None) -> tuple[str, str]:
    """Name of the container that holds the page's article, and a digest of the text outside it. On a page that marks its article,
    that is the element, and the digest is empty. On others it is the container that holds most of the text and all headings and
    paragraphs; the name is empty if nothing is outside."""
    found = blocks(page)
    if marked := _marked(found):
        return _marked_element(marked), ""
    held: dict[str, int] = defaultdict(int)
    prose: dict[str, int] = defaultdict(int)
    children: dict[str, set[str]] = defaultdict(set)
    for block in found:
        name = block.container
        held[name] += len(block.text)
        prose[name] += block.prose
        while name:
            parent = name.rpartition("/")[0]
            children[parent].add(name)
            held[parent] += len(block.text)
            prose[parent] += block.prose
            name = parent
    at = ""
    while children[at]:
        best = max(children[at], key=lambda child: (held[child], child))
        if held[best] < MOST_OF_TEXT * held[at] or prose[best] < prose[at]:
            break
        at = best
    outside = "\n".join(b.text for b in found if not _inside(b, at))
    return (at, xxhash.xxh64_hexdigest(outside.encode(errors="replace"))) if outside else ("", "")


def main_text(page: str | None, container: str | None = None) -> str:
    """Text of the page's article, joined by spaces: that inside ``container``, if it holds all that the page marks as
    article, and on a page without such marks all headings and paragraphs. Otherwise the page's own marks count, or else all its text."""
    found = blocks(page)
    marked = _marked(found)
    inside = [b for b in found if container and _inside(b, container)]
    needed = marked or ([] if container and MARKED[-1].search(container) else [b for b in found if b.prose])
    if inside and all(_inside(b, container) for b in needed):
        return " ".join(b.text for b in inside)
    return " ".join(b.text for b in marked or found)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page.

    Takes ``page_id``, ``url`` and ``html``; other columns are ignored. Returns one row per input row:
    ``page_id``, ``url``, ``text`` and ``n_chars``, its code points. A null or empty page has empty text; pages
    whose url is null or has no host vote together as one host. An empty table gives an
    empty result. Only host names, container names and digests are shuffled, never pages."""
    ship_package(pages.sparkSession)
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[^/?#]*//([^/?#:]*)", 1), F.lit("")))

    @F.pandas_udf("container string, outside string")
    def proposals(htmls: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([proposed_container(page) for page in htmls], columns=["container", "outside"], dtype=object)

    @F.pandas_udf("string")
    def texts(htmls: pd.Series, containers: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, name) for page, name in zip(htmls, containers)], dtype=object)

    # Text around a container belongs to the template only if different pages have it; copies of one page prove nothing. An
    # article that is marked as such needs no proof.
    proposed = (pages.select(host.alias("voter"), proposals("html").alias("cut"), F.xxhash64("html").alias("page"))
                .groupBy("voter", "cut").agg(F.count("*").alias("pages"), (F.min("page") < F.max("page")).alias("repeated")))
    votes = (proposed.select("voter", "pages", F.when(F.col("repeated") | (F.col("cut.outside") == ""), F.col("cut.container")).otherwise("").alias("container"))
             .groupBy("voter", "container").agg(F.sum("pages").alias("count")))
    winners = votes.groupBy("voter").agg(F.max(F.struct("count", "container"))["container"].alias("container"))
    hosts = pages.select(F.approx_count_distinct(host)).first()[0]
    winners = F.broadcast(winners) if hosts <= BROADCAST_HOSTS else winners
    return (pages.select("page_id", "url", "html", host.alias("host")).join(winners, F.col("host") == F.col("voter"), "left")
            .select("page_id", "url", texts("html", "container").alias("text"))
            .select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")))
