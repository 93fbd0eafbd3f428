"""Main text of web pages, by wrappers inferred from the pages of the same host.

A wrapper is a regular expression without alternatives over a page's tags, held as a tree. It
starts as one page and is aligned with the next, tag by tag in order. Where they differ, the
nearer next tag that both have decides what was skipped: it becomes optional. Neighbouring groups
of equal tags become one repeated group, and texts that differ become a slot.

The wrapper tells where the article is: in the elements that pages name so, or else where most of
the text in slots stays together. All text there is read, also what other pages share, without
menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments.

Wrappers are first inferred per batch and then merged per host, so a host with very many pages
sends one small wrapper per batch.

Edge cases: a null or empty page has an empty text; so has one without any text in place. A
page with an unusable address is grouped with others of that kind. Unclosed and stray tags are
tolerated; elements nested deeper than ``DEPTH`` belong to the one at that depth. Pages are read
whole, whatever their length. Only ``page_id``, ``url`` and ``html`` are read.
"""

from __future__ import annotations

import hashlib
import html
import json
import math
import re
from bisect import bisect_left
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.llm.stored import table, written
from quillstat.llm.words import slices

DEPTH = 150  # of nested elements
GROUP = 3    # most tags in a repeated group

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<![^>]*>|<\?[^>]*>|<svg\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*/>"
    r"|<(script|style|noscript|template|iframe|svg|textarea|select|object)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|([^<]+|<)", re.S | re.I)
_ROLE = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPACE = re.compile(r"\s+")
#: Elements without an end tag.
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
          "track", "wbr"}
#: Elements that run on within a line of text.
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font",
           "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong",
           "sub", "sup", "time", "tt", "u", "var"}
#: Elements that never belong to the article.
_ASIDE = {"head", "title", "nav", "header", "footer", "aside", "form", "menu", "dialog", "button"}
#: Words in a class, id or role that say the same,
_ASIDE_WORDS = set("""nav navigation navbar menu header masthead footer sidebar side complementary contentinfo ad ads
    advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice alert comment comments
    replies share social related breadcrumb breadcrumbs subscribe newsletter widget popup modal login signup search
    pagination pager copyright""".split())
#: if nothing but these words of layout goes with them.
_LAYOUT_WORDS = set("""area bar block body bottom box button buttons container content form group inner item items left
    links list main outer page panel posts primary right row secondary section site slot text thread top unit wrap
    wrapper""".split())
_ARTICLE = ("article", "main")
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


def _aside(roles: str) -> bool:
    """Whether one of the class names, ids or roles marks what is not part of an article."""
    names = [set(re.split(r"[-_]+", name)) - {""} for name in roles.lower().split()]
    return any(name & _ASIDE_WORDS and name <= _ASIDE_WORDS | _LAYOUT_WORDS for name in names)


def parsed(page: str) -> list:
    """The page as nested lists: name, then texts and elements in order.

    A name is the tag, with a ``!`` where the element is not part of an article.
    """
    root = ["page"]
    path, names = [root], ["page"]  # below DEPTH an element stands for those within it
    for _, end, tag, inside, text in _TOKEN.findall(page):
        if text:
            path[-1].append(text)
            continue
        tag = tag.lower()
        if not tag or tag in ("html", "body"):
            continue
        if end:
            for k in range(len(path) - 1, 0, -1):
                if names[k] == tag:
                    del path[k:], names[k:]
                    break
            continue
        if tag == "br":
            path[-1].append(" ")
        if tag not in _INLINE and tag not in _EMPTY:  # a new block ends an open paragraph
            for k in range(len(path) - 1, 0, -1):
                name = names[k]
                if name == "p" or name == tag == "li":
                    del path[k:], names[k:]
                    break
                if name not in _INLINE:
                    break
        roles = " ".join(a or b or c for a, b, c in _ROLE.findall(inside)) if inside else ""
        aside = tag in _ASIDE or (roles and tag not in _ARTICLE and _aside(roles))
        node = [tag + "!" if aside else tag] if len(path) < DEPTH or aside else path[-1]
        if node is not path[-1]:
            path[-1].append(node)
        if tag not in _EMPTY and not inside.endswith("/"):
            path.append(node)
            names.append(tag)
    return root


def _mark(text: str) -> str:
    return hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).hexdigest()


def wrapper_of(node: list, keep: bool = False) -> dict:
    """The wrapper of a single page: its text and, in order, its parts.

    ``text`` is a hash of the text outside the parts, or None for a slot, and ``long`` its
    length. With ``keep``, each part holds the elements that it stands for.
    """
    texts, parts = [], []

    def read(element: list) -> None:
        for child in element[1:]:
            if isinstance(child, str):
                texts.append(child)
            elif child[0] in _INLINE or child[0] in _EMPTY:
                read(child)
            elif child[0][-1] != "!":
                parts.append(wrapper_of(child, keep))

    read(node)
    own = " ".join("".join(texts).split())
    return {"name": node[0], "pages": 1, "text": _mark(own), "long": len(own), "parts": repeats_joined(parts)} | (
        {"nodes": [node]} if keep else {})


def _shape(parts: list[dict]) -> list[tuple]:
    return [(part["name"], *(p["name"] for p in part["parts"])) for part in parts]


def repeats_joined(parts: list[dict]) -> list[dict]:
    """Turn neighbouring groups with the same tags, and the same within them, into one repeated group."""
    out: list[dict] = []
    for part in parts:
        out.append(part)
        for size in range(1, GROUP + 1):
            one, two = out[-2 * size:-size], out[-size:]
            if len(one) == size and _shape(one) == _shape(two):
                out[-2 * size:] = [merged(a, b, repeated=True) for a, b in zip(one, two)]
                break
    return out


def aligned(a: list[dict], b: list[dict]) -> Iterator[tuple[dict | None, dict | None]]:
    """Pair the parts of two wrappers in order; a part that only one of them has comes alone."""
    places: list[dict[str, list[int]]] = [{}, {}]
    for own, parts in zip(places, (a, b)):
        for k, part in enumerate(parts):
            own.setdefault(part["name"], []).append(k)

    def ahead(own: dict[str, list[int]], name: str, start: int) -> float:
        found = own.get(name, [])
        at = bisect_left(found, start)
        return found[at] - start if at < len(found) else math.inf

    i = j = 0
    while i < len(a) and j < len(b):
        if a[i]["name"] == b[j]["name"]:
            yield a[i], b[j]
            i, j = i + 1, j + 1
            continue
        in_a, in_b = ahead(places[0], b[j]["name"], i), ahead(places[1], a[i]["name"], j)
        if in_a <= in_b:
            yield a[i], None
            i += 1
        else:
            yield None, b[j]
            j += 1
    yield from ((part, None) for part in a[i:])
    yield from ((None, part) for part in b[j:])


def merged(a: dict, b: dict, repeated: bool = False) -> dict:
    """Align two wrappers: those of two pages, or of ``repeated`` parts of one.

    A part on fewer pages than the one around it is optional.
    """
    parts = [merged(x, y, repeated) if x and y else x or y for x, y in aligned(a["parts"], b["parts"])]
    same = a["text"] == b["text"]
    if repeated and a["text"] and b["text"]:
        text = _mark(a["text"] + b["text"])  # stays the same on pages with the same texts
    else:
        text = a["text"] if same else None
    out = {"name": a["name"], "pages": max(a["pages"], b["pages"]) if repeated else a["pages"] + b["pages"],
           "text": text, "long": a["long"] + b["long"], "parts": repeats_joined(parts)}
    if repeated or a.get("repeated") or b.get("repeated"):
        out["repeated"] = True
    if "nodes" in a:
        out["nodes"] = a["nodes"] + b["nodes"]
    return out


def _in_slots(wrapper: dict) -> int:
    """Length of the text that differs from page to page; on a single page, of all text."""
    fixed = wrapper["text"] is not None and wrapper["pages"] > 1
    return (0 if fixed else wrapper["long"]) + sum(map(_in_slots, wrapper["parts"]))


def article_paths(wrapper: dict) -> list[list[int]]:
    """Ways to the article, as places among the parts: to each one named so, or to most slot text.

    A part with a heading of its own is not left for the text below the heading.
    """
    todo, named = deque([([], wrapper)]), []
    while todo:
        path, node = todo.popleft()
        if node["name"] in _ARTICLE:
            named.append(path)
        else:
            todo += [([*path, k], part) for k, part in enumerate(node["parts"])]
    if named:
        return named
    path, node = [], wrapper
    while node["parts"] and _in_slots(node) and not (path and _HEADINGS & {p["name"] for p in node["parts"]}):
        k, part = max(enumerate(node["parts"]), key=lambda p: _in_slots(p[1]))
        if part["name"] in ("p", "li") or _in_slots(part) < 0.8 * _in_slots(node):
            break
        path, node = [*path, k], part
    return [path]


def article_in(page: list, wrapper: dict, paths: list[list[int]]) -> list[list]:
    """The elements of a parsed page that its host's wrapper takes for the article."""
    whole = wrapper_of(page, keep=True)
    for path in paths:
        own, part = whole, wrapper
        for k in path:
            wanted = part["parts"][k]
            own = next((y for x, y in aligned(part["parts"], own["parts"]) if x is wanted), None)
            part = wanted
            if own is None:
                break
        if own is not None:
            return own["nodes"]
    return [page]  # it lacks the optional article


def text_of(node: list, wrapper: dict, paths: list[list[int]]) -> str:
    """Read the article in a parsed page, all of it."""
    places = article_in(node, wrapper, paths)
    blocks: list[list[str]] = [[]]

    def read(part: list) -> None:
        block = part[0] not in _INLINE and part[0] not in _EMPTY
        if block:
            blocks.append([])
        for child in part[1:]:
            if isinstance(child, str):
                blocks[-1].append(child)
            elif child[0][-1] != "!":
                read(child)
        if block:
            blocks.append([])

    for part in places:
        read(part)
    texts = (_SPACE.sub(" ", html.unescape("".join(b))).strip() for b in blocks)
    return "\n\n".join(t for t in texts if t)


def host_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper per host, as JSON: ``host``, ``wrapper``."""

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            found: dict[str, dict] = {}
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                if page:
                    new = wrapper_of(parsed(page))
                    found[host] = merged(found[host], new) if host in found else new
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.string()),
                 pa.array([json.dumps(w) for w in found.values()], pa.string())], ["host", "wrapper"])

    def combine(rows: pa.Table) -> pa.Table:
        whole = None
        for text in rows["wrapper"].to_pylist():
            whole = merged(whole, json.loads(text)) if whole else json.loads(text)
        return pa.table({"host": rows["host"][:1], "wrapper": [json.dumps(whole)]})

    return (pages.select("host", "html").mapInArrow(infer, "host string, wrapper string")
            .groupBy("host").applyInArrow(combine, "host string, wrapper string"))


def main_texts(pages: DataFrame) -> DataFrame:
    """Main text per page: ``page_id``, ``url``, ``text``, ``n_chars``."""
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://([^/?#:]+)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: tuple[str | None, dict, list] = (None, {}, [])
        for batch in slices(batches, "html"):
            texts = []
            for page, wrapper in zip(batch.column("html").to_pylist(), batch.column("wrapper").to_pylist()):
                if wrapper != known[0] and wrapper:
                    whole = json.loads(wrapper)
                    known = (wrapper, whole, article_paths(whole))
                texts.append(text_of(parsed(page), *known[1:]) if page else "")
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(list(map(len, texts)), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.join(written(host_wrappers(pages)), "host", "left").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every stored page."""
    return main_texts(table(spark, folder, "pages"))
