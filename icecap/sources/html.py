"""Text of selected elements of stored HTML pages, extracted on the executors.

Selectors are the small CSS subset lineup pages need: tag names, classes
(``.name``), ids (``#x``), descendant combinators and comma lists, for example
``'.nhl-c-article__date time'`` or ``'.pname, .name'``. Pages are parsed with
Python's ``html.parser`` inside ``mapInPandas``, once per page for all the
requested selectors, so the parse is spread over the cluster with the pages.

Parsing follows how browsers repair lineup pages: an unclosed ``<p>`` ends at
the next block element or at its parent's end, a stray end tag is ignored, and
script and style content is never text (a ``</p>`` inside a script does not
close anything). Entities are decoded.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

# Elements that never have content or an end tag.
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
             "param", "source", "track", "wbr"}
# Start tags that close an open <p>.
CLOSES_P = {"address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset",
            "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
            "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul"}
RAW_TEXT_TAGS = {"script", "style"}

ELEMENTS_SCHEMA = "page_id BIGINT, selector STRING, ord INT, text STRING"


def parse_selector(selector: str) -> list[list[tuple[str | None, frozenset, str | None]]]:
    """'a b.c, .d' -> alternatives, each a list of (tag, classes, id) steps."""
    alternatives = []
    for alt in selector.split(","):
        steps = []
        for compound in alt.split():
            tag, classes, ident = None, set(), None
            token, kind = "", "tag"
            for ch in compound + "\0":
                if ch in ".#\0":
                    if token:
                        if kind == "tag":
                            tag = token.lower()
                        elif kind == "class":
                            classes.add(token)
                        else:
                            ident = token
                    token, kind = "", ("class" if ch == "." else "id")
                else:
                    token += ch
            steps.append((tag, frozenset(classes), ident))
        if steps:
            alternatives.append(steps)
    return alternatives


def _step_matches(step, element) -> bool:
    tag, classes, ident = step
    return ((tag is None or tag == element["tag"]) and classes <= element["classes"]
            and (ident is None or ident == element["id"]))


def _matches(steps, stack) -> bool:
    """Does the innermost element of ``stack`` match the descendant chain ``steps``?"""
    if not _step_matches(steps[-1], stack[-1]):
        return False
    i = len(steps) - 2
    for element in reversed(stack[:-1]):
        if i < 0:
            break
        if _step_matches(steps[i], element):
            i -= 1
    return i < 0


class _ElementCollector(HTMLParser):
    def __init__(self, selectors: list[str]):
        super().__init__(convert_charrefs=True)
        self.selectors = [(s, parse_selector(s)) for s in selectors]
        # Selectors whose last step fits an element, by its tag, classes and id; few pages have many.
        self.ends: dict[tuple, list] = {}
        self.stack: list[dict] = []
        self.found: dict[str, list[list[str]]] = {s: [] for s in selectors}

    def _open(self, tag, attrs):
        attr = dict(attrs)
        element = {"tag": tag, "classes": frozenset((attr.get("class") or "").split()),
                   "id": attr.get("id"), "buffers": []}
        self.stack.append(element)
        kind = (tag, element["classes"], element["id"])
        if kind not in self.ends:
            self.ends[kind] = [(name, alternatives) for name, alternatives in self.selectors
                               if any(_step_matches(steps[-1], element) for steps in alternatives)]
        for name, alternatives in self.ends[kind]:
            if any(_matches(steps, self.stack) for steps in alternatives):
                buffer: list[str] = []
                self.found[name].append(buffer)
                element["buffers"].append(buffer)
        return element

    def _close_through(self, index: int):
        del self.stack[index:]

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P:
            for i in range(len(self.stack) - 1, -1, -1):
                if self.stack[i]["tag"] == "p":
                    self._close_through(i)
                    break
        if tag == "li":
            for i in range(len(self.stack) - 1, -1, -1):
                if self.stack[i]["tag"] in ("ul", "ol"):
                    break
                if self.stack[i]["tag"] == "li":
                    self._close_through(i)
                    break
        self._open(tag, attrs)
        if tag in VOID_TAGS:
            self.stack.pop()

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs)
        self.stack.pop()

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i]["tag"] == tag:
                self._close_through(i)
                return

    def handle_data(self, data):
        if self.stack and self.stack[-1]["tag"] in RAW_TEXT_TAGS:
            return
        for element in self.stack:
            for buffer in element["buffers"]:
                buffer.append(data)


def extract_elements(html: str, selectors: list[str]) -> dict[str, list[str]]:
    """Text of every element matching each selector, in document order."""
    parser = _ElementCollector(selectors)
    parser.feed(html or "")
    parser.close()
    return {s: ["".join(b) for b in bufs] for s, bufs in parser.found.items()}


def page_elements(pages: DataFrame, selectors: list[str] | str, page_id: str = "page_id",
                  html: str = "html") -> DataFrame:
    """Rows (page_id, selector, ord, text) for every element matching a selector.

    ``ord`` is the 0-based document order of the element among the matches of
    its selector within its page.
    """
    if isinstance(selectors, str):
        selectors = [selectors]
    wanted = list(selectors)

    def parse(batches):
        for batch in batches:
            out = {"page_id": [], "selector": [], "ord": [], "text": []}
            for pid, doc in zip(batch[page_id], batch[html]):
                for sel, texts in extract_elements(doc, wanted).items():
                    for i, text in enumerate(texts):
                        out["page_id"].append(pid)
                        out["selector"].append(sel)
                        out["ord"].append(i)
                        out["text"].append(text)
            if not out["page_id"]:
                continue
            yield pd.DataFrame(out, columns=["page_id", "selector", "ord", "text"]).astype(
                {"page_id": "int64", "ord": "int32"})

    return pages.select(page_id, html).mapInPandas(parse, ELEMENTS_SCHEMA)
