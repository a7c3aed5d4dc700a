"""Extract a station's name and brand label from an HTML page.

Spark's XML functions reject ordinary HTML, so this step runs in Python as a pandas UDF over Arrow batches.
"""

from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from forecourt.schemas import BOOLEAN, STRING, struct_of

NAME_CLASS = "fr-h2"
BRAND_LABEL = "Marque"

PAGE_FIELDS_SCHEMA = struct_of(name=STRING, after_label=STRING, ok=BOOLEAN)

# Void elements have no end tag. Script and style elements contain code and are treated as comments.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CODE_TAGS = frozenset(["script", "style"])

_TEXT, _COMMENT, _STRAY_END = "#text", "#comment", "#end"


def extract_page_fields(html: Column) -> Column:
    """Parse a page into a struct of `name` and `after_label` (the raw text after the brand label), null if missing.

    `ok` is false if the label is followed by an element instead of text.
    """
    return pandas_udf(_parse_pages, PAGE_FIELDS_SCHEMA)(html)


def _parse_pages(pages: pd.Series) -> pd.DataFrame:
    parsed_pages = (_FlatHtmlParser(page).nodes for page in pages)
    return pd.DataFrame(
        [
            (_extract_name(nodes), *_extract_text_after_label(nodes))
            for nodes in parsed_pages
        ],
        columns=PAGE_FIELDS_SCHEMA.names,
    )


class _Node(NamedTuple):
    depth: int
    tag: str
    content: str


class _FlatHtmlParser(HTMLParser):
    """Parse a page into a flat list of nodes in document order. An element's `content` is its class attribute."""

    def __init__(self, page: str):
        super().__init__()
        self.nodes: list[_Node] = []
        self._open: list[str] = []
        self._times_open: Counter[str] = Counter()
        # Browsers treat `<![` as the start of a comment, whereas HTMLParser raises an error in most cases.
        self.feed(page.replace("<![", "<!"))
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag in _CODE_TAGS:
            self.handle_comment("")
        else:
            self.nodes.append(
                _Node(len(self._open), tag, dict(attrs).get("class") or "")
            )
        if tag not in _VOID_TAGS:
            self._open.append(tag)
            self._times_open[tag] += 1

    def handle_endtag(self, tag):
        if not self._times_open[tag]:
            self.nodes.append(_Node(len(self._open), _STRAY_END, ""))
        closed_tag = None
        while self._times_open[tag] and closed_tag != tag:
            closed_tag = self._open.pop()
            self._times_open[closed_tag] -= 1

    def handle_data(self, data):
        if self._open and self._open[-1] in _CODE_TAGS:
            return
        if self.nodes and self.nodes[-1][:2] == (len(self._open), _TEXT):
            data = self.nodes.pop().content + data
        self.nodes.append(_Node(len(self._open), _TEXT, data))

    def handle_comment(self, data):
        self.nodes.append(_Node(len(self._open), _COMMENT, ""))


def _collect_inner_text(nodes: list[_Node], index: int) -> tuple[list[str], int]:
    """Return the text fragments of the element at `index`, and the index just past that element."""
    end = next(
        (
            i
            for i in range(index + 1, len(nodes))
            if nodes[i].depth <= nodes[index].depth
        ),
        len(nodes),
    )
    return [node.content for node in nodes[index:end] if node.tag == _TEXT], end


def _extract_name(nodes: list[_Node]) -> str | None:
    for index, node in enumerate(nodes):
        if node.tag == "p" and NAME_CLASS in node.content.split():
            return "".join(
                fragment.strip() for fragment in _collect_inner_text(nodes, index)[0]
            )
    return None


def _extract_text_after_label(nodes: list[_Node]) -> tuple[str | None, bool]:
    strong_tags = (
        (node.depth, *_collect_inner_text(nodes, i))
        for i, node in enumerate(nodes)
        if node.tag == "strong"
    )
    labels = (
        (depth, end)
        for depth, fragments, end in strong_tags
        if BRAND_LABEL in "".join(fragments)
    )
    depth, end = next(labels, (0, len(nodes)))
    text = ""
    for node in nodes[end:]:
        if node.depth < depth or (node.tag == _STRAY_END and text):
            break
        if node.tag not in (_TEXT, _COMMENT, _STRAY_END):
            return text or None, bool(text)
        text += node.content
    return text or None, True
