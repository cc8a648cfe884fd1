"""Lenient HTML parsing for extracting raw cell text from each page.

Spark's XML functions reject real-world HTML, so this step runs in Python. Type conversion,
validation, filtering and joining all happen downstream in Spark.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from html import unescape
from xml.etree.ElementTree import Element, SubElement

from pyspark.sql import Column
from pyspark.sql.functions import udf

# Placeholder tag for an HTML comment, which has no content but separates two text nodes.
COMMENT = "!"

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
# Matches, in order: a script or style element; a start tag, plus its text and end tag if it has no
# nested markup; an end tag; and comments, declarations or a tag truncated by the end of the page.
_MARKUP = re.compile(
    rf"""<(?:
        (script|style)(?=[\s/>]) .*? (?:</\1[^>]*+>|\Z)
      | ([a-z][^\s/>]*+) ({_ATTRIBUTES}) > (?:([^<]*+)</\2>)?
      | /([a-z][^\s/>]*+) [^>]*+ >
      | !-- .*? (?:-->|\Z) | [!?/][^>]*+>? | [a-z].*
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&#?\w+;")

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CELL_TAGS = frozenset({"td", "th"})
_SECTION_TAGS = frozenset({"thead", "tbody", "tfoot"})
_TABLE_PART_TAGS = _CELL_TAGS | _SECTION_TAGS | {"tr", "caption", "colgroup"}
# Maps each start tag to the open elements that it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    **dict.fromkeys(_CELL_TAGS, _CELL_TAGS),
    **dict.fromkeys(_SECTION_TAGS, _TABLE_PART_TAGS),
    "tr": _TABLE_PART_TAGS - _SECTION_TAGS,
    "a": {"a"},
    "p": {"p"},
}


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    pairs = reversed(_ATTRIBUTE.findall(raw_attrs))
    return {
        name.lower(): _ENTITY.sub(lambda entity: unescape(entity[0]), "".join(value))
        for name, *value in pairs
    }


class _OpenElementStack:
    """A stack of open elements, with depths indexed by tag to avoid a scan on every end tag."""

    def __init__(self, root: Element):
        self.stack = [root]
        self._depths = defaultdict(list)

    def open(self, element: Element) -> None:
        self._depths[element.tag].append(len(self.stack))
        self.stack.append(element)

    def close(self, tags: Iterable[str], outermost: bool) -> None:
        """Close an open element matching `tags`, searching no further than the innermost table."""
        table_depths = self._depths["table"]
        min_depth = table_depths[-1] if table_depths else 0
        for depths in map(self._depths.get, tags):
            while depths and (depth := depths[-1]) >= min_depth:
                while len(self.stack) > depth:
                    self._depths[self.stack.pop().tag].pop()
                if not outermost:
                    return


def parse_html(html: str) -> Element:
    """Parse HTML into an element tree, decoding entities and closing unclosed cells and rows."""
    root = Element("page")
    open_elements = _OpenElementStack(root)
    attr_cache = {"": {}}
    last_leaf_tag = ""
    # Unmatched end tags can split a text node into many fragments, which are joined at the end.
    stack = open_elements.stack
    fragments = defaultdict(list)
    tokens = iter(_MARKUP.split(html))
    fragments[root, "text"].append(unescape(next(tokens)))
    for raw_text_tag, tag, raw_attrs, content, end_tag, text in zip(*[tokens] * 6):
        # Fast path: most of a page is consecutive plain cells, which leave the stack unchanged.
        if tag == last_leaf_tag and content is not None and not raw_attrs:
            SubElement(stack[-1], tag).text = (
                unescape(content) if "&" in content else content
            )
        elif tag:
            tag, last_leaf_tag = tag.lower(), ""
            if tag in _IMPLICITLY_CLOSED_BY:
                open_elements.close(_IMPLICITLY_CLOSED_BY[tag], outermost=True)
            if raw_attrs not in attr_cache:
                attr_cache[raw_attrs] = _parse_attributes(raw_attrs)
            element = SubElement(stack[-1], tag, attr_cache[raw_attrs])
            if content is not None:
                element.text, last_leaf_tag = unescape(content), tag
            elif tag not in _VOID_TAGS:
                open_elements.open(element)
        elif end_tag:
            last_leaf_tag = ""
            open_elements.close((end_tag.lower(),), outermost=False)
        else:
            SubElement(stack[-1], raw_text_tag.lower() if raw_text_tag else COMMENT)
        if text:
            parent = stack[-1]
            fragments[(parent[-1], "tail") if len(parent) else (parent, "text")].append(
                unescape(text)
            )
    for (element, text_attr), texts in fragments.items():
        setattr(element, text_attr, "".join(texts))
    return root


def get_text(element: Element | None) -> str | None:
    """Return all text inside the element without trimming whitespace."""
    if element is None:
        return None
    return "".join(element.itertext()) if len(element) else element.text or ""


def scrape_html_column(scrape: Callable, schema: str, *arg_cols: str) -> Column:
    """Build a UDF column that parses the non-null `html` and calls `scrape(page, *arg_cols)`."""

    # Without Arrow, a worker receives 100 pages per batch. An Arrow batch would hold up to 10,000.
    @udf(returnType=schema, useArrow=False)
    def scrape_page(html, *args):
        return scrape(parse_html(html), *args)

    # Marked nondeterministic only to stop Catalyst from duplicating the UDF call in every filter.
    return scrape_page.asNondeterministic()("html", *arg_cols)
