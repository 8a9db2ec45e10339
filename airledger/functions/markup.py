"""HTML parsing for guide pages. Real pages aren't well-formed XML, so Spark's ``xpath`` functions can't be used."""

import re
import sys
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from html import unescape
from itertools import accumulate, chain

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from airledger.functions.optional_tags import (
    END_TAG_SCOPES,
    SCOPES_CLOSED_BY_TAG,
    SCOPES_TRACKING_TAG,
    Scope,
)

# CSS class of the guide's date heading elements.
SEPARATOR_CLASS = "dateSeparator"

# An item with fewer tokens is a studio show or page boilerplate, not a listing.
MIN_TOKENS = 4

# The HTML elements that have no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Number of items buffered as Python objects before conversion to an Arrow array.
_ITEM_BATCH_SIZE = 4096

# One match per markup token. A quoted attribute may contain ">", and the page may be truncated at any point.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+"""
_MARKUP = re.compile(
    rf"""<(?:
        # A script or style, with its content.
        (script|style)(?=[\s/>]) {_ATTRIBUTES} (?<!/)> .*? (?: </\1(?=[\s/>]) [^>]*>? | \Z )
        # A start or end tag: its name, its attributes and its closing bracket.
        | (/?[a-z][^\s/>]*+) ({_ATTRIBUTES}) (>?)
        # A comment, and then anything that counts as one, such as the doctype.
        | !-- (?: -?> | .*? (?: --!?> | \Z ) )
        | (?: [!?] | /(?!\Z) ) [^>]*>?
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_MARKUP_IN_UTF8 = re.compile(_MARKUP.pattern.encode(), _MARKUP.flags)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_SELF_CLOSING = re.compile(r"""(?:\A|["'\s])[^\s=]*/\Z""")
_CONTENT_CHARSET = re.compile(r"""charset\s*=\s*["']?([^\s"';]+)""", re.IGNORECASE)
_START_TIME = re.compile(r"\s*\d\d?[:.]\d\d ?([ap]m)?\s*", re.IGNORECASE)


class Element:
    """An HTML element and the index range of the text nodes it contains."""

    __slots__ = (
        "tag",
        "parent",
        "is_separator",
        "start",
        "end",
        "first_span",
        "sections",
    )

    def __init__(
        self, tag: str, parent: "Element | None", is_separator: bool, start: int
    ):
        self.tag = tag
        self.parent = parent
        self.is_separator = is_separator
        self.start = start
        self.end = self.first_span = None
        self.sections: tuple[Section, ...] = ()


class Section:
    """A date separator and its pending items. It stays in its parent's ``sections`` while it accepts new items."""

    def __init__(self, separator: Element):
        self.separator, self.heading = separator, None
        self.items: deque[Element] = deque()

    def is_open(self) -> bool:
        parent = self.separator.parent
        return parent.end is None and self in parent.sections


class Page:
    """Streaming parser for a page's elements and text nodes, in document order.

    An unclosed element ends with its parent. Scripts, styles and comments produce no text. The page is tokenized
    with a single regex. Only open elements and text nodes not yet released by ``forget_texts`` are retained, so
    memory usage stays low regardless of page size.
    """

    def __init__(self):
        self.texts: list[str] = []
        self._forgotten = 0
        self._open = Element("", None, False, 0)
        self._open_tags: dict[str, int] = defaultdict(int)

    def read(self, html: str | memoryview) -> Iterator[Element]:
        """Parse a string or UTF-8 bytes, yielding each element at its start tag."""
        html = html.encode() if isinstance(html, str) else html
        in_text, position = False, None
        for match in chain(_MARKUP_IN_UTF8.finditer(html), [None]):
            start = match.start() if match else len(html)
            if position and position < start:
                self.texts.append(
                    (self.texts.pop() if in_text else "")
                    + unescape(str(html[position:start], "utf-8"))
                )
                in_text = True
            if not match:
                break
            (raw_text_tag, tag, attributes, bracket), position = (
                match.groups(b""),
                match.end(),
            )
            if bracket and tag.startswith(b"/"):
                if self._close(tag[1:].decode().lower()):
                    in_text = False
            else:
                in_text = False
                if bracket or raw_text_tag:
                    yield self._start(
                        (tag or raw_text_tag).decode().lower(),
                        attributes.decode(),
                        is_empty=not tag,
                    )

    def texts_in(self, element: Element) -> list[str]:
        end = None if element.end is None else element.end - self._forgotten
        return self.texts[element.start - self._forgotten : end]

    def tokens(self, element: Element) -> list[str]:
        return [token for text in self.texts_in(element) if (token := text.strip())]

    def forget_texts(self, before: int) -> None:
        del self.texts[: before - self._forgotten]
        self._forgotten = before

    def _start(self, tag: str, attributes: str, is_empty: bool) -> Element:
        parent = self._open
        is_separator = (
            SEPARATOR_CLASS in attributes
            and SEPARATOR_CLASS in _get_classes(attributes)
        )
        element = Element(tag, parent, is_separator, self._forgotten + len(self.texts))
        while tag == "span" and parent and not parent.first_span:
            parent.first_span, parent = element, parent.parent
        if (
            is_empty
            or tag in VOID_TAGS
            or (attributes[-1:] == "/" and _SELF_CLOSING.search(attributes))
        ):
            element.end = element.start
        else:
            self._open = element
            self._open_tags[tag] += 1
        return element

    def _close(self, tag: str) -> bool:
        """Close the innermost open ``tag`` element and its open descendants. Unmatched end tags are ignored."""
        if not self._open_tags[tag]:
            return False
        while True:
            closed, self._open = self._open, self._open.parent
            closed.end = self._forgotten + len(self.texts)
            self._open_tags[closed.tag] -= 1
            if closed.tag == tag:
                return True


class RepairedPage(Page):
    """Page parser that applies the HTML standard's implied end tags for list items, paragraphs, rows and cells.

    Each scope keeps a stack of its relevant open elements, which avoids scanning ancestors for every tag.
    """

    def __init__(self):
        super().__init__()
        self._marks: dict[Scope, list[Element]] = defaultdict(list)

    def _start(self, tag: str, attributes: str, is_empty: bool) -> Element:
        for scope in SCOPES_CLOSED_BY_TAG.get(tag, ()):
            if tag_to_close := self._open_in(scope):
                super()._close(tag_to_close)
        element = super()._start(tag, attributes, is_empty)
        for scope in SCOPES_TRACKING_TAG.get(tag, ()):
            self._open_marks(scope).append(element)
        return element

    def _close(self, tag: str) -> bool:
        if tag in END_TAG_SCOPES and not self._open_in(END_TAG_SCOPES[tag]):
            return False
        return super()._close(tag)

    def _open_in(self, scope: Scope) -> str | None:
        """Return the tag of the scope's innermost open element, unless a scope boundary is reached first."""
        stack = self._open_marks(scope)
        return stack[-1].tag if stack and stack[-1].tag in scope.tags else None

    def _open_marks(self, scope: Scope) -> list[Element]:
        stack = self._marks[scope]
        while stack and stack[-1].end is not None:
            stack.pop()
        return stack


def _get_attribute(attributes: str, attribute_name: str) -> str:
    values = (
        "".join(value)
        for name, *value in _ATTRIBUTE.findall(attributes)
        if name.lower() == attribute_name
    )
    return unescape(next(values, ""))


def _get_classes(attributes: str) -> list[str]:
    return _get_attribute(attributes, "class").split()


def declared_charsets(html: str) -> Iterator[str]:
    """Yield the charsets declared in ``meta`` elements in document order, ignoring comments and scripts."""
    for _, tag, attributes, _ in map(re.Match.groups, _MARKUP.finditer(html)):
        if tag and tag.lower() == "meta":
            if charset := _get_attribute(attributes, "charset"):
                yield charset
            elif _get_attribute(attributes, "http-equiv").lower() == "content-type":
                yield from _CONTENT_CHARSET.findall(
                    _get_attribute(attributes, "content")
                )


def read_items(
    html: str | memoryview, repair: bool = False
) -> Iterator[tuple[str | None, list[str]]]:
    """Yield the heading and tokens of each element that follows a date separator, up to the next sibling ``div``.

    An item is emitted and released from memory as soon as it and the items of all earlier separators are closed.
    """
    page = RepairedPage() if repair else Page()
    pending_sections: deque[Section] = deque()

    def flush_completed_items(at_eof: bool) -> Iterator[tuple[str | None, list[str]]]:
        while pending_sections:
            section = pending_sections[0]
            items = pending_sections[0].items
            if (
                items
                and section.heading is None
                and (span := section.separator.first_span)
            ):
                section.heading = "".join(page.texts_in(span)).strip()
            while items and (at_eof or items[0].end is not None):
                yield section.heading, page.tokens(items.popleft())
            if items:
                next_element = (
                    pending_sections[1].separator
                    if len(pending_sections) > 1
                    else items[0]
                )
                page.forget_texts(before=min(items[0].start, next_element.start))
            if items or (section.is_open() and not at_eof):
                return
            pending_sections.popleft()

    for element in page.read(html):
        parent = element.parent
        if element.tag == "div":
            parent.sections = ()
        for section in parent.sections:
            section.items.append(element)
        if element.is_separator:
            pending_sections.append(Section(element))
            parent.sections += (pending_sections[-1],)
        if parent.sections:
            yield from flush_completed_items(at_eof=False)
    yield from flush_completed_items(at_eof=True)


def read_records(html: str | memoryview) -> Iterator[tuple[str, list[str | None]]]:
    """Yield the tag and cells of each innermost element with exactly one start time and enough tokens for a listing.

    The first cell is a candidate heading: the closest preceding text outside any record.
    """
    page = Page()
    elements = list(page.read(html))
    cumulative_time_counts = [
        0,
        *accumulate(bool(_START_TIME.fullmatch(text)) for text in page.texts),
    ]
    records = {}
    for element in elements:
        end = len(page.texts) if element.end is None else element.end
        if (
            cumulative_time_counts[end] - cumulative_time_counts[element.start] == 1
            and len(page.tokens(element)) >= MIN_TOKENS
        ):
            records[cumulative_time_counts[end]] = element
    heading, position = None, 0
    for element in records.values():
        heading = next(
            filter(
                None, map(str.strip, reversed(page.texts[position : element.start]))
            ),
            heading,
        )
        yield element.tag, [heading, *page.tokens(element)]
        position = element.end


def extract_page_items(html: Column, repair: bool = False) -> Column:
    """Extract a page's items in document order. A null page returns an empty array."""
    read = partial(read_items, repair=repair)
    return _apply_page_parser(
        read, "array<struct<date_text: string, tokens: array<string>>>", html
    )


def extract_page_records(html: Column) -> Column:
    """Extract records from a page with an unknown layout, in document order."""
    return _apply_page_parser(
        read_records, "array<struct<tag: string, cells: array<string>>>", html
    )


def read_in_runs(
    read: Callable[[memoryview], Iterable], pages: pa.Array, list_type: pa.ListType
) -> Iterator[pa.Array]:
    """Parse each page into a list with ``read``, yielding small chunks so memory doesn't grow with the batch size."""
    arrays, buffer, offsets = [], [], [0]
    for page_number, page in enumerate(pages, 1):
        for item in read(memoryview(page.as_buffer() or b"")):
            buffer.append(item)
            if len(buffer) == _ITEM_BATCH_SIZE:
                arrays.append(pa.array(buffer, list_type.value_type))
                buffer = []
        offsets.append(len(arrays) * _ITEM_BATCH_SIZE + len(buffer))
        if arrays or page_number == len(pages):
            arrays.append(pa.array(buffer, list_type.value_type))
            list_array = pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), pa.concat_arrays(arrays), list_type
            )
            arrays, buffer, offsets = [], [], [0]
            yield list_array


def _apply_page_parser(
    read: Callable[[memoryview], Iterable], result_ddl: str, html: Column
) -> Column:
    # Pickle by value so the package doesn't need to be installed on the executors.
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def read_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield from read_in_runs(read, pages, arrow_type)

    # Mark as nondeterministic so the optimizer doesn't copy the UDF into inferred filters and parse each page twice.
    return read_pages.asNondeterministic()(html)
