"""Parse HTML pages into a forest of block elements, with text runs as leaf nodes.

The parser accepts any string: it tolerates missing or unmatched end tags and runs in linear time on malformed HTML.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from enum import IntEnum
from html import unescape
from zlib import crc32

from airledger.functions.markup import VOID_TAGS

# In training pages, "1" labels main content elements and "0" labels boilerplate nested inside them.
LABEL_ATTRIBUTE = "data-main"

# Flags derived from an element's tag and attributes, each one bit in a node's ``marks``. The HINT flags mean
# that a boilerplate keyword appears alongside unknown words, as in the slug "binary-search".
Mark = IntEnum(
    "Mark",
    "RUN HEADLINE HEADING PARAGRAPH LIST CELL QUOTE ARTICLE MAIN HEADER FORM FURNITURE SECTION LINK "
    "NAMED_OTHER HINT_IN_CLASS HINT_IN_ID NAMED_CONTENT NAMED_HEADER NAMED_FURNITURE NAMED_COMMENTS",
    start=0,
)


def _build_bitmasks(words_by_mark: dict[Mark, str]) -> dict[str, int]:
    return {
        word: 1 << mark
        for mark, words in words_by_mark.items()
        for word in words.split()
    }


_TAG_MARKS = _build_bitmasks(
    {
        Mark.HEADLINE: "h1",
        Mark.HEADING: "h2 h3 h4 h5 h6",
        Mark.PARAGRAPH: "p",
        Mark.LIST: "dd dl dt li ol ul",
        Mark.CELL: "caption table tbody td tfoot th thead tr",
        Mark.QUOTE: "blockquote figcaption figure pre",
        Mark.ARTICLE: "article",
        Mark.MAIN: "main",
        Mark.HEADER: "header",
        Mark.FORM: "fieldset form",
        Mark.FURNITURE: "address aside dialog footer menu nav",
        Mark.SECTION: "section",
    }
)

# Keywords in class names, ids, ARIA roles and microdata: English first, then German, French and Spanish.
_NAME_MARKS = _build_bitmasks(
    {
        Mark.NAMED_CONTENT: """
        article blog body content entry main post prose story text
        artikel beitrag inhalt contenu texte articulo contenido texto
    """,
        Mark.NAMED_HEADER: "banner head header masthead topbar kopf kopfzeile entete cabecera",
        Mark.NAMED_FURNITURE: """
        ad ads adsense advert advertisement advertising alert aside breadcrumb breadcrumbs byline complementary consent
        contentinfo cookie cookies copyright cta dialog disclaimer foot footer gdpr legal login menu modal nav navbar
        navigation newsletter notice overlay pager pagination paywall popular popup promo rail recommended related
        search share sharing side sidebar signup skip social sponsor sponsored subscribe tags teaser toolbar trending
        widget
        anzeige fuss fusszeile hinweis impressum menue navi seitenleiste teilen werbung
        partage pied pub publicite anuncio aviso compartir lateral publicidad relacionados
    """,
        Mark.NAMED_COMMENTS: """
        comment comments discussion disqus feedback replies reply respond responses
        kommentar kommentare commentaire commentaires comentario comentarios
    """,
    }
)

# Neutral words that only describe position or structure, so a name is classified by its other words.
_LAYOUT_WORDS = """
    area bar block bottom box buttons col column container inner item items js left link links list module outer page
    panel posts primary right secondary section site slot thread top unit wrap wrapper zone
"""
_KNOWN_WORDS = {*_NAME_MARKS, *_LAYOUT_WORDS.split()}
_BOILERPLATE_NAMES = 1 << Mark.NAMED_FURNITURE | 1 << Mark.NAMED_COMMENTS

# Boilerplate keywords that are also common headings. After a sibling section with a slug, such an id is only a hint.
_TOPICS = {
    *"advertising consent cookies discussion feedback legal navigation responses search sharing".split()
}

# Attributes whose values name an element. On sites with generated class names, only the later ones are informative.
_NAME_ATTRIBUTES = (
    "class",
    "id",
    "itemprop",
    "role",
    "aria-label",
    "data-component",
    "data-module",
    "data-testid",
)

# Number of feature hashing buckets. Every word in a name is hashed, so the model can learn site-specific names.
TOKEN_BITS = 24

_BLOCK_TAGS = {
    *_TAG_MARKS,
    *"body center details div hgroup hr html legend summary".split(),
}
_NON_TEXT_TAGS = {
    *"audio button canvas datalist noscript object select svg template video".split()
}

# Maps a start tag to the open elements it implicitly closes. Any block tag also closes an open paragraph.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+"""
_TOKEN = re.compile(
    rf"""
    <(script|style|title|textarea|iframe|noframes)(?=[\s/>]) {_ATTRIBUTES} (?<!/)> .*? (?: </\1\b[^>]*>? | \Z )
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
    | <!-- (?: -?> | .*? (?: --!?> | \Z ) )
    | <[!?/][^>]*>?
    | (?P<text> (?: [^<]++ | <(?![a-z!?/]) )++ )
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)\s*+(?:=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names such as "has-sidebar" or "nav-open" describe an element's contents or state, not its role.
_STATE_WORDS = {"closed", "enabled", "has", "no", "open", "with", "without"}
_AD_ATTRIBUTE = re.compile(
    r"data-ad(?:-?(?:client|format|id|name|position|size|slot|unit))?"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integer strings with thousands of digits. Truncating to eight is safe: that exceeds any code point.
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


class Forest:
    """DOM nodes of multiple pages in document order. A node's subtree is the index range ``[node, end[node])``."""

    def __init__(self) -> None:
        self.roots: list[int] = []
        self.parent: list[int] = []
        self.end: list[int] = []
        self.marks: list[int] = []
        self.tokens: list[int] = []
        self.inline_tags: list[int] = []
        self.link_chars: list[int] = []
        self.is_labelled: list[bool] = []
        # Maps each text run to its block id and text fragments. Inline boilerplate splits a block into several runs.
        self.runs: dict[int, tuple[int, list[str]]] = {}

    def add_node(
        self, parent: int, marks: int, is_labelled: bool, tokens: int = 0
    ) -> int:
        self.parent.append(parent)
        self.end.append(len(self.parent))
        self.marks.append(marks)
        self.tokens.append(tokens)
        self.inline_tags.append(0)
        self.link_chars.append(0)
        self.is_labelled.append(is_labelled)
        return len(self.parent) - 1

    def add_page(self, html: str) -> None:
        parser = _DomParser(self)
        for _, end_slash, tag, attributes, text in _TOKEN.findall(
            html.removeprefix("\ufeff")
        ):
            if text:
                parser.text(text)
            elif end_slash:
                parser.end_tag(tag.lower())
            elif tag:
                parser.start_tag(tag.lower(), attributes)
        parser.close_from(0)


class _DomParser:
    def __init__(self, forest: Forest):
        self._forest = forest
        forest.roots.append(forest.add_node(len(forest.parent), 0, False))
        # Stack of open elements: (tag, nearest node, stack index of the nearest block, is hidden).
        self._open = [("", forest.roots[-1], 0, False)]
        self._places: dict[str, list[int]] = defaultdict(list, {"": [0]})
        self._holds_slugs: set[int] = set()
        self._run: int | None = None
        self._blocks = 0

    def start_tag(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block and not self._places["noscript"]:
            while (
                block_tag := self._open[self._open[-1][2]][0]
            ) == "p" or block_tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self.close_from(self._open[-1][2])
            self._end_block()
        elif tag == "a":
            self.end_tag("a")
        _, node, block_index, is_hidden = self._open[-1]
        if tag == "br":
            self.text(" ")
        if tag in VOID_TAGS or tag in _NON_TEXT_TAGS and attributes.endswith("/"):
            self._forest.inline_tags[node] += 1
            return
        follows_slug = tag == "section" and node in self._holds_slugs
        marks, tokens, hidden_by_attribute, label = _parse_attributes(
            tag, attributes, follows_slug
        )
        if tag == "section" and marks & (1 << Mark.NAMED_OTHER | 1 << Mark.HINT_IN_ID):
            self._holds_slugs.add(node)
        is_hidden = is_hidden or hidden_by_attribute or tag in _NON_TEXT_TAGS
        if tag in ("html", "body") or self._places["pre"] or self._places["code"]:
            marks = 0
        if not is_hidden and (is_block or marks & _BOILERPLATE_NAMES):
            is_labelled = (
                self._forest.is_labelled[node] if label is None else label == "1"
            )
            marks |= 1 << Mark.LINK if tag == "a" else _TAG_MARKS.get(tag, 0)
            node, self._run = (
                self._forest.add_node(node, marks, is_labelled, tokens),
                None,
            )
        else:
            self._forest.inline_tags[node] += 1
        self._places[tag].append(len(self._open))
        self._open.append(
            (tag, node, len(self._open) if is_block else block_index, is_hidden)
        )

    def end_tag(self, tag: str) -> None:
        stack_indices = self._places[tag]
        # An inline end tag must not close a block that was opened inside the inline element.
        if stack_indices and (
            tag in _BLOCK_TAGS
            or tag in _NON_TEXT_TAGS
            or stack_indices[-1] > self._open[-1][2]
        ):
            self.close_from(stack_indices[-1])
        elif tag in ("br", "p"):
            self.text(" ")

    def close_from(self, stack_index: int) -> None:
        while len(self._open) > stack_index:
            tag, node, _, is_hidden = self._open.pop()
            self._places[tag].pop()
            self._forest.end[node] = len(self._forest.end)
            if tag in _BLOCK_TAGS and not is_hidden:
                self._end_block()
            elif self._open and self._open[-1][1] != node:
                self._run = None

    def text(self, text: str) -> None:
        forest, (_, node, _, is_hidden) = self._forest, self._open[-1]
        if is_hidden:
            return
        if "&" in text:
            text = unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))
        if self._run is None:
            if not text.strip():
                self._blocks += 1
                return
            self._run = forest.add_node(node, 1 << Mark.RUN, forest.is_labelled[node])
            forest.runs[self._run] = self._blocks, []
        forest.runs[self._run][1].append(text)
        if self._places["a"]:
            forest.link_chars[self._run] += len(text.strip())

    def _end_block(self) -> None:
        self._run = None
        self._blocks += 1


def _parse_attributes(
    tag: str, raw_attributes: str, follows_slug: bool
) -> tuple[int, int, bool, str | None]:
    """Return an element's marks, hashed name tokens, hidden flag and training label."""
    if not raw_attributes:
        return 0, 0, False, None
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attributes)
    }
    if _TAG_MARKS.get(tag, 0) & (1 << Mark.HEADLINE | 1 << Mark.HEADING):
        # Ignore a heading's id, which only repeats its text.
        attributes.pop("id", None)
    marks = tokens = 0
    for attribute, name in _iter_element_names(attributes):
        words = {
            part
            for word in _NAME_WORD.findall(name)
            for part in _split_compound_word(word.lower())
        }
        if attribute == "id" and follows_slug and name.lower() in _TOPICS:
            marks |= 1 << Mark.HINT_IN_ID
        else:
            marks |= _name_marks(
                words,
                (
                    Mark.HINT_IN_ID
                    if attribute in ("id", "aria-label")
                    else Mark.HINT_IN_CLASS
                ),
            )
        for word in words:
            tokens |= 1 << crc32(word.encode()) % TOKEN_BITS
    is_hidden = (
        "hidden" in attributes
        or "style" in attributes
        and bool(_HIDDEN_STYLE.search(attributes["style"]))
    )
    return marks, tokens, is_hidden, attributes.get(LABEL_ATTRIBUTE)


def _iter_element_names(attributes: dict[str, str]) -> Iterator[tuple[str, str]]:
    """Yield an element's ``(attribute, name)`` pairs. Ad slot attributes such as ``data-ad`` yield the name "ad"."""
    for attribute, value in attributes.items():
        if attribute in _NAME_ATTRIBUTES:
            yield from (
                (attribute, name)
                for name in ([value] if attribute == "aria-label" else value.split())
            )
        elif _AD_ATTRIBUTE.fullmatch(attribute):
            yield attribute, "ad"


def _split_compound_word(word: str) -> tuple[str, ...]:
    """Split an unknown compound such as "adslot" into two known words, or return the word unsplit."""
    splits = ((word[:i], word[i:]) for i in range(2, min(len(word), 16)))
    return (
        (word,)
        if word in _KNOWN_WORDS
        else next(filter(_KNOWN_WORDS.issuperset, splits), (word,))
    )


def _name_marks(words: set[str], hint: Mark) -> int:
    marks = 0
    for word in () if words & _STATE_WORDS else words:
        marks |= _NAME_MARKS.get(word, 0)
    if words <= _KNOWN_WORDS:
        return marks
    return marks & ~_BOILERPLATE_NAMES | 1 << (
        hint if marks & _BOILERPLATE_NAMES else Mark.NAMED_OTHER
    )
