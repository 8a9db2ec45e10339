"""HTML standard rules for implicitly closing elements whose end tags are omitted."""

from typing import NamedTuple


class Scope(NamedTuple):
    """The innermost open element in ``tags`` can be closed only if no boundary tag (``shields``) is open inside it."""

    tags: frozenset[str]
    shields: frozenset[str]


def _make_scope(tags: str, boundary_tags: str) -> Scope:
    return Scope(frozenset(tags.split()), frozenset(boundary_tags.split()))


# The standard's block elements, excluding the four that don't prevent an enclosing list item from being closed.
_BLOCK_TAGS = (
    "article aside blockquote center dd details dir dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hgroup hr li listing main menu nav ol pre search section summary table ul xmp"
)
# Tags nested in a boundary element can't close anything outside it. Table elements have their own boundary set.
_SCOPE_BOUNDARY_TAGS = "applet caption html marquee object table td template th"
_TABLE_BOUNDARY_TAGS = "html table template"
_TABLE_SECTIONS = "caption colgroup tbody tfoot thead"
_LIST_ITEM_BOUNDARY_TAGS = (
    f"{_BLOCK_TAGS} {_SCOPE_BOUNDARY_TAGS} {_TABLE_SECTIONS} body button select tr"
)

# Maps elements with an optional end tag, innermost first, to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    _make_scope("option", "datalist select"): "optgroup option",
    _make_scope("optgroup", "select"): "optgroup",
    _make_scope("rp rt", "ruby"): "rp rt",
    _make_scope(
        "p", f"{_SCOPE_BOUNDARY_TAGS} button"
    ): f"{_BLOCK_TAGS} address dialog div p",
    _make_scope("li", _LIST_ITEM_BOUNDARY_TAGS): "li",
    _make_scope("dd dt", _LIST_ITEM_BOUNDARY_TAGS): "dd dt",
    _make_scope(
        "caption colgroup td th", _TABLE_BOUNDARY_TAGS
    ): f"{_TABLE_SECTIONS} td th tr",
    _make_scope("tr", _TABLE_BOUNDARY_TAGS): f"{_TABLE_SECTIONS} tr",
    _make_scope("tbody tfoot thead", _TABLE_BOUNDARY_TAGS): _TABLE_SECTIONS,
}

# The scope in which an end tag must match an open element, so an unmatched one in a nested list or table is ignored.
END_TAG_SCOPES = {
    "p": _make_scope("p", f"{_SCOPE_BOUNDARY_TAGS} button"),
    "li": _make_scope("li", f"{_SCOPE_BOUNDARY_TAGS} ol ul"),
    **{tag: _make_scope(tag, _SCOPE_BOUNDARY_TAGS) for tag in ("dd", "dt")},
    **{
        tag: _make_scope(tag, _TABLE_BOUNDARY_TAGS)
        for tag in ("tbody", "td", "tfoot", "th", "thead", "tr")
    },
}


def _index_scopes_by_tag(
    tags_by_scope: dict[Scope, set[str]],
) -> dict[str, list[Scope]]:
    tags = set().union(*tags_by_scope.values())
    return {
        tag: [scope for scope, scope_tags in tags_by_scope.items() if tag in scope_tags]
        for tag in tags
    }


# Lookups by start tag: the scopes it implicitly closes, and the scopes that track it as an element or a boundary.
SCOPES_CLOSED_BY_TAG = _index_scopes_by_tag(
    {
        scope: set(start_tags.split())
        for scope, start_tags in _IMPLICITLY_CLOSED_BY.items()
    }
)
SCOPES_TRACKING_TAG = _index_scopes_by_tag(
    {
        scope: scope.tags | scope.shields
        for scope in (*_IMPLICITLY_CLOSED_BY, *END_TAG_SCOPES.values())
    }
)
