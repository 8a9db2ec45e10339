"""Synthetic training pages for corpora without labels: placeholder text in a grammar of common site layouts.

Each site uses semantic tags, class names or neither, and applies them inconsistently. Articles range from one line
to many paragraphs, and comments or notices may be longer, so the model cannot rely on length alone. It cannot rely
on names alone either: some are out of vocabulary, and article sections may have misleading ones like "market-share".
"""

from collections.abc import Callable
from random import Random

from airledger.llm.extraction.dom import LABEL_ATTRIBUTE

_MAIN = f' {LABEL_ATTRIBUTE}="1"'
_NOT_MAIN = f' {LABEL_ATTRIBUTE}="0"'

# Per-site probabilities of using (a semantic tag, a descriptive name) for an element.
_MARKUP_PROFILES = [(1, 0.4), (0.9, 0.9), (0.5, 0.6), (0, 0.95), (0, 0), (0, 0)]

# Boilerplate keywords that also appear in the names of elements within an article.
_MISLEADING_NAMES = "advertising comments cookies discussion legal menu popup related search share social".split()


def generate_synthetic_pages(num_pages: int, seed: int = 0) -> list[str]:
    rng = Random(seed)
    return [_SyntheticSite(rng).page() for _ in range(num_pages)]


class _SyntheticSite:
    def __init__(self, rng: Random):
        self._random = rng
        self._uses_tags, self._uses_names = rng.choice(_MARKUP_PROFILES)
        self._paragraph_words = rng.choice([2, 8, 25, 45, 45, 80])
        self._has_slugs = self._chance(0.35)
        self._own_names = rng.choice([0, 0, 0.3, 1])
        self._busyness = rng.uniform(0.4, 1.5)

    def page(self) -> str:
        headline = self._headline()
        detached_headline = headline if self._chance(0.12) else ""
        article = self._article("" if detached_headline else headline)
        after_article = self._some(
            0.35, self._comments, self._links, self._advert, self._teasers, self._form
        )
        main_column = (
            self._some(0.15, self._menu, self._advert)
            + detached_headline
            + article
            + after_article
        )
        if self._chance(0.55):
            main_column = self._part(
                "main", "main content main-content primary", main_column
            )
        columns = [
            main_column,
            *(self._sidebar() for _ in range(2) if self._chance(0.35)),
        ]
        self._random.shuffle(columns)
        top = self._some(0.7, self._header, self._menu) + self._some(
            0.35, self._notice, self._advert
        )
        bottom = self._some(0.2, self._links, self._form, self._advert) + self._some(
            0.95, self._footer
        )
        if not self._uses_tags and self._chance(0.3):
            rows = (
                "<tr>" + "".join(map(self._cell, row))
                for row in ([top], columns, [bottom])
            )
            body = f"<table>{''.join(rows)}</table>"
        else:
            body = self._wrapped(
                top + self._wrapped("".join(columns)) + bottom
            ) + self._some(0.2, self._notice)
        return f"<html><body>{f'<form>{body}</form>' if self._chance(0.05) else body}</body></html>"

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        shuffled = self._random.sample(builders, len(builders))
        return "".join(
            builder()
            for builder in shuffled
            if self._chance(probability * self._busyness)
        )

    def _repeated(
        self,
        min_count: int,
        max_count: int,
        builder: Callable[[], str],
        separator: str = "",
    ) -> str:
        return separator.join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _words(self, median_words: int) -> str:
        return (
            "lorem " * max(1, round(median_words * self._random.lognormvariate(0, 0.7)))
        ).strip()

    def _link(self, median_words: int = 1) -> str:
        return f"<a>{self._words(median_words)}</a>"

    def _prose(self, median_words: int) -> str:
        link = f'<a class="{self._random.choice(_MISLEADING_NAMES)}">{self._words(2)}</a> {self._words(5)}'
        inline_parts = [
            link if self._chance(0.25) else self._link(2),
            f"<b>{self._words(2)}</b>",
        ]
        return " ".join(
            [
                self._words(median_words),
                *(part for part in inline_parts if self._chance(0.2)),
            ]
        )

    def _lines(self, median_words: int, max_paragraphs: int = 2) -> str:
        if self._chance(0.4):
            return self._prose(median_words)
        return self._repeated(
            1, max_paragraphs, lambda: f"<p>{self._prose(median_words)}</p>"
        )

    def _title(self) -> str:
        tag = self._random.choice(["h2", "h3", "h3", "div"])
        return f"<{tag}>{self._words(2)}</{tag}>" if self._chance(0.55) else ""

    def _unknown_word(self) -> str:
        return "q" + "".join(self._random.choices("aeiouklmnrst", k=5))

    def _name(self, names: str, is_descriptive: bool) -> str:
        """Pick one of ``names``, sometimes with a random prefix. If not descriptive, return a random word or ``""``."""
        if not is_descriptive:
            return self._unknown_word() if self._chance(self._own_names) else ""
        name = self._random.choice(names.split())
        return (
            f"{self._unknown_word()}-{name}"
            if self._chance(self._own_names / 3)
            else name
        )

    def _slug(self, num_words: int = 2) -> str:
        """Build an id attribute that mimics a heading slug and may contain a boilerplate keyword."""
        first_word = (
            self._random.choice(_MISLEADING_NAMES)
            if self._chance(0.6)
            else self._unknown_word()
        )
        slug = "-".join([first_word, self._unknown_word()][:num_words])
        return f' id="{slug}"' if self._has_slugs else ""

    def _part(self, tag: str, names: str, inner: str, label: str = "") -> str:
        """Build an element with a semantic tag, a descriptive name, both or neither."""
        tag = tag if self._chance(self._uses_tags) else "div"
        is_descriptive = self._chance(
            0.97 if self._uses_names and tag in ("div", "section") else self._uses_names
        )
        attribute = "id" if self._chance(0.2) else "class"
        return f'<{tag} {attribute}="{self._name(names, is_descriptive)}"{label}>{inner}</{tag}>'

    def _wrapped(self, inner: str) -> str:
        while self._chance(0.35):
            inner = self._part(
                "div",
                "wrapper container row page grid inner site-content has-ads right-sidebar",
                inner,
            )
        return inner

    def _cell(self, inner: str) -> str:
        """Wrap the HTML in a table cell. A single ``div`` is converted to a cell instead."""
        if (
            inner.startswith("<div")
            and inner.endswith("</div>")
            and inner.count("<div") == 1
        ):
            return f"<td{inner.removeprefix('<div').removesuffix('</div>')}</td>"
        return f"<td>{inner}</td>"

    def _headline(self) -> str:
        tag = self._random.choice(["h1"] * 4 + ["h2"])
        title = self._link(7) if self._chance(0.06) else self._words(7)
        return f"<{tag}{_MAIN}>{title}</{tag}>" if self._chance(0.9) else ""

    def _article(self, headline: str) -> str:
        if self._chance(0.03):
            return ""
        start_tag, end_tag = self._random.choice(
            [("<p>", "</p>")] * 7 + [("<div>", "</div>"), ("", "<br><br>")]
        )

        def build_paragraph() -> str:
            return f"{start_tag}{self._prose(self._paragraph_words)}{end_tag}"

        length = self._random.choice([0, 1, 1, 2, 3, 4, 6, 9, 16])
        blocks = [
            build_paragraph(),
            *(
                build_paragraph() if self._chance(0.8) else self._extra()
                for _ in range(length)
            ),
        ]
        if self._chance(0.45 if self._has_slugs else 0.2):
            tag, step = self._random.choice(["section", "div"]), self._random.randint(
                1, 3
            )
            sections = (
                self._title() + "".join(blocks[start : start + step])
                for start in range(0, len(blocks), step)
            )
            blocks = [f"<{tag}{self._slug()}>{section}</{tag}>" for section in sections]
        if self._chance(0.45):
            for builder in (
                self._advert,
                self._advert,
                self._links,
                self._notice,
                self._form,
                self._sidebar,
            ):
                if self._chance(
                    0.25
                    if self._uses_names or builder in (self._links, self._form)
                    else 0
                ):
                    blocks.insert(self._random.randint(0, len(blocks)), builder())
        body = "".join(blocks)
        while self._chance(0.3):
            body = self._part("div", "entry-content article-body text inner", body)
        if self._chance(0.2):
            byline = (
                f'<p class="byline"{_NOT_MAIN}>{self._prose(4)}</p>'
                if self._chance(self._uses_names / 2)
                else ""
            )
            headline = self._part("header", "entry-header title", headline + byline)
        inner = (
            headline
            + body
            + self._some(0.12 if self._uses_names else 0, self._footer, self._comments)
        )
        if not self._uses_names and self._chance(0.3):
            return f"<article{_MAIN}>{inner}</article>"
        tag = self._random.choice(["article"] * 4 + ["main"])
        return self._part(
            tag,
            "post article story entry content main post-with-comments",
            inner,
            _MAIN,
        )

    def _extra(self) -> str:
        def build_row() -> str:
            return "<tr>" + self._repeated(2, 3, lambda: f"<td>{self._words(2)}</td>")

        return self._random.choice(
            [
                f"<h2{self._slug(1)}>{self._words(4)}</h2>",
                f"<h2{self._slug()}>{self._words(4)}</h2>",
                "<ul>" + self._repeated(2, 6, lambda: f"<li>{self._link(5)}") + "</ul>",
                "<ul>"
                + self._repeated(2, 5, lambda: f"<li>{self._prose(8)}")
                + "</ul>",
                f"<blockquote>{self._lines(20)}</blockquote>",
                f"<pre>{self._words(20)}</pre>",
                f"<figure><img><figcaption>{self._words(8)}</figcaption></figure>",
                f"<table>{self._repeated(2, 3, build_row)}</table>",
                f"<p>{self._words(3)} {self._repeated(1, 4, lambda: self._link(3), ' lorem ')}</p>",
                f'<p>{self._words(20)} <span class="ad"{_NOT_MAIN}>{self._prose(5)}</span> {self._words(9)}</p>',
            ]
        )

    def _link_list(self, median_words: int) -> str:
        if self._chance(0.35):
            return self._repeated(
                2,
                7,
                lambda: self._link(median_words),
                self._random.choice([" ", " | ", "<br>"]),
            )
        return (
            "<ul>"
            + self._repeated(1, 6, lambda: f"<li>{self._link(median_words)}</li>")
            + "</ul>"
        )

    def _menu(self) -> str:
        return self._part("nav", "nav menu breadcrumbs", self._link_list(1), _NOT_MAIN)

    def _links(self) -> str:
        return self._part(
            "div",
            "related share tags related-posts more",
            self._title() + self._link_list(5),
            _NOT_MAIN,
        )

    def _header(self) -> str:
        site_name = self._link(2) if self._chance(0.6) else self._words(2)
        brand = self._random.choice(
            [f"<h1>{site_name}</h1>", f"<div>{site_name}</div>", site_name]
        )
        inner = brand + self._some(0.4, lambda: f"<p>{self._words(8)}</p>", self._menu)
        return self._part("header", "header masthead main-header", inner)

    def _footer(self) -> str:
        inner = self._some(0.4, lambda: self._link_list(2)) + self._lines(14)
        return self._part("footer", "footer legal footer-content", inner, _NOT_MAIN)

    def _advert(self) -> str:
        inner = (
            self._lines(14, 1)
            if self._chance(0.7 if self._uses_names else 0.3)
            else self._link(8)
        )
        return f'<div class="{self._name("ad adbox", self._uses_names > 0)}"{_NOT_MAIN}>{inner}</div>'

    def _notice(self) -> str:
        tag = "p" if self._chance(0.2) else "div"
        inner = (
            self._prose(25)
            if tag == "p"
            else self._lines(30) + self._some(0.5, self._link)
        )
        return f'<{tag} class="{self._name("notice", self._uses_names > 0)}"{_NOT_MAIN}>{inner}</{tag}>'

    def _form(self) -> str:
        return f"<form{_NOT_MAIN}>{self._title()}{self._lines(10)}<input><input></form>"

    def _teasers(self) -> str:
        def build_teaser() -> str:
            return self._part(
                "article",
                "post teaser card",
                f"<h3>{self._link(6)}</h3>{self._lines(16, 1)}",
            )

        return self._part(
            "section",
            "related recommended more",
            self._title() + self._repeated(2, 4, build_teaser),
        )

    def _sidebar(self) -> str:
        def build_widget() -> str:
            inner = self._title() + (
                self._link_list(4) if self._chance(0.55) else self._lines(30, 3)
            )
            return (
                self._part("div", "widget box widget-content text", inner)
                if self._chance(0.5)
                else inner
            )

        inner = self._repeated(1, 3, build_widget) + self._some(
            0.15, self._advert, self._teasers
        )
        return self._part("aside", "sidebar rail main-sidebar", inner, _NOT_MAIN)

    def _comments(self) -> str:
        median_words = self._random.choice([10, 25, 60])
        has_author = self._chance(0.7)
        tag = self._random.choice(["div", "div", "article", "li", "p"])

        def build_comment() -> str:
            if tag == "p":
                return f"<p>{self._prose(median_words)}</p>"
            inner = (
                f"<div>{self._link()} {self._words(3)}</div>" if has_author else ""
            ) + self._lines(median_words)
            return (
                f"<li>{inner}</li>"
                if tag == "li"
                else self._part(tag, "comment comment-body item", inner)
            )

        inner = (
            self._title()
            + self._repeated(1, 7, build_comment)
            + self._some(0.3, self._form)
        )
        return self._part(
            "section", "comments discussion post-comments", inner, _NOT_MAIN
        )
