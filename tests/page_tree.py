"""Simple tree-based reference implementation used to verify the library's HTML extraction."""

from html.parser import HTMLParser

from tests.support import read_table

VOID_TAGS = {"br", "hr", "img", "meta", "input", "link"}


class HtmlTreeParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.path = [{"tag": None, "classes": [], "children": []}]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        node = {
            "tag": tag,
            "classes": (dict(attrs).get("class") or "").split(),
            "children": [],
        }
        self.path[-1]["children"].append(node)
        if tag not in VOID_TAGS:
            self.path.append(node)

    def handle_endtag(self, tag):
        if depths := [
            depth for depth, node in enumerate(self.path) if node["tag"] == tag
        ]:
            del self.path[depths[-1] :]

    def handle_comment(self, data):
        self.path[-1]["children"].append(None)

    handle_decl = handle_pi = handle_comment

    def handle_data(self, data):
        children = self.path[-1]["children"]
        children.append(
            children.pop() + data
            if children and isinstance(children[-1], str)
            else data
        )


def texts(node):
    if isinstance(node, str):
        return [node]
    return (
        [text for child in node["children"] for text in texts(child)]
        if node and node["tag"] not in ("script", "style")
        else []
    )


def iter_descendants(node):
    """Yield each descendant element with its following siblings."""
    elements = [child for child in node["children"] if isinstance(child, dict)]
    for index, element in enumerate(elements):
        yield element, elements[index + 1 :]
        yield from iter_descendants(element)


def parse_html_items(html):
    items = []
    for element, siblings in iter_descendants(HtmlTreeParser(html or "").path[0]):
        if "dateSeparator" in element["classes"]:
            spans = [
                "".join(texts(descendant)).strip()
                for descendant, _ in iter_descendants(element)
                if descendant["tag"] == "span"
            ]
            for sibling in siblings[
                : [*(sibling["tag"] for sibling in siblings), "div"].index("div")
            ]:
                items.append(
                    (
                        spans[0] if spans else None,
                        tuple(filter(None, map(str.strip, texts(sibling)))),
                    )
                )
    return items


def parse_html_listings(html):
    """Yield (item number, heading, time, sport, teams, competition) for each listing."""
    for item_no, (heading, tokens) in enumerate(parse_html_items(html)):
        if len(tokens) >= 4:
            parts = tokens[3].split(":")
            yield item_no, heading, *tokens[:2], *(
                tokens[3:5] if len(tokens) > 4 else (parts[-1], parts[0])
            )


def compute_pending_listings(data_dir):
    ingested_days = {row[1] for row in read_table(data_dir, "raw_listings")}
    known_channels = {source for source, _ in read_table(data_dir, "channel_aliases")}
    return [
        (page_id, item_no, day, *fields, channel)
        for page_id, day, channel, _, html in read_table(data_dir, "guide_pages")
        if day not in ingested_days and channel in known_channels
        for item_no, *fields in parse_html_listings(html)
    ]
