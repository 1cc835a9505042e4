"""Web pages as blocks of text inside a tree of elements, for telling articles from page furniture."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

from xxhash import xxh3_64_intdigest

BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table
tbody td tfoot th thead tr ul""".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Elements that hold an article's own sentences; inside an article they are never taken for a template.
PROSE = HEADINGS | {"p", "blockquote", "pre", "li", "dt", "dd", "td", "th", "tr", "figcaption", "caption"}
#: Elements without readable text.
SILENT = frozenset("""script style head title noscript template svg math iframe object canvas audio video button select
textarea datalist""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements and roles that are page furniture wherever they stand.
FURNITURE_TAGS = frozenset(("nav", "footer", "aside", "menu", "dialog"))
FURNITURE_ROLES = frozenset("""navigation banner contentinfo complementary search alert alertdialog dialog menu menubar
toolbar""".split())
#: Words in a class or id that name what readers wrote, and other texts than the article.
OTHER_TEXTS = re.compile(r"(?<![a-z])(?:comments?|commentlist|repl(?:y|ies)|respond|disqus|teasers?|related|"
                         r"recommend[a-z]*|promo[a-z]*|ads?|advert[a-z]*|sponsor[a-z]*)(?![a-z])")
#: Words that name furniture, unless the element holds the article.
LAYOUT_NAMES = re.compile(r"(?<![a-z])(?:banner|sidebar|nav|navbar|navigation|menus?|breadcrumbs?|masthead|header|footer|"
                          r"cookies?|consent|gdpr|notices?|alerts?|popup|modal|newsletter|subscri[a-z]*|signup|social|"
                          r"share|sharing|pager|pagination|toolbar|login|search)(?![a-z])")
#: Names that only tell what lies inside, what a page is about, or where its title is.
NO_FURNITURE = re.compile(r"(?<!\S)(?:(?:article|entry|post|story|title|page)-(?:[a-z]+-)*header\S*"
                          r"|(?:has|with|without|no|is|tag|category)-\S+)")

#: Start tags that end an open element of the same group, and what such an end does not cross.
_ENDS_ITSELF = {tag: group for group in (("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("tbody", "thead", "tfoot"))
                for tag in group}
_BORDERS = {"li": {"ul", "ol", "menu", "dir"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"},
            "th": {"tr", "table"}, "tbody": {"table"}, "thead": {"table"}, "tfoot": {"table"}}
_SCOPE = frozenset(("table", "td", "th", "caption"))

FURNITURE, LAYOUT, REGION = 1, 2, 3


@dataclass
class Element:
    """An open or finished element: its place in the tree and a hash of all that it holds."""

    tag: str
    parent: int
    kind: int = 0
    in_region: bool = False
    silent: bool = False
    content: int = 0
    has_text: bool = False

    def add(self, part: int) -> None:
        self.content = xxh3_64_intdigest(part.to_bytes(8, "little"), self.content)


@dataclass
class Page:
    """The readable blocks of a page, in order, and the elements that hold them; parents come first."""

    blocks: list[str] = field(default_factory=list)
    owners: list[int] = field(default_factory=list)
    elements: list[Element] = field(default_factory=lambda: [Element("", -1)])
    title: str = ""


class PageReader(HTMLParser):
    """Builds a :class:`Page`; missing and misplaced end tags are taken as browsers take them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Page()
        self.open = [0]
        self.text: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
            return
        if tag in BLOCKS:
            self._end_block()
            self._end_implied(tag)
        if tag in VOID:
            return
        elements, above = self.page.elements, self.open[-1]
        kind = self._kind(tag, dict(attrs))
        if tag in BLOCKS or tag in SILENT or kind or tag == elements[above].tag:
            if kind and tag not in SILENT:
                self._end_block()
            if kind == REGION:
                self._clear_layout()
            elements.append(Element(tag, above, kind, elements[above].in_region or kind == REGION,
                                    elements[above].silent or tag in SILENT))
            self.open.append(len(elements) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # browsers ignore the slash of elements that need an end tag

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        self._close((tag,), _SCOPE - {tag})

    def handle_data(self, data: str) -> None:
        element = self.page.elements[self.open[-1]]
        if element.tag == "title" and not self.page.title:
            self.page.title = data
        if not element.silent:
            self.text.append(data)

    def finish(self) -> Page:
        self.close()
        self._end_block()
        self._close(("",), frozenset())
        return self.page

    def _kind(self, tag: str, values: dict[str, str | None]) -> int:
        """What the markup says about an element: furniture, furniture unless it holds the article, or the article."""
        if tag in HEADINGS or tag in SILENT or tag in ("html", "body"):
            return 0
        in_region = self.page.elements[self.open[-1]].in_region
        names = f"{values.get('class') or ''} {'' if tag in PROSE else values.get('id') or ''}".strip()
        names = names and NO_FURNITURE.sub(" ", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", names).lower().replace("_", "-"))
        if tag in FURNITURE_TAGS or values.get("role") in FURNITURE_ROLES or OTHER_TEXTS.search(names):
            return FURNITURE
        if tag in ("article", "main") or values.get("role") == "main":
            return REGION
        if in_region:
            names = names.replace("header", "")
        return LAYOUT if tag == "form" or tag == "header" and not in_region or LAYOUT_NAMES.search(names) else 0

    def _clear_layout(self) -> None:
        """Elements around the article are no furniture, whatever their names."""
        around = [self.page.elements[place] for place in self.open]
        if all(element.kind != FURNITURE for element in around):
            for element in around:
                element.kind = 0 if element.kind == LAYOUT else element.kind

    def _end_implied(self, tag: str) -> None:
        self._close(("p",), _SCOPE)
        if tag in _ENDS_ITSELF:
            self._close(_ENDS_ITSELF[tag], _BORDERS[tag])

    def _close(self, tags: tuple[str, ...], borders: frozenset[str] | set[str]) -> None:
        """End the innermost open element of ``tags``, and all inside it, unless a border lies between."""
        elements = self.page.elements
        for place in range(len(self.open) - 1, -1, -1):
            tag = elements[self.open[place]].tag
            if tag in tags:
                break
            if tag in borders:
                return
        else:
            return
        if elements[self.open[place]].tag not in SILENT:
            self._end_block()
        while len(self.open) > max(place, 1):
            done = elements[self.open.pop()]
            above = elements[self.open[-1]]
            if done.has_text:
                above.has_text = True
                above.add(xxh3_64_intdigest(done.tag.encode(), done.content))

    def _end_block(self) -> None:
        words = "".join(self.text).split()
        self.text.clear()
        if words:
            block = " ".join(words)
            self.page.blocks.append(block)
            self.page.owners.append(self.open[-1])
            element = self.page.elements[self.open[-1]]
            element.has_text = True
            element.add(xxh3_64_intdigest(block.encode("utf-8", "surrogatepass")))


def read_page(html: str | None) -> Page:
    """The blocks and elements of a page; a null or empty page has none.

    A tag that the end of the page cuts off is dropped.
    """
    html = html or ""
    last = html.rfind("<")
    if last >= 0 and ">" not in html[last:] and (html[last + 1:last + 2].isalpha() or html[last + 1:last + 2] in ("/", "!", "?")):
        html = html[:last]
    reader = PageReader()
    reader.feed(html)
    return reader.finish()
