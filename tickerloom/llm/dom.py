"""A lenient HTML parser that builds a tree of block elements with visible text in the leaves."""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from html import unescape
from typing import NamedTuple
from zlib import crc32

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset("""
    address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul
    """.split())
# Elements whose content is not readable text.
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("p", *HEADINGS), HEADINGS),
}

# Element roles inferred from the markup. FURNITURE is boilerplate; SUSPECT is possible boilerplate.
FURNITURE = "furniture"
SUSPECT = "suspect"
ARTICLE = "article"
MAIN = "main"
TAG_ROLES = {
    **dict.fromkeys("aside dialog footer form header menu nav".split(), FURNITURE),
    "article": ARTICLE,
    "main": MAIN,
}
# Words in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_WORDS = frozenset("""
    ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies footer header masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo related replies share sidebar
    signup social sponsor sponsored subscribe toolbar widget
    """.split())
# A name counts as boilerplate only if its remaining words are layout words, as in "share-bar".
# With any other word, as in "market-share", it may describe the content and is only SUSPECT.
LAYOUT_WORDS = frozenset("""
    area articles bar block body bottom box button buttons container content form global inline
    inner item items left link links list main page panel posts primary reader right section site
    slot stories text thread top unit user wrap wrapper
    """.split())

_TITLE = re.compile(r"<title(?:\s[^<>]*+)?>([^<]*+)", re.IGNORECASE)
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?][^>]*+>?
         )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RELEVANT_ATTRIBUTE = re.compile(
    r"class|\bid\b|role|hidden|style|itemprop", re.IGNORECASE
)
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Modifier classes that describe an element's context or topic, such as "has-sidebar".
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")


class Node(NamedTuple):
    """A block element or text run, with statistics aggregated over its ``n_nodes`` subtree nodes.

    ``label`` is the tag plus the first word of its class or id. ``size`` is the character count and
    ``n_linked`` the count inside links. ``is_title`` marks a leaf that is an ``h1`` or matches more
    than half of the page title.
    """

    tag: str
    label: str
    role: str | None
    n_nodes: int
    size: int
    n_linked: int
    digest: int
    is_title: bool

    @property
    def is_leaf(self) -> bool:
        """Whether the node has no children."""
        return self.n_nodes == 1


# A page's nodes in document order, without text. The flat layout supports trees of any depth.
Outline = Sequence[Node]


class Page(NamedTuple):
    """A parsed page: its outline and the leaf texts, indexed by node."""

    outline: Outline
    texts: Sequence[str]


def children(outline: Outline, parent: int) -> Iterator[int]:
    """Yield the indices of a node's direct children."""
    index = parent + 1
    stop = parent + outline[parent].n_nodes
    while index < stop:
        yield index
        index += outline[index].n_nodes


def parse_html(html: str) -> Page:
    """Parse HTML into a page, merging inline markup into its block and dropping empty blocks."""
    builder = _TreeBuilder()
    tokens = _MARKUP.split(html.lstrip("\ufeff"))
    builder.add_text(tokens[0])
    for closing, tag, attributes, text in zip(
        *(tokens[offset::5] for offset in range(2, 6))
    ):
        if closing:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    title = _TITLE.search(html)
    return _flatten_tree(
        builder.finish(), " ".join(_unescape_html(title[1]).split()) if title else ""
    )


class _Element:
    def __init__(self, tag: str, label: str, role: str | None = None) -> None:
        self.tag, self.label, self.role = tag, label, role
        self.children: list[_Element] = []
        self.text, self.n_linked = "", 0


def _flatten_tree(root: _Element, title: str) -> Page:
    preorder, stack, nodes = [], [root], {}
    while stack:
        preorder.append(stack.pop())
        stack += reversed(preorder[-1].children)
    for element in reversed(preorder):
        if element.children:
            *_, n_nodes, sizes, n_linked, digests, _ = zip(
                *map(nodes.get, element.children)
            )
            stats = 1 + sum(n_nodes), sum(sizes), sum(n_linked), hash(digests), False
        else:
            text = element.text
            is_title = element.tag == "h1" or (
                2 * len(text) > len(title) and text in title
            )
            stats = 1, len(text), element.n_linked, crc32(text.encode()), is_title
        nodes[element] = Node(element.tag, element.label, element.role, *stats)
    return Page(
        [nodes[element] for element in preorder], [element.text for element in preorder]
    )


class _TreeBuilder:
    def __init__(self) -> None:
        self._open = [_Element("body", "body")]
        self._n_open: Counter[str] = Counter()
        self._run: list[str] = []
        self._n_linked = 0
        # Stack depth where the current link or ignored element opened. Both close with their block.
        self._link_depth = self._unread_depth = 0
        self._unread_tags: list[str] = []

    def add_text(self, text: str) -> None:
        if not self._unread_tags:
            self._run.append(_unescape_html(text) if "&" in text else text)
            if self._link_depth:
                self._n_linked += len(self._run[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_run()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            self._open.append(_Element(tag, *_classify_element(tag, attributes)))
            self._n_open[tag] += 1
        elif tag == "br":
            self._run.append(" ")
        elif tag == "hr":
            self._end_run()
        elif tag not in VOID_TAGS and tag not in ("html", "head", "body"):
            self._start_inline(tag, attributes)

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_run()
            n_open_before = self._n_open[tag]
            while 0 < n_open_before == self._n_open[tag]:
                self._close()
        elif tag in self._unread_tags[:1]:
            self._unread_tags.pop()
        elif tag == "a":
            self._link_depth = 0

    def finish(self) -> _Element:
        self._end_run()
        while len(self._open) > 1:
            self._close()
        return self._open[0]

    def _start_inline(self, tag: str, attributes: str) -> None:
        if self._unread_tags:
            if tag == self._unread_tags[0]:
                self._unread_tags.append(tag)
        elif (
            tag in IGNORED_TAGS
            or _classify_element(tag, attributes, self._n_open["pre"])[1] == FURNITURE
        ):
            if not attributes.endswith("/"):
                self._unread_tags, self._unread_depth = [tag], len(self._open)
        elif tag == "a" and "href" in attributes.lower():
            self._link_depth = len(self._open)

    def _end_run(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                leaf = _Element("", "")
                leaf.text, leaf.n_linked = text, min(self._n_linked, len(text))
                self._open[-1].children.append(leaf)
            self._run, self._n_linked = [], 0

    def _close(self) -> None:
        node = self._open.pop()
        self._n_open[node.tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        if len(self._open) < self._unread_depth:
            self._unread_tags, self._unread_depth = [], 0
        if node.children:
            self._open[-1].children.append(node)
        if len(node.children) == 1 and not node.children[0].tag:
            text_node = node.children.pop()
            node.text, node.n_linked = text_node.text, text_node.n_linked


def _unescape_html(text: str) -> str:
    """Decode character references, replacing numeric ones that may exceed Python's digit limit."""
    return unescape(re.sub(r"&#\d{100,};?", "\ufffd", text))


def _classify_element(
    tag: str, attributes: str, in_code: int = 0
) -> tuple[str, str | None]:
    """Return an element's label and role.

    Boilerplate words are ignored on headings and inside code, where names describe the content.
    """
    role = TAG_ROLES.get(tag)
    if not attributes or not _RELEVANT_ATTRIBUTE.search(attributes):
        return tag, role
    attrs = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    name_words = [
        re.findall("[a-z]+", name) for name in _MODIFIER_CLASS.sub("", names).split()
    ]
    boilerplate_qualifiers = [
        set(words) - BOILERPLATE_WORDS
        for words in name_words
        if BOILERPLATE_WORDS & set(words)
    ]
    is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    if is_hidden or _INVISIBLE_STYLE.search(attrs.get("style", "")):
        role = FURNITURE
    elif (
        role == MAIN
        or attrs.get("role") == "main"
        or attrs.get("itemprop") == "articlebody"
    ):
        role = role or MAIN
    elif boilerplate_qualifiers and tag not in HEADINGS and not in_code:
        role = (
            FURNITURE
            if any(qualifiers <= LAYOUT_WORDS for qualifiers in boilerplate_qualifiers)
            else role or SUSPECT
        )
    # A heading or section id is a page-specific anchor, so leave it out of the label.
    is_anchor = "class" not in attrs and (tag in HEADINGS or tag == "section")
    words = [] if is_anchor else [word for words in name_words for word in words]
    return ".".join([tag, *words[:1]]), role
