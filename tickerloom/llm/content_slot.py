"""Locate the main content slot among the parts of a page that vary across its host.

Ads, teasers and reader comments also vary. Aggregated over a host's aligned pages, the content slot
is the one with the non-template prose and the title, even if individual pages disagree. A page with
no wrapper has only its own evidence, so its search is more conservative. Everything inside the slot
is kept except template text and nodes that the markup clearly identifies as boilerplate.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from tickerloom.llm.dom import (
    ARTICLE,
    FURNITURE,
    HEADINGS,
    MAIN,
    SUSPECT,
    Outline,
    Page,
    children,
)

MENU_LINK_DENSITY = 0.8
# Score multiplier for a node that contains the page title, or an article or main element.
LANDMARK_FACTOR = 4
# Weight for nodes with a boilerplate-like name, and for article elements with only template text.
WEAK_EVIDENCE_THRESHOLD = 0.1
PARAGRAPH_TAGS = HEADINGS | {"", "p", "pre", "blockquote"}
LAYOUT_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
MENU_TAGS = frozenset("div dl ol section table ul".split())
BARE_LABELS = ("div", "td", "tr")


class ContentEvidence(NamedTuple):
    """Per-subtree signals from non-template text: its non-link size and whether it has a title."""

    prose: Sequence[float]
    titled: Sequence[bool]


class NodeFeatures:
    """Per-node features derived from an outline's markup and links."""

    def __init__(self, outline: Outline) -> None:
        self.outline = outline
        self.below = [list(children(outline, idx)) for idx in range(len(outline))]
        self._landmarks = [
            {node.role, node.tag} & {ARTICLE, MAIN, "h1", "p"} for node in outline
        ]
        for idx in reversed(range(len(outline))):
            self._landmarks[idx].update(
                *(self._landmarks[child] for child in self.below[idx])
            )

        self.furniture = [False] * len(outline)
        in_article = [False] * len(outline)
        for idx, node in enumerate(outline):
            if node.role == FURNITURE and not self._holds_article(idx, in_article[idx]):
                self.furniture[idx] = True
            for child in self.below[idx]:
                self.furniture[child] = self.furniture[idx]
                in_article[child] = in_article[idx] or node.role in (ARTICLE, MAIN)
        self.marked = self.totals([node.role in (ARTICLE, MAIN) for node in outline])

    def totals(self, values: Sequence[float]) -> list[float]:
        """Sum ``values`` over each node's subtree, excluding boilerplate nodes."""
        totals = [0] * len(values)
        for idx in reversed(range(len(values))):
            if not self.furniture[idx]:
                totals[idx] = values[idx] + sum(
                    map(totals.__getitem__, self.below[idx])
                )
        return totals

    def evidence(self, template: Collection[int] = ()) -> ContentEvidence:
        """Compute content evidence from this page alone."""
        nodes = self.outline
        mask = [node.is_leaf and idx not in template for idx, node in enumerate(nodes)]
        prose = self.totals(
            [keep * (node.size - node.n_linked) for keep, node in zip(mask, nodes)]
        )
        titles = self.totals(
            [keep and node.is_title for keep, node in zip(mask, nodes)]
        )
        return ContentEvidence(prose, list(map(bool, titles)))

    def is_menu(self, idx: int) -> bool:
        """Check whether the node is a link-heavy container with no ``h1`` heading."""
        node = self.outline[idx]
        mostly_links = node.n_linked > MENU_LINK_DENSITY * node.size
        return (
            node.tag in MENU_TAGS and mostly_links and "h1" not in self._landmarks[idx]
        )

    def _holds_article(self, idx: int, in_article: bool) -> bool:
        """Check whether apparent boilerplate is really the article header or a page container."""
        node = self.outline[idx]
        landmarks = self._landmarks[idx]
        is_page_container = (
            node.tag in LAYOUT_TAGS and 2 * node.size > self.outline[0].size
        )
        has_title = "h1" in landmarks and (
            in_article or (is_page_container and "p" in landmarks)
        )
        return has_title or MAIN in landmarks


class SlotSearch:
    """Greedy top-down search that descends while one child clearly is or contains the article."""

    def __init__(self, features: NodeFeatures, evidence: ContentEvidence) -> None:
        self._parts = features
        self._nodes = features.outline
        self._prose, self._titled = evidence

    def slot(self) -> int:
        """Return the index of the node where the search stops."""
        idx = 0
        while self._nodes[idx].role != ARTICLE and (
            candidates := self._contenders(idx)
        ):
            best = max(candidates, key=self._rank)
            siblings = [i for i in candidates if i != best and self._prose[i] > 0]
            if self._nodes[best].tag not in LAYOUT_TAGS or not self._is_clear(
                idx, best, siblings
            ):
                break
            idx = best
        return idx

    def _contenders(self, idx: int) -> list[int]:
        features = self._parts
        return [
            i
            for i in features.below[idx]
            if not features.furniture[i] and not features.is_menu(i)
        ]

    def _claim(self, idx: int) -> float:
        node = self._nodes[idx]
        has_landmark = bool(self._parts.marked[idx])
        prose = max(
            self._prose[idx],
            has_landmark * WEAK_EVIDENCE_THRESHOLD * (node.size - node.n_linked),
        )
        weight = (
            WEAK_EVIDENCE_THRESHOLD
            if node.role == SUSPECT and not self._titled[idx]
            else 1
        )
        return weight * prose * LANDMARK_FACTOR ** (self._titled[idx] + has_landmark)

    def _rank(self, idx: int) -> tuple:
        has_landmark = bool(self._parts.marked[idx])
        return has_landmark and self._titled[idx], self._claim(idx), has_landmark

    def _is_clear(self, parent: int, best: int, siblings: Sequence[int]) -> bool:
        sibling_score = sum(map(self._claim, siblings))
        if self._parts.marked[best]:
            return self._titled[best] or self._claim(best) >= sibling_score
        if any(self._continues(sibling, best) for sibling in siblings):
            return False
        return self._stands_out(parent, best, siblings, sibling_score)

    def _stands_out(
        self, parent: int, best: int, siblings: Sequence[int], sibling_score: float
    ) -> bool:
        shares_label = any(
            self._nodes[i].label == self._nodes[best].label for i in siblings
        )
        return self._claim(best) >= 2 * sibling_score and (
            self._titled[best] or not shares_label
        )

    def _continues(self, sibling: int, best: int) -> bool:
        """Check whether a sibling is the title, a paragraph or a section of the same article."""
        node = self._nodes[sibling]
        if node.label == self._nodes[best].label and node.label not in BARE_LABELS:
            return True
        return not self._titled[best] and (
            self._titled[sibling] or node.tag in PARAGRAPH_TAGS
        )


class PooledSlotSearch(SlotSearch):
    """Slot search on a reference outline, using the mean evidence of all pages aligned with it.

    Pooling also identifies site layout nodes: those with a child that never contains prose.
    """

    def _stands_out(
        self, parent: int, best: int, siblings: Sequence[int], sibling_score: float
    ) -> bool:
        unaligned = self._prose[parent] - sum(
            self._prose[i] for i in self._parts.below[parent]
        )
        is_dominant = self._claim(best) >= 2 * (sibling_score + unaligned)
        in_site_layout = len(siblings) + 1 < len(self._parts.below[parent])
        if self._nodes[best].is_leaf:
            return in_site_layout and is_dominant and not self._titled[best]
        if in_site_layout:
            return self._claim(best) > unaligned
        has_leading_text = any(i < best and self._nodes[i].is_leaf for i in siblings)
        return is_dominant and (self._titled[best] or not has_leading_text)


def extract_content_blocks(
    page: Page, template: Collection[int], slot: int = 0
) -> list[str]:
    """Return the article's text blocks in document order.

    If no ``slot`` is supplied from a wrapper, it is inferred from the page itself.
    """
    nodes = page.outline
    features = NodeFeatures(page.outline)
    evidence = features.evidence(template)
    slot = slot or SlotSearch(features, evidence).slot()
    # Link lists inside an article are content. If the slot is just the whole page, they are menus.
    drop_menus = nodes[slot].size == nodes[0].size and nodes[slot].role not in (
        ARTICLE,
        MAIN,
    )
    leaves, idx = [], slot
    while idx < slot + nodes[slot].n_nodes:
        is_boilerplate = features.furniture[idx] or (
            drop_menus and features.is_menu(idx)
        )
        if page.texts[idx] and not is_boilerplate:
            leaves.append(idx)
        idx += nodes[idx].n_nodes if is_boilerplate else 1

    content_leaves = [i for i in leaves if i not in template]
    content_size, total_size = (
        sum(nodes[i].size for i in ids) for ids in (content_leaves, leaves)
    )
    # An article that mostly matches the template, including its title, was republished many times.
    is_mostly_template = 2 * content_size < total_size and not evidence.titled[slot]
    is_republished = is_mostly_template and nodes[slot].role == ARTICLE
    return [page.texts[i] for i in (leaves if is_republished else content_leaves)]
