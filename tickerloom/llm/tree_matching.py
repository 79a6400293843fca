"""Align two pages by simple tree matching (Yang 1991).

Two nodes can match only if their match keys are equal and their parents match, and sibling order is
preserved. The maximum such matching is found, with extra weight for identical text. It is exact for
trees of any width and depth: each dynamic programming table keeps only two rows, and an explicit
stack replaces recursion.
"""

from collections.abc import Generator
from zlib import crc32

from tickerloom.llm.dom import Node, Outline, children

EQUAL_TEXT_SCORE = 3

# A matching among siblings, as a linked list: (left node, right node, child chain, previous chain).
# Chains are shared between cells of the dynamic programming table.
MatchChain = tuple | None


def node_match_key(node: Node) -> tuple:
    """Return the attributes that must be equal for two nodes to match."""
    is_link = node.is_leaf and node.n_linked == node.size
    return node.label, node.is_leaf, node.is_title, is_link


def layout_hash(outline: Outline) -> int:
    """Hash the tree structure, ignoring text, sibling order and repeated sibling layouts."""
    hashes = [0] * len(outline)
    for node_idx in reversed(range(len(outline))):
        child_hashes = frozenset(hashes[child] for child in children(outline, node_idx))
        hashes[node_idx] = hash((crc32(outline[node_idx].label.encode()), child_hashes))
    return hashes[0]


def align_nodes(left: Outline, right: Outline) -> dict[int, int]:
    """Map matched node indices from ``left`` to ``right``. Ties go to the earliest matching."""
    stack = [_match_children(left, right, 0, 0)]
    result = None
    while stack:
        try:
            stack.append(_match_children(left, right, *stack[-1].send(result)))
            result = None
        except StopIteration as stop:
            stack.pop()
            result = stop.value

    alignment, chains = {0: 0}, [result[1]]
    for chain in filter(None, chains):
        alignment[chain[0]] = chain[1]
        chains += chain[2:]
    return alignment


def _match_children(
    left: Outline, right: Outline, left_parent: int, right_parent: int
) -> Generator[tuple[int, int], tuple[int, MatchChain], tuple[int, MatchChain]]:
    """Return the best score and chain for two subtrees, yielding child pairs as subproblems."""
    columns = [
        (idx, node_match_key(right[idx]), right[idx].digest)
        for idx in children(right, right_parent)
    ]
    row = [(1, None)] * (len(columns) + 1)
    for left_idx in children(left, left_parent):
        left_key = node_match_key(left[left_idx])
        left_digest = left[left_idx].digest
        is_leaf = left[left_idx].is_leaf
        prev_row, row, best = row, row[:1], row[0]
        for (right_idx, right_key, right_digest), diagonal, above in zip(
            columns, prev_row, prev_row[1:]
        ):
            if above[0] >= best[0]:
                best = above
            if left_key == right_key:
                if is_leaf:
                    score = EQUAL_TEXT_SCORE if left_digest == right_digest else 1
                    child_chain = None
                else:
                    score, child_chain = yield left_idx, right_idx
                if diagonal[0] + score > best[0]:
                    best = diagonal[0] + score, (
                        left_idx,
                        right_idx,
                        child_chain,
                        diagonal[1],
                    )
            row.append(best)
    return row[-1]
