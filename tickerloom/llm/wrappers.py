"""Main-text extraction by wrapper induction.

The smallest page of each host and layout is that layout's reference, and the reference of the most
common layout also serves as the host-level reference. Every page is aligned with both references
and votes on their nodes. A leaf is part of the template if nearly all pages with an aligned leaf
have the same text there. The remaining nodes are slots, and prose and title evidence aggregated
across pages determines which slot contains the article.

Pages are compared only with the references, never pairwise, and votes are additive. A host of any
size can therefore be distributed across tasks, and induction shuffles only text-free outlines
rather than full pages.
"""

import json
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    inline,
    lit,
    lower,
    max_by,
    min_by,
    nullif,
    regexp_extract,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from tickerloom.llm.content_slot import (
    ContentEvidence,
    NodeFeatures,
    PooledSlotSearch,
    extract_content_blocks,
)
from tickerloom.llm.dom import Node, Outline, Page, parse_html
from tickerloom.llm.texts import text_or_empty, with_computed_columns
from tickerloom.llm.tree_matching import align_nodes, layout_hash
from tickerloom.operators.joins import join_salted
from tickerloom.storage import materialize, scratch_path, scratch_scope, write_table

CONSTANT_SHARE = 0.8
BLOCK_SEPARATOR = "\n\n"
# Each page's prose is normalized to this total so that all pages have equal weight.
PROSE_SCALE = 1_000_000
SCOPE_KEYS = ["host", "layout"]
VOTE_COLUMNS = ("aligned", "equal", "prose", "equal_prose", "titled")

_VOTE_FIELDS = ("reference", "node", *VOTE_COLUMNS)


def induce_wrappers(
    pages: DataFrame, constant_share: float = CONSTANT_SHARE
) -> DataFrame:
    """Induce and materialize one wrapper per ``host`` and ``layout`` with at least two pages.

    A null layout marks the host-level wrapper. ``reference`` is a JSON outline, ``template`` lists
    its constant leaves, and ``slot`` is the node containing the article. All pages vote, with
    duplicates counted once. Pages whose ``url`` is null or has no host are ignored, and ties are
    broken by hash.
    """
    return _induce_from_outlines(_build_distinct_outlines(pages), constant_share)


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text``, with blocks separated by blank lines.

    If ``wrappers`` is omitted, they are induced from ``pages``. If a host has no wrapper because it
    is unknown or has only one page, extraction uses the page alone. The full ``html`` is parsed,
    however long, deeply nested or malformed; null or empty HTML yields an empty string. There is
    one output row per input row, so null IDs and duplicates are preserved and empty input produces
    empty output. Other columns are ignored.
    """
    outlines = _build_distinct_outlines(pages)
    wrappers = (
        _induce_from_outlines(outlines, CONSTANT_SHARE)
        if wrappers is None
        else wrappers
    )
    layout_wrappers = _resolve_per_layout(
        outlines, wrappers, struct("reference", "template", "slot")
    )
    # Give pages without a host a synthetic join key that never matches, to avoid partition skew.
    fallback_key = concat(lit("/"), xxhash64("page_id", "url"))
    host = coalesce(nullif(_extract_host(), lit("")), fallback_key).alias("host")
    with_host = pages.select("page_id", "url", "html", host)
    parsed = with_computed_columns(
        with_host, _parse_pages, "layout long, page string", text_or_empty("html")
    )
    joined = join_salted(
        parsed.drop("html"), layout_wrappers, SCOPE_KEYS, ["page_id", "url"], "left"
    )
    extracted = with_computed_columns(
        joined, _extract_page_texts, "text string", "page", "fitting"
    )
    return extracted.select("page_id", "url", "text")


def _extract_host() -> Column:
    return lower(
        regexp_extract("url", r"^\s*(?:[\w+.-]+:)?//(?:[^/?#]*@)?([^/?#:\s]*)", 1)
    )


def _build_distinct_outlines(pages: DataFrame) -> DataFrame:
    with_host = pages.select(_extract_host().alias("host"), "html").filter("host != ''")
    schema = "layout long, n_nodes long, digest long, outline string"
    return materialize(
        with_computed_columns(with_host, _parse_outlines, schema, text_or_empty("html"))
        .groupBy(*SCOPE_KEYS, "n_nodes", "digest", "outline")
        .agg(count("*").alias("n_copies"))
    )


def _induce_from_outlines(outlines: DataFrame, constant_share: float) -> DataFrame:
    spark = outlines.sparkSession
    output_path = scratch_path(spark, "wrappers")
    with scratch_scope(spark):
        references = materialize(_select_references(outlines))
        layout_references = _resolve_per_layout(outlines, references, col("reference"))
        schema = (
            f"votes array<struct<{', '.join(f'{name} long' for name in _VOTE_FIELDS)}>>"
        )
        joined = join_salted(outlines, layout_references, SCOPE_KEYS, spread=["digest"])
        vote_totals = (
            with_computed_columns(
                joined, _compute_vote_arrays, schema, "outline", "fitting"
            )
            .select(*SCOPE_KEYS, inline("votes"))
            .groupBy("host", expr("IF(reference = 0, layout, NULL) AS voters"), "node")
            .agg(*(F.sum(name).alias(name) for name in VOTE_COLUMNS))
            .groupBy(col("host").alias("voting_host"), "voters")
            .agg(
                to_json(sort_array(collect_list(struct("node", *VOTE_COLUMNS)))).alias(
                    "votes"
                )
            )
            .join(references, expr("voting_host = host AND voters <=> layout"))
        )
        build_wrappers = partial(_build_wrapper_arrays, constant_share=constant_share)
        schema = "template array<long>, slot long"
        wrappers = with_computed_columns(
            vote_totals, build_wrappers, schema, "reference", "votes"
        )
        return write_table(
            wrappers.select(*references.columns, "template", "slot"), output_path
        )


def _select_references(outlines: DataFrame) -> DataFrame:
    layouts = outlines.groupBy(*SCOPE_KEYS).agg(
        count("*").alias("n_pages"),
        min_by("outline", struct("n_nodes", "digest", "outline")).alias("reference"),
    )
    hosts = layouts.groupBy("host").agg(
        F.sum("n_pages").alias("n_pages"),
        max_by("reference", struct("n_pages", "layout")).alias("reference"),
    )
    return layouts.unionByName(hosts, allowMissingColumns=True).filter("n_pages > 1")


def _resolve_per_layout(
    outlines: DataFrame, lookup: DataFrame, value: Column
) -> DataFrame:
    """Return ``n_rows`` and ``fitting`` for each host and layout.

    ``fitting`` is a JSON array of the layout-level and host-level values, each null if missing.
    """
    layouts = outlines.groupBy(*SCOPE_KEYS).agg(F.sum("n_copies").alias("n_own_rows"))
    host_level = lookup.filter("layout IS NULL").select(
        "host", value.alias("shared"), col("n_pages").alias("n_rows")
    )
    return (
        join_salted(layouts, host_level, ["host"], ["layout"], "left")
        .join(lookup.select(*SCOPE_KEYS, value.alias("own")), SCOPE_KEYS, "left")
        .selectExpr(
            *SCOPE_KEYS,
            "n_own_rows AS n_rows",
            "to_json(array(own, shared)) AS fitting",
        )
    )


def _parse_outlines(pages: pa.Array) -> list[pa.Array]:
    outlines = (parse_html(html).outline for html in pages.to_pylist())
    rows = [
        (layout_hash(outline), len(outline), outline[0].digest, json.dumps(outline))
        for outline in outlines
    ]
    return [pa.array(column) for column in zip(*rows)]


def _parse_pages(pages: pa.Array) -> list[pa.Array]:
    parsed = map(parse_html, pages.to_pylist())
    rows = [
        (layout_hash(page.outline), json.dumps(page, ensure_ascii=False))
        for page in parsed
    ]
    return [pa.array(column) for column in zip(*rows)]


def _compute_vote_arrays(outlines: pa.Array, fitting: pa.Array) -> list[pa.Array]:
    references = _parse_json_lists(
        fitting, lambda entry: _to_outline(json.loads(entry))
    )
    votes = [
        list(_iter_votes(_to_outline(json.loads(outline)), page_references))
        for outline, page_references in zip(outlines.to_pylist(), references)
    ]
    return [
        pa.array(votes, pa.list_(pa.struct(dict.fromkeys(_VOTE_FIELDS, pa.int64()))))
    ]


def _iter_votes(outline: Outline, references: list[Outline | None]) -> Iterator[tuple]:
    prose, titled = NodeFeatures(outline).evidence()
    for ref_index, alignment in enumerate(_align_with_references(references, outline)):
        for ref_node, page_node in alignment.items():
            equal = int(
                references[ref_index][ref_node].digest == outline[page_node].digest
            )
            prose_share = PROSE_SCALE * prose[page_node] // max(prose[0], 1)
            yield ref_index, ref_node, 1, equal, prose_share, equal * prose_share, int(
                titled[page_node]
            )


def _build_wrapper_arrays(
    references: pa.Array, votes: pa.Array, constant_share: float
) -> list[pa.Array]:
    templates, slots = [], []
    for reference, votes_json in zip(references.to_pylist(), votes.to_pylist()):
        features, node_votes = NodeFeatures(
            _to_outline(json.loads(reference))
        ), json.loads(votes_json)
        template = {
            index
            for index, (node, vote) in enumerate(zip(features.outline, node_votes))
            if node.is_leaf
            and vote["equal"] >= max(2, constant_share * vote["aligned"])
        }
        templates.append(sorted(template))
        slots.append(
            PooledSlotSearch(
                features, _mean_content_evidence(features, node_votes, template)
            ).slot()
        )
    return [pa.array(templates, pa.list_(pa.int64())), pa.array(slots)]


def _mean_content_evidence(
    features: NodeFeatures, node_votes: list[dict], template: set[int]
) -> ContentEvidence:
    """Average the evidence across pages, excluding the template, scaled to the reference's size."""
    n_pages = node_votes[0]["aligned"]
    reference_titles = features.evidence(template).titled
    template_prose, template_titles = (
        features.totals(
            [vote[name] * (vote["node"] in template) for vote in node_votes]
        )
        for name in ("equal_prose", "titled")
    )
    scale = features.outline[0].size / (PROSE_SCALE * n_pages)
    return ContentEvidence(
        [
            scale * (vote["prose"] - from_template)
            for vote, from_template in zip(node_votes, template_prose)
        ],
        [
            2 * vote["titled"] > n_pages and (has_variable_title or not from_template)
            for vote, from_template, has_variable_title in zip(
                node_votes, template_titles, reference_titles
            )
        ],
    )


def _extract_page_texts(pages: pa.Array, fitting: pa.Array) -> list[pa.Array]:
    def parse_wrapper(wrapper: dict) -> dict:
        return wrapper | {"reference": _to_outline(json.loads(wrapper["reference"]))}

    texts = []
    for page_json, page_wrappers in zip(
        pages.to_pylist(), _parse_json_lists(fitting, parse_wrapper)
    ):
        nodes, blocks = json.loads(page_json)
        page = Page(_to_outline(nodes), blocks)
        template, slot = _apply_wrappers(
            list(filter(None, page_wrappers)), page.outline
        )
        texts.append(BLOCK_SEPARATOR.join(extract_content_blocks(page, template, slot)))
    return [pa.array(texts, pa.string())]


def _apply_wrappers(wrappers: list[dict], outline: Outline) -> tuple[set[int], int]:
    """Return the page's template leaves and the slot from the first wrapper that matches one."""
    template, slot = set(), 0
    references = [wrapper["reference"] for wrapper in wrappers]
    for wrapper, alignment in zip(
        wrappers, _align_with_references(references, outline)
    ):
        for leaf in alignment.keys() & wrapper["template"]:
            if outline[alignment[leaf]].digest == wrapper["reference"][leaf].digest:
                template.add(alignment[leaf])
        slot = slot or alignment.get(wrapper["slot"], 0)
    return template, slot


def _align_with_references(
    references: list[Outline | None], outline: Outline
) -> Iterator[dict[int, int]]:
    """Align the page with each reference, reusing the result when they are equal (the usual case)."""
    previous, alignment = None, {}
    for reference in references:
        if reference != previous:
            previous = reference
            alignment = align_nodes(reference, outline) if reference else {}
        yield alignment


def _to_outline(nodes: list[list]) -> Outline:
    return list(map(Node._make, nodes))


def _parse_json_lists(fitting: pa.Array, parse_entry: Callable) -> list[list]:
    """Parse a column of JSON lists, dictionary-encoding it so each distinct list is parsed once."""
    encoded = fitting.fill_null("[]").dictionary_encode()
    distinct_lists = map(json.loads, encoded.dictionary.to_pylist())
    parsed = [
        [entry and parse_entry(entry) for entry in entries]
        for entries in distinct_lists
    ]
    return [parsed[index] for index in encoded.indices.to_numpy()]
