"""Tests for main-text extraction on synthetic websites."""

import random
import re
from functools import cache
from html import unescape

import pytest

from tests.llm.made_up_corpus import LONG_TEXT, values_by_id, generate_text
from tests.support import sample_dir, to_sorted_tuples
from tickerloom.llm import jobs
from tickerloom.llm.content_slot import extract_content_blocks
from tickerloom.llm.dom import children, parse_html
from tickerloom.llm.tree_matching import align_nodes, node_match_key
from tickerloom.llm.wrappers import extract_main_text, induce_wrappers

PAGE_SCHEMA = "page_id long, url string, html string"
FILLER_TEXT = "A sentence that goes on for a while. " * 5

SINGLE_PAGE_CASES = {
    "<p>a &amp;lt; b&#33;&#x21; &copy\n\t c<br>d <b>e</b>f<p>2 < 3": [
        "a &lt; b!! © c d ef",
        "2 < 3",
    ],
    "<title>t</title><script>x='</p><p>no'</script><style>p{}</style>"
    "<!-- <p>no --><p title='>'>yes": ["yes"],
    "<article>lead<ul><li>one<li>two<ul><li>deep</ul></ul><table><tr><td>x<td>y</table>end": (
        ["lead", "one", "two", "deep", "x", "y", "end"]
    ),
    "<p>before <span class=ad>buy <span>now</span></span>"
    "<svg/><button>go</button>after<p hidden>no": ["before after"],
    f"<header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>Body</p>"
    f"<div class=share-bar>Share</div></article><div id=comments><article>{FILLER_TEXT}</article></div>"
    f"<aside>{FILLER_TEXT}</aside><form>Name</form><footer>End</footer>": [
        "Title",
        "Body",
    ],
    f"<div>{FILLER_TEXT}</div><article><h1>Short</h1></article>": ["Short"],
    f"<form><div class=has-sidebar><h1>Title</h1><p>{FILLER_TEXT}</div></form>": [
        "Title",
        FILLER_TEXT.strip(),
    ],
    f"<div><a href=/>Home</a> <a href=/b>More</a></div><div>Offer</div><div><h1>T</h1><p>{FILLER_TEXT}"
    "<p><a href=/c>A linked paragraph</a></div>": [
        "T",
        FILLER_TEXT.strip(),
        "A linked paragraph",
    ],
    f"<main><section><h1>T</h1><p>{FILLER_TEXT}</section><section><p>Coda</section>": [
        "T",
        FILLER_TEXT.strip(),
        "Coda",
    ],
    "<div>" * 3000 + "deep": ["deep"],
    "&#" + "1" * 5000: ["�"],
    "<nav>only a menu</nav>": [],
    "<div>" * 125
    + "<nav><p>Menu</nav><h1>T</h1><p>Body<footer><p>End</footer>": ["T", "Body"],
    "<article><p>a<section id=related-work><h2 id=social>b</h2><p>c</section>": [
        "a",
        "b",
        "c",
    ],
    "<article>It rose to <span class=market-share>41</span> then.": [
        "It rose to 41 then."
    ],
    "<article><pre>x <span class=hljs-comment># y</span> <i class=comment># z</i>": [
        "x # y # z"
    ],
    "<article class='post social-media'><p>One<p>Two": ["One", "Two"],
    "<article><p>Sources<ul><li><a href=/a>A</a><li><a href=/b>B</a></ul>": [
        "Sources",
        "A",
        "B",
    ],
}


@pytest.mark.parametrize("html", SINGLE_PAGE_CASES, ids=range(len(SINGLE_PAGE_CASES)))
def test_extracts_content_without_wrapper(html):
    assert extract_content_blocks(parse_html(html), {}) == SINGLE_PAGE_CASES[html]


def get_aligned_texts(left_html, right_html):
    left_page = parse_html(left_html)
    right_page = parse_html(right_html)
    pairs = sorted(align_nodes(left_page.outline, right_page.outline).items())
    return [
        (left_page.texts[a], right_page.texts[b])
        for a, b in pairs
        if left_page.texts[a]
    ]


def test_alignment_preserves_order_and_prefers_identical_text():
    assert get_aligned_texts(
        "<div>menu</div><div><h1>A</h1><p>a</div><div>legal</div>",
        "<div>new</div><div>menu</div><div><p>b<p>c</div><div>legal</div>",
    ) == [("menu", "menu"), ("a", "b"), ("legal", "legal")]


@pytest.mark.parametrize(
    ("tag", "size"), [("p", 5000), ("div", 3000)], ids=["wide", "deep"]
)
def test_large_pages_are_fully_aligned(tag, size):
    pages = (
        "".join(f"<{tag}>{prefix}{n}" for n in range(size)) + "<p>end"
        for prefix in "ab"
    )
    assert get_aligned_texts(*pages) == [
        *((f"a{n}", f"b{n}") for n in range(size)),
        ("end", "end"),
    ]


@pytest.mark.parametrize("seed", range(20))
def test_alignment_matches_recursive_reference(seed):
    rng = random.Random(seed)
    fragments = ["<div>", "</div>", "<ul>", "</ul>", "<p>a", "<p>b", "<li>a"]
    left_tree, right_tree = (
        parse_html("".join(rng.choices(fragments, k=60))).outline for _ in range(2)
    )

    def score_nodes(a, b):
        return (
            3
            if a
            and left_tree[a].is_leaf
            and left_tree[a].digest == right_tree[b].digest
            else 1
        )

    def score_trees(a, b):
        return score_nodes(a, b) + score_forests(
            tuple(children(left_tree, a)), tuple(children(right_tree, b))
        )

    @cache
    def score_forests(left, right):
        if not left or not right:
            return 0
        keys_match = node_match_key(left_tree[left[0]]) == node_match_key(
            right_tree[right[0]]
        )
        match_score = keys_match and score_trees(left[0], right[0]) + score_forests(
            left[1:], right[1:]
        )
        return max(
            match_score, score_forests(left[1:], right), score_forests(left, right[1:])
        )

    pairs = sorted(align_nodes(left_tree, right_tree).items())
    assert sum(score_nodes(*pair) for pair in pairs) == score_trees(0, 0)
    assert [b for _, b in pairs] == sorted({b for _, b in pairs})


def generate_div_only_site(rng):
    """Yield (html, article blocks) for pages of plain divs with no constant text.

    On some pages the comments are longer than the article.
    """

    def wrap_in_divs(blocks):
        return f"<div>{''.join(f'<div>{block}</div>' for block in blocks)}</div>"

    for page_index in range(24):
        is_short = page_index % 6 == 5
        article = [
            generate_text(rng, size)
            for size in [5, *[6 if is_short else 50] * (2 + page_index % 3)]
        ]
        menu = wrap_in_divs(
            f"<a href=/{n}>{generate_text(rng, 2)}</a>"
            for n in range(rng.randint(2, 5))
        )
        comments = wrap_in_divs(
            generate_text(rng, 90 if is_short else 15) for _ in range(rng.randint(1, 4))
        )
        yield f"{menu}<div>{generate_text(rng, 20)}</div>{wrap_in_divs(article)}{comments}", article


def test_wrappers_succeed_where_single_page_extraction_fails(spark):
    rng = random.Random(4)
    cases = [("plain", *page) for page in generate_div_only_site(rng)]
    # One host with six layouts, and one with only two pages.
    for host, layout in [
        *(("many", name) for name in "abcdef" * 3),
        ("few", "a"),
        ("few", "a"),
    ]:
        text = generate_text(rng, 30)
        cases.append(
            (host, f"<p class={layout}>Banner {layout}<p>{text}<p>Legal line", [text])
        )
    rows = [
        (n, f"http://{host}.example/{n}", html)
        for n, (host, html, _) in enumerate(cases)
    ]
    actual = values_by_id(
        extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA)), "text", "page_id"
    )
    assert actual == {n: "\n\n".join(blocks) for n, (_, _, blocks) in enumerate(cases)}
    assert all(
        extract_content_blocks(parse_html(html), {}) != blocks
        for _, html, blocks in cases
    )


def test_content_slot_is_article_element_for_every_sample_host(spark):
    pages_df = jobs.read_corpus(spark, sample_dir("sf0.1"), "pages")
    host_wrappers_df = induce_wrappers(pages_df).filter("layout IS NULL")
    slot_tags_df = host_wrappers_df.selectExpr(
        "get_json_object(reference, '$[' || slot || '][0]')"
    )
    assert to_sorted_tuples(slot_tags_df) == [("article",)] * len(
        {row.url.split("/")[2] for row in pages_df.collect()}
    )

    def extract_article_text(html):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        word_lists = (
            unescape(re.sub("<[^>]*>", "", block.replace("<br>", " "))).split()
            for block in blocks
        )
        return "\n\n".join(" ".join(words) for words in word_lists if words)

    actual = values_by_id(
        jobs.main_texts(spark, sample_dir("sf0.1")), "text", "page_id"
    )
    assert actual == {
        row.page_id: extract_article_text(row.html) for row in pages_df.collect()
    }


def build_non_semantic_page(blocks, page_index=0):
    """Build a page whose markup does not distinguish the template from the article."""
    cookie_banner = "<p>We use biscuits.</p>" * (page_index % 3 > 0)
    body = "".join(f"<p>{block}</p>" for block in blocks)
    return f"<h2>The Daily Made-Up</h2><div>{cookie_banner}</div>{body}<p>{FILLER_TEXT}</p>"


def test_boilerplate_removal_is_scoped_per_host(spark):
    rng = random.Random(0)
    articles = [
        [generate_text(rng, 12) for _ in range(rng.randint(1, 4))] for _ in range(30)
    ]
    for blocks in articles[::4]:
        blocks.insert(0, "A line that many articles quote.")
    pages = [
        (n, f"https://Daily.example:80/{n}", build_non_semantic_page(blocks, n))
        for n, blocks in enumerate(articles)
    ]
    pages += [
        (n, f"http://daily.example/copy/{n}", pages[1][2]) for n in range(30, 300)
    ]
    pages.append((300, "http://other.example/", build_non_semantic_page(["Own"])))
    pages_df = spark.createDataFrame(pages, PAGE_SCHEMA)
    wrappers_df = induce_wrappers(pages_df)
    expected = [
        *articles,
        *[articles[1]] * 270,
        ["The Daily Made-Up", "Own", FILLER_TEXT.strip()],
    ]
    actual = values_by_id(extract_main_text(pages_df, wrappers_df), "text", "page_id")
    assert actual == dict(enumerate(map("\n\n".join, expected)))

    unseen_pages_df = spark.createDataFrame(
        [(1, "http://daily.example/new", build_non_semantic_page(["Fresh"]))],
        PAGE_SCHEMA,
    )
    assert extract_main_text(unseen_pages_df, wrappers_df).first().text == "Fresh"


def test_repeated_article_is_not_treated_as_boilerplate(spark):
    article = f"<article><h1>Title</h1><p>{FILLER_TEXT}</p></article>"
    pages = [
        (n, f"http://h{n < 2}.example/{n}", f"<div>Offer {n}</div>{article}")
        for n in range(10)
    ]
    result_df = extract_main_text(spark.createDataFrame(pages, PAGE_SCHEMA))
    assert set(values_by_id(result_df, "text", "page_id").values()) == {
        f"Title\n\n{FILLER_TEXT.strip()}"
    }


def test_handles_edge_case_rows_and_empty_input(spark):
    pages = [
        (None, None, "plain"),
        (1, "no host", None),
        *[(2, "http://a.example", "")] * 2,
    ]
    pages.append((3, "http://a.example/long", f"<p>{LONG_TEXT}"))
    pages_df = spark.createDataFrame(pages, PAGE_SCHEMA).selectExpr(
        "*", "0 AS text", "0 AS host", "0 AS wrapper"
    )
    expected = [
        (*page[:2], text) for page, text in zip(pages, ["plain", "", "", "", LONG_TEXT])
    ]
    assert to_sorted_tuples(extract_main_text(pages_df)) == expected
    assert not extract_main_text(pages_df.limit(0)).collect()
