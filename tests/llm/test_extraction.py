"""Tests for article extraction. All sites, notices and reader comments are synthetic."""

from __future__ import annotations

import itertools
import string
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foliowatch.llm.extraction import dom, extract_articles
from foliowatch.llm.extraction.dom import Node, parse
from foliowatch.llm.extraction.wrapper import Match, Slot, Wrapper
from tests.llm.brute_force import article_element_text
from tests.llm.made_up import (
    collect,
    sort_nulls_last,
    generate_text,
    table,
    with_clashing_columns,
)

COOKIE_NOTICE = (
    "We store small files on your device to remember you, and by reading on you agree to all of that. "
    * 4
)
HTML_FRAGMENTS = (
    "<p> </p> <div> </div> <h1> <li> <td> <b> </b> <nav> < <! &#0 x y".split()
)
LAYOUTS = {
    "semantic": """<header><h1>The Site</h1></header><nav>{links}</nav><main><article><header><h1>{title}</h1>
        <p>by {teaser}</p></header>{body}<div class="ad-slot">{teaser}</div>
        <section id="comments"><p>{comment}</section></article></main>
        <aside>{teaser}</aside><form><label>Mail</label></form><footer>{notice}</footer>""",
    "unnamed classes": """<div class="k1">{links}</div><div class="q">{notice}</div><div class="w"><div class="x">
        <h1>{title}</h1>{body}<p>Tell your friends about us.</p><div class="t">{links}</div></div>
        <div class="y"><h3>More</h3><p>{teaser}</p></div>
        <div class="z"><div class="r"><p>{comment}</p></div></div></div>""",
    "bare": "<div>{links}</div>{optional}<div><h1>{title}</h1>{body}</div><div><p>{notice}</p></div>",
    "headline apart": """<div class="a">{notice}</div><div class="b"><h1>{title}</h1></div><div class="c">{body}</div>
        <div class="d">{teaser}</div>""",
    "nested headers": """<div><header><h1>The Site</h1>{links}</header><div class="post"><header><h1>{title}</h1>
        <p>{teaser}</p></header><div class="text">{body}</div></div><div>{notice}</div></div>""",
    "table": "<table><tr><td>{links}<td><h1>{title}</h1>{body}<td>{teaser}<tr><td>{notice}</table>",
}


def page(layout, page_id):
    title = generate_text(f"title {page_id}", 6)
    paragraphs = [
        generate_text(f"{page_id} {index}", 45) for index in range(2 + page_id % 4)
    ]
    extras = [
        generate_text(f"heading {page_id}", 3),
        generate_text(f"point {page_id}", 5),
    ] * (page_id % 2)
    section = "<h2>{}</h2><ul><li>{}</ul>".format(*extras) if extras else ""
    html = LAYOUTS[layout].format(
        title=title,
        body="".join(f"<p>{text}</p>" for text in paragraphs) + section,
        links="".join(
            f'<a href="/{word}">{word}</a> '
            for word in generate_text(f"menu {page_id}", 8).split()
        ),
        teaser=generate_text(f"teaser {page_id}", 15),
        comment=generate_text(f"comment {page_id}", 90),
        optional="<div><p>Closed on Sundays.</p></div>" * (page_id % 3 == 0),
        notice=COOKIE_NOTICE,
    )
    return f"<html><head><title>{title}</title></head><body>{html}", "\n\n".join(
        [title, *paragraphs, *extras]
    )


def extract_with_wrapper(htmls):
    wrapper = Wrapper(list(map(parse, htmls)))
    return [wrapper.article(i) for i in range(len(htmls))]


def collect_extracted_articles(spark, rows, **options):
    pages_df = table(
        spark, {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}, rows
    )
    return collect(
        extract_articles(with_clashing_columns(pages_df), **options),
        "page_id",
        "url",
        "text",
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_learns_and_removes_template(layout):
    htmls, expected = zip(*(page(layout, i) for i in range(12)))
    assert extract_with_wrapper(htmls) == list(expected)


def test_wrapper_extracts_sample_articles_without_boilerplate_pruning(
    data_dirs, monkeypatch
):
    monkeypatch.setattr(dom, "_surrounds", lambda tag, attributes: False)
    htmls_by_host = defaultdict(list)
    for row in pq.read_table(f"{data_dirs['sample']}/pages.parquet").to_pylist():
        htmls_by_host[row["url"].split("/")[2].lower()].append(row["html"])
    for htmls in htmls_by_host.values():
        assert extract_with_wrapper(htmls) == list(map(article_element_text, htmls))


def test_supports_multiple_layouts_per_host():
    htmls, expected = zip(
        *(page(("semantic", "bare", "table")[i % 3], i) for i in range(30))
    )
    assert extract_with_wrapper(htmls) == list(expected)


@pytest.mark.parametrize("layout", ["semantic", "bare", "table"])
@pytest.mark.parametrize("copies", [1, 9])
def test_extracts_article_from_single_or_duplicated_page(layout, copies):
    html, expected = page(layout, 1)
    assert extract_with_wrapper([html] * copies) == [expected] * copies


@pytest.mark.parametrize(
    "around",
    ["", "<h1>The Site</h1>", f"<div>{generate_text('long notice', 70)}</div>"],
    ids=range(3),
)
def test_articles_with_common_prefix_are_not_treated_as_duplicates(around):
    prefix = "From our own correspondent in the capital, this morning:"
    texts = [
        [f"{prefix} {generate_text(i, 45)}", generate_text(f"more {i}", 30)]
        for i in range(12)
    ]
    texts = [
        [*paragraphs, generate_text(f"last {i}", 30)]
        for i, paragraphs in enumerate(texts)
    ]
    htmls = [
        f"{around}<div><p>{'<p>'.join(paragraphs)}<p>Tell your friends about us.</div>"
        for paragraphs in texts
    ]
    assert extract_with_wrapper(htmls) == list(map("\n\n".join, texts))


def test_near_duplicates_with_different_prefixes_keep_shared_paragraphs():
    texts = [
        [f"Edition {i}: {generate_text('lead', 60)}", generate_text("rest", 30)]
        for i in range(12)
    ]
    htmls = [f"<div><p>{'<p>'.join(paragraphs)}</div>" for paragraphs in texts]
    assert extract_with_wrapper(htmls) == list(map("\n\n".join, texts))


def test_extracts_duplicate_article_despite_longer_unique_comments():
    texts = [
        generate_text("title", 6),
        generate_text("lead", 50),
        generate_text("rest", 40),
    ]
    comments = [
        "".join(f"<p>{generate_text(f'comment {i} {j}', 25)}" for j in range(5))
        for i in range(3)
    ]
    htmls = [
        "<div><h1>{}</h1><p>{}<p>{}</div><div>{}</div>".format(*texts, comment_html)
        for comment_html in comments
    ]
    assert extract_with_wrapper(htmls) == ["\n\n".join(texts)] * 3


def test_preserves_line_shared_by_some_articles():
    texts = [
        [
            "Same start." if i % 2 else generate_text(-i, 3),
            generate_text(i, 30),
            "Same line."[: 10 * (i % 2)],
        ]
        for i in range(12)
    ]
    htmls = [
        "<article><h1>{}</h1><p>{}<p>{}</article>".format(*blocks) for blocks in texts
    ]
    assert extract_with_wrapper(htmls) == [
        "\n\n".join(filter(None, blocks)) for blocks in texts
    ]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a &amp;amp; <b>b</b>c&#233;\n\t&lt;p&gt; <br>d<p>e<br> <br>f",
            "a &amp; bcé <p> d\n\ne\n\nf",
        ),
        (
            '<script>x="</p><p>no"</script><style>p{}</style><!-- <p>no --><p>yes<span hidden>no</span>',
            "yes",
        ),
        ("<div>a<p>b</p>c</div></div></b>", "a\n\nb\n\nc"),
        ('<form><div class="has-sidebar"><h1>a</h1><p>b</p></div></form>', "a\n\nb"),
        ("<![odd]>plain text", "plain text"),
        ("<div>" * 5000 + "deep<script>no</script>", "deep"),
        ("<nav>only a menu</nav>", ""),
        (
            f"<p title='&#{'9' * 5000};'>&#{'1' * 5000}; &#{'0' * 5000}65; &#{'0' * 5000};",
            "\ufffd A \ufffd",
        ),
    ],
    ids=range(8),
)
def test_handles_markup_edge_cases(html, text):
    assert extract_with_wrapper([html]) == [text]


@settings(max_examples=300, database=None, deadline=None, derandomize=True)
@given(st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS)), min_size=1))
def test_malformed_html_does_not_raise(fragment_lists):
    assert len(
        extract_with_wrapper(["".join(fragments) for fragments in fragment_lists])
    ) == len(fragment_lists)


def reference_tree_match_size(first, second):
    """Compute simple tree matching with the full DP matrix. Each pair scores 2, as its label and empty text match."""
    row = [0] * (len(second.children) + 1)
    for left in first.children:
        prev_row, row = row, [0]
        for j, right in enumerate(second.children):
            row.append(
                max(
                    row[j],
                    prev_row[j + 1],
                    prev_row[j] + reference_tree_match_size(left, right),
                )
            )
    return row[-1] + 2 if first.label == second.label else 0


FORESTS = st.recursive(
    st.just([]),
    lambda children: st.lists(
        st.builds(Node, st.sampled_from("abc"), st.just([]), children), max_size=6
    ),
)


@settings(max_examples=150, database=None, deadline=None, derandomize=True)
@given(FORESTS, FORESTS)
def test_tree_match_size_matches_brute_force(first_children, second_children):
    first = Node("body", [], first_children)
    second = Node("body", [], second_children)
    template = Slot("body")
    template.absorb(0, first, Match(0, {}))
    assert template.match(second).size == reference_tree_match_size(first, second)


def test_preserves_text_of_thousands_of_siblings_with_unique_classes():
    names = list(map("".join, itertools.combinations(string.ascii_lowercase, 3)))
    texts = [[f"{i} {name}" for name in names] for i in range(6)]
    htmls = [
        "".join(f'<p class="x{name}">{text}' for name, text in zip(names, paragraphs))
        for paragraphs in texts
    ]
    assert extract_with_wrapper(htmls) == list(map("\n\n".join, texts))


def test_collapses_wide_tree_of_similar_elements_without_losing_text():
    texts = parts = [f"cell {i}" for i in range(16**3)]
    for width in (1, 16, 16):
        parts = [
            f"<div>{''.join(children)}</div>"
            for children in itertools.batched(parts, width)
        ]
    html = "".join(parts)
    assert len(list(parse(html).walk())) == 1 + 3 * 16
    assert extract_with_wrapper([html, html.upper()]) == [
        "\n\n".join(texts),
        "\n\n".join(texts).upper(),
    ]


@pytest.mark.parametrize("headline", [True, False])
@pytest.mark.parametrize(("rows", "boxes"), [(1, 15), (1, 16), (1, 80), (6, 12)])
def test_separates_article_from_any_number_of_classless_siblings(rows, boxes, headline):
    def make_page_with_siblings(page_id):
        title = generate_text(f"title {page_id}", 6)
        paragraphs = [generate_text(f"{page_id} {index}", 120) for index in range(3)]
        cells = [
            f"<div><p>{generate_text(f'box {page_id} {box}', 3)}</div>"
            for box in range(rows * boxes)
        ]
        cells[
            5
        ] += f"<div>{f'<h1>{title}</h1>' * headline}<p>{'<p>'.join(paragraphs)}</div>"
        html = "".join(
            f"<div>{''.join(row)}</div>" for row in itertools.batched(cells, boxes)
        )
        return html, "\n\n".join([title] * headline + paragraphs)

    htmls, expected = zip(*map(make_page_with_siblings, range(8)))
    assert extract_with_wrapper(htmls) == list(expected)


def test_preserves_classless_article_blocks_with_mixed_markup():
    texts = [[generate_text(f"{i} {j}", 20) for j in range(30)] for i in range(8)]
    block_templates = ["<div><p>{}</div>", "<h2>{}</h2>", *["<div>{}</div>"] * 28]
    htmls = ["".join(map(str.format, block_templates, blocks)) for blocks in texts]
    assert extract_with_wrapper(htmls) == list(map("\n\n".join, texts))


def test_splits_hosts_into_cohorts_and_handles_edge_case_rows(spark, as_if_large):
    long_article = [generate_text(i, 20) for i in range(5000)]
    cases = [
        *(
            (
                page_id,
                f"https://big.example/{page_id}",
                *page("unnamed classes", page_id),
            )
            for page_id in range(150)
        ),
        *(
            (page_id, f"https://SMALL.example/{page_id}", *page("table", page_id))
            for page_id in range(150, 153)
        ),
        *[(200, "https://twice.example/", *page("semantic", 0))] * 2,
        (
            201,
            "https://long.example/",
            "<p>".join(["", *long_article]),
            "\n\n".join(long_article),
        ),
        (202, "https://big.example/none", None, ""),
        (203, "no host", "", ""),
        (None, None, "<p>text", "text"),
    ]
    expected = sort_nulls_last((page_id, url, text) for page_id, url, _, text in cases)
    assert (
        collect_extracted_articles(spark, [case[:3] for case in cases], cohort_pages=20)
        == expected
    )


def test_empty_table(spark):
    assert collect_extracted_articles(spark, []) == []
