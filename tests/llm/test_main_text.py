"""Tests for HTML block extraction and decision-tree boilerplate removal. All pages are synthetic."""

import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.building import make_df
from tests.llm.corpus import generate_text
from tests.results import collect_rows
from tidemark.llm.decision_tree import fit_tree, predict
from tidemark.llm.html_blocks import extract_text_blocks
from tidemark.llm.main_text import extract_main_text, train_block_classifier
from tidemark.llm.sample_pages import generate_sample_pages

PAGE_SCHEMA = "page_id bigint, html string"
LINES = [
    "The headline",
    generate_text(1, 70),
    "Short.",
    generate_text(2, 45),
    generate_text(3, 20),
]
BODY = "".join(f"<p>{line}</p>" for line in LINES[1:])
ARTICLE_HTML = f"<h1>{LINES[0]}</h1>{BODY}"
LINKS = "<ul>" + "<li><a href='/'>Some section</a>" * 5 + "</ul>"
LINK_ROW = "<p>" + "<a href='/'>Some section</a> " * 8 + "</p>"
LEAD = f"<h1>{LINES[0]}</h1><p>{LINES[1]}</p>"
AFTER_LEAD = ARTICLE_HTML.removeprefix(LEAD)
BOILERPLATE_TEXT = generate_text(9, 40)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{ARTICLE_HTML}<footer>{BOILERPLATE_TEXT}</footer>
        </article><section id=comments><article><p>{BOILERPLATE_TEXT * 9}</p></article></section></main><aside>{BOILERPLATE_TEXT}</aside>""",
    "title in a header": f"<nav>{LINKS}</nav><article><header><h1>{LINES[0]}</h1></header>{BODY}</article><p>{BOILERPLATE_TEXT}",
    "named": f"""<body class=has-sidebar><div id=cookieBanner><p>{BOILERPLATE_TEXT}</p><button>OK</button></div>
        <div class=content-sidebar-wrap><div class=entry>{ARTICLE_HTML}<div class='share-links'>{BOILERPLATE_TEXT}</div></div>
        <div class=sidebar><p>{BOILERPLATE_TEXT}</p></div></div><div class=site_footer>{BOILERPLATE_TEXT}</div>""",
    "anonymous": f"""<div class=c1>{LINKS}</div><div class=c2><p>{BOILERPLATE_TEXT}</p></div><div class=x7ad3>{ARTICLE_HTML}</div>
        <div class=c4><h3>Replies</h3>{f"<div><b>Reader</b><p>{BOILERPLATE_TEXT}</p></div>" * 3}</div><div>© Site</div>""",
    "table": f"<table><tr><td colspan=2>Site name<tr><td>{LINKS}<td>{ARTICLE_HTML}<tr><td colspan=2>{BOILERPLATE_TEXT}</table>",
    "one big form": f"<form><div>{LINKS}</div><div>{ARTICLE_HTML}</div><div class=footer>{BOILERPLATE_TEXT}</div></form>",
    "insets": f"<article>{ARTICLE_HTML}<aside>{BOILERPLATE_TEXT}</aside><form><p>{BOILERPLATE_TEXT}</p></form><p class=ad>{BOILERPLATE_TEXT}</article>",
    "bare": ARTICLE_HTML,
    "boxed lead": f"<div>{LINKS}</div><div><div>{LEAD}</div><div>{AFTER_LEAD}</div></div><div>{BOILERPLATE_TEXT}</div>",
    "boxed lead, loose body": f"<div>{LINKS}</div><div><div>{LEAD}</div>{AFTER_LEAD}</div><div>{BOILERPLATE_TEXT}</div>",
    "flat": f"<p>Site name</p>{LINKS}{ARTICLE_HTML}<h3>Read more</h3>{LINKS}<p>© The site and its owners</p>",
    "flat, many links": f"{LINK_ROW * 3}{ARTICLE_HTML}<p>See also</p>{LINK_ROW * 3}<p>Last changed in May</p>",
}


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_classifier(generate_sample_pages(spark))


def extract_block_texts(html: str) -> list[str]:
    return [text for text, _ in extract_text_blocks(html)]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p> a \n&amp;lt;\t&#233;&nbsp;b<i>c</i> </p>", ["a &lt; é bc"]),
        ("<p><b>one<br><p>two</div></b><li>three", ["one", "two", "three"]),
        (
            '<title>t</title><script>s="</p>"</script><style>p{}</style><!-- c -->text',
            ["text"],
        ),
        (
            "a<div hidden><p>b</p></div>c<span style='display: none'>d</span>e<svg><text>f</text></svg>",
            ["a", "ce"],
        ),
        ("\ufeff<![if odd]>1 < 2 <![endif]>", ["1 < 2"]),
    ],
)
def test_blocks_contain_only_visible_text(html, expected):
    assert extract_block_texts(html) == expected


def test_block_features_include_adjacent_blocks():
    _, (_, middle_features), _ = extract_text_blocks(
        "<p><a href=x>aa bb</a></p><p>cccccc <a href=x>dd</a></p><p>e f g"
    )
    assert middle_features[:6] == (2, 0.25, 2, 1.0, 3, 0.0)


TAGS = "p div a td tr li h1 h2 article nav form table script svg select br body html".split()
FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    *"xx <&",
    "<![",
    "<!--",
    "<p hidden>",
]


@settings(max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_yields_non_empty_normalized_blocks(fragments):
    assert all(
        text and text == " ".join(text.split())
        for text in extract_block_texts("".join(fragments))
    )


@pytest.mark.parametrize("unit", ["<div>x", "<b></i>x", "<h1>x</h1>", "<a href=y>x"])
def test_deep_or_malformed_nesting_parses_in_linear_time(unit):
    start_time = time.process_time()
    assert "".join(extract_block_texts(unit * 30_000)) == "x" * 30_000
    assert time.process_time() - start_time < 10


def test_decision_tree_learns_two_feature_rule():
    features = np.random.default_rng(0).random((3000, 3))
    labels = (features[:, 0] > 0.3) & (features[:, 2] <= 0.6)
    tree = fit_tree(features[:2000], labels[:2000], max_depth=4, min_leaf=3)
    assert np.mean(predict(tree, features[2000:]) == labels[2000:]) > 0.99


def test_extracts_article_from_unseen_layouts(tree):
    extracted_df = extract_main_text(
        make_df(list(LAYOUTS.items()), "layout string, html string"), tree
    )
    assert dict(
        collect_rows(extracted_df.select("layout", F.split("text", "\n")))
    ) == dict.fromkeys(LAYOUTS, LINES)


def test_short_block_on_flat_page_is_classified_by_adjacent_blocks(tree):
    short_block = "<p>See also</p>"
    long_block = f"<p>{BOILERPLATE_TEXT}</p>"
    pages_df = make_df(
        [
            (1, LINKS + ARTICLE_HTML + short_block + long_block + LINKS),
            (2, LINKS + ARTICLE_HTML + long_block + short_block + LINKS),
        ],
        PAGE_SCHEMA,
    )
    extracted_df = extract_main_text(pages_df, tree).select(
        "page_id", F.split("text", "\n")
    )
    assert dict(collect_rows(extracted_df)) == {
        1: [*LINES, "See also", BOILERPLATE_TEXT],
        2: [*LINES, BOILERPLATE_TEXT],
    }


def test_excludes_paragraphs_after_short_article(tree):
    pages_df = make_df(
        [(1, f"<article>{LEAD}</article><div>{AFTER_LEAD}</div>")], PAGE_SCHEMA
    )
    assert extract_main_text(pages_df, tree).first().text == "\n".join(LINES[:2])


def test_exact_match_rate_on_held_out_pages(spark, tree):
    extracted_df = extract_main_text(generate_sample_pages(spark, 400, seed=1), tree)
    assert extracted_df.filter("text = main_text").count() > 0.93 * 400


def test_classifier_learns_from_custom_labels(spark):
    labelled_df = make_df(
        [(ARTICLE_HTML + LINKS, "Some  section")] * 3 + [(ARTICLE_HTML, None)],
        "html string, main_text string",
    )
    tree = train_block_classifier(labelled_df)
    assert extract_main_text(labelled_df.limit(1), tree).first().text == "\n".join(
        ["Some section"] * 5
    )
    assert train_block_classifier(labelled_df.limit(0)) is True


def test_preserves_edge_case_rows_in_order(tree):
    long_html = f"<article>{BODY * 3000}</article>"
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{LINKS}</nav>"),
        (None, ARTICLE_HTML),
        (None, ARTICLE_HTML),
        (4, long_html),
        (5, "Just words."),
    ]
    pages_df = make_df(rows, PAGE_SCHEMA).withColumn("text", F.lit("replaced"))
    expected = [
        "",
        "",
        "",
        *["\n".join(LINES)] * 2,
        "\n".join(LINES[1:] * 3000),
        "Just words.",
    ]
    assert [row.text for row in extract_main_text(pages_df, tree).collect()] == expected
    assert extract_main_text(pages_df.limit(0), tree).isEmpty()
