"""Tests for main-text extraction on pages outside the model's training set. The inline pages are synthetic."""

import html
import itertools
import random
import re

import numpy as np
import pytest

from chatlake.llm.boosting import fit_boosted_trees
from chatlake.llm.dom import parse_page
from chatlake.llm.html_extraction import (
    decode_tree,
    default_extractor,
    fit_extractor,
    main_text_report,
    extract_main_text_batch,
)
from chatlake.llm.layouts import generate_synthetic_pages
from chatlake.llm.trees import predict_ensemble
from tests.llm.corpora import random_text, read_table_rows, write_corpus

TITLE = random_text(0, 5)
FIRST = random_text(1, 60)
SECOND = random_text(2, 45)
NOISE = random_text(3, 25)
STORY = f"<h1>{TITLE}</h1><p>{FIRST}<p>{SECOND}</p>"
LINKS = "".join(f'<li><a href="/{i}">{random_text(i, 2)}</a>' for i in range(6))
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><main><article>{STORY}</article>
        <section id="comments"><article><p>{NOISE * 9}</p></article></section></main>
        <aside><p>{NOISE * 4}</p></aside><footer>{NOISE}</footer>""",
    "classes": f"""<body class="has-sidebar"><div class="cookieBanner">{NOISE}<button>OK</button></div>
        <div class="wrap with-ads"><div class="post-body">{STORY}</div><div class="sidebar"><p>{NOISE}</div></div>
        <div class="comment-list"><div class="comment"><div class="content"><p>{NOISE * 3}</div></div></div>""",
    "unmarked": f"""<div class="a1"><ul>{LINKS}</ul></div><div class="b2"><div class="c3">{STORY}</div>
        <div class="d4"><h3>More</h3><ul>{LINKS}</ul></div><div class="e5"><div><b>Ann</b><p>{NOISE}</p></div>
        <div><b>Bo</b><p>{NOISE}</p></div></div></div><div class="f6">&copy; 2024 {random_text(4, 6)}</div>""",
    "headed": f"""<div class="content-sidebar-wrap"><article><header><h1>{TITLE}</h1><p class="byline">By Ann</header>
        <div class="text"><p>{FIRST}</div><div class="promo">{NOISE}</div><div class="text"><p>{SECOND}</div>
        <footer>{NOISE}</footer></article><div id="sidebar">{NOISE}</div></div>""",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{STORY}<tr><td><a href=/>Home</a> | <a href=/a>About</a></table>",
    "interrupted": f"""<article><h1>{TITLE}</h1><p>{FIRST}</p><div class="ad-slot">{NOISE}</div>
        <script>write("<p>{NOISE}</p>")</script><!-- <p>{NOISE} --><aside>{NOISE}</aside><p hidden>{NOISE}</p>
        <p>{SECOND} <span class="sponsored">{NOISE}</span></p><form><p>{NOISE}</p><input></form></article>""",
    "inline": f"""<article><h1>{TITLE}</h1><ins class="adsbygoogle"> <ins>{NOISE}</ins> {NOISE}</ins><p>{FIRST}</p>
        <a class="ad" href="/buy">{NOISE}</a><video><source src="a.mp4">{NOISE}</video><img class="ad" src="b.png">
        <p>{SECOND}</p><div aria-hidden="true">{NOISE}</div></article>""",
    "custom": f"""<site-header><ul>{LINKS}</ul></site-header><blog-post>{STORY}<amp-ad>{NOISE}</amp-ad></blog-post>
        <app-comments><p>{NOISE * 9}</p></app-comments>""",
    "compound": f"""<div id="topnav"><ul>{LINKS}</ul></div><article class="post comments-open">{STORY}
        <div class="adbox"><p>{NOISE}</p></div><ol class="commentlist"><li><p>{NOISE * 3}</ol></article>""",
}


def extract(page):
    return extract_main_text_batch([page.encode()], default_extractor())[0]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_boilerplate(layout):
    assert extract(LAYOUTS[layout]) == f"{TITLE} {FIRST} {SECOND}"


def test_handles_entities_whitespace_and_inline_markup():
    content = "<H1> A &amp;\n B </H1><p title='>'>un<b>bro</b>ken<br>1 < 2&nbsp;&lt;p&gt; &#x1F600;<p>end"
    assert extract(f"<ARTICLE>{content}</ARTICLE>") == "A & B unbroken 1 < 2 <p> 😀 end"


def test_empty_icon_does_not_split_sentence():
    icon = '<i class="icon" aria-hidden="true"></i>'
    assert (
        extract(f"<article><p>{FIRST}{icon}, {SECOND}</p></article>")
        == f"{FIRST}, {SECOND}"
    )


def test_main_text_includes_lists_and_definitions():
    terms = [random_text(seed, 6) for seed in range(10, 14)]
    lists = "<ul><li>{}<li>{}</ul><dl><dt>{}<dd>{}</dl>".format(*terms)
    page = f"<nav><ul>{LINKS}</ul></nav><article><h1>{TITLE}</h1>{lists}</article><footer>{NOISE}</footer>"
    assert extract(page) == " ".join([TITLE, *terms])


def test_report_handles_sample_and_edge_case_pages(spark, medium_dir, tmp_path):
    def extract_article_text(page):
        return " ".join(
            html.unescape(
                re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0])
            ).split()
        )

    edge_cases = {
        None: "",
        "": "",
        "<script>never closed <p>text": "",
        '<a href="' + "<a " * 50_000: "",
        f"<nav><ul>{LINKS}</ul></nav>": "",
        f"</p></div><article>{'<div>' * 5000}<p>{FIRST} &#{'9' * 5000};": f"{FIRST} �",
        f"<article>{f'<p>{FIRST}' * 3000}": " ".join([FIRST] * 3000),
    }
    pages = read_table_rows(medium_dir, "pages")
    expected = [extract_article_text(page) for _, page in pages] + [
        *edge_cases.values()
    ] * 2
    report = main_text_report(
        spark,
        write_corpus(tmp_path, pages=pages + [(None, page) for page in edge_cases] * 2),
    )
    assert sorted(report.select("text", "n_chars").collect()) == sorted(
        (text, len(text)) for text in expected
    )


def test_generalizes_to_held_out_layouts():
    pages = [page for page, _ in generate_synthetic_pages(200, seed=1)]
    extracted = "".join(map(extract, pages))
    full_text = "".join(node.text for page in pages for node in parse_page(page))
    assert (
        extracted.count("m") / full_text.count("m") > 0.97
        and extracted.count("x") / len(extracted) < 0.01
    )


def test_learns_site_specific_layout_from_labelled_pages(spark):
    def make_labelled_page(seed):
        return (
            f'<div class="ad legal modal"><pre>{random_text(seed, 40)}</pre></div>',
            random_text(seed, 40),
        )

    trees = fit_extractor(
        spark.createDataFrame(
            [*map(make_labelled_page, range(60)), (None, None)],
            "html string, text string",
        )
    )
    page, text = make_labelled_page(99)
    assert extract(page) == "" and extract_main_text_batch([page.encode()], trees) == [
        text
    ]


def test_decoding_finds_optimal_consistent_labelling():
    nodes = parse_page("<div><p>a<p>b</div><div>c<p>d</div>")
    rng = random.Random(0)
    leaves = [node for node in nodes if node.text]
    labellings = []
    for mask in itertools.product([False, True], repeat=len(leaves)):
        selected = set(itertools.compress(leaves, mask))
        for node in reversed(nodes[1:]):
            selected |= {node.parent} if node in selected else set()
        labellings.append(selected)
    for _ in range(300):
        log_odds = {node: rng.gauss(0, 1) for node in nodes}
        best = max(labellings, key=lambda labelling: sum(map(log_odds.get, labelling)))
        assert set(decode_tree(nodes, list(log_odds.values()))) == best


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).random((3000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    trees = fit_boosted_trees(
        features[:2000], labels[:2000], trees=15, depth=3, rate=0.5
    )
    assert (
        (predict_ensemble(trees, features[2000:]) > 0) == labels[2000:]
    ).mean() > 0.95
