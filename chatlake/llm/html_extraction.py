"""Main text extraction for web pages.

Gradient-boosted trees predict the log-odds that each DOM node's subtree contains main text. Decoding then finds the
most likely labelling of the whole tree such that a node is kept if and only if some text in its subtree is kept.
"""

import functools
from collections.abc import Iterable
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.llm.arrays import iter_batch_slices
from chatlake.llm.boosting import fit_boosted_trees
from chatlake.llm.corpus import read_pages
from chatlake.llm.dom import Node, extract_node_features, parse_page
from chatlake.llm.frames import annotate_batches, downsample_by_stratum, to_utf8_bytes
from chatlake.llm.layouts import generate_synthetic_pages
from chatlake.llm.trees import Tree, predict_ensemble

SYNTHETIC_PAGE_COUNT = 2500

_TREES, _DEPTH, _LEARNING_RATE = 60, 6, 0.4
_INFERENCE_BATCH_BYTES = 256 << 10


@functools.cache
def default_extractor() -> list[Tree]:
    """Return the default model, trained on synthetic article pages. It is deterministic and corpus-independent."""
    return _train(generate_synthetic_pages(SYNTHETIC_PAGE_COUNT))


def fit_extractor(train_df: DataFrame, max_pages: int = 500) -> list[Tree]:
    """Train on the synthetic pages plus up to ``max_pages`` rows of ``html`` labelled with their main ``text``.

    Rows are sampled by hash, stratified by whether they have main text. Rows with a null in either column are ignored.
    """
    sample = downsample_by_stratum(
        train_df.select("html", "text").dropna(),
        F.col("text") == "",
        max_pages,
        "html",
        "text",
    )
    return _train(
        [
            *generate_synthetic_pages(SYNTHETIC_PAGE_COUNT),
            *sample.orderBy("draw").limit(max_pages).drop("draw").collect(),
        ]
    )


def extract_main_text(
    pages: DataFrame, extractor: list[Tree] | None = None
) -> DataFrame:
    """Add a ``text`` column with the main text of ``html``, excluding boilerplate such as menus, ads and comments.

    HTML entities are decoded, blocks are joined in document order, and whitespace is collapsed to single spaces.
    Malformed markup is parsed on a best-effort basis, with no nesting limit. Pages that are null, empty or have no
    main text yield an empty string. Each result depends only on the row's HTML, so no shuffle is needed.
    """
    trees = default_extractor() if extractor is None else extractor

    def extract_batch(html_docs: list[bytes]) -> list[tuple[str]]:
        slices = iter_batch_slices(
            np.array([len(html) for html in html_docs]), _INFERENCE_BATCH_BYTES
        )
        return [
            (text,)
            for batch_slice in slices
            for text in extract_main_text_batch(html_docs[batch_slice], trees)
        ]

    return annotate_batches(pages, extract_batch, "text string", to_utf8_bytes("html"))


def extract_main_text_batch(html_docs: list[bytes], trees: list[Tree]) -> list[str]:
    """Extract the main text from a batch of pages, scoring all their nodes in one call."""
    pages = [parse_page(html.decode(errors="replace")) for html in html_docs]
    features = [row for nodes in pages for row in extract_node_features(nodes)]
    scores = iter(
        predict_ensemble(trees, np.array(features, float)).tolist() if features else []
    )
    selected_per_page = [
        decode_tree(nodes, list(islice(scores, len(nodes)))) for nodes in pages
    ]
    return [
        " ".join(node.text for node in nodes if node.text)
        for nodes in selected_per_page
    ]


def decode_tree(nodes: list[Node], log_odds: list[float]) -> list[Node]:
    """Select the nodes that maximize total log-odds. Each requires its parent, and each element at least one child."""
    gain, best_child = dict(zip(nodes, log_odds)), {}
    for node in reversed(nodes):
        if node in best_child:
            gain[node] += min(gain[best_child[node]], 0)
        if parent := node.parent:
            gain[parent] += max(gain[node], 0)
            if parent not in best_child or gain[node] > gain[best_child[parent]]:
                best_child[parent] = node
    selected = {None}
    for node in nodes:
        if node.parent in selected and (
            gain[node] > 0 or best_child.get(node.parent) is node
        ):
            selected.add(node)
    return [node for node in nodes if node in selected]


def main_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    extracted = extract_main_text(read_pages(spark, data_dir))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def _train(pages: Iterable[tuple[str, str]]) -> list[Tree]:
    features, labels = [], []
    for html, main_text in pages:
        nodes, main_text, content_nodes = (
            parse_page(html),
            " ".join(main_text.split()),
            set(),
        )
        for node in reversed(nodes):
            if node in content_nodes or node.text and node.text in main_text:
                content_nodes |= {node, node.parent}
        features += extract_node_features(nodes)
        labels += [node in content_nodes for node in nodes]
    return fit_boosted_trees(
        np.array(features, float), np.array(labels), _TREES, _DEPTH, _LEARNING_RATE
    )
