"""Main text extraction: boosted trees score each DOM node, then a decoding pass enforces parent-child consistency."""

from collections.abc import Sequence
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.batches import map_slices
from airledger.llm.extraction.boosting import BoostedTrees, fit_trees
from airledger.llm.extraction.features import Nodes
from airledger.llm.extraction.layouts import generate_synthetic_pages
from airledger.llm.frames import hash_sample

MAX_TRAINING_PAGES = 1500


def fit_extractor(
    labelled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> BoostedTrees:
    """Train on a hash sample of at most ``max_pages`` pages whose ``html`` is labelled with ``dom.LABEL_ATTRIBUTE``."""
    sample = hash_sample(
        labelled_pages.select("html").filter("html IS NOT NULL"), "html", max_pages
    )
    return _fit(sample.toArrow()["html"].to_pylist())


@cache
def layout_extractor(pages: int = MAX_TRAINING_PAGES) -> BoostedTrees:
    """Return a model trained on synthetic layouts, for corpora without labelled pages."""
    return _fit(generate_synthetic_pages(pages))


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add a ``text`` column with the main content of each full ``html`` page, without menus, ads, comments, etc.

    Character references are decoded, and whitespace within and between blocks collapses to one space. Null, empty
    and boilerplate-only pages yield an empty string. Rows are processed independently without a shuffle, so other
    columns may hold any data, duplicate rows are preserved, and empty input produces empty output.
    """

    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(extract_batch_texts(htmls.to_pylist(), model), pa.string())

    return pages.withColumn(
        "text",
        map_slices(extract, "string", F.make_valid_utf8("html"), slice_length=1 << 20),
    )


def extract_batch_texts(pages: Sequence[str | None], model: BoostedTrees) -> list[str]:
    nodes = Nodes(pages)
    is_content = decode(nodes.parent, model.log_odds(nodes.features()))
    runs_by_page = [[] for _ in pages]
    for run in np.flatnonzero(is_content & nodes.is_run).tolist():
        runs_by_page[nodes.page[run]].append(nodes.runs[run])
    blocks_by_page = (
        (
            "".join(text for _, text in block)
            for _, block in groupby(runs, itemgetter(0))
        )
        for runs in runs_by_page
    )
    return [" ".join(" ".join(blocks).split()) for blocks in blocks_by_page]


def decode(parents: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    """Return a mask of the most likely node set in which every selected node's parent is also selected.

    This drops an isolated paragraph inside high-confidence boilerplate and keeps a low-confidence wrapper around
    real content. Parents must precede their children in the input.
    """
    parents = parents.tolist()
    subtree_scores = log_odds.tolist()
    for node in reversed(range(len(parents))):
        if subtree_scores[node] > 0 and parents[node] != node:
            subtree_scores[parents[node]] += subtree_scores[node]
    is_content = [score > 0 for score in subtree_scores]
    for node, parent in enumerate(parents):
        is_content[node] &= is_content[parent]
    return np.array(is_content)


def _fit(pages: Sequence[str]) -> BoostedTrees:
    if not pages:
        raise ValueError("There are no labelled pages to learn from")
    nodes = Nodes(pages)
    return fit_trees(nodes.features(), nodes.holds_labelled)
