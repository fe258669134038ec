"""Extracts the main text of web pages using a graphical model over each page's DOM tree.

Each node is classified as a *wrapper* around the article, *content*, or *boilerplate*. Belief propagation takes a
node's context into account, so a short line between article paragraphs is kept, while a long one inside a comment
thread is dropped.
"""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.frames import batch_udf, null_to_empty
from fleetlake.llm.html_features import PageFeatures
from fleetlake.llm.html_tree import Forest
from fleetlake.llm.tree_model import TreeModel

_STATES = _WRAPPER, _CONTENT, _BOILERPLATE = range(3)


def _parse_pages(pages: Iterable[str]) -> tuple[Forest, PageFeatures]:
    forest = Forest()
    for html in pages:
        forest.add_page(html)
    return forest, PageFeatures(forest)


def fit_extraction_model(examples: Sequence[tuple[str, str]]) -> TreeModel:
    """Fit the model on ``(html, main_text)`` pairs, where ``main_text`` has one line per block."""
    if not examples:
        raise ValueError("the model needs at least one labelled page")
    forest, pages = _parse_pages(html for html, _ in examples)
    target_lines = [set(main_text.split("\n")) for _, main_text in examples]
    is_main = pages.is_text & np.array(
        [text in target_lines[page] for text, page in zip(forest.texts, pages.page)]
    )

    # Content starts at the lowest common ancestor of a page's main text nodes.
    n_main = pages.trees.gathered(is_main)
    covers_main = (
        (n_main > 0) & (n_main == n_main[pages.roots][pages.page]) & ~pages.is_text
    )
    states = np.select(
        [n_main == 0, pages.trees.gathered(covers_main) > 1],
        [_BOILERPLATE, _WRAPPER],
        _CONTENT,
    )
    return TreeModel.fit(
        pages.trees, pages.features, states, (pages.count, len(_STATES))
    )


def train_extraction_model(examples: DataFrame, max_pages: int = 2_000) -> TreeModel:
    """Train on ``html`` and ``main_text`` columns, sampling the ``max_pages`` distinct rows with the lowest hashes."""
    pages = examples.select(
        null_to_empty("html").alias("html"),
        null_to_empty("main_text").alias("main_text"),
    ).distinct()
    return fit_extraction_model(
        pages.orderBy(F.xxhash64("html", "main_text")).limit(max_pages).collect()
    )


def predict_main_texts(
    htmls: Sequence[str], model: TreeModel, min_probability: float = 0.5
) -> list[str]:
    """Return each page's blocks whose content probability is at least ``min_probability``, one per line."""
    forest, pages = _parse_pages(htmls)
    marginals, _ = model.marginals(pages.trees, pages.features)
    blocks: list[list[str]] = [[] for _ in htmls]
    for node in np.flatnonzero(
        pages.is_text & (marginals[:, _CONTENT] >= min_probability)
    ).tolist():
        blocks[pages.page[node]].append(forest.texts[node])
    return ["\n".join(lines) for lines in blocks]


def extract_main_text(
    pages: DataFrame, model: TreeModel, min_probability: float = 0.5
) -> DataFrame:
    """Add a ``text`` column with the article from the full ``html``, without menus, notices, ads, forms or comments.

    Character references are decoded, and whitespace within a block is collapsed to a single space. Blocks are joined
    with newlines in document order; a ``<br>`` also ends a block. A page that is null, empty or has no content yields
    an empty string. Rows are processed independently.
    """

    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            predict_main_texts(
                htmls.to_numpy(zero_copy_only=False), model, min_probability
            ),
            pa.string(),
        )

    html = F.make_valid_utf8(null_to_empty("html"))
    return pages.withColumn(
        "text", batch_udf(pages.sparkSession, extract, "string")(html)
    )
