"""Extract the main text of web pages by classifying each block with a decision tree.

The features are the word counts and link densities of a block and its neighbours, following
Kohlschütter, Fankhauser and Nejdl, "Boilerplate detection using shallow text features" (WSDM 2010).
The tree also uses features derived from semantic markup, where available.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routecast.llm.decision_tree import Tree, fit_tree
from routecast.llm.expressions import text_or_empty
from routecast.llm.html_blocks import FEATURES, extract_blocks
from routecast.llm.html_examples import generate_example_pages

SAMPLE_BLOCKS = 100_000
MAX_DEPTH = 10
MIN_LEAF = 20

_PREDICTION_BATCH_SIZE = 256


def extract_main_text(pages_df: DataFrame, tree: Tree | None = None) -> DataFrame:
    """Replace the ``html`` column with each page's main ``text``, without a shuffle.

    Character references are decoded, whitespace is collapsed, and the selected blocks are joined
    with single spaces in document order. If ``tree`` is omitted, one is trained on the output of
    ``generate_example_pages``.

    Null pages, empty pages and pages without main text yield an empty string. Malformed or
    truncated markup is parsed on a best-effort basis, and long pages are parsed in full. Each input
    row produces one output row, including duplicates. Other columns are preserved, except that an
    existing ``text`` column is overwritten.
    """
    tree = tree or _fit_block_tree(
        block for page in generate_example_pages() for block in _label_blocks(*page)
    )

    @F.arrow_udf("string")
    def main_text(htmls: pa.Array) -> pa.Array:
        texts = []
        for start in range(0, len(htmls), _PREDICTION_BATCH_SIZE):
            parsed_pages = [
                extract_blocks(h)
                for h in htmls[start : start + _PREDICTION_BATCH_SIZE].tolist()
            ]
            features = np.array(
                [row for _, page_features in parsed_pages for row in page_features],
                float,
            )
            is_main = iter(tree.predict(features).tolist())
            texts += [
                " ".join([text for text in block_texts if next(is_main)])
                for block_texts, _ in parsed_pages
            ]
        return pa.array(texts, pa.string())

    return pages_df.withColumn("text", main_text(text_or_empty("html"))).drop("html")


def train_block_tree(labelled_df: DataFrame, max_blocks: int = SAMPLE_BLOCKS) -> Tree:
    """Train the block classifier on a sample of at most ``max_blocks`` blocks.

    Each input row holds a page's ``html`` and its expected main ``text``. Nulls are treated as
    empty strings. With no training data, the tree classifies every block as main text.
    """

    @F.arrow_udf("array<array<double>>")
    def label_pages(htmls: pa.Array, texts: pa.Array) -> pa.Array:
        labelled_pages = map(_label_blocks, htmls.tolist(), texts.tolist())
        return pa.array(list(labelled_pages), pa.list_(pa.list_(pa.float64())))

    html_col = text_or_empty("html")
    text_col = text_or_empty("text")
    sample_df = (
        labelled_df.select(
            F.xxhash64(html_col).alias("page"),
            F.posexplode(label_pages(html_col, text_col)),
        )
        .orderBy(F.xxhash64("page", "pos"), "col")
        .limit(max_blocks)
    )
    return _fit_block_tree(row.col for row in sample_df.collect())


def _label_blocks(page: str, main_text: str) -> list[list[float]]:
    """Return each block's features and a label: 1 if it matches the next words of ``main_text``."""
    expected_text = " ".join(main_text.split()) + " "
    offset = 0
    rows = []
    for text, features in zip(*extract_blocks(page), strict=True):
        is_main = expected_text.startswith(f"{text} ", offset)
        offset += (len(text) + 1) * is_main
        rows.append([float(value) for value in (*features, is_main)])
    return rows


def _fit_block_tree(labelled_blocks: Iterable[list[float]]) -> Tree:
    training_data = np.array(list(labelled_blocks)).reshape(-1, len(FEATURES) + 1)
    return fit_tree(
        training_data[:, :-1], training_data[:, -1] > 0, MAX_DEPTH, MIN_LEAF
    )
