"""Extract the main text of web pages using a graphical model over each page's block tree.

A node is `FURNITURE` (boilerplate) if it contains no main text, `CONTENT` if it contains some and
lies within the smallest element enclosing all of it, and `WRAPPER` if it is an ancestor of that
element. Parent-child potentials are learned from labelled pages. They let the model use context,
so a two-word paragraph in an article is content while a long comment in a thread is boilerplate.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tallyhouse.llm.batches import apply_text_udf
from tallyhouse.llm.columns import text_or_empty
from tallyhouse.llm.page_trees import PageTrees, as_forest, aggregate_descendants
from tallyhouse.llm.tree_model import edge_marginals, fit_weights

STATES = FURNITURE, WRAPPER, CONTENT = range(3)
SAMPLE_SIZE = 2_000
MIN_PROBABILITY = 0.5


def fit_extractor(
    labelled_pages: DataFrame, sample_size: int = SAMPLE_SIZE
) -> np.ndarray:
    """Fit model weights on `(html, main_text)` rows, where `main_text` has one line per block.

    Samples at most `sample_size` pages deterministically by hash. Rows with a null in either column
    are skipped. Raises `ValueError` if no rows remain.
    """
    sample = labelled_pages.select("html", "main_text").dropna()
    sample = sample.orderBy(xxhash64("html", "main_text")).limit(sample_size).toArrow()
    if not sample:
        raise ValueError("there are no labelled pages")
    trees = PageTrees(sample["html"].to_pylist())
    states = _label_node_states(trees, sample["main_text"].to_pylist())
    return fit_weights(as_forest(trees), states, len(STATES), WRAPPER)


def extract_main_text(
    pages: DataFrame, weights: np.ndarray, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Replace `html` with each page's main `text`, overwriting any existing `text` column.

    Blocks whose content probability exceeds `min_probability` are joined with spaces in page order.
    HTML character references are decoded, and whitespace is collapsed to single spaces.

    Null pages, empty pages and pages without content yield an empty string. Long, deeply nested and
    malformed pages are parsed in full. All rows, including duplicates and nulls, are preserved
    along with their other columns.
    """

    def extract_batch(html_batch: pa.Array) -> list[str]:
        trees = PageTrees(html_batch.to_pylist())
        marginals, _ = edge_marginals(as_forest(trees), weights, WRAPPER)
        content_nodes = np.flatnonzero(
            marginals[:, CONTENT].sum(axis=0) > min_probability
        )
        blocks = [[] for _ in range(len(html_batch))]
        for node, page in zip(
            content_nodes.tolist(), trees.pages[content_nodes].tolist()
        ):
            blocks[page].append(trees.texts[node])
        return [" ".join(filter(None, texts)) for texts in blocks]

    return pages.withColumn(
        "text", apply_text_udf(text_or_empty("html"), extract_batch, pa.string())
    ).drop("html")


def _label_node_states(trees: PageTrees, main_texts: list[str]) -> np.ndarray:
    main_blocks = [
        {" ".join(line.split()) for line in text.split("\n")} - {""}
        for text in main_texts
    ]
    is_main_block = np.array(
        [text in main_blocks[page] for text, page in zip(trees.texts, trees.pages)]
    )
    subtree_counts = aggregate_descendants(trees, is_main_block)
    contains_all = (subtree_counts > 0) & (
        subtree_counts == subtree_counts[trees.roots]
    )
    states = np.where(subtree_counts > 0, CONTENT, FURNITURE)
    states[trees.parents[contains_all & ~is_main_block & (trees.parents >= 0)]] = (
        WRAPPER
    )
    return states
