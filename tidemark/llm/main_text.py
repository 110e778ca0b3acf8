"""Extract the main text of web pages by classifying each text block with a decision tree.

Kohlschütter et al. (2010) showed that the word count and link density of a block and its two neighbors are strong
predictors. The tree also uses features of the surrounding markup, which distinguish user comments from the article.
"""

from collections.abc import Iterator
from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import (
    column,
    map_batches,
    lengths_to_offsets,
    apply_text_udf,
    text_or_empty,
)
from tidemark.llm.decision_tree import Tree, fit_tree, predict
from tidemark.llm.html_blocks import BlockFeatures, extract_text_blocks


def train_block_classifier(
    labelled: DataFrame,
    html: str = "html",
    main_text: str = "main_text",
    max_blocks: int = 50_000,
    max_depth: int = 12,
    min_leaf: int = 6,
) -> Tree:
    """Train a classifier on pages with known main text. A block is a positive example if it equals a line of that text.

    The tree is fitted on a deterministic sample of at most ``max_blocks`` blocks. Rows with null main text are
    ignored. If there are no training blocks, the tree classifies every block as main text.
    """
    pages = labelled.filter(column(main_text).isNotNull()).select(
        text_or_empty(html).alias("html"), text_or_empty(main_text).alias("main_text")
    )
    pages = pages.withColumn("page", F.xxhash64("html"))
    blocks = map_batches(
        pages, _label_blocks, "page long, features array<double>, is_main boolean"
    )
    sample = blocks.orderBy(F.xxhash64("page", "features")).limit(max_blocks).toArrow()
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(BlockFeatures._fields))
    )
    return fit_tree(features, sample["is_main"].to_numpy(), max_depth, min_leaf)


def extract_main_text(pages: DataFrame, tree: Tree, html: str = "html") -> DataFrame:
    """Add a ``text`` column with the blocks classified as main text, one per line in page order.

    Character references are decoded, and whitespace within a block is collapsed to single spaces. Pages are parsed in
    full, even if very long or malformed. Pages that are null, empty or have no main text produce an empty string. All
    rows are preserved, including duplicates, and an existing ``text`` column is overwritten. Does not shuffle.
    """
    return pages.withColumn(
        "text",
        apply_text_udf(pages, html, partial(_extract_main_text_batch, tree), "string"),
    )


def _extract_main_text_batch(tree: Tree, pages: pa.Array) -> pa.Array:
    blocks_by_page = [extract_text_blocks(page) for page in pages.to_pylist()]
    features = np.array(
        [features for blocks in blocks_by_page for _, features in blocks], np.float64
    )
    texts = [text for blocks in blocks_by_page for text, _ in blocks]
    is_main = predict(tree, features)
    bounds = pairwise(lengths_to_offsets(list(map(len, blocks_by_page))).tolist())
    return pa.array(
        [
            "\n".join(compress(texts[start:end], is_main[start:end]))
            for start, end in bounds
        ],
        pa.string(),
    )


def _label_blocks(pages: pa.RecordBatch) -> Iterator[dict]:
    for html, main_text, page_hash in zip(*pages.columns, strict=True):
        main_lines = {" ".join(line.split()) for line in main_text.as_py().split("\n")}
        if blocks := extract_text_blocks(html.as_py()):
            yield {
                "page": pa.repeat(page_hash, len(blocks)),
                "features": [list(map(float, features)) for _, features in blocks],
                "is_main": [text in main_lines for text, _ in blocks],
            }
