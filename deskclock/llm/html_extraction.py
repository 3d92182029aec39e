"""Extract article text from web pages by classifying each block with a decision tree.

Based on Kohlschütter et al., "Boilerplate Detection using Shallow Text Features", 2010: a block is
classified by its own and its neighbours' word counts and link densities. The tree also uses markup
features, since a long user comment otherwise looks just like an article paragraph.
"""

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deskclock.llm.batches import ColumnBatch, map_slices
from deskclock.llm.decision_tree import DecisionTree
from deskclock.llm.documents import to_valid_text
from deskclock.llm.html_blocks import extract_block_features, flatten
from deskclock.llm.html_examples import generate_labelled_blocks


@cache
def default_tree() -> DecisionTree:
    """Return a decision tree trained on the output of :func:`generate_labelled_blocks`."""
    return DecisionTree.fit(*generate_labelled_blocks())


def extract_main_text(
    pages_df: DataFrame, tree: DecisionTree | None = None
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's ``html``.

    Character references are decoded, whitespace is collapsed, and article blocks are joined with a
    space in document order. The text is empty if the HTML is null or has no article. Malformed
    markup is parsed on a best-effort basis. Each row is processed in full and independently,
    without deduplication. Pass ``tree`` to override :func:`default_tree` with a model fitted on
    your own :func:`extract_block_features` output.
    """
    tree = tree or default_tree()

    def extract_batch(batch: pa.RecordBatch) -> ColumnBatch:
        pages = [flatten(html) for html in batch["html"].to_pylist()]
        predictions = iter(
            tree.predict(
                np.concatenate([extract_block_features(page) for page in pages])
            )
        )
        texts = [
            " ".join(block.text for block in page.blocks if next(predictions))
            for page in pages
        ]
        return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}

    schema = "page_id long, url string, text string"
    return map_slices(
        pages_df.select("page_id", "url", to_valid_text("html")), extract_batch, schema
    )
