"""Main content extraction from web pages, removing menus, adverts, notices and comments.

A page is parsed into a sequence of leaf blocks (``dom_blocks``). A conditional random field over
their ancestor and text features (``block_features``) labels the whole sequence jointly, so a short
line between paragraphs is kept while a long line surrounded by links is dropped.
"""

import re
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm.block_features import (
    NUM_EDGE_TYPES,
    compute_element_contexts,
    extract_block_features,
    is_declared_content,
)
from cartcast.llm.chain_crf import FeatureSequence, ChainCrf, fit_crf
from cartcast.llm.dom_blocks import Dom
from cartcast.llm.labelled import sample_labelled_docs
from cartcast.llm.page_layouts import generate_synthetic_page
from cartcast.llm.tasks import (
    Columns,
    batch_rows,
    map_partitions,
    with_computed_columns,
)
from cartcast.scratch import materialize

_WORD = re.compile(r"\w{1,20}")


def label_by_markup(
    pages: DataFrame, max_pages: int = 300, num_layouts: int = 1_200
) -> DataFrame:
    """Build labelled pages (``html`` and its main ``text``) from an unlabelled crawl.

    Samples ``max_pages`` pages by the hash of ``page_id``. Pages with an ``<article>`` are labelled
    from that element, and the words of all sampled pages fill about ``num_layouts`` synthetic pages.
    """
    docs = pages.selectExpr("coalesce(bigint(page_id), 0) AS doc_id", "html AS text")
    dummy_labels = docs.select("doc_id", F.lit(1).alias("label"))
    sample = materialize(sample_labelled_docs(docs, dummy_labels, "label", max_pages))
    layouts_per_page = ceil(num_layouts / max(sample.count(), 1))

    def generate_examples(batch: pa.RecordBatch) -> Iterator[tuple[str, str]]:
        for page_id, html in zip(
            batch["doc_id"].to_pylist(), _decode_texts(batch["text"])
        ):
            dom = Dom.parse(html)
            contexts = compute_element_contexts(dom)
            article = "\n".join(
                block.text
                for block in dom.blocks
                if is_declared_content(contexts[block.holder.number], block.element)
            )
            if article:
                yield article, html
            words = _WORD.findall(
                article or " ".join(block.text for block in dom.blocks)
            )
            for layout_index in range(layouts_per_page):
                yield generate_synthetic_page(words, f"{page_id}/{layout_index}")[::-1]

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return batch_rows(
            page for batch in batches for page in generate_examples(batch)
        )

    return materialize(
        map_partitions(sample, label_partition, "text string, html string")
    )


def fit_extractor(
    labelled_pages: DataFrame, max_pages: int = 5_000, max_blocks: int = 1_000
) -> ChainCrf:
    """Fit a CRF on pages with ``html`` and ground-truth main ``text``, one block per line.

    The training sample is bounded: the ``max_pages`` distinct pages with the smallest hashes,
    excluding those with more than ``max_blocks`` blocks. Pages are parsed on the executors, and
    only features are collected. Rows with a null in either column are ignored. A model fitted on
    no data extracts no text.
    """
    pages = (
        labelled_pages.select("html", "text")
        .dropna()
        .withColumn("key", F.xxhash64("html", "text"))
    )
    sample_keys = pages.select("key").distinct().orderBy("key").limit(max_pages)
    sample = pages.join(F.broadcast(sample_keys), "key", "left_semi").dropDuplicates(
        ["key"]
    )

    def featurize_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        decoded_columns = (_decode_texts(batch[name]) for name in ("html", "text"))
        for key, html, text in zip(batch["key"].to_pylist(), *decoded_columns):
            if 0 < len((dom := Dom.parse(html)).blocks) <= max_blocks:
                features, edges = extract_block_features(dom)
                yield key, label_blocks(dom, text), edges, "\n".join(
                    map(" ".join, features)
                )

    def featurize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return batch_rows(page for batch in batches for page in featurize_batch(batch))

    schema = "key long, labels array<boolean>, edges array<int>, features string"
    rows = sorted(map_partitions(sample, featurize_partition, schema).collect())
    interned: dict[str, list[str]] = {}
    examples = [
        (
            FeatureSequence(
                [interned.setdefault(x, x.split()) for x in features.split("\n")], edges
            ),
            labels,
        )
        for _, labels, edges, features in rows
    ]
    return fit_crf(examples, NUM_EDGE_TYPES)


def with_main_text(pages: DataFrame, model: ChainCrf) -> DataFrame:
    """Add ``text``: the ``html`` blocks classified as main content, in page order, one per line.

    A null or empty page yields an empty text, and malformed markup is parsed on a best-effort
    basis. Very long pages are processed in linear time without truncation. Duplicate rows get the
    same result, an existing ``text`` column is replaced, and empty input returns no rows. No
    shuffle is needed.
    """

    def extract_batch(htmls: pa.Array) -> Columns:
        return [[extract_main_text(html, model) for html in _decode_texts(htmls)]]

    return with_computed_columns(pages, "html", extract_batch, "text string")


def extract_main_text(html: str, model: ChainCrf) -> str:
    """Extract the main text of a single page."""
    dom = Dom.parse(html)
    labels = model.decode(extract_block_features(dom))
    return "\n".join(
        block.text for block, is_main in zip(dom.blocks, labels) if is_main
    )


def label_blocks(dom: Dom, text: str) -> list[bool]:
    """Return whether each block matches a line of ``text``.

    If a line occurs more often on the page than in the text, such as a title repeated in a menu,
    the blocks closest to the longest line are selected.
    """
    lines = [" ".join(line.split()) for line in text.split("\n")]
    positions: dict[str, list[int]] = {line: [] for line in lines}
    for index, block in enumerate(dom.blocks):
        positions.get(block.text, []).append(index)
    _, anchor = max(
        ((len(line), matches[0]) for line, matches in positions.items() if matches),
        default=(0, 0),
    )
    for matches in positions.values():
        matches.sort(key=lambda index: -abs(index - anchor))
    selected = {positions[line].pop() for line in lines if positions[line]}
    return [index in selected for index in range(len(dom.blocks))]


def _decode_texts(texts: pa.Array) -> Iterator[str]:
    return (
        (raw or b"").decode(errors="replace")
        for raw in texts.cast(pa.binary()).to_pylist()
    )
