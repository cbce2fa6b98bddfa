"""Main-text extraction using sequence labelling over a page's blocks.

A bidirectional LSTM reads each page as a sequence of tag-path and hashed-word vectors, following
Leonhardt, Anand and Khosla, "Boilerplate Removal using a Neural Sequence Labeling Model" (2020).
Training is weakly supervised: labels come from article and boilerplate markers in the HTML. The
markers are randomly masked so that the model also learns to classify blocks from context.
"""

import math
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, compress, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from needledrop.llm import lstm
from needledrop.llm.batches import lengths_to_offsets, split_by_weight
from needledrop.llm.corpus import bounded_sample, text_or_empty
from needledrop.llm.html_blocks import PATH_BITS, Block, parse_blocks

_WORD_BUCKETS = 64
_STATE_SIZE = 16
_EXAMPLES_PER_STEP, _BLOCKS_PER_EXAMPLE = 16, 48
_BYTES_PER_PARSE, _BLOCKS_PER_PASS = 2**22, 2**13

# Feature vector layout. Sparse features are scaled down so that the marker features dominate.
_ARTICLE = 0
_FURNITURE = 1
_LINK_SHARE = 2
_SHAPE_SIZE = 6
_LAYOUT = slice(_SHAPE_SIZE, _SHAPE_SIZE + PATH_BITS)
_NAMES = slice(_LAYOUT.stop, _LAYOUT.stop + PATH_BITS)
_WIDTH = _NAMES.stop + _WORD_BUCKETS
_PATH_FEATURE_SCALE = 0.25


def train_labeller(
    pages: DataFrame, max_pages: int = 512, steps: int = 300, seed: int = 0
) -> lstm.Network:
    """Train a labeller on all blocks in the `html` of at most `max_pages` pages."""

    @arrow_udf("binary")
    def vectorize_pages(html: pa.Array) -> pa.Array:
        parsed_pages = (parse_blocks(page.as_py()) for page in html)
        return pa.array(
            [vectorize_blocks(blocks).tobytes() for blocks in parsed_pages], pa.binary()
        )

    sample = bounded_sample(
        pages.select(text_or_empty("html").alias("html")), max_pages
    )
    packed_vectors = sorted(
        sample.select(vectorize_pages("html")).toArrow()[0].to_pylist()
    )
    examples = [
        np.frombuffer(page, np.float32).reshape(-1, _WIDTH)
        for page in packed_vectors
        if page
    ]
    return fit_labeller(examples, steps, seed)


def extract_main_text(labeller: lstm.Network, html: Column | str = "html") -> Column:
    """Return the blocks classified as article content, joined by single spaces.

    Pages are never truncated, and unclosed or unmatched tags are tolerated. Null, empty and
    textless pages give an empty string, and a block with probability exactly 0.5 is dropped. The
    result depends only on the HTML, so ids, other columns, duplicate rows and empty tables need no
    special handling.
    """

    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        row_slices = split_by_weight(
            pc.binary_length(pages).to_numpy(), _BYTES_PER_PARSE
        )
        texts = (
            extract_texts(labeller, pages[row_slice].to_pylist())
            for row_slice in row_slices
        )
        return pa.array(chain.from_iterable(texts), pa.string())

    return extract(text_or_empty(html))


def extract_texts(labeller: lstm.Network, pages: Sequence[str]) -> list[str]:
    """Extract the main text of each page, batching pages with similar block counts together."""
    page_blocks = [parse_blocks(page) for page in pages]
    lengths = np.array([len(blocks) for blocks in page_blocks])
    texts = [""] * len(pages)
    length_buckets = np.frexp(lengths)[1]
    for bucket in np.unique(length_buckets[lengths > 0]):
        page_indices = np.flatnonzero(length_buckets == bucket)
        for batch_indices in (
            page_indices[row_slice]
            for row_slice in split_by_weight(lengths[page_indices], _BLOCKS_PER_PASS)
        ):
            vectors = vectorize_blocks(
                [block for i in batch_indices for block in page_blocks[i]]
            )
            is_content = lstm.logits(labeller, vectors, lengths[batch_indices]) > 0
            for i, mask in zip(
                batch_indices,
                np.split(is_content, lengths_to_offsets(lengths[batch_indices])[1:]),
            ):
                texts[i] = " ".join(
                    block.text for block in compress(page_blocks[i], mask)
                )
    return texts


def vectorize_blocks(blocks: Sequence[Block]) -> np.ndarray:
    """Build per-block features: markers, text statistics, hashed tag path and word frequencies."""
    shape_features = [
        (
            path.article,
            path.furniture > 0,
            link_density,
            len(text).bit_length() / 8,
            text[-1] in ".!?",
            1,
        )
        for text, link_density, path in blocks
    ]
    masks = np.array(
        [(block.path.layout, block.path.names) for block in blocks], np.uint64
    )
    path_features = np.unpackbits(masks.view(np.uint8)).reshape(
        -1, 2 * PATH_BITS
    ) * np.float32(_PATH_FEATURE_SCALE)

    words = pc.ascii_split_whitespace(
        pa.array([block.text for block in blocks], pa.string())
    )
    word_counts = words.value_lengths().to_numpy()
    dict_encoded = words.flatten().dictionary_encode()
    unique_words = np.asarray(dict_encoded.dictionary.cast(pa.binary()))
    buckets = np.fromiter(map(zlib.crc32, unique_words), np.int64) % _WORD_BUCKETS
    flat_indices = (
        np.repeat(np.arange(len(blocks)) * _WORD_BUCKETS, word_counts)
        + buckets[dict_encoded.indices]
    )
    bucket_counts = np.bincount(
        flat_indices, minlength=len(blocks) * _WORD_BUCKETS
    ).reshape(-1, _WORD_BUCKETS)
    features = [
        np.reshape(shape_features, (-1, _SHAPE_SIZE)),
        path_features,
        bucket_counts / word_counts[:, None],
    ]
    return np.hstack(features, dtype=np.float32)


def fit_labeller(
    pages: Sequence[np.ndarray], steps: int = 300, seed: int = 0
) -> lstm.Network:
    """Train a labeller on pages of block vectors.

    If no page has marked article content, blocks with link density below 0.5 get the article
    marker. Long pages are split into consecutive windows. Training runs for more than `steps`
    steps if needed to cover every window.
    """
    labelled_pages = [
        page for page in pages if (page[:, _ARTICLE] > page[:, _FURNITURE]).any()
    ]
    if not labelled_pages:
        labelled_pages = [page.copy() for page in pages]
        for page in labelled_pages:
            page[:, _ARTICLE] = page[:, _LINK_SHARE] < 0.5
    windows = [window for page in labelled_pages for window in _split_windows(page)]
    steps = max(steps, math.ceil(len(windows) / _EXAMPLES_PER_STEP))
    rng = np.random.default_rng(seed)
    network = lstm.Network.initial(_WIDTH, _STATE_SIZE, rng)
    lstm.train(network, _iter_training_batches(windows, rng), steps)
    return network


def _split_windows(page: np.ndarray) -> list[np.ndarray]:
    return np.array_split(page, math.ceil(len(page) / _BLOCKS_PER_EXAMPLE))


def _iter_training_batches(
    windows: list[np.ndarray], rng: np.random.Generator
) -> Iterator[tuple]:
    """Yield augmented batches indefinitely, visiting each window once per shuffled epoch."""
    shuffled_indices = chain.from_iterable(map(rng.permutation, repeat(len(windows))))
    while windows:
        other_indices = rng.integers(len(windows), size=_EXAMPLES_PER_STEP)
        index_pairs = zip(islice(shuffled_indices, _EXAMPLES_PER_STEP), other_indices)
        augmented = (_varied(windows[i], windows[j], rng) for i, j in index_pairs)
        vectors, labels = zip(*augmented)
        yield np.vstack(vectors), np.array([len(page) for page in vectors]), np.hstack(
            labels
        )


def _varied(page: np.ndarray, other: np.ndarray, rng: np.random.Generator) -> Iterable:
    """Return a randomly augmented copy of a page and its labels.

    Blocks from `other` are inserted as boilerplate (simulating comments or teasers) or as article
    content (simulating lists or tables). Noise in the path features simulates unseen names, and
    either marker type may be masked.
    """
    page, (keep_article, keep_boilerplate) = page.copy(), rng.random(2) < 0.65
    for _ in range(rng.integers(3) * keep_boilerplate):
        sampled_blocks = other[rng.integers(len(other), size=rng.integers(1, 8))]
        sampled_blocks[:, _FURNITURE] = is_boilerplate = (
            not keep_article or rng.random() < 0.6
        )
        sampled_blocks[:, _ARTICLE] = not is_boilerplate or rng.random() < 0.5
        page = np.insert(page, rng.integers(len(page) + 1), sampled_blocks, axis=0)
    if keep_article and rng.random() < 0.3:
        unmarked_blocks = other[rng.integers(len(other), size=rng.integers(1, 5))]
        unmarked_blocks[:, [_ARTICLE, _FURNITURE]] = 0
        page = np.insert(page, rng.choice([0, len(page)]), unmarked_blocks, axis=0)

    labels = page[:, _ARTICLE] > page[:, _FURNITURE]
    page[:, _ARTICLE] *= keep_article
    page[:, _FURNITURE] *= keep_boilerplate
    page[:, _NAMES] *= keep_article and keep_boilerplate and rng.random() < 0.5
    for feature_slice in (_LAYOUT, _NAMES):
        noise_mask = rng.random((len(page), PATH_BITS)) * rng.random(PATH_BITS) < 0.004
        page[:, feature_slice][noise_mask] = _PATH_FEATURE_SCALE
    return page, labels
