"""Byte-pair encoding and decoding with a vocabulary in the `tokenizers` JSON format.

Each task splits its texts on whitespace and encodes each distinct chunk only once. The distinct
words of a partition, or of as much of it as fits in memory, share one `PairIndex`.
"""

import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from needledrop.llm.batches import (
    flatten_bytes,
    split_batches,
    list_array,
    lengths_to_offsets,
    split_by_weight,
)
from needledrop.llm.corpus import text_or_empty
from needledrop.llm.pair_index import Merges, PairIndex

# Preprocessing config expected in the files of lowercase vocabularies with end-of-word suffixes.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin text is already NFC-normalized, and every Unicode version agrees on its letters and cases.
_NON_LATIN_PATTERN = r"[^\x{21}-\x{24F}]"

_BYTES_PER_INDEX = 2**23
_CHUNKS_PER_STEP = 2**18


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level vocabulary with end-of-word suffixes. Lowercases text and drops whitespace."""

    tokens: pa.Array
    byte_ids: np.ndarray
    final_byte_ids: np.ndarray
    merges: Merges
    special_ids: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a vocabulary from a local file. It is serialized to executors with the tasks."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_supported(config):
            raise ValueError(
                f"{path} is not a lower-cased byte-level vocabulary with word ends"
            )
        model = config["model"]
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        token_to_id = model["vocab"] | special_ids
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merge_table = np.array(
            [(token_to_id[a], token_to_id[b], token_to_id[a + b]) for a, b in pairs],
            np.int32,
        ).reshape(-1, 3)
        id_to_token = {token_id: token for token, token_id in token_to_id.items()}
        return cls(
            pa.array(
                [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
            ),
            np.array([token_to_id[symbol] for symbol in _byte_symbols()], np.int32),
            np.array(
                [
                    token_to_id[symbol + model["end_of_word_suffix"]]
                    for symbol in _byte_symbols()
                ]
            ),
            _validate_merges(Merges(*merge_table.T)),
            special_ids,
        )

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, pa.ListArray]]:
        """Encode non-null texts, yielding a row slice and its token ids for each batch."""
        chunks = pc.ascii_split_whitespace(texts)
        dict_encoded = chunks.flatten().dictionary_encode()
        chunk_indices = list_array(chunks.value_lengths(), dict_encoded.indices)
        ids_by_chunk = self._encode_chunks(dict_encoded.dictionary)
        for row_slice in split_by_weight(
            chunk_indices.value_lengths().to_numpy(), _CHUNKS_PER_STEP
        ):
            yield row_slice, _expand_list_indices(
                chunk_indices[row_slice], ids_by_chunk
            )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode non-null id lists to space-separated tokens, skipping null and unknown ids."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.tokens))
        )
        tokens = self.tokens.take(pc.if_else(in_range, flat_ids, None))
        offsets = lengths_to_offsets(np.asarray(tokens.is_valid()))[
            lengths_to_offsets(ids.value_lengths())
        ]
        return pc.binary_join(list_array(np.diff(offsets), tokens.drop_null()), " ")

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        words = self._words(chunks)
        dict_encoded = words.flatten().dictionary_encode()
        data, offsets = flatten_bytes(dict_encoded.dictionary)
        symbols = self.byte_ids[data]
        word_ends = offsets[1:] - 1
        symbols[word_ends] = self.final_byte_ids[data[word_ends]]
        ids, counts = PairIndex(self.merges, symbols, np.diff(offsets)).merge_all()

        # `_words` prefixes special tokens with a space, which ordinary words never contain.
        prefixed_tokens = pa.array(
            [f" {token}" for token in self.special_ids], pa.string()
        )
        special_id_lists = pa.array(
            [[token_id] for token_id in self.special_ids.values()], pa.list_(pa.int32())
        )
        ids_by_word = special_id_lists.take(
            pc.index_in(dict_encoded.dictionary, prefixed_tokens)
        )
        ids_by_word = pc.coalesce(ids_by_word, list_array(counts, ids))
        return _expand_list_indices(
            list_array(words.value_lengths(), dict_encoded.indices), ids_by_word
        )

    def _words(self, chunks: pa.Array) -> pa.ListArray:
        """Normalize and pre-tokenize chunks. Non-Latin text uses `tokenizers` Unicode tables."""
        special_patterns = sorted(
            map(re.escape, self.special_ids), key=len, reverse=True
        )
        special_regex = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        normalize = tokenizers.normalizers.Sequence(
            [tokenizers.normalizers.NFC(), tokenizers.normalizers.Lowercase()]
        ).normalize_str
        pre_tokenize = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(_WORD_PATTERN), "removed", invert=True
        ).pre_tokenize_str
        split_latin = regex.compile(_WORD_PATTERN).findall

        def split_fallback(chunk: str) -> list[str]:
            parts = (
                (
                    [f" {part}"]
                    if i % 2
                    else [word for word, _ in pre_tokenize(normalize(part))]
                )
                for i, part in enumerate(special_regex.split(chunk))
            )
            return list(chain.from_iterable(parts))

        fallback_mask = pc.match_substring_regex(
            chunks, "|".join([_NON_LATIN_PATTERN, *special_patterns])
        )
        words = (
            split_fallback(chunk) if needs_fallback else split_latin(chunk.lower())
            for chunk, needs_fallback in zip(
                np.asarray(chunks), np.asarray(fallback_mask).tolist()
            )
        )
        return pa.array(words, pa.list_(pa.string()), size=len(chunks))


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row's `text`, returning `doc_id` and `ids` without truncation or added tokens.

    Special tokens in the text map to their ids. Null, empty and blank texts produce empty lists.
    Rows are encoded independently: null ids and duplicate rows are preserved, other columns are
    ignored, and empty input gives empty output. When identical pairs overlap, the leftmost is
    merged.
    """
    return _select_texts(docs).mapInArrow(
        partial(_encode, vocabulary), "doc_id long, ids array<int>"
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and a `text` of space-separated raw tokens.

    Special tokens are kept. Null and unknown ids are skipped, and a null list gives an empty text.
    """

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in split_by_weight(
                batch["ids"].value_lengths().to_numpy(), _CHUNKS_PER_STEP
            ):
                text = vocabulary.decode(batch["ids"][row_slice])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "text": text}
                )

    ids = coalesce(col("ids").try_cast("array<int>"), array()).alias("ids")
    return encoded.select(col("doc_id").cast("long"), ids).mapInArrow(
        decode_batches, "doc_id long, text string"
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, returning `doc_id`, `n_tokens`, `packed_ids` and `decoded`.

    The ids are packed as little-endian unsigned 32-bit integers, as in a training shard.
    """

    def round_trip_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _encode(vocabulary, batches):
            ids = batch["ids"]
            byte_offsets = (4 * lengths_to_offsets(ids.value_lengths())).astype(
                np.int32
            )
            buffers = map(
                pa.py_buffer, [byte_offsets, ids.flatten().to_numpy().astype("<u4")]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": ids.value_lengths().cast(pa.int64()),
                    "packed_ids": pa.Array.from_buffers(
                        pa.binary(), len(ids), [None, *buffers]
                    ),
                    "decoded": vocabulary.decode(ids),
                }
            )

    return _select_texts(docs).mapInArrow(
        round_trip_batches,
        "doc_id long, n_tokens long, packed_ids binary, decoded string",
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def _encode(
    vocabulary: Vocabulary, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _BYTES_PER_INDEX):
        for row_slice, ids in vocabulary.encode(batch["text"].cast(pa.string())):
            yield pa.record_batch({"doc_id": batch["doc_id"][row_slice], "ids": ids})


def _expand_list_indices(indices: pa.ListArray, lookup: pa.ListArray) -> pa.ListArray:
    """Replace each index with the items of the corresponding list in `lookup`."""
    selected = lookup.take(indices.flatten())
    offsets = lengths_to_offsets(selected.value_lengths())[
        lengths_to_offsets(indices.value_lengths())
    ]
    return list_array(np.diff(offsets), selected.flatten())


def _byte_symbols() -> list[str]:
    """Map bytes to symbols: visible Latin-1 to itself, the rest to code points starting at 256."""
    invisible_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return [
        chr(256 + invisible_bytes.index(byte) if byte in invisible_bytes else byte)
        for byte in range(256)
    ]


def _is_supported(config: dict) -> bool:
    model = config["model"]
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        model["type"] == "BPE"
        and bool(model["end_of_word_suffix"])
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and config["decoder"] is None
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    )


def _validate_merges(merges: Merges) -> Merges:
    """Check that each symbol is produced once before use, so merges can apply in rank order."""
    ranks = np.arange(len(merges.merged))
    symbol_ranks = np.full(np.max(merges, initial=0) + 1, -1)
    symbol_ranks[merges.merged] = ranks
    if (
        np.maximum(symbol_ranks[merges.left], symbol_ranks[merges.right]) >= ranks
    ).any() or (symbol_ranks[merges.merged] != ranks).any():
        raise ValueError(
            "each symbol must come from one merge, ranked before those that use it"
        )
    return merges
