import hashlib
import os
import random
import struct
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from needledrop.llm import bpe, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_data_dir, frame, read_table_rows

EDGE_CASE_INPUTS = [
    "It's WE'LL 'twas ''s x'd'm 1234.5",
    "aaaaaaa abababab !!!!!!!!! ......",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext|>\u0338",
    "e\u0301 \u0301 İI ΟΔΟΣ ẞ ǅ Å \u2000x\u3000y\u200bz\x85q\x1cr",
    "ha" * 20_000,
]
vocabulary = cache(queries.default_vocabulary)


@cache
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )


def reference_token_ids(text: str | None) -> list[int]:
    return library().encode(text or "", add_special_tokens=False).ids


def actual_token_ids(texts: list[str]) -> list[list[int]]:
    chunks = vocabulary().encode(pa.array(texts, pa.string()))
    return [ids for _, id_lists in chunks for ids in id_lists.to_pylist()]


@settings(deadline=None, database=None, max_examples=60)
@given(st.lists(st.text() | st.text("ab'sSt .1é\n"), max_size=8))
def test_encode_matches_tokenizers_library_for_arbitrary_text(texts):
    assert actual_token_ids(texts) == [reference_token_ids(text) for text in texts]


def test_encode_matches_tokenizers_library_for_all_latin_characters():
    texts = [f"{c} a{c}b 1{c}{c}2 .{c}'s" for c in map(chr, range(0x400))]
    assert actual_token_ids(texts) == [reference_token_ids(text) for text in texts]


def test_encoding_and_decoding_on_spark(spark):
    texts = [
        *EDGE_CASE_INPUTS,
        *EDGE_CASE_TEXTS,
        random_prose(random.Random(0), 30_000),
    ]
    rows = [*enumerate(texts), (0, "a"), (None, "a")]
    encoded = bpe.encode(
        with_conflicting_columns(documents(spark, rows), "ids"), vocabulary()
    )
    expected = [(doc_id, tuple(reference_token_ids(text))) for doc_id, text in rows]
    assert to_multiset(
        (row.doc_id, tuple(row.ids)) for row in encoded.collect()
    ) == to_multiset(expected)
    assert to_multiset(
        bpe.decode(with_conflicting_columns(encoded, "text"), vocabulary())
    ) == to_multiset(
        (doc_id, library().decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected
    )


def test_decode_skips_invalid_token_ids(spark):
    encoded = frame(
        spark, [(1, [0, None, -1, 10**6, 1]), (2, None)], "doc_id long, ids array<int>"
    )
    assert to_multiset(bpe.decode(encoded, vocabulary())) == to_multiset(
        [(1, '! "'), (2, "")]
    )


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError, match="word ends"):
        bpe.Vocabulary.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )


def test_empty_input_returns_no_rows(spark):
    assert bpe.round_trip(documents(spark, []), vocabulary()).isEmpty()


def test_token_digests_query_matches_reference(spark):
    def build_expected_row(row: dict) -> tuple:
        ids = reference_token_ids(row["text"])
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library().decode(ids, False).encode(),
        )
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    data_dir = get_data_dir("sf0.01")
    expected = map(build_expected_row, read_table_rows(data_dir, "documents"))
    assert to_multiset(queries.token_digests(spark, data_dir)) == to_multiset(expected)
