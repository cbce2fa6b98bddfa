import random

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, random_prose, with_conflicting_columns
from tests.support import get_data_dir, frame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize(
    "texts",
    [[], [*EDGE_CASE_TEXTS, random_prose(random.Random(0), 30_000)] * 2],
    ids=len,
)
def test_every_stage_handles_edge_case_rows_and_empty_input(spark, texts):
    rows = [{"doc_id": len(text or "") or None, "text": text} for text in texts]
    docs = with_conflicting_columns(
        frame(spark, rows, DOCUMENT_SCHEMA), "row", "size", "findings", "score", "ids"
    )
    results = [
        stage(spark, docs, get_data_dir("sf0.001"))
        for _, stage in corpus_pipeline.STAGES
    ]
    assert all(result.columns == docs.columns for result in results[:-1])
    counts = [len(result.collect()) for result in results]
    assert counts == [len(rows), 5 if rows else 0, len(rows), len(rows), len(rows)]
