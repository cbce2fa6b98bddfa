"""Document fingerprints as homomorphic hashes of the multiset of paragraphs.

Each paragraph is hashed to a wide vector, and a fingerprint is the sum of these vectors modulo a
power of two in every lane, following Bellare and Micciancio, "A New Paradigm for Collision-free
Hashing" (1997). Fingerprints are order-independent and can be updated incrementally by adding and
subtracting only the changed paragraphs. Entries are half as wide as lanes, so sums rarely overflow
and fingerprints also serve as random projections for estimating document similarity. They detect
accidental changes but are not secure against forgery.

Everything runs as row-level built-in Spark functions, so no shuffle is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    array_repeat,
    lit,
    lower,
    lpad,
    nullif,
    pmod,
    sha2,
    shiftleft,
    shiftright,
    split,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from needledrop.llm.corpus import text_or_empty

LANES = 64
LANE_BITS = 32
_ENTRY_BITS = 16


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add or replace the `fingerprint` column, computed over each full `text`.

    Null and empty texts get the all-zero fingerprint, and identical texts get the same one. Ids,
    other columns and duplicate rows are preserved, and empty input gives empty output.
    """
    return docs.withColumn("fingerprint", fingerprint("text"))


def compare_revisions(revisions: DataFrame) -> DataFrame:
    """Estimate the similarity of each `text` to its `edited_text` and `other_text`.

    Adds `fingerprint`, the incrementally updated `edited_fingerprint`, and the similarity scores
    `near_edited` and `near_other`. Edge cases are handled as in `fingerprint_documents`.
    """
    edited_fingerprint = update_fingerprint("fingerprint", "text", "edited_text")
    return (
        fingerprint_documents(revisions)
        .withColumn("edited_fingerprint", edited_fingerprint)
        .withColumn(
            "near_edited", tanimoto_similarity("fingerprint", "edited_fingerprint")
        )
        .withColumn(
            "near_other", tanimoto_similarity("fingerprint", fingerprint("other_text"))
        )
    )


def split_paragraphs(text: Column | str) -> Column:
    """Split a text into its non-empty lines. A null text gives an empty array."""
    return array_remove(split(text_or_empty(text), r"[\r\n]"), "")


def fingerprint(text: Column | str) -> Column:
    """Hash the full text to an array of `LANES` integers, all zero for null or empty text."""
    return add_paragraphs(array_repeat(lit(0), LANES), text)


def add_paragraphs(lanes: Column | str, text: Column | str) -> Column:
    """Return the fingerprint after adding the paragraphs of `text` to the document."""
    return _accumulate_hashes(lanes, split_paragraphs(text), 1)


def delete(lanes: Column | str, text: Column | str) -> Column:
    """Return the fingerprint after removing the paragraphs of `text` from the document."""
    return _accumulate_hashes(lanes, split_paragraphs(text), -1)


def update_fingerprint(
    lanes: Column | str, old_text: Column | str, new_text: Column | str
) -> Column:
    """Update a fingerprint after an edit, rehashing only paragraphs that changed or moved."""

    def diff_paragraphs(text: Column | str, other: Column | str) -> Column:
        return array_compact(
            zip_with(split_paragraphs(text), split_paragraphs(other), nullif)
        )

    return _accumulate_hashes(
        _accumulate_hashes(lanes, diff_paragraphs(old_text, new_text), -1),
        diff_paragraphs(new_text, old_text),
        1,
    )


def combine(left: Column | str, right: Column | str) -> Column:
    """Merge two fingerprints into the fingerprint of both documents' paragraphs."""
    return zip_with(left, right, lambda a, b: _wrap_signed(a.cast("long") + b))


def tanimoto_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the fraction of shared paragraphs, from 0 to 1. Equal fingerprints score 1.

    This is the Tanimoto coefficient of the lanes. Unrelated documents score about 0.03.
    """
    pairs = zip_with(left, right, lambda a, b: array(a, b).cast("array<double>"))

    def add_pair(acc: Column, pair: Column) -> Column:
        return array(acc[0] + pair[0] * pair[1], acc[1] + (pair[0] - pair[1]) ** 2)

    def compute_coefficient(acc: Column) -> Column:
        dot, sq_distance = acc[0], acc[1]
        return (
            when(sq_distance == 0, 1.0)
            .when(dot > 0, dot / (dot + sq_distance))
            .otherwise(0.0)
        )

    return aggregate(pairs, lit([0.0, 0.0]), add_pair, compute_coefficient)


def to_hex(lanes: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    hex_lanes = transform(lanes, lambda lane: F.hex(pmod(lane, lit(2**LANE_BITS))))
    return lower(
        array_join(transform(hex_lanes, lambda x: lpad(x, LANE_BITS // 4, "0")), "")
    )


def _accumulate_hashes(lanes: Column | str, paragraphs: Column, sign: int) -> Column:
    def add_vector(acc: Column, digest: Column) -> Column:
        def add_entry(total: Column, lane_index: Column) -> Column:
            return total + sign * shiftright(
                xxhash64(lane_index, digest), 64 - _ENTRY_BITS
            )

        return transform(acc, add_entry)

    return aggregate(
        transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256))),
        transform(lanes, lambda lane: lane.cast("long")),
        add_vector,
        lambda acc: transform(acc, _wrap_signed),
    )


def _wrap_signed(total: Column) -> Column:
    """Return the signed remainder modulo 2 ** LANE_BITS."""
    return shiftright(shiftleft(total, 64 - LANE_BITS), 64 - LANE_BITS).cast("int")
