"""Language-agnostic features that distinguish prose from lists, symbol noise and repetition."""

import string
import zlib
from collections import Counter
from operator import eq

import numpy as np

_BYTE_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    ".!?",
    ",;:",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
    "\n",
]
_CLASS_MEMBERS = np.array(
    [[chr(byte) in byte_class for byte in range(256)] for byte_class in _BYTE_CLASSES]
)
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')
_SHORT_WORD_BYTES = 3


def extract_text_features(text: bytes) -> np.ndarray:
    """Return byte, word and line ratios, their square roots, log word count and log bytes per word."""
    words, lines = text.split(), text.splitlines()
    byte_count = max(len(text), 1)
    word_count = max(len(words), 1)
    line_count = max(len(lines), 1)
    term_counts = Counter(words)
    frequencies = np.fromiter(term_counts.values(), np.int64, len(term_counts))
    lengths = np.fromiter(map(len, term_counts), np.int64, len(term_counts))
    ratios = np.array(
        [
            *_CLASS_MEMBERS
            @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            / byte_count,
            min(len(zlib.compress(text, 1)) / byte_count, 1),
            len(term_counts) / word_count,
            frequencies.max(initial=0) / word_count,
            frequencies[lengths == 1].sum() / word_count,
            frequencies[(lengths > 1) & (lengths <= _SHORT_WORD_BYTES)].sum()
            / word_count,
            sum(map(eq, words, words[1:])) / word_count,
            sum(line.rstrip().endswith(_SENTENCE_ENDS) for line in lines) / line_count,
            (len(lines) - len(set(lines))) / line_count,
        ]
    )
    return np.concatenate(
        [ratios, np.sqrt(ratios), np.log([word_count, byte_count / word_count])]
    )
