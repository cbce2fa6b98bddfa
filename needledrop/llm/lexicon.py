"""Word and phrase matching that is robust to homoglyph and leetspeak obfuscation."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import ahocorasick

# Maps each Latin letter to its Cyrillic, Greek and phonetic homoglyphs.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "вВβΒ",
    "c": "сС",
    "d": "ԁ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "нНһΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝ",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
# Leetspeak substitutions. "1" is ambiguous, so it is matched as both "i" and "l".
LEET_DIGITS = {"0": "o", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g"}
LEET_SYMBOLS = {"@": "a", "$": "s", "!": "i"}
SUFFIX_WILDCARD = "*"

_LETTERS = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
} | LEET_DIGITS
# Substitute a symbol only if a word character follows it; "!" must also be preceded by one.
_LEET_SYMBOL_PATTERN = re.compile(r"[@$!](?<!\W!)(?<!^!)(?=\w)")
_SOFT_HYPHEN = b"\xad"


class TermMatch(NamedTuple):
    """Normalized `words` that match `terms`, with the adjacent words (empty at text boundaries)."""

    before: str
    words: str
    after: str
    terms: tuple[str, ...]


class FoldingTable(dict):
    """Translation table that maps letters to lowercase, homoglyphs to Latin and separators to spaces."""

    def __init__(self):
        self._latin_1 = "".join(
            self[code_point] or " " for code_point in range(256)
        ).encode("latin-1")

    def words(self, text: str) -> list[str]:
        text = _LEET_SYMBOL_PATTERN.sub(
            lambda match: LEET_SYMBOLS[match[0]], unicodedata.normalize("NFKC", text)
        )
        try:
            # Fast path: bytes.translate is many times faster than str.translate.
            normalized = (
                text.encode("latin-1")
                .translate(self._latin_1, _SOFT_HYPHEN)
                .decode("latin-1")
            )
        except UnicodeEncodeError:
            normalized = text.translate(self)
        return normalized.split()

    def __missing__(self, code_point: int) -> str | None:
        character = chr(code_point)
        category = unicodedata.category(chr(code_point))
        if category[0] in "LMN":
            self[code_point] = _LETTERS.get(character) or character.lower()
        else:
            self[code_point] = None if category == "Cf" else " "
        return self[code_point]


class Matcher:
    """Finds terms outside exception phrases using a single Aho-Corasick automaton.

    Terms and phrases match whole words. A trailing "*" allows any suffix on the last word.
    """

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str] = ()):
        self._folding = FoldingTable()
        self._automaton = ahocorasick.Automaton()
        entries = [
            *((term, term) for term in terms),
            *((phrase, None) for phrase in exceptions),
        ]
        for phrase, term in entries:
            if normalized := " ".join(self._folding.words(phrase)).replace("1", "i"):
                key = (
                    f" {normalized}"
                    if phrase.endswith(SUFFIX_WILDCARD)
                    else f" {normalized} "
                )
                self._automaton.add_word(key, (len(key) - 1, term))
        self._automaton.make_automaton()

    def search(self, text: str) -> tuple[int, list[TermMatch]]:
        """Return the word count and all matches outside exception phrases, in text order."""
        words = self._folding.words(text)
        padded = f"  {' '.join(words)}  "
        spans = self._spans(padded)
        matches = []
        exception_end = 0
        for start, end in sorted(spans, key=lambda span: (span[0], -span[1])):
            prev_word = padded[padded.rindex(" ", 0, start) + 1 : start]
            matched_text = padded[start + 1 : end]
            next_word = padded[end + 1 : padded.index(" ", end + 1)]
            if None in spans[start, end]:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                matches.append(
                    TermMatch(
                        prev_word,
                        matched_text,
                        next_word,
                        tuple(sorted(spans[start, end])),
                    )
                )
        return len(words), matches

    def _spans(self, padded: str) -> dict[tuple[int, int], set[str | None]]:
        """Map each matched space-delimited span to its terms; None marks an exception phrase."""
        spans = defaultdict(set)
        if len(self._automaton):
            for variant in {padded.replace("1", letter) for letter in "il"}:
                for end_index, (length, term) in self._automaton.iter(variant):
                    spans[end_index - length, padded.index(" ", end_index)].add(term)
        return spans
