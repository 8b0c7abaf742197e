"""Vectorised word segmentation for batches of texts. A word is a run of letters in a single Unicode script."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from airledger.llm.arrays import lengths_to_offsets

# Unicode scripts with their own code. Letters in any other script map to OTHER_SCRIPT, and code 0 means non-letter.
SCRIPTS = (
    "Arabic Armenian Bengali Cyrillic Devanagari Ethiopic Georgian Greek Gujarati Gurmukhi Han Hangul Hebrew Hiragana "
    "Kannada Katakana Khmer Lao Latin Malayalam Myanmar Oriya Sinhala Tamil Telugu Thai Tibetan"
).split()
OTHER_SCRIPT = 1
NUM_SCRIPT_CODES = len(SCRIPTS) + 2
NUM_CODE_POINTS = 0x110000


class Alphabet(NamedTuple):
    """Lookup tables of each code point's script code and letter flag. A script's combining marks share its code."""

    script: np.ndarray
    is_letter: np.ndarray

    @classmethod
    def unicode(cls) -> "Alphabet":
        all_chars = (
            np.arange(NUM_CODE_POINTS, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        script = np.zeros(NUM_CODE_POINTS, np.uint8)
        for match in regex.finditer(r"\p{L}+", all_chars):
            script[match.start() : match.end()] = OTHER_SCRIPT
        is_letter = script > 0
        script_pattern = "|".join(
            rf"([\p{{Script={name}}}&&[\p{{L}}\p{{M}}]]+)" for name in SCRIPTS
        )
        for run in regex.finditer(r"[\p{L}\p{M}]+", all_chars):
            for match in regex.finditer(script_pattern, run[0], flags=regex.V1):
                script[run.start() + match.start() : run.start() + match.end()] = (
                    OTHER_SCRIPT + match.lastindex
                )
        return cls(script, is_letter)


class Words(NamedTuple):
    """Word spans for a batch of texts. `points` holds the lowercased code points, with newlines around each text."""

    points: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    script: np.ndarray
    owner: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, alphabet: Alphabet) -> "Words":
        # Arrow maps case one code point at a time, so offsets are also valid for the original texts.
        lowercased = pc.utf8_lower(texts.fill_null("")).to_pylist()
        code_points = np.frombuffer(
            "\n".join(["", *lowercased, ""]).encode("utf-32-le"), np.uint32
        )
        text_starts = (
            lengths_to_offsets(np.array([len(text) + 1 for text in lowercased]))[:-1]
            + 1
        )
        script = alphabet.script[code_points]
        boundaries = np.flatnonzero(script[1:] != script[:-1]) + 1
        has_letter = (
            np.logical_or.reduceat(alphabet.is_letter[code_points], boundaries)[:-1]
            if len(boundaries)
            else slice(0)
        )
        starts = boundaries[:-1][has_letter]
        ends = boundaries[1:][has_letter]
        return cls(
            code_points,
            text_starts,
            starts,
            ends,
            script[starts],
            np.searchsorted(text_starts, starts, "right") - 1,
        )

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    def extents(self, first_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word group's start and end offsets within its text, given the index of its first word."""
        text_offsets = self.text_starts[self.owner[first_words]]
        last_words = (
            np.append(first_words[1:], len(self.starts))[: len(first_words)] - 1
        )
        return (
            self.starts[first_words] - text_offsets,
            self.ends[last_words] - text_offsets,
        )
