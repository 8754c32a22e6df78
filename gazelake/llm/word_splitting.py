"""Vectorized pre-tokenization for byte-level BPE: find the word boundaries that tokens cannot cross.

A word is a run of letters, digits or other symbols, including one leading space if present; an English
contraction; or a run of whitespace. The last whitespace character before a word is never part of the preceding run.
"""

import re
from collections.abc import Iterable

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

_LETTER, _DIGIT, _SIGN, _BLANK, _UNKNOWN = range(5)

# Contraction suffixes that, together with the leading apostrophe, form a separate word.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class WordSplitter:
    """Split valid UTF-8 into words. Every occurrence of a special token is kept as a single word."""

    def __init__(self, special_tokens: Iterable[bytes] = ()) -> None:
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if longest_first
            else None
        )
        self._kinds = np.full(0x110000, _UNKNOWN, np.uint8)
        self._learn_kinds(np.arange(256))

    def word_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return each word's start offset, followed by the end offset of the data. Words never span two texts."""
        special_spans = self._special_spans(data, text_offsets)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[text_offsets] = is_hard_boundary[special_spans] = True

        classes = self._kind_of_each_byte(data)
        class_changes = classes[1:] != classes[:-1]
        is_split = is_hard_boundary.copy()
        is_split[1:-1] |= class_changes & (data[:-1] != ord(" "))
        is_split[:-2] |= _move_marks_to_first_byte(
            class_changes & (classes[:-1] == _BLANK) & ~is_hard_boundary[1:-1],
            data[:-1],
        )
        _join_contractions(is_split, data, is_hard_boundary)
        for start, end in special_spans:
            is_split[start + 1 : end] = False
        return np.flatnonzero(is_split)

    def _special_spans(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        spans = []
        if self._special and self._special.search(data.data):
            for start, end in zip(text_offsets[:-1], text_offsets[1:]):
                spans += [
                    match.span()
                    for match in self._special.finditer(data.data, start, end)
                ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _kind_of_each_byte(self, data: np.ndarray) -> np.ndarray:
        classes = np.frombuffer(
            bytearray(data).translate(self._kinds[:256].tobytes()), np.uint8
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self._learn_kinds(code_points)
        classes[non_ascii] = self._kinds[code_points][
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return classes

    def _learn_kinds(self, code_points: np.ndarray) -> None:
        """Classify and cache unseen code points using ``tokenizers``, whose Unicode version may not match Python's."""
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        examples = {_LETTER: "a", _DIGIT: "1", _SIGN: "!"}
        for code_point in np.unique(code_points[self._kinds[code_points] == _UNKNOWN]):
            matches = (
                cls
                for cls, example in examples.items()
                if len(split(example + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matches, _BLANK)


def _move_marks_to_first_byte(mask: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Move each flag in ``mask`` from the last byte of a UTF-8 character to its leading byte, in place."""
    non_ascii = np.flatnonzero(mask & (data >= 0x80))
    mask[non_ascii] = False
    for _ in range(3):
        non_ascii -= data[non_ascii] < 0xC0
    mask[non_ascii] = True
    return mask


def _join_contractions(
    is_split: np.ndarray, data: np.ndarray, is_hard_boundary: np.ndarray
) -> None:
    apostrophes = np.flatnonzero(is_split[:-1] & (data == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_split[matches + 1] = False
        is_split[matches + 1 + len(suffix)] = True
