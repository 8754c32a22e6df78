"""Vectorized word tokenization: lowercase ASCII letters and split on ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from gazelake.llm.arrays import ArrowColumn, flatten_lists


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts.

    ``codes`` holds each word's index in ``vocabulary``, in text order. ``counts`` holds the word count of each text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: ArrowColumn) -> "Words":
        tokens, offsets = flatten_lists(
            pc.ascii_split_whitespace(pc.ascii_lower(texts))
        )
        # Leading or trailing whitespace produces an empty token.
        is_word = pc.binary_length(tokens).to_numpy() > 0
        counts = np.diff(offsets - np.searchsorted(np.flatnonzero(~is_word), offsets))
        encoded = (
            (tokens if is_word.all() else tokens.filter(is_word))
            .cast(pa.binary())
            .dictionary_encode()
        )
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word. Hashes are deterministic across processes."""
        return pd.util.hash_array(
            self.vocabulary.to_numpy(zero_copy_only=False), categorize=False
        )
