"""Alignment of the same texts under two tokenizers: a byte-level BPE (A) and a SentencePiece model (B)."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from gazelake.llm.arrays import (
    ArrowColumn,
    to_binary_array,
    to_contiguous_array,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
)
from gazelake.llm.intervals import Overlaps, coalesce
from gazelake.llm.tokenization import BpeTokenizer, load_tokenizer, decode_utf8_lossy

# Separator after an id in serialized groups: within a side, after side A, after side B, and at the end of the text.
_SEPARATORS = (",", "|", ";", "")
_WITHIN_SIDE, _AFTER_A, _AFTER_B, _AFTER_TEXT = range(len(_SEPARATORS))


class Tokens(NamedTuple):
    """Flattened token ids for a batch of texts, with per-text offsets."""

    ids: np.ndarray
    offsets: np.ndarray

    def of_texts(self, mask: np.ndarray) -> "Tokens":
        """Keep the ids of the texts selected by ``mask``; the other texts become empty."""
        counts = np.diff(self.offsets)
        return Tokens(
            self.ids[np.repeat(mask, counts)], lengths_to_offsets(counts * mask)
        )


@dataclass(frozen=True)
class Alignment:
    """Tokens from both tokenizers for a batch of texts, and their overlaps. Groups never cross text boundaries."""

    a: Tokens
    b: Tokens
    overlaps: Overlaps

    @property
    def link_offsets(self) -> np.ndarray:
        return np.searchsorted(self.overlaps.a_links, self.a.offsets)

    @property
    def group_offsets(self) -> np.ndarray:
        return np.searchsorted(self.overlaps.a_groups, self.a.offsets)


class TokenizerPair:
    """Aligns two tokenizers, treating special token strings as plain text.

    B adds a leading space to each text, so one is prepended for A as well.
    """

    def __init__(self, a: BpeTokenizer, b: SentencePieceProcessor) -> None:
        self._a, self._b = a.without_special_tokens(), b
        self._b_spellings = pa.array(
            [_piece_bytes(b, token_id) for token_id in range(len(b))], pa.binary()
        )
        token_ids = range(max(a.size, len(b)))
        self._numerals = pa.array(
            [
                f"{token_id}{separator}"
                for token_id in token_ids
                for separator in _SEPARATORS
            ]
        )

    @classmethod
    def from_files(cls, bpe_file: str, sentencepiece_file: str) -> "TokenizerPair":
        """Load both tokenizers. Executors do not need the files."""
        return cls(
            load_tokenizer(bpe_file),
            SentencePieceProcessor(model_file=sentencepiece_file),
        )

    def align(self, texts: ArrowColumn) -> Alignment:
        """Tokenize the texts with both tokenizers and align the results.

        A text gets no tokens if it is empty, or if either side does not decode to a space followed by its exact bytes.
        """
        prefixed = pc.binary_join_element_wise(
            b" ", to_contiguous_array(texts).cast(pa.binary()), b""
        )
        b_encoded = self._b.encode(decode_utf8_lossy(texts).to_pylist(), num_threads=1)
        b_ids, b_offsets = flatten_lists(pa.array(b_encoded, pa.list_(pa.int32())))
        sides = [
            (Tokens(*self._a.encode(prefixed)), self._a.spellings),
            (Tokens(b_ids.to_numpy(), b_offsets), self._b_spellings),
        ]
        is_lossless = np.logical_and(
            *[_tokens_match_text(tokens, vocab, prefixed) for tokens, vocab in sides]
        )
        a, b = (tokens.of_texts(is_lossless) for tokens, _ in sides)
        return Alignment(
            a,
            b,
            coalesce(_borders(a, self._a.spellings), _borders(b, self._b_spellings)),
        )

    def spelled_groups(self, alignment: Alignment) -> pa.Array:
        """Serialize each text's groups as decimal ids, in the format ``a1,a2|b1;a3|b2,b3``."""
        a, b, (a_groups, b_groups, _, _) = alignment.a, alignment.b, alignment.overlaps
        interleaved_ids = np.empty(len(a.ids) + len(b.ids), np.int32)
        interleaved_ids[
            np.arange(len(a.ids)) + np.repeat(b_groups[:-1], np.diff(a_groups))
        ] = a.ids
        interleaved_ids[
            np.arange(len(b.ids)) + np.repeat(a_groups[1:], np.diff(b_groups))
        ] = b.ids
        separators = np.full_like(interleaved_ids, _WITHIN_SIDE)
        offsets = a.offsets + b.offsets
        separators[a_groups[1:] + b_groups[:-1] - 1] = _AFTER_A
        separators[a_groups[1:] + b_groups[1:] - 1] = _AFTER_B
        separators[offsets[offsets > 0] - 1] = _AFTER_TEXT
        data, byte_offsets = flatten_bytes(
            self._numerals.take(interleaved_ids * len(_SEPARATORS) + separators)
        )
        return to_binary_array(data, byte_offsets[offsets]).view(pa.string())


def _piece_bytes(model: SentencePieceProcessor, token_id: int) -> bytes:
    piece = model.id_to_piece(token_id)
    if model.is_byte(token_id):
        return bytes([int(piece.strip("<>"), 16)])
    return piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()


def _tokens_match_text(tokens: Tokens, vocab: pa.Array, texts: pa.Array) -> np.ndarray:
    """Return a mask of the texts that equal the concatenation of their tokens."""
    data, byte_offsets = flatten_bytes(vocab.take(tokens.ids))
    return pc.equal(
        to_binary_array(data, byte_offsets[tokens.offsets]), texts
    ).to_numpy(zero_copy_only=False)


def _borders(tokens: Tokens, vocab: pa.Array) -> np.ndarray:
    """Return the byte offsets of the token boundaries in the concatenated texts."""
    return lengths_to_offsets(pc.binary_length(vocab).to_numpy().take(tokens.ids))
