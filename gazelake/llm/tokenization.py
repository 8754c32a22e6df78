"""Byte-level BPE encoding and decoding of whole corpora, with the same results as the tokenizers library."""

import copy
import json
import os
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gazelake.llm.arrays import (
    ArrowColumn,
    to_binary_array,
    to_contiguous_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from gazelake.llm.bpe_automaton import MergeAutomaton
from gazelake.llm.corpus import select_id_and_text, map_texts, broadcast_model
from gazelake.llm.word_splitting import WordSplitter


class BpeTokenizer:
    """BPE tokenizer that encodes words with the merge automaton and decodes by concatenating token bytes."""

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[bytes, int],
    ) -> None:
        self._automaton = MergeAutomaton(merges)
        self._splitter = WordSplitter(special_tokens)
        self._special = dict(special_tokens)
        self._id_of_label = np.array(
            [ids[token] for token in self._automaton.spellings[:-1]], np.int32
        )
        id_to_token = {
            token_id: token
            for token, token_id in (*ids.items(), *special_tokens.items())
        }
        self.size = max(id_to_token) + 1
        # The last entry is an empty placeholder for out-of-vocabulary ids.
        self.spellings = pa.array(
            [id_to_token.get(token_id, b"") for token_id in range(self.size + 1)],
            pa.binary(),
        )

    def without_special_tokens(self) -> "BpeTokenizer":
        """Return a copy that encodes special token strings as ordinary text."""
        tokenizer = copy.copy(self)
        tokenizer._splitter, tokenizer._special = WordSplitter(), {}
        return tokenizer

    def encode(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Each distinct word is encoded only once."""
        data, text_offsets = flatten_bytes(decode_utf8_lossy(texts))
        word_offsets = self._splitter.word_offsets(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        labels, label_offsets = self._automaton.paths(*flatten_bytes(words.dictionary))
        ids = self._id_of_label[labels]
        starts = label_offsets[:-1]
        counts = np.diff(label_offsets)
        for token, token_id in self._special.items():
            if (word_index := pc.index(words.dictionary, token).as_py()) >= 0:
                ids[starts[word_index]], counts[word_index] = token_id, 1
        codes = words.indices.to_numpy()
        counts = counts.take(codes)
        return (
            ids[concat_ranges(starts.take(codes), counts)],
            lengths_to_offsets(counts)[np.searchsorted(word_offsets, text_offsets)],
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of ids to text, skipping unknown ids."""
        lookup_ids = np.where((ids >= 0) & (ids < self.size), ids, self.size)
        data, byte_offsets = flatten_bytes(self.spellings.take(lookup_ids))
        return decode_utf8_lossy(to_binary_array(data, byte_offsets[offsets]))


def decode_utf8_lossy(texts: ArrowColumn) -> pa.Array:
    """Decode a binary column as UTF-8, substituting the replacement character for invalid bytes."""
    raw = to_contiguous_array(texts).cast(pa.binary())
    try:
        return raw.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [value.decode(errors="replace") for value in raw.to_pylist()], pa.string()
        )


def get_vocabulary_path(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> BpeTokenizer:
    """Build a tokenizer from a JSON file in the tokenizers library's format. Executors do not need the file.

    Only plain byte-level BPE is supported; options that would change the ids raise ``ValueError``.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("BPE", "ByteLevel", True)
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(f"{path} does not describe a plain byte-level BPE tokenizer")

    # The format stores printable bytes as is, and maps space and unprintable bytes to code points from U+0100 up.
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    codepoint_to_byte = dict(enumerate(remapped_bytes, 0x100))

    def token_to_bytes(token: str) -> bytes:
        return token.translate(codepoint_to_byte).encode("latin-1")

    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    return BpeTokenizer(
        {token_to_bytes(token): token_id for token, token_id in model["vocab"].items()},
        [(token_to_bytes(left), token_to_bytes(right)) for left, right in merges],
        {token["content"].encode(): token["id"] for token in added_tokens},
    )


def encode_documents(
    docs: DataFrame, tokenizer: BpeTokenizer, decode_again: bool = False
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each text. ``decode_again`` adds the round-tripped text as ``decoded``.

    Returns one row per input row, including duplicates and null ids; empty input gives empty output. A null or empty
    text has no tokens. There is no length limit, and special token strings are encoded as special tokens.
    Other columns are ignored. No shuffle is needed.
    """
    tokenizer_bc = broadcast_model(docs.sparkSession, tokenizer)

    def encode(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        ids, offsets = tokenizer_bc.value.encode(batch["text"])
        decoded = (
            {"decoded": tokenizer_bc.value.decode(ids, offsets)} if decode_again else {}
        )
        return {
            "doc_id": batch["doc_id"],
            "ids": to_list_array(ids, offsets),
            **decoded,
        }

    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if decode_again else ""
    )
    return map_texts(select_id_and_text(docs), encode, schema)


def decode_documents(encoded: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``.

    Null and unknown token ids are skipped, a null or empty list decodes to an empty string, and invalid UTF-8 becomes
    replacement characters. There is no length limit. Returns one row per input row, including duplicates and rows
    with a null ``doc_id``; empty input gives empty output. Other columns are ignored. No shuffle is needed.
    """
    tokenizer_bc = broadcast_model(encoded.sparkSession, tokenizer)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = flatten_lists(batch["ids"])
            text = tokenizer_bc.value.decode(ids.fill_null(-1).to_numpy(), offsets)
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": text})

    return encoded.select(col("doc_id").cast("long"), "ids").mapInArrow(
        decode, "doc_id long, text string"
    )
