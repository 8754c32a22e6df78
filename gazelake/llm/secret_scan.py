"""Detect credentials in text using known patterns and a token efficiency heuristic.

A BPE vocabulary contains the substrings common in natural text, so words and names encode to few tokens, while a
random string splits into tokens of one or two characters. Digests and identifiers can look equally random but are
not secrets, so they are filtered out before the heuristic is applied.
"""

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, arrow_udf, col, concat_ws, transform

from gazelake.llm.corpus import select_id_and_text, map_texts, broadcast_model
from gazelake.llm.tokenization import decode_utf8_lossy

# Pre-tokenization regex, applied before the byte-level BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Known secret formats by kind: a regex whose only capture group is the secret, and the secret's minimum length.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

_UUID = r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
_NAME = r"(?>(?:[A-Z]{1,4}[a-z]{2,}|[a-z]+)(?:[0-9]{0,3}[A-Z]{1,4}[a-z]{2,})*|[A-Z]+)[0-9]*+|[0-9]++"

# Hex digests from MD5 to SHA-512, digests prefixed with their algorithm, and bank account numbers (IBANs).
_DIGEST = re.compile(
    r"[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|(?i:md5|sha-?[0-9]+)[-=_].+"
    r"|[A-Z]{2}[0-9]{2}[A-Z]{0,4}[0-9]{7,}"
)

# UUIDs, and names in snake, kebab or camel case, alone or joined into paths and assignments.
_IDENTIFIER = re.compile(rf"[-+/_=]*+(?:(?>{_UUID}|{_NAME})(?:[-+/_=]++|$))*+")

_SECRETS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


class SecretSpan(NamedTuple):
    """The location of a secret as code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretScanner:
    """Detects known secret patterns, and reports other key-like strings that tokenize poorly as ``random``.

    A ``random`` string has at least ``min_length`` characters and fewer than ``min_chars_per_token`` per token.
    Identifier-like strings are skipped unless they contain a run of at least ``min_letters`` same-case letters that
    also tokenizes poorly. Shorter runs are unreliable, because many rare words tokenize just as poorly.

    An assignment's span covers only the value, which is the part to mask. With ``whole_matches`` it starts at the name.
    """

    encoding: tiktoken.Encoding
    min_length: int = 16
    min_chars_per_token: float = 2.0
    min_letters: int = 24
    whole_matches: bool = False

    @classmethod
    def from_ranks(cls, path: str, **thresholds: float) -> "SecretScanner":
        """Create a scanner from a ``.tiktoken`` vocabulary file. Executors do not need access to the file."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return cls(
            tiktoken.Encoding(
                path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
            ),
            **thresholds,
        )

    def secrets(self, text: str) -> list[SecretSpan]:
        """Return all secrets in the text, sorted by start offset and then by kind in ``SECRET_PATTERNS`` order."""
        spans = [
            SecretSpan(kind, *match.span(0 if self.whole_matches else 1))
            for kind, (pattern, min_secret_length) in SECRET_PATTERNS.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= min_secret_length
        ]
        is_covered = np.zeros(len(text), bool)
        for secret in spans:
            is_covered[secret.start : secret.end] = True
        for match in re.finditer(self._candidate_pattern, text):
            if not is_covered[match.start() : match.end()].all() and self.looks_random(
                match[0]
            ):
                spans.append(SecretSpan("random", *match.span()))
        return sorted(spans, key=lambda secret: secret.start)

    def looks_random(self, candidate: str) -> bool:
        if _DIGEST.fullmatch(candidate):
            return False
        if not _IDENTIFIER.fullmatch(candidate):
            return self._tokenizes_badly(candidate)
        # The vocabulary has few uppercase words, so lowercase each run before testing it.
        runs = re.findall(
            f"[a-z]{{{self.min_letters},}}|[A-Z]{{{self.min_letters},}}", candidate
        )
        return any(self._tokenizes_badly(run.lower()) for run in runs)

    def redacted(self, text: str, mask: str) -> str:
        """Return the text with each secret replaced by ``mask``, merging overlapping spans."""
        parts, cursor = [], 0
        for secret in self.secrets(text):
            if secret.start >= cursor:
                parts += [text[cursor : secret.start], mask]
            cursor = max(cursor, secret.end)
        return "".join(parts) + text[cursor:]

    def suspects(self, texts: pa.Array) -> pa.BooleanArray:
        """Flag texts that match any pattern. This linear-time prefilter lets the others skip the full scan."""
        patterns = [pattern for pattern, _ in SECRET_PATTERNS.values()] + [
            self._candidate_pattern
        ]
        return pc.match_substring_regex(
            texts.cast(pa.binary()), "|".join(patterns)
        ).fill_null(False)

    def _tokenizes_badly(self, text: str) -> bool:
        return len(text) < self.min_chars_per_token * len(
            self.encoding.encode_ordinary(text)
        )

    @property
    def _candidate_pattern(self) -> str:
        return f"[A-Za-z0-9+/_-]{{{self.min_length},}}={{0,2}}"


def find_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Return each ``doc_id`` with its ``secrets`` as ``kind``, ``start`` and ``end``, omitting the secret values.

    Produces one row per input row, including duplicates and null ids, so empty input produces empty output. Null or
    empty text has no secrets, and text of any length is scanned in full. Secrets of different kinds may overlap or
    share a start offset. Other columns are ignored. Requires no shuffle.
    """
    broadcast_scanner = broadcast_model(docs.sparkSession, scanner)

    def scan_batch(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        secrets: list[list[SecretSpan]] = [[]] * batch.num_rows
        candidate_rows = pc.indices_nonzero(
            broadcast_scanner.value.suspects(batch["text"])
        )
        for row, text in zip(
            candidate_rows.to_pylist(),
            decode_utf8_lossy(batch["text"].take(candidate_rows)).to_pylist(),
        ):
            secrets[row] = broadcast_scanner.value.secrets(text)
        return {"doc_id": batch["doc_id"], "secrets": pa.array(secrets, _SECRETS_TYPE)}

    return map_texts(
        select_id_and_text(docs),
        scan_batch,
        "doc_id long, secrets array<struct<kind:string,start:long,end:long>>",
    )


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace the secrets in ``text`` with ``mask``, preserving all other columns.

    Null and empty text is unchanged, and there is no length limit. Overlapping secrets share one mask. Produces one
    row per input row, including duplicates and null ids, so empty input produces empty output. Requires no shuffle.
    """
    broadcast_scanner = broadcast_model(docs.sparkSession, scanner)

    @arrow_udf("string")
    def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            is_candidate = broadcast_scanner.value.suspects(texts)
            redacted_texts = [
                broadcast_scanner.value.redacted(text, mask)
                for text in decode_utf8_lossy(texts.filter(is_candidate)).to_pylist()
            ]
            yield pc.replace_with_mask(
                texts, is_candidate, pa.array(redacted_texts, texts.type)
            )

    return docs.withColumn("text", redact(col("text").cast("string")))


def format_spans(secrets: Column) -> Column:
    """Format secrets as a comma-separated list of ``kind:start:end``."""
    return array_join(
        transform(
            secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
