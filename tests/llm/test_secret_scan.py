"""Test secret detection by pattern and by token efficiency. All credentials here are fake and grant no access."""

import base64
import hashlib
import random
import re
import string
import uuid
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from gazelake.llm import queries
from gazelake.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    get_corpus_path,
)

HEX_TOKEN = "0123456789abcdef" * 2
FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
HIGH_ENTROPY_TOKEN = "q7Zx2LmV9pRt4KwB8nYc3HdF"


@pytest.fixture(scope="module")
def scanner():
    return queries.load_default_scanner()


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("PassWord = 'hunter22'", [("assign", 12, 20)]),
        ('🙂 "APIKEY":"abc.def"', [("assign", 12, 19)]),
        ("secret=short", []),
        ("token=token = abcdefgh", []),
        ("toKen=abcdefgh password\t=abcdefgh", []),
        (f"token={HEX_TOKEN}", [("assign", 6, 38), ("hex", 6, 38)]),
        (f"é {FAKE_ACCESS_KEY} {FAKE_ACCESS_KEY[:12]}", [("access", 2, 22)]),
        (f"{HEX_TOKEN[:24]}, {HEX_TOKEN.upper()}", [("hex", 0, 24)]),
        (f"use {HIGH_ENTROPY_TOKEN}.", [("random", 4, 28)]),
        (f"secret: {HIGH_ENTROPY_TOKEN}", [("assign", 8, 32)]),
    ],
)
def test_detects_secret_spans(scanner, text, expected):
    assert scanner.secrets(text) == expected


def test_whole_match_includes_key_name_but_min_length_applies_to_value(scanner):
    text = "🙂 PassWord = 'hunter22' secret=short"
    assert replace(scanner, whole_matches=True).secrets(text) == [("assign", 2, 22)]
    assert scanner.redacted(text, "#") == "🙂 PassWord = '#' secret=short"


def test_flags_random_keys_but_not_digests_identifiers_or_words(scanner):
    rng = random.Random(0)
    keys = [
        "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 48))
        )
        for _ in range(300)
    ]
    keys += [base64.b64encode(rng.randbytes(30)).decode() for _ in range(300)]
    assert sum(map(scanner.looks_random, keys)) >= 0.98 * len(keys)
    non_secrets = [
        hashlib.sha256(b"").hexdigest().upper(),
        "sha384-" + base64.b64encode(hashlib.sha384(b"").digest()).decode(),
        f"request-{uuid.UUID(int=rng.getrandbits(128))}",
        "parseXMLHttpRequest2 MAX_RETRY_COUNT_V2 usr/lib/x86_64-linux-gnu/libz 2026-01-08_12-30-59",
        "Donaudampfschifffahrtsgesellschaft 12345678901234567890 XX00123456789012345678 "
        + "-" * 40,
        generate_text(1, 3000),
    ]
    assert [scanner.secrets(text) for text in non_secrets] == [[]] * len(non_secrets)


@pytest.mark.parametrize("letters", [string.ascii_lowercase, string.ascii_uppercase])
def test_distinguishes_single_case_random_keys_from_identifiers(scanner, letters):
    rng = random.Random(1)
    keys = [
        prefix + "".join(rng.choices(letters, k=32))
        for prefix in ("", "live_key_")
        for _ in range(300)
    ]
    assert sum(map(scanner.looks_random, keys)) >= 0.9 * len(keys)
    assert not scanner.secrets(
        "DONAUDAMPFSCHIFFFAHRTSGESELLSCHAFT get_internationalizationsettings_v2"
    )


def test_very_long_candidates_take_linear_time(scanner):
    assert [
        kind
        for kind, *_ in scanner.secrets(
            "Xyz" * 50_000 + "9Q " + HIGH_ENTROPY_TOKEN * 5000
        )
    ][-1:] == ["random"]


@pytest.mark.parametrize(
    "rows",
    [[*EDGE_CASE_ROWS, (1, generate_text(1, 20_000) + f" token={HEX_TOKEN}")], []],
    ids=["odd", "empty"],
)
def test_scans_and_redacts_full_text_of_every_row(spark, scanner, rows):
    docs = documents(spark, rows)
    actual = to_multiset(
        (row.doc_id, *map(tuple, row.secrets))
        for row in find_secrets(docs, scanner).collect()
    )
    assert actual == to_multiset(
        (doc_id, *scanner.secrets(text or "")) for doc_id, text in rows
    )
    redacted = redact_secrets(docs, scanner, "#")
    expected = [
        (doc_id, text and text.replace(HEX_TOKEN, "#").replace("a" * 20_000, "#"))
        for doc_id, text in rows
    ]
    assert redacted.columns == docs.columns and to_multiset(
        redacted.select("doc_id", "text")
    ) == to_multiset(expected)


def test_query_counts_and_hashes_pattern_matches(spark, tmp_path):
    rows = [
        (1, f"{HIGH_ENTROPY_TOKEN} token={HEX_TOKEN} {FAKE_ACCESS_KEY} {HEX_TOKEN}"),
        (2, None),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    pattern_spans = "assign:25:63,hex:31:63,access:64:84,hex:85:117"
    assert to_multiset(queries.secret_findings(spark, str(tmp_path))) == to_multiset(
        [
            (
                1,
                1,
                1,
                2,
                hashlib.sha256(pattern_spans.encode()).hexdigest(),
                f"random:0:24,{pattern_spans}",
            ),
            (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
        ]
    )


def test_report_matches_reference_regexes_and_finds_injected_keys(spark, tmp_path):
    patterns = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    corpus_rows = pq.read_table(
        f"{get_corpus_path()}/documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (row["doc_id"], f"{row['text']} {HIGH_ENTROPY_TOKEN * (row['doc_id'] % 2)}")
            for row in corpus_rows
        ),
    ]
    expected = []
    for doc_id, text in rows:
        matches = sorted(
            (match.start(), rank, kind, match.end())
            for rank, (kind, pattern, group, min_length) in enumerate(patterns)
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        pattern_spans = [f"{kind}:{start}:{end}" for start, _, kind, end in matches]
        injected_spans = (
            [f"random:{len(text) - len(HIGH_ENTROPY_TOKEN)}:{len(text)}"]
            if (text or "").endswith(HIGH_ENTROPY_TOKEN)
            else []
        )
        counts = [
            sum(span.startswith(kind) for span in pattern_spans)
            for kind, *_ in patterns
        ]
        digest = hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        expected.append(
            (doc_id, *counts, digest, ",".join(pattern_spans + injected_spans))
        )
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert to_multiset(queries.secret_findings(spark, str(tmp_path))) == to_multiset(
        expected
    )
