"""Tests for secret scanning and redaction. All keys, logins and hosts are fake."""

import random
import re

import pytest

from lapledger.llm import credentials
from tests.llm.corpus import EDGE_CASE_TEXTS, create_docs_df, with_conflicting_columns

pytestmark = pytest.mark.usefixtures("side_by_side")

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_SECRET_KEY = "madeUp0key/MadeUp1key+madeUp2keyMadeUp3x"
FAKE_HEX_KEY = "0123456789abcdef" * 2


def scanned(spark, texts, **options):
    """Return a list of ``(kind, matched text)`` findings for each input text."""
    rows = credentials.scan_secrets(
        create_docs_df(spark, enumerate(texts)), **options
    ).collect()
    return [
        [(f.kind, row.text[f.start : f.end]) for f in row.findings]
        for row in sorted(rows)
    ]


def reference_scan(text):
    keyword_pattern = "(?:password|passwd|secret|token|api_?key)"
    rules = [
        (
            "assign",
            rf"""(?ai){keyword_pattern}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    findings = [
        (match.start(1), priority, kind, match.end(1))
        for priority, (kind, pattern, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(findings)]


def test_strong_findings_match_reference_scan(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "apikey",
        "ſecret",
        "toKen",
        "=",
        "=",
        ":",
        " ",
        '"',
        "\n",
        "🙂",
    ]
    fragments += [
        "abc",
        "AKIA",
        "0123456789",
        "ABCDEFGH",
        "deadbeefdead",
        "token=",
        "é",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=60)) for _ in range(400)
    ]
    seen_kinds = set()
    for row in credentials.scan_secrets(
        create_docs_df(spark, enumerate(texts))
    ).collect():
        assert [
            (f.kind, f.start, f.end) for f in row.findings if f.strong
        ] == reference_scan(row.text)
        seen_kinds |= {finding.kind for finding in row.findings}
    assert seen_kinds >= {"assign", "access", "hex"}


def test_weak_candidates_require_complementary_match(spark):
    cases = {
        FAKE_SECRET_KEY: [],
        "user=alice": [],
        "user=alice https://db.example.org/main": [],
        f"{FAKE_SECRET_KEY} {FAKE_SECRET_KEY} pwd=hunter22": [],
        f"https://example.org/{FAKE_SECRET_KEY}": [],
        f"{FAKE_ACCESS_KEY} {FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY),
            ("random", FAKE_SECRET_KEY),
        ],
        f"{FAKE_SECRET_KEY} {FAKE_HEX_KEY}": [("hex", FAKE_HEX_KEY)],
        "DB_USER=alice\nDB_PASS='hunter22'\nhost: db.example.org:5432": [
            ("account", "alice"),
            ("phrase", "hunter22"),
            ("host", "db.example.org:5432"),
        ],
        f"é🙂 redis://cache.example.org {FAKE_HEX_KEY}": [
            ("url", "redis://cache.example.org"),
            ("hex", FAKE_HEX_KEY),
        ],
        "user=alice Donaudampfschifffahrtsgesellschaft": [],
    }
    assert scanned(spark, cases) == list(cases.values())


def test_pairing_is_limited_by_distance_paragraph_and_document(spark):
    texts = [
        f"user=alice{' ' * 30}{FAKE_SECRET_KEY}",
        f"user=alice{' ' * 31}{FAKE_SECRET_KEY}",
        f"user=alice\n \r\n{FAKE_SECRET_KEY}",
        "user=alice",
        FAKE_SECRET_KEY,
    ]
    assert list(map(len, scanned(spark, texts, reach=30))) == [2, 0, 0, 0, 0]


def test_partner_counts_match_nested_loop_join(spark):
    rng = random.Random(1)
    fragments = [
        FAKE_ACCESS_KEY,
        FAKE_SECRET_KEY,
        FAKE_HEX_KEY,
        "login: bob",
        "ftp://files.example.org",
        "plain words " * 9,
    ]
    texts = [" ".join(rng.choices(fragments, k=40)) for _ in range(20)]
    for row in credentials.scan_secrets(
        create_docs_df(spark, enumerate(texts)), reach=80
    ).collect():
        for finding in row.findings:
            complements = [
                f
                for f in row.findings
                if f.role in credentials.COMPLEMENTS[finding.role]
            ]
            gaps = [
                max(other.start - finding.end, finding.start - other.end)
                for other in complements
            ]
            assert finding.partners == sum(0 <= gap <= 80 for gap in gaps)


def test_large_credential_dump_is_fully_scanned(spark):
    (findings,) = scanned(spark, [f"{FAKE_ACCESS_KEY},{FAKE_SECRET_KEY}\n" * 20_000])
    assert len(findings) == 40_000


def test_redaction_removes_all_findings(spark):
    row_with_secrets = (
        1,
        f'🙂 token = "{FAKE_HEX_KEY}" then {FAKE_ACCESS_KEY} {FAKE_SECRET_KEY}.',
    )
    rows = [
        row_with_secrets,
        row_with_secrets,
        (None, FAKE_HEX_KEY),
        (2, None),
        (3, ""),
    ]
    docs_df = with_conflicting_columns(create_docs_df(spark, rows), "findings")
    redacted_df = credentials.redact_secrets(docs_df)
    assert [row.text for row in redacted_df.collect()] == [
        *['🙂 token = "[REDACTED]" then [REDACTED] [REDACTED].'] * 2,
        "[REDACTED]",
        None,
        "",
    ]
    assert not any(
        row.findings for row in credentials.scan_secrets(redacted_df).collect()
    )
    assert credentials.redact_secrets(docs_df.limit(0)).collect() == []
