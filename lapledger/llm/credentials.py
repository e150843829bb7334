"""Detect secrets in text using pattern matching and proximity to related matches.

Strong patterns identify a secret on their own. Weak patterns are prone to false positives because
ordinary hashes, names and addresses resemble keys, logins and servers. However, the *parts* of a
usable credential (identifier, secret and endpoint) usually appear close together. Each candidate is
therefore interval-joined with nearby candidates in the same paragraph, and a weak candidate is
reported only if a complementary part is in range.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lapledger.llm.batches import with_computed_columns
from lapledger.llm.words import lists_by_row

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
# Every pair must include a secret: an identifier next to an endpoint is just an ordinary address.
COMPLEMENTS = {IDENTIFIER: [SECRET], ENDPOINT: [SECRET], SECRET: [IDENTIFIER, ENDPOINT]}
PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class Detector:
    """Regex detector for one kind of credential candidate.

    Attributes:
        strong: Whether a candidate is reported even without a nearby complementary part.
        pattern: Regex valid in both Python and RE2. Its only capture group is the candidate.
        min_length: Shorter candidates are discarded, and scanning resumes after the match.
        must_contain: Patterns that must all match within the candidate.
    """

    kind: str
    role: str
    strong: bool
    pattern: str
    min_length: int = 1
    must_contain: tuple[str, ...] = ()

    def spans(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, end, match_start)`` for each leftmost, non-overlapping candidate."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            has_required = all(
                re.search(pattern, match[1]) for pattern in self.must_contain
            )
            if has_required and len(match[1]) >= self.min_length:
                yield *match.span(1), match.start()


def _assignment_pattern(name_pattern: str, value_pattern: str) -> str:
    return rf"""(?i:{name_pattern})["']?\x20*[:=]\x20*["']?({value_pattern})"""


_KEY_NAMES = "password|passwd|secret|token|api_?key"
_ACCOUNT_NAMES = (
    r"(?:\b|_)(?:user(?:_?name|_?id)?|login|(?:client|key)_?id|account_?(?:s?id|name))"
)
_PHRASE_NAMES = r"(?:\b|_)(?:pwd|pass|passphrase|auth|(?:account|access|secret)_?key)"
_HOST_NAMES = r"(?:\b|_)(?:host(?:_?name)?|server|endpoint)"
_SCHEMES = r"https?|s?ftp|ssh|postgres(?:ql)?|mysql|mongodb(?:\+srv)?|rediss?|amqps?|s3"

DETECTORS = (
    Detector(
        "assign", SECRET, True, _assignment_pattern(_KEY_NAMES, "[A-Za-z0-9+/_.=-]+"), 6
    ),
    Detector("access", IDENTIFIER, True, "(AKIA[A-Z0-9]+)", 20),
    Detector("hex", SECRET, True, "([0-9a-f]{24,})"),
    Detector(
        "account",
        IDENTIFIER,
        False,
        _assignment_pattern(_ACCOUNT_NAMES, "[A-Za-z0-9_.@-]+"),
        3,
    ),
    Detector("session", IDENTIFIER, False, r"\b(ASIA[A-Z0-9]{16})\b"),
    Detector(
        "phrase",
        SECRET,
        False,
        _assignment_pattern(_PHRASE_NAMES, r"""[^\s"',;\[\]]+"""),
        6,
    ),
    Detector(
        "random",
        SECRET,
        False,
        r"""(?:^|[\s"',(]|[^/?&\s]:|\s\w*=)([A-Za-z0-9+_-][A-Za-z0-9+/_-]{19,}=*)""",
        must_contain=("[a-z]", "[a-z0-9][A-Z]", "[0-9][A-Za-z]"),
    ),
    Detector("url", ENDPOINT, False, rf"""\b((?:{_SCHEMES})://[^\s"'<>\[\]]+)"""),
    Detector(
        "host",
        ENDPOINT,
        False,
        _assignment_pattern(_HOST_NAMES, r"[\w-]+\.[\w.-]+(?::[0-9]+)?"),
    ),
)

_SCOPE_END = re.compile(r"\n[\x20\t\r]*\n")
_FINDING_TYPES = {
    "kind": pa.string(),
    "role": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "strong": pa.bool_(),
    "partners": pa.int64(),
    "match_start": pa.int64(),
}
_FINDINGS_SCHEMA = (
    "findings array<struct<kind: string, role: string, start: long, end: long, strong: boolean, "
    "partners: long, match_start: long>>"
)


def _candidates(texts: pa.Array) -> pd.DataFrame:
    """Return a batch's candidates sorted by row and start, breaking ties by detector order."""
    records = []
    for detector in DETECTORS:
        # Prefilter with RE2, which rejects most texts much faster but returns no match offsets.
        matching_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, detector.pattern)
        )
        records += [
            (row, detector.kind, detector.role, detector.strong, *span)
            for row in matching_rows.to_pylist()
            for span in detector.spans(texts[row].as_py())
        ]
    dtypes = {"row": int, "kind": str, "role": str, "strong": bool}
    dtypes |= {"start": int, "end": int, "match_start": int}
    candidates = pd.DataFrame(records, columns=list(dtypes)).astype(dtypes)
    return candidates.sort_values(["row", "start"], kind="stable", ignore_index=True)


def _compute_scope_ids(texts: pa.Array, candidates: pd.DataFrame) -> np.ndarray:
    """Return each candidate's paragraph ID. Paragraph IDs are unique within the batch."""
    scope_ids = np.empty(len(candidates), np.int64)
    starts = candidates["start"].to_numpy()
    id_offset = 0
    for row, indices in candidates.groupby("row").indices.items():
        scope_ends = [
            match.start() for match in _SCOPE_END.finditer(texts[row].as_py())
        ]
        scope_ids[indices] = id_offset + np.searchsorted(scope_ends, starts[indices])
        id_offset += len(scope_ends) + 1
    return scope_ids


def _count_partners(
    candidates: pd.DataFrame, scope_ids: np.ndarray, reach: int
) -> np.ndarray:
    """Count each candidate's non-overlapping complements within ``reach`` in the same scope.

    Uses a sort-merge interval join that counts pairs without materializing them, so the cost is
    dominated by sorting even for a dump of a million keys.
    """
    # Offset the scopes along one axis, more than `reach` apart, so no pair spans two scopes.
    offsets = scope_ids * (candidates["end"].to_numpy().max(initial=0) + reach + 1)
    starts = offsets + candidates["start"].to_numpy()
    ends = offsets + candidates["end"].to_numpy()

    def count_in_range(
        points: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        points = np.sort(points)
        return np.searchsorted(points, high, "right") - np.searchsorted(
            points, low, "left"
        )

    partner_counts = np.zeros(len(candidates), np.int64)
    for role, complements in COMPLEMENTS.items():
        has_role = (candidates["role"] == role).to_numpy()
        is_complement = candidates["role"].isin(complements).to_numpy()
        num_before = count_in_range(
            ends[is_complement], starts[has_role] - reach, starts[has_role]
        )
        partner_counts[has_role] = num_before + count_in_range(
            starts[is_complement], ends[has_role], ends[has_role] + reach
        )
    return partner_counts


def _detect_findings(texts: pa.Array, reach: int) -> pd.DataFrame:
    candidates = _candidates(texts)
    candidates["partners"] = _count_partners(
        candidates, _compute_scope_ids(texts, candidates), reach
    )
    return candidates[candidates["strong"] | (candidates["partners"] > 0)]


def _group_findings_by_row(findings: pd.DataFrame, num_rows: int) -> pa.ListArray:
    fields = [pa.array(findings[name], dtype) for name, dtype in _FINDING_TYPES.items()]
    structs = pa.StructArray.from_arrays(fields, list(_FINDING_TYPES))
    return lists_by_row(findings["row"].to_numpy(), structs, num_rows)


def _scan(reach: int, texts: pa.Array) -> list[pa.Array]:
    return [_group_findings_by_row(_detect_findings(texts, reach), len(texts))]


def _redact_spans(text: str, spans: np.ndarray) -> str:
    segments, cursor = [], 0
    for start, end in spans:
        if start > cursor or not segments:
            segments += [text[cursor:start], PLACEHOLDER]
        cursor = max(cursor, end)
    return "".join([*segments, text[cursor:]])


def _redact(reach: int, texts: pa.Array) -> list[pa.Array]:
    findings = _detect_findings(texts, reach)
    redacted = texts.to_pylist()
    spans = findings[["start", "end"]].to_numpy()
    for row, indices in findings.groupby("row").indices.items():
        redacted[row] = _redact_spans(redacted[row], spans[indices])
    return [
        pa.array(redacted, pa.string()),
        _group_findings_by_row(findings, len(texts)),
    ]


def scan_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Add a ``findings`` array of the secrets in each row's full text, sorted by start offset.

    Each finding has its detector's ``kind``, ``role`` and ``strong``, zero-based ``start`` and
    ``end`` (exclusive) offsets in code points, and ``partners``, the number of complementary parts
    within ``reach`` code points in the same paragraph. Findings of different kinds may overlap.
    ``match_start`` is the offset of the full regex match, including the key in an assignment.
    Null or empty text has no findings. Depends only on ``text`` and requires no shuffle.
    """
    return with_computed_columns(
        docs, "text", _FINDINGS_SCHEMA, lambda: partial(_scan, reach)
    )


def redact_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Add findings as in :func:`scan_secrets` and replace them in ``text`` with a placeholder.

    Adjacent or overlapping findings share one placeholder. Offsets refer to the original text.
    Null text stays null.
    """
    return with_computed_columns(
        docs,
        "text",
        f"text string, {_FINDINGS_SCHEMA}",
        lambda: partial(_redact, reach),
    )
