"""Credential detection in text.

One Aho-Corasick automaton finds the keywords of all detectors in a single pass. A detector's
regular expression runs only where its keyword starts. Each match must then pass the detector's
validation, which for many secret types verifies a checksum embedded in the credential.
"""

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from stintlab.llm import checksums
from stintlab.llm.expressions import text_or_empty

SECRETS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, verified: boolean>>"
)
PRIVATE_KEY_LABEL_PATTERN = r"((?:[A-Z0-9]{2,10} ){0,2}PRIVATE KEY(?: BLOCK)?)"


class Detector(NamedTuple):
    """The detection rule for one type of secret.

    Every match of `pattern` starts with one of the space-separated, case-insensitive `keywords`.
    A type with no fixed prefix sets `run` instead: a set of ASCII characters and the minimum run
    length that triggers a match attempt. `accepts` filters the match, and `checksum` verifies its
    text. If a match of `closing` with the same first capture group follows at any distance, the
    secret extends to the end of that match.
    """

    kind: str
    keywords: str
    pattern: str
    accepts: Callable[[re.Match], bool] | None = None
    checksum: Callable[[str], bool] | None = None
    run: tuple[str, int] | None = None
    closing: str | None = None


def _token_detector(
    kind: str, keywords: str, pattern: str, checksum=None, accepts=None
) -> Detector:
    """Build a detector for a token that must not be part of a longer word."""
    return Detector(kind, keywords, rf"(?<!\w)(?:{pattern})(?!\w)", accepts, checksum)


DETECTORS = (
    Detector(
        "assign",
        "password passwd secret token apikey api_key",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        accepts=lambda match: len(match[2]) >= 8,
    ),
    Detector(
        "access", "AKIA", r"AKIA[A-Z0-9]+", accepts=lambda match: len(match[0]) >= 16
    ),
    Detector("hex", "", r"[0-9a-f]+", run=("0123456789abcdef", 32)),
    _token_detector(
        "github_token",
        "ghp_ gho_ ghu_ ghs_ ghr_",
        r"gh[pousr]_[A-Za-z0-9]{36}",
        checksums.has_base62_crc,
    ),
    _token_detector(
        "npm_token", "npm_", r"npm_[A-Za-z0-9]{36}", checksums.has_base62_crc
    ),
    _token_detector(
        "gitlab_token",
        "glpat-",
        r"glpat-[\w-]{27,300}(?:\.[0-9a-z]{2})?\.[0-9a-z]{9}",
        checksums.has_base36_crc,
    ),
    _token_detector(
        "wallet_key",
        "xprv yprv zprv tprv",
        r"[xyzt]prv[1-9A-HJ-NP-Za-km-z]{107}",
        checksums.has_base58_check,
    ),
    _token_detector(
        "age_key",
        "AGE-SECRET-KEY-1",
        r"AGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]{58}",
        checksums.has_bech32_check,
    ),
    _token_detector(
        "web_token",
        "eyJ",
        # Match a bare header and then reject it, so that keyword hits inside it are skipped.
        r"eyJ[\w-]{8,}+(\.[\w-]{2,}+\.[\w-]{16,}+)?",
        checksums.has_signed_header,
        accepts=lambda match: bool(match[1]),
    ),
    _token_detector("github_fine_grained_token", "github_pat_", r"github_pat_\w{82}"),
    _token_detector("gitlab_legacy_token", "glpat-", r"glpat-[\w-]{20}(?!-)"),
    _token_detector("temporary_access_key", "ASIA", r"ASIA[A-Z2-7]{16}"),
    _token_detector("google_api_key", "AIza", r"AIza[\w-]{35}"),
    _token_detector(
        "slack_token", "xoxb- xoxp-", r"xox[bp]-(?:\d{8,14}-){1,3}[A-Za-z0-9]{24,34}"
    ),
    _token_detector(
        "stripe_key", "sk_live_ rk_live_", r"[sr]k_live_[A-Za-z0-9]{24,99}"
    ),
    _token_detector("sendgrid_key", "SG.", r"SG\.[\w-]{22}\.[\w-]{43}"),
    _token_detector("pypi_token", "pypi-AgE", r"pypi-AgE[\w-]{50,}+"),
    Detector("url_password", "://", r"://[\w.%+-]++:[^\s/@:]{4,}+@"),
    Detector(
        "private_key",
        "-----BEGIN",
        rf"-----BEGIN {PRIVATE_KEY_LABEL_PATTERN}-----(?:\s++[A-Za-z0-9+/=]{{16,}}+)*+",
        closing=rf"-----END {PRIVATE_KEY_LABEL_PATTERN}-----",
    ),
)


class Scanner:
    """Scans text for secrets using a precompiled set of detectors."""

    def __init__(self, detectors: Sequence[Detector] = DETECTORS) -> None:
        self._detectors = detectors
        self._patterns = [
            re.compile(detector.pattern, re.ASCII) for detector in detectors
        ]
        self._automaton = ahocorasick.Automaton()
        self._runs = {}
        for detector_idx, detector in enumerate(detectors):
            for keyword in detector.keywords.lower().split():
                entries = self._automaton.get(keyword, [])
                self._automaton.add_word(
                    keyword, [*entries, (detector_idx, len(keyword))]
                )
            if detector.run:
                characters, length = detector.run
                translation_table = bytes(
                    chr(code) in characters for code in range(256)
                )
                self._runs[detector_idx] = translation_table, b"\1" * length
        self._automaton.make_automaton()

    def scan(self, text: str) -> list[dict]:
        """Return secrets sorted by start, then detector order, using leftmost matching per kind."""
        findings = []
        resume_offsets = [0] * len(self._detectors)
        closing_spans = {}
        for start, detector_idx in sorted(self._hits(text)):
            if start < resume_offsets[detector_idx] or not (
                match := self._patterns[detector_idx].match(text, start)
            ):
                continue
            resume_offsets[detector_idx] = match.end()
            kind, _, _, accepts, checksum, _, closing = self._detectors[detector_idx]
            if closing:
                if detector_idx not in closing_spans:
                    closing_spans[detector_idx] = _spans_by_label(closing, text)
                spans = closing_spans[detector_idx].get(match[1], [])
                if (span_idx := bisect_left(spans, (match.end(),))) < len(spans):
                    resume_offsets[detector_idx] = spans[span_idx][1]
            if (not accepts or accepts(match)) and (not checksum or checksum(match[0])):
                span = {"start": start, "end": resume_offsets[detector_idx]}
                findings.append({"kind": kind, **span, "verified": bool(checksum)})
        return findings

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start offset and detector index of each candidate match."""
        # Encode one byte per code point so that offsets match the original text.
        ascii_bytes = text.encode("ascii", "replace")
        if len(self._automaton):
            for last_idx, entries in self._automaton.iter(ascii_bytes.lower().decode()):
                for detector_idx, length in entries:
                    yield last_idx + 1 - length, detector_idx
        for detector_idx, (translation_table, min_run) in self._runs.items():
            mask = ascii_bytes.translate(translation_table) + b"\0"
            end = 0
            while (start := mask.find(min_run, end)) >= 0:
                yield start, detector_idx
                end = mask.index(0, start)


def _spans_by_label(pattern: str, text: str) -> dict[str, list[tuple[int, int]]]:
    """Return the spans of all matches, including overlapping ones, keyed by first capture group."""
    spans = {}
    for match in re.finditer(f"(?=({pattern}))", text, re.ASCII):
        spans.setdefault(match[2], []).append(match.span(1))
    return spans


def find_secrets(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Add a `secrets` column with each secret's `kind`, `start`, `end` and `verified` flag.

    `verified` is true if the secret passed a checksum. Offsets are in code points, and `end` is
    exclusive. Spans of the same kind never overlap, but spans of different kinds may. They are
    sorted by start, then by the order of `detectors`. The secret values are not copied.

    Each row is scanned independently and in full, so duplicate rows get the same result and empty
    input returns no rows. Null or empty text has no secrets. Other columns pass through unchanged,
    except that an existing `secrets` column is overwritten.
    """

    @arrow_udf(SECRETS_TYPE)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(detectors)
        fields = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        result_type = pa.list_(pa.struct(fields | {"verified": pa.bool_()}))
        for texts in batches:
            yield pa.array([scanner.scan(text.as_py()) for text in texts], result_type)

    return docs.withColumn("secrets", scan(make_valid_utf8(text_or_empty())))
