"""Tests for secret scanning. All credentials are fake and grant no access."""

import base64
import hashlib
import random
import re
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stintlab.llm import checksums
from stintlab.llm.secret_scan import DETECTORS, Scanner

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "api_key",
        "ApiKey",
        "secre",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
    ),
    *("İ", "AKIA", "akia", "Q7Q7Q7", "0123456789abcdef", "x.y"),
]


def reference_spans(text: str) -> list[tuple]:
    matches_by_kind = {
        "assign": [m for m in re.finditer(ASSIGNMENT_PATTERN, text) if len(m[2]) >= 8],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32],
    }
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_base_n(number: int, alphabet: str, width: int) -> str:
    base = len(alphabet)
    return "".join(
        alphabet[number // base**exponent % base] for exponent in reversed(range(width))
    )


def make_checksummed_tokens() -> dict[str, str]:
    body = "MadeUpForTheTestsOnly" + "0" * 9
    body_with_crc = body + encode_base_n(zlib.crc32(body.encode()), checksums.BASE62, 6)
    gitlab_payload = f"glpat-{body}.0u"
    key = bytes.fromhex("0488ade4") + bytes(74)
    key += hashlib.sha256(hashlib.sha256(key).digest()).digest()[:4]
    header = base64.urlsafe_b64encode(b'{"alg":"HS256"}').decode()
    return {
        "github_token": f"ghp_{body_with_crc}",
        "npm_token": f"npm_{body_with_crc}",
        "gitlab_token": gitlab_payload
        + encode_base_n(zlib.crc32(gitlab_payload.encode()), checksums.BASE36, 7),
        "wallet_key": encode_base_n(int.from_bytes(key), checksums.BASE58, 111),
        "web_token": f"{header}.e30.{body}",
    }


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_prefiltered_scan_matches_full_regex_scan(text):
    actual = [
        (span["kind"], span["start"], span["end"]) for span in Scanner().scan(text)
    ]
    assert actual == reference_spans(text)


@pytest.mark.parametrize(
    "kind, token",
    make_checksummed_tokens().items(),
    ids=list(make_checksummed_tokens()),
)
def test_token_detection_requires_valid_checksum(kind, token):
    expected = {"kind": kind, "start": 2, "end": 2 + len(token), "verified": True}
    assert Scanner().scan(f"é {token}, ") == [expected]
    assert Scanner().scan(f"é {token[:8]}z{token[9:]}, ") == []


def test_bech32_accepts_published_test_vector_and_rejects_typo():
    assert checksums.has_bech32_check("abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw")
    assert not checksums.has_bech32_check(
        "abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxq"
    )


def test_detects_complete_and_truncated_private_keys():
    truncated_key = "-----BEGIN RSA PRIVATE KEY-----\n" + "MadeUpForTheTests" * 3
    for text in (truncated_key, f"{truncated_key}\n-----END RSA PRIVATE KEY-----"):
        [span] = Scanner().scan(f"{text} and so on")
        assert (span["kind"], span["end"]) == ("private_key", len(text))


def make_long_secrets() -> dict[str, str]:
    # Fake credentials, like all others in this module.
    filler = "MadeUpForTheTests" * 3000
    label = "PGP PRIVATE KEY BLOCK"
    header = base64.urlsafe_b64encode(
        f'{{"alg":"RS256","x5c":"{filler}"}}'.encode()
    ).decode()
    return {
        "url_password": f"://{filler}:{filler}@",
        "web_token": f"{header.rstrip('=')}.{filler}.{filler}",
        "pypi_token": f"pypi-AgE{filler}",
        "private_key": f"-----BEGIN {label}-----\nVersion: 1\n\n{filler}\n-----END {label}-----",
    }


@pytest.mark.parametrize(
    "kind, secret", make_long_secrets().items(), ids=list(make_long_secrets())
)
def test_detects_full_span_of_long_secrets(kind, secret):
    actual = [
        (s["kind"], s["start"], s["end"]) for s in Scanner().scan(f"{secret} {secret}")
    ]
    assert actual == [
        (kind, 0, len(secret)),
        (kind, len(secret) + 1, 2 * len(secret) + 1),
    ]


def test_handles_repeated_prefixes_and_deeply_nested_jwt_header():
    # Synthetic, intentionally malformed JWT header.
    nested_header = base64.urlsafe_b64encode(b'{"a": ' + b"[" * 300_000).decode()
    assert (
        Scanner().scan(f"{'eyJ-' * 100_000} {nested_header}.e30.MadeUpForTheTests")
        == []
    )
    assert len(Scanner().scan("-----BEGIN PRIVATE KEY-----\n" * 20_000)) == 20_000


def reference_all_detector_spans(text: str) -> list[tuple]:
    """Return the spans found by running every detector on the full text, without keyword prefiltering."""
    spans = []
    for detector in DETECTORS:
        pattern = re.compile(detector.pattern, re.ASCII)
        end = 0
        while match := pattern.search(text, end):
            end = match.end()
            if (
                detector.closing
                and (end_marker := f"-----END {match[1]}-----") in text[end:]
            ):
                end = text.index(end_marker, end) + len(end_marker)
            if (
                (not detector.run or len(match[0]) >= detector.run[1])
                and (not detector.accepts or detector.accepts(match))
                and (not detector.checksum or detector.checksum(match[0]))
            ):
                spans.append(
                    (detector.kind, match.start(), end, bool(detector.checksum))
                )
    return sorted(spans, key=lambda span: span[1])
