"""Tests for PII pseudonymization. All addresses, numbers and dates are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import expr, lit
from stintlab.llm.feistel import permute

VALID_PII = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "BE68 5390 0754 7034": "iban",
    "MT84 MALT 0110 0001 2345 MTLC AST0 01S": "iban",
    "LY83 0020 4800 0020 1001 2036 1": "iban",
    "+1 (017) 555-7713": "phone",
    "017-555-7713": "phone",
    "+44 20 7946 0958": "phone",
    "078-05-1120": "social_security",
    "192.0.2.77": "ip_address",
    "192.000.002.077": "ip_address",
    "Élan.34@mail7.example.com": "email",
    "张伟@例子.中国": "email",
    "محمد@مثال.com": "email",
    "Łukasz@a.b.c.d.e.f.g.h.i.example": "email",
    "x" * 300 + "@example.com": "email",
    "078 05 1120": "social_security",
    "4111.1111.1111.1111": "card",
    "+44 (0)20 7946 0958": "phone",
}
DATE_CASES = {
    "1999-12-31": "%Y-%m-%d",
    "31.12.1999": "%d.%m.%Y",
    "12/31/1999": "%m/%d/%Y",
    "31/12/1999": "%d/%m/%Y",
    "December 31, 1999": "%B %d, %Y",
    "31 Dec 1999": "%d %b %Y",
}
INVALID_PII = [
    *(
        "4111111111111112",
        "DE88 3704 0044 0532 0130 00",
        "666-05-1120",
        "256.1.1.1",
        "1.2.3.4.5",
    ),
    *(
        "2023-02-29",
        "Mayday 5, 1990",
        "a4111111111111111f",
        "version 2.0 of 1999",
        "@home",
        "",
    ),
]


def digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def shape(text: str) -> list:
    return [(c.isdigit(), c.isupper()) if c.isalnum() else c for c in text]


def test_feistel_network_is_keyed_bijection(spark):
    numbers = expr("array(id % 7, id div 7 % 10, id div 70)")
    radices = lit([7, 10, 3])
    forward_col = permute(numbers, radices, lit("one key"))
    inverse_col = permute(forward_col, radices, lit("one key"), inverse=True)
    other_key_col = permute(numbers, radices, lit("another"))
    original, permuted, restored, rekeyed = zip(
        *spark.range(210)
        .select(numbers, forward_col, inverse_col, other_key_col)
        .collect()
    )
    assert sorted(permuted) == sorted(original) and restored == original
    for baseline in (original, rekeyed):
        assert sum(a == b for a, b in zip(permuted, baseline)) < 8
