"""Pure-Python reference implementation of pseudonymization, one format and value at a time."""

import hashlib
import re
from contextlib import suppress
from datetime import date, datetime

import regex
import xxhash

from stintlab.llm.alphabets import alphabets
from stintlab.llm.pii import PII_FORMATS, CARD_ISSUER_PATTERN

# Pairs of (input format, output format).
DATE_FORMATS = [
    *(
        (fmt, fmt)
        for fmt in ("%Y-%m-%d", "%Y/%m/%d", "%d.%m.%Y", "%m/%d/%Y", "%d/%m/%Y")
    ),
    *(
        (fmt, fmt.replace("%d", "%-d").replace("%m", "%-m"))
        for fmt in "%d.%m.%Y|%m/%d/%Y|%d/%m/%Y|%B %d, %Y|%b %d, %Y|%d %B %Y|%d %b %Y".split(
            "|"
        )
    ),
]


def reference_pseudonymize(text: str | None, key: str) -> tuple[str | None, list[str]]:
    """Return the pseudonymized text and the PII kind of each value that changed."""
    secret = hashlib.sha256(key.encode()).hexdigest()
    masked_text = text or ""
    replacements = []
    for pii_format in PII_FORMATS:
        pattern = pii_format.pattern.replace(r"\d", "[0-9]")
        derived_key = f"{secret}:{pii_format.kind}"
        for match in regex.finditer(pattern, masked_text, regex.V1):
            is_grouped_card = pii_format.kind == "card" and re.fullmatch(
                r"(\d{4}\D)+\d{4}", match[0]
            )
            for start, end in (
                find_card_spans(match[0]) if is_grouped_card else [(0, len(match[0]))]
            ):
                start, end = match.start() + start, match.start() + end
                if pseudonym := PSEUDONYMIZERS[pii_format.kind](
                    text[start:end], derived_key
                ):
                    replacements.append((start, end, pseudonym, pii_format.kind))
                    masked_text = (
                        masked_text[:start] + "\0" * (end - start) + masked_text[end:]
                    )
    kinds = [
        kind
        for start, end, pseudonym, kind in sorted(replacements)
        if pseudonym != text[start:end]
    ]
    for start, end, pseudonym, _ in sorted(replacements, reverse=True):
        text = text[:start] + pseudonym + text[end:]
    return text, kinds


def feistel(digits: list[int], radices: list[int], key: str) -> list[int]:
    digits = list(digits)
    for round_no in range(1, 11):
        encoded_lists = (
            ",".join(map(str, values))
            for values in (radices, digits[1 - round_no % 2 :: 2])
        )
        digest = hashlib.sha256(
            ":".join([key, str(round_no), *encoded_lists]).encode()
        ).hexdigest()
        seed = xxhash.xxh64_intdigest(digest.encode(), 42)
        for i in range(round_no % 2, len(digits), 2):
            offset_bytes = xxhash.xxh64_digest(i.to_bytes(4, "little"), seed)
            digits[i] = (
                digits[i] + int.from_bytes(offset_bytes, signed=True)
            ) % radices[i]
    return digits


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def substitute_numbers(value: str, numbers, pattern: str = "[0-9]") -> str:
    numbers = iter(numbers)
    return re.sub(pattern, lambda _: str(next(numbers)), value)


def encrypt_digits(digits: list[int], prefix_len: int, key: str) -> list[int]:
    return digits[:prefix_len] + feistel(
        digits[prefix_len:], [10] * (len(digits) - prefix_len), key
    )


def passes_luhn(number: str) -> bool:
    terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(number)[::-1])
    )
    return sum(terms) % 10 == 0


def find_card_spans(digit_groups: str) -> list[tuple[int, int]]:
    luhn_starts = [
        pos
        for pos in range(0, len(digit_groups) - 18, 5)
        if passes_luhn(digit_groups[pos : pos + 19])
    ]
    issuer_starts = [
        pos for pos in luhn_starts if re.match(CARD_ISSUER_PATTERN, digit_groups[pos:])
    ]
    candidates = [(pos, pos + 19) for pos in issuer_starts]
    candidates += [
        (pos + offset, pos + offset + 4)
        for pos in issuer_starts
        for offset in (5, 10, 15)
    ]
    spans = []
    for start, end in candidates + [(pos, pos + 19) for pos in luhn_starts]:
        if all(
            end <= other_start or other_end <= start for other_start, other_end in spans
        ):
            spans.append((start, end))
    return spans


def card(value: str, key: str) -> str | None:
    if len(value) == 4:
        return substitute_numbers(value, encrypt_digits(extract_digits(value), 0, key))
    payload = encrypt_digits(extract_digits(value)[:-1], 1, key)
    candidates = (
        substitute_numbers(value, [*payload, check_digit]) for check_digit in range(10)
    )
    return next(filter(passes_luhn, candidates)) if passes_luhn(value) else None


def iban(value: str, key: str) -> str | None:
    def mod97(text: str) -> int:
        return (
            int("".join(str(int(c, 36)) for c in text[4:] + text[:4] if c != " ")) % 97
        )

    account = substitute_numbers(
        value[4:], encrypt_digits(extract_digits(value[4:]), 0, key)
    )
    check_digits = 98 - mod97(f"{value[:2]}00{account}")
    return f"{value[:2]}{check_digits:02}{account}" if mod97(value) == 1 else None


def phone(value: str, key: str) -> str:
    digits = extract_digits(value := value.replace("(0)", "()"))
    prefix_len = (
        (1 if digits[0] in (1, 7) else 2) if value[0] == "+" else len(digits) - 10
    )
    return substitute_numbers(value, encrypt_digits(digits, prefix_len, key)).replace(
        "()", "(0)"
    )


def social_security(value: str, key: str) -> str | None:
    domains = [
        [area for area in range(1, 900) if area != 666],
        range(1, 100),
        range(1, 10_000),
    ]
    encrypted = encrypt_with_cycle_walking(domains, re.findall("[0-9]+", value), key)
    return encrypted and substitute_numbers(value, "{:03}{:02}{:04}".format(*encrypted))


def ip_address(value: str, key: str) -> str | None:
    domain_by_width = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
    encrypted = encrypt_with_cycle_walking(
        [domain_by_width[len(str(int(n)))] for n in value.split(".")],
        value.split("."),
        key,
    )
    return encrypted and substitute_numbers(value, encrypted, r"[1-9][0-9]*|0\b")


def encrypt_with_cycle_walking(
    domains: list, numbers: list[str], key: str
) -> list[int] | None:
    with suppress(ValueError):
        ranks = [domain.index(int(number)) for domain, number in zip(domains, numbers)]
        return [
            domain[rank]
            for domain, rank in zip(domains, feistel(ranks, [*map(len, domains)], key))
        ]
    return None


def calendar_date(value: str, key: str) -> str | None:
    for input_format, output_format in DATE_FORMATS:
        with suppress(ValueError):
            parsed_date = datetime.strptime(value, input_format)
            if (
                input_format != output_format
                or parsed_date.strftime(output_format) == value
            ):
                return pseudonymize_date(parsed_date, key).strftime(output_format)
    return None


def pseudonymize_date(original: date, key: str) -> date:
    base_year = 1900 + (original.year - 1900) // 200 * 200
    parts = [original.year - base_year, original.month - 1, original.day - 1]
    while True:
        parts = feistel(parts, [200, 12, 31], key)
        with suppress(ValueError):
            candidate = date(base_year + parts[0], parts[1] + 1, parts[2] + 1)
            if (candidate.day > 12) == (
                original.day > 12
            ) and 1000 <= candidate.year <= 2999:
                return candidate


def email(value: str, key: str) -> str:
    prefix, _, tld = value.rpartition(".")
    char_alphabets = [
        next((alphabet for alphabet in alphabets() if c in alphabet), c) for c in prefix
    ]
    ranks = feistel(
        [alphabet.index(c) for alphabet, c in zip(char_alphabets, prefix)],
        [*map(len, char_alphabets)],
        key,
    )
    return (
        "".join(alphabet[rank] for alphabet, rank in zip(char_alphabets, ranks))
        + f".{tld}"
    )


PSEUDONYMIZERS = {
    "card": card,
    "date": calendar_date,
    "email": email,
    "iban": iban,
    "ip_address": ip_address,
    "phone": phone,
    "social_security": social_security,
}
