"""Format-preserving pseudonyms for personal data, with built-in functions only.

Each format searches on its own whatever the formats before it have not replaced. It validates a
candidate, reads it as a mixed-radix number, permutes that under a key, and writes it back in the
same layout. A pseudonym is again a valid value of its format, and depends only on the key and the
value. So equal values stay linked across documents, also where their separators differ, without
any table or shuffle.
"""

import hashlib
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_join,
    array_max,
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    format_string,
    get,
    lit,
    lpad,
    month,
    nvl2,
    pmod,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    when,
    year,
    zip_with,
)

from stintlab.llm.alphabets import permute_letters
from stintlab.llm.expressions import (
    let,
    find_matches,
    unique_column_name,
    with_struct_fields,
)
from stintlab.llm.feistel import permute

# The first layout that reads a date also writes its pseudonym.
DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "dd.MM.yyyy",
    "d.M.yyyy",
    "MM/dd/yyyy",
    "dd/MM/yyyy",
    "M/d/yyyy",
    "d/M/yyyy",
    "MMMM d, yyyy",
    "MMM d, yyyy",
    "d MMMM yyyy",
    "d MMM yyyy",
)
# A date stays within its span of two centuries, such as 1900 to 2099.
ERA_START, ERA_YEARS = 1900, 200
# About a fifth of the steps at least land on a fitting date, so that this many never all miss.
MAX_CYCLE_WALK_STEPS = 256
# How the card numbers of 16 digits begin that are really issued.
CARD_ISSUER_PATTERN = "^(?:[456]|35|2[2-7])"
# The calling codes whose national numbers have so many digits, or at most so many.
PHONE_LENGTHS = {
    8: "45 47 65 356 357 370 371 372 386 852 853 965 974",
    9: "27 31 32 33 34 36 40 41 46 48 51 56 61 66 "
    "212 254 351 353 359 380 385 420 421 886 966 971 972",
    10: "1 7 20 30 39 44 52 57 60 63 64 81 82 84 90 91 92 98 234 880",
    11: "54 55 86",
}
# The countries whose IBANs have so many characters. Those of others are told by shape alone.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}

_IBAN = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in IBAN_LENGTHS.items()
)
_PHONE_DIGIT = r"(?:(?:[ .-]|\)[ .-]?|[ .-]?\()?\d)"
_PHONE = "|".join(
    rf"\+(?:{codes.replace(' ', '|')})(?: ?\(0\))?+{_PHONE_DIGIT}{{{length}}}"
    for length, codes in PHONE_LENGTHS.items()
)
_YEAR = r"[12]\d{3}"
_MONTH = r"(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
_LABEL = r"[\p{L}\p{M}\p{N}-]++"
_TOP_LEVEL = r"\p{L}[\p{L}\p{M}]"
_DOMAIN = rf"{_LABEL}(?:(?:\.(?!{_TOP_LEVEL}){_LABEL})*+\.(?={_TOP_LEVEL}){_LABEL})++"
# In scripts that are written without spaces, a change of script is all that begins an address.
_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"
_LOCAL_PART_CLASSES = (
    rf"[[\p{{L}}\p{{M}}\p{{N}}._%+\-]&&[^{_UNSPACED_SCRIPTS}]]",
    rf"[{_UNSPACED_SCRIPTS}ー\p{{N}}._%+\-]",
)
# Four or more groups of four digits, of which the last is not the year that begins a date.
_FOUR_DIGIT_GROUPS = r"\d{4}(?:[ .-]\d{4}){3}(?:(?:[ .-]\d{4})+(?![-/]\d\d[-/]\d\d))?"
# Stands for a replaced value while a text is cut apart.
_SPLIT_MARKER = "\0"


class PiiFormat(NamedTuple):
    """A kind of value. `pseudonym` takes a match and the key, and is null for an invalid match.

    A match may first be cut into `pieces`. Each is a struct of the `text` that it had and the
    `value` that goes to `pseudonym`.
    """

    kind: str
    pattern: str
    pseudonym: Callable[[Column, Column], Column]
    pieces: Callable[[Column], Column] = lambda match: array(
        _piece_struct(match, match)
    )


def _piece_struct(text: Column, value: Column) -> Column:
    return struct(text.alias("text"), value.alias("value"))


def _with_token_boundaries(*patterns: str) -> str:
    """Any of the patterns, where it is no part of a longer word or number."""
    return rf"(?<![0-9A-Za-z])(?<!\d\.)(?:{'|'.join(patterns)})(?!\.?\d)"


def _extract_numbers(value: Column, pattern: str = r"\d") -> Column:
    return find_matches(value, pattern).cast("array<bigint>")


def _replace_matches(value: Column, pattern: str, fillings: Column) -> Column:
    """`value` with the matches of `pattern` replaced by `fillings`, one by one."""
    pieces = zip_with(
        split(value, pattern),
        fillings.cast("array<string>"),
        lambda gap, filling: concat_ws("", gap, filling),
    )
    return array_join(pieces, "")


def _permute_decimals(digits: Column, kept: Column, key: Column) -> Column:
    """Permute decimal digits, except for the first `kept`."""
    free = F.slice(digits, kept + 1, size(digits))
    moved = permute(free, array_repeat(lit(10), size(free)), key)
    return concat(F.slice(digits, 1, kept), moved)


def _luhn_remainder(digits: Column) -> Column:
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = transform(
        reverse(digits),
        lambda d, at: when(at % 2 == 1, doubled[d.cast("int")]).otherwise(d),
    )
    return (
        aggregate(terms, lit(0).cast("bigint"), lambda total, term: total + term) % 10
    )


def _pseudonymize_card(value: Column, key: Column) -> Column:
    """A number that passes the Luhn test keeps its industry digit and gets a new check digit."""

    def checked(body: Column) -> Column:
        remainder = _luhn_remainder(concat(body, array(lit(0))))
        return concat(body, array(pmod(-remainder, lit(10))))

    digits = _extract_numbers(value)
    body = _permute_decimals(F.slice(digits, 1, size(digits) - 1), lit(1), key)
    return when(
        _luhn_remainder(digits) == 0, _replace_matches(value, r"\d", let(body, checked))
    )


def _pseudonymize_card_or_fragment(value: Column, key: Column) -> Column:
    remnant = _replace_matches(
        value, r"\d", _permute_decimals(_extract_numbers(value), lit(0), key)
    )
    return when(F.length(value) == 4, remnant).otherwise(_pseudonymize_card(value, key))


def _split_card_numbers(run: Column) -> Column:
    """The pieces of a run of four-digit groups.

    Any four groups that pass the Luhn test are a card. Where they overlap, one that begins like an
    issued card wins, and then the leftmost. If an issued one loses, each group left of it is
    a value by itself, so that none of its digits stays in clear.
    """

    def grades(groups: Column) -> Column:
        def grade(_: Column, at: Column) -> Column:
            four = array_join(F.slice(groups, at + 1, 4), "")
            passes = (at + 4 <= size(groups)) & (
                _luhn_remainder(_extract_numbers(four)) == 0
            )
            return (
                when(~passes, "")
                .when(four.rlike(CARD_ISSUER_PATTERN), "I")
                .otherwise("L")
            )

        return transform(groups, grade)

    def marked(groups: Column, marks: Column) -> Column:
        def mark(group: Column, at: Column) -> Column:
            before = array(*(get(marks, at - back) for back in (1, 2, 3)))
            is_inside = (marks[at] != "I") & array_contains(before, "I")
            return concat(when(is_inside, "R").otherwise(marks[at]), group)

        return array_join(transform(groups, mark), "")

    def unmarked(piece: Column) -> Column:
        text = translate(piece, "ILR", "")
        return _piece_struct(
            text, when(piece.startswith("R") | (F.length(text) > 4), text)
        )

    text = let(
        find_matches(run, r"\d+\D?"),
        lambda groups: let(grades(groups), partial(marked, groups)),
    )
    pieces = find_matches(text, r"I\d+(?:\D+\d+){3}|L\d+(?:\DL?\d+){3}|[LR]?\d+|\D")
    return transform(pieces, unmarked)


def _iban_remainder(value: Column) -> Column:
    def fold(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = regexp_replace(value, "^(.{4})(.*)$", "$2$1")
    return aggregate(find_matches(rotated, "[0-9A-Z]"), lit(0), fold)


def _pseudonymize_iban(value: Column, key: Column) -> Column:
    """An account that passes the mod-97 test keeps its letters and gets new check digits."""
    country = substr(value, lit(1), lit(2))
    account = substr(value, lit(5))

    def checked(other: Column) -> Column:
        check = 98 - _iban_remainder(concat(country, lit("00"), other))
        return concat(country, lpad(check.cast("string"), 2, "0"), other)

    other = _replace_matches(
        account, r"\d", _permute_decimals(_extract_numbers(account), lit(0), key)
    )
    return when(_iban_remainder(value) == 1, let(other, checked))


def _pseudonymize_phone(value: Column, key: Column) -> Column:
    """A number keeps any '(0)', and its country code or the first two digits of one with three."""
    dialled = r"(?!(?<=\()0\))\d"
    digits = _extract_numbers(value, dialled)
    abroad = when(digits[0].isin(1, 7), 1).otherwise(2)
    kept = when(value.startswith("+"), abroad).otherwise(size(digits) - 10)
    return _replace_matches(value, dialled, _permute_decimals(digits, kept, key))


def _pseudonymize_ssn(value: Column, key: Column) -> Column:
    """Areas run from 1 to 899 without 666, groups from 1 to 99 and serials from 1 to 9999."""
    parts = _extract_numbers(value, r"\d+")
    area, group, serial = parts[0], parts[1], parts[2]
    ranks = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def written(new: Column) -> Column:
        new_area = new[0] + 1 + (new[0] >= 665).cast("int")
        digits = format_string("%03d%02d%04d", new_area, new[1] + 1, new[2] + 1)
        return _replace_matches(value, r"\d", _extract_numbers(digits))

    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(valid, let(permute(ranks, lit([898, 99, 9999]), key), written))


def _pseudonymize_ip_address(value: Column, key: Column) -> Column:
    """Each octet stays among 0-9, 10-99 or 100-255, and so keeps its width."""
    octet = r"[1-9]\d*|0(?!\d)"
    octets = _extract_numbers(value, octet)
    lowest = transform(
        octets, lambda n: when(n < 10, 0).when(n < 100, 10).otherwise(100)
    )
    radices = transform(
        octets, lambda n: when(n < 10, 10).when(n < 100, 90).otherwise(156)
    )
    ranks = zip_with(octets, lowest, lambda number, low: number - low)
    moved = zip_with(permute(ranks, radices, key), lowest, lambda rank, low: rank + low)
    return when(array_max(octets) <= 255, _replace_matches(value, octet, moved))


def _pseudonymize_date(value: Column, key: Column) -> Column:
    """A date that the calendar has becomes another of its era, by cycle walking.

    Only a day above 12 shows that it stands before the month, so such days stay among themselves;
    else two dates could be written alike. 'May' counts as a month's full name.
    """

    def read(layout: Column) -> Column:
        return call_function("try_to_date", value, layout)

    def other(day: Column) -> Column:
        era = year(day) - pmod(year(day) - ERA_START, lit(ERA_YEARS))

        def as_date(parts: Column) -> Column:
            spelled = format_string(
                "%04d-%d-%d", era + parts[0], parts[1] + 1, parts[2] + 1
            )
            in_range = (era + parts[0]).between(1000, 2999)
            is_alike = in_range & ((parts[2] >= 12) == (F.day(day) > 12))
            return when(is_alike, spelled.try_cast("date"))

        def walk(state: Column, _: Column) -> Column:
            onward = permute(state["parts"], lit([ERA_YEARS, 12, 31]), key)
            moved = let(onward, lambda parts: _cycle_walk_state(parts, as_date(parts)))
            return when(state["found"].isNull(), moved).otherwise(state)

        parts = array(year(day) - era, month(day) - 1, F.day(day) - 1).cast(
            "array<bigint>"
        )
        turns = sequence(lit(1), lit(MAX_CYCLE_WALK_STEPS))
        return aggregate(turns, _cycle_walk_state(parts, lit(None).cast("date")), walk)[
            "found"
        ]

    def rewritten(layout: Column) -> Column:
        written = call_function("date_format", let(read(layout), other), layout)
        return when(layout.isNotNull(), written)

    fitting = F.filter(lit(list(DATE_FORMATS)), lambda layout: read(layout).isNotNull())
    return let(get(fitting, 0), rewritten)


def _cycle_walk_state(parts: Column, found: Column) -> Column:
    return struct(parts.alias("parts"), found.alias("found"))


def _pseudonymize_email(value: Column, key: Column) -> Column:
    """An address keeps its top-level domain and its punctuation."""
    name = permute_letters(regexp_extract(value, r"^(.*)\.", 1), key)
    return concat_ws(".", name, substring_index(value, ".", -1))


# Where valid values of two formats overlap, the earlier format takes its own.
PII_FORMATS = (
    PiiFormat(
        "email",
        "|".join(f"(?<!{box}){box}++@{_DOMAIN}" for box in _LOCAL_PART_CLASSES),
        _pseudonymize_email,
    ),
    PiiFormat(
        "iban",
        _with_token_boundaries(rf"(?=[A-Z]{{2}}\d\d)(?:{_IBAN})"),
        _pseudonymize_iban,
    ),
    PiiFormat(
        "iban",
        _with_token_boundaries(r"(?=[A-Z]{2}\d\d)(?: ?[A-Z\d]{4}){3,8}(?: ?\d{1,3})?"),
        _pseudonymize_iban,
    ),
    PiiFormat(
        "card",
        _with_token_boundaries(r"(?<!\+)\d{13,19}", r"\d{4}[ .-]\d{6}[ .-]\d{4,5}")
        + "(?![A-Za-z])",
        _pseudonymize_card,
    ),
    PiiFormat(
        "card",
        _with_token_boundaries(_FOUR_DIGIT_GROUPS) + "(?![A-Za-z])",
        _pseudonymize_card_or_fragment,
        _split_card_numbers,
    ),
    PiiFormat(
        "ip_address",
        _with_token_boundaries(r"(?<!\+)\d{1,3}(?:\.\d{1,3}){3}"),
        _pseudonymize_ip_address,
    ),
    PiiFormat(
        "phone",
        _with_token_boundaries(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
            rf"(?=\+)(?:{_PHONE}|\+[1-9]{_PHONE_DIGIT}{{7,14}}(?![-/]\d))",
        ),
        _pseudonymize_phone,
    ),
    PiiFormat(
        "social_security",
        _with_token_boundaries(r"\d{3}(?:-\d\d-| \d\d )\d{4}"),
        _pseudonymize_ssn,
    ),
    PiiFormat(
        "date",
        _with_token_boundaries(
            rf"{_YEAR}[-/]\d\d[-/]\d\d",
            rf"\d\d?[./]\d\d?[./]{_YEAR}",
            rf"{_MONTH} \d\d?, {_YEAR}",
            rf"\d\d? {_MONTH} {_YEAR}",
        ),
        _pseudonymize_date,
    ),
)


def pseudonymize(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Replace the personal data in `text`, and list the kind of each replacement in `pii_kinds`.

    Whoever has `key` can undo the pseudonyms, and so can whoever reads the query plan, which holds
    its hash. Every value of a format must contain a digit or an at sign. Like any permutation, the
    key maps a rare value to itself, which then counts as no replacement.

    Rows are rewritten one by one, in time linear in their length: repeated rows agree, and an
    empty table stays empty. A null text stays null, and like an empty one has no kinds. Other
    columns pass unchanged, except one named `pii_kinds`.
    """
    if not key or not formats:
        raise ValueError("pseudonyms need a key and at least one format")
    secret = hashlib.sha256(key.encode()).hexdigest()
    text = col("text")
    name = unique_column_name(docs, "stretches")

    uncut = transform(
        find_matches(text, f"{_SPLIT_MARKER}|[^{_SPLIT_MARKER}]+"),
        lambda run: _segment_struct(run, run != _SPLIT_MARKER),
    )
    rows = docs.withColumn(name, when(text.rlike("[0-9@]"), uncut))
    stretches = col(name)
    for form in formats:
        search = partial(_pseudonymize_segment, form, lit(f"{secret}:{form.kind}"))
        rows = rows.withColumn(name, flatten(transform(stretches, search)))

    new_text = coalesce(array_join(stretches["text"], ""), text).alias("text")
    kinds = coalesce(array_compact(stretches["kind"]), array()).alias("pii_kinds")
    return with_struct_fields(rows, struct(new_text, kinds)).drop(name)


def _segment_struct(
    text: Column, is_open: Column | bool, kind: Column | None = None
) -> Column:
    """A part of a text, which is still open to search or else the pseudonym of some `kind`."""
    named = lit(is_open).alias("is_open"), lit(kind).cast("string").alias("kind")
    return struct(text.alias("text"), *named)


def _pseudonymize_segment(form: PiiFormat, key: Column, stretch: Column) -> Column:
    """A stretch as an array of one format's pseudonyms and the open stretches between them."""
    text = stretch["text"]

    def attempt(piece: Column) -> Column:
        pseudonym = when(
            piece["value"].isNotNull(), form.pseudonym(piece["value"], key)
        )
        return _piece_struct(piece["text"], pseudonym)

    def left_open(pieces: Column) -> Column:
        shown = transform(
            pieces, lambda piece: nvl2(piece.value, lit(_SPLIT_MARKER), piece.text)
        )
        return array_join(shown, "")

    def in_turn(gap: Column, piece: Column) -> Column:
        kind = when(piece["value"] != piece["text"], form.kind)
        return array(
            _segment_struct(gap, True), _segment_struct(piece["value"], False, kind)
        )

    def cut(attempts: Column) -> Column:
        gaps = split(
            _replace_matches(text, form.pattern, transform(attempts, left_open)),
            _SPLIT_MARKER,
        )
        replaced = F.filter(flatten(attempts), lambda piece: piece["value"].isNotNull())
        parts = flatten(zip_with(gaps, replaced, in_turn))
        return when(size(attempts) > 0, parts).otherwise(array(stretch))

    found = when(stretch["is_open"], find_matches(text, form.pattern))
    return let(
        transform(found, lambda match: transform(form.pieces(match), attempt)), cut
    )
