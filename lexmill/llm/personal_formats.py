"""Detection patterns, validation and format-preserving permutations for each kind of PII.

Each format's function takes the matched value and a ``Permute``. It returns another valid value
with the same length and formatting, or None if the input is invalid. Formatting and case do not
affect the pseudonym, so differently formatted occurrences of a number remain linkable.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from datetime import date
from string import ascii_lowercase, ascii_uppercase, digits

# Maps (number, domain size) to another number in the same domain.
Permute = Callable[[int, int], int]

FIRST_DAY = date(1900, 1, 1).toordinal()
LAST_DAY = date(2099, 12, 31).toordinal()
OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial numbers for US Social Security numbers.
SSN_PARTS = ([*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000))
# European country codes, keyed by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC",
    28: "CY|HU|PL",
    31: "MT",
}


def _permute_parts(
    parts: Sequence, domains: Sequence[Sequence], permute: Permute
) -> list:
    """Permute the parts as a single mixed-radix number, keeping each within its own domain."""
    number = 0
    for part, domain in zip(parts, domains):
        number = number * len(domain) + domain.index(part)
    number = permute(number, math.prod(map(len, domains)))
    permuted = []
    for domain in reversed(domains):
        number, index = divmod(number, len(domain))
        permuted.append(domain[index])
    return permuted[::-1]


def _permute_characters(value: str, permute: Permute) -> str:
    alphabets = (digits, ascii_lowercase, ascii_uppercase)
    domains = [next((a for a in alphabets if char in a), char) for char in value]
    return "".join(_permute_parts(value, domains, permute))


def _strip_separators(value: str) -> str:
    return "".join(filter(str.isalnum, value))


def _restore_separators(value: str, stripped: str) -> str:
    new_chars = iter(stripped)
    return "".join(next(new_chars) if char.isalnum() else char for char in value)


def _luhn_check_digit(payload: str) -> str:
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload)))
    return str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)


def _permute_card(value: str, permute: Permute) -> str | None:
    number = _strip_separators(value)
    if _luhn_check_digit(number[:-1]) != number[-1]:
        return None
    payload = number[0] + _permute_characters(number[1:-1], permute)
    return _restore_separators(value, payload + _luhn_check_digit(payload))


def _iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{98 - number % 97:02}"


def _permute_iban(value: str, permute: Permute) -> str | None:
    country = value[:2]
    account = _strip_separators(value)[4:]
    if _iban_check_digits(country, account) != value[2:4]:
        return None
    account = _permute_characters(account, permute)
    return _restore_separators(
        value, country + _iban_check_digits(country, account) + account
    )


def _permute_ssn(value: str, permute: Permute) -> str | None:
    parts = [int(part) for part in value.split("-")]
    if not all(part in domain for part, domain in zip(parts, SSN_PARTS)):
        return None
    return "{:03}-{:02}-{:04}".format(*_permute_parts(parts, SSN_PARTS, permute))


def _permute_nanp_phone(value: str, permute: Permute) -> str:
    country = _strip_separators(value)[:-10]
    national = _strip_separators(value)[-10:]
    domains = [digits] * 10
    # Dialable area and exchange codes start with 2-9, so preserve that in their pseudonyms.
    for i in (0, 3):
        domains[i] = digits[:2] if national[i] < "2" else digits[2:]
    return _restore_separators(
        value, country + "".join(_permute_parts(national, domains, permute))
    )


def _permute_international_phone(value: str, permute: Permute) -> str:
    number = _strip_separators(value)
    return _restore_separators(
        value, number[:3] + _permute_characters(number[3:], permute)
    )


def _permute_ipv4(value: str, permute: Permute) -> str | None:
    octets = [int(octet) for octet in value.split(".")]
    domains = [OCTETS_BY_WIDTH[len(octet)] for octet in value.split(".")]
    if not all(octet in domain for octet, domain in zip(octets, domains)):
        return None
    return ".".join(map(str, _permute_parts(octets, domains, permute)))


def _permute_date(value: str, permute: Permute) -> str | None:
    separator = next(char for char in value if not char.isdigit())
    field_order = (
        "Ymd" if value[4] == separator else "mdY" if separator == "/" else "dmY"
    )
    fields = dict(zip(field_order, map(int, value.split(separator))))
    try:
        ordinal = date(fields["Y"], fields["m"], fields["d"]).toordinal()
    except ValueError:
        return None
    permuted = date.fromordinal(
        FIRST_DAY + permute(ordinal - FIRST_DAY, LAST_DAY - FIRST_DAY + 1)
    )
    return permuted.strftime(separator.join(f"%{field}" for field in field_order))


def _permute_email(value: str, permute: Permute) -> str:
    prefix, tld = value.rsplit(".", 1)
    permuted = _permute_characters(prefix.lower(), permute)
    cased = (
        new.upper() if old.isupper() else new for old, new in zip(prefix, permuted)
    )
    return f"{''.join(cased)}.{tld}"


YEAR_PATTERN = r"(?:19|20)\d\d"
END_BOUNDARY = r"(?![A-Za-z0-9]|\.\d)"
IBAN_PATTERN = "|".join(
    rf"(?:{countries})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)

# Maps each kind to (pattern, permutation). If several match at one position, the first is used.
FORMATS = {
    "email": (
        r"\w[\w.%+-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _permute_email,
    ),
    "iban": (rf"(?:{IBAN_PATTERN}){END_BOUNDARY}", _permute_iban),
    "phone": (
        rf"(?:(?:\+?1[ .-]?)?(?:\(\d{{3}}\) ?\d{{3}}[ .-]?|[2-9]\d\d[.-]\d{{3}}[.-])"
        rf"|\+1(?:[ .-]?\d{{3}}){{2}}[ .-]?)\d{{4}}{END_BOUNDARY}",
        _permute_nanp_phone,
    ),
    "international_phone": (
        rf"\+[2-9](?:[ -]?\d){{7,14}}{END_BOUNDARY}",
        _permute_international_phone,
    ),
    "card": (
        rf"[2-6]\d{{3}}(?:\d{{9,15}}|(?:[ -]\d{{4}}){{3}}|[ -]\d{{6}}[ -]\d{{4,5}}){END_BOUNDARY}",
        _permute_card,
    ),
    "ssn": (rf"\d{{3}}-\d\d-\d{{4}}{END_BOUNDARY}", _permute_ssn),
    "ipv4": (rf"\d{{1,3}}(?:\.\d{{1,3}}){{3}}{END_BOUNDARY}", _permute_ipv4),
    "date": (
        rf"(?:{YEAR_PATTERN}(?:-\d\d-|/\d\d/)\d\d|\d\d(?:\.\d\d\.|/\d\d/){YEAR_PATTERN})(?:(?=T\d)|{END_BOUNDARY})",
        _permute_date,
    ),
}
CANDIDATE_PATTERN = re.compile(
    r"(?<![A-Za-z0-9])(?<!\d\.)(?:"
    + "|".join(f"(?P<{kind}>{pattern})" for kind, (pattern, _) in FORMATS.items())
    + ")",
    re.ASCII,
)
# Every supported format contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"
