"""PII formats and their detection, validation and pseudonymization rules.

Each format maps its valid values to integer ranks, so permuting the ranks permutes the values. A
rank depends only on the value, not on its separators, case or notation.
"""

import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from ipaddress import IPv6Address
from math import prod

# Takes a value's rank and the domain size, and returns the rank of its pseudonym.
Permute = Callable[[int, int], int]

# The range of dates treated as PII. Pseudonyms are drawn from the same range.
FIRST_DATE = date(1900, 1, 1)
LAST_DATE = date(2099, 12, 31)

_MONTHS = (
    "January February March April May June July August September October November December"
).split()
_SHORT_MONTHS = [name[:3] for name in _MONTHS]

# Days of the month whose ordinal suffix isn't "th".
_ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}

# Valid area, group and serial numbers of US Social Security numbers.
_SSN_PARTS = ([*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000))

# Valid area codes, exchange codes and line numbers of North American phone numbers.
_PHONE_PARTS = (range(200, 1000), range(200, 1000), range(10_000))

# IPv4 octet ranges, keyed by number of digits.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

# Number of IPv6 addresses in a /16. The prefix identifies the address type and is preserved.
_IPV6_SUBNET_SIZE = 1 << 112

# Letters allowed in emails: ASCII, two blocks of accented Latin, Greek, Cyrillic and Vietnamese.
# Scripts written without spaces are excluded, as adjacent words would match as part of the address.
_LETTER_BLOCKS = [
    "".join(filter(str.isalpha, map(chr, range(ord(first), ord(last) + 1))))
    for first, last in ("Az", "Àÿ", "Āț", "Άώ", "Ѐџ", "Ạỹ")
]


def _lowercase_letters(block: str) -> str:
    """Return the lowercase letters that have a one-to-one uppercase mapping within the block."""
    uppercase = set(filter(str.isupper, block))
    return "".join(
        char
        for char in block
        if char.upper() in uppercase and char.upper().lower() == char
    )


# Maps each digit and lowercase letter to the alphabet its replacement is drawn from.
_ALPHABET_BY_SYMBOL = {
    symbol: alphabet
    for alphabet in (string.digits, *map(_lowercase_letters, _LETTER_BLOCKS))
    for symbol in alphabet
}
_SYMBOL_PATTERN = re.compile(
    f"[{''.join(symbol + symbol.upper() for symbol in _ALPHABET_BY_SYMBOL)}]"
)


@dataclass(frozen=True)
class PiiFormat:
    """A PII pattern and its pseudonymization function.

    ``replace`` returns the pseudonym for a match, or None if the matched value is invalid.
    ``hint`` is a looser, Arrow-compatible prefilter regex. A text that doesn't match it contains no
    values of this format.
    """

    kind: str
    pattern: re.Pattern
    hint: str
    replace: Callable[[re.Match, Permute], str | None]


def _permute_parts(
    parts: Sequence, domains: Sequence[Sequence], permute: Permute
) -> list | None:
    """Permute the parts as one mixed-radix number, or return None if any is outside its domain."""
    if not all(part in domain for part, domain in zip(parts, domains)):
        return None
    rank = 0
    for part, domain in zip(parts, domains):
        rank = rank * len(domain) + domain.index(part)
    rank = permute(rank, prod(map(len, domains)))
    permuted = []
    for domain in reversed(domains):
        rank, index = divmod(rank, len(domain))
        permuted.append(domain[index])
    return permuted[::-1]


def _extract_symbols(text: str) -> str:
    return "".join(map(str.lower, _SYMBOL_PATTERN.findall(text)))


def _match_case(original: str, replacement: str) -> str:
    """Convert the replacement to the original's case if that is all uppercase or all lowercase."""
    if original.isupper():
        return replacement.upper()
    return replacement.lower() if original.islower() else replacement


def _apply_layout(template: str, symbols: Sequence[str]) -> str:
    """Replace the template's letters and digits with ``symbols``, keeping case and separators."""
    symbol_iter = iter(symbols)
    return _SYMBOL_PATTERN.sub(
        lambda match: _match_case(match[0], next(symbol_iter)), template
    )


def _permute_text(text: str, permute: Permute) -> str:
    """Permute the text as one value, mapping digits to digits and letters to the same script."""
    symbols = _extract_symbols(text)
    alphabets = [_ALPHABET_BY_SYMBOL[symbol] for symbol in symbols]
    return _apply_layout(text, _permute_parts(symbols, alphabets, permute))


def _replace_groups(match: re.Match, replacements: dict) -> str:
    """Replace capture groups in the matched text, zero-padding numbers to the original width."""
    text, offset = match[0], match.start()
    for group in sorted(replacements, key=match.start, reverse=True):
        value = replacements[group]
        formatted = value if isinstance(value, str) else f"{value:0{len(match[group])}}"
        text = (
            text[: match.start(group) - offset]
            + formatted
            + text[match.end(group) - offset :]
        )
    return text


def _pseudonymize_value(match: re.Match, permute: Permute) -> str | None:
    if not _extract_symbols(match["value"]):
        return None
    return _replace_groups(match, {"value": _permute_text(match["value"], permute)})


def _numbers(
    match: re.Match, domains: Sequence[Sequence[int]], permute: Permute
) -> str | None:
    parts = _permute_parts([int(part) for part in match.groups()], domains, permute)
    return parts and _replace_groups(match, dict(enumerate(parts, start=1)))


def _pseudonymize_ssn(match: re.Match, permute: Permute) -> str | None:
    return _numbers(match, _SSN_PARTS, permute)


def _pseudonymize_north_american_phone(match: re.Match, permute: Permute) -> str | None:
    return _numbers(match, _PHONE_PARTS, permute)


def _pseudonymize_ipv4(match: re.Match, permute: Permute) -> str | None:
    return _numbers(
        match, [_OCTET_RANGES[len(octet)] for octet in match.groups()], permute
    )


def _pseudonymize_ipv6(match: re.Match, permute: Permute) -> str | None:
    try:
        address = IPv6Address(match[0])
    except ValueError:
        return None
    prefix, offset = divmod(int(address), _IPV6_SUBNET_SIZE)
    pseudonym = IPv6Address(
        prefix * _IPV6_SUBNET_SIZE + permute(offset, _IPV6_SUBNET_SIZE)
    )
    is_exploded = match[0].lower() == address.exploded
    return _match_case(
        match[0], pseudonym.exploded if is_exploded else pseudonym.compressed
    )


def _pseudonymize_international_phone(match: re.Match, permute: Permute) -> str | None:
    digits = _extract_symbols(match[0])
    if not 8 <= len(digits) <= 15:
        return None
    return _apply_layout(match[0], digits[:2] + _permute_text(digits[2:], permute))


def _luhn_check_digit(digits: str) -> str:
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(digits))
    )
    return str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)


def _pseudonymize_card(match: re.Match, permute: Permute) -> str | None:
    digits = _extract_symbols(match[0])
    if digits[-1] != _luhn_check_digit(digits[:-1]):
        return None
    payload = digits[0] + _permute_text(digits[1:-1], permute)
    return _apply_layout(match[0], payload + _luhn_check_digit(payload))


def _iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(symbol, 36)) for symbol in f"{account}{country}00"))
    return f"{98 - number % 97:02}"


def _pseudonymize_iban(match: re.Match, permute: Permute) -> str | None:
    # A short word or number after an IBAN can match as an extra group, so trim until it validates.
    candidate = match[0]
    while len(symbols := _extract_symbols(candidate)) >= 15:
        country, account = symbols[:2], symbols[4:]
        if symbols[2:4] == _iban_check_digits(country, account):
            account = _permute_text(account, permute)
            pseudonym = _apply_layout(
                candidate, country + _iban_check_digits(country, account) + account
            )
            return pseudonym + match[0][len(candidate) :]
        candidate = candidate.rpartition(" ")[0]
    return None


def _pseudonymize_date(match: re.Match, permute: Permute) -> str | None:
    month = match["month"]
    month_number = (
        int(month) if month.isdigit() else _SHORT_MONTHS.index(month[:3].title()) + 1
    )
    try:
        parsed_date = date(int(match["year"]), month_number, int(match["day"]))
    except ValueError:
        return None
    domain = range(FIRST_DATE.toordinal(), LAST_DATE.toordinal() + 1)
    ordinals = _permute_parts([parsed_date.toordinal()], [domain], permute)
    return ordinals and _format_date_like(match, date.fromordinal(ordinals[0]))


def _format_date_like(match: re.Match, new_date: date) -> str:
    """Render ``new_date`` in the same format as the matched date."""
    replacements = {"year": new_date.year, "month": new_date.month, "day": new_date.day}
    if (month := match["month"]).isalpha():
        # "May" is both a full name and an abbreviation. Hyphenated dates always use abbreviations.
        names = (
            _MONTHS
            if month.title() in _MONTHS and "-" not in match[0]
            else _SHORT_MONTHS
        )
        replacements["month"] = _match_case(month, names[new_date.month - 1])
    if suffix := match.groupdict().get("ending"):
        replacements["day"] = str(new_date.day)
        replacements["ending"] = _match_case(
            suffix, _ORDINAL_SUFFIXES.get(new_date.day, "th")
        )
    return _replace_groups(match, replacements)


def _format(kind: str, replace: Callable, pattern: str, hint: str) -> PiiFormat:
    """Build a format. Arrow lacks backreferences, so the hint uses wildcards in their place."""
    return PiiFormat(
        kind,
        re.compile(pattern, re.ASCII),
        hint.replace(_SAME_SEPARATOR, ".?"),
        replace,
    )


def _number_format(
    kind: str, replace: Callable, pattern: str, end: str = r"(?!\w|\.\d)"
) -> PiiFormat:
    """Build a format that doesn't match inside a longer word or number."""
    return _format(kind, replace, rf"(?<!\w)(?<!\d[.-]){pattern}{end}", hint=pattern)


def _date_format(pattern: str, end: str = r"(?!\w|\.\d)") -> PiiFormat:
    """Build a date format, which may follow a digit and a hyphen, as at the end of a date range.

    Other numeric formats don't allow this. A hyphenated date in that position must follow a
    complete date; otherwise it is treated as part of a longer number.
    """
    after_date = r"(?<=\d{4}-\d\d-\d\d-|\d\d-\d\d-\d{4}-)"
    within_number = r"(?<=\d-)\d+-\d"
    start = rf"\b(?<!\d\.)(?:{after_date}|(?!{within_number}))"
    return _format("date", _pseudonymize_date, f"{start}{pattern}{end}", hint=pattern)


_SAME_SEPARATOR = "(?P=mark)"
_LETTERS = "".join(_LETTER_BLOCKS)
_SECRET_NAME = r"(?i:password|passwd|secret|token|api[_-]?key)[\"']? ?[=:]"
_YEAR = r"(?P<year>\d{4})"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_MONTH_NAME = f"(?P<month>(?i:{'|'.join([*_MONTHS, 'Sept', *_SHORT_MONTHS])}))"
_SHORT_MONTH_NAME = f"(?P<month>(?i:{'|'.join(_SHORT_MONTHS)}))"
_DAY_OR_ORDINAL = f"{_DAY}(?P<ending>(?i:st|nd|rd|th))?"

# When matches overlap, the format listed first takes precedence.
FORMATS = (
    _format(
        "email",
        _pseudonymize_value,
        rf"(?<![\w{_LETTERS}.%+-])(?P<value>[\w{_LETTERS}.%+-]{{1,64}}+@"
        rf"(?:[\d{_LETTERS}-]{{1,63}}+\.){{1,8}})[{_LETTERS}]{{2,24}}(?!\w)",
        hint="@",
    ),
    _format(
        "credential",
        _pseudonymize_value,
        r"\b(?:AKIA|ASIA)(?P<value>[A-Z0-9]{16})\b",
        hint="AKIA|ASIA",
    ),
    _format(
        "credential",
        _pseudonymize_value,
        _SECRET_NAME + r" ?[\"']?(?P<value>(?=[^\s\"']{0,255}\d)[^\s\"']{8,256})",
        hint=_SECRET_NAME,
    ),
    _number_format(
        "iban",
        _pseudonymize_iban,
        r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
    ),
    _number_format(
        "card",
        _pseudonymize_card,
        r"\d{4}(?P<mark>[ -]?)\d{4}(?P=mark)\d{4}(?P=mark)\d{4}",
    ),
    _number_format(
        "card",
        _pseudonymize_card,
        r"[2-6]\d{3}(?:\d{9,15}|(?P<mark>[ -])\d{6}(?P=mark)\d{4,5})",
    ),
    _number_format("ssn", _pseudonymize_ssn, r"(\d{3})-(\d\d)-(\d{4})"),
    _number_format(
        "ipv6",
        _pseudonymize_ipv6,
        r"(?i:(?:[23][\da-f]{3}|fe80)(?:::?[\da-f]{1,4}\b){2,7})",
    ),
    _number_format(
        "ipv4", _pseudonymize_ipv4, r"(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})"
    ),
    _date_format(
        rf"{_YEAR}(?P<mark>[-/]){_MONTH}(?P=mark){_DAY}", end=r"(?:\b|(?=T\d))"
    ),
    _date_format(rf"{_YEAR}\.(?P<month>\d\d)\.(?P<day>\d\d)"),
    _date_format(rf"{_MONTH}/{_DAY}/{_YEAR}"),
    _date_format(rf"{_DAY}(?P<mark>[-./]){_MONTH}(?P=mark){_YEAR}"),
    _date_format(rf"{_MONTH}-{_DAY}-{_YEAR}"),
    _date_format(rf"{_DAY}-{_SHORT_MONTH_NAME}-{_YEAR}"),
    _date_format(rf"{_MONTH_NAME}\.? {_DAY_OR_ORDINAL},? {_YEAR}"),
    _date_format(rf"{_DAY_OR_ORDINAL} (?:(?i:of) )?{_MONTH_NAME}[.,]? {_YEAR}"),
    _number_format(
        "phone",
        _pseudonymize_north_american_phone,
        r"(?:\+?1[ .-]?)?\(?(\d{3})(?:\) ?|[ .-])(\d{3})[ .-](\d{4})",
    ),
    _number_format(
        "phone", _pseudonymize_north_american_phone, r"\+1 ?(\d{3}) ?(\d{3})(\d{4})"
    ),
    _number_format(
        "phone", _pseudonymize_international_phone, r"\+[1-9](?:[ -]?\(?\d\)?){6,13}\d"
    ),
)

# Shared prefilter: every value of every format contains a match for this pattern.
HINT_PATTERN = "[0-9@]|AKIA|ASIA"
