"""Detect identifiers in a single text: rule-based matches, secrets and unclassified candidates."""

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import regex

RULE_KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"

# Every pattern runs in linear time, even on long runs of digits or letters.
_EMAIL_LOCAL_PART = regex.compile(r"(?r)[A-Za-z0-9._%+-]+")
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_IDENTIFIER_CHAR = re.compile(r"[0-9@_]")
_GROUPED_NUMBER = r"\+?\(?[0-9](?:[ ().-]{0,2}[0-9]){5,24}(?![\w@]|[./-]\w)"
_IDENTIFIER_WORD = r"(?:[^\W\d_]++|[.%+/-])*+[0-9@_][\w@.%+/-]*+"
_CANDIDATE = re.compile(rf"(?<![\w@.%+/-])(?:{_GROUPED_NUMBER}|{_IDENTIFIER_WORD})")
_MIN_CANDIDATE_LENGTH = 6

_SECRET_CUE = re.compile(
    r"(?i)(?:password|passwd|secret|token|api[ _-]?key)\W?\s?[=:]\s?\W?\Z"
)
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16}")

CONTEXT_CHARS = 48
_LEFT_CONTEXT = regex.compile(r"(?r)(?:(\w+\W+))?(\w+\W*)")
_RIGHT_CONTEXT = re.compile(r"\W*\w+")
_ALPHANUMERIC_RUN = re.compile(r"[^\W_]+")


def find_identifiers(text: str) -> list[tuple[str | None, int, int]]:
    """Return ``(kind, start, end)`` spans in code points. Unclassified candidates have kind None.

    Each rule takes its leftmost non-overlapping matches and drops those that fail validation. A
    candidate is any other word or grouped number of six or more characters that contains a digit,
    "@" or "_". A candidate is classified as a secret if it is an AWS access key ID or is assigned
    to a credential keyword such as "password".
    """
    if not _IDENTIFIER_CHAR.search(text):
        return []
    spans: list[tuple[str | None, int, int]] = [
        ("email", *span) for span in _find_emails(text)
    ]
    for kind, pattern, is_valid in _VALIDATED_RULES:
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]

    rule_spans = sorted(span[1:] for span in spans)
    prefix_max_ends = [0, *accumulate((end for _, end in rule_spans), max)]
    for match in _CANDIDATE.finditer(text):
        value = match[0].rstrip(".%+/-")
        start, end = match.start(), match.start() + len(value)
        if (
            len(value) >= _MIN_CANDIDATE_LENGTH
            and prefix_max_ends[bisect_left(rule_spans, (end,))] <= start
        ):
            has_secret_keyword = _SECRET_CUE.search(
                text, max(start - CONTEXT_CHARS, 0), start
            )
            spans.append(
                (
                    (
                        SECRET
                        if has_secret_keyword or _ACCESS_KEY.fullmatch(value)
                        else None
                    ),
                    start,
                    end,
                )
            )
    return spans


def extract_lexical_patterns(text: str, start: int, end: int) -> list[str]:
    """Return a mention's token shape, its preceding one and two words, and its following word."""
    patterns = ["shape:" + _ALPHANUMERIC_RUN.sub(_token_shape, text[start:end])]
    if left_context := _LEFT_CONTEXT.match(text, max(start - CONTEXT_CHARS, 0), start):
        patterns.append("after:" + left_context[2].lower())
        if left_context[1]:
            patterns.append("after:" + left_context[0].lower())
    if right_context := _RIGHT_CONTEXT.match(text, end, end + CONTEXT_CHARS):
        patterns.append("before:" + right_context[0].lower())
    return patterns


def _token_shape(run: re.Match) -> str:
    if run[0].isalpha():
        return "A" if run[0].isupper() else "a"
    return f"{'9' if run[0].isdigit() else 'X' if run[0].isupper() else 'x'}{{{len(run[0])}}}"


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans. Matching backwards from each "@" avoids a search from every letter."""
    prev_end = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        if local_part := _EMAIL_LOCAL_PART.match(text, prev_end, domain.start()):
            yield local_part.start(), domain.end()
            prev_end = domain.end()


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= sum(map(str.isdigit, value)) <= 15


_VALIDATED_RULES = (
    ("ip", _IP, _is_ip),
    ("card", _CARD, _is_card),
    ("phone", _PHONE, _is_phone),
)
