"""Personal data in texts: anchors found in one scan, then local parsers around each anchor.

An Aho-Corasick automaton marks at-signs, plus signs, digits, address schemes
and words that announce credentials.  A parser for each kind grows the anchor
to the full span and validates it, so text without anchors costs one scan.
"""

from __future__ import annotations

import re
from functools import reduce

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import per_text, with_fields

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "address", "account")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A web address that carries a user name, such as ftp://name:word@host/path.
USER_ADDRESS = re.compile(r"[A-Za-z0-9._~%!$&'*+,;=:-]+@[A-Za-z0-9.-]+(?::[0-9]+)?(?:/[^\s\"'<>]*)?")
# An account number after its cue: digits in one run, or in groups where "number", "no." or a colon announces them.
NUMBERED = re.compile(
    r"(?:[\s_-]{0,3}(?:numbers?|num|nr|no)\b\.?\s{0,3}[=:#]?|\s{0,3}[=:#])\s{0,3}[\"']?([0-9](?:[ -]?[0-9]){7,})(?![A-Za-z0-9])|\s{1,3}([0-9]{8,})(?![A-Za-z0-9])",
    re.IGNORECASE,
)
ASSIGNMENT = re.compile(r"[\"']?\s{0,3}[=:]\s{0,3}[\"']?")
ASSIGNED = re.compile(ASSIGNMENT.pattern + r"([A-Za-z0-9_+/.=~-]{8,})")

# Characters of an IBAN by country.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
        26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB LC NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
        31: "MT SC", 33: "RU",
    }.items()
    for country in countries.split()
}
IBANS = {
    country: re.compile(rf"{country}[0-9]{{2}}(?:[ \u00a0-]?[A-Z0-9]){{{length - 4}}}(?![A-Za-z0-9])", re.IGNORECASE | re.ASCII)
    for country, length in IBAN_LENGTHS.items()
}

SCHEMES = ("http://", "https://", "ftp://", "ssh://")
# Words that announce a credential or an account number when a value is assigned to them.
CUES = ("password", "passwd", "token", "secret", "api_key", "apikey", "access_key", "account", "iban")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a payment card number."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def find_iban(text: str, start: int) -> int | None:
    """End of the IBAN that starts here, written in one run or in groups; None without one of right length and check digits."""
    pattern = IBANS.get(text[start : start + 2].upper())
    found = pattern and pattern.match(text, start)
    if not found or (start and text[start - 1].isalnum()):
        return None
    plain = re.sub("[ \u00a0-]", "", found[0])
    return found.end() if int("".join(str(int(char, 36)) for char in plain[4:] + plain[:4])) % 97 == 1 else None


def build_anchors() -> ahocorasick.Automaton:
    anchors = ahocorasick.Automaton()
    for digit in "0123456789":
        anchors.add_word(digit, ("digit", 1))
    anchors.add_word("@", ("at", 1))
    anchors.add_word("+", ("plus", 1))
    for scheme in SCHEMES:
        anchors.add_word(scheme, ("scheme", len(scheme)))
    for cue in CUES:
        for form in {cue, cue.upper(), cue.capitalize()}:
            anchors.add_word(form, ("cue", len(form)))
    anchors.make_automaton()
    return anchors


def find_spans(text: str, anchors: ahocorasick.Automaton) -> dict[str, list[tuple[int, int]]]:
    """Spans of every kind, in code points with an exclusive end, left to right without overlaps.

    A candidate that fails its check (octet range, length, check digit) is
    consumed whole and not tried again from a later start.
    """
    spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    after = dict.fromkeys(KINDS, 0)

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        after[kind] = end
        if valid:
            spans[kind].append((start, end))

    for last, (anchor, length) in anchors.iter(text):
        start = last + 1 - length
        if anchor == "digit":
            if start - 2 >= after["account"] and text[start - 1].isalpha() and (end := find_iban(text, start - 2)):
                take("account", start - 2, end, True)
            if start >= after["card"] and (found := CARD.match(text, start)):
                digits = found[0].replace(" ", "").replace("-", "")
                take("card", start, found.end(), 16 <= len(digits) <= 19 and luhn(digits))
            if start >= after["ip"]:
                if found := IP.match(text, start):
                    parts = (part.lstrip("0") for part in found[0].split("."))
                    take("ip", start, found.end(), all(len(p) <= 3 and int(p or 0) <= 255 for p in parts))
                else:
                    after["ip"] = DIGITS.match(text, start).end()
        elif anchor == "plus":
            if found := PHONE.match(text, start):
                take("phone", start, found.end(), 8 <= sum(map(str.isdigit, found[0])) <= 15)
        elif anchor == "at":
            left = start
            while left > after["email"] and text[left - 1] in LOCAL_PART:
                left -= 1
            if left < start and (found := DOMAIN.match(text, start + 1)):
                take("email", left, found.end(), True)
        elif anchor == "scheme":
            if start >= after["address"] and (found := USER_ADDRESS.match(text, last + 1)):
                take("address", start, found.end(), True)
        elif start >= after["account"]:
            found = ASSIGNED.match(text, last + 1)
            value = ASSIGNMENT.match(text, last + 1)
            if value and (end := find_iban(text, value.end())):
                take("account", value.end(), end, True)
            elif (
                text[start : last + 1].lower() == "account"
                and (number := NUMBERED.match(text, last + 1))
                and not (found and found.end() > number.end())
            ):
                take("account", *number.span(number.lastindex), True)
            elif found:
                take("account", found.start(1), found.end(1), any(map(str.isdigit, found[1])))
    return spans


def joined(spans: dict[str, list[tuple[int, int]]], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` of every span, by kind and then by start, separated by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind in kinds for start, end in spans[kind])


def redact(text: str, spans: dict[str, list[tuple[int, int]]]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    found = sorted((start, end, kind) for kind in KINDS for start, end in spans[kind])

    def merge(done: list, span: tuple) -> list:
        if done and span[0] < done[-1][1]:
            done[-1] = (done[-1][0], max(done[-1][1], span[1]), done[-1][2])
        else:
            done.append(span)
        return done

    parts, after = [], 0
    for start, end, kind in reduce(merge, found, []):
        parts += [text[after:start], f"[{kind.upper()}]"]
        after = end
    return "".join([*parts, text[after:]])


def scan() -> Column:
    """Column function giving the number of spans of each base kind, the base spans and all spans."""

    def build():
        anchors = build_anchors()

        def one(text: str) -> tuple:
            spans = find_spans(text, anchors)
            return *(len(spans[kind]) for kind in BASE_KINDS), joined(spans, BASE_KINDS), joined(spans, KINDS)

        return one

    counts = ", ".join(f"n_{kind} long" for kind in BASE_KINDS)
    return per_text(build, f"{counts}, base_spans string, spans string")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: counts and spans; a NULL or empty text has none."""
    return with_fields(docs, scan()(F.col("text")), "doc_id")


def redact_documents(docs: DataFrame) -> DataFrame:
    """All documents and columns, with personal data in ``text`` replaced; ``n_chars`` follows the new text.

    A NULL text stays NULL.
    """

    def build():
        anchors = build_anchors()
        return lambda text: (redact(text, find_spans(text, anchors)),)

    clean = per_text(build, "text string")(F.col("text"))["text"]
    redacted = docs.withColumn("text", F.when(F.col("text").isNotNull(), clean))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
