"""Regex recognizers for certain and candidate PII spans, and features to classify the candidates.

A span is a struct of ``kind``, ``start`` and ``end`` offsets in code points, its ``value``, and the
context ``before`` and ``after`` it. All patterns run in linear time and constant stack space.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from spanbook.llm.expressions import bind, extract_matches, prefix_scan, total

_CONTEXT_BEFORE, _CONTEXT_AFTER = 32, 12

# PII kinds in report order, each with the context keywords that typically precede it.
CUES = {
    "email": ["email", "e-mail", "mail", "contact", "write to", "correo", "courriel"],
    "ip": ["ip", "ipv6", "address", "host", "client", "login from"],
    "card": ["card", "visa", "mastercard", "amex", "tarjeta", "carte", "kreditkarte"],
    "phone": [
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "teléfono",
        "téléphone",
        "telefon",
    ],
    "ssn": ["ssn", "social security", "taxpayer"],
    "iban": ["iban", "account", "transfer", "cuenta", "compte", "konto"],
    "secret": ["token", "secret", "password", "key", "bearer", "credential"],
}
KINDS = list(CUES)
# Keywords that precede a non-PII number or code, and units that follow one.
NON_PII_CUES = (
    """order invoice isbn version build serial part tracking ticket total commit
    checksum sha1 md5 model patent hosted published""".split()
)
UNITS = "usd eur km kg bytes units items people".split()


@dataclass(frozen=True)
class PatternRecognizer:
    """Finds matches of ``pattern`` that pass ``valid``, using the ``hint`` regex as a prefilter."""

    kind: str
    hint: str
    pattern: str
    valid: Callable[[Column], Column] = lambda value: F.lit(True)

    def spans(self, text: Column) -> Column:
        """Return the leftmost, non-overlapping matches in ``text``, excluding invalid ones."""

        # Spark does not expose match offsets, so derive them from the gaps between matches.
        def build_spans(parts: Column) -> Column:
            values, gaps = parts["values"], parts["gaps"]

            def build_span(end: Column, i: Column) -> Column:
                return F.struct(
                    F.lit(self.kind).alias("kind"),
                    (end - F.length(values[i])).alias("start"),
                    end.alias("end"),
                    values[i].alias("value"),
                    F.substring(gaps[i], -_CONTEXT_BEFORE, _CONTEXT_BEFORE).alias(
                        "before"
                    ),
                    F.substring(gaps[i + 1], 1, _CONTEXT_AFTER).alias("after"),
                )

            lengths = F.transform(
                values, lambda value, i: F.length(gaps[i]) + F.length(value)
            )
            return F.transform(prefix_scan(lengths, lambda a, b: a + b), build_span)

        values = extract_matches(text, self.pattern)
        gaps = F.split(text, self.pattern)
        parts = F.struct(values.alias("values"), gaps.alias("gaps"))
        valid_spans = F.filter(
            bind(parts, build_spans), lambda span: self.valid(span["value"])
        )
        return F.when(text.rlike(self.hint), valid_spans).otherwise(F.array())


def passes_luhn(value: Column) -> Column:
    """Check whether the digits of ``value`` end in a valid Luhn check digit."""

    def weight_digit(char: Column, i: Column) -> Column:
        digit = F.ascii(char) - ord("0")
        return F.when((i % 2 == 0) | (digit == 9), digit).otherwise(2 * digit % 9)

    return (
        total(F.transform(F.reverse(extract_matches(value, "[0-9]")), weight_digit))
        % 10
        == 0
    )


def _count_matches(value: Column, pattern: str) -> Column:
    return F.regexp_count(value, F.lit(pattern))


def _is_card(value: Column) -> Column:
    return _count_matches(value, "[0-9]").between(13, 19) & passes_luhn(value)


def _is_phone(value: Column) -> Column:
    return _count_matches(value, "[0-9]").between(9, 15)


def _is_ip(value: Column) -> Column:
    return value.rlike(
        r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\[?\.\]?|$)){4}$"
    )


# Unambiguous formats. A match can only begin at the start of a run of its leading characters, or at
# the end of the previous match; anchoring it there avoids rescanning long runs.
CERTAIN_RECOGNIZERS = [
    PatternRecognizer(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    PatternRecognizer(
        "ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip
    ),
    PatternRecognizer("card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    PatternRecognizer("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
]

_AT_PATTERN = r"(?: ?[\[({](?i:at)[\])}] ?| (?:at|AT) | ?@ ?)"
_DOT_PATTERN = r"(?: ?[\[({](?i:dot|\.)[\])}] ?| (?:dot|DOT) |\.)"

# High-recall patterns. Their matches may overlap, and many are false positives.
CANDIDATE_RECOGNIZERS = [
    PatternRecognizer(
        "email",
        rf"[@tT\])}}](?<=@| at| AT|[tT].) ?[\w-]{{1,63}}+{_DOT_PATTERN}\w",
        rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+(?:{_DOT_PATTERN}\w{{1,64}}+)?{_AT_PATTERN}"
        rf"[\w-]{{1,63}}+(?:{_DOT_PATTERN}[\w-]{{1,63}}+){{1,4}}+"
        # In "write to me at jo.doe@post.example", the address only begins after the "at".
        r"(?![\w.%+-]{0,64}+(?:@| ?[\[({](?i:at)[\])}]))",
    ),
    PatternRecognizer(
        "ip",
        r"[:\[][:.\p{XDigit}]",
        r"(?<![\w:.])(?:(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}|\d{1,3}(?:\[?\.\]?\d{1,3}){3})\b",
    ),
    PatternRecognizer("card", "[0-9]", r"(?<!\w)\d(?:[ .-]?\d){12,18}(?!\w)"),
    PatternRecognizer("phone", "[0-9]", r"(?<![\w+(])[+(]?\d[\d ()./-]{5,22}\d(?!\w)"),
    PatternRecognizer("ssn", "[0-9]", r"(?<![\w-])\d{3}[ -]?\d{2}[ -]?\d{4}(?![\w-])"),
    PatternRecognizer(
        "iban", "[0-9]", r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
    ),
    PatternRecognizer(
        "secret", "[0-9]", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+\d)[\w+/-]{20,}+={0,2}"
    ),
]


def find_spans(text: Column, recognizers: list[PatternRecognizer]) -> Column:
    """Return the spans from all ``recognizers``, ordered by recognizer and then by position."""
    return F.concat(*(recognizer.spans(text) for recognizer in recognizers))


def features(span: Column) -> Column:
    """Return an integer feature array describing a span's format and surrounding context."""
    kind = span["kind"]
    value = span["value"]
    before = F.lower(span["before"])

    def is_preceded_by(cues: list[str]) -> Column:
        return before.rlike(rf"(?<!\p{{L}})(?:{'|'.join(cues)})(?!\p{{L}})")

    group_lengths = F.transform(extract_matches(value, "[A-Za-z0-9]+"), F.length)
    char_patterns = [
        "[0-9]",
        "[a-z]",
        "[A-Z]",
        " ",
        "-",
        r"\.",
        ":",
        "/",
        "_",
        r"[\[({]",
        "@",
    ]
    format_patterns = [
        r"^\+",
        "^0",
        r"^[0-9a-f]+$",
        r"(?<!\d)(?:19|20)\d\d[-./]\d|\d[-./]\d\d?[-./](?:19|20)\d\d(?!\d)",
        r"(?i)\W(?:com|org|net|edu|gov|io|de|fr|es|uk)$",
        r"(?i)\Wdot\W",
        r"^(?:AKIA|ghp_|sk-|xox[bp]-)",
        "::",
    ]
    has_kind_cue = F.lit(False)
    for name, cues in CUES.items():
        has_kind_cue = F.when(kind == name, is_preceded_by(cues)).otherwise(
            has_kind_cue
        )
    feature_cols = [
        *(kind == name for name in KINDS),
        F.length(value),
        *(_count_matches(value, pattern) for pattern in char_patterns),
        F.size(group_lengths),
        F.get(group_lengths, 0),
        F.try_element_at(group_lengths, F.lit(-1)),
        F.array_min(group_lengths),
        F.array_max(group_lengths),
        *(value.rlike(pattern) for pattern in format_patterns),
        _is_card(value),
        _is_ip(value),
        has_kind_cue,
        is_preceded_by(NON_PII_CUES),
        before.rlike(r"""[=:] ?["']?$"""),
        F.lower(span["after"]).rlike(rf"^ ?(?:{'|'.join(UNITS)})\b"),
    ]
    return F.array(
        *(F.coalesce(feature.cast("int"), F.lit(0)) for feature in feature_cols)
    )
