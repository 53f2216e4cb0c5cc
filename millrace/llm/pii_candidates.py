"""Built-in Spark expressions that find definite and candidate PII spans in a text.

Offsets are zero-based code point positions with exclusive ends. The patterns match only from the start of a run of
their characters and avoid backtracking, so they take linear time and constant stack space on any input.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import add, attrgetter

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.columns import evaluate_once

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "birth_date", "secret")

CONTEXT_CHARS = 32


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex for one kind of PII candidate. ``pattern`` runs only on texts that match the cheaper ``hint`` prefilter."""

    kind: str
    hint: str
    pattern: str


_DIGIT = "[0-9]"

BASE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator("ip", _DIGIT, r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    CandidateGenerator("card", _DIGIT, r"[0-9](?:[ -]?[0-9])++"),
    CandidateGenerator("phone", _DIGIT, r"\+[0-9][ ().0-9-]+[0-9]"),
)

HIGH_RECALL_GENERATORS = (
    CandidateGenerator(
        "email",
        r"@|at[\])]| dot ",
        r"(?<![\w.+-])[\w.+-]++(?: ?(?:@|\[at\]|\(at\)) ?| at )[\w-]++(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]++)++",
    ),
    CandidateGenerator("secret", "[=:]", r"""(?<=[=:] ?["']?)[^\s"']{6,}+"""),
    CandidateGenerator(
        "ip", "[=:]", r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+"
    ),
    CandidateGenerator(
        "secret", _DIGIT, r"(?<![\w/+-])(?=[A-Za-z_/+-]*+[0-9])[\w/+-]{16,}+"
    ),
    CandidateGenerator(
        "card", _DIGIT, r"(?<![0-9])[0-9]{4}(?:[ .-]?[0-9]){9,12}(?![0-9])"
    ),
    CandidateGenerator(
        "phone", _DIGIT, r"(?<![0-9])[+(]{0,2}[0-9](?:[ ().-]{0,2}[0-9]){6,14}(?![0-9])"
    ),
    CandidateGenerator(
        "national_id", _DIGIT, r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "iban",
        _DIGIT,
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[0-9]{1,3})?+",
    ),
    CandidateGenerator(
        "birth_date",
        _DIGIT,
        r"(?<![0-9])[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{2,4}(?![0-9])",
    ),
)

# Keywords that precede each kind of PII, keywords that precede non-PII numbers and codes, and units that follow amounts.
CONTEXT_KEYWORDS = {
    "email": "mail|write|contact|reach",
    "ip": "ip|ipv6|host|client|address",
    "card": "card|visa|mastercard|amex|carte|karte|tarjeta",
    "phone": "phone|telephone|tel|call|mobile|cell|fax|téléphone|telefon|teléfono",
    "national_id": "ssn|social security|tax id|national id",
    "iban": "iban|account|konto|compte|cuenta",
    "birth_date": "born|birth|birthday|dob|geboren|naissance|nacimiento",
    "secret": "password|passwd|pwd|secret|token|key|apikey|bearer|passwort|contraseña",
}
NON_PII_KEYWORDS = "order|invoice|isbn|version|commit|sha|md5|checksum|serial|sku|part|ticket|total|price|page|pages|ref"
UNITS = "%|€|usd|eur|km|kg|bytes|people|units"


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array of non-negative integers with ``combine``, in O(log n) passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    def run_scan(initial: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(initial) + 1).cast("int")),
            initial,
            scan_step,
        )

    return evaluate_once(values, run_scan)


def generate_candidates(
    text: Column, generators: Sequence[CandidateGenerator]
) -> Column:
    """Return all matches as structs of ``kind``, ``start``, ``end``, ``value`` and the context ``before`` and ``after``."""
    matches = [
        F.when(
            text.rlike(hint),
            F.concat(*[_find_matches(text, generator) for generator in group]),
        ).otherwise(F.array())
        for hint, group in groupby(generators, attrgetter("hint"))
    ]
    return F.concat(*matches)


def _find_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Return one generator's matches with their offsets and context.

    Matches alternate with the gaps between them, so the cumulative sum of their lengths gives the offsets.
    """

    def build_spans(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]
        ends = prefix_scan(
            F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value)),
            add,
        )
        return F.transform(
            ends,
            lambda end, i: F.struct(
                F.lit(generator.kind).alias("kind"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                F.substring(gaps[i + 1], 1, CONTEXT_CHARS).alias("after"),
            ),
        )

    values = F.regexp_extract_all(text, F.lit(generator.pattern), 0)
    gaps = F.split(text, generator.pattern)
    return evaluate_once(
        F.struct(values.alias("values"), gaps.alias("gaps")), build_spans
    )


def find_base_matches(text: Column) -> Column:
    """Return the definite PII matches: each kind's leftmost non-overlapping matches, minus those failing validation."""

    def is_valid(match: Column) -> Column:
        kind, value = match["kind"], match["value"]
        n_digits = _count_chars(value, "0-9")
        is_ipv4 = F.forall(
            F.split(value, r"\."),
            lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
        )
        return (
            F.when(kind == "ip", is_ipv4)
            .when(kind == "card", n_digits.between(14, 19) & _passes_luhn(value))
            .when(kind == "phone", n_digits.between(10, 15))
            .otherwise(True)
        )

    return F.filter(generate_candidates(text, BASE_GENERATORS), is_valid)


def _count_chars(value: Column, char_class: str) -> Column:
    return F.length(F.regexp_replace(value, f"[^{char_class}]+", ""))


def _passes_luhn(value: Column) -> Column:
    def checksum_term(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 1, F.translate(digit, "123456789", "246813579"))
            .otherwise(digit)
            .cast("int")
        )

    digits = F.regexp_extract_all(F.reverse(value), F.lit(_DIGIT), 0)
    return (
        F.aggregate(
            F.transform(digits, checksum_term), F.lit(0), lambda acc, term: acc + term
        )
        % 10
        == 0
    )


def extract_features(candidate: Column) -> Column:
    """Return a numeric feature array describing a candidate span's kind, format and context."""
    kind = candidate["kind"]
    value = candidate["value"]
    before = F.lower(candidate["before"])
    after = candidate["after"]

    def build_context_pattern(keywords: str) -> str:
        return (
            rf"(?<!\p{{L}})({keywords})(?!\p{{L}})\P{{L}}*(\p{{L}}+\P{{L}}+){{0,2}}\z"
        )

    context_pattern = F.create_map(
        *[
            F.lit(item)
            for name, keywords in CONTEXT_KEYWORDS.items()
            for item in (name, build_context_pattern(keywords))
        ]
    )[kind]
    format_features = [
        F.length(value),
        *[
            _count_chars(value, char_class)
            for char_class in (
                "0-9",
                "A-Z",
                "a-z",
                "g-zG-Z",
                " ",
                ".",
                r"\-",
                ":/",
                r"(\[",
            )
        ],
        F.length(F.regexp_extract(value, "[0-9]+", 0)),
        F.length(F.regexp_extract(F.reverse(value), "^[0-9]+", 0)),
        value.rlike(r"^[+(0]"),
        (kind == "card") & _passes_luhn(value),
        value.rlike(r"\W(com|org|net|edu|gov|io|de|fr|es|uk)$"),
    ]
    context_features = [
        F.regexp_like(before, context_pattern),
        before.rlike(build_context_pattern(NON_PII_KEYWORDS)),
        before.rlike(r"([\w/$€#]|\w[.,-])\z"),
        after.rlike(r"^(\w|[.,:-][0-9])"),
        F.lower(after).rlike(rf"^ ?({UNITS})(?!\p{{L}})"),
    ]
    kind_features = [kind == name for name in KINDS]
    return F.array(
        *[
            feature.cast("double")
            for feature in (*kind_features, *format_features, *context_features)
        ]
    )
