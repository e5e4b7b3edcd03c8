"""PII detection: regexes find candidate spans, checksums validate them, and context words adjust their score.

Detection is a single column expression, so it runs in the scan stage with no shuffle and no Python UDF.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    exists,
    forall,
    get,
    greatest,
    least,
    left,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from gramloom.llm.expressions import bind, null_to_empty, replace_spans, prefix_sums
from gramloom.llm.keyed import select_and_spread

# Context window size in characters. The window is also truncated at the adjacent candidate of the same kind.
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
SUPPORT_BONUS, DOUBT_PENALTY = 0.3, 0.15

# Context words suggesting that a number or address is not PII.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "release",
    "build",
    "isbn",
    "invoice",
    "order",
    "serial",
    "sample",
    "dummy",
    "placeholder",
)

# Country codes in the IBAN registry (ISO 13616), keyed by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _iban_pattern() -> str:
    """Build the IBAN regex. Known countries match a fixed length, so a trailing "BIC" cannot break the checksum."""
    country_patterns = [
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES.items()
    ]
    fallback = "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9])(?:{'|'.join([*country_patterns, fallback])})(?![A-Za-z0-9])"


def _extract_digits(candidate: Column) -> Column:
    return regexp_replace(candidate, "[^0-9]+", "")


def passes_luhn(candidate: Column) -> Column:
    """Check that ``candidate`` has 14 to 19 digits and a valid Luhn check digit."""

    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    def is_valid(digits: Column) -> Column:
        total = aggregate(
            transform(split(reverse(digits), ""), weight_digit),
            lit(0),
            lambda acc, x: acc + x,
        )
        return when(F.length(digits).between(14, 19), total % 10 == 0).otherwise(False)

    return bind(_extract_digits(candidate), is_valid)


def passes_mod_97(candidate: Column) -> Column:
    """Check that ``candidate`` (uppercase letters, digits and spaces) has a valid IBAN length and mod-97 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    def is_valid(account: Column) -> Column:
        rotated = concat(substr(account, lit(5)), left(account, lit(4)))
        return F.length(account).between(15, 34) & (
            aggregate(split(rotated, ""), lit(0), update_remainder) == 1
        )

    return bind(replace(candidate, lit(" ")), is_valid)


def _has_valid_octets(candidate: Column) -> Column:
    return forall(
        split(candidate, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _has_valid_phone_length(candidate: Column) -> Column:
    return F.length(_extract_digits(candidate)).between(10, 15)


def _is_valid_ssn(candidate: Column) -> Column:
    return ~candidate.rlike("^(000|666|9)|-00-|-0000")


def _has_letters_and_digits(candidate: Column) -> Column:
    return candidate.rlike("[0-9]") & candidate.rlike("[A-Za-z]")


def _accept_any(candidate: Column) -> Column:
    return candidate.isNotNull()


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    ``pattern`` finds leftmost, non-overlapping, non-empty matches. Those that fail the ``confirm`` validator are
    dropped without a retry. A valid span starts at the base ``score``, which is boosted if a ``context`` word is
    nearby. ``requires`` is a cheap prefilter regex: texts that do not match it cannot contain a match and are skipped.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: tuple[str, ...]
    requires: str = "[0-9]"


# The patterns use possessive quantifiers and only match from the start of a character run. This does not change the
# matches, but keeps matching linear and avoids stack overflows on runs of millions of letters or digits.
_PHONE_CONTEXT_WORDS = (
    "phone",
    "telephone",
    "tel",
    "mobile",
    "cell",
    "fax",
    "call",
    "telefon",
    "téléphone",
    "teléfono",
)
EMAIL = Recognizer(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    _accept_any,
    0.8,
    ("email", "mail", "contact", "courriel", "correo"),
    requires="@",
)
IP_ADDRESS = Recognizer(
    "ip",
    r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    _has_valid_octets,
    0.7,
    ("ip", "address", "host", "client", "login"),
)
PAYMENT_CARD = Recognizer(
    "card",
    r"[0-9](?:[ -]?[0-9])++",
    passes_luhn,
    0.7,
    (
        "card",
        "credit",
        "debit",
        "visa",
        "mastercard",
        "amex",
        "kreditkarte",
        "carte",
        "tarjeta",
    ),
)
PHONE = Recognizer(
    "phone",
    r"\+[0-9][ ().0-9-]+[0-9]",
    _has_valid_phone_length,
    0.7,
    _PHONE_CONTEXT_WORDS,
)
IBAN = Recognizer(
    "iban",
    _iban_pattern(),
    passes_mod_97,
    0.8,
    ("iban", "account", "bank", "konto", "compte", "cuenta"),
)
SOCIAL_SECURITY_NUMBER = Recognizer(
    "ssn",
    r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    _is_valid_ssn,
    0.4,
    ("ssn", "social security"),
)
LOCAL_PHONE = Recognizer(
    "local_phone",
    r"(?<![0-9A-Za-z+(])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    _has_valid_phone_length,
    0.3,
    _PHONE_CONTEXT_WORDS,
)
SECRET = Recognizer(
    "secret",
    r"(?<![A-Za-z0-9_@.-])[A-Za-z0-9_-]{20,}+(?![.%+]?[A-Za-z0-9]*+@)",
    _has_letters_and_digits,
    0.3,
    ("token", "secret", "key", "apikey", "password", "passwd", "bearer"),
)

# Reported regardless of context: their scores exceed the default threshold even with the negative context penalty.
CORE_RECOGNIZERS = (EMAIL, IP_ADDRESS, PAYMENT_CARD, PHONE)
RECOGNIZERS = (*CORE_RECOGNIZERS, IBAN, SOCIAL_SECURITY_NUMBER, LOCAL_PHONE, SECRET)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Detect PII and return one row per input row: ``doc_id`` and ``spans``, an array of (kind, start, end, score).

    Offsets are zero-based, end-exclusive and in code points. Spans are sorted by start, then by ``recognizers`` order;
    spans of different kinds may overlap. Null and empty texts have no spans. Rows are processed independently, so null
    ids and duplicate rows are preserved. Other columns are dropped.
    """
    texts = select_and_spread(docs, "doc_id", "text")
    return texts.select(
        "doc_id", pii_spans(col("text"), recognizers, min_score).alias("spans")
    )


def mask_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the output of :func:`find_pii` plus ``text``, with each span replaced by a placeholder like ``<EMAIL>``.

    Overlapping spans share the first span's placeholder. Offsets still refer to the original text. Texts without spans,
    including null and empty ones, are returned unchanged.
    """
    text = col("text")
    detected = select_and_spread(docs, "doc_id", "text").withColumn(
        "spans", pii_spans(text, recognizers, min_score)
    )
    masked = replace_spans(
        text, col("spans"), lambda span: concat(lit("<"), upper(span["kind"]), lit(">"))
    )
    return detected.select("doc_id", "spans", masked.alias("text"))


def pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """Build the ``spans`` expression of :func:`find_pii` for any text column."""

    def find_spans(value: Column) -> Column:
        span_arrays = []
        for prefilter in dict.fromkeys(
            recognizer.requires for recognizer in recognizers
        ):
            spans = [
                _recognizer_spans(value, r, order)
                for order, r in enumerate(recognizers)
                if r.requires == prefilter
            ]
            span_arrays.append(
                when(value.rlike(prefilter), concat(*spans)).otherwise(array())
            )
        return sort_array(
            F.filter(concat(*span_arrays), lambda span: span["score"] >= min_score)
        )

    fields = ("kind", "start", "end", "score")
    return transform(
        bind(null_to_empty(text), find_spans),
        lambda span: struct(*(span[f].alias(f) for f in fields)),
    )


def _recognizer_spans(text: Column, recognizer: Recognizer, order: int) -> Column:
    """Return one recognizer's scored candidate spans, with null for each candidate that fails validation.

    Splitting on the pattern yields the gaps between matches. Offsets come from the gap lengths and context from the
    gap edges, which avoids rescanning the text from the start for each match.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            match = get(matches, index)
            span = struct(
                (end - F.length(match)).alias("start"),
                lit(order).alias("order"),
                end.alias("end"),
                lit(recognizer.kind).alias("kind"),
                _context_score(
                    recognizer, get(gaps, index), get(gaps, index + 1)
                ).alias("score"),
            )
            return when(recognizer.confirm(match), span)

        offset_deltas = transform(
            matches, lambda match, index: F.length(get(gaps, index)) + F.length(match)
        )
        return transform(prefix_sums(offset_deltas), build_span)

    def locate_matches(matches: Column) -> Column:
        spans = bind(
            split(text, recognizer.pattern, -1), lambda gaps: build_spans(matches, gaps)
        )
        return when(exists(matches, recognizer.confirm), spans).otherwise(array())

    return bind(regexp_extract_all(text, lit(recognizer.pattern), 0), locate_matches)


def _context_score(recognizer: Recognizer, before: Column, after: Column) -> Column:
    def adjust_score(context_text: Column) -> Column:
        bonus = when(
            _contains_any_word(context_text, recognizer.context), SUPPORT_BONUS
        ).otherwise(0.0)
        penalty = when(
            _contains_any_word(context_text, NEGATIVE_CONTEXT_WORDS), DOUBT_PENALTY
        ).otherwise(0.0)
        return F.round(
            greatest(least(recognizer.score + bonus - penalty, lit(1.0)), lit(0.0)), 6
        )

    context = concat_ws(
        " ", right(before, lit(CONTEXT_BEFORE)), left(after, lit(CONTEXT_AFTER))
    )
    return bind(lower(context), adjust_score)


def _contains_any_word(text: Column, words: Sequence[str]) -> Column:
    alternatives = "|".join(rf"\Q{word.lower()}\E" for word in words)
    return (
        text.rlike(rf"(?<!\p{{L}})(?:{alternatives})(?!\p{{L}})")
        if words
        else lit(False)
    )
