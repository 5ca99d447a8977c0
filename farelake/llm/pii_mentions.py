"""Column expressions that extract identifiers from text, with their offsets and context words.

Four kinds are detected by format alone. Any other identifier-like string is a *candidate*, which
can only be classified as PII from context. All regexes are possessive and match only at the start
of a run of their characters, giving linear time and constant stack depth on any input.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
    zip_with,
)

WORD_PATTERN = r"\p{L}++"

_CONTEXT_CHARS = 60
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"
_IPV4_OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9][0-9]?)?"


@dataclass(frozen=True)
class _Recognizer:
    """A regex ``pattern`` with a cheap prefilter (``hint``) and a match validator (``accepts``)."""

    kind: str | None
    pattern: str
    hint: str
    accepts: Callable[[Column], Column] = lambda _: lit(True)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    reversed_digits = split(reverse(_extract_digits(value)), "")
    # Map every second digit to the digit sum of its doubled value.
    terms = transform(
        reversed_digits,
        lambda digit, i: when(i % 2 == 0, digit)
        .otherwise(translate(digit, "0123456789", "0246813579"))
        .cast("int"),
    )
    return aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0


_CANDIDATE_PATTERNS = (
    # An email address with a single-label host, or obfuscated: "kim [at] mail [dot] org".
    rf"{_EMAIL_LOCAL_CHAR}++(?:@| ?[\[(]at[\])] ?){_DOMAIN_LABEL}(?:(?:\.| ?[\[(]dot[\])] ?){_DOMAIN_LABEL})*+",
    # Hexadecimal groups, as in IPv6 and MAC addresses.
    r"\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){3,}+",
    # Seven or more digits, with optional separators.
    r"\+?\(?[0-9](?:[ ().-]{0,2}+[0-9]){6,}+[A-Za-z0-9]*+",
    # A username or code of six or more characters that contains a digit.
    r"(?=[A-Za-z_.-]{0,40}+[0-9])(?=[\w.-]{5}\w)\w++(?:[.-]\w++)*+",
)

_RECOGNIZERS = (
    _Recognizer(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
        "@",
    ),
    _Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        r"\.[0-9]",
        lambda value: value.rlike(rf"\A{_IPV4_OCTET}(?:\.{_IPV4_OCTET}){{3}}\z"),
    ),
    # A complete run of 14 to 19 digits, optionally separated by single spaces or hyphens.
    _Recognizer(
        "card",
        r"[0-9](?<![0-9]{2})(?<![0-9][ -][0-9])(?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
        "[0-9]",
        _passes_luhn,
    ),
    _Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda value: length(_extract_digits(value)).between(10, 15),
    ),
    _Recognizer(
        None,
        rf"(?<![\p{{L}}\p{{N}}._%+-])(?:{'|'.join(_CANDIDATE_PATTERNS)})",
        r"[0-9@\[(]",
    ),
)

KINDS = tuple(recognizer.kind for recognizer in _RECOGNIZERS if recognizer.kind)


def extract_mentions(text: Column) -> Column:
    """Extract all mentions, sorted by ``start`` and then by their ``order`` in :data:`KINDS`.

    Each has ``start`` and ``end`` in code points, ``kind`` (null for a candidate), ``instance``
    (see :func:`normalize_identifier`), and ``patterns``: the preceding unigram, the preceding
    bigram and the following bigram. Matches of the same kind never overlap, and candidates never
    overlap another mention.
    """
    matches = concat(
        *(
            _matches(text, recognizer, order)
            for order, recognizer in enumerate(_RECOGNIZERS)
        )
    )
    return transform(
        _bind(sort_array(matches), _drop_covered_candidates), _with_patterns
    )


def normalize_identifier(value: Column) -> Column:
    """Lowercase an identifier and strip spaces, parentheses and hyphens to get its corpus-wide key."""
    return translate(lower(value), " ()-", "")


def extract_words(text: Column) -> Column:
    """Extract runs of letters as lowercase words."""
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def _matches(text: Column, recognizer: _Recognizer, order: int) -> Column:
    """Return a recognizer's valid matches, with offsets from a prefix sum of match and gap lengths."""

    def build_matches(values: Column, gaps: Column) -> Column:
        lengths = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            _prefix_scan(lengths, lambda acc, x: acc + x),
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                lit(order).alias("order"),
                end.alias("end"),
                lit(recognizer.kind).cast("string").alias("kind"),
                values[i].alias("value"),
                substring(gaps[i], -_CONTEXT_CHARS, _CONTEXT_CHARS).alias("before"),
                substring(gaps[i + 1], 1, _CONTEXT_CHARS).alias("after"),
            ),
        )

    def get_valid_matches(values: Column) -> Column:
        matches = _bind(
            split(text, recognizer.pattern), lambda gaps: build_matches(values, gaps)
        )
        valid_matches = F.filter(
            matches, lambda match: recognizer.accepts(match["value"])
        )
        return when(size(values) > 0, valid_matches).otherwise(F.array())

    values = when(
        text.rlike(recognizer.hint),
        regexp_extract_all(text, lit(recognizer.pattern), 0),
    )
    return _bind(values, get_valid_matches)


def _drop_covered_candidates(mentions: Column) -> Column:
    def get_labeled_offsets(field: str) -> Column:
        return transform(
            mentions, lambda mention: when(mention["kind"].isNotNull(), mention[field])
        )

    previous_ends = _prefix_scan(get_labeled_offsets("end"), greatest)
    next_starts = reverse(_prefix_scan(reverse(get_labeled_offsets("start")), least))
    free_ranges = zip_with(
        previous_ends, next_starts, lambda start, end: F.array(start, end)
    )

    def null_if_overlapping(mention: Column, free_range: Column) -> Column:
        overlaps = mention["kind"].isNull() & (
            (mention["start"] < free_range[0]) | (mention["end"] > free_range[1])
        )
        return when(~overlaps.eqNullSafe(True), mention)

    return F.filter(
        zip_with(mentions, free_ranges, null_if_overlapping),
        lambda mention: mention.isNotNull(),
    )


def _with_patterns(mention: Column) -> Column:
    def build_pattern(side: str, words: Column, num_words: int) -> Column:
        phrase = array_join(
            F.slice(words, -num_words if side == "before" else 1, num_words), " "
        )
        pattern_struct = struct(lit(side).alias("side"), phrase.alias("phrase"))
        return when(size(words) >= num_words, F.array(pattern_struct)).otherwise(
            F.array()
        )

    words_before = extract_words(mention["before"])
    words_after = extract_words(mention["after"])
    patterns = concat(
        _bind(
            words_before,
            lambda words: concat(*(build_pattern("before", words, n) for n in (1, 2))),
        ),
        _bind(words_after, lambda words: build_pattern("after", words, 2)),
    )
    return struct(
        *(mention[name].alias(name) for name in ("start", "order", "end", "kind")),
        normalize_identifier(mention["value"]).alias("instance"),
        patterns.alias("patterns"),
    )


def _prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. Doubling the stride takes O(n log n) instead of O(n^2)."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, merge(x, acc[i - stride])).otherwise(x),
        )

    def scan(array: Column) -> Column:
        exponents = sequence(lit(0), length(F.bin(size(array))) - 1)
        return aggregate(exponents, array, scan_step)

    return _bind(values, scan)


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for each element when it is referenced inside a lambda.
    """
    return transform(F.array(value), lambda x: func(x))[0]
