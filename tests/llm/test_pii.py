"""All addresses, numbers and handles in this file are synthetic test data."""

import random
import re

import pytest

from farelake.llm.pii import find_personal_data, redact
from tests.llm.samples import documents, generate_text, table


def is_card_number(digits):
    doubled = [sum(divmod(int(digit) * 2, 10)) for digit in digits[-2::-2]]
    return (
        14 <= len(digits) <= 19
        and (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
    )


REFERENCE_PII_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", lambda value, digits: is_card_number(digits)),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value, digits: 10 <= len(digits) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (kind, match.start(), match.end())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def test_format_based_spans_match_reference_regexes(spark):
    parts = [
        "a@b.c",
        "@",
        ".",
        "-",
        " ",
        "+",
        "1",
        "0",
        "255",
        "256",
        "007",
        "1.2.3.4",
        "(",
        ")",
    ]
    parts += [
        "4111 1111 1111 1111",
        "00000000000000",
        "+1 555 010 9999",
        "x_",
        *"é😀\n%",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(1_500)]
    texts += [
        None,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        "4111 1111 1111 1112",
    ]
    span_rows = find_personal_data(documents(spark, enumerate(texts))).spans.collect()
    format_spans = {
        row.doc_id: [
            (span.kind, span.start, span.end) for span in row.spans if span.by_form
        ]
        for row in span_rows
    }
    assert format_spans == {
        doc_id: find_reference_spans(text) for doc_id, text in enumerate(texts)
    }


def test_handles_long_texts_null_ids_and_duplicate_rows(spark):
    rows = [(1, "7" * 300_000), (2, "a" * 300_000 + "@"), (3, "k@m" + ".x" * 100_000)]
    rows += [
        (4, "😀 k@m.org " * 20_000),
        (None, "10.0.0.1"),
        (None, "10.0.0.1"),
        (None, ""),
    ]
    span_counts_df = find_personal_data(documents(spark, rows)).spans.selectExpr(
        "doc_id", "size(spans)"
    )
    expected = [(1, 0), (2, 0), (3, 1), (4, 20_000), (None, 1), (None, 1), (None, 0)]
    assert sorted(map(tuple, span_counts_df.collect()), key=str) == sorted(
        expected, key=str
    )


@pytest.fixture(scope="module")
def cued_texts():
    sentences = [f"ring me on +1 555 010 {i:04d}" for i in range(60)]
    sentences += [f"ring me on 555-02{i:02d}" for i in range(12)]
    sentences += [f"my landline is 555 02{i:02d}" for i in range(12)]
    sentences += ["my landline is 555-0399", "note 555-0201"]
    # A common word is not a context cue, even if the few identifiers after it are mostly emails.
    sentences += [f"the user{i}@example.org " + "the end " * 40 for i in range(20)]
    sentences += ["the order-77812"]
    # Repeated occurrences of a seed count only once towards a pattern's support.
    sentences += ["server at 10.1.1.1"] * 30 + ["server at rack-0042"]
    return [
        f"{generate_text(i, 3)} {sentence}, {generate_text(-i, 3)}"
        for i, sentence in enumerate(sentences, 1)
    ]


def test_bootstraps_new_identifiers_and_patterns_from_seeds(spark, cued_texts):
    result = find_personal_data(documents(spark, enumerate(cued_texts)))
    context_matches = [
        (span.kind, cued_texts[row.doc_id][span.start : span.end])
        for row in result.spans.collect()
        for span in row.spans
        if not span.by_form
    ]
    local_numbers = [
        f"555{separator}02{i:02d}" for i in range(12) for separator in "- "
    ]
    assert sorted(context_matches) == sorted(
        ("phone", value) for value in [*local_numbers, "555-0399", "555-0201"]
    )
    assert {row.phrase for row in result.patterns.collect()} == {
        "on",
        "me on",
        "is",
        "landline is",
    }


def test_redacts_builtin_and_custom_seeded_pii_types(spark):
    texts = [f"{generate_text(i, 2)} passport no: ZX{i:06d}." for i in range(10)]
    texts += ["mail 10.0.0.1@example.org or 10.0.0.2", "clean", None]
    seed_rows = [("passport", f"zx{i:06d}") for i in range(9)]
    seeds_df = table(spark, seed_rows, "kind string, value string")
    corpus_df = documents(spark, enumerate(texts))
    redacted_df = redact(corpus_df, find_personal_data(corpus_df, seeds_df))
    assert redacted_df.columns == corpus_df.columns
    assert [row.text for row in sorted(redacted_df.collect())[9:]] == [
        f"{generate_text(9, 2)} passport no: <PASSPORT>.",
        "mail <EMAIL><IP> or <IP>",
        "clean",
        None,
    ]
