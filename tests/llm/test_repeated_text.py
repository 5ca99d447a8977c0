import random

from farelake.llm.repeated_text import RepeatSettings, remove_repeated_text
from tests.llm.samples import documents, generate_text


def clean_documents(spark, rows, **settings):
    result = remove_repeated_text(
        documents(spark, rows), RepeatSettings(**settings)
    ).collect()
    assert len(result) == len(rows)
    return {row.doc_id: row for row in result}


def test_keeps_only_first_occurrence_of_duplicate_lines(spark):
    rng = random.Random(3)
    pool = [generate_text(seed, 6) for seed in range(300)] + [
        "a line that a third of all repeat"
    ] * 150
    texts = ["\n".join(rng.choices(pool, k=rng.randrange(8))) for _ in range(200)]
    result = clean_documents(spark, list(enumerate(texts)))

    first_doc_by_line = {}
    for doc_id, text in enumerate(texts):
        new_lines = [
            line
            for line in dict.fromkeys(text.splitlines())
            if line not in first_doc_by_line
        ]
        first_doc_by_line |= dict.fromkeys(new_lines, doc_id)
        assert result[doc_id].text == "\n".join(new_lines)
        for span in reversed(result[doc_id].removed):
            removed_text = text[span.start : span.end]
            assert span.words == len(removed_text.split())
            assert (
                span.source_id == first_doc_by_line[removed_text.strip().split("\n")[0]]
            )
            text = text[: span.start] + text[span.end :]
        assert text == result[doc_id].text


def test_matches_normalised_units_and_reports_original_offsets(spark):
    rows = [(1, "Yes.\nthe ﬁve big Straße signs")]
    rows += [(2, "😀 new\r\n THE five\tBIG strasse signs \nok\nYes.")]
    result = clean_documents(spark, rows)
    assert result[1].removed == []
    assert result[2].text == "😀 new\r\n ok\nYes."
    assert [tuple(span) for span in result[2].removed] == [(8, 36, 5, 1)]


def test_removes_entire_long_duplicate_passage_within_a_line(spark):
    passage = generate_text("passage", 50)
    short_passage = generate_text("saying", 20)
    rows = [
        (i, f"{generate_text(i, i)} {passage} {generate_text(-i, 9)}")
        for i in range(1, 30)
    ]
    rows += [
        (i, f"{generate_text(i, 40)} {short_passage} {generate_text(-i, 40)}")
        for i in range(30, 40)
    ]
    result = clean_documents(spark, rows)
    for doc_id, text in rows:
        removed_texts = [
            text[span.start : span.end].strip() for span in result[doc_id].removed
        ]
        assert removed_texts == ([passage] if 1 < doc_id < 30 else [])


def test_passage_removal_matches_brute_force_sliding_window(spark):
    rng = random.Random(5)
    pool = [generate_text(f"passage {i}", rng.randrange(50, 160)) for i in range(25)]
    pool += pool[:1] * 12
    texts = [
        " ".join(
            f"{generate_text((doc_id, part), rng.randrange(1, 40))} {rng.choice(pool)}"
            for part in range(rng.randrange(1, 4))
        )
        for doc_id in range(300)
    ]
    result = clean_documents(spark, list(enumerate(texts)))

    seen_windows = set()
    for doc_id, text in enumerate(texts):
        words, removed_indices = text.split(), set()
        for start in range(len(words) - 49):
            window = tuple(words[start : start + 50])
            if window in seen_windows:
                removed_indices.update(range(start, start + 50))
            seen_windows.add(window)
        assert result[doc_id].text == " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )


def test_passage_matching_ignores_case_and_character_width(spark):
    passage = generate_text("passage", 60)
    full_width = "".join(
        c if c == " " else chr(ord(c) + 0xFEE0) for c in passage.upper()
    )
    result = clean_documents(
        spark, [(1, f"one {passage} two"), (2, f"three {full_width} four")]
    )
    assert result[2].text == "three four"


def test_keeps_coincidentally_matching_words_adjacent_to_duplicate_line(spark):
    boilerplate = generate_text("notice", 70)
    rows = [
        (i, f"{generate_text(i, 9)} end.\n{boilerplate}\nThe {generate_text(-i, 9)}")
        for i in (1, 2)
    ]
    assert (
        clean_documents(spark, rows)[2].text
        == f"{generate_text(2, 9)} end.\nThe {generate_text(-2, 9)}"
    )


def test_deduplicates_by_paragraph(spark):
    line_a, line_b, line_c = (generate_text(seed, 6) for seed in range(3))
    rows = [(1, f"{line_a}\n{line_b}"), (2, f"{line_a}\n{line_c}\n\n{line_a} {line_b}")]
    assert (
        clean_documents(spark, rows, unit="paragraph", passage_words=None)[2].text
        == f"{line_a}\n{line_c}"
    )


def test_handles_edge_case_rows(spark):
    line = generate_text("line", 8)
    long_text = generate_text("long", 200_000)
    rows = [
        (None, line),
        (5, line),
        (5, line),
        (1, None),
        (2, ""),
        (3, " \n "),
        (4, long_text),
    ]
    rows += [(6, "again " * 5_000)]
    texts = {doc_id: row.text for doc_id, row in clean_documents(spark, rows).items()}
    # Only the first run of words is kept.
    assert texts.pop(6).split() == ["again"] * 25
    assert texts == {None: "", 5: line, 1: "", 2: "", 3: " \n ", 4: long_text}
