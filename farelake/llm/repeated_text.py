"""Corpus-wide deduplication of lines and paragraphs.

Texts are split into units, which are normalised and hashed. The digests are grouped across the
corpus, the lowest-ranked occurrence is kept, and the others are removed from their documents. Only
digests and offsets are grouped, never the texts themselves.

A long passage pasted into the middle of a line does not match a whole unit. To detect it, word runs
of half the passage length are hashed as well. Runs start at content-defined positions (minimizers:
Schleimer, Wilkerson and Aiken, 2003), so two copies of a passage share a run regardless of offset.
The outermost matching runs are then extended to the passage boundaries by comparing their
surrounding words with those of the retained occurrence.
"""

from __future__ import annotations

import operator
import unicodedata
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import takewhile
from typing import Any, Literal

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    get,
    inline,
    sort_array,
    struct,
    when,
)

from farelake.llm.arrays import sizes_to_offsets, mix64, slice_batches
from farelake.llm.corpus import KEY_TYPE, select_keyed_texts, small_arrow_batches
from farelake.operators.keyed import join_skewed_lookup, with_min_per_key
from farelake.sources.scratch import (
    materialize,
    new_scratch_path,
    short_lived_tables,
    materialize_to_path,
)

_UNIT_SCHEMA = f"document {KEY_TYPE}, digest binary, first_word int, end_word int"
_CONTEXT_SCHEMA = (
    f"document {KEY_TYPE}, first_word int, end_word int, before string, after string"
)
_SPAN_FIELDS = ("start", "end", "words", "source_id")
_SPANS_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in _SPAN_FIELDS]))
_CLEANED_SCHEMA = (
    "doc_id long, text string, "
    "removed array<struct<start: long, end: long, words: long, source_id: long>>"
)
# With a trillion distinct units, the probability of any collision is below one in 100,000.
_DIGEST_BYTES = 12
_SEPARATOR_NEWLINES = {"line": 1, "paragraph": 2}
# Lookup table of the code points ``str.split`` splits on; the ideographic space is the highest.
_IS_SPACE = np.array([chr(code).isspace() for code in range(0x3002)])

Span = dict[str, Any]


@dataclass(frozen=True)
class RepeatSettings:
    """Granularity and length thresholds for removing repeated text.

    Consecutive repeated units are kept if they total fewer than ``min_words`` words, since short
    lines recur by chance. A repeated passage of at least ``passage_words`` words is removed even if
    it is not a whole unit, as far as it matches the first text containing one of its runs. Passages
    of half that length may also be removed. Set ``passage_words`` to None to match whole units only.
    """

    unit: Literal["line", "paragraph"] = "line"
    min_words: int = 5
    passage_words: int | None = 50

    @property
    def run_words(self) -> int:
        """Length in words of the runs used to detect passages, or 0 if detection is disabled."""
        return max(self.passage_words // 2, 2) if self.passage_words else 0


def remove_repeated_text(
    documents: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text`` and ``removed`` spans.

    Units are compared after case folding, whitespace collapsing and NFKC normalisation. Only the
    first occurrence in the lowest-ranked document is kept, so repeats within a document are also
    removed. Each span has its ``start`` and ``end`` code point offsets in the original text, its
    number of ``words``, and the ``source_id`` of the document that retains its first unit.

    No rows are dropped: null and fully repeated texts become empty strings. Duplicate rows count
    as one document and are cleaned identically.
    """
    texts = select_keyed_texts(documents)
    with short_lived_tables(), small_arrow_batches(documents.sparkSession):
        matches = materialize(_find_repeats(texts, settings), "repeated-units").frame
        run_contexts = _attach_source_context(
            matches.select("document", inline("outer_runs")), texts, settings
        )
        path = new_scratch_path(documents.sparkSession, "repeats")
        repeats = materialize_to_path(
            matches.drop("outer_runs").join(run_contexts, "document", "left"), path
        ).frame
    annotated = texts.join(repeats, "document", "left").select(
        "document.doc_id", "text", "repeats", "fringes"
    )
    return annotated.mapInArrow(
        lambda batches: _remove_repeats(batches, settings.min_words), _CLEANED_SCHEMA
    )


def _find_repeats(texts: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Return each ``document`` with its sorted ``repeats``, the units seen earlier in the corpus.

    ``outer_runs`` holds the first and last run of each chain of adjacent or overlapping runs,
    along with their ``source`` locations.
    """
    hashed = texts.mapInArrow(
        lambda batches: _hash_units(batches, settings), _UNIT_SCHEMA
    )
    units = materialize(hashed, "units")
    location = struct("document", "first_word", "end_word")
    is_cross_document = col("document") != col("source.document")
    repeat = struct(
        "first_word", "end_word", col("source.document.doc_id").alias("source_id")
    )
    is_run = col("end_word") - col("first_word") == settings.run_words
    runs = collect_set(when(is_run, struct("first_word", "end_word", "source")))

    def is_outer_run(run: Column, index: Column) -> Column:
        adjoins_previous = get("runs", index - 1)["end_word"] >= run["first_word"]
        adjoins_next = get("runs", index + 1)["first_word"] <= run["end_word"]
        return ~(adjoins_previous & adjoins_next).eqNullSafe(True)

    return (
        with_min_per_key(units, "digest", location, "source")
        .filter(is_cross_document | (col("first_word") >= col("source.end_word")))
        .groupBy("document")
        .agg(
            sort_array(collect_set(repeat)).alias("repeats"),
            sort_array(runs).alias("runs"),
        )
        .select(
            "document", "repeats", F.filter("runs", is_outer_run).alias("outer_runs")
        )
    )


def _attach_source_context(
    runs: DataFrame, texts: DataFrame, settings: RepeatSettings
) -> DataFrame:
    """Group runs by ``document``, adding the words ``before`` and ``after`` each run's source."""
    source_offsets = runs.groupBy("source.document").agg(
        collect_set("source.first_word").alias("firsts")
    )
    source_contexts = (
        texts.join(source_offsets, "document")
        .mapInArrow(
            lambda batches: _extract_context(batches, settings), _CONTEXT_SCHEMA
        )
        .select(
            struct("document", "first_word", "end_word").alias("source"),
            "before",
            "after",
        )
        .distinct()
    )
    source_id = col("source.document.doc_id").alias("source_id")
    run_context = struct("first_word", "end_word", source_id, "before", "after")
    return (
        join_skewed_lookup(runs, source_contexts, "source", salt="document")
        .groupBy("document")
        .agg(sort_array(collect_list(run_context)).alias("fringes"))
    )


def _extract_context(
    batches: Iterable[pa.RecordBatch], settings: RepeatSettings
) -> Iterator[pa.RecordBatch]:
    # A passage extending beyond this window would contain another matching run.
    context_size = settings.run_words + 1
    for batch in slice_batches(batches, "text"):
        before, after = [], []
        for text, starts in zip(batch["text"].to_pylist(), batch["firsts"].to_pylist()):
            words = text.casefold().split()
            for start in starts:
                end = start + settings.run_words
                before.append(" ".join(words[max(start - context_size, 0) : start]))
                after.append(" ".join(words[end : end + context_size]))
        starts = batch["firsts"].flatten().to_numpy()
        yield pa.record_batch(
            {
                "document": batch["document"].take(
                    batch["firsts"].value_parent_indices()
                ),
                "first_word": starts,
                "end_word": starts + settings.run_words,
                "before": before,
                "after": after,
            }
        )


def _hash_units(
    batches: Iterable[pa.RecordBatch], settings: RepeatSettings
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        digests, ranges = [], []
        for text in batch["text"].to_pylist():
            words = text.casefold().split()
            ranges.append(_split_into_units(text, words, settings))
            digests += [_digest(words[start:end]) for start, end in ranges[-1].tolist()]
        row_indices = np.repeat(np.arange(len(batch)), list(map(len, ranges)))
        starts, ends = np.concatenate(ranges).astype(np.int32).T
        yield pa.record_batch(
            {
                "document": batch["document"].take(row_indices),
                "digest": pa.array(digests, pa.binary()),
                "first_word": starts,
                "end_word": ends,
            }
        )


def _digest(words: list[str]) -> bytes:
    return xxhash.xxh3_128_digest(_normalize_text(" ".join(words)).encode())[
        :_DIGEST_BYTES
    ]


def _normalize_text(text: str) -> str:
    return unicodedata.normalize("NFKC", text)


def _split_into_units(
    text: str, words: list[str], settings: RepeatSettings
) -> np.ndarray:
    """Return one row per unit, holding its half-open range of word indices."""
    code_points = _code_points(text)
    word_starts, _ = _word_bounds(code_points)
    next_word_indices = np.searchsorted(
        word_starts, np.flatnonzero(code_points == ord("\n"))
    )
    is_boundary = (
        np.bincount(next_word_indices, minlength=len(words) + 1)
        >= _SEPARATOR_NEWLINES[settings.unit]
    )
    is_boundary[[0, -1]] = True
    boundaries = np.flatnonzero(is_boundary)
    units = np.column_stack([boundaries[:-1], boundaries[1:]])
    run_words = settings.run_words
    if not run_words or len(words) < settings.passage_words:
        return units

    if not unicodedata.is_normalized("NFKC", text):
        words = list(map(_normalize_text, words))
    hashes = np.fromiter(map(zlib.crc32, map(str.encode, words)), np.uint64, len(words))
    bigram_hashes = mix64(hashes[:-1] << np.uint64(32) | hashes[1:])[
        : len(words) - run_words + 1
    ]
    windows = np.lib.stride_tricks.sliding_window_view(
        bigram_hashes, settings.passage_words - run_words + 1
    )
    # ``argmin`` copies the overlapping windows, so process very long texts in blocks.
    blocks = (
        windows[offset : offset + 2**16] for offset in range(0, len(windows), 2**16)
    )
    min_indices = np.concatenate([block.argmin(axis=1) for block in blocks])
    run_starts = np.unique(min_indices + np.arange(len(windows)))
    return np.concatenate(
        [units, np.column_stack([run_starts, run_starts + run_words])]
    )


def _remove_repeats(
    batches: Iterable[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        texts, removed = [], []
        for _, text, repeats, run_contexts in map(dict.values, batch.to_pylist()):
            if run_contexts:
                repeats = [*repeats, *_extend_runs(text, run_contexts, min_words)]
            spans = list(_spans_to_remove(text, repeats, min_words)) if repeats else []
            offsets = [
                0,
                *(span[field] for span in spans for field in ("start", "end")),
                len(text),
            ]
            texts.append(
                "".join(
                    text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
                )
            )
            removed.append(spans)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": texts,
                "removed": pa.array(removed, _SPANS_TYPE),
            }
        )


def _extend_runs(text: str, run_contexts: list[Span], min_words: int) -> Iterator[Span]:
    """Extend each run in both directions while its words match the source context.

    A run only extends into another line if at least ``min_words`` words of that line match, since
    shorter matches may be coincidental.
    """
    lines = [line.split() for line in text.casefold().split("\n")]
    words = [word for line in lines for word in line]
    line_offsets = sizes_to_offsets(list(map(len, lines)))
    for run_start, run_end, source_id, before, after in map(dict.values, run_contexts):
        before, after = before.split(), after.split()
        start = run_start - _common_prefix_length(
            words[max(run_start - len(before), 0) : run_start][::-1], before[::-1]
        )
        end = run_end + _common_prefix_length(
            words[run_end : run_end + len(after)], after
        )
        next_break = line_offsets[line_offsets.searchsorted(start)]
        last_break = line_offsets[line_offsets.searchsorted(end, "right") - 1]
        if next_break <= run_start and next_break - start < min_words:
            start = next_break
        if last_break >= run_end and end - last_break < min_words:
            end = last_break
        yield {"first_word": start, "end_word": end, "source_id": source_id}


def _common_prefix_length(left: list[str], right: list[str]) -> int:
    """Count the leading words that match after normalisation."""
    return sum(
        takewhile(
            bool,
            map(operator.eq, map(_normalize_text, left), map(_normalize_text, right)),
        )
    )


def _spans_to_remove(text: str, repeats: list[Span], min_words: int) -> Iterator[Span]:
    """Merge adjacent or overlapping repeats into character spans to remove.

    A span in the middle of the text includes whichever neighbouring separator has fewer newlines.
    """
    repeats = sorted(repeats, key=operator.itemgetter("first_word"))
    merged = repeats[:1]
    for repeat in repeats[1:]:
        if repeat["first_word"] > merged[-1]["end_word"]:
            merged.append(repeat)
        merged[-1]["end_word"] = max(merged[-1]["end_word"], repeat["end_word"])

    starts, ends = _word_bounds(_code_points(text))
    for first_word, end_word, source_id in map(dict.values, merged):
        if end_word - first_word < min_words:
            continue
        start = ends[first_word - 1] if first_word else 0
        end = starts[end_word] if end_word < len(starts) else len(text)
        if first_word and end_word < len(starts):
            if text.count("\n", start, starts[first_word]) >= text.count(
                "\n", ends[end_word - 1], end
            ):
                start = starts[first_word]
            else:
                end = ends[end_word - 1]
        yield dict(zip(_SPAN_FIELDS, (start, end, end_word - first_word, source_id)))


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _word_bounds(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    is_space = np.concatenate(
        [[True], _IS_SPACE.take(code_points, mode="clip"), [True]]
    )
    transitions = np.flatnonzero(is_space[1:] != is_space[:-1])
    return transitions[::2], transitions[1::2]
