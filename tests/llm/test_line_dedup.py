"""Tests for line-level deduplication over sliding windows."""

import random

import pytest

from chargebook.llm.line_dedup import remove_repeated_lines
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
)


def brute_force(rows, window_size):
    seen = set()
    for doc_id, text in sorted(rows):
        lines = text.split("\n") if text else []
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        removed_indices = set()
        for indices in zip(
            *(nonblank_indices[offset:] for offset in range(window_size))
        ):
            window = tuple(lines[i].strip() for i in indices)
            if window in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        clean_lines = [line for i, line in enumerate(lines) if i not in removed_indices]
        yield doc_id, len(lines), len(removed_indices), "\n".join(clean_lines)


def test_removes_later_duplicate_windows_and_merges_spans(spark):
    texts = ["a\nb\nc\nd", "x\n a\r\n\nb\nc\nd\ny\nb\nc\nd", "a\nb\nz", "q\n" * 5]
    actual = collect_by_id(
        remove_repeated_lines(documents(spark, enumerate(texts, start=1)))
    )
    assert [actual[n].clean_text for n in (1, 2, 3, 4)] == [
        "a\nb\nc\nd",
        "x\ny",
        "a\nb\nz",
        "q\n",
    ]
    assert actual[2].removed_spans == [(1, 5), (7, 9)]
    assert (actual[2].n_lines, actual[2].n_removed_lines, actual[3].removed_spans) == (
        10,
        8,
        [],
    )


@pytest.mark.parametrize("size", [1, 3])
@pytest.mark.usefixtures("no_automatic_broadcasts")
def test_matches_brute_force(spark, size):
    rng = random.Random(size)
    lines = ["", " ", "a", "a ", "b", "c", "d", "e", "f", "g", "h", "i", "j"]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(25)))) for n in range(150)]
    result_df = remove_repeated_lines(documents(spark, rows[::-1]), size)
    result_df = result_df.select("doc_id", "n_lines", "n_removed_lines", "clean_text")
    assert_same_rows(result_df, brute_force(rows, size))


def test_handles_edge_case_rows(odd_docs):
    rows = remove_repeated_lines(odd_docs).collect()
    assert [row.key for row in rows] == ["mine"] * len(EDGE_CASE_ROWS)
    clean_texts = {row.doc_id: row.clean_text for row in rows}
    assert [clean_texts[n] for n in range(len(EDGE_CASE_TEXTS))] == [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    text = generate_text("repeated", 40)
    duplicates = [(row.doc_id, row.clean_text) for row in rows if row.text == text]
    assert_same_rows(duplicates, [(20, text), (20, ""), (None, "")])


def test_handles_empty_table(no_docs):
    assert remove_repeated_lines(no_docs).collect() == []
