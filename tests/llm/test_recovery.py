"""Tests that operators that write or route per task give the same result after task retries."""

import pytest
from pyspark import TaskContext

from chargebook.llm import token_store
from chargebook.llm.exact_dedup import mark_exact_copies
from chargebook.llm.substring_dedup import remove_repeated_passages
from chargebook.llm.words import chunks
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, generate_text

ROWS = [(doc_id, generate_text(doc_id % 25, 30)) for doc_id in range(80)]


def failing_at_first(batches):
    for index, chunk in enumerate(chunks(batches, max_bytes=1000)):
        if index == 2 and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("A failure made up for the test.")
        yield chunk


@pytest.mark.parametrize("operator", [mark_exact_copies, remove_repeated_passages])
def test_read_retries_do_not_drop_or_duplicate_rows(spark, operator):
    docs = documents(spark, ROWS)
    assert_same_rows(
        operator(docs.mapInArrow(failing_at_first, docs.schema)), operator(docs)
    )


def test_shards_are_rewritten_on_task_retry(
    spark, tmp_path, monkeypatch, byte_tokenizer
):
    def write_and_read_back(name):
        store_dir = str(tmp_path / name)
        store = token_store.write_token_store(
            documents(spark, ROWS), store_dir, byte_tokenizer, 2
        )
        return store.fetch(store.catalog()).collect()

    expected = write_and_read_back("undisturbed")
    monkeypatch.setattr(token_store, "chunks", failing_at_first)
    assert_same_rows(write_and_read_back("disturbed"), expected)
    assert list(tmp_path.glob("disturbed/shards/.*"))
