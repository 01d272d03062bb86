"""Tests for the token store and its perfect hash index."""

import json
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from chargebook.errors import JobError
from chargebook.llm.perfect_hash import bucket_of, find_pilots, slot_of
from chargebook.llm.token_files import TokenFiles
from chargebook.llm.token_store import TokenStore, write_token_store
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

END = 2


def encode_with_reference(tokenizer_file, texts, end_id=END):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]
        for text in texts
    ]


def fetch_token_ids(store, lookup_keys):
    rows = sorted(store.fetch(lookup_keys).collect(), key=lambda row: row.start)
    return [
        (row.doc_key, row.start, list(np.frombuffer(row.ids, "<u4"))) for row in rows
    ]


@pytest.mark.parametrize("n_keys", [*range(12), 1000, 100_000])
def test_perfect_hash_is_collision_free_and_minimal(n_keys):
    hashes = np.random.default_rng(n_keys).integers(0, 2**64, (n_keys, 2), np.uint64)
    slots = slot_of(hashes, find_pilots(hashes)[bucket_of(hashes, n_keys)], n_keys)
    assert sorted(slots) == list(range(n_keys))


def test_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        find_pilots(np.ones((2, 2), np.uint64))


def test_shards_store_raw_ids_in_order_and_support_key_lookup(
    spark, setting, tmp_path, byte_tokenizer
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(3 * n - 50, generate_text(n, n % 9)) for n in range(2100)]
    token_ids = encode_with_reference(byte_tokenizer, [text for _, text in rows])
    store_dir = str(tmp_path / "store")
    write_token_store(documents(spark, rows[::-1]), store_dir, byte_tokenizer, END)

    shards = sorted(Path(store_dir, "shards").iterdir())
    assert len(shards) > 1 and len(list(Path(store_dir, "index").iterdir())) > 1
    assert np.concatenate(
        [np.fromfile(shard, "<u2") for shard in shards]
    ).tolist() == sum(token_ids, [])

    store = TokenStore.at(spark, store_dir)
    assert [store.get(doc_id).tolist() for doc_id, _ in rows] == token_ids
    assert all(store.get(doc_id + 1) is None for doc_id, _ in rows)
    offsets = np.cumsum([0, *map(len, token_ids)])
    expected = [(str(row[0]), *rest) for row, *rest in zip(rows, offsets, token_ids)]
    assert fetch_token_ids(store, store.catalog()) == expected
    lookup_keys = spark.createDataFrame(
        [(1,), (1,), (2,), (None,), (6247,)], "doc_key long"
    )
    assert fetch_token_ids(store, lookup_keys) == [expected[17], expected[-1]]

    with pytest.raises(JobError, match="already exists"):
        write_token_store(documents(spark, rows), store_dir, byte_tokenizer, END)


def test_supports_32_bit_ids_and_tokenizer_requiring_unsplit_text(
    spark, tmp_path, byte_tokenizer
):
    spec = json.loads(Path(byte_tokenizer).read_text())
    spec["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_file = tmp_path / "tokenizer.json"
    tokenizer_file.write_text(json.dumps(spec))
    docs = documents(spark, [(1, "two\nlines")])
    store = write_token_store(
        docs, str(tmp_path / "store"), str(tokenizer_file), end_id=70_000
    )
    assert [store.get(1).tolist()] == encode_with_reference(
        str(tokenizer_file), ["two\nlines"], 70_000
    )


def test_failed_write_commits_no_shard_and_retry_succeeds(tmp_path):
    files = TokenFiles(str(tmp_path), id_bytes=2)
    with pytest.raises(RuntimeError), files.new_shard(0) as shard:
        shard.write(b"\x01\x00")
        raise RuntimeError("The executor is lost.")
    assert not list(tmp_path.glob("shards/*.bin"))
    with files.new_shard(0) as shard:
        shard.write(b"\x01\x00\x02\x00")
    assert files.read_documents(0, np.array([0]), np.array([2])).tolist() == [1, 2]


def test_edge_case_rows(odd_docs, tmp_path, byte_tokenizer):
    store = write_token_store(odd_docs, f"file://{tmp_path}/store", byte_tokenizer, END)
    doc_id_by_key = dict(store.catalog().collect())
    actual = fetch_token_ids(store, store.catalog())
    token_ids = encode_with_reference(
        byte_tokenizer, [row[1] for row in EDGE_CASE_ROWS]
    )
    expected = [(row[0], ids) for row, ids in zip(EDGE_CASE_ROWS, token_ids)]
    assert_same_rows(
        [(doc_id_by_key[key], list(map(int, ids))) for key, _, ids in actual], expected
    )
    last_keys = ["20", "20#9", "21", "21#11", str(2**63 - 2), "#13", "#14", "#15"]
    assert [key for key, *_ in actual][-8:] == last_keys


def test_empty_table(no_docs, tmp_path, byte_tokenizer):
    store = write_token_store(no_docs, str(tmp_path / "store"), byte_tokenizer, END)
    assert fetch_token_ids(store, store.catalog()) == []
    assert store.get(1) is None
