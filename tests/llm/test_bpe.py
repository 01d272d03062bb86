"""Tests for the streaming BPE encoder and decoder, using ``tokenizers`` as the reference."""

import json
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chargebook.llm.bpe import ID_TYPE, decode_documents, encode_documents
from chargebook.llm.bpe_stream import (
    Decoder,
    Encoder,
    Vocabulary,
    compute_required_lookahead,
)
from chargebook.llm.vocabularies import resolve_vocabulary_path
from chargebook.llm.word_cache import WordCache
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS

TOKENIZER_FILE_NAMES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_FRAGMENTS = [
    *"aAeé1'!<| \n\t\x1c\x85  　̸̧́각İΣß🙂漢",
    *(
        "'s",
        "'ll",
        "'re",
        "<|endoftext|>",
        "<|startoftext|>",
        "the",
        "ing",
        "      ",
        "''''''",
    ),
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=50
).map("".join)


@cache
def both(name):
    tokenizer_json = Path(resolve_vocabulary_path(name)).read_text()
    return Vocabulary(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def expected_ids(reference, text):
    return reference.encode(text or "", add_special_tokens=False).ids


def encode_in_chunks(encoder, text, step):
    ids = [
        i
        for pos in range(0, len(text), step)
        for i in encoder.feed(text[pos : pos + step])
    ]
    return ids + encoder.feed("", final=True)


def with_merges(merges):
    """Return the word-level tokenizer JSON with its vocabulary rebuilt from ``merges``."""
    spec = json.loads(both(TOKENIZER_FILE_NAMES[0])[1].to_str())
    tokens = [
        *list(spec["model"]["vocab"])[:512],
        *dict.fromkeys(a + b for a, b in merges),
    ]
    spec["model"] |= {
        "vocab": {token: n for n, token in enumerate(tokens)},
        "merges": merges,
    }
    return json.dumps(spec | {"added_tokens": []})


@pytest.mark.parametrize("name", TOKENIZER_FILE_NAMES)
@given(TEXTS, st.integers(1, 9))
@settings(deadline=None, max_examples=400)
def test_encoding_is_independent_of_chunk_size(name, text, step):
    vocabulary, reference = both(name)
    assert encode_in_chunks(Encoder(vocabulary), text, step) == expected_ids(
        reference, text
    )


@pytest.mark.parametrize("name", TOKENIZER_FILE_NAMES)
@given(st.lists(TEXTS, max_size=4))
@settings(deadline=None, max_examples=200)
def test_cache_eviction_does_not_change_token_ids(name, texts):
    def encode(batch):
        return [
            np.array(expected_ids(both(name)[1], text), ID_TYPE).tobytes()
            for text in batch
        ]

    word_cache = WordCache(encode, max_bytes=300)
    for _ in range(2):
        assert word_cache.encode(pa.array(texts, pa.string())).to_pylist() == encode(
            texts
        )


@pytest.mark.parametrize("name", TOKENIZER_FILE_NAMES)
@pytest.mark.parametrize("letters", ["a", "etaoinshr", "!'.-", " ", "漢é"])
def test_encodes_long_word_in_constant_memory(name, letters):
    vocabulary, reference = both(name)
    text = "".join(random.Random(1).choices(letters, k=9000))
    encoder = Encoder(vocabulary)
    ids = []
    for pos in range(0, len(text), 100):
        ids += encoder.feed(text[pos : pos + 100])
        assert encoder.n_held <= 2 * vocabulary.lookahead + 32
    assert ids + encoder.feed("", final=True) == expected_ids(reference, text)


def test_lookahead_accounts_for_merge_chains():
    assert compute_required_lookahead([("a", "b"), ("b", "c"), ("c", "d")]) == 2
    assert compute_required_lookahead([("c", "d"), ("b", "c"), ("a", "b")]) == 4


@pytest.mark.parametrize("seed", range(12))
def test_lookahead_is_sufficient_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b", "c", "a</w>", "b</w>"]
    merges = {}
    while len(merges) < 4 + 2 * seed:
        pair = rng.choice([token for token in tokens if ">" not in token]), rng.choice(
            tokens
        )
        if "".join(pair) not in tokens:
            merges[pair] = None
            tokens.append("".join(pair))
    spec = with_merges(list(merges))
    encoder = Encoder(Vocabulary(spec))
    reference = Tokenizer.from_str(spec)
    for _ in range(30):
        text = "".join(rng.choices(tokens, k=60)).replace("</w>", "")
        assert encode_in_chunks(encoder, text, 1) == expected_ids(reference, text)


def test_rejects_invalid_merge_order():
    with pytest.raises(ValueError, match="comes before"):
        Vocabulary(with_merges([("ab", "c"), ("a", "b")]))


@pytest.mark.parametrize("name", TOKENIZER_FILE_NAMES)
@given(
    st.lists(st.integers(90, 260) | st.integers(0, 50_300), max_size=30),
    st.integers(1, 4),
)
@settings(deadline=None, max_examples=200)
def test_incremental_decoding_matches_reference(name, ids, step):
    vocabulary, reference = both(name)
    decoder = Decoder(vocabulary)
    id_array = np.array(ids, ID_TYPE)
    text = "".join(
        decoder.feed(id_array[pos : pos + step]) for pos in range(0, len(ids), step)
    )
    text += decoder.feed(id_array[:0], final=True)
    assert text == reference.decode(ids, skip_special_tokens=False)


def test_handles_edge_case_rows(odd_docs, word_tokenizer):
    reference = both(TOKENIZER_FILE_NAMES[0])[1]
    expected = [
        (
            row[0],
            len(ids),
            np.array(ids, ID_TYPE).tobytes(),
            reference.decode(ids, False),
        )
        for row in EDGE_CASE_ROWS
        for ids in [expected_ids(reference, row[1])]
    ]
    assert_same_rows(encode_documents(odd_docs, word_tokenizer, decode=True), expected)


def test_byte_level_encoding_round_trips(odd_docs, byte_tokenizer):
    decoded_df = decode_documents(
        encode_documents(odd_docs, byte_tokenizer), byte_tokenizer
    )
    assert_same_rows(
        decoded_df, [(doc_id, text or "") for doc_id, text, _ in EDGE_CASE_ROWS]
    )


def test_handles_empty_table(no_docs, word_tokenizer):
    assert encode_documents(no_docs, word_tokenizer, decode=True).collect() == []
