"""Tests for secret scanning. All credentials here are fake and grant no access."""

import hashlib
import random
import string
import uuid

import pytest

from chargebook.llm.secret_scan import is_allowlisted, format_spans, scan_for_secrets
from chargebook.llm.vocabularies import resolve_vocabulary_path
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text


@pytest.fixture
def scan():
    def collect_spans(docs):
        result = scan_for_secrets(
            docs, resolve_vocabulary_path("byte_bpe_50k.tiktoken")
        )
        return result.select("doc_id", format_spans(result["secrets"])).collect()

    return collect_spans


def test_known_pattern_boundary_cases(spark, scan):
    # Fake credentials.
    cases = {
        "🙂é PassWord: 'abcdefghijkl'": "assign:3:26",
        "password=abcdefghijk": "",
        '"api_key" = "made.up/value" apikey:made-up_value': "assign:1:26,assign:28:48",
        "token=token abcdefghijkl": "",
        "token=secret: abcdefghijkl": "",
        "token\t= abcdefghijkl": "",
        "toKen=abcdefghijkl ſecret=abcdefghijkl": "",
        "AKIA" + "X" * 13 + " xAKIA" + "X" * 14: "access:19:37",
        "0123456789abcde G0123456789abcdefG": "hex:17:33",
        "secret=AKIA" + "1" * 16: "assign:0:27,access:7:27,hex:11:27",
    }
    assert_same_rows(
        scan(documents(spark, enumerate(cases))), enumerate(cases.values())
    )


def test_detects_random_strings_without_credential_keyword(spark, scan):
    # Randomly generated fake keys.
    rng = random.Random(6)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(300)
    ]
    findings = scan(
        documents(spark, [(n, f"use {key}.") for n, key in enumerate(keys)])
    )
    assert sum(spans == "random:4:36" for _, spans in findings) >= 297


@pytest.mark.parametrize("letters", [string.ascii_lowercase, string.ascii_uppercase])
def test_single_case_keys_are_not_misclassified_as_words(spark, scan, letters):
    # Fake keys: each ? is replaced with a random letter.
    templates = [
        "?" * 32,
        "?" * 32 + "2024",
        "sk_live_" + "?" * 32,
        "-".join(["?????"] * 5),
        "example/documents/download/" + "?" * 32,
        "example/documents/v1beta/download/" + "?" * 32,
    ]
    rng = random.Random(7)
    rows = [
        (n, "".join(rng.choice(letters) if char == "?" else char for char in template))
        for n, template in enumerate(templates)
        for _ in range(300)
    ]
    findings = scan(documents(spark, rows))
    for n, template in enumerate(templates):
        assert findings.count((n, f"random:0:{len(template)}")) >= 285, template


def test_random_string_is_reported_once_and_detected_at_large_offset(spark, scan):
    # A fake key.
    key = "q7Zx9KfW2mVb8RtY4nLp0Xc"
    filler = generate_text("filler", 50_000) + " "
    rows = [(1, f"token={key}"), (2, filler + key)]
    expected = [
        (1, "assign:0:29"),
        (2, f"random:{len(filler)}:{len(filler) + len(key)}"),
    ]
    assert_same_rows(scan(documents(spark, rows)), expected)


def test_digests_identifiers_and_long_words_are_not_flagged_as_random(spark, scan):
    texts = [
        *(
            hashlib.new(name, b"x").hexdigest()
            for name in ("md5", "sha1", "sha256", "sha512")
        ),
        hashlib.sha256(b"x").hexdigest().upper(),
        f"https://host.example/items/{uuid.uuid5(uuid.NAMESPACE_URL, 'x')}/view",
        "sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU=",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "parseHttpResponseHeaders2 MAX_RETRIES_PER_HOST_V2 x86_64-unknown-linux-gnu",
        "Donaudampfschifffahrtsgesellschaft",
        "thisIsAVeryLongNameInTheCode",
    ]
    assert not is_allowlisted(texts[-1])
    assert all(
        "random" not in spans for _, spans in scan(documents(spark, enumerate(texts)))
    )


def test_edge_case_rows(odd_docs, scan):
    assert_same_rows(scan(odd_docs), [(row[0], "") for row in EDGE_CASE_ROWS])


def test_empty_table(no_docs, scan):
    assert scan(no_docs) == []
