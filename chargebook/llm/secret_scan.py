"""Detect credentials in text using known patterns and tokenization efficiency.

A vocabulary trained on real text averages three to four characters per token on human-written
text, including names in code. A random string has no such regularity and splits into tokens of one
or two characters. Every long unbroken string is therefore tokenized, unless it is formatted like a
digest or an identifier: those also look random, but are not credentials.
"""

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, concat_ws, transform

from chargebook.llm.corpus import select_id_and_text
from chargebook.llm.vocabularies import WorkerSingleton
from chargebook.llm.words import chunks

BASE_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"

# Known patterns: a value assigned to a sensitive name, a cloud access key, a long hex string.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 12
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{14,}"
_HEX_PATTERN = r"[0-9a-f]{16,}"

# Strings that may look random but are not secrets.
_DIGEST_DIGITS = (32, 40, 56, 64, 96, 128)
_ALLOWLIST_PATTERNS = {
    "MD5, SHA-1 or SHA-2 digest": "|".join(
        f"(?:0x)?[0-9a-fA-F]{{{n}}}" for n in _DIGEST_DIGITS
    ),
    "subresource integrity digest": r"sha(?:1|256|384|512)-[A-Za-z0-9+/]+=*",
    "content identifier": r"Qm[1-9A-HJ-NP-Za-km-z]{44}|baf[a-z2-7]{56}",
    "ULID": r"[0-7][0-9A-HJKMNP-TV-Z]{25}",
    "bank account number": r"[A-Z]{2}[0-9]{2}[A-Z]{0,4}[0-9]+",
    "name in camel case": r"(?:[A-Z]{2,5}|[a-z]+)?(?:[A-Z][a-z]{2,}[0-9]{0,3}){2,}[A-Z]{0,5}",
}
_ALLOWLIST_REGEX = re.compile("|".join(_ALLOWLIST_PATTERNS.values()))
_UUID = re.compile(r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}")
_WORD_OR_NUMBER = re.compile(r"([A-Z]?[a-z]*|[A-Z]*)[0-9]*")
_SEPARATORS = re.compile(r"[+/_=-]")
# With fewer letters in total (e.g. "api/v2" before an identifier), even real words tokenize poorly.
_MIN_SIGNIFICANT_LETTERS = 12

# Pre-tokenization pattern that tiktoken's rank file vocabularies apply before BPE merging.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging is quadratic in the length of a run, so longer strings are tokenized in pieces.
_PIECE_CHARS = 1024

_SPAN = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


@dataclass(frozen=True)
class RandomnessThresholds:
    """Minimum length and exclusive characters-per-token limit for flagging a string as random."""

    min_chars: int = 20
    max_chars_per_token: float = 2.0


def scan_for_secrets(
    docs: DataFrame,
    ranks_file: str,
    thresholds: RandomnessThresholds = RandomnessThresholds(),
) -> DataFrame:
    """Return ``(doc_id, secrets)`` per row, each secret a ``(kind, start, end)`` code point span.

    The end is exclusive, and an ``assign`` span includes the name being assigned to. Spans are
    sorted by start and then by kind, with ``random`` last. The base kinds are detected
    independently and may overlap. A ``random`` span is added unless one of them already covers it.
    ``ranks_file`` is a vocabulary in tiktoken's format.

    Null or empty text has no secrets, and long texts are scanned in full. Ids are passed through
    unchanged, so duplicate rows produce duplicate results. Other columns are not read, and empty
    input returns no rows.
    """
    vocabulary = WorkerSingleton(docs.sparkSession, ranks_file, _build_encoding)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            secrets = _find_secrets(chunk["text"], vocabulary.get(), thresholds)
            yield pa.record_batch({"doc_id": chunk["doc_id"], "secrets": secrets})

    schema = "doc_id long, secrets array<struct<kind: string, start: long, end: long>>"
    return select_id_and_text(docs).mapInArrow(scan_batches, schema)


def format_spans(secrets: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` values."""
    formatted = transform(
        secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")


def is_allowlisted(string: str) -> bool:
    """Return whether the string contains only digests, identifiers, numbers and a few letters."""
    runs, has_other_parts = _extract_letter_runs(string)
    return not has_other_parts and sum(map(len, runs)) < _MIN_SIGNIFICANT_LETTERS


def chars_per_token(string: str, encoding: tiktoken.Encoding) -> float:
    """Return the average characters per token. Spaces act as separators and are not counted."""
    pieces = re.findall(rf"[^ ]{{1,{_PIECE_CHARS}}}", string)
    return sum(map(len, pieces)) / sum(
        len(encoding.encode_ordinary(piece)) for piece in pieces
    )


def _extract_letter_runs(string: str) -> tuple[list[str], bool]:
    """Return the word-like runs, and whether any part is not a word, number or identifier."""
    parts = (
        []
        if _ALLOWLIST_REGEX.fullmatch(string)
        else _SEPARATORS.split(_UUID.sub("", string))
    )
    matches = [
        _WORD_OR_NUMBER.fullmatch(part)
        for part in parts
        if not _ALLOWLIST_REGEX.fullmatch(part)
    ]
    return [match[1] for match in matches if match and match[1]], not all(matches)


def _is_random(
    string: str, encoding: tiktoken.Encoding, thresholds: RandomnessThresholds
) -> bool:
    """Return whether the string, or any long letter run in it, tokenizes poorly.

    Long runs are scored separately so that real words cannot mask them. Separators and digits cost
    tokens in any name, so a sequence of word-like runs is scored on its letters only.
    """
    if is_allowlisted(string):
        return False
    runs, has_other_parts = _extract_letter_runs(string)
    long_runs = (run for run in runs if len(run) >= thresholds.min_chars)
    candidates = {string if has_other_parts else " ".join(runs), *long_runs}
    return any(
        chars_per_token(text, encoding) < thresholds.max_chars_per_token
        for text in candidates
    )


def _build_encoding(ranks_text: str) -> tiktoken.Encoding:
    entries = (line.split() for line in ranks_text.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "ranks", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _find_secrets(
    texts: pa.Array, encoding: tiktoken.Encoding, thresholds: RandomnessThresholds
) -> pa.Array:
    spans_by_row = [[] for _ in range(len(texts))]
    for kind, pattern in zip(
        BASE_KINDS, (_ASSIGNMENT_PATTERN, _ACCESS_KEY_PATTERN, _HEX_PATTERN)
    ):
        for row, matches in _iter_matches(texts, pattern):
            accepted = (
                m
                for m in matches
                if kind != "assign" or len(m[2]) >= _MIN_ASSIGNED_VALUE_LENGTH
            )
            spans_by_row[row] += ((kind, *match.span()) for match in accepted)

    for row, matches in _iter_matches(
        texts, rf"[A-Za-z0-9+/_-]{{{thresholds.min_chars},}}={{0,2}}"
    ):
        spans_by_row[row] += [
            (RANDOM_KIND, *match.span())
            for match in _iter_uncovered_matches(matches, spans_by_row[row])
            if _is_random(match[0], encoding, thresholds)
        ]
    return pa.array(
        [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row],
        pa.list_(_SPAN),
    )


def _iter_matches(
    texts: pa.Array, pattern: str
) -> Iterator[tuple[int, Iterator[re.Match]]]:
    """Yield ``(row, matches)`` per matching text, prefiltered by Arrow's much faster regex engine."""
    compiled = re.compile(pattern, re.ASCII)
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        yield row, compiled.finditer(texts[row].as_py())


def _iter_uncovered_matches(
    matches: Iterator[re.Match], spans: list[tuple]
) -> Iterator[re.Match]:
    """Yield the matches not contained in any span. ``matches`` must be sorted by start."""
    pending_spans = sorted((span[1:] for span in spans), reverse=True)
    covered_end = 0
    for match in matches:
        while pending_spans and pending_spans[-1][0] <= match.start():
            covered_end = max(covered_end, pending_spans.pop()[1])
        if match.end() > covered_end:
            yield match
