"""Streaming byte-pair encoding (BPE) and decoding of incrementally supplied text or token ids.

A merge can depend on text far to its right, but only through a chain of merges of increasing rank,
each determining whether the next applies. The longest chain in the merge list gives a sufficient
*lookahead* (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). A token followed by
that many bytes is stable, so it can be emitted and dropped from the buffer. The encoder's memory
use therefore depends only on the vocabulary, even for an arbitrarily long word.
"""

import codecs
import json
import re
import sys
import unicodedata
from collections.abc import Iterable, Sequence
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from chargebook.llm.word_cache import supports_word_caching
from chargebook.llm.words import to_buffers

_BLOCK = 256
_NO_MERGE = sys.maxsize
# Pre-tokenizer patterns look at most two characters past a pre-token. They match the tail of a run
# the same way as the full run, provided _RUN_TAIL characters are retained.
_PATTERN_LOOKAHEAD = 2
_RUN_TAIL = 4
# Hangul vowels and final consonants, which compose with the preceding character.
_JOINING_JAMO = range(0x1161, 0x11C3)
# Byte-level vocabularies map these bytes to themselves and the rest, in order, to U+0100 and up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def compute_required_lookahead(merges: Iterable[Sequence[str]]) -> int:
    """Return the number of symbols that must follow a token for it to be stable.

    Tokens at the end of partial input are unstable. A merge ``(left, right)`` propagates that
    instability to ``left`` if an unstable token could be extended to ``right``. Such a token is the
    left side of an earlier merge and a prefix of ``right``. One extra symbol is required because
    the last symbol may turn out to end its word.
    """
    lookaheads: dict[str, int] = {}
    for left, right in merges:
        unstable_length = max(
            lookaheads.get(right[:end], 0) for end in range(1, len(right) + 1)
        )
        lookaheads[left] = max(lookaheads.get(left, 0), len(left) + unstable_length)
    return max(lookaheads.values(), default=0) + 1


class Vocabulary:
    """Lookup tables and settings for the encoder and decoder, parsed from tokenizer JSON.

    Normalisation and pre-tokenization are delegated to the tokenizers library because they depend
    on its Unicode tables. Merging and decoding are implemented here.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        decoder = (spec["decoder"] or {}).get("type")
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        is_plain_bpe = model["type"] == "BPE" and not any(
            map(model.get, unsupported_options)
        )
        if not (
            is_plain_bpe
            and supports_word_caching(spec)
            and decoder in (None, "ByteLevel")
        ):
            raise ValueError("Only plain byte-level BPE tokenizers can be streamed.")

        ids = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        ranks = {left + right: rank for rank, (left, right) in enumerate(merges)}
        if any(
            ranks.get(part, -1) > rank
            for rank, pair in enumerate(merges)
            for part in pair
        ):
            raise ValueError("A merge comes before one that makes its parts.")
        self.lookahead = compute_required_lookahead(merges)
        self._ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        }
        self._products = [ids[left + right] for left, right in merges]

        unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        alphabet = [
            chr(256 + unprintable.index(b) if b in unprintable else b)
            for b in range(256)
        ]
        self._inner_ids = [ids[char] for char in alphabet]
        self._final_ids = [ids[char + suffix] for char in alphabet]
        self.n_symbols = {token_id: len(token) for token, token_id in ids.items()}

        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        special_tokens = sorted(self.special_ids, key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self.longest_special = max(map(len, special_tokens), default=1)
        spec_without_merges = spec | {"model": model | {"vocab": {}, "merges": []}}
        tokenizer = Tokenizer.from_str(json.dumps(spec_without_merges))
        self.normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str

        # A tokenizer without a decoder outputs its tokens verbatim, separated by spaces.
        self.separator = b"" if decoder else b" "
        char_to_byte = (
            {char: byte for byte, char in enumerate(alphabet)} if decoder else {}
        )
        bytes_by_id = [b""] * (max((ids | self.special_ids).values()) + 1)
        for token, token_id in (ids | self.special_ids).items():
            is_byte_level = all(char in char_to_byte for char in token)
            token_bytes = (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )
            bytes_by_id[token_id] = self.separator + token_bytes
        self.spellings = pa.array(bytes_by_id, pa.binary())

    def merged(self, symbols: bytes, ends_word: bool) -> list[int]:
        """Apply BPE merges in rank order, leftmost first on ties, and return the token ids."""
        ids = [self._inner_ids[symbol] for symbol in symbols]
        get_rank = self._ranks.get
        if ends_word:
            ids[-1] = self._final_ids[symbols[-1]]
        ranks = [*map(get_rank, pairwise(ids), repeat(_NO_MERGE)), _NO_MERGE]
        while (best_rank := min(ranks)) != _NO_MERGE:
            pos = ranks.index(best_rank)
            ids[pos] = merged_id = self._products[best_rank]
            del ids[pos + 1], ranks[pos]
            if pos:
                ranks[pos - 1] = get_rank((ids[pos - 1], merged_id), _NO_MERGE)
            if pos + 1 < len(ids):
                ranks[pos] = get_rank((merged_id, ids[pos + 1]), _NO_MERGE)
        return ids


class Encoder:
    """Streaming BPE encoder with three stages, each buffering only what later input could change.

    ``_raw`` holds text that may still form a special token or gain a combining mark, ``_normal``
    holds normalised text that may still split differently, and ``_word`` holds the unstable tail of
    an incomplete pre-token. Only a contiguous run of combining marks is buffered in full, because
    Unicode normalisation may reorder it.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._raw, self._normal, self._word = "", "", b""

    @property
    def n_held(self) -> int:
        """The number of buffered characters and bytes."""
        return len(self._raw) + len(self._normal) + len(self._word)

    def feed(self, text: str, final: bool = False) -> list[int]:
        """Consume ``text`` and return newly stable ids. ``final`` flushes and resets the state."""
        ids = []
        for start in range(0, len(text) or 1, _BLOCK):
            self._raw += text[start : start + _BLOCK]
            self._find_specials(ids, final and start + _BLOCK >= len(text))
        return ids

    def _find_specials(self, ids: list[int], final: bool) -> None:
        vocabulary = self._vocabulary
        raw = self._raw
        offset = 0
        stable_end = len(raw) if final else len(raw) - vocabulary.longest_special
        while (
            special := vocabulary.special.search(raw, offset)
        ) and special.start() < stable_end:
            self._split(ids, raw[offset : special.start()], True)
            ids.append(vocabulary.special_ids[special[0]])
            offset = special.end()
        if not final:
            candidate_ends = range(stable_end, max(stable_end - _BLOCK, offset), -1)
            stable_end = next(
                (pos for pos in candidate_ends if not _may_combine(raw[pos])), offset
            )
        self._raw = raw[stable_end:]
        self._split(ids, raw[offset:stable_end], final)

    def _split(self, ids: list[int], raw: str, final: bool) -> None:
        text = self._normal + self._vocabulary.normalise(raw)
        self._normal = ""
        for _, (start, end) in self._vocabulary.split(text):
            if not final and end + _PATTERN_LOOKAHEAD > len(text):
                tail_start = max(start, end - _RUN_TAIL)
                self._merge_open(ids, text[start:tail_start].encode())
                self._normal = text[tail_start:]
                return
            ids += self._vocabulary.merged(self._word + text[start:end].encode(), True)
            self._word = b""

    def _merge_open(self, ids: list[int], symbols: bytes) -> None:
        """Emit the tokens of an incomplete pre-token that have enough lookahead to be stable."""
        vocabulary = self._vocabulary
        word = self._word + symbols
        offset = 0
        if len(word) > 2 * vocabulary.lookahead:
            for token_id in vocabulary.merged(word, False):
                if offset + vocabulary.n_symbols[token_id] + vocabulary.lookahead > len(
                    word
                ):
                    break
                ids.append(token_id)
                offset += vocabulary.n_symbols[token_id]
        self._word = word[offset:]


class Decoder:
    """Streaming decoder from token ids to text.

    Tracks whether a token has been emitted and buffers any incomplete UTF-8 sequence. Invalid
    bytes are replaced with U+FFFD, and unknown ids are skipped.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")
        self._has_begun = False

    def feed(self, ids: np.ndarray, final: bool = False) -> str:
        """Consume ``ids`` and return newly decoded text. ``final`` flushes and resets the state."""
        bytes_by_id = self._vocabulary.spellings
        data, _ = to_buffers(bytes_by_id.take(ids[ids < len(bytes_by_id)]))
        offset = 0 if self._has_begun else len(self._vocabulary.separator)
        self._has_begun = not final and (self._has_begun or len(data) > 0)
        return self._characters.decode(data[offset:].tobytes(), final)


def _may_combine(char: str) -> bool:
    """Return whether normalisation may compose or reorder ``char`` with the preceding character."""
    is_mark_or_unassigned = unicodedata.category(char) in ("Mn", "Mc", "Me", "Cn")
    return is_mark_or_unassigned or ord(char) in _JOINING_JAMO
