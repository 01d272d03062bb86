"""Cache token ids per word, for tokenizers that encode each word independently."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chargebook.llm.words import from_buffers, is_space, to_buffers

# Normalizer and pre-tokenizer configs, in tokenizer file format, that are known never to merge a
# word with its trailing whitespace.
_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_SPLIT_DROPPING_SPACE = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_WORDS_PER_CALL = 20_000


def supports_word_caching(spec: dict) -> bool:
    """Return whether a parsed tokenizer config is byte-level and encodes words independently."""

    def get_steps(stage: str, list_key: str) -> list[dict]:
        return spec[stage].get(list_key, [spec[stage]]) if spec.get(stage) else []

    normalizers = get_steps("normalizer", "normalizers")
    *splits, last_step = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    if last_step.get("type") != "ByteLevel" or last_step["add_prefix_space"]:
        return False
    if last_step.get("use_regex", True):
        is_supported = not splits and all(
            step in _NORMALIZERS[:2] for step in normalizers
        )
    else:
        is_supported = splits == [_SPLIT_DROPPING_SPACE] and all(
            s in _NORMALIZERS for s in normalizers
        )
    return is_supported and all(
        token["content"].split() == [token["content"]]
        and not any(
            token[option]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
        for token in spec["added_tokens"]
    )


class WordCache:
    """A text encoder that caches token ids per word and calls ``encode_words`` only on misses.

    Words include their leading whitespace, and token ids are stored as bytes. When the cache
    exceeds ``max_bytes``, the least frequently used half is evicted.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], list[bytes]],
        max_bytes: int = 48 << 20,
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text as a binary array."""
        data, text_offsets = to_buffers(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = from_buffers(data, word_offsets, pa.string()).dictionary_encode()
        ids, id_offsets = to_buffers(
            self._look_up(words.dictionary).take(words.indices)
        )
        return from_buffers(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        # It is cheaper to build the hash table on the requested words and probe with the larger cache.
        request_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(request_indices >= 0)
        self._uses[hits] += 1
        cache_indices = np.full(len(words), -1)
        cache_indices[request_indices[hits]] = hits

        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        batches = (
            misses[i : i + _WORDS_PER_CALL]
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        new_ids = [
            pa.array(self._encode_words(batch.to_pylist()), pa.binary())
            for batch in batches
        ]
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        self._uses = np.append(self._uses, np.zeros(len(misses), np.int32))

        token_ids = self._ids.take(cache_indices)
        while self._words.nbytes + self._ids.nbytes > self._max_bytes:
            keep_indices = np.argsort(self._uses, kind="stable")[
                len(self._uses) // 2 + 1 :
            ]
            self._words, self._ids = self._words.take(keep_indices), self._ids.take(
                keep_indices
            )
            self._uses = self._uses[keep_indices] // 2
        return token_ids


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the text boundaries and the offsets where whitespace follows known non-whitespace."""
    spaces = is_space(data)
    ends = np.flatnonzero(spaces[1:] & ~spaces[:-1]) + 1
    may_follow_space = (data[ends - 1] >= 0x80) & np.isin(
        data[ends - 2], _WIDE_SPACE_BYTES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[ends[~may_follow_space]] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
