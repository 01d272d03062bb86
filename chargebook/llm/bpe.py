"""Encode documents to token ids and decode them with the streaming BPE codec, without a shuffle.

Each document's ids are packed into one binary value as little-endian unsigned 32-bit integers. The
encoder's state resets after every word, so each worker caches the encoded output per word.
"""

import struct
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from chargebook.llm.bpe_stream import Decoder, Encoder, Vocabulary
from chargebook.llm.corpus import select_id_and_text
from chargebook.llm.vocabularies import WorkerSingleton
from chargebook.llm.word_cache import WordCache
from chargebook.llm.words import chunks

ID_TYPE = np.dtype("<u4")

_IDS_PER_STEP = 1 << 16


def encode_documents(
    docs: DataFrame, tokenizer_file: str, decode: bool = False
) -> DataFrame:
    """Tokenize each row into ``(doc_id, n_tokens, ids)``, matching the tokenizers library.

    Special tokens are not added, but any that appear in the text are encoded as such. If ``decode``
    is set, a ``decoded`` column holds the round-tripped text, showing where encoding is lossy.

    Null or empty text produces no tokens, and long text is not truncated. Document ids pass through
    unchanged, so duplicate rows produce duplicate results. Other columns are not read, and empty
    input returns no rows.
    """
    codec = WorkerSingleton(docs.sparkSession, tokenizer_file, _Codec)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            ids = codec.get().encode(chunk["text"])
            decoded = {"decoded": codec.get().decode(ids)} if decode else {}
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids} | decoded)

    schema = "doc_id long, ids binary" + (", decoded string" if decode else "")
    encoded = select_id_and_text(docs).mapInArrow(encode_batches, schema)
    n_tokens_expr = f"octet_length(ids) DIV {ID_TYPE.itemsize} AS n_tokens"
    return encoded.selectExpr("doc_id", n_tokens_expr, *encoded.columns[1:])


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``(doc_id, ids)`` rows to ``(doc_id, decoded)``. Null ids decode to empty text."""
    codec = WorkerSingleton(encoded.sparkSession, tokenizer_file, _Codec)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "ids"):
            decoded = codec.get().decode(chunk["ids"])
            yield pa.record_batch({"doc_id": chunk["doc_id"], "decoded": decoded})

    ids = encoded.select(
        col("doc_id").cast("long"), coalesce("ids", lit(b"")).alias("ids")
    )
    return ids.mapInArrow(decode_batches, "doc_id long, decoded string")


def _encode_words(vocabulary: Vocabulary, words: list[str]) -> list[bytes]:
    encoder = Encoder(vocabulary)
    encoded = (encoder.feed(word, final=True) for word in words)
    return [struct.pack(f"<{len(ids)}I", *ids) for ids in encoded]


class _Codec:
    """Encoder and decoder for one vocabulary, operating on Arrow arrays."""

    def __init__(self, tokenizer_json: str):
        self._vocabulary = Vocabulary(tokenizer_json)
        self.encode = WordCache(partial(_encode_words, self._vocabulary)).encode

    def decode(self, encoded: pa.Array) -> pa.Array:
        decoder = Decoder(self._vocabulary)

        def decode_ids(ids: np.ndarray) -> str:
            return "".join(
                decoder.feed(
                    ids[pos : pos + _IDS_PER_STEP],
                    final=pos + _IDS_PER_STEP >= len(ids),
                )
                for pos in range(0, len(ids), _IDS_PER_STEP)
            )

        texts = [decode_ids(np.frombuffer(ids.as_buffer(), ID_TYPE)) for ids in encoded]
        return pa.array(texts, pa.string())
