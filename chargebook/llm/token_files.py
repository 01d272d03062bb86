"""File format of a token store. All numbers are little-endian.

- ``shards/<n>.bin``: raw token ids, concatenated document by document, suitable for memory mapping.
- ``index/<n>.bin``: covers the keys whose CRC-32 modulo the number of parts is n. Contains the key
  count as 8 bytes, the pilots of their minimal perfect hash function, and one ``INDEX_ENTRY_TYPE``
  record per slot. Keys themselves are not stored; a fingerprint in each entry rejects unknown keys.
- ``manifest.json``: the size of a token id and the number of index parts. It is written last.
"""

import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash

from chargebook.llm.perfect_hash import (
    PILOT_TYPE,
    bucket_of,
    find_pilots,
    n_buckets,
    slot_of,
)
from chargebook.llm.words import concat_ranges, run_offsets
from chargebook.sources.file_streams import resolve_file_system

# ``start`` is a document's token offset in the whole store, and ``offset`` is relative to its shard.
LOCATION_FIELDS = ("start", "offset", "shard", "n_tokens")
INDEX_ENTRY_TYPE = np.dtype(
    [("fingerprint", "<u8"), *zip(LOCATION_FIELDS, ("<u8", "<u8", "<u4", "<u4"))]
)

# Documents that start within the same block of this many ids are fetched in a single read.
IDS_PER_BLOCK = 1 << 18

_HEADER_BYTES = 8


@dataclass(frozen=True)
class TokenFiles:
    """Reader and writer for the files under ``folder``, usable from any process with access to it."""

    folder: str
    id_bytes: int
    n_index_parts: int = 0

    @classmethod
    def at(cls, folder: str) -> Self:
        """Open a completed store by reading its manifest."""
        fs, root = resolve_file_system(folder)
        with fs.open_input_stream(f"{root}/manifest.json") as manifest:
            return cls(folder, **json.loads(manifest.read()))

    @property
    def id_type(self) -> np.dtype:
        """The dtype of the token ids in the shards."""
        return np.dtype(f"<u{self.id_bytes}")

    def write_manifest(self) -> None:
        """Write the manifest, marking the store as complete."""
        manifest = {"id_bytes": self.id_bytes, "n_index_parts": self.n_index_parts}
        with self._created("manifest.json") as file:
            file.write(json.dumps(manifest).encode())

    def new_shard(self, shard: int):
        """Return a context manager for a shard's output stream, committed only on success."""
        return self._created(_file_name("shards", shard))

    def write_index_part(self, part: int, keys: list[str], locations: pa.Table) -> None:
        """Write an index part that maps keys to document locations. Keys must be distinct."""
        hashes = _hash_keys(keys)
        pilots = find_pilots(hashes)
        slots = slot_of(hashes, pilots[bucket_of(hashes, len(keys))], len(keys))
        entries = np.zeros(len(keys), INDEX_ENTRY_TYPE)
        entries["fingerprint"][slots] = hashes[:, 1]
        for field in LOCATION_FIELDS:
            entries[field][slots] = locations[field].to_numpy()
        with self._created(_file_name("index", part)) as file:
            file.write(len(keys).to_bytes(_HEADER_BYTES, "little") + pilots.tobytes())
            file.write(entries.tobytes())

    def find_all(self, part: int, keys: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the keys found in an index part, and their entries. Reads the whole part."""
        with self._index_part(part) as (file, n_keys):
            if not n_keys:
                return np.zeros(len(keys), bool), np.zeros(0, INDEX_ENTRY_TYPE)
            pilots = np.frombuffer(
                file.read(n_buckets(n_keys) * PILOT_TYPE.itemsize), PILOT_TYPE
            )
            entries = np.frombuffer(file.read(), INDEX_ENTRY_TYPE)
        hashes = _hash_keys(keys)
        candidates = entries[slot_of(hashes, pilots[bucket_of(hashes, n_keys)], n_keys)]
        is_match = candidates["fingerprint"] == hashes[:, 1]
        return is_match, candidates[is_match]

    def get(self, key: str) -> np.ndarray | None:
        """Return a document's token ids, or ``None``, in four small reads regardless of store size."""
        hashes = _hash_keys([key])
        with self._index_part(zlib.crc32(key.encode()) % self.n_index_parts) as (
            file,
            n_keys,
        ):
            if not n_keys:
                return None
            pilot = _read_array(
                file, PILOT_TYPE, bucket_of(hashes, n_keys)[0], 1, _HEADER_BYTES
            )
            entries_offset = _HEADER_BYTES + n_buckets(n_keys) * PILOT_TYPE.itemsize
            (entry,) = _read_array(
                file,
                INDEX_ENTRY_TYPE,
                slot_of(hashes, pilot, n_keys)[0],
                1,
                entries_offset,
            )
        if entry["fingerprint"] != hashes[0, 1]:
            return None
        with self._opened(_file_name("shards", entry["shard"])) as file:
            return _read_array(file, self.id_type, entry["offset"], entry["n_tokens"])

    def read_documents(
        self, shard: int, offsets: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return the concatenated token ids of documents in a shard. Offsets must be ascending."""
        pieces = []
        with self._opened(_file_name("shards", shard)) as file:
            for first, end in pairwise(run_offsets(offsets // IDS_PER_BLOCK)):
                starts, lengths = offsets[first:end] - offsets[first], sizes[first:end]
                block = _read_array(
                    file, self.id_type, offsets[first], starts[-1] + lengths[-1]
                )
                pieces.append(block[concat_ranges(starts, lengths)])
        return np.concatenate(pieces)

    @contextmanager
    def _index_part(self, part: int) -> Iterator[tuple[pa.NativeFile, int]]:
        with self._opened(_file_name("index", part)) as file:
            yield file, int.from_bytes(file.read(_HEADER_BYTES), "little")

    def _opened(self, name: str) -> pa.NativeFile:
        fs, root = resolve_file_system(self.folder)
        return fs.open_input_file(f"{root}/{name}")

    @contextmanager
    def _created(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a hidden temporary file unique to this attempt, and rename it on success.

        All attempts at a file write the same bytes, so it does not matter which finishes last.
        """
        fs, root = resolve_file_system(self.folder)
        folder, _, basename = f"{root}/{name}".rpartition("/")
        fs.create_dir(folder)
        temp_path = f"{folder}/.{basename}.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as file:
            yield file
        fs.move(temp_path, f"{root}/{name}")


def _file_name(subdir: str, number: int) -> str:
    return f"{subdir}/{number:07d}.bin"


def _hash_keys(keys: Iterable[str]) -> np.ndarray:
    digests = b"".join(xxhash.xxh3_128_digest(key.encode()) for key in keys)
    return np.frombuffer(digests, "<u8").reshape(-1, 2)


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, start: int, n: int, byte_offset: int = 0
) -> np.ndarray:
    data = file.read_at(
        int(n) * dtype.itemsize, byte_offset + int(start) * dtype.itemsize
    )
    return np.frombuffer(data, dtype, int(n))
