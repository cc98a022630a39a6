"""The binary token file format, which a trainer can memory-map for random access.

All numbers are little-endian.

    header       an eight-byte magic string, followed by the fields of `Header`
    ids          the concatenated token ids of all documents, two or four bytes each
    boundaries   Elias-Fano: each document's start offset in the ids, plus the final end offset
    doc ids      Elias-Fano: each doc_id minus the first; documents without an id come last

Trailing bytes after the last section are ignored.
"""

import struct
from typing import NamedTuple

import numpy as np

from tallywood.llm.elias_fano import EliasFano

_MAGIC = b"TWTOKEN1"
_HEADER_FORMAT = "<8s4I4q"

HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)


class Header(NamedTuple):
    """Token file metadata. Files are ordered by `task`, then `part`."""

    task: int
    part: int
    id_bytes: int
    n_documents: int
    n_tokens: int
    first_doc_id: int
    last_doc_id: int
    doc_ids_at: int

    @classmethod
    def read(cls, buffer) -> "Header":
        """Parse the header from the start of a file."""
        if bytes(buffer[: len(_MAGIC)]) != _MAGIC:
            raise ValueError("Not a token file")
        return cls(*struct.unpack_from(_HEADER_FORMAT, buffer)[1:])


def serialize_token_file(
    task: int, part: int, ids: np.ndarray, boundaries: np.ndarray, doc_ids: np.ndarray
) -> bytes:
    """Serialize a token file. `doc_ids` are ascending and cover the first `len(doc_ids)` documents."""
    first_id, last_id = (int(doc_ids[0]), int(doc_ids[-1])) if len(doc_ids) else (0, -1)
    encoded_boundaries = EliasFano.of(boundaries).to_bytes()
    encoded_doc_ids = EliasFano.of((doc_ids - first_id).view(np.uint64)).to_bytes()
    doc_ids_offset = HEADER_BYTES + ids.nbytes + len(encoded_boundaries)
    header = Header(
        task,
        part,
        ids.itemsize,
        len(boundaries) - 1,
        len(ids),
        first_id,
        last_id,
        doc_ids_offset,
    )
    return b"".join(
        [
            struct.pack(_HEADER_FORMAT, _MAGIC, *header),
            ids.data,
            encoded_boundaries,
            encoded_doc_ids,
        ]
    )


class TokenFile:
    """A zero-copy, lazily decoded view of a token file buffer, such as an `mmap`."""

    def __init__(self, buffer):
        self.header = header = Header.read(buffer)
        self.ids = np.frombuffer(
            buffer, f"<u{header.id_bytes}", header.n_tokens, HEADER_BYTES
        )
        self.boundaries = EliasFano.from_buffer(buffer, HEADER_BYTES + self.ids.nbytes)
        self._doc_ids = EliasFano.from_buffer(buffer, header.doc_ids_at)

    def __len__(self) -> int:
        return self.header.n_documents

    def __getitem__(self, number: int) -> np.ndarray:
        """Return the token ids of the document at zero-based index `number`."""
        start, end = self.boundaries.select([number, number + 1])
        return self.ids[start:end]

    def doc_ids(self, indices: np.ndarray) -> np.ma.MaskedArray:
        """Return the doc_ids of the documents at `indices`, masked where the id is null."""
        has_id = indices < self._doc_ids.n_values
        doc_ids = np.full(len(indices), self.header.first_doc_id)
        doc_ids[has_id] += self._doc_ids.select(indices[has_id]).view(np.int64)
        return np.ma.array(doc_ids, mask=~has_id)
