"""The token shard file format, which gives a trainer random access to token ids without Spark.

    blocks          the concatenated token ids of all documents, encoded as ``pfor`` blocks
    block index     int64: the start offset of each block, followed by the end offset of the last
    documents       per document: int64 doc_id, a validity byte (0 if doc_id is null), int64 end offset in tokens
    footer          int64 number of blocks, int64 number of documents, the magic bytes ``PFORIDS1``

All numbers are little-endian. Files are identified by URIs that ``pyarrow.fs`` can open.
"""

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from panelwise.llm.batches import lengths_to_offsets
from panelwise.llm.pfor import BLOCK_SIZE, decode_blocks, encode_blocks
from panelwise.llm.tokenizing import TOKEN_ID_DTYPE

_MAGIC_BYTES = b"PFORIDS1"
_FOOTER_FORMAT = "<qq8s"
_BLOCK_OFFSET_DTYPE = np.dtype("<i8")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("end", "<i8")])

# A batch of tokenized documents: (doc_ids, concatenated token ids, per-document offsets into the token ids).
EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_shard(
    uri: str, batches: Iterator[EncodedBatch], token_limit: int, percentile: float
) -> tuple[int, int]:
    """Write batches until the input is exhausted or ``token_limit`` is reached; return the document and token counts.

    The shard is written to a temporary file and renamed when complete, so failed or duplicate task attempts are safe.
    """
    file_system, path = FileSystem.from_uri(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    doc_entries = []
    block_sizes = []
    n_tokens = 0
    buffered_ids = np.empty(0, TOKEN_ID_DTYPE)
    with file_system.open_output_stream(temp_path, compression=None) as stream:

        def write_blocks(token_ids: np.ndarray) -> None:
            encoded, block_offsets = encode_blocks(token_ids, percentile)
            stream.write(encoded)
            block_sizes.append(np.diff(block_offsets))

        for doc_ids, token_ids, offsets in batches:
            fields = [doc_ids.fill_null(0), doc_ids.is_valid(), n_tokens + offsets[1:]]
            doc_entries.append(
                np.rec.fromarrays(
                    [np.array(field) for field in fields], dtype=_DOCUMENT_DTYPE
                )
            )
            n_tokens += len(token_ids)
            buffered_ids = np.concatenate([buffered_ids, token_ids])
            full_blocks, buffered_ids = np.split(
                buffered_ids, [len(buffered_ids) // BLOCK_SIZE * BLOCK_SIZE]
            )
            write_blocks(full_blocks)
            if n_tokens >= token_limit:
                break
        write_blocks(buffered_ids)
        block_starts = lengths_to_offsets(np.concatenate(block_sizes))
        doc_index = np.concatenate(doc_entries)
        stream.write(
            block_starts.astype(_BLOCK_OFFSET_DTYPE).tobytes() + doc_index.tobytes()
        )
        stream.write(
            struct.pack(
                _FOOTER_FORMAT, len(block_starts) - 1, len(doc_index), _MAGIC_BYTES
            )
        )
    file_system.move(temp_path, path)
    return len(doc_index), n_tokens


class TokenShard:
    """A reader for one shard file. ``doc_ids`` lists its documents, and ``offsets`` holds their token boundaries."""

    def __init__(self, uri: str):
        file_system, path = FileSystem.from_uri(uri)
        self._file = file_system.open_input_file(path)
        footer_offset = self._file.size() - struct.calcsize(_FOOTER_FORMAT)
        footer = self._file.read_at(
            struct.calcsize(_FOOTER_FORMAT), max(footer_offset, 0)
        )
        if footer_offset < 0 or not footer.endswith(_MAGIC_BYTES):
            self._file.close()
            raise ValueError(f"{uri} is not a whole file of token ids")
        n_blocks, n_documents, _ = struct.unpack(_FOOTER_FORMAT, footer)
        doc_index_offset = footer_offset - n_documents * _DOCUMENT_DTYPE.itemsize
        block_index_offset = (
            doc_index_offset - (n_blocks + 1) * _BLOCK_OFFSET_DTYPE.itemsize
        )
        doc_index = self._read(doc_index_offset, footer_offset, _DOCUMENT_DTYPE)
        self._block_starts = self._read(
            block_index_offset, doc_index_offset, _BLOCK_OFFSET_DTYPE
        )
        self.doc_ids = pa.array(doc_index["doc_id"].copy(), mask=~doc_index["has_id"])
        self.offsets = np.concatenate([[0], doc_index["end"]])

    def __enter__(self) -> "TokenShard":
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.offsets[-1]:
            raise IndexError(
                f"the file has {self.offsets[-1]} ids, not those from {start} to {stop}"
            )
        first_block = start // BLOCK_SIZE
        bounds = self._block_starts[first_block : -(-stop // BLOCK_SIZE) + 1]
        decoded = decode_blocks(
            self._read(bounds[0], bounds[-1], np.uint8), bounds[:-1] - bounds[0]
        )
        return decoded[
            start - first_block * BLOCK_SIZE : stop - first_block * BLOCK_SIZE
        ]

    def _read(self, start: int, stop: int, dtype: np.dtype) -> np.ndarray:
        return np.frombuffer(self._file.read_at(stop - start, start), dtype)
