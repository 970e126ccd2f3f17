"""Text columns as the operators' Python tasks read them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

#: Bytes of text that a task works on at once, so that its memory doesn't grow with the batch.
SLICE_BYTES = 4 << 20


def utf8(column: pa.Array) -> tuple[memoryview, np.ndarray]:
    """The bytes of all texts laid end to end, and where each begins; null is empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return memoryview(data if data is not None else b""), offsets


def text_slices(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch in slices of neighbouring rows with about SLICE_BYTES of text, one row at least."""
    _, offsets = utf8(batch.column(text))
    at = 0
    while at < batch.num_rows:
        until = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES)) - 1)
        yield batch.slice(at, until - at)
        at = until


#: How a packed text begins; no UTF-8 text has a byte like its second one after the first.
PACKED_BEGIN = bytes.fromhex("28B52FFD")


@F.arrow_udf(BinaryType())
def packed_text(texts: pa.Array) -> pa.Array:
    """Each text compressed by itself, for texts that a shuffle moves; null stays null."""
    pack = zstandard.ZstdCompressor(level=1).compress
    return pa.array((None if t is None else pack(t) for t in map(pa.BinaryScalar.as_py, texts.cast(pa.binary()))), pa.binary())


def unpacked_slices(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """What text_slices gives, for a batch whose texts are bytes, packed or plain. Sizes count as unpacked."""
    unpack, at = zstandard.ZstdDecompressor().decompress, batch.schema.get_field_index(text)
    begin, held, texts = 0, 0, []
    for row, packed in enumerate(batch.column(at), 1):
        data = packed.as_py()
        texts.append(unpack(data) if data and data.startswith(PACKED_BEGIN) else data)
        held += len(texts[-1] or b"")
        if held >= SLICE_BYTES or row == batch.num_rows:
            yield batch.slice(begin, row - begin).set_column(at, text, pa.array(texts, pa.binary()).cast(pa.string()))
            begin, held, texts = row, 0, []


def lists_of(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """A list for each row, of the next ``sizes[i]`` values."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values) if isinstance(values, np.ndarray) else values)
