"""Arrays and word lists packed into binary columns, and rows of Arrow tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def squeeze(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def stretch(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers with bytes of equal weight side by side, which compresses small ones well."""
    return squeeze(np.ascontiguousarray(numbers, "<i8").view(np.uint8).reshape(-1, 8).T.tobytes())


def unpack(data: bytes, rows: int = 1) -> np.ndarray:
    numbers = np.frombuffer(stretch(data), np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()
    return numbers if rows == 1 else numbers.reshape(rows, -1)


def row_dicts(table: pa.Table | pa.RecordBatch) -> Iterator[dict]:
    for i in range(table.num_rows):
        yield {name: table.column(name)[i].as_py() for name in table.schema.names}


def to_table(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "double": pa.float64(), "array<long>": pa.list_(pa.int64())}
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.table({name: pa.array(c, kinds[kind]) for (name, kind), c in zip(fields, columns)})


def dealt(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket that occurs, with its places in their order."""
    if len(bucket):
        order = np.argsort(bucket, kind="stable")
        for places in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
            yield int(bucket[places[0]]), places
