"""CRC-32C of many records at once, as record files for training use it."""

from __future__ import annotations

import numpy as np

_BLOCK = 64


def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0x82F63B78), table >> 1).astype(np.uint32)
    return table


_TABLE = _byte_table()


def _shift(tables: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Sums after the zero bytes that ``tables`` stands for."""
    return (tables[0][sums & 255] ^ tables[1][(sums >> 8) & 255]
            ^ tables[2][(sums >> 16) & 255] ^ tables[3][sums >> 24])


def _block_shift() -> np.ndarray:
    sums = np.arange(256, dtype=np.uint32)[None, :] << np.array([[0], [8], [16], [24]], np.uint32)
    for _ in range(_BLOCK):
        sums = _TABLE[sums & 255] ^ (sums >> 8)
    return sums


_BLOCK_SHIFT = _block_shift()


def crc32c(records: list[bytes]) -> np.ndarray:
    """CRC-32C of each record.

    Zero bytes before a message leave its plain remainder as it is, so all
    records are padded in front to whole blocks, and the blocks of all
    records are summed in step, then joined pairwise.
    """
    sizes = np.array([len(record) for record in records], np.int64)
    if not len(sizes):
        return np.empty(0, np.uint32)
    blocks = np.maximum(1, -(-np.maximum(sizes, 4) // _BLOCK))
    padded = bytearray(int(blocks.sum()) * _BLOCK)
    ends = blocks.cumsum() * _BLOCK
    for record, end, size in zip(records, ends.tolist(), sizes.tolist()):
        padded[end - size:end] = record
    data = np.frombuffer(padded, np.uint8).copy()
    long = sizes >= 4  # the first four bytes take the starting value
    for at in range(4):
        data[(ends - sizes)[long] + at] ^= 255
    columns = np.ascontiguousarray(data.reshape(-1, _BLOCK).T)
    sums = np.zeros(columns.shape[1], np.uint32)
    for column in columns:
        sums = _TABLE[(sums ^ column) & 255] ^ (sums >> 8)
    tables = _BLOCK_SHIFT
    while len(sums) > len(records):
        odd = blocks & 1
        starts = (blocks + odd).cumsum() - blocks
        even = np.zeros(int((blocks + odd).sum()), np.uint32)
        even[np.arange(len(sums)) + np.repeat(starts - (blocks.cumsum() - blocks), blocks)] = sums
        sums = _shift(tables, even[0::2]) ^ even[1::2]
        blocks = (blocks + odd) // 2
        tables = np.stack([_shift(tables, table) for table in tables])
    for at in np.flatnonzero(~long):
        value = 0xFFFFFFFF
        for byte in records[at]:
            value = int(_TABLE[(value ^ byte) & 255]) ^ (value >> 8)
        sums[at] = value
    return sums ^ np.uint32(0xFFFFFFFF)


def masked(sums: np.ndarray) -> np.ndarray:
    """The form in which record files store checksums: rotated right by 15
    bits plus a constant, so that data holding checksums can be summed."""
    return (sums >> 15 | sums << 17) + np.uint32(0xA282EAD8)
