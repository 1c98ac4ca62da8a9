"""Packing token sequences into fixed windows by multiway differencing.

The Karmarkar-Karp method keeps partial partitions: each splits some pieces
over the same number of windows.  It takes the two whose fullest and emptiest
windows differ most and merges them with opposing imbalances, the fullest window
of one with the emptiest of the other.  What is left is one partition with
nearly equal windows.  If its fullest window exceeds the capacity, the pieces
are split again over one window more.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from stratarates.llm.tokens import worker_encoder

#: Pieces that one differencing run splits; a run fills about a hundred windows.
GROUP = 512
#: Words in a worker's encoder table, which stays in memory after the task.
TABLE_SIZE = 150_000


def difference(sizes: list[int], n_windows: int) -> list[tuple[int, list[int]]]:
    """Split pieces over windows: for each window its sum and piece numbers.

    Empty windows are left out of a partial partition, so a merge costs as
    much as the windows in use.
    """
    heap = [(-size, i, [(size, [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    order = len(sizes)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]  # fullest window first
        meet = len(a) + len(b) - n_windows
        if meet > 0:  # a's emptiest windows meet b's emptiest, fullest against emptiest
            pairs = zip(a[-meet:], reversed(b[-meet:]))
            merged = a[:-meet] + b[:-meet] + [(x + y, p + q) for (x, p), (y, q) in pairs]
        else:
            merged = a + b
        merged.sort(key=lambda window: -window[0])
        least = merged[-1][0] if len(merged) == n_windows else 0
        heapq.heappush(heap, (least - merged[0][0], order, merged))
        order += 1
    return heap[0][2] if heap else []


def pack(sizes: list[int], capacity: int) -> list[list[int]]:
    """Near-equal windows of at most ``capacity``; no piece may exceed it."""
    n_windows = max(1, -(-sum(sizes) // capacity))
    while True:
        windows = difference(sizes, n_windows)
        if not windows or windows[0][0] <= capacity:
            return [pieces for _, pieces in windows]
        n_windows += 1


PIECES = (
    "doc_id long, start long, length long, ids binary, ids_crc32 long, "
    "doc_tokens long, sequence_id long, offset long"
)


def pack_documents(
    docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int = 4096, keep_ids: bool = True, table_size: int = TABLE_SIZE
) -> DataFrame:
    """Pack whole texts into sequences of at most ``capacity`` tokens.

    Each text's ids, followed by ``end_id``, are cut into full windows and one
    remainder; differencing spreads the remainders over windows.  A row is a
    piece: its document, place in the document, ids (little-endian unsigned 32-bit,
    null without ``keep_ids``), sequence and place in the sequence.  Tasks pack
    what they read, so nothing is shuffled; the upper bits of ``sequence_id``
    are the task's number.  A null text counts as empty and is just the end.
    Rows that repeat a doc_id are documents of their own.

    A worker keeps the ids of up to twice ``table_size`` words.  A larger table encodes
    fewer words anew and takes about 200 bytes more a word.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = worker_encoder(tokenizer_json, drop_space=True, size=table_size), end_id.to_bytes(4, "little")
        sequence = TaskContext.get().partitionId() << 40
        names = [column.split()[0] for column in PIECES.split(", ")]
        out, waiting = [], []

        def add(piece: tuple, offset: int) -> None:
            doc_id, start, ids, total = piece
            out.append((doc_id, start, len(ids) // 4, ids if keep_ids else None, zlib.crc32(ids), total, sequence, offset))

        def spread() -> None:
            nonlocal sequence
            for window in pack([len(piece[2]) // 4 for piece in waiting], capacity):
                offset = 0
                for i in window:
                    add(waiting[i], offset)
                    offset += len(waiting[i][2]) // 4
                sequence += 1
            waiting.clear()

        def flush() -> pd.DataFrame:
            frame = pd.DataFrame(out, columns=names)
            frame["doc_id"] = frame["doc_id"].astype("Int64")
            out.clear()
            return frame

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text) + end
                total, full = len(ids) // 4, len(ids) // 4 // capacity * capacity
                doc_id = None if pd.isna(doc_id) else int(doc_id)
                for start in range(0, full, capacity):
                    add((doc_id, start, ids[4 * start : 4 * (start + capacity)], total), 0)
                    sequence += 1
                if full < total:
                    waiting.append((doc_id, full, ids[4 * full :], total))
                if len(waiting) == GROUP:
                    spread()
                if len(out) >= 2 * GROUP:
                    yield flush()
        spread()
        if out:
            yield flush()
        pa.default_memory_pool().release_unused()

    columns = docs.select(docs["doc_id"].cast("string").alias("doc_id"), "text")
    return columns.mapInPandas(rows, PIECES)
