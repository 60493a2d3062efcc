"""Text columns as byte arrays: what the numpy parts of the operators share.

Spark hands tasks Arrow batches. A batch is taken apart into runs of documents of about
``RUN_BYTES`` bytes, so that the numpy temporaries, several times the size of the text, stay
small whatever the batch size; a longer document makes a run of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RUN_BYTES = 1 << 20

#: Bytes with A-Z in lower case, for bytes.translate().
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def text_runs(column: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs: first row, the run's UTF-8 bytes, offsets of its documents.

    NULL counts as the empty text. There is one offset more than there are documents.
    """
    if not len(column):
        return
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + run_bytes, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word, and for each document the number of words before it.

    Words are runs of bytes other than ASCII white space; none spans two documents.
    """
    word = ~IS_SPACE[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    begins = offsets[:-1][np.diff(offsets) > 0]
    first[begins] = word[begins]
    starts = np.flatnonzero(first)
    return starts, np.searchsorted(starts, offsets)


def releasing(run: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``run`` for mapInArrow, with its freed memory given back to the system when a task ends.

    Python workers outlive their tasks, and would otherwise keep the most that any task needed.
    """

    def released(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
                pool.release_unused()

    return released
