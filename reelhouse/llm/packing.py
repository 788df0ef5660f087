"""Documents packed into training sequences of a fixed length, in their order.

The documents of a partition form one stream of tokens, cut into windows of at most LENGTH
tokens. A dynamic programme picks the cuts: every window pays for its padding, and a cut
inside a document pays a penalty, small after a sentence and larger elsewhere. The best
start of each window is the minimum over a sliding range, kept in a monotone queue, so the
work is linear in the number of possible cuts. Nothing is shuffled: partitions are packed
where they are read, in runs of bounded size.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import default_vocabulary, token_ids, vocabulary

LENGTH = 2048
END_ID = 1
#: What a cut costs, in tokens of padding: after a sentence, and in its middle.
SENTENCE_CUT = 8
INNER_CUT = 24
#: Tokens packed together; a run's last window may be short.
RUN_TOKENS = 1 << 20
#: Texts tokenised at a time.
TEXTS = 64


@cache
def _ends_sentence(path: str) -> np.ndarray:
    tokens = vocabulary(path)
    ends = np.zeros(max(tokens.values(), default=0) + 2, dtype=bool)
    ends[[i for token, i in tokens.items() if token.endswith((b".", b"!", b"?", b"\n"))]] = True
    return ends


def possible_cuts(ids: np.ndarray, ends: np.ndarray, document_ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a window may end, and what cutting there costs; the stream's end is the last."""
    sentence = np.flatnonzero(ends[ids]) + 1
    places = np.unique(np.concatenate([sentence, document_ends]))
    gaps = np.diff(places, prepend=0)
    long = np.flatnonzero(gaps > length // 32)
    inner = [np.arange(places[i] - gaps[i] + length // 32, places[i], length // 32) for i in long]
    every = np.unique(np.concatenate([places, *inner]))
    cost = np.full(len(every), INNER_CUT)
    cost[np.searchsorted(every, sentence)] = SENTENCE_CUT
    cost[np.searchsorted(every, document_ends)] = 0
    return every, cost


def best_cuts(places: np.ndarray, cost: np.ndarray, length: int) -> list[int]:
    """The window ends that minimise padding plus cut penalties.

    best[j] = cost[j] + min over i of best[i] + length - (place[j] - place[i]), where window
    (i, j] fits. The part that depends on i alone is best[i] + place[i], whose minimum over the
    windows that still fit stands at the front of the queue.
    """
    at, pay = [0, *places.tolist()], [0, *cost.tolist()]
    came = [0] * len(at)
    queue = deque([(0, 0)])
    for j in range(1, len(at)):
        while at[j] - at[queue[0][1]] > length:
            queue.popleft()
        least, came[j] = queue[0]
        # best[j] + place[j]: the window's own place cancels out.
        value = pay[j] + least + length
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = came[j]
    return cuts[::-1]


def _pieces(documents: list[tuple[int | None, np.ndarray]], ends: np.ndarray, length: int, sequence: int):
    """(id, start, ids, document tokens, sequence, offset) of every piece of a run."""
    stream = np.concatenate([ids for _, ids in documents])
    lasts = np.cumsum([len(ids) for _, ids in documents])
    cuts = best_cuts(*possible_cuts(stream, ends, lasts, length), length)
    k = opened = at = 0
    for name, ids in documents:
        first, last = at, at + len(ids)
        while at < last:
            stop = min(last, cuts[k])
            yield name, at - first, ids[at - first : stop - first], len(ids), sequence + k, at - opened
            at = stop
            if at == cuts[k]:
                k, opened = k + 1, at


def pack_documents(
    docs: DataFrame, vocabulary_path: str | None = None, length: int = LENGTH, with_ids: bool = True, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece of a document: id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset and, unless left out, the token ids.

    Every document ends with END_ID; a null or empty text is that token alone. Each token is in
    one piece, and a sequence's pieces follow each other without gaps. A sequence id holds the
    number of the input partition in its upper bits. Repeated rows are packed each.
    """
    path = vocabulary_path or default_vocabulary()
    schema = "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long" + ", ids array<int>" * with_ids

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = _ends_sentence(path)
        sequence = TaskContext.get().partitionId() << 32
        run: list[tuple[int | None, np.ndarray]] = []
        tokens = 0

        def flushed() -> pa.RecordBatch:
            nonlocal sequence, tokens
            rows = list(_pieces(run, ends, length, sequence))
            sequence = rows[-1][4] + 1
            run.clear()
            tokens = 0
            names, starts, ids, totals, sequences, offsets = zip(*rows)
            columns = [names, starts, [len(i) for i in ids], [zlib.crc32(i.astype("<u4").tobytes()) for i in ids], totals, sequences, offsets]
            arrays = [pa.array(c, pa.int64()) for c in columns]
            if with_ids:
                bounds = np.concatenate([[0], np.cumsum(columns[2])]).astype(np.int32)
                arrays.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids).astype(np.int32))))
            fields = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
            return pa.RecordBatch.from_arrays(arrays, names=fields[: len(arrays)])

        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS):
                part = batch.slice(first, TEXTS)
                for name, ids in zip(part["id"].to_pylist(), token_ids(part["text"].to_pylist(), path)):
                    run.append((name, np.append(ids, np.uint32(END_ID))))
                    tokens += len(ids) + 1
                    if tokens >= RUN_TOKENS:
                        yield flushed()
        if run:
            yield flushed()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(packed, schema).withColumnRenamed("id", id_col)
