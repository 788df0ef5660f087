"""SentencePiece encoding as a max-plus parallel scan, and decoding.

The encoding of a text is its most probable path of vocabulary pieces (the unigram rule; on
equal scores the longer last piece wins). The vocabulary comes with merge ranks and not with
probabilities, so a piece's probability is taken to fall as one over its rank. The ids may
therefore differ from those of repeated merging; decoding restores every text exactly. Scores
are logarithms of probabilities: they add up along a path, and
the best of several paths is their maximum, so a stretch of text acts on the paths that
enter it like a matrix in the max-plus algebra:

1. No piece leads from another character into a word mark, so every path has a node before
   each word. Words are stretches of their own, and equal words are solved once per block.
2. A longer stretch is split into chunks. A path may enter a chunk after any piece that
   crosses its border; every possible entry is a lane of its own, and the lanes' results form
   the chunk's transfer matrix from entry to exit.
3. The matrices are combined pairwise, which gives the best entry of every chunk, and all
   chunks are traced back independently.

Characters outside the vocabulary become byte pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bytescan import text_blocks

MARK = 0x2581
CHUNK = 64
BLOCK = 4 << 20
#: What a character outside the vocabulary costs beyond the worst piece.
UNKNOWN_COST = 10.0
NEVER = -1e300
_BASE = np.uint64(0x9E3779B97F4A7C15)


def default_pieces() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Vocabulary:
    """The ordinary pieces in two hash tables (the second holds what collides in the first)."""

    BITS = 20

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        texts = [model.id_to_piece(i) for i in range(n)]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        plain = [i for i in range(n) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        ranks = np.arange(1, len(plain) + 1)
        self.scores = np.zeros(n)
        # Multiples of 2**-16 add up without rounding, so equal paths have equal scores.
        self.scores[plain] = np.round((-np.log(ranks) - np.log((1 / ranks).sum())) * 65536) / 65536
        self.unknown = float(self.scores[plain].min()) - UNKNOWN_COST
        self.longest = max(len(texts[i]) for i in plain)
        keys = np.array([self.key(texts[i]) for i in plain], dtype=np.uint64)
        self.tables = []
        left, ids = keys, np.array(plain)
        while len(left):
            factor = np.uint64(0xD6E8FEB86659FD93 + 2 * len(self.tables))
            slot = ((left * factor) >> np.uint64(64 - self.BITS)).astype(np.int64)
            table_keys, table_ids = np.zeros(1 << self.BITS, dtype=np.uint64), np.full(1 << self.BITS, -1, dtype=np.int32)
            _, first = np.unique(slot, return_index=True)
            table_keys[slot[first]], table_ids[slot[first]] = left[first], ids[first]
            self.tables.append((factor, table_keys, table_ids))
            rest = np.ones(len(left), dtype=bool)
            rest[first] = False
            left, ids = left[rest], ids[rest]
        surfaces = [b""] * n
        for i in plain:
            surfaces[i] = texts[i].replace(chr(MARK), " ").encode()
        for b, i in enumerate(self.byte_ids):
            surfaces[i] = bytes([b])
        self.sizes = np.array([len(s) for s in surfaces])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.surface = np.frombuffer(b"".join(surfaces), dtype=np.uint8)

    @staticmethod
    def key(text: str) -> int:
        value = 0
        for c in text:
            value = (value * int(_BASE) + ord(c)) & 0xFFFFFFFFFFFFFFFF
        return value

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Piece ids, -1 where there is none."""
        found = np.full(keys.shape, -1, dtype=np.int32)
        for factor, table_keys, table_ids in self.tables:
            slot = ((keys * factor) >> np.uint64(64 - self.BITS)).astype(np.int64)
            np.copyto(found, table_ids[slot], where=table_keys[slot] == keys)
        return found


@cache
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def solve_lanes(v: Vocabulary, points: np.ndarray, starts: np.ndarray, ends: np.ndarray, limits: np.ndarray, entries: np.ndarray):
    """Best paths through ``points[start:end]`` from the node ``entry`` characters in, for all lanes at once.

    A last piece may cross the end up to ``limit``. Returns per lane and position the score, and
    the last piece's length and id (-1: an unknown character).
    """
    lanes, width = len(starts), int((limits - starts).max(initial=0))
    at = np.minimum(starts[:, None] + np.arange(width), len(points) - 1)
    text = points[at].astype(np.uint64).T
    prefix = np.zeros((width + 1, lanes), dtype=np.uint64)
    for i in range(width):
        prefix[i + 1] = prefix[i] * _BASE + text[i]
    size, reach = ends - starts, limits - starts
    score = np.full((width + 1, lanes), NEVER)
    score[entries, np.arange(lanes)] = 0
    length = np.zeros((width + 1, lanes), dtype=np.int16)
    piece = np.full((width + 1, lanes), -1, dtype=np.int32)
    power = np.cumprod(np.full(v.longest, _BASE))
    for i in range(1, width + 1):
        for n in range(min(i, v.longest), 0, -1):
            ids = v.find(prefix[i] - prefix[i - n] * power[n - 1])
            gain = np.where(ids >= 0, v.scores[ids], v.unknown if n == 1 else NEVER)
            total = score[i - n] + gain
            # A piece starts before the stretch's end and stops at the limit; the longest comes first.
            better = (total > score[i]) & (i - n < size) & (i <= reach) & (total > NEVER / 2)
            score[i][better] = total[better]
            length[i][better] = n
            piece[i][better] = ids[better]
    return score, length, piece


def _trace(length: np.ndarray, piece: np.ndarray, lanes: np.ndarray, exits: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(lane's place in ``lanes``, node position, piece) of every piece, each lane's in order."""
    own, at, found = np.arange(len(lanes)), exits.copy(), []
    while len(own):
        going = at > entries[own]
        own, at = own[going], at[going]
        found.append((own, at, piece[at, lanes[own]]))
        at = at - length[at, lanes[own]]
    who, where, ids = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 3
    order = np.lexsort((where, who))
    return who[order], where[order], ids[order]


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The max-plus product: the best way through a, then b. It is associative."""
    return (a[:, :, None] + b[None, :, :]).max(axis=1)


def best_states(matrices: list[np.ndarray]) -> list[int]:
    """The state at every border on the best path that enters at 0 and leaves at 0.

    Neighbouring matrices are combined in a tree; going down again, each half's middle state
    follows from the states at its ends.
    """
    levels = [matrices]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([combine(*last[i : i + 2]) if i + 1 < len(last) else last[i] for i in range(0, len(last), 2)])
    borders = [0, 0]
    for level in reversed(levels[:-1]):
        finer = [borders[0]]
        for i in range(0, len(level), 2):
            enter, leave = borders[i // 2], borders[i // 2 + 1]
            if i + 1 < len(level):
                finer.append(int((level[i][enter] + level[i + 1][:, leave]).argmax()))
            finer.append(leave)
        borders = finer
    return borders


def encode_stretches(v: Vocabulary, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(ids, each stretch's number of ids); unknown characters are ids below 0: -1 - code point."""
    ids_of: list[np.ndarray] = []
    who_of: list[np.ndarray] = []
    sizes = ends - starts
    for low, high in ((0, 6), (6, 12), (12, 24), (24, CHUNK)):
        group = np.flatnonzero((sizes > low) & (sizes <= high))
        for part in np.array_split(group, max(1, len(group) // (1 << 15))):
            if len(part):
                entries = np.zeros(len(part), dtype=np.int64)
                _, length, piece = solve_lanes(v, points, starts[part], ends[part], ends[part], entries)
                who, where, ids = _trace(length, piece, np.arange(len(part)), sizes[part], entries)
                ids_of.append(np.where(ids >= 0, ids, -1 - points[starts[part][who] + where - 1].astype(np.int64)))
                who_of.append(part[who])
    for long in np.flatnonzero(sizes > CHUNK):
        ids_of.append(_encode_long(v, points[starts[long] : ends[long]]))
        who_of.append(np.full(len(ids_of[-1]), long))
    if not ids_of:
        return np.zeros(0, dtype=np.int64), np.zeros(len(starts), dtype=np.int64)
    who = np.concatenate(who_of)
    return np.concatenate(ids_of)[np.argsort(who, kind="stable")], np.bincount(who, minlength=len(starts))


def _encode_long(v: Vocabulary, points: np.ndarray) -> np.ndarray:
    """One stretch in chunks: transfer matrices, their combination, and a trace per chunk."""
    borders = np.arange(0, len(points), CHUNK)
    states, out = v.longest, []
    matrices, solved = [], []
    for first in range(0, len(borders), 256):
        starts = borders[first : first + 256]
        ends = np.minimum(starts + CHUNK, len(points))
        limits = np.minimum(ends + states - 1, len(points))
        lane_starts, lane_ends, lane_limits = (np.repeat(x, states) for x in (starts, ends, limits))
        entries = np.minimum(np.tile(np.arange(states), len(starts)), lane_ends - lane_starts)
        score, length, piece = solve_lanes(v, points, lane_starts, lane_ends, lane_limits, entries)
        for c in range(len(starts)):
            span, room = ends[c] - starts[c], limits[c] - ends[c] + 1
            matrix = np.full((states, states), NEVER)
            matrix[:, :room] = score[span : span + room, c * states : (c + 1) * states].T
            # An entry past a short last chunk's end is no place to enter.
            matrix[span + 1 :] = NEVER
            matrices.append(matrix)
        solved.append((length, piece, entries))
    chosen = best_states(matrices)
    for c, start in enumerate(borders):
        length, piece, entries = solved[c // 256]
        lane = np.array([c % 256 * states + chosen[c]])
        span = min(start + CHUNK, len(points)) - start
        _, where, ids = _trace(length, piece, lane, np.array([span + chosen[c + 1]]), entries[lane])
        out.append(np.where(ids >= 0, ids, -1 - points[start + where - 1].astype(np.int64)))
    return np.concatenate(out)


def encode_block(v: Vocabulary, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(ids, each text's range in them) for whole texts; an empty text has no ids."""
    texts = len(offsets) - 1
    raw = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
    counts = np.diff(np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets])
    filled = counts > 0
    # Every text that isn't empty starts with a word mark.
    firsts = np.cumsum(counts + filled) - counts - filled
    points = np.full(len(raw) + filled.sum(), MARK, dtype=np.uint32)
    points[np.arange(len(raw)) + np.repeat(np.cumsum(filled), counts)] = np.where(raw == 32, MARK, raw)
    if not len(points):
        return np.zeros(0, dtype=np.int64), np.zeros(texts + 1, dtype=np.int64)
    mark = points == MARK
    opens = mark.copy()
    opens[1:] &= ~mark[:-1]
    opens[firsts[filled]] = True
    starts = np.flatnonzero(opens)
    ends = np.append(starts[1:], len(points))
    # Equal stretches are solved once; two polynomials tell them apart.
    keys = np.zeros(len(starts), dtype=np.uint64)
    for factor in (_BASE, np.uint64(0xD1342543DE82EF95)):
        powers = np.cumprod(np.full(int((ends - starts).max()), factor))
        place = np.arange(len(points)) - np.repeat(starts, ends - starts)
        keys = keys * np.uint64(31) ^ (np.add.reduceat(points * powers[place], starts) * factor >> np.uint64(3))
    _, example, number = np.unique(keys, return_index=True, return_inverse=True)
    ids, sizes = encode_stretches(v, points, starts[example], ends[example])
    begin = np.cumsum(sizes) - sizes
    n = sizes[number]
    out = ids[np.arange(n.sum()) + np.repeat(begin[number] - (np.cumsum(n) - n), n)]
    of_text = np.repeat(np.searchsorted(firsts[filled], starts, side="right") - 1, n)
    of_text = np.flatnonzero(filled)[of_text]
    if (out < 0).any():
        encoded = [v.byte_ids[list(chr(-1 - c).encode())] if c < 0 else None for c in out[out < 0].tolist()]
        widths = np.ones(len(out), dtype=np.int64)
        widths[out < 0] = [len(e) for e in encoded]
        unknown = np.repeat(out < 0, widths)
        out, of_text = np.repeat(out, widths), np.repeat(of_text, widths)
        out[unknown] = np.concatenate(encoded)
    return out, np.concatenate([[0], np.cumsum(np.bincount(of_text, minlength=texts))])


def decode_block(v: Vocabulary, ids: np.ndarray, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of the texts; the mark before the first word is taken off again."""
    n = v.sizes[ids]
    data = v.surface[np.arange(n.sum()) + np.repeat(v.starts[ids] - (np.cumsum(n) - n), n)]
    offsets = np.concatenate([[0], np.cumsum(n)])[ranges]
    keep = np.ones(len(data), dtype=bool)
    filled = np.diff(offsets) > 0
    keep[offsets[:-1][filled]] = False
    return data[keep], offsets - np.concatenate([[0], np.cumsum(filled)])


def encode_texts(docs: DataFrame, path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text_crc32, pieces) for every row of ``docs``; a null or empty text has no pieces."""
    path = path or default_pieces()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary(path)
        for batch in batches:
            for row, data, offsets in text_blocks(batch["text"], BLOCK):
                ids, ranges = encode_block(v, data, offsets)
                lists = pa.ListArray.from_arrays(pa.array(ranges.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*(batch[c].slice(row, len(lists)) for c in ("id", "text_crc32")), lists], names=["id", "text_crc32", "pieces"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.crc32(text.cast("binary")).alias("text_crc32"), text.alias("text"))
    return rows.mapInArrow(encoded, "id long, text_crc32 long, pieces array<int>").withColumnRenamed("id", id_col)


def decode_texts(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``encoded`` with the texts of its pieces in the new column ``decoded``; null pieces give an empty text."""
    path = path or default_pieces()
    schema = encoded.select("*", F.lit("").alias("decoded")).schema

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary(path)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                lists = part["pieces"]
                sizes = lists.value_lengths().fill_null(0).to_numpy()
                data, offsets = decode_block(v, lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes)]))
                texts = pa.StringArray.from_buffers(len(part), pa.py_buffer(offsets.astype(np.int32).tobytes()), pa.py_buffer(data.tobytes()))
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=schema.names)

    return encoded.mapInArrow(decoded, schema)


def piece_round_trip(docs: DataFrame) -> DataFrame:
    """(doc_id, n_pieces, pieces, restored): every document encoded, and whether decoding gives its
    text back. Only a text that holds the word mark itself isn't restored."""
    texts = decode_texts(encode_texts(docs))
    restored = F.crc32(F.col("decoded").cast("binary")) == F.col("text_crc32")
    return texts.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", restored.alias("restored"))
