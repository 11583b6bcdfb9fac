"""Passages that occur more than once, removed word for word, found by recompression.

A text is a sequence of symbols, at first its words. Each round shortens it twice: a run of one
symbol gets a name, then symbols are dealt into left and right ones, and each left symbol followed
by a right one gets a name with it. Names are hashes of what they stand for, so all tasks name
alike, and whether two neighbours join depends on them alone. Equal passages therefore consist of
equal symbols except near their ends.

1. Every symbol notes how far the words reach that its forming looked at. Two equal windows of
   words that hold this reach hold the same symbol. So a symbol that occurs once in all texts rules
   out every window around its reach.
2. The windows that are left are compared as a whole, by a hash of their words.

Which names occur elsewhere is settled by shards of hash ranges. Each chunk of texts sends a name
once, however often it holds it, and gets a bit back for each: no passage is gathered anywhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import keep
from tillroll.llm.words import BLANK, CHUNK_TEXT, chunks, hash_words, mix, word_starts

ROUNDS = 4
#: Bytes of text whose names one shard holds on average.
SHARD_BYTES = 16 << 20
#: Passages are broadcast as long as they take at most so many numbers (16 MB).
BROADCAST_NUMBERS = 2_000_000

ODD = np.uint64(0x9E3779B97F4A7C15)
HALF = np.uint64(32)
NOWHERE = 1 << 40
KEY = ["key1", "key2"]
ENTRIES = "shard int, chunk long, keys binary, body binary"
SPANS = "key1 long, key2 long, spans array<int>"


def symbols(words: np.ndarray, bounds: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The names after ``rounds`` rounds and the first and the end of the words each looked at.

    A symbol whose forming looked beyond its text has a reach that no window holds.
    """
    name, low, high = words, np.arange(len(words)), np.arange(1, len(words) + 1)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    for turn in range(rounds):
        for pairs in (False, True):
            n = len(name)
            if not n:
                return name, low, high
            inner = np.zeros(n + 1, bool)  # edge i lies between symbols i - 1 and i of one text
            inner[1:n] = row[1:] == row[:-1]
            joined, looks_left, looks_right = inner.copy(), np.ones(n, bool), np.ones(n, bool)
            if pairs:
                right = (mix(name + np.uint64(turn + 1)) & np.uint64(1)).astype(bool)
                joined[1:n] &= ~right[:-1] & right[1:]
                looks_left, looks_right = right, ~right
            else:
                joined[1:n] &= name[1:] == name[:-1]
            first = np.flatnonzero(~joined[:n])
            last = np.append(first[1:], n) - 1
            before = np.where(inner[first], low[first - 1], -NOWHERE)
            after = np.where(inner[last + 1], high[np.minimum(last + 1, n - 1)], NOWHERE)
            low, high = np.minimum.reduceat(low, first), np.maximum.reduceat(high, first)
            low = np.where(looks_left[first], np.minimum(low, before), low)
            high = np.where(looks_right[last], np.maximum(high, after), high)
            together = name[first] * ODD + (name[last] if pairs else (last - first).astype(np.uint64))
            name, row = np.where(last > first, mix(together + np.uint64(pairs)), name[first]), row[first]
    return name, low, high


def window_names(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each start on."""
    total = np.zeros(len(starts), np.uint64)
    for i, place in enumerate(np.multiply.accumulate(np.full(size, ODD))):
        total += words[starts + i] * place
    return mix(total)


def _send(chunk: int, shards: int, names: np.ndarray, *facts: np.ndarray, row_keys: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
    """A row for each shard with the distinct names it decides on, and one with what the chunk keeps.

    It keeps its rows' keys and bounds, the facts of each name in order, and those of names that it
    holds several times, which need no answer.
    """
    order = np.argsort(names, kind="stable")
    names, facts = names[order], [f[order].astype(np.int64) for f in facts]
    fresh = np.ones(len(names), bool)
    fresh[1:] = names[1:] != names[:-1]
    single = fresh & np.append(fresh[1:], True) if len(names) else fresh
    distinct, once = names[fresh], single[fresh]
    own = [np.where(once, f[fresh], -1) for f in facts]
    repeated = [f[~single] for f in facts]
    shard = ((distinct >> HALF) * np.uint64(shards)) >> HALF
    edges = np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1], [True]])) if len(distinct) else np.zeros(1, int)
    arrays = [bounds, *own, *repeated]
    body = b"".join([np.array([len(row_keys), *row_keys.ravel()], np.int64).tobytes(), *(np.array([len(a), *a], np.int32).tobytes() for a in arrays)])
    sent = [(int(shard[a]), distinct[a:b].tobytes(), None) for a, b in zip(edges[:-1], edges[1:])] + [(-1, None, body)]
    number, keys, bodies = zip(*sent)
    return pa.RecordBatch.from_arrays(
        [pa.array(number, pa.int32()), pa.array([chunk] * len(sent), pa.int64()), pa.array(keys, pa.binary()), pa.array(bodies, pa.binary())],
        names=["shard", "chunk", "keys", "body"],
    )


def _decide(group: pa.Table) -> pa.Table:
    """For each chunk, a bit for each of its names in this shard: whether another chunk has it."""
    names = [np.frombuffer(k, np.uint64) for k in group["keys"].to_pylist()]
    _, place, count = np.unique(np.concatenate(names), return_inverse=True, return_counts=True)
    shared = np.split((count > 1)[place], np.cumsum([len(n) for n in names])[:-1])
    return pa.table({
        "shard": group["shard"], "chunk": group["chunk"], "n": pa.array([len(s) for s in shared], pa.int32()),
        "bits": pa.array([np.packbits(s).tobytes() for s in shared], pa.binary()),
    })


def _settle(entries: DataFrame, facts: int, finish: Callable) -> DataFrame:
    """Bring each chunk the answers for its names; ``finish`` makes spans of words from them."""
    answers = entries.where("shard >= 0").select("shard", "chunk", "keys").groupBy("shard").applyInArrow(_decide, "shard int, chunk long, n int, bits binary")

    def join(kept: pa.Table, bits: pa.Table) -> pa.Table:
        bits = bits.sort_by("shard")
        shared = [np.unpackbits(np.frombuffer(b, np.uint8), count=n) for b, n in zip(bits["bits"].to_pylist(), bits["n"].to_pylist())]
        shared = np.concatenate([*shared, np.empty(0, np.uint8)]).astype(bool)
        body = kept["body"][0].as_py()
        rows = int(np.frombuffer(body, np.int64, 1)[0])
        row_keys = np.frombuffer(body, np.int64, 2 * rows, offset=8).reshape(-1, 2)
        numbers, at, parts = np.frombuffer(body, np.int32), 2 + 4 * rows, []
        while at < len(numbers):
            parts.append(numbers[at + 1 : at + 1 + numbers[at]].astype(np.int64))
            at += 1 + numbers[at]
        bounds, *rest = parts
        return _spans(finish(shared, bounds, rest[:facts], rest[facts:]), bounds, row_keys)

    kept = entries.where("shard < 0").select("chunk", "body")
    return kept.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(join, SPANS)


def _spans(mask: np.ndarray, bounds: np.ndarray, row_keys: np.ndarray) -> pa.Table:
    """Per row with any marked word, the marked stretches: start, end, start, end and so on."""
    edge = np.zeros(len(mask) + 1, bool)
    edge[1:-1] = mask[1:] != mask[:-1]
    edge[bounds] = True
    cuts = np.flatnonzero(edge)
    first = cuts[:-1][mask[cuts[:-1]]]
    end = cuts[1:][mask[cuts[:-1]]]
    row = np.searchsorted(bounds, first, side="right") - 1
    flat = np.stack([first - bounds[row], end - bounds[row]], axis=1).ravel().astype(np.int32)
    rows, count = np.unique(row, return_counts=True)
    offsets = pa.array(np.concatenate([[0], np.cumsum(2 * count)]), pa.int32())
    return pa.table({"key1": row_keys[rows, 0], "key2": row_keys[rows, 1], "spans": pa.ListArray.from_arrays(offsets, pa.array(flat))})


def _keys(part: pa.RecordBatch) -> np.ndarray:
    return np.stack([part.column(i).to_numpy() for i in (0, 1)], axis=1)


def _send_symbols(batches: Iterator[pa.RecordBatch], size: int, shards: int, limit: int) -> Iterator[pa.RecordBatch]:
    first = TaskContext.get().partitionId() << 32
    for i, part in enumerate(chunks(batches, 2, limit)):
        words, bounds = hash_words(part.column(2), fold_case=False)
        name, low, high = symbols(words, bounds)
        held = high - low <= size
        yield _send(first + i, shards, name[held], low[held], high[held], row_keys=_keys(part), bounds=bounds)


def _open_windows(size: int) -> Callable:
    def finish(shared, bounds, own, _):
        """Starts of the windows in which every symbol occurs elsewhere too."""
        low, high = (f[~shared & (own[0] >= 0)] for f in own)
        closed = np.zeros(bounds[-1] + 2, np.int64)
        np.add.at(closed, np.maximum(high - size, 0), 1)
        np.add.at(closed, low + 1, -1)
        mask = np.cumsum(closed)[: bounds[-1]] == 0
        room = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])
        return mask & (room >= size)

    return finish


def _inside(spans: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """Marks the words of all rows that lie in their spans."""
    offsets = spans.offsets.to_numpy() - spans.offsets[0].as_py()
    flat = spans.flatten().to_numpy().astype(np.int64)
    place = flat + np.repeat(bounds[:-1], np.diff(offsets))
    step = np.zeros(bounds[-1] + 1, np.int64)
    np.add.at(step, place[::2], 1)
    np.add.at(step, place[1::2], -1)
    return np.cumsum(step)[:-1] > 0


def _send_windows(batches: Iterator[pa.RecordBatch], size: int, shards: int, limit: int) -> Iterator[pa.RecordBatch]:
    first = TaskContext.get().partitionId() << 32
    for i, part in enumerate(chunks(batches, 2, limit)):
        words, bounds = hash_words(part.column(2), fold_case=False)
        starts = np.flatnonzero(_inside(part.column(3), bounds))
        yield _send(first + i, shards, window_names(words, starts, size), starts, row_keys=_keys(part), bounds=bounds)


def _covered(size: int) -> Callable:
    def finish(shared, bounds, own, repeated):
        """Words in windows that occur elsewhere."""
        starts = np.concatenate([own[0][shared & (own[0] >= 0)], repeated[0]])
        step = np.zeros(bounds[-1] + 1, np.int64)
        np.add.at(step, starts, 1)
        np.add.at(step, starts + size, -1)
        return np.cumsum(step)[:-1] > 0

    return finish


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words in their spans, one blank between the others."""
    for part in chunks(batches, 1):
        data, offsets, starts = word_starts(part.column(1))
        bounds = np.searchsorted(starts, offsets)
        gone = _inside(part.column(2).fill_null([]), bounds)
        row = np.repeat(np.arange(part.num_rows), np.diff(bounds))
        inside = np.zeros(len(data) + 1, np.int64)
        ends = _word_ends(data, offsets, starts)
        kept = np.flatnonzero(~gone)
        inside[starts[kept]] += 1
        inside[ends[kept]] -= 1
        stays = np.cumsum(inside)[:-1] > 0
        gaps = ends[kept[:-1][row[kept[1:]] == row[kept[:-1]]]]
        stays[gaps] = True
        data = data.copy()
        data[gaps] = 32
        places = np.concatenate([[0], np.cumsum(stays)])[offsets].astype(np.int32)
        text = pa.StringArray.from_buffers(part.num_rows, pa.py_buffer(places.tobytes()), pa.py_buffer(data[stays].tobytes()))
        removed = np.bincount(row[gone], minlength=part.num_rows)
        yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(bounds)), pa.array(removed), text], names=["id", "n_words", "n_removed", "text"])


def _word_ends(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The place after each word: the next blank, or where the text ends."""
    stop = np.zeros(len(data) + 1, bool)
    stop[:-1] = BLANK[data]
    stop[offsets] = True
    stops = np.flatnonzero(stop)
    return stops[np.searchsorted(stops, starts, side="right")]


def _small(spans: DataFrame) -> DataFrame:
    """``spans`` marked for broadcast if they are few enough, else as they are."""
    numbers = spans.agg(F.sum(F.size("spans") + 2)).first()[0] or 0
    return F.broadcast(spans) if numbers <= BROADCAST_NUMBERS else spans


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 35,
    shard_bytes: int = SHARD_BYTES, chunk_bytes: int = CHUNK_TEXT,
) -> DataFrame:
    """Remove every word that lies in a passage of ``size`` words which also starts elsewhere.

    Returns one row per input row: id_col, n_words, n_removed and text (the words left, with one
    blank between them). Passages count in whichever texts they lie, twice in one text included, and
    may overlap. Words are told apart by case. All passages are judged on the input, so no copy of a
    passage stays. A null or blank text has no words and comes back empty. Repeated rows repeat
    each other's passages. Null ids are kept; other columns are ignored. Passages are equal if 64
    bits of hash are: among a thousand million different ones, a wrong match has a chance of 3 %.
    """
    keys = F.xxhash64(text_col), F.xxhash64(F.lit(1), text_col)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *(k.alias(n) for k, n in zip(keys, KEY)))
    shards = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // shard_bytes + 1
    texts = docs.where("text is not null").select(*KEY, "text")
    sent = keep(texts.mapInArrow(lambda it: _send_symbols(it, size, shards, chunk_bytes), ENTRIES), "symbols")
    found = keep(_settle(sent, 2, _open_windows(size)).dropDuplicates(KEY), "open-windows")
    windows = texts.join(_small(found), KEY).select(*KEY, "text", "spans")
    sent = keep(windows.mapInArrow(lambda it: _send_windows(it, size, shards, chunk_bytes), ENTRIES), "windows")
    spans = keep(_settle(sent, 1, _covered(size)).dropDuplicates(KEY), "repeats")
    kind = docs.schema["id"].dataType.simpleString()
    cut = docs.join(_small(spans), KEY, "left").select("id", "text", "spans")
    return cut.mapInArrow(_cut, f"id {kind}, n_words long, n_removed long, text string").withColumnRenamed("id", id_col)
