"""Texts scored by an interpolated modified Kneser-Ney word-pair model.

The model is counted in Spark and stored in the shared folder as sorted arrays of hashes, split
into shards of equal hash ranges. Scoring tasks map these files into memory, so a worker holds
only the pages it looks at. On storage that cannot be mapped, a task maps a temporary copy.

Counting never gathers one word or one pair in a task before it is summed: tasks sum what they
read, and shards hold hash ranges of pairs, so that the followers of a frequent word spread.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import new_folder
from tillroll.llm.words import hash_words

#: Bytes of text whose counts one shard of the model holds on average.
SHARD_BYTES = 3 << 20
#: Words that a task counts before it passes the sums on.
FLUSH_WORDS = 1_500_000
#: Shards that a task keeps mapped. Python holds a file open for each.
OPEN_MAPS = 150

END = np.uint64(0xE0D0E0D0E0D0E0D1)
START = np.uint64(0x57A2757A2757A275)
SPREAD = np.uint64(0x9E3779B97F4A7C15)
GATHER = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
LOW = np.uint64(0xFFFFFFFF)
HALF = np.uint64(32)


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end token after each text, the pair each forms with the word before,
    and where each text begins. The first word follows a start mark that is no token itself."""
    words, bounds = hash_words(column)
    n = len(bounds) - 1
    out = np.insert(words, bounds[1:], END)
    bounds = bounds + np.arange(n + 1)
    before = np.empty_like(out)
    before[1:] = out[:-1]
    before[bounds[:-1]] = START
    return out, pair_key(before >> HALF, out >> HALF), bounds


def pair_key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One to one key of two 32-bit word numbers, spread evenly over 64 bits."""
    return ((first << HALF) | second) * SPREAD


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> HALF) * np.uint64(shards)) >> HALF


def summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order and, for each array of values, their sums."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, int)
    return keys[first], *(np.add.reduceat(v[order], first, dtype=np.int64) if len(keys) else v for v in values)


def narrow(counts: np.ndarray) -> np.ndarray:
    """The same counts in the fewest bytes that hold the largest."""
    return counts.astype(np.min_scalar_type(counts.max())) if counts.size else counts


def key_bytes(keys: np.ndarray) -> bytes:
    """Sorted keys as the gaps between them: the lowest byte of every gap, then the next, and so on.

    Gaps are small, so the last bytes are mostly zero and nearly vanish when Spark compresses them.
    """
    gaps = np.diff(keys, prepend=np.uint64(0))
    return gaps.view(np.uint8).reshape(-1, 8).T.tobytes()


def keys_from(data: bytes) -> np.ndarray:
    gaps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64)
    return np.cumsum(gaps.ravel(), dtype=np.uint64)


BLOCKS = "kind int, shard int, keys binary, counts binary"


def blocks(kind: int, keys: np.ndarray, counts: np.ndarray, shards: int) -> pa.RecordBatch:
    """Rows of (kind, shard) with the keys and counts of each shard; ``keys`` are sorted."""
    shard = shard_of(keys, shards)
    edges = np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1], [True]])) if len(keys) else np.zeros(1, int)
    parts = list(zip(edges[:-1], edges[1:]))
    return pa.RecordBatch.from_arrays(
        [
            pa.array([kind] * len(parts), pa.int32()),
            pa.array([int(shard[a]) for a, _ in parts], pa.int32()),
            pa.array([key_bytes(keys[a:b]) for a, b in parts], pa.binary()),
            pa.array([narrow(counts[a:b]).tobytes() for a, b in parts], pa.binary()),
        ],
        names=["kind", "shard", "keys", "counts"],
    )


WORD, PAIR = 0, 1


def _count(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def flush() -> Iterator[pa.RecordBatch]:
        for kind in (WORD, PAIR):
            keys, counts = np.unique(np.concatenate([h[kind] for h in held]), return_counts=True)
            yield blocks(kind, keys, counts.astype(np.int64), shards)

    for batch in batches:
        for low in range(0, batch.num_rows, 500):
            words, pairs, _ = tokens(batch.column(0).slice(low, 500))
            held.append((words, pairs))
            size += len(words)
            if size >= FLUSH_WORDS:
                yield from flush()
                held, size = [], 0
    if held:
        yield from flush()


def _merge(group: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys and the summed counts (``width`` per key) of one shard's blocks."""
    keys = [keys_from(data) for data in group["keys"].to_pylist()]
    counts = [
        np.frombuffer(data, f"u{len(data) // (len(k) * width)}").reshape(-1, width)
        for k, data in zip(keys, group["counts"].to_pylist())
    ]
    return summed(np.concatenate(keys), np.concatenate(counts))


def _store(folder: str, name: str, keys: np.ndarray, counts: np.ndarray) -> None:
    """Write a shard whole or not at all; a repeated task replaces it with the same.

    The file holds how many keys there are and how many bytes a count has, the keys and the counts.
    """
    fs, path = pafs.FileSystem.from_uri(folder)
    fs.create_dir(path, recursive=True)
    part = f"{path}/.{name}-{uuid.uuid4().hex}"
    counts = narrow(counts)
    with fs.open_output_stream(part) as out:
        for array in (np.array([len(keys), counts.itemsize], np.int64), keys, counts):
            out.write(np.ascontiguousarray(array).tobytes())
    fs.move(part, f"{path}/{name}")


def _load(folder: str, name: str, width: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Map a shard's keys and counts; a shard without a file has none."""
    fs, path = pafs.FileSystem.from_uri(folder)
    path = f"{path}/{name}"
    if fs.get_file_info(path).type != pafs.FileType.File:
        return np.empty(0, np.uint64), np.empty((0, width), np.int64)
    if isinstance(fs, pafs.LocalFileSystem):
        data = np.memmap(path, np.uint8, "r")
    else:
        with tempfile.NamedTemporaryFile() as copy:  # the map outlives the name
            with fs.open_input_stream(path) as source:
                while chunk := source.read(8 << 20):
                    copy.write(chunk)
            copy.flush()
            data = np.memmap(copy.name, np.uint8, "r")
    n, size = data[:16].view(np.int64)
    return data[16 : 16 + 8 * n].view(np.uint64), data[16 + 8 * n :].view(f"u{size}").reshape(-1, width)


def _finish_counts(group: pa.Table, folder: str, shards: int) -> pa.Table:
    """Store one shard of words or pairs. Pairs pass on, per word, how often it was followed by
    one, two or more equal words and in all, and how many different words it followed."""
    kind, shard = group["kind"][0].as_py(), group["shard"][0].as_py()
    keys, counts = _merge(group, 1)
    counts = counts[:, 0] if len(keys) else np.empty(0, np.int64)
    _store(folder, f"{'pairs' if kind == PAIR else 'words'}-{shard}", keys, counts)
    often = np.bincount(np.minimum(counts, 5), minlength=6)[1:5]
    totals = pa.RecordBatch.from_arrays(
        [pa.array([2 + kind], pa.int32()), pa.array([-1], pa.int32()), pa.array([b""], pa.binary()), pa.array([np.array([len(keys), counts.sum(), *often], np.int64).tobytes()], pa.binary())],
        names=["kind", "shard", "keys", "counts"],
    )
    if kind == WORD:
        return pa.Table.from_batches([totals])
    pair = keys * GATHER
    before = summed((pair >> HALF) << HALF, *(np.asarray(c, np.int32) for c in (counts == 1, counts == 2, counts > 2)), counts)
    after, follows = np.unique((pair & LOW) << HALF, return_counts=True)
    facts = np.zeros((len(before[0]) + len(after), 5), np.int64)
    for i, column in enumerate(before[1:]):
        facts[: len(before[0]), i] = column
    facts[len(before[0]) :, 4] = follows
    numbers, facts = summed(np.concatenate([before[0], after]), facts)
    return pa.Table.from_batches([totals, blocks(PAIR, numbers, facts, shards)])


def _finish_facts(group: pa.Table, folder: str) -> pa.Table:
    shard = group["shard"][0].as_py()
    keys, facts = _merge(group, 5)
    _store(folder, f"facts-{shard}", keys, facts)
    follows = facts[:, 4]
    often = np.bincount(np.minimum(follows, 5), minlength=6)[1:5]
    totals = np.array([(follows > 0).sum(), follows.sum(), *often, (follows > 2).sum()], np.int64)
    return pa.table({"counts": pa.array([totals.tobytes()], pa.binary())})


@dataclass
class Model:
    """Where the arrays lie, and the totals that scoring needs."""

    folder: str
    shards: int
    tokens: int
    distinct: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    follows: int
    word_rest: float


def discounts(often: np.ndarray) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    n = np.maximum(often.astype(float), 1)
    y = n[0] / (n[0] + 2 * n[1])
    taken = [i + 1 - (i + 2) * y * n[i + 1] / n[i] for i in range(3)]
    return np.array([0.0, *(min(max(d, 0.1), i + 0.9) for i, d in enumerate(taken))])


def fit(docs: DataFrame, text_col: str = "text", shard_bytes: int = SHARD_BYTES) -> Model:
    """Count the model over all texts of ``docs``; null texts count as empty."""
    spark = docs.sparkSession
    docs = docs.select(F.col(text_col).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // shard_bytes + 1
    folder = new_folder(spark, "language-model")
    uri = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    counted = docs.mapInArrow(lambda it: _count(it, shards), BLOCKS)
    stored = counted.groupBy("kind", "shard").applyInArrow(lambda g: _finish_counts(g, uri, shards), BLOCKS)
    partial = f"{folder}-facts"
    stored.write.parquet(partial)
    stored = spark.read.schema(BLOCKS).parquet(partial)
    longs = lambda rows: np.array([np.frombuffer(r[0], np.int64) for r in rows])
    total = lambda df, n: longs(df.collect()).reshape(-1, n).sum(axis=0)  # a row per shard
    words = total(stored.where("kind = 2").select("counts"), 6)
    pairs = total(stored.where("kind = 3").select("counts"), 6)
    facts = total(stored.where("kind = 1").groupBy("shard").applyInArrow(lambda g: _finish_facts(g, uri), "counts binary"), 7)
    off = discounts(facts[2:6])
    rest = (off[1] * facts[2] + off[2] * facts[3] + off[3] * facts[6]) / max(facts[1], 1)
    return Model(uri, shards, int(words[1]), int(words[0]), discounts(pairs[2:]), off, int(facts[1]), float(rest) if facts[1] else 1.0)


def lookup(model: Model, files: dict, name: str, keys: np.ndarray, width: int = 1) -> np.ndarray:
    """Stored counts of sorted keys, zeros for keys that the model lacks.

    ``files`` holds the maps in use; those used longest ago are closed beyond OPEN_MAPS.
    """
    out = np.zeros((len(keys), width), np.int64)
    edges = np.searchsorted(shard_of(keys, model.shards), np.arange(model.shards + 1))
    for shard in np.flatnonzero(np.diff(edges)):
        stored, counts = files.pop((name, shard), None) or _load(model.folder, f"{name}-{shard}", width)
        files[name, shard] = stored, counts
        if len(files) > OPEN_MAPS:
            del files[next(iter(files))]
        asked = keys[edges[shard] : edges[shard + 1]]
        at = np.searchsorted(stored, asked)
        found = np.flatnonzero(at < len(stored))
        found = found[stored[at[found]] == asked[found]]
        if len(found):
            out[edges[shard] + found] = counts[at[found]]
    return out


def pair_log10(model: Model, files: dict, pairs: np.ndarray) -> np.ndarray:
    """log10 probability of the second word of each distinct pair key after the first."""
    count = lookup(model, files, "pairs", pairs)[:, 0]
    pair = pairs * GATHER
    first, at_first = np.unique((pair >> HALF) << HALF, return_inverse=True)
    second, at_second = np.unique((pair & LOW) << HALF, return_inverse=True)
    n1, n2, n3, total, _ = lookup(model, files, "facts", first, 5)[at_first].T
    follows = lookup(model, files, "facts", second, 5)[at_second, 4]
    low = np.maximum(follows - model.word_discounts[np.minimum(follows, 3)], 0) / max(model.follows, 1)
    low += model.word_rest / (model.distinct + 1)
    off = model.pair_discounts
    seen = np.maximum(total, 1)
    high = np.maximum(count - off[np.minimum(count, 3)], 0) / seen
    rest = np.where(total > 0, (off[1] * n1 + off[2] * n2 + off[3] * n3) / seen, 1.0)
    return np.log10(high + rest * low)


def _score(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    files: dict = {}
    for batch in batches:
        for low in range(0, batch.num_rows, 500):
            part = batch.slice(low, 500)
            words, pairs, bounds = tokens(part.column(2))
            known, at = np.unique(words, return_inverse=True)
            count = lookup(model, files, "words", known)[:, 0]
            base = np.log10((count + 1) / (model.tokens + model.distinct + 1))[at]
            distinct, where = np.unique(pairs, return_inverse=True)
            logs = pair_log10(model, files, distinct)[where]
            sums = [np.add.reduceat(v, bounds[:-1]) for v in ((count > 0)[at].astype(np.int64), base, logs)]
            n = np.diff(bounds)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(n), pa.array(sums[0]), pa.array(np.full(len(n), model.tokens)), pa.array(sums[1]), pa.array(sums[2]), pa.array(10 ** (-sums[2] / n))],
                names=["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"],
            )


def language_model_scores(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the rows for which ``held_out`` is not true and score every row.

    Returns one row per input row: id_col, held_out, n_tokens (words and one end), n_known (of
    them, seen in training), train_tokens, base_score (log10 probability under single-word counts
    with one added), score (log10 probability under the pair model) and perplexity. A null text
    counts as empty: only its end is scored. With nothing to learn from, all words are equally
    likely. Repeated rows count and are scored each time; other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).alias("text"))
    model = fit(docs.where(~F.col("held_out")))
    kind = docs.schema["id"].dataType.simpleString()
    scored = docs.mapInArrow(
        lambda it: _score(it, model),
        f"id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, perplexity double",
    )
    return scored.withColumnRenamed("id", id_col)
