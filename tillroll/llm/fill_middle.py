"""Texts rearranged so that a model learns to fill in the middle.

A text is cut at two token ends into prefix, middle and suffix, and the middle moves to the end
behind marks. Both cuts are found on a wavelet matrix over the classes of the text's bytes: its
levels count any class before any place in a few steps, those counts add up to the tokens that end
before a place, and bisection on them finds the place where a given token ends. One matrix serves
all texts of a chunk, and all their cuts are searched at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import BLANK, chunks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Bits of a byte's class: it goes on with a character, it ends a token, it is a blank.
INSIDE, END, SPACE = 1, 2, 4
ENDS = (END, END | INSIDE, END | SPACE)
INSIDES = (INSIDE, END | INSIDE)


class WaveletMatrix:
    """A sequence of three-bit classes that tells how many of a class lie before any place."""

    def __init__(self, classes: np.ndarray):
        self.levels = []
        for level in (2, 1, 0):
            bits = (classes >> level & 1).astype(bool)
            packed = np.zeros((len(bits) // 64 + 1) * 8, np.uint8)
            packed[: -(-len(bits) // 8)] = np.packbits(bits, bitorder="little")
            packed = packed.view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((level, packed, before, len(bits) - int(before[-1])))
            classes = np.concatenate([classes[~bits], classes[bits]])

    def rank(self, kind: int, places: np.ndarray) -> np.ndarray:
        """How many of the first ``places`` classes are ``kind``."""
        low, high = np.zeros_like(places), places
        for level, packed, before, zeros in self.levels:
            ones = []
            for at in (low, high):
                word = packed[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
                ones.append(before[at >> 6] + np.bitwise_count(word))
            low, high = (zeros + o for o in ones) if kind >> level & 1 else (at - o for at, o in zip((low, high), ones))
        return high - low

    def count(self, kinds: tuple[int, ...], places: np.ndarray) -> np.ndarray:
        return sum(self.rank(kind, places) for kind in kinds)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and where each row begins in them; nulls are empty."""
    column = pa.concat_arrays([column.fill_null("").cast(pa.large_string())])
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def byte_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A token is a word with the blanks before it, or the blanks that end a text."""
    blank = BLANK[data]
    last = np.zeros(len(data), bool)
    last[offsets[1:][np.diff(offsets) > 0] - 1] = True
    end = last | (~blank & np.append(blank[1:], True)) if len(data) else last
    return ((data & 0xC0) == 0x80) * np.uint8(INSIDE) + end * np.uint8(END) + blank * np.uint8(SPACE)


def token_ends(matrix: WaveletMatrix, low: np.ndarray, high: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """The place behind so many ``tokens`` of each text from ``low`` to ``high``."""
    wanted = matrix.count(ENDS, low) + tokens
    while (low < high).any():
        middle = (low + high) // 2
        enough = matrix.count(ENDS, middle) >= wanted
        low, high = np.where(enough, low, np.minimum(middle + 1, high)), np.where(enough, middle, high)
    return low


def _rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in chunks(batches, 1):
        data, offsets = text_bytes(part.column(1))
        matrix = WaveletMatrix(byte_classes(data, offsets))
        start, end = offsets[:-1], offsets[1:]
        n = matrix.count(ENDS, end) - matrix.count(ENDS, start)
        h1, h2 = (part.column(i).to_numpy() % (n + 1) for i in (2, 3))
        first, second = (token_ends(matrix, start, end, pick) for pick in (np.minimum(h1, h2), np.maximum(h1, h2)))
        inside = [matrix.count(INSIDES, at) for at in (start, first, second)]
        chars = [b - a - (j - i) for a, b, i, j in ((start, first, *inside[:2]), (first, second, *inside[1:]))]
        forms, out = part.column(4).to_pylist(), []
        for form, a, b, c, d in zip(forms, start, first, second, end):
            prefix, middle, suffix = (data[x:y].tobytes().decode() for x, y in ((a, b), (b, c), (c, d)))
            if form == "plain":
                out.append(prefix + middle + suffix)
            elif form == "psm":
                out.append(PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle)
            else:
                out.append(SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle)
        plain = np.array([f == "plain" for f in forms])
        yield pa.RecordBatch.from_arrays(
            [part.column(0), pa.array(n), part.column(4), *(pa.array(c, mask=plain) for c in chars), pa.array(out, pa.string())],
            names=["id", "n", "form", "prefix_chars", "middle_chars", "output"],
        )


def restored(output: Column, form: Column) -> Column:
    """The text that was rearranged to ``output``, exactly."""
    psm = F.regexp_replace(output, f"(?s)^{PREFIX}(.*){SUFFIX}(.*){MIDDLE}(.*)$", "$1$3$2")
    spm = F.regexp_replace(output, f"(?s)^{SUFFIX}(.*){PREFIX}(.*){MIDDLE}(.*)$", "$2$3$1")
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42, percent: int = 50, suffix_first: int = 80,
) -> DataFrame:
    """Rearrange about ``percent`` per cent of the texts, of these ``suffix_first`` with the suffix first.

    Returns one row per input row: id_col, n (tokens), form (``psm``: prefix, suffix, middle;
    ``spm``: suffix, prefix, middle; ``plain``: left as it is), prefix_chars, middle_chars (null if
    plain) and output. Form and cuts follow from ``seed`` and the id alone, so reruns agree and rows
    with one id are treated alike; a null id counts as an empty one. Null and empty texts stay plain
    and come back empty, and so do texts that hold a mark themselves. Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), digest.alias("digest"))
    h1, h2, h3, h4 = (F.conv(F.substring("digest", 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4))
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    form = F.when((F.col("text") == "") | marked | (h3 % 100 >= percent), "plain").when(h4 % 100 < suffix_first, "spm").otherwise("psm")
    rows = rows.select("id", "text", h1.alias("h1"), h2.alias("h2"), form.alias("form"))
    kind = rows.schema["id"].dataType.simpleString()
    out = rows.mapInArrow(_rearrange, f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")
    return out.withColumnRenamed("id", id_col)
