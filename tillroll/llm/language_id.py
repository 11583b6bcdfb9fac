"""Language identification with hyperdimensional profiles.

Every letter has a random vector of plus and minus ones. Three letters in a row are bound into one
vector: the first letter's vector rotated by two places, the second's by one and the third's,
multiplied together. Adding up the vectors of all letter triples of a language's texts gives its
prototype; a text belongs to the language whose prototype has the highest cosine with the text's
own sum.

Vectors of different triples are almost at right angles, so a text's vector need not be built: its
product with a prototype is the sum of its triples' products, which are tabled once, and its
length follows from how often each triple occurs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import keep

DIMENSIONS = 2048
#: Letters are told apart by this many vectors: one for each from a to z, one for the gap between
#: words, and the rest shared by all other letters.
LETTERS = 128
UNKNOWN = "und"
CHUNK = 1 << 20


@cache
def letter_numbers() -> np.ndarray:
    """The letter vector's number for every code point; 0 for what is no letter."""
    kind = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = ord(char.lower()[0])
            kind[code] = low - 96 if 97 <= low <= 122 else 27 + low % (LETTERS - 27)
    return kind


def triples(text: str, kind: np.ndarray) -> np.ndarray:
    """Numbers of all letter triples; any run of other characters counts as one gap."""
    letters = kind[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    letters = np.concatenate([[0], letters, [0]]).astype(np.int32)
    letters = letters[np.concatenate([[True], (letters[1:] > 0) | (letters[:-1] > 0)])]
    return (letters[:-2] * LETTERS + letters[1:-1]) * LETTERS + letters[2:]


def summed(numbers: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    number, place = np.unique(np.concatenate(numbers), return_inverse=True)
    return number, np.bincount(place, np.concatenate(counts), len(number)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch], kind: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Triples of each language, summed over some hundred texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            held = defaultdict(lambda: ([], []))
            for lang, text in zip(*(batch.column(i).slice(start, 500).to_pylist() for i in (0, 1))):
                for low in range(0, len(text), CHUNK):
                    for part, found in zip(held[lang], np.unique(triples(text[low : low + CHUNK], kind), return_counts=True)):
                        part.append(found)
            for lang, found in held.items():
                number, count = summed(*found)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(number), pa.string()), pa.array(number.astype(np.int64)), pa.array(count)], names=["lang", "triple", "n"])


def triple_vectors(numbers: np.ndarray) -> np.ndarray:
    letters = np.random.default_rng(3).integers(0, 2, (LETTERS, DIMENSIONS), dtype=np.int8) * 2 - 1
    a, b, c = numbers // LETTERS**2, numbers // LETTERS % LETTERS, numbers % LETTERS
    return np.roll(letters, 2, axis=1)[a] * np.roll(letters, 1, axis=1)[b] * letters[c]


def _prototype(group: pa.Table) -> pa.Table:
    """A language's triple vectors, added up as often as they occur, at unit length."""
    number, count = group["triple"].to_numpy(), group["n"].to_numpy()
    total = sum(count[i : i + 4096] @ triple_vectors(number[i : i + 4096]).astype(np.float64) for i in range(0, len(number), 4096))
    total = total / max(np.linalg.norm(total), 1e-12)
    return pa.table({"lang": group["lang"].slice(0, 1), "prototype": pa.array([total.tobytes()], pa.binary())})


class Profiles:
    """Prototypes as a table: each known triple's product with every language's unit prototype."""

    def __init__(self, known: np.ndarray, languages: list[str], prototypes: np.ndarray):
        self.languages = languages
        self.triples = np.sort(known)
        self.products = np.zeros((len(known), len(languages)), np.float32)
        for i in range(0, len(known), 4096) if languages else ():
            self.products[i : i + 4096] = triple_vectors(self.triples[i : i + 4096]) @ prototypes.T

    def of(self, numbers: np.ndarray) -> np.ndarray:
        """The products of some triples, zeros for unknown ones."""
        at = np.minimum(np.searchsorted(self.triples, numbers), len(self.triples) - 1)
        return self.products[at] * (self.triples[at] == numbers)[:, None]


def _predict(batches: Iterator[pa.RecordBatch], profiles: Profiles, letters: np.ndarray, schema: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs, scores = [], []
        for text in batch.column(1).to_pylist():
            parts = [triples(text[i : i + CHUNK], letters) for i in range(0, len(text or ""), CHUNK)]
            number = np.sort(np.concatenate(parts)) if parts else np.empty(0, np.int32)
            if not number.any() or not profiles.languages:
                langs.append(UNKNOWN)
                scores.append(0.0)
                continue
            first = np.flatnonzero(np.concatenate([[True], number[1:] != number[:-1]]))
            count = np.diff(first, append=len(number)).astype(np.float32)
            cosine = count @ profiles.of(number[first]) / np.sqrt(DIMENSIONS * (count.astype(np.float64) ** 2).sum())
            best = int(cosine.argmax())
            langs.append(profiles.languages[best])
            scores.append(float(np.clip(cosine[best], 0, 1)))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names=schema)


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Profiles:
    """Prototypes of all languages in ``lang_col``, from every row with a text and a language.

    What reaches the driver is one vector per language and the letter triples in use, two million at most.
    """
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    letters = letter_numbers()
    sums = rows.mapInArrow(lambda it: _count(it, letters), "lang string, triple long, n long").groupBy("lang", "triple").agg(F.sum("n").alias("n"))
    sums = keep(sums, "letter-triples")
    known = sums.select("triple").distinct().toArrow()["triple"].to_numpy()
    found = sorted(sums.groupBy("lang").applyInArrow(_prototype, "lang string, prototype binary").collect())
    return Profiles(known, [r.lang for r in found], np.array([np.frombuffer(r.prototype) for r in found]))


def identify_language(docs: DataFrame, profiles: Profiles, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every text, by its letters alone.

    Returns one row per input row: id_col, lang_pred (``und`` for a text that is null or has no
    letter) and score (the cosine with that language's prototype, from 0 to 1). Equal cosines go
    to the first language in order. Null ids and repeated rows are kept; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    names = ["id", "lang_pred", "score"]
    letters = letter_numbers()
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(lambda it: _predict(it, profiles, letters, names), f"id {kind}, lang_pred string, score double")
    return found.withColumnRenamed("id", id_col)
