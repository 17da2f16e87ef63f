"""Language of texts from the order of their most frequent character n-grams.

A language's profile lists its commonest n-grams of one to three letters, commonest
first. A text gets a list of its own, and goes to the language in whose profile its
n-grams are least out of place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from runlens.llm.frames import BLOCK_BYTES, annotate, blocks

PROFILE = 400  # n-grams of each profile and each text
UNKNOWN = "und"
HELD_GRAMS = 1 << 20  # different n-grams that a task counts before it hands them on


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def count_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of the text's lower-cased words with a space at both ends, and their counts; an n-gram packs 21 bits a character."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    inside = _letters()[points]
    points = np.where(inside, points, 32)[inside | np.concatenate([[True], inside[:-1]])]
    pairs = points[:-1] | points[1:] << 21
    triples = (pairs[:-1] | points[2:] << 42)[points[1:-1] != 32]  # none reaches over two words
    grams, counts = np.unique(np.concatenate([points[points != 32], pairs, triples]), return_counts=True)
    return (grams, counts) if inside.any() else (grams[:0], counts[:0])


def most_frequent(grams: np.ndarray, counts: np.ndarray, size: int = PROFILE) -> np.ndarray:
    """Commonest first, ties by code."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


class Profiles:
    """Ranks of n-grams in the profile of each language."""

    def __init__(self, profiles: dict[str, list[int]], size: int = PROFILE):
        self.names, self.size = sorted(profiles), size
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p], np.int64))
        self.ranks = np.full((len(self.grams) + 1, len(self.names)), -1)  # the last row stands for n-grams of no profile
        for k, name in enumerate(self.names):
            self.ranks[np.searchsorted(self.grams, profiles[name]), k] = np.arange(len(profiles[name]))

    def classify(self, text: str | None) -> tuple[str, float]:
        """Language and how well the text's n-grams are in place, from 0 to 1. Ties go to the first name."""
        own = most_frequent(*count_grams(text or ""), self.size)
        if not len(own) or not self.names:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.grams, own)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != own] = len(self.grams)
        ranks = self.ranks[at]
        distance = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(own))[:, None])).sum(0)
        best = int(distance.argmin())
        return self.names[best], float(1 - distance[best] / (self.size * len(own)))


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE) -> Profiles:
    """Count the n-grams of all texts by language and keep the commonest of each.

    Rows without text or language are ignored, and so are languages without a
    letter. Repeated rows count each time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def hand_on() -> Iterator[pa.RecordBatch]:
            for name, (grams, counts) in held.items():
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], names=["name", "gram", "n"])
            held.clear()

        for batch in batches:
            for part in blocks(batch, 0, BLOCK_BYTES):
                texts: dict[str, list[str]] = {}
                for own, name in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    texts.setdefault(name, []).append(own)
                for name, own in texts.items():
                    grams, counts = count_grams(" ".join(own))
                    before = held.get(name, (grams[:0], counts[:0]))
                    merged, where = np.unique(np.concatenate([before[0], grams]), return_inverse=True)
                    total = np.zeros(len(merged), np.int64)
                    np.add.at(total, where, np.concatenate([before[1], counts]))
                    held[name] = merged, total
                if sum(len(grams) for grams, _ in held.values()) > HELD_GRAMS:
                    yield from hand_on()
        yield from hand_on()

    rows = docs.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("name")).where("text is not null and name is not null")
    counted = rows.mapInArrow(run, "name string, gram long, n long").groupBy("name", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("name").orderBy(F.desc("n"), "gram"))
    top = counted.withColumn("place", place).where(F.col("place") <= size).orderBy("name", "place").collect()
    profiles: dict[str, list[int]] = {}
    for row in top:
        profiles.setdefault(row["name"], []).append(row.gram)
    return Profiles(profiles, size)


def identify_languages(docs: DataFrame, profiles: Profiles, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) from each whole text.

    Null texts and texts without a letter are ``und`` with score 0, and so is
    every text if no language was learned. Existing columns of these names are
    replaced; all others stay.
    """

    def start():
        return lambda texts: tuple(zip(*map(profiles.classify, texts))) if texts else ([], [])

    return annotate(docs, [text], start, StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())]))
