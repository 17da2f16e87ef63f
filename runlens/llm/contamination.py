"""Benchmark passages inside documents.

The windows of all benchmark items (runs of ``size`` words, or the whole item when
it is shorter) form one Aho-Corasick automaton whose symbols are words. Each
document is folded to words and scanned once. Hits are kept as runs of words and
mapped back to the characters of the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from runlens.llm.frames import annotate
from runlens.llm.words import word_list, word_offsets
from runlens.session import materialize

WINDOW_WORDS = 13
# Windows in one automaton, each with a state for every word. More windows are searched for in several passes.
AUTOMATON_WINDOWS = 1 << 18

RUN = StructType([StructField(n, LongType()) for n in ("first_word", "end_word", "start", "end")])
RESULT = StructType([StructField("n_words", LongType()), StructField("hits", ArrayType(RUN)), StructField("items", ArrayType(StringType()))])


class WindowSearch:
    """One Aho-Corasick automaton over the windows of all items. Its symbols are words, numbered from 1; 0 is any other word."""

    def __init__(self, items: list[tuple[str, list[bytes]]], size: int):
        self.numbers: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str]] = {}
        for item, words in items:
            ids = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in words)
            for i in range(max(1, len(ids) - size + 1)):
                found.setdefault(ids[i:i + size], set()).add(item)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, names in found.items():
            self.automaton.add_word(window, (len(window), names))
        if found:
            self.automaton.make_automaton()

    def scan(self, words: list[bytes], before: list[tuple[int, int]]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged runs of hit words (first, end), joined with those found before, and the items that hit."""
        items: set[str] = set()
        places = []
        if self.numbers and words:
            for last, (size, names) in self.automaton.iter(tuple([self.numbers.get(w, 0) for w in words])):
                places.append((last + 1 - size, last + 1))
                items |= names
        if not places:
            return before, items
        runs: list[list[int]] = []
        for first, end in sorted([*places, *before]):
            if runs and first <= runs[-1][1]:
                runs[-1][1] = max(runs[-1][1], end)
            else:
                runs.append([first, end])
        return [(a, b) for a, b in runs], items


def _item_blocks(benchmark: DataFrame, item: str, text: str, limit: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """Items with words, in blocks of about ``limit`` words, and so of no more windows."""
    block, size = [], 0
    rows = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text")).where(F.col("text").isNotNull())
    for row in rows.toLocalIterator():
        words = word_list(row.text)
        if block and size + len(words) > limit:
            yield block
            block, size = [], 0
        if words:
            block.append((row.item or "", words))
            size += len(words)
    yield block


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
                  size: int = WINDOW_WORDS, automaton_windows: int = AUTOMATON_WINDOWS) -> DataFrame:
    """Add ``n_words``, ``hits`` (runs of words found in the benchmark) and ``items`` (ids found, sorted) to every row.

    ``first_word`` and ``end_word`` count words, ``start`` and ``end`` count code
    points of the original text; ends are exclusive. Null and empty texts have no
    words and hit nothing, on either side. Items with the same id count as one, a
    null id as the empty string. An automaton holds at most ``automaton_windows``
    windows, or those of one longer item. A larger benchmark takes one pass over the
    documents for each such block, and the hits of all passes are merged.
    Other columns stay, but for those named like the new ones, which are replaced.
    """
    out, passes = docs, 0
    for block in _item_blocks(benchmark, item, item_text, automaton_windows):
        if passes:
            out = materialize(out, "passages")
        out = _scan_block(out, block, text, size, first=not passes)
        passes += 1
    return out


def _scan_block(docs: DataFrame, block: list[tuple[str, list[bytes]]], text: str, size: int, first: bool) -> DataFrame:

    def start():
        search = WindowSearch(block, size)

        def work(texts: list[str | None], hits: list | None = None, items: list | None = None):
            counts, runs, names = [], [], []
            for i, value in enumerate(texts):
                words = word_list(value)
                before = [(h["first_word"], h["end_word"]) for h in hits[i]] if hits else []
                merged, found = search.scan(words, before)
                starts, ends = word_offsets(value) if merged else ((), ())
                counts.append(len(words))
                runs.append([{"first_word": a, "end_word": b, "start": int(starts[a]), "end": int(ends[b - 1])} for a, b in merged])
                names.append(sorted(found | set(items[i] if items else ())))
            return counts, runs, names

        return work

    return annotate(docs, [text] if first else [text, "hits", "items"], start, RESULT)


def passage_share(found: DataFrame) -> DataFrame:
    """Add ``n_hit`` (words inside hits) and ``contaminated`` (at least one word, and a twentieth of all) to the rows of ``find_passages``."""
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h.end_word - h.first_word)
    return found.withColumn("n_hit", hit).withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
