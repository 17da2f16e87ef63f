"""Licence notices in texts, found also when a few characters differ.

Fuzzy search for short phrases. A phrase that may differ by ``k`` characters is
cut into ``k + 1`` pieces; at least one of them must stand unchanged in any match
(pigeonhole principle). One automaton finds all pieces of all phrases in a single
pass. Around each piece, the ``regex`` library then looks for the whole phrase
with at most ``k`` edits.
"""

from __future__ import annotations

from dataclasses import dataclass

import ahocorasick
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from runlens.llm.frames import annotate
from runlens.llm.words import fold


@dataclass(frozen=True)
class Notice:
    """A phrase in folded words. ``exact`` are the words that tell licences apart, which no edit may touch."""

    label: str
    phrase: str
    exact: tuple[str, ...]
    edits: int


NOTICES = (
    Notice("mit", "under the mit license", ("mit",), 2),
    Notice("apache-2", "apache license version 2", ("2",), 2),
    Notice("cc-by-nc", "cc by nc", ("nc",), 1),
    Notice("mit", "permission is hereby granted free of charge", (), 4),
    Notice("bsd", "redistribution and use in source and binary forms", (), 4),
    Notice("gpl-3", "gnu general public license version 3", ("gnu", "general", "3"), 3),
    Notice("mpl-2", "mozilla public license version 2", ("mozilla", "2"), 3),
)

MATCH = StructType([StructField("label", StringType()), StructField("phrase", StringType()), StructField("first_word", LongType()),
                    StructField("n_words", LongType()), StructField("edits", LongType())])
RESULT = StructType([StructField("n_words", LongType()), StructField("notices", ArrayType(MATCH))])


class NoticeSearch:
    """All notices of a folded text, exact ones with 0 edits."""

    def __init__(self, notices: tuple[Notice, ...] = NOTICES):
        self.notices = notices
        seeds: dict[str, list[tuple[int, int]]] = {}
        for n, notice in enumerate(notices):
            size = len(notice.phrase) / (notice.edits + 1)
            cuts = [round(i * size) for i in range(notice.edits + 2)]
            for a, b in zip(cuts, cuts[1:]):
                seeds.setdefault(notice.phrase[a:b], []).append((n, b))
        self.automaton = ahocorasick.Automaton()
        for seed, places in seeds.items():
            self.automaton.add_word(seed, places)
        self.automaton.make_automaton()
        self.patterns = [regex.compile(f"(?b)(?<= )(?:{regex.escape(n.phrase, literal_spaces=True)}){{e<={n.edits}}}(?= )")
                         for n in notices]

    def find(self, text: str) -> list[tuple[str, str, int, int, int]]:
        """(label, phrase, first word, words, edits) in order of position."""
        starts: dict[int, set[int]] = {}
        for end, places in self.automaton.iter(text):
            for n, offset in places:
                starts.setdefault(n, set()).add(end + 1 - offset)
        found = []
        for n, places in starts.items():
            notice, size = self.notices[n], len(self.notices[n].phrase)
            exact = {s for s in places if s > 0 and text.startswith(f" {notice.phrase} ", s - 1)}
            found += [(s, s + size, n, 0) for s in exact]
            # Each start has a window of its own, as a search finds only the best match of its window.
            close = set()
            for s in places - exact:
                if m := self.patterns[n].search(text, max(0, s - notice.edits - 1), s + size + notice.edits + 1):
                    if set(notice.exact) <= set(m[0].split()):
                        close.add((sum(m.fuzzy_counts), m.start(), m.end()))
            taken = {s: s + size for s in exact}
            for edits, start, end in sorted(close):  # of matches that overlap, the one with the fewest edits
                if all(taken.get(a, 0) <= start for a in range(start - size - notice.edits, end)):
                    taken[start] = end
                    found.append((start, end, n, edits))
        found.sort()
        out, at, word = [], 0, -1
        for start, end, n, edits in found:
            word += text.count(" ", at, start)
            at = start
            out.append((self.notices[n].label, self.notices[n].phrase, word, text.count(" ", start, end) + 1, edits))
        return out


def find_notices(docs: DataFrame, text: str = "text", notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Add ``n_words`` and ``notices`` (label, phrase, first_word, n_words, edits) to every row.

    Texts are compared as folded words, so case, punctuation and line breaks do
    not matter. Null and empty texts have no words and no notices. Every place
    is reported, repeated ones included. All other columns stay, but for those
    named like the new ones, which are replaced.
    """

    def start():
        search = NoticeSearch(notices)

        def work(texts: list[str | None]):
            folded = [fold(t) for t in texts]
            return [n for n, _ in folded], [[dict(zip(MATCH.names, m)) for m in search.find(t)] for _, t in folded]

        return work

    return annotate(docs, [text], start, RESULT)
