"""Byte-level BPE: texts to token ids and back.

Distinct pieces of text are encoded together. Pieces of similar length fill the rows
of a padded matrix, one byte each. In every round each row merges its leftmost pair
of lowest rank; finished rows leave the matrix. Ranks of pairs come from a hash table
in numpy arrays.
"""

from __future__ import annotations

import base64
import re

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from runlens.llm.frames import annotate

# How texts are split before encoding, as published with the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Python counts four control characters as white space that the pattern's \s does not.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Runs between spaces: every piece of SPLIT lies inside one of these.
COARSE = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
FINE = regex.compile(SPLIT.replace(r"\s", f"[{SPACE}]").replace(rf"[^[{SPACE}]", f"[^{SPACE}").replace(r"\S", f"[^{SPACE}]"))
NONE = np.int32(2**31 - 1)
CACHED_PIECES = 400_000
RESULT = StructType([StructField("ids", BinaryType())])


class PairRanks:
    """Hash table from a pair of ids to the id (its rank) of the joined token."""

    def __init__(self, left: np.ndarray, right: np.ndarray, joined: np.ndarray):
        self.bits = max(4, int(np.ceil(np.log2(4 * max(1, len(joined))))))
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NONE, np.int32)
        key = left.astype(np.int64) << 32 | right
        slot, self.probes = self._slot(key), 1
        while len(key):  # each free slot takes one of its keys, the others try the next slot
            free = self.keys[slot] == -1
            self.keys[slot[free]] = key[free]
            placed = self.keys[slot] == key
            self.values[slot[placed]] = joined[placed]
            key, joined, slot = key[~placed], joined[~placed], (slot[~placed] + 1) % len(self.keys)
            self.probes += bool(len(key))

    def _slot(self, key: np.ndarray) -> np.ndarray:
        mixed = key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the pairs; NONE where there is no such token or an id is negative (padding)."""
        key = left.astype(np.int64) << 32 | right
        key[(left < 0) | (right < 0)] = -2
        slot = self._slot(key)
        seen = self.keys[slot]
        out = np.where(seen == key, self.values[slot], NONE)
        open_ = np.flatnonzero((seen != key) & (seen != -1))
        for _ in range(self.probes - 1):
            if not len(open_):
                break
            slot.flat[open_] = (slot.flat[open_] + 1) % len(self.keys)
            at = slot.flat[open_]
            hit = self.keys[at] == key.flat[open_]
            out.flat[open_[hit]] = self.values[at[hit]]
            open_ = open_[~hit & (self.keys[at] != -1)]
        return out


class Vocabulary:
    """Token ids of a rank file (one base64 token and its rank per line)."""

    def __init__(self, ranks: bytes):
        self.ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        self.bytes_ = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)
        self.whole = {token: rank.to_bytes(4, "little") for token, rank in self.ids.items()}
        tokens = [b""] * (max(self.ids.values()) + 1)
        for token, rank in self.ids.items():
            tokens[rank] = token
        self.sizes = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.text = np.frombuffer(b"".join(tokens), np.uint8)
        splits = [(self.ids[t[:i]], self.ids[t[i:]], rank) for t, rank in self.ids.items()
                  for i in range(1, len(t)) if t[:i] in self.ids and t[i:] in self.ids]
        self.pairs = PairRanks(*np.array(splits or np.zeros((0, 3)), np.int32).T)

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece as little-endian 32-bit integers. No merge crosses pieces."""
        out = list(map(self.whole.get, pieces))
        buckets: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if out[i] is None:
                buckets.setdefault(max(1, len(piece) - 1).bit_length(), []).append(i)
        for power, rows in buckets.items():
            height = max(1, (1 << 20) >> power)  # cells of a matrix are bounded, but for a longer single piece
            for at in range(0, len(rows), height):
                self._encode_rows([pieces[i] for i in rows[at:at + height]], rows[at:at + height], out)
        return out

    def _encode_rows(self, pieces: list[bytes], targets: list[int], out: list) -> None:
        sizes = np.array([len(p) for p in pieces])
        ids = np.full((len(pieces), max(1, sizes.max())), -1, np.int32)
        ids[np.arange(ids.shape[1]) < sizes[:, None]] = self.bytes_[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = self.pairs(ids[:, :-1], ids[:, 1:])
        rows = np.array(targets)
        while len(rows):
            best = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), int)  # the first of equal ranks
            lowest = ranks[np.arange(len(rows)), best] if ranks.shape[1] else np.full(len(rows), NONE)
            done = lowest == NONE
            if done.any():
                packed, width = ids[done].astype("<u4").tobytes(), 4 * ids.shape[1]
                for at, row, size in zip(range(0, len(packed), width), rows[done].tolist(), sizes[done].tolist()):
                    out[row] = packed[at:at + 4 * size]
                rows, sizes, best, lowest = rows[~done], sizes[~done], best[~done], lowest[~done]
                width = int(sizes.max()) if len(sizes) else 1
                ids, ranks = ids[~done, :width], ranks[~done, :width - 1]
                if not len(rows):
                    break
            # Move everything right of the merged pair one cell left, then rank the two new neighbours.
            each, column = np.arange(len(rows)), np.arange(ids.shape[1] - 1)
            ids[each, best] = lowest
            ids = np.where(column <= best[:, None], ids[:, :-1], ids[:, 1:])
            ranks = np.where(column[:-1] < best[:, None], ranks[:, :-1], ranks[:, 1:])
            sizes = sizes - 1
            if ranks.shape[1]:
                after = np.flatnonzero(best < ranks.shape[1])
                ranks[after, best[after]] = self.pairs(ids[after, best[after]], ids[after, best[after] + 1])
                before = np.flatnonzero(best > 0)
                ranks[before, best[before] - 1] = self.pairs(ids[before, best[before] - 1], ids[before, best[before]])

    def decode(self, ids: np.ndarray) -> bytes:
        sizes = self.sizes[ids]
        first = np.repeat(self.starts[ids] - (np.cumsum(sizes) - sizes), sizes)
        return self.text[first + np.arange(len(first))].tobytes()


class TextEncoder:
    """Encodes texts, remembering a bounded number of pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of every text as little-endian 32-bit integers."""
        coarse = [COARSE.findall(t) if t else [] for t in texts]
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        new = list(set().union(*coarse).difference(self.known))
        fine = list(map(FINE.findall, new))
        distinct = list(set().union(*fine))
        ids = dict(zip(distinct, self.vocabulary.encode_pieces(list(map(str.encode, distinct)))))
        self.known.update((p, ids[f[0]] if len(f) == 1 else b"".join([ids[x] for x in f])) for p, f in zip(new, fine))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in coarse]


def encode_texts(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """Add ``ids``: the token ids of each text as little-endian unsigned 32-bit integers.

    ``ranks`` is the content of a rank file, about 1 MB, which tasks get with their code.
    Null and empty texts have no ids. Strings that look like special tokens are
    ordinary text. All other columns stay; an existing ``ids`` is replaced.
    """

    def start():
        encoder = TextEncoder(Vocabulary(ranks))
        return lambda texts: (encoder.encode(texts),)

    return annotate(docs, [text], start, RESULT)


def decode_ids(tokens: DataFrame, ranks: bytes, ids: str = "ids") -> DataFrame:
    """Add ``decoded``: the bytes that the ids stand for. Null or no ids give no bytes."""

    def start():
        vocabulary = Vocabulary(ranks)
        return lambda rows: ([vocabulary.decode(np.frombuffer(r or b"", "<u4")) for r in rows],)

    return annotate(tokens, [ids], start, StructType([StructField("decoded", BinaryType())]))
