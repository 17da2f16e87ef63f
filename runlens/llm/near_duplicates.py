"""Groups of documents that share most of their word shingles.

MinHash with sequential Bayesian verification. Documents with equal sets count once.
The others meet in buckets, one for each band of the signature. Inside a bucket,
signatures are compared a few values at a time; a pair is given up when the posterior
probability that it is similar enough falls below the chosen miss probability. Pairs
that survive are verified on their full sets, unless the group already connects them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from runlens.llm.components import components
from runlens.llm.frames import annotate
from runlens.session import materialize

SHINGLE_WORDS, PERCENT = 5, 80
BANDS, ROWS = 24, 4  # a pair at 80 % meets in some band with probability 1 - 3e-6
BATCH, MISS = 16, 1e-6
CHUNK = 256  # members of a bucket that one comparison takes from each side

LOWER = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))
_draw = np.random.default_rng(20240601)
LETTERS = _draw.integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
FACTORS = _draw.integers(1, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
SCALE = _draw.integers(1, 1 << 31, BANDS * ROWS, np.uint32) * np.uint32(2) + np.uint32(1)
SHIFT = _draw.integers(0, 1 << 32, BANDS * ROWS, np.uint32)
SIGNED = StructType([StructField("n_shingles", LongType()), StructField("node", BinaryType()), StructField("bands", ArrayType(LongType()))])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes. Words are split at ASCII white space, A-Z lower-cased.

    Fewer than ``size`` words make one shingle, no words none.
    """
    raw = [(t or "").encode().translate(LOWER) for t in texts]
    flat = np.frombuffer(b" " + b" ".join(raw) + b" ", np.uint8)
    edge = np.flatnonzero(np.diff((flat != 32).view(np.int8)))
    starts, ends = edge[::2] + 1, edge[1::2] + 1
    if not len(starts):
        return [np.zeros(0, np.uint64)] * len(texts)
    lengths = ends - starts
    powers = np.cumprod(np.full(int(lengths.max()), 0x9E3779B97F4A7C15, np.uint64))
    inside = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    letters = LETTERS[flat[np.repeat(starts, lengths) + inside]] * powers[inside]
    words = _mix(np.add.reduceat(letters, np.cumsum(lengths) - lengths))
    bounds = np.searchsorted(starts, np.cumsum([1] + [len(r) + 1 for r in raw]))
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    factors = np.resize(FACTORS, size)
    full = np.zeros(len(words), np.uint64)
    for i in range(size):
        full += padded[i:i + len(words)] * factors[i]
    full = _mix(full)
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(full[a:b - size + 1]))
        else:
            out.append(_mix(np.sum(words[a:b] * factors[:b - a], dtype=np.uint64, keepdims=True)) if b > a else words[:0])
    return out


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each hash function."""
    low = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 4096):
        low = np.minimum(low, (SCALE[:, None] * short[at:at + 4096] + SHIFT[:, None]).min(axis=1))
    return low


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit bucket for each band, for a signature in each row."""
    parts = signatures.reshape(len(signatures), BANDS, ROWS).astype(np.uint64)
    return _mix((parts * FACTORS[:ROWS]).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64) * FACTORS[-1]).view(np.int64)


def least_matches(percent: int, miss: float = MISS) -> list[int]:
    """For each batch of signature values: the matches so far that keep a pair alive.

    With a uniform prior, the chance that the similarity is at least ``t`` after m
    matches of n is the chance of at most m successes in n + 1 draws of chance t.
    """
    t, out = percent / 100, []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        out.append(m)
    return out


def verify(sets: list[np.ndarray], band: int, percent: int, sides: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect the members of one bucket: a spanning forest of all similar pairs.

    A pair is looked at only in the first band it shares. ``sides`` restricts the
    pairs to those of different sides.
    """
    signatures = np.stack([signature(s) for s in sets])
    keys = band_keys(signatures)
    a, b = np.triu_indices(len(sets), 1)
    if sides is not None:
        a, b = (x[sides[a] != sides[b]] for x in (a, b))
    for earlier in range(band):
        new = keys[a, earlier] != keys[b, earlier]
        a, b = a[new], b[new]
    matches = np.zeros(len(a), int)
    for k, least in enumerate(least_matches(percent)):
        part = signatures[:, k * BATCH:(k + 1) * BATCH]
        matches += (part[a] == part[b]).sum(axis=1)
        alive = matches >= least
        a, b, matches = a[alive], b[alive], matches[alive]
    group, links = list(range(len(sets))), []

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    for k in np.argsort(-matches, kind="stable").tolist():
        i, j = int(a[k]), int(b[k])
        if (x := root(i)) != (y := root(j)):
            n, m = len(sets[i]), len(sets[j])
            if 100 * min(n, m) >= percent * max(n, m):
                both = n + m - len(np.unique(np.concatenate([sets[i], sets[j]])))
                if 100 * both >= percent * (n + m - both):
                    group[x] = y
                    links.append((i, j))
    return links


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS,
                          percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Two documents are linked when ``percent`` % of the union of their shingles lies
    in both. ``component_id`` is the smallest id that links reach, itself included;
    ``kept`` marks the row with that id. Texts without words are linked with nothing,
    nor are rows without an id, which have no component and are kept. Rows that
    repeat an id are one document and are kept or not together if their texts are
    linked. Other columns are ignored.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))

    def sign():
        def work(texts: list[str | None]):
            sets = shingle_sets(texts, size)
            keys = band_keys(np.stack([signature(s) for s in sets]))
            return ([len(s) for s in sets], [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                    [k if len(s) else None for s, k in zip(sets, keys.tolist())])

        return work

    signed = materialize(annotate(rows, ["text"], sign, SIGNED, block_bytes=1 << 20).drop("text"), "signatures")
    links = _links(rows, signed.where("node is not null and id is not null"), size, percent)
    roots = components(links)
    rooted = (signed.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
              .select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.col("root")).alias("root")))
    lowest = rooted.where("root is not null").groupBy("root").agg(F.min("id").alias("low"))
    return (rooted.join(lowest, "root", "left").withColumn("low", F.coalesce("low", "id"))
            .select(F.col("id").alias("doc_id"), "n_shingles", F.col("low").alias("component_id"), F.col("id").eqNullSafe(F.col("low")).alias("kept")))


def _links(rows: DataFrame, signed: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between different sets, enough to connect all that are similar."""
    one = signed.groupBy("node").agg(F.min(F.struct("id", "bands")).alias("x")).select("node", "x.*")
    members = one.select("node", "id", F.posexplode("bands").alias("band", "bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("band").alias("band"),
                                          F.expr("bit_xor(xxhash64(node))").alias("who")).where("n > 1")
    # Copies often share many buckets with nobody else. Only the first of such equal buckets is needed.
    shared = shared.groupBy("n", "who").agg(F.min(F.struct("band", "bucket")).alias("x")).select("n", "x.*")
    chunks = F.ceil(F.col("n") / CHUNK).cast("int")
    own = F.pmod(F.xxhash64("node", F.lit(1)), F.col("chunks")).cast("int")
    # A large bucket is compared in pairs of chunks, each in a task of its own.
    met = (members.drop("band").join(shared, "bucket").withColumn("chunks", chunks).withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
           .select("id", "node", "bucket", "band", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    texts = rows.join(met, "id").select("node", "text", "bucket", "band", "own", "low", "high")
    dealt = texts.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        found: list[tuple[bytes, bytes]] = []

        def close() -> None:
            sets = shingle_sets([h["text"] for h in held], size)
            # An id that repeats with another text brings that text too; the set tells which one is meant.
            right = [i for i, (h, s) in enumerate(zip(held, sets)) if blake2b(s.tobytes(), digest_size=16).digest() == h["node"]]
            right = list({held[i]["node"]: i for i in right}.values())
            if len(right) > 1:
                sides = np.array([held[i]["own"] for i in right]) if held[0]["low"] != held[0]["high"] else None
                found.extend((held[right[i]]["node"], held[right[j]]["node"])
                             for i, j in verify([sets[i] for i in right], held[0]["band"], percent, sides))
            held.clear()

        for batch in batches:
            for row in batch.to_pylist():
                if held and any(row[k] != held[0][k] for k in ("bucket", "low", "high")):
                    close()
                held.append(row)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in (zip(*found) if found else ([], []))], names=["a", "b"])
            found.clear()
        if held:
            close()
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in (zip(*found) if found else ([], []))], names=["a", "b"])

    return dealt.mapInArrow(run, "a binary, b binary")
