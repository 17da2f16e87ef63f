"""Toxicity of texts from character n-grams of their words.

Each n-gram has a vector; a text is the average of the vectors of the n-grams of its
distinct words, and a softmax layer turns it into a score. Vectors and layer are
trained together. A misspelt word shares most n-grams with the word it stands for, and
so its score.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from runlens.llm.frames import annotate
from runlens.llm.words import FOLD

LABELLED_ROWS = 2000  # of each class, at most, drawn by a hash of the id
SAMPLE_BYTES = 128 << 20  # of each class, at most; texts longer than a hundredth of it are not used for training
GRAMS, BUCKETS, WIDTH = (3, 4, 5), 1 << 16, 4
BLANKS = 500  # n-grams without meaning in every average, which keep a few words from deciding too much
EPOCHS, STEPS, BATCH, RATE = 12, 300, 128, 0.3  # passes over the texts, more if they are few
CACHED_WORDS = 400_000
FACTORS = np.random.default_rng(7).integers(1, 1 << 63, 8, np.uint64) * np.uint64(2) + np.uint64(1)


def words_of(text: str | None) -> list[bytes]:
    """Distinct words, so that a word said a hundred times counts like one said once."""
    return list(dict.fromkeys((text or "").lower().encode().translate(FOLD).split()))


def gram_buckets(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and word number of every n-gram, counted in bytes, of words with marks at both ends."""
    flat = np.frombuffer(b"".join(b"<%b>" % w for w in words), np.uint8).astype(np.uint64)
    sizes = np.array([len(w) + 2 for w in words], np.int64)
    word = np.repeat(np.arange(len(words)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(flat))  # bytes up to the word's end
    buckets, owners = [], []
    for n in GRAMS:
        at = np.flatnonzero(left >= n)
        value = sum((flat[at + i] * FACTORS[i] for i in range(n)), np.uint64(n))
        buckets.append(((value ^ (value >> np.uint64(31))) * FACTORS[7] >> np.uint64(48)).astype(np.int64) % BUCKETS)
        owners.append(word[at])
    return np.concatenate(buckets), np.concatenate(owners)


@dataclass
class ToxicityModel:
    """``weights``: how far each bucket moves the score; the layer and the vectors multiplied out."""

    weights: np.ndarray
    bias: float

    def scorer(self) -> Callable[[list[str | None]], list[float]]:
        """Scores texts; sums and counts of a bounded number of words are remembered."""
        known: dict[bytes, int] = {}
        table = np.zeros((2, 1024))

        def score(texts: list[str | None]) -> list[float]:
            nonlocal table
            words = [words_of(t) for t in texts]
            if len(known) > CACHED_WORDS:
                known.clear()
            new = list(set().union(*words).difference(known))
            if new:
                buckets, owners = gram_buckets(new)
                at = len(known)
                while table.shape[1] < at + len(new):
                    table = np.concatenate([table, np.zeros_like(table)], 1)
                table[0, at:at + len(new)] = np.bincount(owners, self.weights[buckets], len(new))
                table[1, at:at + len(new)] = np.bincount(owners, minlength=len(new))
                known.update(zip(new, range(at, at + len(new))))
            out = []
            for own in words:
                total, count = table[:, np.fromiter(map(known.__getitem__, own), np.int64, len(own))].sum(1)
                out.append(float(1 / (1 + np.exp(-np.clip(self.bias + total / (count + BLANKS), -500, 500)))))
            return out

        return score


def fit(texts: list[str | None], toxic: list[int], weights: tuple[float, float] = (1.0, 1.0), seed: int = 5) -> ToxicityModel:
    """Train on whole texts. ``weights`` counts each class so many times. With one class only, every score is its share."""
    y = np.array(toxic)
    share = np.clip(y.mean() if len(y) else 0.0, 1e-4, 1 - 1e-4)
    if len(set(toxic)) < 2:
        return ToxicityModel(np.zeros(BUCKETS), float(np.log(share / (1 - share))))
    rows = []
    for text in texts:
        words = words_of(text)
        buckets = gram_buckets(words)[0] if words else np.zeros(0, np.int64)
        bucket, count = np.unique(buckets, return_counts=True)
        rows.append((bucket, (count / (len(buckets) + BLANKS)).astype(np.float32)))
    rng = np.random.default_rng(seed)
    vectors, layer, bias = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32), rng.normal(0, 0.1, (WIDTH, 2)), np.zeros(2)
    seen = [np.full(x.shape, 1e-8, np.float32) for x in (vectors, layer, bias)]  # squared gradients, which set each step's size
    cost = np.array(weights)[y]
    for _ in range(max(EPOCHS, -(-STEPS * BATCH // len(y)))):
        order = rng.permutation(len(y))
        for at in range(0, len(order), BATCH):
            batch = order[at:at + BATCH]
            sizes = [len(rows[i][0]) for i in batch]
            bucket, part = (np.concatenate([rows[i][k] for i in batch]) for k in (0, 1))
            text = np.repeat(np.arange(len(batch)), sizes)
            used, local = np.unique(bucket, return_inverse=True)
            own = vectors[used]
            mean = np.stack([np.bincount(text, part * own[local, k], len(batch)) for k in range(WIDTH)], 1)
            logits = mean @ layer + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error = odds / odds.sum(1, keepdims=True) - np.eye(2)[y[batch]]
            error *= cost[batch][:, None] / len(batch)
            back = error @ layer.T
            slopes = np.stack([np.bincount(local, part * back[text, k], len(used)) for k in range(WIDTH)], 1)
            for value, slope, past, where in ((vectors, slopes, seen[0], used), (layer, mean.T @ error, seen[1], slice(None)),
                                              (bias, error.sum(0), seen[2], slice(None))):
                past[where] += slope**2
                value[where] -= RATE * slope / np.sqrt(past[where])
    return ToxicityModel(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def held_out(key: str = "doc_id"):
    """Whether a document is kept from training: every fifth by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                   rows: int = LABELLED_ROWS, sample_bytes: int = SAMPLE_BYTES) -> ToxicityModel:
    """Train on at most ``rows`` labelled documents of each class that are not held out.

    Both classes count the same in total. Labels other than 0 and 1 and rows
    without an id are ignored; of repeated ids, the larger label and the first
    text in order hold. The texts of a class take at most ``sample_bytes``.
    """
    known = (labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull() & ~held_out(key))
             .groupBy(F.col(key).alias("id")).agg(F.max(label).alias("toxic")))
    drawn = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("id"), "id").limit(rows) for c in (0, 1)]
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    texts = (docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where(size <= sample_bytes // 100)
             .join(F.broadcast(drawn[0].unionByName(drawn[1])), "id").groupBy("id", "toxic").agg(F.min("text").alias("text")))
    so_far = F.sum(size).over(Window.partitionBy("toxic").orderBy(F.xxhash64("id"), "id"))
    sample = texts.withColumn("so_far", so_far).where(F.col("so_far") <= sample_bytes).orderBy("id").select("text", "toxic").collect()
    toxic = [r.toxic for r in sample]
    return fit([r.text for r in sample], toxic, tuple(len(toxic) / 2 / max(1, toxic.count(c)) for c in (0, 1)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely toxic) from each whole text.

    Null and empty texts get the score of a text that shows nothing. Other columns
    stay, but for an existing ``score``, which is replaced.
    """

    def start():
        score = model.scorer()
        return lambda texts: (score(texts),)

    return annotate(docs, [text], start, StructType([StructField("score", DoubleType())]))
