"""Token ids of a corpus in compressed files that can be read at any position.

Documents are encoded, ordered by id and cut into shards. Within a shard, frequent
neighbouring symbols are replaced by a new symbol again and again (Re-Pair grammar
compression). The file keeps the rules, the number of ids that each symbol stands
for, and where each document begins. A reader can therefore skip to any document or
position and expand only what it needs.

A file is Parquet with one row for each shard: ``part`` and ``shard`` (order),
``docs`` (id, number of ids, number of symbols), ``rules`` (pairs of symbols),
``sizes`` (ids that each rule stands for) and ``symbols``. Numbers are little-endian,
of 16 bits where all symbols fit, else 32; ``sizes`` always has 32.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from runlens.llm.frames import annotate

SHARD_IDS = 1 << 20
PART_BYTES = 24 << 20
CACHED_LETTERS = 3_500_000  # about 400,000 words; texts without spaces count as long words
LETTERS_PER_CALL = 4000
ONE_SPACE = str(normalizers.Replace(Regex(r"\s+"), " "))
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"  # ASCII marks but for the apostrophe, which may belong to a word


class WordEncoder:
    """Ids of whole texts by a ``tokenizers`` model that drops white space.

    No token crosses a space, so each distinct word is encoded once. Plain words go
    to the library many at a time; their ids are told apart by the word-end mark of
    the vocabulary, if it has one.
    """

    def __init__(self, definition: str, end: int):
        self.tokenizer = Tokenizer.from_str(definition)
        size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if size < 1 << 15 or size <= 0xC800 else "<u4")
        self.end = np.array([end], self.dtype).tobytes()
        mark = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.last = np.array([bool(mark) and (self.tokenizer.id_to_token(i) or "").endswith(mark) for i in range(size)])
        self.known: dict[str, bytes] = {}
        self.known_letters = 0
        self.letters = self._letters()
        self.simple = re.compile(f"[{''.join(map(chr, self.letters))}]+" if self.letters else "(?!)").fullmatch
        self.words_only = Tokenizer(self.tokenizer.model)
        self.words_only.pre_tokenizer = pre_tokenizers.WhitespaceSplit()

    def _letters(self) -> dict[int, str]:
        """How the model is given each Latin, Greek and Cyrillic letter, if it is given words of them whole.

        The library need not normalize and split such words, which takes it as long as encoding them.
        """
        added = ["".join(token.content.split()) for token in self.tokenizer.get_added_tokens_decoder().values()]
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        by_letter = isinstance(normalizer, normalizers.Sequence) and all(
            isinstance(step, (normalizers.NFC, normalizers.Lowercase)) or str(step) == ONE_SPACE for step in normalizer)
        if not by_letter or splitter is None or any(word.isalpha() for word in added):
            return {}
        pieces = lambda word: [piece for piece, _ in splitter.pre_tokenize_str(normalizer.normalize_str(word))]
        given = {letter: pieces(f"a{letter}a") for letter in map(chr, range(0x530)) if letter.isalpha()}
        given = {letter: found[0][1:-1] for letter, found in given.items() if len(found) == 1 and found[0][0] == found[0][-1] == "a"}
        return {ord(k): v for k, v in given.items()} if pieces("".join(given)) == ["".join(given.values())] else {}

    def _pack(self, ids: list[int]) -> bytes:
        return np.array(ids, self.dtype).tobytes()

    def _each(self, words: list[str]) -> dict[str, bytes]:
        return {w: self._pack(e.ids) for w, e in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False))}

    def _plain(self, words: list[str]) -> dict[str, bytes]:
        """Words of letters only: one piece each, so that its last id ends the word."""
        if not self.last.any():
            return self._each(words)
        simple = sorted(filter(self.simple, words), key=str.isascii)  # letters are replaced faster in ASCII texts
        others = [w for w in words if not self.simple(w)] if len(simple) < len(words) else []
        return self._joined(simple, self.words_only, self.letters) | self._joined(others, self.tokenizer, {})

    def _joined(self, words: list[str], tokenizer: Tokenizer, letters: dict[int, str]) -> dict[str, bytes]:
        """Encode many words at a time, with their letters replaced by ``letters``."""
        groups, size = [[]], 0
        for word in words:
            if size > LETTERS_PER_CALL:
                groups.append([])
                size = 0
            groups[-1].append(word)
            size += len(word)
        out = {}
        texts = [" ".join(group).translate(letters) for group in groups]
        for group, found in zip(groups, tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(found.ids, self.dtype)
            ends = (np.flatnonzero(self.last[ids]) + 1) * self.dtype.itemsize
            if len(ends) != len(group):  # lower-casing made a mark of a letter
                out |= self._each(group)
                continue
            packed, at = ids.tobytes(), 0
            for word, end in zip(group, ends.tolist()):
                out[word] = packed[at:end]
                at = end
        return out

    def _ids(self, words: list[str]) -> pa.Array:
        """Ids of each word. New words are encoded first."""
        ids = list(map(self.known.get, words))
        places = [i for i, found in enumerate(ids) if found is None]
        new = dict.fromkeys(words[i] for i in places)
        self.known.update(self._plain([w for w in new if _is_plain(w)]))
        self.known.update(self._each([w for w in new if not _is_plain(w)]))
        self.known_letters += sum(map(len, new))
        for i in places:
            ids[i] = self.known[words[i]]
        return pa.array(ids, pa.large_binary())

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of every text and the end id."""
        folded = pc.replace_substring(pc.ascii_lower(pa.array([t or "" for t in texts], pa.large_string())), "\n", " ")
        split = pc.split_pattern(folded, " ")
        words = split.flatten().dictionary_encode()
        seen = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        # A plain word has the same ids whatever marks follow it, so both are looked up by themselves.
        heads = [core if _is_plain(core := w.rstrip(MARKS)) else w for w in seen]
        marks = [w[len(head):] for w, head in zip(seen, heads)]
        if self.known_letters > CACHED_LETTERS:  # what turns up again is worth keeping
            self.known = {w: self.known[w] for w in heads if w in self.known}
            self.known_letters = sum(map(len, self.known))
        ids = pc.binary_join_element_wise(self._ids(heads), self._ids(marks), pa.scalar(b"", pa.large_binary()))
        packed = ids.take(words.indices)
        # The ids of all words lie in one buffer, in the order of the texts.
        _, places, data = packed.buffers()
        cuts = np.frombuffer(places, np.int64, len(packed) + 1)[split.offsets.to_numpy()].tolist()
        data = data.to_pybytes() if data else b""
        return [data[a:b] + self.end for a, b in zip(cuts, cuts[1:])]


def _is_plain(word: str) -> bool:
    return word.isalpha() and "İ" not in word  # this letter turns into a letter and a mark


@lru_cache(maxsize=1)
def word_encoder(definition: str, end: int) -> WordEncoder:
    """The encoder of this process. Later tasks in the same process go on with the words it knows."""
    return WordEncoder(definition, end)


def compress(ids: np.ndarray, ends: np.ndarray, first_symbol: int, least: int = 16) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Replace pairs by new symbols from ``first_symbol`` on, while some pair occurs ``least`` times.

    ``ends`` are the positions after each document; no pair crosses them. Each pass
    replaces the pairs that are at least a sixteenth as frequent as the commonest.
    Where chosen pairs overlap, the leftmost is replaced. Returns symbols, ends,
    rules and the number of ids that each rule stands for.
    """
    symbols = ids.astype(np.uint32)
    rules, sizes = np.zeros((0, 2), np.uint32), np.zeros(0, np.uint32)
    room = (0xFFFF if first_symbol <= 0xFFFF else 0xFFFFFFFF) - first_symbol
    slots = 1 << 18
    while len(symbols) > 1 and len(rules) < room:
        wide = np.uint64 if first_symbol + len(rules) > 0xFFFF else np.uint32
        pair = symbols[:-1].astype(wide) << wide(32 if wide is np.uint64 else 16) | symbols[1:]
        inner = np.ones(len(pair), bool)
        inner[ends[(ends > 0) & (ends < len(symbols))] - 1] = False
        ordered = np.sort(pair[inner])
        if not len(ordered):
            break
        at = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        counts = np.diff(np.append(at, len(ordered)))
        if counts.max() < least:
            break
        often = np.flatnonzero(counts >= max(least, counts.max() // 16))
        chosen = ordered[at[often[np.argsort(-counts[often], kind="stable")]]][:room - len(rules)]
        # A table by hash tells which pairs were chosen. Of two pairs with one slot, the rarer waits for a later pass.
        slot = _slot(chosen, slots)
        keep = np.sort(np.unique(slot, return_index=True)[1])
        chosen, slot = chosen[keep], slot[keep]
        table = np.zeros(slots, np.int32)
        table[slot] = np.arange(1, len(chosen) + 1)
        rule = table[_slot(pair, slots)]
        here = np.flatnonzero(rule)
        here = here[(chosen[rule[here] - 1] == pair[here]) & inner[here]]
        run = np.concatenate([[True], np.diff(here) != 1])
        order = np.arange(len(here))
        here = here[(order - np.maximum.accumulate(np.where(run, order, 0))) % 2 == 0]
        symbols[here] = first_symbol + len(rules) + rule[here] - 1
        keep = np.ones(len(symbols), bool)
        keep[here + 1] = False
        ends = ends - np.searchsorted(here + 1, ends)
        symbols = symbols[keep]
        shift = 32 if wide is np.uint64 else 16
        new = np.stack([chosen >> wide(shift), chosen & wide((1 << shift) - 1)], 1).astype(np.uint32)
        sizes = np.concatenate([sizes, _sizes(new, sizes, first_symbol).sum(1, dtype=np.uint32)])
        rules = np.concatenate([rules, new])
    return symbols, ends, rules, sizes


def _slot(pair: np.ndarray, slots: int) -> np.ndarray:
    return (pair * pair.dtype.type(0x9E3779B1)) >> pair.dtype.type(pair.dtype.itemsize * 8 - slots.bit_length() + 1)


def _sizes(symbols: np.ndarray, sizes: np.ndarray, first_symbol: int) -> np.ndarray:
    """How many ids each symbol stands for."""
    out = np.ones(symbols.shape, np.uint32)
    made = symbols >= first_symbol
    out[made] = sizes[symbols[made] - first_symbol]
    return out


def expand(symbols: np.ndarray, rules: np.ndarray, sizes: np.ndarray, first_symbol: int, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids ``start`` to ``stop`` that the symbols stand for. Symbols outside are skipped by their sizes."""
    ends = np.cumsum(_sizes(symbols, sizes, first_symbol), dtype=np.int64)
    total = int(ends[-1]) if len(ends) else 0
    stop = total if stop is None else min(stop, total)
    if start >= stop:
        return np.zeros(0, np.uint32)
    low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    skipped = int(ends[low - 1]) if low else 0
    symbols = symbols[low:high]
    # Each distinct symbol is expanded once and then copied to all its places.
    used = np.zeros(first_symbol + len(rules), bool)
    used[symbols] = True
    distinct = np.flatnonzero(used)
    out = distinct.astype(np.uint32)
    while (made := out >= first_symbol).any():
        at = np.cumsum(1 + made) - 1 - made
        longer = np.empty(len(out) + int(made.sum()), np.uint32)
        longer[at] = out
        pairs = rules[out[made] - first_symbol]
        longer[at[made]], longer[at[made] + 1] = pairs[:, 0], pairs[:, 1]
        out = longer
    lengths = _sizes(distinct, sizes, first_symbol)
    begins = np.zeros(len(used), np.int64)
    begins[distinct] = np.cumsum(lengths, dtype=np.int64) - lengths
    lengths = _sizes(symbols, sizes, first_symbol)
    shift = begins[symbols] - (np.cumsum(lengths, dtype=np.int64) - lengths)
    places = np.repeat(shift, lengths)
    places += np.arange(len(places))
    return out[places[start - skipped:stop - skipped]]


def write_token_files(docs: DataFrame, definition: str, path: str, end: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every text, add the id ``end``, and write files in ascending order of the numeric ``key``.

    ``definition`` is the JSON text of a ``tokenizers`` tokenizer that drops white
    space. Null and empty texts have only the end id. Null keys come first. Rows
    with the same key stand together, ordered by their ids. Other columns are
    ignored.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    stats = rows.agg(F.sum(F.octet_length("text")).alias("size"), F.min("id").alias("low")).head()
    parts = 1 + (stats["size"] or 0) // PART_BYTES
    cuts = []
    if parts > 1 and stats["low"] is not None:
        cuts = sorted(set(rows.agg(F.percentile_approx("id", [i / parts for i in range(1, parts)], 100 * parts)).head()[0]))

    def start():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task one core
        encoder = word_encoder(definition, end)
        bounds = np.array(cuts, np.int64)

        def work(texts: list[str | None], ids: list[int | None]):
            part = np.searchsorted(bounds, [-(1 << 63) if i is None else i for i in ids], "right")
            return encoder.encode(texts), part.tolist()

        return work

    fields = StructType([StructField("text", BinaryType()), StructField("part", IntegerType())])
    encoded = annotate(rows, ["text", "id"], start, fields, block_bytes=8 << 20)
    first = Tokenizer.from_str(definition).get_vocab_size()
    wide = "<u2" if first <= 0xC800 else "<u4"

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size, held = 0, 0, []

        def shard() -> pa.RecordBatch:
            ids = [np.frombuffer(t, wide) for _, t, _ in held]
            counts = np.array([len(i) for i in ids])
            symbols, ends, rules, sizes = compress(np.concatenate(ids), np.cumsum(counts), first)
            docs_ = [{"id": row[0], "n_ids": n, "n_symbols": m} for row, n, m in zip(held, counts.tolist(), np.diff(ends, prepend=0).tolist())]
            values = [held[0][2], number, docs_, *[x.astype(kind).tobytes() for x, kind in ((rules, wide), (sizes, "<u4"), (symbols, wide))]]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, SHARD_TYPES)], names=SHARD.names)

        for batch in batches:
            for row in zip(*[batch.column(n).to_pylist() for n in ("id", "text", "part")]):
                held.append(row)
                size += len(row[1])
                if size >= SHARD_IDS * np.dtype(wide).itemsize:
                    yield shard()
                    number, size, held = number + 1, 0, []
        if held:
            yield shard()

    (encoded.repartitionById(max(1, len(cuts) + 1), F.col("part")).sortWithinPartitions(F.col("id").asc_nulls_first(), "text")
     .mapInArrow(shards, SHARD).write.parquet(path))


DOC = StructType([StructField("id", LongType()), StructField("n_ids", LongType()), StructField("n_symbols", LongType())])
SHARD = StructType([StructField("part", IntegerType()), StructField("shard", IntegerType()), StructField("docs", ArrayType(DOC)),
                    StructField("rules", BinaryType()), StructField("sizes", BinaryType()), StructField("symbols", BinaryType())])
SHARD_TYPES = [pa.int32(), pa.int32(), pa.list_(pa.struct([(n, pa.int64()) for n in DOC.names])), pa.binary(), pa.binary(), pa.binary()]
READ = StructType([StructField("part", IntegerType()), StructField("shard", IntegerType()), StructField("at", LongType()),
                   StructField("id", LongType()), StructField("ids", BinaryType())])


def read_token_files(files: DataFrame, first_symbol: int, summary=None, fields: StructType | None = None) -> DataFrame:
    """One row for each document of the files: ``id``, ``start``, ``n_ids`` and ``ids`` (32-bit integers).

    ``start`` counts the ids of all documents before it. ``summary`` may turn a
    document's ids into a smaller value in the same task, which then stands in
    place of ``ids`` as the column that ``fields`` names.
    """
    fields = fields or StructType([StructField("ids", BinaryType())])
    wide = "<u2" if first_symbol <= 0xC800 else "<u4"
    schema = StructType([*READ.fields[:4], StructField("n_ids", LongType()), *fields.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        arrow = to_arrow_schema(schema)
        for batch in batches:
            for row in batch.to_pylist():
                rules, sizes = np.frombuffer(row["rules"], wide).reshape(-1, 2), np.frombuffer(row["sizes"], "<u4")
                ids = expand(np.frombuffer(row["symbols"], wide), rules, sizes, first_symbol).astype("<u4")
                ends = np.cumsum([d["n_ids"] for d in row["docs"]]).tolist()
                out = []
                for doc, end in zip(row["docs"], ends):
                    own = ids[end - doc["n_ids"]:end].tobytes()
                    out.append((row["part"], row["shard"], end - doc["n_ids"], doc["id"], doc["n_ids"], summary(own) if summary else own))
                yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*out), arrow)], schema=arrow)

    # Ids before each shard: first within its part, then over the parts, which are few.
    sizes = files.select("part", "shard", F.aggregate("docs", F.lit(0).cast("long"), lambda n, d: n + d.n_ids).alias("size"))
    before = lambda *order: F.coalesce(F.sum("size").over(order[0].rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size")).select("part", before(Window.orderBy("part")).alias("part_at"))
    shards = sizes.select("part", "shard", before(Window.partitionBy("part").orderBy("shard")).alias("shard_at"))
    docs = files.mapInArrow(run, schema)
    return (docs.join(shards, ["part", "shard"]).join(parts, "part")
            .select("id", (F.col("part_at") + F.col("shard_at") + F.col("at")).alias("start"), "n_ids", *fields.names))
