"""Token files written and read back against the tokenizer itself. All texts are made up for the test."""

import os
import random
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from runlens.llm.token_files import CACHED_LETTERS, WordEncoder, compress, expand, read_token_files, word_encoder, write_token_files
from runlens.session import new_work_dir

END = 2


def test_files_hold_null_repeated_and_long_rows(spark):
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    tokenizer, draw = Tokenizer.from_str(definition), random.Random(6)
    rows = [(i, " ".join(draw.choices(["Alpha", "beta's", "gamma!", "İx", "1234", "\n", "naïve"], k=i))) for i in range(60)]
    rows += [(5, "again"), (5, "again"), (7, None), (8, ""), (None, "no id"), (None, None), (-3, "below"), (99, "long words " * 50_000)]
    path = f"{new_work_dir(spark, 'tokens')}/files"
    write_token_files(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, part string").repartition(5), definition, path, END)
    found = sorted(read_token_files(spark.read.parquet(path), tokenizer.get_vocab_size()).collect(), key=lambda r: r.start)
    ids = lambda text: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, END], "<u4").tobytes()
    low = lambda key: (key is not None, key or 0)
    assert [low(r.id) for r in found] == sorted(low(key) for key, _ in rows)
    assert sorted((low(r.id), bytes(r.ids)) for r in found) == sorted((low(key), ids(text)) for key, text in rows)
    assert [r.start for r in found] == np.cumsum([0] + [r.n_ids for r in found[:-1]]).tolist()


def test_empty_table(spark):
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    path = f"{new_work_dir(spark, 'tokens')}/files"
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), definition, path, END)
    assert read_token_files(spark.read.parquet(path), 49408).count() == 0


def test_words_are_encoded_once_whatever_marks_follow(monkeypatch):
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    encoder, tokenizer, encoded = WordEncoder(definition, END), Tokenizer.from_str(definition), []
    encoder.encode(["River stone , !"])
    for name in ("_plain", "_each"):
        monkeypatch.setattr(encoder, name, lambda words, run=getattr(encoder, name): encoded.extend(words) or run(words))
    texts = ["river, stone! RIVER", "stone,", None]
    want = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, END], encoder.dtype).tobytes() for t in texts]
    assert encoder.encode(texts) == want
    assert encoded == []


def test_later_tasks_of_a_process_know_the_words_of_earlier_ones(monkeypatch):
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    word_encoder(definition, END).encode(["brook pebble"])
    encoder, encoded = word_encoder(definition, END), []
    for name in ("_plain", "_each"):
        monkeypatch.setattr(encoder, name, lambda words, run=getattr(encoder, name): encoded.extend(words) or run(words))
    encoder.encode(["Pebble brook"])
    assert encoded == []


def test_letters_of_many_scripts_have_the_ids_of_the_library():
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    encoder, tokenizer, draw = WordEncoder(definition, END), Tokenizer.from_str(definition), random.Random(4)
    parts = ["a", "É", "é", "ß", "ẞ", "Σ", "İ", "ǅ", "ᄒ", "ᅡ", "中", "Ж", "א", "ि", "'s", "'", ",", "!!", "1", "\t", "　", " ", " ", "\n"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 30))) for _ in range(3000)]
    # Words of these letters are encoded without normalizing and splitting them first.
    assert encoder.simple("éßжσabc") and not encoder.simple("中") and not encoder.simple("İ")
    assert encoder.encode(texts) == [np.array([*tokenizer.encode(t, add_special_tokens=False).ids, END], encoder.dtype).tobytes() for t in texts]


def test_any_range_is_expanded():
    ids = np.array([5, 6, 7, 8, 5, 6] * 400 + list(range(50)), np.uint32)
    symbols, _, rules, sizes = compress(ids, np.array([len(ids)]), 100)
    assert len(rules) and len(symbols) < len(ids) // 4
    for start, stop in [(0, None), (3, 17), (2390, 2410), (7, 7), (2449, 9999), (3000, 3001)]:
        assert expand(symbols, rules, sizes, 100, start, stop).tolist() == ids[start:stop].tolist()


def test_long_words_do_not_pile_up():
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    encoder = WordEncoder(definition, END)
    for i in range(6):
        encoder.encode([f"{i}-{j}" * 100_000 for j in range(5)])  # made-up texts without spaces
    assert sum(map(len, encoder.known)) <= CACHED_LETTERS + 1_500_000
