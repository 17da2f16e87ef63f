"""Word-based and token-based operators against plain versions. All texts and secrets here are made up for the tests."""

import os
import random
import re
import time

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import drop_near_duplicates
from runlens.llm.bpe import SPLIT, TextEncoder, Vocabulary, decode_ids, encode_texts
from runlens.llm.contamination import find_passages, passage_share
from runlens.llm.licenses import NoticeSearch, find_notices
from runlens.llm.near_duplicates import group_near_duplicates
from runlens.llm.secrets import find_secrets, redact, scan_history
from runlens.llm.token_files import WordEncoder, compress, expand
from runlens.llm.words import fold

ODD = [None, "", " ", "\x1c a\x85b", "It's  NOT\n\nit'S ½² 漢字 İ, ", "word " * 3000, "word " * 3000]
ALPHABET = "ab'stremvlSdé  \n\t\r\x1c\x85​　.,!?12½²漢🙂́İ"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 7) for i, t in enumerate(ODD)] + [(None, "no id", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words int")


def _random_texts(n):
    rng = random.Random(4)
    return ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 14))) for _ in range(n)]


def test_bpe_equals_library():
    vocabulary = Vocabulary(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb").read())
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=vocabulary.ids, special_tokens={})
    texts = _random_texts(3000) + [t or "" for t in ODD]
    for text, ids in zip(texts, TextEncoder(vocabulary).encode(texts)):
        ids = np.frombuffer(ids, "<u4")
        assert ids.tolist() == library.encode_ordinary(text)
        assert vocabulary.decode(ids) == text.encode()


def test_bpe_round_trip_on_frames(docs):
    ranks = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb").read()
    out = decode_ids(encode_texts(docs, ranks), ranks)
    assert out.where("coalesce(decode(decoded, 'utf-8'), '') <> coalesce(text, '')").count() == 0 and out.count() == len(ODD) + 1
    assert encode_texts(docs.limit(0), ranks).count() == 0


def test_word_encoder_equals_library():
    definition = open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read()
    library, texts = Tokenizer.from_str(definition), _random_texts(3000) + [t or "" for t in ODD]
    encoder = WordEncoder(definition, 2)
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, encoder.dtype).tolist() == library.encode(text, add_special_tokens=False).ids + [2]


@pytest.mark.parametrize("first", [50, 70_000])
def test_grammar_expands_to_the_same_ids(first):
    rng = np.random.default_rng(1)
    ids = np.concatenate([rng.integers(0, 6, 4000), np.zeros(501, int), np.tile([1, 2, 3], 700)])
    ends = np.array([0, 1, 1200, 4300, len(ids)])
    symbols, new_ends, rules, sizes = compress(ids, ends, first)
    assert len(symbols) < len(ids) / 2
    assert (expand(symbols, rules, sizes, first) == ids).all()
    assert (expand(symbols, rules, sizes, first, 997, 1305) == ids[997:1305]).all()
    for a, b, c, d in zip(ends, ends[1:], new_ends, new_ends[1:]):
        assert (expand(symbols[c:d], rules, sizes, first) == ids[a:b]).all()


def test_notices_exact_and_misspelt(spark):
    text = "Licensed under the MIT License. Under the MIT licence; under the MPL license. CC BY-NC, CC BY-ND"
    found = find_notices(spark.createDataFrame([(1, text), (2, None)], "doc_id int, text string")).orderBy("doc_id").collect()
    assert [(n.label, n.first_word, n.edits) for n in found[0].notices] == [("mit", 1, 0), ("mit", 5, 1), ("cc-by-nc", 13, 0)]
    assert found[1].n_words == 0 and found[1].notices == []


@pytest.mark.parametrize("text, places", [
    ("Apachee Licence Version 2 or Apache License Version 3", [(0, 2)]),
    ("Apachee Licence Version 2 or Apache Licence Version 2, Apache License Version 2", [(0, 2), (5, 1), (9, 0)]),
    ("Apache License Version 3 Apachee Licence Version 2", [(4, 2)]),
])
def test_misspelt_notices_side_by_side(text, places):
    assert [(word, edits) for _, _, word, _, edits in NoticeSearch().find(fold(text)[1])] == places


@pytest.mark.parametrize("limit", [1 << 18, 1])  # one pass, and one for each item
def test_passages_mapped_to_text(spark, docs, limit):
    items = spark.createDataFrame([(1, "One two, THREE"), (2, None), (3, " ".join(f"w{i}" for i in range(20)))], "item_id int, text string")
    texts = spark.createDataFrame([(1, "é zero one—two one TWO three."), (2, " ".join(f"W{i}" for i in range(3, 17)) + " end")], "doc_id int, text string")
    a, b = passage_share(find_passages(texts, items, automaton_windows=limit)).orderBy("doc_id").collect()
    assert (a.n_hit, a["items"], a.contaminated) == (3, ["1"], True)
    assert a.text[a.hits[0].start:a.hits[0].end] == "one TWO three"
    assert (b.n_words, b.n_hit, b["items"]) == (15, 14, ["3"])
    assert passage_share(find_passages(docs, items)).where("contaminated").count() == 0


def test_passages_equal_brute_force(spark):
    rng = random.Random(5)
    some = lambda n: [rng.choice(["a", "b", "ä", "7"]) for _ in range(n)]
    items = [(f"i{i}", some(rng.randint(0, 9))) for i in range(12)] + [("i0", some(4)), ("none", [])]
    texts = [some(rng.randint(0, 60)) for _ in range(40)]
    frame = lambda rows: spark.createDataFrame([(k, rng.choice([" ", "-", ". "]).join(w)) for k, w in rows], "item_id string, text string")
    found = passage_share(find_passages(frame([(str(i), t) for i, t in enumerate(texts)]), frame(items), size=4, automaton_windows=20)).collect()
    for row in found:
        words, hit, names = texts[int(row.item_id)], set(), set()
        for name, own in items:
            windows = [own[i:i + 4] for i in range(max(1, len(own) - 3))] if own else []
            for window in windows:
                for i in range(len(words) - len(window) + 1):
                    if words[i:i + len(window)] == window:
                        hit.update(range(i, i + len(window)))
                        names.add(name)
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(names))
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))
    assert len(found) == 40 and find_passages(frame([]), frame(items)).count() == 0 and find_passages(frame(items), frame([])).where("n_words > 0 and size(hits) > 0").count() == 0


def _sets(text, size):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").replace("\t", " ").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(8)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randint(0, 5000)}" for _ in range(80)]
        for _ in range(12):
            own = list(base)
            for _ in range(rng.randint(0, 5)):
                own[rng.randrange(80)] = "changed"
            texts.append(" ".join(own))
    texts += ["", None, " ", "two words", "Two\tWORDS", texts[0]]
    sets, root = [_sets(t, 5) for t in texts], list(range(len(texts)))
    for _ in texts:  # spread the smallest id until nothing changes
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = group_near_duplicates(spark.createDataFrame([*enumerate(texts), (None, texts[0])], "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == dict(enumerate(root))
    assert all(r.kept for r in found if r.doc_id is None or root[r.doc_id] == r.doc_id)


def test_repeated_id_loses_only_its_copies(spark):
    first, other = (" ".join(f"{w}{i}" for i in range(40)) for w in "ab")
    rows = [(1, first), (5, first), (5, other), (5, other), (6, other), (7, None), (None, first)]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, first), (5, other), (7, None), (None, first)], key=str)


def test_ledger_scans_each_content_once(spark, tmp_path):
    text = "é password = 'hunter22' AKIA" + "A1" * 8
    rows = spark.createDataFrame([(1, text), (2, text), (2, text), (3, None), (None, "token: abcdef")], "doc_id int, text string")
    first = scan_history(rows, f"{tmp_path}/ledger")
    assert first.count() == 5
    assert [(s.rule, s.start, s.end) for s in first.where("doc_id = 1").head().spans] == find_secrets(text) == [("assign:1", 2, 22), ("access:1", 24, 44)]
    size = spark.read.parquet(f"{tmp_path}/ledger").count()
    again = scan_history(rows.unionByName(spark.createDataFrame([(9, "new")], rows.schema)), f"{tmp_path}/ledger")
    assert again.count() == 6 and spark.read.parquet(f"{tmp_path}/ledger").count() == size + 1
    clean = redact(rows, first)
    assert clean.columns == ["doc_id", "text"] and clean.count() == 5
    assert clean.where("doc_id = 1").head().text == "é [secret]' [secret]"


def test_redaction_keeps_columns_with_any_name(spark, tmp_path):
    rows = spark.createDataFrame([(1, "token: abcdef!", "a", "b"), (2, None, None, None)], "doc_id int, text string, spans string, blob string")
    clean = redact(rows, scan_history(rows, f"{tmp_path}/ledger")).orderBy("doc_id").collect()
    assert list(map(tuple, clean)) == [(1, "[secret]!", "a", "b"), (2, None, None, None)]


def test_web_tokens_in_linear_time():
    token = "eyJ" + "a-" * 9 + ".eyJ" + "b" * 9 + "." + "c_"
    for text in (token, f"jwt-{token} x", f"é{token}", f"-eyJ-eyJ-{token}", f"eyJaaaaaaaa.{token}", f"{token}.{token}"):
        plain = re.finditer(r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", text)
        assert [(s, e) for name, s, e in find_secrets(text) if name == "web_token:2"] == [m.span() for m in plain]
    began = time.process_time()
    assert find_secrets("-eyJabcdefgh" * 200_000) == []
    assert time.process_time() - began < 10


def test_short_secret_still_covers_its_text():
    assert find_secrets("token=token: abcdefgh") == []
    assert find_secrets("token=abc secret=abcdef") == [("assign:1", 10, 23)]
