"""Exact copies, byte-level BPE and benchmark passages against plain Python versions of their definitions."""

import hashlib
import os
import random
import re

import pytest

from sluice.llm import benchmark_overlap, byte_bpe, exact_copies, jobs

#: Made-up rows: copies that differ in ASCII case only, an accent that differs in case, nulls and repeated rows.
ODD_DOCS = [(1, "Same text"), (2, "same TEXT"), (3, "É"), (4, "é"), (5, None), (6, ""), (7, "x" * 5000 + "a"),
            (8, "x" * 5000 + "b"), (9, "x" * 5000 + "A"), (10, "alone"), (10, "alone"), (None, "no id")]


def frame(spark, rows):
    """Rows with extra columns whose names clash with those that the operators use inside."""
    return spark.createDataFrame([(i, t, "en", 3, "k") for i, t in rows],
                                 "doc_id long, text string, id string, bytes int, digest string")


@pytest.mark.parametrize("hash_all", [False, True])
def test_exact_copies(spark, hash_all):
    rows = exact_copies.exact_copies(frame(spark, ODD_DOCS), hash_all=hash_all).collect()
    assert len(rows) == len(ODD_DOCS)
    groups = {}
    for i, text in ODD_DOCS:
        groups.setdefault((text or "").encode().lower(), []).append(i)
    expected = {}
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        for i in ids:
            expected[i] = (keep, len(ids), i == keep, hashlib.sha256(text).hexdigest())
    for row in rows:
        keep, size, kept, digest = expected[row.id]
        assert (row.keep_id, row.group_size, row.kept) == (keep, size, kept)
        assert row.digest == digest or row.digest is None and size == 1 and not hash_all


def test_empty_tables(spark):
    empty = frame(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    ranks = jobs.default_rank_file()
    assert exact_copies.exact_copies(empty).collect() == []
    assert byte_bpe.decode(byte_bpe.encode(empty, ranks), ranks).collect() == []
    assert benchmark_overlap.benchmark_overlap(empty, items).collect() == []
    assert benchmark_overlap.benchmark_overlap(frame(spark, [(1, "a b")]), items).first().hits == []


def test_tokens_equal_one_call_and_decode_to_the_same_bytes(spark):
    ranks = jobs.default_rank_file()
    bpe = byte_bpe.encoding(ranks, byte_bpe.read_ranks(ranks))
    texts = [None, "", "<|endoftext|> it's  two\n\n blanks ", "é日\U0001f600" * 9, "word " * 30_000, " " * 60_000 + "x",
             "a" * 60_000]
    rows = byte_bpe.decode(byte_bpe.encode(frame(spark, enumerate(texts)), ranks), ranks).collect()
    for row in rows:
        text = texts[row.id] or ""
        assert row.tokens == bpe.encode_ordinary(text)
        assert bytes(row.content) == text.encode()


def test_texts_are_cut_where_the_split_pattern_starts_anew():
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    bpe = byte_bpe.encoding(ranks, byte_bpe.read_ranks(ranks))
    draw = random.Random(5)
    for _ in range(3000):
        text = "".join(draw.choice([" ", " ", "\n", "a", "'s", "é", "1", "!", " ", "\x1c", "\t", "日"])
                       for _ in range(draw.randint(0, 14)))
        assert byte_bpe.encode_text(bpe, text, size=3) == bpe.encode_ordinary(text)


def brute_force_overlap(text, items, size=10):
    """Compare every window of every item with every position of the text."""
    pattern = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    fold = str.maketrans({c: c.lower() for c in exact_copies.UPPER})
    words = pattern.findall((text or "").translate(fold))
    hit, found = set(), set()
    for item, item_text in items:
        own = pattern.findall((item_text or "").translate(fold))
        windows = [own[a:a + size] for a in range(max(1, len(own) - size + 1))] if own else []
        for window in windows:
            for a in range(len(words) - len(window) + 1):
                if words[a:a + len(window)] == window:
                    hit.update(range(a, a + len(window)))
                    found.add(str(item))
    return len(words), hit, sorted(found)


def test_benchmark_overlap(spark):
    draw = random.Random(3)
    words = ["Ab", "é", "É", "x1", "q", "Zz"]
    items = [(i, " ".join(draw.choices(words[:3], k=draw.choice([0, 2, 9, 10, 14])))) for i in range(8)]
    items += [items[0], (99, None), (None, "ab ab")]
    docs = [(i, "".join(draw.choice(words[:4]) + draw.choice([" ", "-", "\n", ", "]) for _ in range(draw.randint(0, 60))))
            for i in range(60)] + [(100, None), (101, " ".join(["pad"] * 9 + [items[4][1]] * 2)), (102, items[5][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = dict(docs)
    for row in benchmark_overlap.benchmark_overlap(frame(spark, docs), benchmark).collect():
        n_words, hit, found = brute_force_overlap(texts[row.id], [x for x in items if x[0] is not None])
        assert (row.n_words, row["items"]) == (n_words, found)
        assert {w for h in row.hits for w in range(h.first_word, h.first_word + h.n_words)} == hit
        for h in row.hits:
            assert len(brute_force_overlap(texts[row.id][h.start:h.end], [])[1]) == 0
            assert brute_force_overlap(texts[row.id][h.start:h.end], [])[0] == h.n_words


def test_a_benchmark_beyond_the_stated_size_is_refused(spark):
    benchmark = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    with pytest.raises(ValueError, match="5 bytes"):
        benchmark_overlap.benchmark_overlap(frame(spark, ODD_DOCS), benchmark, max_benchmark_bytes=4)
