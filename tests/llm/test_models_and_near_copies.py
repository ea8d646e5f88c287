"""Near copies against all pairs; language and quality by their accuracy on held-out documents."""

import random

import numpy as np
from pyspark.sql import functions as F

from sluice.llm import bag_minhash, jobs, language, near_copies, quality


def test_signatures_estimate_weighted_similarity():
    draw = random.Random(1)
    errors = []
    for salt in range(30):
        a = draw.choices(range(60), k=80)
        b = a[:60] + draw.choices(range(60), k=25)
        sides = [np.unique(x, return_counts=True) for x in (a, b)]
        shingles = [bag_minhash.mixed(values.astype(np.uint64) + np.uint64(1000 * salt)) for values, _ in sides]
        counts = [count for _, count in sides]
        signed = bag_minhash.signatures(2, np.repeat([0, 1], list(map(len, shingles))), np.concatenate(shingles),
                                        np.concatenate(counts), registers=1024)
        x, y = (set(bag_minhash.numbered(s, c).tolist()) for s, c in zip(shingles, counts))
        errors.append((signed[0] == signed[1]).mean() - len(x & y) / len(x | y))
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.03


def classes_by_all_pairs(docs):
    text, shingles, counts = bag_minhash.shingle_counts([t or "" for _, t in docs])
    ends = np.cumsum(np.bincount(text, counts, len(docs)).astype(int))
    sets = [set(s.tolist()) for s in np.split(bag_minhash.numbered(shingles, counts), ends[:-1])]
    root = {i: i for i, _ in docs}
    for a, (i, _) in enumerate(docs):
        for b, (j, _) in enumerate(docs[:a]):
            if root[i] != root[j] and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    return root


def test_near_copies(spark):
    draw = random.Random(6)
    docs = []
    for base in range(25):
        words = [f"w{draw.randint(0, 400)}" for _ in range(draw.choice([60, 150, 400]))]
        for copy in range(4):
            edited = list(words)
            for _ in range(copy * len(words) // 80):
                edited[draw.randrange(len(words))] = f"edit{draw.randint(0, 99)}"
            docs.append((base * 10 + copy, " ".join(edited)))
    docs += [(900, None), (901, ""), (902, "!!"), (903, "Two words"), (904, "two, words."), (905, "x " * 5000), (906, "x " * 4500),
             (907, "x " * 1000), docs[0]]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs] + [(None, "no id", 1)], "doc_id long, text string, band int")
    rows = near_copies.near_copies(frame).collect()
    assert len(rows) == len(docs)
    assert {r.id: r.class_id for r in rows} == classes_by_all_pairs(docs)
    assert all(r.kept == (r.id == r.class_id) for r in rows)
    assert near_copies.near_copies(frame.limit(0)).collect() == []


def test_near_copies_of_an_absent_original(spark):
    """Among edited copies of one text, of which few pairs are similar enough, every such pair is linked."""
    draw = random.Random(3)
    original = [f"w{draw.randint(0, 4000)}" for _ in range(200)]
    docs = []
    for i in range(300):
        edited = list(original)
        for place in draw.sample(range(200), 4):
            edited[place] = f"edit{draw.randint(0, 10**6)}"
        docs.append((i, " ".join(edited)))
    rows = near_copies.near_copies(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.id: r.class_id for r in rows} == classes_by_all_pairs(docs)


def test_languages_of_held_out_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    found = jobs.document_languages(spark, sf_small).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(1, None, "en"), (2, "12 !", "en"), (3, "the " * 9, None)], "doc_id long, text string, lang string")
    rows = {r.id: (r.lang_pred, r.score > 0) for r in language.identify(odd, docs).collect()}
    assert rows == {1: ("und", False), 2: ("und", False), 3: ("en", True)}
    assert {r.lang_pred for r in language.identify(odd, odd.limit(0)).collect()} == {"und"}
    assert language.identify(odd.limit(0), docs).collect() == []


def test_cross_parsing_counts_longest_matches():
    """A character that the sample lacks starts a phrase, which goes on after it."""
    parser = language.CrossParser({"x": "abcab", "y": "zzz"})
    phrases = parser.phrases(["abca bca", "", "zq"]) / parser.cost
    assert phrases.tolist() == [[2, 9], [0, 0], [3, 2]]


def test_quality_of_held_out_documents(spark, sf_small):
    labels = spark.read.parquet(f"{sf_small}/labels.parquet")
    found = jobs.document_quality(spark, sf_small).where("held_out").join(labels, "doc_id")
    assert found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.93
    odd = spark.createDataFrame([(1, None), (2, "x" * 100_000), (2, "x")], "doc_id long, text string")
    none = labels.limit(0)
    assert [r.accepted for r in quality.score_quality(odd, none).collect()] == [True] * 3
    assert quality.score_quality(odd.limit(0), labels).collect() == []
