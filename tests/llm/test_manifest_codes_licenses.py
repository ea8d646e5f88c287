"""Merkle manifests, vector codes and license notices against plain Python versions."""

import hashlib
import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm import license_notices, merkle_manifest, vector_codes


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree_root_and_siblings(leaves):
    """The root of a tree, and for each leaf its siblings in order, level by level."""
    siblings, members, nodes = [""] * len(leaves), [[n] for n in range(len(leaves))], leaves
    while len(nodes) > 1:
        for left in range(0, len(nodes) - 1, 2):
            for here, there in ((left, left + 1), (left + 1, left)):
                for leaf in members[here]:
                    siblings[leaf] += nodes[there]
        members = [sum(members[n:n + 2], []) for n in range(0, len(nodes), 2)]
        nodes = [sha("".join(nodes[n:n + 2])) for n in range(0, len(nodes), 2)]
    return (nodes or [None])[0], siblings


@pytest.mark.parametrize("block_levels", [2, 12])
def test_manifest_equals_plain_trees(spark, block_levels):
    rows = [(n, "en", f"text {n}") for n in range(21)] + [(n, "de", "") for n in range(40, 33, -1)]
    rows += [(50, None, None), (51, None, "ü"), (7, "fr", "x"), (None, "pt", "a"), (3, "pt", "a"), (3, "pt", "a")]
    frame = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5).withColumn(
        "digest", merkle_manifest.row_digest(F.col("doc_id"), F.col("lang"), F.col("text"))).withColumn("root", F.lit("other"))
    found = merkle_manifest.prove(frame, "digest", "doc_id", "lang", block_levels=block_levels)
    found = found.withColumn("folded", merkle_manifest.fold(F.col("digest"), F.col("proof"))).withColumn(
        "siblings", merkle_manifest.siblings(F.col("proof"))).collect()

    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0] if row[0] is not None else -1, sha("".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}" for value in row))))
    order = sorted(groups, key=lambda lang: (lang is not None, lang or ""))
    trees = {lang: tree_root_and_siblings([leaf for _, leaf in sorted(groups[lang])]) for lang in order}
    root, above = tree_root_and_siblings([trees[lang][0] for lang in order])
    expected = [(lang, leaf, trees[lang][0], siblings + above[n])
                for n, lang in enumerate(order) for (_, leaf), siblings in zip(sorted(groups[lang]), trees[lang][1])]
    assert sorted((r.record.lang or "", r.digest, r.subroot, r.siblings) for r in found) == sorted(
        (lang or "", *rest) for lang, *rest in expected)
    assert {(r.root, r.folded, r.record.root) for r in found} == {(root, root, "other")}


def test_manifest_shows_changed_rows_and_takes_empty_tables(spark):
    frame = spark.range(10).withColumn("digest", merkle_manifest.row_digest(F.col("id")))
    changed = F.when(F.col("record.id") == 4, F.sha2(F.lit("changed"), 256)).otherwise(F.col("digest"))
    proved = merkle_manifest.prove(frame, "digest", "id", block_levels=2)
    assert [r.id for r in proved.where(merkle_manifest.fold(changed, F.col("proof")) != F.col("root")).select("record.id").collect()] == [4]
    assert merkle_manifest.prove(frame.limit(0), "digest", "id", "id").count() == 0


def plain_codes(vectors, parts, entries, rounds):
    """Codebooks, codes and errors with unbounded Python integers; ``vectors`` ascend by id."""
    width = len(vectors[0]) // parts
    split = [[tuple(math.floor(256 * x) for x in v[p * width:(p + 1) * width]) for p in range(parts)] for v in vectors]
    books = [[v[p] for v in split[:entries]] for p in range(parts)]

    def closest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), n) for n, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            own = defaultdict(list)
            for v in split:
                own[closest(v[p], book)[1]].append(v[p])
            for n, members in own.items():
                book[n] = tuple(sum(column) // len(members) for column in zip(*members))
    found = [[closest(v[p], books[p]) for p in range(parts)] for v in split]
    return books, ["".join(f"{n:02x}" for _, n in row) for row in found], [sum(d for d, _ in row) for row in found]


@pytest.mark.parametrize("scale", [1.0, 3e4])
def test_codes_equal_unbounded_arithmetic(spark, scale):
    random.seed(5)
    vectors = [[random.gauss(0, scale) for _ in range(8)] for _ in range(60)]
    vectors[10] = vectors[3]
    usable = [(n, v, n % 3 or None) for n, v in enumerate(vectors)]
    odd = [(90, None, 1), (91, [None] + [0.0] * 7, 1), (92, [math.inf] + [0.0] * 7, 2), (93, [math.nan] * 8, 2), (94, [1.0], 9)]
    frame = spark.createDataFrame(usable + odd, "vec_id long, embedding array<double>, label int").repartition(7)
    coded = vector_codes.compress(frame.withColumn("id", F.lit("other")), parts=4, entries=6, rounds=2)
    found = {r.id: r for r in vector_codes.add_label_error(coded).collect()}
    books, codes, errors = plain_codes(vectors, 4, 6, 2)
    assert [(found[n].code, found[n].error) for n in range(60)] == list(zip(codes, errors))
    assert set(found) == {*range(60), 94} and found[94].code is None
    assert found[0].label_error == sum(errors[::3])
    assert found[0].codebooks_sha256 == sha(",".join(str(x) for book in books for entry in book for x in entry))


def test_codes_of_few_and_no_vectors(spark):
    frame = spark.createDataFrame([(1, [0.5] * 5, None), (1, [0.5] * 5, None), (2, [3e38] * 5, 1)],
                                  "vec_id long, embedding array<float>, label int")
    assert [(r.code, r.error) for r in vector_codes.compress(frame, parts=2).orderBy("id").collect()] == [("0000", 0)] * 2 + [("0202", 0)]
    assert vector_codes.compress(frame.limit(0)).count() == 0


def test_products_of_large_integers_are_exact():
    random.seed(1)
    a, b = ([[random.randint(-2 ** 29, 2 ** 29) for _ in range(7)] for _ in range(9)] for _ in range(2))
    assert vector_codes.exact_products(np.array(a), np.array(b)).tolist() == [
        [sum(x * y for x, y in zip(u, v)) for v in b] for u in a]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_notices_are_all_found_with_their_places(spark):
    random.seed(3)
    words = ["gnu", "general", "public", "License", "apache", "mit", "cc", "by", "the", "é", "licence", "genral", "2.0"]
    texts = [" ".join(random.choices(words, k=random.randint(0, 40))) for _ in range(300)] + [
        None, "", "é (CC-BY) — Apache\nLicence!", "apache license " * 20_000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("id", F.lit(0))
    names = license_notices.LICENSE_NAMES
    found = {r.id: r for r in license_notices.license_notices(frame, wordings=names).collect()}
    for n, text in enumerate(texts):
        places = [(m.start(), m.end()) for m in re.finditer(r"[0-9a-zA-Z\x80-\U0010ffff]+", text or "")]
        own = [(text or "")[a:b].lower() for a, b in places]
        assert found[n].n_words == len(own)
        exact = {(name, start) for name in names for start in range(len(own))
                 if own[start:start + len(name.split())] == name.split()}
        assert {(p.notice, p.first_word) for p in found[n].notices if p.edits == 0} == exact
        for place in found[n].notices if n < 303 else []:
            span = own[place.first_word:place.first_word + place.n_words]
            assert edit_distance(" ".join(span), place.notice) == place.edits <= len(place.notice) // 12
            assert (place.start, place.end) == (places[place.first_word][0], places[place.first_word + place.n_words - 1][1])
        near = {(name, start) for name in names for start in range(len(own))
                if edit_distance(" ".join(own[start:start + len(name.split())]), name) <= len(name) // 12} if n < 303 else set()
        for name, start in near:  # each is found, or overlaps a closer place
            assert any(p.notice == name and p.first_word < start + len(name.split()) and start < p.first_word + p.n_words
                       for p in found[n].notices)
    assert [(p.label, p.edits, p.start, p.end) for p in found[302].notices] == [("cc-by", 0, 3, 8), ("apache", 1, 12, 26)]
    assert license_notices.license_notices(frame.limit(0)).count() == 0
