"""Nearest vectors, spelling variants and collocations against plain Python versions on small rows.

All words, texts and vectors here are made up for the tests.
"""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendlake.llm import collocations, nearest_codes, spelling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
VECTORS = "vec_id long, embedding array<float>, label int, score int, shard string"


def vector_rows(n=600, width=12, seed=2):
    random = np.random.default_rng(seed)
    centres = random.normal(size=(8, width))
    values = (centres[random.integers(0, 8, n)] + random.normal(scale=0.6, size=(n, width))) * random.uniform(0.5, 2, (n, 1))
    rows = [[float(x) for x in value] for value in values.astype(np.float32)]
    for copy in range(100, 160):
        rows[copy] = rows[100]
    rows[1], rows[2], rows[3], rows[4] = None, [0.0] * width, [None] + [1.0] * (width - 1), [float("nan")] * width
    rows[5], rows[6] = [float("inf")] + [0.0] * (width - 1), rows[7][:5]
    return [(i, row, 0, 1, "x") for i, row in enumerate(rows)] + [(9, rows[9], 0, 1, "x"), (None, rows[8], 0, 1, "x")]


def exact_nearest(rows, k):
    usable = {i: np.array(v + [0.0] * (12 - len(v))) for i, v, *_ in rows
              if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    found = {}
    for query in usable:
        if query % 20 == 0:
            scored = sorted((-(usable[query] * v).sum(), i) for i, v in usable.items() if i != query)
            found[query] = [(i, -score) for score, i in scored[:k]]
    return found


def test_nearest_vectors_match_brute_force(spark):
    rows = vector_rows()
    vectors = spark.createDataFrame(rows, VECTORS)
    got = defaultdict(list)
    for row in nearest_codes.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20).orderBy("query_id", "rank").collect():
        got[row.query_id].append((row.vec_id, row.score))
    want = exact_nearest(rows, 20)
    assert got.keys() == want.keys() and all(len(found) == 20 for found in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.95 * 20 * len(want)
    # Of sixty equal vectors those with the smallest ids are found, in order.
    assert [i for i, _ in got[140]] == [i for i, _ in want[140]]
    scores = {(q, i): score for q, found in want.items() for i, score in found}
    assert all(scores.get((q, i), score) == pytest.approx(score, abs=1e-12) for q, found in got.items() for i, score in found)


def test_probing_finds_every_code_within_the_radius():
    random = np.random.default_rng(4)
    base = random.integers(0, 2, (40, nearest_codes.BITS))
    flipped = np.repeat(base, 12, axis=0)
    for row, count in zip(flipped, random.integers(0, 60, len(flipped))):
        row[random.choice(nearest_codes.BITS, count, replace=False)] ^= 1
    codes = np.packbits(flipped, axis=1).view(np.uint16)
    coder = nearest_codes.Coder(1.0, np.zeros(2), np.zeros((2, nearest_codes.BITS)))
    shard = nearest_codes.Shard(np.arange(len(codes)), np.arange(len(codes), dtype=float)[:, None], coder, 3)
    shard.codes, shard.words = codes, codes.view(np.uint64)
    shard.order = np.argsort(codes, axis=0, kind="stable")
    shard.starts = np.stack([np.searchsorted(codes[shard.order[:, at], at], np.arange(1 << 16)) for at in range(16)])
    queries = np.packbits(base, axis=1).view(np.uint16)
    got = set(zip(*(found.tolist() for found in shard.probed(queries))))
    distance = (base[:, None] != flipped[None]).sum(axis=2)
    assert got == {(int(q), int(row)) for q, row in np.argwhere(distance <= nearest_codes.PROBED)}


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], 0, 0, ""), (1, [0.5, 0.0], 0, 0, ""), (2, [1.0, 0.0], 0, 0, "")], VECTORS)
    got = nearest_codes.nearest(few, few, k=5).orderBy("query_id", "rank").collect()
    assert [tuple(row) for row in got] == [(0, 1, 2, 1.0), (0, 2, 1, 0.5), (1, 1, 0, 0.5), (1, 2, 2, 0.5), (2, 1, 0, 1.0), (2, 2, 1, 0.5)]
    assert nearest_codes.nearest(few.limit(0), few.limit(0)).count() == 0
    assert nearest_codes.nearest(few.where("vec_id = 1"), few.where("vec_id = 1")).count() == 0


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[at + (len(a) >= len(b)):] == b[at + (len(b) >= len(a)):]


def spelled():
    rnd = random.Random(8)
    parts = ["tion", "an", "ing", "ré", "st", "ab", "xu", "ss", "aa"]
    words = Counter({"".join(rnd.choice(parts) for _ in range(rnd.randint(3, 6))): rnd.choice([1, 2, 3, 40, 500]) for _ in range(150)})
    for word in list(words):
        at = rnd.randrange(len(word))
        words[word[:at] + word[at + 1:]] += rnd.choice([1, 2, 4])
        words[word[:at] + rnd.choice("abé") + word[at + rnd.randint(0, 1):]] += rnd.choice([1, 2, 45])
    return words + Counter({"aaaaaaa": 2, "aaaaaaaa": 20, "aaaaaaaaa": 300, "aaaaaab": 2, "x" * 3000: 2, "x" * 3001: 30})


@pytest.mark.parametrize("most_grams", [1, 30, 200_000])
def test_spelling_variants_match_all_pairs(spark, most_grams):
    words = spelled()
    rows = [(word,) for word, n in words.items() for _ in range(n)] + [(None,), ("",)]
    got = spelling.variants(spark.createDataFrame(rows, "word string"), most_grams=most_grams)
    n = {word: count for word, count in words.items() if len(word) >= 7 and count >= 2}
    near = {a: [b for b in n if one_edit(a, b)] for a in n}
    form = {a: min(found, key=lambda b: (-n[b], b)) for a, found in near.items() if found}
    form = {a: b for a, b in form.items() if n[b] >= 10 * n[a]}

    def root(word):
        return root(form[word]) if word in form else word

    want = {(a, form.get(a), root(a), n[a], len(near[a]), n[form[a]] if a in form else None) for a in n}
    assert {tuple(row) for row in got.collect()} == want and "aaaaaaaaa" == root("aaaaaaa")


def test_letter_runs_and_no_words(spark):
    texts = spark.createDataFrame([("Ab-ÀÉx1y",), (None,), ("",)], "text string")
    assert [row[0] for row in texts.select(spelling.letter_runs(F.col("text"), 2)).collect()] == [["ab", "ÀÉx"], None, []]
    assert spelling.variants(spark.createDataFrame([], "word string")).count() == 0


def expected_collocations(rows, most):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = set()
    for lang, count in counts.items():
        often = {phrase: a for phrase, a in count.items() if len(phrase) > 1 and a >= 10}
        inner = {part for phrase, a in often.items() if len(phrase) == 3 for part in (phrase[:2], phrase[1:]) if 2 * a >= count[part]}
        rows = []
        for phrase, a in often.items():
            if phrase not in inner:
                score, cut = min((10 ** 6 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase)))
                rows.append((-score, -a, " ".join(phrase).encode(), count[phrase[:cut]], count[phrase[cut:]]))
        found |= {(lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:most], 1)}
    return found


@pytest.mark.parametrize("shard_words", [50, 2_000_000])
def test_collocations_match_plain_counts(spark, shard_words):
    rnd = random.Random(6)
    words = ["The", "new", "york", "émile", "\x00", "of", "a", "b", "ÿ", "Z"]
    rows = [(lang, " ".join(rnd.choice(words) + rnd.choice(["", "", "", ".", "\n", "\t", " "]) for _ in range(rnd.randint(0, 60))))
            for lang in ("en", "de", None) for _ in range(60)]
    rows += [("en", None), ("fr", ""), ("en", "a a a a a " * 400), rows[0], rows[0]]
    docs = spark.createDataFrame([(i, text, lang, 1, "x") for i, (lang, text) in enumerate(rows)],
                                 "doc_id long, text string, lang string, n int, phrase string")
    got = collocations.collocations(docs, most=40, shard_words=shard_words)
    assert {tuple(row) for row in got.collect()} == expected_collocations(rows, 40)
    assert collocations.collocations(docs.limit(0)).count() == 0
