"""Corpus operators against plain Python versions, on small rows that include odd ones.

All texts, credentials and labels here are made up for the tests.
"""

import base64
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from trendlake.llm import (decontamination, jaccard_join, licenses, mixing, quality_rules, queries, rule_ensemble, secrets,
                           token_counts, toxicity, warc)
from trendlake.session import run_dir
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, lang string, source string, n_chars long, words int, size int, doc string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
rnd = random.Random(5)
VOCABULARY = ["".join(rnd.choice("abcdeéß") for _ in range(rnd.randint(1, 6))) for _ in range(400)]


def prose(n):
    return " ".join(rnd.choice(VOCABULARY) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base, passage = prose(80), prose(14)
    near = base.split()
    near[40] = "changed"
    found = [None, "", " \n\t", "One", "one two three", base, base, " ".join(near), base.upper(), prose(60) + "\n" + prose(5),
             passage, f"{prose(30)} {passage.upper()} {prose(30)}", "a b c " * 40, "line\nline\n\n \nline", prose(20_000)]
    return found + [prose(rnd.randint(1, 120)) for _ in range(40)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, 1, 2, 3, "x") for i, text in enumerate(texts)]
    rows += [rows[5], (None, texts[5], None, None, None, None, None, None)]
    return spark.createDataFrame(rows, DOCS)


def by_row(df, key="doc_id"):
    return sorted((tuple(row) for row in df.collect()), key=str)


def plain_rows(docs):
    return [(row.doc_id, row.text or "") for row in docs.select("doc_id", "text").collect()]


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def alphanumeric(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(LOWER))


def test_near_duplicates_match_all_pairs(docs):
    rows = plain_rows(docs)
    sets = []
    for _, text in rows:
        words = split(text.translate(LOWER))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    n_links = [0] * len(rows)
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                group = [group[b] if g == group[a] else g for g in group]
                n_links[a] += 1
                n_links[b] += 1
    smallest = {}
    for (doc_id, _), g in zip(rows, group):
        if doc_id is not None:
            smallest[g] = min(doc_id, smallest.get(g, doc_id))
    expected = [(doc_id, len(s), smallest.get(g), n) for (doc_id, _), s, g, n in zip(rows, sets, group, n_links)]
    assert by_row(jaccard_join.near_duplicates(docs)) == sorted(expected, key=str)
    # Groups too large for one task are searched piece by piece, with the same result.
    assert by_row(jaccard_join.near_duplicates(docs, part_postings=500, group_shingles=100)) == sorted(expected, key=str)
    # So are lists too long for one task.
    assert by_row(jaccard_join.near_duplicates(docs, task_postings=0)) == sorted(expected, key=str)
    kept = jaccard_join.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    classes = {g for g, s in zip(group, sets) if s}
    assert kept.count() == len(classes) + sum(not s for s in sets)


@pytest.mark.parametrize("probe", [0, 10 ** 9])
def test_probed_and_merged_lists_find_all_partners(monkeypatch, probe):
    monkeypatch.setattr(jaccard_join, "PROBE", probe)
    draw = np.random.default_rng(3)
    sets = [np.unique(np.append(np.arange(40 - i % 9), draw.integers(100, 400, i % 17))).astype(np.uint64) for i in range(60)]
    found = {(a, int(b)) for a, others in jaccard_join.partners(sets, lambda query: np.empty(0, int)) for b in others}
    plain = [set(s.tolist()) for s in sets]
    assert found == {(a, b) for a in range(60) for b in range(a) if 4 * len(plain[a] & plain[b]) >= 3 * len(plain[a] | plain[b])}
    assert 0 < len(found) < 60 * 59 // 2


def test_passages_match_window_search(spark, docs, texts):
    items = [(1, texts[10]), (2, "one two"), (3, None), (4, ""), (None, "line line"), (1, texts[10])]
    windows = {}
    for item, text in items:
        words = alphanumeric(text or "")
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(item)
    expected = []
    for doc_id, text in plain_rows(docs):
        words, hit, found = alphanumeric(text), set(), set()
        for window, owners in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= owners
        expected.append((doc_id, len(words), len(hit), sorted(str(i) for i in found if i is not None), bool(hit)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = docs.select("doc_id", "text")
    assert by_row(decontamination.contamination(rows, benchmark)) == sorted(expected, key=str)
    assert by_row(decontamination.contamination(rows, benchmark, block_words=6)) == sorted(expected, key=str)
    assert decontamination.without_passages(docs, benchmark).count() == sum(not row[4] for row in expected)


@pytest.mark.parametrize("gap", [" ", "\n", "\t", "--"])
def test_benchmark_blocks_are_bounded_in_words(spark, monkeypatch, gap):
    items = spark.createDataFrame([(i, gap.join(f"w{i}x{j}" for j in range(20))) for i in range(30)], "item_id long, text string")
    search, blocks = decontamination.passage_hits, []
    monkeypatch.setattr(decontamination, "passage_hits", lambda docs, block, width: blocks.append(block) or search(docs, block, width))
    docs = items.where("item_id = 7").select(F.col("item_id").alias("doc_id"), "text")
    found = decontamination.contamination(docs, items, block_words=300).collect()
    assert len(blocks) == 2 and [(row.n_words, row.n_hit, row["items"]) for row in found] == [(20, 20, ["7"])]


def test_quality_counts(docs):
    expected = []
    for doc_id, text in plain_rows(docs):
        words = split(text)
        lines = [line for line in text.split("\n") if split(line)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(3)}
        expected.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                         len(lines) - len(set(lines)), len(repeated)))
    found = quality_rules.measured(docs).select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                "n_repeat_words").collect()
    assert [tuple(row) for row in found] == expected


def test_verdicts_follow_base_rules_and_cutoffs(spark):
    # Made-up texts: one of the good English ones and some unlabelled ones hold many symbols.
    texts = [prose(60) for _ in range(3000)]
    texts[0] = texts[1] = " ".join(f"{word}##" for word in prose(60).split())
    texts += [prose(49), "a b c " * 20, None]
    rows = [(i, text, None if i == 1 else "en") for i, text in enumerate(texts)]
    labels = spark.createDataFrame([(i, 1) for i in range(3000) if i != 1] + [(2, 0), (3, 1)], "doc_id long, quality int")
    found = {row.doc.doc_id: (row.base_failed, row.kept) for row in
             quality_rules.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels).collect()}
    assert found[0] == (False, False) and found[1] == (False, True)
    assert [found[i] for i in (3000, 3001, 3002)] == [(True, False)] * 3
    assert all(found[i] == (False, True) for i in range(2, 3000))


def test_cutoffs_hold_their_guarantee(spark):
    # 2000 good texts, 3 of which repeat many words: a cutoff below them is still safe, one below 100 is not.
    rows = [("en", 0.0, 0.95 if i < 3 else 0.35 if i < 103 else 0.0, 0.0) for i in range(2000)] + [("de", 0.0, 0.0, 0.0)]
    good = spark.createDataFrame(rows, "stratum string, symbols_per_char double, repeated_words double, duplicate_lines double")
    found = {(row.stratum, row.statistic): row.cutoff for row in quality_rules.certified_cutoffs(good, limit=0.03).collect()}
    assert found["en", "repeated_words"] == 0.4
    assert found["en", "symbols_per_char"] == 0.01
    assert not any(stratum == "de" for stratum, _ in found)
    tail = spark.range(1).select(quality_rules.binomial_tail(F.lit(2).cast("long"), F.lit(10).cast("long"), 0.3)).first()[0]
    assert tail == pytest.approx(sum(c * 0.3 ** k * 0.7 ** (10 - k) for k, c in enumerate((1, 10, 45))))


def test_secrets_and_owners(spark):
    shared, own = "k" * 9 + "1", "AKIA" + "Q7" * 8
    rows = [(1, f"é token = '{shared}' {own}", "a"), (2, f"PassWord: {shared}", "b"), (3, "token=secret: abcdefghij", "a"),
            (4, None, "a"), (5, "f" * 40, None), (5, "f" * 40, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = [(row.doc_id, [(s.kind, s.start, s.stop) for s in row.spans], [s.value for s in row.live])
             for row in secrets.scanned(docs, F.col("source"), F.col("source")).collect()]
    assert sorted(found, key=str) == [
        (1, [("assign", 2, 21), ("access", 23, 43)], [own]), (2, [("assign", 0, 20)], []), (3, [], []), (4, [], []),
        (5, [("hex", 0, 40)], ["f" * 40]), (5, [("hex", 0, 40)], ["f" * 40])]
    clean = {row.doc_id: row.text for row in secrets.redacted(docs, F.col("source"), F.col("source")).collect()}
    assert clean[1] == f"é token = '{shared}' [secret]" and clean[5] == "[secret]" and clean[4] is None


def test_copied_texts_and_widespread_values(spark):
    # Made-up credentials: one in copies of a single text, one all over the repositories of one owner.
    copied, spread = "token=copied0001", "token=spread0001"
    rows = [(1, copied, "a", "en"), (2, copied, "b", "en"), (3, copied, "c", "de")]
    rows += [(4 + i, f"{spread} {i}", "a", lang) for i, lang in enumerate(("en", "de", "fr"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    found = secrets.scanned(docs, F.struct("source", "lang"), F.col("source")).where(F.size("live") > 0)
    assert sorted(row.doc_id for row in found.collect()) == [1, 2, 3]


def test_licences(spark):
    rows = [(1, "Released under the MIT License. under the mit license"), (2, None), (3, "CC BY-NC"), (4, "summit license"),
            (5, "This work is licensed under the GNU General Public License, version 3.")]
    found = {row.doc_id: tuple(row)[1:] for row in
             licenses.licensed(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1] == (9, [1, 5], ["mit"], ["mit"], 1.0)
    assert found[2] == (0, [], [], [], 0.0) and found[4][1:4] == ([], [], [])
    assert found[3][1:3] == ([0], ["cc-by-nc"])
    assert found[5][2:4] == ([], ["gpl-3"])


def test_licence_notices_of_the_caller(spark):
    # A made-up licence.
    notice = "the heron licence lets everyone copy wade and fish with this work"
    rows = [(1, "See: The HERON Licence lets everyone copy, wade and fish with this work."), (2, "the heron licence"),
            (3, "licensed under the gnu general public license version 3"), (4, "under the MIT license"), (5, None)]
    found = licenses.licensed(spark.createDataFrame(rows, "doc_id long, text string"),
                              notices=[("heron", "heron licence", notice)])
    assert {row.doc_id: row.labels for row in found.collect()} == {1: ["heron"], 2: [], 3: [], 4: ["mit"], 5: []}


def test_mix_meets_targets(spark, docs):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), (None, 500), ("c", 0)], "source string, size long")
    found = {row.source: row.target for row in mixing.source_targets(sizes).collect()}
    # Weights a 5, b 2, c 1, NULL 5: a stops at 200, c at 0, NULL at 1000; b takes the rest of 2400.
    assert found == pytest.approx({"a": 200, "b": 1200, "c": 0, None: 1000})
    first, again = (by_row(mixing.mix(docs)) for _ in range(2))
    assert first == again and mixing.mix(docs).columns == docs.columns
    assert mixing.mix(docs.limit(0)).count() == 0


def test_token_counts_equal_whole_texts(docs):
    sentencepiece = pytest.importorskip("sentencepiece")
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("no tokenizers here")
    path = os.path.join(folder, "piece_bpe_32k.model")
    encode = sentencepiece.SentencePieceProcessor(model_file=path).encode
    expected = [(doc_id, len(text.encode()), n := len(encode(text)), n > 4096) for doc_id, text in plain_rows(docs)]
    assert by_row(token_counts.token_counts(docs, path)) == sorted(expected, key=str)


def test_archive_round_trip(spark):
    rows = [(3, "http://a/\r\nx", "<p>é\r\n\r\nWARC/1.1</p>"), (1, None, "same"), (2, "u", "same"), (4, "u", None), (5, "u", ""),
            (6, "u", "x" * 300_000)]
    path = run_dir(spark, "warc")
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path, records_per_file=4)
    found = {int(row.response.fields["X-Page-Id"]): row for row in warc.captures(warc.read_records(spark, path)).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        response, data = found[page_id].response, (html or "").encode()
        assert response.payload_bytes == len(data)
        assert response.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        first = {2: 1, 5: 4}.get(page_id)
        assert response.refers_to == (found[first].capture_id if first else None)
        assert response.payload == (None if page_id in (2, 5) else html or "")
        assert found[page_id].request.record_id and found[page_id].metadata.record_id


def test_archived_pages_name_request_and_metadata(spark, tmp_path):
    rows = [(1, "http://a/", "same"), (2, "http://b/", "same"), (3, None, None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = queries.archived_pages(spark, str(tmp_path)).select("page_id", "requested_uri", "described_page_id")
    assert by_row(found) == [(1, "http://a/", 1), (2, "http://b/", 2), (3, None, 3)]


def test_toxicity_on_held_out_texts(spark):
    rows = [(f"{prose(40)} {'vile' if i % 5 == 0 else 'mild'}word {prose(20)}", int(i % 5 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows + [(None, None)], "text string, toxic int")
    model = toxicity.fit(table.limit(400))
    scored = table.select("toxic", toxicity.toxicity_score(model)("text").alias("score")).collect()
    assert np.mean([(row.score >= 0.3) == (row.toxic == 1) for row in scored[400:600]]) > 0.95
    assert 0 <= scored[-1].score < 0.3
    assert toxicity.fit(table.limit(0)).bias < 0


def test_rules_on_held_out_texts(spark):
    rows = [(i, prose(60) if i % 3 else " ".join(f"{w}###" for w in prose(60).split()), int(i % 3 > 0)) for i in range(400)]
    table = spark.createDataFrame(rows + [(None, None, None)], "doc_id long, text string, quality int")
    model = rule_ensemble.fit(table.where("doc_id < 300"))
    scored = (rule_ensemble.with_statistics(table).select("doc.*", model.score(F.col("stats")).alias("score")).collect())
    assert all((row.score >= 0.3) == (row.quality == 1) for row in scored if row.doc_id is not None and row.doc_id >= 300)
    assert all(0 <= row.score <= 1 for row in scored)
    assert rule_ensemble.fit(table.limit(0)).rules == []
