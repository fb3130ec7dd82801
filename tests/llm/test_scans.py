"""Scans of whole tables against plain Python versions."""

import hashlib
import os
import re

import pytest

from trendlake.llm import queries

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
KINDS = {"assign": (re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 8),
         "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16), "hex": (re.compile("[0-9a-f]+"), 0, 32)}
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {row.doc_id: row.text or "" for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_secrets_of_all_documents(spark, folder, texts):
    seen = 0
    for row in queries.document_secrets(spark, folder).collect():
        spans = sorted((match.start(), rank, kind, match.end()) for rank, (kind, (pattern, group, least)) in enumerate(KINDS.items())
                       for match in pattern.finditer(texts[row.doc_id]) if len(match[group]) >= least)
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(span[2] == kind for span in spans) for kind in KINDS]
        assert set(listed.split(",")) <= set(row.spans.split(","))
        seen += len(spans)
    assert seen > 10


def test_licence_phrases_of_all_documents(spark, folder, texts):
    seen = 0
    for row in queries.document_licenses(spark, folder).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[row.doc_id].translate(LOWER))
        places = [(at, label) for phrase, label in PHRASES.items() for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert {label for _, label in places} <= set(row.labels.split(","))
        seen += len(places)
    assert seen > 5
