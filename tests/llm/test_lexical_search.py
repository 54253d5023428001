"""Search results for queries made up for the tests, against scoring every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from shoal.llm import lexical_search
from shoal.llm.lexical_search import search_documents, stored_index
from shoal.llm.staging import Staging
from tests.llm.frames import documents, sentence

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {letter: letter + 32 for letter in range(65, 91)}


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def every_score(docs: list, queries: dict[int, str], k: int) -> list[tuple[int, int, int, int]]:
    """All documents scored for all queries, one term at a time."""
    held = [(row.doc_id, Counter(terms(row.text))) for row in docs if row.doc_id is not None and terms(row.text)]
    words = sum(sum(counts.values()) for _, counts in held)
    holders = Counter(term for _, counts in held for term in counts)
    out = []
    for item_id, text in queries.items():
        scored = []
        for doc_id, counts in held:
            length = 50 + 50 * sum(counts.values()) * len(held) // words
            score = sum(
                math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holders[term] + 1)))
                * (10**9 * counts[term] // (1000 * counts[term] + 20 * length))
                for term in set(terms(text)) & counts.keys()
            )
            if score > 0:
                scored.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return out


@pytest.fixture(scope="module")
def docs(spark):
    """Many documents over few words, so that scores tie and posting lists are long, and a large group of copies."""
    vocabulary = sentence(50, 60)
    rows = [(100 + n, " ".join(vocabulary[(n * n + 7 * k) % (5 + n % 56)] for k in range(1 + n % 37))) for n in range(700)]
    rows += [(2000 - n, "Same words, again: " + " ".join(vocabulary[:9])) for n in range(250)]
    return documents(spark).select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string")).repartition(3)


def ask(spark, texts: dict):
    return spark.createDataFrame([(item_id, text, "clash") for item_id, text in texts.items()], "item_id long, text string, score string")


def queries() -> dict[int, str]:
    words = sentence(50, 60)
    return {
        1: " ".join(words[:9]) + " SAME again",
        2: " ".join(words[20:50]),
        3: words[3],
        4: "é😀 12 word",
        5: " ".join(sentence(1, 120)),
        6: "nothing-of-this occurs",
        7: "",
        8: " ".join(words * 2),
    }


@pytest.mark.parametrize("k", [1, 5, 40, 5000])
def test_results_equal_scoring_every_document(spark, docs, k):
    found = search_documents(docs, ask(spark, queries()), k).collect()
    assert sorted(map(tuple, found)) == every_score(docs.collect(), queries(), k)


def test_blocks_and_passes_do_not_change_results(spark, docs, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", 40)
    monkeypatch.setattr(lexical_search, "PASS_TERMS", 50)
    found = search_documents(docs, ask(spark, queries()), 20).collect()
    assert sorted(map(tuple, found)) == every_score(docs.collect(), queries(), 20)


def test_odd_queries_and_empty_tables(spark, docs):
    columns = ["item_id", "rank", "doc_id", "score"]
    odd = spark.createDataFrame([(None, "word"), (1, None), (2, "wo"), (2, "word")], "item_id long, text string")
    assert {row.item_id for row in search_documents(docs, odd, 3).collect()} == {2}
    for result in (
        search_documents(documents(spark, empty=True), odd, 3),
        search_documents(docs, odd.where("item_id > 9"), 3),
    ):
        assert result.columns == columns
        assert result.count() == 0


def test_stored_blocks_are_read_one_at_a_time(spark, docs, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", 40)
    files = [pq.ParquetFile(file.removeprefix("file://")).metadata for file in stored_index(docs, Staging(spark, "blocks")).inputFiles()]
    assert max(file.num_rows for file in files) > 1
    assert all(file.num_row_groups == file.num_rows for file in files)
