"""Exact and near duplicates, passages and lines, against plain-Python readings."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from difflib import SequenceMatcher

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoal.llm import fuzzy_lines, near_documents
from shoal.llm.components import connected_components
from shoal.llm.exact_documents import exact_duplicate_groups, without_exact_duplicates
from shoal.llm.fuzzy_lines import edit_similarity, line_groups
from shoal.llm.near_documents import near_duplicate_groups, without_near_duplicates
from shoal.llm.passages import common_spans, compact_windows, repeated_passages, window_table, without_repeated_passages
from shoal.llm.staging import Staging
from shoal.llm.wordhash import mix
from tests.llm.frames import documents, edited, sentence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER))


def test_exact_duplicates_match_plain_grouping(spark):
    docs = documents(spark)
    groups = defaultdict(list)
    for row in docs.collect():
        groups[(row.text or "").translate(LOWER)].append(row.doc_id)
    want = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        want.update((i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids)
    assert Counter(tuple(row) for row in exact_duplicate_groups(docs).collect()) == want
    kept = without_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == {keep for _, keep, _, _, _ in want}


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_brute_force(spark, size):
    docs = documents(spark)
    rows = docs.collect()
    sets = []
    for row in rows:
        words = words_of(row.text)
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(rows)))
    for a, left in enumerate(sets):
        for b, right in enumerate(sets[:a]):
            if left and right and 100 * len(left & right) >= 80 * len(left | right):
                group = [group[b] if g == group[a] else g for g in group]
    lowest = {}
    for row, g in zip(rows, group, strict=True):
        if row.doc_id is not None:
            lowest[g] = min(lowest.get(g, row.doc_id), row.doc_id)
    want = Counter((row.doc_id, len(own), lowest.get(g)) for row, own, g in zip(rows, sets, group, strict=True))
    found = near_duplicate_groups(docs, words=size)
    assert Counter((row.doc_id, row.n_shingles, row.component_id) for row in found.collect()) == want


def test_copies_of_a_text_are_compared_once(spark, monkeypatch):
    base = sentence(40, 120)
    texts = [" ".join(base)] * 30 + [" ".join(edited(base, 60))] * 20
    rows = [(n, text) for n, text in enumerate(texts)] + [(0, texts[0]), (None, texts[0]), (None, texts[-1].upper())]
    confirm, seen = near_documents.confirm, []

    def watched(pairs, texts, *rest):
        seen.extend(row.set_key for row in texts.collect())
        return confirm(pairs, texts, *rest)

    monkeypatch.setattr(near_documents, "confirm", watched)
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(seen) == len(set(seen)) == 2
    assert len(found) == len(rows) and {row.component_id for row in found} == {0}


def test_compact_windows_are_the_minima_of_all_passages():
    values = np.random.default_rng(3).integers(1, 50, 400).astype(np.uint64)
    values[[100, 230]] = 0
    want = {i + int(values[i : i + 10].argmin()) for i in range(391) if values[i : i + 10].all()}
    assert set(compact_windows(values, 10)[0].tolist()) == want


def test_repeated_passage_is_found_and_cut_from_the_later_document(spark):
    docs = documents(spark).where("doc_id IN (5, 6, 7, 15)")
    (span,) = repeated_passages(docs).collect()
    assert (span.doc_id, span.source_id, span.first_word, span.n_words) == (7, 6, 35, 60)
    before, after = ({row.doc_id: row.text for row in table.collect()} for table in (docs, without_repeated_passages(docs)))
    assert {i for i in before if before[i] != after[i]} == {7}
    assert words_of(after[7]) == words_of(before[7])[:35] + words_of(before[7])[95:]


def test_passage_is_found_although_an_earlier_text_has_its_phrases_elsewhere(spark):
    schema, shared = "doc_id long, text string", sentence(20, 60)
    texts = {2: [*sentence(21, 40), *shared, *sentence(22, 40)], 3: [*sentence(23, 30), *shared, *sentence(24, 50)]}
    windows = window_table(spark.createDataFrame([(n, " ".join(words)) for n, words in texts.items()], schema), 50).collect()
    common = {row.value for row in windows if row.doc_id == 2} & {row.value for row in windows if row.doc_id == 3}
    places = sorted({row.word for row in windows if row.doc_id == 3 and row.value in common})
    # Each phrase stands between many different words, so that it is a window's smallest there too.
    texts[1] = [word for n in range(20) for at in places for word in [*sentence(1000 + 100 * n + at, 45), *texts[3][at : at + 5]]]
    docs = spark.createDataFrame([(n, " ".join(words)) for n, words in texts.items()], schema)
    assert {(row.doc_id, row.source_id, row.first_word, row.n_words) for row in repeated_passages(docs).collect()} == {(3, 2, 30, 60)}


def test_passages_of_two_sources_that_meet_are_both_found(spark):
    left, right = sentence(30, 70), sentence(31, 55)
    texts = [[*left, *sentence(32, 60)], [*sentence(33, 60), *right], [*left, *right]]
    docs = spark.createDataFrame([(n, " ".join(words)) for n, words in enumerate(texts, 1)], "doc_id long, text string")
    assert {(row.doc_id, row.source_id, row.first_word, row.n_words) for row in repeated_passages(docs).collect()} == {(3, 1, 0, 70), (3, 2, 70, 55)}


def in_order(left: list[str], right: list[str]) -> float:
    """How alike a passage is to its source, if the source had as many five-word shingles: those matched in order count as equal."""
    a, b = ([tuple(words[n : n + 5]) for n in range(len(words) - 4)] for words in (left, right))
    same = sum(block.size for block in SequenceMatcher(None, a, b, autojunk=False).get_matching_blocks())
    return same / (2 * len(a) - same)


def test_passages_hold_the_words_of_the_source_in_its_order():
    """Edited copies inside other text are found whole; pieces in another order are not."""
    number = {}

    def hashed(words: list[str]) -> np.ndarray:
        return np.array([number.setdefault(tuple(words[n : n + 5]), mix(np.array([len(number) + 1], np.uint64))[0]) for n in range(len(words) - 4)])

    rng, found, wanted = random.Random(4), 0, 0
    for seed in range(300):
        passage = sentence(5000 + seed, rng.randint(50, 300))
        copy = passage[:]
        for _ in range(rng.randint(0, max(1, len(passage) // 60))):
            at = rng.randrange(len(copy))
            copy[at : at + rng.randint(0, 2)] = sentence(rng.randrange(10**6), rng.randint(0, 2))
        before, after = sentence(6000 + seed, 40), sentence(7000 + seed, 40)
        source = [*sentence(8000 + seed, rng.randint(0, 90)), *passage, *sentence(9000 + seed, 20), *passage[: rng.randint(0, 40)]]
        spans = common_spans(hashed([*before, *copy, *after]), hashed(source), 46)
        assert all(start >= 36 and stop <= 40 + len(copy) + 4 for start, stop in spans)
        if len(copy) >= 50 and in_order(copy, passage) >= 0.8 and copy[:5] == passage[:5] and copy[-5:] == passage[-5:]:
            wanted += 1
            found += spans == [(40, 40 + len(copy) - 4)]
        backwards = [passage[n : n + 30] for n in range(0, len(passage) - 29, 4)][::-1]
        shuffled = [passage[n : n + 12] for n in range(0, len(passage) - 11, 4)]
        rng.shuffle(shuffled)
        for pieces in (backwards, shuffled):
            assert common_spans(hashed(passage), hashed([word for piece in pieces for word in piece]), 46) == []
    assert wanted > 150 and found == wanted


def test_edited_and_repeated_lines_form_groups(spark):
    line = "every member of the club may bring one guest to the summer fair on the old green by the river this year"
    text = {1: f"{line}\nshort", 2: f"something else entirely stands in this line\n{line.upper()}!", 3: f"short\n{line}, too", 4: None, 5: ""}
    found = line_groups(spark.createDataFrame(list(text.items()), "doc_id long, text string")).collect()
    groups = {(row.doc_id, row.line_no): (row.group_id, row.kept) for row in found}
    assert len(groups) == 6
    assert groups[1, 0] == (groups[2, 1][0], True) and not groups[2, 1][1]
    assert groups[1, 1] == (groups[3, 0][0], True) and not groups[3, 0][1]
    assert groups[2, 0][1]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_line_groups_match_brute_force(spark):
    rng = random.Random(3)
    lines = []
    for n in (2, 3, 4, 6, 7, 8, 9, 12, 17, 30):
        words = sentence(n, n)
        lines.append(words)
        for place in rng.sample(range(n), min(n, 3)):
            lines += [words[:place] + ["new"] + words[place + 1 :], words[:place] + words[place + 1 :], words[:place] + ["a"] + words[place:]]
    texts = [" ".join(words) for words in lines]
    root = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j, b in enumerate(texts[:i]):
            if " " in a and " " in b and 1 - edit_distance(a, b) / max(len(a), len(b)) >= 0.8 or a == b:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    found = line_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    groups = defaultdict(set)
    for row in found:
        groups[row.group_id].add(row.doc_id)
    want = {frozenset(i for i, r in enumerate(root) if r == top) for top in set(root)}
    assert {frozenset(group) for group in groups.values()} == want
    assert {row.doc_id for row in found if row.kept} == set(root)


def test_a_crowded_family_of_lines_is_one_group(spark, monkeypatch):
    monkeypatch.setattr(fuzzy_lines, "CROWD", 50)
    words = sentence(1, 20)
    texts = [" ".join(words[: n % 20] + [f"w{chr(97 + n // 20)}{chr(97 + n % 20)}"] + words[n % 20 + 1 :]) for n in range(400)]
    found = line_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {row.group_size for row in found} == {400} and sum(row.kept for row in found) == 1


def test_pairs_among_many_unlike_lines_of_one_block_are_found(spark, monkeypatch):
    monkeypatch.setattr(fuzzy_lines, "CROWD", 20)
    rng = random.Random(5)
    endings = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(40)]
    texts = [f"wonderful {ending}{more}" for ending in endings for more in ("", "xy")]
    found = line_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    groups = defaultdict(set)
    for row in found:
        groups[row.group_id].add(row.doc_id)
    assert sorted(map(sorted, groups.values())) == [[n, n + 1] for n in range(0, 80, 2)]


def test_a_repeated_row_adds_no_lines(spark):
    rows = [(1, "one two three"), (1, "one two three"), (2, "one two three")]
    found = line_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(row.doc_id, row.kept, row.group_size) for row in found} == {(1, True, 2), (2, False, 2)} and len(found) == 2


def test_a_phrase_inserted_into_a_long_line_changes_only_itself(spark):
    line = " ".join(sentence(50, 330))
    rows = [(line, f"{line[:20]}{'x' * 30}{line[20:]}"), (line, " ".join(sentence(51, 330)))]
    near, far = (row[0] for row in spark.createDataFrame(rows, "a string, b string").select(edit_similarity(F.col("a"), F.col("b"))).collect())
    assert near == pytest.approx(1 - 30 / (len(line) + 30)) and far == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 160)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), Staging(spark, "test"), "chain")
    assert {row.node: row.root for row in found.collect()} == {n: 0 for n in range(41)} | {n: 100 for n in range(100, 160)}


def test_empty_tables_stay_empty(spark):
    empty = documents(spark, empty=True)
    for job in (exact_duplicate_groups, near_duplicate_groups, without_near_duplicates, repeated_passages, without_repeated_passages, line_groups):
        assert job(empty).count() == 0, job.__name__


def test_every_operator_takes_odd_rows(spark):
    docs = documents(spark)
    assert without_near_duplicates(docs).columns == docs.columns
    assert without_repeated_passages(docs).count() == docs.count()
    assert line_groups(docs).count() > 0
