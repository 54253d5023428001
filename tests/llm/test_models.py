"""Tokenisers, packing, classifiers, URL trust and vectors on rows made up for the tests."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from shoal.llm.byte_bpe import SPLIT_PATTERN, decode_ids, encode_texts, read_ranks
from shoal.llm.near_vectors import near_vector_groups
from shoal.llm.packing import cut_documents, pack_pieces, plan_sequences
from shoal.llm.perplexity import quality_report
from shoal.llm.toxicity import _features, fit, toxicity_report
from shoal.llm.url_filter import Rule, judge_urls
from shoal.llm.wordhash import word_slices
from tests.llm.frames import documents, sentence

FOLDER = os.environ["TOKENIZER_DIR"]


def unpack(ids: bytes) -> list[int]:
    return np.frombuffer(ids, dtype="<u4").tolist()


def test_byte_bpe_equals_tiktoken_and_decodes_exactly(spark):
    path = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {token: rank for rank, token in enumerate(read_ranks(lines))}
    known = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in decode_ids(encode_texts(documents(spark), path), path).collect():
        assert unpack(row.token_ids) == known.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences(spark):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    known = Tokenizer.from_file(path)
    known.encode_special_tokens = True
    docs = documents(spark).where("doc_id <> 13")
    packed = pack_pieces(cut_documents(docs, path)).collect()
    ids, sequences = defaultdict(list), defaultdict(list)
    for row in sorted(packed, key=lambda row: row.piece):
        assert row.start == len(ids[row.doc_id])
        ids[row.doc_id] += unpack(row.token_ids)
        sequences[row.sequence_id].append((row.offset, row.length))
    assert ids == {row.doc_id: [*known.encode(row.text or "", add_special_tokens=False).ids, 0] for row in docs.collect()}
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048
    assert pack_pieces(cut_documents(documents(spark, empty=True), path)).count() == 0


def test_plan_uses_every_piece_and_comes_near_the_bound():
    lengths = np.clip(np.random.default_rng(1).lognormal(6, 1.2, 20_000).astype(int), 1, 2048)
    counts, used = np.bincount(lengths, minlength=2049), np.zeros(2049, dtype=int)
    plan = plan_sequences(counts)
    for pattern in plan:
        assert sum(pattern.lengths) <= 2048
        np.add.at(used, list(pattern.lengths), pattern.count)
    assert (used == counts).all()
    assert sum(pattern.count for pattern in plan) <= 1.01 * lengths.sum() / 2048 + 1


def test_group_names_do_not_carry_the_toxicity_score():
    # Made-up labels in which insults are toxic and one group is named more often in toxic texts.
    texts, toxic = [], []
    for n in range(600):
        bad, named = n % 4 == 0, n % 8 in (0, 1, 4)
        texts.append(" ".join([*sentence(n, 12), *(["moron"] if bad else []), *(["muslims"] if named else [])]))
        toxic.append(float(bad))
    features = []
    for part in word_slices(pa.array(texts)):
        values, bounds = _features(part)
        features += [values[start:stop] for start, stop in zip(bounds, bounds[1:])]
    model = fit(features, np.array(toxic))
    (part,) = word_slices(pa.array(["the muslims met today", "the moron met today", ""]))
    calm, insult, empty = model.score(part)
    assert calm < 0.3 < insult and abs(calm - empty) < 0.1


def test_toxicity_scores_every_row_without_labels(spark):
    labels = spark.createDataFrame([(1, 1, None)], "doc_id long, quality int, toxic int")
    found = toxicity_report(documents(spark), labels).collect()
    assert len(found) == documents(spark).count()
    assert all(0 <= row.score <= 1 for row in found)


def test_quality_keeps_prose_and_drops_junk(spark):
    words = sentence(0, 200)
    prose = [" ".join(np.random.default_rng(n).choice(words, 80)) for n in range(120)]
    rows = [(n, text, "en") for n, text in enumerate(prose)] + [(900, "#$%^&* QQ@@ 77!! " * 30, "en"), (901, None, "en"), (902, "", None)]
    labels = spark.createDataFrame([(n, 1, 0) for n in range(100)], "doc_id long, quality int, toxic int")
    kept = {row.doc_id for row in quality_report(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels).collect() if row.kept}
    assert not kept & {900, 901, 902}
    assert len(kept) >= 110


def test_quality_tells_known_word_order_from_shuffled_words(spark):
    words = sentence(1, 300)
    starts = [(7 * n + 60) % 200 for n in range(160)]
    prose = [words[start : start + 100] for start in starts]
    shuffled = [list(np.random.default_rng(n).permutation(text)) for n, text in enumerate(prose[:20])]
    rows = [(n, " ".join(text), "en") for n, text in enumerate([*prose, *shuffled])]
    labels = spark.createDataFrame([(n, 1, 0) for n in range(20, 160)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([*rows, (None, "a row without an id", None), (0, None, "en")], "doc_id long, text string, lang string")
    found = quality_report(docs, labels).collect()
    assert len(found) == 182
    # The 20 texts without a label have the order of the trusted ones.
    assert len({row.doc_id for row in found if row.kept and row.doc_id is not None and row.doc_id < 160}) >= 155
    assert not [row for row in found if row.kept and (row.doc_id or 0) >= 160]


def test_quality_tells_words_from_junk_in_the_same_script(spark):
    cyrillic, other_letters = str.maketrans("abcdefghij", "абвгдежабв"), str.maketrans("абвгдеж", "зийклмн")
    words = [word.translate(cyrillic) for word in sentence(1, 300)]
    prose = [" ".join(words[(7 * n + 60) % 200 :][:100]) for n in range(160)]
    rows = [(n, text, "ru") for n, text in enumerate([*prose, *(text.translate(other_letters) for text in prose[:20])])]
    labels = spark.createDataFrame([(n, 1, 0) for n in range(20, 160)], "doc_id long, quality int, toxic int")
    kept = {row.doc_id for row in quality_report(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels).collect() if row.kept}
    assert len(kept) >= 155 and max(kept) < 160


def test_rules_come_first_and_distrust_spreads_to_linked_hosts(spark):
    link = '<a href="https://{}/x">x</a>'
    pages = [
        (1, "https://Sub.Good.org/a?b", link.format("friend.net")),
        (2, "http://bad.com/de/1#x", None),
        (3, "http://friend.net/", ""),
        (4, "http://farm.net/page", link.format("bad.com") * 3),
        (5, None, None),
        (6, "no scheme", None),
    ]
    rules = [Rule.parse("allow", "org/"), Rule.parse("block", "com/de/"), Rule.parse("block", "good.org/a/b")]
    found = {row.page_id: tuple(row)[1:5] for row in judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert found == {
        1: ("sub.good.org", "/a", "org/", "allow"),
        2: ("bad.com", "/de/1", "com/de/", "block"),
        3: ("friend.net", "/", None, "allow"),
        4: ("farm.net", "/page", None, "block"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
    }


def test_distrust_reaches_the_far_end_of_a_long_chain_of_links(spark):
    hosts = ["bad.com", *(f"host{n}.net" for n in range(12))]
    pages = [(n, f"http://{host}/", f'<a href="http://{hosts[n - 1]}/">x</a>' if n else None) for n, host in enumerate(hosts)]
    found = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), [Rule.parse("block", "bad.com/")]).collect()
    assert {row.verdict for row in found} == {"block"}
    assert all(abs(row.distrust - 0.15 * 0.85**row.page_id) < 1e-9 for row in found)


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    vectors = centres[rng.integers(0, 12, 300)] + 0.1 * rng.normal(size=(300, 16))
    rows = [(n, row.tolist(), n % 2) for n, row in enumerate(vectors)]
    odd = [(300, None, 1), (301, [0.0] * 16, 1), (302, [None, *[1.0] * 15], 1), (303, [float("nan")] * 16, 1), (304, rows[0][1], 0), (305, rows[0][1], None), (306, [], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    usable = [row for row in table.collect() if row.vec_id <= 299 or row.vec_id == 304]
    units = np.array([row.embedding for row in usable], dtype=np.float64)
    units /= np.linalg.norm(units, axis=1)[:, None]
    labels = np.array([row.label for row in usable])
    near = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    want = {row.vec_id: int(count) - 1 for row, count in zip(usable, near.sum(1), strict=True)} | {n: 0 for n in (300, 301, 302, 303, 305, 306)}
    assert {row.vec_id: row.n_links for row in near_vector_groups(table).collect()} == want
    assert near_vector_groups(table.limit(0)).count() == 0
