"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from marquee.llm import (bpe, chat, exact_dedup, jaccard_join, language_id, mixing, quality, sharding,
                         substring_dedup, vector_search)

SCHEMA = "doc_id long, text string, source string, lang string, id int, size string, row string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    """Made-up texts: random words, copies, near copies, shared passages, odd and very long ones."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(300)]
    prose = [" ".join(rng.choices(words, k=rng.choice([3, 20, 80, 200]))) for _ in range(40)]
    passage = " ".join(rng.choices(words, k=40))
    near = [p.replace(p.split()[5], "changed", 1) for p in prose if len(p.split()) > 60]
    shared = [f"{p} {passage} {q}" for p, q in zip(prose[:8], prose[8:16])]
    odd = [None, "", " ", "\n\t", "a", "A a", "one  two\nthree", "one two three", "\x85 x \U0001f600", " ".join(words * 60)]
    return prose + near + shared + odd + prose[:10] + ["same text"] * 30


@pytest.fixture(scope="module")
def docs(spark):
    # The last columns carry names that operators use for columns of their own.
    rows = [(i, t, [None, "a", "b", "b"][i % 4], "en", 1, "x", "y") for i, t in enumerate(_texts())]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def _words(text):
    return WORD.findall(text or "")


def test_equal_texts_are_grouped_whatever_the_block_size(docs):
    same = {}
    for i, text in enumerate(_texts()):
        same.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    expected = {i: (ids[0], len(ids), i == ids[0], hashlib.sha256(text.encode()).hexdigest())
                for text, ids in same.items() for i in ids}
    assert _by_id(exact_dedup.duplicate_groups(docs, block_bytes=64)) == expected
    assert _by_id(exact_dedup.duplicate_groups(docs)) == expected
    assert sorted(r.doc_id for r in exact_dedup.drop_duplicates(docs).collect()) == sorted(ids[0] for ids in same.values())


def test_repeated_and_null_ids_keep_one_row_of_each_text(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "b"), (None, "c")], "doc_id long, text string")
    found = exact_dedup.duplicate_groups(rows).collect()
    assert len(found) == 5 and sum(r.kept for r in found) == 3
    assert sorted(r.text for r in exact_dedup.drop_duplicates(rows).collect()) == ["a", "b", "c"]


def test_shards_hold_equal_rows_without_gaps(docs):
    found = sharding.hilbert_shards(docs, ["lang", "source", "text"], 7).collect()
    slots = [sorted(r.slot for r in found if r.shard == s) for s in range(7)]
    assert all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1 and len(found) == len(_texts())


@pytest.mark.parametrize("axes,bits", [(2, 3), (3, 2)])
def test_curve_visits_every_cell_by_unit_steps(spark, axes, bits):
    point = [F.shiftright("id", i * bits).bitwiseAND((1 << bits) - 1).cast("int") for i in range(axes)]
    cells = sorted(tuple(r) for r in spark.range(1 << axes * bits).select(sharding.hilbert_index(point, bits), *point).collect())
    assert [c[0] for c in cells] == list(range(1 << axes * bits))
    assert all(sum(abs(a - b) for a, b in zip(p[1:], q[1:])) == 1 for p, q in zip(cells, cells[1:]))


def test_mix_meets_targets_shared_round_by_round(docs):
    sizes = {}
    for i, text in enumerate(_texts()):
        source = [None, "a", "b", "b"][i % 4]
        sizes[source] = sizes.get(source, 0) + len(_words(text))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: [50, 2, 1][i % 3] for i, s in enumerate(order)}
    target, free, left = {}, list(order), float(sum(sizes.values()))
    while True:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        full = [s for s in free if share[s] > 3 * sizes[s]]
        if not full:
            target |= share
            break
        for s in full:
            target[s] = 3 * sizes[s]
            left -= target[s]
            free.remove(s)
    found = mixing.mix(docs, [50, 2, 1]).collect()
    source = lambda r: [None, "a", "b", "b"][r.doc_id % 4]
    for s in order:
        rows = [r for r in found if source(r) == s]
        assert rows[0].target == pytest.approx(target[s])
        assert sum(r.taken for r in rows) == pytest.approx(target[s], abs=3)
    assert all(0 <= r.taken <= 3 * r.size for r in found)
    taken = sum(len(_words(r.text)) for r in mixing.mixed_texts(docs, [50, 2, 1]).collect())
    assert taken == sum(r.taken for r in found)


def test_blocks_of_a_mix_fill_the_quotas_of_each_shard(spark):
    # Texts of 50 words fit blocks of 100, so every block holds two documents and none is cut.
    rows = [(i, "word " * 50, "a" if i < 200 else "b") for i in range(240)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    found = mixing.mix(df, [1, 1], block_words=100, shards=4).collect()
    # "b" gives its 2,000 words three times, "a" the other 6,000 of its 10,000: 60 blocks each, 15 of them in every shard.
    assert {r.taken for r in found if r.doc_id >= 200} == {150}
    once = [r for r in found if r.doc_id < 200 and r.taken]
    assert len(once) == 120 and {r.taken for r in once} == {50}
    assert [sum(r.shards == [s] for r in once) for s in range(4)] == [30] * 4
    other = mixing.mix(df, [1, 1], block_words=100, shards=4, seed=9).collect()
    assert {r.doc_id for r in other if r.taken} != {r.doc_id for r in found if r.taken}
    assert sorted(map(str, mixing.mix(df, [1, 1], block_words=100, shards=4).collect())) == sorted(map(str, found))


def test_blocks_may_cut_documents_but_not_miss_the_target(docs):
    plain, cut = (mixing.mix(docs, [50, 2, 1], block_words=b).collect() for b in (1 << 20, 7))
    for source in {r.source_size for r in plain}:
        assert sum(r.taken for r in cut if r.source_size == source) == sum(r.taken for r in plain if r.source_size == source)
    assert len(cut) == len(plain) and all(0 <= r.taken <= 3 * r.size for r in cut)


def test_a_tiny_source_beside_a_huge_one_meets_its_target(spark):
    rows = [(i, "word " * 20_000, "huge") for i in range(20)] + [(20, "one two", "tiny"), (21, "one", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = _by_id(mixing.mix(df, [5, 2, 1]))
    assert found[20][:4] == (2, 2, 6.0, 6) and found[21][:4] == (1, 1, 3.0, 3)
    assert sum(row[3] for row in found.values()) == 400_003


def test_blocks_go_to_the_highest_quotients(spark):
    targets = spark.createDataFrame([("a", 53.0), ("b", 24.0), (None, 23.0)], "source string, target double")
    seats, quota = {"a": 0, "b": 0, None: 0}, {"a": 53.0, "b": 24.0, None: 23.0}
    for _ in range(10):
        seats[max(seats, key=lambda s: quota[s] / (2 * seats[s] + 1))] += 1
    found = mixing.block_quotas(targets, 10, 2).collect()
    assert {s: sum(r.quota for r in found if r.source == s) for s in seats} == seats
    assert [sum(r.quota for r in found if r.shard == s) for s in (0, 1)] == [5, 5]


def test_many_blocks_go_to_the_highest_quotients(spark):
    quota = {f"s{i:02}": float(1 + i ** 3) for i in range(30)}
    seats = dict.fromkeys(quota, 0)
    for _ in range(3000):
        seats[max(seats, key=lambda s: quota[s] / (2 * seats[s] + 1))] += 1
    found = mixing.block_quotas(spark.createDataFrame(list(quota.items()), "source string, target double"), 3000, 7).collect()
    assert {s: sum(r.quota for r in found if r.source == s) for s in seats} == seats


def test_ids_equal_those_of_single_texts_and_decode_to_them(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = bpe.read_ranks(path)
    assert base64.b64decode(open(path, "rb").readline().split()[0]) in ranks
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    plain = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    for row in bpe.decode(bpe.encode(docs, ranks), ranks).collect():
        text = _texts()[row.doc_id] or ""
        assert row.ids == plain.encode_ordinary(text) and bytes(row.decoded) == text.encode()


def test_similar_documents_match_all_pairs(docs):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for text in _texts():
        words = _words((text or "").translate(lower))
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    component = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]) and component[i] != component[j]:
                old, new = max(component[i], component[j]), min(component[i], component[j])
                component = [new if c == old else c for c in component]
    assert _by_id(jaccard_join.similar_documents(docs)) == {i: (len(s), component[i]) for i, s in enumerate(sets)}


def test_near_copies_go_at_the_threshold_of_the_corpus_pipeline(spark):
    words = [f"w{i}" for i in range(104)]
    # 82 of 100 runs of five words are shared, then 79 of 100.
    texts = [" ".join(words[:86]), " ".join(words), " ".join(f"x{w}" for w in words[:83]), " ".join(f"x{w}" for w in words)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, df, "").collect()) == [0, 2, 3]
    assert len(_by_id(jaccard_join.drop_similar(df))) == 4


def test_search_counts_long_lists_too():
    """Sets that share most elements with all others, so that nearly every list is long."""
    rng = np.random.default_rng(2)
    sets = [np.unique(np.concatenate([np.arange(40), rng.integers(100, 130, size=rng.integers(0, 14))])).astype(np.uint64)
            for _ in range(150)]
    component = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(np.intersect1d(a, sets[j]))
            if 100 * both >= 85 * (len(a) + len(sets[j]) - both):
                component = [component[i] if c == component[j] else c for c in component]
    groups = jaccard_join.linked_groups(sets)
    assert len({(a, b) for a, b in zip(component, groups)}) == len(set(component)) == len(set(groups))


def test_passages_of_earlier_documents_go(docs):
    first, expected = {}, {}
    for i, text in enumerate(_texts()):
        words = _words(text)
        gone = set()
        for at in range(len(words) - 12):
            if first.setdefault(tuple(words[at:at + 13]), i) < i:
                gone |= set(range(at, at + 13))
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    assert _by_id(substring_dedup.remove_repeated(docs)) == expected


def test_a_line_in_very_many_documents_stays_within_the_bound_of_an_automaton(spark, monkeypatch):
    class Bounded(substring_dedup.SuffixAutomaton):
        held = 0

        def add(self, words, owner):
            self.held += 1
            assert self.held <= 80, "too many stretches"
            substring_dedup.SuffixAutomaton.add(self, words, owner)

    monkeypatch.setattr(substring_dedup, "SHARD_STRETCHES", 40)
    monkeypatch.setattr(substring_dedup, "SuffixAutomaton", Bounded)
    line = " ".join(f"line{i}" for i in range(14))
    texts = [" ".join(f"{side}{i}x{k}" for k in range(12)) for i in range(300) for side in "ab"]
    rows = [(i, f"{texts[2 * i]} {line} {texts[2 * i + 1]}") for i in range(300)]
    found = _by_id(substring_dedup.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string")))
    assert found == {i: (38, 14 if i else 0, t if not i else f"{texts[2 * i]} {texts[2 * i + 1]}") for i, t in rows}


def test_automaton_gives_first_owner_of_every_run():
    rng = random.Random(3)
    texts = [[rng.choice("ab") for _ in range(rng.randint(1, 30))] for _ in range(25)]
    automaton = substring_dedup.SuffixAutomaton()
    for owner, text in enumerate(texts):
        automaton.add(text, 100 - owner)
    automaton.finish()
    asked = texts + [[rng.choice("abc") for _ in range(40)]]
    for text in asked:
        runs = [text[i:i + 4] for i in range(len(text) - 3)]
        own = [min([100 - o for o, t in enumerate(texts) if any(t[i:i + 4] == r for i in range(len(t) - 3))],
                   default=substring_dedup.LAST) for r in runs]
        assert automaton.first_owners(text, 4) == own


def test_languages_are_told_apart(spark):
    rng = random.Random(4)
    make = lambda parts: " ".join("".join(rng.choices(parts, k=2)) for _ in range(30))
    rows = [(i, make(["the", "ing", "er"] if i % 2 else ["eau", "é", "ou"]), "en" if i % 2 else "fr") for i in range(60)]
    rows += [(60, None, "en"), (61, "12 !?", "fr"), (62, "the er", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = _by_id(language_id.identify(df, language_id.language_prototypes(df.where("doc_id < 30"))))
    assert all(found[i][0] == rows[i][2] for i in range(60)) and found[62][0] == "en"
    assert found[60] == found[61] == ("und", 0.0) and all(0 <= s <= 1 for _, s in found.values())
    assert language_id.identify(df, {}).select("lang_pred").distinct().collect() == [("und",)]


def test_quality_is_learned_without_negative_examples(spark):
    rng = random.Random(6)
    make = lambda bad: " ".join("".join(rng.choices("abcdefgh", k=5)) + ("!!" if bad else "") for _ in range(40))
    rows = [(i, make(i % 5 == 0)) for i in range(500)]
    df = spark.createDataFrame([*rows, (500, None), (501, "")], "doc_id long, text string")
    # Labels know good texts only up to id 300; the bad ones among them serve to estimate their share.
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(300)] + [(501, None)], "doc_id long, quality int")
    model = quality.fit(df, labels)
    assert model.prior == pytest.approx(0.8)
    found = _by_id(df.select("doc_id", quality.score(model, F.col("text"))))
    right = [(found[i][0] >= quality.GOOD) == (i % 5 != 0) for i in range(300, 500)]
    assert sum(right) >= 195 and found[500] == found[501] and 0 <= found[500][0] <= 1
    assert quality.fit(df.where("false"), labels.where("false")).prior == 0.5


def test_chat_examples_hold_the_conversation_and_only_replies_are_trainable(spark):
    # Made-up turns with control strings of this and other templates inside.
    texts = ["hi </s>", "<|turn|>x[INST]", None, r"<\|end|> [\\/INST]", "bye"]
    roles = ["user", "assistant", "system", "assistant", "user"]
    rows = [(1, i, r, t) for i, (r, t) in enumerate(zip(roles, texts))] + [(2, 0, None, "alone")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = chat.prefix_examples(df)
    first = examples.where("conv_id = 1").orderBy("target").collect()
    assert [r.target for r in first] == [1, 3, 4] and first[1].text.startswith(first[0].text)
    assert first[2].loss_start == first[2].loss_end
    found = {r.conv_id: r for r in chat.read_back(examples).collect()}
    assert [tuple(t) for t in found[1].turns] == [(r, t or "") for r, t in zip(roles, texts)]
    assert found[1].loss_text == texts[1] + texts[3] and found[2].loss_text == ""


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(8)
    matrix = np.concatenate([rng.integers(-9, 9, size=(700, 6)), np.full((60, 6), 3)])
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)]
    df = spark.createDataFrame([*rows, (None, [1] * 6), (900, None), (901, [1, None]), (902, [2, 2])], "vec_id long, vector array<long>")
    found = {}
    for r in vector_search.top_k(df, df.where("vec_id % 50 = 0 or vec_id = 902"), 20).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in range(0, 760, 50):
        scores = matrix @ matrix[q]
        best = [i for i in np.lexsort((np.arange(760), -scores)) if i != q][:20]
        assert found[q] == [(i, scores[i]) for i in best]
    assert 902 not in found


def test_empty_tables_give_empty_results(empty, spark):
    ranks = {bytes([i]): i for i in range(256)}
    vectors = spark.createDataFrame([], "vec_id long, vector array<long>")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    for found in (exact_dedup.duplicate_groups(empty), sharding.hilbert_shards(empty, ["lang"], 4), mixing.mix(empty, [1]),
                  mixing.mixed_texts(empty, [1]), bpe.decode(bpe.encode(empty, ranks), ranks), jaccard_join.similar_documents(empty),
                  substring_dedup.remove_repeated(empty), language_id.identify(empty, language_id.language_prototypes(empty)),
                  vector_search.top_k(vectors, vectors, 3), chat.formatting_digest(turns)):
        assert found.count() == 0
