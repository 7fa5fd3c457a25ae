"""Phrases, packing and the conversation trie against plain restatements, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelcast.llm import packing, phrases, prefix_trie

SCHEMA = "doc_id long, text string, lang string, n string, rank string"


def plain_collocations(rows, min_count, best):
    counts, words = Counter(), Counter()
    for lang, text in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", folded):
            found = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(found)
            counts.update((lang or "und", tuple(found[i : i + n])) for n in range(1, 5) for i in range(len(found) - n + 1))
    frequent = {k: a for k, a in counts.items() if a >= min_count and len(k[1]) > 1}
    around = defaultdict(int)
    for (lang, p), a in frequent.items():
        for n in range(2, len(p)):
            for i in range(len(p) - n + 1):
                around[lang, p[i : i + n]] = max(around[lang, p[i : i + n]], a)
    ranked = defaultdict(list)
    for (lang, p), a in frequent.items():
        if (lang, p) not in around or 100 * around[lang, p] < 80 * a:
            cuts = [(counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p))]
            left, right = min(cuts, key=lambda c: 2_000_000 * a // sum(c))
            ranked[lang].append((-(2_000_000 * a // (left + right)), -a, " ".join(p).encode(), left, right))
    return {
        (lang, i, p.decode(), -a, left, right, words[lang], -score)
        for lang, found in ranked.items()
        for i, (score, a, p, left, right) in enumerate(sorted(found)[:best], 1)
    }


def test_collocations_match_a_plain_count(spark):
    draw = random.Random(1)
    vocabulary = ["New", "york", "the", "Ünï", "漢字", "a b", "of", "of\tcourse", "x,", "end.", "the the"]
    texts = [" ".join(draw.choices(vocabulary, k=60)) for _ in range(60)] + ["San Francisco bay area " * 40, None, "", " \n\t", "word " * 3000]
    rows = [(i, t, ["en", "de", None][i % 3], "clash", "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = phrases.collocations(docs, min_count=5, best=25)
    assert {tuple(r) for r in got.collect()} == plain_collocations([(r[2], r[1]) for r in rows], 5, 25)
    assert phrases.collocations(docs.limit(0)).count() == 0


@pytest.mark.parametrize("capacity", [800, 50])
def test_a_full_summary_loses_no_frequent_key(capacity):
    draw = np.random.default_rng(3)
    keys = np.concatenate([np.repeat(np.arange(40), 30), draw.integers(100, 100_000, 20_000)]).astype(np.uint64)
    draw.shuffle(keys)
    summary = phrases.Summary(min_count=30, capacity=capacity)
    for part in np.array_split(keys, 100):
        summary.merge(*np.unique(part, return_counts=True))
    assert set(range(40)) <= set(summary.survivors().tolist())
    assert summary.taken < 30 and len(summary.keys) <= summary.capacity
    assert summary.capacity == capacity or capacity < len(keys) / 30


def test_every_hash_partition_has_a_task_of_its_own(spark):
    dealt = phrases.by_part(spark.range(0, 100).selectExpr("cast(id % 20 as int) as part"), 20)
    tasks = dealt.withColumn("task", F.spark_partition_id()).distinct().collect()
    assert len({r["part"] for r in tasks}) == len({r["task"] for r in tasks}) == len(tasks) == 20


@pytest.fixture(scope="module")
def settings():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def test_words_encoded_one_by_one_give_the_tokenizers_ids(settings):
    texts = ["", " \n ", "It's ONE.two, a...b ,c é. É, J̌ i̇ don'T", "a.b,c 1.5,", "…., x　y\x1fz", "漢字かな交じり文。" * 300, "Tel.: <|endoftext|>", "Á.b́,"]
    ids, ends = packing.encode([t.encode() for t in texts], settings)
    found = np.split(np.frombuffer(ids, np.uint32), ends)[:-1]
    plain = Tokenizer.from_str(settings)
    plain.encode_special_tokens = True
    assert [f.tolist() for f in found] == [plain.encode(t, add_special_tokens=False).ids + [1] for t in texts]


def test_pieces_are_whole_and_sequences_have_no_gaps(spark, settings):
    draw = random.Random(2)
    texts = [None, "", "long " * 300] + ["same words here"] * 50 + ["w " * draw.randint(0, 130) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "en", "clash", "clash") for i, t in enumerate(texts)], SCHEMA)
    rows = packing.packed_sequences(docs, settings, size=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    plain = Tokenizer.from_str(settings)
    for i, text in enumerate(texts):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        cut = [ids[at : at + 64] for at in range(0, len(ids), 64)]
        assert sorted(by_doc[i]) == [(k, 64 * k, len(c), zlib.crc32(c.tobytes())) for k, c in enumerate(cut)]
    for places in by_sequence.values():
        ends = [0, *np.cumsum([n for _, n in sorted(places)])]
        assert [at for at, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64
    assert packing.packed_sequences(docs.limit(0), settings).count() == 0


@pytest.mark.parametrize("counts", [{60: 100, 40: 100, 39: 5}, {34: 99, 33: 99, 32: 99}, {100: 7}, {51: 10, 49: 9, 1: 3}, {7: 1}, {i: 3 for i in range(1, 101)}])
def test_packings_come_close_to_the_least_number_of_sequences(counts):
    packed = packing.pack(counts, size=100)
    assert packed.numbered == counts
    least = max(-(-sum(n * c for n, c in counts.items()) // 100), sum(c for n, c in counts.items() if n > 50))
    assert packed.opened <= least + 1 + least // 50


def plain_trie(rows):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv in own:
        h, turns = zlib.crc32(str(conv).encode()) % 4, [t[2:] for t in sorted(own[conv])]
        path = tuple([t[2:] for t in sorted(own.get(conv - conv % 20, []))][:h] + turns[h:])
        ends[path].append(conv)
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
    children, leaves, saved = Counter(p[:-1] for p in members if p), Counter(), Counter()
    for path, convs in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(convs) - 1) * len(path[-1][1].split()) if path else 0
    digest = {p: hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest() for p in members}
    return {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p], digest[p]) for p, m in members.items()}


def test_the_trie_matches_a_plain_one_for_any_number_of_shards(spark, monkeypatch):
    draw, rows = random.Random(4), []  # made-up turns
    for conv in range(400):
        length = 0 if conv == 40 else draw.choice([1, 2, 3, 5, 30])
        first = "one greeting for a third of all" if conv % 3 == 0 else draw.choice("abc")
        turns = [first, *draw.choices(["yes", "no no", "", None], k=length)] if conv % 3 else [first, "and one answer"]
        rows += [(conv, t or None, draw.choice(["user", None]) if conv % 7 == 0 else "user", text, "clash") for t, text in enumerate(turns)]
    rows.append(rows[5])
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, path string")
    want = plain_trie([r[:4] for r in rows])
    for size in (50_000, 9):
        monkeypatch.setattr(prefix_trie, "SHARD_ROWS", size)
        monkeypatch.setattr(prefix_trie, "IDS", size)
        got = prefix_trie.prefix_trie(prefix_trie.branched(turns)).collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert prefix_trie.prefix_trie(prefix_trie.branched(turns.limit(0))).count() == 0
