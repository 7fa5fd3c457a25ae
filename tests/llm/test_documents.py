"""The text operators against plain restatements, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

import corpus_pipeline
from panelcast.llm import byte_bpe, jobs, mixing, neighbour_votes, pii, quality_rules, simhash, unigram_counts

WORD = r"[^\x20\x09-\x0D]+"
ODD = [None, "", " \n ", "one", "Ünï çødé 漢字 🙂\n\n", "a b c d e f g h i " * 3, "x\ny\nx\n\n \nx", "9" * 5000, "ab " * 5000]


def documents(spark, texts):
    rows = [(i, t, "en", "s" if i % 3 else None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, counts string")


def phrases(seed, n, words=40):
    draw = random.Random(seed)
    return [" ".join(draw.choice("the of and river stone cloud green seven lamp door".split()) + str(draw.randint(0, 99)) for _ in range(words)) for _ in range(n)]


def repeated(words):
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    return len({i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)})


def test_quality_counts_match_their_definitions():
    for text in ODD + phrases(1, 5):
        words, lines = re.findall(WORD, text or ""), [x for x in (text or "").split("\n") if re.search(WORD, x)]
        got = quality_rules.count_text(text and text.encode())
        assert got[:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeated(words))


def test_rules_learn_to_reject_symbols_and_keep_clean_texts(spark):
    clean, junk = phrases(2, 60), [t.replace(" ", "$$ ") for t in phrases(3, 60)]
    docs = documents(spark, clean + junk)
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)] + [(1, None)], "doc_id long, quality int")
    kept = quality_rules.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(range(60))
    assert quality_rules.document_quality(docs.limit(0), labels).count() == 0


def fingerprint(text):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    base = phrases(4, 12, 300)
    texts = ODD + base + [t.replace("river", "RIVER") for t in base[:6]] + [t + " end" for t in base] + [base[0]] * 5
    got = {r["doc_id"]: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = [fingerprint(t) for t in texts]
    assert [int(got[i]["fingerprint"], 16) for i in range(len(texts))] == prints
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    assert [got[i]["component_id"] for i in range(len(texts))] == group
    kept = simhash.keep_one_per_group(documents(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group))


def test_trie_walk_finds_the_same_components_within_and_between_parts():
    draw = np.random.default_rng(5)
    for _ in range(20):
        centres = draw.integers(0, 2**63, 4, dtype=np.uint64)
        flips = [sum(1 << int(b) for b in set(draw.integers(0, 64, draw.integers(0, 8)))) for _ in range(120)]
        values = np.unique(np.array([int(centres[i % 4]) ^ f for i, f in enumerate(flips)], np.uint64))
        near = np.nonzero(np.bitwise_count(values[:, None] ^ values) <= 3)
        want = simhash._tie(np.arange(len(values)), *near)
        part = draw.random(len(values)) < 0.5
        links = [simhash.trie_links(values[part], None, 3), simhash.trie_links(values[~part], None, 3), simhash.trie_links(values[part], values[~part], 3)]
        ends = [np.searchsorted(values, np.concatenate([link[side] for link in links])) for side in (0, 1)]
        assert np.array_equal(simhash._tie(np.arange(len(values)), *ends), want)


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, value):
    digits = re.sub("[^0-9]", "", value)
    luhn = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    return {"email": True, "ip": kind != "ip" or max(map(int, value.split("."))) < 256, "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]


@pytest.mark.parametrize("segment_chars", [pii.SEGMENT_CHARS, 5])
def test_confirmed_spans_match_the_plain_patterns(spark, monkeypatch, segment_chars):
    monkeypatch.setattr(pii, "SEGMENT_CHARS", segment_chars)
    draw = random.Random(6)  # the numbers and addresses are made up
    bits = ["1", "25", "4111111111111111", ".", "@", "a", "b.c", " ", "-", "+", "(", ")", "é", "\n"]
    bits += [",", "é x", "ab cd"]
    texts = ODD + ["".join(draw.choices(bits, k=draw.randint(1, 40))) for _ in range(400)] + ["a@b.c_d@e.f x@y@z.com", "300.1.1.1 01.2.3.4.5", "+1 (013) 555-9871."]
    texts.append("\n".join(f"é {i}: {draw.randint(10**8, 10**16)} m{i}@x.org 10.0.{i % 300}.1" for i in range(3000)))
    got = {r["doc_id"]: r for r in pii.find_personal_data(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        spans = [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if passes(k, m[0])]
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert (got[i]["spans"], got[i]["base_sha256"]) == (listed, hashlib.sha256(listed.encode()).hexdigest())


def test_no_text_is_lost_where_ids_repeat(spark):
    first, second = phrases(31, 2)
    rows = [(3, first), (5, first), (5, second), (5, second), (None, first)]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == sorted([(0, first), (3, first), (5, second)])


def test_masking_replaces_spans_and_learned_trees_add_hidden_cards(spark):
    draw = random.Random(7)  # made-up card numbers that pass the checksum
    card = lambda: next(c for c in iter(lambda: "4" + "".join(draw.choices("0123456789", k=15)), "") if passes("card", c))
    texts = [f"paid with {card()} on day {draw.randint(100000000, 999999999)} ok" for _ in range(300)] + [f"paid with {card()} {card()[:15]}9 ok" for _ in range(20)]
    docs = documents(spark, texts + ["mail me: jo@example.org!", None])
    trees = pii.learn_trees(docs)
    masked = [r["text"] for r in pii.mask_personal_data(docs, trees).orderBy("doc_id").collect()]
    assert masked[-2:] == ["mail me: [EMAIL]!", None]
    assert all(m.startswith("paid with [CARD] on day") for m in masked[:300])
    assert sum("[CARD]" in m for m in masked[300:320]) >= 15


def made_up_numbers(seed):
    """Functions that draw card numbers that pass the checksum, the same in groups of four, and phone numbers."""
    draw = random.Random(seed)  # all made up for the tests
    card = lambda: next(c for c in iter(lambda: "4" + "".join(draw.choices("0123456789", k=15)), "") if passes("card", c))
    return card, lambda: " ".join(re.findall("....", card())), lambda: f"+1 ({draw.randint(200, 999)}) 555-{draw.randint(1000, 9999)}"


@pytest.fixture(scope="module")
def number_texts():
    card, grouped, phone = made_up_numbers(12)
    return [f"river {make()} stone {i * 7919 % 10**6 + 10**9} lamp" for i in range(100) for make in (card, grouped, phone)]


def test_numbers_side_by_side_are_all_found(spark, number_texts):
    card, grouped, phone = made_up_numbers(13)
    rows = [[phone(), "190.137.223.204"], [card(), card(), card()], [grouped(), grouped()], [phone(), card()], [card() for _ in range(300)]]
    texts = ["lamp " + " ".join(row) + " door" for row in rows]
    found = pii.find_personal_data(documents(spark, texts), pii.learn_trees(documents(spark, number_texts)))
    for r in found.collect():
        spans = {tuple(map(int, s.split(":")[1:])) for s in r["spans"].split(",") if s}
        text = texts[r["doc_id"]]
        assert {(text.index(n), text.index(n) + len(n)) for n in rows[r["doc_id"]]} <= spans


def test_words_before_a_number_count_across_a_cut(spark):
    named = pii.FEATURES.index("named")
    after_a_word = pii.Trees(((f"If (feature {named} <= 0.5)", "Predict: -1.0", "Else", "Predict: 1.0"),), (1.0,))
    texts = ["é" * n + " Tel, 030 5550 1234" for n in (5, pii.SEGMENT_CHARS - 4)]  # a made-up number
    found = pii.find_personal_data(documents(spark, texts), after_a_word).orderBy("doc_id").collect()
    assert [r["spans"] for r in found] == [f"phone:{len(t) - 13}:{len(t)}" for t in texts]


def test_few_texts_keep_no_cards_or_addresses_readable(spark):
    card, *_ = made_up_numbers(14)
    docs = documents(spark, [f"lamp {card()} {card()} door", "seen at 999.10.20.30.40 today", "stone 1234567890 lamp"])
    masked = [r["text"] for r in pii.mask_personal_data(docs, pii.learn_trees(docs)).orderBy("doc_id").collect()]
    assert masked == ["lamp [CARD] [CARD] door", "seen at 999.[IP] today", "stone 1234567890 lamp"]


def test_trees_learn_from_every_text(spark, monkeypatch):
    seen = []

    def fit(self, rows):
        seen.append(rows.filter("label = 1 AND at = 1").agg(F.sum("times")).first()[0])
        raise InterruptedError

    monkeypatch.setattr(pii.GBTClassifier, "fit", fit)
    # Made-up addresses, a different one in each text.
    docs = spark.range(25_000).select(F.format_string("write to someone%d@example.org", "id").alias("text"))
    with pytest.raises(InterruptedError):
        pii.learn_trees(docs)
    assert 18_000 < seen[0] < 19_500  # a quarter is held out


def test_phone_numbers_without_country_code_are_found(spark, number_texts):
    texts = ["river tel (415) 555-0134 lamp", "river (628) 555-0178 lamp", "river 1000023757 lamp", "river +1 (415) 555-0134 190.137.223.204"]  # made-up numbers
    found = pii.find_personal_data(documents(spark, texts), pii.learn_trees(documents(spark, number_texts)))
    assert [r["spans"] for r in found.orderBy("doc_id").collect()] == ["phone:10:24", "phone:6:20", "", "ip:24:39,phone:6:23"]


def test_mix_meets_targets_and_texts_agree_with_the_plan(spark):
    docs = documents(spark, phrases(8, 200, 90) + ODD)
    plan = mixing.mix_report(docs, (5.0, 2.0, 1.0)).collect()
    words = {i: len(re.findall(WORD, r["text"] or "")) for i, r in enumerate(docs.orderBy("doc_id").collect())}
    assert all(r["size"] == words[r["doc_id"]] and 0 <= r["taken"] <= 3 * r["size"] for r in plan)
    taken, targets = Counter(), {}
    for r in plan:
        taken[r["source"]] += r["taken"]
        targets[r["source"]] = r["target"]
    assert abs(sum(targets.values()) - sum(words.values())) < 1e-6
    assert all(abs(taken[s] - t) <= mixing.BLOCK_WORDS for s, t in targets.items())
    mixed = Counter()
    for r in mixing.mixed_documents(docs, (5.0, 2.0, 1.0)).collect():
        mixed[r["doc_id"]] += len(re.findall(WORD, r["text"]))
    assert mixed == Counter({r["doc_id"]: r["taken"] for r in plan if r["taken"]})
    assert mixing.mix_report(docs.limit(0), (1.0,)).count() == 0


@pytest.fixture(scope="module")
def ranks():
    return jobs.rank_file()


def test_tokens_equal_the_reference_encoder_and_decode_to_the_text(spark, ranks):
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    reference = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=byte_bpe.token_bytes(ranks), special_tokens={})
    draw = random.Random(9)
    texts = ODD + ["".join(draw.choices(["the", " th", "'ll", "  ", "\n", "é", "漢", "🙂", "12", "!", " ", "\x1c", " "], k=30)) for _ in range(300)]
    docs = documents(spark, texts).select("doc_id", "text", byte_bpe.encode("text", ranks).alias("ids"), byte_bpe.encode_with_offsets("text", ranks).alias("tokens"))
    for r in docs.withColumn("back", byte_bpe.decode_text("ids", ranks)).collect():
        text = r["text"] or ""
        assert r["ids"] == reference.encode_ordinary(text) == [t["id"] for t in r["tokens"]]
        assert r["back"] == text
        assert all(0 <= t["start"] < t["end"] <= len(text) for t in r["tokens"])


def test_tokens_of_the_mix_come_with_the_text_they_decode_to(spark):
    tokens = {r["doc_id"]: r for r in corpus_pipeline.tokenized_documents(spark, documents(spark, ODD), "").collect()}
    assert [tokens[i]["decoded"] for i in range(len(ODD))] == [t or "" for t in ODD]
    assert all(r["n_tokens"] == len(r["ids"]) for r in tokens.values())


def test_unigram_counts_equal_the_library(spark):
    vocabulary = unigram_counts.sentencepiece_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    held = unigram_counts.json.loads(vocabulary)["pieces"]
    low = min(held.values())
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *held.items(), *((f"<0x{b:02X}>", low) for b in range(256))], 0, True))
    draw = random.Random(10)
    texts = ODD[:7] + ["".join(draw.choices(["a", "b", "the", " ", "  ", "é", "漢", "\n", "𝒳", "12"], k=25)) for _ in range(300)]
    for r in unigram_counts.count_tokens(documents(spark, texts), vocabulary).collect():
        text = texts[r["doc_id"]]
        assert r["n_tokens"] == (len(library.encode("▁" + text.replace(" ", "▁")).ids) if text else 0)


def test_votes_tell_held_out_junk_from_clean_texts(spark):
    texts = [t if i % 2 else t.upper().replace(" ", "!! ") for i, t in enumerate(phrases(11, 200))]
    docs = documents(spark, texts + [None, ""])
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, label int")
    scores = {r["doc_id"]: r["score"] for r in neighbour_votes.score(docs, neighbour_votes.fit(docs, labels)).collect()}
    assert all((scores[i] >= 0.3) == bool(i % 2) for i in range(100, 200))
    assert scores[200] == scores[201] == 0.5


def test_remembered_pieces_are_bounded_by_bytes(monkeypatch):
    ranks = jobs.rank_file()
    texts = [f" x{chr(0x4E00 + i)}{'漢字' * 200}" for i in range(300)]
    whole = byte_bpe.encode_texts(texts, ranks).to_pylist()
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 100_000)
    for at in range(0, 300, 20):
        assert byte_bpe.encode_texts(texts[at : at + 20], ranks).to_pylist() == whole[at : at + 20]
        assert byte_bpe._memory(ranks).size < 100_000 + 20 * 6_000


def test_remembered_words_are_bounded_by_bytes(monkeypatch):
    vocabulary = unigram_counts.sentencepiece_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    counter = unigram_counts.counter(vocabulary)
    texts = [f"{chr(0x4E00 + i)}{'漢字' * 200}" for i in range(100)]
    whole = [counter.count(t) for t in texts]
    monkeypatch.setattr(unigram_counts, "REMEMBERED", 10_000)
    for text, count in zip(texts, whole):
        assert counter.count(text) == count
        assert counter.known.size < 10_000 + 2_000
