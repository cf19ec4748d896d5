"""Decontamination, tokens, packing, languages, quality, chats and the pipeline on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerline.llm import conversations, decontaminate, language_id, packing, quality_rules, token_counts
from ledgerline.llm.vocabulary import byte_level_encoding, vocabulary_path

BPE = "byte_bpe_50k.json"
ODD_TEXTS = [
    None, "", " ", "a", "a  b   c\n\n d \t\n", "it's <|endoftext|> here<|endoftext|>", "é😀 日本語、です。 x　 y",
    "1234567 !!??", "word " * 3000, "x" * 50000, "trailing  ",
]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "n") for i, t in enumerate(ODD_TEXTS)] + [(None, "again", "n"), (3, "a", "n"), (3, "a", "n")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary_path(BPE))


def test_passages_equal_brute_force(spark):
    rng = random.Random(2)
    vocabulary = ["ab", "C", "é1", "x9", "Dd"]
    items = [(1, "ab c é1"), (2, " ".join(rng.choices(vocabulary, k=14))), (2, "ab-AB ab"), (3, "..."), (4, None), (4, " ".join(["c"] * 12))]
    texts = [None, "", "AB, c; É1", "x ab. C é1 y", " ".join(["c"] * 30), (items[1][1] + "! ") * 2]
    texts += [", ".join(rng.choices(vocabulary, k=200)) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))

    found = decontaminate.find_passages(docs, bench).select(
        "doc_id", "text", "leaks", decontaminate.covered_words(F.col("leaks.runs")).alias("hit")).collect()
    for r in found:
        mine, hit, names = words(r["text"]), set(), set()
        for item, text in items:
            w = words(text)
            for window in [w[i:i + 10] for i in range(max(1, len(w) - 9))] if w else []:
                for i in range(len(mine) - len(window) + 1):
                    if mine[i:i + len(window)] == window:
                        hit |= set(range(i, i + len(window)))
                        names.add(str(item))
        assert (r["leaks"]["n_words"], r["hit"], {x["item"] for x in r["leaks"]["runs"]}) == (len(mine), len(hit), names)
        for run in r["leaks"]["runs"]:
            assert words(r["text"][run["start"]:run["end"]]) == mine[run["first_word"]:run["end_word"]]
    assert decontaminate.find_passages(docs, bench.limit(0)).where("size(leaks.runs) > 0").count() == 0


def test_large_benchmarks_are_searched_in_blocks(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "one two three. four five")], "doc_id long, text string")
    bench = spark.createDataFrame([("a", "one two"), ("b", "four five"), ("c", "six")], "item_id string, text string")
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 2)
    runs = decontaminate.find_passages(docs, bench).first()["leaks"]["runs"]
    assert sorted(r["item"] for r in runs) == ["a", "b"]


def test_token_counts_equal_the_tokenizer(odd, tokenizer):
    for r in token_counts.count_tokens(odd, vocabulary_path(BPE)).collect():
        assert r["n_tokens"] == len(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids), r["text"]


def test_stretches_keep_tokens(tokenizer):
    encoding = byte_level_encoding(open(vocabulary_path(BPE), "rb").read())
    text = "Some words, 12 numbers <|endoftext|> and  gaps\n here. " * 50
    parts = list(token_counts.stretches(text, size=100))
    assert len(parts) > 10 and "".join(parts) == text
    ids = [i for p in parts for i in encoding.encode(p, allowed_special="all")]
    assert ids == tokenizer.encode(text, add_special_tokens=False).ids


def test_very_long_white_space_keeps_its_tokens(spark, tokenizer):
    gap = " " * 3_000_000
    texts = [gap + "word", "a" + gap + "<|endoftext|>b" + gap, "x" + "\n" * 150_000 + "\x1c y", " \t" * 80_000 + "\u00a0z", gap]
    found = token_counts.count_tokens(spark.createDataFrame([(t,) for t in texts], "text string"), vocabulary_path(BPE))
    assert [r["n_tokens"] for r in found.collect()] == [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]
    encoding = byte_level_encoding(open(vocabulary_path(BPE), "rb").read())
    for text in texts[1:4]:
        assert np.concatenate(list(token_counts.encode(encoding, text.encode()))).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_is_an_exact_round_trip(odd, tokenizer):
    pieces = packing.pack_documents(odd.where("doc_id <> 3 and doc_id is not null").coalesce(1), vocabulary_path(BPE)).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p["doc_id"]].append(p)
        sequences[p["sequence_id"]].append(p)
    for i, own in documents.items():
        own.sort(key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in own), dtype="<u4").tolist()
        assert ids == tokenizer.encode(ODD_TEXTS[i] or "", add_special_tokens=False).ids + [packing.END_ID]
        assert {p["doc_tokens"] for p in own} == {len(ids)}
        assert [p["start"] for p in own] == [sum(q["length"] for q in own[:k]) for k in range(len(own))]
    for own in sequences.values():
        own.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in own] == [sum(q["length"] for q in own[:k]) for k in range(len(own))]
        assert sum(p["length"] for p in own) <= packing.SEQUENCE
    repeated = packing.pack_documents(odd.where("doc_id = 3"), vocabulary_path(BPE))
    assert repeated.agg(F.sum("length")).first()[0] == 3 * len(tokenizer.encode("a").ids + [packing.END_ID])
    assert packing.pack_documents(odd.limit(0), vocabulary_path(BPE)).count() == 0


def test_sequence_ends_cost_least():
    rng = np.random.default_rng(4)
    for _ in range(30):
        places = np.cumsum([0, *rng.integers(1, 9, size=9)])
        penalties = rng.integers(0, 6, size=10)
        best = {0: 0}
        for j in range(1, 10):
            best[j] = min(best[i] + 10 - int(places[j] - places[i]) for i in range(j) if places[j] - places[i] <= 10) + int(penalties[j])
        ends = packing.choose_ends(places, penalties, 10)
        cost = sum(10 - (b - a) for a, b in zip([0, *ends], ends)) + sum(int(penalties[list(places).index(e)]) for e in ends)
        assert cost == best[9] and ends[-1] == places[-1]


def test_forward_pass_sums_all_segmentations():
    model = language_id.LanguageModel(["x", "y"], {
        b" ": [0.1, 0.2], b"a": [0.2, 0.1], b"b": [0.1, 0.1], b"ab": [0.3, 0.05], b" a": [0.05, 0.3], b"ba": [0.25, 0.25]})

    def total(word, i):
        return 1.0 if not word else sum(p[i] * total(word[len(k):], i) for k, p in model.pieces.items() if word.startswith(k))

    words = [b" abab", b" a", b" bab"]
    assert np.exp(language_id.Scorer(model).words(words)) == pytest.approx(np.array([[total(w, i) for i in (0, 1)] for w in words]))


def test_long_words_and_pieces_are_summed_whole():
    pieces = {b" ": 0.01, b"a": 0.02, b"b": 0.01, b"ab": 0.05, b"abababababab": 0.2, b"babababab": 0.1, b"aab": 0.03}
    scorer = language_id.Scorer(language_id.LanguageModel(["x", "y"], {k: [v, v / 3] for k, v in pieces.items()}))

    def log_total(word, share):
        reached = [Fraction(1)] + [Fraction(0)] * len(word)
        for i in range(len(word)):
            for piece, chance in pieces.items():
                if word.startswith(piece, i):
                    reached[i + len(piece)] += reached[i] * Fraction(chance) * share
        return math.log(reached[-1].numerator) - math.log(reached[-1].denominator)

    words = [b" " + b"ab" * 30, b" " + b"aab" * 60, b" " + b"a" * 15, b" " + b"b" * 16, b" abababababab", b" " + b"a" * 300]
    assert scorer.words(words) == pytest.approx(np.array([[log_total(w, s) for s in (Fraction(1), Fraction(1, 3))] for w in words]))


def test_sequences_end_with_sentences():
    """Only a stretch longer than a sequence is cut inside."""
    closes, opens = np.array([False, True, False]), np.array([True, True, False])
    short, stop, inner = [2] * 40, [1], [0]
    ids = np.array([*short, *stop, *inner, *short, *stop, *inner, *[2] * 150, *stop])
    places, _ = packing.places_to_cut(ids, np.array([len(ids)]), closes, opens, 100)
    assert places[:3].tolist() == [0, 41, 83] and np.diff(places[2:]).max() <= packing.SPACING


def test_languages_of_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    got = language_id.language_report(spark, folder).join(truth, "doc_id").where("held_out").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in got) > 0.97 * len(got)


def test_language_of_odd_texts(spark, odd):
    docs = odd.withColumn("lang", F.lit("en"))
    path = vocabulary_path("byte_bpe_multi_50k.tiktoken")
    for model in (language_id.train(docs, path), language_id.train(docs.limit(0), path)):
        got = {r["text"]: r["f"]["language"] for r in docs.select("text", language_id.identify(F.col("text"), spark, model).alias("f")).collect()}
        assert got[None] == got[""] == got["1234567 !!??"] == "und"
        assert got["a"] == ("en" if model.languages else "und")


def test_quality_of_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    got = quality_rules.quality_report(spark, folder)
    assert got.where("score < 0 or score > 1 or score is null").count() == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = got.join(labels, "doc_id").where("held_out and quality is not null").collect()
    assert sum(r["quality"] == r["predicted"] for r in rows) > 0.97 * len(rows)


def test_quality_without_two_kinds_of_labels(spark):
    one = spark.createDataFrame([([0.0] * 10, 1)] * 3, "statistics array<double>, label int")
    assert quality_rules.fit(one)[1] == [] and quality_rules.fit(one)[0] > 0
    assert quality_rules.fit(one.limit(0)) == (0.0, [])


def test_only_maximal_conversations_stay(spark):
    full = [("system", "s"), ("user", "hi"), ("assistant", "yes?"), ("user", "bye")]
    logs = {1: full[:2], 2: full, 3: full[:3], 4: full, 5: [*full[:2], ("assistant", "no")], 6: [(None, None)]}
    rows = [(c, i, r, t, "x") for c, turns in logs.items() for i, (r, t) in enumerate(turns)] + [(2, 0, "system", "s", "x"), (None, 0, "user", "lost", "x")]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, turns string")
    got = {r["conv_id"]: r for r in conversations.format_conversations(df).collect()}
    assert sorted(got) == [2, 5, 6]
    assert got[2]["n_turns"] == 4 and got[2]["text"].startswith("<|im_start|>system\ns<|im_end|>\n<|im_start|>user\nhi")
    assert got[6]["text"] == "<|im_start|>user\n<|im_end|>\n"
    assert conversations.format_conversations(df.limit(0)).count() == 0


def test_pipeline_stages_keep_clean_documents(spark, data_root):
    """Stages run on repeated rows, nulls, clashing columns and an empty table."""
    folder = str(data_root / "sf0.01")
    docs = spark.createDataFrame([
        (1, "Some plain English words stand here in a row.", "en", 1), (1, "Some plain English words stand here in a row.", "en", 1),
        (2, "some plain english words stand here in a row.", "en", 2), (3, None, None, 3),
        (None, "Another text without an id, token = abcdef123456.", "en", 4),
    ], "doc_id long, text string, lang string, leaks int")
    for table in (docs, docs.limit(0)):
        kept = table
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, kept, folder)
            assert kept.columns == docs.columns
        rows = sorted(kept.collect(), key=str)
        assert sorted(r["leaks"] for r in rows) == ([1, 4] if table is docs else [])
        assert not any("abcdef123456" in r["text"] for r in rows)
        corpus_pipeline.pack_sequences(spark, kept, folder).collect()


def test_one_document_of_each_group_stays(spark, data_root):
    """Copies go even under one id; another text under that id stays."""
    texts = {"a": "one two three four five six", "b": "seven eight nine ten eleven twelve"}
    rows = [(7, "a"), (7, "a"), (7, "b"), (3, "b"), (None, "a"), (9, "a")]
    docs = spark.createDataFrame([(i, texts[t]) for i, t in rows], "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(data_root / "odd")).collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept) == [(3, texts["b"]), (7, texts["a"])]


def test_number_signs_are_no_letters():
    scorer = language_id.Scorer(language_id.LanguageModel(["en"], {bytes([b]): [0.01] for b in range(256)}))
    texts = ["½ ² 12", "", "½ é", "日", "a", "_ 1 ."]
    assert [language for language, _ in scorer.texts([t.encode() for t in texts])] == ["und", "und", "en", "en", "en", "und"]
