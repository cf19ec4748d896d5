"""Near-duplicate groups and ordered signatures against brute force."""

from __future__ import annotations

import random

import xxhash
from pyspark.sql import functions as F

from ledgerline.llm import order_minhash, simhash
from ledgerline.llm.components import connected_components


def plain_fingerprint(text: str) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text).replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(links, nodes):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}é" for i in range(300)]
    base = [" ".join(rng.choices(words, k=120)) for _ in range(12)]
    texts = [None, "", " \n", "One", "one", "a b", "a  b\tC", *base, *base[:4]]
    for text in base[:6]:
        for _ in range(10):
            changed = text.split()
            changed[rng.randrange(120)] = rng.choice(words)
            texts.append(" ".join(changed))
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    prints = {i: plain_fingerprint(t or "") for i, t in enumerate(texts)}
    links = [(i, j) for i in prints for j in prints if i < j and (prints[i] ^ prints[j]).bit_count() <= 2]
    expected = roots(links, prints)
    got = simhash.near_duplicates(df).collect()
    assert len(got) == len(texts)
    assert {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in got} == prints
    assert {r["doc_id"]: r["component_id"] for r in got} == expected
    assert len(set(expected.values())) < len(texts) - 10


def test_links_in_crowded_blocks_lose_no_group(spark):
    """Hundreds of fingerprints around two centres share blocks, so they take the path that lists no pairs."""
    rng = random.Random(5)
    prints = {0, -1}
    for centre in (0x0123456789ABCDEF, 0x7123456789ABCDEF):
        for _ in range(400):
            flipped = centre
            for b in rng.sample(range(16), rng.randint(0, 5)):
                flipped ^= 1 << b
            prints.add(flipped)
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = simhash.close_links(df).collect()
    assert all((a ^ b).bit_count() <= 2 for a, b in links)
    close = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 2]
    assert roots(links, prints) == roots(close, prints)
    assert len(links) < len(prints) * 65


def test_components_of_chain_star_and_nothing(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(3, 3)]
    df = spark.createDataFrame(links, "a long, b long")
    got = {r["node"]: r["root"] for r in connected_components(df).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(7, 40)}}
    assert connected_components(df.where("a < 0")).count() == 0


def test_duplicates_of_odd_tables(spark):
    schema = "doc_id long, text string, extra int"
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    got = simhash.near_duplicates(spark.createDataFrame([(5, "same text here", 1), (5, "same text here", 1), (None, "same text here", 1)], schema))
    assert [r["component_id"] for r in got.collect()] == [5, 5, 5]


def test_signatures_follow_edits_and_order(spark):
    rng = random.Random(1)
    words = [f"word{i}" for i in range(5000)]
    text = rng.sample(words, 600)
    cases = {
        "same": text, "one edit": [*text[:300], "other", *text[301:]], "half": [*text[:300], *rng.sample(words, 300)],
        "halves swapped": [*text[300:], *text[:300]], "unrelated": rng.sample(words, 600),
    }
    df = spark.createDataFrame([(k, " ".join(text), " ".join(v)) for k, v in cases.items()], "k string, a string, b string")
    like = {r["k"]: r["l"] for r in df.select("k", order_minhash.likeness(
        order_minhash.signature(F.col("a")), order_minhash.signature(F.col("b"))).alias("l")).collect()}
    assert like["same"] == 1 and like["one edit"] > 0.8
    assert 0.02 < like["half"] < 0.6 and like["unrelated"] < 0.1
    # All k-mers survive a swap of halves but not the order of those from different halves.
    assert like["halves swapped"] < 0.75


def test_half_edited_texts_without_spaces_stay_alike(spark):
    """The texts are random characters and numbers, made up for the test."""
    rng = random.Random(4)
    scripts = {"Chinese": (0x4E00, 0x9FA5), "Japanese": (0x3042, 0x3093), "Thai": (0x0E01, 0x0E2E)}
    halves = {k: ["".join(chr(rng.randint(*span)) for _ in range(400)) for _ in range(3)] for k, span in scripts.items()}
    for name, mark in {"tabs": "\t", "lines": "\n", "commas": ","}.items():
        halves[name] = [mark.join(str(rng.randrange(10**6)) for _ in range(300)) + mark for _ in range(3)]
    df = spark.createDataFrame([(k, a + b, a + c) for k, (a, b, c) in halves.items()], "k string, a string, b string")
    like = {r["k"]: r["l"] for r in df.select("k", order_minhash.likeness(
        order_minhash.signature(F.col("a")), order_minhash.signature(F.col("b"))).alias("l")).collect()}
    assert all(0 < like[k] < 0.7 for k in halves), like


def test_signatures_of_odd_texts(spark):
    rows = [(None,), ("",), ("a",), ("a a a a a",), ("a a a",), ("😀 " * 10,), ("x" * 100000,)]
    got = [r["s"] for r in spark.createDataFrame(rows, "t string").select(order_minhash.signature(F.col("t")).alias("s")).collect()]
    assert got[0] == got[1] and all(len(s) == order_minhash.ENTRIES for s in got)
    assert got[2] != got[1]


def test_repeated_kmers_get_hashes_of_their_own(spark):
    places = order_minhash.PLACE_BITS
    hashes = [5] * 9 + [6] + [7] * 1000 + [-3]
    kmers = sorted((h << places) | i for i, h in enumerate(hashes))
    df = spark.createDataFrame([(kmers,), ([],)], "k array<long>")
    got, empty = [r["n"] for r in df.select(order_minhash.number_repeats(F.col("k")).alias("n")).collect()]
    low = (1 << places) - 1
    assert empty == [] and [x & low for x in got] == [x & low for x in kmers]
    assert len({x >> places for x in got}) == len(hashes)
    assert {-3, 5, 6, 7} <= {x >> places for x in got}


def test_next_row_is_the_next_by_key(spark):
    for keys in ([4], [9, 2, 5], [x * x * 977 % 10007 for x in range(500)]):
        df = spark.createDataFrame([(k, f"t{k}") for k in set(keys)], "k long, t string").repartition(5)
        got = {r["k"]: r["next"]["t"] for r in order_minhash.with_next(df, "k", ["t"]).collect()}
        order = sorted(set(keys))
        assert got == {k: f"t{n}" for k, n in zip(order, [*order[1:], order[0]])}
    assert order_minhash.with_next(df.where("k < 0"), "k", ["t"]).count() == 0


def test_fingerprint_report_edits_texts_as_stated(spark, data_root):
    import hashlib

    folder = str(data_root / "odd")
    rows = sorted((r["doc_id"], r["text"] or "") for r in spark.read.parquet(f"{folder}/documents.parquet").collect())
    got = {r["doc_id"]: r for r in order_minhash.fingerprint_report(spark, folder).collect()}
    assert len(got) == len(rows)
    for (i, text), (_, following) in zip(rows, [*rows[1:], rows[0]]):
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert got[i]["n_chars"] == len(text)
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
