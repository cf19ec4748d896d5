"""Spelling variants against a plain comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from ledgerline.llm import spellings


def one_edit(word):
    """Whether another word differs by one letter, by building the shorter words of both."""
    def near(other):
        if len(word) == len(other):
            return sum(a != b for a, b in zip(word, other)) == 1
        a, b = sorted((word, other), key=len)
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))
    return near


def plain_groups(texts):
    counts = Counter()
    for text in texts:
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        counts.update(w for w in re.findall("[a-zÀ-ÿ]+", lowered) if len(w) >= 6)
    counts = {w: n for w, n in counts.items() if n >= 5}
    near = {w: list(filter(one_edit(w), counts)) for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        if best and counts[best] >= 5 * counts[word]:
            forms[word] = best
    rows = []
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        rows.append((word, form, root, n, len(near[word]), counts.get(form)))
    return sorted(rows)


def test_groups_equal_all_pairs(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcé", k=rng.randint(5, 8))) for _ in range(250)]
    words += ["a" * n for n in range(5, 12)] + ["ab" * n for n in range(3, 8)] + ["banana", "bananas", "banane", "anana×s"]
    texts = [" ".join(w.title() if i % 3 else w for i, w in enumerate(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=900))) for _ in range(9)]
    # Made-up chain of ever more frequent spellings.
    texts += ["settled, " * 200, "setled-" * 30, "setlet1" * 5, None, "", " ", "x" * 200_000 + " " + "y" * 7, "bananas."] + ["x" * 200_000] * 5 + ["x" * 199_999] * 5
    frame = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n int")
    assert sorted(map(tuple, spellings.group_spellings(frame).collect()), key=lambda r: r[0]) == plain_groups(texts)


def test_no_words(spark):
    assert spellings.group_spellings(spark.createDataFrame([("short",), (None,)], "text string")).count() == 0


def test_pivots_are_the_cheapest_pair():
    rng = random.Random(1)
    for _ in range(200):
        places = sorted(rng.sample(range(12), rng.randint(3, 7)))
        costs = [rng.randint(0, 9) for _ in places]
        cost = dict(zip(places, costs))
        a, b = spellings.choose_pivots(places, costs)
        assert b - a >= 2
        assert cost[a] + cost[b] == min(cost[x] + cost[y] for x in places for y in places if y - x >= 2)


def test_keys_of_stored_words_are_not_broadcast(spark, tmp_path):
    """A small file of words makes many keys, too many for one machine's memory."""
    words = spark.createDataFrame([("settle", 9), ("settled", 5)], "word string, n bigint")
    words.write.parquet(f"{tmp_path}/words")
    near = spellings.near_words(spark.read.parquet(f"{tmp_path}/words"))
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, near.collect())) == [("settle", 9, "settled", 5), ("settled", 5, "settle", 9)]
