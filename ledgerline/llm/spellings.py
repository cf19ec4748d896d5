"""Grouping the spelling variants of words in a corpus.

Words that differ by one letter are found without comparing all pairs. One edit changes at
most one of two bigrams that don't overlap, so the other stands in both words. For each word
the two that are rarest together are chosen as its pivots. They are looked up among the other
words' rarest bigrams, which must include one of them. A word belongs to a much more frequent
near word, its form.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text_batches import by_bytes, raw
from ledgerline.llm.token_counts import stretches
from ledgerline.session import fresh_path, materialized

# Words are runs of Latin letters of at least this length that occur this often.
WORD_LETTERS = 6
WORD = re.compile("[A-Za-zÀ-ÿ]{%d,}" % WORD_LETTERS)
LEAST_COUNT = 5
# How much more frequent a word's form must be.
DOMINANCE = 5
# Among this many of the rarest bigrams, two never overlap.
PREFIX = 3
# Places at which a repeated bigram is listed: it may be a pivot at its third place, and an edit adds two more at most.
REPEATS = PREFIX + 2
# Different words that a task counts before it passes them on.
COUNTED = 100_000
# Letters from which two words are compared by halving instead of by their whole edit distance.
LONG_WORD = 200
# Bytes of words whose keys are made together.
KEYED_BYTES = 1 << 16


def count_words(documents: DataFrame, text: str = "text", least: int = LEAST_COUNT) -> DataFrame:
    """``word, n``: the words of all texts, with A-Z in lower case, that occur at least ``least`` times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"]
            )

        for batch in batches:
            for value in raw(batch.column(0)):
                for part in stretches(value.lower().decode("utf-8", "replace")):
                    counts.update(WORD.findall(part))
                    if len(counts) > COUNTED:
                        yield counted()
                        counts.clear()
        yield counted()

    found = documents.select(F.col(text).alias("text")).mapInArrow(count, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _bigram_ranks(words: DataFrame) -> dict[str, int]:
    """Bigrams from rare to frequent. There are some 8,000 pairs of letters at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for word in batch.column(0).to_pylist():
                counts.update(map("".join, zip(word, word[1:])))
        yield pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["bigram", "n"]
        )

    totals = words.select("word").mapInArrow(count, "bigram string, n bigint").groupBy("bigram").agg(F.sum("n").alias("n"))
    return {row["bigram"]: rank for rank, row in enumerate(totals.orderBy("n", "bigram").collect())}


def choose_pivots(places: list[int], costs: list[int]) -> tuple[int, int]:
    """The two ``places`` (ascending) at least two apart whose ``costs`` are least in total.

    Passing over the places, the cheapest one that lies far enough back is kept at hand.
    """
    best = None
    cheapest = behind = 0
    for i, place in enumerate(places):
        while places[behind] <= place - 2:
            if costs[behind] < costs[cheapest]:
                cheapest = behind
            behind += 1
        if behind and (best is None or costs[cheapest] + costs[i] < best[0]):
            best = costs[cheapest] + costs[i], places[cheapest], place
    return best[1:]


def word_keys(word: str, ranks: dict[str, int], look_up: bool) -> Iterator[int]:
    """Keys under which a word is looked up, by its pivots, or else found, by its rarest bigrams.

    The one edit lies before or after a bigram that two words share, and there in the first or
    the second half. All the rest of the word is the same and makes up the key, which also
    fixes the bigram's position. The halves are those of the word that is found; its length
    may differ by one.
    """
    own = [ranks[word[i:i + 2]] for i in range(len(word) - 1)]
    order = sorted(range(len(own)), key=lambda i: (own[i], i))
    rarest = sorted(order[:PREFIX])
    if look_up:
        places = choose_pivots(rarest, [own[i] for i in rarest])
    else:
        last = own[order[PREFIX - 1]]
        places = [i for at, i in enumerate(order) if own[i] <= last and (at < REPEATS or own[order[at - REPEATS]] < own[i])]
    for side, letters in ("a", word), ("b", word[::-1]):
        for place in places:
            known = place + 2 if side == "a" else len(word) - place
            rest = len(word) - known
            for length in range(max(0, rest - 1), rest + 2) if look_up else [rest]:
                near, far = known + length // 2, length - length // 2
                yield _key(f"{side}{length}n", letters[:near])
                yield _key(f"{side}{length}f{known} ", letters[:known] + letters[max(known, len(word) - far):])


def _key(kind: str, letters: str) -> int:
    return xxhash.xxh64_intdigest((kind + letters).encode()) - (1 << 63)


def one_edit_apart(a: str, b: str) -> bool:
    """Whether exactly one code point is inserted, deleted or replaced between two words."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    same, end = 0, min(len(a), len(b))  # the first difference lies between these places
    while same < end:
        middle = (same + end + 1) // 2
        if a[same:middle] == b[same:middle]:
            same = middle
        else:
            end = middle - 1
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n`` for all pairs of ``words`` (``word, n``) that differ by one letter, both ways round."""
    ranks = words.sparkSession.sparkContext.broadcast(_bigram_ranks(words))

    def keyed(look_up: bool, word: str, n: str) -> DataFrame:
        def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts = iter(batch.column(1).to_pylist())
                for part in by_bytes(batch.column(0), KEYED_BYTES):
                    rows = [(k, w, c) for w, c in zip(part.to_pylist(), counts) for k in word_keys(w, ranks.value, look_up)]
                    columns = zip(zip(*rows), (pa.int64(), pa.string(), pa.int64()))
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], names=["key", word, n])

        return words.select("word", "n").mapInArrow(keys, f"key bigint, {word} string, {n} bigint")

    @F.arrow_udf("boolean")
    def near(own: pa.Array, others: pa.Array) -> pa.Array:
        return pa.array(map(one_edit_apart, own.to_pylist(), others.to_pylist()), pa.bool_())

    # Spark's own distance takes quadratic time, so long words are compared in Python, where the others arrive as nulls.
    long = F.length("word") > LONG_WORD
    checked = F.when(long, near(F.when(long, F.col("word")), F.when(long, F.col("near")))).otherwise(
        F.levenshtein("word", "near", 1) == 1
    )
    alike = (F.abs(F.length("word") - F.length("near")) <= 1) & (F.col("word") != F.col("near"))
    # A word has a dozen keys or more, which Spark's estimate leaves out: it would collect and broadcast them all.
    found = keyed(False, "near", "near_n").hint("merge")
    pairs = keyed(True, "word", "n").join(found, "key").where(alike).where(checked).drop("key")
    return pairs.union(pairs.select("near", "near_n", "word", "n")).distinct()


def _follow(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``: the last word reached from form to form.

    Every round doubles the steps taken. Forms are ever more frequent, so few rounds are needed.
    """
    spark = forms.sparkSession
    ways = materialized(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), fresh_path(spark, "spellings"))
    while not ways.where("moved").isEmpty():
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = materialized(
            ways.join(onward, "root", "left").select(
                "word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")
            ),
            fresh_path(spark, "spellings"),
        )
    return ways.select("word", "root")


def group_spellings(documents: DataFrame, text: str = "text") -> DataFrame:
    """All words of the texts with the form that each is a variant of.

    A word has its count ``n``, the number ``n_near`` of words that differ from it by one
    letter, and its ``form``: the most frequent of these, if at least five times as frequent
    (``form_n``), else null. Of equally frequent ones the first in code-point order is taken.
    ``root`` is the last word reached from form to form, or the word itself. Words are runs of
    six or more Latin letters, with A-Z in lower case, that occur five times or more.
    Null and empty texts have none; repeated rows count each time. Other columns are ignored.
    """
    spark = documents.sparkSession
    words = materialized(count_words(documents, text), fresh_path(spark, "spellings"))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    dominant = -F.col("best.n") >= DOMINANCE * F.col("n")
    judged = materialized(
        near.select(
            "word", "n_near", F.when(dominant, F.col("best.word")).alias("form"), F.when(dominant, -F.col("best.n")).alias("form_n")
        ),
        fresh_path(spark, "spellings"),
    )
    roots = _follow(judged.where("form is not null"))
    return words.join(judged, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"
    )
