"""Document fingerprints that reflect edits: ordered MinHash signatures.

A plain MinHash forgets where its shingles stood, so a text and its shuffled copy look
the same. An ordered signature keeps, for each of several hash orders, the two smallest
k-mers in the order in which the text has them, and hashes the pair. Two entries agree
only if both k-mers and their order survived, which makes the share of equal entries
fall with the edit distance. Everything runs as DataFrame functions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.session import read_table

ENTRIES = 32
# Scripts written without spaces between words; each of their characters counts as a word.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}"
# Between words: white space of any kind, the place after a punctuation mark or symbol, and both sides
# of a character of those scripts.
BETWEEN = (
    rf"[\s\p{{Z}}]++|(?<=[\p{{P}}\p{{S}}{UNSPACED}])(?=[^\s\p{{Z}}])|(?<=[^\s\p{{Z}}])(?=[{UNSPACED}])"
)
# Low bits of a hashed k-mer that hold its place in the text.
PLACE_BITS = 24


def number_repeats(ordered: Column) -> Column:
    """Gives every repeat of a k-mer a hash of its own, so that each occurrence is chosen independently.

    ``ordered`` holds sorted hashes with places in their low bits, so equal k-mers stand
    together in text order. How many stand before one is found by steps of halving length;
    its hash is then mixed with that number. First occurrences keep theirs.
    """
    place = (1 << PLACE_BITS) - 1
    steps = F.lit(np.array([1 << b for b in reversed(range(PLACE_BITS))], dtype="int32"))

    def numbered(all_: Column, usable: Column, kmer: Column, i: Column) -> Column:
        def same(back: Column) -> Column:
            return F.shiftright(F.get(all_, i - back), PLACE_BITS) == F.shiftright(kmer, PLACE_BITS)

        before = F.aggregate(
            usable, F.lit(0), lambda n, step: F.when(same(n + step), n + step).otherwise(n)
        )
        mixed = F.xxhash64(F.shiftright(kmer, PLACE_BITS), before)
        return F.when(
            same(F.lit(1)), mixed.bitwiseAND(F.lit(~place)).bitwiseOR(kmer.bitwiseAND(F.lit(place)))
        ).otherwise(kmer)

    bound = F.struct(ordered.alias("all"), F.filter(steps, lambda s: s < F.size(ordered)).alias("steps"))
    return F.get(F.transform(F.array(bound), lambda b: F.transform(
        b["all"], lambda kmer, i: numbered(b["all"], b["steps"], kmer, i)
    )), F.lit(0))


def signature(text: Column, entries: int = ENTRIES) -> Column:
    """The ordered MinHash signature of a text, as ``entries`` integers.

    A k-mer is a word with its successor, where words end as ``BETWEEN`` says. Each is hashed with the number of
    its earlier occurrences, and keeps its place in the low bits. The hash orders are rotations
    of this one: order ``i`` starts at the ``i``-th of evenly spaced points and wraps around.
    Equal texts have equal signatures; a null text counts as empty.
    """
    words = F.split(F.coalesce(text, F.lit("")), BETWEEN)
    place = (1 << PLACE_BITS) - 1
    hashed = F.transform(
        F.array(words),
        lambda w: F.sort_array(F.transform(
            w,
            lambda word, i: F.xxhash64(word, F.get(w, i + 1)).bitwiseAND(F.lit(~place))
            .bitwiseOR(i.cast("long").bitwiseAND(F.lit(place))),
        )),
    )
    kmers = F.transform(hashed, lambda k: F.sort_array(number_repeats(k)))
    points = np.array([(i << 64) // entries - (1 << 63) for i in range(entries)], dtype="int64")

    def entry(ordered: Column, merged: Column, i: Column) -> Column:
        # Places before a point in the merged list are smaller k-mers and the i points before it.
        first = (F.array_position(merged, F.get(F.lit(points), i)) - 1 - i).cast("int")
        low = F.get(ordered, first % F.size(ordered))
        high = F.get(ordered, (first + 1) % F.size(ordered))
        in_order = low.bitwiseAND(F.lit(place)) <= high.bitwiseAND(F.lit(place))
        low, high = F.shiftright(low, PLACE_BITS), F.shiftright(high, PLACE_BITS)
        return F.when(in_order, F.hash(low, high)).otherwise(F.hash(high, low))

    both = F.transform(kmers, lambda k: F.struct(
        k.alias("kmers"), F.sort_array(F.concat(k, F.lit(points))).alias("merged")
    ))
    rows = F.transform(both, lambda b: F.transform(
        F.sequence(F.lit(0), F.lit(entries - 1)), lambda i: entry(b["kmers"], b["merged"], i)
    ))
    return F.get(rows, F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal entries of two signatures, from 0 to 1."""
    equal = F.zip_with(a, b, lambda x, y: (x == y).cast("int"))
    return F.aggregate(equal, F.lit(0), lambda s, x: s + x) / F.size(a)


def as_hex(sig: Column) -> Column:
    return F.array_join(F.transform(sig, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def with_next(documents: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Adds ``next``: ``columns`` of the row that follows by ascending ``key``, after the last the first.

    One window over the whole table would run in a single task. The keys are cut at
    about ``sqrt(rows)`` quantiles instead, and the first row of each range is also sent to
    the range before it. Rows with a null key come first; rows with equal keys follow
    each other in any order.
    """
    rows = documents.count()
    ranges = int(rows ** 0.5) + 1
    cuts = documents.agg(
        F.min(key), F.percentile_approx(key, [i / ranges for i in range(1, ranges)] or [0.5], 20 * ranges)
    ).first()
    # Quantiles are values of the column, so each range starts with a row that exists.
    starts = np.array(sorted({cuts[0], *(cuts[1] or [])} - {None}) or [0], dtype="int64")
    steps = F.lit(np.array([1 << b for b in reversed(range(len(starts).bit_length()))], dtype="int64"))
    at = F.aggregate(
        steps, F.lit(0).cast("long"),
        lambda low, step: F.when(F.get(F.lit(starts), (low + step).cast("int")) <= F.col(key), low + step).otherwise(low),
    )
    placed = documents.withColumn("range", at)
    leads = F.col(key) == F.get(F.lit(starts), F.col("range").cast("int"))
    before = F.when(F.col("range") == 0, F.lit(len(starts) - 1)).otherwise(F.col("range") - 1)
    own, guest = F.struct(F.lit(False).alias("guest"), F.col("range")), F.struct(F.lit(True).alias("guest"), before.alias("range"))
    sent = placed.withColumn("sent", F.explode(F.when(leads, F.array(own, guest)).otherwise(F.array(own))))
    window = Window.partitionBy("sent.range").orderBy("sent.guest", key)
    following = F.lead(F.struct(*columns)).over(window)
    return sent.withColumn("next", following).where(~F.col("sent.guest")).drop("sent", "range")


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a half-replaced copy, with their likeness.

    The copy has the second half of the text replaced by the start of the next document,
    so ``near_edited`` shows what an edit of half the text costs, and ``near_next`` how alike
    unrelated neighbours look.
    """
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, folder, "documents").select("doc_id", text.alias("text"))
    signed = documents.withColumn("signature", signature(F.col("text")))
    paired = with_next(signed, "doc_id", ["text", "signature"])
    n_chars = F.length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(
        F.substring(F.col("text"), F.lit(1), n_chars - half), F.substring(F.col("next.text"), F.lit(1), half)
    )
    changed = paired.select(
        "doc_id", n_chars.cast("long").alias("n_chars"), "signature",
        F.col("next.signature").alias("next_signature"), edited.alias("edited"),
    ).withColumn("edited_signature", signature(F.col("edited")))
    return changed.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_hex(F.col("signature")).alias("fingerprint"),
        as_hex(F.col("edited_signature")).alias("edited_fingerprint"),
        likeness(F.col("signature"), F.col("edited_signature")).alias("near_edited"),
        likeness(F.col("signature"), F.col("next_signature")).alias("near_next"),
    )
