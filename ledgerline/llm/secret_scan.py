"""Finding credentials in documents, with DataFrame functions only.

Three fixed forms are always reported: assignments such as ``password = ...``,
access keys and long hexadecimal strings. Strings of other forms are judged by
their randomness: a window slides over the string, and the Shannon entropy of the
characters inside it is kept up to date from the character that enters and the one
that leaves. Each character class has its own threshold, as random text of fewer symbols
has less entropy: hexadecimal, letters of one case with digits, and all others.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.spans import count_kind, find_spans, listed
from ledgerline.session import read_table

ASSIGN = (
    r"(?i)(password|passwd|secret|token|api_?key)"
    r"""["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""
)
ACCESS = r"AKIA[A-Z0-9]++"
HEX = r"[0-9a-f]{24,}+"

KINDS = ("assign", "access", "hex", "entropy")
WINDOW = 20
# Bits per character in a window of 20 from which a string counts as random. Of random strings of 20
# characters, these find at least nine in ten. Names and paths with symbols in them are common in
# ordinary text and often reach 3.8, so they have a higher threshold, which finds eight in ten.
HEX_BITS = 3.0
ONE_CASE_BITS = 3.5
MIXED_BITS = 3.8
SYMBOL_BITS = 3.9
# Runs of at least a window's length that hold a digit, the only strings worth measuring.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{20,}+"
# Keys between symbols, as in ``key-...``, are also measured by themselves.
PART = r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{20,}+"
# Placeholders, counting sequences and UUIDs look random but are no secrets.
ALLOWED = (
    r"(?i)example|placeholder|changeme|xxxx|0123456789|123456789|abcdefghij"
    r"|^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$|^[0-9_=+/-]+$"
)


def base_spans(text: Column) -> Column:
    """Secrets of the three fixed forms, by kind and then start."""
    assigned = F.filter(
        find_spans(text, "assign", ASSIGN),
        lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= 6,
    )
    access = F.filter(find_spans(text, "access", ACCESS), lambda s: F.length(s["value"]) >= 20)
    return F.concat(assigned, access, find_spans(text, "hex", HEX))


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` characters of an ASCII string.

    With counts ``c`` of the characters in the window, the entropy is
    ``log2(window) - sum(c * log2(c)) / window``. Moving on by one character changes
    two counts, so the sum is corrected instead of being taken anew.
    """
    codes = F.transform(F.split(value, ""), F.ascii)
    leaving = F.concat(F.array_repeat(F.lit(-1), window), F.transform(F.split(value, ""), F.ascii))
    steps = F.filter(
        F.zip_with(codes, leaving, lambda new, old: F.struct(new.alias("new"), old.alias("old"))),
        lambda step: step["new"].isNotNull(),
    )

    def term(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(0.0)

    def slide(state: Column, step: Column) -> Column:
        added = F.get(state["counts"], step["new"])
        removed = F.coalesce(F.get(state["counts"], step["old"]), F.lit(0))
        total = F.when(step["new"] == step["old"], state["total"]).otherwise(
            state["total"] + term(added + 1) - term(added)
            + F.when(step["old"] >= 0, term(removed - 1) - term(removed)).otherwise(0.0)
        )
        counts = F.transform(
            state["counts"],
            lambda n, code: n + (code == step["new"]).cast("int") - (code == step["old"]).cast("int"),
        )
        seen = state["seen"] + 1
        return F.struct(
            counts.alias("counts"), total.alias("total"), seen.alias("seen"),
            F.when(seen >= window, F.least(state["lowest"], total)).otherwise(state["lowest"]).alias("lowest"),
        )

    start = F.struct(
        F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"),
        F.lit(0).alias("seen"), F.lit(float(window * window)).alias("lowest"),
    )
    return F.aggregate(
        steps, start, slide,
        lambda state: F.when(
            state["seen"] >= window, math.log2(window) - state["lowest"] / window
        ).otherwise(0.0),
    )


def looks_random(value: Column) -> Column:
    """Whether the entropy of ``value`` reaches the threshold of its character class."""
    return window_entropy(value) >= (
        F.when(value.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"), HEX_BITS)
        .when(value.rlike("^(?:[0-9a-z]+|[0-9A-Z]+)$"), ONE_CASE_BITS)
        .when(value.rlike("^[0-9A-Za-z]+$"), MIXED_BITS)
        .otherwise(SYMBOL_BITS)
    )


def random_spans(text: Column, known: Column, allowed: str = ALLOWED) -> Column:
    """Random-looking strings outside the ``known`` spans and not on the allow-list."""
    candidates = F.filter(
        find_spans(text, "entropy", CANDIDATE), lambda s: ~s["value"].rlike(allowed)
    )
    fresh = F.filter(
        candidates,
        lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])),
    )
    return F.filter(
        fresh,
        lambda s: F.exists(
            F.array_distinct(F.concat(F.array(s["value"]), F.regexp_extract_all(s["value"], F.lit(PART), F.lit(0)))),
            looks_random,
        ),
    )


def in_text_order(spans: Column) -> Column:
    """Spans by start, then by the order of ``KINDS``."""
    rank = F.create_map(*[x for i, kind in enumerate(KINDS) for x in (F.lit(kind), F.lit(i))])
    ordered = F.array_sort(F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), rank[s["kind"]].alias("rank"), s.alias("span"))
    ))
    return F.transform(ordered, lambda s: s["span"])


def find_secrets(documents: DataFrame, text: str = "text", into: str = "secrets", allowed: str = ALLOWED) -> DataFrame:
    """Adds the column ``into``: all secrets of each text in text order.

    A column of that name is replaced; other columns pass through. Null and empty
    texts have an empty list, repeated rows give repeated results.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    based = documents.withColumn(into, base_spans(whole))
    found = F.col(into)
    return based.withColumn(into, in_text_order(F.concat(found, random_spans(whole, found, allowed))))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the fixed forms, a digest of their places, and all spans."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_secrets(documents).drop("text")
    spans = F.col("secrets")
    base = F.filter(spans, lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id",
        *[count_kind(spans, kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
        count_kind(spans, "entropy").alias("n_entropy"),
    )
