"""Finding benchmark passages in training documents.

Test questions and answers are cut into windows of consecutive words. One Aho-Corasick
automaton holds all windows and passes over each document once. It runs over words, not
characters: every word of the benchmark stands for one symbol and all others for a
blank, so matches are places of words, which are mapped back to the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.text_batches import raw
from ledgerline.session import fresh_path, materialized, read_table

WINDOW_WORDS = 10
# Benchmark words per automaton, about 100 MB in each Python worker.
BLOCK_WORDS = 250_000
# A-Z become lower case, digits and non-ASCII characters stay, all else separates words.
NORMAL = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")

RUNS = "array<struct<item:string,first_word:int,end_word:int,start:int,end:int>>"
ARROW_RUNS = pa.list_(pa.struct([
    ("item", pa.string()), ("first_word", pa.int32()), ("end_word", pa.int32()),
    ("start", pa.int32()), ("end", pa.int32()),
]))


class Matcher:
    """The automaton of one block of benchmark items."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        # Symbols are characters above the surrogates, so that each word is one character.
        self.symbols: dict[bytes, str] = {}
        self.automaton = ahocorasick.Automaton()
        holders: dict[str, set[str]] = {}
        for item, words in items:
            text = "".join(self.symbols.setdefault(w, chr(0xE000 + len(self.symbols))) for w in words)
            for i in range(max(1, len(text) - window + 1)):
                holders.setdefault(text[i:i + window], set()).add(item)
        for passage, names in holders.items():
            self.automaton.add_word(passage, (len(passage), sorted(names)))
        if holders:
            self.automaton.make_automaton()

    def runs(self, text: bytes) -> tuple[int, list[dict]]:
        """The number of words of ``text``, and the stretches of words that items cover."""
        words = text.translate(NORMAL).split()
        if not self.symbols or not words:
            return len(words), []
        symbol = self.symbols.get
        line = "".join([symbol(w, " ") for w in words])
        open_runs: dict[str, list[int]] = {}
        runs = []
        for last, (length, names) in self.automaton.iter(line):
            first = last - length + 1
            for name in names:
                run = open_runs.get(name)
                if run and first <= run[1]:
                    run[0], run[1] = min(run[0], first), last + 1
                else:
                    open_runs[name] = run = [first, last + 1]
                    runs.append((name, run))
        if not runs:
            return len(words), []
        places = [m.span() for m in WORD.finditer(text.decode("utf-8", "replace"))]
        return len(words), [
            {"item": name, "first_word": a, "end_word": b, "start": places[a][0], "end": places[b - 1][1]}
            for name, (a, b) in runs
        ]


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The benchmark's items with their words, in blocks of bounded size; items without words are left out."""
    block, size = [], 0
    rows = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")), F.col(text)).toLocalIterator()
    for name, value in rows:
        if words := (value or "").encode().translate(NORMAL).split():
            block.append((name, words))
            size += len(words)
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_passages(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", into: str = "leaks",
    item: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS,
) -> DataFrame:
    """Adds ``into``: ``n_words`` and ``runs``, the stretches that benchmark items cover.

    A run names its item, its words (``first_word`` to ``end_word``, exclusive) and its
    characters in the original text (``start`` to ``end``, exclusive). An item shorter than
    ``window`` words matches as a whole. A larger benchmark than one automaton may hold is
    searched in blocks, with the result stored between them. Null texts have no words, an
    item without an id is named by the empty string, repeated items count once, and a
    column named ``into`` is replaced.
    """
    spark = documents.sparkSession
    blocks = _blocks(benchmark, item, item_text)
    found = documents.withColumn(into, _scan(spark, next(blocks, []), window)(F.col(text)))
    for items in blocks:
        found = materialized(found, fresh_path(spark, "passages"))
        more = _scan(spark, items, window)(F.col(text))
        runs = F.concat(F.col(into)["runs"], more["runs"])
        found = found.withColumn(into, F.struct(more["n_words"].alias("n_words"), runs.alias("runs")))
    return found


def _scan(spark: SparkSession, items: list[tuple[str, list[bytes]]], window: int):
    block = spark.sparkContext.broadcast(items)
    built: list[Matcher] = []  # filled once per task

    @F.arrow_udf(f"struct<n_words:bigint,runs:{RUNS}>")
    def scan(texts: pa.Array) -> pa.Array:
        if not built:
            built.append(Matcher(block.value, window))
        found = [built[0].runs(t) for t in raw(texts)]
        return pa.StructArray.from_arrays(
            [pa.array([n for n, _ in found], pa.int64()), pa.array([r for _, r in found], ARROW_RUNS)],
            names=["n_words", "runs"],
        )

    return scan


def covered_words(runs: Column) -> Column:
    """Words inside any run, each counted once."""

    def add(state: Column, run: Column) -> Column:
        new = F.greatest(run["end_word"] - F.greatest(run["first_word"], state["end"]), F.lit(0))
        return F.struct((state["n"] + new).alias("n"), F.greatest(state["end"], run["end_word"]).alias("end"))

    ordered = F.array_sort(F.transform(
        runs, lambda r: F.struct(r["first_word"].alias("first_word"), r["end_word"].alias("end_word"))))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
    return F.aggregate(ordered, start, add, lambda state: state["n"])


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document the benchmark covers, and which items occur in it."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_passages(documents, read_table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("leaks.runs", lambda r: r["item"])))
    hit = covered_words(F.col("leaks.runs"))
    return found.select(
        "doc_id", F.col("leaks.n_words").alias("n_words"), hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
