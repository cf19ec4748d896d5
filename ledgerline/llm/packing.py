"""Packing documents into token sequences of a fixed length.

Documents stay in order. Where one sequence ends and the next begins is chosen by
dynamic programming over document and sentence ends: a sequence costs its padding,
plus a penalty if it cuts a document. Only what is longer than a sequence is cut inside. The cheapest start of a sequence that ends at a
given place is the minimum over a sliding range, which a monotone queue yields in
constant time per place.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.text_batches import raw
from ledgerline.llm.token_counts import encode
from ledgerline.llm.vocabulary import byte_level_encoding, send_file, vocabulary_path
from ledgerline.session import read_table

SEQUENCE = 2048
END_ID = 1
# Padding tokens that are worth leaving a document whole, or a sentence.
DOCUMENT_CUT = 8
SENTENCE_CUT = 24
# Of sentence ends closer together than this, one is considered.
SPACING = 16
# Tokens planned at once; what the last sequence holds is carried over to the next plan.
PLAN = 1 << 20


def choose_ends(places: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """The cheapest sequence ends among ``places`` (ascending, from 0, at most ``length`` apart).

    The first and the last place are always ends. A sequence from place ``i`` to ``j`` costs
    its padding ``length - (places[j] - places[i])`` and the penalty of cutting at ``j``.
    """
    at, penalty = places.tolist(), penalties.tolist()
    start_cost = [0] * len(at)  # cost up to a place, plus the place
    came_from = [0] * len(at)
    queue = deque([0])
    for j in range(1, len(at)):
        while at[queue[0]] < at[j] - length:
            queue.popleft()
        best = queue[0]
        came_from[j] = best
        cost = start_cost[j] = start_cost[best] + length + penalty[j]
        while queue and start_cost[queue[-1]] >= cost:
            queue.pop()
        queue.append(j)
    ends = []
    j = len(at) - 1
    while j:
        ends.append(at[j])
        j = came_from[j]
    return ends[::-1]


def places_to_cut(
    ids: np.ndarray, ends: np.ndarray, closes: np.ndarray, opens: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Places where a sequence may end, with their penalties.

    These are the ends of documents and sentences, and places ``SPACING`` apart inside
    stretches without such an end that don't fit into a sequence of ``length``.
    """
    sentence = np.flatnonzero(closes[ids[:-1]] & opens[ids[1:]]) + 1
    if len(sentence):
        sentence = sentence[np.unique(sentence // SPACING, return_index=True)[1]]
    places = np.union1d(np.union1d(sentence, ends), [0, len(ids)])
    gaps = np.diff(places)
    inside = [np.arange(places[i] + SPACING, places[i + 1], SPACING) for i in np.flatnonzero(gaps > length)]
    forced = np.concatenate(inside) if inside else np.array([], dtype="int64")
    penalties = np.where(np.isin(places, ends), 0, DOCUMENT_CUT)
    order = np.argsort(np.concatenate([places, forced]), kind="stable")
    every = np.concatenate([places, forced])[order].astype("int64")
    return every, np.concatenate([penalties, np.full(len(forced), SENTENCE_CUT)])[order].astype("int64")


def powers_of_two(start: int, end: int) -> list[int]:
    """Ends that cut ``start`` to ``end`` into sequences whose lengths are powers of two."""
    ends = []
    while start < end:
        start += 1 << ((end - start).bit_length() - 1)
        ends.append(start)
    return ends


class Packer:
    """Packs the documents of one task as they arrive."""

    def __init__(self, vocabulary: bytes, length: int, end_id: int, first_sequence: int):
        self.encoding = byte_level_encoding(vocabulary)
        size = self.encoding.max_token_value + 1
        self.closes, self.opens = np.zeros(size, bool), np.zeros(size, bool)
        for i in range(size):
            piece = self.encoding.decode_single_token_bytes(i)
            self.closes[i] = piece.rstrip(b"\"')")[-1:] in (b".", b"!", b"?") or b"\n" in piece
            self.opens[i] = piece[:1].isspace() or b"\n" in piece
        self.length, self.end_id, self.sequence = length, end_id, first_sequence
        self.keys: list = []
        self.texts: list[np.ndarray] = []  # ids of each waiting document that are not packed yet
        self.done: list[int] = []  # ids of it that are
        self.waiting = 0

    def add(self, key, text: bytes) -> None:
        self.keys.append(key)
        self.texts.append(np.concatenate([*encode(self.encoding, text), [self.end_id]]).astype("<u4"))
        self.done.append(0)
        self.waiting += len(self.texts[-1])

    def pack(self, last: bool) -> dict[str, list]:
        """The pieces of all full plans so far; with ``last``, of everything that waits."""
        ids = np.concatenate(self.texts)
        doc_ends = np.cumsum([len(t) for t in self.texts])
        places, penalties = places_to_cut(ids, doc_ends, self.closes, self.opens, self.length)
        ends = choose_ends(places, penalties, self.length)
        tail = ends[-2] if len(ends) > 1 else 0
        if not last:
            ends = ends[:-1]
        elif len(ids) - tail < self.length:
            ends[-1:] = powers_of_two(tail, len(ids))
        out: dict[str, list] = {n: [] for n in ("key", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")}
        doc = begin = doc_begin = 0
        for end in ends:
            at = begin
            while at < end:
                stop = min(end, int(doc_ends[doc]))
                done = self.done[doc]
                for name, value in (
                    ("key", self.keys[doc]), ("start", done + at - doc_begin), ("length", stop - at),
                    ("doc_tokens", done + len(self.texts[doc])), ("sequence_id", self.sequence),
                    ("offset", at - begin), ("ids", ids[at:stop].tobytes()),
                ):
                    out[name].append(value)
                at = stop
                if stop == doc_ends[doc]:
                    doc, doc_begin = doc + 1, stop
            self.sequence += 1
            begin = end
        self.keys, self.texts, self.done = self.keys[doc:], self.texts[doc:], self.done[doc:]
        if self.texts and begin > doc_begin:
            self.texts[0] = self.texts[0][begin - doc_begin:]
            self.done[0] += begin - doc_begin
        self.waiting = len(ids) - begin
        return out


def pack_documents(
    documents: DataFrame, path: str, key: str = "doc_id", text: str = "text",
    length: int = SEQUENCE, end_id: int = END_ID,
) -> DataFrame:
    """Packs all documents into sequences of at most ``length`` tokens; one row per piece.

    Every document is encoded with the vocabulary file at ``path`` and closed by ``end_id``.
    A piece has the document's ``key``, its ``start`` and ``length`` in the document's ids,
    ``doc_tokens`` of the whole document, its ``sequence_id`` and ``offset`` there, and the
    ``ids`` as little-endian unsigned 32-bit integers. Each task packs the documents it reads,
    in order, so nothing is shuffled; sequence ids are unique, not consecutive. The end of a
    task's last sequence is cut into powers of two, which need no padding. Null and empty texts
    have only the closing id; repeated rows and null keys are packed like others. Other columns
    are ignored.
    """
    vocabulary = send_file(documents.sparkSession, path)
    chosen = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = T.StructType([
        T.StructField("key", chosen.schema["key"].dataType),
        *[T.StructField(n, T.LongType()) for n in ("start", "length", "doc_tokens", "sequence_id", "offset")],
        T.StructField("ids", T.BinaryType()),
    ])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = None
        for batch in batches:
            if packer is None:
                packer = Packer(vocabulary.value, length, end_id, TaskContext.get().partitionId() << 33)
                types = [batch.schema.field("key").type, *[pa.int64()] * 5, pa.binary()]
            for name, value in zip(batch.column("key").to_pylist(), raw(batch.column("text"))):
                packer.add(name, value)
                if packer.waiting >= PLAN:
                    yield _batch(packer.pack(last=False), types)
        if packer and packer.waiting:
            yield _batch(packer.pack(last=True), types)

    return chosen.mapInArrow(pack, schema).withColumnRenamed("key", key)


def _batch(columns: dict[str, list], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(columns.values(), types)], names=list(columns))


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens lie in the packed sequences, with a checksum of each piece."""
    pieces = pack_documents(read_table(spark, folder, "documents"), vocabulary_path("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
