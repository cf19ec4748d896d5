"""Token ids of a corpus in binary files that give any token without decoding others.

Frequent tokens have small ids, so an id is cut into chunks of a few bits, lowest first, and
the highest chunks that are zero are left out. Every level holds one chunk of each id that
reaches it, packed without gaps, and a bitmap tells which ids continue on the next level. An
id's place there is the number of set bits before it, which a directory of running counts
yields at once. A file can be mapped into memory and read at random, for example by a
training loader.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.text_batches import raw
from ledgerline.llm.token_counts import encode
from ledgerline.llm.vocabulary import byte_level_encoding, send_file, vocabulary_path
from ledgerline.session import fresh_path, read_table

END_ID = 0
# Tokens after which a file is closed at the end of the document.
FILE_TOKENS = 1 << 23
MAGIC = b"TOKENS1\n"
# After the magic: number of the task and of its file, documents, tokens, levels.
HEADER = "<8s5Q"
ID_BITS = 32
# Bits of a bitmap between two entries of its directory.
STEP = 512
# Ids packed or unpacked at once; a multiple of eight, so that each part fills whole bytes.
TOGETHER = 1 << 18


def chunk_widths(ids: np.ndarray) -> list[int]:
    """How many bits each level takes so that the ids need the least space in total.

    Cheapest ways to store the lowest 1, 2, ... bits follow from those for fewer bits: a level
    costs its width and one bit of bitmap for every id that reaches it.
    """
    lengths = np.bincount(np.frexp(ids.astype("float64"))[1], minlength=ID_BITS + 1)
    top = max(1, int(np.flatnonzero(lengths).max(initial=0)))
    reaching = lengths[::-1].cumsum()[::-1].tolist()  # ids of at least so many bits
    reaching = [len(ids), *reaching[2:], 0]  # ids that go on after so many bits
    best, came_from = [0], [0]
    for end in range(1, top + 1):
        cost, start = min((best[b] + reaching[b] * (end - b + (end < top)), b) for b in range(end))
        best.append(cost)
        came_from.append(start)
    widths = []
    while top:
        widths.append(top - came_from[top])
        top = came_from[top]
    return widths[::-1]


def _pack(values: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bits of each number, one after the other."""
    parts = (values[at:at + TOGETHER].astype("<u4").view("uint8").reshape(-1, 4) for at in range(0, len(values), TOGETHER))
    return b"".join(
        np.packbits(np.unpackbits(p, axis=1, count=width, bitorder="little"), bitorder="little").tobytes() for p in parts
    )


def _unpack(data: memoryview, width: int, count: int) -> np.ndarray:
    values = np.zeros(count, dtype="<u4")
    for at in range(0, count, TOGETHER):
        n = min(TOGETHER, count - at)
        packed = np.frombuffer(data, "uint8", (n * width + 7) // 8, at * width // 8)
        bits = np.packbits(np.unpackbits(packed, count=n * width, bitorder="little").reshape(n, width), axis=1, bitorder="little")
        values[at:at + n].view("uint8").reshape(n, 4)[:, :bits.shape[1]] = bits
    return values


def file_content(ids: np.ndarray, keys: list[int | None], ends: list[int], task: int = 0, number: int = 0) -> bytes:
    """A token file: header, document keys (with a byte for null) and ends, then the levels."""
    widths = chunk_widths(ids)
    parts = [
        struct.pack(HEADER, MAGIC, task, number, len(keys), len(ids), len(widths)),
        np.array([k or 0 for k in keys], "<i8").tobytes(), np.array(ends, "<u8").tobytes(),
        np.array([k is None for k in keys], "uint8").tobytes(),
    ]
    for level, width in enumerate(widths):
        rest = ids >> np.uint32(width)
        more = rest > 0
        last = level == len(widths) - 1
        bitmap = b"" if last else np.packbits(more, bitorder="little").tobytes()
        before = np.add.reduceat(more, np.arange(0, len(more), STEP), dtype="<u8").cumsum() if not last else np.zeros(0)
        chunks = _pack(ids, width)
        parts += [struct.pack("<4Q", width, len(ids), len(chunks), len(bitmap)), chunks, bitmap, before.astype("<u8").tobytes()]
        ids = rest[more]
    return b"".join(parts)


class TokenFile:
    """Reads a token file from bytes or a memory map.

    ``keys`` and ``ends`` describe its documents: their keys, and how many tokens there are up
    to the end of each.
    """

    def __init__(self, content):
        self.data = memoryview(content)
        magic, self.task, self.number, documents, self.n_tokens, levels = struct.unpack_from(HEADER, self.data)
        if magic != MAGIC:
            raise ValueError("not a token file")
        at = struct.calcsize(HEADER)
        keys = np.frombuffer(self.data, "<i8", documents, at).tolist()
        self.ends = np.frombuffer(self.data, "<u8", documents, at + 8 * documents).tolist()
        absent = np.frombuffer(self.data, "uint8", documents, at + 16 * documents)
        self.keys = [None if a else k for k, a in zip(keys, absent)]
        at += 17 * documents
        self.levels = []  # width, number of ids, chunks, bitmap, set bits up to the end of each step of it
        for _ in range(levels):
            width, count, chunk_bytes, bitmap_bytes = struct.unpack_from("<4Q", self.data, at)
            at += 32
            chunks, bitmap = self.data[at:at + chunk_bytes], self.data[at + chunk_bytes:at + chunk_bytes + bitmap_bytes]
            at += chunk_bytes + bitmap_bytes
            steps = -(-count // STEP) if bitmap_bytes else 0
            self.levels.append((width, count, chunks, bitmap, np.frombuffer(self.data, "<u8", steps, at)))
            at += 8 * steps

    def __getitem__(self, place: int) -> int:
        """The token at ``place`` of the file; a few bytes of each level are read."""
        if not 0 <= place < self.n_tokens:
            raise IndexError(place)
        token = shift = 0
        for width, _, chunks, bitmap, before in self.levels:
            byte, bit = divmod(place * width, 8)
            token |= (int.from_bytes(chunks[byte:byte + 8], "little") >> bit & (1 << width) - 1) << shift
            if not len(bitmap) or not bitmap[place // 8] >> place % 8 & 1:
                break
            step, inside = divmod(place, STEP)
            earlier = int.from_bytes(bitmap[step * STEP // 8:(place + 7) // 8], "little") & (1 << inside) - 1
            place = earlier.bit_count() + (int(before[step - 1]) if step else 0)
            shift += width
        return token

    def ids(self) -> np.ndarray:
        """All tokens of the file."""
        tokens = np.zeros(self.n_tokens, dtype="<u4")
        places, shift = slice(None), 0
        for width, count, chunks, bitmap, _ in self.levels:
            tokens[places] |= _unpack(chunks, width, count) << np.uint32(shift)
            if len(bitmap):
                more = np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, "uint8"), count=count, bitorder="little"))
                places = more if isinstance(places, slice) else places[more]
                shift += width
        return tokens


def write_token_files(
    documents: DataFrame, folder: str, path: str, key: str = "doc_id", text: str = "text",
    end_id: int = END_ID, file_tokens: int = FILE_TOKENS,
) -> None:
    """Encodes all texts with the vocabulary file at ``path`` and stores their ids below the new ``folder``.

    Documents stand in ascending order of ``key``, an integer, each closed by ``end_id``. The
    texts are sorted once over all tasks; each task writes its share into files of about
    ``file_tokens`` tokens, of whole documents. Null and empty texts have only the closing id.
    Documents without a key come first, and those that repeat one follow each other in the
    order of their texts' hashes. An empty table gives no token files. Other columns are ignored.
    """
    vocabulary = send_file(documents.sparkSession, path)
    chosen = documents.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    # Row numbers let many copies of a row be dealt to several tasks.
    order = ["key", "hash", "row"]
    placed = chosen.select("*", F.xxhash64("text").alias("hash"), F.monotonically_increasing_id().alias("row"))
    ordered = placed.repartitionByRange(*order).sortWithinPartitions(*order).select("key", "text")

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, task, number = byte_level_encoding(vocabulary.value), TaskContext.get().partitionId(), 0
        keys, ends, parts, size = [], [], [], 0

        def closed() -> pa.RecordBatch:
            content = file_content(np.concatenate(parts), keys, ends, task, number)
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], names=["content"])

        for batch in batches:
            for name, value in zip(batch.column("key").to_pylist(), raw(batch.column("text"))):
                ids = np.concatenate([*encode(encoding, value), [end_id]]).astype("<u4")
                keys.append(name)
                parts.append(ids)
                size += len(ids)
                ends.append(size)
                if size >= file_tokens:
                    yield closed()
                    keys, ends, parts, size, number = [], [], [], 0, number + 1
        if keys:
            yield closed()

    # The text writer passes bytes on as they are and ends each file with a line break.
    files = ordered.mapInArrow(store, "content binary").select(F.col("content").cast("string"))
    files.write.option("maxRecordsPerFile", 1).mode("errorifexists").text(folder)


def _before(size: str, order: str, *by: str) -> Column:
    """The sum of ``size`` over the rows before this one."""
    earlier = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(size).over(earlier), F.lit(0))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files below ``folder``: ``key``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the tokens of all documents before it, in all files. ``ids`` are
    little-endian unsigned 32-bit integers, the closing one included.
    """
    contents = spark.read.format("binaryFile").load(folder).where(F.col("length") > 1).select("content")

    def headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [struct.unpack_from(HEADER, c.as_buffer()) for c in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[i] for f in found], pa.int64()) for i in (1, 2, 4)], names=["task", "number", "size"]
            )

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                file = TokenFile(content.as_buffer())
                ids = file.ids()
                starts = [0, *file.ends[:-1]]
                for at in range(0, len(starts), 1000):
                    some = slice(at, at + 1000)
                    columns = [
                        pa.array(file.keys[some], pa.int64()),
                        pa.array(starts[some], pa.int64()),
                        pa.array([ids[a:b].tobytes() for a, b in zip(starts[some], file.ends[some])], pa.binary()),
                    ]
                    place = [pa.array([n] * len(columns[0]), pa.int64()) for n in (file.task, file.number)]
                    yield pa.RecordBatch.from_arrays([*place, *columns], names=["task", "number", "key", "inside", "ids"])

    sizes = contents.mapInArrow(headers, "task bigint, number bigint, size bigint")
    # Files before one: earlier tasks' in total, then the task's own.
    tasks = sizes.groupBy("task").agg(F.sum("size").alias("all")).select("task", _before("all", "task").alias("earlier"))
    firsts = sizes.join(tasks, "task").select(
        "task", "number", (F.col("earlier") + _before("size", "number", "task")).alias("first")
    )
    documents = contents.mapInArrow(texts, "task bigint, number bigint, key bigint, inside bigint, ids binary")
    # One short row for every file of millions of tokens.
    return documents.join(F.broadcast(firsts), ["task", "number"]).select(
        "key", (F.col("first") + F.col("inside")).alias("start"), (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids"
    )


def token_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document lies in the corpus's token files, with a checksum of its ids, as read back."""
    stored = fresh_path(spark, "tokens")
    write_token_files(read_table(spark, folder, "documents"), stored, vocabulary_path("byte_bpe_50k.json"))
    return read_token_files(spark, stored).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
