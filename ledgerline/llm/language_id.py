"""Language identification with unigram models over a fixed public vocabulary.

Every language has a probability for each vocabulary piece. A word can be cut into
pieces in many ways; its probability is the sum over all of them, which a forward pass
over its bytes computes without listing them. A text is the product of its words, with A-Z
in lower case, and the language that makes it most probable wins.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.text_batches import by_bytes, raw
from ledgerline.llm.token_counts import encode
from ledgerline.llm.vocabulary import PATTERN, send_file, vocabulary_path
from ledgerline.session import read_table

UNKNOWN = "und"
# Added to every count, so that a piece unseen in a language stays possible.
SMOOTHING = 0.1
# Bytes of a word after which its sums are scaled anew, so that small chances don't vanish.
STRIDE = 16
# Pieces up to this size fit one machine word and are looked up for all words at once.
PIECE_BYTES = 8
# Words whose scores a task remembers before it starts anew.
REMEMBERED = 200_000
# Words scored in one forward pass, and bytes of text whose words are looked up together.
TOGETHER = 5_000
SLICE_BYTES = 4 << 20
# Letters, and number signs such as fractions, which are told apart afterwards.
LETTER = re.compile(r"[^\W\d_]")
ASCII_LETTER = re.compile(rb"[A-Za-z]")


@dataclass
class LanguageModel:
    """Piece probabilities: ``pieces[piece][i]`` for ``languages[i]``; at most vocabulary times languages numbers."""

    languages: list[str]
    pieces: dict[bytes, list[float]]


def train(documents: DataFrame, path: str, text: str = "text", language: str = "lang") -> LanguageModel:
    """Learns piece probabilities from all texts with a non-null ``language``.

    Each task counts the pieces of its texts under the rank file at ``path`` and passes on one
    row per language and piece. Without such texts the model has no language.
    """
    vocabulary = send_file(documents.sparkSession, path)
    labelled = documents.where(F.col(language).isNotNull()).select(
        F.col(language).cast("string").alias("language"), F.col(text).alias("text")
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, counts = None, {}
        for batch in batches:
            encoding = encoding or _rank_encoding(vocabulary.value)
            for name, value in zip(batch.column("language").to_pylist(), raw(batch.column("text"))):
                if name not in counts:
                    counts[name] = np.zeros(encoding.max_token_value + 1, dtype="int64")
                for ids in encode(encoding, value.lower()):
                    np.add.at(counts[name], ids, 1)
        for name, row in counts.items():
            seen = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(seen), pa.string()), pa.array(seen, pa.int64()), pa.array(row[seen])],
                names=["language", "piece", "n"],
            )

    rows = (
        labelled.mapInArrow(count, "language string, piece bigint, n bigint")
        .groupBy("language", "piece").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(rows["language"].unique())
    if not languages:
        return LanguageModel([], {})
    ranks = _ranks(vocabulary.value)
    by_rank = {rank: piece for piece, rank in ranks.items()}
    table = np.full((len(ranks) + 1, len(languages)), SMOOTHING)
    for i, name in enumerate(languages):
        mine = rows[rows["language"] == name]
        table[mine["piece"].to_numpy(), i] += mine["n"].to_numpy()
    table /= table.sum(axis=0)
    # Single bytes keep every word possible; other pieces that no language has would add nothing.
    kept = {int(p) for p in rows["piece"].unique()} | {rank for piece, rank in ranks.items() if len(piece) == 1}
    return LanguageModel(languages, {by_rank[p]: table[p].tolist() for p in sorted(kept)})


def _ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, content.splitlines())}


def _rank_encoding(content: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=_ranks(content), special_tokens={})


class Scorer:
    """Scores texts under a model, remembering words."""

    def __init__(self, model: LanguageModel):
        self.languages = model.languages
        self.place: dict[bytes, int] = {}
        self.table = np.zeros((0, len(self.languages)))
        # For each short length, the pieces as sorted numbers with their chances, and a row of zeros for no piece.
        self.pieces = []
        for size in range(1, PIECE_BYTES + 1):
            known = sorted((int.from_bytes(p, "big"), c) for p, c in model.pieces.items() if len(p) == size)
            chances = np.zeros((len(known) + 1, len(self.languages)))
            chances[:-1] = np.array([c for _, c in known]).reshape(len(known), len(self.languages))
            self.pieces.append((np.array([k for k, _ in known], dtype="uint64"), chances))
        # Longer pieces by their first bytes. Words hold no white space but the one before them.
        self.long: dict[int, list[tuple[bytes, np.ndarray]]] = {}
        for piece, chance in model.pieces.items():
            if len(piece) > PIECE_BYTES and not re.search(rb"\s", piece[1:]):
                head = int.from_bytes(piece[:PIECE_BYTES], "big")
                self.long.setdefault(head, []).append((piece, np.array(chance)))
        self.heads = np.array(sorted(self.long), dtype="uint64")
        self.longest = max([PIECE_BYTES, *(len(piece) for found in self.long.values() for piece, _ in found)])

    def words(self, words: list[bytes]) -> np.ndarray:
        """Log probability of each word in each language, summed over all its segmentations.

        The forward pass runs over many words at once, ``STRIDE`` bytes at a time. What reaches
        beyond these bytes is carried on to the next ones.
        """
        order = np.array(sorted(range(len(words)), key=lambda i: -len(words[i])), dtype="int64")
        logs = np.zeros((len(words), len(self.languages)))
        reached = np.zeros((self.longest, len(words), len(self.languages)))
        reached[:1] = 1
        at = 0
        while len(order):
            left = np.array([len(words[i]) - at for i in order])
            forward = self.stride([words[i][at:at + STRIDE + self.longest] for i in order], left, reached)
            going = int(np.searchsorted(-left, -STRIDE, side="left"))
            logs[order[going:]] += np.log(forward[left[going:], np.arange(going, len(order))])
            reached = forward[STRIDE:, :going]
            scale = reached.max(axis=0, initial=0)
            reached = reached / scale
            order = order[:going]
            logs[order] += np.log(scale)
            at += STRIDE
        return logs

    def stride(self, parts: list[bytes], left: np.ndarray, reached: np.ndarray) -> np.ndarray:
        """Sums that reach each place of ``parts``, the longest first, from their first ``STRIDE`` places.

        ``left`` are the bytes left of each word, and ``reached`` the sums so far.
        """
        width = STRIDE + PIECE_BYTES
        letters = np.frombuffer(b"".join([p[:width].ljust(width, b"\0") for p in parts]), dtype="uint8").reshape(-1, width)
        forward = np.zeros((STRIDE + self.longest, *reached.shape[1:]))
        forward[:self.longest] = reached
        for start in range(min(STRIDE, left[0])):
            ahead = np.ascontiguousarray(letters[:, start:start + PIECE_BYTES]).view(">u8")[:, 0].astype("uint64")
            for size, (known, chances) in enumerate(self.pieces, 1):
                # Longer words come first, so those that reach this far are the first rows.
                rows = int(np.searchsorted(-left, -(start + size), side="right"))
                if not rows or not len(known):
                    continue
                piece = ahead[:rows] >> np.uint64(8 * (PIECE_BYTES - size))
                at = np.searchsorted(known, piece)
                at[known[np.minimum(at, len(known) - 1)] != piece] = len(known)
                forward[start + size, :rows] += forward[start, :rows] * chances[at]
            rows = int(np.searchsorted(-left, -(start + PIECE_BYTES), side="left"))
            for row in np.flatnonzero(np.isin(ahead[:rows], self.heads)):
                for piece, chance in self.long[int(ahead[row])]:
                    if parts[row].startswith(piece, start):
                        forward[start + len(piece), row] += forward[start, row] * chance
        return forward

    def remember(self, words: set[bytes]) -> None:
        """Scores the words that are new, a bounded number at a time."""
        if len(self.place) > REMEMBERED:
            self.place.clear()
            self.table = self.table[:0]
        new = list(words.difference(self.place))
        scores = [self.table]
        for start in range(0, len(new), TOGETHER):
            some = new[start:start + TOGETHER]
            scores.append(self.words([b" " + w for w in some]))
            self.place.update(zip(some, range(len(self.place), len(self.place) + len(some))))
        self.table = np.concatenate(scores)

    def texts(self, texts: list[bytes]) -> list[tuple[str, float]]:
        """The most probable language of each text and its share of the probability of all."""
        if not self.languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        split = [t.lower().split() for t in texts]
        self.remember(set().union(*split))
        return [self.best(t, words) for t, words in zip(texts, split)]

    def best(self, text: bytes, words: list[bytes]) -> tuple[str, float]:
        if not ASCII_LETTER.search(text) and not any(
            found[0].isalpha() for found in LETTER.finditer(text.decode("utf-8", "replace"))
        ):
            return UNKNOWN, 0.0
        scores = self.table[[self.place[w] for w in words]].sum(axis=0)
        best = int(scores.argmax())
        return self.languages[best], float(1 / np.exp(scores - scores[best]).sum())


def identify(text: Column, spark: SparkSession, model: LanguageModel) -> Column:
    """``struct(language, score)`` of a text: the most probable language and its posterior, 0 to 1.

    Texts that are null or have no letter, and all texts under a model without languages,
    are ``und`` with score 0.
    """
    sent = spark.sparkContext.broadcast((model.languages, model.pieces))
    built: list[Scorer] = []  # filled once per task

    @F.arrow_udf("struct<language:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        if not built:
            built.append(Scorer(LanguageModel(*sent.value)))
        found = [
            result for part in by_bytes(texts, SLICE_BYTES) for result in built[0].texts(list(raw(part)))
        ]
        return pa.StructArray.from_arrays(
            [pa.array([l for l, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())],
            names=["language", "score"],
        )

    return predict(text)


def held_out(key: str = "doc_id") -> Column:
    """One document in three, by the checksum of its id, is never learned from."""
    return F.crc32(F.col(key).cast("string")) % 3 == 1


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = train(documents.where(~held_out()), vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    found = documents.select("doc_id", held_out().alias("held_out"), identify(F.col("text"), spark, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")
