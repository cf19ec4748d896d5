"""Public tokenizer vocabularies for use inside tasks.

A vocabulary file is read where the job is built and sent to the workers, so only that
process needs it. Texts are encoded by ``tiktoken``, which gives the ids that the
``tokenizers`` library gives for the same file at several times its speed.
"""

from __future__ import annotations

import json
import os

import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

# How byte-level BPE splits text before merging: contractions, words, numbers, other characters, white space.
PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)


def vocabulary_path(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def send_file(spark: SparkSession, path: str) -> Broadcast:
    """The bytes of a vocabulary file, a few megabytes, for all workers."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def byte_level_encoding(content: bytes) -> tiktoken.Encoding:
    """The encoding of a byte-level BPE ``tokenizer.json``; its added tokens are recognised inside texts."""
    stored = json.loads(content)
    # The file writes printable Latin-1 bytes as themselves and the others as characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    added = {token["content"]: token["id"] for token in stored["added_tokens"]}
    ranks = {
        bytes(byte_of[c] for c in piece): rank
        for piece, rank in stored["model"]["vocab"].items() if piece not in added
    }
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)
