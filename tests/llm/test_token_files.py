"""Token files against the tokenizer's own ids, read whole and token by token."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerline.llm import token_files
from ledgerline.llm.vocabulary import vocabulary_path
from ledgerline.session import fresh_path

BPE = "byte_bpe_50k.json"


@pytest.mark.parametrize("ids", [
    [0], [0] * 20, [5, 0, 7], [2**32 - 1, 0, 1], list(range(3000)), [50256] * 513,
    np.random.default_rng(3).zipf(1.3, 5000).clip(0, 50000).tolist(),
])
def test_any_token_is_found(ids):
    file = token_files.TokenFile(token_files.file_content(np.array(ids, "<u4"), [None, 4], [1, len(ids)]) + b"\n")
    assert file.ids().tolist() == ids
    assert [file[i] for i in range(len(ids))] == ids
    assert (file.keys, file.ends) == ([None, 4], [1, len(ids)])
    with pytest.raises(IndexError):
        file[len(ids)]


def test_widths_need_the_least_space():
    ids = np.array([1] * 50 + [200] * 30 + [40000] * 9, "<u4")

    def space(widths):
        total, at = 0, 0
        for i, width in enumerate(widths):
            total += int((ids >= 2**at).sum() if at else len(ids)) * (width + (i < len(widths) - 1))
            at += width
        return total

    def ways(bits):
        return [[w, *rest] for w in range(1, bits + 1) for rest in ways(bits - w)] if bits else [[]]

    assert space(token_files.chunk_widths(ids)) == min(map(space, ways(16)))


def test_documents_come_back_in_order(spark):
    texts = ["b c", None, "", "a <|endoftext|> é😀\n", "word " * 5000, "x", "x", "again"]
    keys = [5, 1, 9, -3, 7, 2, 2, None]
    frame = spark.createDataFrame([(k, t, "n", 1) for k, t in zip(keys, texts)], "doc_id long, text string, ids string, task int")
    folder = fresh_path(spark, "tokens")
    token_files.write_token_files(frame.repartition(3), folder, vocabulary_path(BPE), file_tokens=4)
    tokenizer = Tokenizer.from_file(vocabulary_path(BPE))
    start, expected = 0, []
    for k, t in sorted(zip(keys, texts), key=lambda r: (r[0] is not None, r[0])):
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [token_files.END_ID]
        expected.append((k, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    found = token_files.read_token_files(spark, folder)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[1]) == expected
    files = [np.memmap(p, "uint8", "r") for p in Path(folder).glob("part-*") if p.stat().st_size > 1]
    assert len(files) > 2 and sum(token_files.TokenFile(f).n_tokens for f in files) == start


def test_empty_tables_give_no_documents(spark):
    folder = fresh_path(spark, "tokens")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder, vocabulary_path(BPE))
    assert token_files.read_token_files(spark, folder).count() == 0


def test_report_counts_all_tokens(spark, sf0001):
    rows = sorted(token_files.token_file_report(spark, sf0001).collect())
    assert [r["start"] for r in rows] == np.cumsum([0, *[r["n_tokens"] for r in rows]])[:-1].tolist()
    documents = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    assert [r["doc_id"] for r in rows] == sorted(documents)
    tokenizer = Tokenizer.from_file(vocabulary_path(BPE))
    for r in rows[:50]:
        assert r["n_tokens"] == len(tokenizer.encode(documents[r["doc_id"]] or "", add_special_tokens=False).ids) + 1
