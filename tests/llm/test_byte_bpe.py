"""Byte-level BPE against the tiktoken library, on made-up texts."""

import os
import random

import numpy as np
import pytest
import tiktoken

from vigil.llm import byte_bpe

ODD = [None, "", " ", "  ", "a ", " a", "a  b \n\n c\x1cd　e", "it's  we'll 'tis\t 12,5 %% é日本 \U0001f600", "x" * 70_000, "ab" * 20_000 + "!" * 5000]


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks_path):
    return tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(ranks_path), special_tokens={})


def test_ids_equal_the_library(ranks_path, library):
    ranks, pick = byte_bpe.read_ranks(ranks_path), random.Random(6)
    coder, tokens = byte_bpe.ByteBpe(ranks, limit=500), {rank: token for token, rank in ranks.items()}
    texts = ["".join(pick.choice("  \n\t'aeésnthr1.,\x1c　日") for _ in range(pick.randint(0, 40))) for _ in range(5000)]
    for low in range(0, len(texts), 500):
        part = texts[low : low + 500]
        ids = coder.encode(part)
        assert [np.frombuffer(x, "<u4").tolist() for x in ids] == library.encode_ordinary_batch(part)
        assert [byte_bpe.decode_bytes(x, tokens) for x in ids] == [text.encode() for text in part]


def test_every_key_has_a_slot_of_its_own():
    keys = [str(k).encode() for k in range(3000)]
    index = byte_bpe.PerfectHash(keys)
    assert sorted(index.slots(index.hashes(keys))) == list(range(3000))


def test_encoded_rows_decode_to_their_texts(spark, ranks_path, library):
    docs = spark.createDataFrame([(k, text, "x", "x") for k, text in enumerate([*ODD, *ODD])], "doc_id bigint, text string, ids string, decoded string")
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(docs.repartition(3), ranks_path), ranks_path).collect()
    assert len(rows) == 2 * len(ODD)
    for row in rows:
        text = ODD[row.key % len(ODD)] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text) and row.decoded == text.encode()
    assert byte_bpe.encode_texts(docs.where("false"), ranks_path).count() == 0
    unknown = spark.createDataFrame([(1, b"\xff\xff\xff\x7f"), (2, None)], "key int, ids binary")
    assert [row.decoded for row in byte_bpe.decode_ids(unknown, ranks_path).collect()] == [None, None]
