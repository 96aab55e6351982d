"""Token ids in a compact binary format, written and read back by Spark.

Ids are replaced by their rank in the corpus, so that frequent tokens get small
numbers. Each number takes 1, 2, 3 or 4 bytes. The lengths stand apart from the
data, four to a control byte, so that a block is decoded with table lookups
instead of a loop over numbers. Blocks are rows of a Parquet table, in document order.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.session import fresh_work_dir, save_table

BLOCK_TOKENS = 1 << 20
_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
# Bytes per number for each control byte, and their sum.
_LENGTHS = ((np.arange(256, dtype=np.uint8)[:, None] >> _SHIFTS) & 3) + 1
_BLANK_RUN = re.compile(r" \s")
# How byte-level vocabularies write bytes: printable ones as themselves, the others as characters from U+0100 on.
_HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_SHOWN = {byte: chr(0x100 + k) for k, byte in enumerate(_HIDDEN)}


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    numbers = np.ascontiguousarray(numbers, "<u4")
    extra = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    padded = np.zeros(-(-len(numbers) // 4) * 4, np.uint8)
    padded[: len(numbers)] = extra
    control = np.bitwise_or.reduce(padded.reshape(-1, 4) << _SHIFTS, axis=1).astype(np.uint8)
    used = np.arange(4, dtype=np.uint8) <= extra[:, None]
    return control.tobytes(), numbers.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The numbers that ``pack`` packed: lengths come from a table indexed by control byte."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    out = np.zeros((count, 4), np.uint8)
    out[np.arange(4, dtype=np.uint8) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


class _Codes(dict):
    """Numbers pieces in the order of their first use and remembers which are new."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        code = self[piece] = len(self)
        self.new.append(piece)
        return code


class ChunkEncoder:
    """Encode texts with a byte-level BPE tokenizer, each distinct piece only once.

    Such a tokenizer never merges across a blank that a visible character
    follows, nor between letters and punctuation, so a text's ids are those of its
    pieces. Texts with a blank before more white space are encoded whole. At
    most ``limit`` pieces are remembered; then those used once are forgotten.
    """

    MARKS = ".,;:!?"

    def __init__(self, path: str, limit: int = 1_200_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        if self.tokenizer.normalizer is not None or "ByteLevel" not in repr(self.tokenizer.pre_tokenizer):
            raise ValueError("a byte-level tokenizer without normalization is needed")
        self.limit = limit
        self.marks = {mark: self.tokenizer.token_to_id(mark) for mark in self.MARKS}
        self.codes = _Codes()
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)
        self.uses = np.zeros(0, np.int64)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word(self, letters: str) -> list[int]:
        """The ids of a blank and a word of letters, straight from the tokenizer's model."""
        shown = letters if letters.isascii() else letters.encode().decode("latin-1").translate(_SHOWN)
        return [token.id for token in self.tokenizer.model.tokenize(_SHOWN[0x20] + shown)]

    def _learn(self) -> None:
        """Encode the pieces that are new."""
        new, self.codes.new = self.codes.new, []
        if not new:
            return
        found, others = [], []
        known, starts = len(self.starts) - 1, self.starts
        for at, piece in enumerate(new):
            if piece.isalpha():
                found.append(self._word(piece))
            elif piece[-1] in self.marks and piece[:-1].isalpha():
                stem = piece[:-1]
                code = self.codes.get(stem, known)
                ids = self.ids[starts[code] : starts[code + 1]].tolist() if code < known else self._word(stem)
                found.append([*ids, self.marks[piece[-1]]])
            else:
                others.append(at)
                found.append([])
        for at, ids in zip(others, self._ids([" " + new[at] for at in others]), strict=True):
            found[at] = ids
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        self.starts = np.concatenate([self.starts, len(self.ids) + ends])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(ends[-1]))])
        self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int64)])

    def _pick(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a row of pieces, and how many each piece has."""
        low = self.starts[codes]
        lengths = self.starts[codes + 1] - low
        ends = np.cumsum(lengths)
        return self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(low - (ends - lengths), lengths)], lengths

    def _forget(self) -> None:
        """Keep the pieces used more than once, and of those the more frequent if they are many."""
        kept = np.flatnonzero(self.uses > 1)
        if len(kept) > self.limit // 2:
            kept = np.sort(kept[np.argsort(-self.uses[kept], kind="stable")[: self.limit // 2]])
        pieces = list(self.codes)
        codes = _Codes()
        codes.update(zip([pieces[k] for k in kept], range(len(kept)), strict=True))
        ids, lengths = self._pick(kept)
        self.codes, self.ids, self.uses = codes, ids, self.uses[kept]
        self.starts = np.concatenate([[0], np.cumsum(lengths)])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.codes) > self.limit:
            self._forget()
        find, cut, heads = self.codes.__getitem__, [], []
        for text in texts:
            head, *pieces = [text] if _BLANK_RUN.search(text) or text.endswith(" ") else text.split(" ")
            heads.append(head)
            cut.append(np.fromiter(map(find, pieces), np.int64, len(pieces)))
        self._learn()
        codes = np.concatenate(cut) if cut else np.zeros(0, np.int64)
        self.uses += np.bincount(codes, minlength=len(self.uses))
        ids, lengths = self._pick(codes)
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum([0, *map(len, cut)])]
        return [
            np.concatenate([np.array(head, np.uint32), ids[low:high]])
            for head, low, high in zip(self._ids(heads), ends, ends[1:], strict=False)
        ]


@cache
def _encoder(path: str) -> ChunkEncoder:
    """One encoder for all tasks of a worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task on each core
    return ChunkEncoder(path)


def _slices(texts: list[str], chars: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Cut a batch so that each part has about ``chars`` characters; a longer text is a part of its own."""
    low, size = 0, 0
    for at, text in enumerate(texts):
        if size and size + len(text) > chars:
            yield low, at
            low, size = at, 0
        size += len(text)
    if texts:
        yield low, len(texts)


def tokenize(docs: DataFrame, tokenizer_path: str, key: str, text: str, end_id: int, width: str) -> DataFrame:
    """Rows (key, ids) with each text's ids and the end id, as numbers of the type ``width``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        end = np.array([end_id], np.uint32)
        for batch in batches:
            texts = [value or "" for value in batch.column(1).to_pylist()]
            for low, high in _slices(texts):
                ids = [np.concatenate([x, end]).astype(width).tobytes() for x in encoder.encode(texts[low:high])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), pa.array(ids, pa.binary())], names=["key", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(encode, f"key {kind}, ids binary")


def _frequency_ranks(tokens: DataFrame, width: str) -> np.ndarray:
    """Rank of each id by its count in all documents; one row per id of the vocabulary reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            rows = batch.column(0).to_pylist()
            for low in range(0, len(rows), 1000):
                own = np.bincount(np.frombuffer(b"".join(rows[low : low + 1000]), width))
                if len(own) > len(counts):
                    counts = np.concatenate([counts, np.zeros(len(own) - len(counts), np.int64)])
                counts[: len(own)] += own
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(counts[found], pa.int64())], names=["id", "n"])

    rows = tokens.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).collect()
    ranked = [row.id for row in sorted(rows, key=lambda row: (-row.n, row.id))]
    return np.array(ranked, np.uint32)


def write_token_files(
    docs: DataFrame, tokenizer_path: str, path: str | None = None, key: str = "doc_id", text: str = "text", end_id: int = 0
) -> tuple[str, np.ndarray]:
    """Encode all documents in ascending key order; returns the table's path and the ids by rank.

    A row of the table is a block of whole documents: ``part`` and ``block`` (its place), ``keys``,
    ``lengths`` (ids per document, end id included), ``control`` and ``data``.
    Null texts count as empty. Rows with equal keys stay next to each other; null keys come first.
    """
    from tokenizers import Tokenizer

    width = "<u2" if max(Tokenizer.from_file(tokenizer_path).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    tokens = save_table(tokenize(docs, tokenizer_path, key, text, end_id, width), "token-ids")
    by_rank = _frequency_ranks(tokens, width)
    ranks = np.zeros(int(by_rank.max()) + 1 if len(by_rank) else 1, np.uint32)
    ranks[by_rank] = np.arange(len(by_rank), dtype=np.uint32)
    kind = tokens.schema["key"].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block = TaskContext.get().partitionId(), 0
        keys: list[pa.Array] = []
        held: list[np.ndarray] = []
        size = 0

        def flush() -> pa.RecordBatch:
            control, data = pack(ranks[np.concatenate(held)])
            all_keys = pa.concat_arrays(keys)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()), pa.array([block], pa.int32()),
                    pa.ListArray.from_arrays(pa.array([0, len(all_keys)], pa.int32()), all_keys),
                    pa.array([[len(x) for x in held]], pa.list_(pa.int64())),
                    pa.array([control], pa.binary()), pa.array([data], pa.binary()),
                ],
                names=["part", "block", "keys", "lengths", "control", "data"],
            )

        for batch in batches:
            for at, ids in enumerate(batch.column(1).to_pylist()):
                held.append(np.frombuffer(ids, width))
                keys.append(batch.column(0).slice(at, 1))
                size += len(held[-1])
                if size >= BLOCK_TOKENS:
                    yield flush()
                    block, size = block + 1, 0
                    keys.clear()
                    held.clear()
        if held:
            yield flush()

    path = path or fresh_work_dir(docs.sparkSession, "token-files")
    schema = f"part int, block int, keys array<{kind}>, lengths array<bigint>, control binary, data binary"
    # The ids' hash spreads rows that repeat one key over several partitions.
    order = ["key", F.xxhash64("ids")]
    tokens.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(blocks, schema).write.option("compression", "zstd").parquet(path)
    return path, by_rank


def read_token_files(spark: SparkSession, path: str, by_rank: np.ndarray) -> DataFrame:
    """Decode token files: per document its key, ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``."""
    table = spark.read.parquet(path)
    kind = table.schema["keys"].dataType.elementType

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, block, keys, lengths, control, data = (batch.column(k)[row] for k in range(6))
                counts = lengths.values.to_numpy()
                ids = by_rank[unpack(control.as_buffer(), data.as_buffer(), int(counts.sum()))].astype("<u4")
                ends = np.cumsum(counts)
                checks = [zlib.crc32(ids[low:high]) for low, high in zip(ends - counts, ends, strict=True)]
                n = len(counts)
                yield pa.RecordBatch.from_arrays(
                    [
                        keys.values, pa.array(np.full(n, part.as_py(), np.int32)), pa.array(np.full(n, block.as_py(), np.int32)),
                        pa.array(ends - counts, pa.int64()), pa.array(counts, pa.int64()), pa.array(checks, pa.int64()),
                    ],
                    names=["key", "part", "block", "inside", "n_tokens", "ids_crc32"],
                )

    schema = f"key {kind.simpleString()}, part int, block int, inside bigint, n_tokens bigint, ids_crc32 bigint"
    sizes = table.select("part", "block", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    earlier_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier_blocks = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sizes.select("part", "block", F.coalesce(F.sum("n").over(earlier_blocks), F.lit(0)).alias("in_part"))
        .join(parts.select("part", F.coalesce(F.sum("n").over(earlier_parts), F.lit(0)).alias("before_part")), "part")
        .select("part", "block", (F.col("before_part") + F.col("in_part")).alias("before"))
    )
    return (
        table.select("part", "block", "keys", "lengths", "control", "data").mapInArrow(decode, schema)
        .join(starts, ["part", "block"])
        .select("key", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
    )
