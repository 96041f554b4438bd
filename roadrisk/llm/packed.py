"""Token ids in bit-packed files.

Every id takes the fewest bits that hold the vocabulary (16 for 49,408 ids).
Documents lie in ascending ``doc_id`` order: file by file, and in each file
block by block.  A block holds whole documents, about ``BLOCK_IDS`` ids:

    magic "TPK1", bits per id, documents, ids   (4 bytes, then 3 uint32)
    doc_id of each document                     (int64)
    whether doc_id is NULL, for each document   (uint8)
    ids of each document                        (uint32)
    the ids, packed, lowest bit first           (uint8)

After the blocks comes an index: the byte offset of every block and the ids
in blocks before it (uint64 pairs), then the file's place in the order, the
number of blocks (uint32 each) and "TPKX".  A reader of one document seeks
through the index and unpacks a single block with numpy.  All numbers are
little-endian.  Spark's text writer puts a line feed after each block and
after the index, so the files are committed like any Spark output, on any
file system Spark reaches.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from struct import pack as pack_ids

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import run_dir, ship_package
from .pieces import PieceIds, runs, split_ids

BLOCK_IDS = 1 << 16
MARKS = ".,!?;:#%&*$|"

# Letters before this one are letters in every version of Unicode.
LATIN_END = "\u0250"

HEADER = struct.Struct("<4sIII")
FOOTER = struct.Struct("<II4s")

DOC_FIELDS = "doc_id long, file int, start_in_file long, n_tokens long, ids_crc32 long"


def _overlaps(bits: int) -> list[tuple[int, int, int]]:
    """Eight ids of ``bits`` bits fill ``bits`` bytes.  Which id overlaps which
    byte, and how many bits the id starts after the byte."""
    return [(i, byte, i * bits - 8 * byte) for i in range(8) for byte in range(bits)
            if -bits < i * bits - 8 * byte < 8]


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, eight ids at a time."""
    eights = np.zeros((-(-len(ids) // 8), 8), np.uint32)
    eights.reshape(-1)[:len(ids)] = ids
    out = np.zeros((len(eights), bits), np.uint8)
    for i, byte, late in _overlaps(bits):
        column = eights[:, i]
        out[:, byte] |= (column << late if late > 0 else column >> -late).astype(np.uint8)
    return out.tobytes()[:-(-len(ids) * bits // 8)]


def unpack(packed: bytes | memoryview, n: int, bits: int) -> np.ndarray:
    """The ``n`` ids that ``pack`` stored."""
    eights = np.zeros((-(-n // 8), bits), np.uint8)
    eights.reshape(-1)[:len(packed)] = np.frombuffer(packed, np.uint8)
    out = np.zeros((len(eights), 8), np.uint32)
    for i, byte, late in _overlaps(bits):
        column = eights[:, byte].astype(np.uint32)
        out[:, i] |= column >> late if late > 0 else column << -late
    return out.reshape(-1)[:n] & np.uint32((1 << bits) - 1)


class WordEncoder:
    """Encodes texts with a tokenizer that lowers letters, drops white space
    and separates letters from marks, so that words can be encoded one by one
    and their ids remembered."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings are ordinary text
        self.bits = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.words = PieceIds(self._word_ids)

    def _word_ids(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of new words, one after the other, and how many each has.

        Words of letters, with or without marks after them, are encoded 500 at a
        time as one text.  Letters and marks are separate tokens, each of at least
        one id that ends it, so if there are as many ends as tokens, the ends tell
        the words apart.  Other words are encoded one by one."""
        texts = b" ".join(words).decode().split(" ")
        stems = [text.rstrip(MARKS) for text in texts]
        tokens = 1 + np.fromiter(map(str.__ne__, stems, texts), np.int64, len(texts))
        joined = np.fromiter((stem.isalpha() and (stem[-1] < LATIN_END or stem == text)
                              for stem, text in zip(stems, texts)), bool, len(texts))
        places = np.flatnonzero(joined)
        groups = [places[at:at + 500] for at in range(0, len(places), 500)]
        starts, sizes = np.zeros((2, len(texts)), np.int64)
        flat, n = [], 0
        for group, found in zip(groups, self._encoded(
                [" ".join([texts[i] for i in group.tolist()]) for group in groups])):
            ends = np.flatnonzero(self.ends_word[found]) + 1
            last = np.cumsum(tokens[group])
            if len(ends) != last[-1]:
                joined[group] = False
                continue
            ends = ends[last - 1]
            sizes[group] = np.diff(ends, prepend=0)
            starts[group] = n + ends - sizes[group]
            flat.append(found)
            n += len(found)
        others = np.flatnonzero(~joined).tolist()
        for i, found in zip(others, self._encoded([texts[i] for i in others])):
            starts[i], sizes[i] = n, len(found)
            flat.append(found)
            n += len(found)
        return runs(np.concatenate(flat), starts, sizes), sizes

    def _encoded(self, texts: list[str]) -> Iterator[np.ndarray]:
        for at in range(0, len(texts), 5_000):
            for found in self.tokenizer.encode_batch_fast(texts[at:at + 5_000],
                                                          add_special_tokens=False):
                yield np.array(found.ids, "<u4")

    def encode(self, texts: list[str | None], end_id: int) -> list[bytes]:
        """Packed 32-bit ids of each text, ``end_id`` last."""
        end = pack_ids("<I", end_id)
        words = ((text or "").encode().lower().split() for text in texts)
        return [ids + end for ids in split_ids(*self.words.of(words))]


@lru_cache(maxsize=2)
def load_encoder(path: str) -> WordEncoder:
    """The word encoder of a tokenizer file, loaded once per Python worker."""
    # Spark's tasks use all cores already; more threads only take turns.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(path)


def block(doc_ids: list[int | None], docs: list[bytes], bits: int) -> bytes:
    """One block of the file format; ``docs`` holds each document's 32-bit ids."""
    ids = np.frombuffer(b"".join(docs), "<u4")
    return b"".join((
        HEADER.pack(b"TPK1", bits, len(docs), len(ids)),
        np.array([i or 0 for i in doc_ids], "<i8").tobytes(),
        np.array([i is None for i in doc_ids], np.uint8).tobytes(),
        np.array([len(d) // 4 for d in docs], "<u4").tobytes(), pack(ids, bits)))


def read_block(data: memoryview, at: int) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """The block at byte ``at``: doc ids, ids per document, and all ids."""
    _, bits, n_docs, n_ids = HEADER.unpack_from(data, at)
    at += HEADER.size
    doc_ids = np.frombuffer(data, "<i8", n_docs, at).tolist()
    missing = np.frombuffer(data, np.uint8, n_docs, at + 8 * n_docs)
    sizes = np.frombuffer(data, "<u4", n_docs, at + 9 * n_docs)
    packed = data[at + 13 * n_docs:at + 13 * n_docs + -(-n_ids * bits // 8)]
    return ([None if m else i for i, m in zip(doc_ids, missing)], sizes,
            unpack(packed, n_ids, bits))


def file_index(file: int, blocks: list[tuple[int, int]]) -> bytes:
    """The index that ends a file."""
    return np.array(blocks, "<u8").tobytes() + FOOTER.pack(file, len(blocks), b"TPKX")


def read_index(data: memoryview) -> tuple[int, np.ndarray]:
    """A file's place in the order, and (byte offset, ids before) per block."""
    end = len(data) - 1 - FOOTER.size
    file, n_blocks, magic = FOOTER.unpack_from(data, end)
    if magic != b"TPKX":
        raise ValueError("not a complete packed token file")
    return file, np.frombuffer(data, "<u8", 2 * n_blocks, end - 16 * n_blocks).reshape(-1, 2)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode ``docs(doc_id, text)`` and write packed token files to the new
    folder ``path``.  NULL texts count as empty; each document ends with
    ``end_id``.  NULL doc ids come first; documents of equal ids are ordered
    by a hash of their text."""
    ship_package(docs.sparkSession)
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ranged = (docs.select("doc_id", "text").repartitionByRange(*order)
              .sortWithinPartitions(*order))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_path)
        doc_ids, held, n, at, before, index = [], [], 0, 0, 0, []

        def flush():
            nonlocal doc_ids, held, n, at, before
            data = block(doc_ids, held, encoder.bits)
            index.append((at, before))
            at, before = at + len(data) + 1, before + n
            doc_ids, held, n = [], [], 0
            return pa.record_batch([pa.array([data], pa.binary())], ["block"])

        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                encoded = encoder.encode(part.column("text").to_pylist(), end_id)
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoded):
                    doc_ids.append(doc_id)
                    held.append(ids)
                    n += len(ids) // 4
                    if n >= BLOCK_IDS:
                        yield flush()
        if held:
            yield flush()
        if index:
            tail = file_index(TaskContext.get().partitionId(), index)
            yield pa.record_batch([pa.array([tail], pa.binary())], ["block"])

    (ranged.mapInArrow(blocks, "block binary").select(F.col("block").cast("string"))
     .write.option("maxRecordsPerFile", 0).option("compression", "none").text(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the packed token files in ``path``: ``doc_id``,
    its file's place in the order, the ids before it in the file, its ids (the
    end id included) and their CRC-32 as little-endian 32-bit integers."""
    import zlib
    ship_package(spark)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                data = memoryview(content.as_buffer())
                file, index = read_index(data)
                for at, before in index.tolist():
                    doc_ids, sizes, ids = read_block(data, at)
                    ends = np.cumsum(sizes, dtype=np.int64)
                    raw = memoryview(ids.astype("<u4").tobytes())
                    crc = [zlib.crc32(raw[4 * (e - s):4 * e])
                           for s, e in zip(sizes.tolist(), ends.tolist())]
                    yield pa.record_batch([
                        pa.array(doc_ids, pa.int64()), pa.array([file] * len(crc), pa.int32()),
                        pa.array(before + ends - sizes), pa.array(sizes.astype(np.int64)),
                        pa.array(crc, pa.int64())],
                        ["doc_id", "file", "start_in_file", "n_tokens", "ids_crc32"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(documents, DOC_FIELDS)


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """Where each document of the packed token files in ``path`` lies in the
    whole sequence of ids: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids_crc32``."""
    listed = run_dir(spark, "token-positions")
    read_token_files(spark, path).write.parquet(listed)
    docs = spark.read.parquet(listed)
    # One row per file, not per document.
    files = docs.groupBy("file").agg(F.sum("n_tokens").alias("ids"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("first"))
    return docs.join(starts, "file").select(
        "doc_id", (F.col("first") + F.col("start_in_file")).alias("start"), "n_tokens",
        "ids_crc32")
