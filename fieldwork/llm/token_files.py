"""Token ids of a corpus in compact binary files.

A block holds whole documents. Its distinct ids are ranked by how often the
block uses them, and each rank takes one to four bytes, so frequent ids take
one. The byte lengths stand apart, four to a control byte, and a table lookup
turns them into positions, which decodes a whole block without a loop.

Block layout, little-endian: ``BLOCK_HEADER``; document ids (int64); ids per
document (int64); token ids by rank (uint32); control bytes; rank bytes.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldwork.llm.columns import col
from fieldwork.llm.shared_files import read_files, write_files
from fieldwork.session import scratch_path
from fieldwork.tables import load_table

BLOCK_HEADER = struct.Struct("<4s4Q")  # mark, documents, ids, distinct ids, rank bytes
MARK = b"TIDS"
BLOCK_IDS = 1 << 20
FILE_BYTES = 1 << 28
NO_ID = np.iinfo(np.int64).min  # stands for a missing document id
END_ID = 2
CACHED_WORDS = 700_000
WORDS_AT_ONCE = 2000  # the tokenizer's memory grows with the text of one call, and a worker process keeps it
# Bytes taken by each of the four ranks that a control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1


class WordIds(dict):
    """Token ids of each piece of text between spaces, as little-endian 32-bit integers.

    Valid for tokenizers that drop white space and set punctuation apart, since no
    id then spans two words or a word and its full stop; ``WordIds.fits`` tells.
    Each distinct word is encoded once, until the cache is full and starts anew.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.lower = self._ids("Ab É") == self._ids("ab é")
        self.marks = {mark: self._ids(mark) for mark in ".,;:!?"}

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    @staticmethod
    def fits(tokenizer: Tokenizer) -> bool:
        one, other, mark, together, spaced = (tokenizer.encode(x, add_special_tokens=False).ids
                                              for x in ("over", "the", ".", "over the.", " over \n the. "))
        return one + other + mark == together == spaced

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text."""
        if self.lower:  # a sigma's lower case depends on its place in Python, not in the tokenizer
            texts = [text if "Σ" in text else text.lower() for text in texts]
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self) > CACHED_WORDS:
            self.clear()
        new = {word for word in set().union(*split) if word not in self}
        # Lower case can add a mark to a letter (İ), which makes a word of its own.
        ended = [word for word in new if word[-1:] in self.marks and word[:-1].lower().isalpha()]
        new.difference_update(ended)
        new.update(word for word in (word[:-1] for word in ended) if word not in self)
        plain = [word for word in new if word.lower().isalpha()]
        for start in range(0, len(plain), WORDS_AT_ONCE):
            new.difference_update(self._encode_plain(plain[start:start + WORDS_AT_ONCE]))
        new = list(new)
        for word, one in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self[word] = np.array(one.ids, "<u4").tobytes()
        self.update((word, self[word[:-1]] + self.marks[word[-1]]) for word in ended)
        return [b"".join(map(self.__getitem__, words)) for words in split]

    def _encode_plain(self, words: list[str]) -> list[str]:
        """Encode words of letters alone in one call, and return those whose ids could be told apart."""
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids, numbers = np.array(found.ids, "<u4"), np.array(found.word_ids)
        starts = np.flatnonzero(np.diff(numbers, prepend=-1))
        if len(starts) != len(words):  # letters alone make one word each for most tokenizers, not for all
            return []
        data, ends = ids.tobytes(), [*(4 * starts[1:]).tolist(), 4 * len(ids)]
        self.update(zip(words, (data[a:b] for a, b in zip((4 * starts).tolist(), ends, strict=True)), strict=True))
        return words


class WholeTexts:
    """Ids of texts whose tokenizer keeps white space."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(one.ids, "<u4").tobytes()
                for one in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> WordIds | WholeTexts:
    """The encoder for a tokenizer's JSON, kept for all tasks of a worker process."""
    tokenizer = Tokenizer.from_str(definition)
    return WordIds(tokenizer) if WordIds.fits(tokenizer) else WholeTexts(tokenizer)


def pack_block(documents: list[int | None], ids: list[bytes]) -> bytes:
    """One block with the ids of whole documents."""
    tokens = np.frombuffer(b"".join(ids), "<u4")
    counts = np.bincount(tokens)
    names = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    place = np.zeros(len(counts), dtype="<u4")
    place[names] = np.arange(len(names))
    ranks = place[tokens]
    extra = (ranks >= 1 << 8).astype(np.uint8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    quads = np.zeros(-(-len(ranks) // 4) * 4, dtype=np.uint8)
    quads[:len(ranks)] = extra
    control = (quads.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    numbers = np.array([NO_ID if x is None else x for x in documents], "<i8")
    sizes = np.array([len(x) // 4 for x in ids], "<i8")
    header = BLOCK_HEADER.pack(MARK, len(documents), len(tokens), len(names), len(data))
    return b"".join([header, numbers.tobytes(), sizes.tobytes(), names.astype("<u4").tobytes(),
                     control.tobytes(), data.tobytes()])


def unpack_block(stream: pa.NativeFile) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Document ids, ids per document and all token ids of the next block; None at the end."""
    header = stream.read(BLOCK_HEADER.size)
    if not header:
        return None
    mark, documents, tokens, distinct, size = BLOCK_HEADER.unpack(header)
    if mark != MARK:
        raise ValueError("not a token file")
    numbers, sizes = (np.frombuffer(stream.read(8 * documents), "<i8") for _ in range(2))
    names = np.frombuffer(stream.read(4 * distinct), "<u4")
    lengths = LENGTHS[np.frombuffer(stream.read(-(-tokens // 4)), np.uint8)].ravel()[:tokens]
    data = np.frombuffer(stream.read(size) + bytes(3), np.uint8)
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    ranks = data[starts].astype(np.uint32)
    for k in range(1, int(lengths.max(initial=1))):
        ranks |= np.where(lengths > k, data[starts + k], 0).astype(np.uint32) << np.uint32(8 * k)
    return numbers, sizes, names[ranks]


def write_tokens(docs: DataFrame, folder: str, tokenizer_json: str, *, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = END_ID, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Encode all texts of ``docs`` into files in ``folder``, in ascending order of ids, and return the manifest.

    ``tokenizer_json`` is the tokenizer's definition. Each document ends with
    ``end_id``; a null text is an empty one. Rows without an id come first, and
    rows with equal ids follow each other in the order of their texts. Whether
    words may be encoded apart is found out from the tokenizer itself.
    """
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bytes, int, int]]:
        encoder, end = encoder_of(tokenizer_json), np.array([end_id], "<u4").tobytes()
        numbers, ids, held = [], [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                numbers += part.column(0).to_pylist()
                new = [x + end for x in encoder.encode([text or "" for text in part.column(1).to_pylist()])]
                ids += new
                held += sum(map(len, new)) // 4
                if held >= BLOCK_IDS:
                    yield pack_block(numbers, ids), len(numbers), held
                    numbers, ids, held = [], [], 0
        if numbers:
            yield pack_block(numbers, ids), len(numbers), held

    rows = docs.select(col(id_col).cast("long").alias("doc_id"), col(text_col).alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return write_files(rows, folder, ".tokens", file_bytes, encode)


def read_tokens(manifest: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``start`` and ``ids`` of each document in the files of ``manifest``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    unsigned 32-bit integers, the end id included.
    """
    def decode(stream: pa.NativeFile, file: dict) -> Iterator[pa.RecordBatch]:
        start = file["start"]
        while block := unpack_block(stream):
            numbers, sizes, tokens = block
            ends = np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays([
                pa.array(numbers, mask=numbers == NO_ID), pa.array(start + ends - sizes),
                pa.Array.from_buffers(pa.large_binary(), len(sizes), [
                    None, pa.py_buffer(np.append(0, 4 * ends).astype("<i8")), pa.py_buffer(tokens.astype("<u4"))],
                ).cast(pa.binary())], ["doc_id", "start", "ids"])
            start += int(sizes.sum())

    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("start", F.coalesce(F.sum("items").over(before), F.lit(0)))
    return read_files(files, folder, "doc_id long, start long, ids binary", decode)


def tokenizer_definition(path: str) -> str:
    """The JSON text of a tokenizer file, read on the driver."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def token_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write the token files of ``docs``, read them back and give each document's place, size and checksum."""
    folder = scratch_path(docs.sparkSession, "tokens")
    manifest = write_tokens(docs, folder, tokenizer_definition(tokenizer_path))
    return read_tokens(manifest, folder).select(
        "doc_id", "start", F.expr("cast(octet_length(ids) div 4 as long)").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of all documents with the tokenizer in the folder that TOKENIZER_DIR names, checked by reading."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_digests(load_table(spark, data_dir, "documents"), path)
