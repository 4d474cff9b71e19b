"""Token ids in compact binary files, written and read by tasks.

A file holds the ids of consecutive documents, cut into chunks of fixed size.
Each chunk is transposed: the lowest bytes of all its ids come first, then the
second bytes, and so on, and each of these planes is compressed with zstandard
by itself.  High planes of small ids are nearly constant and take no room.

    chunk planes ... | index (zstandard) | length of the index, 8 bytes | "TOKPLANE"

The index has, as little-endian 64-bit integers, the numbers of documents and
chunks, the doc_ids, the token counts, and for each chunk the sizes of its four
planes.  So one document can be read without the chunks before it.

Documents stand in ascending doc_id order, in each file and from one file to
the next.  A null or empty text has only the end id.  A task that runs again
writes a new file, and only files of finished tasks are listed, so a lost
executor leaves no gap and no repeat.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcube.llm.storage import open_folder
from starcube.llm.texts import slices
from starcube.session import fresh_path, materialize

MAGIC = b"TOKPLANE"
CHUNK = 1 << 16
END_ID = 1
_WORDS_HELD = 1 << 21
_SLICE_BYTES = 8 << 20


class WordEncoder:
    """Ids of texts, word by word.

    The tokenizer ignores case and never joins what white space parts, nor
    letters with the marks after them, so the ids of a text are those of its
    words in lower case, without their closing marks, and of the marks.  Each
    is encoded once and then looked up; the table starts anew when it is full.
    Texts that may hold special tokens ("<|...|>") keep case and marks.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.bar, = self.tokenizer.encode("|", add_special_tokens=False).ids
        self._clear()

    def _clear(self) -> None:
        self.words = pa.array([], pa.string())
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int32)

    def _learn(self, words: pa.Array) -> None:
        """Add words to the table.  Those without a bar go through the tokenizer as long texts, with a bar after each."""
        barred = pc.match_substring(words, "|")
        for group, size in ((words.filter(pc.invert(barred)), 256), (words.filter(barred), 1)):
            listed, after = group.to_pylist(), " |" if size > 1 else ""
            texts = [" | ".join(listed[k:k + size]) + after for k in range(0, len(listed), size)]
            found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            ids = np.fromiter(chain.from_iterable(found), np.uint32)
            if size > 1:
                ends = np.flatnonzero(ids == self.bar) - np.arange(len(listed))
                ids = ids[ids != self.bar]
            else:
                ends = np.cumsum([len(x) for x in found])
            self.words = pa.concat_arrays([self.words, group])
            self.ends = np.concatenate([self.ends, self.ends[-1] + ends.astype(np.int32)])
            self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text closed by the end id, and the number of ids of each text."""
        texts = pc.fill_null(texts, "")
        plain = pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-z0-9])([.,!?%&$#*|]+\s)", r"\1 \2")
        split = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, "<|"), texts, plain))
        words = split.flatten().dictionary_encode()
        if len(self.words) > _WORDS_HELD:
            self._clear()
        self._learn(words.dictionary.filter(pc.invert(pc.is_in(words.dictionary, value_set=self.words))))
        places = pc.index_in(words.dictionary, value_set=self.words).take(words.indices)
        found = pa.ListArray.from_arrays(self.ends, self.ids).take(places)
        ends = np.asarray(found.offsets)[np.cumsum(np.asarray(split.value_lengths()))]
        return np.insert(np.asarray(found.flatten()), ends, END_ID), np.diff(ends, prepend=0) + 1


class TokenFileWriter:
    def __init__(self, file):
        self.file, self.waiting, self.left = file, [], 0
        self.doc_ids: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []
        self.planes: list[list[int]] = []
        self.compressor = zstandard.ZstdCompressor(level=3)

    def add(self, doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_ids)
        self.counts.append(counts)
        self.waiting.append(ids)
        self.left += len(ids)
        if self.left >= CHUNK:
            ids = np.concatenate(self.waiting)
            whole = len(ids) - len(ids) % CHUNK
            for start in range(0, whole, CHUNK):
                self._write(ids[start:start + CHUNK])
            self.waiting, self.left = [ids[whole:]], len(ids) - whole

    def _write(self, ids: np.ndarray) -> None:
        planes = [self.compressor.compress(np.ascontiguousarray(p).tobytes()) for p in ids.astype("<u4").view(np.uint8).reshape(-1, 4).T]
        self.planes.append([self.file.write(p) and len(p) for p in planes])

    def close(self) -> None:
        if self.left:
            self._write(np.concatenate(self.waiting))
        doc_ids, counts = np.concatenate(self.doc_ids), np.concatenate(self.counts)
        index = np.concatenate([[len(doc_ids), len(self.planes)], doc_ids, counts, np.ravel(self.planes)]).astype("<i8")
        packed = self.compressor.compress(index.tobytes())
        self.file.write(packed + len(packed).to_bytes(8, "little") + MAGIC)
        self.file.close()


class TokenFile:
    """Random access to one token file."""

    def __init__(self, file):
        self.file, size = file, file.size()
        tail = file.read_at(16, size - 16)
        if tail[8:] != MAGIC:
            raise ValueError("not a token file")
        length = int.from_bytes(tail[:8], "little")
        index = np.frombuffer(zstandard.decompress(file.read_at(length, size - 16 - length)), "<i8")
        documents = index[0]
        self.doc_ids, self.counts = index[2:2 + documents], index[2 + documents:2 + 2 * documents]
        self.planes = index[2 + 2 * documents:].reshape(-1, 4)
        self.starts = np.concatenate([[0], np.cumsum(self.counts)])
        self.offsets = np.concatenate([[0], np.cumsum(self.planes.sum(axis=1))])

    def chunk(self, k: int) -> np.ndarray:
        data, ends = self.file.read_at(int(self.planes[k].sum()), int(self.offsets[k])), np.cumsum(self.planes[k])
        planes = [np.frombuffer(zstandard.decompress(data[end - size:end]), np.uint8) for size, end in zip(self.planes[k], ends)]
        return np.ascontiguousarray(np.array(planes).T).view("<u4").ravel()

    def document(self, k: int) -> np.ndarray:
        """The ids of the k-th document."""
        start, end = int(self.starts[k]), int(self.starts[k + 1])
        chunks = [self.chunk(c) for c in range(start // CHUNK, -(-end // CHUNK))]
        return np.concatenate(chunks)[start % CHUNK:start % CHUNK + end - start]

    def documents(self) -> Iterator[np.ndarray]:
        """The ids of all documents in turn, reading each chunk once."""
        held, first, k = np.zeros(0, "<u4"), 0, 0
        for start, end in zip(self.starts[:-1], self.starts[1:]):
            parts = [held[start - first:]]
            while first + len(held) < end:
                first += len(held)
                held, k = self.chunk(k), k + 1
                parts.append(held)
            if len(parts) == 1:
                yield held[start - first:end - first]
            else:
                yield np.concatenate(parts)[:end - start]


def write_token_files(docs: DataFrame, tokenizer: str, folder: str) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into files under ``folder``.

    Returns one row per file: its name, the first doc_id, the number of ids in
    it, and in all files before it.  ``tokenizer`` is the path of a tokenizers
    file, readable by every task.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, tokens, first_id, name = None, 0, None, f"{uuid.uuid4().hex}.tokens"
        encoder = WordEncoder(tokenizer)
        for batch in batches:
            for first, part in slices(batch.column("text"), _SLICE_BYTES):
                if writer is None:
                    system, path = open_folder(folder)
                    writer, first_id = TokenFileWriter(system.open_output_stream(f"{path}/{name}")), batch.column("doc_id")[0].as_py()
                ids, counts = encoder.encode(part)
                writer.add(np.asarray(batch.column("doc_id"))[first:first + len(part)], counts, ids)
                tokens += len(ids)
        if writer:
            writer.close()
            yield pa.record_batch({"file": [name], "first_doc_id": [first_id], "tokens": [tokens]})

    system, path = open_folder(folder)
    system.create_dir(path, recursive=True)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    files = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        write, "file string, first_doc_id long, tokens long")
    before = Window.orderBy("first_doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return materialize(files, "token-files").withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document in ``files``, as given by :func:`write_token_files`.

    ``start`` counts the ids of all documents before it; the checksum covers
    the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with system.open_input_file(f"{path}/{row['file']}") as opened:
                    file = TokenFile(opened)
                    sums = np.fromiter((crc32(ids.tobytes()) for ids in file.documents()), np.int64, len(file.doc_ids))
                    yield pa.record_batch({"doc_id": file.doc_ids.astype(np.int64), "start": row["start"] + file.starts[:-1],
                                           "n_tokens": file.counts.astype(np.int64), "ids_crc32": sums})

    return (files.select("file", "start").repartition(max(1, files.count()))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write the token files of ``docs`` to a new folder of the cluster's shared one, and read them back."""
    folder = fresh_path(docs.sparkSession, "tokens")
    return read_token_files(write_token_files(docs, tokenizer, folder), folder)
