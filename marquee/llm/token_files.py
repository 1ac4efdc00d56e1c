"""Tokenized documents as Arrow files of equal-length sequences.

The ids of all documents, in ascending order of their ids, form one long row of
tokens that is cut into sequences of equal length.  A file is in the Arrow IPC
file format; its batches hold three columns:

- ``tokens``: a fixed-size list of ids, 16 bits each where the vocabulary allows
- ``mask``: a fixed-size list that is true for ids and false for padding, which
  only the last sequence of a file has
- ``documents``: which documents start in the sequence, and where

All lists of a column lie next to each other, so a reader maps the file into
memory and takes any sequence without copying or decoding.

Every task writes files of its own, under a name that no other attempt uses.
Only files in the returned manifest count, so a task may be repeated at any time.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.packing import word_tokens
from marquee.llm.storage import stored

MAX_WORDS = 600_000  # known to a worker, in about 150 MB
MANIFEST = "path string, task int, number int, n_documents long, n_tokens long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"
STARTS = pa.list_(pa.struct([("doc_id", pa.int64()), ("offset", pa.int32())]))


class SequenceWriter:
    """Writes documents to one file; holds at most one batch of sequences and one document."""

    def __init__(self, path: str, sequence_tokens: int, batch_sequences: int, dtype: np.dtype):
        self.width, self.room, self.dtype = sequence_tokens, sequence_tokens * batch_sequences, dtype
        self.path, self.n_documents, self.n_tokens = path, 0, 0
        self.parts: list[np.ndarray] = []
        self.held = 0
        self.starts: list[tuple[int, int | None]] = []
        self.schema = pa.schema([("tokens", pa.list_(pa.from_numpy_dtype(dtype), sequence_tokens)),
                                 ("mask", pa.list_(pa.bool_(), sequence_tokens)), ("documents", STARTS)])
        system, name = fs.FileSystem.from_uri(path)
        self.stream = system.open_output_stream(name)
        self.file = pa.ipc.new_file(self.stream, self.schema)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.starts.append((self.held, doc_id))
        self.n_documents += 1
        self.n_tokens += len(ids)
        while len(ids):
            part = ids[:self.room - self.held]
            self.parts.append(part.astype(self.dtype))
            self.held += len(part)
            ids = ids[len(part):]
            if self.held == self.room:
                self._flush()

    def _flush(self) -> None:
        rows = -(-self.held // self.width)
        tokens = np.zeros(rows * self.width, self.dtype)
        tokens[:self.held] = np.concatenate(self.parts)
        mask = np.arange(len(tokens)) < self.held
        at = np.array([a for a, _ in self.starts], dtype=np.int64)
        where = pa.StructArray.from_arrays([pa.array([d for _, d in self.starts], pa.int64()),
                                            pa.array((at % self.width).astype(np.int32))], ["doc_id", "offset"])
        first = np.searchsorted(at, np.arange(rows + 1) * self.width).astype(np.int32)
        self.file.write_batch(pa.record_batch([
            pa.FixedSizeListArray.from_arrays(pa.array(tokens), self.width),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), self.width),
            pa.ListArray.from_arrays(pa.array(first), where)], schema=self.schema))
        self.parts, self.held, self.starts = [], 0, []

    def close(self) -> None:
        if self.held:
            self._flush()
        self.file.close()
        self.stream.close()


class SequenceFile:
    """Random access to the sequences of one file.  A local file is mapped into memory, and nothing is copied."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        source = pa.memory_map(name) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(name)
        self.file = pa.ipc.open_file(source)
        self.n_batches = self.file.num_record_batches
        self.per_batch = self.file.get_batch(0).num_rows if self.n_batches else 0

    def __len__(self) -> int:
        return self.n_batches and self.per_batch * (self.n_batches - 1) + self.file.get_batch(self.n_batches - 1).num_rows

    def sequence(self, number: int) -> tuple[np.ndarray, pa.Array]:
        """Ids and mask of one sequence."""
        batch = self.file.get_batch(number // self.per_batch)
        row = number % self.per_batch
        return batch["tokens"][row].values.to_numpy(), batch["mask"][row].values

    def pieces(self) -> Iterator[tuple[bool, int | None, np.ndarray]]:
        """All ids in order, cut at documents and batches: whether a document starts, which one, and its ids."""
        doc_id = None
        for number in range(self.n_batches):
            batch = self.file.get_batch(number)
            ids = batch["tokens"].flatten().to_numpy()[:pc.sum(batch["mask"].flatten()).as_py()]
            starts = batch["documents"].flatten()
            row = np.repeat(np.arange(len(batch)), batch["documents"].value_lengths().to_numpy())
            at = row * batch.schema.field("tokens").type.list_size + starts.field("offset").to_numpy()
            cuts = [*at.tolist(), len(ids)]
            if cuts[0]:
                yield False, doc_id, ids[:cuts[0]]
            for doc_id, a, b in zip(starts.field("doc_id").to_pylist(), cuts, cuts[1:]):
                yield True, doc_id, ids[a:b]


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_token: int, sequence_tokens: int = 2048,
                 batch_sequences: int = 512, file_tokens: int = 1 << 28) -> DataFrame:
    """Tokenize whole texts and write them to ``folder``; returns the manifest, one row per file.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Every
    document ends with ``end_token``, so a null or empty text is that one token.
    Documents are in ascending order of ``doc_id``, null first; rows with equal
    ids are kept and ordered by a hash of their texts.  An empty table gives no
    file.  A file is closed after ``file_tokens`` tokens, at the end of a document.

    ``folder`` is a path or URI that all executors can write to.  The manifest has
    ``path``, ``n_documents``, ``n_tokens`` and ``first_token``, the number of
    tokens in all files before.
    """
    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, task = word_tokens(tokenizer_file, MAX_WORDS), TaskContext.get().partitionId()
        dtype = np.dtype("<u2" if max(tokens.tokenizer.get_vocab_size(), end_token + 1) <= 1 << 16 else "<u4")
        end = end_token.to_bytes(4, "little")
        out, number = None, 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                if out is None:
                    path = f"{folder}/{task:06d}-{number:06d}-{uuid.uuid4().hex}.arrow"
                    out = SequenceWriter(path, sequence_tokens, batch_sequences, dtype)
                out.add(None if doc_id is pd.NA else int(doc_id), np.frombuffer((tokens.ids(text) if text else b"") + end, "<u4"))
                if out.n_tokens >= file_tokens:
                    yield closed(out, task, number)
                    out, number = None, number + 1
        if out is not None:
            yield closed(out, task, number)

    def closed(out: SequenceWriter, task: int, number: int) -> pd.DataFrame:
        out.close()
        return pd.DataFrame([(out.path, task, number, out.n_documents, out.n_tokens)],
                            columns=[c.split()[0] for c in MANIFEST.split(", ")])

    order = ["doc_id", "tie"]
    files = stored(docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
                   .repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
                   .mapInPandas(write, MANIFEST), "token-files")
    before = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.select("path", "n_documents", "n_tokens",
                        F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first_token"))


def read_documents(manifest: DataFrame) -> DataFrame:
    """Every document in the files of a manifest: where its ids start in the whole, their number and their CRC-32."""
    columns = [c.split()[0] for c in DOCUMENTS.split(", ")]

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["first_token"]):
                rows: list[list] = []
                for begins, doc_id, ids in SequenceFile(path).pieces():
                    if begins:
                        if len(rows) >= 10_000:
                            yield frame(rows)
                            rows = []
                        rows.append([doc_id, start, 0, 0])
                    rows[-1][2] += len(ids)
                    rows[-1][3] = zlib.crc32(ids.astype("<u4"), rows[-1][3])
                    start += len(ids)
                yield frame(rows)

    def frame(rows: list[list]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    files = max(1, manifest.count())
    return manifest.repartitionByRange(files, "first_token").mapInPandas(read, DOCUMENTS)
