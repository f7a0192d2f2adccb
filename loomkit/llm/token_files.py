"""Token ids in compressed binary files from which single documents can be read.

A file is a row of independent zstandard frames, each with the ids of whole
documents as little-endian unsigned 32-bit integers. Two skippable frames end
it, so any zstandard reader still decodes the ids alone:

- the directory: for each document its id, its number of token ids and its frame;
- the seek table of zstandard's seekable format: each frame's compressed size,
  size and checksum (the low half of XXH64), then the number of frames, a flag
  byte and a closing number.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loomkit.llm import flat
from loomkit.llm.rows import passes, written
from loomkit.sinks.workspace import fresh_dir

SKIPPABLE, DIRECTORY, CLOSING, WITH_CHECKSUMS = 0x184D2A5E, 0x184D2A50, 0x8F92EAB1, 0x80
#: Ids gathered before a frame is closed; a document is never split.
FRAME_IDS = 65_536
#: Text pieces that a worker remembers with their ids before it starts anew.
KNOWN_PIECES = 3_000_000

_LETTERS = flat.byte_set((0x41, 0x5A), (0x61, 0x7A))
_SHOWN = flat.byte_set((0x21, 0x7E))
#: ASCII signs other than the apostrophe, which can start a contraction.
_SIGNS = flat.byte_set((0x21, 0x26), (0x28, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))
#: First byte of the letters from A grave to y diaeresis, and second bytes of the two signs among them.
_LATIN, _TIMES, _DIVIDED = 0xC3, 0x97, 0xB7
_ENTRY = np.dtype([("doc", "<i8"), ("n", "<u4"), ("frame", "<u4")])


def _sure_starts(data: np.ndarray) -> np.ndarray:
    """Which bytes start a piece whatever else the text holds."""
    b = np.concatenate([np.zeros(2, np.uint8), data, np.zeros(2, np.uint8)])
    latin = (b[:-1] == _LATIN) & (b[1:] != _TIMES) & (b[1:] != _DIVIDED)
    after_letter = _LETTERS[b[1:-3]] | latin[:-3]
    before_letter = _LETTERS[b[3:-1]] | latin[3:]
    return ((data == 0x20) & (_SHOWN[b[1:-3]] | latin[:-3]) & before_letter) | (_SIGNS[data] & after_letter)


class PieceEncoder:
    """Encodes texts with the tokenizers library, each distinct piece once.

    A byte-level tokenizer starts a new piece at a space between a visible
    character and a letter, and at a sign after a letter, so texts are cut
    there. Cut pieces repeat a lot: new ones go to the tokenizer in one string,
    the others are looked up.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # A byte-level vocabulary has one character for each byte.
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.lengths[i] = len(token)
        self.forget()

    def forget(self) -> None:
        self.hashes, self.at, self.ids = np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(0, np.uint32)
        self.rank = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids start."""
        data, offsets = flat.flat_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        cut = np.zeros(len(data) + 1, bool)
        cut[:-1] = _sure_starts(data)
        cut[offsets] = True
        edges = np.flatnonzero(cut)
        starts, ends = edges[:-1], edges[1:]
        hashes = flat.word_hashes(data, starts, ends)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > KNOWN_PIECES:
            self.forget()
        place = np.searchsorted(self.hashes, distinct)
        old = np.zeros(len(distinct), bool)
        inside = place < len(self.hashes)
        old[inside] = self.hashes[place[inside]] == distinct[inside]
        if not old.all():
            self._learn(distinct[~old], [data[starts[i] : ends[i]] for i in first[~old]])
            place = np.searchsorted(self.hashes, distinct)
        piece = self.rank[place][which]
        counts = self.at[piece + 1] - self.at[piece]
        before = np.cumsum(counts) - counts
        ids = self.ids[np.repeat(self.at[piece] - before, counts) + np.arange(int(counts.sum()))]
        return ids, np.append(before, len(ids))[np.searchsorted(starts, offsets)]

    def _learn(self, hashes: np.ndarray, pieces: list[np.ndarray]) -> None:
        # Pieces that start with a space can stand in a row; others need a text of their own.
        sizes = np.array([len(p) for p in pieces])
        joined = np.array([len(p) > 1 and p[0] == 0x20 and bool(_LETTERS[p[1]]) and bool(_SHOWN[p[-1]]) for p in pieces])
        order = np.concatenate([np.flatnonzero(joined), np.flatnonzero(~joined)])
        row = [pieces[i] for i in np.flatnonzero(joined)]
        texts = [np.concatenate(row).tobytes().decode()] if row else []
        texts += [pieces[i].tobytes().decode() for i in np.flatnonzero(~joined)]
        found = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        counts = np.zeros(len(pieces), np.int64)
        if row:
            reached = np.cumsum(self.lengths[found[0]])
            counts[: len(row)] = np.diff(np.searchsorted(reached, np.cumsum(sizes[joined])) + 1, prepend=0)
        counts[len(row) :] = [len(x) for x in found[bool(row) :]]
        known = len(self.at) - 1
        self.ids = np.concatenate([self.ids, *found])
        self.at = np.concatenate([self.at, self.at[-1] + np.cumsum(counts)])
        ranks = np.empty(len(pieces), np.int64)
        ranks[order] = known + np.arange(len(pieces))
        place = np.searchsorted(self.hashes, hashes)
        self.hashes, self.rank = np.insert(self.hashes, place, hashes), np.insert(self.rank, place, ranks)


_encoders: dict[str, PieceEncoder] = {}


def _encoder(path: str) -> PieceEncoder:
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def _skippable(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def write_file(out, documents: Iterable[tuple[int, np.ndarray]], frame_ids: int = FRAME_IDS) -> tuple[int, int]:
    """Writes documents (id, token ids) to an open binary file; the number of documents and of ids."""
    compress = zstandard.ZstdCompressor(level=3).compress
    frames, entries, open_ids, size, total = [], [], [], 0, 0

    def close() -> None:
        content = b"".join(x.astype("<u4").tobytes() for x in open_ids)
        frame = compress(content)
        out.write(frame)
        frames.append(struct.pack("<III", len(frame), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
        open_ids.clear()

    for doc, ids in documents:
        if size and size + len(ids) > frame_ids:
            close()
            size = 0
        entries.append((doc, len(ids), len(frames)))
        open_ids.append(ids)
        size += len(ids)
        total += len(ids)
    if open_ids:
        close()
    out.write(_skippable(DIRECTORY, compress(np.array(entries, _ENTRY).tobytes())))
    out.write(_skippable(SKIPPABLE, b"".join(frames) + struct.pack("<IBI", len(frames), WITH_CHECKSUMS, CLOSING)))
    return len(entries), total


def read_file(source, wanted: set[int] | None = None) -> Iterator[tuple[int, int, np.ndarray]]:
    """Each document's id, its start among the file's ids, and its ids, in file order.

    Reads the end of the file first, then only the frames that hold ``wanted``
    documents. A frame that does not fit its checksum raises an error.
    """
    end = source.seek(0, 2)
    source.seek(end - 9)
    n_frames, _, closing = struct.unpack("<IBI", source.read(9))
    if closing != CLOSING:
        raise ValueError("not a file with a seek table")
    table = end - 9 - 12 * n_frames
    source.seek(table)
    frames = np.frombuffer(source.read(12 * n_frames), "<u4").reshape(-1, 3)
    starts = np.concatenate([[0], np.cumsum(frames[:, 0].astype(np.int64))])
    source.seek(int(starts[-1]) + 8)
    entries = np.frombuffer(zstandard.ZstdDecompressor().decompress(source.read(table - 16 - int(starts[-1]))), _ENTRY)
    ids, frame, at, start = np.zeros(0, np.uint32), -1, 0, 0
    for doc, n, k in entries.tolist():
        if k != frame:
            frame, at, ids = k, 0, None
        if wanted is None or doc in wanted:
            if ids is None:
                source.seek(int(starts[k]))
                content = zstandard.ZstdDecompressor().decompress(source.read(int(frames[k, 0])), max_output_size=int(frames[k, 1]))
                if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != frames[k, 2]:
                    raise ValueError(f"frame {k} does not fit its checksum")
                ids = np.frombuffer(content, "<u4")
            yield doc, start, ids[at : at + n]
        at, start = at + n, start + n


def write_token_files(
    docs: DataFrame, folder: str | None = None, doc_id: str = "doc_id", text: str = "text", tokenizer: str | None = None, end_id: int = 0
) -> DataFrame:
    """Writes all documents' ids to files in ``folder``; one row per file.

    Documents go in ascending order of ``doc_id`` over all files. Each ends
    with ``end_id``; a null or empty text has that id alone. Rows with equal
    ids stand next to each other; rows without an id are not written. The
    result has ``part`` (the files' order), ``path``, ``n_docs`` and ``n_ids``.
    ``folder`` must be storage that tasks can open through Arrow; by default it
    is a new one in the session's shared folder. A file gets its name only when
    it is whole, so a lost executor leaves no broken file in the result.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    root = folder or fresh_dir(docs.sparkSession, "tokens")
    end = np.array([end_id], np.uint32)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = None

        def documents() -> Iterator[tuple[int, np.ndarray]]:
            nonlocal part
            for batch in passes(batches):
                if not batch.num_rows:
                    continue
                part = batch.column("part")[0].as_py() if part is None else part
                ids, starts = _encoder(path).encode(batch.column("text"))
                for i, doc in enumerate(batch.column("doc").to_pylist()):
                    yield doc, np.concatenate([ids[starts[i] : starts[i + 1]], end])

        store, place = fs.FileSystem.from_uri(root)
        store.create_dir(place)
        name = f"{place}/{uuid.uuid4().hex}.zst"
        with store.open_output_stream(f"{name}.part", compression=None) as out:
            n_docs, n_ids = write_file(out, documents())
        if not n_docs:
            store.delete_file(f"{name}.part")
            return
        store.move(f"{name}.part", name)
        row = {"part": part, "path": f"{root}/{name.rsplit('/', 1)[1]}", "n_docs": n_docs, "n_ids": n_ids}
        yield pa.RecordBatch.from_pylist([row], pa.schema([("part", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_ids", pa.int64())]))

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc"), F.col(f"`{text}`").alias("text")).filter("doc is not null")
    ordered = rows.repartitionByRange(parts, "doc").sortWithinPartitions("doc").withColumn("part", F.spark_partition_id())
    return written(ordered.mapInArrow(write, "part int, path string, n_docs long, n_ids long"))


def read_token_files(spark: SparkSession, files: DataFrame, wanted: list[int] | None = None) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it, over all files) and ``ids`` (binary) from written files.

    ``wanted`` limits the result to some document ids; frames without them are not read.
    """
    keep = None if wanted is None else set(wanted)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for path, before in zip(files["path"], files["before"]):
                store, place = fs.FileSystem.from_uri(path)
                with store.open_input_file(place) as source:
                    rows, size = [], 0
                    for doc, start, ids in read_file(source, keep):
                        rows.append((doc, before + start, ids.tobytes()))
                        size += len(ids)
                        if size > 4_000_000:
                            yield pd.DataFrame(rows, columns=["doc_id", "start", "ids"])
                            rows, size = [], 0
                    if rows:
                        yield pd.DataFrame(rows, columns=["doc_id", "start", "ids"])

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
    spread = placed.repartition(max(1, files.count()), "path")
    return spread.mapInPandas(read, "doc_id long, start long, ids binary")
