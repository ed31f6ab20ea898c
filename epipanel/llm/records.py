"""Token sequences in length-delimited binary record files with an offset index.

A record is its payload's length (8 bytes), a masked checksum of that length,
the payload and a masked checksum of the payload, all little-endian.  The
payload is a tag byte (bytes per id, plus 128 if a document id follows), the
document id (8 bytes) and the ids.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import tokens
from .files import open_folder

_LENGTH = struct.Struct("<QI")
_CHECK = struct.Struct("<I")


def masked_crc(data: bytes) -> int:
    """CRC-32, rotated and shifted so that a checksum over stored checksums stays useful."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = len(payload).to_bytes(8, "little")
    return b"".join((length, _CHECK.pack(masked_crc(length)), payload, _CHECK.pack(masked_crc(payload))))


def unframe(record: bytes) -> bytes:
    """The payload of one whole record; raises ValueError if a checksum or the length is wrong."""
    length, check = _LENGTH.unpack_from(record)
    payload = record[12:-4]
    if masked_crc(record[:8]) != check or length != len(payload) or masked_crc(payload) != _CHECK.unpack(record[-4:])[0]:
        raise ValueError("damaged record")
    return payload


def pack(doc_id: int | None, ids: np.ndarray, width: int) -> bytes:
    tag = bytes([width if doc_id is None else width | 128])
    return tag + (b"" if doc_id is None else struct.pack("<q", doc_id)) + ids.astype(f"<u{width}", copy=False).tobytes()


def unpack(payload: bytes) -> tuple[int | None, np.ndarray]:
    width, named = payload[0] & 127, payload[0] & 128
    doc_id = struct.unpack_from("<q", payload, 1)[0] if named else None
    return doc_id, np.frombuffer(payload, f"<u{width}", offset=9 if named else 1)


def write_records(docs: DataFrame, folder: str, tokenizer: str, *, end_id: int = 2) -> DataFrame:
    """Encode every whole ``text`` and write it to record files in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Null and
    empty texts are the end id alone; a null ``doc_id`` comes first; repeated
    rows are written each.  An empty table gives an empty index.

    Returns the offset index, stored in ``folder``/index: ``shard`` and ``file``,
    ``record`` (its number in the file), ``position`` and ``size`` in bytes,
    ``first_id`` (ids before it in the file), ``n_ids``.  A task that is run again
    writes a new file and the index names only files of tasks that succeeded.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard = TaskContext.get().partitionId()
        width = 2 if tokens.encoder(tokenizer).whole.get_vocab_size() < 1 << 16 and end_id < 1 << 16 else 4
        system, root = open_folder(folder)
        name = f"tokens-{shard:06d}-{uuid.uuid4().hex[:8]}.rec"
        out, record, position, before = None, 0, 0, 0
        try:
            for run, ids, first in tokens.encoded_runs(batches, tokenizer, end_id):
                if out is None:
                    out = system.open_output_stream(f"{root}/{name}")
                framed = [frame(pack(doc_id, ids[a:b], width)) for doc_id, a, b in zip(run.column("doc_id").to_pylist(), first[:-1], first[1:], strict=True)]
                out.write(b"".join(framed))
                sizes = np.fromiter(map(len, framed), np.int64, len(framed))
                n = len(framed)
                columns = [
                    pa.array(np.full(n, shard, np.int32)),
                    pa.array([name] * n),
                    pa.array(record + np.arange(n)),
                    pa.array(position + np.cumsum(sizes) - sizes),
                    pa.array(sizes),
                    pa.array(before + first[:-1]),
                    pa.array(np.diff(first)),
                ]
                record, position, before = record + n, position + int(sizes.sum()), before + int(first[-1])
                yield pa.RecordBatch.from_arrays(columns, _INDEX_NAMES)
        finally:
            if out is not None:
                out.close()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    system, root = open_folder(folder)
    system.create_dir(root, recursive=True)
    ordered.mapInArrow(write, _INDEX).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


_INDEX = "shard int, file string, record long, position long, size long, first_id long, n_ids long"
_INDEX_NAMES = [part.split()[0] for part in _INDEX.split(", ")]


def read_records(index: DataFrame, folder: str, *, with_ids: bool = True) -> DataFrame:
    """The records that rows of ``index`` point to, read in the order of the rows.

    Adds ``doc_id``, ``n_tokens``, ``ids_crc32`` and, unless ``with_ids`` is false,
    ``ids``.  Order the index at random for a shuffled read.  Damaged records
    raise ValueError.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        name, source = None, None
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                rows = batch.slice(at, 1024)
                doc_ids, counts, checks, all_ids = [], [], [], []
                for file, position, size in zip(*(rows.column(c).to_pylist() for c in ("file", "position", "size")), strict=True):
                    if file != name:
                        if source is not None:
                            source.close()
                        name, source = file, system.open_input_file(f"{root}/{file}")
                    source.seek(position)
                    doc_id, ids = unpack(unframe(source.read(size)))
                    doc_ids.append(doc_id)
                    counts.append(len(ids))
                    checks.append(tokens.checksum(ids))
                    if with_ids:
                        all_ids.append(ids.astype(np.int32))
                columns = [*rows.columns, pa.array(doc_ids, pa.int64()), pa.array(counts, pa.int64()), pa.array(checks, pa.int64())]
                names = [*rows.schema.names, "doc_id", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array(all_ids, pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)
        if source is not None:
            source.close()

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in index.schema)
    return index.mapInArrow(read, f"{fields}, doc_id long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids)


def with_corpus_start(index: DataFrame) -> DataFrame:
    """Add ``start``: the ids of all records before each one, over all files.

    Only one total per file is brought into order; files hold a partition's
    documents each.
    """
    files = index.groupBy("shard").agg(F.sum("n_ids").alias("ids_in_file"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("shard", F.coalesce(F.sum("ids_in_file").over(before), F.lit(0)).alias("file_start"))
    return index.join(starts, "shard").withColumn("start", F.col("file_start") + F.col("first_id")).drop("file_start")


def sequential(index: DataFrame) -> DataFrame:
    """The index dealt out by file, so that each file is read once from start to end."""
    return index.repartitionByRange("shard").sortWithinPartitions("shard", "record")


def encoded_table(docs: DataFrame, folder: str, tokenizer: str, *, end_id: int = 2) -> DataFrame:
    """Write ``docs`` to record files, read them back and describe each document's ids."""
    index = with_corpus_start(write_records(docs, folder, tokenizer, end_id=end_id))
    return read_records(sequential(index), folder, with_ids=False).select("doc_id", "start", "n_tokens", "ids_crc32")
