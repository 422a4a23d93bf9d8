"""SentencePiece encoding and decoding of whole texts.

Texts are cut where no piece can cross: before each run of spaces and around
line breaks. Each distinct part of a slice of rows is segmented once, by the
batched Viterbi search of ``pieces``, and its ids are copied to all its places.
Decoding the ids gives back the exact text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.pieces import (Pieces, best_segmentations, length_groups, load_pieces, span_rows,
                                 unique_spans)
from tillroll.llm.text import add_columns, flat_bytes, span_hashes

_SPACE, _BREAK = 32, 10


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of each range, one after the other."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))


class Codec:
    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        if any(_BREAK in t[1:] or _BREAK in t[:-1] or b" " in t.lstrip(b" ")
               for i, t in enumerate(pieces.texts) if i not in pieces.unused):
            raise ValueError("a piece of this vocabulary crosses words or lines")
        # A byte piece decodes to its byte, every other one to its text.
        plain = list(pieces.texts)
        for i in pieces.unused:
            plain[i] = b""
        for byte, i in enumerate(pieces.byte_ids.tolist()):
            if i not in pieces.unused:
                plain[i] = bytes([byte])
        self.sizes = np.array([len(t) for t in plain])
        self.first = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(plain), np.uint8)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and the n + 1 offsets of the texts. A
        text that isn't empty starts with a word mark, which decoding drops."""
        data, offsets = flat_bytes(texts, before=" ", after="")
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
        space, line = data == _SPACE, data == _BREAK
        cut = np.ones(len(data), bool)
        cut[1:] = (space[1:] & ~space[:-1]) | line[1:] | line[:-1]
        cut[offsets[:-1]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        one, stop, own = unique_spans(span_hashes(data, starts, ends), starts, ends)
        ids, counts, where = [], np.zeros(len(one), np.int64), np.zeros(len(one), np.int64)
        total = 0
        for length, group in length_groups(one, stop):
            got, sizes = best_segmentations(self.pieces, span_rows(data, one[group], length))
            counts[group] = sizes
            where[group] = total + np.cumsum(sizes) - sizes
            total += len(got)
            ids.append(got)
        out = np.concatenate(ids)[_ranges(where[own], counts[own])]
        per_part = np.append(0, np.cumsum(counts[own]))
        ends = per_part[np.searchsorted(starts, offsets)]
        # An empty text has only the added mark: no ids.
        empty = np.diff(offsets) == 1
        if empty.any():
            keep = np.ones(len(out), bool)
            keep[_ranges(ends[:-1][empty], np.diff(ends)[empty])] = False
            out = out[keep]
            ends = np.append(0, np.cumsum(np.where(empty, 0, np.diff(ends))))
        return out, ends

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The texts that ``encode`` was given, a null one as an empty one."""
        sizes = self.sizes[ids]
        data = self.bytes[_ranges(self.first[ids], sizes)]
        ends = np.append(0, np.cumsum(sizes))[offsets]
        full = np.flatnonzero(np.diff(ends))
        keep = np.ones(len(data), bool)
        keep[ends[:-1][full]] = False  # the added mark
        lengths = np.diff(ends)
        lengths[full] -= 1
        where = np.append(0, np.cumsum(lengths))
        return pa.LargeStringArray.from_buffers(len(where) - 1, pa.py_buffer(where.astype(np.int64)),
                                                pa.py_buffer(np.ascontiguousarray(data[keep])))


def encode_texts(docs: DataFrame, model: str | None = None, text_column: str = "text") -> DataFrame:
    """``docs`` with ``piece_ids``, the ids of each text's pieces in the
    SentencePiece model file ``model`` (by default that in TOKENIZER_DIR).

    The segmentation is the likeliest one; characters outside the vocabulary
    become byte pieces. A null text has null ids, an empty one none. A column
    ``piece_ids`` of ``docs`` is replaced.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(load_pieces(model))

    def make():
        codec = Codec(pieces.value)

        def compute(batch: pa.RecordBatch) -> list:
            texts = batch.column(text_column)
            ids, offsets = codec.encode(texts)
            return [pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32)),
                                             mask=texts.is_null())]
        return compute

    return add_columns(docs, make, "piece_ids array<int>", text_column)


def decode_pieces(encoded: DataFrame, model: str | None = None, ids_column: str = "piece_ids",
                  name: str = "decoded") -> DataFrame:
    """``encoded`` with ``name``: the text of each row's ids, null where they are
    null. A column of that name is replaced."""
    pieces = encoded.sparkSession.sparkContext.broadcast(load_pieces(model))
    schema = encoded.drop(name).schema.add(name, "string")
    columns = [f.name for f in schema.fields[:-1]]

    def run(batches):
        codec = Codec(pieces.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                lists = part.column(ids_column)
                counts = np.array([0 if n is None else n for n in lists.value_lengths().to_pylist()], np.int64)
                text = codec.decode(lists.flatten().to_numpy(zero_copy_only=False), np.append(0, np.cumsum(counts)))
                if lists.null_count:
                    text = pa.array([t if v else None for t, v in zip(text.to_pylist(), lists.is_valid().to_pylist())])
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in columns), text.cast(pa.string())],
                                                 schema.fieldNames())

    return encoded.mapInArrow(run, schema)


def run_encode_documents(spark, tables_dir: str) -> DataFrame:
    """The piece ids of every document, their number, and whether decoding them
    gives back the text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    both = decode_pieces(encode_texts(docs))
    return both.selectExpr("doc_id", "piece_ids", "cast(size(piece_ids) as bigint) as n_pieces",
                           "decoded <=> text as restored")
