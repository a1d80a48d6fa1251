"""Pack token sequences by best-fit decreasing.

Every text is tokenised whole and ended by a separator id.  What is longer than
a window is first cut into full windows, which are sequences of their own.  The
remainders are packed longest first, each into the open window with the least
room that still holds it; a segment tree over remaining room finds that window.

Pieces are packed in consecutive ranges of bounded size, side by side, and
sequences are numbered by their first piece.  If the caller names a column with
the training order, documents are taken in it and packed only with near neighbours,
so that the sequences follow it too.

Other columns are ignored, whatever their names.  A null or empty text is one separator.  Repeated rows are packed once each.  A
null id is kept.  An empty table gives no sequences.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read, staged

#: How the vocabulary's texts are split before pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The vocabulary's one special token; in a text it counts as that token.
SPECIAL = "<|endoftext|>"

_encoders: dict[str, "Encoder"] = {}


class Encoder:
    """Byte-pair ids of the vocabulary ``<name>.json`` in a tokenizer folder.

    Plain text is encoded from the same vocabulary's rank file, several times as
    fast; a text that names the special token goes through the full tokenizer.
    """

    def __init__(self, ranks: bytes, full: bytes):
        import tiktoken

        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        self.full_bytes, self.full = full, None

    def ids(self, text: str) -> list[int]:
        if SPECIAL not in text:
            return self.fast.encode_ordinary(text)
        if self.full is None:
            from tokenizers import Tokenizer

            self.full = Tokenizer.from_str(self.full_bytes.decode())
        return self.full.encode(text, add_special_tokens=False).ids


def token_pieces(docs: DataFrame, folder: str, name: str = "byte_bpe_50k", window: int = 1024, separator: int = 0,
                 order: str | None = None) -> DataFrame:
    """Tokenise ``doc_id, text`` and cut at every ``window`` ids.

    One row per piece: ``doc_id, start, length, doc_tokens`` and ``ids`` as
    little-endian unsigned 32-bit numbers, with the document's place in
    the training order, ``position``, if the column ``order`` holds it.
    """
    files = []
    for kind in ("tiktoken", "json"):
        with open(os.path.join(folder, f"{name}.{kind}"), "rb") as f:
            files.append(f.read())
    shared = docs.sparkSession.sparkContext.broadcast(tuple(files))
    kinds = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary()), ("position", pa.float64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(name) or _encoders.setdefault(name, Encoder(*shared.value))
        for batch in batches:
            rows, held = [], 0
            for doc_id, text, position in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
                ids = np.array([*encoder.ids(text.as_py() or ""), separator], dtype="<u4")
                for start in range(0, len(ids), window):
                    part = ids[start:start + window]
                    rows.append({"doc_id": doc_id, "start": start, "length": len(part), "doc_tokens": len(ids), "ids": part.tobytes(), "position": position})
                held += len(ids)
                if held >= 1 << 20:
                    yield pa.RecordBatch.from_pylist(rows, kinds)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, kinds)

    position = F.col(order) if order else F.lit(None)
    pieces = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", position.cast("double").alias("position")).mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, ids binary, position double")
    return pieces if order else pieces.drop("position")


def best_fit(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset of every piece, packed longest first.

    The tree's leaf ``r`` counts the open windows with room ``r``; inner nodes
    add up.  A search for at least ``n`` starts at leaf ``n`` and climbs until a
    right-hand neighbour is not empty, then descends to its leftmost leaf.
    """
    leaves = 1 << window.bit_length()
    tree, open_windows = [0] * (2 * leaves), [[] for _ in range(window + 1)]
    number, offset, made = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64), 0

    def count(room: int, by: int) -> None:
        node = room + leaves
        while node:
            tree[node] += by
            node >>= 1

    for i in np.argsort(-lengths, kind="stable"):
        n = int(lengths[i])
        node = n + leaves
        while node > 1 and not tree[node]:
            # Climb while a right child, then step to the sibling on the right.
            while node & 1:
                node >>= 1
            node = node + 1 if node else 0
        if node > 1:
            while node < leaves:
                node = 2 * node if tree[2 * node] else 2 * node + 1
            room = node - leaves
            w = open_windows[room].pop()
            count(room, -1)
        else:
            room, w, made = window, made, made + 1
        number[i], offset[i] = w, window - room
        if room > n:
            open_windows[room - n].append(w)
            count(room - n, 1)
    return number, offset


def packed(pieces: DataFrame, window: int = 1024, group_rows: int = 20_000, reach: int = 1000) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset``; other columns stay,
    but for ``position``.

    ``pieces`` should be a written table: it is read more than once.  With a
    ``position``, only ``reach`` pieces in a row are packed together.
    """
    placed = "position" in pieces.columns
    order = ["position", "doc_id", "start"] if placed else ["__row"]
    own = pieces if placed else pieces.withColumn("__row", F.monotonically_increasing_id())
    groups = max(1, -(-pieces.count() // group_rows))
    ranges = own.repartitionByRange(groups, *order).sortWithinPartitions(*order)
    kept = [c for c in pieces.columns if c != "position"]

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        group = pa.Table.from_batches(held)
        first = group.column("__group")[0].as_py() << 32
        step = reach if placed else max(1, group.num_rows)
        for at in range(0, group.num_rows, step):
            part = group.slice(at, step)
            number, offset = best_fit(part.column("length").to_numpy(), window)
            # Windows are renumbered by the first of their pieces.
            _, starts, own_window = np.unique(number, return_index=True, return_inverse=True)
            ids = first + at + starts[own_window]
            yield from part.drop_columns(["__group"]).append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offset)).to_batches()

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(*kept).schema)
    return ranges.select(*kept, F.spark_partition_id().alias("__group")).mapInArrow(fill, f"{kinds}, sequence_id long, offset long")


def token_sequences(docs: DataFrame, folder: str | None = None, order: str | None = None) -> DataFrame:
    """Tokenise and pack ``docs``, with the ids of every piece.  Sequences follow
    the column ``order``, if one is named."""
    return packed(staged(token_pieces(docs, folder or os.environ["TOKENIZER_DIR"], order=order), "pieces", "zstd"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document of ``folder`` lies, with a checksum of its ids."""
    pieces = token_pieces(read(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])
    slim = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packed(staged(slim, "pieces"))
