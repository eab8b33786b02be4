"""Training-order token shards: every sequence gets a slot by a keyed permutation, shards hold slots in order."""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .staging import same_splits, staged

#: How the text is split before byte pairs are merged, as the vocabulary was made.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEQUENCE_TOKENS = 2048
#: Sequences in a shard: 32 MiB of two-byte tokens.
SHARD_SEQUENCES = 8192
ROUNDS = 6


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """The slots of ``index`` under a keyed permutation of 0 .. n - 1.

    A Feistel network permutes the smallest range of 4 ** k numbers that holds n; a result of n or more
    is put in again until it falls below n, which keeps the whole a permutation.
    """
    half = max(1, ((n - 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = [np.uint64(int.from_bytes(hashlib.blake2b(f"{key}:{r}".encode(), digest_size=8).digest())) for r in range(ROUNDS)]
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> shift, out[todo] & mask
        for k in keys:
            x = (right ^ k) * np.uint64(0x9E3779B97F4A7C15)
            x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ (x >> np.uint64(32)) & mask
        out[todo] = left << shift | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def token_counts(vocabulary: str) -> Callable[[Column], Column]:
    """A function from a column of texts to how many tokens ``pack_sequences`` makes of each, with the one that ends it."""
    with open(vocabulary, "rb") as f:
        lines = f.read()

    @F.pandas_udf(T.LongType())
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import tiktoken

        ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        for texts in batches:
            yield pd.Series([len(encoding.encode_ordinary(text)) + 1 if text else 0 for text in texts], dtype="int64")

    return lambda text: count(text.cast("string"))


def pack_sequences(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text",
                   length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise ``docs`` and cut the stream of tokens into sequences: ``part, number, n_tokens, doc_ids, tokens``.

    ``vocabulary`` is a file of byte-pair ranks with fewer than 65,535 entries; the next free id ends each
    document and fills up the last sequence of each part of the input. ``tokens`` are compressed.
    """
    with open(vocabulary, "rb") as f:
        lines = f.read()
    schema = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("number", T.LongType()),
                           T.StructField("n_tokens", T.IntegerType()),
                           T.StructField("doc_ids", T.ArrayType(docs.schema[doc_id].dataType)),
                           T.StructField("tokens", T.BinaryType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken
        import zstandard

        ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        end, press, part = max(ranks.values()) + 1, zstandard.ZstdCompressor(3), TaskContext.get().partitionId()
        number, held, size, ids = 0, [], 0, []

        def cut(tokens: np.ndarray, n: int) -> tuple:
            return part, number, n, list(dict.fromkeys(ids)), press.compress(tokens.astype("<u2").tobytes())

        def batch_of(rows: list[tuple], ids_type: pa.DataType) -> pa.RecordBatch:
            types = (pa.int32(), pa.int64(), pa.int32(), pa.list_(ids_type), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)],
                                              names=schema.names)

        ids_type = pa.int64()
        for batch in batches:
            rows, ids_type = [], batch.column(0).type
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if not value.as_py():
                    continue
                found = array("H", encoding.encode_ordinary(value.as_py()))
                found.append(end)
                tokens = np.frombuffer(found, np.uint16)
                while size + len(tokens) >= length:
                    head, tokens = tokens[:length - size], tokens[length - size:]
                    ids.append(name)
                    rows.append(cut(np.concatenate([*held, head]), length))
                    number, held, size, ids = number + 1, [], 0, []
                if len(tokens):
                    held.append(tokens)
                    ids.append(name)
                    size += len(tokens)
            if rows:
                yield batch_of(rows, ids_type)
        if size:
            yield batch_of([cut(np.concatenate([*held, np.full(length - size, end, np.uint16)]), size)], ids_type)

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(pack, schema)


def count_sequences(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text",
                    length: int = SEQUENCE_TOKENS) -> DataFrame:
    """How many sequences ``pack_sequences`` makes of each part of ``docs``, without making them: ``part, n``."""
    with open(vocabulary, "rb") as f:
        lines = f.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        tokens = sum(len(encoding.encode_ordinary(value.as_py())) + 1 for batch in batches for value in batch.column(1) if value.as_py())
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([-(-tokens // length)], pa.int64())],
                                         names=["part", "n"])

    # The same columns are read as for packing, or a shuffle before could deal the rows differently.
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(count, "part int, n long")


def write_shards(docs: DataFrame, vocabulary: str, folder: str, doc_id: str = "doc_id", text: str = "text",
                 length: int = SEQUENCE_TOKENS, per_shard: int = SHARD_SEQUENCES, key: int = 0,
                 keep_tokens: bool = True) -> DataFrame:
    """Write the tokens of ``docs`` to ``folder`` in training order and return where each sequence is.

    All shards are written before this returns, however much of the result is read.

    One row for each sequence: ``slot, shard, offset, n_tokens, doc_ids, path``. Shard s is the file
    ``shard-<s>.bin`` with the slots from s * per_shard on, each of ``length`` little-endian two-byte
    tokens; so a reader finds any slot by its number alone, reads on in order, and resumes where it stopped.

    The sequences are numbered through, and a keyed permutation gives each its slot. Each shard goes
    to a task, which writes every file under a name of their own first: a task that is run again replaces
    its files by the same bytes. Every executor must reach ``folder``, a path or URI.

    The sequences must be counted before any has a slot. By default their tokens are kept on disk in between.
    Without ``keep_tokens`` every text is tokenised twice, which takes about twice the time and a third less disk;
    ``docs`` must then be read from files as they are, so that its rows come in the same order both times.

    Null and empty texts give no tokens; a table without text gives no sequences and no files. Repeated
    rows are each written. Other columns are ignored.
    """
    with same_splits(docs.sparkSession):
        sequences = pack_sequences(docs, vocabulary, doc_id, text, length)
        if keep_tokens:
            sequences = staged(sequences, "token-sequences")
            counts = sequences.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
        else:
            counts = count_sequences(docs, vocabulary, doc_id, text, length)
        parts = staged(counts, "sequence-counts")
        return _write_sequences(sequences, parts, folder, length, per_shard, key)


def _write_sequences(sequences: DataFrame, parts: DataFrame, folder: str, length: int, per_shard: int, key: int) -> DataFrame:
    """Write ``sequences``, of which each part has ``n`` by ``parts``, and return their index."""
    first = (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("first")
    n = parts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    @F.pandas_udf(T.LongType())
    def slot_of(index):
        import pandas as pd
        return pd.Series(permuted(index.to_numpy(), n, key))

    # One row for each input partition, so its size is known to be small.
    placed = (sequences.join(F.broadcast(parts.select("part", first)), "part")
              .withColumn("slot", slot_of(F.col("first") + F.col("number")))
              .withColumn("shard", F.floor(F.col("slot") / per_shard))
              .select("slot", "shard", "n_tokens", "doc_ids", "tokens"))
    schema = T.StructType([T.StructField("slot", T.LongType()), T.StructField("shard", T.LongType()),
                           T.StructField("offset", T.LongType()), T.StructField("n_tokens", T.IntegerType()),
                           placed.schema["doc_ids"], T.StructField("path", T.StringType())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        unpress, own = zstandard.ZstdDecompressor(), f"{TaskContext.get().taskAttemptId()}.part"
        shard, out, written, held = None, None, [], 0

        def finish() -> Iterator[pa.RecordBatch]:
            if out is not None:
                out.close()
                store.move(f"{base}/{name(shard)}.{own}", f"{base}/{name(shard)}")
                yield from written

        def name(number: int) -> str:
            return f"shard-{number:08d}.bin"

        for batch in batches:
            shards = batch.column(1).to_numpy()
            starts = np.flatnonzero(np.append(True, shards[1:] != shards[:-1])) if len(shards) else []
            for start, stop in zip(starts, [*starts[1:], len(shards)], strict=True):
                if shards[start] != shard:
                    yield from finish()
                    shard, written, held = int(shards[start]), [], 0
                    out = store.open_output_stream(f"{base}/{name(shard)}.{own}")
                rows = batch.slice(start, stop - start)
                for tokens in rows.column(4):
                    out.write(unpress.decompress(tokens.as_py()))
                places = rows.column(0).to_numpy() - shard * per_shard
                if not np.array_equal(places, np.arange(held, held + len(rows))):
                    raise ValueError("the documents have changed since their sequences were counted")
                held += len(rows)
                written.append(pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array(places * length * 2), rows.column(2), rows.column(3),
                     pa.array([f"{folder.rstrip('/')}/{name(shard)}"] * len(rows), pa.string())], names=schema.names))
        yield from finish()

    shards = max(1, -(-n // per_shard))
    # One task for each shard. Dealing by range would first make all sequences once more, to draw a sample of them.
    dealt = placed.repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("slot")
    return staged(dealt.mapInArrow(write, schema), "token-shard-index")


def read_slots(folder: str, first: int, count: int, length: int = SEQUENCE_TOKENS,
               per_shard: int = SHARD_SEQUENCES) -> Iterator[np.ndarray]:
    """The tokens of up to ``count`` slots from ``first`` on, in training order."""
    store, base = fs.FileSystem.from_uri(os.fspath(folder))
    while count > 0:
        path = f"{base}/shard-{first // per_shard:08d}.bin"
        if store.get_file_info(path).type == fs.FileType.NotFound:
            return
        with store.open_input_file(path) as f:
            f.seek(first % per_shard * length * 2)
            data = f.read(min(count, per_shard - first % per_shard) * length * 2)
        if not data:
            return
        found = np.frombuffer(data, "<u2").reshape(-1, length)
        yield from found
        first, count = first + len(found), count - len(found)
