"""Store token ids as compressed byte planes and read them back.

Documents are encoded in ascending id order.  A chunk holds the ids of whole consecutive
documents, cut into blocks of ``BLOCK_IDS`` ids.  Each block is transposed into its four byte
planes (all lowest bytes, then all second bytes, and so on), and every plane is compressed by
itself: the upper planes of a vocabulary of 50,000 are almost constant.

The files are Parquet so that any store Spark reaches will do and lost tasks leave nothing
behind: ``chunks`` has one row per chunk, ``index`` one row per shard with the number of ids
before it.  Both are needed to read.
"""

from __future__ import annotations

import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from shredkit.llm.batches import small_batches
from shredkit.llm.pieces import TextEncoder

BLOCK_IDS = 65_536
CHUNK_IDS = 1_000_000


def to_planes(ids: np.ndarray, pack: zstandard.ZstdCompressor) -> list[bytes]:
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return [pack.compress(plane.tobytes()) for plane in planes]


def from_planes(planes: list[bytes], unpack: zstandard.ZstdDecompressor) -> np.ndarray:
    flat = [np.frombuffer(unpack.decompress(plane), np.uint8) for plane in planes]
    return np.ascontiguousarray(np.stack(flat, axis=1)).view("<u4").reshape(-1)


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """Little-endian 32-bit ids of a text's units; one encoder per worker process and file."""
    tokenizer = Tokenizer.from_file(path)

    def encode(unit: str) -> bytes:
        return np.array(tokenizer.encode(unit, add_special_tokens=False).ids, "<u4").tobytes()

    def encode_piece(piece: str) -> bytes:
        ids = [token.id for token in tokenizer.model.tokenize(piece)]
        return struct.pack(f"<{len(ids)}I", *ids)

    added = {t.content: encode(t.content) for t in tokenizer.get_added_tokens_decoder().values()}
    return TextEncoder(encode, encode_piece, b"".join, added)


def write_planes(
    docs: DataFrame, tokenizer: str, path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every whole text, append ``end_id``, and write the ids under ``path``.

    Rows go in ascending order of ``id_col`` (NULL first), then of the text.  A NULL or empty
    text is stored as ``end_id`` alone.  An empty table leaves an empty but readable file set.
    """
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    kind = docs.schema[0].dataType
    ordered = docs.repartitionByRange("doc").sortWithinPartitions("doc", "text")
    schema = StructType.fromDDL(
        f"shard int, before bigint, docs array<{kind.simpleString()}>, lengths array<int>, blocks array<array<binary>>"
    )
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        encode, pack, shard = encoder(tokenizer), zstandard.ZstdCompressor(), TaskContext.get().partitionId()
        before, held, names, lengths, parts = 0, 0, [], [], []

        def chunk():
            ids = np.frombuffer(b"".join(parts), "<u4")
            blocks = [to_planes(ids[i : i + BLOCK_IDS], pack) for i in range(0, len(ids), BLOCK_IDS)]
            return pa.RecordBatch.from_arrays([
                pa.array([shard], pa.int32()), pa.array([before], pa.int64()), pa.array([names], pa.list_(doc_type)),
                pa.array([lengths], pa.list_(pa.int32())), pa.array([blocks], pa.list_(pa.list_(pa.binary()))),
            ], schema.names)

        for batch in small_batches(batches):
            doc_type = batch.schema.field(0).type
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = b"".join([*encode(text or ""), end])
                names.append(name)
                lengths.append(len(ids) // 4)
                parts.append(ids)
                held += len(ids) // 4
                if held >= CHUNK_IDS:
                    yield chunk()
                    before, held, names, lengths, parts = before + held, 0, [], [], []
        if names:
            yield chunk()

    ordered.mapInArrow(run, schema).write.option("compression", "none").parquet(f"{path}/chunks")
    spark = docs.sparkSession
    shards = spark.read.parquet(f"{path}/chunks").groupBy("shard").agg(
        F.max(F.col("before") + F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n_ids")
    )
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per write task
    shards.select("shard", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("shard_start")).write.parquet(
        f"{path}/index"
    )


def read_planes(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """``id_col, start, ids``: each document's ids as little-endian 32-bit integers, and how many ids precede it."""
    chunks = spark.read.parquet(f"{path}/chunks")
    # the index has one row per write task, which bounds what is sent to every executor
    placed = chunks.join(F.broadcast(spark.read.parquet(f"{path}/index")), "shard")
    placed = placed.select((F.col("shard_start") + F.col("before")).alias("start"), "docs", "lengths", "blocks")
    kind = chunks.schema["docs"].dataType.elementType

    def run(batches):
        unpack = zstandard.ZstdDecompressor()
        for batch in small_batches(batches, 1):
            start, lengths = batch.column(0)[0].as_py(), batch.column(2)[0].values.to_numpy()
            ids = b"".join(from_planes(b, unpack).tobytes() for b in batch.column(3)[0].as_py())
            ends = np.cumsum(lengths, dtype=np.int64)
            starts = ends - lengths
            cut = [ids[4 * a : 4 * b] for a, b in zip(starts, ends)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1)[0].values, pa.array(start + starts), pa.array(cut, pa.binary())], [id_col, "start", "ids"]
            )

    return placed.mapInArrow(run, f"`{id_col}` {kind.simpleString()}, start bigint, ids binary")
