"""Write token ids as compressed byte planes, and read them back.

The ids of consecutive documents are cut into blocks of fixed size. A block is
turned on its side: the lowest bytes of all its ids come first, then the next
ones, and so on. Each such plane is compressed by itself with Zstandard; high
planes are nearly constant and shrink to almost nothing. A record holds the
blocks of a run of documents with its index: which documents, how many ids each,
and where the run starts. Records are rows of a Parquet table, so they live in
any store that Spark reaches, and a reader can fetch any run by its index alone.
"""

from __future__ import annotations

import os
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.subwords import TextEncoder
from tessera.llm.texts import read_documents, small_batches, whole_text
from tessera.session import scratch_path

BLOCK_IDS = 1 << 16
#: Ids in a record; a document is never cut, so a longer one makes a longer record.
RECORD_IDS = 1 << 20
END_ID = 0
RECORD = ("part int, start long, doc_ids array<long>, sizes array<int>, "
          "blocks array<struct<n: int, planes: array<binary>>>")
BLOCKS = pa.list_(pa.struct([("n", pa.int32()), ("planes", pa.list_(pa.binary()))]))


def pack_block(ids: np.ndarray) -> dict:
    """One block as its byte planes, lowest first, each compressed; planes of nothing but zeros are left out."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    used = max((k + 1 for k in range(4) if planes[k].any()), default=0)
    return {"n": len(ids), "planes": [zstandard.compress(planes[k].tobytes(), 3) for k in range(used)]}


def unpack_block(block: dict) -> np.ndarray:
    planes = np.zeros((4, block["n"]), np.uint8)
    for k, plane in enumerate(block["planes"]):
        planes[k] = np.frombuffer(zstandard.decompress(plane), np.uint8)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def byte_characters() -> dict[int, int]:
    """The character that byte-level vocabularies write for each byte: itself if visible, else one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {byte: byte if byte in visible else next(others) for byte in range(256)}


@lru_cache(maxsize=1)
def tokenizer_encoder(definition: str) -> TextEncoder:
    """An encoder by a tokenizer definition (JSON); names of special tokens in a text are ordinary text.

    Texts are split here, so the library only merges. A worker keeps the encoder from task
    to task, with the words that it has learned.
    """
    model, characters = Tokenizer.from_str(definition).model, np.zeros(256, "<u2")
    for byte, character in byte_characters().items():
        characters[byte] = character
    characters[0xFF] = 0xFFFF  # no text has this byte, so it can stand between pieces

    def encode_pieces(pieces: list[str]) -> list[list[int]]:
        data = np.frombuffer(b"\xff".join(map(str.encode, pieces)), np.uint8)
        written = characters[data].tobytes().decode("utf-16-le")
        return [[t.id for t in model.tokenize(w)] for w in written.split("\uffff")] if pieces else []

    return TextEncoder(encode_pieces, remembered=192 << 20)


def write_tokens(docs: DataFrame, definition: str, path: str, end_id: int = END_ID) -> None:
    """Encode every text by a tokenizer definition (JSON) and write the ids to ``path`` in ascending ``doc_id`` order.

    Each document ends with ``end_id``; a null text has no other id. Rows without an id
    come first, repeated rows stay. An existing path is an error.
    """
    def records(batches):
        encoder, start, part = tokenizer_encoder(definition), 0, 0
        doc_ids, found, size = [], [], 0

        def record():
            ids = np.concatenate(found)
            blocks = [pack_block(ids[i:i + BLOCK_IDS]) for i in range(0, len(ids), BLOCK_IDS)]
            return pa.record_batch({
                "part": pa.array([part], pa.int32()), "start": pa.array([start], pa.int64()),
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "sizes": pa.array([[len(f) for f in found]], pa.list_(pa.int32())), "blocks": pa.array([blocks], BLOCKS)})

        for batch in small_batches(batches):
            part = batch["part"][0].as_py() if batch.num_rows else part
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder(batch["text"].to_pylist())):
                doc_ids.append(doc_id)
                found.append(np.append(ids, np.uint32(end_id)))
                size += len(ids) + 1
                if size >= RECORD_IDS:
                    yield record()
                    start, doc_ids, found, size = start + size, [], [], 0
        if doc_ids:
            yield record()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.select(F.spark_partition_id().alias("part"), "doc_id", "text").mapInArrow(records, RECORD).write.parquet(path)


def part_starts(spark: SparkSession, path: str) -> DataFrame:
    """How many ids come before each part of the written order; there is one row per writing task."""
    sizes = (spark.read.schema(RECORD).parquet(path).select("part", F.explode("sizes").alias("n"))
             .groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect())
    starts = np.cumsum([0, *(r["n"] for r in sizes)])
    return spark.createDataFrame([(r["part"], int(s)) for r, s in zip(sizes, starts)], "part int, before long")


def read_tokens(spark: SparkSession, path: str, digest: bool = False) -> DataFrame:
    """Every document's ids from a written folder: ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids``.

    With ``digest``, a checksum ``ids_crc32`` of the ids as little-endian 32-bit integers takes their place.
    """
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.concatenate([unpack_block(b) for b in row["blocks"]])
                ends = np.cumsum(row["sizes"])
                each = np.split(ids, ends[:-1])
                last = ({"ids_crc32": pa.array([crc32(i.astype("<u4").tobytes()) for i in each], pa.int64())} if digest
                        else {"ids": pa.array(each, pa.list_(pa.int32()))})
                yield pa.record_batch({
                    "part": pa.array([row["part"]] * len(each), pa.int32()), "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array(row["start"] + ends - row["sizes"], pa.int64()),
                    "n_tokens": pa.array(row["sizes"], pa.int64()), **last})

    last = "ids_crc32 long" if digest else "ids array<int>"
    found = spark.read.schema(RECORD).parquet(path).mapInArrow(
        run, f"part int, doc_id long, start long, n_tokens long, {last}")
    return found.join(part_starts(spark, path), "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", last.split()[0])


def write_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None,
                    path: str | None = None) -> DataFrame:
    """Write the token ids of every document, read the files back, and report where each document lies."""
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    path = path or scratch_path(spark, "token-files")
    write_tokens(read_documents(spark, data_dir), definition, path)
    return read_tokens(spark, path, digest=True)
