"""Byte-level pair encoding and decoding of texts by a file of merge ranks.

A task lists the distinct words of its texts, folds the ranked merges over the bytes
of each once, and puts the texts together from the results. Decoding joins the
pieces' bytes. Documents don't wait for each other, and nothing is shuffled.
"""

from __future__ import annotations

import base64
import os
from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.subwords import Ragged, TextEncoder
from tessera.llm.texts import read_documents, small_batches, whole_text


def load_ranks(rank_file: str | None = None) -> dict[bytes, int]:
    """Byte strings and their ranks from a rank file, by default the one in ``TOKENIZER_DIR``."""
    with open(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ranks of a word's pieces after all merges.

    Of all neighbours, those whose union has the lowest rank merge first, the leftmost of equals.
    """
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    end, start = list(range(1, size + 1)), list(range(-1, size))  # of the piece from a byte, of the piece up to one
    unions = [(ranks[word[i:i + 2]], i, i + 2) for i in range(size - 1) if word[i:i + 2] in ranks]
    heapify(unions)
    while unions:
        _, a, c = heappop(unions)
        b = end[a]
        if not b or b >= size or end[b] != c:
            continue  # one of the two has merged with another piece since
        end[a], end[b], start[c] = c, 0, a
        if c < size and (wider := word[a:end[c]]) in ranks:
            heappush(unions, (ranks[wider], a, end[c]))
        if a and (wider := word[start[a]:c]) in ranks:
            heappush(unions, (ranks[wider], start[a], c))
    found, a = [], 0
    while a < size:
        found.append(ranks[word[a:end[a]]])
        a = end[a]
    return found


def rank_encoder(ranks: dict[bytes, int]) -> TextEncoder:
    return TextEncoder(lambda words: [merge_word(w.encode(), ranks) for w in words])


class Decoder:
    """Joins the bytes of token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        pieces = [b""] * (max(ranks.values(), default=-1) + 1)
        for piece, rank in ranks.items():
            pieces[rank] = piece
        self.pieces = Ragged(np.frombuffer(b"".join(pieces), np.uint8), np.array([len(p) for p in pieces], np.int64))

    def __call__(self, ids: np.ndarray) -> bytes:
        return self.pieces.pick(ids).tobytes()


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id`` and the token ids (``ids``) of every text; a null text has none. Rows stay, repeated ones too."""
    def run(batches):
        encoder = rank_encoder(ranks)
        for batch in small_batches(batches):
            found = encoder(batch["text"].to_pylist())
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": pa.array(found, pa.list_(pa.int32()))})

    return _texts(docs).mapInArrow(run, "doc_id long, ids array<int>")


def decode(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id`` and the decoded bytes (``bytes``) of every row of ``doc_id`` and ``ids``; null ids give no bytes."""
    def run(batches):
        decoder = Decoder(ranks)
        for batch in batches:
            texts = [decoder(np.array(i or [], np.int64)) for i in batch["ids"].to_pylist()]
            yield pa.record_batch({"doc_id": batch["doc_id"], "bytes": pa.array(texts, pa.binary())})

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, bytes binary")


def encode_checked(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encode`` with the SHA-256 of the bytes that the ids decode to (``decoded_sha256``), in one pass."""
    def run(batches):
        encoder, decoder = rank_encoder(ranks), Decoder(ranks)
        for batch in small_batches(batches):
            found = encoder(batch["text"].to_pylist())
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": pa.array(found, pa.list_(pa.int32())),
                                   "decoded_sha256": pa.array([sha256(decoder(i)).hexdigest() for i in found], pa.string())})

    return _texts(docs).mapInArrow(run, "doc_id long, ids array<int>, decoded_sha256 string")


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Number and digest of every text's token ids, and the digest of the bytes that they decode to."""
    def run(batches):
        encoder, decoder = rank_encoder(ranks), Decoder(ranks)
        for batch in small_batches(batches):
            found = encoder(batch["text"].to_pylist())
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_tokens": pa.array([len(i) for i in found], pa.int64()),
                "ids_sha256": pa.array([sha256(i.astype("<u4")).hexdigest() for i in found], pa.string()),
                "decoded_sha256": pa.array([sha256(decoder(i)).hexdigest() for i in found], pa.string())})

    return _texts(docs).mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_documents(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and report digests of both."""
    return token_digests(read_documents(spark, data_dir), load_ranks(rank_file))
