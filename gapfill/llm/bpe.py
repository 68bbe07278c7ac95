"""Byte-level BPE over a whole corpus, encoding each frequent word once.

Texts are cut into pre-tokens with their positions, and one shuffle counts
every distinct pre-token of the corpus. The most frequent ones are encoded
once and joined back by position in every task; their number is fixed, so the
table that each task receives never grows with the corpus. The rare rest is
encoded where it stands: sending it through a second shuffle would move every
text once more to save a few per cent of the encoding. Decoding joins token
ids with the vocabulary's token bytes.

The vocabulary is a rank file (base64 token and rank on each line) that the
driver reads.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from gapfill.llm.pretokens import pretokens
from gapfill.llm.scratch import Scratch
from gapfill.llm.textbytes import Hasher, chunks, list_array, utf8

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words in the table that every task receives: about 5 MB.
FREQUENT = 1 << 18
#: Bytes of text that a task works on at once; the arrays over them take some fifty times as much.
PIECE_BYTES = 1 << 20


def read_ranks(name: str, folder: str | None = None) -> bytes:
    """A rank file of ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def token_bytes(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line.strip())}


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=token_bytes(ranks), special_tokens={})


def _encode_words(ranks: bytes, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the words, one after another, and each word's number of ids."""
    ids = _encoding(ranks).encode_ordinary_batch([w.decode() for w in words], num_threads=1)
    counts = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
    return np.fromiter((i for x in ids for i in x), dtype=np.int32, count=int(counts.sum())), counts


def _pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    raw = data.tobytes()
    return [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())]


def _count_words(batches):
    """Distinct pre-tokens with their counts, merged over about a MB of text."""
    for batch in batches:
        data, offsets = utf8(batch.column(0))
        for _, _, part, ends in chunks(data, offsets, PIECE_BYTES):
            starts, stops, _ = pretokens(part, ends)
            _, first, n = np.unique(Hasher(part)(starts, stops), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(_pieces(part, starts[first], stops[first]), pa.binary()), pa.array(n)], ["word", "n"])


def _encode_batches(ranks: bytes):
    """The hash and ids of each word."""

    def run(batches):
        for batch in batches:
            words = batch.column(0).to_pylist()
            ends = np.cumsum([0, *map(len, words)])
            hashes = Hasher(np.frombuffer(b"".join(words), dtype=np.uint8))(ends[:-1], ends[1:])
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), list_array(*_encode_words(ranks, words))], ["hash", "ids"])

    return run


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every distinct pre-token of the corpus (``word``) and its count ``n``."""
    texts = docs.select(F.col(text_col).cast("string"))
    return texts.mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int = FREQUENT) -> DataFrame:
    """At most ``most`` words: all above the lowest count that leaves so few."""
    step = F.floor(8 * F.log2("n"))
    sizes = sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True)  # a few hundred rows
    total, least = 0, None
    for s in sizes:
        total += s["count"]
        if total > most:
            break
        least = s["step"]
    return counts.where(step >= least) if least is not None else counts.limit(0)


def encode(docs: DataFrame, ranks: bytes, text_col: str = "text", ids_col: str = "ids", frequent: int = FREQUENT) -> DataFrame:
    """``docs`` with the token ids of each whole text in ``ids_col``.

    Null and empty texts have no ids. All other columns stay; one named
    ``ids_col`` is replaced. Special tokens are ordinary text.
    """
    spark = docs.sparkSession
    counts = Scratch(spark, "encode").save(word_counts(docs, text_col).where("n > 1"), "words")
    table = frequent_words(counts, frequent).select("word").mapInArrow(_encode_batches(ranks), "hash long, ids array<int>").toArrow()
    hashes, lists = table["hash"].to_numpy().view(np.uint64), table["ids"].combine_chunks()
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    # The last row stands for no word, so that the table is never empty.
    hashes, sizes = np.append(hashes, np.uint64(2**64 - 1)), np.append(sizes, 0)
    order = np.argsort(hashes, kind="stable")
    known = spark.sparkContext.broadcast((hashes[order], (np.cumsum(sizes) - sizes)[order], sizes[order], lists.flatten().to_numpy()))

    docs = docs.drop(ids_col)
    position = docs.columns.index(next(c for c in docs.columns if c.lower() == text_col.lower()))

    def run(batches):
        hashes, first, sizes, ids = known.value
        for batch in batches:
            data, offsets = utf8(batch.column(position))
            for at, to, part, ends in chunks(data, offsets, PIECE_BYTES):
                starts, stops, n = pretokens(part, ends)
                h = Hasher(part)(starts, stops)
                row = np.minimum(np.searchsorted(hashes, h), len(hashes) - 1)
                found = (hashes[row] == h) & (sizes[row] > 0)
                size, source = sizes[row], first[row]
                rare = np.flatnonzero(~found)
                _, one, back = np.unique(h[rare], return_index=True, return_inverse=True)
                own, own_sizes = _encode_words(ranks, _pieces(part, starts[rare[one]], stops[rare[one]]))
                size[rare] = own_sizes[back]
                source[rare] = len(ids) + (np.cumsum(own_sizes) - own_sizes)[back]
                ends = np.cumsum(size)
                take = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(source - (ends - size), size)
                bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(n)])]
                out = np.concatenate([ids, own])[take]
                columns = [batch.column(k).slice(at, to - at) for k in range(batch.num_columns)]
                yield pa.RecordBatch.from_arrays([*columns, list_array(out, np.diff(bounds))], [*batch.schema.names, ids_col])

    return docs.mapInArrow(run, StructType([*docs.schema, StructField(ids_col, ArrayType(IntegerType()))]))


def decoder(ranks: bytes, position: int, bytes_col: str = "decoded"):
    """A function that adds the bytes for the ids in column ``position`` to Arrow batches, a few rows at a time."""

    def run(batches):
        vocabulary = sorted((rank, token) for token, rank in token_bytes(ranks).items())
        lengths = np.zeros(vocabulary[-1][0] + 1, dtype=np.int64)
        lengths[[rank for rank, _ in vocabulary]] = [len(token) for _, token in vocabulary]
        first = np.cumsum(lengths) - lengths
        flat = np.frombuffer(b"".join(token for _, token in vocabulary), dtype=np.uint8)
        for batch in batches:
            for at in range(0, batch.num_rows, 250):
                part = batch.slice(at, 250)
                lists = part.column(position)
                ids = lists.flatten().to_numpy(zero_copy_only=False)
                size = lengths[ids]
                ends = np.cumsum(size)
                raw = flat[np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(first[ids] - (ends - size), size)]
                counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
                column = pa.Array.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(raw)])
                yield pa.RecordBatch.from_arrays([*part.columns, column.cast(pa.binary())], [*part.schema.names, bytes_col])

    return run


def decode(tokens: DataFrame, ranks: bytes, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """``tokens`` with the bytes that each row's ids stand for; none for null ids."""
    tokens = tokens.drop(bytes_col)
    run = decoder(ranks, tokens.columns.index(ids_col), bytes_col)
    return tokens.mapInArrow(run, StructType([*tokens.schema, StructField(bytes_col, BinaryType())]))
