"""Byte-level BPE encoding and decoding by a public rank file.

Long texts are cut into overlapping chunks that are pre-tokenised on their own.
A chunk that starts inside a pre-token is out of step with the text at first;
from the first boundary that it shares with the chunk before it, both split the
text alike, because the pattern never looks back.  The chunks are stitched at
the first such boundary that does not follow white space, whose split depends on
what comes after it, and the pieces between the stitches are encoded separately.
Decoding joins the tokens' bytes.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maskspark.session import bound_batches


RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokens of the rank files: contractions, words, numbers, other marks and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 32_768
OVERLAP = 512


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file with one ``base64 rank`` pair a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def send_ranks(spark: SparkSession, tokenizer_dir: str | None = None, rank_file: str = RANK_FILE):
    """Broadcast a rank file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return spark.sparkContext.broadcast(read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], rank_file)))


@lru_cache(maxsize=2)
def _encoding(ranks):
    import tiktoken
    return tiktoken.Encoding("byte-ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(ranks) -> list[bytes]:
    tokens = [b""] * (max(ranks.value.values()) + 1)
    for token, rank in ranks.value.items():
        tokens[rank] = token
    return tokens


def boundaries(text: str, start: int, end: int, pattern: regex.Pattern) -> list[int]:
    """Starts of the pre-tokens when splitting ``text[start:end]`` on its own.

    What follows ``end`` can change the last characters' split (a contraction
    such as ``'re`` may be cut in two), so no start among the last three is
    given unless the text ends there.
    """
    sure = end if end == len(text) else end - 3
    return [b for m in pattern.finditer(text[start:end]) if (b := start + m.start()) < sure]


def stitches(text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> list[int]:
    """Places, 0 first, at which a long text can be cut without changing its pre-tokens.

    Each chunk is compared with the next over their overlap; where they share no
    boundary there that follows other than white space, the overlap doubles until
    they do or the text ends.
    """
    pattern = regex.compile(SPLIT_PATTERN)
    cuts, start = [0], chunk
    while start < len(text):
        reach = overlap
        while True:
            end = min(len(text), start + reach)
            left = set(boundaries(text, cuts[-1], end, pattern))
            shared = next((b for b in boundaries(text, start, end, pattern) if b in left and not text[b - 1].isspace()), None)
            if shared is not None or end == len(text):
                break
            reach *= 2
        if shared is None:
            break
        cuts.append(shared)
        start = shared + chunk
    return cuts


def encoder(ranks, chunk: int = CHUNK, overlap: int = OVERLAP):
    """Arrow UDF from text to token ids; special tokens' strings are ordinary text, null is empty."""
    @F.arrow_udf("array<int>")
    def encode(text: pa.Array) -> pa.Array:
        encoding = _encoding(ranks)
        offsets, ids = [0], []
        for value in text:
            whole = value.as_py() or ""
            cuts = stitches(whole, chunk, overlap) if len(whole) > chunk else [0]
            n = 0
            for a, b in zip(cuts, [*cuts[1:], len(whole)]):
                piece = encoding.encode_ordinary(whole[a:b])
                ids.append(np.array(piece, np.int32))
                n += len(piece)
            offsets.append(offsets[-1] + n)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))
    return encode


def decoder(ranks):
    """Arrow UDF from token ids to the bytes they stand for; null decodes to no bytes."""
    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        token = _token_bytes(ranks).__getitem__
        return pa.array([b"".join(map(token, row)) if row else b"" for row in ids.to_pylist()], pa.binary())
    return decode


def with_tokens(docs: DataFrame, ranks, text_col: str = "text", name: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of their whole texts; null texts get an empty list, all other columns stay."""
    bound_batches(docs.sparkSession)
    return docs.withColumn(name, encoder(ranks)(F.col(text_col)))


def decoded(ids: Column, ranks) -> Column:
    """The bytes of a column of token ids: the text as UTF-8 where the ids came from whole texts."""
    return decoder(ranks)(ids)
