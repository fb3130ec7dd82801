"""Count the tokens of texts without bringing the tokens back to Spark."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

# A single space between two ASCII letters or digits. Tokens never span it: a token holds
# a word mark only at its start or in a run of marks, and the mark that the encoder puts
# before each text stands for the space taken away.
SAFE_SPACE = re.compile(r"(?<=[A-Za-z0-9,.]) (?=[A-Za-z0-9])")


def pieces(text: str, size: int) -> Iterator[str]:
    """Cut a text at safe spaces into pieces of about ``size`` characters.

    A stretch without a safe space stays whole, whatever its length.
    """
    start = 0
    while len(text) - start > size:
        cut = SAFE_SPACE.search(text, start + size)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.end()
    yield text[start:]


def byte_batches(texts: Iterator[tuple[int, str]], batch_bytes: int) -> Iterator[tuple[list[int], list[str]]]:
    """Group (row, piece) pairs into batches of about equal bytes, not equal rows."""
    rows, batch, held = [], [], 0
    for row, piece in texts:
        rows.append(row)
        batch.append(piece)
        held += len(piece.encode("utf-8", "surrogatepass"))
        if held >= batch_bytes:
            yield rows, batch
            rows, batch, held = [], [], 0
    if batch:
        yield rows, batch


def _lengths(arrays: Iterator[pa.Array], model: bytes, piece_chars: int, batch_bytes: int) -> Iterator[pa.Array]:
    import sentencepiece

    encode = partial(sentencepiece.SentencePieceProcessor(model_proto=model).encode, num_threads=1)
    for array in arrays:
        counts = [0] * len(array)
        cut = ((row, piece) for row, text in enumerate(array)
               for piece in pieces(text.as_py() or "", piece_chars) if piece)
        for rows, batch in byte_batches(cut, batch_bytes):
            for row, tokens in zip(rows, encode(batch)):
                counts[row] += len(tokens)
        yield pa.array(counts, pa.int64())


def token_counter(model: bytes, piece_chars: int = 4096, batch_bytes: int = 1 << 20) -> Callable[[Column], Column]:
    """A column function giving the number of tokens of a text under a SentencePiece model.

    ``model`` is the content of the model file; it travels with the job, so executors
    need no copy of the file. Only the counts return to Spark. Long texts are cut at
    spaces no token can span, so a count equals that of the whole text, and pieces are
    encoded in batches of about ``batch_bytes``. NULL counts as the empty text: 0 tokens.
    """
    @F.arrow_udf("long")
    def count(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _lengths(arrays, model, piece_chars, batch_bytes)

    return count


def token_counts(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of every row of ``docs`` (doc_id, text)."""
    with open(model_path, "rb") as file:
        count = token_counter(file.read())
    text = F.coalesce(F.col("text"), F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), count(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
