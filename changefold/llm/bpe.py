"""Encode and decode documents with BPE, without a shuffle. See ``byte_pairs`` for the merge algorithm."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from changefold.llm.arrays import owners
from changefold.llm.batches import (
    Batches,
    to_binary_array,
    iter_chunks,
    to_list_array,
    numbers,
)
from changefold.llm.byte_pairs import Ragged
from changefold.llm.staging import select_id_and_bytes
from changefold.llm.tokenizer_files import Tokenizer

_CHUNK_BYTES = 1 << 21


def encode_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode each full text to ``doc_id``, ``n_tokens`` and ``token_ids``, keeping rows with duplicate or null ids.

    Null text produces no tokens. Special-token strings in the text map to their ids; no special tokens are added.
    """

    def encode(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, size=_CHUNK_BYTES):
            tokens = encode_texts(tokenizer, chunk["text"])
            sizes = np.diff(tokens.offsets)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": sizes,
                    "token_ids": to_list_array(tokens.ids, sizes),
                }
            )

    texts = select_id_and_bytes(docs, id_column, text_column)
    return texts.mapInArrow(encode, "doc_id long, n_tokens long, token_ids array<int>")


def decode_documents(
    encoded: DataFrame,
    tokenizer: Tokenizer,
    id_column: str = "doc_id",
    ids_column: str = "token_ids",
) -> DataFrame:
    """Decode each row to ``doc_id`` and ``text``, including special tokens.

    Null lists are treated as empty, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    If the tokenizer has no decoder, the token strings are joined with spaces.
    """

    def decode(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "token_ids", _CHUNK_BYTES // 4):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "text": decode_ids(tokenizer, chunk["token_ids"]),
                }
            )

    tokens = encoded.select(
        col(id_column).cast("long"), col(ids_column).cast("array<long>")
    )
    decoded = tokens.toDF("doc_id", "token_ids").mapInArrow(
        decode, "doc_id long, text binary"
    )
    return decoded.withColumn("text", make_valid_utf8(col("text").cast("string")))


def round_trip(
    docs: DataFrame,
    tokenizer: Tokenizer,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id``, ``n_tokens``, ``packed_ids`` and ``decoded``.

    Follows the same rules as ``encode_documents`` and ``decode_documents``. Token ids are packed as little-endian
    32-bit integers to match the training shard format.
    """

    def encode_and_decode(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, size=_CHUNK_BYTES):
            tokens = encode_texts(tokenizer, chunk["text"])
            sizes = np.diff(tokens.offsets)
            packed = to_binary_array(tokens.ids.astype("<u4"), tokens.offsets * 4)
            columns = [
                chunk["doc_id"],
                sizes,
                packed,
                decode_ids(tokenizer, to_list_array(tokens.ids, sizes)),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "n_tokens", "packed_ids", "decoded"]
            )

    texts = select_id_and_bytes(docs, id_column, text_column)
    result = texts.mapInArrow(
        encode_and_decode,
        "doc_id long, n_tokens long, packed_ids binary, decoded binary",
    )
    return result.withColumn("decoded", col("decoded").cast("string"))


def encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> Ragged:
    """Encode a batch of UTF-8 texts into one list of token ids per text."""
    longest_first = sorted(tokenizer.special_ids, key=len, reverse=True)
    special_pattern = re.compile(
        f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
    )
    words = []
    word_offsets = [0]
    special_ids = []
    special_positions = []
    special_offsets = [0]
    for text in texts.to_pylist():
        for index, part in enumerate(
            special_pattern.split(text.decode(errors="replace"))
        ):
            if index % 2:
                special_ids.append(tokenizer.special_ids[part])
                special_positions.append(len(words))
            else:
                words += tokenizer.split_words(part)
        word_offsets.append(len(words))
        special_offsets.append(len(special_ids))
    word_tokens = tokenizer.merges.encode(pa.array(words, pa.string()))
    ids = np.insert(
        word_tokens.ids, word_tokens.offsets[special_positions], special_ids
    )
    return Ragged(ids, word_tokens.offsets[word_offsets] + special_offsets)


def decode_ids(tokenizer: Tokenizer, token_ids: pa.Array) -> pa.Array:
    """Decode each list of token ids in a batch to bytes."""
    ids = numbers(token_ids.flatten().fill_null(-1))
    vocab = pa.array(tokenizer.spellings, pa.binary())
    tokens = vocab.take(pa.array(ids, mask=(ids < 0) | (ids >= len(vocab))))
    row_indices = owners(numbers(pc.list_value_length(token_ids).fill_null(0)))[
        numbers(tokens.is_valid())
    ]
    return pc.binary_join(
        to_list_array(
            tokens.drop_null(), np.bincount(row_indices, minlength=len(token_ids))
        ),
        tokenizer.separator,
    )
