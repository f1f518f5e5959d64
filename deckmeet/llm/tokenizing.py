"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import json
import re
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from deckmeet.llm.arrays import slice_texts

_TOKEN_ID_DTYPE = np.dtype("<u4")

# The byte-level BPE pre-tokenization pattern, and the bytes that map to themselves in its vocabulary. The
# non-capturing group lets tiktoken match everything but the lookahead without backtracking.
_SPLIT_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# On longer runs of whitespace or non-whitespace, tiktoken may take quadratic time or overflow its stack.
_LONG_RUN_CHARS = 4096
_LONG_RUN = re.compile(rf"\S{{{_LONG_RUN_CHARS}}}|\s{{{_LONG_RUN_CHARS}}}")


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, eos_token_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split the ids into chunks of at most ``max_tokens``.

    The remainder becomes the first chunk, so the end of a document always has a full context. Returns ``doc_id``,
    ``piece`` (0-based chunk index), ``start``, ``length`` and ``ids`` (little-endian uint32). Null or empty text
    yields only ``eos_token_id``. Each row is chunked independently, even if its id is null or duplicated. Other
    columns are ignored, and empty input returns no rows.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file. It is broadcast, so executors need no local copy.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, extract_merge_ranks(tokenizer_json))
    )
    eos_bytes = np.array([eos_token_id], _TOKEN_ID_DTYPE).tobytes()

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = build_encoder(*tokenizer_broadcast.value)
        for batch in batches:
            for row_slice in slice_texts(batch["text"]):
                texts = enumerate(batch["text"][row_slice].to_pylist())
                chunks = (
                    (row, *chunk)
                    for row, text in texts
                    for chunk in _chunk_token_ids(encode(text) + eos_bytes, max_tokens)
                )
                row_indices, *columns = map(pa.array, zip(*chunks))
                yield pa.record_batch(
                    [batch["doc_id"][row_slice].take(row_indices), *columns],
                    ["doc_id", "piece", "start", "ids"],
                )

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")
    return texts.mapInArrow(
        tokenize_batches, "doc_id bigint, piece bigint, start bigint, ids binary"
    ).selectExpr(
        "doc_id",
        "int(piece) AS piece",
        "start",
        f"length(ids) div {_TOKEN_ID_DTYPE.itemsize} AS length",
        "ids",
    )


def build_encoder(
    tokenizer_json: str, merge_ranks: dict[bytes, int] | None
) -> Callable[[str], bytes]:
    """Return a function that encodes text as packed token ids, without adding special tokens.

    If ``merge_ranks`` is given (see ``extract_merge_ranks``), texts without long runs or added tokens are encoded
    with tiktoken, which produces the same ids several times faster.
    """
    added_tokens = [
        token["content"] for token in json.loads(tokenizer_json)["added_tokens"]
    ]
    fast_encoder = merge_ranks and tiktoken.Encoding(
        "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=merge_ranks, special_tokens={}
    )

    @cache
    def load_tokenizer() -> Tokenizer:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def can_use_tiktoken(text: str) -> bool:
        long_runs = (
            _LONG_RUN.match(text, start)
            for start in range(0, len(text), _LONG_RUN_CHARS)
        )
        return not any(long_runs) and not any(token in text for token in added_tokens)

    def encode(text: str) -> bytes:
        if fast_encoder and can_use_tiktoken(text):
            return (
                fast_encoder.encode_to_numpy(text)
                .astype(_TOKEN_ID_DTYPE, copy=False)
                .tobytes()
            )
        return np.array(
            load_tokenizer().encode(text, add_special_tokens=False).ids, _TOKEN_ID_DTYPE
        ).tobytes()

    return encode


def extract_merge_ranks(tokenizer_json: str) -> dict[bytes, int] | None:
    """Return tiktoken merge ranks (token bytes to id), or None if the tokenizer is not compatible.

    It must be plain byte-level BPE whose ids follow the merge order and whose tokens each encode to themselves.
    """
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if not is_plain_byte_level or config["normalizer"] or "merges" not in model:
        return None
    unprintable_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(256 + i): byte for i, byte in enumerate(unprintable_bytes)
    }
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    tokenize = Tokenizer.from_str(tokenizer_json).model.tokenize
    if any(
        [subtoken.value for subtoken in tokenize(token)] != [token]
        for token in [*char_to_byte, *merged_tokens]
    ):
        return None
    if merged_tokens != sorted(merged_tokens, key=model["vocab"].get):
        return None
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged_tokens]
    }


def _chunk_token_ids(
    packed_ids: bytes, max_tokens: int
) -> Iterator[tuple[int, int, bytes]]:
    stops = range(len(packed_ids) // _TOKEN_ID_DTYPE.itemsize, 0, -max_tokens)
    for chunk_index, stop in enumerate(reversed(stops)):
        start = max(stop - max_tokens, 0)
        yield chunk_index, start, packed_ids[
            start * _TOKEN_ID_DTYPE.itemsize : stop * _TOKEN_ID_DTYPE.itemsize
        ]
