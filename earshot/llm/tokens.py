"""Token counts that match the tokenizer library's result for each full text.

No BOS, EOS or padding tokens are added and nothing is truncated. Special token strings within a text
follow the library's default handling.
"""

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession

from earshot.llm.batches import (
    TextBatchFunction,
    as_bytes,
    as_strings,
    byte_lengths,
    chunk_by_size,
    map_text_batches,
)
from earshot.llm.columns import uses_columns

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_TOKENIZER_BYTES = 256 << 20
# The tokenizer libraries use about 100 bytes of memory per input byte in a batch.
ENCODE_BATCH_BYTES = 1 << 17
PIECE_CACHE_SIZE = 500_000
MAX_CACHED_PIECE_LENGTH = 32
SENTENCEPIECE_SPACE = "\u2581"
MAX_WHITESPACE_CODE_POINT = 0x3000


@dataclass(frozen=True)
class Encoder:
    """Wrapper around a tokenizer library's batch encoding that returns only token counts.

    ``splits_at_spaces`` is true if no token can span a non-whitespace character and the following space.
    """

    lengths: Callable[[list[str]], list[int]]
    splits_at_spaces: bool


def _load_json_encoder(content: bytes) -> Encoder:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    config = json.loads(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = config.get("pre_tokenizer") or {}
    splits_on_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    tokens_span_spaces = any(
        token["rstrip"] or " " in token["content"]
        for token in config.get("added_tokens", [])
    )
    return Encoder(
        lambda texts: [
            len(tokens)
            for tokens in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ],
        splits_on_words and not tokens_span_spaces and not config.get("normalizer"),
    )


def _load_sentencepiece_encoder(content: bytes) -> Encoder:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    pieces = processor.id_to_piece(list(range(processor.vocab_size())))
    return Encoder(
        lambda texts: [
            len(tokens) for tokens in processor.encode(texts, num_threads=1)
        ],
        not any(
            SENTENCEPIECE_SPACE in piece.lstrip(SENTENCEPIECE_SPACE) for piece in pieces
        ),
    )


ENCODER_LOADERS = {".json": _load_json_encoder, ".model": _load_sentencepiece_encoder}


class TokenCounter:
    """Counts tokens within a Spark task, using bounded memory.

    Texts are split before each space that follows a non-whitespace character, if the tokenizer's
    definition makes that safe; otherwise they are encoded whole. Pieces repeat often, so their counts
    are cached and only cache misses are encoded, in batches of similar byte size.
    """

    def __init__(self, encoder: Encoder) -> None:
        self._encoder, self._known = encoder, {}
        whitespace = [
            char
            for char in map(chr, range(MAX_WHITESPACE_CODE_POINT + 1))
            if char.isspace()
        ]
        self._ends_visible = np.ones(256, bool)
        self._ends_visible[
            [char.encode()[-1] for char in [*whitespace, SENTENCEPIECE_SPACE]]
        ] = False

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text, or 0 for null."""
        if not self._encoder.splits_at_spaces:
            return self._encode(as_strings(texts))
        raw_bytes = b"".join(as_bytes(texts))
        data = np.frombuffer(raw_bytes, np.uint8)
        text_offsets = np.cumsum([0, *byte_lengths(texts)])
        space_offsets = np.flatnonzero(data[1:] == ord(" ")) + 1
        split_offsets = space_offsets[
            self._ends_visible[data[space_offsets - 1]]
            & ~np.isin(space_offsets, text_offsets)
        ]
        piece_offsets = np.insert(
            split_offsets, np.searchsorted(split_offsets, text_offsets), text_offsets
        )
        pieces = pa.LargeStringArray.from_buffers(
            len(piece_offsets) - 1, pa.py_buffer(piece_offsets), pa.py_buffer(raw_bytes)
        )

        first_piece_indices = np.searchsorted(
            split_offsets, text_offsets[:-1]
        ) + np.arange(len(texts))
        token_counts = np.zeros(len(pieces), np.int64)
        is_continuation = np.ones(len(pieces), bool)
        is_continuation[first_piece_indices] = False
        dict_encoded = pieces.filter(is_continuation).dictionary_encode()
        token_counts[is_continuation] = self._continue(
            as_strings(dict_encoded.dictionary)
        )[dict_encoded.indices.to_numpy()]
        token_counts[first_piece_indices] = self._encode(
            as_strings(pieces.take(first_piece_indices))
        )
        return np.add.reduceat(token_counts, first_piece_indices)

    def _continue(self, pieces: list[str]) -> np.ndarray:
        """Count the tokens each piece adds mid-text. Uses a dummy prefix, as the start of a text encodes differently."""
        uncached = [piece for piece in pieces if piece not in self._known]
        prefix_length, *lengths = self._encode(
            ["a", *(f"a{piece}" for piece in uncached)]
        ).tolist()
        self._known.update(
            (piece, length - prefix_length) for piece, length in zip(uncached, lengths)
        )
        token_counts = np.fromiter(map(self._known.get, pieces), np.int64)
        for piece in uncached:
            if (
                len(piece) > MAX_CACHED_PIECE_LENGTH
                or len(self._known) > PIECE_CACHE_SIZE
            ):
                del self._known[piece]
        return token_counts

    def _encode(self, texts: list[str]) -> np.ndarray:
        batches = chunk_by_size(
            np.array([len(text.encode()) + 1 for text in texts]), ENCODE_BATCH_BYTES
        )
        return np.array(
            [
                length
                for batch in batches
                for length in self._encoder.lengths(texts[batch])
            ],
            np.int64,
        )


def broadcast_tokenizer(
    spark: SparkSession, path: str | None = None
) -> Callable[[], TokenCounter]:
    """Broadcast a ``.json`` or ``.model`` tokenizer and return a ``TokenCounter`` factory for use in tasks.

    The file only needs to exist on the driver. It defaults to ``DEFAULT_TOKENIZER`` in the directory
    given by the ``TOKENIZER_DIR`` environment variable.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    if file.suffix not in ENCODER_LOADERS or file.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(
            f"{file} is not a tokenizer file ending in {' or '.join(ENCODER_LOADERS)}"
        )
    broadcast_content = spark.sparkContext.broadcast(file.read_bytes())
    load_encoder = ENCODER_LOADERS[file.suffix]

    def create_counter() -> TokenCounter:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return TokenCounter(load_encoder(broadcast_content.value))

    return create_counter


@uses_columns("text")
def count_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` to every row, including duplicates, without a shuffle.

    Both are 0 for a null or empty text, and long texts are never truncated. ``tokenizer`` is the
    path passed to ``broadcast_tokenizer``.
    """
    create_counter = broadcast_tokenizer(docs.sparkSession, tokenizer)

    def make_batch_function() -> TextBatchFunction:
        counter = create_counter()

        def count_batch(texts: pa.Array) -> Iterator[tuple[int, int]]:
            return zip(byte_lengths(texts).tolist(), counter.count(texts).tolist())

        return count_batch

    return map_text_batches(
        docs, "n_bytes bigint, n_tokens bigint", make_batch_function
    )
