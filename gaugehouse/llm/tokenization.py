"""Batch byte-level BPE tokenization that encodes each distinct word only once."""

import json
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gaugehouse.llm.arrays import pack_segments, run_offsets, string_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_WORDS_PER_CALL = 512


@dataclass(frozen=True)
class TokenizerFile:
    """A serialized byte-level BPE tokenizer, shipped to the executors so that only the driver needs the file.

    With ``specials_as_text``, a special token's string inside a document is encoded like any other text.
    """

    definition: str
    specials_as_text: bool = False

    @classmethod
    def read(
        cls, path: str | None = None, specials_as_text: bool = False
    ) -> "TokenizerFile":
        """Read and validate ``path``, which defaults to ``DEFAULT_TOKENIZER`` under ``$TOKENIZER_DIR``."""
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        splits_at_words = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        if (
            not splits_at_words
            or pre_tokenizer.get("add_prefix_space")
            or config.get("normalizer")
        ):
            raise ValueError(
                "only byte-level tokenizers that split at words and leave the text as it is are supported"
            )
        return cls(definition, specials_as_text)


class WordwiseEncoder:
    """An encoder that produces the same token IDs as tokenizing whole texts, several times faster.

    No token spans a word and the whitespace after it. Texts are therefore split at those boundaries, the segments
    are deduplicated and encoded, and their token IDs are concatenated in the original order.
    """

    def __init__(self, file: TokenizerFile) -> None:
        # Spark already runs one task per core, so tokenizer threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(file.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = file.specials_as_text
        # A byte-level vocabulary represents each byte as one character; added tokens are plain text.
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        byte_lengths |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        self._token_bytes = np.zeros(max(byte_lengths) + 1, np.int64)
        self._token_bytes[list(byte_lengths)] = list(byte_lengths.values())

    def encode(
        self, chunks: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flattened token IDs and per-text offsets for each chunk. Texts must not be null.

        Segments are deduplicated across chunks, but only one chunk's token IDs are in memory at a time.
        """
        segments, offsets_by_chunk = zip(*map(_split_segments, chunks), strict=True)
        segments = pa.chunked_array(segments).dictionary_encode().combine_chunks()
        pa.default_memory_pool().release_unused()
        ids_by_segment = self._encode_each(segments.dictionary)
        start = 0
        for text_offsets in offsets_by_chunk:
            token_ids = ids_by_segment.take(
                segments.indices.slice(start, text_offsets[-1])
            )
            start += text_offsets[-1]
            yield token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[
                text_offsets
            ]

    def _encode_each(self, segments: pa.Array) -> pa.LargeListArray:
        """Return each segment's token IDs, batching segments into one string where that preserves token boundaries."""
        data, offsets = string_bytes(segments)
        split_mask = ~_word_end_mask(data)[offsets]
        split_mask[::_WORDS_PER_CALL] = True
        strings = pc.cast(
            pack_segments(data, offsets[split_mask]), pa.string()
        ).to_pylist()
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in strings
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(run_offsets(self._token_bytes[ids]), offsets), ids
        )


def _split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word ends, returning the segments and each text's offset into them."""
    data, text_offsets = string_bytes(texts)
    is_boundary = _word_end_mask(data)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack_segments(data, boundaries), np.searchsorted(boundaries, text_offsets)


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Flag the byte boundaries where a space or line feed follows a character that cannot be whitespace."""
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[1:-1] = (data[1:] == 0x20) | (data[1:] == 0x0A)
    is_word_end[1:] &= data > 0x20
    # In UTF-8, non-ASCII whitespace is two bytes with lead byte 0xC2, or three with a lead byte from 0xE1 to 0xE3.
    is_word_end[2:] &= data[:-1] != 0xC2
    is_word_end[3:] &= data[:-2] - np.uint8(0xE1) > 2
    return is_word_end
