"""Encode full texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from feedgauge.llm.columns import limit_arrow_batch_size, text_or_empty
from feedgauge.llm.ragged import RaggedArray, split_batches

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_BATCH_BYTES = 4 << 20
_CACHE_BYTES = 32 << 20
_ENCODE_BATCH_SIZE = 256
_BLANK, _NEWLINE, _UNCERTAIN, _VISIBLE, _LETTER, _PUNCTUATION = range(6)


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, by default ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.

    The definition is serialized with the tasks, so executors do not need a copy of the file.
    """
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word and produces identical output.

    A byte-level tokenizer never merges across word boundaries, so texts can be split there.
    Other tokenizer types receive unsplit texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.id_type = np.dtype("<u2" if len(self._token_bytes) <= 1 << 16 else "<u4")
        self._classes = _build_byte_classes(self._tokenizer)
        self._forget()

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Return the token ids of each text, without adding special tokens."""
        boundaries = self._cuts(texts)
        words = RaggedArray(texts.values, boundaries).to_binary().dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        offsets = ids.offsets.to_numpy()[np.searchsorted(boundaries, texts.offsets)]
        return RaggedArray(ids.values.to_numpy(), offsets.astype(np.int64))

    def _cuts(self, texts: RaggedArray) -> np.ndarray:
        """Return the byte offsets that are guaranteed to be pre-token boundaries."""
        byte_classes = np.frombuffer(
            texts.values.tobytes().translate(self._classes), np.uint8
        )
        is_visible = np.append(byte_classes >= _VISIBLE, False)
        is_visible[texts.offsets] = False
        is_boundary = np.zeros(len(is_visible), bool)
        is_boundary[:-1] = (byte_classes <= _NEWLINE) & is_visible[1:]
        is_boundary[1:] |= (byte_classes == _NEWLINE) & is_visible[1:]
        is_boundary[1:-1] |= (byte_classes[:-1] == _LETTER) & (
            byte_classes[1:] == _PUNCTUATION
        )
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct ``words``, encoding and caching any cache misses."""
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        word_bytes = RaggedArray.of_bytes(words).padded(2, ord("\t"))
        first_byte, second_byte = (
            word_bytes.values[word_bytes.offsets[:-1] + i] for i in (0, 1)
        )
        joinable = (first_byte == ord(" ")) & (
            np.frombuffer(self._classes, "u1")[second_byte] >= _VISIBLE
        )
        for mask, encode_fn in (
            (joinable, self._encode_joined),
            (~joinable, self._encode_each),
        ):
            misses = np.flatnonzero(mask & (cache_indices < 0))
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            batches = [
                words.take(misses[i : i + _ENCODE_BATCH_SIZE])
                for i in range(0, len(misses), _ENCODE_BATCH_SIZE)
            ]
            self._words = pa.concat_arrays([self._words, *batches])
            self._ids = pa.concat_arrays([self._ids, *map(encode_fn, batches)])
        return self._ids.take(cache_indices)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        strings = texts.cast(pa.string()).tolist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], self._ids.type)

    def _encode_joined(self, words: pa.Array) -> pa.ListArray:
        """Encode space-prefixed words as one concatenated text to avoid a tokenizer call per word."""
        word_bytes = RaggedArray.of_bytes(words)
        ids = self._encode_each(
            pa.array([word_bytes.values.tobytes()])
        ).values.to_numpy()
        token_ends = np.cumsum(self._token_bytes[ids])
        return RaggedArray(
            ids, np.searchsorted(token_ends, word_bytes.offsets, "right")
        ).to_lists()

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.from_numpy_dtype(self.id_type)))


def encode_documents(
    documents: DataFrame, tokenizer_json: str, with_ids: bool = True
) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and, if ``with_ids``, binary ``ids`` packed as ``id_type``."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer threading because Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = CachingEncoder(tokenizer_json)
        for batch in split_batches(batches, size=_BATCH_BYTES):
            ids = encoder.encode(RaggedArray.of_bytes(batch["text"]))
            with_counts = batch.append_column(
                "n_tokens", pa.array(ids.lengths)
            ).drop_columns("text")
            yield (
                with_counts.append_column("ids", ids.to_binary())
                if with_ids
                else with_counts
            )

    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.withColumn("text", F.make_valid_utf8(text_or_empty()))
    schema_parts = [
        texts.drop("text").schema.toDDL(),
        "n_tokens long",
        "ids binary" * with_ids,
    ]
    return texts.mapInArrow(encode_batches, ", ".join(filter(None, schema_parts)))


def _build_byte_classes(tokenizer: Tokenizer) -> bytes:
    """Build the byte-to-class lookup table used to find word boundaries.

    For unsupported tokenizers every byte is ``_UNCERTAIN``, so texts are never split.
    """
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    added_chars = "".join(token.content for token in added_tokens)
    classes = np.full(256, _UNCERTAIN, np.uint8)
    if (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and re.fullmatch("[!-~]*", added_chars)
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    ):
        classes[ord("!") :] = _VISIBLE
        classes[list(b" \n")] = _BLANK, _NEWLINE
        classes[list(ascii_letters.encode())] = _LETTER
        classes[[ord(char) for char in punctuation if char not in added_chars]] = (
            _PUNCTUATION
        )
        # UTF-8 lead bytes of non-ASCII whitespace, and the first byte of each added token.
        classes[
            [0xC2, 0xE1, 0xE2, 0xE3, *(ord(token.content[0]) for token in added_tokens)]
        ] = _UNCERTAIN
    return classes.tobytes()
