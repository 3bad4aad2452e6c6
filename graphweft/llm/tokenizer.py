"""Batch encoding and decoding inside Spark tasks, using a ``tokenizers`` library tokenizer file."""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from graphweft.llm.arrays import to_list_array, sizes_to_offsets, concat_ranges
from graphweft.llm.words import TokenizedTexts

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_MAX_CACHE_BYTES = 60 << 20
_BYTES_PER_CACHE_ENTRY = 150
_WORDS_PER_CALL = 4096


class Codec:
    """Encodes without special tokens, truncation or padding; decoding keeps special tokens."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_by_word = self._words_are_independent(config)
        self._remembered: dict[str, bytes] = {}
        self._room = _MAX_CACHE_BYTES
        ids = range(self._tokenizer.get_vocab_size())
        self._tokens = pa.array(map(self._tokenizer.id_to_token, ids), pa.string())

    def encode_one(self, text: str) -> np.ndarray:
        """Encode a single text as token ids."""
        return np.array(self._ids([text])[0], np.int32)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts as token ids. If the vocabulary allows, each distinct word is encoded once."""
        if not self._word_by_word:
            return pa.array(self._ids(texts.to_pylist()), _TOKEN_IDS_TYPE)
        words = TokenizedTexts.of(texts)
        packed = self._packed_ids(
            words.spellings.to_numpy(zero_copy_only=False).tolist()
        )
        flat_ids = np.frombuffer(b"".join(packed), np.int32)
        lengths = (
            np.fromiter(map(len, packed), np.int64, len(packed)) // flat_ids.itemsize
        )
        starts = sizes_to_offsets(lengths)[words.codes]
        sizes = lengths[words.codes]
        return to_list_array(
            flat_ids[concat_ranges(starts, sizes)],
            sizes_to_offsets(sizes)[words.bounds],
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text, skipping out-of-vocabulary ids."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = id_lists.offsets.to_numpy()
        is_valid = (ids >= 0) & (ids < len(self._tokens))
        ids = ids[is_valid]
        offsets = sizes_to_offsets(is_valid)[offsets - offsets[0]]
        if self._tokenizer.decoder is None:
            # Match the library, which joins tokens with spaces when there is no decoder.
            return pc.binary_join(to_list_array(self._tokens.take(ids), offsets), " ")
        sequences = to_list_array(ids, offsets).to_pylist()
        return pa.array(
            self._tokenizer.decode_batch(sequences, skip_special_tokens=False),
            pa.string(),
        )

    def _ids(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _packed_ids(self, words: list[str]) -> list[bytes]:
        """Return each word's ids as bytes, caching the first words seen, which tend to be common."""
        packed = list(map(self._remembered.get, words))
        cache_misses = [i for i, ids in enumerate(packed) if ids is None]
        for indices in batched(cache_misses, _WORDS_PER_CALL):
            for i, ids in zip(indices, self._ids([words[i] for i in indices])):
                packed[i] = array("i", ids).tobytes()
                if self._room > 0:
                    self._remembered[words[i]] = packed[i]
                    self._room -= (
                        _BYTES_PER_CACHE_ENTRY + len(words[i]) + len(packed[i])
                    )
        return packed

    def _words_are_independent(self, config: dict) -> bool:
        """Check whether the tokenizer marks word endings and drops the whitespace between words."""
        added_tokens = [token["content"] for token in config.get("added_tokens", [])]
        return (
            bool(config["model"].get("end_of_word_suffix"))
            and all(token.split() == [token] for token in added_tokens)
            and self._ids([" \t\n\v\f\r"]) == [[]]
        )


@lru_cache(maxsize=1)
def codec_for(definition: str) -> Codec:
    """Return the codec for a tokenizer's JSON definition, cached per Python worker."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Codec(definition)
