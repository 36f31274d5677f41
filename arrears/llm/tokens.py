"""Tokenize text with a ``tokenizers`` vocabulary file into little-endian 32-bit token IDs."""

from __future__ import annotations

import struct
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import Model

ID_BYTES = 4
# Cache capacity per Python worker: about 20 MB.
CACHED_WORDS = 650_000
MAX_CACHED_WORD_LENGTH = 48

_PUNCTUATION = ".,;:!?"

Encoder = Callable[[pa.BinaryArray], pa.BinaryArray]


def pack_token_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file and its end-of-document token ID. ``path`` must exist on every executor.

    Set ``by_word`` if the tokenizer lowercases, discards whitespace and splits letters from
    punctuation. Workers then cache the token IDs of common words and pass alphabetic words directly
    to the model, which produces the same output several times faster.
    """

    path: str
    end_id: int
    by_word: bool = False


class _WordTokenCache:
    """Cache of token IDs by word. When full, it evicts the newest entries, which are the rarest.

    Entries are stored in Arrow columns, which use a fifth of the memory of a Python dict.
    """

    def __init__(self, encode: Callable[[bytes], bytes], model: Model):
        self._encode = encode
        self._split_word = model.tokenize
        self.known = pa.schema({"word": pa.binary(), "ids": pa.binary()}).empty_table()

    def _encode_word(self, word: bytes) -> bytes:
        if word.isalpha():
            return pack_token_ids(
                [token.id for token in self._split_word(word.decode())]
            )
        return self._encode(word)

    def _learn(self, words: pa.BinaryArray) -> pa.BinaryArray:
        ids = pa.array(list(map(self._encode_word, words.to_pylist())), pa.binary())
        is_cacheable = pc.less_equal(pc.binary_length(words), MAX_CACHED_WORD_LENGTH)
        new_entries = pa.table({"word": words, "ids": ids}).filter(is_cacheable)
        if len(self.known) >= CACHED_WORDS:
            self.known = self.known[: CACHED_WORDS * 3 // 4]
        self.known = pa.concat_tables([self.known, new_entries])[
            :CACHED_WORDS
        ].combine_chunks()
        return ids

    def _look_up(self, words: pa.StringArray) -> pa.BinaryArray:
        encoded = words.view(pa.binary()).dictionary_encode()
        # Build the hash table on the far fewer requested words and probe it with the cached ones.
        indices = pc.index_in(self.known["word"], encoded.dictionary)
        hits = indices.drop_null().to_numpy()
        hit_ids = self.known["ids"].filter(indices.is_valid())
        misses = np.delete(np.arange(len(encoded.dictionary)), hits)
        ids = pa.concat_arrays(
            [*hit_ids.chunks, self._learn(encoded.dictionary.take(misses))]
        )
        return ids.take(np.argsort(np.r_[hits, misses])[encoded.indices.to_numpy()])

    def encode(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        """Return the packed token IDs of each text.

        Alphabetic words are lowercased and looked up separately from their trailing punctuation.
        """
        split = pc.ascii_split_whitespace(texts.view(pa.string()))
        encoded = split.flatten().dictionary_encode()
        words = encoded.dictionary
        stripped = pc.ascii_rtrim(words, _PUNCTUATION)
        is_alpha = pc.ascii_is_alpha(stripped)
        normalized = pc.if_else(is_alpha, pc.ascii_lower(stripped), words)
        punctuation = pc.if_else(is_alpha, pc.ascii_ltrim(words, ascii_letters), "")
        part_ids = self._look_up(pa.concat_arrays([normalized, punctuation]))
        ids = pc.binary_join_element_wise(
            part_ids[: len(words)], part_ids[len(words) :], b""
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(split.offsets, ids.take(encoded.indices)), b""
        )


@lru_cache(maxsize=1)
def encoder(vocabulary: Vocabulary) -> Encoder:
    """Return a function that tokenizes UTF-8 texts without special tokens, padding or truncation.

    The function is cached and reused across tasks.
    """
    tokenizer = Tokenizer.from_file(vocabulary.path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: bytes) -> bytes:
        encoding = tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return pack_token_ids(encoding.ids)

    def encode_by_text(texts: pa.BinaryArray) -> pa.BinaryArray:
        return pa.array(list(map(encode, texts.to_pylist())), pa.binary())

    if not vocabulary.by_word:
        return encode_by_text
    encode_by_word = _WordTokenCache(encode, tokenizer.model).encode
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    sample = " ".join(
        [" It's ONE\tText,\n\nin  2 lines... So; see: why? Oh!", *added_tokens]
    ).encode()
    if encode_by_word(pa.array([sample])) != encode_by_text(pa.array([sample])):
        raise ValueError(
            f"{vocabulary.path} needs case or white space, so it cannot go by word"
        )
    return encode_by_word
