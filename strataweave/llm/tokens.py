"""Encode batches of text as token ids using the `tokenizers` library."""

from array import array
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from strataweave.llm.buffers import lengths_to_offsets, concat_ranges

# A task resets its word cache once it holds more than this many token ids.
_MAX_CACHED_IDS = 1 << 21
_WORDS_PER_CALL = 256
_LOWERCASE_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_SPACE_AFTER_LETTERS = (r"([a-z])([!-@])", r"\1 \2")


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer serialized as JSON, so that executors do not need a copy of its file.

    Set `wordwise` if the tokenizer lowercases, drops whitespace, never merges across it, and passes
    each run of letters to its model separately. Each distinct word is then encoded once per task,
    which produces the same ids several times faster.
    """

    definition: str
    wordwise: bool = False

    @classmethod
    def from_file(cls, path: str | Path, wordwise: bool = False) -> "Vocabulary":
        return cls(Path(path).read_text(encoding="utf-8"), wordwise)


class Encoder:
    """Per-task tokenizer that does not pad, truncate or add special tokens."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._wordwise = vocabulary.wordwise
        self._spellings = self._ask_spellings() if vocabulary.wordwise else {}
        self._forget()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids for each text."""
        if not self._wordwise:
            return self._encode_whole(texts)
        lowercased = pc.ascii_lower(texts)
        encoded = self._encode_wordwise(
            pc.replace_substring_regex(lowercased, *_SPACE_AFTER_LETTERS)
        )
        # Re-encode texts containing special tokens, which match before lowercasing or splitting.
        for token in self._tokenizer.get_added_tokens_decoder().values():
            rows = pc.indices_nonzero(
                pc.match_substring(lowercased, token.content.lower())
            )
            for row, ids in zip(rows.to_pylist(), self._encode_whole(texts.take(rows))):
                encoded[row] = ids
        return encoded

    def _encode_whole(self, texts: pa.Array) -> list[np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return [np.array(encoding.ids, np.int32) for encoding in encodings]

    def _forget(self) -> None:
        """Reset the cache. Word `n` maps to `_lengths[n]` ids at offset `_starts[n]` in `_ids`."""
        self._words = pa.array([], pa.large_string())
        self._starts = self._lengths = np.zeros(0, np.int64)
        self._ids = array("i")

    def _ask_spellings(self) -> dict[int, str]:
        """Map each lowercase letter to its normalized, pre-tokenized form."""
        normalized = map(self._tokenizer.normalizer.normalize_str, _LOWERCASE_LETTERS)
        pre_tokens = map(self._tokenizer.pre_tokenizer.pre_tokenize_str, normalized)
        return {
            ord(letter): token
            for letter, [(token, _)] in zip(_LOWERCASE_LETTERS, pre_tokens)
        }

    def _add_plain(self, words: list[str]) -> list[int]:
        """Cache ids for alphabetic words using only the model, and return their token counts."""
        pre_tokens = " ".join(words).translate(self._spellings).split(" ")
        tokens = list(map(self._tokenizer.model.tokenize, pre_tokens))
        self._ids.extend([token.id for word_tokens in tokens for token in word_tokens])
        return list(map(len, tokens))

    def _add_others(self, words: list[str]) -> np.ndarray:
        """Cache ids for arbitrary words and return their token counts.

        The words are encoded as one string, and tokens are mapped back to words by offset.
        """
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        self._ids.extend(encoding.ids)
        word_starts = lengths_to_offsets([len(word) + 1 for word in words])
        return np.diff(
            np.searchsorted([end for _, end in encoding.offsets], word_starts)
        )

    def _learn(self, words: pa.Array) -> None:
        is_alpha = np.array(
            pc.match_substring_regex(words, f"^[{_LOWERCASE_LETTERS}]+$"), bool
        )
        starts, lengths = np.zeros((2, len(words)), np.int64)
        for add, mask in ((self._add_plain, is_alpha), (self._add_others, ~is_alpha)):
            indices = np.flatnonzero(mask)
            for start in range(0, len(indices), _WORDS_PER_CALL):
                batch = indices[start : start + _WORDS_PER_CALL]
                cache_offset = len(self._ids)
                lengths[batch] = add(
                    words.take(batch).to_numpy(zero_copy_only=False).tolist()
                )
                starts[batch] = cache_offset + lengths_to_offsets(lengths[batch])[:-1]
        self._words = pa.concat_arrays([self._words, words])
        self._starts = np.concatenate([self._starts, starts])
        self._lengths = np.concatenate([self._lengths, lengths])

    def _encode_wordwise(self, texts: pa.Array) -> list[np.ndarray]:
        if len(self._ids) > _MAX_CACHED_IDS:
            self._forget()
        words = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        n_cached = len(self._words)
        # Dictionary indices follow order of first appearance, so cached words keep their indices.
        dict_encoded = pa.concat_arrays(
            [self._words, words.flatten()]
        ).dictionary_encode()
        self._learn(dict_encoded.dictionary[n_cached:])

        word_indices = dict_encoded.indices[n_cached:].to_numpy()
        lengths = self._lengths[word_indices]
        ids = np.asarray(self._ids)[concat_ranges(self._starts[word_indices], lengths)]
        return np.split(
            ids, lengths_to_offsets(lengths)[words.offsets.to_numpy()[1:-1]]
        )
