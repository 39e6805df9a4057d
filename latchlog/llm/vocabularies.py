"""Wrappers for public tokenizers, cached so that a task tokenises each distinct word only once."""

import base64
import os
from collections.abc import Callable, Sequence
from functools import cache, partial
from itertools import batched, chain, filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from latchlog.llm.arrays import (
    as_binaries,
    as_lists,
    lengths_to_bounds,
    from_binaries,
    release_memory,
)
from latchlog.llm.words import iter_batch_slices

Encoder = Callable[[list[str]], Sequence[Sequence[int]]]
Ragged = tuple[np.ndarray, np.ndarray]

# Pre-tokenisation pattern expected by byte-level vocabularies in the .tiktoken format.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_SPACING_PROBE = " Two  words,\tit 's\n\n12 3.\r\x0b\x0će "
_PUNCTUATION = ".,;:!?"
_FOLDING_PROBE = "Two. wORDS, ét; A: b! Z?!.", "two . words , ét ; a : b ! z ?!."
_BYTES_PER_CALL = 1 << 17
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_WORDS_PER_TEXT = 50


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file.

    ``folder`` defaults to TOKENIZER_DIR and must be available on every node.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncodingCache:
    """Encodes texts word by word, caching the results for up to ``capacity`` words."""

    def __init__(self, *encoders: Encoder, capacity: int = 600_000):
        self._encoders = encoders
        self._capacity = capacity
        # Splitting a text with leading or trailing whitespace produces an empty word.
        self._words = pa.array([""])
        self._results = [pa.array([[]], _TOKEN_IDS_TYPE) for _ in encoders]

    def encode(self, texts: pa.Array) -> list[Ragged]:
        """Return one ragged array per encoder, holding each text's token ids in word order."""
        if len(self._words) > self._capacity:
            # Evict the newest entries, since frequent words tend to be cached first.
            self._words = self._words[: self._capacity // 2]
            self._results = [cached[: self._capacity // 2] for cached in self._results]
        word_indices, word_bounds = self._numbered(texts)
        release_memory()
        self._results = [
            pa.concat_arrays(
                [cached, *_encode_batches(encoder, self._words[len(cached) :])]
            )
            for encoder, cached in zip(self._encoders, self._results, strict=True)
        ]
        per_word = (_to_ragged(cached.take(word_indices)) for cached in self._results)
        return [(ids, bounds[word_bounds]) for ids, bounds in per_word]

    def _numbered(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Add unseen words to the dictionary, and return each word's index and the text bounds."""
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        cached_count = len(self._words)
        dict_encoded = pa.chunked_array(
            [self._words, words.flatten()]
        ).dictionary_encode()
        self._words = dict_encoded.chunks[-1].dictionary
        indices = pa.concat_arrays([chunk.indices for chunk in dict_encoded.chunks])
        return indices[cached_count:], lengths_to_bounds(
            words.value_lengths().to_numpy()
        )


def _encode_batches(encoder: Encoder, texts: pa.Array) -> list[pa.ListArray]:
    results = (
        encoder(texts[batch].to_pylist())
        for batch in iter_batch_slices(texts, _BYTES_PER_CALL)
    )
    return [
        ids if isinstance(ids, pa.Array) else pa.array(ids, _TOKEN_IDS_TYPE)
        for ids in results
    ]


def _to_ragged(lists: pa.ListArray) -> Ragged:
    return lists.flatten().to_numpy(), lengths_to_bounds(
        lists.value_lengths().to_numpy()
    )


@cache
def text_tokenizer(path: str) -> Callable[[pa.Array], Ragged]:
    """Load a ``tokenizers`` file as a function from texts to token ids, adding no special tokens.

    If the tokenizer discards whitespace, encoding word by word gives the same ids several times
    faster. It is faster still if the tokenizer also marks word ends, ignores case and splits off
    punctuation. All other tokenizers encode whole texts.
    """
    # Each task has one core, and threads contending for other tasks' cores double the cost.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            enc.ids
            for enc in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    full_text_ids, *per_word_ids = encode([_SPACING_PROBE, *_SPACING_PROBE.split()])
    if full_text_ids != [token_id for ids in per_word_ids for token_id in ids]:
        return lambda texts: _to_ragged(
            pa.concat_arrays(_encode_batches(encode, texts))
        )
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    raw_ids, normalized_ids = encode(list(_FOLDING_PROBE))
    if not suffix or raw_ids != normalized_ids:
        memo = WordEncodingCache(encode)
        return lambda texts: memo.encode(texts)[0]
    vocabulary = tokenizer.get_vocab()
    ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
    ends_word[
        [token_id for token, token_id in vocabulary.items() if token.endswith(suffix)]
    ] = True
    return partial(
        _encode_normalized,
        WordEncodingCache(partial(_encode_concatenated, encode, ends_word)),
    )


def _encode_normalized(memo: WordEncodingCache, texts: pa.Array) -> Ragged:
    """Encode texts so that 'Word', 'word,' and 'word.' all share the cache entry for 'word'."""
    words = pc.ascii_split_whitespace(texts.cast(pa.string()))
    dict_encoded = words.flatten().dictionary_encode()
    (per_word,) = memo.encode(_normalize_words(dict_encoded.dictionary))
    ids, bounds = _to_ragged(as_lists(*per_word).take(dict_encoded.indices))
    return ids, bounds[lengths_to_bounds(words.value_lengths().to_numpy())]


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase A-Z and split off trailing punctuation in alphabetic words; leave others as is."""
    stripped = pc.ascii_rtrim(words, _PUNCTUATION)
    data, bounds = from_binaries(pc.ascii_lower(words))
    split_offsets = bounds[:-1] + pc.binary_length(stripped).to_numpy()
    should_split = split_offsets < bounds[1:]
    # A non-ASCII letter may normalise to one with a combining mark, which is then tokenised as
    # part of the punctuation.
    should_split[should_split] = data[split_offsets[should_split] - 1] < 0x80
    spaced = as_binaries(
        np.insert(data, split_offsets[should_split], ord(" ")),
        bounds + lengths_to_bounds(should_split),
    )
    return pc.if_else(pc.utf8_is_alpha(stripped), spaced.cast(pa.string()), words)


def _encode_concatenated(
    encode: Encoder, ends_word: np.ndarray, words: list[str]
) -> pa.ListArray:
    """Encode words, concatenating the alphabetic ones to amortise the per-text overhead.

    Each alphabetic word yields an end-of-word token, so if the counts match, those tokens mark
    the word boundaries. Otherwise, fall back to encoding every word individually.
    """
    is_alpha = np.fromiter(map(str.isalpha, words), bool)
    alpha_words = list(filter(str.isalpha, words))
    texts = list(map(" ".join, batched(alpha_words, _WORDS_PER_TEXT)))
    ids = np.fromiter(chain.from_iterable(encode(texts)), np.int32)
    end_offsets = np.flatnonzero(ends_word[ids]) + 1
    if len(end_offsets) != len(alpha_words):
        return pa.array(encode(words), _TOKEN_IDS_TYPE)
    non_alpha_ids = pa.array(
        encode(list(filterfalse(str.isalpha, words))), _TOKEN_IDS_TYPE
    )
    alpha_first_ids = pa.concat_arrays(
        [as_lists(ids, np.append(0, end_offsets)), non_alpha_ids]
    )
    return alpha_first_ids.take(np.argsort(np.argsort(~is_alpha, stable=True)))


def load_sentencepiece_encoder(path: str) -> tuple[Encoder, np.ndarray]:
    """Load a SentencePiece model and return its encoder and a mask of its raw-byte token ids."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    is_byte = np.array(
        [model.is_byte(token_id) for token_id in range(model.vocab_size())]
    )
    return lambda words: model.encode(words, num_threads=1), is_byte


def load_byte_level_encoder(path: str) -> Encoder:
    """Load a byte-level BPE vocabulary as an encoder that prefixes each word with a space."""
    with open(path, "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    encoding = tiktoken.Encoding(
        path, pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda words: [encoding.encode_ordinary(" " + word) for word in words]
