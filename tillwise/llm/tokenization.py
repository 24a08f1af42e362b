"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library.

A byte-level tokenizer never merges across pre-token boundaries. Texts are therefore split into
fragments at guaranteed boundaries using vectorized operations, and each distinct fragment is
tokenized once per task, in batches. This produces the same ids as tokenizing the full text, at a
fraction of the cost.
"""

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tillwise.llm.batches import (
    TextFunction,
    build_binary_array,
    flatten_binary_array,
    apply_text_udf,
    with_struct_fields,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Token ids are stored in a binary column as packed little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_REMEMBERED_FRAGMENTS = 500_000
_CACHE_BYTES = 16 << 20
_FRAGMENTS_PER_CALL = 48

_LATIN_WORD_RE = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")

_OTHER, _LETTER, _MARK, _SPACE, _CONTROL, _MAYBE_SPACE = range(6)
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def add_token_ids(
    documents: DataFrame,
    *,
    text: str = "text",
    tokenizer_path: str | None = None,
    end_id: int | None = None,
) -> DataFrame:
    """Add a ``token_ids`` column with each text's token ids, followed by ``end_id`` if given.

    No special tokens are added, and there is no truncation or padding. A special token that
    appears in the text is encoded as that token. Null text is treated as empty.
    """
    definition = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def init_task() -> TextFunction:
        encode = make_text_encoder(definition.value, end_id)
        return lambda texts: [encode(texts)]

    return with_struct_fields(
        documents, apply_text_udf(text, "token_ids binary", init_task)
    )


def make_text_encoder(
    definition: str, end_id: int | None
) -> Callable[[pa.Array], pa.Array]:
    """Return a function that encodes texts as ``token_ids``, for use within a single task."""
    tokenizer = load_tokenizer(definition)
    separator = _find_word_separator(definition)
    is_word = make_pretoken_matcher(tokenizer) if separator else lambda _: False

    def encode_fragments(fragments: list[str]) -> pa.Array:
        word_mask = np.fromiter(
            map(bool, map(is_word, fragments)), bool, len(fragments)
        )
        encoded_words = _encode_words(
            tokenizer, list(compress(fragments, word_mask)), separator
        )
        encoded_non_words = [
            array("I", encoding.ids).tobytes()
            for batch in _batch_fragments(list(compress(fragments, ~word_mask)))
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
        indices = (
            np.where(
                word_mask,
                word_mask.cumsum(),
                len(encoded_words) + (~word_mask).cumsum(),
            )
            - 1
        )
        return pa.concat_arrays(
            [encoded_words, pa.array(encoded_non_words, encoded_words.type)]
        ).take(indices)

    cache = FragmentCache(tokenizer, encode_fragments)

    def encode(texts: pa.Array) -> pa.Array:
        encoded_fragments, bounds = cache(texts)
        data, offsets = flatten_binary_array(encoded_fragments)
        ids = data.view(np.uint32)
        starts = offsets[bounds] // TOKEN_ID_DTYPE.itemsize
        if end_id is not None:
            ids = np.insert(ids, starts[1:], end_id)
            starts = starts + np.arange(len(starts))
        return pack_token_ids(ids, starts)

    return encode


def pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary ``token_ids`` array from flat token ids and row offsets."""
    return build_binary_array(
        ids.astype(TOKEN_ID_DTYPE, copy=False).view(np.uint8),
        offsets * TOKEN_ID_DTYPE.itemsize,
    )


def broadcast_tokenizer(spark: SparkSession, path: str | None) -> Broadcast:
    """Broadcast a tokenizer file to the executors, defaulting to the one in ``$TOKENIZER_DIR``.

    The broadcast size depends on the vocabulary (a few megabytes), not on the corpus.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from JSON, single-threaded by default because each task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer splits unmodified text with the standard byte-level regex."""
    pre_tokenizer = tokenizer.pre_tokenizer
    is_byte_level = isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
    return (
        is_byte_level
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
    )


def make_pretoken_matcher(tokenizer: Tokenizer) -> Callable[[str], object]:
    """Return a fast, conservative predicate for whether a text is a single pre-token."""
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    may_match_in_word = any(
        _LATIN_WORD_RE.fullmatch(f"{content}a") for content in added_tokens
    )
    if is_plain_byte_level(tokenizer) and not may_match_in_word:
        return _LATIN_WORD_RE.fullmatch
    return lambda _: False


class FragmentCache:
    """Applies an expensive function to text fragments, memoizing results in a bounded cache.

    The function must accept a possibly empty list of fragments and return one result for each.
    """

    def __init__(self, tokenizer: Tokenizer, function: Callable[[list[str]], pa.Array]):
        self._may_cut = is_plain_byte_level(tokenizer)
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._added_tokens = [token.content.encode() for token in added_tokens]
        self._function = function
        self._forget()

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the per-fragment results in order, and each text's offset into them."""
        data, offsets = flatten_binary_array(texts)
        fragment_offsets = self._cuts(data.tobytes(), offsets)
        fragments = build_binary_array(data, fragment_offsets).dictionary_encode()
        results = self._results(fragments.dictionary)
        return results.take(fragments.indices), np.searchsorted(
            fragment_offsets, offsets
        )

    def _results(self, fragments: pa.Array) -> pa.Array:
        # Look up the cached keys in the batch so the hash table is built on the smaller side.
        batch_idx = pc.index_in(self._known, fragments).fill_null(-1).to_numpy()
        cache_idx = np.full(len(fragments), -1)
        cache_idx[batch_idx[batch_idx >= 0]] = np.flatnonzero(batch_idx >= 0)
        miss_idx = np.flatnonzero(cache_idx < 0)
        cache_idx[miss_idx] = len(self._known) + np.arange(len(miss_idx))
        new_fragments = fragments.take(miss_idx)
        texts = (
            new_fragments.view(pa.large_string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        self._known = pa.concat_arrays([self._known, new_fragments])
        self._known_results = pa.concat_arrays(
            [self._known_results, self._function(texts)]
        )
        results = self._known_results.take(cache_idx)
        if (
            len(self._known) > _REMEMBERED_FRAGMENTS
            or self._known.nbytes > _CACHE_BYTES
        ):
            self._forget()
        return results

    def _forget(self) -> None:
        self._known, self._known_results = pa.array(
            [], pa.large_binary()
        ), self._function([])

    def _cuts(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        """Return fragment boundaries: after a run of ASCII letters and at the space before a word.

        Texts containing an added token are not split, because the library matches those first.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut and data:
            byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
            current = byte_classes[:-1]
            following = byte_classes[1:]
            is_boundary[:-2] = (current == _SPACE) & (following <= _MARK)
            is_boundary[1:-1] |= (
                (current == _LETTER) & (following >= _MARK) & (following <= _CONTROL)
            )
            for token in self._added_tokens:
                match_pos = data.find(token)
                while match_pos >= 0:
                    text_idx = np.searchsorted(offsets, match_pos, side="right") - 1
                    is_boundary[offsets[text_idx] : offsets[text_idx + 1]] = False
                    match_pos = data.find(token, offsets[text_idx + 1])
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)


@lru_cache(maxsize=1)
def _find_word_separator(definition: str) -> str | None:
    """Find a control character that never merges, provided the model ignores word boundaries."""
    tokenizer = load_tokenizer(definition)
    model = tokenizer.model
    if not isinstance(model, BPE) or model.ignore_merges or model.dropout:
        return None
    if model.continuing_subword_prefix or model.end_of_word_suffix:
        return None
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    vocabulary_chars = "".join(vocabulary)
    for byte, char in enumerate(BYTE_ALPHABET[: ord(" ")]):
        if char in vocabulary and vocabulary_chars.count(char) == 1:
            return chr(byte)
    return None


def _encode_words(
    tokenizer: Tokenizer, words: list[str], separator: str | None
) -> pa.Array:
    """Encode single pre-tokens, skipping the pre-tokenization that dominates the library's cost."""
    if not words:
        return pa.array([], pa.large_binary())
    bpe_tokenizer = Tokenizer(tokenizer.model)
    id_buffer = array("I")
    for batch in _batch_fragments(words):
        byte_level_text = (
            separator.join([*batch, ""])
            .encode()
            .decode("latin-1")
            .translate(BYTE_ALPHABET)
        )
        id_buffer.fromlist(
            bpe_tokenizer.encode_batch_fast(
                [byte_level_text], add_special_tokens=False
            )[0].ids
        )
    ids = np.frombuffer(id_buffer, np.uint32)
    is_separator = ids == bpe_tokenizer.token_to_id(BYTE_ALPHABET[ord(separator)])
    return pack_token_ids(
        ids[~is_separator],
        np.append(0, np.flatnonzero(is_separator) - np.arange(len(words))),
    )


def _batch_fragments(fragments: list[str]) -> list[list[str]]:
    starts = range(0, len(fragments), _FRAGMENTS_PER_CALL)
    return [fragments[start : start + _FRAGMENTS_PER_CALL] for start in starts]


def _classify_byte(byte: int) -> int:
    if byte >= 128:
        return _MAYBE_SPACE if byte in _UNICODE_SPACE_LEAD_BYTES else _OTHER
    if byte <= ord(" "):
        return _SPACE if byte == ord(" ") else _CONTROL
    return _LETTER if chr(byte).isalpha() else _MARK


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else one from U+0100 upward."""
    placeholders = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(placeholders)
        for char in chars
    ]


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))
BYTE_ALPHABET = _build_byte_alphabet()
