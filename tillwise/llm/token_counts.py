"""Byte-pair encoding (BPE) token counting using a heap and a linked list.

Each word starts as a sequence of bytes, and the lowest-ranked adjacent pair is merged until no
merge applies. The token count is the number of bytes minus the number of merges, so token ids are
never materialized. Each merge is O(log n), which keeps even a million-byte word cheap.
"""

import json
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length

from tillwise.llm.batches import (
    TextFunction,
    lengths_to_offsets,
    apply_text_udf,
    with_struct_fields,
)
from tillwise.llm.tokenization import (
    BYTE_ALPHABET,
    FragmentCache,
    broadcast_tokenizer,
    is_plain_byte_level,
    load_tokenizer,
    make_pretoken_matcher,
)

# Each heap entry packs a pair's rank (high bits) and its left symbol's position (low bits).
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def with_token_counts(
    documents: DataFrame, *, text: str = "text", tokenizer_path: str | None = None
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` columns without a shuffle.

    Counts match the ``tokenizers`` library on the full text with no special tokens added. A
    special token that appears in the text counts as one token. Pairs of equal rank are merged
    leftmost first. Null and empty texts have zero bytes and tokens. Raises ``ValueError`` unless
    the tokenizer is plain byte-level BPE.
    """
    definition = broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    _get_token_counter(definition.value)

    def init_task() -> TextFunction:
        counter = _get_token_counter(definition.value)
        tokenizer = load_tokenizer(definition.value)
        cache = FragmentCache(
            tokenizer, lambda batch: pa.array(map(counter.count, batch), pa.int64())
        )

        def count_tokens(texts: pa.Array) -> list:
            fragment_counts, bounds = cache(texts)
            running_totals = lengths_to_offsets(fragment_counts.to_numpy())[bounds]
            return [running_totals[1:] - running_totals[:-1]]

        return count_tokens

    n_bytes = coalesce(octet_length(text), lit(0)).cast("long")
    with_bytes_df = documents.withColumn("n_bytes", n_bytes)
    return with_struct_fields(
        with_bytes_df, apply_text_udf(text, "n_tokens long", init_task)
    )


class BpeTokenCounter:
    """Counts tokens by applying the merge rules of a byte-level BPE tokenizer."""

    def __init__(self, definition: str):
        tokenizer = load_tokenizer(definition)
        config = json.loads(definition)
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            not is_plain_byte_level(tokenizer)
            or "merges" not in model
            or any(map(model.get, unsupported_options))
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
        ):
            raise ValueError("Tokens can be counted for plain byte-level BPE only.")

        vocabulary = model["vocab"]
        self._byte_symbols = [vocabulary[char] for char in BYTE_ALPHABET]
        # Sentinel symbol that marks both word boundaries and never merges.
        self._border = max(vocabulary.values()) + 1
        self._ranks_after: list[dict[int, int]] = [{} for _ in range(self._border + 1)]
        self._merged = []
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._ranks_after[vocabulary[left]][vocabulary[right]] = rank
            self._merged.append(vocabulary[left + right])

        self._is_word = make_pretoken_matcher(tokenizer)
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        longest_first = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._added_token = re.compile(
            "|".join(map(re.escape, longest_first)) or "(?!)"
        )

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``."""
        if self._is_word(text):
            return self.count_word(text.encode())
        parts = self._added_token.split(text)
        words = (
            part[slice(*span)] for part in parts for _, span in self._pre_tokenize(part)
        )
        return len(parts) - 1 + sum(self.count_word(word.encode()) for word in words)

    def count_word(self, word: bytes) -> int:
        """Return the number of tokens in a single pre-token after applying all merges."""
        pair_ranks = self._ranks_after
        merged_symbols = self._merged
        size = len(word)
        # One sentinel covers both ends: it follows the last symbol and, at -1, precedes the first.
        symbols = [*map(self._byte_symbols.__getitem__, word), self._border]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 2))
        ranks = [pair_ranks[symbols[pos]].get(symbols[pos + 1]) for pos in range(size)]
        heap = [
            rank << _POSITION_BITS | pos
            for pos, rank in enumerate(ranks)
            if rank is not None
        ]
        heapify(heap)
        ranks.append(None)

        num_merges = 0
        while heap:
            entry = heappop(heap)
            rank, pos = entry >> _POSITION_BITS, entry & _POSITION_MASK
            if ranks[pos] != rank:
                continue
            num_merges += 1
            removed_pos = next_pos[pos]
            left, right = prev_pos[pos], next_pos[removed_pos]
            next_pos[pos], prev_pos[right], ranks[removed_pos] = right, pos, None
            symbols[pos] = symbol = merged_symbols[rank]
            ranks[pos] = rank = pair_ranks[symbol].get(symbols[right])
            if rank is not None:
                heappush(heap, rank << _POSITION_BITS | pos)
            ranks[left] = rank = pair_ranks[symbols[left]].get(symbol)
            if rank is not None:
                heappush(heap, rank << _POSITION_BITS | left)
        return size - num_merges


@lru_cache(maxsize=1)
def _get_token_counter(definition: str) -> BpeTokenCounter:
    return BpeTokenCounter(definition)
