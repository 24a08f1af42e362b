"""Small corpora and reference implementations shared across tests."""

import os
import random

from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tillwise.session import create_local_dataframe

# Synthetic texts covering empty values, unusual whitespace, non-Latin scripts and very long input.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\x0b\x0c",
    "one",
    "Two WORDS",
    "two  words\n",
    "1234 5678 ... !!",
    "It's what we'll do; they've said 'don't'.",
    "École ÉCOLE école Straße İstanbul",
    "no\u00a0break \u00a0 wide\u3000space \u2003em\u0085next \x1c\x00nul",
    "数据处理，没有空格。😀 emoji 👩‍🔬",
    "before <|endoftext|> after\n\n <|endoftext|><|endoftext|>",
    "a" * 30_000,
    "ha " * 20_000,
    "ha " * 20_000,
]


def documents(spark, texts, ids=None):
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return create_local_dataframe(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df, *names):
    """Add the named columns, plus others likely to collide with an operator's temporary columns."""
    common_names = (
        "id",
        "node",
        "component",
        "group",
        "count",
        "_salt",
        "_rank",
        "odd.name",
    )
    return df.withColumns({name: lit("clutter") for name in (*common_names, *names)})


def generate_random_text(seed, num_words):
    """Generate words from random syllables, varied enough to avoid accidental passage overlap."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def load_reference_tokenizer(name="byte_bpe_50k.json"):
    return Tokenizer.from_file(get_tokenizer_path(name))


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, name="byte_bpe_50k.json"):
    encodings = load_reference_tokenizer(name).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def reference_component_ids(ids, adjacency):
    """Return the smallest ID in each node's connected component, given an adjacency matrix."""
    component_ids = [None] * len(ids)
    for root in sorted(range(len(ids)), key=ids.__getitem__):
        stack = [root]
        while stack:
            if component_ids[node := stack.pop()] is None:
                component_ids[node] = ids[root]
                stack.extend(adjacency[node].nonzero()[0])
    return component_ids
