"""Finding license notices by conditional compression.

A block of text that holds a license compresses far better once the compressor knows the wording.
Every candidate block is therefore compressed with each template as a raw zstandard dictionary.
The templates are ranked by the bytes they save, and the winners are confirmed word by word, since
a single word is all that separates some licenses.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from tillwise.llm.batches import TextFunction, apply_text_udf, with_struct_fields
from tillwise.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate

MIN_SIMILARITY = 0.8

# Candidate blocks are the text around these stems, in any case.
KEYWORD_PATTERN = r"licen[cs]|copyright|rights|permission|redistribut|public\W+domain|commons|cc\W+by|cc0|gpl"

# Words that change the name or meaning of a license, or tell a grant from a mere mention. Versions
# and the parts of identifiers are decisive too.
_DISTINGUISHING_WORDS = frozenset(
    """affero attribution boost eclipse lesser library mozilla no noderivatives noncommercial not
    sharealike under""".split()
)
_CANONICAL_SPELLINGS = {"licence": "license", "licenced": "licensed", "v": "version"}

# The "v" of a version is a word of its own, also in "GPLv3".
_WORD_RE = re.compile(r"[al]?gpl(?=v\d)|v(?=\d)|[^\W_]+(?:\.\d+)*", re.IGNORECASE)
# What turns a grant into its opposite, as in "is not licensed under" or "nor under".
_NEGATION_RE = re.compile(
    r"(?:\b(?:not|cannot|never|neither|nor|no\s+longer)|n['’]t)"
    r"(?:[\s*#/]+(?:be|been|yet))*(?:[\s*#/]+(?:\w+ed|available))?[\s*#/]+under\Z",
    re.IGNORECASE,
)
_NEGATION_WINDOW = 80
_KEYWORD_WINDOW = 250
# A template wins if it saves this share of what it saves on its own text.
_MIN_SAVINGS_RATIO = 0.2
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY2,
    "window_log": 17,
    "hash_log": 12,
    "chain_log": 12,
    "search_log": 4,
    "min_match": 6,
}

_FINDING_SCHEMA = """license string, start long, stop long, saved_bytes long, similarity double,
    missing_words array<string>, added_words array<string>"""


class Finding(NamedTuple):
    """A confirmed notice between two character positions, and how it differs from its template."""

    license: str
    start: int
    stop: int
    saved_bytes: int
    similarity: float
    missing_words: list[str]
    added_words: list[str]


def with_license_findings(
    documents: DataFrame,
    *,
    text: str = "text",
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    cues: str = KEYWORD_PATTERN,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Add ``findings``, every ``Finding`` in the whole text in order, without a shuffle.

    Case, punctuation, line breaks and comment marks are ignored. Similarity is the share of the
    template's and the added words that match; no name, version or negation may differ. A denied
    grant, such as "not released under the MIT License", is no finding.

    Where findings overlap, the one with more matching words beyond its differences stays, and on a
    tie the one that saves more bytes. A repeated notice is found each time. A null or empty text
    has no findings. Every template must contain a match of the regular expression ``cues``.
    """
    if not all(re.search(cues, template.text, re.IGNORECASE) for template in templates):
        raise ValueError("A template without a cue would never be looked for.")

    def start_task() -> TextFunction:
        scanner = LicenseScanner(templates, cues, min_similarity)

        def scan(texts: pa.Array) -> list:
            has_cue = pc.match_substring_regex(texts, cues, ignore_case=True)
            return [list(map(scanner.scan, pc.if_else(has_cue, texts, "").to_pylist()))]

        return scan

    findings = apply_text_udf(
        text, f"findings array<struct<{_FINDING_SCHEMA}>>", start_task
    )
    return with_struct_fields(documents, findings)


class _CompiledTemplate:
    """A template as words, and as the dictionary of a compressor."""

    def __init__(self, template: LicenseTemplate):
        self.license = template.license
        self.words = _normalise_words(_WORD_RE.findall(template.text))
        self.identifier = frozenset(
            _normalise_words(_WORD_RE.findall(template.license))
        )
        raw = zstandard.ZstdCompressionDict(
            _words_to_bytes(self.words), zstandard.DICT_TYPE_RAWCONTENT
        )
        settings = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
        self._compressor = zstandard.ZstdCompressor(
            dict_data=raw, compression_params=settings
        )

    def compressed_size(self, block: bytes) -> int:
        return len(self._compressor.compress(block))


class LicenseScanner:
    """Scans single texts, within one task."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
        cues: str = KEYWORD_PATTERN,
        min_similarity: float = MIN_SIMILARITY,
    ):
        self._cue = re.compile(cues, re.IGNORECASE)
        self._min_similarity = min_similarity
        self._wordings = [_CompiledTemplate(template) for template in templates]
        self._unaided = _CompiledTemplate(LicenseTemplate("", ""))
        self._bars = [
            _MIN_SAVINGS_RATIO
            * (self._unaided.compressed_size(own) - wording.compressed_size(own))
            for wording in self._wordings
            for own in [_words_to_bytes(wording.words)]
        ]
        identifiers = (
            word for wording in self._wordings for word in wording.identifier
        )
        self._decisive = _DISTINGUISHING_WORDS | {
            word for word in identifiers if not word.isdigit()
        }
        longest = max((len(wording.words) for wording in self._wordings), default=1)
        self._longest_notice = int(longest / min_similarity) + 1

    def scan(self, text: str) -> list[Finding]:
        """The notices in ``text``, in order and without overlaps."""
        spans = self._candidates(text)
        findings = (found for span in spans for found in self._scan_span(text, *span))
        return [found for found in findings if not _is_negated(text, found.start)]

    def _candidates(self, text: str) -> list[list[int]]:
        spans = []
        for cue in self._cue.finditer(text):
            if spans and cue.start() - _KEYWORD_WINDOW <= spans[-1][1]:
                spans[-1][1] = cue.end() + _KEYWORD_WINDOW
            else:
                spans.append(
                    [max(0, cue.start() - _KEYWORD_WINDOW), cue.end() + _KEYWORD_WINDOW]
                )
        return spans

    def _scan_span(self, text: str, start: int, stop: int) -> list[Finding]:
        """A long span is scanned in blocks that overlap enough to hold every notice whole."""
        tokens = list(_WORD_RE.finditer(text, start, stop))
        step, rated = self._longest_notice, []
        for first in range(0, max(1, len(tokens) - step), step):
            block = tokens[first : first + 2 * step]
            words = _normalise_words(token[0] for token in block)
            for saved, wording in self._winners(_words_to_bytes(words)):
                for begin, end, missing, added in self._confirmed(wording, words):
                    matched = len(wording.words) - len(missing)
                    similarity = matched / (len(wording.words) + len(added))
                    place = block[begin].start(), block[end - 1].end()
                    found = Finding(
                        wording.license, *place, saved, similarity, missing, added
                    )
                    rated.append((len(missing) + len(added) - matched, -saved, found))

        is_taken, kept = np.zeros(stop - start, bool), []
        for *_, found in sorted(rated):
            place = is_taken[found.start - start : found.stop - start]
            if not place.any():
                place[:] = True
                kept.append(found)
        return sorted(kept, key=lambda found: found.start)

    def _winners(self, block: bytes) -> list[tuple[int, _CompiledTemplate]]:
        """The templates that shrink the block enough, with the bytes they save, most first."""
        plain = self._unaided.compressed_size(block)
        savings = (
            (plain - wording.compressed_size(block), wording)
            for wording in self._wordings
        )
        winners = [
            each
            for each, bar in zip(savings, self._bars, strict=True)
            if each[0] >= bar
        ]
        return sorted(winners, key=lambda winner: -winner[0])

    def _confirmed(
        self, wording: _CompiledTemplate, words: list[str]
    ) -> Iterator[tuple[int, int, list[str], list[str]]]:
        """The ranges of ``words`` that read as the template, with the missing and added words."""
        template, present = wording.words, set(words)
        if sum(word in present for word in template) < self._min_similarity * len(
            template
        ):
            return
        slack = int(len(template) / self._min_similarity) - len(template)
        unclaimed = list(words)
        for start in _find_candidate_alignments(template, words, slack):
            first = max(0, start - slack)
            nearby = unclaimed[first : start + len(template) + slack]
            matcher = SequenceMatcher(None, template, nearby, autojunk=False)
            *runs, _ = matcher.get_matching_blocks()
            if not runs:
                continue
            begin, end = runs[0].b, runs[-1].b + runs[-1].size
            missing = _get_unmatched_words(
                template, [(run.a, run.size) for run in runs]
            )
            added = _get_unmatched_words(
                nearby[begin:end], [(run.b - begin, run.size) for run in runs]
            )
            if (len(template) - len(missing)) / (
                len(template) + len(added)
            ) < self._min_similarity:
                continue
            # A reading that is refused claims its words too, or a part of it would pass instead.
            unclaimed[first + begin : first + end] = [""] * (end - begin)
            if not self._changes_meaning(wording, missing, added):
                yield first + begin, first + end, missing, added

    def _changes_meaning(
        self, wording: _CompiledTemplate, missing: list[str], added: list[str]
    ) -> bool:
        """Clause numbers and the license's own abbreviation may be added; no number may lack."""
        lacks_number = any(word[0].isdigit() for word in missing)
        foreign = [word for word in added if word not in wording.identifier]
        return lacks_number or not self._decisive.isdisjoint(missing + foreign)


def _is_negated(text: str, start: int) -> bool:
    return bool(
        _NEGATION_RE.search(
            text, max(0, start - _NEGATION_WINDOW), start + len("under")
        )
    )


def _find_candidate_alignments(
    template: list[str], words: list[str], slack: int
) -> list[int]:
    """Where a copy of the template could start, those that line up the most words first."""
    places = defaultdict(list)
    for place, word in enumerate(template):
        places[word].append(place)
    votes = Counter(
        at - place for at, word in enumerate(words) for place in places.get(word, ())
    )
    # With at most ``slack`` differences, one of the stretches between them has so many words.
    needed = (len(template) - slack) / (slack + 1)
    return [start for start, count in votes.most_common() if count >= needed]


def _get_unmatched_words(words: list[str], runs: list[tuple[int, int]]) -> list[str]:
    inside = {place for start, size in runs for place in range(start, start + size)}
    return [word for place, word in enumerate(words) if place not in inside]


def _normalise_words(words: Iterable[str]) -> list[str]:
    return [_CANONICAL_SPELLINGS.get(word, word) for word in map(str.lower, words)]


def _words_to_bytes(words: list[str]) -> bytes:
    return f" {' '.join(words)} ".encode()
