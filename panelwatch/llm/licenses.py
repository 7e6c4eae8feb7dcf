"""Detect licence statements using conditional compression.

A block containing a licence compresses better when that licence's template is the compression dictionary.
This ranks all templates cheaply but barely distinguishes version 2 from version 3, so each candidate is
then verified word by word. Documents are scanned within their partitions, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, sort_array

from panelwatch.llm.frames import ddl_to_arrow_type, map_chunks, text_or_empty
from panelwatch.llm.license_templates import TEMPLATES, Template

# Every licence statement contains one of these keywords. Candidate blocks are taken from the surrounding text.
KEYWORD_PATTERN = (
    r"licen[cs]e|copyright|permission|distribut|software|warrant"
    r"|rights\s+reserved|creative\s+commons|\bcc[\s-]*(?:by|0)"
)

_WORD = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
_STOP_WORDS = frozenset({"the", "a", "of", "terms", "version", "v"})
_SPELLINGS = {"licence": "license", "licenced": "licensed", "https": "http"}
_NEGATIONS = frozenset({"no", "not", "never", "neither", "nor", "non"})
_SENTENCE_END = re.compile(r"[!?。！？]|\.(?![a-z\d,])|\n[^\w\n]*\n")
# Captures the words on either side of a line break, skipping any comment markers.
_LINE_BREAK = re.compile(r"(\w+)[^\w\n]*\n\W*(?=(\w+))")
# Words that distinguish closely related licences.
_QUALIFIERS = frozenset({"lesser", "affero", "commercial", "noncommercial"})
_MIN_COMPRESSION_SAVING = 0.1
_CONTEXT_CHARS = 60
_MATCHES_SCHEMA = """array<struct<license: string, form: string, start: long, end: long, bytes_saved: int,
    differences: array<struct<expected: string, found: string>>>>"""


class Match(NamedTuple):
    """A licence statement at character offsets ``[start, end)``, with its differences from the template."""

    license: str
    form: str
    start: int
    end: int
    bytes_saved: int
    differences: list[tuple[str, str]]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    tolerance: float = 0.1,
    keyword_pattern: str = KEYWORD_PATTERN,
) -> DataFrame:
    """Add ``license_matches`` (:class:`Match` structs in text order) and ``licenses`` (their distinct licence ids).

    Case, punctuation, line breaks and a few stop words are ignored. A match may differ from its template
    in up to a ``tolerance`` fraction of the words, but not in a negation, a version or a qualifier
    such as "Lesser". Notices that closely follow a negation in the same sentence are rejected.

    Null and empty texts produce empty arrays. Each row is scanned independently and in full, regardless
    of ids, duplicates or length. Ties between templates are broken by most bytes saved, then by
    template order. Empty input returns an empty DataFrame.
    """
    # Validate the templates on the driver to fail fast, before any task runs.
    LicenseScanner(templates, tolerance, keyword_pattern)
    arrow_type = ddl_to_arrow_type(_MATCHES_SCHEMA)

    def scan_chunk(texts: pa.Array) -> pa.Array:
        scanner = LicenseScanner(templates, tolerance, keyword_pattern)
        candidate_texts = pc.if_else(
            pc.match_substring_regex(texts, keyword_pattern, ignore_case=True),
            texts,
            "",
        )
        return pa.array(
            [scanner.scan(text) for text in candidate_texts.to_pylist()], arrow_type
        )

    scanned_df = docs.withColumn(
        "license_matches", map_chunks(scan_chunk, _MATCHES_SCHEMA, text_or_empty())
    )
    return scanned_df.withColumn(
        "licenses", sort_array(array_distinct(col("license_matches")["license"]))
    )


class LicenseScanner:
    """Licence matcher with one compressor per template, each using its template as a raw dictionary.

    Raises ``ValueError`` if a template contains no keyword.
    """

    def __init__(
        self,
        templates: Sequence[Template] = TEMPLATES,
        tolerance: float = 0.1,
        keyword_pattern: str = KEYWORD_PATTERN,
    ) -> None:
        self._templates = templates
        self._tolerance = tolerance
        self._cues = re.compile(keyword_pattern, re.IGNORECASE)
        self._wordings = [
            [word for word, _, _ in _tokenize(t.wording, 0, len(t.wording))]
            for t in templates
        ]
        self._dictionaries = [" ".join(words).encode() for words in self._wordings]
        self._plain, *self._primed = map(
            _build_compressor, [bytes(8), *self._dictionaries]
        )
        self._margin = _CONTEXT_CHARS + max(map(self._reach, templates))
        self._stride = 2 * max(map(len, self._wordings))

    def scan(self, text: str) -> list[Match]:
        """Return all licence matches in ``text``."""
        matches: list[Match] = []
        for start, end in self._regions(text):
            tokens = _tokenize(text, start, end)
            # Blocks overlap by more than the longest template. Of overlapping matches, keep the earliest and
            # longest, which is the complete statement.
            blocks = (
                tokens[i : i + 2 * self._stride]
                for i in range(0, len(tokens), self._stride)
            )
            candidates = (
                match for block in blocks for match in self._matches(text, block)
            )
            for match in sorted(
                candidates, key=lambda match: (match.start, -match.end)
            ):
                if not matches or match.start >= matches[-1].end:
                    matches.append(match)
        return matches

    def ranking(self, words: Sequence[str]) -> list[tuple[int, int]]:
        """Return ``(bytes saved, index)`` for templates that save a minimum fraction of their own size, best first."""
        block = " ".join(words).encode() + bytes(32)
        base_size = len(self._plain.compress(block))
        savings = [
            (base_size - len(compressor.compress(block)), i)
            for i, compressor in enumerate(self._primed)
        ]
        candidates = [
            (saved, i)
            for saved, i in savings
            if saved >= _MIN_COMPRESSION_SAVING * len(self._dictionaries[i])
        ]
        return sorted(candidates, key=lambda candidate: -candidate[0])

    def _reach(self, template: Template) -> int:
        """Return a template's maximum distance to the nearest keyword, padded for indentation and comment markers."""
        first, *rest = map(len, self._cues.split(template.wording))
        if not rest:
            raise ValueError(
                f"the {template.license} {template.form} holds none of the cues"
            )
        return 3 * max(first, rest[-1], *(gap // 2 for gap in rest)) // 2

    def _regions(self, text: str) -> list[list[int]]:
        regions: list[list[int]] = []
        for keyword in self._cues.finditer(text):
            if not regions or keyword.start() - self._margin > regions[-1][1]:
                regions.append([max(keyword.start() - self._margin, 0), 0])
            regions[-1][1] = keyword.end() + self._margin
        return regions

    def _matches(self, text: str, block: list[tuple[str, int, int]]) -> Iterator[Match]:
        """Yield the block's best-scoring match unless it is a negated notice, then recurse on either side of it."""
        words, best = [word for word, _, _ in block], None
        if not self._cues.search(" ".join(words)):
            return
        for saved, index in self.ranking(words):
            alignment = _verify_match(self._wordings[index], words, self._tolerance)
            if alignment and (best is None or alignment.score > best[0].score):
                best = alignment, self._templates[index], saved
        if best:
            (_, start, end, differences), template, saved = best
            if template.form != "notice" or not _is_negated(text, block, start):
                yield Match(
                    template.license,
                    template.form,
                    block[start][1],
                    block[end - 1][2],
                    saved,
                    differences,
                )
            yield from self._matches(text, block[:start])
            yield from self._matches(text, block[end:])


class _TemplateAlignment(NamedTuple):
    score: int
    start: int
    end: int
    differences: list[tuple[str, str]]


def _verify_match(
    expected: list[str], words: list[str], tolerance: float
) -> _TemplateAlignment | None:
    """Align ``words`` with ``expected``. Return None if the differences exceed ``tolerance`` or change the meaning."""
    max_edits = int(tolerance * len(expected))
    if len(set(expected).difference(words)) > max_edits:
        return None
    expected_pos, found_pos, _ = SequenceMatcher(
        None, expected, words, autojunk=False
    ).find_longest_match()
    offset = max(found_pos - expected_pos - max_edits, 0)
    window = words[offset : found_pos - expected_pos + len(expected) + max_edits]
    opcodes = SequenceMatcher(None, expected, window, autojunk=False).get_opcodes()
    equal_spans = [(start, end) for tag, _, _, start, end in opcodes if tag == "equal"]
    if not equal_spans:
        return None
    first = equal_spans[0][0]
    last = equal_spans[-1][1]
    edits = [
        (expected[a:b], window[max(c, first) : min(d, last)])
        for tag, a, b, c, d in opcodes
        if tag != "equal"
    ]
    n_edits = sum(max(len(removed), len(added)) for removed, added in edits)
    if n_edits > max_edits or any(
        _changes_meaning(removed, added) for removed, added in edits
    ):
        return None
    differences = [
        (" ".join(removed), " ".join(added))
        for removed, added in edits
        if removed or added
    ]
    return _TemplateAlignment(
        len(expected) - 2 * n_edits, offset + first, offset + last, differences
    )


def _changes_meaning(removed: list[str], added: list[str]) -> bool:
    return not (_NEGATIONS | _QUALIFIERS).isdisjoint(removed + added) or any(
        word[0].isdigit() for word in removed
    )


def _is_negated(text: str, block: list[tuple[str, int, int]], start: int) -> bool:
    """Return whether one of the three words before ``start`` is a negation in the same sentence."""
    negation_offsets = (
        offset
        for word, offset, _ in block[max(start - 3, 0) : start]
        if word in _NEGATIONS
    )
    return any(
        _is_one_sentence(text[offset : block[start][2]]) for offset in negation_offsets
    )


def _is_one_sentence(passage: str) -> bool:
    """Return whether ``passage`` contains no sentence boundary.

    A sentence ends at terminal punctuation, at a blank line, or before a line that starts with a capital.
    Other line breaks, and those between two all-caps words, are treated as line wrapping.
    """
    breaks = _LINE_BREAK.findall(passage)
    starts_new_sentence = any(
        after[0].isupper() and not (before + after).isupper()
        for before, after in breaks
    )
    return not starts_new_sentence and not _SENTENCE_END.search(passage)


def _tokenize(text: str, start: int, end: int) -> list[tuple[str, int, int]]:
    """Return the normalized words of ``text[start:end]`` with their offsets in ``text``, excluding stop words."""
    tokens = (
        (match[0].lower().removesuffix(".0"), *match.span())
        for match in _WORD.finditer(text, start, end)
    )
    return [
        (_SPELLINGS.get(word, word), word_start, word_end)
        for word, word_start, word_end in tokens
        if word not in _STOP_WORDS
    ]


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor that leaves literals uncompressed, so entropy coding cannot mask a short notice's saving."""
    raw_dict = zstandard.ZstdCompressionDict(
        bytes(8) + dictionary + bytes(16), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=4,
        hash_log=14,
        window_log=17,
    )
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=params)
