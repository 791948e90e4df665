"""Compression-based secret detection.

Identifiers, words and placeholders resemble the surrounding code, or code in general, so they
compress well with zstandard. Randomly generated keys do not. The *novelty* of a string is the
number of bytes per character that it adds to its compressed context, using a compression dictionary
of common identifiers. High-novelty strings in a sensitive region are reported. Matches of a few
well-known secret patterns are reported regardless of novelty.
"""

import math
import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesluice.functions.columns import quoted_col
from lakesluice.llm.support.texts import with_text_annotations
from lakesluice.storage import generate_unique_name

ASSIGN, ACCESS, HEX, NOVEL = KINDS = ("assign", "access", "hex", "novel")

# Patterns that are always reported, as (regex capturing the secret, minimum secret length).
_SECRET_PATTERNS = {
    ASSIGN: (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ACCESS: (r"(AKIA[A-Z0-9]+)", 20),
    HEX: (r"([0-9a-f]{24,})", 24),
}
# Starts a sensitive region: credential keywords, a URL's user name, and known token prefixes.
_SENSITIVE_KEYWORD_PATTERN = (
    r"(?i:passw|passphrase|pwd|secret|token|key|credential|bearer|authoriz|auth[^a-z]|signature"
    r"|cookie|session|private)|://[^ /:@]+:|gh[pousr]_|xox[abprs]-|[sr]k[_-]live|AIza|eyJ"
)
_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_~!$%^*-]{12,}(?:\.[A-Za-z0-9+/_-]{6,})*={0,2}"
_VALUE_PREFIX_PATTERN = r"""(?i:[:=]|bearer|basic)[\s"'`]*"""
_REST_OF_LINE_PATTERN = re.compile(r"[^\n]*")
_NEXT_LINE_PATTERN = re.compile(r"\s*[^\n]*")
# A truncated block extends to the next block, or to the end of the text.
_KEY_BLOCK_PATTERN = re.compile(
    r"----[- ]BEGIN (?![\w ]*PUBLIC)(?=[\w ]*(?i:key))[\w ]*-{4,5}"
    r"(.*?)(?=----[- ](?:END|BEGIN) |\Z)",
    re.ASCII | re.DOTALL,
)
# Base64 whose line breaks may be spaces or escapes. Short chunks match only at the end of a line.
_KEY_BODY_PATTERN = re.compile(
    r"(?<!\\)[A-Za-z0-9+/=]{12,}"
    r"(?:(?:\s|\\[rn])+(?:[A-Za-z0-9+/=]{12,}|[A-Za-z0-9+/=]+(?=[ \t]*(?:[\r\n]|\\[rn]|\Z))))*"
)
_PREFILTER_PATTERN = "|".join(
    [*(pattern for pattern, _ in _SECRET_PATTERNS.values()), _SENSITIVE_KEYWORD_PATTERN]
)

# Words commonly found in identifiers, settings and placeholders near credentials.
COMMON_IDENTIFIERS = tuple(
    """access account address admin algorithm api application argument authentication
    authorization basic bearer bucket cache callback certificate change changeme client config
    configuration connection content context cookie create credentials current data database
    default description development directory dummy encoded encryption endpoint environment error
    example exception expiration factory field file format from function generate handler hash
    header here host identifier implementation information insert internal invalid key length local
    location manager management message method name number object options parameter password path
    placeholder private production properties provider public read redacted refresh region replace
    repository request required resource response sample secret security server service session
    settings signature storage store string test timeout token type undefined update user username
    validate validation value variable version with your""".split()
)
# Approximate frequencies of a-z per thousand letters in western European languages.
_LETTER_COUNTS = (
    "85 16 34 44 140 14 17 30 70 4 7 46 27 75 63 22 5 66 69 71 42 11 11 3 9 4"
)
_LETTER_LOG_ODDS = {
    letter: math.log(26 * int(count) / 1_000)
    for letter, count in zip(string.ascii_lowercase, _LETTER_COUNTS.split())
}
_FINDINGS_SCHEMA = "array<struct<kind: string, start: int, end: int, value_start: int, novelty: double>>"


@dataclass(frozen=True)
class SecretScanConfig:
    """Configuration for secret detection.

    A sensitive region extends from a keyword to the end of its line, and continues onto the next
    line after a trailing ``:`` or ``=``. The BEGIN...END block of a non-public key is also
    sensitive, and its body is a single candidate. A candidate in a sensitive region is reported if
    its novelty is at least ``min_novelty`` bytes per character, measured against ``context``
    characters on either side and the ``identifiers``.

    Candidates composed of ``identifiers`` and words from the same text are ignored. Rare words
    compress as poorly as keys, so an alphabetic string must also either appear as a value (e.g.
    after ``:``, ``=`` or ``Bearer``) or have letters that are more likely in a random string than
    in natural language.
    """

    min_novelty: float = 0.75
    context: int = 256
    identifiers: Sequence[str] = COMMON_IDENTIFIERS


def find_secrets(
    docs: DataFrame,
    config: SecretScanConfig = SecretScanConfig(),
    text_column: str = "text",
) -> DataFrame:
    """Add a ``secrets`` column of all findings in the text, sorted by start, then ``KINDS`` order.

    Each finding has a ``kind``, a ``start`` and exclusive ``end`` in code points, and the
    ``value_start`` and ``novelty`` of the secret itself (an assignment's span includes its name).
    Findings of the same kind never overlap, and a novel finding is never contained in a finding of
    another kind.

    Rows are scanned independently without a shuffle, so duplicate rows and null ids get their own
    results. Null or empty texts have no findings. An existing ``secrets`` column is replaced, and
    all other columns are preserved. Empty input produces empty output.
    """
    scanner = _Scanner(config)

    def annotate_batch(texts: pa.Array) -> list:
        findings_by_row = {row: findings for row, _, findings in scanner.scan(texts)}
        return [[findings_by_row.get(row, []) for row in range(len(texts))]]

    return with_text_annotations(
        docs, text_column, annotate_batch, f"secrets {_FINDINGS_SCHEMA}"
    )


def redact_secrets(
    docs: DataFrame,
    config: SecretScanConfig = SecretScanConfig(),
    mask: str = "[REDACTED]",
    text_column: str = "text",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret reported by ``find_secrets`` with ``mask``, keeping all rows and columns.

    Overlapping secrets share one mask. If given, ``length_column`` is updated with the length of
    each redacted text. Rows without secrets, including those with null text, are unchanged.
    """
    scanner = _Scanner(config)
    masked_column = f"masked_{generate_unique_name()}"

    def redact_batch(texts: pa.Array) -> list:
        redacted_by_row = {
            row: _mask_findings(text, findings, mask)
            for row, text, findings in scanner.scan(texts)
        }
        return [[redacted_by_row.get(row) for row in range(len(texts))]]

    updates = {text_column: F.coalesce(masked_column, quoted_col(text_column))}
    if length_column:
        updates[length_column] = F.coalesce(
            F.length(masked_column), quoted_col(length_column)
        )
    return (
        with_text_annotations(
            docs, text_column, redact_batch, f"{masked_column} string"
        )
        .withColumns(updates)
        .drop(masked_column)
    )


def format_spans(findings: Column) -> Column:
    """Format findings as comma-separated ``kind:start:end`` spans, without exposing the secrets."""
    return F.array_join(
        F.transform(findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)), ","
    )


class _Scanner:
    def __init__(self, settings: SecretScanConfig):
        self.settings = settings

    @cached_property
    def _compressor(self) -> zstandard.ZstdCompressor:
        words = self.settings.identifiers
        case_variants = [
            "_".join(words).upper(),
            "".join(map(str.title, words)),
            "_".join(words),
        ]
        zstd_dict = zstandard.ZstdCompressionDict(
            " ".join(case_variants).encode(), zstandard.DICT_TYPE_RAWCONTENT
        )
        return zstandard.ZstdCompressor(
            level=16, dict_data=zstd_dict, write_content_size=False
        )

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, str, list[tuple]]]:
        """Yield (row index, text, findings) for each text with at least one finding."""
        # Every finding requires a prefilter match, which Arrow checks in a single fast pass.
        has_match = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        for row in np.flatnonzero(has_match).tolist():
            text = texts[row].as_py()
            if findings := sorted(
                self._findings(text), key=lambda f: (f[1], KINDS.index(f[0]))
            ):
                yield row, text, findings

    def _findings(self, text: str) -> Iterator[tuple]:
        is_reported = np.zeros(len(text), bool)
        is_sensitive = _build_sensitive_mask(text)
        for kind, (pattern, min_length) in _SECRET_PATTERNS.items():
            for match in re.finditer(pattern, text, re.ASCII):
                if len(match[1]) >= min_length:
                    is_reported[match.start() : match.end()] = True
                    yield kind, *match.span(), match.start(1), self._novelty(
                        text, *match.span(1)
                    )
        boundaries = [0]
        for block in _KEY_BLOCK_PATTERN.finditer(text):
            is_sensitive[block.start(1) : block.end(1)] = True
            for body in _KEY_BODY_PATTERN.finditer(text, *block.span(1)):
                (start, end), novelty = body.span(), self._body_novelty(body)
                if (
                    novelty >= self.settings.min_novelty
                    and not is_reported[start:end].all()
                ):
                    boundaries += [start, end]
                    yield NOVEL, start, end, start, novelty
        word_detector = _PlainWordDetector(text, self.settings.identifiers)
        candidate_regex = re.compile(_CANDIDATE_PATTERN)
        gaps = zip(boundaries[::2], [*boundaries[1::2], len(text)])
        for match in (
            match for gap in gaps for match in candidate_regex.finditer(text, *gap)
        ):
            start, end = match.span()
            if (
                is_sensitive[start]
                and not is_reported[start:end].all()
                and not word_detector.explains(match)
            ):
                if (
                    novelty := self._novelty(text, start, end)
                ) >= self.settings.min_novelty:
                    yield NOVEL, start, end, start, novelty

    def _body_novelty(self, body: re.Match) -> float:
        """Return the maximum per-line novelty, since a key file can contain repeated sections."""
        prefix = body.string[
            max(0, body.start() - self.settings.context) : body.start()
        ]
        lines = (
            prefix + line for line in re.findall(r"[A-Za-z0-9+/=]{12,76}", body[0])
        )
        return max(self._novelty(line, len(prefix), len(line)) for line in lines)

    def _novelty(self, text: str, start: int, end: int) -> float:
        value = text[start:end]
        width = self.settings.context
        # Remove other occurrences so that a repeated key is not compressed against itself.
        context = (
            text[end : end + width] + text[max(0, start - width) : start]
        ).replace(value, "")
        baseline, with_value = (
            self._compressor.compress(s.encode()) for s in (context, context + value)
        )
        return (len(with_value) - len(baseline)) / len(value)


def _build_sensitive_mask(text: str) -> np.ndarray:
    is_sensitive, end = np.zeros(len(text), bool), 0
    for match in re.finditer(_SENSITIVE_KEYWORD_PATTERN, text, re.ASCII):
        if match.end() > end:
            line = _REST_OF_LINE_PATTERN.match(text, match.end() - 1)
            while line[0].rstrip().endswith((":", "=")):
                line = _NEXT_LINE_PATTERN.match(text, line.end())
            end = line.end()
            is_sensitive[match.start() : end] = True
    return is_sensitive


class _PlainWordDetector:
    """Distinguishes a text's plain words, single or concatenated, from alphabetic keys."""

    def __init__(self, text: str, identifiers: Sequence[str]):
        self.text, self.identifiers = text, identifiers

    def explains(self, candidate: re.Match) -> bool:
        parts = re.findall(r"[A-Za-z0-9]+", candidate[0])
        if not all(
            p.isalpha() and (p.islower() or p.isupper() or p.istitle()) for p in parts
        ):
            return False
        unknown = "".join(
            p for p in map(str.lower, parts) if not self._splits_into_words(p)
        )
        if not unknown:
            return True
        return (
            sum(map(_LETTER_LOG_ODDS.get, unknown)) > 0
            and candidate.start() not in self._values
        )

    @cached_property
    def _values(self) -> set[int]:
        return {
            match.end()
            for match in re.finditer(_VALUE_PREFIX_PATTERN, self.text, re.ASCII)
        }

    @cached_property
    def _words(self) -> set[str]:
        # Exclude the candidates so that a repeated key is not treated as a known word.
        text_words = re.findall(
            r"[a-z]+", re.sub(_CANDIDATE_PATTERN, " ", self.text).lower()
        )
        return {*text_words, *map(str.lower, self.identifiers)}

    @cached_property
    def _lengths(self) -> set[int]:
        # Skip one- and two-letter words, which could be concatenated to match any key.
        return {len(word) for word in self._words if len(word) > 2}

    def _splits_into_words(self, part: str) -> bool:
        word_ends = {0}
        for pos in range(len(part)):
            if pos in word_ends:
                word_ends.update(
                    pos + n for n in self._lengths if part[pos : pos + n] in self._words
                )
        return len(part) in word_ends or part in self._words


def _mask_findings(text: str, findings: list[tuple], mask: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted(
        (value_start, end) for _, _, end, value_start, _ in findings
    ):
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
