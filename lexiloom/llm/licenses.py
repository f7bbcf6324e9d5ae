"""Detect license notices using conditional compression.

Spark extracts the sentences that contain a license keyword. Each is compressed with every template
as a raw zstandard dictionary, so a matching template reduces its compressed size. Templates are
ranked by that reduction, and a match is confirmed only if a word-level diff shows no significant
changes. Multi-sentence templates, such as full licenses, are matched likewise on longer blocks.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache, partial

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    exists,
    explode,
    lit,
    lower,
    sort_array,
    split,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from lexiloom.llm.documents import in_place, text_or_empty
from lexiloom.llm.license_templates import (
    LICENSE_KEYWORDS,
    STOP_WORDS,
    NEGATIONS,
    QUALIFIERS,
    SPELLING_VARIANTS,
    TEMPLATES,
)

# A sentence ends at a blank line or a period, unless a number follows the period, as in "v. 2.0".
_SENTENCE_END_PATTERN = r"\.\s++(?!\d)|\n[ \t\r]*+\n"
_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)*|(?:(?!v\d)[^\W\d_])+")
_CLAUSE_NUMBER_PATTERN = re.compile(r"^[^\w\n]*+\d[.)]\s", re.MULTILINE)
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]++"
_KEYWORDS_PER_TEXT = 2
_NEGATION_WINDOW = 3
# Leave unmatched bytes uncompressed, so the bytes saved by a match do not depend on its context.
_MATCH_ONLY_ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_FAST,
    "target_length": 1,
    "min_match": 5,
    "hash_log": 14,
}
_BLOCK_CACHE_SIZE = 1 << 14
_NOTICES_SCHEMA = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "confirmed": pa.bool_(),
            "reduction": pa.float64(),
            "missing": pa.list_(pa.string()),
            "added": pa.list_(pa.string()),
            "wording": pa.string(),
        }
    )
)

Templates = Sequence[tuple[str, str]]


def scan_licenses(
    docs: DataFrame,
    templates: Templates = TEMPLATES,
    min_reduction: float = 0.4,
    tolerance: float = 0.15,
) -> DataFrame:
    """Add each document's detected ``notices`` and the sorted names of its confirmed ``licenses``.

    A ``(license, wording)`` template matches if it saves at least ``min_reduction`` of the bytes it
    saves when compressing itself. Case, punctuation and line breaks are ignored. A match is
    confirmed if its ``missing`` and ``added`` words total at most ``tolerance`` of the template
    length and include no number, negation or qualifier such as "lesser". Of overlapping confirmed
    matches, the longest is kept. If a sentence has only unconfirmed matches, the closest is
    reported. Multi-sentence templates apply that rule to the full text and ignore clause numbers.

    Null and empty texts have no licenses or notices. Ties go to the earlier template. Rows are
    processed independently, without a shuffle, so ids may be null or duplicated. Texts are never
    truncated, other columns pass through, and empty input produces empty output.
    """
    templates = tuple(templates)
    if not all(_tokenize(wording) for _, wording in templates):
        raise ValueError("every template needs a word")
    multi_sentence = [
        (name, text)
        for name, text in templates
        if re.search(_SENTENCE_END_PATTERN, text.strip())
    ]
    single_sentence = [
        template for template in templates if template not in multi_sentence
    ]

    @in_place
    @arrow_udf(from_arrow_type(_NOTICES_SCHEMA))
    def detect_notices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sentence_scanner = _LicenseScanner(single_sentence, min_reduction, tolerance)
        text_scanner = _LicenseScanner(
            [(name, _strip_clause_numbers(text)) for name, text in multi_sentence],
            min_reduction,
            tolerance,
        )

        def scan_document(sentences: list[str], text: str | None) -> list[dict]:
            text_notices = (
                text_scanner.notices([_strip_clause_numbers(text)]) if text else []
            )
            confirmed_text = "\n".join(
                notice["wording"] for notice in text_notices if notice["confirmed"]
            )
            sentence_notices = sentence_scanner.notices(sentences)
            return text_notices + [
                notice
                for notice in sentence_notices
                if notice["wording"] not in confirmed_text
            ]

        for batch in batches:
            yield pa.array(
                [scan_document(**row) for row in batch.to_pylist()], _NOTICES_SCHEMA
            )

    blocks = struct(
        _candidate_sentences(single_sentence).alias("sentences"),
        _candidate_text(multi_sentence).alias("text"),
    )
    # Spark cannot run a UDF on nested lambdas; explode isolates them in a separate plan node.
    candidates = docs.withColumn("notices", explode(array(blocks)))
    scanned = candidates.withColumn("notices", detect_notices("notices"))
    confirmed = F.filter("notices", lambda notice: notice["confirmed"])
    return scanned.withColumn(
        "licenses", sort_array(array_distinct(confirmed["license"]))
    )


def _candidate_sentences(templates: Templates) -> Column:
    """Return distinct sentences with a keyword. A template without one adds its longest word."""
    without_keywords = [
        text
        for _, text in templates
        if not any(keyword in _normalize(text) for keyword in LICENSE_KEYWORDS)
    ]
    has_keyword = partial(
        _contains_any_keyword,
        {*LICENSE_KEYWORDS, *(_longest_words(text)[0] for text in without_keywords)},
    )
    text = text_or_empty()
    sentences = F.filter(
        split(text, _SENTENCE_END_PATTERN), lambda sentence: has_keyword(sentence)
    )
    return when(has_keyword(text), array_distinct(sentences)).otherwise(array())


def _candidate_text(templates: Templates) -> Column:
    """Return the full text if it contains one of a template's longest words, otherwise null."""
    keywords = {
        word
        for _, text in templates
        for word in _longest_words(text)[:_KEYWORDS_PER_TEXT]
    }
    return when(_contains_any_keyword(keywords, col("text")), col("text"))


def _contains_any_keyword(cues: set[str], text: Column) -> Column:
    """Check a text for any keyword, treating each run of whitespace and punctuation as a space."""
    words = lit(sorted(keyword for keyword in cues if " " not in keyword)).cast(
        "array<string>"
    )
    phrases = sorted(keyword.split() for keyword in cues if " " in keyword)

    def has_keyword(lower_text: Column) -> Column:
        found = exists(words, lambda word: lower_text.contains(word))
        for phrase in phrases:
            found |= lower_text.contains(phrase[0]) & lower_text.rlike(
                _WORD_SEPARATOR_PATTERN.join(map(re.escape, phrase))
            )
        return found

    return exists(array(lower(text)), has_keyword)


def _normalize(text: str) -> str:
    return re.sub(r"[\W_]+", " ", text.lower())


def _longest_words(text: str) -> list[str]:
    return sorted(
        dict.fromkeys(_WORD_PATTERN.findall(text.lower())), key=len, reverse=True
    )


def _strip_clause_numbers(text: str) -> str:
    """Remove clause numbers, since some copies of a license use bullets instead."""
    return _CLAUSE_NUMBER_PATTERN.sub("", text)


class _LicenseScanner:
    """Template matcher with one compressor per template and an LRU cache of block results."""

    def __init__(self, templates: Templates, min_reduction: float, tolerance: float):
        self._min_reduction = min_reduction
        self._tolerance = tolerance
        self._plain = _build_compressor(None)
        self._templates = []
        for name, wording in templates:
            words = _tokenize(wording)
            compressor = _build_compressor(words)
            template_savings = _size(self._plain, words) - _size(compressor, words)
            self._templates.append((name, words, compressor, max(template_savings, 1)))
        max_template_words = max(
            (len(words) for _, words, _, _ in self._templates), default=1
        )
        self._stride = int(max_template_words * (1 + tolerance)) + _NEGATION_WINDOW
        self._remembered = lru_cache(_BLOCK_CACHE_SIZE)(self._judge)

    def notices(self, sentences: list[str]) -> list[dict]:
        """Find notices, splitting long sentences into blocks whose overlap exceeds any notice."""
        results = []
        for words in map(_tokenize, sentences):
            starts = range(0, max(len(words) - self._stride, 1), self._stride)
            matches = [
                (sort_key, range(span.start + start, span.stop + start), notice)
                for start in starts
                for sort_key, span, notice in self._remembered(
                    words[start : start + 2 * self._stride]
                )
            ]
            covered_positions = set()
            for _, span, notice in sorted(matches, key=lambda match: match[0]):
                if covered_positions.isdisjoint(span) and (
                    notice["confirmed"] or not covered_positions
                ):
                    covered_positions.update(span)
                    results.append(notice)
        return results

    def _judge(self, block: tuple[str, ...]) -> list[tuple[tuple, range, dict]]:
        """Return ``(sort_key, word_span, notice)`` for each template that matches a block."""
        baseline_size = _size(self._plain, block)
        matches = []
        for name, words, compressor, template_savings in self._templates:
            reduction = (baseline_size - _size(compressor, block)) / template_savings
            if reduction < self._min_reduction:
                continue
            span, missing, added = _diff_template(words, block)
            if 2 * len(missing) >= len(words):
                continue
            changed = missing + added
            confirmed = len(changed) <= self._tolerance * len(words) and not any(
                word[0].isdigit() or word in NEGATIONS or word in QUALIFIERS
                for word in changed
            )
            notice = {
                "license": name,
                "confirmed": confirmed,
                "reduction": reduction,
                "missing": missing,
                "added": added,
                "wording": " ".join(block[span.start : span.stop]),
            }
            matches.append(
                ((not confirmed, len(changed) - len(words), -reduction), span, notice)
            )
        return matches


def _tokenize(text: str) -> tuple[str, ...]:
    normalized = (
        SPELLING_VARIANTS.get(word, word.removesuffix(".0"))
        for word in _WORD_PATTERN.findall(text.lower())
    )
    return tuple(
        word for word in " ".join(normalized).split() if word not in STOP_WORDS
    )


def _build_compressor(template: Sequence[str] | None) -> zstandard.ZstdCompressor:
    dictionary = template and zstandard.ZstdCompressionDict(
        _encode_words(template), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    parameters = zstandard.ZstdCompressionParameters(**_MATCH_ONLY_ZSTD_PARAMS)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _size(compressor: zstandard.ZstdCompressor, words: Sequence[str]) -> int:
    # zstd stores short input raw unless it saves enough bytes; zero padding forces compression.
    return len(compressor.compress(_encode_words(words) + bytes(32)))


def _encode_words(words: Sequence[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _diff_template(
    template: Sequence[str], block: Sequence[str]
) -> tuple[range, list, list]:
    """Align a template with a block and return the matched span, missing words and added words.

    A negation shortly before the match counts as an added word.
    """
    matches = SequenceMatcher(
        None, template, block, autojunk=False
    ).get_matching_blocks()[:-1]
    if not matches:
        return range(0), list(template), []
    span = range(matches[0].b, matches[-1].b + matches[-1].size)
    matched_in_template = {
        match.a + offset for match in matches for offset in range(match.size)
    }
    matched_in_block = {
        match.b + offset for match in matches for offset in range(match.size)
    }
    preceding_words = block[max(span.start - _NEGATION_WINDOW, 0) : span.start]
    missing = [
        word for index, word in enumerate(template) if index not in matched_in_template
    ]
    added = [word for word in preceding_words if word in NEGATIONS]
    return (
        span,
        missing,
        added + [block[index] for index in span if index not in matched_in_block],
    )
