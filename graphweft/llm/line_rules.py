"""Line-level quality filters, followed by a document-level keep/drop decision."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from graphweft.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    to_numpy_mask,
    splitmix64,
    offsets_to_segment_ids,
    run_sums,
)
from graphweft.llm.runtime import (
    make_batch_udf,
    to_struct_array,
    sanitize_text,
    with_struct_fields,
)
from graphweft.llm.words import TokenizedTexts

# Word-level patterns.
SYMBOL_PATTERN = r"[#*$%&|<>]"
SENTENCE_END_PATTERN = r"""[.!?…:;؟।]["'”’»)\]]*$|[。！？]"""
REPEATED_PUNCTUATION_PATTERN = r"[!?]{2}"
MENU_SEPARATOR_PATTERN = r"^[|>»›·•/]+$"

# Line-level patterns: navigation menu labels and site-wide boilerplate notices.
MENU_LABEL_PATTERN = (
    r"(?i)^\W*(home|menu|search|next|previous|back to top|skip to (main )?content|read more"
    r"|log ?in|log ?out|sign (in|up|out)|register|share( this)?|about us|contact us)\W*$"
)
BOILERPLATE_PATTERN = (
    r"(?i)all rights reserved|copyright (©|\(c\)|\d{4})|©|privacy policy|terms of (use|service)"
    r"|cookie (policy|settings)|uses? (of )?cookies|enable javascript|lorem ipsum"
    r"|subscribe to our|click here|powered by|(licensed|released) under"
)

_COUNT_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words n_lines "
    "n_punctuation_lines n_navigation_lines n_boilerplate_lines"
).split()
_SCHEMA = ", ".join(f"{name} LONG" for name in _COUNT_COLUMNS) + (
    ", lost_share DOUBLE, base_failed BOOLEAN, kept BOOLEAN, clean_text STRING"
)


@dataclass(frozen=True)
class LineThresholds:
    """Thresholds for the quality rules. See ``clean_lines`` for how each is used."""

    fragment_words: int = 3
    notice_words: int = 30
    noisy_share: float = 0.3
    separator_share: float = 0.2
    lost_share: float = 0.5
    min_words: int = 20
    repeat_window: int = 8
    repeat_percent: int = 30


def clean_lines(
    docs: DataFrame, limits: LineThresholds = LineThresholds()
) -> DataFrame:
    """Remove lines of ``text`` that fail a quality rule and flag which documents to keep.

    Lines are split on line feeds and words on ASCII whitespace. A non-blank line fails on:

    - *punctuation* if no word ends a sentence, if it has at most ``fragment_words`` words and the
      last one does not end a sentence, or if more than ``noisy_share`` of its words contain
      symbols or repeated ``!``/``?``;
    - *navigation* if it is a menu label, or has two or more separators such as ``|`` that make up
      at least ``separator_share`` of its words;
    - *boilerplate* if it duplicates an earlier line, or is a boilerplate notice of at most
      ``notice_words`` words.

    Adds these columns:

    - ``clean_text``: the text with failing lines removed.
    - ``n_lines``: the number of non-blank lines.
    - ``n_punctuation_lines``, ``n_navigation_lines``, ``n_boilerplate_lines``: failures per rule.
    - ``lost_share``: the fraction of word characters removed.
    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``: counts for the original text.
    - ``n_repeat_words``: words of the original text in a repeated ``repeat_window``-word n-gram.
    - ``base_failed``: the text has fewer than ``min_words`` words, or more than ``repeat_percent``
      percent of them are in repeated n-grams.
    - ``kept``: ``base_failed`` is false and ``lost_share`` does not exceed its threshold.

    Null or empty text gets zero counts and is not kept. Long texts are not truncated, and no
    shuffle is required.
    """
    clean_udf = make_batch_udf(
        docs.sparkSession, partial(_clean_batch, limits), _SCHEMA
    )
    return with_struct_fields(docs, clean_udf(sanitize_text()))


def _clean_batch(limits: LineThresholds, texts: pa.Array) -> pa.Array:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    line_bounds = line_lists.offsets.to_numpy()
    sum_per_text = partial(run_sums, bounds=line_bounds)
    line_words = TokenizedTexts.of(lines)
    text_words = TokenizedTexts(
        line_words.spellings, line_words.codes, line_words.bounds[line_bounds]
    )

    symbol_counts = pc.count_substring_regex(
        line_words.spellings, SYMBOL_PATTERN
    ).to_numpy()[line_words.codes]
    char_counts = run_sums(
        pc.utf8_length(line_words.spellings).to_numpy()[line_words.codes],
        line_words.bounds,
    )
    has_words = line_words.counts > 0
    is_duplicate = has_words & _is_duplicate_line(lines, line_bounds)
    has_bad_punctuation = has_words & _has_bad_punctuation(
        line_words, symbol_counts > 0, limits
    )
    is_navigation = _is_navigation(lines, line_words, limits)
    is_boilerplate = is_duplicate | (
        _matches_regex(lines, BOILERPLATE_PATTERN)
        & (line_words.counts <= limits.notice_words)
    )
    line_failed = has_bad_punctuation | is_navigation | is_boilerplate

    n_repeat_words = _count_repeated_words(text_words, limits.repeat_window)
    is_repetitive = 100 * n_repeat_words > limits.repeat_percent * text_words.counts
    base_failed = (text_words.counts < limits.min_words) | is_repetitive
    removed_fraction = sum_per_text(char_counts * line_failed) / np.maximum(
        sum_per_text(char_counts), 1
    )
    valid_lines = to_list_array(
        lines.filter(~line_failed), sizes_to_offsets(~line_failed)[line_bounds]
    )
    return to_struct_array(
        n_words=text_words.counts,
        word_chars=sum_per_text(char_counts),
        n_symbols=run_sums(symbol_counts, text_words.bounds),
        n_dup_lines=sum_per_text(is_duplicate),
        n_repeat_words=n_repeat_words,
        n_lines=sum_per_text(has_words),
        n_punctuation_lines=sum_per_text(has_bad_punctuation),
        n_navigation_lines=sum_per_text(is_navigation),
        n_boilerplate_lines=sum_per_text(is_boilerplate),
        lost_share=removed_fraction,
        base_failed=base_failed,
        kept=~base_failed & (removed_fraction <= limits.lost_share),
        clean_text=pc.binary_join(valid_lines, pa.scalar("\n", lines.type)),
    )


def _matches_regex(strings: pa.Array, pattern: str) -> np.ndarray:
    return to_numpy_mask(pc.match_substring_regex(strings, pattern))


def _has_bad_punctuation(
    words: TokenizedTexts, has_symbol: np.ndarray, limits: LineThresholds
) -> np.ndarray:
    ends_sentence = _matches_regex(words.spellings, SENTENCE_END_PATTERN)[words.codes]
    has_terminal_punctuation = np.concatenate([[False], ends_sentence])[
        words.bounds[1:]
    ]
    is_noisy = (
        has_symbol
        | _matches_regex(words.spellings, REPEATED_PUNCTUATION_PATTERN)[words.codes]
    )
    return (
        (run_sums(ends_sentence, words.bounds) == 0)
        | (~has_terminal_punctuation & (words.counts <= limits.fragment_words))
        | (run_sums(is_noisy, words.bounds) > limits.noisy_share * words.counts)
    )


def _is_navigation(
    lines: pa.Array, words: TokenizedTexts, limits: LineThresholds
) -> np.ndarray:
    separator_counts = run_sums(
        _matches_regex(words.spellings, MENU_SEPARATOR_PATTERN)[words.codes],
        words.bounds,
    )
    is_menu = separator_counts >= np.maximum(2, limits.separator_share * words.counts)
    return is_menu | _matches_regex(lines, MENU_LABEL_PATTERN)


def _is_duplicate_line(lines: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the lines that duplicate an earlier line in the same text."""
    keys = (
        offsets_to_segment_ids(bounds) * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate


def _count_repeated_words(words: TokenizedTexts, window_size: int) -> np.ndarray:
    """Count, per text, the words covered by a shingle that occurs more than once in that text."""
    shingles, bounds = words.shingles(window_size)
    text_ids = offsets_to_segment_ids(bounds)
    keys = shingles ^ splitmix64(text_ids.astype(np.uint64))
    _, inverse, occurrences = np.unique(keys, return_inverse=True, return_counts=True)
    repeat_indices = np.flatnonzero(occurrences[inverse] > 1)
    starts = repeat_indices + (words.bounds - bounds)[text_ids[repeat_indices]]
    # Clip each shingle at the start of the next repeated one so overlaps are counted only once.
    covered_words = np.minimum(np.diff(starts, append=len(words.codes)), window_size)
    return run_sums(covered_words, np.searchsorted(repeat_indices, bounds))
