"""Weakly supervised PII detection and redaction using only built-in Spark functions.

Regex patterns generate candidate spans, and labeling functions vote on each one based on format,
gazetteers and context. Expectation-maximization over the votes of the whole corpus estimates each
labeler's reliability. The resulting labels train a logistic classifier, which also uses the span's
kind and size as features and makes the final prediction.

Spans are stored in array columns alongside their text, so text is never shuffled. Only the counts
of distinct vote patterns are collected, and their number is bounded regardless of corpus size.
"""

from __future__ import annotations

import codecs
import operator
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    exp,
    explode_outer,
    flatten,
    floor,
    format_string,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from graphweft.llm.label_model import estimate_reliabilities, vote_weights
from graphweft.llm.logistic import fit_logistic, sigmoid
from graphweft.llm.pii_labelers import (
    BASE_KINDS,
    PII_PATTERNS,
    LABELERS,
    is_well_formed,
)
from graphweft.llm.runtime import sanitize_text

_CONTEXT_CHARS = 32
_NUM_SIZE_BUCKETS = 4
# Shorter digit sequences are ordinary numbers and are dropped before labeling.
_MIN_CARD_LENGTH = 13
# Applied per span, so regularization towards the label model is independent of corpus size.
_RIDGE_PENALTY = 0.01
_PRIOR_SPANS = 100
# Negative, so a span with no evidence either way is not redacted.
_PRIOR_LOG_ODDS = -0.5


@dataclass(frozen=True)
class SpanClassifier:
    """A fitted PII classifier: estimated labeler reliabilities and span feature coefficients."""

    reliabilities: dict[str, float]
    per_vote: list[float]
    per_kind: list[float]
    per_size: list[float]

    def find(self, docs: DataFrame) -> DataFrame:
        """Detect PII in the full ``text`` and add it as a ``spans`` array column.

        Each span is ``(start, rank, kind, end, base, probability)``. Offsets are zero-based code
        points and ``end`` is exclusive. Spans are sorted by start and then by ``rank``, the index
        of their kind in ``PII_PATTERNS``; spans of different kinds may overlap. A ``base`` span is
        a well-formed email address, IP address, card number or international phone number, and is
        always included. Other spans need a probability above 0.5. Null or empty text has no spans.
        """
        return docs.withColumn("spans", self._spans(sanitize_text()))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

        Overlapping spans are merged and take the kind of the first. Null text stays null.
        """
        redacted = _let(
            self._spans(sanitize_text()),
            lambda spans: _redact_spans(col("text"), spans),
        )
        return docs.withColumn("text", redacted)

    def _spans(self, text: Column) -> Column:
        def score_span(span: Column) -> Column:
            return struct(
                *(span[name].alias(name) for name in ("start", "rank", "kind", "end")),
                (span["kind"].isin(*BASE_KINDS) & is_well_formed(span)).alias("base"),
                (1 / (1 + exp(-self._log_odds(span)))).alias("probability"),
            )

        spans = transform(_find_candidate_spans(text), score_span)
        accepted = F.filter(
            spans, lambda span: span["base"] | (span["probability"] > 0.5)
        )
        return sort_array(accepted)

    def _log_odds(self, span: Column) -> Column:
        weighted_votes = (
            labeler(span) * weight
            for labeler, weight in zip(LABELERS.values(), self.per_vote)
        )
        return sum(
            weighted_votes,
            lit(self.per_kind)[span["rank"]] + lit(self.per_size)[_size_bucket(span)],
        )


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit a classifier on the unlabeled candidate spans in the full ``text`` of every row.

    Rows are not deduplicated. With little or no training data, the classifier stays close to a
    majority vote.
    """

    def extract_features(span: Column) -> Column:
        return F.array(
            span["rank"],
            _size_bucket(span),
            *(labeler(span) for labeler in LABELERS.values()),
        )

    # explode_outer stops Spark from evaluating the candidates twice, once for an emptiness filter.
    span_features = explode_outer(
        transform(_find_candidate_spans(sanitize_text()), extract_features)
    )
    spans = docs.select(span_features.alias("span"))
    table = sorted(
        (*span, n) for span, n in spans.groupBy("span").count().collect() if span
    )
    table = np.array(table, int).reshape(-1, len(LABELERS) + 3)
    ranks = table[:, 0]
    size_buckets = table[:, 1]
    votes = table[:, 2:-1]
    counts = table[:, -1]

    reliabilities = estimate_reliabilities(votes, counts)
    weights = vote_weights(reliabilities)
    kind_priors = np.full(len(PII_PATTERNS), _PRIOR_LOG_ODDS)
    # Use the label model's prediction as the target and its confidence as the sample weight.
    posterior = sigmoid(votes @ weights + _PRIOR_LOG_ODDS)
    coefficients = fit_logistic(
        features=np.hstack(
            [
                votes,
                np.eye(len(PII_PATTERNS))[ranks],
                np.eye(_NUM_SIZE_BUCKETS)[size_buckets],
            ]
        ),
        targets=np.rint(posterior),
        weights=counts * np.abs(2 * posterior - 1),
        ridge=_RIDGE_PENALTY * (_PRIOR_SPANS + counts.sum()),
        prior=np.concatenate([weights, kind_priors, np.zeros(_NUM_SIZE_BUCKETS)]),
    )
    coefficient_groups = map(
        np.ndarray.tolist,
        np.split(coefficients, np.cumsum([len(LABELERS), len(PII_PATTERNS)])),
    )
    return SpanClassifier(
        dict(zip(LABELERS, reliabilities.tolist())), *coefficient_groups
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(F.array(value), lambda x: body(x))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of ``values`` with ``combine`` in O(log n) passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            acc,
            lambda value, i: coalesce(combine(get(acc, i - stride), value), value),
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(array) + 1))), array, scan_step
        )

    return _let(values, scan)


def _size_bucket(span: Column) -> Column:
    return least((length(span["value"]) / 8).cast("int"), lit(_NUM_SIZE_BUCKETS - 1))


def _find_candidate_spans(text: Column) -> Column:
    """Return the leftmost non-overlapping matches of each PII pattern, with surrounding context."""

    def match_all_kinds(full_text: Column) -> Column:
        matches_by_hint = defaultdict(list)
        for kind, (_, hint) in PII_PATTERNS.items():
            matches_by_hint[hint].append(_extract_matches(full_text, kind))
        guarded_matches = (
            when(full_text.rlike(hint), F.array(*matches))
            for hint, matches in matches_by_hint.items()
        )
        return array_compact(flatten(array_compact(F.array(*guarded_matches))))

    def meets_min_length(span: Column) -> Column:
        return (span["kind"] != "card") | (length(span["value"]) >= _MIN_CARD_LENGTH)

    return F.filter(
        flatten(transform(_let(text, match_all_kinds), _with_offsets)), meets_min_length
    )


def _extract_matches(text: Column, kind: str) -> Column:
    """Return a kind's matched ``values`` and the ``gaps`` around them, or null if none match."""
    pattern = lit(PII_PATTERNS[kind].pattern)
    kind_fields = lit(kind).alias("kind"), lit(list(PII_PATTERNS).index(kind)).alias(
        "rank"
    )

    def to_match_struct(values: Column) -> Column:
        matches = struct(
            *kind_fields, values.alias("values"), split(text, pattern).alias("gaps")
        )
        return when(size(values) > 0, matches)

    return _let(regexp_extract_all(text, pattern, 0), to_match_struct)


def _with_offsets(matches: Column) -> Column:
    """Convert matches to spans with offsets and surrounding context.

    Spark does not return match offsets, so they are derived from cumulative value and gap lengths.
    """
    values, gaps = matches["values"], matches["gaps"]
    segment_lengths = transform(
        values, lambda value, i: length(gaps[i]) + length(value)
    )
    return transform(
        _prefix_scan(segment_lengths, operator.add),
        lambda end, i: struct(
            matches["kind"].alias("kind"),
            matches["rank"].alias("rank"),
            (end - length(values[i])).alias("start"),
            end.alias("end"),
            values[i].alias("value"),
            right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
            left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
        ),
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    def build_redacted_text(bindings: Column) -> Column:
        utf32_text = bindings["wide"]
        max_ends = bindings["covered"]

        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text.
            chunk = substring(utf32_text, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(codecs.BOM_UTF32_BE), chunk), "UTF-32")

        def render_segment(span: Column, i: Column) -> Column:
            placeholder = format_string("[%s]", upper(span["kind"]))
            start = span["start"]
            return when(
                start >= max_ends[i],
                concat(slice_text(max_ends[i], start), placeholder),
            )

        tail = slice_text(
            element_at(max_ends, -1), (length(utf32_text) / 4).cast("int")
        )
        return concat(array_join(transform(spans, render_segment), ""), tail)

    # UTF-32 is fixed-width, so a substring can be located without scanning the preceding text.
    utf32_text = encode(make_valid_utf8(text), "UTF-32")
    max_ends = _prefix_scan(array_prepend(spans["end"], 0), greatest)
    bindings = struct(utf32_text.alias("wide"), max_ends.alias("covered"))
    return when(size(spans) > 0, _let(bindings, build_redacted_text)).otherwise(text)
