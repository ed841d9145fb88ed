"""Detection and redaction of personally identifiable information (PII).

Regexes with validators detect fixed-format entities (:mod:`tillbook.llm.pii_patterns`). In the remaining text, a
semi-Markov conditional random field (CRF) jointly predicts the boundaries and types of names, addresses, secrets, etc.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, length, lit, pmod, substring, xxhash64

from tillbook.llm import semi_crf
from tillbook.llm.columns import text_or_empty
from tillbook.llm.pii_examples import TrainingExample, generate_synthetic_examples
from tillbook.llm.pii_patterns import Span, pattern_spans
from tillbook.llm.span_features import Segments, generate_candidate_segments
from tillbook.llm.tasks import Columns, map_text_batches

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
_SNIPPET_CHARS = 200
_BATCH_BYTES = 1 << 18


@dataclass(frozen=True)
class PiiTagger:
    """A trained semi-Markov CRF whose label i + 1 is ``kinds[i]``. Model size is bounded by the training set."""

    kinds: Sequence[str]
    field: semi_crf.SemiCrf

    @classmethod
    def fit(cls, examples: Sequence[TrainingExample]) -> PiiTagger:
        """Train on short labelled texts. Entities that match no candidate segment cannot be learnt and are skipped."""
        kinds = sorted({span.kind for example in examples for span in example.spans})
        segments = generate_candidate_segments([example.text for example in examples])
        gold_labels = {
            (text_index, span.start, span.end): kinds.index(span.kind) + 1
            for text_index, example in enumerate(examples)
            for span in example.spans
        }
        segment_keys = zip(
            segments.text.tolist(), segments.start.tolist(), segments.end.tolist()
        )
        labels = np.array(
            [gold_labels.get(key, semi_crf.OUTSIDE_LABEL) for key in segment_keys],
            np.int64,
        )
        return cls(kinds, semi_crf.fit(segments, labels, len(kinds)))

    def tag(
        self, texts: Sequence[str], excluded_spans: Sequence[Sequence[Span]]
    ) -> list[list[Span]]:
        """Return each text's entities that do not overlap its ``excluded_spans``, sorted by kind and then start."""
        segments = generate_candidate_segments(texts, self.field)
        spans_by_text = [[] for _ in texts]
        for segment, label in self.field.decode(
            segments, _non_overlapping_mask(segments, excluded_spans)
        ):
            span = Span(
                self.kinds[label - 1],
                int(segments.start[segment]),
                int(segments.end[segment]),
            )
            spans_by_text[segments.text[segment]].append(span)
        return [sorted(spans) for spans in spans_by_text]


def bootstrap_tagger(
    docs: DataFrame, *, n_snippets: int = 2_000, n_examples: int = 8_000
) -> PiiTagger:
    """Train a tagger for an unlabelled corpus on synthetic entities embedded in text sampled from it.

    At most ``n_snippets`` rows are sampled by hash, and each contributes up to 200 characters.
    """
    text = text_or_empty()
    row_hash = xxhash64("doc_id", "text")
    start = pmod(row_hash, greatest(length(text) - _SNIPPET_CHARS, lit(1))).cast("int")
    snippets = docs.select(
        row_hash.alias("draw"),
        substring(text, start + 1, _SNIPPET_CHARS).alias("snippet"),
    )
    # Downsample first, since every partition would otherwise return a full n_snippets rows of its own.
    sample_modulus = max(docs.count() // (2 * n_snippets), 1)
    sample = (
        snippets.where(pmod(xxhash64("draw"), sample_modulus) == 0)
        .orderBy("draw")
        .take(n_snippets)
    )
    return PiiTagger.fit(
        generate_synthetic_examples([row.snippet for row in sample], n_examples)
    )


def detect_pii(
    docs: DataFrame, tagger: PiiTagger, *, redact: bool = False
) -> DataFrame:
    """Return (``doc_id``, ``pattern_spans``, ``model_spans``) for each (``doc_id``, ``text``) row.

    Spans are (``kind``, ``start``, ``end``) in code points, end exclusive. Model spans overlap neither each other nor
    pattern spans. ``redact`` adds a ``redacted`` column: the text with each span replaced by ``[kind]``.

    Null text is treated as empty and has no spans. Texts are scanned in full regardless of length. Duplicate rows and
    rows with a null id are processed like any other. Other columns are ignored.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    def detect_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].to_pylist()
        regex_spans = [pattern_spans(text) for text in texts]
        model_spans = broadcast_tagger.value.tag(texts, regex_spans)
        columns = {
            "doc_id": batch["doc_id"],
            "pattern_spans": regex_spans,
            "model_spans": model_spans,
        }
        if redact:
            columns["redacted"] = [
                _redact_spans(text, a + b)
                for text, a, b in zip(texts, regex_spans, model_spans)
            ]
        return columns

    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    schema = f"doc_id bigint, pattern_spans {_SPANS_TYPE}, model_spans {_SPANS_TYPE}{', redacted string' * redact}"
    return map_text_batches(texts, detect_batch, schema, piece_bytes=_BATCH_BYTES)


def _non_overlapping_mask(
    segments: Segments, excluded_spans: Sequence[Sequence[Span]]
) -> np.ndarray:
    """Return a mask of the segments that overlap none of their text's excluded spans.

    A segment has no overlap if every span that starts before its end also ends at or before its start.
    """
    mask = np.ones(len(segments.text), bool)
    for text_index, spans in enumerate(excluded_spans):
        if spans:
            rows = slice(*np.searchsorted(segments.text, [text_index, text_index + 1]))
            n_started = np.searchsorted(
                sorted(span.start for span in spans), segments.end[rows]
            )
            mask[rows] = n_started == np.searchsorted(
                sorted(span.end for span in spans), segments.start[rows], "right"
            )
    return mask


def _redact_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
