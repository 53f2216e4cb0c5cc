"""Detect and redact PII by scoring candidates with gradient boosting. Only built-in Spark functions run on the corpus.

Strict patterns with validation checks produce the base spans. High-recall patterns generate many more, possibly
overlapping candidates, which gradient-boosted trees score by format and context (see ``pii_model``). All processing
happens within a document's row, so no shuffle is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import evaluate_once
from millrace.llm.pii_candidates import KINDS, find_base_matches, prefix_scan
from millrace.llm.pii_model import SpanModel, extract_candidates
from millrace.llm.rows import temp_column_name, text_or_empty

_UTF32_BOM = b"\x00\x00\xfe\xff"


def with_pii_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``base_spans`` and ``spans``: arrays of (``kind``, ``start``, ``end``), sorted by start, then ``KINDS`` order.

    ``spans`` contains all base spans, plus the accepted candidates that are not nested in another span. Offsets are
    zero-based code point positions with exclusive ends. Null or empty texts have no spans. Only the text is read, so
    null ids and duplicate rows do not affect the result.
    """
    return _with_spans(docs, model, "base_spans", "spans")


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace the PII spans in ``text`` with placeholders such as ``<EMAIL>``, preserving all rows and other columns.

    Overlapping spans are merged into one placeholder with the first span's kind. Texts without spans, including null
    texts, are unchanged.
    """
    base_col = temp_column_name()
    spans_col = temp_column_name()
    annotated = _with_spans(docs, model, base_col, spans_col)
    return annotated.withColumn(
        "text", evaluate_once(F.col(spans_col), _redact_spans)
    ).drop(base_col, spans_col)


def _with_spans(
    docs: DataFrame, model: SpanModel, base_col: str, spans: str
) -> DataFrame:
    candidates_col = temp_column_name()
    annotated = docs.withColumns(
        {
            base_col: _sort_spans(find_base_matches(text_or_empty())),
            candidates_col: extract_candidates(text_or_empty()),
        }
    )
    return annotated.withColumn(
        spans,
        _sort_spans(
            _drop_nested_spans(F.col(base_col), model.accepted(candidates_col))
        ),
    ).drop(candidates_col)


def _sort_spans(spans: Column) -> Column:
    def sort_key(span: Column) -> Column:
        rank = F.array_position(F.lit(list(KINDS)), span["kind"]).alias("rank")
        return F.struct(
            span["start"].alias("start"),
            rank,
            span["end"].alias("end"),
            span["kind"].alias("kind"),
        )

    sorted_spans = F.sort_array(F.transform(spans, sort_key))
    return F.transform(
        sorted_spans,
        lambda span: F.struct(
            *[span[name].alias(name) for name in ("kind", "start", "end")]
        ),
    )


def _drop_nested_spans(base_spans: Column, added_spans: Column) -> Column:
    """Combine the base and added spans, dropping any added span that is nested in another span.

    Spans are sorted by start and then longest first, so a span is nested if an earlier one ends at or after its end.
    """

    def tag_spans(spans: Column, is_added: bool) -> Column:
        return F.transform(
            spans,
            lambda span: F.struct(
                span["start"].alias("start"),
                (-span["end"]).alias("longest_first"),
                F.lit(is_added).alias("is_added"),
                span["kind"].alias("kind"),
                span["end"].alias("end"),
            ),
        )

    def drop_nested(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                spans, lambda span, i: ~span["is_added"] | (span["end"] > max_ends[i])
            )

        return evaluate_once(_running_max_end(spans), filter_spans)

    return evaluate_once(
        F.sort_array(
            F.concat(tag_spans(base_spans, False), tag_spans(added_spans, True))
        ),
        drop_nested,
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)


def _redact_spans(spans: Column) -> Column:
    """Replace ``spans`` in the text with placeholders.

    The text is sliced as fixed-width UTF-32, so locating an offset does not require scanning from the start.
    """

    def build_redacted_text(inputs: Column) -> Column:
        utf32_text = inputs["wide"]
        max_ends = inputs["reach"]

        def slice_text(start: Column, end: Column) -> Column:
            return F.decode(
                F.concat(
                    F.lit(_UTF32_BOM),
                    utf32_text.substr(4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        def redact_segment(span: Column, i: Column) -> Column:
            segment = F.concat(
                slice_text(max_ends[i], span["start"]),
                F.lit("<"),
                F.upper(span["kind"]),
                F.lit(">"),
            )
            return F.when(span["start"] >= max_ends[i], segment)

        suffix = slice_text(max_ends[F.size(spans)], F.length("text"))
        return F.concat(F.array_join(F.transform(spans, redact_segment), ""), suffix)

    utf32_text = F.encode(F.make_valid_utf8("text"), "UTF-32")
    inputs = F.struct(utf32_text.alias("wide"), _running_max_end(spans).alias("reach"))
    return F.when(
        F.size(spans) > 0, evaluate_once(inputs, build_redacted_text)
    ).otherwise(F.col("text"))
