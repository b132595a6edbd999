"""Select and redact the PII spans in each text. All operations are row-level, so no shuffle is needed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.columns import compute_once
from kerbside.llm.corpus import sanitize_text
from kerbside.llm.pii.candidates import (
    PII_KINDS,
    find_candidate_spans,
    find_strict_spans,
)
from kerbside.llm.pii.examples import generate_annotated_examples
from kerbside.llm.pii.model import SpanModel, fit_span_model
from kerbside.llm.pii.spans import (
    let,
    literal,
    replace_spans,
    sort_spans,
    with_max_previous_end,
)


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for every row, with spans sorted by start and then in ``PII_KINDS`` order.

    Each span has ``start`` and exclusive ``end`` in code points, ``kind``, ``score`` and ``certain``. Strict format
    matches are marked ``certain`` and always included. Candidates accepted by the model are added unless contained
    in another span, though spans may still overlap. The default model is trained on the built-in examples.

    Null or empty text has no spans. Duplicate rows and null ids are preserved, and other columns are dropped.
    """
    return _with_spans(docs.select("doc_id", "text"), model).select(
        "doc.doc_id", "spans"
    )


def redact_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Replace the spans from :func:`find_personal_data` with tags such as ``[EMAIL]``, keeping all rows and columns.

    Null text and text with no spans are left unchanged.
    """
    redacted = F.expr(
        f"if(size(spans) > 0, {replace_spans('text', 'spans')}, doc.text)"
    )
    return (
        _with_spans(docs, model)
        .select(F.col("doc").withField("text", redacted).alias("doc"))
        .select("doc.*")
    )


def _with_spans(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    model = model or fit_span_model(generate_annotated_examples(docs.sparkSession))
    span_template = "transform({}, one -> struct(one.start, one.end, one.kind, {} AS score, {} AS certain))"
    strict_spans = span_template.format(find_strict_spans(), "1D", "true")
    model_spans = span_template.format(
        model.accepted(find_candidate_spans()), "one.score", "false"
    )

    # Among spans with identical offsets, the first in this order is treated as containing the others.
    ranked_spans = sort_spans("proposed", "NOT span.certain, -span.score")
    selected_spans = f"filter({with_max_previous_end(ranked_spans)}, one -> one.span.certain OR one.span.end > one.reach).span"
    sorted_spans = sort_spans(
        selected_spans,
        f"span.start, array_position(array({', '.join(map(literal, PII_KINDS))}), span.kind)",
    )
    spans = let(
        f"if(size(proposed) > 1, {sorted_spans}, proposed)",
        proposed=f"concat({strict_spans}, {model_spans})",
    )
    sanitized_docs = docs.select(
        F.struct("*").alias("doc"), sanitize_text().alias("text")
    )
    return sanitized_docs.withColumn("spans", compute_once(F.expr(spans)))
