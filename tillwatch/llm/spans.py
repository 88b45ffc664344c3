"""Replace spans in document text."""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_list, struct

from tillwatch.llm.batches import map_texts
from tillwatch.llm.documents import (
    DOCUMENT_KEY,
    temp_column_name,
    left_join_by_document,
)

Edit = tuple[int, int, str]


def replace_spans(
    docs: DataFrame,
    spans: DataFrame,
    find_edits: Callable[[str], list[Edit]] = lambda text: [],
) -> DataFrame:
    """Apply ``(DOCUMENT_KEY, start, end, replacement)`` rows to ``text`` and update ``n_chars``.

    Offsets are in code points. Overlapping spans are merged and use the first span's replacement.
    Rows without spans are unchanged, even if their text is null.

    ``find_edits`` returns additional edits that depend only on the text, and so need no join.
    """
    edits_col = temp_column_name()
    edited_text_col = temp_column_name()
    collected_edits = collect_list(struct("start", "end", "replacement")).alias(
        edits_col
    )
    df = left_join_by_document(docs, spans.groupBy(DOCUMENT_KEY).agg(collected_edits))
    apply_edits = partial(_apply_edits_batch, find_edits)
    df = df.withColumn(
        edited_text_col, map_texts(docs.sparkSession, apply_edits, "string", edits_col)
    )
    updates = {"text": coalesce(edited_text_col, "text")}
    if "n_chars" in docs.columns:
        length = F.length(edited_text_col).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = coalesce(length, "n_chars")
    return df.withColumns(updates).drop(edits_col, edited_text_col)


def _apply_edits_batch(
    own: Callable[[str], list[Edit]], texts: pa.Array, joined: pa.Array
) -> pa.Array:
    edited_texts = []
    for text, spans in zip(texts.to_pylist(), joined.to_pylist()):
        edits = [*own(text), *(tuple(span.values()) for span in spans or ())]
        edited_texts.append(_apply_edits(text, edits) if edits else None)
    return pa.array(edited_texts, pa.string())


def _apply_edits(text: str, edits: list[Edit]) -> str:
    parts, cursor = [], 0
    for start, end, replacement in sorted(edits):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
