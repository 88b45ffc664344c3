"""Synthetic documents and helpers for the corpus tests."""

import random
from collections import Counter

import pyarrow as pa

SYLLABLES = {
    "north": "ka ki ku ta ti tu sk rn yk".split(),
    "south": "lo le la mo me ño ció ez ué".split(),
    "east": "да не по ро ми ст ов ый ца".split(),
}
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Output and intermediate column names used by the operators, for testing name collisions.
CONFLICTING_COLUMNS = (
    "document score lang_pred spans matches contaminated removed found fingerprint node group count"
    " length offset start end key ids row point distance original payload date"
).split()


def generate_text(seed, num_words, language="north"):
    """Generate a line of synthetic words. Texts from different seeds share no passage."""
    rng = random.Random(f"{seed} {language}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


def create_documents_df(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    defaults = {"lang": "north", "source": "web"}
    records = [
        {
            **defaults,
            **dict(zip(DOCUMENT_SCHEMA.names, row)),
            "n_chars": len(row[1] or ""),
        }
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'theirs' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def make_edge_case_rows():
    """Return rows with nulls, empty and very long texts, a duplicate row and a duplicate id."""
    return [
        (900, None, None, None),
        (901, ""),
        (902, " \t\n\n "),
        (903, "12345 !!!"),
        (904, "x"),
        (905, generate_text(905, 120_000)),
        (906, "z" * 300_000),
        (907, generate_text(907, 60)),
        (907, generate_text(907, 60)),
        (908, generate_text(908, 60)),
        (908, generate_text(909, 60)),
        (None, generate_text(910, 60)),
        (None, None),
        (-911, "😀 Ärger ÉTÉ 日本語 \x1c\x85 it's\r\n\r\nDone."),
    ]


def rows_equal_unordered(actual, expected):
    return Counter(actual) == Counter(expected)


def brute_force_components(nodes, are_linked):
    """Map each node to its connected component by comparing all pairs."""
    components = {node: {node} for node in nodes}
    for left in components:
        for right in components:
            if components[left] is not components[right] and are_linked(left, right):
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    return components
