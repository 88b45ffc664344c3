import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    brute_force_components,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    rows_equal_unordered,
    with_conflicting_columns,
)
from tests.support import collect_tuples
from tillwatch.llm import paragraph_dedup, queries
from tillwatch.llm.paragraph_dedup import (
    find_duplicate_passages,
    remove_duplicate_passages,
)
from tillwatch.llm.passages import PassageRules
from tillwatch.llm.words import split_words


def word_ngrams(text, n):
    words = re.findall(r"[^\W_]+", text.lower())
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def word_ngrams_or_full_text(text, n):
    return word_ngrams(text, n) or [tuple(word_ngrams(text, 1))]


def wrap_text(text, words_per_line, line_sep="\n"):
    words = text.split()
    return line_sep.join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, len(words), words_per_line)
    )


def test_split_words_ignores_case_and_punctuation():
    texts = ["", "Été, été!\n\n(ÉTÉ) x_1", "日本語 ab ba", "..."]
    words = split_words(pa.array(texts))
    text_indices = words.text_at(range(len(words.starts)))
    actual = [
        texts[i][start:end]
        for i, start, end in zip(text_indices, words.starts, words.ends)
    ]
    assert actual == ["Été", "été", "ÉTÉ", "x", "1", "日", "本", "語", "ab", "ba"]
    assert len(set(words.hashes[:3])) == 1 and len(set(words.hashes)) == 8
    assert words.line_bounds.tolist() == [0, 2, 5, 10]


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.95, 1.0])
def test_lsh_banding_meets_target_recall(similarity):
    num_bands, rows_per_band = PassageRules(min_similarity=similarity).banding
    assert 1 - (1 - similarity**rows_per_band) ** num_bands >= 0.995


@pytest.mark.parametrize("crowded", [3, paragraph_dedup.CROWDED_BAND])
def test_clusters_match_brute_force_with_small_blocks(
    spark, as_if_large, monkeypatch, crowded
):
    monkeypatch.setattr(paragraph_dedup, "CROWDED_BAND", crowded)
    rng, texts = random.Random(0), []
    for seed in range(6):
        variants = [generate_text(seed, 100).split()]
        for step in range(25):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(100)] = f"w{step}"
            variants.append(words)
        texts += map(" ".join, variants)
    shingles = [set(word_ngrams(text, 5)) for text in texts]
    components = brute_force_components(
        range(len(texts)),
        lambda a, b: len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        >= 0.8,
    )
    rules = PassageRules(recall=0.99999, excerpt_words=101, quotation_words=101)
    duplicates_df = find_duplicate_passages(
        create_documents_df(spark, list(enumerate(texts))), rules, block_chars=3000
    )
    actual = collect_tuples(
        duplicates_df.select("document.doc_id", "first_doc_id", "is_first")
    )
    expected = [
        (doc_id, min(component), doc_id == min(component))
        for doc_id, component in components.items()
        if len(component) > 1
    ]
    assert rows_equal_unordered(actual, expected) and 50 < len(expected) < len(texts)


def test_templated_documents_avoid_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_gather_blocks = paragraph_dedup.gather_blocks

    def gather_blocks_spy(df, item):
        blocks_df = original_gather_blocks(df, item)
        pair_counts.append(
            blocks_df.selectExpr("sum(size(hosts) * size(members))").first()[0] or 0
        )
        return blocks_df

    def make_templated_text(doc_id):
        return " ".join(
            [generate_text("template", 80), *(f"n{doc_id}x{i}" for i in range(12))]
        )

    monkeypatch.setattr(paragraph_dedup, "gather_blocks", gather_blocks_spy)
    texts = [
        *map(make_templated_text, range(3000)),
        f"{make_templated_text(7)} regards",
    ]
    rules = PassageRules(excerpt_words=101, quotation_words=101)
    duplicates_df = find_duplicate_passages(
        create_documents_df(spark, list(enumerate(texts))), rules
    )
    assert rows_equal_unordered(
        collect_tuples(duplicates_df.select("document.doc_id", "first_doc_id")),
        [(7, 7), (3000, 7)],
    )
    assert sum(pair_counts) <= rules.banding[0] * len(texts)


def test_detects_long_duplicates_and_leaves_unique_documents_unchanged(spark, shop_dir):
    texts = dict(
        collect_tuples(queries.read_corpus_table(spark, shop_dir), "doc_id", "text")
    )
    doc_ids_by_ngram = defaultdict(set)
    for doc_id, text in texts.items():
        for ngram in word_ngrams_or_full_text(text, 50):
            doc_ids_by_ngram[ngram].add(doc_id)
    duplicate_ids = {
        doc_id
        for doc_ids in doc_ids_by_ngram.values()
        for doc_id in doc_ids - {min(doc_ids)}
    }
    short_ngrams_by_doc = {
        doc_id: word_ngrams_or_full_text(text, 15) for doc_id, text in texts.items()
    }
    short_ngram_counts = Counter(
        ngram for ngrams in short_ngrams_by_doc.values() for ngram in ngrams
    )
    unique_ids = {
        doc_id
        for doc_id, ngrams in short_ngrams_by_doc.items()
        if all(short_ngram_counts[ngram] == 1 for ngram in ngrams)
    }

    result_df = queries.repeated_passages(spark, shop_dir)
    rows = collect_tuples(
        result_df, "doc_id", "class_id", "has_repeats", "removed_chars"
    )
    assert len(rows) == len(texts) and len(duplicate_ids) > 50 and len(unique_ids) > 300
    for doc_id, class_id, has_repeats, removed_chars in rows:
        assert removed_chars <= len(texts[doc_id])
        assert doc_id not in duplicate_ids or (removed_chars > 0 and class_id < doc_id)
        assert doc_id not in unique_ids or (class_id, has_repeats, removed_chars) == (
            doc_id,
            False,
            0,
        )


def test_removes_duplicates_of_short_and_line_wrapped_texts(spark):
    originals = [
        wrap_text(generate_text(num_words, num_words), 8)
        for num_words in (1, 4, 5, 19, 20, 27, 49)
    ]
    duplicates = list(originals)
    for num_words, line_sep in ((15, "\n"), (40, "\n\n"), (200, "\n")):
        originals.append(wrap_text(generate_text(num_words, num_words), 8, line_sep))
        duplicates.append(
            wrap_text(f"{generate_text(num_words, num_words - 1)} changed", 6, line_sep)
        )
    docs = create_documents_df(spark, list(enumerate(originals + duplicates))).coalesce(
        1
    )
    deduped_rows = collect_tuples(remove_duplicate_passages(docs), "doc_id", "text")
    assert rows_equal_unordered(
        deduped_rows, enumerate(originals + [""] * len(duplicates))
    )


def test_consecutive_short_lines_form_paragraph_but_single_heading_does_not(spark):
    shared_paragraph = wrap_text(generate_text("shared", 24), 6) + "\n"
    texts = [
        f"{generate_text(0, 25)}\n{shared_paragraph}{generate_text(1, 25)}",
        f"{generate_text(2, 25)}\n{shared_paragraph}{generate_text(3, 25)}",
        f"{wrap_text(generate_text(4, 25), 6)}\n\n{shared_paragraph}\n{wrap_text(generate_text(5, 25), 6)}",
        *(f"Terms of use for this shop\n{generate_text(seed, 25)}" for seed in (6, 7)),
        *(
            f"Terms of use for this shop\n{wrap_text(generate_text(seed, 12), 6)}"
            for seed in (8, 9)
        ),
        "Terms of use for this shop",
    ]
    duplicates_df = find_duplicate_passages(
        create_documents_df(spark, list(enumerate(texts))).coalesce(1)
    )
    rows = collect_tuples(
        duplicates_df.select("document.doc_id", "start", "end", "first_doc_id")
    )
    actual = [
        (doc_id, texts[doc_id][start:end], first_doc_id)
        for doc_id, start, end, first_doc_id in rows
    ]
    assert rows_equal_unordered(
        actual, [(doc_id, shared_paragraph, 0) for doc_id in range(3)]
    )


def test_highly_repetitive_text_produces_few_rows(spark):
    line = generate_text("line", 25) + "\n"
    docs = create_documents_df(spark, [(1, "la " * 5000), (2, line * 300)] * 2)
    assert find_duplicate_passages(docs).filter("document.doc_id = 1").count() == 2
    assert all(
        len(text) <= len(line)
        for (text,) in collect_tuples(remove_duplicate_passages(docs), "text")
    )


def test_dedup_keeps_first_occurrence_and_edge_case_rows(spark):
    paragraph = generate_text("paragraph", 25)
    quotation = generate_text("quotation", 50)
    original_row = (
        1,
        f"Title\n“{paragraph}.”\n{generate_text(1, 40)} {quotation} {generate_text(2, 40)}",
    )
    duplicate_rows = [
        (doc_id, f"Title\n{paragraph.upper()}!\nThe end") for doc_id in (2, 2, None)
    ]
    quoting_row = (3, f"{generate_text(3, 40)} {quotation} {generate_text(4, 40)}")
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [*make_edge_case_rows(), original_row, *duplicate_rows, quoting_row]
        )
    )
    deduped_rows = collect_tuples(remove_duplicate_passages(docs))

    expected = [
        *make_edge_case_rows(),
        original_row,
        *((doc_id, "Title\nThe end") for doc_id, _ in duplicate_rows),
    ]
    other_rows = [row for row in deduped_rows if row[0] != 3]
    assert rows_equal_unordered(
        other_rows,
        collect_tuples(with_conflicting_columns(create_documents_df(spark, expected))),
    )
    (remaining_text,) = (row[1] for row in deduped_rows if row[0] == 3)
    assert remaining_text.startswith(generate_text(3, 40)) and remaining_text.endswith(
        generate_text(4, 40)
    )
    assert len(remaining_text.split()) <= 100
