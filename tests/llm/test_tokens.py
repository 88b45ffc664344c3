import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    rows_equal_unordered,
    with_conflicting_columns,
)
from tests.support import collect_tuples
from tillwatch.llm import queries, tokenizing
from tillwatch.llm.bit_packing import (
    TokenFileReader,
    pack_bits,
    serialize_token_file,
    unpack_bits,
)
from tillwatch.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    plan_bins,
)
from tillwatch.llm.queries import (
    PACKING_TOKENIZER,
    STORAGE_TOKENIZER,
    get_tokenizer_path,
)
from tillwatch.llm.token_files import read_token_files, write_token_files
from tillwatch.llm.tokenizing import CachingEncoder


@cache
def tokenizer(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


def reference_token_ids(name, text, eos_id):
    ids = tokenizer(name).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, eos_id], "<u4")


def reference_chunks(rows, capacity):
    return [
        (doc_id, start // capacity, start, len(chunk), zlib.crc32(chunk))
        for doc_id, text, *_ in rows
        for ids in [reference_token_ids(PACKING_TOKENIZER, text, 0)]
        for start in range(0, len(ids), capacity)
        for chunk in [ids[start : start + capacity]]
    ]


def check_packing(packed, rows, capacity):
    """Validate the packing and return the number of sequences used above the lower bound."""
    chunks = collect_tuples(packed, "doc_id", "piece", "start", "length", "ids_crc32")
    assert rows_equal_unordered(chunks, reference_chunks(rows, capacity))
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_tuples(packed, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert (
        list(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return len(sequence_lengths) - -(-sum(sequence_lengths.values()) // capacity)


@pytest.mark.parametrize(
    ("room", "hash_values"), [(10**6, 2**31), (10**6, 7), (50, 2**31)]
)
def test_full_cache_and_hash_collisions_do_not_change_token_ids(
    monkeypatch, room, hash_values
):
    original_hashes = tokenizing._hashes
    monkeypatch.setattr(tokenizing, "_REMEMBERED_CHUNKS", room)
    monkeypatch.setattr(
        tokenizing, "_hashes", lambda chunks: original_hashes(chunks) % hash_values
    )
    encoder = CachingEncoder(tokenizer(STORAGE_TOKENIZER).to_str())
    for text in [
        "",
        *(generate_text(seed % 4, 200, "south") for seed in range(8)),
        "z" * 99,
        "",
    ]:
        ids, _ = encoder.encode(pa.array([text]), 2)
        assert ids.tolist() == reference_token_ids(STORAGE_TOKENIZER, text, 2).tolist()


def test_cached_words_are_not_retokenized(monkeypatch):
    encoder = CachingEncoder(tokenizer(STORAGE_TOKENIZER).to_str())
    texts = [generate_text(seed, 20) for seed in range(3)]
    first_pass_ids = [encoder.encode(pa.array([text]), 2)[0] for text in texts]
    monkeypatch.setattr(encoder, "_tokenizer", None)
    assert (
        encoder.encode(pa.array(texts), 2)[0].tolist()
        == np.concatenate(first_pass_ids).tolist()
    )


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, STORAGE_TOKENIZER, "unsplit"])
def test_chunked_encoding_matches_full_text_encoding(name):
    reference_tokenizer = Tokenizer.from_file(
        get_tokenizer_path(STORAGE_TOKENIZER if name == "unsplit" else name)
    )
    if name == "unsplit":
        reference_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=True, use_regex=False
        )
    fragments = [*"    \n\n\t\r.,'<|_\x1c\x7f\x85  　́éΣİ😀日", "'s", "'ll", "the", "A"]
    fragments += ["42", "e", "<|endoftext|>", "<|startoftext|>", "\0"]
    rng = random.Random(0)
    encoder = CachingEncoder(reference_tokenizer.to_str())
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(8000)]
    ids, offsets = encoder.encode(pa.array(["cut off", *texts])[1:], 7)
    for text, text_ids in zip(texts, np.split(ids, offsets[1:])):
        assert text_ids.tolist() == [
            *reference_tokenizer.encode(text, add_special_tokens=False).ids,
            7,
        ], repr(text)


def test_each_bin_is_fullest_combination_containing_longest_chunk():
    rng = random.Random(0)
    for _ in range(200):
        remaining = Counter(rng.choices(range(1, 31), k=9))
        for combination, num_bins in plan_bins(dict(remaining), 30):
            longest, *rest = sorted(remaining.elements(), reverse=True)
            sums = {
                longest + sum(subset)
                for n in range(9)
                for subset in combinations(rest, n)
            }
            assert sum(combination.elements()) == max(
                total for total in sums if total <= 30
            )
            remaining.subtract(
                {length: count * num_bins for length, count in combination.items()}
            )
        assert set(remaining.values()) == {0}


def test_bin_plan_stays_small_for_billions_of_chunks():
    counts = {length: 10**10 // (length + 40) for length in range(1, 513)}
    plan = list(plan_bins(counts, 512))
    total_tokens = sum(length * count for length, count in counts.items())
    assert (
        len(plan) < 1500
        and sum(num_bins for _, num_bins in plan) <= 1.0001 * total_tokens / 512
    )


def test_corpus_packs_within_one_sequence_of_lower_bound(spark, shop_dir):
    rows = collect_tuples(queries.read_corpus_table(spark, shop_dir), "doc_id", "text")
    assert (
        check_packing(queries.packed_pieces(spark, shop_dir).toArrow(), rows, 2048) <= 1
    )


def test_packs_and_assembles_edge_case_rows(spark, as_if_large):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows())
    )
    packed_df = pack_chunks(
        tokenize_and_chunk(docs_df, get_tokenizer_path(PACKING_TOKENIZER), 100, 0), 100
    )
    chunks = packed_df.toArrow()
    assert check_packing(chunks, make_edge_case_rows(), 100) <= 2
    sequences = dict(
        collect_tuples(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    for sequence_id, offset, ids in collect_tuples(
        chunks, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_at_every_width(bits):
    ids = np.array(
        [0, 2**bits - 1, *np.random.default_rng(bits).integers(2**bits, size=19)], "u4"
    )
    packed_int = sum(int(value) << i * bits for i, value in enumerate(ids))
    assert pack_bits(ids, bits) == packed_int.to_bytes(3 * bits, "little")
    assert unpack_bits(pack_bits(ids, bits), bits).tolist() == [*ids, 0, 0, 0]


def test_range_reads_use_only_overlapping_blocks():
    ids = np.arange(100, dtype="u4")
    batches = [
        (pa.array([5, None]), ids[:37], np.array([0, 1, 37])),
        (pa.array([-6]), ids[37:], np.array([0, 63])),
    ]
    content = b"".join(serialize_token_file(batches, bits=7, block_ids=16))
    reader = TokenFileReader(pa.BufferReader(content))
    assert (reader.doc_ids.to_pylist(), reader.bounds.tolist()) == (
        [5, None, -6],
        [0, 1, 37, 100],
    )
    for start, end in combinations(range(101), 2):
        assert reader.read(start, end).tolist() == list(range(start, end))

    # Deliberately corrupt the first block.
    corrupt_reader = TokenFileReader(pa.BufferReader(b"\xff" + content[1:]))
    assert corrupt_reader.read(16, 20).tolist() == [16, 17, 18, 19]
    with pytest.raises(ValueError, match="damaged"):
        corrupt_reader.read(15, 20)
    with pytest.raises(ValueError, match="whole"):
        TokenFileReader(pa.BufferReader(content[:-1]))
    with pytest.raises(ValueError, match="fit"):
        pack_bits(ids, 6)


def test_corpus_round_trips_in_doc_id_order(spark, shop_dir, tmp_path):
    rows = sorted(
        collect_tuples(queries.read_corpus_table(spark, shop_dir), "doc_id", "text")
    )
    encoded = [reference_token_ids(STORAGE_TOKENIZER, text, 2) for _, text in rows]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (r[0], start, len(ids), zlib.crc32(ids))
        for r, ids, start in zip(rows, encoded, starts)
    ]
    assert (
        sorted(collect_tuples(queries.stored_token_ids(spark, shop_dir, str(tmp_path))))
        == expected
    )
    stored_bytes = sum(path.stat().st_size for path in tmp_path.glob("*.bin"))
    assert stored_bytes < 2.03 * sum(map(len, encoded))


def test_edge_case_rows_round_trip_across_multiple_files(spark, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", "2")
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows())
    )
    path = str(tmp_path / "ids [1]")
    tokenizer_path = get_tokenizer_path(STORAGE_TOKENIZER)
    write_token_files(
        docs_df, path, tokenizer_path, end_id=70_000, file_ids=100, block_ids=64
    )
    stored_rows = collect_tuples(read_token_files(spark, path).orderBy("start"))
    expected = [
        (row[0], reference_token_ids(STORAGE_TOKENIZER, row[1], 70_000))
        for row in make_edge_case_rows()
    ]
    assert rows_equal_unordered(
        [(r[0], r[3]) for r in stored_rows],
        [(doc_id, ids.tobytes()) for doc_id, ids in expected],
    )
    doc_ids, starts, sizes, _ = zip(*stored_rows)
    assert list(doc_ids) == [
        *sorted(doc_id for doc_id in doc_ids if doc_id is not None),
        None,
        None,
    ]
    assert list(starts) == [0, *accumulate(sizes[:-1])]
    assert len(list((tmp_path / "ids [1]").glob("*.bin"))) > 2
