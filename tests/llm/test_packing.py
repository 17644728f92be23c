from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millrace.llm import tokenizing
from millrace.llm.corpus import map_batches
from millrace.llm.packing import pack_documents, write_buckets
from millrace.llm.queries import tokenizer_path
from millrace.llm.tokenizing import BatchTokenizer
from tests.llm.samples import make_edge_case_rows, create_documents_df, generate_words
from tests.support import collect_dicts, collect_sorted_tuples

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85  　é東🙂.,'7a",
    "  ",
    "\n\n",
    "'s",
    "word",
    "<|endoftext|>",
]

# A memory pool must outlive every array allocated from it.
TRACKING_MEMORY_POOL = pa.proxy_memory_pool(pa.system_memory_pool())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_tokenizers(request):
    tokenizer_json = (
        Path(tokenizer_path()).with_name(request.param).read_text(encoding="utf-8")
    )
    return BatchTokenizer(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_same_ids(both_tokenizers, texts):
    batch_tokenizer, reference_tokenizer = both_tokenizers
    ids, offsets = batch_tokenizer.encode(pa.array(texts))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_token_ids_match_reference_tokenizer(both_tokenizers, texts):
    assert_same_ids(both_tokenizers, texts)


def test_fragment_cache_eviction_preserves_token_ids(both_tokenizers, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_KNOWN_FRAGMENTS", 50)
    for seed in range(4):
        assert_same_ids(
            both_tokenizers, [" ".join(generate_words(Random(seed), 900, 700))]
        )


def test_short_text_uses_little_memory_with_large_fragment_cache():
    tokenizer = BatchTokenizer(Path(tokenizer_path()).read_text(encoding="utf-8"))
    original_pool = pa.default_memory_pool()
    tokenizer.encode(pa.array([" ".join(map(str, range(200_000)))]))
    pa.set_memory_pool(TRACKING_MEMORY_POOL)
    try:
        tokenizer.encode(pa.array(["one of 1000 short texts"]))
    finally:
        pa.set_memory_pool(original_pool)
    assert 0 < TRACKING_MEMORY_POOL.max_memory() < 10 * 2**20


def test_arrow_uses_system_allocator_only_during_map_batches(spark):
    def report_allocator(batches):
        for _ in batches:
            yield pa.record_batch({"name": [pa.default_memory_pool().backend_name]})

    df = spark.range(16, numPartitions=16)
    assert set(
        collect_sorted_tuples(map_batches(df, report_allocator, "name string"))
    ) == {("system",)}
    assert set(
        collect_sorted_tuples(df.mapInArrow(report_allocator, "name string"))
    ) == {(pa.default_memory_pool().backend_name,)}


def test_splits_document_by_binary_decomposition_of_length(spark):
    sequences_df = pack_documents(
        create_documents_df(spark, [(1, " a" * 42), (2, None)]),
        tokenizer_path(),
        end_id=1,
        max_length=16,
    )
    expected = [
        (1, 0, 16, 4),
        (1, 16, 16, 4),
        (1, 32, 8, 3),
        (1, 40, 2, 1),
        (1, 42, 1, 0),
        (2, 0, 1, 0),
    ]
    assert (
        collect_sorted_tuples(sequences_df, "doc_id", "start", "length", "bucket")
        == expected
    )


def test_packing_edge_case_rows_emits_each_token_once_and_fills_batches(spark):
    rows = make_edge_case_rows() + [
        (i, " ".join(generate_words(Random(i), i))) for i in range(60)
    ]
    sequences = collect_dicts(
        pack_documents(
            create_documents_df(spark, rows),
            tokenizer_path(),
            1,
            max_length=64,
            batch_tokens=256,
        )
    )

    reference_tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = Counter()
    for doc_id, text in rows:
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update((doc_id, len(ids), pos, token) for pos, token in enumerate(ids))
    assert expected == Counter(
        (sequence["doc_id"], sequence["doc_tokens"], pos, token)
        for sequence in sequences
        for pos, token in enumerate(
            np.frombuffer(sequence["ids"], "<u4").tolist(), sequence["start"]
        )
    )

    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)
    batches_by_bucket = defaultdict(Counter)
    for sequence in sequences:
        assert (
            len(sequence["ids"]) // 4
            == sequence["length"]
            == 2 ** sequence["bucket"]
            <= 64
        )
        batches_by_bucket[sequence["bucket"]][sequence["batch"]] += sequence["length"]
    assert all(
        token_counts[batch] == 256
        for token_counts in batches_by_bucket.values()
        for batch in range(max(token_counts))
    )


def test_write_buckets_partitions_output_by_bucket(spark, tmp_path):
    sequences_df = pack_documents(
        create_documents_df(spark, [(1, " a" * 4)]), tokenizer_path(), end_id=1
    )
    assert collect_sorted_tuples(
        write_buckets(sequences_df, tmp_path / "out"), "length", "bucket"
    ) == [(1, 0), (4, 2)]
    assert sorted(path.name for path in (tmp_path / "out").glob("bucket=*")) == [
        "bucket=0",
        "bucket=2",
    ]


def test_lengths_must_be_powers_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(
            create_documents_df(spark, []), tokenizer_path(), end_id=1, max_length=1000
        )
