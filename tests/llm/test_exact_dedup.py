import hashlib
import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from gramloom.llm import queries_sql, radix_trie
from gramloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from gramloom.llm.queries import exact_duplicates
from gramloom.llm.radix_trie import combine_with_spill, combine_in_memory
from tests.brute_force import group_by_key
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.samples import collect_by_id, make_numbered_documents, prose


def make_entries(strings):
    keys = random.Random(0).sample(range(-len(strings), len(strings)), len(strings))
    return [(content, key, key * 10, 1) for content, key in zip(strings, keys)]


def expected_canonical_entries(entries):
    groups = defaultdict(list)
    for content, key, doc_id, _ in entries:
        groups[content].append((key, doc_id))
    return sorted(
        (content, *min(members), len(members)) for content, members in groups.items()
    )


@given(
    st.lists(
        st.lists(
            st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abab"]), max_size=6
        ).map(b"".join)
    )
)
def test_trie_distinguishes_strings_from_their_prefixes(strings):
    entries = make_entries(strings)

    assert sorted(combine_in_memory(entries, 2**30)) == expected_canonical_entries(
        entries
    )


def test_deep_trie_does_not_hit_recursion_limit():
    entries = make_entries([b"a" * length for length in range(1500)])

    assert sorted(combine_in_memory(entries, 2**30)) == expected_canonical_entries(
        entries
    )


def test_spill_merge_respects_fan_in_limit(monkeypatch, tmp_path):
    monkeypatch.setattr(radix_trie, "MERGE_FAN_IN", 3)
    entries = make_entries([b"one subtree %d" % (i * 7 % 500) for i in range(2000)])

    merged = combine_with_spill(entries, 20_000, tmp_path.as_uri())
    first = next(merged)

    assert 1 <= len(list(tmp_path.glob("*/subtree-*"))) <= 3
    assert [first, *merged] == expected_canonical_entries(entries)


def test_merges_spilled_subtrees_and_deletes_spill_files(tmp_path):
    rng = random.Random(1)
    entries = make_entries(
        [bytes(rng.choices(b"abc", k=rng.randint(0, 6))) for _ in range(2000)]
    )

    merged = combine_with_spill(entries, 20_000, tmp_path.as_uri())
    first = next(merged)

    assert len(list(tmp_path.glob("*/subtree-*"))) > 10
    assert [first, *merged] == expected_canonical_entries(entries)
    assert list(tmp_path.iterdir()) == []


def test_map_side_combine_emits_few_entries_for_hot_key():
    strings = [
        b"hot" * 100 if i % 3 == 0 else str(i).encode() * 50 for i in range(9000)
    ]

    hot_entries = [
        entry
        for entry in combine_in_memory(make_entries(strings), 100_000)
        if entry[0].startswith(b"hot")
    ]

    assert len(hot_entries) < 5 and sum(entry[3] for entry in hot_entries) == 3000


def test_duplicate_report_matches_sql(spark, medium_dir):
    assert_matches_sql(
        exact_duplicates(spark, medium_dir), queries_sql.EXACT_COPIES, medium_dir
    )


def test_duplicate_report_matches_python_reference(spark, medium_dir, sample_documents):
    groups = group_by_key(
        (document["text"].encode(), document["doc_id"]) for document in sample_documents
    )

    expected = [
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(content).hexdigest(),
        )
        for content, ids in groups.items()
        for doc_id in ids
    ]
    assert_same_rows(exact_duplicates(spark, medium_dir).collect(), expected)


def test_text_is_not_normalized_except_null_to_empty(spark):
    rows = collect_by_id(
        find_exact_duplicates(
            make_numbered_documents(spark, ["é", "e\u0301", "É", "é ", "é", None, ""])
        )
    )

    assert [rows[doc_id].keep_id for doc_id in range(7)] == [0, 1, 2, 3, 0, 5, 5]


def test_handles_hot_key_with_spill_and_no_broadcast_join(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    text_expr = "IF(id % 3 = 0, 'hot', repeat(string(id DIV 3) || '.', 20)) AS text"
    docs_df = spark.range(3000).selectExpr("id AS doc_id", text_expr)

    duplicates_df = find_exact_duplicates(docs_df, "largest", trie_bytes=20_000)

    expected = [
        (i, 2997, 1000, i == 2997) if i % 3 == 0 else (i, i // 3 * 3 + 2, 2, i % 3 == 2)
        for i in range(3000)
    ]
    assert_same_rows(duplicates_df.drop("text_sha256").collect(), expected)


def test_keeps_one_row_per_text_with_duplicate_rows_and_null_ids(odd_docs):
    duplicates_df = (
        find_exact_duplicates(odd_docs, "largest")
        .filter("group_size > 1")
        .drop("text_sha256")
    )

    same_id_group = [(1, 1, 2, True), (1, 1, 2, False)]
    null_id_group = [(2, 2, 2, True), (None, 2, 2, False)]
    assert_same_rows(
        duplicates_df.collect(),
        [
            *same_id_group,
            *null_id_group,
            (4, 4, 3, True),
            (3, 4, 3, False),
            (None, 4, 3, False),
        ],
    )
    deduplicated_df = drop_exact_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns and deduplicated_df.count() == 8
    assert deduplicated_df.filter(col("text") == prose(4)).first().doc_id is None


def test_handles_empty_input_and_rejects_invalid_keep_option(no_docs):
    assert find_exact_duplicates(no_docs).collect() == []
    with pytest.raises(ValueError, match="keep"):
        find_exact_duplicates(no_docs, "newest")
