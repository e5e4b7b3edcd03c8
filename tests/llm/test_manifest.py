import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id

from gramloom.llm import queries
from gramloom.llm.manifest import LeafFormat, build_manifest, read_manifest
from gramloom.llm.merkle import TreeShape
from gramloom.sources.tables import create_literal_df
from tests.comparing import assert_same_rows
from tests.llm.plain_merkle import audit_copy, build_manifest_entries, hash_leaf
from tests.llm.samples import make_edge_case_rows, with_conflicting_columns

# The last two languages would sort in the opposite order in UTF-16.
ROW_COUNTS_BY_LANG = {
    None: 3,
    "": 1,
    "de": 2,
    "en": 37,
    "fr": 16,
    "es": 17,
    "Ａ": 5,
    "\U0001f600": 9,
}
ROWS = [
    (-7 * n + index, "web", lang, n, f"é {n}")
    for index, lang in enumerate(ROW_COUNTS_BY_LANG)
    for n in range(ROW_COUNTS_BY_LANG[lang])
]
UNIQUE_ROWS = [(100 - 3 * index, *row[1:]) for index, row in enumerate(ROWS)]
EDGE_CASE_ROWS = [
    (doc_id, source, lang, text and len(text) or None, text)
    for doc_id, text, lang, source in make_edge_case_rows()
]


def table(spark, rows):
    schema = "doc_id BIGINT, source STRING, lang STRING, n_chars BIGINT, text STRING"
    return with_conflicting_columns(create_literal_df(spark, rows, schema)).withColumns(
        {"tree": lit(1), "id": lit(2)}
    )


def collect_entries(entries_df):
    return [
        (*row[:4], [tuple(step) for step in row.proof]) for row in entries_df.collect()
    ]


@pytest.mark.parametrize(
    "shape", [TreeShape(), TreeShape(2, 4), TreeShape(3, 10)], ids=str
)
def test_digests_and_proofs_match_reference_merkle_tree(spark, shape):
    rows = ROWS + EDGE_CASE_ROWS

    manifest = build_manifest(table(spark, rows), shape=shape)

    assert_same_rows(
        collect_entries(manifest.proofs()), build_manifest_entries(rows, shape.arity)
    )
    assert manifest.root == build_manifest_entries(rows, shape.arity)[0][3]


def test_audit_flags_exactly_the_changed_rows(spark):
    changes = {0: (1, None), 5: (2, "nl"), 20: (3, -1), 40: (4, ""), 60: (4, None)}
    copied_rows = [list(row) for row in UNIQUE_ROWS]
    for row_index, (field_index, value) in changes.items():
        copied_rows[row_index][field_index] = value

    audit = queries.audit_copy(
        table(spark, UNIQUE_ROWS), table(spark, copied_rows)
    ).collect()

    assert_same_rows(audit, audit_copy(UNIQUE_ROWS, copied_rows))
    assert {row.doc_id for row in audit if not row.verified} == {
        copied_rows[row_index][0] for row_index in changes
    }


def test_stored_manifest_detects_missing_changed_and_added_rows_with_duplicate_ids(
    spark, tmp_path
):
    build_manifest(table(spark, EDGE_CASE_ROWS), shape=TreeShape(3, 3)).write(
        str(tmp_path)
    )
    changed = EDGE_CASE_ROWS[3]
    missing = EDGE_CASE_ROWS[8]
    added = [(2, None, None, 1, "x"), (77, "web", "west", 0, "")]
    copy_df = table(
        spark,
        [*(row for row in EDGE_CASE_ROWS if row not in (changed, missing)), *added],
    )

    manifest = read_manifest(spark, str(tmp_path))
    audit = manifest.verify(copy_df).collect()

    assert len(audit) == len(EDGE_CASE_ROWS)
    failures = {
        (row.leaf, row.folded_root is None) for row in audit if not row.verified
    }
    assert failures == {(hash_leaf(changed), False), (hash_leaf(missing), True)}
    assert_same_rows(
        manifest.unlisted(copy_df).collect(),
        [(row[0], hash_leaf(row)) for row in added],
    )


@pytest.fixture(scope="module")
def releases(spark):
    """Return (rows, manifest) for two releases. The second edits, relabels, drops, adds and duplicates rows."""
    before = UNIQUE_ROWS + EDGE_CASE_ROWS
    edited = (*before[10][:4], "edited")
    relabelled = (*before[11][:2], "nl", *before[11][3:])
    after = [
        *before[:10],
        edited,
        relabelled,
        *before[13:-6],
        *before[-5:],
        EDGE_CASE_ROWS[0],
        (777, None, None, None, None),
    ]
    return [(rows, build_manifest(table(spark, rows))) for rows in (before, after)]


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1])
def test_changes_since_matches_row_level_diff(configure, releases, broadcast_bytes):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    (old_rows, old_manifest), (new_rows, new_manifest) = releases

    changes = new_manifest.changes_since(old_manifest).collect()

    added = Counter(
        row[0] for row in (Counter(new_rows) - Counter(old_rows)).elements()
    )
    removed = Counter(
        row[0] for row in (Counter(old_rows) - Counter(new_rows)).elements()
    )
    assert_same_rows(
        changes,
        [(doc_id, added[doc_id], removed[doc_id]) for doc_id in added | removed],
    )
    assert len(changes) == 6 and new_manifest.changes_since(new_manifest).isEmpty()


def test_changes_since_handles_empty_release_and_rejects_mismatched_fields(
    spark, releases
):
    (rows, manifest), empty_df = releases[0], table(spark, [])

    changes_df = manifest.changes_since(build_manifest(empty_df))

    assert changes_df.agg(F.sum("added"), F.sum("removed")).first() == (len(rows), 0)
    with pytest.raises(ValueError, match="different columns"):
        manifest.changes_since(
            replace(manifest, leaf_format=LeafFormat(fields=["text"]))
        )


def test_single_leaf_is_the_root(spark):
    pages_df = spark.range(5, 6).selectExpr(
        "id AS page_id", "'a' AS url", "'h' AS host"
    )

    manifest = build_manifest(pages_df, LeafFormat("page_id", ["url"], "host"))

    leaf = hash_leaf([5, "a"])
    assert manifest.verify(pages_df).collect() == [
        (5, leaf, leaf, leaf, [], leaf, True)
    ]


def test_empty_table_has_no_root(spark):
    manifest = build_manifest(table(spark, []))

    assert manifest.root is None and manifest.verify(table(spark, ROWS)).collect() == []


def test_proofs_for_skewed_language_are_spread_across_partitions_without_being_shuffled(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        (doc_id, "web", "en" if doc_id % 50 else "de", 1, "x") for doc_id in range(4000)
    ]

    proofs_df = build_manifest(table(spark, rows), shape=TreeShape(4, 16)).proofs()

    assert (
        proofs_df.groupBy(spark_partition_id())
        .agg(count("proof").alias("n"))
        .agg(F.max("n"))
        .first()[0]
        < 1000
    )
    plan = proofs_df._jdf.queryExecution().executedPlan().toString()
    assert (
        re.search(r"lag\(.*lead\(", plan)
        and "Exchange" not in plan[: plan.rindex("Window")]
    )
    assert_same_rows(collect_entries(proofs_df), build_manifest_entries(rows, 4))
