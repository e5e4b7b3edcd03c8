"""Test that deduplicated archive payloads are restored to their revisit records."""

import pytest

from gramloom.llm.archive_reader import read_index, read_records, restore_payloads
from gramloom.llm.archive_writer import write_archives
from gramloom.sources.scratch import materialize
from gramloom.sources.tables import create_literal_df

# Synthetic test pages. A third of them are duplicates of the same error page.
HTML = [
    None,
    "",
    *("<p>Not found</p>" if i % 3 == 0 else f"<p>Café {i % 50}</p>" for i in range(90)),
]
URLS = [f"https://example.org/{page_id}" for page_id in range(len(HTML))]


@pytest.fixture(scope="module")
def records(spark, tmp_path_factory):
    pages_df = create_literal_df(
        spark,
        list(zip(range(len(HTML)), URLS, HTML)),
        "page_id BIGINT, url STRING, html STRING",
    )
    return materialize(
        read_records(
            read_index(
                write_archives(pages_df, str(tmp_path_factory.mktemp("archives")))
            )
        )
    )


@pytest.mark.parametrize("threshold", ["10m", "-1"], ids=["broadcast", "shuffled"])
def test_restores_original_payload_for_every_page(configure, records, threshold):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)

    restored_df = restore_payloads(records)

    assert restored_df.columns == records.columns
    expected = sorted((url, (html or "").encode()) for url, html in zip(URLS, HTML))
    assert (
        sorted((row.url, bytes(row.payload)) for row in restored_df.collect())
        == expected
    )


def test_revisit_without_matching_response_has_null_payload(records):
    revisits_df = records.filter("record_type = 'revisit'")

    assert [row.payload for row in restore_payloads(revisits_df).collect()] == [
        None
    ] * revisits_df.count()


def test_preserves_row_count_for_duplicate_responses_and_empty_input(records):
    assert restore_payloads(records.union(records)).count() == 2 * len(HTML)
    assert restore_payloads(records.limit(0)).isEmpty()
