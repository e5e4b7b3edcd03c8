import itertools
import shutil
import struct
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from gramloom.llm import queries
from gramloom.llm.token_files import (
    read_documents,
    read_sequences,
    read_token_index,
    write_token_files,
)
from gramloom.llm.token_format import TokenFile, TokenFileWriter, TokenLayout
from gramloom.sources.tables import create_literal_df
from tests.comparing import assert_same_rows
from tests.llm.samples import make_numbered_documents, make_edge_case_rows, prose

SMALL_LAYOUT = TokenLayout(
    sequence_tokens=16, batch_sequences=3, file_tokens=400, pad_id=7
)


@pytest.fixture(scope="module")
def tokenizer_path(tokenizer_dir):
    return f"{tokenizer_dir}/word_bpe_49k.json"


@pytest.fixture(scope="module")
def encode(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text, end_id=1: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def build_token_file(documents):
    sink = pa.BufferOutputStream()
    writer = TokenFileWriter(sink, SMALL_LAYOUT, np.dtype("<u2"))
    for doc_id, ids in documents:
        writer.append(doc_id, np.array(ids))
    writer.finish()
    return sink.getvalue()


def test_report_matches_sequential_encoding(spark, small_dir, encode):
    rows = pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    encoded = [encode(row["text"]) for row in rows]
    starts = itertools.accumulate(map(len, encoded), initial=0)

    report = queries.stored_token_ids(spark, small_dir)

    assert report.dtypes == [
        (name, "bigint") for name in ("doc_id", "start", "n_tokens", "ids_crc32")
    ]
    assert sorted(report.collect()) == [
        (row["doc_id"], start, len(ids), zlib.crc32(pack_token_ids(ids)))
        for row, start, ids in zip(rows, starts, encoded)
    ]


@pytest.mark.parametrize("end_id", [1, 2**32 - 1])
def test_edge_case_rows_round_trip_in_order_without_gaps(
    odd_docs, tokenizer_path, encode, tmp_path, end_id
):
    index = write_token_files(
        odd_docs, str(tmp_path), tokenizer_path, end_id, SMALL_LAYOUT
    )

    actual = read_documents(index).orderBy("start").collect()

    doc_ids = sorted(row[0] for row in make_edge_case_rows() if row[0] is not None)
    assert [row.doc_id for row in actual] == [*doc_ids, None, None, None]
    assert [row.start for row in actual] == list(
        itertools.accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )
    expected = [
        (doc_id, pack_token_ids(encode(text, end_id)))
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert_same_rows([(row.doc_id, row.ids) for row in actual], expected)


def test_standard_arrow_readers_read_corpus_in_filename_order(
    spark, tokenizer_path, encode, tmp_path
):
    texts = [*(prose(i, 5 * i) for i in range(40)), 'An end id inside: "#"#"']
    write_token_files(
        make_numbered_documents(spark, texts),
        str(tmp_path),
        tokenizer_path,
        1,
        SMALL_LAYOUT,
    )

    contents = [path.read_bytes() for path in sorted(tmp_path.glob("*.arrow"))]
    table = pa.concat_tables(
        pa.ipc.open_file(content).read_all() for content in contents
    )

    assert 1 in encode(texts[-1])[:-1] and len(contents) > 8
    assert table == pa.concat_tables(
        pa.ipc.open_stream(content[8:]).read_all() for content in contents
    )
    assert table.schema.types[:2] == [
        pa.list_(pa.uint16(), 16),
        pa.list_(pa.bool_(), 16),
    ]
    ids, mask = (np.array(table[name].to_pylist()) for name in ("ids", "mask"))
    assert ids[mask].tolist() == [
        token for text in texts for token in encode(text)
    ] and set(ids[~mask]) == {7}
    assert [
        entry["doc_id"] for row in table["documents"].to_pylist() for entry in row
    ] == list(range(len(texts)))


def test_reads_sequences_by_id_from_copied_directory(spark, tokenizer_path, tmp_path):
    docs = make_numbered_documents(spark, [prose(i, 300) for i in range(20)])
    write_token_files(
        docs, f"{tmp_path}/first", tokenizer_path, 1, TokenLayout(2, 100, 3000)
    )
    shutil.copytree(tmp_path / "first", tmp_path / "a copy")
    paths = sorted((tmp_path / "first").glob("*.arrow"))
    rows = [
        row
        for path in paths
        for row in pa.ipc.open_file(path.read_bytes()).read_all().to_pylist()
    ]
    valid_ids = [*range(0, len(rows), 37), 4095, 4096, len(rows) - 1]
    requested_df = create_literal_df(
        spark,
        [(seq_id,) for seq_id in (*valid_ids, 0, None, -1, len(rows))],
        "sequence_id BIGINT",
    )

    actual = read_sequences(
        read_token_index(spark, f"{tmp_path}/a copy"), requested_df
    ).collect()

    assert_same_rows(
        actual,
        [
            (seq_id, pack_token_ids(rows[seq_id]["ids"]), rows[seq_id]["mask"])
            for seq_id in set(valid_ids)
        ],
    )


@pytest.mark.parametrize(
    "lengths", [[1], [16], [48], [47, 1, 1], [1] * 100, [5, 200, 35, 48]]
)
def test_documents_round_trip_across_sequence_and_batch_boundaries(lengths):
    documents = [
        (doc_id, [doc_id + 10] * length) for doc_id, length in enumerate(lengths)
    ]

    file = TokenFile(pa.BufferReader(build_token_file(documents)))

    assert [(doc_id, ids.tolist()) for doc_id, _, ids in file.documents()] == documents
    assert len(file) == -(-sum(lengths) // 16) and sum(
        mask.true_count for _, mask in file
    ) == sum(lengths)


def test_sequence_and_mask_are_zero_copy_views():
    content = build_token_file([(1, range(100))])

    ids, mask = TokenFile(pa.BufferReader(content))[-1]

    assert (
        ids.tolist() == [96, 97, 98, 99, *[7] * 12]
        and mask.to_pylist() == [True] * 4 + [False] * 12
    )
    assert all(
        0 < address - content.address < content.size
        for address in (ids.ctypes.data, mask.buffers()[1].address)
    )


def test_empty_input_writes_no_token_files(no_docs, tokenizer_path, tmp_path):
    index = write_token_files(no_docs, str(tmp_path), tokenizer_path, 1)

    assert read_documents(index).collect() == [] and not list(tmp_path.glob("*.arrow"))


def test_rejects_index_overwrite_and_detects_file_mismatch(
    spark, tokenizer_path, tmp_path
):
    index = write_token_files(
        make_numbered_documents(spark, ["one text"]), str(tmp_path), tokenizer_path, 1
    )
    next(tmp_path.glob("*.arrow")).write_bytes(build_token_file([(0, [5] * 20)]))

    with pytest.raises(FileExistsError):
        write_token_files(
            make_numbered_documents(spark, ["another"]),
            str(tmp_path),
            tokenizer_path,
            1,
        )
    with pytest.raises(PythonException, match="differs from its index"):
        read_documents(index).collect()
