import math
import mmap
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tallywood.llm import queries
from tallywood.llm.elias_fano import EliasFano
from tallywood.llm.token_file import TokenFile
from tallywood.llm.token_files import read_manifest, read_token_files, write_token_files
from tests.llm.samples import to_multiset, make_documents_df, edge_case_rows


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50), max_size=40))
@settings(deadline=None)
def test_select_returns_every_stored_value(values):
    values.sort()
    buffer = b"pad" + EliasFano.of(np.array(values, np.uint64)).to_bytes()
    assert (
        EliasFano.from_buffer(buffer, 3).select(np.arange(len(values))).tolist()
        == values
    )


def test_elias_fano_size_is_near_theoretical_minimum():
    rng = np.random.default_rng(0)
    values = np.cumsum(rng.lognormal(6, 1.8, 50_000).astype(np.int64))
    encoded = EliasFano.of(values)
    assert (
        8 * len(encoded.to_bytes()) / len(values)
        < math.log2(values[-1] / len(values)) + 2.2
    )
    indices = rng.permutation(len(values))
    assert (encoded.select(indices) == values[indices]).all()


def test_rejects_invalid_input():
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.of(np.array([2, 1]))
    with pytest.raises(IndexError):
        EliasFano.of(np.array([1, 2])).select([2])
    with pytest.raises(ValueError, match="Not a token file"):
        TokenFile(b"something else" * 10)


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_in_order_across_files(
    spark, tmp_path, word_vocabulary, word_ids, many_partitions, end_id
):
    rows = edge_case_rows()
    output_dir = str(tmp_path / "tokens [1]")
    write_token_files(
        make_documents_df(spark, rows),
        output_dir,
        word_vocabulary,
        end_id,
        max_bytes=600,
    )
    actual = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )

    expected = [(doc_id, [*word_ids(text), end_id]) for doc_id, text in rows]
    assert to_multiset((row.doc_id, row.ids) for row in actual) == to_multiset(expected)
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in actual] == non_null_ids + [None] * (
        len(rows) - len(non_null_ids)
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.ids) for row in actual[:-1]),
    ]

    mmap_ids = []
    manifest = read_manifest(spark, output_dir).orderBy("start").collect()
    for entry in manifest:
        with open(f"{output_dir}/files/{entry.file}", "rb") as stream:
            token_file = TokenFile(
                mmap.mmap(stream.fileno(), 0, access=mmap.ACCESS_READ)
            )
        assert token_file.ids.nbytes <= 600 or len(token_file) == 1
        mmap_ids += [token_file[i].tolist() for i in range(len(token_file))]
    assert mmap_ids == [row.ids for row in actual]
    assert len(manifest) > 8


def test_empty_table_round_trips_and_is_not_overwritten(
    spark, tmp_path, word_vocabulary
):
    output_dir = str(tmp_path / "tokens")
    write_token_files(make_documents_df(spark, []), output_dir, word_vocabulary, 2)
    assert read_token_files(spark, output_dir).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            make_documents_df(spark, [(1, "a")]), output_dir, word_vocabulary, 2
        )


def test_query_reports_every_stored_document(spark, sample_dir, sample_rows, word_ids):
    expected, start = [], 0
    for doc_id, text in sample_rows:
        ids = np.array([*word_ids(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert to_multiset(
        queries.stored_token_digests(spark, sample_dir).collect()
    ) == to_multiset(expected)
