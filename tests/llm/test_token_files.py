"""Tests for the Stream VByte codec, the tokenizer fast path and token file round trips."""

from __future__ import annotations

import json
import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from liftworks.llm.queries import token_file_round_trip
from liftworks.llm.stream_vbyte import decode, encode
from liftworks.llm.token_files import (
    read_token_files,
    read_token_index,
    write_token_files,
)
from liftworks.llm.tokenization import BatchEncoder
from liftworks.session import scoped_settings
from liftworks.sources.readers import create_local_df
from tests.compare import assert_rows_equal
from tests.llm.made_up import read_rows

FRAGMENTS = [
    *" \n\t\r.,'!a1Zé×日😀\u00a0\u0085\u2003\u3000\x00\x1f",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of tokenizers")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def byte_bpe(tokenizer_dir) -> str:
    return str(tokenizer_dir / "byte_bpe_50k.json")


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_codec_uses_documented_byte_layout():
    control, data = encode(np.array([1, 0x0302, 0x060504, 0x0A090807, 0xFF]))
    assert control.tolist() == [0b11100100, 0] and data.tolist() == [
        *range(1, 11),
        0xFF,
        0,
        0,
        0,
    ]
    with pytest.raises(ValueError, match="control bytes"):
        decode(control, data[:-1], 5)


@given(
    st.lists(
        st.integers(0, 2**32 - 1)
        | st.sampled_from([255, 256, 65535, 65536, 2**24 - 1, 2**24])
    )
)
@settings(deadline=None, database=None)
def test_codec_round_trips_uint32_values(values):
    assert decode(*encode(np.array(values, np.uint32)), len(values)).tolist() == values


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_encoder_matches_reference_tokenizer(tokenizer_dir, name):
    encoder = BatchEncoder(str(tokenizer_dir / name))
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / name))

    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
            max_size=6,
        )
    )
    @settings(max_examples=500, deadline=None, database=None)
    def assert_token_ids_match(texts):
        sliced = pa.array(["before", *texts, "after"])[1:-1]
        assert encoder.encode(sliced).to_pylist() == [
            reference_token_ids(tokenizer, text) for text in texts
        ]

    assert_token_ids_match()


def test_token_file_round_trip_matches_reference_tokenizer(spark, corpus_dir, byte_bpe):
    tokenizer = Tokenizer.from_file(byte_bpe)
    expected = []
    offset = 0
    for doc_id, text in sorted(read_rows(corpus_dir, "documents", "doc_id", "text")):
        ids = np.array([*reference_token_ids(tokenizer, text), 2], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids.tobytes())))
        offset += len(ids)
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_rows_equal(token_file_round_trip(spark, corpus_dir), expected)


def test_output_is_frequency_ranked_sorted_and_supports_partial_reads(
    spark, tmp_path, byte_bpe
):
    rows = [
        (None, "last of all"),
        (7, "b b b b b b b"),
        (3, None),
        (7, "b b b b b b b"),
        (5, "a rare word"),
    ]
    output_dir = tmp_path / "with space"
    tokenizer = Tokenizer.from_file(byte_bpe)
    docs = create_local_df(spark, rows, "doc_id long, text string")
    write_token_files(docs, str(output_dir), byte_bpe, end_id=70_000)
    expected = [
        [*reference_token_ids(tokenizer, rows[i][1]), 70_000] for i in (2, 4, 1, 3, 0)
    ]
    (part_file,) = output_dir.glob("*.data")
    assert part_file.stat().st_size == sum(-(-len(ids) // 4) * 4 for ids in expected)

    counts = Counter(token for ids in expected for token in ids)
    ids_by_rank = json.loads((output_dir / "format.json").read_text())["ids_by_rank"]
    assert ids_by_rank[: len(counts)] == sorted(
        counts, key=lambda token: (-counts[token], token)
    )

    # Deliberately corrupt file that simulates orphaned output from a failed task.
    (output_dir / f"{0:020d}-lost.data").write_bytes(b"\x01")
    assert [
        row.ids
        for row in read_token_files(spark, str(output_dir)).orderBy("start").collect()
    ] == expected
    filtered_index = read_token_index(spark, str(output_dir)).filter(
        "doc_id = 5 OR doc_id IS NULL"
    )
    assert [
        row.ids
        for row in read_token_files(spark, str(output_dir), filtered_index)
        .orderBy("start")
        .collect()
    ] == expected[1::3]
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(output_dir), byte_bpe, end_id=2)


def test_encoding_distributes_skewed_duplicates_across_tasks(spark, tmp_path, byte_bpe):
    docs = spark.range(4000, numPartitions=16).selectExpr(
        "7L AS doc_id", "'page not found' AS text"
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(docs, str(tmp_path), byte_bpe, end_id=2)
    ids = [*reference_token_ids(Tokenizer.from_file(byte_bpe), "page not found"), 2]
    assert_rows_equal(
        read_token_files(spark, str(tmp_path)),
        [(7, i * len(ids), ids) for i in range(4000)],
    )
    assert all(
        count <= 1000
        for _, count in read_token_index(spark, str(tmp_path))
        .groupBy("part")
        .count()
        .collect()
    )
