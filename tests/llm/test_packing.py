"""Tests that sequence packing preserves every document's tokens and uses bounded-space best fit."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridtally.llm import queries
from gridtally.llm.packing import OpenBins, assemble_sequences, pack_documents
from gridtally.llm.tokens import TokenEncoder, read_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *"ab1.'é😀 \n\t\r\x0b\x1c\x85\xa0  　",
    " ",
    "'s",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_vocabulary())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    vocabulary = read_vocabulary(request.param)
    return TokenEncoder(vocabulary), Tokenizer.from_str(vocabulary)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    batches = [pa.array(batch, pa.string()) for batch in batched(texts, 3)]
    assert [ids.tolist() for ids in encoder.encode(batches)] == expected


@given(st.lists(st.integers(1, 12)), st.integers(1, 4))
def test_bitset_placement_matches_linear_scan_of_open_bins(lengths, max_open_bins):
    bins = OpenBins(12, max_open_bins)
    loads = []
    open_bin_ids = []
    for length in lengths:
        candidates = [bin_id for bin_id in open_bin_ids if loads[bin_id] + length <= 12]
        bin_id = max(candidates, key=loads.__getitem__, default=len(loads))
        if candidates:
            open_bin_ids.remove(bin_id)
        else:
            loads.append(0)
        assert bins.place(length) == (bin_id, loads[bin_id])
        loads[bin_id] += length
        if loads[bin_id] < 12:
            if len(open_bin_ids) == max_open_bins:
                open_bin_ids.remove(max(open_bin_ids, key=loads.__getitem__))
            open_bin_ids.append(bin_id)
        assert bins.open == len(open_bin_ids) <= max_open_bins


def test_sample_corpus_is_packed_losslessly_and_efficiently(
    spark, sample_dir, sample_texts, ids_of
):
    pieces = queries.packed_pieces(spark, sample_dir).toPandas()
    assert set(pieces.doc_id) == set(sample_texts)
    for doc_id, group in pieces.sort_values("piece").groupby("doc_id"):
        ids = np.array(ids_of(sample_texts[doc_id]), "<u4")
        assert list(group.piece) == list(range(math.ceil(len(ids) / 2048)))
        assert (group.length[1:] == 2048).all() and group.length.sum() == len(ids)
        assert list(group.start) == list(group.length.cumsum() - group.length)
        assert list(group.ids_crc32) == [
            zlib.crc32(chunk) for chunk in np.split(ids, group.start[1:])
        ]
    for _, group in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(group.offset) == list(group.length.cumsum() - group.length)
        assert group.length.sum() <= 2048
    assert pieces.sequence_id.nunique() <= 1.01 * pieces.length.sum() / 2048 + 1


def test_packing_preserves_edge_case_rows_and_is_independent_of_batch_size(
    spark, unbroadcast, ids_of
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "nameless"),
        (20, generate_text(0, 30_000)),
    ]
    rows += [(n, "a" + " a" * n) for n in (29, 30, 31, 62, 63, *range(100, 200))]

    def pack_rows(session):
        docs = with_conflicting_columns(documents(session, rows)).repartition(
            2, "doc_id"
        )
        return pack_documents(docs, read_vocabulary(), 32, open_bins=8, lookahead=50)

    pieces, actual = pack_rows(spark), Counter()
    assert collect_sorted_rows(pieces) == collect_sorted_rows(pack_rows(unbroadcast))
    for sequence in assemble_sequences(pieces).collect():
        ids = np.frombuffer(sequence.token_ids, "<u4")
        assert len(ids) <= 32
        actual.update(
            zip(sequence.doc_ids, map(tuple, np.split(ids, sequence.offsets[1:])))
        )
    assert actual == Counter(
        (doc_id, tuple(ids[max(stop - 32, 0) : stop]))
        for doc_id, ids in ((doc_id, ids_of(text)) for doc_id, text in rows)
        for stop in range(len(ids), 0, -32)
    )


def test_empty_corpus_returns_no_rows(spark):
    assert pack_documents(documents(spark, []), read_vocabulary()).isEmpty()
