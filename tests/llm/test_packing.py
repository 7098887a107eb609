"""Tests that sequence packing preserves tokens, fills sequences and groups related documents."""

from __future__ import annotations

import math
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from lakeferry.llm import arrays, queries
from lakeferry.llm.packing.bm25 import Bm25Index, Postings, measure_corpus
from lakeferry.llm.packing.packer import RetrievalPacker
from lakeferry.llm.packing.tokens import Encoder, default_tokenizer_path
from tests.llm.corpus import (
    create_documents_df,
    write_documents_table,
    numbered,
    edge_case_docs,
    generate_text,
    read_documents,
)
from tests.support import collect_tuples

FRAGMENTS = [*" \n\t\r  　\x85\x1f'.1é—😀<", "a", "s", "the", "\n\n", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_path())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer_and_encoder(request):
    tokenizer = Tokenizer.from_file(
        str(Path(default_tokenizer_path()).with_name(request.param))
    )
    return tokenizer, Encoder(tokenizer)


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=4)
)
def test_per_word_encoding_matches_tokenizer(tokenizer_and_encoder, texts):
    tokenizer, encoder = tokenizer_and_encoder
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [encode_text(tokenizer, text) for text in texts]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.sampled_from([*FRAGMENTS, *"|>_-,7Tt", "ll", "re"]), max_size=16).map(
        "".join
    )
)
def test_per_segment_encoding_matches_tokenizer(tokenizer_and_encoder, text):
    tokenizer, encoder = tokenizer_and_encoder
    assert encoder.encode(pa.array([text]))[0].tolist() == encode_text(tokenizer, text)


@given(st.lists(st.lists(st.integers(0, 2**63 - 1))))
def test_varint_encoding_round_trips_per_row(rows):
    counts = np.array([count for row in rows for count in row], np.int64)
    encoded = arrays.encode_varints(
        counts, arrays.lengths_to_offsets([*map(len, rows)])
    )
    assert [
        arrays.decode_varints(encoded[n : n + 1]).tolist() for n in range(len(rows))
    ] == rows


def test_doc_frequencies_are_exact_across_blocks_and_small_values_use_one_byte(spark):
    texts = [generate_text(seed, 60) for seed in range(100)]
    docs_df = create_documents_df(spark, numbered(texts)).withColumn("group", lit(0))
    corpus_stats, doc_stats_df = measure_corpus(docs_df, n_blocks=20)
    doc_freqs = [row.holders for row in doc_stats_df.orderBy("doc_id").collect()]
    postings = Postings(pa.array(texts))
    assert (
        list(b"".join(doc_freqs))
        == postings.list_lengths[postings.terms_by_doc()[0]].tolist()
    )

    index = Bm25Index(pa.array(texts), pa.array(doc_freqs), corpus_stats)
    keep_mask = np.arange(100) % 3 > 0
    expected = index.scores(0)[keep_mask]
    index.keep_candidates(keep_mask)
    assert index.scores(0).tolist() == expected.tolist()


def test_retrieval_packing_covers_each_token_once_and_fills_sequences(
    spark, sample_folder, tmp_path, tokenizer
):
    docs = dict(read_documents(sample_folder) + edge_case_docs())
    pieces = queries.retrieval_packing(
        spark, write_documents_table(spark, docs.items(), tmp_path)
    ).collect()
    ids_by_doc = {
        doc_id: [*encode_text(tokenizer, text), 1] for doc_id, text in docs.items()
    }
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            struct.pack(f"<{piece.length}I", *token_ids)
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert set(sorted(sequence_lengths.values())[1:]) == {2048}


def test_sharded_packing_is_lossless_and_independent_of_input_order(spark, tokenizer):
    docs = edge_case_docs() + numbered(
        generate_text(seed, 30 + seed) for seed in range(60)
    )
    packer = RetrievalPacker(sequence_tokens=256, shard_bytes=40_000)
    sequences = sorted(
        collect_tuples(packer.sequences(create_documents_df(spark, docs)))
    )
    assert sequences == sorted(
        collect_tuples(packer.sequences(create_documents_df(spark, docs[::-1])))
    )
    assert len({sequence_id >> 32 for sequence_id, *_ in sequences}) > 3
    # The end-of-document token decodes to a double quote, which no input text contains.
    decoded = tokenizer.decode(
        [token for _, token_ids, *_ in sequences for token in token_ids]
    )
    assert sorted(decoded.split('"')[:-1]) == sorted(text or "" for _, text in docs)


def test_orders_documents_by_relevance_to_seed_then_by_id(spark):
    topics = [
        "ship harbor sail anchor",
        "bread oven flour yeast",
        "star orbit comet planet",
    ]
    docs = numbered(f"the {topics[n % 3]} and so on" for n in range(12))
    pieces_df = (
        RetrievalPacker().pieces(create_documents_df(spark, docs)).orderBy("offset")
    )
    assert collect_tuples(pieces_df, "doc_id") == [
        (n,) for n in (0, 3, 6, 9, 1, 2, 4, 5, 7, 8, 10, 11)
    ]


def test_shard_bm25_scores_use_global_corpus_statistics(spark):
    shard = ["comet comet tail dust", "comet orbit", "tail dust dust cat", "bread"]
    texts = [*shard, *["dust cat"] * 5, "", "orbit of a planet"]
    docs_df = create_documents_df(spark, numbered(texts)).withColumn("group", lit(0))
    corpus_stats, doc_stats_df = measure_corpus(docs_df, n_blocks=3)
    doc_freqs = pa.array(
        [row.holders for row in doc_stats_df.orderBy("doc_id").take(len(shard))]
    )
    doc_terms = [text.split() for text in texts]
    mean_length = sum(map(len, doc_terms)) / len(doc_terms)

    def score_term(term, terms):
        doc_freq = sum(term in other for other in doc_terms)
        term_freq = terms.count(term)
        idf = math.log(1 + (len(doc_terms) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * term_freq
            * 2.2
            / (term_freq + 1.2 * (0.25 + 0.75 * len(terms) / mean_length))
        )

    expected = [
        sum(score_term(term, terms) for term in set(doc_terms[0]))
        for terms in doc_terms[: len(shard)]
    ]
    assert Bm25Index(pa.array(shard), doc_freqs, corpus_stats).scores(
        0
    ) == pytest.approx(expected)


@pytest.mark.parametrize("n_shared", [30, 200])
def test_scores_all_shared_terms_with_exact_frequencies_in_large_vocabulary(
    spark, n_shared
):
    shared_text = " ".join(f"shared{n}" for n in range(n_shared))
    unrelated_texts = [
        " ".join(f"t{doc}x{n}" for n in range(10_000)) for doc in range(40)
    ]
    pieces_df = RetrievalPacker().pieces(
        create_documents_df(
            spark, numbered([shared_text, shared_text, *unrelated_texts])
        )
    )
    mean_length = (2 * n_shared + 400_000) / 42
    term_score = (
        math.log(1 + 40.5 / 2.5)
        * 2.2
        / (1 + 1.2 * (0.25 + 0.75 * n_shared / mean_length))
    )
    assert pieces_df.where("doc_id = 1").first().relevance == pytest.approx(
        n_shared * term_score
    )


def test_sharding_colocates_documents_by_topic(spark):
    docs = numbered(
        f"subject{n % 50} " * 4 + "and some common words" for n in range(200)
    )
    pieces_df = RetrievalPacker(shard_bytes=6_000).pieces(
        create_documents_df(spark, docs)
    )
    topic_shard_pairs = {
        (piece.doc_id % 50, piece.sequence_id >> 32) for piece in pieces_df.collect()
    }
    n_shards = len({shard for _, shard in topic_shard_pairs})
    # A topic can only be split at a shard boundary.
    assert n_shards >= 10 and len(topic_shard_pairs) < 50 + n_shards


def test_duplicate_texts_do_not_skew_shard_sizes(spark):
    docs = numbered(
        [generate_text(0, 20)] * 2_000
        + [generate_text(seed, 20) for seed in range(1, 1_000)]
    )
    pieces_df = (
        RetrievalPacker(shard_bytes=100_000)
        .pieces(create_documents_df(spark, docs))
        .where("start = 0")
    )
    shard_sizes = Counter(
        sequence_id >> 32 for (sequence_id,) in collect_tuples(pieces_df, "sequence_id")
    )
    assert shard_sizes.total() == len(docs) and len(shard_sizes) >= 10
    assert max(shard_sizes.values()) < 1.3 * len(docs) / len(shard_sizes)


def test_handles_empty_input_and_blank_texts(spark):
    assert RetrievalPacker().pieces(create_documents_df(spark, [])).isEmpty()
    result = RetrievalPacker().sequences(
        create_documents_df(spark, numbered([None, ""]))
    )
    assert collect_tuples(result) == [(0, [1, 1], [0, 1], [0, 1])]
