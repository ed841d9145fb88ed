from __future__ import annotations

import os
import random
from hashlib import sha256
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.samples import (
    EDGE_CASE_DOCS,
    create_corpus_df,
    sort_rows,
    read_stored_rows,
    table,
)
from tests.support import collect_sorted_rows
from tillbook.llm import queries, sentence_pieces


@pytest.fixture(scope="module")
def model_file():
    return f"{os.environ['TOKENIZER_DIR']}/{queries.PIECE_MODEL}"


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


def test_encode_and_decode_match_sentencepiece(spark, model_file, library):
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        "  ",
        " " * 17,
        "▁",
        "\n",
        "\r",
        "\t",
        "the",
        "a",
        "ing",
        ");",
        "é",
        "語",
        "\U0001f600",
        "<s>",
        "12",
    ]
    docs = (
        EDGE_CASE_DOCS
        + [(n, "".join(rng.choices(fragments, k=n % 25))) for n in range(1500)]
        + [(1501, "xy" * 20_000)]
    )
    docs_df = create_corpus_df(spark, docs, "ids", "block")
    encoded_df = sentence_pieces.encode(
        docs_df, model_file, decoded=True, chunks_per_shard=1000, block_bytes=8000
    )
    encoded_docs = [(doc_id, library.encode(text or "")) for doc_id, text in docs]
    expected = sort_rows(
        (doc_id, ids, library.decode(ids)) for doc_id, ids in encoded_docs
    )
    assert (
        collect_sorted_rows(encoded_df)
        == collect_sorted_rows(sentence_pieces.decode(encoded_df, model_file))
        == expected
    )


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")]])
def test_encode_handles_empty_and_null_input(spark, model_file, docs):
    assert collect_sorted_rows(
        sentence_pieces.encode(create_corpus_df(spark, docs), model_file)
    ) == [(doc_id, []) for doc_id, _ in docs]


def test_decode_handles_null_and_out_of_range_ids(spark, model_file):
    ids_df = table(
        spark,
        [(1, None), (2, [264, None]), (3, [32_000]), (4, [264])],
        "doc_id bigint, ids array<int>",
    )
    assert collect_sorted_rows(
        sentence_pieces.decode(ids_df, model_file), "doc_id", "text"
    ) == [(1, ""), (2, None), (3, None), (4, "a")]


def test_rejects_model_with_pieces_crossing_word_boundaries(
    spark, model_file, tmp_path
):
    # Corrupt the model by moving a word-boundary marker into the middle of a piece.
    (tmp_path / "model").write_bytes(
        Path(model_file).read_bytes().replace("▁because".encode(), "be▁cause".encode())
    )
    with pytest.raises(ValueError, match="crosses"):
        sentence_pieces.encode(create_corpus_df(spark, []), str(tmp_path / "model"))


def test_sample_corpus_matches_sentencepiece(spark, small_shop, library):
    def compute_digests(ids):
        return (
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(library.decode(ids).encode()).hexdigest(),
        )

    encoded_docs = [
        (doc_id, library.encode(text))
        for doc_id, text in read_stored_rows(small_shop, "documents", "doc_id", "text")
    ]
    assert collect_sorted_rows(
        queries.sentence_piece_digests(spark, small_shop)
    ) == sorted(
        (doc_id, len(ids), *compute_digests(ids)) for doc_id, ids in encoded_docs
    )
