from __future__ import annotations

import pytest
from hypothesis import example, given
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from meterline.llm.__main__ import main
from meterline.llm.tables import WORD_MODEL, get_tokenizer_path
from meterline.llm.token_counts import (
    SplitTokenCounter,
    TokenCounter,
    count_tokens,
    get_text_pieces,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_text_batch,
    collect_sorted_by_id,
    make_documents_df,
    quick_settings,
    text_batches,
)

BYTE_MODEL = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def library(piece_model):
    return SentencePieceProcessor(model_file=piece_model)


@pytest.fixture(scope="module")
def counter(piece_model):
    return TokenCounter(piece_model)


@quick_settings
@given(text_batches)
def test_counts_match_sentencepiece(counter, library, texts):
    assert counter.count(make_text_batch(texts)).tolist() == [
        len(library.encode(text)) for text in texts
    ]


def test_counts_match_sentencepiece_for_every_vocabulary_piece(counter, library):
    texts = [f"x\n{piece}" for piece in get_text_pieces(library)]
    assert counter.count(make_text_batch(texts)).tolist() == [
        len(ids) for ids in library.encode(texts)
    ]


def test_merges_only_distinct_multi_token_words(counter, monkeypatch):
    merged_words = []
    monkeypatch.setattr(
        counter, "_merged_counts", lambda words: merged_words.extend(words) or [3]
    )
    assert counter.count(
        make_text_batch(["the house of erblest, the erblest."])
    ).tolist() == [12]
    assert merged_words == [" erblest"]


@pytest.mark.parametrize("name", [WORD_MODEL, BYTE_MODEL])
def test_json_model_counts_match_huggingface_tokenizer(name):
    split_counter = SplitTokenCounter(get_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    assert b" house" in split_counter.whole_tokens.to_pylist()

    @quick_settings
    @given(text_batches)
    @example(EDGE_CASE_TEXTS[1:])
    @example(
        [
            f"a{chr(code_point)}  b{chr(code_point)}\n\n{chr(code_point)} "
            for code_point in range(0x3100)
        ]
    )
    def assert_counts_match(texts):
        expected = [
            len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
        ]
        assert split_counter.count(make_text_batch(texts)).tolist() == expected

    assert_counts_match()


def test_rejects_tokenizer_incompatible_with_whitespace_splitting(tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_MODEL))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=True)
    tokenizer.save(f"{tmp_path}/spaced.json")
    with pytest.raises(ValueError, match="white space"):
        SplitTokenCounter(f"{tmp_path}/spaced.json")


def test_infers_tokenizer_type_from_model_file(spark):
    docs_df = make_documents_df(spark, [None, "", "the house<|endoftext|>"])
    counts_df = count_tokens(docs_df, get_tokenizer_path(BYTE_MODEL))
    assert [row["n_tokens"] for row in collect_sorted_by_id(counts_df)] == [0, 0, 3]


def test_count_tokens_handles_edge_case_texts(spark, piece_model, library):
    counts = [
        row["n_tokens"]
        for row in collect_sorted_by_id(
            count_tokens(make_documents_df(spark, EDGE_CASE_TEXTS), piece_model)
        )
    ]
    assert counts == [len(library.encode(text or "")) for text in EDGE_CASE_TEXTS]


def test_cli_counts_tokens_in_sample_documents(
    spark, sample_dir, sample_docs, library, tmp_path
):
    main(["document_token_counts", sample_dir, f"{tmp_path}/counts"])
    rows = collect_sorted_by_id(spark.read.parquet(f"{tmp_path}/counts"))
    for row, doc in zip(rows, sample_docs, strict=True):
        count = len(library.encode(doc["text"]))
        assert list(row.values()) == [
            doc["doc_id"],
            len(doc["text"].encode()),
            count,
            count > 4096,
        ]
