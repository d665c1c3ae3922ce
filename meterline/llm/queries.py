"""Queries that run each corpus operator on full input tables with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.classifier import fit_neighbour_model, score_quality
from meterline.llm.decontamination import find_contamination
from meterline.llm.extraction import extract_main_text
from meterline.llm.language import fit_language_model, identify_language
from meterline.llm.packing import PackingLimits, pack_pieces, tokenize_examples
from meterline.llm.pii import pseudonymise_pii
from meterline.llm.repetition import judge_repetition
from meterline.llm.sharding import plan_shards
from meterline.llm.simhash import near_duplicate_groups
from meterline.llm.tables import PIECE_MODEL, WORD_MODEL, read_table, get_tokenizer_path
from meterline.llm.token_counts import count_tokens, token_count
from meterline.session import get_secret_key

SHARDS = 40
CONTEXT_TOKENS = 4096
END_OF_DOCUMENT = 2
QUALITY_THRESHOLD = 0.7


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 40 shards balanced by bytes, tokens and rows."""
    tokens = token_count(spark, get_tokenizer_path(PIECE_MODEL))
    return plan_shards(_read_texts(spark, data_dir), SHARDS, tokens).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        # Adding a shard to a size-balanced plan requires replanning from scratch.
        F.lit(None).cast("int").alias("grown_shard"),
        "tokens",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    overlap_df = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = _in_fold(1, of=3)
    model = fit_language_model(docs.filter(~held_out), get_tokenizer_path(PIECE_MODEL))
    return identify_language(docs, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the documents from training."""
    docs = _read_texts(spark, data_dir)
    held_out = _in_fold(2, of=4)
    model = fit_neighbour_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(docs, model).select("doc_id", held_out, "score", predicted)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 4096-token sequences and return the position of each piece."""
    return packing_plan(_read_texts(spark, data_dir))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return each piece's sequence and offset, with a checksum in place of its token ids."""
    limits = PackingLimits(tokens=CONTEXT_TOKENS, loss_tokens=CONTEXT_TOKENS)
    pieces_df = tokenize_examples(
        docs, get_tokenizer_path(WORD_MODEL), END_OF_DOCUMENT, limits
    )
    checksummed_df = pieces_df.withColumn("ids_crc32", F.crc32("token_ids")).drop(
        "token_ids"
    )
    return pack_pieces(checksummed_df, limits).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those that exceed the context length."""
    return count_tokens(
        _read_texts(spark, data_dir), get_tokenizer_path(PIECE_MODEL)
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return near_duplicate_groups(_read_texts(spark, data_dir)).withColumn(
        "fingerprint", fingerprint_hex
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the filter."""
    return judge_repetition(_read_texts(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "repeat_chars", "longest_repeat"),
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text and its replacement spans."""
    pseudonymised_df = pseudonymise_pii(
        _read_texts(spark, data_dir), get_secret_key(spark)
    )
    n_replaced = F.size("replacements").cast("long").alias("n_replaced")
    return pseudonymised_df.select("doc_id", "text", n_replaced, "replacements")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string")) % of)
        .eqNullSafe(fold)
        .alias("held_out")
    )
