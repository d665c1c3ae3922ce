"""Helpers for reading corpus tables and locating public tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from meterline.storage import escape_glob

PIECE_MODEL = "piece_bpe_32k.model"
WORD_MODEL = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of these tables from the Parquet file or directory ``<table_name>.parquet``.

    - ``documents``: doc_id, text, lang, source, n_chars
    - ``labels``: doc_id, quality, toxic
    - ``benchmark``: item_id, text
    - ``pages``: page_id, url, html
    """
    return spark.read.parquet(f"{escape_glob(data_dir)}/{table_name}.parquet")


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to ``$TOKENIZER_DIR``.

    Only the driver opens the file; executors receive its contents by broadcast.
    """
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(tokenizer_dir, filename)
