from __future__ import annotations

import pytest

from meterline.llm.tables import PIECE_MODEL, WORD_MODEL, read_table, get_tokenizer_path
from tests.llm.corpus import collect_sorted_by_id


@pytest.fixture(scope="session")
def piece_model() -> str:
    return get_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="session")
def word_model() -> str:
    return get_tokenizer_path(WORD_MODEL)


@pytest.fixture(scope="session")
def sample_docs(spark, sample_dir) -> list[dict]:
    return collect_sorted_by_id(read_table(spark, sample_dir, "documents"))
