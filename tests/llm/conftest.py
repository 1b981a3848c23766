from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from channelmill.llm.queries import BYTE_BPE
from channelmill.llm.tokens import Tokenization, vocabulary_file
from tests.llm.corpus import EDGE_CASE_ROWS, make_df


@pytest.fixture(autouse=True)
def few_tasks(configure: Callable[[dict], None]) -> None:
    configure({"spark.sql.shuffle.partitions": 3})


@pytest.fixture
def odd(spark: SparkSession) -> DataFrame:
    """Return edge cases: nulls, empty and very long texts, duplicate rows and ids, and conflicting column names."""
    return make_df(spark, EDGE_CASE_ROWS, clashing=True)


@pytest.fixture
def empty(spark: SparkSession) -> DataFrame:
    return make_df(spark, [], clashing=True)


@pytest.fixture(scope="session")
def tokenization(spark: SparkSession) -> Tokenization:
    return Tokenization.from_file(spark, vocabulary_file(BYTE_BPE))


@pytest.fixture(scope="session")
def plain_ids() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that calls the tokenizers library directly and appends the EOS token id."""
    tokenizer = Tokenizer.from_file(vocabulary_file(BYTE_BPE))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
