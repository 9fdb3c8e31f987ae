import pytest
from tokenizers import Tokenizer

from lagline.llm.subwords import read_tokenizer
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd(spark):
    """Edge-case documents, with extra columns whose names collide with those the operators use."""
    return with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))


@pytest.fixture(scope="session")
def nothing(spark):
    return create_documents_df(spark, [])


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())
