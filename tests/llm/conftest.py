import pytest
from sentencepiece import SentencePieceProcessor

from attrlens.llm.pieces import PieceModel
from attrlens.llm.queries import PIECE_MODEL
from attrlens.llm.tables import tokenizer_path
from attrlens.session import stage_as_parquet
from tests.llm.corpus import make_documents_df, make_edge_case_rows


@pytest.fixture(scope="session")
def odd_docs(spark):
    return stage_as_parquet(
        make_documents_df(spark, make_edge_case_rows(), clashing=True)
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return stage_as_parquet(make_documents_df(spark, []))


@pytest.fixture(scope="session")
def piece_model() -> PieceModel:
    return PieceModel.load(tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="session")
def piece_library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))
