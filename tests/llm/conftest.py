import os

import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """Builds a documents table with a column whose name operators use themselves."""
    return lambda rows: spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, digest string")


@pytest.fixture(scope="session")
def codec():
    from horaire.llm.pieces import PieceCodec, read_model

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    return PieceCodec(read_model())
