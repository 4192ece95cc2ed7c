import pytest
from tokenizers import Tokenizer

from courtlake.llm.queries import BYTE_VOCABULARY
from courtlake.llm.tokens import BpeEncoder, get_vocabulary_path


@pytest.fixture(scope="package", autouse=True)
def arrow_inputs(spark):
    """Reduce the Arrow batch size so that a task processes multiple batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 200)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.fixture
def encoder():
    return BpeEncoder(get_vocabulary_path(BYTE_VOCABULARY))


@pytest.fixture(scope="session")
def tokenize():
    """Return a reference function that encodes a whole text to token IDs with `tokenizers`."""
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path(BYTE_VOCABULARY)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
