import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plotlex.llm.encoders import vocabulary_path
from plotlex.llm.queries import VOCABULARY_FILE

# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """
    score n_tokens secrets kept kept_text n_dropped component_id n_links sequence_id offset
    row label node size identity rank slice block position state key first _added _salt _text
""".split()


@pytest.fixture(scope="session")
def cluttered(frame, spark):
    """Return a factory like ``frame`` that also adds every column in ``CONFLICTING_COLUMNS``."""

    def create_df(rows, schema: str, session=spark) -> DataFrame:
        return frame(rows, schema, session).withColumns(
            dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
        )

    return create_df


@pytest.fixture(scope="session")
def word_vocabulary() -> str:
    return vocabulary_path(VOCABULARY_FILE)


@pytest.fixture(scope="session")
def library_ids(word_vocabulary):
    """Return a reference encoder that maps a full text to token IDs using ``tokenizers`` directly."""
    tokenizer = Tokenizer.from_file(word_vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
