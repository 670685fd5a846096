import os

import pyarrow.parquet as pq
import pytest

from moodtape.llm.tokenizer_files import tokenizer_path


@pytest.fixture(scope="session")
def tokenizer():
    """``tokenizer(name)`` returns the path of a public tokenizer file."""
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("set TOKENIZER_DIR to the folder of tokenizer files")
    return tokenizer_path


@pytest.fixture(scope="session")
def sample_texts(sample_folder):
    """Return the text of each sample document, keyed by ``doc_id``."""
    rows = pq.read_table(f"{sample_folder}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}
