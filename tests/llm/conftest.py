import pyarrow.parquet as pq
import pytest

from threadkin.llm.queries import EXPORT_VOCABULARY, TRAINING_VOCABULARY
from threadkin.llm.tokenizing import resolve_tokenizer_path


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    documents = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    return dict(zip(documents["doc_id"], documents["text"], strict=True))


@pytest.fixture(scope="session")
def byte_vocabulary() -> str:
    return resolve_tokenizer_path(TRAINING_VOCABULARY)


@pytest.fixture(scope="session")
def word_vocabulary() -> str:
    return resolve_tokenizer_path(EXPORT_VOCABULARY)
