import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from pointframe.llm.tokenizer import DEFAULT_FILE


@pytest.fixture(scope="session")
def corpus_dir(data_root, pytestconfig):
    return str(data_root / pytestconfig.getoption("scale"))


@pytest.fixture(scope="session")
def sample_texts(corpus_dir):
    """Return the sample document texts, keyed by doc_id."""
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def tokenizer_definition(tokenizer_dir):
    return (tokenizer_dir / DEFAULT_FILE).read_text(encoding="utf-8")


@pytest.fixture(scope="session")
def library_ids(tokenizer_definition):
    """Return a reference encoder that gets a text's token ids directly from the tokenizers library."""
    tokenizer = Tokenizer.from_str(tokenizer_definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def byte_level(tokenizer_dir):
    """Return the definition and reference encoder of a byte-level tokenizer that preserves case and whitespace."""
    definition = (tokenizer_dir / "byte_bpe_50k.json").read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(definition)
    return (
        definition,
        lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids,
    )
