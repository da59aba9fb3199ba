import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    """Return a function that reads a sample table as a list of dicts."""
    return lambda name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()


@pytest.fixture(scope="session")
def tokenizer_file():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
