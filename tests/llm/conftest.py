"""Fixtures for the corpus operators."""

import pandas as pd
import pytest


@pytest.fixture(scope="session")
def corpus_dir(medium_fleet) -> str:
    return medium_fleet


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> pd.DataFrame:
    return (
        pd.read_parquet(f"{corpus_dir}/documents.parquet")
        .set_index("doc_id")
        .sort_index()
    )
