"""Shared fixtures for the corpus tests: small corpora and public tokenizers."""

from __future__ import annotations

import pytest

from panelwatch.llm import bpe, jobs, token_counts

from .corpora import EDGE_CASE_ROWS, make_documents_df, with_clashing_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge-case documents with extra columns whose names collide with the operators' internal columns."""
    return with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def vocabulary():
    return bpe.load_vocabulary(jobs.tokenizer_file(jobs.BPE_FILE))


@pytest.fixture(scope="session")
def library_tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(jobs.tokenizer_file(jobs.BPE_FILE))


@pytest.fixture(scope="session")
def piece_scores():
    return token_counts.load_piece_scores(jobs.tokenizer_file(jobs.PIECE_FILE))
