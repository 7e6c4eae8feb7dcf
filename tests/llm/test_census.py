"""Check shingle document frequencies against an in-memory reference for each execution path."""

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from panelwatch.llm import census, parcels
from panelwatch.llm.frames import workspace
from panelwatch.llm.signatures import shingle_hashes

from .corpora import collect_dicts, make_documents_df, generate_text

BIGRAM_HASHES = partial(shingle_hashes, 2)


@pytest.mark.parametrize(
    ("direct_buckets", "max_hot"), [(10**6, 10**6), (4, 3)], ids=["direct", "relayed"]
)
def test_document_frequencies_match_reference(
    spark, monkeypatch, direct_buckets, max_hot
):
    monkeypatch.setattr(parcels, "DIRECT_BUCKETS", direct_buckets)
    for name, value in {
        "MAX_HOT_TOKENS": max_hot,
        "HOT_HOLDERS": 100,
        "TOKENS_PER_BUCKET": 100,
    }.items():
        monkeypatch.setattr(census, name, value)
    rows = [
        (
            n,
            f"{generate_text(n, 8)} in every text {generate_text(n % 3, 5)} {generate_text(n % 200, 5)}",
        )
        for n in range(600)
    ]
    tokens_by_doc = {
        doc_id: np.unique(BIGRAM_HASHES(pa.array([text]))[0]) for doc_id, text in rows
    }
    expected = Counter(token for tokens in tokens_by_doc.values() for token in tokens)

    texts = (
        make_documents_df(spark, rows * 2)
        .repartition(2, "doc_id")
        .select(col("doc_id").alias("holder"), "text")
    )
    with workspace(spark) as scratch:
        result = census.compute_token_frequencies(texts, BIGRAM_HASHES, scratch)
        size_rows = collect_dicts(result.sizes)
        frequency_rows = collect_dicts(result.shared)
    assert len(size_rows) == 1_200 and all(
        row["n_tokens"] == len(tokens_by_doc[row["holder"]]) for row in size_rows
    )
    assert len(frequency_rows) == 600
    for row in frequency_rows:
        tokens = tokens_by_doc[row["holder"]]
        assert census.lookup_doc_frequencies(
            tokens, row["tally"], result.n_buckets
        ).tolist() == [expected[token] for token in tokens]
