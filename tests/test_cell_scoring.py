"""Tests that per-partition scoring matches a brute-force computation for any batch size."""

from __future__ import annotations

import math
from unittest.mock import patch

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from termkin.operators import cell_scoring
from tests.definitions import dot

SCHEMA = pa.schema(
    {
        "cell": pa.int64(),
        "query_id": pa.int64(),
        "depth": pa.int64(),
        "floor": pa.float64(),
        "gain": pa.float64(),
        "doc_id": pa.int64(),
        "reach": pa.float64(),
        "terms": pa.list_(pa.int64()),
        "weights": pa.list_(pa.float64()),
    }
)

POSTINGS = st.fixed_dictionaries(
    {
        "cell": st.sampled_from([-(2**63), 0, 2**63 - 1]),
        "depth": st.sampled_from([None, None, 1, 3, 2**31]),
        "floor": st.sampled_from([-1e-6, 0.0625, 0.3]),
        "reach": st.sampled_from([0.0, 0.5, 1.0]),
        "vector": st.dictionaries(
            st.integers(-2, 1), st.sampled_from([0.25, 0.5]), min_size=1
        ),
    }
)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(POSTINGS, min_size=25) | st.lists(POSTINGS),
    st.integers(1, 12),
    st.sampled_from([1, 7, 2**20]),
)
def test_returns_top_k_entries_per_probe(postings, batch_size, chunk_limit):
    postings = list(enumerate(sorted(postings, key=lambda posting: posting["cell"])))
    for _, posting in postings:
        norm = math.hypot(*posting["vector"].values())
        posting["reach" if posting["depth"] is None else "gain"] = norm
    expected = []
    for query_id, probe in postings:
        scores = sorted(
            (-dot(probe["vector"], entry["vector"]), doc_id)
            for doc_id, entry in postings
            if entry["depth"] is None
            and entry["cell"] == probe["cell"]
            and entry["reach"] >= probe["reach"]
        )
        matches = [
            (query_id, doc, -s) for s, doc in scores if -s >= probe["floor"] and s < 0
        ]
        expected += matches[: probe["depth"] or 0]

    rows = [
        dict(
            p,
            query_id=n,
            doc_id=n,
            terms=[*p["vector"]],
            weights=[*p["vector"].values()],
        )
        for n, p in postings
    ]
    batches = pa.Table.from_pylist(rows, SCHEMA).to_batches(batch_size)
    limits = {
        "_BYTES_PER_PASS": chunk_limit,
        "_PRODUCTS_PER_RUN": chunk_limit,
        "_WIDENING": 2,
    }
    with patch.multiple(cell_scoring, **limits):
        results = list(cell_scoring.score_cells(batches, by=[]))
    actual = [tuple(row.values()) for batch in results for row in batch.to_pylist()]
    assert sorted(actual) == sorted(expected)
