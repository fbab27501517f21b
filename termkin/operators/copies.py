"""Deduplicate identical documents so that each group is searched only once.

The duplicate mapping has a (doc_id, original) row for every document, where `original` is the
canonical id: the smallest id in its group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termkin.operators.postings import filter_by_doc_ids
from termkin.operators.windows import with_group_totals
from termkin.sources.scratch import materialize


def deduplicate_vectors(postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the postings of the canonical documents and the duplicate mapping."""
    keys = ["term", "weight", "signature"]
    rarest_terms = postings.filter("position = n_terms").select("doc_id", *keys)
    id_map = materialize(
        with_group_totals(rarest_terms, keys, original=F.min("doc_id")).drop(*keys)
    )
    return (
        materialize(filter_by_doc_ids(postings, id_map.filter("doc_id = original"))),
        id_map,
    )
