"""Distributed DataFrame-to-DataFrame operators.

Operators share the schemas below. When an operator takes `by`, those columns are added to every
schema and each group is treated as a separate corpus.

    corpus    doc_id, text                        terms of rows with the same id are combined
    vectors   doc_id, term, cf, weight            one row per non-zero weight
    postings  unit vectors, with bounds           see `postings`
    pairs     id1, id2, similarity                id1 < id2
    lists     query_id, rank, doc_id, similarity  best match first
"""
