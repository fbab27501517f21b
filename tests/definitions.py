"""Brute-force reference implementation of similarity in pure Python, with no candidate pruning."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from collections.abc import Callable

Texts = list[tuple[str, str]]
Vectors = dict[str, dict[str, float]]


def split(text: str, delimiter: str = " ") -> list[str]:
    """Split a text into terms, dropping trailing empty terms unless the text itself is empty."""
    tokens = text.split(delimiter)
    while text and tokens and not tokens[-1]:
        tokens.pop()
    return tokens


def reference_vectors(
    corpus: Texts, texts: Texts | None = None, delimiter: str = " "
) -> Vectors:
    """Return the non-zero unit vectors of `texts` (default: the corpus), using corpus weights."""
    term_counts = Counter(term for _, text in corpus for term in split(text, delimiter))
    weights = defaultdict(Counter)
    for doc_id, text in corpus if texts is None else texts:
        for term in split(text, delimiter):
            if term_counts[term] not in (0, len(corpus)):
                weights[doc_id][term] += math.log10(len(corpus) / term_counts[term])
    return {
        doc_id: {
            term: weight / math.hypot(*vector.values())
            for term, weight in vector.items()
        }
        for doc_id, vector in weights.items()
    }


def dot(left: dict[str, float], right: dict[str, float]) -> float:
    """Return the dot product of two sparse vectors."""
    return sum(left[term] * right[term] for term in left.keys() & right.keys())


def reference_top_k(
    queries: Vectors,
    docs: Vectors,
    k: int | None = None,
    allowed: Callable[[str, str], bool] = lambda query, doc: query != doc,
) -> list[tuple[str, int, str, float]]:
    """Return sorted (query_id, rank, doc_id, similarity) rows, rounded to six decimals."""
    rows = []
    for query in sorted(queries):
        scores = {
            doc: dot(queries[query], docs[doc]) for doc in docs if allowed(query, doc)
        }
        ranked = sorted(
            (-round(score, 6), doc) for doc, score in scores.items() if score > 0
        )
        rows += [
            (query, rank, doc, -score)
            for rank, (score, doc) in enumerate(ranked[:k], 1)
        ]
    return rows


def reference_similar_pairs(
    vectors: Vectors, threshold: float = 0.0
) -> list[tuple[str, str, float]]:
    """Return sorted (id1, id2, similarity) rows, rounded to six decimals."""
    rows = reference_top_k(vectors, vectors, allowed=lambda query, doc: query < doc)
    return sorted(
        (query, doc, score) for query, _, doc, score in rows if score >= threshold
    )


def random_text(
    rng: random.Random, max_words: int, delimiter: str = " ", terms: int = 60
) -> str:
    """Generate synthetic text whose word frequencies follow a Zipf distribution."""
    words = rng.choices(
        [f"w{n}" for n in range(terms)],
        [1 / (n + 1) for n in range(terms)],
        k=rng.randint(1, max_words),
    )
    return delimiter.join(words)
