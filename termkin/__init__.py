"""Content-based recommendations on Spark: TF-IDF weights, cosine similarity and ranked lists."""

from termkin.functions.text import folded_words, on_commas, on_spaces, split_on
from termkin.operators.corpus import to_corpus
from termkin.operators.matching import close_matches, close_pairs
from termkin.operators.nearest import NeighborIndex
from termkin.operators.pairs import similarity_pairs
from termkin.operators.postings import index_corpus, to_postings
from termkin.operators.recommend import recommend, recommend_from_pairs
from termkin.operators.tfidf import TfIdf, vectorize
from termkin.session import build_session
from termkin.sources.store import Store

__all__ = [
    "NeighborIndex",
    "Store",
    "TfIdf",
    "build_session",
    "close_matches",
    "close_pairs",
    "folded_words",
    "index_corpus",
    "on_commas",
    "on_spaces",
    "recommend_from_pairs",
    "split_on",
    "to_corpus",
    "to_postings",
    "vectorize",
]
