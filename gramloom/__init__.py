"""N-gram language models on Spark: counting, smoothing, ranking, auditing, evaluation and serving."""

from gramloom.operators.counts import NgramCounts, count_ngrams
from gramloom.operators.model import continuations, ranked_model
from gramloom.operators.records import LineFormat, parse_lines
from gramloom.operators.words import WordFilter
from gramloom.session import build_session

__all__ = [
    "LineFormat",
    "NgramCounts",
    "WordFilter",
    "build_session",
    "continuations",
    "count_ngrams",
    "parse_lines",
    "ranked_model",
]
