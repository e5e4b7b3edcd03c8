"""Dynamic programming for token segmentation and Viterbi decoding, using costs already looked up in Spark.

Input is passed as flat rows or JSON, which Python reads much faster than it converts nested Arrow values.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_first, pandas_udf, to_json

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COST = itemgetter(0)
_RUNS_PER_BATCH = 1_000


def _backtrack(path: tuple | None) -> str:
    """Reconstruct the text from a linked list of (last word, previous path)."""
    words = []
    while path:
        word, path = path
        words.append(word)
    return " ".join(reversed(words))


def find_cheapest_split(
    token: str, pieces: list[dict]
) -> tuple[str | None, float | None]:
    """Find the minimum-cost segmentation of ``token`` into ``pieces``, each with a ``start``, ``end`` and ``cost``."""
    best = {0: (0.0, None)}
    for start, end, piece_cost in sorted(
        map(itemgetter("start", "end", "cost"), pieces)
    ):
        if start in best:
            cost, path = best[start]
            if end not in best or cost + piece_cost < _COST(best[end]):
                best[end] = (cost + piece_cost, (token[start:end], path))
    if len(token) not in best:
        return None, None
    cost, path = best[len(token)]
    return _backtrack(path), cost


class LatticeStep(NamedTuple):
    """One position in a trigram lattice: the observed ``token`` and the cost of each candidate word.

    The cost comes from ``triples`` under "a b word" or ``pairs`` under "b word" if that n-gram is in the corpus,
    and otherwise backs off to ``options``, which lists every candidate word.
    """

    token: str
    options: Mapping[str, float]
    pairs: Mapping[str, float]
    triples: Mapping[str, float]


def find_viterbi_path(
    steps: Iterable[LatticeStep], substitution_cost: float
) -> tuple[str, float]:
    """Return the Viterbi path and its cost. The first two steps lack a full history and incur only substitution costs."""
    # For each last word, the best path per previous word: (cost, previous word, path).
    states = {"": [(0.0, "", None)]}
    for index, (token, candidates, bigram_costs, trigram_costs) in enumerate(steps):
        trigram_suffixes = {trigram.partition(" ")[2] for trigram in trigram_costs}
        next_states = {word: [] for word in candidates}
        for last_word, hypotheses in states.items():
            min_cost, _, best_path = min(hypotheses, key=_COST)
            for word, backoff_cost in candidates.items():
                bigram = f"{last_word} {word}"
                bigram_cost = (
                    bigram_costs.get(bigram, backoff_cost) if index >= 2 else 0.0
                )
                cost, path = min_cost + bigram_cost, best_path
                if bigram in trigram_suffixes:
                    scored_paths = (
                        (
                            prev_cost
                            + trigram_costs.get(f"{prev_word} {bigram}", bigram_cost),
                            prev_path,
                        )
                        for prev_cost, prev_word, prev_path in hypotheses
                    )
                    cost, path = min(scored_paths, key=_COST)
                next_states[word].append(
                    (
                        cost if word == token else cost + substitution_cost,
                        last_word,
                        (word, path),
                    )
                )
        states = next_states
    cost, _, path = min(chain.from_iterable(states.values()), key=_COST)
    return _backtrack(path), cost


def min_cost_split(token: Column, pieces: Column) -> Column:
    """Apply :func:`find_cheapest_split` as a pandas UDF, returning a struct of ``pieces`` and ``cost``."""

    @pandas_udf("pieces STRING, cost DOUBLE")
    def split_batch(tokens: pd.Series, pieces_json: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(find_cheapest_split, tokens, map(json.loads, pieces_json)),
            columns=["pieces", "cost"],
        )

    return split_batch(token, to_json(pieces))


def decode_lattices(
    steps: DataFrame, costs: DataFrame, num_blocks: int, substitution_cost: float
) -> DataFrame:
    """Run :func:`find_viterbi_path` for every ``passage_id`` and ``run_start``, with one task per block.

    ``steps`` has the ``token`` at each ``position``, and ``costs`` has the ``cost`` of each candidate ``reading`` of one
    to three ``written`` tokens. Both have a ``block`` column. Each task loads its costs first, then streams its steps.
    """

    def decode_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cost_lookup: dict[str, dict[str, float]] = {}

        def iter_tokens() -> Iterator[tuple]:
            for batch in batches:
                columns = (batch[name].tolist() for name in batch)
                for passage_id, run_start, written, reading, cost in zip(
                    *columns, strict=True
                ):
                    if reading:
                        cost_lookup.setdefault(written, {})[reading] = cost
                    else:
                        yield passage_id, run_start, written

        def build_lattice(rows: Iterable[tuple]) -> Iterator[LatticeStep]:
            last_token = bigram = ""
            for *_, token in rows:
                last_token, bigram, trigram = (
                    token,
                    f"{last_token} {token}",
                    f"{bigram} {token}",
                )
                yield LatticeStep(
                    token,
                    cost_lookup[token],
                    cost_lookup.get(bigram, {}),
                    cost_lookup.get(trigram, {}),
                )

        by_run = groupby(iter_tokens(), key=itemgetter(0, 1))
        runs = (
            (*run_key, *find_viterbi_path(build_lattice(rows), substitution_cost))
            for run_key, rows in by_run
        )
        while decoded := list(islice(runs, _RUNS_PER_BATCH)):
            yield pd.DataFrame(decoded)

    # Fill null ids, or pandas would convert the id columns to floats and lose precision.
    return (
        steps.selectExpr(
            "block", "passage_id", "run_start", "position", "token AS written"
        )
        .unionByName(costs, allowMissingColumns=True)
        .repartitionById(num_blocks, "block")
        .sortWithinPartitions(asc_nulls_first("passage_id"), "position")
        .fillna({"passage_id": 0, "run_start": 0, "reading": ""})
        .select("passage_id", "run_start", "written", "reading", "cost")
        .mapInPandas(
            decode_partition,
            "passage_id BIGINT, position INT, reading STRING, cost DOUBLE",
        )
    )
