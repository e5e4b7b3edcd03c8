"""Reference implementations of queries that build a language model or use one to predict words and phrases."""

import math
from collections import Counter
from fractions import Fraction

from tests.brute_force import (
    Corpus,
    rank_by_score,
    group_by_key,
    latest_revisions,
    parse_line,
    summed,
    interpolation_weight,
)


def _rows(corpus):
    return [
        (*context, word, p)
        for context, words in corpus.model.items()
        for word, p in words.items()
    ]


def _min_row_per_key(rows, *columns):
    return [
        min(group)
        for group in group_by_key(
            (tuple(row[column] for column in columns), row) for row in rows
        ).values()
    ]


def trigram_model(corpus):
    return [
        (*context, word, p, rank)
        for context, ranked in corpus.ranked.items()
        for rank, word, p in ranked
    ]


def ranked_continuations(corpus):
    return trigram_model(corpus)


def trigram_model_drop_missing(corpus):
    return [
        row
        for row in trigram_model(corpus)
        if row[:2] in corpus.counts and row[1:2] in corpus.counts
    ]


def trigram_model_by_occurrences(corpus):
    split_lines = (
        (line or "").rstrip("\t").split("\t")
        for _, _, line in corpus.rows("ngram_lines")
    )
    return trigram_model(
        corpus.with_records(
            parse_line(f"{f[0]}\t{f[2]}") for f in split_lines if len(f) == 5
        )
    )


def document_trigram_model(corpus):
    return trigram_model(
        Corpus(
            corpus.folder,
            [(words, None, 1) for words in corpus.prose_ngrams("documents")],
        )
    )


def one_trigram_per_suffix(corpus):
    return _min_row_per_key(_rows(corpus), 1, 2)


def one_trigram_per_tie(corpus):
    return _min_row_per_key(_rows(corpus), 0, 1, 3)


def sparse_trigram_model(corpus):
    by_context = group_by_key(
        (row[:2], row[2:])
        for row in _min_row_per_key(one_trigram_per_suffix(corpus), 0, 1, 3)
    )
    return [
        (*context, word, p, rank)
        for context, words in by_context.items()
        for rank, word, p in rank_by_score(dict(words))
    ]


def stage_record_report(corpus):
    higher_order = [*corpus.of_order(2), *corpus.of_order(3)]
    tables = (
        corpus.rows("ngram_lines"),
        higher_order,
        one_trigram_per_suffix(corpus),
        sparse_trigram_model(corpus),
    )
    row_counts = [len(table) for table in tables]
    return zip(
        ("count", "probability", "order"), row_counts, row_counts[1:], strict=False
    )


def sparse_model_loss(corpus):
    retained_trigrams = {row[:3] for row in one_trigram_per_suffix(corpus)}
    for context, ranked in corpus.ranked.items():
        dropped_probs = [
            p for _, word, p in ranked if (*context, word) not in retained_trigrams
        ]
        best_retained = next(
            (word for _, word, _ in ranked if (*context, word) in retained_trigrams),
            None,
        )
        if dropped_probs:
            yield *context, len(ranked), len(dropped_probs), sum(dropped_probs), ranked[
                0
            ][1], best_retained


def trigram_components(corpus):
    for a, b, c, p in _rows(corpus):
        n1, n2, n3 = corpus.count(c), corpus.count(b, c), corpus.count(a, b, c)
        c0, c1, c2 = corpus.total, corpus.count(b), corpus.count(a, b)
        ratios = (
            count / total if total else None
            for count, total in ((n3, c2), (n2, c1), (n1, c0))
        )
        yield a, b, c, n1, n2, n3, c0, c1, c2, interpolation_weight(
            n2
        ), interpolation_weight(n3), *ratios, p


def bigram_model(corpus):
    for context, next_words in group_by_key(corpus.of_order(2)).items():
        scores = {
            word: corpus.bigram_score(context, word) * bool(corpus.count(context))
            for word in next_words
        }
        for rank, word, p in rank_by_score(scores):
            yield context, word, corpus.count(context, word), corpus.count(
                word
            ), p, rank


def decade_trigram_models(corpus):
    return [
        (decade, *row)
        for decade, subcorpus in corpus.decades.items()
        for row in trigram_model(subcorpus)
    ]


def pruned_trigram_model(corpus):
    for a, b, c, p in _rows(corpus):
        bigram_prob = corpus.bigram_score(b, c)
        if (
            p
            and bigram_prob
            and (gain := corpus.count(a, b, c) * math.log(p / bigram_prob)) >= 5
        ):
            yield a, b, c, p, gain


def kneser_ney_model(corpus):
    trigrams = corpus.seen(3)
    continuation_counts = Counter(words[1:] for words in trigrams)
    successors, predecessors = (
        Counter(pair[side] for pair in continuation_counts) for side in (0, 1)
    )
    middle_counts = Counter(words[1] for words in trigrams)
    context_types = Counter(words[:2] for words in trigrams)
    context_totals = summed((words[:2], total) for words, total in trigrams.items())
    for (a, b, c), total in trigrams.items():
        bigram_prob = (
            continuation_counts[b, c]
            - 0.75
            + 0.75 * successors[b] * predecessors[c] / len(continuation_counts)
        ) / middle_counts[b]
        yield a, b, c, bigram_prob, (
            total - 0.75 + 0.75 * context_types[a, b] * bigram_prob
        ) / context_totals[a, b]


def backoff_model_export(corpus):
    p = {
        words: Fraction(total, corpus.total) for words, total in corpus.seen(1).items()
    }
    for n in (2, 3):
        valid_counts = {
            words: total
            for words, total in corpus.seen(n).items()
            if words[1:] in p and words[:-1] in p
        }
        context_totals = summed(
            (words[:-1], total) for words, total in valid_counts.items()
        )
        p |= {
            words: (total - Fraction(1, 2)) / context_totals[words[:-1]]
            for words, total in valid_counts.items()
        }
    extensions = group_by_key((words[:-1], words) for words in p)
    for words in p:
        residual, lower_order_residual = (
            1 - sum(p[ngram[offset:]] for ngram in extensions.get(words, ()))
            for offset in (0, 1)
        )
        backoff = (
            residual / lower_order_residual if lower_order_residual >= 1e-9 else 1.0
        )
        yield " ".join(words), len(words), float(p[words]), (
            float(backoff) if len(words) < 3 else None
        )


def context_probability_mass(corpus):
    for context, words in corpus.model.items():
        mass, num_over_one = sum(words.values()), sum(
            p > 1.000001 for p in words.values()
        )
        perplexity = (
            math.exp(-sum(p / mass * math.log(p / mass) for p in words.values() if p))
            if mass
            else None
        )
        yield *context, len(words), mass, max(words.values()), num_over_one, perplexity


def top_continuations(corpus):
    return [
        (*context, *entry, len(ranked))
        for context, ranked in corpus.ranked.items()
        for entry in ranked[:5]
    ]


def stream_model_refresh(corpus):
    return [(*context, *ranked[0][1:]) for context, ranked in corpus.ranked.items()]


def word_pair_report(corpus):
    for pair in corpus.rows("word_pairs"):
        yield from (
            (*pair, *entry)
            for entry in corpus.ranked.get(pair[1:], [(0, None, None)])[:5]
        )


def completion_index(corpus):
    for context, ranked in corpus.ranked.items():
        for prefix, words in group_by_key(
            (p, w) for _, w, _ in ranked for p in {w[:size] for size in range(4)}
        ).items():
            yield *context, prefix, len(words), words[:3]


def greedy_phrase_completion(corpus):
    for context in corpus.model:
        words, probability = context, 1.0
        while (
            len(words) < 10
            and (best := corpus.ranked.get(words[-2:], [(0, None, 0)])[0])[2]
        ):
            words = (*words, best[1])
            probability = probability * best[2]
        if words != context:
            yield *context, " ".join(words[2:]), len(words) - 2, probability


def beam_phrase_completion(corpus):
    for pair in corpus.rows("word_pairs"):
        beam = [(1, pair[1:], 1.0)]
        for _ in range(4):
            candidates = (
                (words, path_prob, step)
                for _, words, path_prob in beam
                for step in corpus.ranked.get(words[-2:], ())
            )
            beam = rank_by_score(
                {
                    (*words, word): path_prob * p
                    for words, path_prob, (_, word, p) in candidates
                    if p
                }
            )[:5]
        yield from (
            (pair[0], rank, " ".join(words[2:]), probability)
            for rank, words, probability in beam
        )


def best_continuation_changes(corpus):
    revised = {
        key: latest["new_count"]
        for key, (latest, _) in latest_revisions(corpus).items()
    }
    unchanged = [record for record in corpus.records if record[:2] not in revised]
    updated = corpus.with_records(
        [
            *unchanged,
            *((*key, total) for key, total in revised.items() if (total or 0) >= 0),
        ]
    )
    changes = (
        (*context, corpus.best(*context), updated.best(*context))
        for context in {*corpus.model, *updated.model}
    )
    return [row for row in changes if row[2] != row[3]]
