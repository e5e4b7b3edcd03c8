"""Reference implementations of queries over free text and request logs."""

import math
from collections import Counter
from datetime import timedelta
from statistics import fmean

from tests.brute_force import (
    rank_by_score,
    group_by_key,
    ngrams,
    is_one_edit_apart,
    tokens,
)


def _perplexity(probabilities, weights=None):
    return math.exp(-fmean(map(math.log, probabilities), weights))


def _get_unique_requests(corpus):
    return {row["request_id"]: row for row in corpus.table("suggest_requests")}.values()


def _get_continuations(corpus, request):
    return corpus.ranked.get((request["w1"], request["w2"]), [])


def text_ngram_counts(corpus):
    tables = ("documents", "conversations", "benchmark")
    by_ngram = group_by_key(
        (words, table) for table in tables for words in corpus.prose_ngrams(table)
    )
    return [
        (" ".join(words), len(words), len(sources), len(set(sources)))
        for words, sources in by_ngram.items()
    ]


def passage_ngram_records(corpus):
    dated_passages = [row for row in corpus.rows("passages") if row[2] is not None]
    occurrences = (
        ((w, year), (page, book))
        for page, book, year, text in dated_passages
        for w in ngrams(tokens(text), 1, 2, 3)
    )
    for (words, year), locations in group_by_key(occurrences).items():
        yield " ".join(words), year, len(locations), len(set(locations)), len(
            {book for _, book in locations} - {None}
        )


def passage_scores(corpus):
    for passage_id, _, _, text in corpus.rows("passages"):
        scores = [corpus.score(*trigram) for trigram in corpus.good_ngrams(text, 3)]
        yield passage_id, len(scores), scores.count(0), math.fsum(
            math.log(score) for score in scores if score
        )


def heldout_perplexity(corpus):
    texts = [
        (-1 if year is None else year // 10 * 10, text)
        for _, _, year, text in corpus.rows("passages")
    ]
    in_vocab = (
        (decade, w)
        for decade, text in texts
        for w in corpus.good_ngrams(text, 3)
        if corpus.count(w[2])
    )
    for decade, trigrams in group_by_key(in_vocab).items():
        scores = [
            (corpus.ratios(*w)[0], corpus.bigram_score(*w[1:]), corpus.score(*w))
            for w in trigrams
        ]
        yield decade, len(trigrams), *map(_perplexity, zip(*scores, strict=True))


def heldout_coverage(corpus):
    texts_by_book = group_by_key(
        (book, text) for _, book, _, text in corpus.rows("passages") if book is not None
    )
    for book, texts in texts_by_book.items():
        row = [book, sum(len(tokens(text)) for text in texts)]
        for n in (1, 2, 3):
            is_covered = [
                corpus.count(*words) > 0
                for text in texts
                for words in corpus.good_ngrams(text, n)
            ]
            row += [len(is_covered), sum(is_covered)]
        yield row


def decade_cross_validation(corpus):
    for decade, held_out in corpus.decades.items():
        train = corpus.with_records(
            r
            for other, fold in corpus.decades.items()
            if other != decade
            for r in fold.records
        )
        if weights := held_out.of_order(3):
            scored = [
                (train.score(*words), total)
                for words, total in weights.items()
                if total and train.score(*words)
            ]
            unseen_count = sum(
                total for words, total in weights.items() if not train.count(*words)
            )
            zero_prob_count = sum(weights.values()) - sum(total for _, total in scored)
            perplexity = _perplexity(*zip(*scored, strict=True)) if scored else None
            yield decade, sum(
                weights.values()
            ), unseen_count, zero_prob_count, perplexity


def spelling_corrections(corpus):
    for passage_id, _, _, text in corpus.rows("passages"):
        for position, (a, b, word) in enumerate(ngrams(tokens(text), 3), start=3):
            if corpus.is_good(word) and not corpus.count(word):
                candidates = [
                    (w, p)
                    for _, w, p in corpus.ranked.get((a, b), ())
                    if p and is_one_edit_apart(word, w)
                ]
                yield from (
                    (passage_id, position, word, *best) for best in candidates[:1]
                )


def keystroke_savings(corpus):
    def count_keystrokes(a, b, word):
        for prefix_len in range(len(word)):
            if (
                word
                in [
                    other
                    for _, other, _ in corpus.ranked.get((a, b), ())
                    if other.startswith(word[:prefix_len])
                ][:3]
            ):
                return prefix_len + 1
        return len(word)

    for passage_id, _, _, text in corpus.rows("passages"):
        valid = [
            trigram
            for trigram in ngrams([None, None, *tokens(text)], 3)
            if corpus.is_good(trigram[2])
        ]
        yield passage_id, len(valid), sum(len(trigram[2]) for trigram in valid), sum(
            count_keystrokes(*trigram) for trigram in valid
        )


def gated_model_release(corpus):
    passages = corpus.rows("passages")
    books_by_ngram = group_by_key(
        (words, book)
        for _, book, _, text in passages
        for words in corpus.good_ngrams(text, 1, 2, 3)
    )
    candidate = corpus.with_records(
        [
            *corpus.records,
            *(
                (w, None, len(set(books) - {None}))
                for w, books in books_by_ngram.items()
            ),
        ]
    )
    labelled = [
        request
        for request in _get_unique_requests(corpus)
        if request["chosen"] is not None
    ]
    hits = [
        sum(model.best(r["w1"], r["w2"]) == r["chosen"] for r in labelled)
        for model in (corpus, candidate)
    ]
    released = candidate if hits[1] >= hits[0] else corpus
    return [
        (*context, word, p, *hits)
        for context, words in released.model.items()
        for word, p in words.items()
    ]


def backoff_suggestions(corpus):
    unigrams = [word for _, (word,), _ in rank_by_score(corpus.of_order(1))]
    successors = group_by_key(pair for _, pair, _ in rank_by_score(corpus.of_order(2)))
    for request in _get_unique_requests(corpus):
        suggestions = {}
        continuations = [word for _, word, _ in _get_continuations(corpus, request)]
        for order, words in (
            (3, continuations),
            (2, successors.get(request["w2"], ())),
            (1, unigrams),
        ):
            suggestions |= {
                word: order
                for word in words
                if word.startswith(request["typed"] or "") and word not in suggestions
            }
        for rank, suggestion in enumerate(list(suggestions.items())[:3], start=1):
            yield request["request_id"], rank, *suggestion


def stream_suggestions(corpus):
    for request in _get_unique_requests(corpus):
        matches = (
            (w, p)
            for _, w, p in _get_continuations(corpus, request)
            if w.startswith(request["typed"] or "")
        )
        yield request["request_id"], *next(matches, (None, None))


def suggestion_accuracy(corpus):
    labelled = [
        r
        for r in _get_unique_requests(corpus)
        if r["requested_at"] and r["chosen"] is not None
    ]
    for day, requests in group_by_key(
        (request["requested_at"].date(), request) for request in labelled
    ).items():
        ranks = [
            rank
            for r in requests
            for rank, word, _ in _get_continuations(corpus, r)
            if word == r["chosen"]
        ]
        covered_count = sum(
            bool(_get_continuations(corpus, request)) for request in requests
        )
        mrr = sum(1 / rank for rank in ranks) / len(requests)
        yield day, len(requests), covered_count, ranks.count(1), sum(
            rank <= 5 for rank in ranks
        ), mrr


def stream_hourly_coverage(corpus):
    timestamped = [
        request for request in _get_unique_requests(corpus) if request["requested_at"]
    ]
    by_hour = group_by_key(
        (request["requested_at"].replace(minute=0, second=0, microsecond=0), request)
        for request in timestamped
    )
    for hour, requests in by_hour.items():
        late_count = sum(
            r["arrived_at"] - r["requested_at"] > timedelta(minutes=10)
            for r in requests
        )
        yield hour, len(requests), sum(
            bool(_get_continuations(corpus, request)) for request in requests
        ), late_count


def stream_new_trigrams(corpus):
    for words, requests in group_by_key(
        ((r["w1"], r["w2"], r["chosen"]), r) for r in _get_unique_requests(corpus)
    ).items():
        if None not in words and corpus.accepts(words) and words not in corpus.counts:
            devices = {request["device_id"] for request in requests} - {None}
            yield *words, len(requests), len(devices), min(
                request["arrived_at"] for request in requests
            )


def personalised_suggestions(corpus):
    by_device_context = group_by_key(
        ((row["device_id"], row["w1"], row["w2"]), row)
        for row in _get_unique_requests(corpus)
    )
    for key, requests in by_device_context.items():
        choices = [
            row
            for row in requests
            if None not in key and corpus.is_good(row["chosen"] or "")
        ]
        for request in requests:
            history = Counter(
                row["chosen"]
                for row in choices
                if row["arrived_at"] < request["arrived_at"]
            )
            p = corpus.model.get(key[1:], {})
            matches = (
                word
                for word in {*p, *history}
                if word.startswith(request["typed"] or "")
            )
            scores = {
                word: (history[word] + 10.0 * p.get(word, 0)) / (history.total() + 10)
                for word in matches
            }
            yield request["request_id"], *(
                rank_by_score(scores)[0][1:] if scores else (None, None)
            )


def stream_personalised_suggestions(corpus):
    return personalised_suggestions(corpus)
