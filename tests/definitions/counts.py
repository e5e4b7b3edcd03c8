"""Reference implementations of queries over aggregated n-gram counts, overall and by year."""

import math
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations, count, takewhile

from tests.brute_force import (
    rank_by_score,
    group_by_key,
    latest_revisions,
    safe_divide,
    summed,
)


def ngram_counts(corpus):
    line_counts = Counter(words for words, _, _ in corpus.records)
    return [
        (" ".join(words), len(words), total, line_counts[words])
        for words, total in corpus.counts.items()
    ]


def stream_ngram_counts(corpus):
    return [row[:3] for row in ngram_counts(corpus)]


def corpus_total(corpus):
    return [(corpus.total,)]


def ngram_order_profile(corpus):
    for n in (1, 2, 3):
        totals = list(corpus.of_order(n).values())
        line_count = sum(len(words) == n for words, _, _ in corpus.records)
        yield n, line_count, len(totals), totals.count(1), sum(totals), max(
            totals, default=0
        )


def count_stage(corpus):
    c = corpus.count
    yield from (
        (f"{b} {a}", f"{c(b)} {c(a, b)}", corpus.total) for a, b in corpus.of_order(2)
    )
    yield from (
        (f"{z} {y} {x}", f"{c(x, y, z)} {c(y)} {c(x, y)}", corpus.total)
        for x, y, z in corpus.of_order(3)
    )


def vocabulary_table(corpus):
    ranked = rank_by_score(corpus.seen(1))
    for (rank, (word,), total), running_total in zip(
        ranked, accumulate(total for _, _, total in ranked), strict=True
    ):
        yield word, rank, total, total / corpus.total, running_total / corpus.total


def encoded_ngram_counts(corpus):
    ids = {
        word: rank
        for rank, (word,), total in rank_by_score(corpus.seen(1))
        if total >= 20
    }
    encoded = (
        ((*(ids.get(word, 0) for word in words), -1, -1)[:3], total)
        for words, total in corpus.counts.items()
    )
    return [
        (*key, len(totals), sum(totals))
        for key, totals in group_by_key(encoded).items()
    ]


def repaired_ngram_counts(corpus):
    repaired = corpus.of_order(3)
    for n in (2, 1):
        higher_order = [
            (words, total) for words, total in repaired.items() if len(words) == n + 1
        ]
        prefix_sums, suffix_sums = summed(
            (w[:-1], total) for w, total in higher_order
        ), summed((w[1:], total) for w, total in higher_order)
        repaired |= {
            w: max(corpus.counts[w], prefix_sums[w], suffix_sums[w])
            for w in (*corpus.of_order(n), *prefix_sums, *suffix_sums)
        }
    return [
        (" ".join(w), len(w), corpus.counts[w], total, w not in corpus.counts)
        for w, total in repaired.items()
    ]


def missing_subgrams(corpus):
    roles = {
        "middle": slice(1, 2),
        "last": slice(2, 3),
        "prefix": slice(0, 2),
        "suffix": slice(1, 3),
    }
    subgrams = (
        ((w[span], role), total)
        for w, total in corpus.of_order(3).items()
        for role, span in roles.items()
    )
    return [
        (" ".join(w), role, len(totals), sum(totals))
        for (w, role), totals in group_by_key(subgrams).items()
        if w not in corpus.counts
    ]


def count_order_violations(corpus):
    for words, total in corpus.counts.items():
        for side, subgram in (("prefix", words[:-1]), ("suffix", words[1:])):
            if subgram in corpus.counts and total > corpus.counts[subgram]:
                yield " ".join(words), side, " ".join(subgram), total, corpus.counts[
                    subgram
                ]


def good_turing_counts(corpus):
    for n in (1, 2, 3):
        count_of_counts = Counter(corpus.seen(n).values())
        total = sum(corpus.seen(n).values())
        for r, num_ngrams in count_of_counts.items():
            yield n, r, num_ngrams, (r + 1) * count_of_counts[
                r + 1
            ] / num_ngrams or None, r * num_ngrams / total


def stop_word_candidates(corpus):
    successors, predecessors = (
        Counter(pair[side] for pair in corpus.of_order(2)) for side in (0, 1)
    )
    neighbours = successors + predecessors
    ranked = sorted(
        neighbours, key=lambda word: (-neighbours[word], -corpus.count(word), word)
    )[:150]
    return [
        (rank, w, predecessors[w], successors[w], corpus.count(w))
        for rank, w in enumerate(ranked, start=1)
    ]


def middle_word_fillers(corpus):
    for context, fillers in group_by_key(
        ((a, c), (b, total)) for (a, b, c), total in corpus.seen(3).items()
    ).items():
        for rank, word, total in rank_by_score(dict(fillers))[:3]:
            yield *context, rank, word, total, total / sum(dict(fillers).values())


def similar_words(corpus):
    features = group_by_key(
        (a, (b, math.log1p(total))) for (a, b), total in corpus.seen(2).items()
    )
    vectors = {word: Counter(dict(values)) for word, values in features.items()}
    norms = {word: math.hypot(*vector.values()) for word, vector in vectors.items()}
    for word in {
        word for _, *pair in corpus.rows("word_pairs") for word in pair
    } & vectors.keys():
        dot_products = {
            other: sum(v * vectors[word][x] for x, v in vector.items())
            for other, vector in vectors.items()
        }
        cosines = {
            other: dot / norms[word] / norms[other]
            for other, dot in dot_products.items()
            if dot and other != word
        }
        for rank, other, _ in rank_by_score(
            {other: round(cosine, 9) for other, cosine in cosines.items()}
        )[:10]:
            yield word, rank, other, cosines[other]


def similar_word_pairs(corpus):
    successors = {
        word: set(next_words)
        for word, next_words in group_by_key(corpus.of_order(2)).items()
        if len(next_words) >= 5
    }
    for a, b in combinations(sorted(successors), 2):
        if (
            jaccard := len(successors[a] & successors[b])
            / len(successors[a] | successors[b])
        ) >= 0.4:
            yield a, b, jaccard


def yearly_ngram_frequency(corpus):
    year_totals = summed(
        ((len(words), year), total) for (words, year), total in corpus.yearly.items()
    )
    frequencies = {
        (words, year): safe_divide(total, year_totals[len(words), year])
        for (words, year), total in corpus.yearly.items()
    }
    for (words, year), total in corpus.yearly.items():
        moving_avg = (
            sum(
                frequencies.get((words, window_year), 0)
                for window_year in range(year - 3, year + 4)
            )
            / 7
        )
        yield " ".join(words), year, total, frequencies[words, year], moving_avg


def ngram_lifespans(corpus):
    for words, entries in group_by_key(
        (w, (year, total)) for (w, year), total in corpus.yearly.items() if total
    ).items():
        years = dict(entries)
        longest_streak = max(
            len(list(takewhile(years.__contains__, count(year)))) for year in years
        )
        yield " ".join(words), min(years), max(years), len(years), rank_by_score(years)[
            0
        ][1], longest_streak


def rising_words(corpus):
    for decade, current in corpus.decades.items():
        if (previous := corpus.decades.get(decade - 10)) and previous.total:
            growth_ratios = {
                w: Fraction(total + 1, previous.count(w) + 1)
                for (w,), total in current.seen(1).items()
                if total >= 20
            }
            for rank, word, ratio in rank_by_score(growth_ratios)[:20]:
                yield decade, rank, word, current.count(word), previous.count(
                    word
                ), float(ratio * previous.total / current.total)


def decade_collocations(corpus):
    for decade, subcorpus in corpus.decades.items():
        npmi = {
            (a, b): math.log(
                pair_count * subcorpus.total / subcorpus.count(a) / subcorpus.count(b)
            )
            / math.log(subcorpus.total / pair_count)
            for (a, b), pair_count in subcorpus.seen(2).items()
            if 5 <= pair_count < subcorpus.total
            and pair_count <= min(subcorpus.count(a), subcorpus.count(b))
        }
        for rank, pair, _ in rank_by_score(
            {pair: round(value, 9) for pair, value in npmi.items()}
        )[:100]:
            yield decade, *pair, subcorpus.count(*pair), npmi[pair], rank


def continuation_drift(corpus):
    continuations = (
        (w[:2], (w[2], year, total))
        for (w, year), total in corpus.yearly.items()
        if len(w) == 3
    )
    for context, rows in group_by_key(continuations).items():
        old, new = (
            summed((w, total) for w, year, total in rows if (year >= 1950) == is_recent)
            for is_recent in (False, True)
        )
        if min(old.total(), new.total()) >= 10:
            overlap = sum(
                min(old[word] / old.total(), new[word] / new.total()) for word in old
            )
            yield *context, old.total(), new.total(), rank_by_score(old)[0][
                1
            ], rank_by_score(new)[0][1], overlap


def yearly_counts_merge(corpus):
    merged = {key: (total, None) for key, total in corpus.yearly.items()}
    merged |= {
        key: (latest["new_count"], latest["revision_id"])
        for key, (latest, _) in latest_revisions(corpus).items()
    }
    return [
        (" ".join(words), year, *entry)
        for (words, year), entry in merged.items()
        if entry[0] is not None
    ]


def stream_revision_upsert(corpus):
    for latest, versions in latest_revisions(corpus).values():
        columns = (
            latest[name]
            for name in ("ngram", "pub_year", "revision_id", "issued_at", "new_count")
        )
        yield *columns, latest["new_count"] is None, versions


def hot_key_report(corpus):
    for role, n, offset in (
        ("first", 2, 0),
        ("second", 2, 1),
        ("context", 3, 0),
        ("suffix", 3, 1),
    ):
        key_counts = Counter(
            " ".join(words[offset : offset + n - 1]) for words in corpus.of_order(n)
        )
        key_stats = (
            (role, key, row_count, row_count / key_counts.total())
            for key, row_count in key_counts.items()
        )
        yield from (row for row in key_stats if row[-1] >= 0.001)
