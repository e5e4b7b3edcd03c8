"""Reference SQL for the queries in :mod:`gramloom.plans.evaluation`."""

from gramloom.plans.dataset_sql import (
    BIGRAM_SCORE,
    COUNTS,
    MODEL,
    RECORDS,
    REQUESTS,
    SCORED_WINDOWS,
    TOKENS,
    TRIGRAM_SCORE,
    counts,
    with_interpolation_counts,
)

PASSAGE_SCORES = f"""
    WITH {SCORED_WINDOWS}
    SELECT passage_id, count(q) AS windows, count(*) FILTER (q = 0) AS zero_windows,
           coalesce(sum(ln(nullif(q, 0))), 0) AS log_prob
    FROM passages LEFT JOIN scored USING (passage_id) GROUP BY passage_id"""

HELDOUT_PERPLEXITY = f"""
    WITH {SCORED_WINDOWS}
    SELECT coalesce(floor(pub_year / 10) * 10, -1)::INT AS decade, count(*) AS windows,
           exp(-avg(ln(n1 / c0))) AS unigram_ppl, exp(-avg(ln({BIGRAM_SCORE}))) AS bigram_ppl,
           exp(-avg(ln(q))) AS trigram_ppl
    FROM scored WHERE n1 > 0 GROUP BY ALL"""

HELDOUT_COVERAGE = f"""
    WITH {COUNTS}, {TOKENS},
    known AS (SELECT ngram FROM counts WHERE total > 0),
    starts AS (
        SELECT passage_id, token, word, word || ' ' || lead(word) OVER onward AS pair,
               pair || ' ' || lead(word, 2) OVER onward AS triple
        FROM (SELECT *, if(good, token, NULL) AS word FROM tokens)
        WINDOW onward AS (PARTITION BY passage_id ORDER BY position))
    SELECT book_id, count(token) AS tokens,
           count(word) AS words, count(*) FILTER (word IN (FROM known)) AS known_words,
           count(pair) AS pairs, count(*) FILTER (pair IN (FROM known)) AS known_pairs,
           count(triple) AS triples, count(*) FILTER (triple IN (FROM known)) AS known_triples
    FROM passages LEFT JOIN starts USING (passage_id) WHERE book_id IS NOT NULL GROUP BY book_id"""

DECADE_CROSS_VALIDATION = f"""
    WITH {RECORDS},
    training AS (
        SELECT fold, ngram, ngram_count
        FROM (SELECT DISTINCT decade AS fold FROM accepted) JOIN accepted ON decade != fold),
    {counts("training", "fold")},
    tested AS (SELECT decade AS corpus, w1, w2, w3, ngram_count FROM accepted WHERE n = 3 AND decade IS NOT NULL)
    SELECT corpus AS decade, sum(ngram_count)::BIGINT AS weight,
           sum(if(n3 = 0, ngram_count, 0))::BIGINT AS unseen_weight,
           sum(if(q = 0, ngram_count, 0))::BIGINT AS zero_weight,
           exp(-sum(ngram_count * ln(nullif(q, 0))) / nullif(weight - zero_weight, 0)) AS perplexity
    FROM (SELECT *, {TRIGRAM_SCORE} AS q FROM ({with_interpolation_counts("tested")})) GROUP BY corpus"""

SUGGESTION_ACCURACY = f"""
    WITH {MODEL}, {REQUESTS}
    SELECT make_timestamp(epoch_us(requested_at))::DATE AS day, count(*) AS requests, count(best.w3) AS covered,
           count(*) FILTER (m.rank = 1) AS top1, count(*) FILTER (m.rank <= 5) AS top5,
           avg(coalesce(1 / m.rank, 0)) AS mrr
    FROM requests r
    LEFT JOIN model m ON m.w1 = r.w1 AND m.w2 = r.w2 AND m.w3 = r.chosen
    LEFT JOIN (SELECT * FROM model WHERE rank = 1) best ON best.w1 = r.w1 AND best.w2 = r.w2
    WHERE requested_at IS NOT NULL AND chosen IS NOT NULL GROUP BY ALL"""
