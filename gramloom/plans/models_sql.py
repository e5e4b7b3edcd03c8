"""Reference SQL for the queries in :mod:`gramloom.plans.models`."""

from gramloom.plans.dataset_sql import (
    BIGRAM_SCORE,
    COUNTS,
    DECADE_COUNTS,
    MODEL,
    MODEL_FROM_COUNTS,
    counts,
    prose_ngrams,
    records,
    weight_sql,
    with_interpolation_counts,
)

_SELECT_RANKED_MODEL = "SELECT w1, w2, w3, p, rank FROM model"

TRIGRAM_MODEL = f"WITH {MODEL} {_SELECT_RANKED_MODEL}"

TRIGRAM_MODEL_DROP_MISSING = f"WITH {MODEL} {_SELECT_RANKED_MODEL} WHERE has_context"

TRIGRAM_MODEL_BY_OCCURRENCES = f"""
    WITH {records("if(len(fields) = 5, fields[3], NULL)")}, {counts()}, {MODEL_FROM_COUNTS} {_SELECT_RANKED_MODEL}"""

DOCUMENT_TRIGRAM_MODEL = f"""
    WITH {prose_ngrams("(SELECT 1 AS source, text FROM documents)")}, {counts("occurrences")}, {MODEL_FROM_COUNTS}
    {_SELECT_RANKED_MODEL}"""

DECADE_TRIGRAM_MODELS = f"""
    WITH {DECADE_COUNTS}, {MODEL_FROM_COUNTS} SELECT corpus AS decade, w1, w2, w3, p, rank FROM model"""

ONE_TRIGRAM_PER_SUFFIX = f"""
    WITH {MODEL} SELECT w1, w2, w3, p FROM model QUALIFY w1 = min(w1) OVER (PARTITION BY w2, w3)"""

ONE_TRIGRAM_PER_TIE = (
    f"WITH {MODEL} SELECT w1, w2, min(w3) AS w3, p FROM model GROUP BY w1, w2, p"
)

TRIGRAM_COMPONENTS = f"""
    WITH {MODEL}
    SELECT w1, w2, w3, n1, n2, n3, c0, c1, c2, {weight_sql("n2")} AS k2, {weight_sql("n3")} AS k3,
           n3 / nullif(c2, 0) AS trigram_ratio, n2 / nullif(c1, 0) AS bigram_ratio, n1 / nullif(c0, 0) AS unigram_ratio,
           coalesce(k3 * trigram_ratio + (1 - k3) * k2 * bigram_ratio + (1 - k3) * (1 - k2) * unigram_ratio, 0) AS p
    FROM model"""

BIGRAM_MODEL = f"""
    WITH {COUNTS},
    scored AS (
        SELECT w2 AS w1, w3 AS w2, n2 AS pair_total, n1 AS next_total, if(c0 = 0 OR c1 = 0, 0, {BIGRAM_SCORE}) AS p
        FROM ({with_interpolation_counts("(SELECT corpus, '' AS w1, words[1] AS w2, words[2] AS w3 FROM counts WHERE n = 2)")}))
    SELECT *, (row_number() OVER (PARTITION BY w1 ORDER BY p DESC, w2))::INT AS rank FROM scored"""

GOOD_TURING_COUNTS = f"""
    WITH {COUNTS}, spectrum AS (SELECT n, total AS r, count(*) AS ngrams FROM counts WHERE total > 0 GROUP BY ALL)
    SELECT n, r, ngrams,
           (r + 1) * (SELECT ngrams FROM spectrum above WHERE above.n = s.n AND above.r = s.r + 1) / ngrams AS adjusted,
           r * ngrams / sum(r * ngrams) OVER (PARTITION BY n) AS mass_share
    FROM spectrum s"""

KNESER_NEY_MODEL = f"""
    WITH {COUNTS},
    trigrams AS (SELECT * FROM counts WHERE n = 3 AND total > 0),
    pairs AS (SELECT w2, w3, count(*) AS preceders FROM trigrams GROUP BY ALL),
    lower_order AS (
        SELECT w2, w3,
               (preceders - 0.75 + 0.75 * count(*) OVER middle * count(*) OVER (PARTITION BY w3) / count(*) OVER ())
               / sum(preceders) OVER middle AS lower_p
        FROM pairs WINDOW middle AS (PARTITION BY w2))
    SELECT w1, w2, w3, lower_p, (total - 0.75 + 0.75 * count(*) OVER context * lower_p) / sum(total) OVER context AS p
    FROM trigrams JOIN lower_order USING (w2, w3) WINDOW context AS (PARTITION BY w1, w2)"""

PRUNED_TRIGRAM_MODEL = f"""
    WITH {MODEL}
    SELECT w1, w2, w3, p, CASE WHEN p > 0 AND {BIGRAM_SCORE} > 0 THEN n3 * ln(p / {BIGRAM_SCORE}) END AS gain
    FROM model WHERE gain >= 5"""


def _higher_order_sql(lower_order_cte: str, n: int) -> str:
    return f"""
        SELECT c.ngram, c.n, c.total - 0.5 AS part, sum(c.total) OVER (PARTITION BY h.ngram)::BIGINT AS whole,
               h.ngram AS history, s.part AS shorter_part, s.whole AS shorter_whole
        FROM counts c JOIN {lower_order_cte} h ON h.ngram = array_to_string(c.words[:-2], ' ')
                      JOIN {lower_order_cte} s ON s.ngram = array_to_string(c.words[2:], ' ')
        WHERE c.n = {n} AND c.total > 0"""


BACKOFF_MODEL = f"""
    WITH {COUNTS},
    unigrams AS (
        SELECT ngram, n, total AS part, sum(total) OVER ()::BIGINT AS whole FROM counts WHERE n = 1 AND total > 0),
    bigrams AS ({_higher_order_sql("unigrams", 2)}),
    trigrams AS ({_higher_order_sql("bigrams", 3)}),
    entries AS (FROM unigrams UNION ALL BY NAME FROM bigrams UNION ALL BY NAME FROM trigrams),
    histories AS (
        SELECT history AS ngram, (whole - sum(part)) / whole AS spare,
               (shorter_whole - sum(shorter_part)) / shorter_whole AS shorter_spare
        FROM entries GROUP BY history, whole, shorter_whole)
    SELECT ngram, n, part / whole AS p,
           CASE WHEN n < 3 THEN if(shorter_spare >= 1e-9, spare / shorter_spare, 1) END AS backoff
    FROM entries LEFT JOIN histories USING (ngram)"""
