"""Reference SQL for the queries in :mod:`gramloom.plans.history`."""

from gramloom.plans.dataset_sql import (
    DECADE_COUNTS,
    MODEL_FROM_COUNTS,
    RECORDS,
    LATEST_REVISIONS,
    counts,
    safe_divide_sql,
)

_YEARLY_COUNTS = f"""{RECORDS},
    yearly AS (
        SELECT ngram, n, pub_year, sum(ngram_count)::BIGINT AS total
        FROM accepted WHERE pub_year IS NOT NULL GROUP BY ALL)"""

YEARLY_NGRAM_FREQUENCY = f"""
    WITH {_YEARLY_COUNTS}
    SELECT ngram, pub_year, total, share,
           sum(share) OVER (PARTITION BY ngram ORDER BY pub_year RANGE BETWEEN 3 PRECEDING AND 3 FOLLOWING) / 7
               AS smoothed
    FROM (SELECT *, {safe_divide_sql("total", "sum(total) OVER (PARTITION BY n, pub_year)")} AS share FROM yearly)"""

NGRAM_LIFESPANS = f"""
    WITH {_YEARLY_COUNTS},
    active AS (
        SELECT *, pub_year - row_number() OVER (PARTITION BY ngram ORDER BY pub_year) AS run
        FROM yearly WHERE total > 0)
    SELECT ngram, min(pub_year) AS first_year, max(pub_year) AS last_year, count(*)::INT AS active_years,
           first(pub_year ORDER BY total DESC, pub_year) AS peak_year, max(run_length)::INT AS longest_run
    FROM (SELECT *, count(*) OVER (PARTITION BY ngram, run) AS run_length FROM active) GROUP BY ngram"""

RISING_WORDS = f"""
    WITH {DECADE_COUNTS},
    compared AS (
        SELECT c.corpus AS decade, c.ngram AS word, c.total, coalesce(earlier.total, 0) AS previous_total,
               (c.total + 1) / (previous_total + 1) * b.total / a.total AS growth,
               ((c.total + 1)::HUGEINT << 80) // (previous_total + 1) AS rise
        FROM counts c
        LEFT JOIN counts earlier ON earlier.ngram = c.ngram AND earlier.corpus = c.corpus - 10
        JOIN corpus_totals a ON a.corpus = c.corpus
        JOIN corpus_totals b ON b.corpus = c.corpus - 10
        WHERE c.n = 1 AND c.total >= 20 AND b.total > 0)
    SELECT decade, (row_number() OVER (PARTITION BY decade ORDER BY rise DESC, word))::INT AS rank, word, total,
           previous_total, growth
    FROM compared QUALIFY rank <= 20"""

DECADE_COLLOCATIONS = f"""
    WITH {DECADE_COUNTS},
    scored AS (
        SELECT c.corpus AS decade, c.w1, c.w2, c.total AS pair_total,
               ln(c.total::DOUBLE * t.total / (a.total::DOUBLE * b.total)) / ln(t.total / c.total) AS npmi
        FROM counts c
        JOIN counts a ON a.corpus = c.corpus AND a.ngram = c.w1
        JOIN counts b ON b.corpus = c.corpus AND b.ngram = c.w2
        JOIN corpus_totals t ON t.corpus = c.corpus
        WHERE c.n = 2 AND c.total >= 5 AND c.total < t.total AND a.total >= c.total AND b.total >= c.total)
    SELECT *, (row_number() OVER (PARTITION BY decade ORDER BY round(npmi, 9) DESC, w1, w2))::INT AS rank
    FROM scored QUALIFY rank <= 100"""

CONTINUATION_DRIFT = f"""
    WITH {RECORDS},
    periods AS (
        SELECT w1, w2, w3, sum(if(pub_year < 1950, ngram_count, 0)) AS older,
               sum(if(pub_year >= 1950, ngram_count, 0)) AS newer
        FROM accepted WHERE n = 3 AND pub_year IS NOT NULL GROUP BY ALL),
    contexts AS (
        SELECT w1, w2, sum(older)::BIGINT AS old_total, sum(newer)::BIGINT AS new_total
        FROM periods GROUP BY ALL HAVING old_total >= 10 AND new_total >= 10)
    SELECT w1, w2, old_total, new_total, first(w3 ORDER BY older DESC, w3) AS old_best,
           first(w3 ORDER BY newer DESC, w3) AS new_best, sum(least(older / old_total, newer / new_total)) AS overlap
    FROM periods JOIN contexts USING (w1, w2) GROUP BY ALL"""

YEARLY_COUNTS_MERGE = f"""
    WITH {_YEARLY_COUNTS}, {LATEST_REVISIONS}
    SELECT ngram, pub_year, total, NULL::BIGINT AS revision_id FROM yearly ANTI JOIN winners USING (ngram, pub_year)
    UNION ALL
    SELECT ngram, pub_year, new_count, revision_id FROM winners WHERE new_count IS NOT NULL"""

BEST_CONTINUATION_CHANGES = f"""
    WITH {RECORDS}, {LATEST_REVISIONS},
    editions AS (
        SELECT 'old' AS edition, ngram, ngram_count FROM accepted
        UNION ALL SELECT 'new', ngram, ngram_count FROM accepted ANTI JOIN winners USING (ngram, pub_year)
        UNION ALL SELECT 'new', ngram, new_count FROM winners WHERE new_count >= 0),
    {counts("editions", "edition")}, {MODEL_FROM_COUNTS}
    SELECT w1, w2, min(w3) FILTER (corpus = 'old') AS old_w3, min(w3) FILTER (corpus = 'new') AS new_w3
    FROM model WHERE rank = 1 GROUP BY w1, w2 HAVING old_w3 IS DISTINCT FROM new_w3"""
