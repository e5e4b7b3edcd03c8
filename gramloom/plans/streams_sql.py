"""Reference SQL for the results of the :mod:`gramloom.plans.streams` queries after the full stream is processed."""

from gramloom.plans.dataset_sql import (
    COUNTS,
    MODEL,
    REQUESTS,
    LATEST_REVISIONS,
    is_good,
)

FINAL_NGRAM_COUNTS = f"WITH {COUNTS} SELECT ngram, n, total FROM counts"

BEST_NEXT_WORDS = f"WITH {MODEL} SELECT w1, w2, w3, p FROM model WHERE rank = 1"

CURRENT_REVISIONS = f"""
    WITH {LATEST_REVISIONS}
    SELECT ngram, pub_year, revision_id, make_timestamp(epoch_us(issued_at)) AS issued_at, new_count,
           new_count IS NULL AS withdrawn, versions
    FROM winners"""

ANSWERED_REQUESTS = f"""
    WITH {MODEL}, {REQUESTS}
    SELECT request_id, arg_min(w3, rank) AS suggestion, max(p) AS p
    FROM requests r LEFT JOIN model m ON m.w1 = r.w1 AND m.w2 = r.w2 AND starts_with(m.w3, coalesce(typed, ''))
    GROUP BY request_id"""

HOURLY_COVERAGE = f"""
    WITH {MODEL}, {REQUESTS}
    SELECT date_trunc('hour', make_timestamp(epoch_us(requested_at))) AS hour_start, count(*) AS requests,
           count(w3) AS covered, count(*) FILTER (arrived_at > requested_at + INTERVAL 10 MINUTES) AS late
    FROM requests LEFT JOIN (SELECT * FROM model WHERE rank = 1) USING (w1, w2)
    WHERE requested_at IS NOT NULL GROUP BY ALL"""

NEW_TRIGRAMS = f"""
    WITH {COUNTS}, {REQUESTS}
    SELECT w1, w2, chosen AS w3, count(*) AS requests, count(DISTINCT device_id) AS devices,
           make_timestamp(epoch_us(min(arrived_at))) AS first_arrival
    FROM (SELECT *, w1 || ' ' || w2 || ' ' || chosen AS written FROM requests)
    WHERE {is_good("written")} AND written NOT IN (SELECT ngram FROM counts) GROUP BY ALL"""
