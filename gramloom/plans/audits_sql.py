"""Reference SQL for the queries in :mod:`gramloom.plans.audits`."""

from gramloom.plans.dataset_sql import (
    COUNTS,
    COUNT_LINE_ENTRIES,
    MODEL,
    RECORDS,
    is_good,
)

STRICT_COUNT_CHECK = f"""
    WITH {RECORDS}
    SELECT source_file, record_no, count_text, count(*) AS copies FROM records
    WHERE n <= 3 AND NOT (regexp_full_match(count_text, '[+-]?[0-9]+') AND try_cast(count_text AS INT) IS NOT NULL)
    GROUP BY ALL"""

LINE_VERDICTS = f"""
    WITH {RECORDS}
    SELECT source_file, record_no, ngram, n, pub_year, ngram_count,
           CASE WHEN line IS NULL THEN 'null_line'
                WHEN n > 3 THEN 'too_long'
                WHEN ngram_count IS NULL THEN 'bad_count'
                WHEN list_has_any(words, (SELECT list(word) FROM stop_words)) THEN 'stop_word'
                WHEN NOT list_bool_and([regexp_full_match(piece, '[א-ת]+') FOR piece IN words]) THEN 'bad_word'
                ELSE 'accepted' END AS verdict
    FROM records"""

LINE_REJECTION_REPORT = f"SELECT source_file, verdict, count(*) AS line_count FROM ({LINE_VERDICTS}) GROUP BY ALL"

LOCAL_AGGREGATION_REPORT = f"""
    WITH {RECORDS}
    SELECT source_file, count(*) AS line_count, count(DISTINCT ngram) AS ngrams, line_count / ngrams AS reduction
    FROM accepted GROUP BY source_file"""

REPEATED_RECORD_REPORT = f"""
    WITH {RECORDS}
    SELECT ngram, pub_year, count(*) AS line_count, count(*) FILTER (copy_no = 1) AS records,
           sum(ngram_count)::BIGINT AS total, sum(if(copy_no > 1, ngram_count, 0))::BIGINT AS excess
    FROM (SELECT *, row_number() OVER (PARTITION BY source_file, record_no) AS copy_no FROM accepted)
    WHERE pub_year IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

# Hebrew presentation forms never recompose, so NFC (which DuckDB supports) decomposes them the same way as NFD.
POINTED_WORD_RECOVERY = rf"""
    WITH {RECORDS},
    plain AS (
        SELECT ngram AS written, ngram_count,
               regexp_replace(nfc_normalize(ngram), '[\x{{0591}}-\x{{05C7}}\x{{200E}}\x{{200F}}\x{{FEFF}}]', '', 'g')
                   AS bare
        FROM records WHERE ngram_count IS NOT NULL)
    SELECT bare AS ngram, count(DISTINCT written) FILTER (written != bare) AS spellings,
           (sum(ngram_count) FILTER (written != bare))::BIGINT AS recovered, sum(ngram_count)::BIGINT AS total
    FROM plain WHERE {is_good("bare")} GROUP BY bare HAVING spellings > 0"""

STOP_WORD_IMPACT = f"""
    WITH {RECORDS},
    lines AS (
        SELECT ngram, ngram_count, list_intersect(words, (SELECT list(word) FROM stop_words)) AS held FROM records
        WHERE ngram_count IS NOT NULL AND regexp_full_match(ngram, '[א-ת]+( [א-ת]+){{0,2}}'))
    SELECT word, count(DISTINCT ngram) AS ngrams, coalesce(sum(ngram_count), 0)::BIGINT AS removed,
           coalesce(sum(ngram_count) FILTER (len(held) = 1), 0)::BIGINT AS regained
    FROM (SELECT DISTINCT word FROM stop_words) LEFT JOIN (SELECT *, unnest(held) AS word FROM lines) USING (word)
    GROUP BY word"""

STOP_WORD_CANDIDATES = f"""
    WITH {COUNTS},
    firsts AS (SELECT w1 AS word, count(*) AS followers FROM counts WHERE n = 2 GROUP BY w1),
    seconds AS (SELECT w2 AS word, count(*) AS predecessors FROM counts WHERE n = 2 GROUP BY w2),
    neighbours AS (
        SELECT word, coalesce(predecessors, 0) AS predecessors, coalesce(followers, 0) AS followers,
               coalesce(total, 0) AS total
        FROM firsts FULL JOIN seconds USING (word) LEFT JOIN counts ON ngram = word)
    SELECT (row_number() OVER (ORDER BY predecessors + followers DESC, total DESC, word))::INT AS rank, *
    FROM neighbours QUALIFY rank <= 150"""

MISSING_SUBGRAMS = f"""
    WITH {COUNTS},
    needs AS (
        SELECT unnest([w2, w3, w1 || ' ' || w2, w2 || ' ' || w3]) AS ngram,
               unnest(['middle', 'last', 'prefix', 'suffix']) AS role, total
        FROM counts WHERE n = 3)
    SELECT ngram, role, count(*) AS trigrams, sum(total)::BIGINT AS weight
    FROM needs WHERE ngram NOT IN (SELECT ngram FROM counts) GROUP BY ALL"""

COUNT_ORDER_VIOLATIONS = f"""
    WITH {COUNTS},
    sides AS (
        SELECT ngram, unnest(['prefix', 'suffix']) AS side,
               unnest([array_to_string(words[:-2], ' '), array_to_string(words[2:], ' ')]) AS subgram, total
        FROM counts WHERE n > 1)
    SELECT s.*, c.total AS subgram_total FROM sides s JOIN counts c ON c.ngram = s.subgram WHERE s.total > c.total"""

COUNT_LINE_CONFLICTS = f"""
    WITH {COUNT_LINE_ENTRIES},
    claims AS (
        SELECT unnest([words[-2], words[-1] || ' ' || words[-2]]) AS ngram, unnest(numbers[-2:]) AS claimed
        FROM entries)
    SELECT ngram, count(*) AS mentions, min(claimed) AS smallest, max(claimed) AS largest
    FROM claims GROUP BY ngram HAVING count(DISTINCT claimed) > 1"""

CONTEXT_PROBABILITY_MASS = f"""
    WITH {MODEL}
    SELECT w1, w2, count(*) AS continuations, sum(p) AS mass, max(p) AS top_p,
           count(*) FILTER (p > 1.000001) AS over_one, exp(-sum(part * ln(part))) AS branching
    FROM (SELECT *, nullif(p, 0) / sum(p) OVER (PARTITION BY w1, w2) AS part FROM model) GROUP BY w1, w2"""

SPARSE_MODEL_LOSS = f"""
    WITH {MODEL}
    SELECT w1, w2, count(*) AS continuations, count(*) FILTER (is_lost) AS lost, sum(p) FILTER (is_lost) AS lost_mass,
           arg_min(w3, rank) AS best_w3, arg_min(w3, rank) FILTER (NOT is_lost) AS kept_best_w3
    FROM (SELECT *, w1 > min(w1) OVER (PARTITION BY w2, w3) AS is_lost FROM model) GROUP BY w1, w2 HAVING lost > 0"""

HOT_KEY_REPORT = f"""
    WITH {COUNTS},
    keyed AS (
        SELECT IF(n = 2, 'first', 'context') AS role, array_to_string(words[:-2], ' ') AS ngram FROM counts WHERE n > 1
        UNION ALL
        SELECT IF(n = 2, 'second', 'suffix'), array_to_string(words[2:], ' ') FROM counts WHERE n > 1)
    SELECT role, ngram, count(*) AS ngrams, count(*) / sum(count(*)) OVER (PARTITION BY role) AS share
    FROM keyed GROUP BY role, ngram QUALIFY share >= 0.001::DOUBLE"""
