"""Reference SQL for the queries in :mod:`gramloom.plans.stages`."""

from gramloom.plans.dataset_sql import (
    COUNTS,
    COUNT_LINE_ENTRIES,
    MODEL,
    TRIGRAM_SCORE,
    interpolate_sql,
    probability,
    safe_divide_sql,
    tokens,
    trim_sql,
    with_interpolation_counts,
)

_FIRST_PER_SUFFIX = (
    "firsts AS (SELECT * FROM model QUALIFY w1 = min(w1) OVER (PARTITION BY w2, w3))"
)

SPARSE_TRIGRAM_MODEL = f"""
    WITH {MODEL}, {_FIRST_PER_SUFFIX}
    SELECT w1, w2, min(w3) AS w3, p, (row_number() OVER (PARTITION BY w1, w2 ORDER BY p DESC))::INT AS rank
    FROM firsts GROUP BY w1, w2, p"""

COUNT_STAGE = f"""
    WITH {COUNTS},
    lines AS (
        SELECT b.w2 || ' ' || b.w1 AS line_key, coalesce(u.total, 0) || ' ' || b.total AS line_value
        FROM counts b LEFT JOIN counts u ON u.ngram = b.w2 WHERE b.n = 2
        UNION ALL
        SELECT concat_ws(' ', w3, w2, w1), concat_ws(' ', n3, c1, c2)
        FROM ({with_interpolation_counts("(SELECT * FROM counts WHERE n = 3)")}))
    SELECT *, coalesce((SELECT total FROM corpus_totals), 0) AS corpus_total FROM lines"""

_PAIRED_COUNT_LINES = f"""
    {COUNT_LINE_ENTRIES},
    paired AS (
        SELECT t.words[3] AS w1, t.words[2] AS w2, t.words[1] AS w3, s.numbers[1] AS n1, s.numbers[2] AS n2,
               t.numbers[1] AS n3, t.numbers[2] AS c1, t.numbers[3] AS c2,
               coalesce((SELECT nullif({trim_sql("arg_min(line, line_no)")}, '') FROM total_lines)::BIGINT, 1) AS c0
        FROM entries t JOIN entries s ON s.words = t.words[1:2] WHERE len(t.words) = 3)"""

PROBABILITY_STAGE = f"""
    WITH {_PAIRED_COUNT_LINES}
    SELECT w1, w2, w3, {probability(TRIGRAM_SCORE)} AS p FROM paired QUALIFY w1 = min(w1) OVER (PARTITION BY w2, w3)"""

_CAPPED_SCORE_SQL = interpolate_sql(
    "n3", "c2", interpolate_sql("n2", "c1", f"least(1, {safe_divide_sql('n1', 'c0')})")
)

PROBABILITY_STAGE_CAPPED = f"""
    WITH {_PAIRED_COUNT_LINES} SELECT w1, w2, w3, {probability(_CAPPED_SCORE_SQL)} AS p, n1 > c0 AS capped FROM paired"""

ORDER_STAGE = rf"""
    WITH parsed AS (
        SELECT parts[1] AS w1, parts[2] AS w2, parts[3] AS w3, try_cast(parts[4] AS DOUBLE) AS p
        FROM (SELECT {trim_sql("line")} AS text, {tokens("text")} AS parts FROM probability_lines)
        WHERE len(string_split(text, chr(9))) = 2
          AND regexp_full_match(parts[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
    SELECT row_number() OVER (ORDER BY w1 || ' ' || w2, p DESC) AS position, w1, w2, min(w3) AS w3, p
    FROM parsed WHERE isfinite(p) GROUP BY w1, w2, p"""

STAGE_RECORD_REPORT = f"""
    WITH {MODEL}, {_FIRST_PER_SUFFIX},
    sizes AS (
        SELECT [(SELECT count(*) FROM ngram_lines), (SELECT count(*) FROM counts WHERE n > 1),
                (SELECT count(*) FROM firsts), (SELECT count(*) FROM (SELECT DISTINCT w1, w2, p FROM firsts))] AS flow)
    SELECT unnest(['count', 'probability', 'order']) AS stage, unnest(flow[1:3]) AS records_in,
           unnest(flow[2:4]) AS records_out
    FROM sizes"""
