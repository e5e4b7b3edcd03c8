"""Reference SQL for the queries in :mod:`gramloom.plans.serving`."""

from gramloom.plans.dataset_sql import COUNTS, MODEL, REQUESTS, is_good

TOP_CONTINUATIONS = f"""
    WITH {MODEL}
    SELECT w1, w2, rank, w3, p, count(*) OVER (PARTITION BY w1, w2) AS candidates FROM model QUALIFY rank <= 5"""

WORD_PAIR_REPORT = f"""
    WITH {MODEL}
    SELECT pair_id, w1, w2, coalesce(rank, 0) AS rank, w3, p
    FROM word_pairs LEFT JOIN (SELECT * FROM model WHERE rank <= 5) USING (w1, w2)"""

COMPLETION_INDEX = f"""
    WITH {MODEL}
    SELECT w1, w2, left(w3, letters) AS prefix, count(*) AS candidates, list(w3 ORDER BY rank)[1:3] AS words
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS letters FROM model) WHERE letters <= length(w3) GROUP BY ALL"""

BACKOFF_SUGGESTIONS = f"""
    WITH {MODEL}, {REQUESTS},
    asked AS (SELECT request_id, w1, w2, coalesce(typed, '') AS typed FROM requests),
    offers AS (
        SELECT request_id, m.w3 AS word, 3 AS level, p AS score
        FROM asked a JOIN model m ON m.w1 = a.w1 AND m.w2 = a.w2 AND starts_with(m.w3, typed)
        UNION ALL
        SELECT request_id, c.w2, 2, total
        FROM asked a JOIN counts c ON c.n = 2 AND c.w1 = a.w2 AND starts_with(c.w2, typed)
        UNION ALL
        SELECT request_id, c.w1, 1, total FROM asked a JOIN counts c ON c.n = 1 AND starts_with(c.w1, typed)),
    highest AS (SELECT request_id, word, max(level) AS level, arg_max(score, level) AS score FROM offers GROUP BY ALL)
    SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY level DESC, score DESC, word))::INT AS rank,
           word, level
    FROM highest QUALIFY rank <= 3"""

PERSONALISED_SUGGESTIONS = f"""
    WITH {MODEL}, {REQUESTS},
    history AS (
        SELECT now.request_id, earlier.chosen AS word
        FROM requests now JOIN requests earlier USING (device_id, w1, w2)
        WHERE earlier.arrived_at < now.arrived_at AND {is_good("earlier.chosen")}),
    merits AS (
        SELECT request_id, word, sum(choices) + 10 * max(p) AS merit,
               sum(sum(choices)) OVER (PARTITION BY request_id) AS all_choices
        FROM (SELECT request_id, word, 1 AS choices, 0::DOUBLE AS p FROM history
              UNION ALL
              SELECT request_id, w3, 0, p FROM requests JOIN model USING (w1, w2))
        GROUP BY request_id, word)
    SELECT r.request_id, word AS suggestion, merit / (all_choices + 10) AS score
    FROM requests r LEFT JOIN merits m ON m.request_id = r.request_id AND starts_with(word, coalesce(typed, ''))
    QUALIFY row_number() OVER (PARTITION BY r.request_id ORDER BY merit DESC, word) = 1"""

MIDDLE_WORD_FILLERS = f"""
    WITH {COUNTS}
    SELECT w1, w3, (row_number() OVER (PARTITION BY w1, w3 ORDER BY total DESC, w2))::INT AS rank, w2, total,
           total / sum(total) OVER (PARTITION BY w1, w3) AS share
    FROM counts WHERE n = 3 AND total > 0 QUALIFY rank <= 3"""

GREEDY_PHRASE_COMPLETION = f"""
    WITH RECURSIVE {MODEL},
    best AS MATERIALIZED (SELECT w1, w2, w3, p FROM model WHERE rank = 1 AND p > 0),
    walks AS (
        SELECT w1, w2, w2 AS last_but_one, w3 AS last_word, w3 AS phrase, 1 AS added, p AS probability FROM best
        UNION ALL
        SELECT w.w1, w.w2, b.w2, b.w3, phrase || ' ' || b.w3, added + 1, probability * b.p
        FROM walks w JOIN best b ON b.w1 = last_but_one AND b.w2 = last_word WHERE added < 8)
    SELECT w1, w2, phrase, added, probability FROM walks QUALIFY added = max(added) OVER (PARTITION BY w1, w2)"""

BEAM_PHRASE_COMPLETION = f"""
    WITH RECURSIVE {MODEL},
    choices AS MATERIALIZED (SELECT w1, w2, w3, p FROM model WHERE p > 0),
    beams AS (
        SELECT pair_id, w1, w2, NULL::VARCHAR AS phrase, 1::DOUBLE AS probability, 0 AS added, 0 AS rank FROM word_pairs
        UNION ALL
        SELECT pair_id, w2, w3, concat_ws(' ', phrase, w3) AS longer, probability * p AS product, added + 1,
               (row_number() OVER (PARTITION BY pair_id ORDER BY product DESC, longer))::INT AS place
        FROM beams JOIN choices USING (w1, w2) WHERE added < 4 QUALIFY place <= 5)
    SELECT pair_id, rank, phrase, probability FROM beams WHERE added = 4"""
