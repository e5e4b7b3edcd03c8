"""Reference SQL for the queries in :mod:`gramloom.plans.lexicon`."""

from gramloom.plans.dataset_sql import COUNTS, MODEL, TOKENS


def _to_ascii(word_expr: str) -> str:
    """Build SQL that maps each Hebrew letter to one ASCII character, as DuckDB measures edit distance in bytes."""
    return f"translate({word_expr}, 'אבגדהוזחטיךכלםמןנסעףפץצקרשת', 'abcdefghijklmnopqrstuvwxyz0')"


SPELLING_CORRECTIONS = f"""
    WITH {MODEL}, {TOKENS}
    SELECT passage_id, position + 2 AS position, w.w3 AS word, arg_min(m.w3, rank) AS correction, max(p) AS p
    FROM windows w JOIN model m USING (w1, w2)
    WHERE w.w3 NOT IN (SELECT ngram FROM counts WHERE total > 0) AND p > 0
      AND levenshtein({_to_ascii("w.w3")}, {_to_ascii("m.w3")}) = 1
    GROUP BY ALL"""

SIMILAR_WORDS = f"""
    WITH {COUNTS},
    cells AS (
        SELECT w1 AS word, w2 AS follower, ln(1 + total) / sqrt(sum(ln(1 + total) ** 2) OVER (PARTITION BY w1)) AS part
        FROM counts WHERE n = 2 AND total > 0),
    cosines AS (
        SELECT a.word, b.word AS neighbour, sum(a.part * b.part) AS cosine
        FROM cells a JOIN cells b ON a.follower = b.follower AND a.word != b.word
        WHERE a.word IN (SELECT unnest([w1, w2]) FROM word_pairs) GROUP BY ALL)
    SELECT word, (row_number() OVER (PARTITION BY word ORDER BY round(cosine, 9) DESC, neighbour))::INT AS rank,
           neighbour, cosine
    FROM cosines QUALIFY rank <= 10"""

SIMILAR_WORD_PAIRS = f"""
    WITH {COUNTS},
    members AS (
        SELECT w1 AS word, w2 AS follower, count(*) OVER (PARTITION BY w1) AS size
        FROM counts WHERE n = 2 QUALIFY size >= 5)
    SELECT a.word AS word_a, b.word AS word_b, count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM members a JOIN members b ON a.follower = b.follower AND a.word < b.word
    GROUP BY a.word, b.word, a.size, b.size HAVING 5 * count(*) >= 2 * (a.size + b.size - count(*))"""
