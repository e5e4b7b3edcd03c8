"""Common table expressions (CTEs) shared by the reference SQL, in the DuckDB dialect.

The SQL favours readability over performance: it defines each query's expected result for the tests.
"""

from __future__ import annotations


def trim_sql(text: str) -> str:
    """Return SQL that trims leading and trailing spaces and control characters from ``text``."""
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def tokens(text: str) -> str:
    """Return SQL that splits ``text`` into a list of tokens on ASCII whitespace."""
    return rf"regexp_extract_all({text}, '[^ \t\n\x0B\f\r]+')"


def parse_unsigned_sql(text: str, data_type: str) -> str:
    """Return SQL that parses ``text`` as a non-negative integer, or yields null if it is invalid."""
    return rf"CASE WHEN regexp_full_match({text}, '\+?[0-9]+') THEN try_cast({text} AS {data_type}) END"


def is_good(ngram: str) -> str:
    """Return a SQL predicate checking that ``ngram`` is one to three Hebrew words with no stop words."""
    return f"""coalesce(regexp_full_match({ngram}, '[א-ת]+( [א-ת]+){{0,2}}')
        AND NOT list_has_any(string_split({ngram}, ' '), (SELECT coalesce(list(word), []) FROM stop_words)), false)"""


def weight_sql(count: str) -> str:
    """Return SQL for the interpolation weight of ``count``."""
    return f"((ln({count}::DOUBLE + 1) + 1) / (ln({count}::DOUBLE + 1) + 2))"


def safe_divide_sql(numerator: str, denominator: str) -> str:
    """Return SQL for a division that yields 0 when the denominator is 0 or null."""
    return f"coalesce({numerator} / nullif({denominator}, 0), 0)"


def interpolate_sql(count: str, history_count: str, lower_order: str) -> str:
    """Return SQL that interpolates a relative frequency with a lower-order estimate."""
    return f"({weight_sql(count)} * {safe_divide_sql(count, history_count)} + (1 - {weight_sql(count)}) * {lower_order})"


def probability(score: str) -> str:
    """Return SQL that yields ``score``, or 0 if any denominator (``c0``, ``c1``, ``c2``) is 0."""
    return f"CASE WHEN c0 = 0 OR c1 = 0 OR c2 = 0 THEN 0 ELSE {score} END"


BIGRAM_SCORE = interpolate_sql("n2", "c1", safe_divide_sql("n1", "c0"))
TRIGRAM_SCORE = interpolate_sql("n3", "c2", BIGRAM_SCORE)


def records(count_text: str = "fields[-1]") -> str:
    """Build the CTEs ``records`` (one row per raw line) and ``accepted`` (rows with a valid count and words)."""
    return f"""
    records AS (
        SELECT source_file, record_no, line, {trim_sql("fields[1]")} AS ngram, {trim_sql(count_text)} AS count_text,
               {parse_unsigned_sql("count_text", "INT")}::BIGINT AS ngram_count, string_split(ngram, ' ') AS words,
               len(words)::INT AS n, words[1] AS w1, words[2] AS w2, words[3] AS w3,
               CASE WHEN len(fields) > 2 AND regexp_full_match(fields[2], '[0-9]{{4}}') THEN fields[2]::INT END
                   AS pub_year,
               pub_year // 10 * 10 AS decade
        FROM (SELECT *, string_split(rtrim(line, chr(9)), chr(9)) AS fields FROM ngram_lines)),
    accepted AS (SELECT * FROM records WHERE ngram_count IS NOT NULL AND {is_good("ngram")})"""


def counts(source: str = "accepted", corpus: str = "0") -> str:
    """Build the ``counts`` and ``corpus_totals`` CTEs.

    ``counts`` sums the ``ngram_count`` column of ``source`` by ``ngram`` for each non-null ``corpus``.
    """
    return f"""
    counts AS (
        SELECT *, string_split(ngram, ' ') AS words, len(words)::INT AS n,
               words[1] AS w1, words[2] AS w2, words[3] AS w3
        FROM (SELECT {corpus} AS corpus, ngram, sum(ngram_count)::BIGINT AS total, count(*) AS line_count
              FROM {source} GROUP BY ALL)
        WHERE corpus IS NOT NULL),
    corpus_totals AS (SELECT corpus, sum(total)::BIGINT AS total FROM counts WHERE n = 1 GROUP BY corpus)"""


def with_interpolation_counts(source: str) -> str:
    """Build a query that joins the six interpolation counts to ``source`` by ``corpus``, ``w1``, ``w2`` and ``w3``."""
    join_keys = {
        "n1": "t.w3",
        "n2": "t.w2, t.w3",
        "n3": "t.w1, t.w2, t.w3",
        "c1": "t.w2",
        "c2": "t.w1, t.w2",
    }
    columns = ", ".join(
        f"coalesce(of_{name}.total, 0) AS {name}" for name in (*join_keys, "c0")
    )
    joins = " ".join(
        f"LEFT JOIN counts of_{name} ON of_{name}.corpus = t.corpus AND of_{name}.ngram = concat_ws(' ', {word_cols})"
        for name, word_cols in join_keys.items()
    )
    return f"""SELECT t.*, {columns}, of_n2.total IS NOT NULL AS has_suffix,
                      of_c1.total IS NOT NULL AND of_c2.total IS NOT NULL AS has_context
               FROM {source} t {joins} LEFT JOIN corpus_totals of_c0 ON of_c0.corpus = t.corpus"""


MODEL_FROM_COUNTS = f"""
    model AS (
        SELECT *, (row_number() OVER (PARTITION BY corpus, w1, w2 ORDER BY p DESC, w3))::INT AS rank
        FROM (SELECT *, {probability(TRIGRAM_SCORE)} AS p
              FROM ({with_interpolation_counts("(SELECT corpus, w1, w2, w3 FROM counts WHERE n = 3)")})
              WHERE has_suffix))"""

RECORDS = records()
COUNTS = f"{RECORDS}, {counts()}"
DECADE_COUNTS = f"{RECORDS}, {counts(corpus='decade')}"
MODEL = f"{COUNTS}, {MODEL_FROM_COUNTS}"

TOKENS = f"""
    tokens AS (
        SELECT *, {is_good("token")} AS good
        FROM (SELECT passage_id, pub_year, unnest(pieces) AS token, generate_subscripts(pieces, 1)::INT AS position
              FROM (SELECT *, {tokens("text")} AS pieces FROM passages))),
    windows AS (
        SELECT 0 AS corpus, a.passage_id, a.pub_year, a.position, a.token AS w1, b.token AS w2, c.token AS w3
        FROM tokens a
        JOIN tokens b ON b.passage_id = a.passage_id AND b.position = a.position + 1
        JOIN tokens c ON c.passage_id = a.passage_id AND c.position = a.position + 2
        WHERE a.good AND b.good AND c.good)"""

SCORED_WINDOWS = f"{COUNTS}, {TOKENS}, scored AS (SELECT *, {TRIGRAM_SCORE} AS q FROM ({with_interpolation_counts('windows')}))"

COUNT_LINE_ENTRIES = f"""
    parsed AS (
        SELECT {tokens(trim_sql("fields[1]"))} AS words,
               [{parse_unsigned_sql("text", "BIGINT")} FOR text IN {tokens(trim_sql("fields[2]"))}][1:len(words)] AS numbers
        FROM (SELECT string_split(rtrim(line, chr(9)), chr(9)) AS fields FROM count_lines)
        WHERE len(fields) IN (2, 3)),
    entries AS (
        SELECT words, max(numbers) AS numbers FROM parsed
        WHERE len(words) IN (2, 3) AND list_count(numbers) = len(words) GROUP BY words)"""

REQUESTS = "requests AS (SELECT DISTINCT * FROM suggest_requests)"

LATEST_REVISIONS = f"""
    winners AS (
        SELECT *, count(*) OVER (PARTITION BY ngram, pub_year) AS versions
        FROM (SELECT DISTINCT * FROM ngram_revisions WHERE pub_year IS NOT NULL AND {is_good("ngram")})
        QUALIFY row_number() OVER (PARTITION BY ngram, pub_year ORDER BY issued_at DESC, revision_id DESC) = 1)"""


def ngrams_sql(tokens_query: str) -> str:
    """Build a query that explodes the ``pieces`` of ``tokens_query`` into one ``gram`` list per 1- to 3-gram."""
    return f"""SELECT * EXCLUDE (ahead, n), [ahead[1], ahead[2], ahead[3]][:n] AS gram
               FROM (SELECT *, unnest([1, 2, 3]) AS n
                     FROM (SELECT * EXCLUDE pieces, unnest(list_zip(pieces, pieces[2:], pieces[3:])) AS ahead
                           FROM ({tokens_query})))
               WHERE list_count(gram) = n"""


def prose_ngrams(texts: str) -> str:
    """Build the ``occurrences`` CTE, one row per n-gram occurrence. ``texts`` must have ``text`` and ``source``."""
    tokens_query = f"SELECT source, regexp_extract_all(lower(text), '[a-zà-öø-ÿ]+') AS pieces FROM {texts}"
    return f"""
    occurrences AS (
        SELECT source, array_to_string(gram, ' ') AS ngram, 1 AS ngram_count FROM ({ngrams_sql(tokens_query)})
        WHERE NOT list_has_any(gram, ['the', 'of', 'and', 'de', 'la', 'der']))"""
