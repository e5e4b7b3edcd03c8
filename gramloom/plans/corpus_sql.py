"""Reference SQL for the queries in :mod:`gramloom.plans.corpus`."""

from gramloom.plans.dataset_sql import COUNTS, RECORDS, ngrams_sql, prose_ngrams, tokens

NGRAM_FILE_IMPORT = f"WITH {RECORDS} SELECT source_file, record_no, n, w1, w2, w3, pub_year, ngram_count FROM accepted"

REPACKED_CORPUS = f"""
    WITH {RECORDS}
    SELECT least(n, 3) AS n, count(*) AS records, sum(strlen(line))::BIGINT AS line_bytes,
           sum(('0x' || left(md5(record_no || chr(9) || line), 6))::BIGINT)::BIGINT AS checksum
    FROM records WHERE line IS NOT NULL GROUP BY 1"""

NGRAM_COUNTS = f"WITH {COUNTS} SELECT ngram, n, total, line_count FROM counts"

NGRAM_ORDER_PROFILE = f"""
    WITH {COUNTS}
    SELECT n, coalesce(sum(line_count), 0)::BIGINT AS line_count, count(ngram) AS ngrams,
           count(*) FILTER (total = 1) AS singletons, coalesce(sum(total), 0)::BIGINT AS total,
           coalesce(max(total), 0) AS largest
    FROM (VALUES (1), (2), (3)) orders(n) LEFT JOIN counts USING (n) GROUP BY n"""

CORPUS_TOTAL = f"WITH {RECORDS} SELECT coalesce(sum(ngram_count), 0)::BIGINT AS corpus_total FROM accepted WHERE n = 1"

_ALL_TEXTS = """(SELECT 1 AS source, text FROM documents UNION ALL SELECT 2, text FROM conversations
                 UNION ALL SELECT 3, text FROM benchmark)"""

TEXT_NGRAM_COUNTS = f"""
    WITH {prose_ngrams(_ALL_TEXTS)}
    SELECT ngram, len(string_split(ngram, ' '))::INT AS n, count(*) AS total, count(DISTINCT source)::INT AS sources
    FROM occurrences GROUP BY ngram"""

_DATED_PASSAGES = f"""
    SELECT passage_id, book_id, pub_year, {tokens("text")} AS pieces FROM passages WHERE pub_year IS NOT NULL"""

PASSAGE_NGRAM_RECORDS = f"""
    SELECT array_to_string(gram, ' ') AS ngram, pub_year, count(*) AS occurrences, count(DISTINCT passage_id) AS pages,
           count(DISTINCT book_id) AS books
    FROM ({ngrams_sql(_DATED_PASSAGES)}) GROUP BY ALL"""

_VOCABULARY = """
    vocabulary AS (
        SELECT ngram AS word, row_number() OVER by_count AS word_id, total, total / sum(total) OVER () AS share,
               sum(total) OVER by_count / sum(total) OVER () AS coverage
        FROM counts WHERE n = 1 AND total > 0 WINDOW by_count AS (ORDER BY total DESC, ngram))"""

VOCABULARY_TABLE = f"WITH {COUNTS}, {_VOCABULARY} SELECT * FROM vocabulary"

ENCODED_NGRAM_COUNTS = f"""
    WITH {COUNTS}, {_VOCABULARY}, ids AS (SELECT word, word_id FROM vocabulary WHERE total >= 20)
    SELECT coalesce(a.word_id, 0) AS id1, if(n < 2, -1, coalesce(b.word_id, 0)) AS id2,
           if(n < 3, -1, coalesce(c.word_id, 0)) AS id3, count(*) AS ngrams, sum(total)::BIGINT AS total
    FROM counts LEFT JOIN ids a ON a.word = w1 LEFT JOIN ids b ON b.word = w2 LEFT JOIN ids c ON c.word = w3
    GROUP BY ALL"""
