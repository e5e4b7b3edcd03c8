"""Tests that every query with a reference SQL statement returns exactly the same rows as that statement."""

import pytest

from gramloom.plans import (
    audits,
    audits_sql,
    corpus,
    corpus_sql,
    evaluation,
    evaluation_sql,
    history,
    history_sql,
    lexicon,
    lexicon_sql,
    models,
    models_sql,
    serving,
    serving_sql,
    stages,
    stages_sql,
    streams,
    streams_sql,
)
from gramloom.plans.catalog import QUERIES
from tests.comparing import assert_matches_sql

STATEMENTS = {
    audits.context_probability_mass: audits_sql.CONTEXT_PROBABILITY_MASS,
    audits.count_line_conflicts: audits_sql.COUNT_LINE_CONFLICTS,
    audits.count_order_violations: audits_sql.COUNT_ORDER_VIOLATIONS,
    audits.hot_key_report: audits_sql.HOT_KEY_REPORT,
    audits.line_rejection_report: audits_sql.LINE_REJECTION_REPORT,
    audits.line_verdicts: audits_sql.LINE_VERDICTS,
    audits.local_aggregation_report: audits_sql.LOCAL_AGGREGATION_REPORT,
    audits.missing_subgrams: audits_sql.MISSING_SUBGRAMS,
    audits.pointed_word_recovery: audits_sql.POINTED_WORD_RECOVERY,
    audits.repeated_record_report: audits_sql.REPEATED_RECORD_REPORT,
    audits.sparse_model_loss: audits_sql.SPARSE_MODEL_LOSS,
    audits.stop_word_candidates: audits_sql.STOP_WORD_CANDIDATES,
    audits.stop_word_impact: audits_sql.STOP_WORD_IMPACT,
    audits.strict_count_check: audits_sql.STRICT_COUNT_CHECK,
    corpus.corpus_total: corpus_sql.CORPUS_TOTAL,
    corpus.encoded_ngram_counts: corpus_sql.ENCODED_NGRAM_COUNTS,
    corpus.ngram_counts: corpus_sql.NGRAM_COUNTS,
    corpus.ngram_file_import: corpus_sql.NGRAM_FILE_IMPORT,
    corpus.ngram_order_profile: corpus_sql.NGRAM_ORDER_PROFILE,
    corpus.passage_ngram_records: corpus_sql.PASSAGE_NGRAM_RECORDS,
    corpus.repacked_corpus: corpus_sql.REPACKED_CORPUS,
    corpus.text_ngram_counts: corpus_sql.TEXT_NGRAM_COUNTS,
    corpus.vocabulary_table: corpus_sql.VOCABULARY_TABLE,
    evaluation.decade_cross_validation: evaluation_sql.DECADE_CROSS_VALIDATION,
    evaluation.heldout_coverage: evaluation_sql.HELDOUT_COVERAGE,
    evaluation.heldout_perplexity: evaluation_sql.HELDOUT_PERPLEXITY,
    evaluation.passage_scores: evaluation_sql.PASSAGE_SCORES,
    evaluation.suggestion_accuracy: evaluation_sql.SUGGESTION_ACCURACY,
    history.best_continuation_changes: history_sql.BEST_CONTINUATION_CHANGES,
    history.continuation_drift: history_sql.CONTINUATION_DRIFT,
    history.decade_collocations: history_sql.DECADE_COLLOCATIONS,
    history.ngram_lifespans: history_sql.NGRAM_LIFESPANS,
    history.rising_words: history_sql.RISING_WORDS,
    history.yearly_counts_merge: history_sql.YEARLY_COUNTS_MERGE,
    history.yearly_ngram_frequency: history_sql.YEARLY_NGRAM_FREQUENCY,
    lexicon.similar_word_pairs: lexicon_sql.SIMILAR_WORD_PAIRS,
    lexicon.similar_words: lexicon_sql.SIMILAR_WORDS,
    lexicon.spelling_corrections: lexicon_sql.SPELLING_CORRECTIONS,
    models.backoff_model_export: models_sql.BACKOFF_MODEL,
    models.bigram_model: models_sql.BIGRAM_MODEL,
    models.decade_trigram_models: models_sql.DECADE_TRIGRAM_MODELS,
    models.document_trigram_model: models_sql.DOCUMENT_TRIGRAM_MODEL,
    models.good_turing_counts: models_sql.GOOD_TURING_COUNTS,
    models.kneser_ney_model: models_sql.KNESER_NEY_MODEL,
    models.one_trigram_per_suffix: models_sql.ONE_TRIGRAM_PER_SUFFIX,
    models.one_trigram_per_tie: models_sql.ONE_TRIGRAM_PER_TIE,
    models.pruned_trigram_model: models_sql.PRUNED_TRIGRAM_MODEL,
    models.ranked_continuations: models_sql.TRIGRAM_MODEL,
    models.trigram_components: models_sql.TRIGRAM_COMPONENTS,
    models.trigram_model: models_sql.TRIGRAM_MODEL,
    models.trigram_model_by_occurrences: models_sql.TRIGRAM_MODEL_BY_OCCURRENCES,
    models.trigram_model_drop_missing: models_sql.TRIGRAM_MODEL_DROP_MISSING,
    serving.backoff_suggestions: serving_sql.BACKOFF_SUGGESTIONS,
    serving.beam_phrase_completion: serving_sql.BEAM_PHRASE_COMPLETION,
    serving.completion_index: serving_sql.COMPLETION_INDEX,
    serving.greedy_phrase_completion: serving_sql.GREEDY_PHRASE_COMPLETION,
    serving.middle_word_fillers: serving_sql.MIDDLE_WORD_FILLERS,
    serving.personalised_suggestions: serving_sql.PERSONALISED_SUGGESTIONS,
    serving.top_continuations: serving_sql.TOP_CONTINUATIONS,
    serving.word_pair_report: serving_sql.WORD_PAIR_REPORT,
    stages.count_stage: stages_sql.COUNT_STAGE,
    stages.order_stage: stages_sql.ORDER_STAGE,
    stages.probability_stage: stages_sql.PROBABILITY_STAGE,
    stages.probability_stage_capped: stages_sql.PROBABILITY_STAGE_CAPPED,
    stages.sparse_trigram_model: stages_sql.SPARSE_TRIGRAM_MODEL,
    stages.stage_record_report: stages_sql.STAGE_RECORD_REPORT,
    streams.stream_hourly_coverage: streams_sql.HOURLY_COVERAGE,
    streams.stream_model_refresh: streams_sql.BEST_NEXT_WORDS,
    streams.stream_new_trigrams: streams_sql.NEW_TRIGRAMS,
    streams.stream_ngram_counts: streams_sql.FINAL_NGRAM_COUNTS,
    streams.stream_personalised_suggestions: serving_sql.PERSONALISED_SUGGESTIONS,
    streams.stream_revision_upsert: streams_sql.CURRENT_REVISIONS,
    streams.stream_suggestions: streams_sql.ANSWERED_REQUESTS,
}

parametrize_sql_queries = pytest.mark.parametrize(
    "query", STATEMENTS, ids=lambda query: query.__name__
)


@parametrize_sql_queries
def test_edge_case_rows(result_of, odd_dir, query):
    assert assert_matches_sql(result_of(query, odd_dir), STATEMENTS[query], odd_dir) > 0


@parametrize_sql_queries
def test_sample_corpus(result_of, small_dir, query):
    assert (
        assert_matches_sql(result_of(query, small_dir), STATEMENTS[query], small_dir)
        > 0
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(spark, empty_dir, name):
    query = QUERIES[name]
    if query in STATEMENTS:
        assert_matches_sql(query(spark, empty_dir), STATEMENTS[query], empty_dir)
    else:
        assert query(spark, empty_dir).collect() == []
