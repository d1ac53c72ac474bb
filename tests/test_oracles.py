"""Jobs compared with reference SQL run by DuckDB over the same tables."""

import pytest

from logbridge.plans import catalog_jobs as cj
from logbridge.plans import consumer_jobs as kj
from logbridge.plans import log_jobs as lj
from logbridge.plans import stream_jobs as sj
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = {
    "count_items": (cj.count_items, cj.COUNT_ITEMS_SQL),
    "page_totals": (cj.page_totals, cj.PAGE_TOTALS_SQL),
    "browse_items_page": (cj.browse_items_page, cj.FIRST_PAGE_SQL),
    "take_first": (cj.take_first, cj.FIRST_100_ITEMS_SQL),
    "scan_items": (cj.scan_items, cj.ALL_ITEMS_SQL),
    "split_halves": (cj.split_halves, cj.SPLIT_HALVES_SQL),
    "routing_key": (cj.routing_key, cj.ROUTING_KEY_SQL),
    "items_by_hierarchy": (cj.items_by_hierarchy, cj.ITEMS_BY_HIERARCHY_SQL),
    "hierarchy_consistency": (cj.hierarchy_consistency, cj.HIERARCHY_CONSISTENCY_SQL),
    "item_ancestry": (cj.item_ancestry, cj.ITEM_ANCESTRY_SQL),
    "upsert_latest": (cj.upsert_source_into_sink, cj.UPSERT_SOURCE_INTO_SINK_SQL),
    "replace_where": (cj.replace_prefix, cj.REPLACE_PREFIX_SQL),
    "iso_timestamps": (cj.iso_timestamps, cj.ISO_TIMESTAMPS_SQL),
    "column_profile": (cj.column_profile, cj.COLUMN_PROFILE_SQL),
    "reconcile_source_sink": (cj.reconcile_source_sink, cj.RECONCILE_SOURCE_SINK_SQL),
    "column_diff_counts": (cj.column_diff_counts, cj.COLUMN_DIFF_COUNTS_SQL),
    "partition_offsets": (lj.partition_offsets, lj.PARTITION_OFFSETS_SQL),
    "offset_gaps": (lj.offset_gaps, lj.OFFSET_GAPS_SQL),
    "late_messages": (lj.late_messages, lj.LATE_MESSAGES_SQL),
    "duplicate_deliveries": (lj.duplicate_deliveries, lj.DUPLICATE_DELIVERIES_SQL),
    "messages_by_tag": (lj.messages_by_tag, lj.MESSAGES_BY_TAG_SQL),
    "replay_from_time": (lj.replay_from_time, lj.REPLAY_FROM_TIME_SQL),
    "dedupe_envelopes": (lj.dedupe_envelopes, lj.DEDUPE_ENVELOPES_SQL),
    "compact_log": (lj.compact_log, lj.COMPACT_LOG_SQL),
    "committed_positions": (kj.committed_positions, kj.COMMITTED_POSITIONS_SQL),
    "offset_commit_regressions": (kj.offset_commit_regressions, kj.OFFSET_COMMIT_REGRESSIONS_SQL),
    "commit_activity": (kj.commit_activity, kj.COMMIT_ACTIVITY_SQL),
    "consumer_lag": (kj.consumer_lag, kj.CONSUMER_LAG_SQL),
    "consumption_delay": (kj.consumption_delay, kj.CONSUMPTION_DELAY_SQL),
    "item_page_index": (cj.item_page_index, cj.ITEM_PAGE_INDEX_SQL),
    "prefix_words": (sj.prefix_words, sj.PREFIX_WORDS_SQL),
    "word_counts_stream": (sj.word_counts_stream, sj.WORD_COUNTS_SQL),
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, con, name):
    fn, sql = CASES[name]
    cols, got = rows_of_spark(fn(spark, sf001))
    assert_same_rows(got, rows_of_duck(con, sql, cols))


@pytest.mark.parametrize(
    "name", ["item_ancestry", "column_profile", "offset_gaps", "late_messages", "commit_activity", "duplicate_deliveries", "compact_log", "consumption_delay", "item_page_index"]
)
def test_matches_reference_sql_on_odd_tables(spark, odd_dir, name):
    fn, sql = CASES[name]
    cols, got = rows_of_spark(fn(spark, odd_dir))
    assert_same_rows(got, rows_of_duck(duck(odd_dir), sql, cols))
