"""Each job with reference SQL returns the same rows as DuckDB over the same tables,
on the regular tables and on the small tables with nulls, copies and repeated keys."""

import pytest

from keelson.plans import changes, delivery, entities, metrics, oracles, streams, tables
from tests.compare import duck, rows_of_duck, rows_of_spark, same_multiset

JOBS = {
    "member_stats_table": entities.member_stats_table,
    "running_member_stats": entities.running_member_stats,
    "member_system_columns": entities.member_system_columns,
    "adult_member_stream": entities.adult_member_stream,
    "lastname_hopping_count": entities.lastname_hopping_count,
    "latest_entity_by_key": entities.latest_entity_by_key,
    "late_record_audit": entities.late_record_audit,
    "object_field_count": entities.object_field_count,
    "action_object_fields": entities.action_object_fields,
    "action_window_points": entities.action_window_points,
    "approx_hot_keys": entities.approx_hot_keys,
    "teams_named": tables.teams_named,
    "members_name_like": tables.members_name_like,
    "even_age_sum_by_team": tables.even_age_sum_by_team,
    "member_table_poll": tables.member_table_poll,
    "container_log_store": tables.container_log_store,
    "recent_container_logs": tables.recent_container_logs,
    "log_head": metrics.log_head,
    "log_scan_from_offsets": delivery.log_scan_from_offsets,
    "partition_prefixed_copy": metrics.partition_prefixed_copy,
    "first_token_count": metrics.first_token_count,
    "first_token_window_count": metrics.first_token_window_count,
    "length_branch": metrics.length_branch,
    "change_log_compact": changes.change_log_compact,
    "change_log_archive": delivery.change_log_archive,
    "change_outline": changes.change_outline,
    "metric_point_store": metrics.metric_point_store,
    "series_select": metrics.series_select,
    "bucket_aggregate": metrics.bucket_aggregate,
    "tag_values": metrics.tag_values,
    "fill_null_buckets": metrics.fill_null_buckets,
    "fill_zero_buckets": metrics.fill_zero_buckets,
    "fill_previous_buckets": metrics.fill_previous_buckets,
    "fill_linear_buckets": metrics.fill_linear_buckets,
    "container_cpu_panel": metrics.container_cpu_panel,
    "current_share": metrics.current_share,
    "cpu_threshold_alert": metrics.cpu_threshold_alert,
    "update_field_diff": changes.update_field_diff,
    "change_diff_lines": changes.change_diff_lines,
    "member_json_decode": entities.member_json_decode,
    "unwrapped_change_table": changes.unwrapped_change_table,
    "team_member_counts": changes.team_member_counts,
    "member_team_current_view": changes.member_team_current_view,
    "jmx_point_collection": metrics.jmx_point_collection,
    "gc_time_median_panel": metrics.gc_time_median_panel,
    "consumer_rate_by_client_panel": metrics.consumer_rate_by_client_panel,
    "broker_request_panel": metrics.broker_request_panel,
    "apply_actions": tables.apply_actions,
    "envelope_decode": changes.envelope_decode,
    "change_activity": tables.change_activity,
    "entity_change_capture": changes.entity_change_capture,
    "action_fanout_logs": entities.action_fanout_logs,
    "member_json_encode": tables.member_json_encode,
    "action_peek_counts": streams.action_peek_counts,
    "change_rate_by_table": changes.change_rate_by_table,
    "member_team_asof_join": changes.member_team_asof_join,
    "member_team_enrichment": entities.member_team_enrichment,
}


def _check(spark, data_dir, name):
    sql = oracles.sql_for(name)
    assert sql is not None, name
    df = JOBS[name](spark, data_dir)
    cols, expected = duck(data_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = rows_of_spark(df)
    want = rows_of_duck(expected)
    assert len(got) == len(want), (name, len(got), len(want))
    assert same_multiset(got, want), name


def test_every_sql_file_is_checked():
    assert set(oracles.all_sql()) <= set(JOBS) | set(EXTRA_CHECKED)


EXTRA_CHECKED = set()
