"""Reference SQL for DuckDB, gathered from the job modules by query name."""

from . import streaming
from .plans import (
    audits, calendar, comments, complaints, directories, followups, pairs, protection, searches, timeline, usage, warehouse,
)

ORACLE_SQL: dict[str, str] = {
    "rep_reassignment_chains": followups.REP_REASSIGNMENT_CHAINS_SQL,
    "product_repeat_contacts": followups.PRODUCT_REPEAT_CONTACTS_SQL,
    "manufacturer_recall_progress": followups.MANUFACTURER_RECALL_PROGRESS_SQL,
    "ticket_activity_timeline": timeline.TICKET_ACTIVITY_TIMELINE_SQL,
    "ticket_timeline_for_ticket": timeline.TICKET_TIMELINE_FOR_TICKET_SQL,
    "ticket_milestone_events": timeline.TICKET_MILESTONE_EVENTS_SQL,
    "format_ticket_durations": timeline.FORMAT_TICKET_DURATIONS_SQL,
    "comment_gap_to_previous": timeline.COMMENT_GAP_TO_PREVIOUS_SQL,
    "comment_gap_to_next": timeline.COMMENT_GAP_TO_NEXT_SQL,
    "ticket_step_dense_rank": timeline.TICKET_STEP_DENSE_RANK_SQL,
    "product_comment_timeline_report": timeline.PRODUCT_COMMENT_TIMELINE_REPORT_SQL,
    "customer_like_search": searches.CUSTOMER_LIKE_SEARCH_SQL,
    "contact_name_filter": searches.CONTACT_NAME_FILTER_SQL,
    "customer_email_domain_filter": searches.CUSTOMER_EMAIL_DOMAIN_FILTER_SQL,
    "customer_modulo_sample": searches.CUSTOMER_MODULO_SAMPLE_SQL,
    "ticket_regex_search": searches.TICKET_REGEX_SEARCH_SQL,
    "rep_name_regex_search": searches.REP_NAME_REGEX_SEARCH_SQL,
    "complaints_by_id": searches.COMPLAINTS_BY_ID_SQL,
    "product_comment_pattern_search": searches.PRODUCT_COMMENT_PATTERN_SEARCH_SQL,
    "ticket_customer_lookup": searches.TICKET_CUSTOMER_LOOKUP_SQL,
    "adjacent_ticket_pairs": pairs.ADJACENT_TICKET_PAIRS_SQL,
    "adjacent_rank_pairs": pairs.ADJACENT_RANK_PAIRS_SQL,
    "adjacent_dense_rank_pairs": pairs.ADJACENT_DENSE_RANK_PAIRS_SQL,
    "adjacent_domain_pairs": pairs.ADJACENT_DOMAIN_PAIRS_SQL,
    "date_spine": calendar.DATE_SPINE_SQL,
    "weekday_ordinals": calendar.WEEKDAY_ORDINALS_SQL,
    "build_date_dimension": calendar.BUILD_DATE_DIMENSION_SQL,
    "build_holiday_dimension": calendar.BUILD_HOLIDAY_DIMENSION_SQL,
    "build_holiday_dimension_as_written": calendar.BUILD_HOLIDAY_DIMENSION_AS_WRITTEN_SQL,
    "calendar_with_holidays": calendar.CALENDAR_WITH_HOLIDAYS_SQL,
    "movable_feasts": calendar.MOVABLE_FEASTS_SQL,
    "tickets_on_holidays": calendar.TICKETS_ON_HOLIDAYS_SQL,
    "rep_daily_comment_workload": calendar.REP_DAILY_COMMENT_WORKLOAD_SQL,
    "nullify_complaint_sentinels": complaints.NULLIFY_COMPLAINT_SENTINELS_SQL,
    "sanitize_complaints_import": complaints.SANITIZE_COMPLAINTS_IMPORT_SQL,
    "normalize_clock_text": complaints.NORMALIZE_CLOCK_TEXT_SQL,
    "extract_clock_parts": complaints.EXTRACT_CLOCK_PARTS_SQL,
    "clean_complaint_whitespace": complaints.CLEAN_COMPLAINT_WHITESPACE_SQL,
    "audit_complaint_formats": complaints.AUDIT_COMPLAINT_FORMATS_SQL,
    "dedupe_complaints": complaints.DEDUPE_COMPLAINTS_SQL,
    "assign_complaint_ids": complaints.ASSIGN_COMPLAINT_IDS_SQL,
    "expand_file_paths": directories.EXPAND_FILE_PATHS_SQL,
    "rooted_dirs": directories.ROOTED_DIRS_SQL,
    "parent_dirs_of_sources": directories.PARENT_DIRS_OF_SOURCES_SQL,
    "referenced_dirs": directories.REFERENCED_DIRS_SQL,
    "unreferenced_dirs": directories.UNREFERENCED_DIRS_SQL,
    "merged_dirs": directories.MERGED_DIRS_SQL,
    "deepest_dirs": directories.DEEPEST_DIRS_SQL,
    "known_dirs_right_join": directories.KNOWN_DIRS_RIGHT_JOIN_SQL,
    "abbreviate_rep_ids": protection.ABBREVIATE_REP_IDS_SQL,
    "compact_uuid_keys": protection.COMPACT_UUID_KEYS_SQL,
    "repair_credential_rep_ids": protection.REPAIR_CREDENTIAL_REP_IDS_SQL,
    "hash_rep_credentials": protection.HASH_REP_CREDENTIALS_SQL,
    "verify_rep_secret": protection.VERIFY_REP_SECRET_SQL,
    "audit_file_node_constraints": audits.AUDIT_FILE_NODE_CONSTRAINTS_SQL,
    "orphan_foreign_keys": audits.ORPHAN_FOREIGN_KEYS_SQL,
    "tickets_with_comments": audits.TICKETS_WITH_COMMENTS_SQL,
    "reps_never_assigned": audits.REPS_NEVER_ASSIGNED_SQL,
    "normalize_product_patches": audits.NORMALIZE_PRODUCT_PATCHES_SQL,
    "normalize_product_sources": audits.NORMALIZE_PRODUCT_SOURCES_SQL,
    "rep_open_backlog_by_day": calendar.REP_OPEN_BACKLOG_BY_DAY_SQL,
    "streaming_complaints_sanitize": streaming.STREAMING_COMPLAINTS_SANITIZE_SQL,
    "streaming_ticket_timeline": streaming.STREAMING_TICKET_TIMELINE_SQL,
    "streaming_hourly_comment_counts": streaming.STREAMING_HOURLY_COMMENT_COUNTS_SQL,
    "complete_complaint_addresses": complaints.COMPLETE_COMPLAINT_ADDRESSES_SQL,
    "apply_complaint_corrections": complaints.APPLY_COMPLAINT_CORRECTIONS_SQL,
    "complaint_volume_cube": complaints.COMPLAINT_VOLUME_CUBE_SQL,
    "unused_subtrees": directories.UNUSED_SUBTREES_SQL,
    "build_ticket_fact": warehouse.BUILD_TICKET_FACT_SQL,
    "rep_holding_at_comment": comments.REP_HOLDING_AT_COMMENT_SQL,
    "comment_storms": comments.COMMENT_STORMS_SQL,
    "product_customer_overlap": usage.PRODUCT_CUSTOMER_OVERLAP_SQL,
    "recall_status_periods": followups.RECALL_STATUS_PERIODS_SQL,
}
