"""Map each job with an exact, deterministic result to its reference SQL statement."""

from arrears.jobs import (
    checks,
    checks_sql,
    debtors,
    debtors_sql,
    extracts,
    extracts_sql,
    loads,
    loads_sql,
    models,
    models_sql,
    networks,
    networks_sql,
    portfolio,
    portfolio_sql,
    searches,
    searches_sql,
    streams,
    streams_sql,
    summaries,
    summaries_sql,
    updates,
    updates_sql,
)

STATEMENTS = {
    loads.load_once: loads_sql.FIRST_LOAD,
    loads.load_once_with_restart: loads_sql.RESTARTED_LOAD,
    loads.load_or_refuse: loads_sql.VIOLATIONS,
    loads.load_staging_layer: loads_sql.STAGING_ROW_COUNTS,
    loads.load_star_schema: loads_sql.STAR_ROW_COUNTS,
    loads.list_rejected_rows: loads_sql.REJECTED_ROWS,
    loads.copy_warehouse_to_database: loads_sql.DATABASE_COPY,
    loads.copy_staging_to_database: loads_sql.STAGING_DATABASE_COPY,
    loads.stage_debts: loads_sql.STAGED_DEBTS,
    loads.stage_scores: loads_sql.STAGED_SCORES,
    loads.stage_links: loads_sql.STAGED_LINKS,
    loads.stage_individuals: loads_sql.STAGED_INDIVIDUALS,
    loads.stage_companies: loads_sql.STAGED_COMPANIES,
    loads.load_natures: loads_sql.NATURES,
    loads.nature_crosswalk: loads_sql.CROSSWALK,
    loads.load_statuses: loads_sql.STATUSES,
    loads.load_dim_debtors: loads_sql.DEBTORS,
    loads.load_fact_debts: loads_sql.FACTS,
    loads.load_debt_debtor_bridge: loads_sql.BRIDGE,
    searches.search_debts: searches_sql.OLDEST_DEBTS,
    searches.search_debts_filtered: searches_sql.SERVICE_TAX_PAGE,
    searches.export_search_pages: searches_sql.ALL_PAGES,
    searches.validate_saved_searches: searches_sql.SEARCH_ERRORS,
    searches.answer_saved_searches: searches_sql.SAVED_SEARCH_PAGES,
    searches.lookup_debts_by_number: searches_sql.REQUESTED_DEBTS,
    searches.debtor_details: searches_sql.DEBTOR_DETAILS,
    searches.lookup_debtors_by_id: searches_sql.REQUESTED_DEBTORS,
    summaries.count_by_nature: summaries_sql.COUNT_BY_NATURE,
    summaries.balance_by_nature: summaries_sql.BALANCE_BY_NATURE,
    summaries.registrations_by_year: summaries_sql.REGISTRATIONS_BY_YEAR,
    summaries.status_distribution: summaries_sql.STATUS_DISTRIBUTION,
    summaries.balance_concentration: summaries_sql.BALANCE_CONCENTRATION,
    summaries.publish_summaries: summaries_sql.PUBLISHED_FIGURES,
    checks.check_unique_keys: checks_sql.DUPLICATE_KEYS,
    checks.check_required_columns: checks_sql.MISSING_VALUES,
    checks.check_foreign_keys: checks_sql.ORPHANED_REFERENCES,
    checks.check_value_fit: checks_sql.OVERSIZED_VALUES,
    checks.check_tax_ids: checks_sql.INVALID_TAX_IDS,
    checks.approx_frequent_debtors: checks_sql.FREQUENT_PERSONS,
    checks.reconcile_debt_feed: checks_sql.DEBT_FEED_RECONCILIATION,
    checks.conflicting_debt_repeats: checks_sql.CONFLICTING_DUPLICATES,
    checks.entry_date_repairs: checks_sql.ENTRY_DATE_REPAIRS,
    checks.blanked_tax_ids: checks_sql.NULLIFIED_TAX_IDS,
    checks.person_id_clashes: checks_sql.PERSON_ID_COLLISIONS,
    checks.dropped_links: checks_sql.DROPPED_LINKS,
    checks.debts_without_debtor: checks_sql.DEBTS_WITHOUT_DEBTOR,
    debtors.debtor_exposure: debtors_sql.EXPOSURE,
    debtors.debtor_statements: debtors_sql.STATEMENTS,
    debtors.top_debtors_by_tax_group: debtors_sql.TOP_BY_TAX_GROUP,
    debtors.debtor_concentration: debtors_sql.CONCENTRATION,
    debtors.co_debtor_pairs: debtors_sql.CO_DEBTOR_PAIRS,
    debtors.company_group_exposure: debtors_sql.COMPANY_GROUP_EXPOSURE,
    portfolio.classify_debts: portfolio_sql.CLASSIFIED_DEBTS,
    portfolio.portfolio_cube: portfolio_sql.CUBE,
    portfolio.portfolio_aging: portfolio_sql.AGING,
    portfolio.debt_percentile_buckets: portfolio_sql.PERCENTILE_BUCKETS,
    portfolio.balance_spread_by_nature: portfolio_sql.BALANCE_SPREAD,
    portfolio.collection_worklist: portfolio_sql.COLLECTION_WORKLIST,
    portfolio.audit_sample_by_balance: portfolio_sql.AUDIT_SAMPLE,
    updates.read_debt_files: updates_sql.FILE_FIELDS,
    updates.conform_debt_files: updates_sql.CONFORMED_FILE_FIELDS,
    updates.append_debt_files: updates_sql.FACTS_WITH_FILES,
    updates.upsert_debt_changes: updates_sql.FACTS_WITH_CHANGES,
    updates.merge_duplicate_debtors: updates_sql.MERGED_DEBTORS,
    updates.balance_movement_by_nature: updates_sql.BALANCE_MOVEMENT,
    updates.debt_status_history: updates_sql.STATUS_HISTORY,
    updates.status_transitions: updates_sql.STATUS_TRANSITIONS,
    updates.month_end_portfolio: updates_sql.MONTH_END_PORTFOLIO,
    updates.closures_by_month: updates_sql.CLOSURES_BY_MONTH,
    updates.stale_lookups: updates_sql.STATUSES_AS_OF_REQUEST,
    streams.stream_load_debts: streams_sql.LIVE_FACTS,
    streams.stream_current_debts: streams_sql.CURRENT_DEBTS,
    streams.stream_balance_by_nature: streams_sql.NATURE_TOTALS,
    streams.stream_daily_status_changes: streams_sql.DAILY_STATUS_CHANGES,
    streams.stream_reopened_debts: streams_sql.REOPENED_DEBTS,
    streams.stream_debtor_balances: streams_sql.DEBTOR_BALANCES,
    networks.debtor_groups: networks_sql.DEBTOR_GROUPS,
    networks.liability_reach: networks_sql.LIABILITY_REACH,
    networks.resolve_debtor_identities: networks_sql.IDENTITIES,
    networks.similar_debtor_names: networks_sql.SIMILAR_NAMES,
    models.score_calibration: models_sql.SCORE_CALIBRATION,
    models.time_to_payment: models_sql.TIME_TO_PAYMENT,
    models.forecast_registrations: models_sql.REGISTRATION_FORECAST,
    extracts.archive_scores: extracts_sql.ARCHIVED_SCORE_NUMBERS,
    extracts.archive_persons: extracts_sql.PERSON_ARCHIVE,
    extracts.export_debtor_details: searches_sql.DEBTOR_DETAILS,
    extracts.links_as_bridge_keys: extracts_sql.LINKS_AS_BRIDGE_KEYS,
    extracts.debts_for_spreadsheets: extracts_sql.DEBTS_FOR_SPREADSHEETS,
    extracts.debts_in_phase: extracts_sql.DEBTS_IN_FIRST_PHASE,
    extracts.debts_by_balance: extracts_sql.MID_SIZED_DEBTS,
    extracts.debts_by_nature_text: extracts_sql.DEBTS_NAMED_AS_FINES,
    extracts.real_estate_debts: extracts_sql.REAL_ESTATE_DEBTS,
    extracts.closed_debts: extracts_sql.CLOSED_DEBTS,
    extracts.staged_debts_without_credits: extracts_sql.STAGED_DEBTS_WITHOUT_CREDITS,
    extracts.first_debt_lines: extracts_sql.FIRST_DEBT_LINES,
    extracts.individual_tax_ids: extracts_sql.INDIVIDUAL_TAX_IDS,
    extracts.numbered_debts: extracts_sql.NUMBERED_DEBTS,
    extracts.nature_code_usage: extracts_sql.NATURE_CODE_USAGE,
    extracts.remapped_debt_lines: extracts_sql.REMAPPED_DEBT_LINES,
    extracts.staged_debts_with_scores: extracts_sql.STAGED_DEBTS_WITH_SCORES,
    extracts.debts_with_names: extracts_sql.DEBTS_WITH_NAMES,
    extracts.debtors_who_owe: extracts_sql.DEBTORS_WITH_DEBTS,
    extracts.links_with_both_ends: extracts_sql.MATCHED_LINKS,
    extracts.count_by_status: extracts_sql.COUNT_BY_STATUS,
    extracts.balance_by_year: extracts_sql.BALANCE_BY_YEAR,
    extracts.gaps_by_year: extracts_sql.MISSING_VALUES_BY_YEAR,
    extracts.mean_balance_by_year: extracts_sql.MEAN_BALANCE_BY_YEAR,
    extracts.distinct_links: extracts_sql.DISTINCT_LINKS,
    extracts.balance_deciles: extracts_sql.BALANCE_DECILES,
    extracts.balance_build_up: extracts_sql.CUMULATIVE_BALANCE,
    extracts.share_of_nature: extracts_sql.SHARE_OF_NATURE,
    extracts.debtor_directory: extracts_sql.DEBTOR_DIRECTORY,
    extracts.largest_debtors: extracts_sql.LARGEST_DEBTORS,
    extracts.person_register: extracts_sql.PERSON_REGISTER,
    extracts.parsed_entry_times: extracts_sql.PARSED_ENTRY_TIMES,
    extracts.repaired_entry_times: extracts_sql.REPAIRED_ENTRY_TIMES,
    extracts.debt_tax_groups: extracts_sql.DEBT_TAX_GROUPS,
    extracts.debt_status_groups: extracts_sql.DEBT_STATUS_GROUPS,
    extracts.debt_ages: extracts_sql.DEBT_AGES,
    extracts.redelivered_changes: extracts_sql.REDELIVERED_CHANGES,
    extracts.gaps_in_changes: extracts_sql.MISSING_VALUES_IN_CHANGES,
    extracts.changes_to_new_debts: extracts_sql.CHANGES_TO_NEW_DEBTS,
    extracts.oversized_changes: extracts_sql.OVERSIZED_CHANGES,
    extracts.staging_preview: extracts_sql.STAGING_PREVIEW,
    extracts.star_preview: extracts_sql.STAR_PREVIEW,
}
