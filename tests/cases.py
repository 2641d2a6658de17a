"""The jobs that have DuckDB cross-check SQL, paired with it."""

from lakestar.plans import checks, checks_sql, refresh, reports, reports_sql, star, star_sql, stays

ORACLE_CASES = {
    "arrivals_by_state": (reports.arrivals_by_state, reports_sql.ARRIVALS_BY_STATE),
    "arrivals_by_month": (reports.arrivals_by_month, reports_sql.ARRIVALS_BY_MONTH),
    "arrivals_by_state_month": (reports.arrivals_by_state_month, reports_sql.ARRIVALS_BY_STATE_MONTH),
    "daily_arrivals_by_port": (reports.daily_arrivals_by_port, reports_sql.DAILY_ARRIVALS_BY_PORT),
    "arrivals_by_country_port": (reports.arrivals_by_country_port, reports_sql.ARRIVALS_BY_COUNTRY_PORT),
    "top_countries": (reports.top_countries, reports_sql.TOP_COUNTRIES),
    "top_ports": (reports.top_ports, reports_sql.TOP_PORTS),
    "top_ports_per_country": (reports.top_ports_per_country, reports_sql.TOP_PORTS_PER_COUNTRY),
    "top_states": (reports.top_states, reports_sql.TOP_STATES),
    "arrivals_by_visa_class": (reports.arrivals_by_visa_class, reports_sql.ARRIVALS_BY_VISA_CLASS),
    "arrivals_by_mode": (reports.arrivals_by_mode, reports_sql.ARRIVALS_BY_MODE),
    "state_demographic_totals": (reports.state_demographic_totals, reports_sql.STATE_DEMOGRAPHIC_TOTALS),
    "arrivals_per_capita_by_state": (reports.arrivals_per_capita_by_state, reports_sql.ARRIVALS_PER_CAPITA_BY_STATE),
    "stay_length_by_visa": (reports.stay_length_by_visa, reports_sql.STAY_LENGTH_BY_VISA),
    "age_bands_by_country": (reports.age_bands_by_country, reports_sql.AGE_BANDS_BY_COUNTRY),
    "gender_by_country": (reports.gender_by_country, reports_sql.GENDER_BY_COUNTRY),
    "busiest_arrival_days": (reports.busiest_arrival_days, reports_sql.BUSIEST_ARRIVAL_DAYS),
    "arrivals_by_port_state": (reports.arrivals_by_port_state, reports_sql.ARRIVALS_BY_PORT_STATE),
    "arrivals_by_country_month": (reports.arrivals_by_country_month, reports_sql.ARRIVALS_BY_COUNTRY_MONTH),
    "overstays_by_visa": (reports.overstays_by_visa, reports_sql.OVERSTAYS_BY_VISA),
    "stay_length_by_visa_month": (reports.stay_length_by_visa_month, reports_sql.STAY_LENGTH_BY_VISA_MONTH),
    "port_traveller_states": (reports.port_traveller_states, reports_sql.PORT_TRAVELLER_STATES),
    "arrivals_drilldown": (reports.arrivals_drilldown, reports_sql.ARRIVALS_DRILLDOWN),
    "visitors_present_by_day": (reports.visitors_present_by_day, reports_sql.VISITORS_PRESENT_BY_DAY),
    "unusual_arrival_days": (reports.unusual_arrival_days, reports_sql.UNUSUAL_ARRIVAL_DAYS),
    "scan_arrivals": (star.scan_arrivals, star_sql.SCAN_ARRIVALS),
    "fill_nulls": (star.fill_nulls, star_sql.FILL_NULLS),
    "derive_columns": (star.derive_columns, star_sql.DERIVE_COLUMNS),
    "sas_days_to_date": (star.sas_days_to_date, star_sql.SAS_DAYS_TO_DATE),
    "codes_to_int": (star.codes_to_int, star_sql.CODES_TO_INT),
    "parse_compact_date": (star.parse_compact_date, star_sql.PARSE_COMPACT_DATE),
    "codes_to_string": (star.codes_to_string, star_sql.CODES_TO_STRING),
    "immigration_fact": (star.immigration_fact, star_sql.IMMIGRATION_FACT),
    "date_dim": (star.date_dim, star_sql.DATE_DIM),
    "immigrant_dim": (star.immigrant_dim, star_sql.IMMIGRANT_DIM),
    "mode_of_arrival_dim": (star.mode_of_arrival_dim, star_sql.MODE_OF_ARRIVAL_DIM),
    "port_dim": (star.port_dim, star_sql.PORT_DIM),
    "visa_dim": (star.visa_dim, star_sql.VISA_DIM),
    "country_dim": (star.country_dim, star_sql.COUNTRY_DIM),
    "demograph_dim": (star.demograph_dim, star_sql.DEMOGRAPH_DIM),
    "clean_port_codes": (star.clean_port_codes, star_sql.CLEAN_PORT_CODES),
    "clean_country_codes": (star.clean_country_codes, star_sql.CLEAN_COUNTRY_CODES),
    "clean_visa_codes": (star.clean_visa_codes, star_sql.CLEAN_VISA_CODES),
    "clean_mode_codes": (star.clean_mode_codes, star_sql.CLEAN_MODE_CODES),
    "rejected_lookup_lines": (star.rejected_lookup_lines, star_sql.REJECTED_LOOKUP_LINES),
    "dedupe_dimension": (star.dedupe_dimension, star_sql.DEDUPE_DIMENSION),
    "dedupe_arrivals": (star.dedupe_arrivals, star_sql.DEDUPE_ARRIVALS),
    "join_country": (star.join_country, star_sql.JOIN_COUNTRY),
    "join_port": (star.join_port, star_sql.JOIN_PORT),
    "join_mode": (star.join_mode, star_sql.JOIN_MODE),
    "join_visa": (star.join_visa, star_sql.JOIN_VISA),
    "join_immigrant": (star.join_immigrant, star_sql.JOIN_IMMIGRANT),
    "join_date": (star.join_date, star_sql.JOIN_DATE),
    "join_demographics": (star.join_demographics, star_sql.JOIN_DEMOGRAPHICS),
    "star_join": (star.star_join, star_sql.STAR_JOIN),
    "extract_star": (star.extract_star, checks_sql.EXTRACT_STAR),
    "table_row_counts": (checks.table_row_counts, checks_sql.TABLE_ROW_COUNTS),
    "check_not_empty": (checks.check_not_empty, checks_sql.CHECK_NOT_EMPTY),
    "check_not_null": (checks.check_not_null, checks_sql.CHECK_NOT_NULL),
    "check_types": (checks.check_types, checks_sql.CHECK_TYPES),
    "check_primary_key": (checks.check_primary_key, checks_sql.CHECK_PRIMARY_KEY),
    "check_max_length": (checks.check_max_length, checks_sql.CHECK_MAX_LENGTH),
    "check_date_order": (checks.check_date_order, checks_sql.CHECK_DATE_ORDER),
    "null_profile": (checks.null_profile, checks_sql.NULL_PROFILE),
    "orphan_codes": (checks.orphan_codes, checks_sql.ORPHAN_CODES),
    "late_arrivals_report": (checks.late_arrivals_report, checks_sql.LATE_ARRIVALS_REPORT),
    "repeat_deliveries_by_month": (checks.repeat_deliveries_by_month, checks_sql.REPEAT_DELIVERIES_BY_MONTH),
    "data_dictionary": (checks.data_dictionary, checks_sql.DATA_DICTIONARY),
    "repair_arrival_codes": (refresh.repair_arrival_codes, checks_sql.REPAIR_ARRIVAL_CODES),
    "compare_deliveries": (checks.compare_deliveries, checks_sql.COMPARE_DELIVERIES),
    "build_training_table": (stays.build_training_table, reports_sql.BUILD_TRAINING_TABLE),
}
