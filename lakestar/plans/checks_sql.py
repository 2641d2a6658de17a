"""DuckDB cross-check SQL for the check and delivery-report jobs of
:mod:`lakestar.plans.checks` and for extract_star."""

from lakestar.plans.shared_sql import int_code, sas_date, with_prelude
from lakestar.operators.deliveries import COMPARED_COLUMNS
from lakestar.spec import ARRIVALS_SCHEMA, STAR_TABLES

# Where each star table's rows come from, in the shared SQL.
_STAR_SOURCES = {
    "immigration_fact": "fact",
    "date_dim": "typed",
    "immigrant_dim": "typed",
    "mode_of_arrival_dim": "modes",
    "port_dim": "ports",
    "visa_dim": "visas",
    "country_dim": "countries",
    "demograph_dim": "city_demographics",
}

_ROW_COUNTS = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {src}" for name, src in _STAR_SOURCES.items()
)

TABLE_ROW_COUNTS = with_prelude(_ROW_COUNTS)

CHECK_NOT_EMPTY = with_prelude(f"SELECT table_name, row_count, row_count > 0 AS passed FROM ({_ROW_COUNTS})")

EXTRACT_STAR = with_prelude(
    "\nUNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count, {len(STAR_TABLES[name].columns)} AS column_count "
        f"FROM {src}"
        for name, src in _STAR_SOURCES.items()
    )
)

CHECK_NOT_NULL = with_prelude(
    """SELECT 'mode_code' AS column_name, count(*) FILTER (WHERE mode_code IS NULL) AS nulls FROM fact
UNION ALL SELECT 'visatype', count(*) FILTER (WHERE visatype IS NULL) FROM fact"""
)

_CONVERSIONS = (
    ("arrdate", "arr_date"),
    ("depdate", "dep_date"),
    ("i94bir", "age"),
    ("biryear", "year_of_birth"),
    ("i94cit", "city_code"),
    ("i94res", "country_code"),
    ("i94mon", "month"),
    ("cicid", "id"),
    ("i94visa", "visa"),
    ("i94yr", "year_of_data"),
    ("i94mode", "mode_code"),
    ("dtadfile", "date_added_to_file"),
)

CHECK_TYPES = with_prelude(
    "\nUNION ALL ".join(
        f"SELECT '{src}' AS source_column, '{dst}' AS target_column, "
        f"count(*) FILTER (WHERE {src} IS NOT NULL AND {dst} IS NULL) AS failures FROM typed"
        for src, dst in _CONVERSIONS
    )
)

_KEY_SOURCES = (
    ("immigration_fact", "fact", "id"),
    ("immigrant_dim", "typed", "id"),
    ("mode_of_arrival_dim", "modes", "mode_code"),
    ("port_dim", "ports", "port_code"),
    ("visa_dim", "visas", "visatype"),
    ("country_dim", "countries", "country_code"),
)

CHECK_PRIMARY_KEY = with_prelude(
    "\nUNION ALL ".join(
        f"SELECT '{name}' AS table_name, CAST({key} AS VARCHAR) AS key_value, count(*) AS occurrences "
        f"FROM {src} GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1"
        for name, src, key in _KEY_SOURCES
    )
)

_DEMOGRAPH = "(SELECT city, state, state_code, race FROM city_demographics)"

CHECK_MAX_LENGTH = with_prelude(
    "\nUNION ALL ".join(
        f"SELECT '{name}' AS table_name, '{c.name}' AS column_name, {c.width} AS max_length, "
        f"count(*) FILTER (WHERE length({c.name}) > {c.width}) AS violations, "
        f"CAST(max(length({c.name})) AS INTEGER) AS longest FROM "
        + (_STAR_SOURCES[name] if name != "demograph_dim" else _DEMOGRAPH)
        for name, spec in STAR_TABLES.items()
        for c in spec.columns
        if c.width is not None
    )
)

CHECK_DATE_ORDER = f"""SELECT cicid, i94yr, i94mon, arr_date, dep_date,
  CAST(date_diff('day', dep_date, arr_date) AS INTEGER) AS days_before
FROM (SELECT cicid, i94yr, i94mon, {sas_date('arrdate')} AS arr_date, {sas_date('depdate')} AS dep_date
      FROM arrivals)
WHERE dep_date < arr_date"""

NULL_PROFILE = "\nUNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, "
    + (
        f"count(*) FILTER (WHERE \"{f.name}\" IS NULL OR isnan(\"{f.name}\"))"
        if f.dataType.typeName() == "double"
        else f"count(*) FILTER (WHERE \"{f.name}\" IS NULL)"
    )
    + " AS missing, count(*) AS rows FROM arrivals"
    for f in ARRIVALS_SCHEMA.fields
)

ORPHAN_CODES = with_prelude(
    f"""SELECT u.kind, u.code, u.rows FROM (
  SELECT kind, code, count(*) AS rows FROM (
    SELECT 'country' AS kind, CAST({int_code('i94res')} AS VARCHAR) AS code FROM arrivals
    UNION ALL SELECT 'port', i94port FROM arrivals
    UNION ALL SELECT 'mode', CAST({int_code('i94mode')} AS VARCHAR) FROM arrivals
    UNION ALL SELECT 'visatype', visatype FROM arrivals
    UNION ALL SELECT 'state', i94addr FROM arrivals)
  WHERE code IS NOT NULL GROUP BY kind, code) u
WHERE NOT EXISTS (
  SELECT 1 FROM (
    SELECT 'country' AS kind, CAST(country_code AS VARCHAR) AS code FROM countries
    UNION ALL SELECT 'port', port_code FROM ports
    UNION ALL SELECT 'mode', CAST(mode_code AS VARCHAR) FROM modes
    UNION ALL SELECT 'visatype', visatype FROM visas
    UNION ALL SELECT 'state', state_code FROM city_demographics) k
  WHERE k.kind = u.kind AND k.code = u.code)"""
)

LATE_ARRIVALS_REPORT = f"""SELECT year_of_data, month, count(*) AS rows,
  count(*) FILTER (WHERE lag > 0) AS late_rows,
  CAST(max(CASE WHEN lag > 0 THEN lag END) AS INTEGER) AS max_days_late
FROM (
  SELECT year_of_data, month,
    date_diff('day', arr_date,
              CASE WHEN month BETWEEN 1 AND 12 AND year_of_data BETWEEN 1 AND 9999
                   THEN make_date(year_of_data, month, 1) END) AS lag
  FROM (SELECT {int_code('i94yr')} AS year_of_data, {int_code('i94mon')} AS month,
               {sas_date('arrdate')} AS arr_date FROM arrivals))
GROUP BY year_of_data, month"""

REPEAT_DELIVERIES_BY_MONTH = f"""WITH whole AS (SELECT *, count(*) AS n FROM arrivals GROUP BY ALL),
per_record AS (
  SELECT cicid, {int_code('i94yr')} AS year_of_data, {int_code('i94mon')} AS month,
    sum(n) AS rows, count(*) AS distinct_rows
  FROM whole GROUP BY 1, 2, 3),
flagged AS (
  SELECT *, (year_of_data * 100 + month) > min(year_of_data * 100 + month) OVER (PARTITION BY cicid) AS resent
  FROM per_record)
SELECT year_of_data, month, CAST(sum(rows) AS BIGINT) AS rows, count(*) AS distinct_records,
  CAST(sum(rows) - sum(distinct_rows) AS BIGINT) AS exact_repeats,
  count(*) FILTER (WHERE resent) AS resent_records
FROM flagged GROUP BY year_of_data, month"""


def _profile_sql(table: str, source: str, column: str, dtype: str, description: str) -> str:
    value = f"CASE WHEN NOT isnan({column}) THEN {column} END" if dtype == "double" else f'"{column}"'
    number = f"CAST({{}}({value}) AS DOUBLE)" if dtype in ("int", "double") else "CAST(NULL AS DOUBLE)"
    day = f"{{}}({value})" if dtype == "date" else "CAST(NULL AS DATE)"
    longest = f"CAST(max(length({value})) AS INTEGER)" if dtype == "string" else "CAST(NULL AS INTEGER)"
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{dtype}' AS data_type, '{description}' AS description,
  count(*) AS rows, count(*) - count({value}) AS missing, count(DISTINCT {value}) AS distinct_values,
  {number.format('min')} AS min_number, {number.format('max')} AS max_number, {day.format('min')} AS min_date,
  {day.format('max')} AS max_date, {longest} AS max_length FROM {source}"""


DATA_DICTIONARY = with_prelude(
    "\nUNION ALL ".join(
        _profile_sql(name, source, c.name, c.dtype, c.description)
        for name, source in _STAR_SOURCES.items()
        for c in STAR_TABLES[name].columns
    )
)

_FORM = r"lower(regexp_replace({}, '^\s+|\s+$', '', 'g'))"


def _repaired(column: str, table: str) -> str:
    """The valid code for a fact column: itself, or the only one with its normal form."""
    same = f"(SELECT DISTINCT {column} AS c FROM {table} WHERE {_FORM.format(column)} = {_FORM.format('f.' + column)})"
    return (
        f"CASE WHEN f.{column} NOT IN (SELECT {column} FROM {table} WHERE {column} IS NOT NULL) "
        f"AND (SELECT count(*) FROM {same}) = 1 THEN (SELECT min(c) FROM {same}) ELSE f.{column} END"
    )


REPAIR_ARRIVAL_CODES = with_prelude(
    f"""SELECT id, arr_date, country_code, s.new AS state_code, p.new AS port_code, mode_code, visa, v.new AS visatype,
  CAST(s.new IS DISTINCT FROM s.old AS INTEGER) + CAST(p.new IS DISTINCT FROM p.old AS INTEGER)
    + CAST(v.new IS DISTINCT FROM v.old AS INTEGER) AS repairs
FROM fact
JOIN (SELECT state_code AS old, {_repaired('state_code', 'city_demographics')} AS new FROM (SELECT DISTINCT state_code FROM fact) f) s
  ON fact.state_code IS NOT DISTINCT FROM s.old
JOIN (SELECT port_code AS old, {_repaired('port_code', 'ports')} AS new FROM (SELECT DISTINCT port_code FROM fact) f) p
  ON fact.port_code IS NOT DISTINCT FROM p.old
JOIN (SELECT visatype AS old, {_repaired('visatype', 'visas')} AS new FROM (SELECT DISTINCT visatype FROM fact) f) v
  ON fact.visatype IS NOT DISTINCT FROM v.old"""
)

_VALUES = ", ".join(f"{{'c': '{c}', 'v': nullif(CAST({c} AS VARCHAR), 'nan')}}" for c in COMPARED_COLUMNS)

COMPARE_DELIVERIES = f"""WITH each AS (SELECT i94yr, i94mon, unnest([{_VALUES}]) AS x FROM arrivals),
months AS (SELECT i94yr, i94mon, count(*) AS n, row_number() OVER (ORDER BY i94yr, i94mon) AS k FROM arrivals GROUP BY 1, 2),
shares AS (SELECT k, x.c AS c, x.v AS v, count(*) / any_value(n)::DOUBLE AS s FROM each JOIN months USING (i94yr, i94mon) GROUP BY 1, 2, 3),
pairs AS (
  SELECT coalesce(a.k, b.k + 1) AS k, coalesce(a.c, b.c) AS c, coalesce(a.v, b.v) AS v, coalesce(a.s, 0) AS now, coalesce(b.s, 0) AS old
  FROM shares a FULL JOIN shares b ON a.k = b.k + 1 AND a.c = b.c AND a.v IS NOT DISTINCT FROM b.v)
SELECT CAST(i94yr AS INTEGER) AS year_of_data, CAST(i94mon AS INTEGER) AS month, c AS column_name, sum(abs(now - old)) / 2 AS shift,
  count(*) FILTER (WHERE v IS NOT NULL AND old = 0) AS new_values, count(*) FILTER (WHERE v IS NOT NULL AND now = 0) AS gone_values,
  coalesce(sum(now) FILTER (WHERE v IS NULL), 0) AS missing_share, coalesce(sum(old) FILTER (WHERE v IS NULL), 0) AS missing_share_before
FROM pairs JOIN months USING (k) WHERE k > 1 GROUP BY 1, 2, 3"""
