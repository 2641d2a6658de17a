"""DuckDB SQL fragments that state, independently of the Spark code, what the
typed arrivals, the fact table and the repaired lookups contain.

The report, star and check modules build their cross-check SQL from these
fragments; the test suite runs that SQL in DuckDB over the same Parquet
tables and compares the results with the Spark jobs.
"""

from __future__ import annotations


def int_code(x: str) -> str:
    """Truncate a double toward zero into a 32-bit integer; NaN, infinities and overflow give NULL."""
    return f"(CASE WHEN {x} < 2147483648.0 AND {x} > -2147483649.0 THEN TRY_CAST(trunc({x}) AS INTEGER) END)"


def sas_date(x: str) -> str:
    """Day count since 1960-01-01 (truncated) as a DATE."""
    return f"(DATE '1960-01-01' + {int_code(x)})"


def compact_date(x: str) -> str:
    """Exactly eight digits forming a real yyyyMMdd date, else NULL."""
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]{{8}}') THEN CAST(try_strptime({x}, '%Y%m%d') AS DATE) END)"


def strip_field(x: str) -> str:
    """Trim white space and apostrophes at both ends; empty gives NULL."""
    return rf"NULLIF(regexp_replace({x}, '^[\s'']+|[\s'']+$', '', 'g'), '')"


def _no_nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


_LINE = r"'^\s*([A-Za-z0-9.]+)[,\s''=]*(.*)$'"

FILLED = f"""filled AS (
  SELECT * REPLACE (
    coalesce({_no_nan('depdate')}, 23146.0) AS depdate,
    coalesce({_no_nan('i94bir')}, -1.0) AS i94bir,
    coalesce({_no_nan('biryear')}, 2021.0) AS biryear,
    coalesce({_no_nan('i94mode')}, 4.0) AS i94mode,
    coalesce(dtadfile, '20210618') AS dtadfile,
    coalesce(i94addr, 'unknown') AS i94addr,
    coalesce(occup, 'unknown') AS occup,
    coalesce(gender, 'unknown') AS gender)
  FROM arrivals)"""

TYPED = f"""typed AS (
  SELECT *,
    {sas_date('arrdate')} AS arr_date,
    {sas_date('depdate')} AS dep_date,
    {int_code('i94bir')} AS age,
    {int_code('biryear')} AS year_of_birth,
    {int_code('i94cit')} AS city_code,
    {int_code('i94res')} AS country_code,
    {int_code('i94mon')} AS month,
    {int_code('cicid')} AS id,
    {int_code('i94visa')} AS visa,
    {int_code('i94yr')} AS year_of_data,
    {int_code('i94mode')} AS mode_code,
    {compact_date('dtadfile')} AS date_added_to_file,
    i94port AS port_code,
    i94addr AS state_code
  FROM filled)"""

FACT = """fact AS (
  SELECT id, arr_date, country_code, state_code, port_code, mode_code, visa, visatype FROM typed)"""


def _keyed(table: str) -> str:
    return f"""{table}_keyed AS (
  SELECT line_no, line, regexp_extract(line, {_LINE}, 1) AS k, regexp_extract(line, {_LINE}, 2) AS r
  FROM {table} WHERE line_no > 1)"""


_INT_KEY = "regexp_full_match(k, '[0-9]+') AND TRY_CAST(k AS INTEGER) IS NOT NULL"

LOOKUPS = ",\n".join(
    [
        _keyed("port_lines"),
        _keyed("country_lines"),
        _keyed("visa_lines"),
        _keyed("mode_lines"),
        f"""ports AS (
  SELECT line_no, k AS port_code,
    {strip_field("CASE WHEN contains(r, ',') THEN regexp_extract(r, '^(.*),([^,]*)$', 1) ELSE r END")} AS port_name,
    {strip_field("CASE WHEN contains(r, ',') THEN regexp_extract(r, '^(.*),([^,]*)$', 2) END")} AS state_code
  FROM port_lines_keyed WHERE k <> '')""",
        f"""countries AS (
  SELECT line_no, TRY_CAST(k AS INTEGER) AS country_code, {strip_field('r')} AS country
  FROM country_lines_keyed WHERE {_INT_KEY})""",
        f"""modes AS (
  SELECT line_no, TRY_CAST(k AS INTEGER) AS mode_code, {strip_field('r')} AS mode_name
  FROM mode_lines_keyed WHERE {_INT_KEY})""",
        f"""visas AS (
  SELECT line_no, TRY_CAST(k AS INTEGER) AS visa_code,
    {strip_field('p[1]')} AS visatype,
    {strip_field('p[2]')} AS category,
    {strip_field("CASE WHEN len(p) >= 3 THEN array_to_string(p[3:], ',') END")} AS description
  FROM (SELECT *, string_split(r, ',') AS p FROM visa_lines_keyed) WHERE {_INT_KEY})""",
        """country_one AS (
  SELECT country_code, country FROM (
    SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY country ASC NULLS FIRST, line_no) AS rn
    FROM countries) WHERE rn = 1)""",
        """port_one AS (
  SELECT port_code, port_name, state_code AS port_state_code FROM (
    SELECT *, row_number() OVER (PARTITION BY port_code
      ORDER BY port_name ASC NULLS FIRST, state_code ASC NULLS FIRST, line_no) AS rn
    FROM ports) WHERE rn = 1)""",
        """mode_one AS (
  SELECT mode_code, mode_name FROM (
    SELECT *, row_number() OVER (PARTITION BY mode_code ORDER BY mode_name ASC NULLS FIRST, line_no) AS rn
    FROM modes) WHERE rn = 1)""",
        """visa_one AS (
  SELECT visa_code, visatype, category, description FROM (
    SELECT *, row_number() OVER (PARTITION BY visatype
      ORDER BY visa_code ASC NULLS FIRST, category ASC NULLS FIRST, description ASC NULLS FIRST) AS rn
    FROM visas) WHERE rn = 1)""",
        r"""city_once AS (
  SELECT * FROM (
    SELECT state_code, regexp_replace(city, '^\s+|\s+$', '', 'g') AS city_name,
      total_population, male_population, female_population, number_of_veterans, foreign_born,
      row_number() OVER (PARTITION BY state_code, regexp_replace(city, '^\s+|\s+$', '', 'g')
        ORDER BY total_population DESC NULLS LAST, male_population DESC NULLS LAST,
                 female_population DESC NULLS LAST, number_of_veterans DESC NULLS LAST,
                 foreign_born DESC NULLS LAST) AS rn
    FROM city_demographics) WHERE rn = 1)""",
        """state_totals AS (
  SELECT state_code, count(*) AS cities,
    CAST(sum(total_population) AS BIGINT) AS total_population,
    CAST(sum(male_population) AS BIGINT) AS male_population,
    CAST(sum(female_population) AS BIGINT) AS female_population,
    CAST(sum(number_of_veterans) AS BIGINT) AS number_of_veterans,
    CAST(sum(foreign_born) AS BIGINT) AS foreign_born
  FROM city_once GROUP BY state_code)""",
    ]
)

PRELUDE = "WITH " + ",\n".join([FILLED, TYPED, FACT, LOOKUPS]) + "\n"


def with_prelude(select: str) -> str:
    """A complete statement: the shared CTEs followed by ``select``."""
    return PRELUDE + select.strip() + "\n"
