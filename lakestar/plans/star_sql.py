"""DuckDB cross-check SQL for the preparation, dimension and join jobs of
:mod:`lakestar.plans.star`."""

from lakestar.plans.shared_sql import compact_date, int_code, sas_date, with_prelude

_FACT_COLS = "f.id, f.arr_date, f.country_code, f.state_code, f.port_code, f.mode_code, f.visa, f.visatype"

SCAN_ARRIVALS = "SELECT * FROM arrivals"

FILL_NULLS = with_prelude("SELECT * FROM filled")

DERIVE_COLUMNS = with_prelude("SELECT * FROM typed")

SAS_DAYS_TO_DATE = (
    f"SELECT cicid, arrdate, {sas_date('arrdate')} AS arr_date, depdate, {sas_date('depdate')} AS dep_date "
    "FROM arrivals"
)

CODES_TO_INT = (
    "SELECT cicid, "
    + ", ".join(
        f"{int_code(src)} AS {dst}"
        for src, dst in (
            ("cicid", "id"),
            ("i94bir", "age"),
            ("biryear", "year_of_birth"),
            ("i94cit", "city_code"),
            ("i94res", "country_code"),
            ("i94mon", "month"),
            ("i94visa", "visa"),
            ("i94yr", "year_of_data"),
            ("i94mode", "mode_code"),
        )
    )
    + " FROM arrivals"
)

PARSE_COMPACT_DATE = f"SELECT cicid, dtadfile, {compact_date('dtadfile')} AS date_added_to_file FROM arrivals"

CODES_TO_STRING = "SELECT cicid, i94port AS port_code, i94addr AS state_code FROM arrivals"

IMMIGRATION_FACT = with_prelude("SELECT * FROM fact")

DATE_DIM = with_prelude("SELECT arr_date, dep_date, month, year_of_data FROM typed")

IMMIGRANT_DIM = with_prelude("SELECT id, age, year_of_birth, gender FROM typed")

MODE_OF_ARRIVAL_DIM = with_prelude("SELECT mode_code, mode_name FROM modes")

PORT_DIM = with_prelude("SELECT port_code, port_name, state_code FROM ports")

VISA_DIM = with_prelude("SELECT visa_code, visatype, category, description FROM visas")

COUNTRY_DIM = with_prelude("SELECT country_code, country FROM countries")

DEMOGRAPH_DIM = """SELECT city, state, state_code, median_Age AS median_age, male_population, female_population,
  total_population, number_of_veterans, race, average_household_size, "count" FROM city_demographics"""

CLEAN_PORT_CODES = with_prelude("SELECT line_no, port_code, port_name, state_code FROM ports")

CLEAN_COUNTRY_CODES = with_prelude("SELECT line_no, country_code, country FROM countries")

CLEAN_VISA_CODES = with_prelude("SELECT line_no, visa_code, visatype, category, description FROM visas")

CLEAN_MODE_CODES = with_prelude("SELECT line_no, mode_code, mode_name FROM modes")

REJECTED_LOOKUP_LINES = with_prelude(
    """SELECT 'ports' AS source, line_no, line FROM port_lines_keyed WHERE k = ''
UNION ALL SELECT 'countries', line_no, line FROM country_lines_keyed
  WHERE NOT (regexp_full_match(k, '[0-9]+') AND TRY_CAST(k AS INTEGER) IS NOT NULL)
UNION ALL SELECT 'visas', line_no, line FROM visa_lines_keyed
  WHERE NOT (regexp_full_match(k, '[0-9]+') AND TRY_CAST(k AS INTEGER) IS NOT NULL)
UNION ALL SELECT 'modes', line_no, line FROM mode_lines_keyed
  WHERE NOT (regexp_full_match(k, '[0-9]+') AND TRY_CAST(k AS INTEGER) IS NOT NULL)"""
)

DEDUPE_DIMENSION = with_prelude("SELECT visa_code, visatype, category, description FROM visa_one")

DEDUPE_ARRIVALS = "SELECT DISTINCT * FROM arrivals"

JOIN_COUNTRY = with_prelude(
    f"SELECT {_FACT_COLS}, o.country FROM fact f LEFT JOIN country_one o ON f.country_code = o.country_code"
)

JOIN_PORT = with_prelude(
    f"SELECT {_FACT_COLS}, p.port_name, p.port_state_code FROM fact f LEFT JOIN port_one p ON f.port_code = p.port_code"
)

JOIN_MODE = with_prelude(
    f"SELECT {_FACT_COLS}, m.mode_name FROM fact f LEFT JOIN mode_one m ON f.mode_code = m.mode_code"
)

JOIN_VISA = with_prelude(
    f"SELECT {_FACT_COLS}, v.category, v.description FROM fact f LEFT JOIN visa_one v ON f.visatype = v.visatype"
)

_IMMIGRANT_ONE = """(SELECT id, age, year_of_birth, gender FROM (
    SELECT id, age, year_of_birth, gender, row_number() OVER (PARTITION BY id
      ORDER BY age ASC NULLS FIRST, year_of_birth ASC NULLS FIRST, gender ASC NULLS FIRST) AS rn
    FROM typed) WHERE rn = 1)"""

_DATE_ONE = """(SELECT arr_date, month, year_of_data FROM (
    SELECT arr_date, month, year_of_data, row_number() OVER (PARTITION BY arr_date
      ORDER BY year_of_data ASC NULLS FIRST, month ASC NULLS FIRST) AS rn
    FROM typed) WHERE rn = 1)"""

JOIN_IMMIGRANT = with_prelude(
    f"""SELECT {_FACT_COLS}, i.age, i.year_of_birth, i.gender
FROM fact f LEFT JOIN {_IMMIGRANT_ONE} i ON f.id = i.id"""
)

JOIN_DATE = with_prelude(
    f"""SELECT {_FACT_COLS}, d.month, d.year_of_data
FROM fact f LEFT JOIN {_DATE_ONE} d ON f.arr_date = d.arr_date"""
)

JOIN_DEMOGRAPHICS = with_prelude(
    f"""SELECT {_FACT_COLS}, t.cities AS state_cities, t.total_population AS state_population
FROM fact f LEFT JOIN state_totals t ON f.state_code = t.state_code"""
)

STAR_JOIN = with_prelude(
    f"""SELECT {_FACT_COLS}, o.country, p.port_name, p.port_state_code, m.mode_name, v.category, v.description,
  i.age, i.year_of_birth, i.gender, d.month, d.year_of_data,
  t.cities AS state_cities, t.total_population AS state_population
FROM fact f
LEFT JOIN country_one o ON f.country_code = o.country_code
LEFT JOIN port_one p ON f.port_code = p.port_code
LEFT JOIN mode_one m ON f.mode_code = m.mode_code
LEFT JOIN visa_one v ON f.visatype = v.visatype
LEFT JOIN {_IMMIGRANT_ONE} i ON f.id = i.id
LEFT JOIN {_DATE_ONE} d ON f.arr_date = d.arr_date
LEFT JOIN state_totals t ON f.state_code = t.state_code"""
)
