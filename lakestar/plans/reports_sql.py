"""DuckDB cross-check SQL for the report jobs of :mod:`lakestar.plans.reports`."""

from lakestar.plans.shared_sql import sas_date, with_prelude

ARRIVALS_BY_STATE = with_prelude("SELECT state_code, count(*) AS arrivals FROM fact GROUP BY state_code")

ARRIVALS_BY_MONTH = with_prelude(
    """SELECT CAST(year(arr_date) AS INTEGER) AS year, CAST(month(arr_date) AS INTEGER) AS month,
  count(*) AS arrivals FROM fact GROUP BY 1, 2"""
)

ARRIVALS_BY_STATE_MONTH = with_prelude(
    """SELECT state_code, CAST(year(arr_date) AS INTEGER) AS year, CAST(month(arr_date) AS INTEGER) AS month,
  count(*) AS arrivals FROM fact GROUP BY 1, 2, 3"""
)

DAILY_ARRIVALS_BY_PORT = with_prelude(
    "SELECT arr_date, port_code, count(*) AS arrivals FROM fact GROUP BY arr_date, port_code"
)

ARRIVALS_BY_COUNTRY_PORT = with_prelude(
    """SELECT c.country_code, o.country, c.port_code, p.port_name, c.arrivals
FROM (SELECT country_code, port_code, count(*) AS arrivals FROM fact GROUP BY 1, 2) c
LEFT JOIN country_one o ON c.country_code = o.country_code
LEFT JOIN port_one p ON c.port_code = p.port_code"""
)

TOP_COUNTRIES = with_prelude(
    """SELECT CAST(r.rank AS INTEGER) AS rank, r.country_code, o.country, r.arrivals
FROM (SELECT country_code, arrivals,
        row_number() OVER (ORDER BY arrivals DESC, country_code ASC NULLS LAST) AS rank
      FROM (SELECT country_code, count(*) AS arrivals FROM fact GROUP BY 1)) r
LEFT JOIN country_one o ON r.country_code = o.country_code
WHERE r.rank <= 10"""
)

TOP_PORTS = with_prelude(
    """SELECT CAST(r.rank AS INTEGER) AS rank, r.port_code, p.port_name, p.port_state_code, r.arrivals
FROM (SELECT port_code, arrivals,
        row_number() OVER (ORDER BY arrivals DESC, port_code ASC NULLS LAST) AS rank
      FROM (SELECT port_code, count(*) AS arrivals FROM fact GROUP BY 1)) r
LEFT JOIN port_one p ON r.port_code = p.port_code
WHERE r.rank <= 10"""
)

TOP_PORTS_PER_COUNTRY = with_prelude(
    """SELECT country_code, country, CAST(rank AS INTEGER) AS rank, port_code, port_name, arrivals
FROM (
  SELECT c.country_code, o.country, c.port_code, p.port_name, c.arrivals,
    row_number() OVER (PARTITION BY c.country_code ORDER BY c.arrivals DESC, c.port_code ASC NULLS LAST) AS rank
  FROM (SELECT country_code, port_code, count(*) AS arrivals FROM fact GROUP BY 1, 2) c
  LEFT JOIN country_one o ON c.country_code = o.country_code
  LEFT JOIN port_one p ON c.port_code = p.port_code)
WHERE rank <= 3"""
)

TOP_STATES = with_prelude(
    """SELECT CAST(r.rank AS INTEGER) AS rank, r.state_code, n.state_name, r.arrivals
FROM (SELECT state_code, arrivals,
        row_number() OVER (ORDER BY arrivals DESC, state_code ASC NULLS LAST) AS rank
      FROM (SELECT state_code, count(*) AS arrivals FROM fact GROUP BY 1)) r
LEFT JOIN (SELECT state_code, min(state) AS state_name FROM city_demographics GROUP BY 1) n
  ON r.state_code = n.state_code
WHERE r.rank <= 10"""
)

ARRIVALS_BY_VISA_CLASS = with_prelude(
    """SELECT c.visatype, v.category, v.description, c.arrivals
FROM (SELECT visatype, count(*) AS arrivals FROM fact GROUP BY 1) c
LEFT JOIN visa_one v ON c.visatype = v.visatype"""
)

ARRIVALS_BY_MODE = with_prelude(
    """SELECT c.mode_code, m.mode_name, c.arrivals
FROM (SELECT mode_code, count(*) AS arrivals FROM fact GROUP BY 1) c
LEFT JOIN mode_one m ON c.mode_code = m.mode_code"""
)

STATE_DEMOGRAPHIC_TOTALS = with_prelude(
    """SELECT state_code, cities, total_population, male_population, female_population,
  number_of_veterans, foreign_born FROM state_totals"""
)

ARRIVALS_PER_CAPITA_BY_STATE = with_prelude(
    """SELECT c.state_code, c.arrivals, t.total_population AS population,
  CASE WHEN t.total_population <> 0
       THEN CAST(c.arrivals AS DOUBLE) * CAST(100000.0 AS DOUBLE) / CAST(t.total_population AS DOUBLE) END
    AS per_100k
FROM (SELECT state_code, count(*) AS arrivals FROM fact GROUP BY 1) c
LEFT JOIN state_totals t ON c.state_code = t.state_code"""
)

STAY_LENGTH_BY_VISA = with_prelude(
    """SELECT visatype, count(*) AS stays, avg(stay_days) AS avg_stay_days,
  CAST(min(stay_days) AS INTEGER) AS min_stay_days, CAST(max(stay_days) AS INTEGER) AS max_stay_days
FROM (SELECT visatype, CAST(date_diff('day', a, d) AS INTEGER) AS stay_days
      FROM (SELECT visatype,
                   DATE '1960-01-01' + CASE WHEN arrdate < 2147483648.0 AND arrdate > -2147483649.0
                                            THEN TRY_CAST(trunc(arrdate) AS INTEGER) END AS a,
                   DATE '1960-01-01' + CASE WHEN depdate < 2147483648.0 AND depdate > -2147483649.0
                                            THEN TRY_CAST(trunc(depdate) AS INTEGER) END AS d
            FROM arrivals WHERE depdate IS NOT NULL AND NOT isnan(depdate)))
WHERE stay_days >= 0
GROUP BY visatype"""
)

AGE_BANDS_BY_COUNTRY = with_prelude(
    """SELECT country_code, age_band, count(*) AS arrivals FROM (
  SELECT CASE WHEN i94res < 2147483648.0 AND i94res > -2147483649.0 THEN TRY_CAST(trunc(i94res) AS INTEGER) END
           AS country_code,
    CASE WHEN i94bir IS NULL OR isnan(i94bir) OR i94bir < 0 THEN 'unknown'
         WHEN i94bir < 18 THEN '0-17' WHEN i94bir < 35 THEN '18-34'
         WHEN i94bir < 55 THEN '35-54' WHEN i94bir < 75 THEN '55-74' ELSE '75+' END AS age_band
  FROM arrivals)
GROUP BY 1, 2"""
)

GENDER_BY_COUNTRY = with_prelude(
    "SELECT country_code, gender, count(*) AS arrivals FROM typed GROUP BY country_code, gender"
)

BUSIEST_ARRIVAL_DAYS = with_prelude(
    """SELECT CAST(rank AS INTEGER) AS rank, arr_date, arrivals FROM (
  SELECT arr_date, arrivals, row_number() OVER (ORDER BY arrivals DESC, arr_date ASC) AS rank
  FROM (SELECT arr_date, count(*) AS arrivals FROM fact WHERE arr_date IS NOT NULL GROUP BY 1))
WHERE rank <= 10"""
)

ARRIVALS_BY_PORT_STATE = with_prelude(
    """SELECT p.port_state_code, f.state_code, count(*) AS arrivals,
  coalesce(p.port_state_code = f.state_code, false) AS same_state
FROM fact f LEFT JOIN port_one p ON f.port_code = p.port_code
GROUP BY p.port_state_code, f.state_code"""
)

ARRIVALS_BY_COUNTRY_MONTH = with_prelude(
    """SELECT c.country_code, o.country, c.year, c.month, c.arrivals
FROM (SELECT country_code, CAST(year(arr_date) AS INTEGER) AS year, CAST(month(arr_date) AS INTEGER) AS month,
        count(*) AS arrivals FROM fact GROUP BY 1, 2, 3) c
LEFT JOIN country_one o ON c.country_code = o.country_code"""
)

OVERSTAYS_BY_VISA = with_prelude(
    """SELECT visatype, count(*) AS arrivals,
  count(*) FILTER (WHERE dtaddto = 'D/S') AS duration_of_status,
  count(over_days) AS checked,
  count(*) FILTER (WHERE over_days > 0) AS overstays,
  CAST(max(CASE WHEN over_days > 0 THEN over_days END) AS INTEGER) AS max_days_over
FROM (
  SELECT visatype, dtaddto,
    CASE WHEN depdate IS NOT NULL AND NOT isnan(depdate) THEN CAST(date_diff('day', until, dep) AS INTEGER) END
      AS over_days
  FROM (
    SELECT visatype, dtaddto, depdate,
      DATE '1960-01-01' + CASE WHEN depdate < 2147483648.0 AND depdate > -2147483649.0
                               THEN TRY_CAST(trunc(depdate) AS INTEGER) END AS dep,
      CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END
        AS until
    FROM arrivals))
GROUP BY visatype"""
)

STAY_LENGTH_BY_VISA_MONTH = """SELECT visatype, CAST(year(a) AS INTEGER) AS year, CAST(month(a) AS INTEGER) AS month,
  count(*) AS stays, avg(stay_days) AS avg_stay_days,
  CAST(min(stay_days) AS INTEGER) AS min_stay_days, CAST(max(stay_days) AS INTEGER) AS max_stay_days
FROM (SELECT visatype, a, CAST(date_diff('day', a, d) AS INTEGER) AS stay_days
      FROM (SELECT visatype,
                   DATE '1960-01-01' + CASE WHEN arrdate < 2147483648.0 AND arrdate > -2147483649.0
                                            THEN TRY_CAST(trunc(arrdate) AS INTEGER) END AS a,
                   DATE '1960-01-01' + CASE WHEN depdate < 2147483648.0 AND depdate > -2147483649.0
                                            THEN TRY_CAST(trunc(depdate) AS INTEGER) END AS d
            FROM arrivals WHERE depdate IS NOT NULL AND NOT isnan(depdate)))
WHERE stay_days >= 0
GROUP BY 1, 2, 3"""

PORT_TRAVELLER_STATES = with_prelude(
    """SELECT t.port_code, t.port_name, t.port_state_code, s.arrivals,
  t.state_code AS top_state_code, t.arrivals AS top_state_arrivals, s.same_state_arrivals
FROM (
  SELECT * FROM (
    SELECT c.port_code, p.port_name, p.port_state_code, c.state_code, c.arrivals,
      row_number() OVER (PARTITION BY c.port_code ORDER BY c.arrivals DESC, c.state_code ASC NULLS LAST) AS rn
    FROM (SELECT port_code, state_code, count(*) AS arrivals FROM fact GROUP BY 1, 2) c
    LEFT JOIN port_one p ON c.port_code = p.port_code)
  WHERE rn = 1) t
JOIN (
  SELECT c.port_code, CAST(sum(c.arrivals) AS BIGINT) AS arrivals,
    CAST(sum(CASE WHEN c.state_code = p.port_state_code THEN c.arrivals ELSE 0 END) AS BIGINT) AS same_state_arrivals
  FROM (SELECT port_code, state_code, count(*) AS arrivals FROM fact GROUP BY 1, 2) c
  LEFT JOIN port_one p ON c.port_code = p.port_code
  GROUP BY c.port_code) s
ON t.port_code IS NOT DISTINCT FROM s.port_code"""
)

ARRIVALS_DRILLDOWN = with_prelude(
    """SELECT CASE WHEN level = '' THEN 'total' ELSE level END AS level,
  country_code, state_code, port_code, year, month, arrivals
FROM (SELECT concat_ws(',', CASE WHEN grouping(country_code) = 0 THEN 'country' END,
          CASE WHEN grouping(state_code) = 0 THEN 'state' END, CASE WHEN grouping(port_code) = 0 THEN 'port' END,
          CASE WHEN grouping(year) = 0 THEN 'month' END) AS level,
        country_code, state_code, port_code, year, month, count(*) AS arrivals
      FROM (SELECT *, CAST(year(arr_date) AS INTEGER) AS year, CAST(month(arr_date) AS INTEGER) AS month FROM fact)
      GROUP BY CUBE (country_code, state_code, port_code, (year, month)))"""
)

# Each record as its latest delivery has it.
LATEST_RECORDS = "SELECT DISTINCT ON (cicid) * FROM arrivals ORDER BY cicid, i94yr DESC, i94mon DESC"

VISITORS_PRESENT_BY_DAY = f"""WITH stays AS (
  SELECT coalesce(i94addr, 'unknown') AS state_code, {sas_date('arrdate')} AS a, {sas_date('depdate')} AS d
  FROM ({LATEST_RECORDS})),
moves AS (
  SELECT state_code, a AS day, 1 AS i, 0 AS o, CASE WHEN d IS NULL THEN 1 ELSE 0 END AS u
  FROM stays WHERE a IS NOT NULL AND (d IS NULL OR d >= a)
  UNION ALL SELECT state_code, d, 0, 1, 0 FROM stays WHERE d >= a)
SELECT state_code, day, CAST(sum(i) AS BIGINT) AS arrived, CAST(sum(o) AS BIGINT) AS departed,
  CAST(sum(sum(i) - sum(o)) OVER (PARTITION BY state_code ORDER BY day) AS BIGINT) AS present,
  CAST(sum(sum(u)) OVER (PARTITION BY state_code ORDER BY day) AS BIGINT) AS open_records
FROM moves GROUP BY state_code, day"""

UNUSUAL_ARRIVAL_DAYS = with_prelude(
    """SELECT port_code, day, n AS arrivals, s / 28.0::DOUBLE AS expected,
  CASE WHEN 28 * q > s * s THEN (28 * n - s) / sqrt((28 * q - s * s)::DOUBLE) END AS deviations
FROM (SELECT port_code, day, n, count(*) OVER w AS days, CAST(sum(n) OVER w AS BIGINT) AS s, CAST(sum(n * n) OVER w AS BIGINT) AS q
      FROM (SELECT p.port_code, c.day, count(f.arr_date) AS n
            FROM (SELECT DISTINCT port_code FROM fact) p
            CROSS JOIN (SELECT DISTINCT CAST(unnest(generate_series(make_date(y, m, 1), last_day(make_date(y, m, 1)), INTERVAL 1 DAY)) AS DATE) AS day
                        FROM (SELECT DISTINCT CAST(i94yr AS BIGINT) AS y, CAST(i94mon AS BIGINT) AS m FROM arrivals)) c
            LEFT JOIN fact f ON f.port_code IS NOT DISTINCT FROM p.port_code AND f.arr_date = c.day
            GROUP BY p.port_code, c.day)
      WINDOW w AS (PARTITION BY port_code ORDER BY day RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING))
WHERE days = 28 AND s >= 28 AND (28 * n - s) * (28 * n - s) > 9 * (28 * q - s * s)"""
)

BUILD_TRAINING_TABLE = f"""WITH r AS (
  SELECT cicid, i94port, i94res, visatype, {sas_date('arrdate')} AS a, {sas_date('depdate')} AS d FROM ({LATEST_RECORDS}))
SELECT cicid, a AS arr_date,
  (SELECT count(*) FROM r o WHERE o.i94port = r.i94port AND o.a BETWEEN r.a - 28 AND r.a - 1) AS port_arrivals_28d,
  (SELECT count(*) FROM r o WHERE o.i94res = r.i94res AND o.a BETWEEN r.a - 28 AND r.a - 1) AS country_arrivals_28d,
  (SELECT count(*) FROM r o WHERE o.visatype = r.visatype AND o.d < r.a AND o.d >= o.a) AS visa_stays,
  (SELECT avg(o.d - o.a) FROM r o WHERE o.visatype = r.visatype AND o.d < r.a AND o.d >= o.a) AS visa_avg_stay_days,
  CASE WHEN d >= a THEN CAST(d - a AS INTEGER) END AS stay_days
FROM r"""
