"""Declarative specifications of the inputs and of the eight star tables.

One spec per table holds its columns, their Spark types, declared warehouse
widths, warehouse column names, primary key and required columns.  Projection,
DDL, checks and loading all read these specs, and tables always travel in
dictionaries keyed by their name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Raw arrivals as delivered: 28 columns, numeric codes stored as double.
ARRIVALS_SCHEMA = T.StructType(
    [
        T.StructField("cicid", T.DoubleType()),
        T.StructField("i94yr", T.DoubleType()),
        T.StructField("i94mon", T.DoubleType()),
        T.StructField("i94cit", T.DoubleType()),
        T.StructField("i94res", T.DoubleType()),
        T.StructField("i94port", T.StringType()),
        T.StructField("arrdate", T.DoubleType()),
        T.StructField("i94mode", T.DoubleType()),
        T.StructField("i94addr", T.StringType()),
        T.StructField("depdate", T.DoubleType()),
        T.StructField("i94bir", T.DoubleType()),
        T.StructField("i94visa", T.DoubleType()),
        T.StructField("count", T.DoubleType()),
        T.StructField("dtadfile", T.StringType()),
        T.StructField("visapost", T.StringType()),
        T.StructField("occup", T.StringType()),
        T.StructField("entdepa", T.StringType()),
        T.StructField("entdepd", T.StringType()),
        T.StructField("entdepu", T.StringType()),
        T.StructField("matflag", T.StringType()),
        T.StructField("biryear", T.DoubleType()),
        T.StructField("dtaddto", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("insnum", T.StringType()),
        T.StructField("airline", T.StringType()),
        T.StructField("admnum", T.DoubleType()),
        T.StructField("fltno", T.StringType()),
        T.StructField("visatype", T.StringType()),
    ]
)

ARRIVALS_COLUMNS = tuple(f.name for f in ARRIVALS_SCHEMA.fields)

# City demographics, bound by position to these twelve typed columns.
DEMOGRAPHICS_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("median_Age", T.DoubleType()),
        T.StructField("male_population", T.IntegerType()),
        T.StructField("female_population", T.IntegerType()),
        T.StructField("total_population", T.IntegerType()),
        T.StructField("number_of_veterans", T.IntegerType()),
        T.StructField("foreign_born", T.IntegerType()),
        T.StructField("average_household_size", T.DoubleType()),
        T.StructField("state_code", T.StringType()),
        T.StructField("race", T.StringType()),
        T.StructField("count", T.IntegerType()),
    ]
)

# Positional schemas of the four lookup files.
PORT_FILE_SCHEMA = "port_code string, port_name string, state_code string"
VISA_FILE_SCHEMA = "visa_code int, visatype string, category string, description string"
MODE_FILE_SCHEMA = "mode_code int, mode_name string"
COUNTRY_FILE_SCHEMA = "country_code int, country string"

# Sentinels written by fill_nulls for missing values.
MISSING_DEPARTURE_DAYS = 23146.0  # 2023-05-16, a date after every real departure
MISSING_AGE = -1.0
MISSING_BIRTH_YEAR = 2021.0
MISSING_MODE = 4.0  # the mode lookup's "Unknown", distinct from 9 "Not Reported"
MISSING_FILE_DATE = "20210618"
MISSING_TEXT = "unknown"


@dataclass(frozen=True)
class Column:
    """One star column: Spark type, meaning, declared text width and warehouse name."""

    name: str
    dtype: str
    description: str
    width: int | None = None
    warehouse_name: str | None = None

    @property
    def target_name(self) -> str:
        return self.warehouse_name or self.name

    @property
    def warehouse_type(self) -> str:
        # Text widths are verified by check_max_length rather than by the
        # table type, so that a bulk copy never fails halfway on one value.
        if self.dtype == "double":
            return "DECIMAL(9,2)"
        return self.dtype.upper()


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: str | None = None
    not_null: tuple[str, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        return next(c for c in self.columns if c.name == name)


STAR_TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (
        TableSpec(
            "immigration_fact",
            (
                Column("id", "int", "Number of the arrival record"),
                Column("arr_date", "date", "Day on which the traveller arrived"),
                Column("country_code", "int", "Code of the country the traveller lives in"),
                Column("state_code", "string", "State of the address given for the stay", 10),
                Column("port_code", "string", "Port where the traveller entered", 10, "port"),
                Column("mode_code", "int", "How the traveller came: by air, sea or land", None, "mode_of_arrival"),
                Column("visa", "int", "Purpose of the visit: business, pleasure or study"),
                Column("visatype", "string", "Visa class under which the traveller was admitted", 5),
            ),
            key="id",
            not_null=("mode_code", "visatype"),
        ),
        TableSpec(
            "date_dim",
            (
                Column("arr_date", "date", "Day on which the traveller arrived"),
                Column("dep_date", "date", "Day on which the traveller left"),
                Column("month", "int", "Month of the delivery that holds the record"),
                Column("year_of_data", "int", "Year of the delivery that holds the record"),
            ),
        ),
        TableSpec(
            "immigrant_dim",
            (
                Column("id", "int", "Number of the arrival record"),
                Column("age", "int", "Age in years on arrival, -1 if missing"),
                Column("year_of_birth", "int", "Year in which the traveller was born"),
                Column("gender", "string", "Gender as recorded", 10),
            ),
            key="id",
        ),
        TableSpec(
            "mode_of_arrival_dim",
            (
                Column("mode_code", "int", "Code of a way to arrive", None, "code"),
                Column("mode_name", "string", "What the code stands for", None, "mode"),
            ),
            key="mode_code",
        ),
        TableSpec(
            "port_dim",
            (
                Column("port_code", "string", "Code of a port of entry", 20, "code"),
                Column("port_name", "string", "Name of the port", 50, "port"),
                Column("state_code", "string", "State in which the port lies, or a country abroad", 32),
            ),
            key="port_code",
        ),
        TableSpec(
            "visa_dim",
            (
                Column("visa_code", "int", "Purpose that the visa class belongs to"),
                Column("visatype", "string", "Visa class", 15),
                Column("category", "string", "Purpose in words", 20),
                Column("description", "string", "Who gets a visa of this class", 128),
            ),
            key="visatype",
        ),
        TableSpec(
            "country_dim",
            (
                Column("country_code", "int", "Code of a country", None, "code"),
                Column("country", "string", "Name of the country", 128),
            ),
            key="country_code",
        ),
        TableSpec(
            "demograph_dim",
            (
                Column("city", "string", "Name of the city", 50),
                Column("state", "string", "Name of the state", 128),
                Column("state_code", "string", "Two-letter code of the state", 20),
                Column("median_age", "double", "Age that half of the residents have not reached"),
                Column("male_population", "int", "Male residents"),
                Column("female_population", "int", "Female residents"),
                Column("total_population", "int", "All residents"),
                Column("number_of_veterans", "int", "Residents who served in the armed forces"),
                Column("race", "string", "Group of residents that the row counts", 32),
                Column("average_household_size", "double", "People per household"),
                Column("count", "int", "Residents of the city in this group"),
            ),
        ),
    )
}

STAR_TABLE_NAMES = tuple(STAR_TABLES)

# Tables whose rows come one per arrivals row.
ARRIVAL_TABLES = ("immigration_fact", "date_dim", "immigrant_dim")


def ddl_columns(spec: TableSpec) -> str:
    """Column list for CREATE TABLE, using warehouse names and types."""
    return ", ".join(f"`{c.target_name}` {c.warehouse_type}" for c in spec.columns)
