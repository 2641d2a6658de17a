"""Jobs that prepare the arrivals and project, repair and join the star tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.functions import compact_to_date, sas_to_date, to_int_code, to_text_code
from lakestar.operators import dedupe as dedupe_ops
from lakestar.operators import joins as join_ops
from lakestar.operators import star as star_ops
from lakestar.operators.quality import table_row_counts
from lakestar.plans import inputs
from lakestar.sources import repair
from lakestar.sources import tables as table_io


def scan_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw arrivals with their stored schema."""
    return table_io.scan_arrivals(spark, table_io.table_path(data_dir, "arrivals"))


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals with sentinels in place of missing values in eight columns."""
    return inputs.filled(spark, data_dir)


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled arrivals plus the fourteen typed star columns."""
    return inputs.typed(spark, data_dir)


def sas_days_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival and departure day counts decoded into dates."""
    return inputs.arrivals(spark, data_dir).select(
        "cicid",
        "arrdate",
        sas_to_date("arrdate").alias("arr_date"),
        "depdate",
        sas_to_date("depdate").alias("dep_date"),
    )


def codes_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine numeric codes truncated to 32-bit integers."""
    return inputs.arrivals(spark, data_dir).select(
        "cicid", *[to_int_code(src).alias(dst) for src, dst in _INT_OUTPUT_ORDER]
    )


_INT_OUTPUT_ORDER = (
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


def parse_compact_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yyyyMMdd file date parsed into a date."""
    return inputs.arrivals(spark, data_dir).select(
        "cicid", "dtadfile", compact_to_date("dtadfile").alias("date_added_to_file")
    )


def codes_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Port and address-state codes carried as text, exactly as stored."""
    return inputs.arrivals(spark, data_dir).select(
        "cicid", to_text_code("i94port").alias("port_code"), to_text_code("i94addr").alias("state_code")
    )


def immigration_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.fact(spark, data_dir)


def date_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_ops.date_dim(inputs.typed(spark, data_dir))


def immigrant_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_ops.immigrant_dim(inputs.typed(spark, data_dir))


def mode_of_arrival_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_ops.mode_of_arrival_dim(inputs.modes(spark, data_dir))


def port_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_ops.port_dim(inputs.ports(spark, data_dir))


def visa_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_ops.visa_dim(inputs.visas(spark, data_dir))


def country_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_ops.country_dim(inputs.countries(spark, data_dir))


def demograph_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_ops.demograph_dim(inputs.demographics(spark, data_dir))


def clean_port_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.ports(spark, data_dir)


def clean_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.countries(spark, data_dir)


def clean_visa_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.visas(spark, data_dir)


def clean_mode_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.modes(spark, data_dir)


def rejected_lookup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup lines the repair rules cannot use, for review."""
    return repair.rejected_lines(
        ports=table_io.read_table(spark, data_dir, "port_lines"),
        countries=table_io.read_table(spark, data_dir, "country_lines"),
        visas=table_io.read_table(spark, data_dir, "visa_lines"),
        modes=table_io.read_table(spark, data_dir, "mode_lines"),
    )


def dedupe_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visa dimension with one row per visa class."""
    return dedupe_ops.dedupe_dimension(star_ops.visa_dim(inputs.visas(spark, data_dir)))


def dedupe_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals without exact repeated rows."""
    return dedupe_ops.dedupe_rows(inputs.arrivals(spark, data_dir))


def join_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_ops.join_country(inputs.fact(spark, data_dir), inputs.countries(spark, data_dir))


def join_port(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_ops.join_port(inputs.fact(spark, data_dir), inputs.ports(spark, data_dir))


def join_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_ops.join_mode(inputs.fact(spark, data_dir), inputs.modes(spark, data_dir))


def join_visa(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_ops.join_visa(inputs.fact(spark, data_dir), star_ops.visa_dim(inputs.visas(spark, data_dir)))


def join_immigrant(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = inputs.typed(spark, data_dir)
    return join_ops.join_immigrant(star_ops.immigration_fact(typed), star_ops.immigrant_dim(typed))


def join_date(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = inputs.typed(spark, data_dir)
    return join_ops.join_date(star_ops.immigration_fact(typed), star_ops.date_dim(typed))


def join_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_ops.join_demographics(inputs.fact(spark, data_dir), inputs.demographics(spark, data_dir))


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per arrival with the attributes of all seven dimensions."""
    typed = inputs.typed(spark, data_dir)
    return join_ops.star_join(
        star_ops.immigration_fact(typed),
        inputs.countries(spark, data_dir),
        inputs.ports(spark, data_dir),
        inputs.modes(spark, data_dir),
        star_ops.visa_dim(inputs.visas(spark, data_dir)),
        star_ops.immigrant_dim(typed),
        star_ops.date_dim(typed),
        inputs.demographics(spark, data_dir),
    )


def extract_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """table_name, row_count, column_count of the eight star tables built in one call."""
    tables = inputs.star(spark, data_dir)
    widths = spark.createDataFrame(
        [(name, len(df.columns)) for name, df in tables.items()], "table_name string, column_count int"
    )
    return table_row_counts(tables).join(F.broadcast(widths), "table_name").select(
        "table_name", "row_count", "column_count"
    )

