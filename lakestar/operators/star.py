"""Project the eight star tables from the prepared inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.spec import STAR_TABLES


def _project(df: DataFrame, table: str) -> DataFrame:
    return df.select(*STAR_TABLES[table].column_names)


def immigration_fact(typed: DataFrame) -> DataFrame:
    """One row per arrivals row: id, arr_date, country_code (from i94res),
    state_code (address state, filled), port_code, mode_code, visa, visatype."""
    return _project(typed, "immigration_fact")


def date_dim(typed: DataFrame) -> DataFrame:
    """One row per arrivals row: arrival and departure dates, delivery month and year."""
    return _project(typed, "date_dim")


def immigrant_dim(typed: DataFrame) -> DataFrame:
    """One row per arrivals row: id, age, year_of_birth, gender."""
    return _project(typed, "immigrant_dim")


def mode_of_arrival_dim(modes: DataFrame) -> DataFrame:
    """From the repaired mode list."""
    return _project(modes, "mode_of_arrival_dim")


def port_dim(ports: DataFrame) -> DataFrame:
    """From the repaired port list; state_code is the port's own state field."""
    return _project(ports, "port_dim")


def visa_dim(visas: DataFrame) -> DataFrame:
    """From the repaired visa list; a repeated visa class stays twice."""
    return _project(visas, "visa_dim")


def country_dim(countries: DataFrame) -> DataFrame:
    """From the repaired country list."""
    return _project(countries, "country_dim")


def demograph_dim(demographics: DataFrame) -> DataFrame:
    """City demographics without foreign_born; median_Age becomes median_age."""
    return demographics.select(
        "city",
        "state",
        "state_code",
        F.col("median_age").alias("median_age"),
        "male_population",
        "female_population",
        "total_population",
        "number_of_veterans",
        "race",
        "average_household_size",
        F.col("count").alias("count"),
    )


def extract_star(
    typed: DataFrame,
    modes: DataFrame,
    ports: DataFrame,
    visas: DataFrame,
    countries: DataFrame,
    demographics: DataFrame,
) -> dict[str, DataFrame]:
    """The eight star tables keyed by their own names."""
    return {
        "immigration_fact": immigration_fact(typed),
        "date_dim": date_dim(typed),
        "immigrant_dim": immigrant_dim(typed),
        "mode_of_arrival_dim": mode_of_arrival_dim(modes),
        "port_dim": port_dim(ports),
        "visa_dim": visa_dim(visas),
        "country_dim": country_dim(countries),
        "demograph_dim": demograph_dim(demographics),
    }
