"""Loading the warehouse: dimensions, the cleaned wide table, the long fact table, key checks.

Each load reads an extract, cleans it with one lazy plan and replaces its stored table whole,
so a rerun, or a restart after a stop at any step, leaves the same tables. Key violations are
reported (logged and stored as a table) without failing the load, and nothing is purged unless
asked for.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from debtscope.functions.numbers import parse_number
from debtscope.functions.text import sql_whitespace_literal
from debtscope.operators.clean import drop_duplicate_rows, drop_missing, snake_case_headers, trim_headers, trim_strings
from debtscope.operators.reshape import CSV_YEAR_HEADER
from debtscope.operators.integrity import cascade_delete, key_constraint_violations, mark_orphans, mark_unsound_keys, purge_orphans
from debtscope.plans.facts import FACT_SQL, IDENTIFIERS, clean_wide, long_fact
from debtscope.sources.csv import read_csv, read_csv_contents
from debtscope.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Names of the stored tables.
COUNTRIES = "countries"
INDICATORS = "indicators"
WIDE = "debt_wide_clean"
FACT = "debt_data"
VIOLATIONS = "key_violations"
# The dimensions and facts that are published together, with sound keys only.
SOUND = "sound_tables"

# Columns of the metadata tables, the key first, and what the files call them.
COUNTRY_COLUMNS = {
    "country_code": "Country Code", "short_name": "Short Name", "long_name": "Long Name", "alpha2_code": "Alpha-2 Code",
    "currency_unit": "Currency Unit", "region": "Region", "income_group": "Income Group", "lending_category": "Lending Category",
    "special_notes": "Special Notes",
}
INDICATOR_COLUMNS = {
    "series_code": "Series Code", "topic": "Topic", "indicator_name": "Indicator Name", "short_definition": "Short Definition",
    "long_definition": "Long Definition", "unit_of_measure": "Unit of Measure", "periodicity": "Periodicity",
    "aggregation_method": "Aggregation Method", "source_note": "Source Note",
}


def read_csv_extract(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """A wide CSV extract as delivered: display headers trimmed and turned to snake case,
    missing-value markers as NULL, all-digit year headers kept as they are."""
    return snake_case_headers(trim_headers(read_csv(spark, path, encoding=encoding)))


def load_csv_extract(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """The long fact table of a wide CSV extract (all-digit year headers), not stored."""
    return long_fact(read_csv_extract(spark, path, encoding), CSV_YEAR_HEADER)


def load_dimension(raw: DataFrame, key: str) -> DataFrame:
    """Trim every text cell, drop rows without ``key``, remove whole-row repeats.

    A key may still sit on several differing rows; ``primary_key_violations`` reports them.
    """
    return drop_duplicate_rows(drop_missing(trim_strings(raw), [key]))


def country_dimension(country_meta: DataFrame) -> DataFrame:
    return load_dimension(country_meta, "country_code")


def indicator_dimension(series_meta: DataFrame) -> DataFrame:
    return load_dimension(series_meta, "series_code")


def store_dimension(wh: Warehouse, df: DataFrame, name: str) -> DataFrame:
    return wh.replace(df, name)


def store_wide_fact(wh: Warehouse, wide: DataFrame) -> DataFrame:
    """Clean the wide extract (trim, drop rows lacking a code, dedupe) and store it."""
    return wh.replace(clean_wide(wide), WIDE)


def store_fact(wh: Warehouse, fact: DataFrame, name: str = FACT) -> DataFrame:
    """Store a long fact table and log its row count, which is observed while writing."""
    written = Observation("long_fact")
    fact = fact.observe(written, F.count(F.lit(1)).alias("rows"))
    stored = wh.replace(fact, name)
    log.info("wrote %d rows to %s", written.get["rows"], wh.path(name))
    return stored


def store_long_fact(wh: Warehouse, wide: DataFrame) -> DataFrame:
    """Unpivot the raw wide extract into the long fact table and store it."""
    return store_fact(wh, long_fact(wide))


def csv_cells(files: DataFrame) -> DataFrame:
    """The year cells of wide extracts that were delivered as Latin-1 CSV files; no number gives a NULL value.

    ``files`` has one file's bytes in each row (``content``). Columns headed by digits are years, and
    each file may have its own. Lines without a country or series code, such as footers, give none.
    """
    lines = read_csv_contents(files, "latin-1")
    named = lambda c: F.try_element_at("cells", F.array_position("header", c.replace("_", " ").title()).cast("int"))
    known = lambda c: F.when(F.array_contains("header", c.replace("_", " ").title()), named(c)).alias(c)
    cells = lines.select(*(known(c) for c in IDENTIFIERS), F.arrays_zip("header", "cells").alias("line")).where(
        F.col("country_code").isNotNull() & F.col("series_code").isNotNull()
    )
    years = cells.select(*IDENTIFIERS, F.explode("line").alias("cell")).where(F.col("cell.header").rlike(CSV_YEAR_HEADER))
    return years.select(*IDENTIFIERS, F.col("cell.header").alias("year"), parse_number(F.col("cell.cells")).alias("value"))


def csv_long_fact(files: DataFrame) -> DataFrame:
    """The long fact table of wide extracts that were delivered as CSV files."""
    return csv_cells(files).where(F.col("value").isNotNull())


def csv_dimension(files: DataFrame, columns: dict[str, str]) -> DataFrame:
    """The cleaned dimension of UTF-8 metadata files, their columns in any order.

    ``columns`` gives each column's header, the key's first. Columns that a file lacks are NULL.
    """
    place = lambda header: F.array_position("header", F.lit(header)).cast("int")
    cell = lambda header: F.when(place(header) > 0, F.try_element_at("cells", F.greatest(place(header), F.lit(1))))
    cells = read_csv_contents(files).select(*(cell(header).alias(name) for name, header in columns.items()))
    return load_dimension(cells, next(iter(columns)))


def check_keys(wh: Warehouse, countries: DataFrame, indicators: DataFrame, fact: DataFrame) -> DataFrame:
    """Store and log every key violation; never fail."""
    stored = wh.replace(key_constraint_violations(countries, indicators, fact), VIOLATIONS)
    for row in stored.groupBy("check").count().collect():
        log.warning("key check %s: %d violating keys", row["check"], row["count"])
    return stored


def load_sound_tables(wh: Warehouse, countries: DataFrame, indicators: DataFrame, fact: DataFrame) -> DataFrame:
    """Publish both dimensions and the facts together, without the rows whose keys are unsound.

    A dimension loses all rows of a key that several have, and the facts those whose codes are then in
    no dimension. Rejected rows are stored beside the others with a reason (``rejected_for``). All is
    written and checked before readers see any of it; if the load stops, they keep the tables they have.
    Rows are marked as ``published`` in a column, since folders of their own would have them sorted first.
    Returns all fact rows with their ``rejected_for``, which is NULL where a row is published.
    """
    edition = wh.edition(SOUND)

    def write(marked: DataFrame, name: str) -> DataFrame:
        return edition.write(marked.withColumn("published", F.col("rejected_for").isNull()), name)

    dimensions = [write(mark_unsound_keys(countries, "country_code"), COUNTRIES), write(mark_unsound_keys(indicators, "series_code"), INDICATORS)]
    stored = write(mark_orphans(fact, *(d.where("published") for d in dimensions)), FACT)
    wrong = key_constraint_violations(*(t.where("published") for t in (*dimensions, stored))).take(1)
    if wrong:
        raise ValueError(f"unsound keys were about to be published: {wrong[0]}")
    edition.publish()
    return stored.drop("published")


def sound_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """The published countries, indicators and facts, all of the same load."""
    return {name: table.where("published").drop("published", "rejected_for") for name, table in wh.read_edition(SOUND).items()}


def rejected_rows(wh: Warehouse) -> dict[str, DataFrame]:
    """What the last published load kept out of the same tables, with the reason of each row."""
    return {name: table.where("NOT published").drop("published") for name, table in wh.read_edition(SOUND).items()}


def rebuild_warehouse(
    wh: Warehouse,
    country_meta: DataFrame,
    series_meta: DataFrame,
    debt_wide: DataFrame,
) -> DataFrame:
    """The end-to-end load. Returns the stored long fact table.

    Stores the two dimensions, the cleaned wide table and the long fact table (wide and long
    under different names), then checks the keys. Every table is replaced whole, so rerunning,
    or restarting after a stop, ends with the same four tables.
    """
    countries = store_dimension(wh, country_dimension(country_meta), COUNTRIES)
    indicators = store_dimension(wh, indicator_dimension(series_meta), INDICATORS)
    store_wide_fact(wh, debt_wide)
    fact = store_long_fact(wh, debt_wide)
    check_keys(wh, countries, indicators, fact)
    return fact


def purge_orphan_facts(
    wh: Warehouse,
    fact: DataFrame,
    countries: DataFrame,
    indicators: DataFrame,
) -> DataFrame:
    """Replace the stored fact table with the rows whose codes exist in both dimensions."""
    return wh.replace(purge_orphans(fact, countries, indicators), FACT)


def cascade_delete_countries(
    wh: Warehouse,
    countries: DataFrame,
    fact: DataFrame,
    deleted,
) -> DataFrame:
    """Delete economies from the stored dimension and, by cascade, their fact rows.

    ``deleted`` is a list of codes or a one-column DataFrame of codes. Returns the remaining
    fact rows.
    """
    kept_countries, kept_fact = cascade_delete(countries, fact, "country_code", deleted)
    wh.replace(kept_countries, COUNTRIES)
    return wh.replace(kept_fact, FACT)


# -- reference SQL (DuckDB) ---------------------------------------------------------------------

_WS = sql_whitespace_literal()
LOAD_LONG_FACT_SQL = FACT_SQL + "SELECT * FROM fact"
REBUILD_WAREHOUSE_SQL = LOAD_LONG_FACT_SQL
TABLE_SCAN_SQL = FACT_SQL + "SELECT country_name, series_name, year, value FROM fact WHERE value > 0"
LOAD_WIDE_FACT_SQL = f"""
SELECT DISTINCT trim(COLUMNS(*), {_WS}) FROM debt_wide
WHERE country_code IS NOT NULL AND counterpart_area_code IS NOT NULL AND series_code IS NOT NULL
"""
LOAD_COUNTRY_DIMENSION_SQL = f"SELECT DISTINCT trim(COLUMNS(*), {_WS}) FROM country_meta WHERE country_code IS NOT NULL"
LOAD_INDICATOR_DIMENSION_SQL = f"SELECT DISTINCT trim(COLUMNS(*), {_WS}) FROM series_meta WHERE series_code IS NOT NULL"
DIMENSIONS_SQL = f""",
countries AS ({LOAD_COUNTRY_DIMENSION_SQL}),
indicators AS ({LOAD_INDICATOR_DIMENSION_SQL})
"""
KEY_CONSTRAINT_CHECK_SQL = FACT_SQL + DIMENSIONS_SQL + """
SELECT 'country_key' AS "check", country_code AS key_value, count(*)::BIGINT AS row_count
FROM countries GROUP BY country_code HAVING country_code IS NULL OR count(*) > 1
UNION ALL
SELECT 'series_key', series_code, count(*)::BIGINT FROM indicators
GROUP BY series_code HAVING series_code IS NULL OR count(*) > 1
UNION ALL
SELECT 'fact_country', country_code, count(*)::BIGINT FROM fact
WHERE country_code IS NOT NULL AND country_code NOT IN (SELECT country_code FROM countries)
GROUP BY country_code
UNION ALL
SELECT 'fact_series', series_code, count(*)::BIGINT FROM fact
WHERE series_code IS NOT NULL AND series_code NOT IN (SELECT series_code FROM indicators)
GROUP BY series_code
"""
PURGE_ORPHAN_FACTS_SQL = FACT_SQL + DIMENSIONS_SQL + """
SELECT * FROM fact
WHERE NOT coalesce(country_code NOT IN (SELECT country_code FROM countries), false)
  AND NOT coalesce(series_code NOT IN (SELECT series_code FROM indicators), false)
"""
LOAD_SOUND_TABLES_SQL = FACT_SQL + DIMENSIONS_SQL + """,
good_countries AS (SELECT country_code FROM countries GROUP BY ALL HAVING count(*) = 1),
good_indicators AS (SELECT series_code FROM indicators GROUP BY ALL HAVING count(*) = 1)
SELECT *, CASE concat(country_code IN (FROM good_countries), series_code IN (FROM good_indicators))
  WHEN 'falsefalse' THEN 'both' WHEN 'falsetrue' THEN 'country' WHEN 'truefalse' THEN 'series' END AS rejected_for
FROM fact
"""
DURABLE_TOP_COUNTRIES_VIEW_SQL = f"""
SELECT country_name, sum(value) AS total_debt FROM ({PURGE_ORPHAN_FACTS_SQL}) GROUP BY country_name
ORDER BY total_debt DESC NULLS FIRST, country_name ASC NULLS LAST LIMIT 10
"""
