"""Jobs over a folder of extracts.

Each function takes a Spark session and the folder holding the extract tables
(``debt_wide``, ``country_meta``, ``series_meta``, ``debt_revisions``, one Parquet table each)
and returns the job's result as a DataFrame. Jobs that store tables write them to the
session's warehouse (``spark.sql.warehouse.dir``) and keep streaming checkpoints under
``spark.checkpoint.dir``, both in a sub-folder named after the data folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debtscope.operators.integrity import purge_orphans
from debtscope.operators.sampling import estimated_totals, weighted_sample
from debtscope.plans import analyses, csv_types, dashboard, loads, panel, quality, revisions
from debtscope.plans.facts import clean_wide, long_fact, panel_cells
from debtscope.sources.catalog import Catalog
from debtscope.sources.tables import read_table, table_path
from debtscope.sources.warehouse import Warehouse, checkpoint_root, source_tag, warehouse_root
from debtscope.streaming import extracts as stream_extracts
from debtscope.streaming import revisions as stream_revisions
from debtscope.streaming import totals as stream_totals


def fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long fact table derived lazily from the wide extract in ``data_dir``."""
    return long_fact(read_table(spark, data_dir, "debt_wide"))


def _analysis(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(fact_table(spark, data_dir))

    job.__name__ = fn.__name__
    job.__qualname__ = fn.__name__
    job.__doc__ = f"{(fn.__doc__ or '').strip()}\n\nRuns over the fact table derived from ``data_dir``."
    return job


distinct_countries = _analysis(analyses.distinct_countries)
country_count = _analysis(analyses.country_count)
indicator_count = _analysis(analyses.indicator_count)
preview_rows = _analysis(analyses.preview_rows)
global_total = _analysis(analyses.global_total)
distinct_indicators = _analysis(analyses.distinct_indicators)
records_per_country = _analysis(analyses.records_per_country)
rows_above_threshold = _analysis(analyses.rows_above_threshold)
value_summary = _analysis(analyses.value_summary)
record_count = _analysis(analyses.record_count)
country_totals = _analysis(analyses.country_totals)
top_countries = _analysis(analyses.top_countries)
country_averages = _analysis(analyses.country_averages)
indicator_totals = _analysis(analyses.indicator_totals)
top_indicator = _analysis(analyses.top_indicator)
lowest_country = _analysis(analyses.lowest_country)
country_indicator_totals = _analysis(analyses.country_indicator_totals)
indicators_per_country = _analysis(analyses.indicators_per_country)
countries_above_average = _analysis(analyses.countries_above_average)
country_rank = _analysis(analyses.country_rank)
top_indicators = _analysis(analyses.top_indicators)
country_shares = _analysis(analyses.country_shares)
top_rows_per_indicator = _analysis(analyses.top_rows_per_indicator)
country_value_range = _analysis(analyses.country_value_range)
top_countries_view = _analysis(analyses.top_countries_view)
country_bands = _analysis(analyses.country_bands)
cumulative_by_value = _analysis(analyses.cumulative_by_value)
indicators_above_average = _analysis(analyses.indicators_above_average)
major_contributors = _analysis(analyses.major_contributors)
dominant_indicator = _analysis(analyses.dominant_indicator)


# -- dashboard --------------------------------------------------------------------------------

def _pos(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.dashboard_dataset(fact_table(spark, data_dir))


def dashboard_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's base frame: positive observations with a numeric year."""
    return _pos(spark, data_dir)


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the dashboard's totals at every level, so that no selection has to read the fact table."""
    return warehouse(spark, data_dir).replace(dashboard.dashboard_cube(_pos(spark, data_dir)), "dashboard_cube")


def representative_sample(spark: SparkSession, data_dir: str, size: int = 10_000) -> DataFrame:
    """Store a weighted sample of the positive observations, and each economy's total as estimated from
    it with error bounds (``sample_totals``); returns the sample."""
    wh = warehouse(spark, data_dir)
    sample = wh.replace(weighted_sample(_pos(spark, data_dir), "value", size), "representative_sample")
    wh.replace(estimated_totals(sample, "country_name", "value"), "sample_totals")
    return sample


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sorted economy and indicator names offered as filters."""
    return dashboard.filter_options(_pos(spark, data_dir))


def default_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """The indicator names selected when the dashboard opens."""
    return dashboard.default_indicators(_pos(spark, data_dir))


def yoy_growth_all_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of every economy's positive total."""
    return dashboard.yoy_growth_all_countries(_pos(spark, data_dir))


def filter_selection(
    spark: SparkSession,
    data_dir: str,
    countries=dashboard.DEFAULT_COUNTRIES,
    indicators=None,
) -> DataFrame:
    """The dashboard selection. ``indicators`` defaults to the default indicators."""
    pos = _pos(spark, data_dir)
    chosen = dashboard.default_indicators(pos) if indicators is None else indicators
    return dashboard.filter_selection(pos, countries, chosen)


def _on_selection(fn):
    def job(spark: SparkSession, data_dir: str, countries=dashboard.DEFAULT_COUNTRIES, indicators=None) -> DataFrame:
        return fn(filter_selection(spark, data_dir, countries, indicators))

    job.__name__ = fn.__name__
    job.__qualname__ = fn.__name__
    job.__doc__ = f"{(fn.__doc__ or '').strip()}\n\nRuns over the dashboard selection of ``data_dir``."
    return job


kpi_summary = _on_selection(dashboard.kpi_summary)
trend_series = _on_selection(dashboard.trend_series)
indicator_breakdown = _on_selection(dashboard.indicator_breakdown)
yoy_growth = _on_selection(dashboard.yoy_growth)
composition_shares = _on_selection(dashboard.composition_shares)
composition_labels = _on_selection(dashboard.composition_labels)
detail_rows = _on_selection(dashboard.detail_rows)


def dashboard_export(
    spark: SparkSession,
    data_dir: str,
    countries=dashboard.DEFAULT_COUNTRIES,
    indicators=None,
    path: str | None = None,
) -> DataFrame:
    """Write the selection as a CSV download (default: the warehouse's ``exports/dashboard``)."""
    target = path or Warehouse(spark, warehouse_root(spark, data_dir)).path("exports/dashboard")
    return dashboard.dashboard_export(filter_selection(spark, data_dir, countries, indicators), target)


# -- loads and keys ---------------------------------------------------------------------------

def warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """The warehouse that holds the tables loaded from ``data_dir``."""
    return Warehouse(spark, warehouse_root(spark, data_dir))


def _countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.country_dimension(read_table(spark, data_dir, "country_meta"))


def _indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.indicator_dimension(read_table(spark, data_dir, "series_meta"))


def load_country_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the economy metadata extract and store it as the countries table."""
    return loads.store_dimension(warehouse(spark, data_dir), _countries(spark, data_dir), loads.COUNTRIES)


def load_indicator_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the indicator metadata extract and store it as the indicators table."""
    return loads.store_dimension(warehouse(spark, data_dir), _indicators(spark, data_dir), loads.INDICATORS)


def load_wide_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the wide data extract and store it."""
    return loads.store_wide_fact(warehouse(spark, data_dir), read_table(spark, data_dir, "debt_wide"))


def load_long_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the raw wide extract into the long fact table and store it."""
    return loads.store_long_fact(warehouse(spark, data_dir), read_table(spark, data_dir, "debt_wide"))


def _files(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_files").where(F.col("kind") == kind)


def csv_extract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the wide extract delivered as CSV files into the long fact table."""
    return loads.store_fact(warehouse(spark, data_dir), loads.csv_long_fact(_files(spark, data_dir, "data")))


def metadata_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the metadata delivered as CSV files into both dimension tables, and list their rows:
    dimension ('country' or 'series'), code, name and notes."""
    wh = warehouse(spark, data_dir)
    countries = loads.store_dimension(wh, loads.csv_dimension(_files(spark, data_dir, "country"), loads.COUNTRY_COLUMNS), loads.COUNTRIES)
    indicators = loads.store_dimension(wh, loads.csv_dimension(_files(spark, data_dir, "series"), loads.INDICATOR_COLUMNS), loads.INDICATORS)
    listed = lambda kind, df, *columns: df.select(F.lit(kind).alias("dimension"), *(F.col(c).alias(n) for c, n in zip(columns, ("code", "name", "notes"))))
    return listed("country", countries, "country_code", "short_name", "special_notes").union(
        listed("series", indicators, "series_code", "indicator_name", "long_definition")
    )


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the column types of the delivered CSV files and the files that disagree, and store each
    kind of files as a table with these types (``csv_country``, ``csv_series``, ``csv_data``)."""
    wh, files = warehouse(spark, data_dir), read_table(spark, data_dir, "csv_files")
    found = wh.replace(csv_types.csv_column_types(files), "csv_column_types")
    types: dict[str, dict[str, str]] = {}
    for row in found.collect():  # as many as the files have columns
        types.setdefault(row.kind, {})[row.column_name] = row.column_type
    for kind, columns in types.items():
        wh.replace(csv_types.read_typed(files, kind, columns), f"csv_{kind}")
    return found


def enforced_keys_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both dimensions and the fact table together, keeping back rows with unsound keys; returns
    all fact rows, with what each was rejected for."""
    return loads.load_sound_tables(
        warehouse(spark, data_dir), _countries(spark, data_dir), _indicators(spark, data_dir), fact_table(spark, data_dir)
    )


def table_scan(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("country_name", "series_name", "year", "value"),
    predicate: str = "value > 0",
) -> DataFrame:
    """Read ``columns`` of the stored fact table where ``predicate`` holds, by default what the
    dashboard starts from. The table is loaded first, under a name of its own."""
    wh = warehouse(spark, data_dir)
    loads.store_fact(wh, fact_table(spark, data_dir), "debt_data_for_scans")
    return wh.scan("debt_data_for_scans", list(columns), predicate)


def key_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every violation of the dimensions' primary keys and the fact table's foreign keys."""
    return loads.check_keys(
        warehouse(spark, data_dir),
        _countries(spark, data_dir),
        _indicators(spark, data_dir),
        fact_table(spark, data_dir),
    )


def purge_orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact table without rows whose codes are missing from the dimensions."""
    return loads.purge_orphan_facts(
        warehouse(spark, data_dir),
        fact_table(spark, data_dir),
        _countries(spark, data_dir),
        _indicators(spark, data_dir),
    )


def durable_top_countries_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the view of the ten largest economies in the catalog, and read it from a new session.

    The view is made over the stored fact table, which then loses its orphan rows; the view follows.
    """
    catalog = Catalog(warehouse(spark, data_dir), f"debtscope_{source_tag(data_dir)}")
    fact = catalog.publish(fact_table(spark, data_dir), "published_debt_data")
    view = analyses.durable_top_countries_view(catalog, "published_debt_data")
    catalog.publish(purge_orphans(fact, _countries(spark, data_dir), _indicators(spark, data_dir)), "published_debt_data")
    return spark.newSession().table(view)


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The end-to-end load of both dimensions, the wide and long tables, and the key checks."""
    return loads.rebuild_warehouse(
        warehouse(spark, data_dir),
        read_table(spark, data_dir, "country_meta"),
        read_table(spark, data_dir, "series_meta"),
        read_table(spark, data_dir, "debt_wide"),
    )


def cascade_delete_country(spark: SparkSession, data_dir: str, deleted) -> DataFrame:
    """Delete the economies ``deleted`` (codes, or a DataFrame of codes) and their fact rows."""
    return loads.cascade_delete_countries(
        warehouse(spark, data_dir),
        _countries(spark, data_dir),
        fact_table(spark, data_dir),
        deleted,
    )


# -- data quality and panel analyses ----------------------------------------------------------

def _clean_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_wide(read_table(spark, data_dir, "debt_wide"))


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_cells(_clean_wide(spark, data_dir))


def missing_token_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year column of the raw extract: NULLs, '..' markers, numbers and other text."""
    return quality.missing_token_profile(read_table(spark, data_dir, "debt_wide"))


def wide_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code triples carried by several differing cleaned wide rows."""
    return quality.wide_key_conflicts(_clean_wide(spark, data_dir))


def country_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Economy codes with several names, and names with several codes."""
    return quality.country_name_conflicts(_clean_wide(spark, data_dir))


def series_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator codes with several names, and names with several codes."""
    return quality.series_name_conflicts(_clean_wide(spark, data_dir))


def panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span and completeness of every series."""
    return quality.panel_coverage(_cells(spark, data_dir))


def world_vs_creditor_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """World-total cells against the sums over individual creditors."""
    return quality.world_vs_creditor_sum(_cells(spark, data_dir))


def value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations far from the typical magnitude of their indicator and year."""
    return quality.value_outliers(fact_table(spark, data_dir))


def yoy_growth_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of every economy, counterpart and indicator series."""
    return panel.yoy_growth_panel(_cells(spark, data_dir))


def gap_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolated values for missing years inside each series."""
    return panel.gap_interpolation(_cells(spark, data_dir))


def debt_service_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debt service of each economy and year as a percentage of its debt stock."""
    return panel.debt_service_burden(_cells(spark, data_dir), _indicators(spark, data_dir))


def edition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell values that the edition delivered as CSV files adds to the wide extract, or removes."""
    return panel.edition_changes(loads.csv_cells(_files(spark, data_dir, "data")), fact_table(spark, data_dir))


def pivot_long_to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long fact table back in one numeric column per year."""
    return panel.pivot_long_to_wide(fact_table(spark, data_dir))


def region_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals by region and by economy within region, as shares of their parents."""
    return panel.region_composition(fact_table(spark, data_dir), _countries(spark, data_dir))


def counterpart_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each creditor's share of an economy's total owed to individual creditors."""
    return panel.counterpart_shares(fact_table(spark, data_dir))


def top_countries_per_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three economies with the largest totals for each indicator name."""
    return panel.top_countries_per_indicator(fact_table(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile per indicator code."""
    return panel.approx_value_quantiles(fact_table(spark, data_dir))


def approx_distinct_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct indicator codes per economy name."""
    return panel.approx_distinct_series(fact_table(spark, data_dir))


# -- revision feed (batch) --------------------------------------------------------------------

def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "debt_revisions")


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.valid_events(revisions.normalise_events(revisions.distinct_events(_feed(spark, data_dir))))


def revision_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revision events that fail validation, with the first failed rule."""
    return revisions.revision_quarantine(_feed(spark, data_dir))


def revision_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current value of every revised cell."""
    return revisions.latest_state(revisions.cell_winners(_valid(spark, data_dir)))


def late_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revision events that arrived after the event-time watermark had passed them."""
    return revisions.late_revision_report(_feed(spark, data_dir))


def daily_revision_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid upserts, deletions and touched cells per UTC day of event time."""
    return revisions.daily_revision_counts(_valid(spark, data_dir))


def vintage_value_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last published value of cells revised more than once."""
    return revisions.vintage_value_changes(_valid(spark, data_dir))


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All published values of revised cells with the periods in which they held."""
    return revisions.revision_history(_valid(spark, data_dir))


def growth_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year growth of every economy as it stood at each new year, before later revisions."""
    return revisions.growth_as_published(_cells(spark, data_dir), _valid(spark, data_dir))


def panel_apply_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the winning revisions into the cleaned panel and store it as a new table version.

    The version is named after the latest revision applied, so rerunning with the same feed
    rewrites the same version and a newer feed adds a new one.
    """
    valid = _valid(spark, data_dir)
    merged = revisions.apply_revisions(_clean_wide(spark, data_dir), revisions.cell_winners(valid))
    latest = valid.select(F.max("revision_id")).first()[0]
    version = f"panel_revised/as_of_revision={latest if latest is not None else 0}"
    return warehouse(spark, data_dir).replace(merged, version)


# -- streaming --------------------------------------------------------------------------------

def _stream_checkpoint(spark: SparkSession, data_dir: str, name: str, output: str) -> str:
    """A checkpoint folder tied to both the input folder and the output location, so a new
    output location starts a fresh stream instead of resuming one that wrote elsewhere."""
    return f"{checkpoint_root(spark, data_dir)}/{name}-{source_tag(output)}"


def revision_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the revision feed as a stream (what has arrived so far) and return the stored
    valid events; invalid events go to the ``revision_quarantine`` table."""
    wh = warehouse(spark, data_dir)
    events, rejects = wh.path("revision_events"), wh.path("revision_quarantine")
    query = stream_revisions.ingest_revision_feed(
        spark,
        table_path(data_dir, "debt_revisions"),
        events,
        rejects,
        _stream_checkpoint(spark, data_dir, "revision_feed", events),
    )
    query.awaitTermination()
    return stream_revisions.read_batches(spark, events)


def _update_revision_state(spark: SparkSession, data_dir: str, name: str) -> str:
    """Bring the revision state kept as table ``name`` up to date; returns its folder."""
    wh = warehouse(spark, data_dir)
    changes, rejects = wh.path(name), wh.path(f"{name}_quarantine")
    queries = stream_revisions.upsert_revision_state(
        spark, table_path(data_dir, "debt_revisions"), changes, rejects, _stream_checkpoint(spark, data_dir, name, changes)
    )
    for query in queries:
        query.awaitTermination()
    return changes


def revision_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the cell-level revision state current from the feed stream and return it."""
    return stream_revisions.revision_state(spark, _update_revision_state(spark, data_dir, "revision_state"))


def revision_state_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a revision state of its own, merge its changes into one row per cell, and return those
    rows; a deleted cell keeps its row, so that an older event cannot revive it."""
    changes = _update_revision_state(spark, data_dir, "revision_snapshot")
    stream_revisions.compact_revision_state(spark, changes)
    winners = stream_revisions.revision_winners(spark, changes)
    return winners.select(*revisions.CELL, "op", "value", "released_at", "revision_id")


def live_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the total of every economy up to date with the revision feed, and return the totals."""
    path = warehouse(spark, data_dir).path("live_country_totals")
    query = stream_totals.keep_country_totals(
        spark,
        table_path(data_dir, "debt_revisions"),
        _cells(spark, data_dir),
        path,
        _stream_checkpoint(spark, data_dir, "country_totals", path),
    )
    query.awaitTermination()
    return stream_totals.country_totals(spark, path)


def load_long_fact_incremental(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Load every wide extract file in ``extract_dir`` not loaded before into the incremental
    long fact table, and return that table (with ``source_file``)."""
    wh = warehouse(spark, extract_dir)
    fact_path = wh.path("debt_data_incremental")
    query = stream_extracts.load_extracts(
        spark, extract_dir, fact_path, _stream_checkpoint(spark, extract_dir, "extracts", fact_path)
    )
    query.awaitTermination()
    return stream_extracts.loaded_fact(spark, fact_path)


def creditor_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of economies in the 2023 network of debtors and creditor economies."""
    return panel.creditor_network_rank(fact_table(spark, data_dir))


def series_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of each economy's 2023 world-total indicator values from earlier years."""
    return panel.series_value_forecast(_cells(spark, data_dir))
