"""Reports as catalog tables, which SQL tools find by their names.

Every table is written in full to a folder of its own before the catalog points at
it, so readers see the old rows or the new ones and never a mix. Sales tables of one
year carry it in their names and stay when another year is published.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerview.plans import reports
from ledgerview.plans.publish import (
    DEPENDS_ON,
    PARALLEL_REPORTS,
    YEARLY,
    ReportStore,
    Tables,
    report_builders,
    report_store,
    run_in_dependency_order,
    table_totals,
)
from ledgerview.sinks.serving import serving_specs, warehouse_table
from ledgerview.sources.files import remove_own_folder


def point_table(spark: SparkSession, name: str, path: str) -> None:
    """Make the catalog table ``name`` read the Parquet folder ``path``."""
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
    spark.catalog.refreshTable(name)


def _stored_reports(
    spark: SparkSession,
    store: ReportStore,
    root: str,
    year: int,
    last_year: int,
    threshold: Decimal | int,
    written: dict[str, tuple[str, DataFrame]],
) -> dict[str, str]:
    """Write the reports of a year below ``root``; the folder of each table.

    ``written`` holds the folder and stored rows of each report so far. Reports that are the
    same for every year are written once, for all years up to ``last_year``.
    """
    specs = {spec.report: spec for spec in serving_specs(year)}
    builders = report_builders(year, threshold)
    stored: dict[str, DataFrame] = {}
    paths: dict[str, str] = {}

    def write(report: str) -> None:
        spec = specs[report]
        yearly = report in YEARLY
        if yearly or report not in written:
            rows = builders[report](store.inputs(report), stored)
            tag = f"catalog-{year if yearly else last_year}"
            snapshot = store.commit(warehouse_table(spark, root, spec), spec, rows, tag)
            written[report] = snapshot.path, store.read(snapshot)
        paths[spec.warehouse_table], stored[report] = written[report]

    run_in_dependency_order(list(specs), DEPENDS_ON, write, PARALLEL_REPORTS)
    return paths


def publish_to_catalog(
    spark: SparkSession,
    tables: Tables,
    root: str,
    years: Iterable[int] = (reports.DEFAULT_YEAR,),
    threshold: Decimal | int = reports.DEFAULT_THRESHOLD,
) -> list[str]:
    """Publish all reports in the current database for one year after another.

    Returns the tables' names. The catalog changes only after all reports of a year
    are stored. Of the copies written here, those that a later year replaced are
    removed; copies of earlier calls stay, since running queries may still read them.
    """
    years = list(years)
    current: dict[str, str] = {}
    written: dict[str, tuple[str, DataFrame]] = {}
    with report_store(spark, tables, root, years) as store:
        for year in years:
            for name, path in _stored_reports(spark, store, root, year, years[-1], threshold, written).items():
                if current.get(name) == path:
                    continue
                point_table(spark, name, path)
                if name in current:
                    remove_own_folder(spark, current[name])
                current[name] = path
    return sorted(current)


def catalog_totals(spark: SparkSession, names: list[str]) -> DataFrame:
    """Rows, columns and sales of catalog tables, found by name."""
    parts = []
    for name in names:
        table = spark.table(name)
        columns = F.lit(len(table.columns)).alias("column_count")
        parts.append(table_totals(name, table).select("table_name", "row_count", columns, "sales_total"))
    return reduce(DataFrame.unionByName, parts)
