"""Reading from an external SQL store: catalog tables by three-part name, and pushed-down queries.

The store's catalog is registered from session settings
(``spark.sql.catalog.<name>`` and its options), so credentials and URLs
never appear in code.  ``pushdown_query`` sends one SQL statement to the
store over JDBC and transfers only its result rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

JDBC_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"


def register_jdbc_catalog(spark: SparkSession, name: str, url: str, driver: str | None = None,
                          **options: str) -> None:
    """Register a JDBC-backed catalog ``name`` unless the session already defines one."""
    key = f"spark.sql.catalog.{name}"
    if spark.conf.get(key, None):
        return
    spark.conf.set(key, JDBC_CATALOG)
    spark.conf.set(f"{key}.url", url)
    if driver:
        spark.conf.set(f"{key}.driver", driver)
    for k, v in options.items():
        spark.conf.set(f"{key}.{k}", v)


def catalog_scan(spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
    """Read ``catalog.database.table`` selecting only ``columns`` (pruned at the source)."""
    if table.count(".") != 2:
        raise ValueError("expected a three-part name catalog.database.table")
    return spark.table(table).select(*columns)


def pushdown_query(spark: SparkSession, url: str, sql: str, properties: dict[str, str] | None = None,
                   fetch_size: int = 10_000) -> DataFrame:
    """Run ``sql`` inside the store and read back only its result."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql).option("fetchsize", fetch_size)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


# Daily station load as one statement for the store: filter the day,
# aggregate per cell key, then join the stations.
STATION_LOAD_SQL = """
SELECT s.id, s.lat, s.lon, g.n_gprs, g.uniq_ident
FROM (SELECT code, lac, cellid, COUNT(*) AS n_gprs, COUNT(DISTINCT identificator) AS uniq_ident
      FROM {gprs}
      WHERE timestamp >= TIMESTAMP '{start}' AND timestamp < TIMESTAMP '{end}'
      GROUP BY code, lac, cellid) g
JOIN {stations} s ON s.code = g.code AND s.lac = g.lac AND s.cellid = g.cellid
"""


def pushdown_station_load(spark: SparkSession, url: str, day: str, gprs_table: str = "gprs_data",
                          stations_table: str = "base_stations",
                          properties: dict[str, str] | None = None) -> DataFrame:
    """Daily station load computed by the store itself; ``day`` is 'YYYY-MM-DD' (UTC)."""
    import datetime as dt

    start = dt.date.fromisoformat(day)
    end = start + dt.timedelta(days=1)
    sql = STATION_LOAD_SQL.format(gprs=gprs_table, stations=stations_table,
                                  start=f"{start} 00:00:00", end=f"{end} 00:00:00")
    return pushdown_query(spark, url, sql, properties)
