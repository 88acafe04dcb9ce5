"""Loading raw records: typed connections from delimited lines, data-session hits by day.

Parsing and validation are column expressions (split, regular
expressions, ``try_`` casts), so broken lines are classified inside
whole-stage codegen and never fail the job.  Invalid input is kept aside
with a reason instead of being silently dropped.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.schemas import CONNECTIONS

HEADER_PREFIX = "conn_id;"
CDR_FIELDS = ["conn_id", "imsi", "ts", "type", "peer", "apn", "duration_s", "bytes"]
TS_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$"
TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
INT_PATTERN = r"^-?\d+$"
IDENT_PATTERN = r"^ID\d+\z"  # $ would let a line break follow


def _int_ok(c: Column) -> Column:
    return c.rlike(INT_PATTERN) & c.try_cast("long").isNotNull()


def _parse(lines: DataFrame) -> DataFrame:
    clean = F.regexp_replace(F.regexp_replace("line", "\r$", ""), r"^\s+|\s+$", "")
    s = lines.select("file_name", "line_no", "line", clean.alias("_t"))
    s = s.select("*", F.split("_t", ";", -1).alias("_f"))
    f = {name: F.col("_f")[i] for i, name in enumerate(CDR_FIELDS)}
    typ = F.upper(f["type"])
    empty = {k: (v == "") for k, v in f.items()}
    reason = (
        F.when(F.size("_f") != len(CDR_FIELDS), "field_count")
        .when(~_int_ok(f["conn_id"]), "bad_conn_id")
        .when(~_int_ok(f["imsi"]), "bad_imsi")
        .when(~f["ts"].rlike(TS_PATTERN) | F.try_to_timestamp(f["ts"], F.lit(TS_FORMAT)).isNull(), "bad_ts")
        .when(~typ.isin("GSM", "GPRS"), "bad_type")
        .when(~(empty["duration_s"] | _int_ok(f["duration_s"])), "bad_duration")
        .when((typ == "GSM") & ~_int_ok(f["peer"]), "bad_peer")
        .when((typ == "GSM") & ~(empty["apn"] & empty["bytes"]), "gsm_with_data_fields")
        .when((typ == "GPRS") & ~empty["peer"], "gprs_with_peer")
        .when((typ == "GPRS") & empty["apn"], "gprs_without_apn")
        .when((typ == "GPRS") & ~(empty["bytes"] | _int_ok(f["bytes"])), "bad_bytes")
    )
    kind = (F.when(F.col("_t") == "", "empty")
            .when(F.col("_t").startswith(HEADER_PREFIX), "header"))
    return s.select("*", kind.alias("_kind"), reason.alias("reason"))


def cdr_rejects(lines: DataFrame) -> DataFrame:
    """Lines that are neither empty, a header, nor valid; with a short reason code."""
    p = _parse(lines)
    return p.where(F.col("_kind").isNull() & F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason")


def parse_cdr_lines(lines: DataFrame) -> DataFrame:
    """Typed connections from valid lines; a repeated conn_id keeps the last by (file_name, line_no)."""
    p = _parse(lines).where(F.col("_kind").isNull() & F.col("reason").isNull())
    f = {name: F.col("_f")[i] for i, name in enumerate(CDR_FIELDS)}

    def opt_long(c: Column) -> Column:
        return F.when(c != "", c.try_cast("long"))

    typed = p.select(
        "file_name", "line_no",
        f["conn_id"].try_cast("long").alias("conn_id"),
        f["imsi"].try_cast("long").alias("imsi"),
        F.try_to_timestamp(f["ts"], F.lit(TS_FORMAT)).alias("ts"),
        F.upper(f["type"]).alias("type"),
        opt_long(f["peer"]).alias("peer"),
        F.when(f["apn"] != "", f["apn"]).alias("apn"),
        opt_long(f["duration_s"]).alias("duration_s"),
        opt_long(f["bytes"]).alias("bytes"))
    latest = typed.groupBy("conn_id").agg(
        F.max(F.struct("file_name", "line_no", *[c for c in CDR_FIELDS if c != "conn_id"])).alias("r"))
    return latest.select("conn_id", *[F.col("r")[c].alias(c) for c in CDR_FIELDS if c != "conn_id"]).select(
        *[F.col(fld.name).cast(fld.dataType) for fld in CONNECTIONS.fields])


def _versions(spark: SparkSession, table_uri: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(table_uri)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        done = jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
        if name.startswith("version=") and fs.exists(done):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_latest(spark: SparkSession, table_uri: str, schema) -> DataFrame | None:
    """The newest complete version of a versioned table, or None."""
    v = _versions(spark, table_uri)
    if not v:
        return None
    return spark.read.schema(schema).parquet(f"{table_uri.rstrip('/')}/version={v[-1]}")


def upsert_by_key(new: DataFrame, table_uri: str, key: list[str]) -> DataFrame:
    """Merge ``new`` into a versioned table: rows of ``new`` replace rows with the same key.

    The merged table is written as the next ``version=N`` folder, so readers
    keep seeing the previous complete version until the write commits, and
    a rerun with the same input writes an identical version.
    """
    spark = new.sparkSession
    prev = read_latest(spark, table_uri, new.schema)
    merged = new if prev is None else new.unionByName(prev.join(new.select(*key), key, "left_anti"))
    versions = _versions(spark, table_uri)
    nxt = (versions[-1] + 1) if versions else 1
    out = f"{table_uri.rstrip('/')}/version={nxt}"
    merged.write.mode("overwrite").parquet(out)
    return spark.read.schema(new.schema).parquet(out)


def load_folder(source: DataFrame, base_uri: str) -> str:
    """Part of ``base_uri`` for one load: the same input files give the same part, so a rerun replaces its own."""
    files = sorted(source.inputFiles())
    name = hashlib.sha256("\n".join(files).encode()).hexdigest()[:16] if files else uuid.uuid4().hex[:16]
    return f"{base_uri.rstrip('/')}/load={name}"


def gprs_validity(events: DataFrame) -> Column:
    """Reason a data-session hit is invalid, or null when valid."""
    return (F.when(F.col("timestamp").isNull(), "null_timestamp")
            .when(F.col("identificator").isNull(), "null_identificator")
            .when(F.col("code").isNull() | F.col("lac").isNull() | F.col("cellid").isNull(), "null_cell_key")
            .when(~F.col("identificator").rlike(IDENT_PATTERN), "bad_identificator"))


def ingest_gprs_by_day(events: DataFrame, store_uri: str, quarantine_uri: str) -> DataFrame:
    """Write valid hits partitioned by UTC day, sorted by cell key, time and owner.

    Range partitioning on (day, cell key, time) spreads a busy day over
    many tasks, each writing one sorted run; dynamic partition overwrite
    replaces only the days present in the input, so a rerun yields the same
    store.  Invalid rows go to the load's own part of the quarantine folder
    with their reason.  Returns the rows of the loaded days.
    """
    tagged = events.select("*", gprs_validity(events).alias("reason"))
    valid = tagged.where(F.col("reason").isNull()).drop("reason").withColumn("day", F.to_date("timestamp"))
    order = ["day", "code", "lac", "cellid", "timestamp", "identificator"]
    (valid.repartitionByRange(*order)
     .sortWithinPartitions(*order)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(store_uri))
    tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
        load_folder(events, quarantine_uri))
    days = [r["day"] for r in valid.select("day").distinct().collect()]
    return events.sparkSession.read.schema(valid.schema).parquet(store_uri).where(F.col("day").isin(days)).select(
        "timestamp", "identificator", "code", "lac", "cellid", "day")
