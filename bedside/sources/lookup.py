"""The four lookup tables of the patient database, read as one snapshot.

``read_lookup_tables`` reads Parquet snapshots; ``read_lookup_tables_jdbc`` reads
the live tables of a database schema, partitioned on their integer keys.  Either
way a table that cannot be read fails the job with an error naming it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside import schemas

LOOKUP_TABLES = ("mrn", "hospital_visit", "location_visit", "bed_location")


class MissingLookupTable(RuntimeError):
    """Raised when one of the lookup tables cannot be read."""

    def __init__(self, table: str, cause: Exception | None = None):
        super().__init__(f"lookup table {table!r} cannot be read: {cause}")
        self.table = table


@dataclass(frozen=True)
class LookupTables:
    mrn: DataFrame
    hospital_visit: DataFrame
    location_visit: DataFrame
    bed_location: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in LOOKUP_TABLES}


def _conform(df: DataFrame, name: str) -> DataFrame:
    """Select the schema's columns, cast to its types, in its order."""
    schema = schemas.LOOKUP_SCHEMAS[name]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_lookup_tables(spark: SparkSession, tables_dir: str) -> LookupTables:
    """Read the four Parquet snapshots under ``tables_dir`` with explicit schemas."""
    root = tables_dir.rstrip("/")
    frames = {}
    for name in LOOKUP_TABLES:
        try:
            df = spark.read.schema(schemas.LOOKUP_SCHEMAS[name]).parquet(f"{root}/{name}.parquet")
            # Resolve the files now so a missing table fails here, by name.
            df.inputFiles()
        except Exception as exc:
            raise MissingLookupTable(name, exc) from exc
        frames[name] = df
    return LookupTables(**frames)


_JDBC_KEYS = {
    "mrn": "mrn_id",
    "hospital_visit": "hospital_visit_id",
    "location_visit": "location_visit_id",
    "bed_location": "location_id",
}


def read_lookup_tables_jdbc(
    spark: SparkSession,
    url: str,
    schema_name: str,
    properties: dict[str, str] | None = None,
    num_partitions: int = 8,
    table_names: dict[str, str] | None = None,
) -> LookupTables:
    """Read the tables of ``schema_name`` over JDBC, split on their integer keys.

    Each table is read in ``num_partitions`` ranges of its key, whose bounds come
    from one ``min``/``max`` query per table.  ``table_names`` maps our names to
    the database's where they differ (for example ``bed_location`` ->
    ``location``).
    """
    props = dict(properties or {})
    names = dict(table_names or {})
    frames = {}
    for name in LOOKUP_TABLES:
        qualified = f"{schema_name}.{names.get(name, name)}"
        key = _JDBC_KEYS[name]
        try:
            bounds = spark.read.jdbc(
                url,
                f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {qualified}) b",
                properties=props,
            ).first()
            if bounds is None or bounds["lo"] is None:
                df = spark.read.jdbc(url, qualified, properties=props)
            else:
                df = spark.read.jdbc(
                    url,
                    qualified,
                    column=key,
                    lowerBound=int(bounds["lo"]),
                    upperBound=int(bounds["hi"]) + 1,
                    numPartitions=num_partitions,
                    properties=props,
                )
        except Exception as exc:
            raise MissingLookupTable(name, exc) from exc
        frames[name] = _conform(df, name)
    return LookupTables(**frames)


def lookup_table_counts(tables: LookupTables) -> DataFrame:
    """One row per lookup table with its row count, repeats included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.as_dict().items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
