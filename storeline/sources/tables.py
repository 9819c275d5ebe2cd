"""Reading the store's tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from storeline.schema import ALL_SCHEMAS, ENTITY_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table with its declared schema; Catalyst prunes columns and pushes filters."""
    return spark.read.schema(ALL_SCHEMAS[name]).parquet(table_path(data_dir, name))


def check_columns(spark: SparkSession, path: str, name: str) -> None:
    """Fail when the file misses a declared column or stores one under another type.

    Reads only the Parquet footers.
    """
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    for field in ALL_SCHEMAS[name].fields:
        if field.name not in found:
            raise ValueError(f"{name}: column {field.name} is missing")
        if found[field.name] != field.dataType:
            raise ValueError(f"{name}: column {field.name} is {found[field.name].simpleString()},"
                             f" declared {field.dataType.simpleString()}")


@dataclass(frozen=True)
class Store:
    """The six entity tables of one store snapshot, as lazy DataFrames."""

    categories: DataFrame
    customers: DataFrame
    products: DataFrame
    shop_orders: DataFrame
    order_items: DataFrame
    reviews: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> "Store":
        return Store(**{n: tables.get(n, self.table(n)) for n in ENTITY_SCHEMAS})


def _stored(spark: SparkSession, path: str, name: str) -> DataFrame | None:
    try:
        return spark.read.schema(ALL_SCHEMAS[name]).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_changed_table(spark: SparkSession, folders: list[str], name: str) -> DataFrame:
    """A table as the last of ``folders`` leaves it.

    A change job writes either the whole table or only its new rows
    (``<name>_added``). The newest whole table counts, with all rows added in
    its folder and in later ones.
    """
    added = []
    for folder in reversed(folders):
        added.append(_stored(spark, f"{folder}/{name}_added", name))
        whole = _stored(spark, table_path(folder, name), name)
        if whole is None:
            whole = _stored(spark, f"{folder}/{name}", name)
        if whole is not None:
            for rows in reversed([a for a in added if a is not None]):
                whole = whole.unionByName(rows)
            return whole
    raise FileNotFoundError(f"{name} is in none of {folders}")


def read_store(spark: SparkSession, data_dir: str, *changes: str) -> Store:
    """The store in ``data_dir``, after the jobs that wrote the folders ``changes``, oldest first."""
    if not changes:
        return Store(**{name: read_table(spark, data_dir, name) for name in ENTITY_SCHEMAS})
    return Store(**{name: read_changed_table(spark, [data_dir, *changes], name) for name in ENTITY_SCHEMAS})


def write_store(store: Store, path: str, mode: str = "errorifexists") -> None:
    """Write all six tables as a store folder that every job can start from."""
    for name in ENTITY_SCHEMAS:
        store.table(name).write.mode(mode).parquet(table_path(path, name))
