"""Access to the stored tables of a warehouse folder (one Parquet table per name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table; Parquet scans push filters down and prune columns."""
    return spark.read.parquet(table_path(tables_dir, name))


# The watch list is a configuration-sized list (ten symbols by default); it is
# collected to build literal arrays for text matching, behind this bound.
MAX_WATCH_LIST = 1000


def watch_list(symbols: DataFrame) -> DataFrame:
    """Watch-list symbols (non-null ``watch_rank``) with their rank."""
    return symbols.where(symbols.watch_rank.isNotNull()).select("symbol", "watch_rank")


def watch_list_values(symbols: DataFrame, max_size: int = MAX_WATCH_LIST) -> list[str]:
    """The watch list in rank order, as a Python list; fails beyond ``max_size``."""
    rows = watch_list(symbols).orderBy("watch_rank", "symbol").limit(max_size + 1).collect()
    if len(rows) > max_size:
        raise ValueError(f"watch list has more than {max_size} symbols")
    return [r.symbol for r in rows]
