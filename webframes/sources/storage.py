"""Round-partitioned storage of documents, link records and frontiers.

Every table is a folder with one ``crawl_round=N`` subfolder per round.
Writing a round replaces that subfolder only, so rerunning a job for one
round never touches the others, and an empty rewrite leaves the round
present but empty.  Outputs that overlap an input are rejected.
"""

from __future__ import annotations

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _norm(path: str) -> str:
    p = path.rstrip("/")
    for prefix in ("file://", "file:"):
        if p.startswith(prefix):
            p = p[len(prefix):]
    return p + "/"


def check_no_overlap(output: str, inputs: Iterable[str]) -> None:
    """Raise if ``output`` lies inside an input folder or contains one."""
    out = _norm(output)
    for path in inputs:
        inp = _norm(path)
        if out.startswith(inp) or inp.startswith(out):
            raise ValueError(f"output {output!r} overlaps input {path!r}")


def round_path(table_dir: str, crawl_round: int) -> str:
    """Folder of one round of a round-partitioned table."""
    return f"{table_dir.rstrip('/')}/crawl_round={int(crawl_round)}"


def write_round(df: DataFrame, table_dir: str, crawl_round: int,
                inputs: Iterable[str] = (), fmt: str = "parquet") -> str:
    """Replace round ``crawl_round`` of the table at ``table_dir`` with ``df``.

    The ``crawl_round`` column, if present, is dropped: the folder name
    carries it.  An empty ``df`` leaves an empty round behind.
    """
    target = round_path(table_dir, crawl_round)
    check_no_overlap(target, inputs)
    body = df.drop("crawl_round") if "crawl_round" in df.columns else df
    body.write.mode("overwrite").format(fmt).save(target)
    return target


def write_rounds(df: DataFrame, table_dir: str, inputs: Iterable[str] = ()) -> str:
    """Write a whole table partitioned by ``crawl_round`` into a new folder."""
    check_no_overlap(table_dir, inputs)
    df.write.mode("errorifexists").partitionBy("crawl_round").parquet(table_dir)
    return table_dir


def read_rounds(spark: SparkSession, table_dir: str, schema: T.StructType,
                rounds: Iterable[int] | None = None) -> DataFrame:
    """Read a round-partitioned table with a declared schema.

    ``rounds`` limits the read to those rounds; the filter on the partition
    column prunes the other folders before any file is opened.
    """
    df = (spark.read.schema(schema)
          .option("basePath", table_dir)
          .parquet(table_dir))
    if rounds is not None:
        wanted = [int(r) for r in rounds]
        df = df.filter(df["crawl_round"].isin(wanted))
    return df.select(*[f.name for f in schema.fields])


def bucketed_table(spark: SparkSession, location: str, schema: T.StructType | str) -> str:
    """Name of a new table in the empty folder ``location``, in buckets by its
    column ``url``.  Joining it by url moves only the other side."""
    if isinstance(schema, T.StructType):
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
    name, path = f"by_url_{uuid4().hex}", location.replace("'", "\\'")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE TABLE {name} ({schema}) USING parquet CLUSTERED BY (url) INTO {buckets} BUCKETS LOCATION '{path}'")
    return name


def append_bucketed(rows: DataFrame, table: str) -> None:
    """Add ``rows`` to a table made by ``bucketed_table``, one file a bucket."""
    spark = rows.sparkSession
    buckets = int(spark.sql(f"DESCRIBE EXTENDED {table}").filter("col_name = 'Num Buckets'").first()["data_type"])
    rows.repartition(buckets, "url").write.insertInto(table)
