"""Tables whose readers see whole versions only.

Data files go to new folders and are never changed. A version is a commit
record that lists the folders of the table's parts; it appears under its final
name in one step, and readers follow the newest one. So a run that stops before
its commit leaves the table as it was, and a rerun replaces what an earlier run
published. Parts are named by a column's values, such as a day: a write replaces
the parts that it has rows for, and a reader opens the parts it asks for only.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import new_run_id

WHOLE = "all"


def _folder(spark: SparkSession, path: str):
    """The file system of a path, its folder there and the constructor of paths."""
    new = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return new(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), new(path), new


def _names(spark: SparkSession, path: str) -> list[str]:
    system, folder, _ = _folder(spark, path)
    return sorted(found.getPath().getName() for found in system.listStatus(folder)) if system.exists(folder) else []


def current_version(spark: SparkSession, path: str) -> tuple[int, dict[str, str]]:
    """Number of the newest version and the folder of each of its parts; 0 and
    no parts if nothing has been published."""
    versions = [name for name in _names(spark, f"{path}/_commits") if name.isdigit()]
    if not versions:
        return 0, {}
    system, record, _ = _folder(spark, f"{path}/_commits/{versions[-1]}")
    stream = system.open(record)
    try:
        return int(versions[-1]), json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _commit(spark: SparkSession, path: str, version: int, parts: dict[str, str]) -> None:
    system, folder, new = _folder(spark, f"{path}/_commits")
    system.mkdirs(folder)
    draft, final = new(folder, f"_{new_run_id()}"), new(folder, f"{version:012d}")
    stream = system.create(draft, False)
    stream.write(json.dumps(parts).encode())
    stream.close()
    if system.exists(final) or not system.rename(draft, final):
        raise RuntimeError(f"another writer published version {version} of {path}; run the job again")


def publish(df: DataFrame, path: str, by: str | None = None, replace_all: bool = False) -> int:
    """Writes ``df`` and makes it visible as the next version, whose number is
    returned. Without ``by`` it is the whole table. With it, the parts named by
    that column's values (text, number or date) replace those of the same name,
    and the others stay as they are, unless ``replace_all`` is set.
    """
    spark, data = df.sparkSession, f"{path}/data/{new_run_id()}"
    version, parts = current_version(spark, path)
    if by is None:
        df.write.parquet(data)
        parts = {WHOLE: data}
    else:
        df.withColumn("_part", F.col(by).cast("string")).hint("rebalance", "_part").write.partitionBy("_part").parquet(data)
        written = [name.removeprefix("_part=") for name in _names(spark, data) if name.startswith("_part=")]
        parts = ({} if replace_all else parts) | {part: f"{data}/_part={part}" for part in written}
    _commit(spark, path, version + 1, parts)
    return version + 1


def read_published(spark: SparkSession, path: str, schema: str | T.StructType,
                   wanted: Callable[[str], bool] = lambda part: True) -> DataFrame:
    """The newest version, or those of its parts whose name is ``wanted``; no
    rows if there are none. Folders of other parts are not even listed."""
    folders = [folder for part, folder in current_version(spark, path)[1].items() if wanted(part)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
