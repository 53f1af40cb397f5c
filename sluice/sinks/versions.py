"""Tables that are replaced as a whole: every version has its own folder, a small file names the current one.

Readers follow the file, so they see the old version or the new one, never a mixture.
Publishing rows that the table already holds changes nothing.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sinks.shared import shared_folder, write_whole

_POINTER = "current.json"


def fingerprint(rows: DataFrame) -> list[str]:
    """Row count and two sums of row hashes: equal for equal rows in any order."""
    columns = [F.col(f"`{c}`") for c in rows.columns]
    nulls = F.array(*[c.isNull() for c in columns])
    sums = [F.sum(F.xxhash64(F.lit(seed), nulls, *columns).cast("decimal(38,0)")) for seed in (1, 2)]
    return [str(value) for value in rows.agg(F.count("*"), *sums).first()]


@dataclass(frozen=True)
class VersionedTable:
    path: str

    def current(self) -> dict | None:
        """Folder, schema and fingerprint of the current version; None before the first one."""
        system, root = shared_folder(self.path)
        if system.get_file_info(f"{root}/{_POINTER}").type == fs.FileType.NotFound:
            return None
        with system.open_input_stream(f"{root}/{_POINTER}") as file:
            return json.loads(file.read())

    def read(self, spark: SparkSession) -> DataFrame:
        held = self.current()
        if held is None:
            raise FileNotFoundError(f"{self.path} has no version yet")
        return spark.read.schema(held["schema"]).parquet(f"{self.path}/{held['folder']}")

    def publish(self, rows: DataFrame) -> DataFrame:
        """Make the rows the table's contents, unless they are already, and return the table."""
        spark, folder = rows.sparkSession, f"version-{uuid.uuid4().hex}"
        schema = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes)
        rows.write.parquet(f"{self.path}/{folder}")
        version = {"folder": folder, "schema": schema,
                   "fingerprint": fingerprint(spark.read.schema(schema).parquet(f"{self.path}/{folder}"))}
        held = self.current()
        if held and all(held[part] == version[part] for part in ("schema", "fingerprint")):
            system, root = shared_folder(self.path)
            system.delete_dir(f"{root}/{folder}")  # the copy that was just written here
        else:
            write_whole(self.path, _POINTER, json.dumps(version))
        return self.read(spark)
