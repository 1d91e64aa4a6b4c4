"""Parquet tables bucketed by key and registered in the Spark catalog.

Each bucket is also its own `key_hash` partition. Bucketing avoids shuffling the stored rows in
joins and windows on the key. Partitioning lets a batch prune partitions that lack its keys.
"""

from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matricula.functions.text import sql_literal, quote_identifier
from matricula.operators.joins import can_broadcast

WRITE_NO = "write_no"
KEY_HASH = "key_hash"


def get_default_bucket_count(spark: SparkSession) -> int:
    """Return the shuffle partition count, capped at the default parallelism in local mode."""
    sc = spark.sparkContext
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    is_local = sc.master.startswith("local")
    return (
        min(shuffle_partitions, sc.defaultParallelism)
        if is_local
        else shuffle_partitions
    )


@dataclass
class BucketedFiles:
    """An external table over `folder`, partitioned by write number, key hash and `partition_by`.

    The `key` columns must not contain nulls.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    key: list[str]
    buckets: int
    partition_by: list[str]
    # The latest write number whose partitions are known to be registered in the catalog.
    registered: int = 0

    def write(self, df: DataFrame, write_no: int, previous_write_no: int) -> None:
        """Append `df` as the write after `previous_write_no`, one file per bucket and partition."""
        repartitioned_df = df.repartition(self.buckets, *self.key)
        output_df = repartitioned_df.withColumns(
            {WRITE_NO: F.lit(write_no), KEY_HASH: self._key_hash}
        )
        writer = output_df.write.bucketBy(self.buckets, *self.key).sortBy(*self.key)
        writer.saveAsTable(self._name, "parquet", "append", self._partitions)
        if self.registered >= previous_write_no:
            self.registered = write_no

    def scan(
        self, write_numbers: list[int], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Read the rows of the given writes, optionally filtered to the keys in `keys_df`.

        Spark computes the key hashes first and uses them for dynamic partition pruning.
        """
        if write_numbers[-1] > self.registered:
            self.spark.catalog.recoverPartitions(self._name)
            self.registered = write_numbers[-1]
        df = self.spark.table(self._name).filter(
            f"{WRITE_NO} IN ({', '.join(map(str, write_numbers))})"
        )
        if keys_df is None:
            return df
        # Dynamic pruning needs a filtered, broadcast side with the same plan standalone as in the
        # join. Without distinct(), keys read from another bucketed table would get different plans.
        keys_df = keys_df.distinct()
        hashed_keys_df = keys_df.withColumn(KEY_HASH, self._key_hash).filter(
            f"{KEY_HASH} >= 0"
        )
        if can_broadcast(hashed_keys_df):
            return df.join(hashed_keys_df, hashed_keys_df.columns, "left_semi")
        # Safe to broadcast: there is at most one distinct hash per bucket.
        hashes_df = F.broadcast(hashed_keys_df.select(KEY_HASH).distinct())
        return df.join(hashes_df, KEY_HASH, "left_semi").join(
            keys_df, self.key, "left_semi"
        )

    @property
    def _partitions(self) -> list[str]:
        return [WRITE_NO, KEY_HASH, *self.partition_by]

    @property
    def _key_hash(self) -> Column:
        """The key's bucket ID, matching Spark's own bucket assignment."""
        return F.expr(
            f"pmod(hash({', '.join(map(quote_identifier, self.key))}), {self.buckets})"
        )

    @cached_property
    def _name(self) -> str:
        """Create the catalog table if needed and return its name, derived from a hash of its DDL."""
        key_columns = ", ".join(map(quote_identifier, self.key))
        ddl = f"""({self.schema.toDDL()}, {KEY_HASH} INT) USING parquet
            PARTITIONED BY ({", ".join(map(quote_identifier, self._partitions))})
            CLUSTERED BY ({key_columns}) SORTED BY ({key_columns}) INTO {self.buckets} BUCKETS
            LOCATION {sql_literal(self.folder)}"""
        table_name = (
            f"spark_catalog.default.matricula_{sha256(ddl.encode()).hexdigest()[:24]}"
        )
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {ddl}")
        return table_name
