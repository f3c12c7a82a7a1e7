"""Export of the clean snapshot states as headed, gzip-compressed CSV files.

One folder per run (``run_id=<id>``), each holding the run's states with the
header id,x,y,z,vx,vy,vz,m,t, the column order of the project's own snapshot
files. Doubles are printed by the JVM's round-trip formatting (Double.toString), so
the files read back to the same values bit for bit; NULL is written as an
empty field, which no double prints as.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from gravtab.functions.columns import STATE
from gravtab.sources.snapshots import spread_by_run
from gravtab.sources.typed_files import CSV_OPTIONS

# A run's CSV files are written by up to so many tasks.
TASKS_PER_RUN = 8
CSV_COLUMNS = ("id", *STATE, "t")
CSV_SCHEMA = StructType(
    [StructField("id", IntegerType())]
    + [StructField(c, DoubleType()) for c in (*STATE, "t")]
    + [StructField("run_id", LongType())])


def write_states_csv(states: DataFrame, target: str, replace: bool = False) -> None:
    """Write ``states`` under ``target``, one folder per run.

    Fails if ``target`` exists unless ``replace`` is set. Rows are clustered
    by run so each run folder gets files from a few tasks, not from all.
    """
    (states.select("run_id", *CSV_COLUMNS)
     .repartition("run_id", F.pmod(F.xxhash64("t"), F.lit(TASKS_PER_RUN)))
     .sortWithinPartitions("run_id", "t", "id")
     .write.mode("overwrite" if replace else "errorifexists")
     .partitionBy("run_id")
     .option("partitionOverwriteMode", "static")  # else runs that are gone would stay
     .option("compression", "gzip")
     .options(**CSV_OPTIONS)
     .csv(target))


def read_states_csv(spark: SparkSession, target: str) -> DataFrame:
    """The exported states read back, typed."""
    return (spark.read.schema(CSV_SCHEMA).options(**CSV_OPTIONS)
            .option("basePath", target).csv(target)
            .select("run_id", "t", "id", *STATE))


@dataclass(frozen=True)
class RunOutputs:
    """Where and how tables of run outputs are saved, one folder per run.

    Set once and used for every save. ``format`` is parquet or csv; ``options``
    are further options of Spark's writer.
    """

    target: str
    format: str = "parquet"
    compression: str = "gzip"
    options: dict[str, str] = field(default_factory=dict)

    def _options(self) -> dict[str, str]:
        return (CSV_OPTIONS if self.format == "csv" else {}) | self.options

    def refuse_existing(self, spark: SparkSession) -> None:
        path = spark._jvm.org.apache.hadoop.fs.Path(self.target)
        if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
            raise FileExistsError(self.target)

    def save(self, table: DataFrame, name: str) -> None:
        (spread_by_run(table).write.mode("errorifexists").format(self.format).options(**self._options())
         .option("compression", self.compression).partitionBy("run_id").save(f"{self.target}/{name}"))

    def load(self, spark: SparkSession, name: str, schema: StructType) -> DataFrame:
        return (spark.read.schema(schema).format(self.format).options(**self._options())
                .load(f"{self.target}/{name}").select(schema.names))
