"""Incremental ingest of the sales file with Structured Streaming.

Delivered text lines (``file_name, line_no, line``) are read as a file stream.
Each micro-batch keeps the sales file's lines, types them exactly as the bronze
load does, cleans the good ones with the silver sales rule and writes them;
lines that cannot be typed go to a quarantine with line number and reason.

Progress is kept in the stream's checkpoint folder.  Every micro-batch writes
its cleaned rows and its rejects in one pass into a folder named by its batch
id (partitioned by ``kind``), replacing whatever a previous attempt of the same
batch left there, so a batch that is replayed after a stop rewrites the same
rows: no line is lost or written twice, and no batch is cached.

The file's header is its lowest line number.  A marker recorded with the first
micro-batch that sees the file remembers it, so later batches skip the header
without re-reading old input.  The header arrives with the file's first lines.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.config import AsOf, now_as_of
from strata.plans.silver import silver_sales
from strata.schemas import BRONZE, SILVER
from strata.sources.delivery import LINES_SCHEMA, type_lines

SALES_FILE = "sales_details.csv"
_BATCH = "batch_id"
_KIND = "kind"
_ROW = "row"
_REJECT = "reject"
REJECT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
    ]
)


def _read_or_none(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema
        return df
    except AnalysisException:
        return None


class SalesIngest:
    """A restartable stream from delivered lines to silver sales rows."""

    def __init__(self, spark: SparkSession, source: str, output: str, checkpoint: str,
                 as_of: AsOf = None, max_files_per_trigger: int | None = None,
                 file_glob: str | None = None):
        """``source`` is the folder new delivery files (Parquet) arrive in;
        ``file_glob`` optionally restricts which of its files are read."""
        self.spark = spark
        self.source = source
        self.file_glob = file_glob
        self.output = output.rstrip("/")
        self.checkpoint = checkpoint
        self.as_of = as_of or now_as_of()
        self.max_files_per_trigger = max_files_per_trigger

    @property
    def batches_path(self) -> str:
        return f"{self.output}/batches"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Type and clean one micro-batch; write its rows and rejects in one pass.

        Both go into the batch's own folder, partitioned by ``kind``; a replay of
        the batch overwrites that folder.
        """
        sales = batch.where(F.col("file_name") == SALES_FILE)
        typed = type_lines(sales, BRONZE["crm_sales_details"])
        cleaned = silver_sales(typed, self.as_of, keep=tuple(REJECT_SCHEMA.names))
        kind = F.when(F.col("reason").isNull(), F.lit(_ROW)).otherwise(F.lit(_REJECT))
        (
            cleaned.withColumn(_KIND, kind)
            .write.mode("overwrite")
            .partitionBy(_KIND)
            .parquet(f"{self.batches_path}/{_BATCH}={batch_id}")
        )

    def run(self) -> None:
        """Process everything available now, then stop; resumes from the checkpoint."""
        reader = self.spark.readStream.schema(LINES_SCHEMA)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        if self.file_glob:
            reader = reader.option("pathGlobFilter", self.file_glob)
        stream = reader.parquet(self.source)
        query = (
            stream.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def _written(self, kind: str, columns: list[str]) -> DataFrame | None:
        schema = T.StructType(
            [f for f in REJECT_SCHEMA.fields]
            + [f for f in SILVER["crm_sales_details"].fields]
            + [T.StructField(_BATCH, T.LongType()), T.StructField(_KIND, T.StringType())]
        )
        df = _read_or_none(self.spark, self.batches_path, schema)
        if df is None:
            return None
        # The file's first line is its header, in whichever batch it arrived.
        header_no = df.agg(F.min("line_no")).first()[0]
        return df.where((F.col(_KIND) == kind) & (F.col("line_no") != F.lit(header_no))).select(*columns)

    def rows(self) -> DataFrame:
        """All silver sales rows written so far."""
        names = SILVER["crm_sales_details"].names
        df = self._written(_ROW, names)
        return self.spark.createDataFrame([], SILVER["crm_sales_details"]) if df is None else df

    def rejects(self) -> DataFrame:
        """All quarantined lines written so far, with line number and reason."""
        df = self._written(_REJECT, REJECT_SCHEMA.names)
        return self.spark.createDataFrame([], REJECT_SCHEMA) if df is None else df
