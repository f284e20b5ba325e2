"""The sources and destinations used by a refresh."""

from pyspark.sql import SparkSession

from tapewell.formats.layout import TapeFormat
from tapewell.jobs.loads import StoredTape
from tapewell.settings import Settings
from tapewell.sources.tables import TableFolder
from tapewell.sources.warehouse import Warehouse


class PipelineContext:
    """The tapes, store, exports and warehouse configured in `settings`, bound to a Spark session.

    A flat file that ends in a partial record was probably truncated, so it is rejected unless
    `drop_partial_records` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: Settings,
        drop_partial_records: bool = False,
        warehouse_type: type[Warehouse] = Warehouse,
    ) -> None:
        self.spark = spark
        self.settings = settings
        self.drop_partial_records = drop_partial_records
        self.store = TableFolder(spark, settings.store_dir)
        self.exports = TableFolder(spark, settings.export_dir)
        self.warehouse = warehouse_type(
            spark, settings.database, settings.warehouse_dir
        )

    def tape(self, tape_format: TapeFormat) -> StoredTape:
        return StoredTape(
            self.spark,
            self.settings.tape_path(tape_format),
            tape_format,
            self.drop_partial_records,
        )
