"""Export cleaned records as day-by-hour station files, for partners who use the raw layout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.filesystem import Location
from airledger.functions.file_names import FileNaming
from airledger.operators.matrix import (
    parse_day_lines,
    parse_matrix_lines,
    render_matrices,
    filter_station_files,
)
from airledger.sources.folders import read_csv_folder, write_files

EXPORT_NAMING = FileNaming(prefix="")


def export_matrices(
    station_days_df: DataFrame, export_dir: str, naming: FileNaming = EXPORT_NAMING
) -> int:
    """Write one file per station to `export_dir` and return the number of files written.

    A non-empty directory is rejected, because existing station files would be indistinguishable from this export's.
    """
    if Location(station_days_df.sparkSession, export_dir).names():
        raise FileExistsError(f"{export_dir} is not empty")
    return write_files(
        render_matrices(station_days_df).withColumn(
            "file_name", naming.export_name(F.col("station"))
        ),
        export_dir,
    )


def read_exported_days(
    spark: SparkSession, export_dir: str, naming: FileNaming = EXPORT_NAMING
) -> DataFrame:
    """Read an export back as station days, using the same parsing rules as the refresh job."""
    files_df = filter_station_files(read_csv_folder(spark, export_dir), naming)
    station_files_df = files_df.withColumn(
        "station", naming.exported_station(F.col("path"))
    )
    return parse_day_lines(parse_matrix_lines(station_files_df)).select(
        "station", "date", "hours"
    )
