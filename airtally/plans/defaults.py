"""Default job parameters and output location."""

from pyspark.sql import SparkSession

from airtally.folders import Folder, create_scratch_folder

ARTIST = "Quorvel Nimbrath"
TOPIC = "test"


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> Folder:
    return (
        create_scratch_folder(spark, "job")
        if out_dir is None
        else Folder(spark, str(out_dir))
    )
