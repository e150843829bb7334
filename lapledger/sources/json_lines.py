"""Import and export of telemetry documents as JSON Lines, the document store interchange format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_json
from pyspark.sql.types import StructField, StructType, VariantType

from lapledger.functions.json_values import parse_json
from lapledger.sources.inputs import TELEMETRY_DOCS

# Spark's default format truncates timestamps to milliseconds.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def export_documents(documents_df: DataFrame, output_dir: str) -> DataFrame:
    """Write one line per document to a new directory, embedding ``car_setup`` as a JSON value.

    Returns the documents that were skipped because their ``car_setup`` is not valid JSON.
    """
    parsed_setup = parse_json("car_setup")
    is_invalid = col("car_setup").isNotNull() & parsed_setup.isNull()
    valid_df = documents_df.filter(~is_invalid).withColumn("car_setup", parsed_setup)
    valid_df.write.option("timeZone", "UTC").json(
        output_dir, timestampFormat=_TIMESTAMP_FORMAT
    )
    return documents_df.filter(is_invalid)


def import_documents(spark: SparkSession, input_path: str) -> DataFrame:
    """Read JSON Lines with the document schema, serializing ``car_setup`` back to a JSON string.

    Lines that don't match the schema are captured in ``malformed_line`` instead of failing the read.
    """
    fields = [
        StructField(field.name, VariantType()) if field.name == "car_setup" else field
        for field in TELEMETRY_DOCS.schema
    ]
    parsed_df = spark.read.json(
        input_path,
        StructType(fields).add("malformed_line", "string"),
        mode="PERMISSIVE",
        columnNameOfCorruptRecord="malformed_line",
        allowSingleQuotes=False,
    )
    return parsed_df.withColumn("car_setup", to_json("car_setup"))
