"""Decode image files with the JVM's built-in codecs.

Spark's image source uses the same codecs but accepts only paths, not a binary column. `PictureDecoder.java`
exposes them as a UDF, so file bytes are never serialized to Python and executors need no imaging library.
"""

from __future__ import annotations

from importlib.resources import files as package_files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lesionlake.workspace import publish_archive

_UDF_NAME = "lesionlake_decode_picture"


def decode_pictures(files: DataFrame) -> DataFrame:
    """Replace `file_bytes` with `readable`, `file_format`, `height`, `width` and RGB `pixels`.

    The format (JPEG, PNG, BMP or TIFF) is detected from the content. Grayscale and palette images are converted to RGB
    and alpha is dropped. Unsupported or truncated files are marked unreadable and get null values. The job fails if
    an image's pixels exceed the 2 GiB limit of a BINARY value.
    """
    _register_decoder(files.sparkSession)
    passthrough_cols = [column for column in files.columns if column != "file_bytes"]
    decoded = files.withColumn("_picture", F.call_udf(_UDF_NAME, "file_bytes"))
    return decoded.select(
        *passthrough_cols, F.expr("_picture IS NOT NULL AS readable"), "_picture.*"
    )


def _register_decoder(spark: SparkSession) -> None:
    """Compile the UDF, ship it as a JAR and register it on first use, so that the package needs no build step."""
    if spark.catalog.functionExists(_UDF_NAME):
        return
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(
        package_files(__package__).joinpath("PictureDecoder.java").read_text()
    )
    classes = {
        f"{name.replace('.', '/')}.class": bytes(code)
        for name, code in compiler.getBytecodes().items()
    }
    spark.sql(f"ADD JAR '{publish_archive(spark, 'jar', classes)}'")
    spark._jvm.lesionlake.PictureDecoder.register(spark._jsparkSession, _UDF_NAME)
