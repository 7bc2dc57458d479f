"""Ingest GeoJSON uploads and update the cell map."""

from pyspark.sql import SparkSession

from gridtide.operators.geography import upsert_map_features
from gridtide.operators.geojson import describe_features, usable_features
from gridtide.sinks.releases import JobResult, OutputFolder
from gridtide.sources.maps import read_cells, read_uploads
from gridtide.sources.tables import Source

MAP_TABLE = "grid_cells"


def flatten_uploads(spark: SparkSession, uploads: Source, output: str) -> JobResult:
    """Publish one row per usable GeoJSON feature, and a table of the uploads with no usable features."""
    documents = read_uploads(spark, uploads)
    with OutputFolder(spark, output).release() as release:
        features = release.write_table(
            "features", describe_features(usable_features(documents))
        )
        unusable_df = documents.drop("body").join(
            features.select("upload_id").distinct(), "upload_id", "left_anti"
        )
        release.report(
            uploads_without_features=release.write_table(
                "unusable_uploads", unusable_df
            ).count()
        )
    return release.result(features)


def update_map(
    spark: SparkSession, uploads: Source, output: str, first_map: Source | None = None
) -> JobResult:
    """Upsert uploaded cells into the map stored in ``output`` and publish the result as a new version.

    ``first_map`` seeds the initial version if none exists yet. Previous versions remain readable.
    """
    folder = OutputFolder(spark, output)
    features = usable_features(read_uploads(spark, uploads))
    if first_map is not None and not folder.current():
        current_map = folder.publish(MAP_TABLE, read_cells(spark, first_map)).table
    else:
        current_map = folder.read(MAP_TABLE)
    return folder.publish(MAP_TABLE, upsert_map_features(current_map, features))
