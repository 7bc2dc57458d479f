"""Queries for grid map uploads and map coverage of the activity data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.geometry import (
    LATITUDE,
    LONGITUDE,
    axis_values,
    centroid_columns,
    outer_ring,
)
from gridtide.operators import geography, serving
from gridtide.plans.maps import flatten_uploads, update_map
from gridtide.queries.inputs import load_cells, load_clean, load_hourly
from gridtide.sinks.scratch import create_scratch_folder
from gridtide.sources.tables import load_table


def geojson_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the uploaded GeoJSON files into one row per valid feature."""
    return flatten_uploads(
        spark,
        load_table(spark, data_dir, "grid_uploads"),
        create_scratch_folder(spark, "uploads"),
    ).table


def grid_reference_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all uploads into the grid map and return each cell's merge action and current centroid."""
    uploads = load_table(spark, data_dir, "grid_uploads")
    cells = update_map(
        spark, uploads, create_scratch_folder(spark, "map"), load_cells(spark, data_dir)
    ).table
    return cells.withColumns(centroid_columns(outer_ring(F.col("coordinates")))).select(
        F.col("cell_id").alias("grid_id"),
        "action",
        "upload_id",
        "centroid_longitude",
        "centroid_latitude",
    )


def geo_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the proportion of active cells covered by the grid map."""
    return geography.summarize_map_coverage(
        load_clean(spark, data_dir), load_cells(spark, data_dir)
    )


def unmatched_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active cells without valid geometry, with the reason and their total activity."""
    return geography.cells_without_shape(
        load_clean(spark, data_dir), load_cells(spark, data_dir)
    )


def hotspots_with_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cells by activity in the cleaned raw records, joining their geometry only after ranking."""
    top_cells = geography.with_shape(
        serving.busiest_cells(load_clean(spark, data_dir)), load_cells(spark, data_dir)
    )
    return top_cells.select(
        "rank",
        "grid_id",
        "total_activity",
        axis_values(F.col("shape"), LONGITUDE).alias("longitudes"),
        axis_values(F.col("shape"), LATITUDE).alias("latitudes"),
    )


def top_grids_with_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten mapped cells by historical activity, with their centroids."""
    return serving.busiest_mapped_cells(
        load_hourly(spark, data_dir), load_cells(spark, data_dir)
    )
