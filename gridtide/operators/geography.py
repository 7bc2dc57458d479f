"""Operations on the cell map and its joins with activity data.

The map grows with the network, so no join here forces it to be broadcast, and activity is aggregated to
cell or cell-hour grain before joining.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide.functions.geometry import centroid_columns, outer_ring
from gridtide.functions.labels import first_label
from gridtide.functions.measures import sum_columns
from gridtide.operators.frames import figures
from gridtide.operators.ranking import top_n_per_group


def deduplicate_cells(cells: DataFrame) -> DataFrame:
    """Return one row per cell with ``grid_id``, ``area``, ``coordinates`` and a nullable ``shape``.

    For duplicate cells, keep the first feature ordered by ``area`` and ``feature_id``.
    """
    cells_with_id = cells.filter(F.col("cell_id").isNotNull()).withColumnRenamed(
        "cell_id", "grid_id"
    )
    deduplicated = top_n_per_group(cells_with_id, ["grid_id"], 1, "area", "feature_id")
    return deduplicated.select(
        "grid_id",
        "area",
        "coordinates",
        outer_ring(F.col("coordinates")).alias("shape"),
    )


def distinct_grid_ids(cells: DataFrame) -> DataFrame:
    """Return the distinct non-null ``grid_id`` values in the map."""
    return (
        cells.select(F.col("cell_id").alias("grid_id"))
        .filter(F.col("grid_id").isNotNull())
        .distinct()
    )


def grid_id_range(cells: DataFrame) -> tuple[int | None, int | None]:
    """Return the minimum and maximum cell id in the map."""
    bounds = figures(cells, lowest=F.min("cell_id"), highest=F.max("cell_id"))
    return bounds["lowest"], bounds["highest"]


def with_shape(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """Add each row's cell ``shape``, or null if it has none. The row count is preserved."""
    return rows.join(
        deduplicate_cells(cells).select("grid_id", "shape"), "grid_id", "left"
    )


def cell_locations(cells: DataFrame) -> DataFrame:
    """Return the area and centroid of each cell in the map."""
    centroid = centroid_columns(F.col("shape"))
    return (
        deduplicate_cells(cells)
        .withColumns(centroid)
        .select("grid_id", "area", *centroid)
    )


def summarize_map_coverage(activity: DataFrame, cells: DataFrame) -> DataFrame:
    """Return a single-row summary of how many active cells have geometry in the map."""
    active_count = F.count("*")
    matched_count = F.count("shape")
    return with_shape(activity.select("grid_id").distinct(), cells).agg(
        active_count.alias("activity_grids"),
        matched_count.alias("matched_grids"),
        (active_count - matched_count).alias("unmatched_grids"),
        F.round(F.try_divide(100 * matched_count, active_count), 2).alias(
            "coverage_pct"
        ),
    )


def cells_without_shape(clean_records: DataFrame, cells: DataFrame) -> DataFrame:
    """Return active cells without geometry, with the ``reason``, record count and total activity."""
    reasons = {
        "no_geometry": F.col("area").isNotNull(),
        "out_of_range": ~F.col("grid_id").between(*grid_id_range(cells)),
    }
    return (
        clean_records.groupBy("grid_id")
        .agg(F.count("*").alias("record_count"), *sum_columns("total_activity"))
        .join(deduplicate_cells(cells), "grid_id", "left")
        .filter(F.col("shape").isNull())
        .select(
            "grid_id",
            first_label(reasons, "not_listed").alias("reason"),
            "record_count",
            "total_activity",
        )
    )


def upsert_map_features(cells: DataFrame, features: DataFrame) -> DataFrame:
    """Upsert uploaded features, returning one row per cell in the map's schema plus ``action`` and ``upload_id``.

    The latest feature per cell is kept, so uploads can be applied in any order. In a map produced by
    this function, an existing shape is never overwritten by an older incoming feature.
    """
    version_cols = ["uploaded_at", "upload_id", "feature_id"]
    existing = cells.drop("action").filter(F.col("cell_id").isNotNull())
    incoming = features.select(
        F.col("grid_id").alias("cell_id"),
        "area",
        F.col("feature_index").cast("bigint").alias("feature_id"),
        "coordinates",
        "upload_id",
        "uploaded_at",
    )
    target = top_n_per_group(existing, ["cell_id"], 1, "area", "feature_id").withColumn(
        "is_new", F.lit(False)
    )
    updates = top_n_per_group(
        incoming, ["cell_id"], 1, *map(F.desc, version_cols)
    ).withColumn("is_new", F.lit(True))
    merged = (
        target.unionByName(updates, allowMissingColumns=True)
        .groupBy("cell_id")
        .agg(
            F.max(F.struct(*version_cols, "is_new", "area", "coordinates")).alias(
                "winner"
            ),
            F.bool_and("is_new").alias("unlisted"),
        )
        .select("cell_id", "unlisted", "winner.*")
    )
    action = first_label(
        {"inserted": F.col("unlisted"), "updated": F.col("is_new")}, "kept"
    )
    return merged.select(*incoming.columns, action.alias("action"))
