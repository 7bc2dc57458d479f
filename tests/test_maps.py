from gridtide.plans.maps import flatten_uploads, update_map
from gridtide.sinks.releases import OutputFolder
from tests.builders import (
    at,
    cell_map,
    geojson_feature,
    geojson,
    collect_sorted_rows,
    square,
    table,
)


def test_uploads_without_a_usable_feature_are_reported(spark, tmp_path):
    valid_geojson = geojson(geojson_feature(1, square(0, 0)), indent=1)
    (tmp_path / "abc-grid.geojson").write_text(valid_geojson)
    (tmp_path / "def-grid.geojson").write_text(valid_geojson[:-1])
    result = flatten_uploads(spark, tmp_path, tmp_path / "out")
    assert collect_sorted_rows(
        result.table, "grid_id", "ring_points", "centroid_longitude"
    ) == [(1, 5, 0.4)]
    assert result.report == {"uploads_without_features": 1}
    assert collect_sorted_rows(
        OutputFolder(spark, tmp_path / "out").read("unusable_uploads"), "area"
    ) == [("def",)]
