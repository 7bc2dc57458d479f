"""Builders for small, synthetic test inputs."""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from gridtide.schema import DAILY_FILE_HEADER, TABLE_SCHEMAS
from gridtide.sources.tables import read_hourly

START = datetime(2024, 3, 4)
VALID_LINE = "2024-03-12 00:00:00,1,214,1.0,2.0,3.0,4.0,5.0"

_SCHEMAS = {
    **TABLE_SCHEMAS,
    "risk_requests": (
        "request_id bigint, grid_id bigint, feature_timestamp timestamp_ntz, avg_activity double, "
        "activity_growth double, active_hours int, peak_ratio double, variability double, internet_share double"
    ),
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<array<array<double>>>": pa.list_(pa.list_(pa.list_(pa.float64()))),
}


def at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the schema of the standard table ``name``."""
    fields = [column.split() for column in _SCHEMAS[name].split(", ")]
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type]) for column, data_type in fields
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write the given standard tables to ``folder`` as Parquet and return its path."""
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), _SCHEMAS[name])


def hourly_table(
    spark: SparkSession,
    totals_by_cell: Mapping[int, Sequence[float] | Mapping[float, float]],
) -> DataFrame:
    """Build an hourly DataFrame from each cell's totals, listed hour by hour or keyed by hours since ``START``."""
    rows = [
        (cell, at(hour), total / 4, 0.0, 0.0, total / 4, total / 2)
        for cell, totals in totals_by_cell.items()
        for hour, total in (
            totals.items() if isinstance(totals, Mapping) else enumerate(totals)
        )
    ]
    return read_hourly(spark, table(spark, "hourly_history", rows))


def record(
    ts="2024-03-12 00:00:00", cell=1, measures=(1.0, 2.0, 3.0, 4.0, 5.0), file="a.csv"
) -> tuple:
    return (ts, cell, 214, *measures, file)


def square(x: float, y: float) -> list:
    """Return the polygon coordinates of a unit square cell."""
    return [[[x, y], [x + 1, y], [x + 1, y + 1], [x, y + 1], [x, y]]]


def cell_map(spark: SparkSession, polygons: Mapping[int, list | None]) -> DataFrame:
    rows = [
        (cell, "abc", index, polygon)
        for index, (cell, polygon) in enumerate(polygons.items())
    ]
    return table(spark, "grid_cells", rows)


def geojson_feature(cell, coordinates) -> dict:
    geometry = {"type": "Polygon", "coordinates": coordinates}
    return {
        "type": "Feature",
        "id": 0,
        "properties": {"cellId": cell},
        "geometry": geometry,
    }


def geojson(*features, indent: int | None = None) -> str:
    return json.dumps(
        {"type": "FeatureCollection", "features": features}, indent=indent
    )


def daily_file_name(day: int, area: str = "abc") -> str:
    return f"sms-call-internet-{area}-2024-03-{day:02d}.csv"


def write_daily_file(
    folder: Path, name: str, *lines: str, header: str = DAILY_FILE_HEADER
) -> Path:
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("".join(f"{line}\n" for line in (header, *lines)))
    return folder / name


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    columns = columns or df.columns
    return [
        tuple(row)
        for row in df.select(*columns)
        .coalesce(1)
        .sortWithinPartitions(*columns)
        .collect()
    ]


def with_read_counter(df: DataFrame, counter: Accumulator) -> DataFrame:
    """Wrap ``df`` so that ``counter`` is incremented each time a row is read."""

    def count_rows(batches):
        for batch in batches:
            counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def read_file_contents(
    folder: Path | str, pattern: str = "part-*"
) -> dict[Path, bytes]:
    return {
        path: path.read_bytes()
        for path in sorted(Path(folder).rglob(pattern))
        if path.is_file()
    }


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt the files' checksums so that any Spark read of them fails."""
    checksum_paths = [path.with_name(f".{path.name}.crc") for path in files]
    original_checksums = {
        path: path.read_bytes() for path in checksum_paths if path.exists()
    }
    for path in checksum_paths:
        path.write_bytes(b"crc\0\0\0\2\0" + bytes(4))
    yield
    for path in checksum_paths:
        path.unlink()
    for path, content in original_checksums.items():
        path.write_bytes(content)
