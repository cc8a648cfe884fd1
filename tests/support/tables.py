"""Builders for test input tables and pages. All names and figures are synthetic."""

from collections import defaultdict
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slatecraft.sources.projections import PAGE_LAYOUTS
from slatecraft.sources.tables import SCHEMAS, get_table_path


def timestamp_at(hours: float) -> datetime:
    return datetime(2016, 6, 1, tzinfo=UTC) + timedelta(hours=hours)


def _to_arrow_table(schema: str, rows: list) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from dicts or tuples. `schema` is DDL or a table name; missing values are null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def write_tables(data_dir: Path, tables: dict[str, list]) -> str:
    for table_name, rows in tables.items():
        pq.write_table(
            _to_arrow_table(table_name, rows), get_table_path(str(data_dir), table_name)
        )
    return str(data_dir)


def load_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(get_table_path(data_dir, table_name)).to_pylist()


def merge_with_sample_rows(tables: dict[str, list], data_dir: str) -> dict[str, list]:
    """Append the sample rows to the synthetic rows, offsetting sample IDs to avoid collisions."""
    id_columns = ("slate_id", "run_id", "request_id")

    def offset_ids(row: dict) -> dict:
        return row | {
            column: row[column] + 1000 for column in id_columns if column in row
        }

    return {
        name: [*rows, *map(offset_ids, load_rows(data_dir, name))]
        for name, rows in tables.items()
    }


def write_stream_file(source_dir: Path, table_name: str, rows: list) -> None:
    """Add one Parquet file to a streaming source directory."""
    source_dir.mkdir(exist_ok=True)
    pq.write_table(
        _to_arrow_table(table_name, rows),
        source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
    )


def group_rows(rows: list[dict], *keys: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def list_data_files(folder: str) -> set[Path]:
    return set(Path(folder).rglob("part-*"))


def make_projection_page(
    kind: str, players: list[dict], without: str | None = None
) -> str:
    """Build the HTML of a projection page, filling missing player values with `1`."""
    columns = (
        [field.header, *(player.get(field.header, "1") for player in players)]
        for field in PAGE_LAYOUTS[kind]
        if field.header != without
    )
    return "".join(
        f"<div>{''.join(f'<div>{c}</div>' for c in cells)}</div>" for cells in columns
    )


def make_slate_snapshots(
    folder: str, pitcher: str = "P", hours: float = 0, prefix: str = ""
) -> list[tuple]:
    """Build batting and pitching page snapshots for two teams, each with a player for every slot."""
    batter_positions = ["C", "1B", "2B", "3B", "SS", "OF", "OF", "1B/OF"]
    page_specs = {
        "batting": (batter_positions, "$3.5K"),
        "pitching": ([pitcher] * 2, "$9K"),
    }
    snapshots = []
    for kind, (positions, salary) in page_specs.items():
        players = [
            {"Name": f"{prefix}{team} {kind} {i}", "Team": team, "Position": position}
            | {
                "Salary": salary,
                "Points": 5 + i + team_index,
                "wOBA": f".3{i}{team_index}",
                "AB": 40 + 60 * team_index,
            }
            for team_index, team in enumerate(["AAA", "BBB"])
            for i, position in enumerate(positions)
        ]
        snapshots.append(
            (
                f"{folder}/{kind}.html",
                timestamp_at(hours),
                make_projection_page(kind, players),
            )
        )
    return snapshots
