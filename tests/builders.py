"""Builders for synthetic test data: input tables, reports and CSV lines."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from obsflow.schemas import MARINE, Layout
from obsflow.sources.tables import INPUT_TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
NOON = datetime(2024, 1, 1, 12)


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Omitted columns are null."""
    columns = (column.split() for column in INPUT_TABLES[table_name].split(", "))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]),
    )


def make_df(spark, table_name: str, rows: Iterable[dict]):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_TABLES[table_name]
    )


def write_tables(
    folder: Path, row_group_size: int | None = None, **rows_by_table: Iterable[dict]
) -> str:
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
            row_group_size,
        )
    return str(folder)


def write_text_files(folder: Path, files: dict[str, str]) -> str:
    for path, text in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(text.encode())
    return str(folder)


def read_text_files(folder: Path) -> dict[str, str]:
    files = (path for path in folder.rglob("*") if path.is_file())
    return {
        path.relative_to(folder).as_posix(): path.read_bytes().decode()
        for path in files
    }


def get_file_fingerprints(folder: Path) -> dict[str, tuple[int, int]]:
    """Return each file's (inode, mtime), which changes on every rewrite, even with identical content."""
    files = (path for path in folder.rglob("*") if path.is_file())
    return {
        path.relative_to(folder).as_posix(): (
            path.stat().st_ino,
            path.stat().st_mtime_ns,
        )
        for path in files
    }


def make_date_range(start_date: date, num_days: int) -> list[date]:
    return [start_date + timedelta(days=offset) for offset in range(num_days)]


def make_surface_obs(
    stn: int | None, tm: date | None, fetched_at: datetime = NOON, **measures
) -> dict:
    return {"stn": stn, "tm": tm, "fetched_at": fetched_at, **measures}


def make_marine_obs(
    stn_id: int | None,
    tm_kst: datetime | None,
    fetched_at: datetime | None = None,
    **values,
) -> dict:
    return {
        "stn_id": stn_id,
        "tm_kst": tm_kst,
        "fetched_at": fetched_at or tm_kst,
        **values,
    }


def make_station(
    stn_id: int | None, lat: float | None, lon: float | None, **overrides
) -> dict:
    return {"stn_id": stn_id, "lat_degree": lat, "lon_degree": lon, **overrides}


def make_fetch_run(
    run_id: int,
    feed: str,
    start: str | None = None,
    end: str | None = None,
    **overrides,
) -> dict:
    return {
        "run_id": run_id,
        "feed": feed,
        "start_text": start,
        "end_text": end,
        "submitted_at": NOON,
        **overrides,
    }


def make_response(
    response_id: int,
    run_id: int,
    feed: str,
    tm: str | None,
    body: str | None,
    **overrides,
) -> dict:
    """Build an API response row that defaults to status 200, fetched ``response_id`` minutes after noon."""
    defaults = {"status": 200, "fetched_at": NOON + timedelta(minutes=response_id)}
    return (
        {
            "response_id": response_id,
            "run_id": run_id,
            "feed": feed,
            "tm": tm,
            "body": body,
        }
        | defaults
        | overrides
    )


def make_csv_line(layout: Layout, **field_values: str) -> str:
    """Build a CSV line with one field per layout column. Fields not in ``field_values`` are empty."""
    return ",".join(field_values.get(name, "") for name in layout.names)


def make_surface_report(
    *lines: str, names: Sequence[str] = ("TM", "STN", "TA_AVG", "TA_MAX", "TA_MIN")
) -> str:
    descriptions = [
        f"# {position:2}. {name} : about {name.lower()}"
        for position, name in enumerate(names, start=1)
    ]
    return "\n".join(
        [
            "#begin",
            "#",
            "#",
            "#---",
            *descriptions,
            "#---",
            "#",
            "#",
            "#",
            "#---",
            *lines,
            "#end",
            "",
        ]
    )


def make_marine_report(
    *lines: str,
    names: Sequence[str] = MARINE.headers[:3],
    described: Sequence[str] = (),
) -> str:
    prefixes, units = zip(*(name.split("_", 1) for name in names))
    preamble = ["#begin", "#", "#", "#", "#", *(f"# {entry}" for entry in described)]
    return "\n".join(
        [
            *preamble,
            f"# {' '.join(prefixes)}",
            f"# {' '.join(units)}",
            *lines,
            "#end",
            "",
        ]
    )


def make_station_report(*lines: str) -> str:
    header = [
        "#begin",
        "# STN LON   LAT    STN_KO STN_EN BASIN FCT_ID",
        "# ID  degee degree ---    ---    ---   ---",
    ]
    return "\n".join([*header, *lines, "#end", ""])
