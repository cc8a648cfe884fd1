"""Tests for projection pages and listings. Hand-written pages and their errors are synthetic."""

import os
import re
import shutil
import statistics
import unicodedata
from datetime import date

import pytest

from slatecraft.functions import cells
from slatecraft.plans import loading
from slatecraft.plans.merges import ProjectionTable
from slatecraft.queries import pages
from slatecraft.sources.layouts import RowLayout
from slatecraft.sources.listings import AttributeSelector
from slatecraft.sources.page_files import read_page_files
from tests.support import page_model as model
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import (
    timestamp_at,
    list_data_files,
    frame,
    group_rows,
    load_rows,
    make_projection_page,
    make_slate_snapshots,
    merge_with_sample_rows,
    write_tables,
)

FOLDER = "data/duo/06-01-16/main"


def _make_listing_row(name, salary="$10", marker="", team="AAA"):
    return f"""<tr class='x Cur-p'><td data-tst=player-pos>C<td><a class="Td-n">{name}</a>{marker}
        <td data-tst=player-matchup><b class=Fw-b>{team}</b> @ Z<td data-tst=player-fppg>1.5
        <td data-tst=player-salary>{salary}"""


def _make_edge_case_pages() -> dict[str, list]:
    al = {"Name": "Al", "Team": "@AAA", "AB": "60"}
    bo = {
        "Name": "B&ouml;",
        "Team": "BBB",
        "AB": "50",
    }
    malformed_player = {
        "Name": " Cy",
        "Salary": "N/A",
        "Order": "x",
        "Points": "&nbsp;",
        "GB%": "N/A",
        "AVG": "",
    }
    valid_page = make_projection_page("batting", [al, bo])
    batting_pages = [
        valid_page,
        make_projection_page(
            "batting", [bo, al | {"Points": "9"}, al, malformed_player]
        ),
        make_projection_page("batting", [al], without="OPS"),
        make_projection_page("batting", [], without="Name") + "Name",
        make_projection_page(
            "batting", [al, bo, malformed_player, al | {"Order": "&nbsp;"}]
        ).replace("<div>AB</div>", "AB<p></p>"),
        None,
    ]
    snapshots = [
        (f"{FOLDER}/batting.html", timestamp_at(0.4 * i), html)
        for i, html in enumerate(batting_pages)
    ]
    snapshots += [
        (
            f"{FOLDER}/pitching.html",
            timestamp_at(0),
            make_projection_page("pitching", [malformed_player, al]),
        ),
        (
            "short/batting.html",
            timestamp_at(0),
            valid_page.replace("<div>50</div>", ""),
        ),
        (
            "short/pitching.html",
            timestamp_at(0),
            make_projection_page("pitching", [al]),
        ),
        (
            "long/batting.html",
            timestamp_at(0),
            valid_page.replace("<div>50</div>", "<div>50</div><p>more</p>"),
        ),
        ("empty/batting.html", timestamp_at(0), ""),
    ]
    starter_marker = "<i data-tst=player-is-starting></i>"
    listings = {
        "main": _make_listing_row("AL", marker=starter_marker * 2)
        + _make_listing_row("AL", "$0")
        + _make_listing_row("Di", "?"),
        "late": _make_listing_row("Al", "?", starter_marker),
        "early": _make_listing_row("Al", marker=starter_marker)
        + "<tr class=Cur-p><td>",
    }
    requests = [
        (1, FOLDER),
        (2, FOLDER, 60, 1, [], []),
        (3, FOLDER, 0, 1, ["AAA", "BBB", "AAA", None], ["BBB", None]),
        (4, FOLDER, 0, 1, [None]),
        (5, "long", 0, 1, None, ["aaa"]),
        (6, "short"),
    ]
    return dict(
        slate_pages=snapshots + snapshots[:2],
        listing_pages=[
            (f"data/list/06-01-16/{tag}/listing.html", timestamp_at(0), html)
            for tag, html in listings.items()
        ],
        lineup_requests=requests,
    )


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("pages"),
        merge_with_sample_rows(_make_edge_case_pages(), data_dir),
    )


@pytest.fixture(scope="module")
def history(folder) -> dict:
    return model.load_projection_history(folder)


@pytest.fixture(scope="module")
def current(history) -> list[model.ProjectionPage]:
    return model.get_latest_projections(history)


def test_player_tables(spark, folder, current):
    for kind, query in (
        ("batting", pages.batting_table),
        ("pitching", pages.pitching_table),
    ):
        expected = [row for page in current if page.kind == kind for row in page.rows]
        assert_same_rows(query(spark, folder), expected)


def test_raw_extracts(spark, folder, current):
    columns = [column for page in current for column in page.columns]
    assert_same_rows(pages.header_column_extract(spark, folder), columns)
    assert_same_rows(
        pages.listing_extract(spark, folder), model.parse_listed_players(folder)
    )


def test_rejected_pages(spark, folder, current):
    expected = [error for page in current for error in page.faults]
    assert_same_rows(pages.rejected_projection_pages(spark, folder), expected)


def test_unparseable_cells(spark, folder, current):
    expected = [cell for page in current for cell in page.unreadable]
    assert_same_rows(pages.unreadable_projection_cells(spark, folder), expected)


def test_player_pools(spark, folder, history):
    assert_same_rows(pages.player_pool_build(spark, folder), model.build_pools(history))


def test_projection_changes(spark, folder, history):
    assert_same_rows(
        pages.projection_changes(spark, folder), model.compute_changes(history)
    )


def test_projection_table_merge(spark, folder, history):
    assert_same_rows(
        pages.projection_table_merge(spark, folder), model.merge_players(history)
    )


def test_listing_starters(spark, folder):
    assert_same_rows(
        pages.listing_starters(spark, folder), model.parse_listing_starters(folder)
    )


def test_qualified_batters(spark, folder, current):
    columns = (
        "row_no",
        "name",
        "position",
        "team",
        "opposing_team",
        "salary",
        "woba",
        "proj_points",
    )
    batters = {page.folder: page.rows for page in current if page.kind == "batting"}
    expected = [
        {"request_id": request["request_id"]} | {name: row[name] for name in columns}
        for request in load_rows(folder, "lineup_requests")
        for row in batters.get(request["folder"], [])
        if (row["batting_order"] or 0) > 0
        and row["ab"] is not None
        and row["ab"] >= (50 if request["ab_min"] is None else request["ab_min"])
        and row["team"] in (request["allow_teams"] or [row["team"]])
        and row["team"] not in (request["deny_teams"] or [])
    ]
    assert_same_rows(pages.qualified_batters(spark, folder), expected)


def _index_rows(
    rows: list[dict], source_column: str, id_column: str, prefix: str
) -> list[dict]:
    result = []
    for source, players in group_rows(rows, source_column).items():
        mean_salary = statistics.fmean(
            p["salary"] for p in players if p["salary"] is not None
        )
        for player in players:
            normalized_name = re.sub(
                "[^a-z]", "", unicodedata.normalize("NFKD", player["name"]).lower()
            )
            join_key = (
                *source.split("/")[2:4],
                player["team"].strip(model.WHITESPACE),
                normalized_name,
            )
            salary_index = (
                None
                if player["salary"] is None
                else float(player["salary"]) / mean_salary
            )
            columns = {
                f"{prefix}_salary": player["salary"],
                f"{prefix}_index": salary_index,
            }
            result.append(
                {
                    "key": join_key,
                    "columns": {source_column: source, id_column: player[id_column]}
                    | columns,
                }
            )
    return result


def test_cross_site_prices(spark, folder, history):
    pool_rows_by_key = group_rows(
        _index_rows(model.build_pools(history), "folder", "player_no", "pool"), "key"
    )
    expected = [
        listing_row["columns"] | pool_row["columns"]
        for listing_row in _index_rows(
            model.parse_listing_starters(folder), "path", "row_no", "listing"
        )
        for pool_row in pool_rows_by_key[listing_row["key"]]
    ]
    assert expected
    assert_same_rows(pages.cross_site_prices(spark, folder), expected)


def test_merge_is_order_independent_and_idempotent(spark, tmp_path, output):
    snapshots = _make_edge_case_pages()["slate_pages"][:4]
    table = ProjectionTable(spark, output)
    for batch in (snapshots[2:], snapshots[:2], snapshots[1:3]):
        table.apply(frame(spark, "slate_pages", batch))
    history = model.load_projection_history(
        write_tables(tmp_path, {"slate_pages": snapshots})
    )
    assert_same_rows(table.read(), model.merge_players(history))
    assert not any(row["is_listed"] for row in collect_rows(table.read()))
    assert [
        row.header
        for row in loading.get_page_quarantine(spark, output).read().collect()
    ] == ["OPS"]


def test_merge_rebuilds_month_partition_lost_in_crash(spark, tmp_path, output):
    earlier = make_slate_snapshots("data/solo/06-02-16/main")
    later = make_slate_snapshots(FOLDER, hours=1)
    ProjectionTable(spark, output).apply(frame(spark, "slate_pages", earlier))
    # Simulate a crash between deleting a month partition's old files and moving in the new ones.
    shutil.rmtree(f"{output}/projections/month=201606")
    ProjectionTable(spark, output).apply(frame(spark, "slate_pages", later))
    history = model.load_projection_history(
        write_tables(tmp_path, {"slate_pages": earlier + later})
    )
    assert_same_rows(
        ProjectionTable(spark, output).read(), model.merge_players(history)
    )


def _build_expected_cells(layout: str, path: str, columns: dict, convert) -> list[dict]:
    page = dict(layout=layout, path=path)
    n_rows = len(columns["player"] or [])
    if invalid_fields := [
        f for f, c in columns.items() if c is None or None in c or len(c) < n_rows
    ]:
        rejected = page | dict(row_no=-1, status="rejected", cell=None, value=None)
        return [rejected | dict(field=field) for field in invalid_fields]
    rows = []
    for field, texts in columns.items():
        for row_no, cell in enumerate(texts[:n_rows]):
            value = None if field == "player" else convert(field, cell)
            status = "unreadable" if value is None and field != "player" else "ok"
            value = None if value is None else float(value)
            cell_key = page | dict(row_no=row_no, field=field)
            rows.append(cell_key | dict(status=status, cell=cell, value=value))
    return rows


def test_declared_layouts(spark, folder):
    headers = dict(player="Name", home="Home?", price="Salary", points="Points")
    parse_as = dict(home="platoon_advantage", price="salary", points="proj_points")
    expected = []
    for path, page in model.load_latest_pages(folder, "slate_pages").items():
        if path.endswith(("/batting.html", "/pitching.html")):
            columns = {
                field: model.extract_column(page, header)
                for field, header in headers.items()
            }
            expected += _build_expected_cells(
                "venue",
                path,
                columns,
                lambda field, cell: model.convert(parse_as[field], cell),
            )
    for path, players in group_rows(model.parse_listed_players(folder), "path").items():
        source_columns = dict(player="name", price="salary", points="fppg")
        columns = {
            field: [player[name] for player in players]
            for field, name in source_columns.items()
        }
        expected += _build_expected_cells(
            "prices",
            path,
            columns,
            lambda f, c: model.parse_number(c.replace("$" * (f == "price"), "")),
        )
    assert_same_rows(pages.declared_layout_load(spark, folder), expected)


def test_custom_layout_writes_typed_table_and_clears_error_reports_on_reload(
    spark, output
):
    selectors = {
        "who": [AttributeSelector("id", "n")],
        "hit rate": [AttributeSelector("class", "r"), AttributeSelector("class", "v")],
    }
    layout = RowLayout(
        AttributeSelector("class", "x"),
        selectors,
        numbers={"hit rate": cells.parse_percent},
    )
    row_template = "<tr class='x y'><td id=n>Al<td class=r>of late <b class=v>{}</b>"

    def load(*snapshots) -> list:
        loading.load_layouts(
            {"form": (frame(spark, "listing_pages", snapshots), layout)}, output
        )
        return sorted(spark.read.parquet(f"{output}/layouts/form").collect())

    valid = ("a", timestamp_at(0), row_template.format("45%"))
    unparseable = ("b", timestamp_at(0), row_template.format("?"))
    assert load(
        valid, unparseable, ("c", timestamp_at(0), "<tr class=x><td id=n>Bo")
    ) == [
        ("a", 0, "Al", 45),
        ("b", 0, "Al", None),
    ]
    errors = spark.read.parquet(f"{output}/layout_faults").select(
        "path", "field", "reason"
    )
    assert errors.collect() == [("c", "hit rate", "missing_cell")]
    assert spark.read.parquet(f"{output}/unreadable_cells").first().cell == "?"
    assert load(valid) == [("a", 0, "Al", 45)]
    assert list_data_files(output) == list_data_files(f"{output}/layouts")


def test_empty_file_is_scanned_and_quarantined(spark, tmp_path, output):
    folder = "data/solo/06-01-16/é 100%"
    (tmp_path / folder).mkdir(parents=True)
    files = {
        path: html * ("pitching" in path)
        for path, _, html in make_slate_snapshots(folder)
    }
    for path, html in files.items():
        (tmp_path / path).write_text(html)
        os.utime(tmp_path / path, (timestamp_at(5).timestamp(),) * 2)
    for ignored_path in (
        "data/stray.html",
        f"{folder}/.hidden.html",
        f"{folder}/notes.txt",
    ):
        (tmp_path / ignored_path).write_text("not a page")
    scanned = read_page_files(spark, str(tmp_path))
    assert_same_rows(
        scanned,
        [dict(path=p, saved_at=timestamp_at(5), html=h) for p, h in files.items()],
    )
    assert not any(file.endswith(".html") for file in scanned.inputFiles())
    assert loading.store_pools_from_files(spark, str(tmp_path), output).isEmpty()
    rejected = loading.get_page_quarantine(spark, output).read().collect()
    assert {row.path for row in rejected} == {f"{folder}/batting.html"}


def test_rejected_listings_are_quarantined_with_reason(spark, output):
    loading.load_listings(
        frame(spark, "listing_pages", _make_edge_case_pages()["listing_pages"]), output
    )
    errors = (
        loading.get_listing_quarantine(spark, output)
        .read()
        .select("row_no", "reason")
        .collect()
    )
    assert sorted(errors) == [(0, "unreadable_salary"), (1, "missing_position")]


def test_store_pools_from_files_filters_slates_and_skips_existing(
    spark, tmp_path, output
):
    def write_slate_pages(folder: str, prefix: str = "") -> None:
        for path, _, html in make_slate_snapshots(folder, prefix=prefix):
            os.makedirs(tmp_path / folder, exist_ok=True)
            (tmp_path / path).write_text(html, encoding="utf-8")

    first_folder = "data/solo/06-01-16/late game"
    second_folder = "data/solo/06-02-16"
    for folder in (first_folder, second_folder, FOLDER):
        write_slate_pages(folder, prefix="É")
    assert read_page_files(spark, str(tmp_path), ["elsewhere"]).isEmpty()

    stored = loading.store_pools_from_files(
        spark, str(tmp_path), output, ["solo"], [date(2016, 6, 1)]
    )
    assert stored.groupBy("folder", "site", "slate_date").count().collect() == [
        (first_folder, "solo", date(2016, 6, 1), 20)
    ]
    initial_files = list_data_files(f"{output}/pools")

    write_slate_pages(first_folder, prefix="changed")
    stored = collect_rows(loading.store_pools_from_files(spark, str(tmp_path), output))
    assert len(stored) == 60 and all(row["name"].startswith("É") for row in stored)
    assert initial_files < list_data_files(f"{output}/pools")
