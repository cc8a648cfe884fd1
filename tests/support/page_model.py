"""Unoptimized standard-library reference parser for the page tables, used to check Spark output."""

import re
from decimal import Decimal
from html.parser import HTMLParser
from itertools import pairwise

import pyarrow.parquet as pq

from slatecraft.sources.projections import PAGE_LAYOUTS
from slatecraft.sources.tables import GAME_CELLS, get_table_path
from tests.support.tables import group_rows

NBSP = "\xa0"
WHITESPACE = " \t\n\v\f\r" + NBSP
TEXT_COLUMNS = (
    "name",
    "position",
    "hand",
    "opposing_team",
    "opposing_pitcher",
    "opposing_pitcher_hand",
)


class Node:
    def __init__(self, tag, attributes=(), parent=None):
        self.tag = tag
        self.attributes = dict(attributes)
        self.parent = parent
        self.children = []

    def walk(self):
        for child in self.children:
            yield child
            if isinstance(child, Node):
                yield from child.walk()

    def all(self, tag=None, where=lambda node: True):
        return [
            n
            for n in self.walk()
            if isinstance(n, Node) and tag in (None, n.tag) and where(n)
        ]

    def first(self, tag=None, where=lambda node: True):
        return next(iter(self.all(tag, where)), None)

    def __getitem__(self, name):
        return self.attributes.get(name) or ""

    @property
    def text(self):
        return "".join(part for part in self.walk() if isinstance(part, str))


class _TreeBuilder(HTMLParser):
    _ENDS = {"td": ("td", "th"), "th": ("td", "th"), "tr": ("td", "th", "tr")}

    def __init__(self):
        super().__init__()
        self.open = [Node("page")]

    def handle_starttag(self, tag, attrs):
        while self.open[-1].tag in self._ENDS.get(tag, ()):
            self.open.pop()
        node = Node(tag, attrs, self.open[-1])
        self.open[-1].children.append(node)
        if tag not in ("meta", "br", "img"):
            self.open.append(node)

    def handle_endtag(self, tag):
        if any(node.tag == tag for node in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            self.open[-1].children.append(data)


def parse(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.open[0]


def load_page_versions(data_dir: str, table: str) -> list[tuple]:
    """Return distinct (page key, timestamp, html) rows with non-null HTML, oldest first per page."""
    rows = {
        tuple(row.values())
        for row in pq.read_table(get_table_path(data_dir, table)).to_pylist()
    }
    return sorted(row for row in rows if row[2] is not None)


def load_latest_pages(data_dir: str, table: str) -> dict[str, Node]:
    latest = {
        page_key: html for page_key, _, html in load_page_versions(data_dir, table)
    }
    return {page_key: parse(html) for page_key, html in latest.items()}


def parse_number(text, numeric_type=float):
    text = (text or "").strip(WHITESPACE)
    return (
        numeric_type(text)
        if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text)
        else None
    )


def extract_column(page: Node, header: str) -> list[str] | None:
    node_iter = page.walk()
    if header not in node_iter:
        return None
    for node in node_iter:
        if isinstance(node, Node) and node.tag == "div":
            siblings = [
                child for child in node.parent.children if isinstance(child, Node)
            ]
            return [cell.text for cell in siblings[siblings.index(node) :]]
    return []


def convert(name: str, cell: str):
    if name in TEXT_COLUMNS:
        return cell
    if name == "team":
        return cell.replace("@", "").strip(WHITESPACE)
    if name == "platoon_advantage":
        return int(cell != NBSP)
    if name == "salary":
        amount = parse_number(cell.replace("$", "").replace("K", ""), Decimal)
        return None if amount is None else amount * 1000
    if name.endswith("_pct"):
        return 0.0 if cell == NBSP else parse_number(cell.replace("%", ""))
    return 0.0 if cell in (NBSP, "N/A") else parse_number(cell)


class ProjectionPage:
    """A parsed projection page.

    `faults` lists layout errors. If there are none, `rows` holds the typed records and
    `unreadable` lists the cells that failed to parse.
    """

    def __init__(self, path: str, page: Node):
        self.folder, self.kind = path.removesuffix(".html").rsplit("/", 1)
        cells = {
            field: extract_column(page, field.header)
            for field in PAGE_LAYOUTS[self.kind]
        }
        self.columns = [
            dict(path=path, header=f.header, cells=c)
            for f, c in cells.items()
            if c is not None
        ]
        names = extract_column(page, "Name")
        n_names = None if names is None else len(names)
        self.faults = []
        self.rows = []
        self.unreadable = []
        for field, texts in cells.items():
            if texts is None or len(texts) < (n_names or 0):
                reason, n_cells = (
                    ("missing_header", None)
                    if texts is None
                    else ("short_column", len(texts))
                )
                self.faults.append(
                    dict(
                        path=path,
                        header=field.header,
                        reason=reason,
                        n_cells=n_cells,
                        n_names=n_names,
                    )
                )
        for i in range(0 if self.faults else n_names):
            row = {
                field.name: convert(field.name, texts[i])
                for field, texts in cells.items()
            }
            self.rows.append(dict(folder=self.folder, row_no=i, **row))
            self.unreadable += [
                dict(path=path, row_no=i, header=field.header, cell=texts[i])
                for field, texts in cells.items()
                if row[field.name] is None
            ]


def load_projection_history(data_dir: str) -> dict[str, dict]:
    """Return `ProjectionPage` snapshots keyed by path and then by `saved_at`, oldest first."""
    history = {}
    for path, saved_at, html in load_page_versions(data_dir, "slate_pages"):
        if path.endswith(("/batting.html", "/pitching.html")):
            history.setdefault(path, {})[saved_at] = ProjectionPage(path, parse(html))
    return history


def get_latest_projections(history: dict) -> list[ProjectionPage]:
    return [snapshots[max(snapshots)] for snapshots in history.values()]


def build_pools(history: dict) -> list[dict]:
    pages = {
        (page.folder, page.kind): page.rows for page in get_latest_projections(history)
    }
    columns = (
        "folder",
        "name",
        "position",
        "team",
        "opposing_team",
        "salary",
        "proj_points",
        "woba",
    )
    result = []
    for (folder, kind), batters in pages.items():
        if kind == "batting" and batters and pages.get((folder, "pitching")):
            players = [
                row for row in batters if (row["batting_order"] or 0) > 0
            ] + pages[folder, "pitching"]
            result += [
                {c: row.get(c) for c in columns} | {"player_no": i}
                for i, row in enumerate(players)
            ]
    return result


def _get_valid_snapshots(snapshots: dict) -> list[tuple]:
    return [
        (saved_at, {(row["team"], row["name"]): row for row in reversed(page.rows)})
        for saved_at, page in snapshots.items()
        if not page.faults
    ]


def compute_changes(history: dict) -> list[dict]:
    tracked_columns = ("batting_order", "salary", "proj_points")
    result = []
    for path, snapshots in history.items():
        snapshots = (
            _get_valid_snapshots(snapshots) if path.endswith("/batting.html") else []
        )
        for (_, before), (saved_at, after) in zip(snapshots, snapshots[1:]):
            for team, name in before.keys() | after.keys():
                old, new = before.get((team, name), {}), after.get((team, name), {})
                if not old or not new or any(old[c] != new[c] for c in tracked_columns):
                    change_type = (
                        "changed" if old and new else "added" if new else "removed"
                    )
                    values = {f"old_{c}": old.get(c) for c in tracked_columns} | {
                        f"new_{c}": new.get(c) for c in tracked_columns
                    }
                    result.append(
                        dict(
                            path=path,
                            saved_at=saved_at,
                            team=team,
                            name=name,
                            change=change_type,
                            **values,
                        )
                    )
    return result


def merge_players(history: dict) -> list[dict]:
    result = []
    for path, snapshots in history.items():
        snapshots = _get_valid_snapshots(snapshots)
        merged = {}
        for saved_at, players in snapshots:
            for key, row in players.items():
                record = merged.setdefault(
                    key, dict(path=path, first_saved_at=saved_at)
                )
                record |= {
                    c: row[c]
                    for c in ("team", "name", "position", "salary", "proj_points")
                }
                record |= dict(
                    last_saved_at=saved_at, is_listed=saved_at == snapshots[-1][0]
                )
        result += merged.values()
    return result


def _match_class(name):
    return lambda node: name in node["class"].split()


def _match_labels(*labels):
    return lambda node: node["data-tst"] in labels


def parse_listed_players(data_dir: str) -> list[dict]:
    labels = {
        "position": "pos",
        "salary": "salary",
        "fppg": "fppg",
        "matchup": "matchup",
    }
    result = []
    for path, page in load_latest_pages(data_dir, "listing_pages").items():
        for row_no, row in enumerate(page.all("tr", _match_class("Cur-p"))):
            nodes = {
                field: row.first(where=_match_labels(f"player-{label}"))
                for field, label in labels.items()
            }
            nodes["name"] = row.first(where=_match_class("Td-n"))
            nodes["team"] = nodes["matchup"] and nodes["matchup"].first(
                where=_match_class("Fw-b")
            )
            icon = row.first(
                "i", _match_labels("player-is-in-lineup", "player-is-starting")
            )
            texts = {field: node and node.text for field, node in nodes.items()}
            result.append(dict(path=path, row_no=row_no, is_marked=bool(icon), **texts))
    return result


def parse_listing_starters(data_dir: str) -> list[dict]:
    result = []
    for players in group_rows(parse_listed_players(data_dir), "path").values():
        starter_names = {
            player["name"] for player in players if player.pop("is_marked")
        }
        if any(None in player.values() for player in players):
            continue
        starters = [
            player
            | dict(
                salary=parse_number(player["salary"].replace("$", ""), Decimal),
                fppg=parse_number(player["fppg"]),
            )
            for player in players
            if player["name"] in starter_names
        ]
        if not any(None in player.values() for player in starters):
            result += starters
    return result


class Crawl:
    """Reference parser for the latest version of each page in `season_pages`."""

    def __init__(self, data_dir: str):
        self.pages = load_latest_pages(data_dir, "season_pages")

    def _matching(self, pattern: str):
        for url, page in self.pages.items():
            if match := re.fullmatch(r"(\w+://[^/]+)" + pattern, url):
                yield page, *match.groups()

    @staticmethod
    def _cells(container: Node | None) -> list[list[str]]:
        body = container and container.first("tbody")
        return (
            [[cell.text for cell in row.all("td")] for row in body.all("tr")]
            if body
            else []
        )

    def season_links(self) -> list[dict]:
        result = []
        for page, root in self._matching("/teams/"):
            rows = (
                page.first("tbody").all("tr", lambda row: not row["class"])
                if page.first("tbody")
                else []
            )
            for link_no, href in enumerate(
                dict.fromkeys(row.first("a")["href"] for row in rows if row.first("a"))
            ):
                history_page = self.pages.get(root + href)
                cell = history_page and history_page.first(
                    "td", lambda cell: cell.text == "2016"
                )
                link = cell and cell.first("a")
                roster = dict(
                    roster_url=link and root + link["href"],
                    team=link and link["href"].split("/")[2],
                )
                result.append(
                    dict(root=root, team_url=root + href, link_no=link_no, **roster)
                )
        return result

    def team_links(self) -> list[dict]:
        return [
            {c: link[c] for c in ("root", "team_url", "link_no")}
            for link in self.season_links()
        ]

    def roster_links(self) -> list[dict]:
        result = []
        for page, root, team, season in self._matching(
            r"/teams/([^/]+)/(\d{4})\.shtml"
        ):
            table = page.first("table", lambda table: table["id"] == "team_batting")
            rows = [row.all("td") for row in table.all("tr")] if table else []
            links = [
                (previous_cell.text, link)
                for row in rows
                for previous_cell, cell in pairwise(row)
                for link in cell.all("a")
            ]
            for link_no, (position, link) in enumerate(links):
                match = re.match(r"/players/\w/(\w+)\.shtml", link["href"], re.ASCII)
                link_metadata = dict(
                    root=root,
                    team=team,
                    season=int(season),
                    link_no=link_no,
                    href=link["href"],
                )
                player = dict(
                    name=link.text,
                    is_lefty="*" in link.parent.text,
                    player_id=match and match[1],
                )
                result.append(link_metadata | player | {"position": position})
        return [link for link in result if link["position"] != "P"]

    def batters(self) -> list[dict]:
        key_columns = ("root", "team", "season", "player_id")
        return [
            dict(
                zip(key_columns, key),
                name=links[-1]["name"],
                hand="RL"[any(link["is_lefty"] for link in links)],
            )
            for key, links in group_rows(self.roster_links(), *key_columns).items()
            if key[-1]
        ]

    def player_games(self) -> list[dict]:
        text_columns = ("gtm", "date_text", "team", "opp", "rslt", "inngs", "pos")
        result = []
        for page, root, player_id, season in self._matching(
            r"/players/gl\.cgi\?id=(.+)&t=b&year=(\d{4})"
        ):
            rows = self._cells(
                page.first("table", lambda table: table["id"] == "batting_gamelogs")
            )
            for row_no, cells in enumerate(
                (cells for cells in rows if cells and cells[0]), 1
            ):
                raw = dict(zip(GAME_CELLS, cells))
                game = {
                    c: raw.get(c) if c in text_columns else parse_number(raw.get(c))
                    for c in GAME_CELLS
                }
                game["away"] = int(raw.get("away") == "@")
                result.append(
                    dict(
                        root=root,
                        player_id=player_id,
                        season=int(season),
                        row_no=row_no,
                        **game,
                    )
                )
        return result

    def team_games(self) -> list[dict]:
        header_by_column = dict(
            date_text="Date",
            opp="Opp",
            rslt="Rslt",
            starter_hand="Thr",
            opposing_starter="Opp. Starter (GmeSc)",
        )
        result = []
        for page, root, team, season in self._matching(
            r"/teams/tgl\.cgi\?team=(.+)&t=b&year=(\d{4})"
        ):
            headers = [
                "Away" if i == 3 else header.text
                for i, header in enumerate(page.all("th")[:32])
            ]
            for row_no, cells in enumerate(filter(None, self._cells(page)), 1):
                raw = dict(reversed(list(zip(headers, cells))))
                game = {
                    name: raw.get(header) for name, header in header_by_column.items()
                }
                game["away"] = int(raw.get("Away") == "@")
                result.append(
                    dict(
                        root=root, team=team, season=int(season), row_no=row_no, **game
                    )
                )
        return result

    def rostered(self) -> list[dict]:
        roster_urls = {link["roster_url"] for link in self.season_links()}
        return [
            b
            for b in self.batters()
            if f"{b['root']}/teams/{b['team']}/{b['season']}.shtml" in roster_urls
        ]

    def season_table(self) -> list[dict]:
        weights = dict(h=3, doubles=2, triples=5, hr=7, rbi=2, r=2, bb=2, hbp=2, sb=5)
        batters = self.rostered()
        team_games_by_key = {}
        result = []
        for team_game in self.team_games():
            team_games_by_key.setdefault(
                (
                    team_game["root"],
                    team_game["team"],
                    team_game["season"],
                    team_game["date_text"],
                ),
                [],
            ).append(team_game)
        for game in self.player_games():
            if game["season"] != 2015 or not re.search("GS|CG", game["inngs"] or ""):
                continue
            hits = [game[c] for c in ("h", "doubles", "triples", "hr")]
            game["singles"] = None if None in hits else hits[0] - sum(hits[1:])
            has_scoring_stats = all(game[c] is not None for c in weights)
            game["fantasy_score"] = (
                sum(w * game[c] for c, w in weights.items())
                if has_scoring_stats
                else None
            )
            for batter in batters:
                if (batter["root"], batter["player_id"]) == (
                    game["root"],
                    game["player_id"],
                ):
                    for team_game in team_games_by_key.get(
                        (game["root"], game["team"], 2015, game["date_text"]), []
                    ):
                        starter = {
                            c: team_game[c]
                            for c in ("starter_hand", "opposing_starter")
                        }
                        roster = dict(
                            roster_team=batter["team"],
                            name=batter["name"],
                            hand=batter["hand"],
                        )
                        result.append(
                            game
                            | roster
                            | starter
                            | {"team_row_no": team_game["row_no"]}
                        )
        return result
