"""Generate a small synthetic archive covering the edge cases that the schemas allow.

The data includes nulls, malformed values, ties and duplicates. Player, row and iteration numbers
are widely spaced, so every block-based operator has to merge results from multiple blocks.
"""

import random
from decimal import Decimal

from slatecraft.operators.seasons.starts import COUNT_COLUMNS
from tests.support.tables import timestamp_at

TEMPLATES = {
    "four": {"P1": "SP", "C": "C", "OF1": "OF", "OF2": "OF"},
    "two": {"P1": "P", "OF1": "OF"},
}
_NAN, _INFINITY = float("nan"), float("inf")
_NAMES = [
    "Ann Lee",
    "Añn Lée",
    " ANN LEA\xa0",
    "Bo",
    "B",
    "Cy O'Day",
    "Cy Dday",
    "Di\r\nFox",
    "...",
]
_DATES = ["Apr 6", "Apr 7", "Apr 7(2)", "May 1", "May 12", "Jun 3(1)"]


def _maybe_edge_case(rng: random.Random, default, *edge_cases, chance=0.12):
    return rng.choice(edge_cases) if rng.random() < chance else default


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 8)
    return rng.sample(rows, len(rows))


def _generate_pool(rng: random.Random, slate_id: int) -> list[dict]:
    positions = [
        "SP",
        "SP",
        "P",
        "P/SP",
        "C",
        "C/OF",
        "OF",
        "OF",
        "OF/OF",
        "1B/OF",
        "C",
        "SP/OF",
    ]
    stride = (1, 300, 40_000)[slate_id % 3]
    return [
        dict(
            slate_id=slate_id,
            player_no=(i - slate_id % 2) * stride,
            name=_maybe_edge_case(rng, rng.choice(_NAMES), None, ""),
            position=_maybe_edge_case(rng, position, None, "", "of", "C/ OF"),
            team=_maybe_edge_case(rng, rng.choice("AB"), None),
            salary=_maybe_edge_case(
                rng,
                Decimal(rng.choice(["9000", "12000", "12500.25", "16000"])),
                None,
                0,
            ),
            proj_points=_maybe_edge_case(
                rng, rng.randrange(1, 40) / 4, None, _NAN, _INFINITY, -30.0, 0.0
            ),
            woba=_maybe_edge_case(rng, rng.randrange(250, 260) / 1000, None, _NAN),
        )
        for i, position in enumerate(positions)
    ]


def _generate_runs(rng: random.Random) -> list[dict]:
    defaults = dict(
        template_id="four", metric="proj_points", beta=0.5, evaporation_rate=0.05
    )
    defaults |= dict(iters=4, cap=Decimal(50000), q=10.0, requested_at=timestamp_at(0))
    edge_cases = [
        dict(q=0.0),
        dict(q=-1.0),
        dict(evaporation_rate=1.0),
        dict(metric="luck"),
        dict(iters=0),
    ]
    edge_cases += [
        dict(template_id="none"),
        dict(cap=Decimal(100)),
        dict(slate_id=99),
        dict(beta=0.0),
    ]
    edge_cases += [
        dict(template_id="two"),
        dict(metric="woba", q=0.35),
        dict(cap=Decimal(42000)),
    ] * 2
    return [
        dict(defaults, run_id=i, slate_id=i % 6, alpha=rng.choice([0.8, 1.2]))
        | overrides
        for i, overrides in enumerate([{}] * 18 + edge_cases)
    ]


def _picks(rng: random.Random, template: dict, pool: list[dict]) -> list[dict] | None:
    picks = []
    for slot, position in template.items():
        eligible = [
            p["player_no"] for p in pool if position in (p["position"] or "").split("/")
        ]
        player_no = _maybe_edge_case(
            rng, rng.choice(eligible or [0]), None, 0, 7, chance=0.02
        )
        picks.append(
            dict(
                slot=_maybe_edge_case(rng, slot, None, "C", "DH", chance=0.02),
                player_no=player_no,
            )
        )
    rng.shuffle(picks)
    return _maybe_edge_case(rng, picks, None, [], picks[1:], picks + picks[:1])


def _generate_attempts(
    rng: random.Random, runs: list[dict], pool: list[dict]
) -> list[dict]:
    attempts = []
    for run in runs[1:]:
        template = TEMPLATES.get(run["template_id"], TEMPLATES["four"])
        players = [player for player in pool if player["slate_id"] == run["slate_id"]]
        for iteration in rng.choice([[0, 1], [0, 1, 2, 3], [-1, 0, 2, 300], [1, 2]]):
            attempts += [
                dict(
                    run_id=run["run_id"],
                    iter=iteration,
                    ant=ant,
                    finished_at=timestamp_at(rng.random() / 20),
                )
                | dict(slate_id=_maybe_edge_case(rng, run["slate_id"], 98, chance=0.01))
                | dict(picks=_picks(rng, template, players))
                for ant in _maybe_edge_case(rng, range(7), range(3), [*range(7), 700])
            ]
    return _add_duplicates(rng, attempts)


def _generate_fetch_times(rng: random.Random) -> list:
    return [
        timestamp_at(24 * day)
        for day in rng.sample(range(6), _maybe_edge_case(rng, 1, 2, 3, chance=0.25))
    ]


def _generate_game(rng: random.Random) -> dict:
    dirty_values = (None, "", "--", "NaN", "1d", " 2\xa0", "+1", "1.5")
    return {
        column: _maybe_edge_case(rng, rng.choice("0001123"), *dirty_values, chance=0.02)
        for column in COUNT_COLUMNS
    } | dict(
        team=_maybe_edge_case(rng, rng.choice("AAAB"), None, "", "Z"),
        date_text=_maybe_edge_case(
            rng, rng.choice(_DATES), None, "", "Feb 30", "Apr 123", "Sep 9"
        ),
        away=rng.choice(["@", "@", "", None, " @"]),
        opp=_maybe_edge_case(rng, rng.choice("XY"), None, ""),
        inngs=_maybe_edge_case(
            rng, rng.choice(["CG", "GS-8"]), None, "7-GF", "cg", chance=0.2
        ),
    )


def _generate_team_game(rng: random.Random, date_text: str | None) -> dict:
    starters = ["K.Orv(55)", "K.Orv(-3)", " K.Orv ", "J.Ume(7)(41)", "L.Pax(60)"]
    return dict(
        date_text=date_text,
        r=rng.choice(["3", "x"]),
        h="8",
        starter_hand=_maybe_edge_case(rng, rng.choice("LR"), None, "l"),
        opposing_starter=_maybe_edge_case(rng, rng.choice(starters), None, "(50)"),
    )


def _generate_outing(rng: random.Random, name: str | None) -> dict:
    return _generate_game(rng) | dict(
        name=_maybe_edge_case(rng, name, "Someone Else"),
        decision=rng.choice(["W", " W\xa0", "L", "w", "", None]),
        ip=_maybe_edge_case(
            rng, rng.choice(["6.2", "7", " 0.1", "10.0"]), "5.3", "6.", "100", "", None
        ),
        er=_maybe_edge_case(rng, rng.choice("0129"), "NaN"),
    )


def _generate_outings(rng: random.Random) -> list[dict]:
    return [
        dict(player_id=f"p{i}", season=2016, row_no=row_no, fetched_at=fetched_at)
        | _generate_outing(rng, name)
        for i, name in enumerate(["Ann Lee", "Bo", "Bo", "Cy Day", None])
        for row_no in range(8)
        for fetched_at in _generate_fetch_times(rng)
    ]


def generate_edge_case_archive(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    pool = [
        player
        for slate_id in (0, 1, 2, 3, 4, 5, 7, 8)
        for player in _generate_pool(rng, slate_id)
    ]
    runs = _generate_runs(rng)
    slate_dates = [
        timestamp_at(0).date().replace(month=month, day=day)
        for month, day in ((4, 6), (4, 7), (5, 1))
    ]
    template_ids = ["four"] * 5 + ["two", "four", "none"]
    games = [
        dict(
            player_id=f"p{i}",
            season=season,
            row_no=row_no * (1, 9_000)[i % 2],
            fetched_at=fetched_at,
        )
        | _generate_game(rng)
        for i in range(8)
        for season in (2015, 2016)
        for row_no in range(-1, 1 + 4 * i)
        for fetched_at in _generate_fetch_times(rng)
    ]
    team_games = [
        dict(team=team, season=season, row_no=row_no, fetched_at=fetched_at)
        | _generate_team_game(rng, date_text)
        for team in "AB"
        for season in (2015, 2016)
        for row_no, date_text in enumerate([*_DATES, "Apr 6", "", None, "Oct 1"])
        for fetched_at in _generate_fetch_times(rng)
    ]
    rosters = [
        dict(player_id=f"p{i}", team=team, season=2016, name=name)
        | dict(is_lefty=rng.choice([True, False, False, None]))
        for team in "AB"
        for i, name in enumerate(
            ["Ann Lee", "Ann Leo", "Bo", "Cy Day", "Di Fox", team + "o", None]
        )
    ]
    folders = [
        "data/solo/06-01-16/a/",
        "data/solo/02-30-16/a/",
        "data//06-01-99/b/",
        "/",
        "",
    ]
    filenames = ["batting.html", "pitching.html", "Batting.html"]
    snapshots = [
        dict(
            path=folder + filename,
            saved_at=saved_at,
            html=rng.choice([None, "", "<p>é"]),
        )
        for folder in [*folders, "data/duo/12-31-99/late/"]
        for filename in filenames
        for saved_at in map(timestamp_at, rng.sample(range(5), rng.randrange(4)))
    ]
    return dict(
        lineup_slots=[
            dict(template_id=template_id, slot=slot, position=position)
            for template_id, template in TEMPLATES.items()
            for slot, position in template.items()
        ],
        slates=[
            dict(
                slate_id=i,
                site="st"[i // 5],
                slate_date=slate_dates[i % 3],
                template_id=template_id,
            )
            for i, template_id in enumerate(template_ids)
        ],
        pool_players=pool,
        search_runs=runs,
        ant_lineups=_generate_attempts(rng, runs, pool),
        game_logs=_add_duplicates(rng, games),
        team_logs=_add_duplicates(rng, team_games),
        rosters=_add_duplicates(rng, rosters),
        slate_pages=_add_duplicates(rng, snapshots),
        lineup_requests=[(1, "data/solo/06-01-16/a"), (2, "nowhere"), (3, "nowhere")],
        pitcher_logs=_add_duplicates(rng, _generate_outings(rng)),
    )
