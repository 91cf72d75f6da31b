"""Synthetic league data covering edge cases. All names, responses and corrupted text are fictional test data."""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from platewise.schemas import (
    PITCH_FILE_SCHEMA,
    PITCH_FILE_HEADER,
    PITCH_KEY,
    TABLE_SCHEMAS,
)
from platewise.vocabulary import OUTCOME_OF_EVENT, OUTCOMES, PARK_STATS

NAN = float("nan")
HEADER = ",".join(PITCH_FILE_HEADER)
TEAM_CODE_BY_NAME = {
    "Kiln Cats": "KLN",
    "Fjörd Auks": "FJD",
    "Old Auks": "FJD",
    "Sevens": "007",
    "Odd Lot": "A+ =/%",
}
TEAMS = sorted(set(TEAM_CODE_BY_NAME.values()))
EDGE_CASE_STRINGS = [
    "",
    " padded ",
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf",
    "null",
    "back\\slash",
    "Øvünd",
    "#1",
]

# Boundaries of the training range and each warm-up period, including dates exactly one window apart.
EDGE_CASE_DATES = [date.fromisoformat(day) for day in """
        2007-09-01 2008-02-26 2008-02-27 2008-03-27 2008-03-28 2008-03-29 2008-05-26 2008-05-27 2009-02-25 2009-02-26
        2009-02-27 2022-05-10 2022-05-11 2023-04-11 2023-05-10 2023-05-11 2023-05-12 2023-06-10 2023-06-11 2024-04-01
    """.split()]
GAME_DATES = EDGE_CASE_DATES + [
    date(year, 6, day) for year in range(2018, 2023) for day in (1, 2, 3, 9, 30)
]


def write_table(
    directory: Path, name: str, rows: list[dict], file_name: str | None = None
) -> str:
    """Write rows to Parquet with the named input table's schema. Missing columns are null."""
    directory.mkdir(parents=True, exist_ok=True)
    path = directory / (file_name or f"{name}.parquet")
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name])), path
    )
    return str(path)


def _maybe_inject_edge_case(rng: random.Random, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.04 else default


def _situation(rng: random.Random, day: date) -> dict:
    return {
        "game_date": day,
        "game_year": _maybe_inject_edge_case(rng, day.year, day.year - 1),
        "batter": rng.choice(
            [1, 1, 12, 3, 4, 5, 6, 7, 23, 3_000_000_017, rng.randrange(100, 140)]
        ),
        "pitcher": rng.choice(
            [23, 23, 23, 3, 8, 9, 3_000_000_042, rng.randrange(200, 206)]
        ),
        "stand": _maybe_inject_edge_case(
            rng, rng.choice("LR"), None, "S", "r", "R ", ""
        ),
        "p_throws": _maybe_inject_edge_case(
            rng, rng.choice("LR"), None, "S", "r", "R "
        ),
        "home_team": _maybe_inject_edge_case(
            rng, rng.choice(TEAMS), None, "kln", "ZZN", ""
        ),
        "away_team": _maybe_inject_edge_case(rng, rng.choice(TEAMS), None, "WKO"),
        **{
            base: rng.choice([0, 0, None, 3_000_000_099])
            for base in ("on_1b", "on_2b", "on_3b")
        },
        "outs_when_up": _maybe_inject_edge_case(rng, rng.randrange(3), None, 3),
        "inning": _maybe_inject_edge_case(rng, rng.randrange(1, 10), None),
        "inning_topbot": _maybe_inject_edge_case(
            rng, rng.choice(["Top", "Bot"]), None, "top", "Bottom"
        ),
        "bat_score": _maybe_inject_edge_case(rng, rng.randrange(9), None),
        "fld_score": rng.randrange(9),
        "game_type": rng.choice(["R", "R", "R", "S", "W", None]),
        "description": rng.choice(["hit_into_play", None, *EDGE_CASE_STRINGS]),
        "launch_speed": _maybe_inject_edge_case(
            rng,
            rng.choice([None, rng.uniform(60, 115), 99.5]),
            NAN,
            0.0,
            -3.5,
            130.0,
            171.3,
        ),
    }


def appearances(rng: random.Random) -> list[dict]:
    rows = [
        {
            **_situation(rng, day),
            "events": _maybe_inject_edge_case(
                rng, rng.choice([*OUTCOMES[:-1], "fo", "fo", "so", "s"]), "x", "S", "s "
            ),
            "game_pk": (9, 5_000_000_000)[game] + day_index,
            "at_bat_number": at_bat,
            "pitch_number": rng.randrange(1, 12),
        }
        for day_index, day in enumerate(GAME_DATES)
        for game in range(2)
        for at_bat in range(1, 14)
    ]
    rows.append(
        {
            **rows[0],
            "game_pk": 1,
            "pitcher": 999,
            "batter": 998,
            "events": "so",
            "launch_speed": None,
        }
    )
    valid_fields = {
        "home_team": "KLN",
        "stand": "L",
        "p_throws": "R",
        "events": "d",
        "launch_speed": 101.25,
    }
    hot_key_rows = [{**rows[-40], **valid_fields, "at_bat_number": 99}] * 300
    rows += rng.sample(rows, 60) + hot_key_rows
    rng.shuffle(rows)
    return rows


def pitch(rng: random.Random, key: tuple[int, int, int], day: date) -> dict:
    value_generators = {
        "double": lambda: rng.choice([None, NAN, rng.uniform(-9, 9), 1e-9, 2.5e12]),
        "bigint": lambda: rng.choice([None, rng.randrange(2**40)]),
        "string": lambda: rng.choice([None, *EDGE_CASE_STRINGS]),
    }
    invalid_dates = [
        "2019-02-30",
        "07/04/2012",
        "2019-6-1",
        " 2019-06-01",
        "2019-06-01\n",
        "0000-01-01",
        "",
    ]
    return {
        **{
            field.name: value_generators[field.dataType.simpleString()]()
            for field in PITCH_FILE_SCHEMA
        },
        **_situation(rng, day),
        **{
            base: rng.choice([None, NAN, 3_000_000_099.0])
            for base in ("on_1b", "on_2b", "on_3b")
        },
        **dict(zip(PITCH_KEY, key)),
        "game_date": _maybe_inject_edge_case(rng, day.isoformat(), *invalid_dates),
        "events": rng.choice(
            [*OUTCOME_OF_EVENT, None, None, None, "intent_walk", "Single", " walk", ""]
        ),
        "season": day.year,
        "team": rng.choice(TEAMS[:3]),
        "fetched_at": datetime.combine(day, datetime.min.time())
        + timedelta(hours=rng.choice([23.999, 30, 48, 2000])),
    }


def pitches(rng: random.Random, archive: list[dict]) -> list[dict]:
    """Generate pitches whose revisions can change any field, including partition, pitcher and date. Some revise archived rows."""
    keys = [
        (7_000_000_000 + day_index, at_bat, 1)
        for day_index in range(len(GAME_DATES))
        for at_bat in range(1, 12)
    ]
    keys += sorted({tuple(row[name] for name in PITCH_KEY) for row in archive[:80]})
    versions = [pitch(rng, key, GAME_DATES[key[0] % len(GAME_DATES)]) for key in keys]
    versions += [
        pitch(rng, key, rng.choice(GAME_DATES)) for key in rng.choices(keys, k=200)
    ]
    rows = list(
        {
            (*(row[name] for name in PITCH_KEY), row["fetched_at"]): row
            for row in versions
        }.values()
    )
    rows += rng.sample(rows, 40)
    rng.shuffle(rows)
    return rows


def format_csv(rows: list[dict], line_end: str = "\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(
        [row.get(name) for name in PITCH_FILE_SCHEMA.names] for row in rows
    )
    return buffer.getvalue()


def generate_downloads(rng: random.Random) -> list[dict]:
    def generate_csv(count: int, line_end: str = "\n", **overrides) -> str:
        pitch_rows = (
            pitch(rng, (rng.randrange(5), rng.randrange(50), 1), rng.choice(GAME_DATES))
            for _ in range(count)
        )
        return format_csv([{**row, **overrides} for row in pitch_rows], line_end)

    duplicate_record = generate_csv(1)
    usable_bodies = [
        f"{HEADER}\n{generate_csv(6)}",
        f"\N{ZERO WIDTH NO-BREAK SPACE}{HEADER}\r\n"
        + generate_csv(4, "\r\n")
        + "\r\n\n"
        + generate_csv(1).rstrip("\n"),
        HEADER,
        f"{HEADER}\n\n",
        f"{HEADER}\n{duplicate_record}\n{duplicate_record} \n"
        + generate_csv(1).rstrip("\n")
        + ",extra\n"
        + "," * 90,
        f"{HEADER}\n{generate_csv(2)}" + "," * 91 + '"never closed\n' + "," * 91,
        f"{HEADER}\n" + "," * 92 + '"never closed',
        f"{HEADER}\n"
        + '5\'10" tall,"",'
        + "," * 89
        + '"0.5"\n'
        + generate_csv(1, des='"quoted", ' * 3000),
        f"{HEADER}\n"
        + generate_csv(
            2,
            balls="1.0",
            strikes=" 2",
            inning="+3",
            batter=2**63,
            zone="1d",
            ax="null",
            ay=".5e1",
        ),
    ]
    failed_bodies = [
        None,
        b"",
        b"<html>Busy</html>",
        b'error\n"too slow"',
        f"{HEADER}\n".encode() + b"\xff\xfe",
    ]
    failed_bodies += [
        f"{HEADER},more\n".encode(),
        f"\n{HEADER}\n".encode(),
        HEADER.replace(".", "_").encode(),
    ]
    requests = [
        [*rng.sample(failed_bodies, rng.randrange(3)), body.encode()]
        for body in usable_bodies
    ]
    requests += [failed_bodies[:5], failed_bodies[5:]]
    attempt_row_counts = [(1, 2, 3), (0, 4), (2, 5)] * 2
    requests += [
        [f"{HEADER}\n{generate_csv(count)}".encode() for count in counts]
        for counts in attempt_row_counts
    ]
    rows = [
        {
            "request_id": request_id,
            "attempt": attempt,
            "body": body,
            "season": rng.choice([2019, 2020]),
        }
        for request_id, bodies in enumerate(requests)
        for attempt, body in enumerate(bodies, start=1)
    ]
    rng.shuffle(rows)
    fetched_at = datetime(2021, 1, 1)
    return [
        {
            **row,
            "download_id": i,
            "team": rng.choice(TEAMS[:2]),
            "fetched_at": fetched_at,
        }
        for i, row in enumerate(rows)
    ]


def planned_matchups(rng: random.Random) -> list[dict]:
    days = [
        day + timedelta(days=offset)
        for day in GAME_DATES
        for offset in (0, 1, 17, 30, 31, 365, 366)
    ]
    rows = [_situation(rng, day) for day in days] + [
        {**_situation(rng, GAME_DATES[-1]), "batter": 777, "pitcher": 778}
    ]
    return [
        {**row, "matchup_id": i, "requested_at": datetime(2023, 1, 1)}
        for i, row in enumerate(rows + rows[:5])
    ]


def park_pages(rng: random.Random) -> list[dict]:
    def make_record(club, venue="Some Field", **overrides) -> dict:
        defaults = {
            f"index_{stat.lower()}": rng.choice([str, int])(rng.randrange(80, 125))
            for stat in PARK_STATS
        }
        return {
            "name_display_club": club,
            "venue_name": venue,
            "more": {"x": [1]},
            **defaults,
            **overrides,
        }

    def render_script(*records: dict) -> str:
        code = f'\n  var data = {json.dumps(records)};\n  var order = [{{"a": 1}}];\n'
        return f'<script type="text/javascript">{code}</script>'

    decoy = render_script(make_record("Sevens", "Decoy Lot"))
    article_tag = '<div class="article-template">'
    pages = {
        2000: None,
        2001: "<html>Service unavailable</html>",
        2002: f"{article_tag}{render_script(make_record('Sevens'))[:90]}</script>{decoy}</div>",
        2003: f"{article_tag}<div>closes early</div></div>{decoy}",
        2004: f'{article_tag}<script>var data = [{{"venue_name": "A"}}]; var more = [{{"b": 1}}];</script></div>',
        2005: f"{article_tag}<script src='app.js'></script>{decoy}</div>",
        2006: f"{article_tag}<script>var data = [{{'venue_name': 'single quotes'}}]</script></div>",
        2009: f"<!-- {article_tag}{decoy} --><DIV id=x CLASS='wide article-template'>{render_script(make_record('Old Auks'))}</DIV>",
        2018: f"""<script>let tag = '{article_tag}'</script>{decoy}{article_tag}<div></div>{render_script(make_record("Kiln Cats"))}{decoy}""",
        2019: f'<div class="article-template-menu" data-class="article-template">{decoy}</div>{article_tag}'
        + render_script(
            make_record("Fjörd Auks", ' A "B" }] '),
            *map(make_record, ["Old Auks", "Pilots", None, "Pilots"]),
        ),
        2020: article_tag
        + render_script(
            make_record("", "Ovrelin Dome"),
            make_record("Sevens", index_hr="--", index_bb=None, index_2b=99.5),
        ),
        2021: article_tag
        + render_script(
            make_record("", "Ovrelin Dome"),
            make_record("sevens"),
            {"name_display_club": "Odd Lot"},
        ),
        2022: article_tag + render_script(*map(make_record, TEAM_CODE_BY_NAME)),
        2023: article_tag + render_script(*map(make_record, TEAM_CODE_BY_NAME)),
        2030: article_tag + render_script(make_record("Sevens")),
    }
    return [
        {"season": season, "html": html, "fetched_at": datetime(2023, 5, 1)}
        for season, html in pages.items()
    ]


def park_factor_files(rng: random.Random) -> list[dict]:
    def generate_factors(last_season: int) -> dict:
        seasons = range(2007, last_season + 1)
        return {
            t: {
                stat: {str(s): rng.randrange(98, 103) for s in seasons}
                for stat in PARK_STATS
            }
            for t in TEAMS
        }

    latest_factors = {**generate_factors(2023), "INVESTIGATE": {"HR": {"2019": 90}}}
    latest_factors["007"]["HR"]["2019"] = None
    del latest_factors["FJD"]["BB"]["2021"]
    documents = {
        7: json.dumps(latest_factors, indent=4),
        2: json.dumps(generate_factors(2024)),
        5: '{"KLN": {"HR": {"2019": 9',
    }
    return [
        {"edition": edition, "doc": doc, "saved_at": datetime(2023, 5, 1)}
        for edition, doc in documents.items()
    ]


def network_weights(layer_sizes: tuple[int, ...] = (72, 12, 8, 14)) -> list[dict]:
    rng = np.random.default_rng(5)
    return [
        {
            "layer": layer,
            "neuron": int(n),
            "bias": rng.normal(),
            "weights": rng.normal(0, 0.002 if layer == 1 else 0.3, num_inputs),
        }
        for layer, (num_inputs, num_neurons) in enumerate(
            pairwise(layer_sizes), start=1
        )
        for n in rng.permutation(num_neurons)
    ]


def league() -> dict[str, list[dict]]:
    rng = random.Random(11)
    archive = appearances(rng)
    return {
        "plate_appearances": archive,
        "pitches": pitches(rng, archive),
        "pitch_downloads": generate_downloads(rng),
        "planned_matchups": planned_matchups(rng),
        "park_pages": park_pages(rng),
        "park_factor_files": park_factor_files(rng),
        "club_names": [
            {"club_name": name, "team": team}
            for name, team in TEAM_CODE_BY_NAME.items()
        ],
        "season_openers": [
            {"season": year, "opening_day": date(year, 6, 2 + year % 2)}
            for year in range(2008, 2024)
        ],
        "network_weights": network_weights(),
    }
