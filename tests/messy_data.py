"""Generate a small synthetic dataset with a high rate of edge cases.

All data is fake, and the malformed dates, decks and log lines are intentional.
Players, decks and timestamps are sampled from small pools, so ties, chains and boundary values are frequent.
"""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from random import Random

from tests.builders import DAY, HOUR, START, as_line, at, battle, swap_sides, player

CARD_CODES = [f"{number:02x}" for number in range(1, 19)] + [
    "0A",
    'é"',
    "\\\U0001f3c1",
    "￮ ",
    "20",
]
PLAYER_TAGS = [f"#P{number}" for number in range(30)] + [
    "#p1",
    " #P1",
    "",
    "#\U0001f3c1",
    "#￮",
]
# Battles cluster around cutoffs, day, week and month boundaries, and a daylight saving time transition.
_BUSY_DAYS = [
    (9, 26),
    (9, 30),
    (10, 1),
    (10, 7),
    (10, 21),
    (11, 1),
    (11, 3),
    (11, 4),
    (11, 18),
    (12, 1),
    (12, 2),
]
_INVALID_DATES = [
    None,
    "",
    "2024-10-05",
    "2024-11-31T00:00:00Z",
    "2024-10-05T24:00:00Z",
    "2024-10-05T10:00:00Z\n",
]
_EDGE_CASE_DATES = [
    "0001-01-01T00:00:00Z",
    "1969-12-31T23:59:59.5Z",
    "2025-01-01T00:00:00.123456789Z",
    "2999-01-01T00:00:00Z",
    "9999-12-31T23:59:59Z",
]
_INVALID_LINES = [
    "",
    " \t",
    "\r",
    "null",
    "[]",
    "429",
    "{}",
    "throttled",
    '{"date": "2024',
    '{"players": "withheld"}',
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    random = Random(seed)
    decks = _generate_decks(random)
    records = _sightings(random, decks, matches=2200)
    ids = random.sample(range(-50, 10**12), len(records))
    battles = [
        {"rec_id": rec_id, **record}
        for rec_id, record in zip(ids, records, strict=True)
    ]
    return {
        "battles": battles + _generate_disjoint_deck_battles(),
        "moderated_battles": battles,
        "battle_lines": _generate_log_lines(
            random, _sightings(random, decks, matches=500)
        ),
        "player_profiles": _generate_profiles(random),
        "deck_requests": _generate_requests(random, decks),
        "cards": _generate_cards(random),
        "balance_changes": [
            {
                "change_id": change_id,
                "code": random.choice([*CARD_CODES, "zz"]),
                "effective_at": at(seconds),
                "kind": "nerf",
            }
            for change_id, seconds in enumerate(
                [-400 * DAY, *(_generate_time_offset(random) for _ in range(12))]
            )
        ],
        "account_reviews": _generate_reviews(random),
    }


def _maybe_replace(random: Random, value, *replacements, chance: float = 0.03):
    return random.choice(replacements) if random.random() < chance else value


def _generate_time_offset(random: Random) -> float:
    midnight = datetime(2024, *random.choice(_BUSY_DAYS), tzinfo=UTC)
    offset = random.choice([0, 0, 1800, 9 * HOUR, -DAY]) + random.choice(
        [0, 0, random.randint(-70, 70)]
    )
    return (
        (midnight - START).total_seconds()
        + offset
        + _maybe_replace(random, 0, 0.1, 0.9, chance=0.2)
    )


def _generate_decks(random: Random) -> list[list[str]]:
    """Generate decks, mostly by replacing one card in an earlier deck, which can introduce duplicate cards."""
    decks = [
        random.sample(CARD_CODES, 8),
        CARD_CODES[-8:],
        [CARD_CODES[0], *CARD_CODES[:7]],
    ]
    while len(decks) < 120:
        deck = list(random.choice(decks))
        deck[random.randrange(8)] = random.choice(CARD_CODES)
        decks.append(
            _maybe_replace(random, deck, random.sample(CARD_CODES, 8), chance=0.15)
        )
    return decks


def _generate_player(random: Random, decks: list[list[str]]) -> dict:
    utag = _maybe_replace(random, random.choice(PLAYER_TAGS), "#HOT", chance=0.33)
    favourite_deck = decks[-1] if utag in ("#HOT", *PLAYER_TAGS[:9]) else decks[0]
    cards = random.choice(
        [favourite_deck, *random.sample(decks[:12], 3), random.choice(decks)]
    )
    deck = "".join(random.sample(cards, 8))
    return player(
        _maybe_replace(random, utag, None, chance=0.005),
        _maybe_replace(random, deck, None, "", deck[:15], deck + "01"),
        ctag=random.choice(["#X", "#X", "#X", "#Y", "#y", "", None]),
        evo=random.choice(
            [
                "",
                None,
                cards[0],
                cards[0] * 2,
                cards[1] + cards[0] + "f",
                random.choice(CARD_CODES),
            ]
        ),
        tower=random.choice(["", None, "f0", "f1", "f0f1", "01"]),
        strength=_maybe_replace(
            random, 14 + random.randrange(9) / 8, None, float("nan"), float("inf"), 12.5
        ),
        elixir=random.choice(
            [
                0.0,
                0.0,
                -0.0,
                None,
                1.5,
                _maybe_replace(random, 1.5, float("nan"), chance=0.3),
            ]
        ),
        touch=_maybe_replace(random, 1, 0, 2, None),
        bestleague=_maybe_replace(random, random.randint(6, 10), 5, -1, None),
        league=random.choice([None, 7, 7, 7, 10, -1]),
        trophies=_maybe_replace(
            random, random.randrange(9000), None, 2**31 - 1, -(2**31)
        ),
        ctrophies=random.choice([None, random.randrange(-5, 3000)]),
        score=random.choice([None, 0, 0, 100]),
    )


def _sightings(random: Random, decks: list[list[str]], matches: int) -> list[dict]:
    records = []
    for _ in range(matches):
        seconds = _generate_time_offset(random)
        player_a = _generate_player(random, decks)
        player_b = _generate_player(random, decks)
        clan_war = {
            "period": random.choice([None, "1", "2", "3"]),
            "training": random.choice([None, [], [True, None]]),
        }
        fields = {
            "game": random.choice(["ladder", "ladder", "practice", "unknown", None]),
            "mode": random.choice(["standard", "standard", " Standard", None]),
            "round": random.choice([0, 0, 0, None, 1, 2, 3]),
            "winner": _maybe_replace(random, random.randrange(2), None, 2, -1),
            "warclan": random.choice([None, clan_war]),
        }
        for _ in range(
            _maybe_replace(random, random.choice([1, 1, 1, 2, 4]), 70, chance=0.004)
        ):
            records.append(
                _perturb_record(
                    random, battle(seconds, player_a, player_b, **fields), seconds
                )
            )
            seconds += random.choice([0, 0, 0.5, 8, 10, 11])
    return records


def _generate_disjoint_deck_battles() -> list[dict]:
    """Generate enough battles between two extra decks for both to qualify as proven.

    `CARD_CODES` has too few cards to build three disjoint decks.
    """
    deck_a, deck_b = (
        "".join(f"{letter}{slot}" for slot in range(8)) for letter in "xy"
    )
    return [
        battle(
            HOUR * n,
            player(f"#x{n % 10}", deck_a),
            player(f"#y{n % 11}", deck_b),
            rec_id=10**12 + n,
            winner=n % 2,
        )
        for n in range(80)
    ]


def _perturb_record(random: Random, record: dict, seconds: float) -> dict:
    """Return a copy of a battle record with random collection lag, swapped sides or corrupted fields."""
    player_a, player_b = record["players"]
    lag = random.choice(
        [
            0,
            5,
            600,
            600,
            HOUR,
            20 * HOUR,
            DAY,
            random.choice([-1, DAY + 0.001, 9 * DAY, 40 * DAY]),
        ]
    )
    record = {
        **record,
        "collected_at": at(seconds) + timedelta(seconds=lag),
        "date": _maybe_replace(
            random,
            record["date"],
            record["date"][:19] + ".000Z",
            *_INVALID_DATES,
            *_EDGE_CASE_DATES,
        ),
        "players": [
            _maybe_replace(
                random,
                player_a,
                {**player_a, "elixir": 7.0},
                {**player_a, "touch": 0},
                chance=0.1,
            ),
            player_b,
        ],
    }
    record = _maybe_replace(random, record, swap_sides(record), chance=0.3)
    players = record["players"]
    return {
        **record,
        "players": _maybe_replace(
            random, players, None, [], players[:1], [None, player_b], players * 2
        ),
    }


def _generate_log_lines(random: Random, records: list[dict]) -> list[dict]:
    lines = []
    for record in records:
        payload = json.loads(as_line(record), parse_constant=lambda _: None)
        for player_data in filter(None, payload["players"] or []):
            player_data["crown"] = _maybe_replace(
                random, random.randrange(3), None, "2", 1.5, [1], chance=0.2
            )
        schema_drift = [
            {"round": "final"},
            {"winner": 2**31},
            {"warclan": []},
            {"Date": 1},
            {"né\n": {"deep": True}},
        ]
        payload |= _maybe_replace(random, {}, *schema_drift, chance=0.08)
        entries = [
            (key, value)
            for key, value in payload.items()
            if value is not None or random.random() < 0.5
        ]
        random.shuffle(entries)
        json_options = random.choice(
            [{}, {"ensure_ascii": False}, {"indent": 1}, {"separators": (",", ":")}]
        )
        lines.append(
            _maybe_replace(
                random,
                json.dumps(dict(entries), **json_options),
                *_INVALID_LINES,
                chance=0.08,
            )
        )
    ids = random.sample(range(10**12), len(lines))
    file_names = ["a.ndjson", "a.ndjson", "B.ndjson", "é /=%.ndjson", ""]
    return [
        {"line_id": i, "file_name": random.choice(file_names), "line": line}
        for i, line in zip(ids, lines, strict=True)
    ]


def _generate_profiles(random: Random) -> list[dict]:
    profiles = [
        {
            "fetch_id": fetch_id,
            "utag": random.choice([*PLAYER_TAGS[3:], "#HOT", "#NEW", None]),
            "fetched_at": at(_generate_time_offset(random)),
            "name": random.choice([None, "", "塔"]),
            "region": random.choice([None, "North", "north", "unknown", ""]),
            "trophies": random.choice([None, None, random.randrange(9000)]),
            "owned": random.choice(
                [
                    None,
                    "",
                    "0",
                    *(
                        "".join(random.sample(CARD_CODES, len(CARD_CODES) - n))
                        for n in range(6)
                    ),
                ]
            ),
        }
        for fetch_id in random.sample(range(1000), 300)
    ]
    return profiles + random.sample(profiles, 40)


def _generate_requests(random: Random, decks: list[list[str]]) -> list[dict]:
    requests = []
    for request_id in range(400):
        picks = "".join(
            random.sample(
                random.choice([*decks[:6], decks[-1]]),
                random.choice([8, random.randint(1, 8)]),
            )
        )
        requests.append(
            {
                "request_id": request_id,
                "requested_at": at(_generate_time_offset(random)),
                "utag": random.choice(
                    [None, "#HOT", "#HOT", random.choice(PLAYER_TAGS)]
                ),
                "picks": _maybe_replace(
                    random,
                    picks,
                    None,
                    "",
                    f" {picks}",
                    picks * 40,
                    "".join(CARD_CODES),
                    chance=0.15,
                ),
            }
        )
    return requests + random.sample(requests, 40)


def _generate_reviews(random: Random) -> list[dict]:
    reviews = [
        {
            "review_id": review_id,
            "reviewed_at": at(_generate_time_offset(random)),
            "utag": random.choice([*PLAYER_TAGS, "#NEW", None]),
            "verdict": random.choice(
                ["fair", "fair", "FAIR", "bot", "thrower", "unclear", None]
            ),
        }
        for review_id in range(60)
    ]
    return reviews + random.sample(reviews, 10)


def _generate_cards(random: Random) -> list[dict]:
    kind_by_code = {
        **dict.fromkeys([*CARD_CODES[1:-2], "ee"], "troop"),
        CARD_CODES[0]: "tower",
        "f0": "tower",
        "f9": "tower",
    }
    return [
        {
            "code": code,
            "name": f"Card {code}",
            "kind": kind,
            "rarity": "plain",
            "cost": random.choice([None, 3]),
            "can_evolve": random.random() < 0.5,
        }
        for code, kind in kind_by_code.items()
    ]
