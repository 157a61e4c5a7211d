"""Two synthetic datasets small enough for expected results to be computed by hand."""

from __future__ import annotations

from tests.builders import (
    DAY,
    DECK_A,
    DECK_B,
    HOUR,
    as_line,
    at,
    battle,
    swap_sides,
    assign_rec_ids,
    player,
)

DECK_C = "010203040506070d"
DECK_D = "1112131415161718"
DECK_E = "2121222324252627"

_CARDS = [
    {
        "code": code,
        "name": f"Card {code}",
        "kind": "tower" if code == "f0" else "troop",
        "can_evolve": code == "02",
    }
    for code in [*(f"{number:02x}" for number in range(1, 25)), "zz", "f0"]
]


def make_five_deck_tables() -> dict[str, list[dict]]:
    """Build tables with 160 eligible battles over three weeks.

    Decks A and B just meet the support thresholds, while C and D fall just below them.

    ====  ============  =====  =======  ====  ==========================================================
    Deck  Cards         Sides  Players  Wins  Battles
    ====  ============  =====  =======  ====  ==========================================================
    A     01 to 08      80     10       60    against B: 40 of 40 won in week 1, 20 of 40 in week 2
    B     05 to 0c      80     10       20
    C     01 to 07, 0d  79     10       30    against D in week 3
    D     11 to 18      80     9        50
    E     21 to 27, 21  1      1        0     final battle: player a0 against D, half a level stronger
    ====  ============  =====  =======  ====  ==========================================================
    """
    battles = []
    for n in range(80):
        first = player(f"a{n % 10}", DECK_A, evo="01" if n < 20 else None)
        seconds = n // 40 * 7 * DAY + n % 40 * 600
        battles.append(
            battle(
                seconds,
                first,
                player(f"b{n % 10}", DECK_B),
                winner=int(n < 60),
                game=None,
            )
        )
    for n in range(79):
        first = player(f"c{n % 10}", DECK_C, ctag="#C", score=10)
        second = player(f"d{n % 9}", DECK_D, ctag="#D", score=10 if n < 2 else None)
        clan_war = {"period": "1", "training": [n == 2, None]} if n < 3 else None
        battles.append(
            battle(
                14 * DAY + 60 * n, first, second, winner=int(n < 30), warclan=clan_war
            )
        )
    stronger_player = player("a0", DECK_E, strength=14.5, bestleague=6, trophies=None)
    battles.append(
        battle(14 * DAY + 2 * HOUR, stronger_player, player("d0", DECK_D), winner=0)
    )
    region_change_seconds = 7 * DAY + 600
    fetches = [(1, "a1", 0, "North", DECK_A + DECK_B)] * 2 + [
        (2, "a1", region_change_seconds, "East", None)
    ]
    fetches += [
        (3, "a1", region_change_seconds, "South", None),
        (4, "b1", 0, None, DECK_B + DECK_D + DECK_A[2:]),
    ]
    requests = [
        (1, "04030201"),
        (2, "11121314"),
        (3, "0506"),
        (3, "0506"),
        (4, "0102030d"),
    ]
    return {
        "battles": assign_rec_ids(battles),
        "cards": _CARDS,
        "player_profiles": [
            {
                "fetch_id": fetch_id,
                "utag": utag,
                "fetched_at": at(seconds),
                "region": region,
                "owned": owned,
            }
            for fetch_id, utag, seconds, region, owned in fetches
        ],
        "deck_requests": [
            {"request_id": request_id, "requested_at": at(0), "picks": picks}
            for request_id, picks in requests
        ],
        "balance_changes": [
            {"change_id": 1, "code": "01", "effective_at": at(7 * DAY), "kind": "nerf"},
            {"change_id": 2, "code": "zz", "effective_at": at(0), "kind": "buff"},
        ],
    }


def make_dirty_day_tables() -> dict[str, list[dict]]:
    """Build tables with seven dirty records on one day, twelve rematches two days later, and five log lines."""
    invalid_player = player(
        "#A", "0101yyf0", evo="0102", tower="01", touch=0, strength=15.0, bestleague=5
    )
    duplicates = [battle(0), swap_sides(battle(0)), battle(0, winner=0), battle(5)]
    bad_records = [
        battle(date="soon"),
        battle(-3 * DAY, collected_at=at(0)),
        battle(100, invalid_player, collected_at=at(99)),
    ]
    matchups = [("xy", "ladder"), ("yx", "ladder")] * 2 + [("yz", None)] * 4
    matchups += [("zw", "ladder")] * 3 + [("zw", "practice")]
    rematches = [
        battle(2 * DAY + 60 * n, *map(player, tags), game=game)
        for n, (tags, game) in enumerate(matchups)
    ]

    def make_log_line(first_crowns, second_crowns, winner):
        return as_line(
            battle(
                0,
                player("#A", crown=first_crowns),
                player("#B", crown=second_crowns),
                winner=winner,
            )
        )

    lines = [
        make_log_line(2, 0, 1),
        make_log_line(0, "x", 1),
        make_log_line(1, 1, None),
        '{"arena": 3',
        '{"arena": null}',
    ]
    return {
        "battles": assign_rec_ids(duplicates + bad_records + rematches),
        "cards": _CARDS,
        "battle_lines": [
            {"line_id": n, "file_name": "aabbb"[n], "line": line}
            for n, line in enumerate(lines)
        ],
    }
