"""Generate a small random dataset with frequent ties, nulls and malformed values.

All data, including the deliberately corrupted text, is synthetic test data.
"""

import json
import math
import random
from datetime import date, timedelta

from tests.builders import (
    make_price_bar,
    utc_timestamp,
    payload,
    race,
    make_races_body,
    make_sponsor_row,
    make_stored_price,
    make_stored_result,
)

TEAMS = {
    "red": "Red",
    "red_b": "Red",
    "blue": "Blue",
    "Éa": "Écurie",
    "\U0001f3ce": "AAA",
    "ｚ": "Wide",
    "idle": "Idle",
}
TEAM_NAME_VARIANTS = [None, "red", "E\u0301curie"]
ENTRANTS = [*list(TEAMS)[:-1], "stranger", "RED", None]
SYMBOLS = ["HUB", "AAA", "aaa", "BBB", "CCC", "FLAT", "0012", ""]
CONTROL_TICKERS = ["N1", "N2", "N3", "N4", "N5"]
EXCHANGE_TIMEZONES = {
    "East": "Asia/Tokyo",
    "West": "America/New_York",
    "Odd": "+09:00",
    "Void": "Nowhere/Land",
}
RACE_NAMES = ["Warden's Reach Grand Prix", "Großer Preis", "Twin GP", "Twin GP", ""]
COMPANY_NAMES = ['A "B", C\\', " pad ", "x\ny", "x\r\ny", "", None, "NULL", "#1"]
FIRST_FETCH = utc_timestamp("2026-09-30T20:00")
BAD_NUMBERS = ["R", "", "3=", "+2", "1.0", "1234567890", "７", "4\n", "\t4"]
BAD_DATES = [
    "TBC",
    "2026-02-30",
    "2026-3-8",
    "2026-03-08T00",
    "2026-03-1T",
    "2026",
    "\t2026-03-8",
]
BAD_PRICES = [None, math.nan, math.inf, -math.inf, 0.0, -1.0, 100.0]
BAD_BODIES = [
    None,
    "",
    "<html></html>",
    "[]",
    "{}",
    '{"MRData": {"RaceTable": {"Races": {}}}}',
]


class AdversarialDataGenerator:
    def __init__(self, seed: int):
        self.rng = random.Random(seed)
        self.races = {
            (series, season): sorted(
                start + timedelta(self.rng.randrange(100)) for _ in range(9)
            )
            for series in ("cup", "gt")
            for season, start in ((2025, date(2025, 5, 20)), (2026, date(2026, 7, 1)))
        }
        for race_dates in self.races.values():
            race_dates[3] = race_dates[2]

    def tables(self) -> dict[str, list[dict]]:
        return {
            "teams": [
                {"constructor": key, "display_name": name}
                for key, name in TEAMS.items()
            ],
            "exchanges": [
                {"exchange": name, "time_zone": time_zone, "currency": "X"}
                for name, time_zone in EXCHANGE_TIMEZONES.items()
            ],
            "sponsors": [self._line() for _ in range(36)],
            "sponsor_edits": self._repeated(
                [self._edit(edit_id) for edit_id in range(70)]
            ),
            "api_payloads": list(self._payloads()),
            "price_bars": list(self._deliveries()),
            "raw_race_results": self._repeated(list(self._stored_results())),
            "raw_ticker_data": self._repeated(list(self._stored_prices())),
        }

    def _mostly(self, default, alternatives, rate=0.08):
        return self.rng.choice(alternatives) if self.rng.random() < rate else default

    def _repeated(self, rows):
        rows = rows + self.rng.sample(rows, len(rows) // 8)
        self.rng.shuffle(rows)
        return rows

    def _number(self, value: int) -> str:
        valid_text = self._mostly(str(value), [f" {value} ", f"0{value}"])
        return self._mostly(valid_text, BAD_NUMBERS, 0.05)

    def _position(self) -> str | None:
        return self._mostly(self._number(self.rng.randrange(13)), [None, "1"], 0.2)

    def _date(self, day: date) -> str:
        return self._mostly(self._mostly(str(day), [f" {day}  "]), BAD_DATES, 0.05)

    def _bar(self, ticker: str) -> dict:
        base_price = 8.0 if ticker == "FLAT" else self.rng.randrange(76, 86) / 8
        prices = {
            "open": base_price,
            "high": base_price + 1,
            "low": base_price - 1,
            "close": base_price,
        }
        return {
            **{name: self._mostly(price, BAD_PRICES) for name, price in prices.items()},
            "volume": self._mostly(self.rng.randrange(5) * 10, [None, -5, 2**40]),
        }

    def _finishers(self):
        return [
            (f"{team}-{driver_index}", team, self._position())
            for team in ENTRANTS
            for driver_index in range(self.rng.choice([0, 1, 2, 2]))
        ]

    def _line(self) -> dict:
        return make_sponsor_row(
            self._mostly(
                self.rng.choice(list(TEAMS.values())), TEAM_NAME_VARIANTS, 0.15
            ),
            self._mostly(
                self.rng.choice([*SYMBOLS, "HUB", "HUB"]),
                [None, "NOBARS", "HUB "],
                0.15,
            ),
            sponsor=self.rng.choice(COMPANY_NAMES),
            ticker=self.rng.choice(["0012345", "1E5", "NA", '"', "\\"]),
            exchange=self.rng.choice([*EXCHANGE_TIMEZONES, "Lost", None]),
            currency=self._mostly("USD", [None, "usd"], 0.3),
        )

    def _edit(self, edit_id: int) -> dict:
        effective_dates = [
            *self.races["cup", 2026][::2],
            date(2026, 9, 27),
            date(2026, 9, 28),
        ]
        return {
            **self._line(),
            "edit_id": edit_id,
            "effective_date": self._mostly(self.rng.choice(effective_dates), [None]),
            "edit_kind": self._mostly(
                self.rng.choice(["upsert", "delete"]), [None, "UPSERT"]
            ),
        }

    def _answer(self, endpoint, body, series, season, race_round=None) -> dict:
        malformed_bodies = [
            *BAD_BODIES,
            body[:-1],
            body + "}",
            body.replace("MRData", "mrdata"),
        ]
        return payload(
            self._mostly(endpoint, [endpoint.upper(), endpoint + " "], 0.15),
            self._mostly(body, malformed_bodies, 0.15),
            race_round,
            series=series,
            season=self._mostly(season, [2027], 0.03),
            fetched_at=FIRST_FETCH + timedelta(minutes=15 * self.rng.randrange(40)),
            http_status=self._mostly(200, [None, 199, 204, 300, 429, 500], 0.3),
        )

    def _payloads(self):
        for (series, season), race_dates in self.races.items():
            for _ in range(6):
                scheduled_dates = [
                    self._mostly(day, [day + timedelta(70)], 0.15) for day in race_dates
                ]
                races = [
                    race(self._number(n), self._date(day))
                    for n, day in enumerate(scheduled_dates)
                ]
                yield self._answer(
                    "races", make_races_body([*races, races[1], 7]), series, season
                )
                teams = [
                    {"constructorId": team, "name": self._mostly("n", [None, "N"], 0.5)}
                    for team in ENTRANTS * 2
                ]
                body = json.dumps(
                    {"MRData": {"ConstructorTable": {"Constructors": teams}}}
                )
                yield self._answer("constructors", body, series, season)
            for race_round, day in enumerate(race_dates):
                for _ in range(self.rng.choice([0, 2, 3, 3, 3, 4])):
                    race_name = self._mostly(RACE_NAMES[race_round % 5], [None], 0.15)
                    finishers = [*self._finishers(), (None, "blue", 11)]
                    entry = race(
                        self._number(race_round),
                        self._date(day),
                        race_name,
                        finishers,
                        season,
                    )
                    entry["Results"] += self._mostly([], [[None], ["text"], [{}]], 0.3)
                    body = make_races_body(self._mostly([entry], [[], [entry, entry]]))
                    yield self._answer("results", body, series, season, race_round)

    def _deliveries(self):
        for outlier_date in (
            "1969-12-31",
            "2025-12-30",
            "2025-12-31",
            "2026-01-01",
            "9000-01-01",
        ):
            for ticker in ("HUB", "AAA", "N1"):
                yield make_price_bar(
                    ticker, outlier_date, 7.0 + len(ticker) + int(outlier_date[-1])
                )
        for index, ticker in enumerate(SYMBOLS + CONTROL_TICKERS):
            for offset in range(170):
                day = date(2026, 5, 1) + timedelta(offset)
                for _ in range(self.rng.choice([0, 1, 1, 2])):
                    yield make_price_bar(
                        ticker,
                        f"{day}T{self.rng.choice(['03:59', '04:00', '14:59', '15:00'])}",
                        exchange=self._mostly(
                            list(EXCHANGE_TIMEZONES)[index % 2],
                            [*EXCHANGE_TIMEZONES, "Lost", None],
                        ),
                        fetched_at=utc_timestamp(f"2026-11-0{self.rng.randint(1, 2)}"),
                        **self._bar(ticker),
                    )

    def _stored_races(self):
        for (series, season), race_dates in self.races.items():
            for race_round, day in enumerate(
                race_dates if season == 2025 else race_dates[:4]
            ):
                yield series, season, race_round, day

    def _stored_results(self):
        for series, season, race_round, day in self._stored_races():
            for driver, team, position in self._finishers():
                yield make_stored_result(
                    team,
                    position,
                    self._date(day),
                    self._number(race_round),
                    series=series,
                    season=self._number(season),
                    race_name=RACE_NAMES[race_round % 5],
                    driver=driver,
                    loaded_on=day + timedelta(self.rng.choice([1, 7, 8, 9, 10])),
                )

    def _stored_prices(self):
        for _, _, _, day in self._stored_races():
            for team in self.rng.sample(ENTRANTS[:-1], 6):
                for ticker in ["HUB", *self.rng.sample(SYMBOLS, 2)]:
                    for offset in self.rng.sample(
                        range(-8, 9), self.rng.choice([1, 3, 12, 15])
                    ):
                        timestamp = f"{day + timedelta(offset)}T{self._mostly('00:00', ['23:59'])}"
                        currency = (
                            self._mostly("USD", [None, "usd"])
                            if ticker != "CCC"
                            else None
                        )
                        history_key = ticker, team, self._date(day)
                        yield make_stored_price(
                            *history_key,
                            timestamp,
                            currency=currency,
                            **self._bar(ticker),
                        )
