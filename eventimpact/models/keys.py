"""Key columns that define the grains of the data model."""

SEASON_KEY = ["series", "season"]
ROUND_KEY = [*SEASON_KEY, "round"]
TEAM_SEASON_KEY = [*SEASON_KEY, "constructor"]
TEAM_RACE_KEY = [*ROUND_KEY, "race_name", "race_date", "constructor"]
MART_KEY = [*TEAM_RACE_KEY, "ticker"]

# Join key between results and prices: team and race date only.
TEAM_DATE_KEY = ["constructor", "race_date"]
# Identifies a sponsor on a race date, regardless of how many of its teams raced.
SPONSOR_EVENT_KEY = ["ticker", "race_date"]
# Identifies a price history: a sponsor's bars around one team's race.
HISTORY_KEY = ["ticker", *TEAM_DATE_KEY]
HISTORY_BAR_KEY = [*HISTORY_KEY, "ticker_date"]
