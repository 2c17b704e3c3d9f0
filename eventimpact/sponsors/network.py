"""Analyze the bipartite graph of teams and their sponsors' tickers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from eventimpact.models.keys import SEASON_KEY, TEAM_SEASON_KEY
from eventimpact.models.requests import get_listed_tickers
from eventimpact.operators.graph import connected_components, pagerank
from eventimpact.operators.joins import count_cooccurrences, skew_join
from eventimpact.scratch import materialize


def build_team_ticker_edges(sponsors: DataFrame) -> DataFrame:
    """Materialize the distinct edges between ``team`` (display name) and ``ticker`` to disk."""
    return materialize(
        get_listed_tickers(sponsors).withColumnRenamed("display_name", "team")
    )


def compute_sponsor_overlap(mart: DataFrame) -> DataFrame:
    """Compute the Jaccard ``overlap`` for each pair of teams that share tickers in a season."""
    team_tickers = materialize(mart.select(*TEAM_SEASON_KEY, "ticker").distinct())
    ticker_counts = team_tickers.groupBy(*TEAM_SEASON_KEY).agg(
        count("*").alias("n_tickers")
    )
    # Attach ticker counts before pairing to avoid a join on the much larger table of pairs.
    with_counts = skew_join(team_tickers, ticker_counts, TEAM_SEASON_KEY).select(
        *SEASON_KEY, "ticker", struct("constructor", "n_tickers").alias("team")
    )
    return count_cooccurrences(
        with_counts, "ticker", "team", within=SEASON_KEY
    ).selectExpr(
        *SEASON_KEY,
        "team_a.constructor AS constructor_a",
        "team_b.constructor AS constructor_b",
        "n_shared",
        "n_shared / (team_a.n_tickers + team_b.n_tickers - n_shared) AS overlap",
    )


def find_team_components(sponsors: DataFrame) -> DataFrame:
    """Return each team's connected component and its size, labeled by its minimum team name."""
    edges = build_team_ticker_edges(sponsors)
    # All teams of a ticker are in one component, so assign it to one team to avoid double counting.
    ticker_owners = edges.groupBy("ticker").agg(F.min("team").alias("team"))
    ticker_counts = ticker_owners.groupBy("team").agg(count("*").alias("n_owned"))
    teams = materialize(
        connected_components(edges, "team", "ticker").join(
            ticker_counts, "team", "left"
        )
    )
    components = teams.groupBy("label").agg(
        F.min("team").alias("component"),
        count("*").alias("n_teams"),
        F.sum("n_owned").alias("n_tickers"),
    )
    return skew_join(teams, components, ["label"]).selectExpr(
        "team AS constructor", "component", "n_teams", "n_tickers"
    )


def compute_centrality(sponsors: DataFrame) -> DataFrame:
    """Compute the PageRank of every team and ticker."""
    return pagerank(build_team_ticker_edges(sponsors), "team", "ticker")
