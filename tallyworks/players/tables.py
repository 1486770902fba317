"""Schema of the players table."""

from tallyworks.sources.tables import Table

# Outfield skill columns, all null for goalkeepers.
SKILLS = ("pace", "shooting", "passing", "dribbling", "defending", "physic")

# One row per player_id.
PLAYERS = Table(
    "players",
    {
        "player_id": "bigint",
        "short_name": "string",
        "age": "bigint",
        "club_name": "string",
        "league_name": "string",
        "overall": "bigint",
        "potential": "bigint",
        "value_eur": "bigint",
        "wage_eur": "bigint",
        "player_positions": "string",
        "team_position": "string",
        **dict.fromkeys(SKILLS, "bigint"),
    },
)
