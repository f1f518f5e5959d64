"""Explicit schemas for all of the library's inputs. Schema inference is never used."""

# Fields of one player in a match report, in stored order.
PLAYER_FIELDS = {
    "utag": "string",
    "ctag": "string",
    "trophies": "int",
    "exp": "int",
    "league": "int",
    "bestleague": "int",
    "deck": "string",
    "evo": "string",
    "tower": "string",
    "strength": "double",
    "crown": "int",
    "elixir": "double",
    "touch": "int",
    "score": "int",
}

# Maps the descriptive JSON keys of a match report to their column names.
MATCH_LABELS = {"game": "game", "mode": "game_mode", "type": "match_type"}

# Columns of the benchmark summary, one row per job of a run.
JOB_METRIC_FIELDS = {
    "log_file": "string",
    "dataset": "string",
    "min_size": "int",
    "combiner": "string",
    "job_name": "string",
    "map_input": "bigint",
    "map_output": "bigint",
    "combine_output": "bigint",
    "shuffle_bytes": "bigint",
    "cpu_ms": "bigint",
    "total_ms": "bigint",
}


def to_ddl(fields: dict[str, str]) -> str:
    """Format a mapping of column names to SQL types as a DDL schema string."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in fields.items())


TABLE_SCHEMAS = {
    "match_lines": "line_id bigint, reporter string, received_at timestamp_ntz, raw string",
    "match_archive": (
        "match_id bigint, played_at timestamp_ntz, game string, game_mode string, round_no int, "
        f"match_type string, winner int, players array<struct<{to_ddl(PLAYER_FIELDS)}>>"
    ),
    "node_lines": "run_id bigint, raw string",
    "edge_lines": "run_id bigint, raw string",
    "report_lines": "report_id bigint, raw string",
    "job_logs": "file_name string, log_text string",
    "job_metrics": to_ddl(JOB_METRIC_FIELDS),
}

# Fields of a valid report: the raw line plus the parsed values needed downstream.
REPORT_FIELDS = {
    "tag_lo": "string",
    "tag_hi": "string",
    "round_no": "int",
    "played_at": "timestamp_ntz",
    "raw": "string",
    "deck0": "string",
    "deck1": "string",
    "winner": "int",
}

NODES_SCHEMA = "size int, archetype string, count bigint, wins bigint"
EDGES_SCHEMA = "size int, source string, target string, count bigint, wins bigint"
