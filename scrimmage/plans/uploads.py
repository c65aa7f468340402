"""Jobs that ingest manually uploaded CSV files of players and weekly stats."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, lit, regexp_extract

from scrimmage.functions.scoring import weighted_points
from scrimmage.operators.quality import (
    accepted,
    conform_to_schema,
    filter_rejected,
    require_no_violations,
    flag_duplicate_keys,
)
from scrimmage.plans.ingest import store_player_week
from scrimmage.rules import FULL_PPR, Weights
from scrimmage.schemas import (
    GAME_KEY,
    PLAYER_SEASON_KEY,
    PLAYERS_SCHEMA,
    WEEKLY_STATS_SCHEMA,
)
from scrimmage.sources.csv_files import (
    parse_file_headers,
    read_csv_lines,
    stage_uploads,
    validate_records,
    split_upload_lines,
)
from scrimmage.sources.output import Output
from scrimmage.sources.raw import read_raw
from scrimmage.workspace import materialize, new_workspace_path

CSV_SCHEMAS = {"players": PLAYERS_SCHEMA, "weekly_stats": WEEKLY_STATS_SCHEMA}
CSV_KEYS = {"players": PLAYER_SEASON_KEY, "weekly_stats": GAME_KEY}


def csv_folder_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    kind: str,
    strict: bool = False,
) -> DataFrame:
    """Load a CSV file or directory into the typed table ``csv_<kind>``; ``kind`` is players or weekly_stats.

    Files missing a schema column are listed in ``refused_files/<kind>`` and invalid records
    go to ``quarantine/csv_<kind>``. Either fails the job in strict mode. Columns outside the schema
    are preserved in the ``extra_columns`` map.
    """
    output = Output(spark, output_dir)
    # Line positions depend on the input splits, so materialize to read headers and records from the same scan.
    records_df = _quarantine_invalid_records(
        output, materialize(read_csv_lines(spark, input_dir)), kind, strict
    )
    return output.write(f"csv_{kind}", records_df)


def players_csv_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Write the uploaded player files to a staging directory and load them; see ``csv_folder_load``."""
    return _stage_and_load(spark, input_dir, output_dir, "players", strict)


def weekly_stats_csv_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Write the uploaded weekly stat files to a staging directory and load them; see ``csv_folder_load``."""
    return _stage_and_load(spark, input_dir, output_dir, "weekly_stats", strict)


def csv_player_week_build(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    weights: Weights = FULL_PPR,
    strict: bool = False,
) -> DataFrame:
    """Write ``player_week`` from the uploaded CSV files.

    Rejected files, invalid records, all rows with a duplicate key and stat lines that match no named player
    are quarantined with their rejection reason, or fail the job in strict mode.
    """
    output = Output(spark, output_dir)
    uploads_df = read_raw(spark, input_dir, "csv_exports")

    def load_unique_records(kind: str) -> DataFrame:
        records_df = _quarantine_invalid_records(
            output,
            split_upload_lines(uploads_df.filter(col("kind") == kind)),
            kind,
            strict,
        )
        conformed_df = conform_to_schema(records_df, CSV_SCHEMAS[kind], kind).select(
            *CSV_SCHEMAS[kind].names
        )
        validated_df = flag_duplicate_keys(conformed_df, CSV_KEYS[kind])
        if strict:
            require_no_violations(
                filter_rejected(validated_df).select(*CSV_KEYS[kind]),
                f"{kind} repeats keys",
            )
        output.write(f"quarantine/repeated_{kind}", filter_rejected(validated_df))
        return accepted(validated_df)

    games_df = load_unique_records("weekly_stats").withColumn(
        "fantasy_points", weighted_points(weights)
    )
    return store_player_week(
        output, games_df, load_unique_records("players"), None, strict
    )


def csv_schema_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each uploaded file's missing columns, extra columns and valid record count."""
    uploads_df = read_raw(spark, input_dir, "csv_exports")

    def audit_files(kind: str) -> DataFrame:
        lines_df = split_upload_lines(uploads_df.filter(col("kind") == kind))
        headers_df = parse_file_headers(lines_df, CSV_SCHEMAS[kind])
        valid_counts_df = (
            accepted(validate_records(lines_df, headers_df, CSV_SCHEMAS[kind]))
            .groupBy("file")
            .count()
        )
        return headers_df.join(valid_counts_df, "file", "left").select(
            col("file").alias("file_id"),
            lit(kind).alias("kind"),
            array_join("missing_columns", ",").alias("missing_columns"),
            array_join("extra_columns", ",").alias("extra_columns"),
            "records",
            coalesce("count", lit(0)).alias("accepted_records"),
            "schema_ok",
        )

    return reduce(DataFrame.unionByName, map(audit_files, CSV_SCHEMAS))


def _stage_and_load(
    spark: SparkSession, input_dir: str, output_dir: str | None, kind: str, strict: bool
) -> DataFrame:
    staging_dir = new_workspace_path(spark, f"landed-{kind}")
    stage_uploads(
        read_raw(spark, input_dir, "csv_exports").filter(col("kind") == kind),
        staging_dir,
    )
    records_df = csv_folder_load(
        spark, staging_dir, output_dir, kind=kind, strict=strict
    )
    file_id = regexp_extract("file", r"/(-?\d+)\.csv$", 1).cast("long")
    return records_df.select(file_id.alias("file_id"), *CSV_SCHEMAS[kind].names)


def _quarantine_invalid_records(
    output: Output, lines_df: DataFrame, kind: str, strict: bool
) -> DataFrame:
    """Validate file headers and records, quarantine the rejected ones, and return the valid records."""
    headers_df = materialize(parse_file_headers(lines_df, CSV_SCHEMAS[kind]))
    rejected_files_df = headers_df.filter("NOT schema_ok").select(
        "file", "missing_columns"
    )
    validated_df = materialize(
        validate_records(lines_df, headers_df, CSV_SCHEMAS[kind])
    )
    if strict:
        require_no_violations(rejected_files_df, f"{kind} files lack columns")
        require_no_violations(
            filter_rejected(validated_df).select("file", "line", "reason"),
            f"{kind} files have unusable records",
        )
    output.write(f"refused_files/{kind}", rejected_files_df)
    output.write(
        f"quarantine/csv_{kind}",
        filter_rejected(validated_df).select("file", "line", "reason"),
    )
    return accepted(validated_df).drop("line")
