"""Jobs that merge the provider's stat corrections into stored tables and reconcile points with the provider."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scrimmage.operators import corrections
from scrimmage.operators.features import NUMERIC_FEATURES, with_features
from scrimmage.operators.joins import build_key_filter
from scrimmage.operators.ordering import compute_group_sizes
from scrimmage.operators.partitions import repartition_by_keys
from scrimmage.operators.player_week import join_players, score_stat_lines
from scrimmage.operators.quality import DataQualityError, require_no_violations
from scrimmage.plans.tables import Tables
from scrimmage.schemas import GAME_KEY
from scrimmage.sources.batches import BatchLog, KeyedTable, split_by_time
from scrimmage.sources.files import read_json, write_json
from scrimmage.sources.output import Output
from scrimmage.workspace import materialize

log = logging.getLogger(__name__)


def stat_corrections_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 2,
) -> DataFrame:
    """Merge the corrections, oldest first and in ``batches`` parts, into the stored ``corrected_player_week``.

    The table is first built from the raw tables or, if their files have changed since the last run,
    brought up to date with their new lines and rosters. Returns its rows after the merge.
    """
    tables = Tables(spark, input_dir)
    output = Output(spark, output_dir)
    table = corrected_player_week(output)
    checkpoint_path = output.path("corrected_player_week/inputs.json")
    fingerprints = {
        "games": tables.games_digest,
        "corrections": tables.fingerprint("stat_corrections"),
    }
    previous_fingerprints = read_json(spark, checkpoint_path) or {}
    if previous_fingerprints == fingerprints:
        return table.read()

    players = materialize(tables.players)
    ledger = _open_correction_ledger(output)
    # Invalidate the checkpoint: until this run completes, the table matches neither the old nor the new input.
    write_json(spark, checkpoint_path, {})
    if previous_fingerprints.get("games") != fingerprints["games"]:
        applied_corrections = (
            ledger.read()
            if ledger.exists()
            else tables.raw("stat_corrections").limit(0)
        )
        games = corrections.corrected_games(
            tables.games, corrections.get_latest_corrections(applied_corrections)
        )
        if table.exists():
            write_changes(table, table.read(), join_players(games, players))
        else:
            table.upsert(join_players(games, players))
    for batch in split_by_time(tables.raw("stat_corrections"), "issued_at", batches):
        apply_corrections(output, batch, players)
    write_json(spark, checkpoint_path, fingerprints)
    return table.read()


def corrected_player_week(output: Output) -> KeyedTable:
    return KeyedTable(output.spark, output.path("corrected_player_week"), GAME_KEY)


def _open_correction_ledger(output: Output) -> BatchLog:
    return BatchLog(
        output.spark,
        output.path("correction_ledger"),
        sort_by=["season", "week", "player_id"],
    )


def apply_corrections(
    output: Output, batch: DataFrame, players: DataFrame
) -> dict[str, int]:
    """Apply a batch of corrections to the stored table and return the inserted, updated and removed row counts.

    New corrections are appended to the ledger, then each game in the batch is rebuilt from its latest
    ledger entry. This is idempotent, so batches can arrive out of order, be duplicated or be retried
    after a failure. If any rows change, the counts are also written to ``merge_reports``.
    """
    table = corrected_player_week(output)
    ledger = _open_correction_ledger(output)
    batch_filter = build_key_filter(batch, GAME_KEY)
    if not ledger.exists():
        ledger.write(0, batch.distinct())
    else:
        new_corrections = materialize(
            batch.distinct().join(
                batch_filter(ledger.read()), "correction_id", "left_anti"
            )
        )
        if not new_corrections.isEmpty():
            ledger.write(ledger.next_batch_id(), new_corrections)
    latest_corrections = corrections.get_latest_corrections(batch_filter(ledger.read()))
    rebuilt = join_players(
        score_stat_lines(
            latest_corrections.filter("NOT voided"), keep=("correction_id",)
        ),
        players,
    )
    batch_id = table.changes.next_batch_id()
    changes = write_changes(table, table.read(batch_filter), rebuilt)

    counts_by_type = dict(changes.groupBy("change_type").count().collect())
    counts = {
        "inserted": counts_by_type.get("insert", 0),
        "updated": counts_by_type.get("update", 0),
        "removed": counts_by_type.get("delete", 0),
    }
    if counts_by_type:
        write_json(output.spark, output.path(f"merge_reports/{batch_id}.json"), counts)
    log.info("corrections applied: %s", counts)
    return counts


def feature_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bring the stored ``corrected_features`` up to date, and return the rows that changed.

    A correction moves the features of the player's later games too, so the corrected players' whole
    careers are recomputed, and nobody else's. Only if the files of stat lines, rosters or schedules have
    changed are all careers compared. Either way just the rows that differ are written, and a second run
    finds nothing to change.
    """
    tables = Tables(spark, input_dir)
    output = Output(spark, output_dir)
    players = materialize(tables.players)
    checkpoint_path = output.path("corrected_features/inputs.json")
    table = KeyedTable(spark, output.path("corrected_features"), GAME_KEY)
    is_incremental = (
        read_json(spark, checkpoint_path) == tables.games_digest or not table.exists()
    )
    write_json(spark, checkpoint_path, None)
    if not table.exists():
        table.upsert(with_features(join_players(tables.games, players)))

    stat_corrections = tables.raw("stat_corrections")
    player_filter = (
        build_key_filter(stat_corrections, ["player_id"])
        if is_incremental
        else lambda df: df
    )
    games = corrections.corrected_games(
        player_filter(tables.games),
        corrections.get_latest_corrections(stat_corrections),
    )
    group_sizes = compute_group_sizes(
        player_filter(tables.raw("raw_stats")), ["player_id"]
    )
    rebuilt = with_features(
        join_players(
            repartition_by_keys(
                games.drop("correction_id"), ["player_id"], group_sizes
            ),
            players,
        )
    )
    changes = write_changes(table, table.read(player_filter), rebuilt)
    write_json(spark, checkpoint_path, tables.games_digest)
    report_columns = ["fantasy_points", *NUMERIC_FEATURES]
    return changes.filter(corrections.is_material_change(report_columns)).select(
        *GAME_KEY, "change_type", *[f"new.{column}" for column in report_columns]
    )


def write_changes(
    table: KeyedTable, stored: DataFrame, rebuilt: DataFrame
) -> DataFrame:
    """Upsert and delete rows so the table's ``stored`` rows match ``rebuilt``, and return the ``diff_tables`` result."""
    changes = materialize(corrections.diff_tables(stored, rebuilt, table.keys))
    if not changes.isEmpty():
        upserts = (
            changes.filter("new IS NOT NULL")
            .select(*table.keys, "new.*")
            .select(*stored.columns)
        )
        table.upsert(upserts, touched=changes.filter("new IS NULL"))
    return changes


def reconcile_points(
    spark: SparkSession,
    input_dir: str,
    *,
    provider_points: DataFrame,
    seasons: Sequence[int] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate the loader and scoring weights against the provider's per-game ``fantasy_points_ppr``, by season.

    In strict mode, raises ``DataQualityError`` if a season fails or if no games could be compared.
    """
    differences = corrections.compute_point_differences(
        Tables(spark, input_dir, seasons=seasons).player_week, provider_points
    )
    summary = corrections.reconciliation_summary(differences)
    if strict:
        summary = materialize(summary)
        if summary.isEmpty():
            raise DataQualityError(
                "no game could be compared with the provider's points"
            )
        require_no_violations(
            summary.filter("NOT passed"), "points disagree with the provider's"
        )
    return summary


def list_point_mismatches(
    spark: SparkSession,
    input_dir: str,
    *,
    provider_points: DataFrame,
    seasons: Sequence[int] | None = None,
) -> DataFrame:
    """List the games that fail ``reconcile_points``, for follow-up."""
    differences = corrections.compute_point_differences(
        Tables(spark, input_dir, seasons=seasons).player_week, provider_points
    )
    return corrections.find_mismatched_games(differences)
