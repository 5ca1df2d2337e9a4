"""Editor activity: profiles, inter-event gaps, sessions, domain overlap and retention."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from foliowatch.analytics import editors
from foliowatch.jobs.reports import refresh_editor_profiles, write_editor_profiles
from foliowatch.models.segments import segment_editors
from foliowatch.plans._runs import run_backlog
from foliowatch.schemas import EDITOR_PATTERNS
from foliowatch.sources.tables import read_table
from foliowatch.streaming.novelty import newcomer_notices, start_newcomer_notices
from foliowatch.streaming.sessions import read_editor_sessions, start_editor_sessions
from foliowatch.workspace import Workspace


def editor_behavior_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every editor with at least five pages: creation rate, domains, active hours and primary domain."""
    workspace = Workspace.scratch(spark)
    write_editor_profiles(workspace, read_table(spark, data_dir, "page_events"))
    return workspace.table(EDITOR_PATTERNS).read()


def editor_patterns_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write profiles from historical events, then refresh only the editors affected by the live stream."""
    workspace = Workspace.scratch(spark)
    history = read_table(spark, data_dir, "page_events")
    write_editor_profiles(workspace, history)
    return refresh_editor_profiles(
        workspace, history, read_table(spark, data_dir, "page_creations")
    )


def editor_page_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored page's time since the account's previous page, for inspecting individual editing runs."""
    return editors.compute_page_gaps(read_table(spark, data_dir, "page_events"))


def editor_gap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each editor's distribution of inter-event gaps to distinguish automated from human activity."""
    return editors.compute_gap_stats(read_table(spark, data_dir, "page_events"))


def domain_editor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many human editors each pair of domains shares."""
    return editors.compute_domain_overlap(read_table(spark, data_dir, "page_events"))


def editor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for daily cohorts of newly seen human editors."""
    return editors.retention(read_table(spark, data_dir, "page_events"))


def editor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the editor profiles into five behaviour segments."""
    return segment_editors(
        editors.build_editor_profiles(read_table(spark, data_dir, "page_events"))
    )


def stream_editor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's live page events, splitting on inactivity gaps of more than 30 minutes."""
    return read_editor_sessions(run_backlog(spark, data_dir, start_editor_sessions))


def stream_first_time_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the live stream with historical events and report each account's first page on a domain."""
    job = partial(
        start_newcomer_notices, history=read_table(spark, data_dir, "page_events")
    )
    return newcomer_notices(run_backlog(spark, data_dir, job)).read()
