"""Named queries over a folder of snapshot tables.

Each function takes ``(spark, folder)``, where ``folder`` holds
``follows.parquet``, ``accounts.parquet``, ``follow_events.parquet`` and
``edge_lines.parquet``, and returns a DataFrame.  They bind the operators of
this package to those tables with the default parameters a data team would
run; the operators themselves take DataFrames and parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeflow.operators import degrees, edges as E
from edgeflow.sources import tables as T


def _edges(spark: SparkSession, folder: str) -> DataFrame:
    return T.follow_edges(spark, folder)


# --- degrees -----------------------------------------------------------------

def follower_count(spark: SparkSession, folder: str) -> DataFrame:
    return degrees.follower_count(_edges(spark, folder))


def following_count(spark: SparkSession, folder: str) -> DataFrame:
    return degrees.following_count(_edges(spark, folder))


def degree_table(spark: SparkSession, folder: str) -> DataFrame:
    return degrees.degree_table(_edges(spark, folder))


def follower_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return degrees.follower_count_histogram(_edges(spark, folder))


def top_followed_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return degrees.top_followed_accounts(_edges(spark, folder), T.accounts(spark, folder, ["account_id", "handle"]))


# --- edge and vertex views ---------------------------------------------------

def graph_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return E.vertices(_edges(spark, folder))


def dangling_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return E.dangling_vertices(_edges(spark, folder))


def vertices_without_followers(spark: SparkSession, folder: str) -> DataFrame:
    return E.vertices_without_followers(_edges(spark, folder))


def adjacency_list(spark: SparkSession, folder: str) -> DataFrame:
    return E.adjacency_list(_edges(spark, folder))


def distinct_sources(spark: SparkSession, folder: str) -> DataFrame:
    return E.distinct_sources(_edges(spark, folder))


def capped_subgraph(spark: SparkSession, folder: str, max_id: int = 65_000) -> DataFrame:
    return E.filter_max_id(_edges(spark, folder), max_id)


def reversed_edges(spark: SparkSession, folder: str) -> DataFrame:
    return E.reverse_edges(_edges(spark, folder))


def edge_multiplicity(spark: SparkSession, folder: str) -> DataFrame:
    return E.edge_multiplicity(T.follows(spark, folder, ["src", "dst", "followed_at"]))


def self_follows(spark: SparkSession, folder: str) -> DataFrame:
    return E.self_follows(_edges(spark, folder))


def edge_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return E.edge_quality_report(T.follows(spark, folder), T.accounts(spark, folder, ["account_id"]))


def orphan_edges(spark: SparkSession, folder: str) -> DataFrame:
    return E.orphan_edges(T.follows(spark, folder), T.accounts(spark, folder, ["account_id"]))


def mutual_follows(spark: SparkSession, folder: str) -> DataFrame:
    return E.mutual_follows(_edges(spark, folder))


def reciprocity(spark: SparkSession, folder: str) -> DataFrame:
    return E.reciprocity(_edges(spark, folder))


def new_follows_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return E.new_follows_per_month(T.follows(spark, folder, ["src", "dst", "followed_at"]))


def follows_text_export(spark: SparkSession, folder: str) -> DataFrame:
    """Exports the snapshot as text lines into a fresh folder and returns what was written."""
    from edgeflow.plans.durable import fresh_output_dir
    from edgeflow.sources.edge_files import write_edges_text

    out = fresh_output_dir(spark, "follows_text")
    write_edges_text(_edges(spark, folder), out)
    return spark.read.text(out).select(F.col("value"))


# --- durable stores for iterative queries ------------------------------------

def _store(spark: SparkSession, folder: str, name: str, **params):
    """Round store keyed by the query, its parameters and the identity of its input files."""
    from edgeflow.plans.durable import RoundStore, input_fingerprint

    fp = input_fingerprint(spark, T.table_path(folder, "follows"))
    return RoundStore.for_job(spark, name, input=fp, **params)


# --- closed walks and two-hop paths ------------------------------------------


# --- shortest paths -----------------------------------------------------------

SOURCES = (1, 2)
MAX_HOPS = 10
WIDE_COLUMNS = {"d1": 1, "d2": 2}
LABELS = {"d1": "D1", "d2": "D2"}


def _distances(spark: SparkSession, folder: str, sources=SOURCES, max_hops: int | None = MAX_HOPS) -> DataFrame:
    from edgeflow.operators import paths

    store = _store(spark, folder, "shortest_paths", sources=sorted(set(sources)), max_hops=max_hops)
    return paths.shortest_paths(_edges(spark, folder), sources, max_hops, store)


def seed_distances(spark: SparkSession, folder: str, sources=SOURCES) -> DataFrame:
    from edgeflow.operators import paths

    return paths.seed_distances(_edges(spark, folder), sources)


def expand_distances(spark: SparkSession, folder: str, sources=SOURCES) -> DataFrame:
    from edgeflow.operators import paths

    e = _edges(spark, folder)
    return paths.expand_distances(paths.seed_distances(e, sources), e)


def merge_distances_one_round(spark: SparkSession, folder: str, sources=SOURCES) -> DataFrame:
    from edgeflow.operators import paths

    e = _edges(spark, folder)
    seeds = paths.seed_distances(e, sources)
    return paths.merge_distances(seeds, paths.expand_distances(seeds, e))


def shortest_paths(spark: SparkSession, folder: str) -> DataFrame:
    return _distances(spark, folder)


def shortest_paths_unbounded(spark: SparkSession, folder: str) -> DataFrame:
    return _distances(spark, folder, max_hops=None)


def distance_table(spark: SparkSession, folder: str) -> DataFrame:
    from edgeflow.operators import paths

    return paths.distance_table(_distances(spark, folder), E.vertices(_edges(spark, folder)), WIDE_COLUMNS)


def labelled_distances(spark: SparkSession, folder: str) -> DataFrame:
    from edgeflow.operators import paths

    return paths.labelled_distances(distance_table(spark, folder), LABELS)


def max_distance(spark: SparkSession, folder: str) -> DataFrame:
    from edgeflow.operators import paths

    return paths.max_distance(_distances(spark, folder), SOURCES)


def distance_distribution(spark: SparkSession, folder: str) -> DataFrame:
    from edgeflow.operators import paths

    return paths.distance_distribution(_distances(spark, folder))


def reached_counts(spark: SparkSession, folder: str) -> DataFrame:
    from edgeflow.operators import paths

    return paths.reached_counts(_distances(spark, folder), SOURCES)


# --- components ---------------------------------------------------------------

def weakly_connected_components(spark: SparkSession, folder: str) -> DataFrame:
    from edgeflow.operators import components

    return components.weakly_connected_components(_edges(spark, folder), _store(spark, folder, "wcc"))


def strongly_connected_components(spark: SparkSession, folder: str) -> DataFrame:
    from edgeflow.operators import reachability

    return reachability.strongly_connected_components(_edges(spark, folder))


def earliest_reach(spark: SparkSession, folder: str) -> DataFrame:
    """When each account first came within reach of the sources, along follows made one after another."""
    from edgeflow.operators import reachability

    return reachability.earliest_reach(T.follows(spark, folder, ["src", "dst", "followed_at"]), SOURCES)


# --- ranks --------------------------------------------------------------------

ROUNDS = 10


# --- raw edge files -----------------------------------------------------------

def parse_edge_lines(spark: SparkSession, folder: str) -> DataFrame:
    from edgeflow.sources import edge_files as EF

    return EF.parse_lines(T.edge_lines(spark, folder), csv=False)


def parse_edge_csv(spark: SparkSession, folder: str) -> DataFrame:
    from edgeflow.sources import edge_files as EF

    return EF.parse_lines(T.edge_lines(spark, folder), csv=True)


def malformed_edge_lines(spark: SparkSession, folder: str) -> DataFrame:
    from edgeflow.sources import edge_files as EF

    return EF.malformed_lines(T.edge_lines(spark, folder), csv=True)


def _run_text_job(spark: SparkSession, folder: str, name: str, job, **kw) -> str:
    from edgeflow.plans.durable import fresh_output_dir

    out = fresh_output_dir(spark, name)
    job(spark, T.table_path(folder, "edge_lines"), out, **kw)
    return out


def incremental_edge_ingest(spark: SparkSession, folder: str, steps: int = 4) -> DataFrame:
    """Ingests the raw files in ``steps`` runs cut at quantiles of ``arrived_at``, then everything left."""
    from edgeflow.plans.durable import fresh_output_dir
    from edgeflow.sources.ingest import EdgeIngest

    lines = T.edge_lines(spark, folder)
    ingest = EdgeIngest(spark, fresh_output_dir(spark, "edge_ingest"))
    micros = F.unix_micros(F.col("arrived_at").cast("timestamp")).cast("double")
    probs = [i / steps for i in range(1, steps)]
    for c in lines.select(micros.alias("t")).approxQuantile("t", probs, 0.01):
        ingest.run(lines, as_of=F.timestamp_micros(F.lit(int(c))).cast("timestamp_ntz"))
    ingest.run(lines)
    return ingest.edges()


# --- event feed ---------------------------------------------------------------

def follower_count_strategies(spark: SparkSession, folder: str) -> DataFrame:
    """Five ways of counting followers side by side."""
    return degrees.follower_count_strategies(_edges(spark, folder))


def ingest_quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Valid, blank and malformed lines per raw file after an ingest of all files."""
    from edgeflow.plans.durable import fresh_output_dir
    from edgeflow.sources.ingest import EdgeIngest

    lines = T.edge_lines(spark, folder)
    ingest = EdgeIngest(spark, fresh_output_dir(spark, "edge_ingest"))
    ingest.run(lines)
    return ingest.file_report(lines)


def _follow_table(spark: SparkSession, folder: str, name: str) -> str:
    """Where a follow table over this snapshot is kept."""
    from edgeflow.plans.durable import checkpoint_root, input_fingerprint, job_key

    key = job_key(name, snapshot=input_fingerprint(spark, T.table_path(folder, "follows")))
    return f"{checkpoint_root(spark)}/tables/{key}"


def friend_communities(spark: SparkSession, folder: str) -> DataFrame:
    from edgeflow.operators import communities

    return communities.friend_communities(_edges(spark, folder))


# --- streaming over the event feed -------------------------------------------

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    from edgeflow.plans.durable import fresh_output_dir

    base = fresh_output_dir(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


# --- sketches, neighbourhoods and learned scores ------------------------------


def _with_metrics(scores: DataFrame, auc: float | None, name: str) -> DataFrame:
    """Write scores with a ``metrics`` table beside them, print the held-out figure and return the scores."""
    from edgeflow.plans.durable import fresh_output_dir

    spark, out = scores.sparkSession, fresh_output_dir(scores.sparkSession, name)
    scores.write.parquet(f"{out}/scores")
    spark.createDataFrame([("held_out_area_under_roc", auc)], "metric string, value double").write.parquet(f"{out}/metrics")
    print(f"{name}: held-out area under the ROC curve {auc}, written to {out}/metrics")
    return spark.read.parquet(f"{out}/scores")


def suspended_account_scoring(spark: SparkSession, folder: str) -> DataFrame:
    from edgeflow.operators import scoring

    scores, auc = scoring.suspended_account_scoring(T.accounts(spark, folder), T.follows(spark, folder, ["src", "dst"]))
    return _with_metrics(scores, auc, "suspended_account_scoring")


def follow_back_prediction(spark: SparkSession, folder: str) -> DataFrame:
    from edgeflow.operators import scoring

    scores, auc = scoring.follow_back_prediction(
        T.follows(spark, folder, ["src", "dst"]), T.follow_events(spark, folder), T.accounts(spark, folder)
    )
    return _with_metrics(scores, auc, "follow_back_prediction")
