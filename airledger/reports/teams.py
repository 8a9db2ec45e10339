"""Reports on team names: unmatched names, alias suggestions and the structure of the alias graph."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.names import accepts_sport, has_team_separator, sides
from airledger.operators.aliases import route_to_groups, get_valid_aliases
from airledger.operators.graphs import (
    symmetrize_edges,
    connected_components,
    distances_to_seeds,
)
from airledger.operators.joins import join_on
from airledger.operators.projection import compute_once
from airledger.operators.ranking import top_n_per_group, with_row_number
from airledger.operators.similar_texts import find_similar_texts
from airledger.sources.inputs import InputTables
from airledger.sources.scratch import materialize

SUGGESTIONS_PER_NAME = 3


def find_unmatched_names(
    routed_listings: DataFrame, team_aliases: DataFrame
) -> DataFrame:
    """Return each group's team names that have no alias target, with their listing and channel counts."""
    target_counts = team_aliases.groupBy("grp", F.col("source_name").alias("name")).agg(
        F.count("target_name").alias("targets")
    )
    return (
        routed_listings.filter("away_name IS NOT NULL")
        .selectExpr(
            "grp",
            "channel",
            "snapshot_date",
            "explode(array_distinct(array(home_name, away_name))) AS name",
        )
        .groupBy("grp", "name")
        .agg(
            F.count("*").alias("listings"),
            F.count_distinct("channel").alias("channels"),
            F.min("snapshot_date").alias("first_seen"),
            F.max("snapshot_date").alias("last_seen"),
        )
        .transform(join_on, target_counts, ["grp", "name"], "left")
        .filter("targets IS NULL OR targets = 0")
        .withColumn("blank_alias", F.isnotnull("targets"))
        .drop("targets")
    )


def suggest_targets(
    names: DataFrame, team_aliases: DataFrame, limit: int = SUGGESTIONS_PER_NAME
) -> DataFrame:
    """Suggest the closest targets per ``grp`` and ``name``, from aliases within edit distance 2, ignoring case."""

    def normalize_text(column: str) -> Column:
        return F.lower(F.trim(column)).alias("text")

    names = materialize(
        names.select(F.col("grp").alias("scope"), "name", normalize_text("name"))
    )
    normalized_aliases = get_valid_aliases(team_aliases).select(
        F.col("grp").alias("scope"), "target_name", normalize_text("source_name")
    )
    distances = (
        find_similar_texts(names, normalized_aliases)
        .join(
            normalized_aliases.withColumnRenamed("text", "near_text"),
            ["scope", "near_text"],
        )
        .groupBy("scope", "text", "target_name")
        .agg(F.min("distance").alias("distance"))
    )
    suggestions = top_n_per_group(
        distances, ["scope", "text"], ["distance", "target_name"], limit, "choice"
    )
    return join_on(names, suggestions, ["scope", "text"]).selectExpr(
        "scope AS grp", "name", "choice", "target_name", "distance"
    )


def _build_alias_edges(team_aliases: DataFrame) -> DataFrame:
    return get_valid_aliases(team_aliases).selectExpr(
        "struct(grp, source_name AS name) AS node",
        "struct(grp, target_name AS name) AS other",
    )


def find_identity_clusters(team_aliases: DataFrame) -> DataFrame:
    """Assign each name in a group to its connected component in the undirected alias graph."""
    names = (
        team_aliases.selectExpr(
            "grp",
            "stack(2, source_name, false, target_name, true) AS (name, is_target)",
        )
        .filter("name IS NOT NULL")
        .groupBy(F.struct("grp", "name").alias("node"))
        .agg(F.bool_or("is_target").alias("is_target"))
    )
    members = names.join(
        connected_components(_build_alias_edges(team_aliases)), "node", "left"
    )
    members = materialize(
        members.selectExpr(
            "node.*", "is_target", "coalesce(component, node).name AS component"
        )
    )
    clusters = members.groupBy("component", "grp").agg(
        F.min("name").alias("cluster_name"),
        F.count("*").alias("cluster_size"),
        F.count_if("is_target").alias("cluster_targets"),
    )
    return join_on(members, clusters, ["grp", "component"]).drop(
        "component", "is_target"
    )


def resolve_alias_chains(team_aliases: DataFrame) -> DataFrame:
    """Resolve each source name transitively to all its final names, or null if it leads only to cycles."""
    edges = materialize(_build_alias_edges(team_aliases))
    terminal_nodes = edges.select("other").subtract(
        edges.filter("node != other").select("node")
    )
    distances = distances_to_seeds(
        edges, terminal_nodes.selectExpr("other AS node", "other.name AS label")
    )
    sources = edges.select("node").distinct().join(distances, "node", "left")
    return sources.selectExpr(
        "node.grp", "node.name AS source_name", "label AS final_name", "hops"
    )


def infer_groups_from_opponents(
    listings: DataFrame, team_aliases: DataFrame
) -> DataFrame:
    """Assign each team unknown to all groups the group of the nearest known team in the opponent graph."""
    matches = compute_once(
        listings.filter("sport IS NOT NULL").select("sport", "teams").distinct(),
        **sides(F.col("teams"))
    )
    opponent_edges = materialize(
        matches.filter("away_name IS NOT NULL").selectExpr(
            "struct(trim(home_name) AS name, sport) AS node",
            "struct(trim(away_name) AS name, sport) AS other",
        )
    )
    teams = opponent_edges.selectExpr("explode(array(node, other)) AS node").distinct()
    join_condition = F.expr("node.name = source_name") & accepts_sport(
        F.col("grp"), F.col("node.sport")
    )
    teams = materialize(
        teams.join(
            get_valid_aliases(team_aliases).hint("merge"), join_condition, "left"
        )
        .groupBy("node")
        .agg(F.min("grp").alias("label"))
    )
    unknown_teams = teams.filter("label IS NULL").select("node")

    edges = symmetrize_edges(opponent_edges).join(
        unknown_teams.hint("merge"), "node", "left_semi"
    )
    distances = distances_to_seeds(
        edges, teams.filter("label IS NOT NULL"), nearest_only=True
    )
    inferred_groups = unknown_teams.join(distances.hint("merge"), "node", "left")
    return inferred_groups.selectExpr("node.sport", "node.name", "label AS grp", "hops")


def find_all_unmatched_names(inputs: InputTables) -> DataFrame:
    matches = inputs.listings().filter(has_team_separator(F.col("teams")))
    return find_unmatched_names(
        route_to_groups(matches, inputs["comp_aliases"]), inputs["team_aliases"]
    )


def unmatched_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report team names without a valid alias, ranked within each group by the number of tracked listings affected."""
    names = find_all_unmatched_names(InputTables(spark, data_dir))
    return with_row_number(
        names, ["grp"], [F.desc("listings"), "name"], "priority", start=1
    )


def suggest_team_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to three canonical teams for each unmatched name within edit distance 2 of a known alias."""
    inputs = InputTables(spark, data_dir)
    return suggest_targets(find_all_unmatched_names(inputs), inputs["team_aliases"])


def team_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster names connected by aliases. Multiple targets in a cluster indicate a duplicate team or a shared name."""
    return find_identity_clusters(InputTables(spark, data_dir)["team_aliases"])


def follow_alias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten team alias chains so that each source name maps to its final names, and expose cycles."""
    return resolve_alias_chains(InputTables(spark, data_dir)["team_aliases"])


def infer_team_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a likely group for every unknown team name from its opponents."""
    inputs = InputTables(spark, data_dir)
    return infer_groups_from_opponents(inputs["raw_listings"], inputs["team_aliases"])
