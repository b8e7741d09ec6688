"""The saved forecast models opened up: their trees, what each feature weighs, and why a batter got a forecast."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.config import stored
from dugout.models.trees import explain_predictions, split_totals, tree_nodes
from dugout.plans import forecasts as fc


def model_paths(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Where the three forecast jobs saved their models, by name."""
    stages = fc.plate_appearances_job(spark, data_dir).model_paths
    return {
        "games_missed": fc.availability_job(spark, data_dir).model_path,
        **{f"pa_stage_{k}": path for k, path in enumerate(stages, start=1)},
        "batters_faced": fc.batters_faced_job(spark, data_dir).model_path,
    }


def forecast_model_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every split and leaf of the saved forecast models.

    Gain share, rows covered and number of splits per model and feature are written beside them.
    """
    parts = [tree_nodes(spark, path).withColumn("model", F.lit(name)) for name, path in model_paths(spark, data_dir).items()]
    feature = F.when(F.col("feature") == "season_flag", "is_season_level").otherwise(F.col("feature"))
    nodes = stored(reduce(DataFrame.unionByName, parts).withColumn("feature", feature), "forecast_model_trees")
    stored(split_totals(nodes, ["model"]), "forecast_model_splits")
    return nodes.select(
        "model", "tree", "node", "feature", "missing_flag", "threshold", "training_rows", "gain", "value", "weight"
    )


def forecast_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every feature raised or lowered each batter's plate-appearance forecast, on the log scale."""
    path = fc.plate_appearances_job(spark, data_dir).model_paths[-1]
    rows = fc.plate_appearance_stage(spark, data_dir).rows
    return stored(explain_predictions(spark, path, rows, "batter"), "forecast_explanations")
