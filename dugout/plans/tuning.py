"""One journalled search over the settings of all three forecast models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from dugout.config import run_path, stored
from dugout.models import availability as avm
from dugout.models import batters_faced as bfm
from dugout.models import plate_appearances as pam
from dugout.models import presets
from dugout.models.gbt import GBTParams, fit_gbt
from dugout.models.journal import Trial, TrialJournal
from dugout.models.tuning import choose_round, fold_curves, mean_curve, stopped_curve, training_rows, with_folds
from dugout.plans import availability as avp
from dugout.plans import forecasts as fc
from dugout.sources.catalogue import feed_version

FOLDS = 5
PATIENCE = 10


def forecast_trials(spark: SparkSession, data_dir: str, settings: Mapping[str, Sequence[GBTParams]]) -> list[Trial]:
    """The trials of each model in ``settings``, on the rows, features and labels of its forecast job.

    Games missed and plate appearances are scored by the mean error of five folds, the latter on the log scale with
    training that stops ten rounds after the last gain. Batters faced are scored on the held-out rows in their own unit.
    """
    version = feed_version(spark, data_dir).mark

    def games_missed():
        rows = stored(with_folds(avp.availability_features(spark, data_dir), ["batter"], FOLDS, avm.FOLD_SEED), "tuning_games_missed")

        def evaluate(params: GBTParams) -> tuple[int, float]:
            with training_rows(rows, ["batter"]) as data:
                curve, _ = mean_curve(fold_curves(data, avm.FEATURES, avm.LABEL, params, FOLDS))
            return params.rounds, curve[-1] if curve else float("nan")

        return evaluate

    def plate_appearances():
        stage = fc.plate_appearance_stage(spark, data_dir)

        def evaluate(params: GBTParams) -> tuple[int, float]:
            with training_rows(stage.training(FOLDS), ["batter"]) as data:
                curve, _ = stopped_curve(data, stage.features, pam.LOG_LABEL, params, FOLDS, PATIENCE)
            return choose_round(curve, PATIENCE) if curve else (params.rounds, float("nan"))

        return evaluate

    def batters_faced():
        split = stored(bfm.split_rows(fc.training_frame(spark, data_dir)), "tuning_batters_faced")

        def evaluate(params: GBTParams) -> tuple[int, float]:
            with training_rows(split.where("in_train"), bfm.KEYS) as data:
                model = fit_gbt(data, bfm.FEATURES, bfm.LOG_LABEL, params, "sample_weight", True)
            return params.rounds, bfm.held_out_rmse(model, split.where("not in_train"))

        return evaluate

    jobs = {"games_missed": games_missed, "plate_appearances": plate_appearances, "batters_faced": batters_faced}
    trials = []
    for model, points in settings.items():
        evaluate = jobs[model]()
        trials += [Trial(model, i, params, evaluate, version) for i, params in enumerate(points, start=1)]
    return trials


def tune_forecasts(
    spark: SparkSession, data_dir: str, settings: Mapping[str, Sequence[GBTParams]] | None = None, folder: str | None = None
) -> DataFrame:
    """Tune all three models in two sittings that share a journal; the second fits only what the first left.

    ``settings`` lists the trials of each model, a few by default; ``presets.full_searches`` has the whole spaces. A
    ``folder`` keeps the journal for later sessions: a search stopped at any point goes on where it ended. The
    chosen settings of each model are written beside the trials.
    """
    trials = forecast_trials(spark, data_dir, settings or presets.compact_searches())
    journal = TrialJournal(spark, folder or run_path(spark, "tuning_journal"))
    journal.run(trials, limit=len(trials) // 2)
    journal.run(trials)
    results = stored(journal.results(trials), "tuning_trials")
    stored(results.where("chosen").select("model", "settings", "rounds", "rmse"), "chosen_settings")
    return results.select("model", "trial", "rounds", "rmse", "chosen", "completions")
