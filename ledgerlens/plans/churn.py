"""Churn modelling jobs over ``subscribers``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import churn as M
from ledgerlens.operators.survival import hazard_ratios, survival_curves
from ledgerlens.session import run_folder
from ledgerlens.sources.catalog import save_tables
from ledgerlens.sources.snapshots import latest, new_snapshot, publish
from ledgerlens.sources.tables import read_table


def _subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscribers")


def churn_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, missing cells, duplicate ids and churn rate of the subscriber table."""
    return M.dataset_summary(_subscribers(spark, data_dir))


def churn_rate_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per contract, internet service and payment method value."""
    return M.churn_rate_by(_subscribers(spark, data_dir))


def tenure_histogram_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenure histogram (24 bins) of churned and retained subscribers."""
    return M.histogram_by_class(_subscribers(spark, data_dir))


def churn_rate_by_tenure_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per tenure bucket."""
    return M.churn_rate_by_bucket(_subscribers(spark, data_dir))


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows with their split, frozen for the passes that follow."""
    return M.stratified_split(_subscribers(spark, data_dir)).checkpoint()


def _train(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "train")


def _test(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "test")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per class in the training and test split."""
    return M.split_counts(_split(spark, data_dir))


def feature_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean and deviation of the numeric features."""
    return M.standardizer(_train(_split(spark, data_dir)))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator features learned from the training rows."""
    return M.one_hot_levels(_train(_split(spark, data_dir)))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights of the training rows."""
    return M.class_weights(_train(_split(spark, data_dir)))


@dataclass
class Fitted:
    split: DataFrame
    model: M.ChurnModel
    scored: DataFrame


def fit_and_score(spark: SparkSession, data_dir: str) -> Fitted:
    """Split, fit on the training rows, and score the test rows."""
    split = _split(spark, data_dir)
    model = M.fit_churn_model(_train(split))
    return Fitted(split, model, M.score(model, _test(split)))


def churn_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the weighted, L2-penalised logistic churn model."""
    return fit_and_score(spark, data_dir).model.coefficient_frame(spark)


def churn_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability and predicted class for every test row."""
    return fit_and_score(spark, data_dir).scored


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted churn on the test rows."""
    return M.confusion_matrix(fit_and_score(spark, data_dir).scored)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy and averages."""
    return M.classification_report(confusion_matrix(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the model on the test rows."""
    return M.roc_curve(fit_and_score(spark, data_dir).scored)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve on the test rows."""
    return M.roc_auc(fit_and_score(spark, data_dir).scored)


def churn_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient and odds ratio per feature."""
    return M.odds_ratios(churn_logistic_fit(spark, data_dir))


def top_churn_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five features that raise churn most and the five that lower it most."""
    return M.top_drivers(churn_odds_ratios(spark, data_dir), k=5)


def extreme_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six lowest and six highest coefficients, for the drivers chart."""
    return M.extreme_drivers(churn_odds_ratios(spark, data_dir), k=6)


def churn_model_training(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole churn job: summary, split, fit, score, evaluate, explain.

    The dataset summary, the drivers table, the confusion matrix and the
    classification report are written as Parquet, next to the ``model`` that
    ``score_subscribers`` reads, in a new snapshot of ``out_dir`` (default: a
    fresh folder under the session's shared checkpoint folder), which replaces
    the one before; the returned row summarises the run.
    """
    out = new_snapshot(spark, out_dir or run_folder(spark, "churn_model_training"))
    f = fit_and_score(spark, data_dir)
    scored = f.scored.persist(StorageLevel.MEMORY_AND_DISK)
    M.dataset_summary(_subscribers(spark, data_dir)).write.parquet(f"{out}/summary")
    f.model.save(spark, f"{out}/model")
    drivers = M.odds_ratios(f.model.coefficient_frame(spark))
    confusion = M.confusion_matrix(scored)
    report = M.classification_report(confusion)
    drivers.write.parquet(f"{out}/drivers")
    confusion.write.parquet(f"{out}/confusion_matrix")
    report.write.parquet(f"{out}/classification_report")
    publish(spark, out)
    rep = {r.class_label: r for r in spark.read.parquet(f"{out}/classification_report").collect()}
    auc = M.roc_auc(scored).first().roc_auc
    sizes = f.split.groupBy("split").count().collect()
    n = {r["split"]: r["count"] for r in sizes}
    scored.unpersist()
    row = [(sum(n.values()), n.get("train", 0), n.get("test", 0), auc,
            rep["accuracy"].f1, rep["Churned"].recall)]
    return spark.createDataFrame(row, "rows bigint, train_rows bigint, test_rows bigint, "
                                      "roc_auc double, accuracy double, churn_recall double")


def score_subscribers(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Churn probability of every subscriber, labelled or not, under the last model trained to ``model_dir``."""
    return M.predict(M.ChurnModel.load(spark, f"{latest(spark, model_dir)}/model"), _subscribers(spark, data_dir)).select(
        "customer_id", "probability", "prediction")


def _active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers who haven't churned, each once."""
    return _subscribers(spark, data_dir).where(~F.col("churn").eqNullSafe("Yes")).dropDuplicates(["customer_id"])


def saved_churn_model_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the model once, store it as table ``churn_model``, and score active subscribers with what is stored.

    A subscriber is active unless ``churn`` is exactly ``Yes``.  The name
    points to the latest model; files of earlier ones stay below ``out_dir``.
    """
    model = M.fit_churn_model(_train(_split(spark, data_dir)))
    save_tables(spark, {"churn_model": model.to_frame(spark)}, out_dir or run_folder(spark, "churn_model"))
    return M.predict(M.ChurnModel.from_frame(spark.table("churn_model")), _active(spark, data_dir)).select(
        "customer_id", "probability", "prediction")


def subscriber_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of subscribers still there after each month of tenure, per contract."""
    once = M.with_label(_subscribers(spark, data_dir)).dropDuplicates(["customer_id"])
    return survival_curves(once.withColumn("left", F.col("churn_flag") == 1), "contract", "tenure_months", "left")


def churn_hazard_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """What makes subscribers leave sooner: the hazard ratio of each feature, from how long everyone stayed."""
    once = M.with_label(_subscribers(spark, data_dir)).dropDuplicates(["customer_id"]).withColumn("left", F.col("churn_flag") == 1)
    once = once.checkpoint()
    return hazard_ratios(once, M.hazard_features(once), "tenure_months", "left")


def retention_scenarios(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """How far each retention offer would lower the churn risk of active subscribers, and the charges at stake.

    Uses the last model trained to ``model_dir``; without one, a model is fitted first.
    """
    model = (M.ChurnModel.load(spark, f"{latest(spark, model_dir)}/model") if model_dir
             else M.fit_churn_model(_train(_split(spark, data_dir))))
    return M.retention_scenarios(model, _active(spark, data_dir))
