"""Subscriber churn: profiling, a reproducible split, a weighted logistic model
and its evaluation.

Scale notes.  Only small things reach the driver: two class counts, the
feature means and deviations, the category levels and the fitted
coefficients.  The split cuts each class at one value of a hash of the customer
id, found from counts without sorting.  The model
is fitted by Newton steps, one pass over the rows each.  Scoring is a Column expression built
from the coefficients, and ROC/AUC use distributed running sums over the
distinct scores.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.newton import minimise
from ledgerlens.operators.ordering import asc, desc, with_position, with_running_totals
from ledgerlens.operators.selection import cut_rows

NUMERIC = ("tenure_months", "monthly_charges", "total_charges", "senior_citizen")
CATEGORICAL = ("partner", "dependents", "contract", "internet_service", "online_security",
               "tech_support", "paperless_billing", "payment_method")
DIMENSIONS = ("contract", "internet_service", "payment_method")
MISSING_LEVEL = "missing"
SPLIT_SEED = 42

# Tenure buckets: right-closed (lo, hi] ranges with their labels.
TENURE_EDGES = (0, 6, 12, 24, 48, 72)
TENURE_LABELS = ("0-6", "7-12", "13-24", "25-48", "49-72")


def churn_flag(c: Column, positive: str = "Yes") -> Column:
    """1 on an exact match with ``positive``, else 0 (NULL gives 0)."""
    return F.coalesce(c == F.lit(positive), F.lit(False)).cast("int")


def with_label(df: DataFrame, col: str = "churn") -> DataFrame:
    return df.withColumn("churn_flag", churn_flag(F.col(col)))


def dataset_summary(df: DataFrame, key: str = "customer_id") -> DataFrame:
    """Rows, columns (label included), missing cells, duplicate keys, base rate."""
    lab = with_label(df)
    nulls = sum((F.count_if(F.col(c).isNull()) for c in lab.columns), F.lit(0))
    return lab.agg(F.count(F.lit(1)).alias("rows"), nulls.cast("long").alias("missing_cells"),
                   F.count_distinct(F.struct(key)).alias("_keys"),
                   F.avg("churn_flag").cast("double").alias("churn_rate")).select(
        "rows", F.lit(len(lab.columns)).alias("columns"), "missing_cells",
        (F.col("rows") - F.col("_keys")).alias("duplicate_ids"), "churn_rate")


def churn_rate_by(df: DataFrame, dims: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Row count and mean label per non-null value of each dimension."""
    lab = with_label(df)
    stacked = lab.select("churn_flag", F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
        for d in dims])).alias("kv")).select("kv.*", "churn_flag")
    return (stacked.where(F.col("value").isNotNull()).groupBy("dimension", "value")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.avg("churn_flag").cast("double").alias("churn_rate")))


def histogram_by_class(df: DataFrame, col: str = "tenure_months", bins: int = 24) -> DataFrame:
    """Equal-width histogram per label class over the class's own min..max.

    The last bin includes the maximum; a constant class spans +-0.5; empty
    bins appear with count 0 (a spine of bins joined to the counts).
    """
    lab = with_label(df).where(F.col(col).isNotNull())
    bounds = lab.groupBy("churn_flag").agg(F.min(col).cast("double").alias("lo0"),
                                          F.max(col).cast("double").alias("hi0"))
    same = F.col("lo0") == F.col("hi0")
    bounds = bounds.select("churn_flag",
                           F.when(same, F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
                           F.when(same, F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"))
    w = (F.col("hi") - F.col("lo")) / bins
    # bounds has one row per label class (at most two): a proven-small broadcast
    counted = (lab.join(F.broadcast(bounds), "churn_flag")
               .select("churn_flag", F.least(F.floor((F.col(col) - F.col("lo")) * bins / (F.col("hi") - F.col("lo"))) + 1,
                                            F.lit(bins)).cast("int").alias("bin"))
               .groupBy("churn_flag", "bin").agg(F.count(F.lit(1)).alias("count")))
    spine = bounds.select("churn_flag", "lo", "hi",
                          F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return spine.join(counted, ["churn_flag", "bin"], "left").select(
        "churn_flag", "bin", (F.col("lo") + (F.col("bin") - 1) * w).alias("bin_low"),
        F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * w)
        .alias("bin_high"),
        F.coalesce(F.col("count"), F.lit(0)).alias("count"))


def tenure_bucket(c: Column, edges=TENURE_EDGES, labels=TENURE_LABELS) -> tuple[Column, Column]:
    """Right-closed bucket label and its 1-based order; NULL outside the edges."""
    lab, order = None, None
    for i, (lo, hi) in enumerate(zip(edges, edges[1:])):
        cond = (c > lo) & (c <= hi)
        lab = F.when(cond, labels[i]) if lab is None else lab.when(cond, labels[i])
        order = F.when(cond, i + 1) if order is None else order.when(cond, i + 1)
    return lab, order


def churn_rate_by_bucket(df: DataFrame, col: str = "tenure_months") -> DataFrame:
    lab, order = tenure_bucket(F.col(col))
    return (with_label(df).select(lab.alias("bucket"), order.alias("bucket_order"), "churn_flag")
            .where(F.col("bucket").isNotNull()).groupBy("bucket", "bucket_order")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.avg("churn_flag").cast("double").alias("churn_rate")))


# ---------------------------------------------------------------- split

def split_hash(key: Column, seed: int = SPLIT_SEED) -> Column:
    """First 8 hex digits of md5('<seed>:<key>') as an integer."""
    s = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(s), 1, 8), 16, 10).cast("long")


def split_sizes(class_counts: dict[int, int], test_size: float = 0.25) -> dict[int, int]:
    """Test rows per class: ceil(test_size * n) in all, shared by largest remainder.

    Train counts are the floors of the class shares of the training size; if
    they fall one short, the class with the larger fractional part (the
    positive class on a tie) gets the extra training row.
    """
    n = sum(class_counts.values())
    t = math.ceil(test_size * n)
    train_n = n - t
    train = {k: (train_n * v) // n for k, v in class_counts.items()}
    short = train_n - sum(train.values())
    if short > 0:
        frac = sorted(class_counts, key=lambda k: ((train_n * class_counts[k]) % n, k), reverse=True)
        for k in frac[:short]:
            train[k] += 1
    return {k: class_counts[k] - train[k] for k in class_counts}


def stratified_split(df: DataFrame, key: str = "customer_id", test_size: float = 0.25,
                     seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``split`` ('train'/'test') keeping the label's class shares.

    Within each class rows are ordered by ``split_hash(key)`` then ``key``;
    the first test-count rows are test.  The hash at which a class is cut is
    found from counts; only rows with just that hash are put in order.
    """
    hashed = with_label(df).withColumn("_h", split_hash(F.col(key), seed))
    counts = {r["churn_flag"]: r["count"] for r in hashed.groupBy("churn_flag").count().collect()}
    tests = split_sizes(counts, test_size)
    if not counts:
        return hashed.withColumn("split", F.lit("train")).drop("_h")
    # the hash of a NULL key comes first
    hashed = hashed.withColumn("_h", F.coalesce("_h", F.lit(-1)))
    found = cut_rows(hashed, {str(k): ["_h"] for k in tests}, {str(k): [n] if n else [] for k, n in tests.items()},
                     {str(k): f"churn_flag = {k}" for k in tests})
    cut, left = F.lit(-2), F.lit(0)
    for k in tests:
        for (value,), place in found[str(k)]:
            cut = F.when(F.col("churn_flag") == k, value).otherwise(cut)
            left = F.when(F.col("churn_flag") == k, place).otherwise(left)
    place = F.row_number().over(Window.partitionBy("churn_flag").orderBy(key))
    split = lambda test: F.when(test, "test").otherwise("train")
    apart = hashed.where(F.col("_h") != cut).withColumn("split", split(F.col("_h") < cut))
    at_cut = hashed.where(F.col("_h") == cut).withColumn("_place", place).withColumn("split", split(F.col("_place") <= left))
    return apart.unionByName(at_cut.drop("_place")).drop("_h")


def split_counts(split: DataFrame) -> DataFrame:
    return split.groupBy("churn_flag", "split").agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- encoders

@dataclass
class Encoding:
    """Everything learned from the training rows to build features."""

    means: dict[str, float]
    sds: dict[str, float]
    levels: dict[str, list[str]]          # kept levels per categorical column, in order

    def feature_names(self) -> list[str]:
        return list(self.means) + [f"{c}_{lv}" for c, lvs in self.levels.items() for lv in lvs]

    def feature_columns(self) -> list[Column]:
        cols = []
        for c in self.means:
            z = (F.col(c).cast("double") - F.lit(self.means[c])) / F.lit(self.sds[c])
            cols.append(F.coalesce(z, F.lit(0.0)).alias(c))
        for c, lvs in self.levels.items():
            v = F.coalesce(F.col(c).cast("string"), F.lit(MISSING_LEVEL))
            for lv in lvs:
                cols.append((v == F.lit(lv)).cast("double").alias(f"{c}_{lv}"))
        return cols


def standardizer(train: DataFrame, numeric: Sequence[str] = NUMERIC) -> DataFrame:
    """Mean and population deviation per numeric feature (deviation 0 -> 1)."""
    a = train.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in numeric],
                  *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in numeric])
    return a.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"m_{c}").alias("mean"),
                 F.when(F.col(f"s_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"s_{c}")).alias("sd"))
        for c in numeric])).alias("f")).select("f.*")


def one_hot_levels(train: DataFrame, categorical: Sequence[str] = CATEGORICAL) -> DataFrame:
    """Kept indicator levels: training levels sorted by text, NULL as 'missing'
    last, the first level dropped; ``position`` numbers all kept features."""
    stacked = train.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("_ci"), F.lit(c).alias("column_name"),
                 F.col(c).cast("string").alias("level")) for i, c in enumerate(categorical)]))
        .alias("kv")).select("kv.*").distinct()
    ordered = stacked.select("_ci", "column_name",
                             F.coalesce(F.col("level"), F.lit(MISSING_LEVEL)).alias("level"),
                             F.col("level").isNull().alias("_missing"))
    w = Window.partitionBy("column_name").orderBy("_missing", "level")
    kept = ordered.withColumn("_r", F.row_number().over(w)).where(F.col("_r") > 1)
    wp = Window.orderBy("_ci", "_missing", "level")
    return kept.select("column_name", "level",
                       F.concat_ws("_", "column_name", "level").alias("feature"),
                       F.row_number().over(wp).cast("int").alias("position"))


def fit_encoding(train: DataFrame, numeric: Sequence[str] = NUMERIC,
                 categorical: Sequence[str] = CATEGORICAL) -> Encoding:
    """Collect the (small) encoder parameters to the driver."""
    st = standardizer(train, numeric).collect()
    means = {r.feature: r.mean for r in st}
    sds = {r.feature: r.sd for r in st}
    levels: dict[str, list[str]] = {c: [] for c in categorical}
    for r in one_hot_levels(train, categorical).orderBy("position").collect():
        levels[r.column_name].append(r.level)
    return Encoding({c: means[c] for c in numeric}, {c: sds[c] for c in numeric}, levels)


def class_weights(train: DataFrame) -> DataFrame:
    """Balanced weights ``n_train / (2 * n_class)`` per class present."""
    c = train.groupBy("churn_flag").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return c.select("churn_flag", "rows", (total / (2 * F.col("rows"))).cast("double").alias("weight"))


# ---------------------------------------------------------------- model

@dataclass
class ChurnModel:
    encoding: Encoding
    intercept: float
    coefficients: dict[str, float]       # feature name -> coefficient, in feature order

    def logit(self) -> Column:
        feats = self.encoding.feature_columns()
        z = F.lit(self.intercept)
        for col, name in zip(feats, self.encoding.feature_names()):
            z = z + F.lit(self.coefficients[name]) * col
        return z

    def coefficient_frame(self, spark) -> DataFrame:
        rows = [("intercept", self.intercept)] + list(self.coefficients.items())
        return spark.createDataFrame(rows, "feature string, coef double")

    def to_frame(self, spark) -> DataFrame:
        """The model with its encoders as one row of JSON."""
        return spark.createDataFrame([(json.dumps(asdict(self)),)], "value string").coalesce(1)

    def save(self, spark, path: str) -> None:
        """Write the model to the new folder ``path``."""
        self.to_frame(spark).write.text(path)

    @classmethod
    def load(cls, spark, path: str) -> ChurnModel:
        return cls.from_frame(spark.read.text(path))

    @classmethod
    def from_frame(cls, frame: DataFrame) -> ChurnModel:
        saved = json.loads(frame.first().value)
        return cls(Encoding(**saved["encoding"]), saved["intercept"], saved["coefficients"])


def _newton_sums(rows: DataFrame, point: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Weighted log-loss at ``point`` with its gradient and curvature, over all rows in one pass."""
    size = len(point)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + size + size * size)
        for batch in batches:
            x = batch["x"].flatten().to_numpy().reshape(batch.num_rows, size)
            label, weight = batch["label"].to_numpy(), batch["weight"].to_numpy()
            z = x @ point
            p = 1 / (1 + np.exp(-np.clip(z, -700, 700)))
            total[0] += weight @ (np.logaddexp(0, z) - label * z)
            total[1:size + 1] += x.T @ (weight * (p - label))
            total[size + 1:] += ((x * (weight * p * (1 - p))[:, None]).T @ x).ravel()
        yield pa.RecordBatch.from_pydict({"at": np.arange(len(total), dtype=np.int32), "value": total})

    found = np.zeros(1 + size + size * size)
    for at, value in rows.mapInArrow(add_up, "at int, value double").groupBy("at").agg(F.sum("value")).collect():
        found[at] = value
    return found[0], found[1:size + 1], found[size + 1:].reshape(size, size)


def fit_churn_model(train: DataFrame, c: float = 1.0, max_steps: int = 100) -> ChurnModel:
    """Weighted, L2-penalised logistic regression with an unpenalised intercept.

    Minimises ``0.5*|b|^2 + c * sum(w_i * logloss_i)`` with balanced class
    weights by Newton steps.  Each takes one pass, in which every task adds up
    its own rows; a step that makes things worse is halved.  Raises
    ``RuntimeError`` if no optimum is found.
    """
    enc = fit_encoding(train)
    names = enc.feature_names()
    weights = class_weights(train).select("churn_flag", "weight")
    rows = train.join(F.broadcast(weights), "churn_flag").select(
        F.col("churn_flag").cast("double").alias("label"), "weight", F.array(F.lit(1.0), *enc.feature_columns()).alias("x"))
    penalty = np.append(0.0, np.ones(len(names)))

    def evaluate(point: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        loss, slope, curve = _newton_sums(rows, point)
        return c * loss + 0.5 * penalty @ point**2, c * slope + penalty * point, c * curve + np.diag(penalty)

    found = minimise(evaluate, len(names) + 1, max_steps)[0].tolist()
    return ChurnModel(enc, found[0], dict(zip(names, found[1:])))


def predict(model: ChurnModel, df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``df`` with the probability of churn and the predicted class (1 from ``threshold`` up)."""
    return df.withColumn("probability", 1 / (1 + F.exp(-model.logit()))).withColumn(
        "prediction", (F.col("probability") >= threshold).cast("int"))


def score(model: ChurnModel, df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Actual and predicted class of every labelled row."""
    return predict(model, with_label(df), threshold).select(
        "customer_id", "churn_flag", "probability", "prediction")


def hazard_features(df: DataFrame) -> dict[str, Column]:
    """Features of the hazard model: charges per 10 euros, seniority and the indicators of ``df``'s category levels."""
    levels: dict[str, list[str]] = {c: [] for c in CATEGORICAL}
    for r in one_hot_levels(df).orderBy("position").collect():
        levels[r.column_name].append(r.level)
    encoding = Encoding({"monthly_charges": 0.0, "senior_citizen": 0.0}, {"monthly_charges": 10.0, "senior_citizen": 1.0}, levels)
    return dict(zip(encoding.feature_names(), encoding.feature_columns()))


# ---------------------------------------------------------------- retention offers

def _offers() -> dict[str, dict[str, tuple[Column, str]]]:
    """Columns that each offer changes: for whom, and to what."""
    unprotected = (F.col("internet_service") == "Fiber optic") & (
        F.col("tech_support").eqNullSafe("No") | F.col("online_security").eqNullSafe("No"))
    offers = {
        "annual_contract": {"contract": (F.col("contract") == "Month-to-month", "One year")},
        "support_bundle": {"tech_support": (unprotected, "Yes"), "online_security": (unprotected, "Yes")},
        "automatic_payment": {"payment_method": (F.col("payment_method") == "Electronic check", "Bank transfer")},
    }
    return {**offers, "all_offers": {c: change for offer in offers.values() for c, change in offer.items()}}


def retention_scenarios(model: ChurnModel, subscribers: DataFrame) -> DataFrame:
    """Mean churn risk, and monthly charges weighted by it, of those whom each offer changes, without and with it.

    Subscribers are scored as they are and once more per offer that applies
    to them.  An offer that applies to nobody has 0 subscribers and NULLs.
    """
    offers = _offers()
    changed = [c for c in subscribers.columns if any(c in offer for offer in offers.values())]
    scenarios = []
    for name, offer in offers.items():
        values = [F.when(offer[c][0], offer[c][1]).otherwise(F.col(c)).alias(c) if c in offer else F.col(c) for c in changed]
        applies = F.lit(False)
        for condition, _ in offer.values():
            applies = applies | F.coalesce(condition, F.lit(False))
        scenarios.append(F.when(applies, F.struct(F.lit(name).alias("scenario"), *values)))
    before = predict(model, subscribers).withColumnRenamed("probability", "_before")
    others = [c for c in subscribers.columns if c not in changed]
    after = predict(model, before.select(*others, "_before", F.inline(F.array_compact(F.array(*scenarios)))))
    measured = after.groupBy("scenario").agg(
        F.count(F.lit(1)).alias("subscribers"), F.avg("_before").alias("risk_before"), F.avg("probability").alias("risk_after"),
        *[F.sum(F.col("monthly_charges").cast("double") * F.col(p)).alias(name)
          for name, p in (("charges_before", "_before"), ("charges_after", "probability"))])
    names = subscribers.sparkSession.createDataFrame([(name,) for name in offers], "scenario string")
    return names.join(measured, "scenario", "left").fillna(0, ["subscribers"])


# ---------------------------------------------------------------- evaluation

def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Counts of (actual, predicted) with all four cells present."""
    counts = scored.groupBy(F.col("churn_flag").alias("actual"),
                            F.col("prediction").alias("predicted")).agg(
        F.count(F.lit(1)).alias("count"))
    spine = scored.sparkSession.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)],
                                                "actual int, predicted int")
    return spine.join(F.broadcast(counts), ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce(F.col("count"), F.lit(0)).alias("count"))


def classification_report(confusion: DataFrame) -> DataFrame:
    """Per-class precision/recall/F1/support, accuracy, macro and weighted averages."""
    cell = {(a, p): F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p),
                                 F.col("count"))) for a in (0, 1) for p in (0, 1)}
    c = confusion.agg(*[F.coalesce(v, F.lit(0)).alias(f"c{a}{p}") for (a, p), v in cell.items()])

    def safe(num, den):
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    rows = []
    for k, label in ((0, "Retained"), (1, "Churned")):
        o = 1 - k
        tp, fp, fn = F.col(f"c{k}{k}"), F.col(f"c{o}{k}"), F.col(f"c{k}{o}")
        prec, rec = safe(tp, tp + fp), safe(tp, tp + fn)
        rows.append((label, prec, rec, safe(2 * prec * rec, prec + rec), tp + fn))
    total = sum((F.col(f"c{a}{p}") for a in (0, 1) for p in (0, 1)), F.lit(0))
    acc = safe(F.col("c00") + F.col("c11"), total)
    per = [(F.lit(r[0]).alias("class_label"), r[1].alias("precision"), r[2].alias("recall"),
            r[3].alias("f1"), r[4].cast("long").alias("support")) for r in rows]
    base = c.select(*[F.struct(*p).alias(f"r{i}") for i, p in enumerate(per)], total.alias("total"),
                    acc.alias("acc"))
    r0, r1, tot = F.col("r0"), F.col("r1"), F.col("total").cast("double")

    def wavg(f):
        return F.coalesce(F.try_divide(r0[f] * r0["support"] + r1[f] * r1["support"], tot), F.lit(0.0))

    extra = [
        F.struct(F.lit("accuracy").alias("class_label"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"), F.col("acc").alias("f1"),
                 F.col("total").cast("long").alias("support")),
        F.struct(F.lit("macro avg").alias("class_label"),
                 ((r0["precision"] + r1["precision"]) / 2).alias("precision"),
                 ((r0["recall"] + r1["recall"]) / 2).alias("recall"),
                 ((r0["f1"] + r1["f1"]) / 2).alias("f1"), F.col("total").cast("long").alias("support")),
        F.struct(F.lit("weighted avg").alias("class_label"), wavg("precision").alias("precision"),
                 wavg("recall").alias("recall"), wavg("f1").alias("f1"),
                 F.col("total").cast("long").alias("support")),
    ]
    return base.select(F.explode(F.array(r0, r1, *extra)).alias("r")).select("r.*")


def _score_steps(scored: DataFrame, **kw) -> DataFrame:
    """Distinct scores, descending, with running positives (tp) and negatives (fp)."""
    per = scored.groupBy(F.col("probability").alias("threshold")).agg(
        F.count_if(F.col("churn_flag") == 1).alias("pos"),
        F.count_if(F.col("churn_flag") != 1).alias("neg"))
    return with_running_totals(per, [desc("threshold")],
                               {"tp": F.col("pos"), "fp": F.col("neg"), "idx": F.lit(1).cast("long")},
                               **kw)


def roc_curve(scored: DataFrame, drop_intermediate: bool = True, **kw) -> DataFrame:
    """ROC points (point, threshold, fpr, tpr), starting at (0, 0) with +inf.

    Interior points whose fp and tp both lie midway between their neighbours'
    are dropped, but never that of the highest score; neighbours are found by
    equi-joins on the step index, so nothing runs in one task.
    """
    steps = _score_steps(scored, **kw)
    totals = scored.agg(F.count_if(F.col("churn_flag") == 1).alias("P"),
                        F.count_if(F.col("churn_flag") != 1).alias("N"))
    origin = scored.sparkSession.createDataFrame([(float("inf"), 0, 0, 0)],
                                                 "threshold double, tp long, fp long, idx long")
    pts = steps.select("threshold", "tp", "fp", "idx")
    if drop_intermediate:
        prv = pts.select((F.col("idx") + 1).alias("idx"), F.col("tp").alias("tp_prev"),
                         F.col("fp").alias("fp_prev"))
        nxt = pts.select((F.col("idx") - 1).alias("idx"), F.col("tp").alias("tp_next"),
                         F.col("fp").alias("fp_next"))
        j = pts.join(prv, "idx", "left").join(nxt, "idx", "left")
        straight = ((F.col("tp_next") - 2 * F.col("tp") + F.col("tp_prev") == 0)
                    & (F.col("fp_next") - 2 * F.col("fp") + F.col("fp_prev") == 0))
        # the first and the last point lack a neighbour
        pts = j.where(F.coalesce(~straight, F.lit(True))).select("threshold", "tp", "fp", "idx")
    numbered = with_position(origin.unionByName(pts), [asc("idx")], "point", **kw)
    P, N = totals.select("P").scalar(), totals.select("N").scalar()
    return numbered.select(F.col("point").cast("int"), "threshold",
                           F.try_divide(F.col("fp").cast("double"), N).alias("fpr"),
                           F.try_divide(F.col("tp").cast("double"), P).alias("tpr"))


def roc_auc(scored: DataFrame, **kw) -> DataFrame:
    """Share of (positive, negative) pairs ranked correctly, ties counting half."""
    steps = _score_steps(scored, **kw)
    totals = scored.agg(F.count_if(F.col("churn_flag") == 1).alias("P"),
                        F.count_if(F.col("churn_flag") != 1).alias("N"))
    P, N = totals.select("P").scalar(), totals.select("N").scalar()
    below = N - F.col("fp")
    s = steps.agg(F.sum(F.col("pos").cast("double") * (below + F.col("neg") / 2.0)).alias("s"))
    return s.select(F.when((P > 0) & (N > 0), F.col("s") / (P.cast("double") * N))
                    .alias("roc_auc"))


def odds_ratios(coefs: DataFrame) -> DataFrame:
    """Coefficients (intercept excluded) with ``exp(coef)``, ascending."""
    return (coefs.where(F.col("feature") != "intercept")
            .select("feature", "coef", F.exp("coef").alias("odds_ratio")))


def top_drivers(ratios: DataFrame, k: int = 5) -> DataFrame:
    up = Window.orderBy(F.col("coef").desc(), F.col("feature"))
    down = Window.orderBy(F.col("coef").asc(), F.col("feature"))
    a = ratios.select(F.lit("increases").alias("direction"),
                      F.row_number().over(up).cast("int").alias("rank"), "feature", "coef",
                      "odds_ratio")
    b = ratios.select(F.lit("decreases").alias("direction"),
                      F.row_number().over(down).cast("int").alias("rank"), "feature", "coef",
                      "odds_ratio")
    return a.where(F.col("rank") <= k).unionByName(b.where(F.col("rank") <= k))


def extreme_drivers(ratios: DataFrame, k: int = 6) -> DataFrame:
    """The k lowest then the k highest coefficients, repeats kept."""
    w = Window.orderBy(F.col("coef").asc(), F.col("feature"))
    r = ratios.select("feature", "coef", "odds_ratio", F.row_number().over(w).alias("_r"),
                      F.count(F.lit(1)).over(Window.partitionBy()).alias("_n"))
    low = r.where(F.col("_r") <= k)
    high = r.where(F.col("_r") > F.col("_n") - k)
    return low.select("feature", "coef", "odds_ratio").unionByName(
        high.select("feature", "coef", "odds_ratio"))
