"""Encoding and modelling jobs on ``census_train`` / ``census_test``.

Encoders are always fitted on train rows only and applied to both splits.
Jobs whose tables or models are used later write them under ``output``, by
default a new folder in the cluster's shared folder, and return the written
table. Nothing that is already there is replaced.
"""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from tabulark.census import TARGET
from tabulark.functions.metrics import confusion_aggregates, with_hard_areas
from tabulark.operators import classifiers, encoding, regressors, tuning
from tabulark.session import new_work_dir, open_partitions
from tabulark.sources import extract_lines
from tabulark.sources.tables import read_table, write_table

NUMERIC_TARGET = "hours_per_week"


def _splits(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "census_train"), read_table(spark, folder, "census_test")


def prepared_census(spark: SparkSession, folder: str, target: str = TARGET,
                    keep: tuple[str, ...] = ()) -> encoding.PreparedSplits:
    """Census train and test cleaned, quarantined and encoded for ``target``."""
    train, test = _splits(spark, folder)
    return encoding.prepare_splits(train, test, target, keep=keep)


def census_feature_preparation(spark: SparkSession, folder: str,
                               output: str | None = None) -> DataFrame:
    """(split, label, features) for every encodable census row, income being
    the target. Writes rows/ and quarantine/ (by split) and encoder/, the
    fitted encoding."""
    return _write_prepared(prepared_census(spark, folder), output or new_work_dir(spark, "features"))


def _write_prepared(prepared: encoding.PreparedSplits, output: str) -> DataFrame:
    prepared.encoder.save(f"{output}/encoder")
    with open_partitions(prepared.rows.sparkSession, 2):  # train and test
        write_table(prepared.quarantine, output, "quarantine", ["split"])
        return write_table(prepared.with_array_features(), output, "rows", ["split"])


def prepare_numeric_target(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """(split, label, features) with weekly hours as the label and every
    string column, income included, one-hot encoded. Writes the same tables as
    :func:`census_feature_preparation`."""
    return _write_prepared(prepared_census(spark, folder, NUMERIC_TARGET), output or new_work_dir(spark, "features"))


def feature_width_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where each factor's one-hot block starts in the prepared features and
    how wide it is."""
    return encoding.feature_layout(spark, prepared_census(spark, folder).encoder)


def string_index_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Index of every stored train value of each string column by falling
    frequency (ties by code point); NULL gets no index."""
    train, _ = _splits(spark, folder)
    return encoding.fit_levels(train)


def string_index_apply(spark: SparkSession, folder: str,
                       column: str = "native_country") -> DataFrame:
    """Test values of ``column`` with their train index; unseen values and
    NULL share the extra index k."""
    train, test = _splits(spark, folder)
    levels = encoding.fit_levels(train, [column])
    k = levels.count()
    indexed = encoding.attach_indexes(test.select(column), levels, [column])
    return indexed.select(column, F.coalesce(f"{column}__idx", F.lit(float(k))).alias(f"{column}_cat"))


def one_hot_encode(spark: SparkSession, folder: str, column: str = "education") -> DataFrame:
    """Train rows with a value in ``column``: the value, its train index and a
    one-hot array of width k-1 (the least frequent level is all zeros)."""
    train, _ = _splits(spark, folder)
    levels = encoding.fit_levels(train, [column])
    k = levels.count()
    rows = train.select(column).where(F.col(column).isNotNull())
    index = F.col(f"{column}__idx")
    places = F.sequence(F.lit(0), F.lit(k - 2)) if k > 1 else F.array().cast("array<int>")
    return encoding.attach_indexes(rows, levels, [column]).select(
        column, index.alias(f"{column}_cat"),
        F.transform(places, lambda i: (i == index).cast("double")).alias(f"{column}_vec"))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Train age and weekly hours with features = [age, hours_per_week]; a NULL
    input becomes NaN in the vector."""
    train, _ = _splits(spark, folder)
    assembler = VectorAssembler(inputCols=["age", "hours_per_week"], outputCol="_v",
                                handleInvalid="keep")
    return assembler.transform(train.select("age", "hours_per_week")).select(
        "age", "hours_per_week", vector_to_array("_v").alias("features"))


def _train_test(prepared: encoding.PreparedSplits) -> tuple[DataFrame, DataFrame]:
    return prepared.for_fitting("train"), prepared.for_fitting("test")


def census_model_comparison(spark: SparkSession, folder: str,
                            output: str | None = None) -> DataFrame:
    """Fit the five classifiers once on prepared train rows and report both
    hard-prediction areas on train and test (ten rows), written as metrics/.
    Features are prepared once and persisted for all fits and scorings."""
    train, test = _train_test(prepared_census(spark, folder))
    result = _fit_and_compare(spark, train, test, list(classifiers.SUITE))
    return write_table(result, output or new_work_dir(spark, "comparison"), "metrics")


def _fit_and_compare(spark: SparkSession, train: DataFrame, test: DataFrame,
                     names: list[str]) -> DataFrame:
    """Fit ``names`` on train and compare on both splits. Both splits stay
    persisted while they are read by every fit and scoring; the metric table
    (one row per model and dataset) is materialised before they are released."""
    train = train.persist(classifiers.ROWS_STORAGE)
    test = test.persist(classifiers.ROWS_STORAGE)
    try:
        models = classifiers.fit_suite(train, names)
        result = classifiers.score_and_compare(models, {"train": train, "test": test})
        return spark.createDataFrame(result.collect(), result.schema)
    finally:
        train.unpersist()
        test.unpersist()


def _single_model(spark: SparkSession, folder: str, name: str) -> DataFrame:
    train, test = _train_test(prepared_census(spark, folder))
    return _fit_and_compare(spark, train, test, [name]).select(
        "dataset", "area_under_roc", "area_under_pr")


def logistic_regression_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Hard-prediction areas of logistic regression on train and test."""
    return _single_model(spark, folder, "logistic_regression")


def random_forest_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Hard-prediction areas of the random forest on train and test."""
    return _single_model(spark, folder, "random_forest")


def gradient_boosted_trees_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Hard-prediction areas of boosted trees on train and test."""
    return _single_model(spark, folder, "boosted_trees")


def linear_svm_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Hard-prediction areas of the linear SVM on train and test."""
    return _single_model(spark, folder, "linear_svm")


def naive_bayes_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Class log-priors (feature_index NULL) and per-feature log-probabilities
    of multinomial naive Bayes (smoothing 1) fitted on prepared train rows."""
    train = prepared_census(spark, folder).for_fitting("train")
    model = classifiers.fit_suite(train, ["naive_bayes"])["naive_bayes"]
    pi = model.pi.toArray().tolist()
    theta = model.theta.toArray().tolist()
    rows = [(float(c), None, float(p)) for c, p in enumerate(pi)]
    rows += [(float(c), j, float(v)) for c, row in enumerate(theta) for j, v in enumerate(row)]
    return spark.createDataFrame(rows, "label double, feature_index int, log_prob double")


def fit_model_suite(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Fit all five classifiers once, save them with their encoder for later
    scoring, and list them with the number of train rows used. They are saved
    under ``output`` (encoder/ and one folder per model), by default a new
    folder in the cluster's shared folder."""
    prepared = prepared_census(spark, folder)
    train = prepared.for_fitting("train")
    train = train.persist(classifiers.ROWS_STORAGE)
    try:
        models = classifiers.fit_suite(train)
        n_train = train.count()
    finally:
        train.unpersist()
    output = output or new_work_dir(spark, "models")
    prepared.encoder.save(f"{output}/encoder")
    for name, model in models.items():
        model.save(f"{output}/{name}")
    return spark.createDataFrame(
        [(name, classifiers.CLASSIFICATION, n_train) for name in models],
        "model_name string, kind string, n_train bigint")


def batch_predict(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Prepared test rows scored by logistic regression fitted on train:
    label, features, probability of class 1 and the 0/1 prediction, written as
    scored/."""
    train, test = _train_test(prepared_census(spark, folder))
    model = classifiers.fit_suite(train, ["logistic_regression"])["logistic_regression"]
    scored = model.transform(test).select(
        "label", vector_to_array("features").alias("features"),
        vector_to_array("probability")[1].alias("probability"), "prediction")
    return write_table(scored, output or new_work_dir(spark, "predictions"), "scored")


def _regression_errors(spark: SparkSession, prepared: encoding.PreparedSplits,
                       names: list[str]) -> tuple[dict[str, Model], DataFrame]:
    """The named regression models fitted on train, and the errors of each on
    both splits. Rows stay persisted until the few errors are there."""
    rows = prepared.for_fitting().persist(classifiers.ROWS_STORAGE)
    try:
        models = regressors.fit_regressions(rows.where(F.col("split") == "train"), names)
        errors = regressors.compare_errors(models, rows, "split")
        return models, spark.createDataFrame(errors.collect(), errors.schema)
    finally:
        rows.unpersist()


def regression_numeric_target(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares linear regression of weekly hours on the prepared
    features: rows, RMSE, MAE and R^2 on train and test."""
    prepared = prepared_census(spark, folder, NUMERIC_TARGET)
    _, errors = _regression_errors(spark, prepared, ["linear_regression"])
    return errors.drop("model")


def census_regression_comparison(spark: SparkSession, folder: str,
                                 output: str | None = None) -> DataFrame:
    """Errors of three regression models of weekly hours on train and test.
    Writes metrics/, encoder/ and one folder per fitted model."""
    prepared = prepared_census(spark, folder, NUMERIC_TARGET)
    models, errors = _regression_errors(spark, prepared, list(regressors.REGRESSIONS))
    output = output or new_work_dir(spark, "regressions")
    prepared.encoder.save(f"{output}/encoder")
    for name, model in models.items():
        model.save(f"{output}/{name}")
    return write_table(errors, output, "metrics")


def save_income_model(spark: SparkSession, folder: str, path: str) -> None:
    """Fit the encoding and logistic regression on census train and save both
    under ``path`` (encoder/ and logistic_regression/), with the number of
    rows that the model was fitted on (training/)."""
    fit_income_model(prepared_census(spark, folder), path)


def fit_income_model(prepared: encoding.PreparedSplits, path: str) -> None:
    """Fit on prepared train rows and save as :func:`save_income_model` does."""
    train = prepared.for_fitting("train").persist(classifiers.ROWS_STORAGE)
    try:
        model = classifiers.fit_suite(train, ["logistic_regression"])["logistic_regression"]
        write_table(train.agg(F.count(F.lit(1)).alias("n_train")), path, "training")
    finally:
        train.unpersist()
    prepared.encoder.save(f"{path}/encoder")
    model.save(f"{path}/logistic_regression")


def score_extract(spark: SparkSession, lines: DataFrame, models: str, output: str) -> DataFrame:
    """Score raw extract lines with what :func:`save_income_model` saved under
    ``models``; nothing is fitted and no train row is read.

    One row per record that parses: status ('scored', 'null_value' or
    'unseen_value'), the probability of the rarer income and the predicted
    income, both NULL unless scored. The record's own income plays no part.
    Writes scored/ and, with their reason, the lines that do not parse
    (quarantine/)."""
    encoder = encoding.FeatureEncoder.load(spark, f"{models}/encoder")
    model = LogisticRegressionModel.load(f"{models}/logistic_regression")
    parsed = extract_lines.parse_lines(lines)
    incomes = encoder.target_values()
    probability = F.when(F.col("status") == encoding.ENCODED, vector_to_array("probability")[1])
    scored = (model.transform(encoder.encode_unlabelled(parsed.records))
              .select("file_name", "line_no",
                      F.when(F.col("status") == encoding.ENCODED, "scored")
                      .otherwise(F.col("status")).alias("status"),
                      probability.alias("probability"))
              .withColumn("predicted_income", F.when(F.col("probability") > 0.5, incomes[1])
                          .when(F.col("probability") <= 0.5, incomes[0])))
    write_table(parsed.quarantine, output, "quarantine")
    return write_table(scored, output, "scored")


def census_extract_scoring(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Save an income model fitted on census train, then load it to score the
    raw extract records. Writes models/, scored/ and quarantine/."""
    output = output or new_work_dir(spark, "extract-scoring")
    save_income_model(spark, folder, f"{output}/models")
    return score_extract(spark, read_table(spark, folder, "census_lines"), f"{output}/models", output)


def model_grid_expansion(spark: SparkSession, folder: str) -> DataFrame:
    """Every combination of candidate values per model of ``param_grid``."""
    return tuning.expand_grid(read_table(spark, folder, "param_grid"))


def census_model_tuning(spark: SparkSession, folder: str, folds: int = 3,
                        output: str | None = None) -> DataFrame:
    """Per model in ``param_grid``: the setting with the best mean hard ROC
    area over ``folds`` folds of prepared train, that area, and the area of the
    refitted model on test, written as settings/."""
    train, test = _train_test(prepared_census(spark, folder))
    grid = tuning.expand_grid(read_table(spark, folder, "param_grid"))
    return write_table(tuning.tune_models(train, test, grid, folds),
                       output or new_work_dir(spark, "tuning"), "settings")


def feature_importance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of each original census column in the random forest and the
    boosted trees fitted on prepared train rows: the model's feature
    importances summed over the column's position (numeric) or its one-hot
    block (factor). Each model's importances sum to 1."""
    prepared = prepared_census(spark, folder)
    train = prepared.for_fitting("train")
    enc = prepared.encoder
    owner = list(enc.numeric)
    for c in enc.blocks:
        owner += [c] * enc.block_widths[c]
    models = classifiers.fit_suite(train, ["random_forest", "boosted_trees"])
    rows = []
    for name, model in models.items():
        totals = {c: 0.0 for c in enc.numeric + [c for c in enc.factors if c != enc.target]}
        for j, v in enumerate(model.featureImportances.toArray().tolist()):
            totals[owner[j]] += v
        rows += [(name, c, float(v)) for c, v in totals.items()]
    return spark.createDataFrame(rows, "model_name string, column_name string, importance double")


def segment_metrics(spark: SparkSession, folder: str, segment: str = "sex",
                    model_name: str = "logistic_regression") -> DataFrame:
    """Hard-prediction areas of one classifier, fitted once on prepared train
    rows, per dataset and cleaned value of the factor ``segment``: does the
    model work as well for every group?"""
    prepared = prepared_census(spark, folder, keep=(segment,))
    rows = prepared.for_fitting().persist(classifiers.ROWS_STORAGE)
    try:
        model = classifiers.fit_suite(rows.where(F.col("split") == "train"),
                                      [model_name])[model_name]
        scored = model.transform(rows).select(
            F.col("split").alias("dataset"), F.col(f"kept_{segment}").alias("segment_value"),
            "label", "prediction")
        counts = scored.groupBy("dataset", "segment_value").agg(
            F.count(F.lit(1)).alias("n_rows"), *confusion_aggregates())
        result = with_hard_areas(counts).select(
            "dataset", "segment_value", "n_rows", "area_under_roc", "area_under_pr")
        return spark.createDataFrame(result.collect(), result.schema)
    finally:
        rows.unpersist()

