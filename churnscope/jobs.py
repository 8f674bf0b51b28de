"""One entry per query: ``(spark, tables_dir) -> DataFrame``.

Each function reads the tables it needs from ``tables_dir`` (one Parquet
file per table, ``<tables_dir>/<name>.parquet``) and returns the query's
result as a lazy DataFrame. Jobs that must also write results (loads,
published reports, scoring) write under a fresh folder inside the shared
folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.operators import business, evaluation, explain, models, prep, profiling, quality, scoring, warehouse
from churnscope.plans import training, tuning
from churnscope.sources.tables import new_run_dir, read_table, read_warehouse, shared_dir


def _t(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def _wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = read_warehouse(spark, tables_dir)
    return warehouse.customer_360(w["customers"], w["accounts"], w["services"], w["churn_status"])


# --- business questions -------------------------------------------------


def overall_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business.overall_churn(*_t(spark, tables_dir, "churn_status"))


def revenue_lost(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business.revenue_lost(*_t(spark, tables_dir, "accounts", "churn_status"))


def churn_by_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business.churn_by_contract(*_t(spark, tables_dir, "accounts", "churn_status"))


def churn_by_internet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business.churn_by_internet(*_t(spark, tables_dir, "services", "churn_status", "accounts"))


def churner_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business.churner_profile(*_t(spark, tables_dir, "customers", "accounts", "churn_status"))


def churn_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business.churn_by_payment(*_t(spark, tables_dir, "accounts", "churn_status"))


def top_churn_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business.top_churn_segments(*_t(spark, tables_dir, "accounts", "churn_status"))


def churn_by_tech_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business.churn_by_tech_support(*_t(spark, tables_dir, "services", "churn_status"))


def new_customer_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business.new_customer_segment(
        *_t(spark, tables_dir, "customers", "accounts", "services", "churn_status")
    )


def churn_by_addon_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business.churn_by_addon_count(*_t(spark, tables_dir, "services", "churn_status", "accounts"))


def churn_by_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business.churn_by_tenure(*_t(spark, tables_dir, "customers", "churn_status"))


def churn_by_price_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business.churn_by_price_band(*_t(spark, tables_dir, "accounts", "customers", "churn_status"))


def churn_by_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business.churn_by_demographics(*_t(spark, tables_dir, "customers", "churn_status"))


def revenue_risk_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business.revenue_risk_share(*_t(spark, tables_dir, "accounts", "services", "churn_status"))


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quality_gate(*_t(spark, tables_dir, "customers", "accounts", "services"))


# --- warehouse and quality ---------------------------------------------


def customer_360(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _wide(spark, tables_dir)


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_constraints(read_warehouse(spark, tables_dir))


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_primary_key(read_warehouse(spark, tables_dir))


def check_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_foreign_key(read_warehouse(spark, tables_dir))


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.load_audit(read_warehouse(spark, tables_dir))


def quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quality_profile(_wide(spark, tables_dir))


def feature_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.feature_audit_of_view(_wide(spark, tables_dir))


# --- evaluation and economics of stored scores ------------------------------


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_scores")


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.classification_metrics(_scores(spark, tables_dir))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.roc_auc(_scores(spark, tables_dir))


def average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.average_precision(_scores(spark, tables_dir))


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.roc_curve(_scores(spark, tables_dir))


def expected_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.expected_profit(_scores(spark, tables_dir))


def threshold_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.threshold_curve(_scores(spark, tables_dir))


def best_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.best_threshold(evaluation.threshold_curve(_scores(spark, tables_dir)))


def compare_operating_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.compare_operating_points(_scores(spark, tables_dir)).drop("_profit")


def project_book_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.project_book_value(_scores(spark, tables_dir))


def risk_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.risk_bands(_scores(spark, tables_dir))


def outreach_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.outreach_fields(_scores(spark, tables_dir))


def batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.batch_summary(_scores(spark, tables_dir))


# --- scoring requests ---------------------------------------------------------


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.apply_defaults(read_table(spark, tables_dir, "scoring_requests"))


def apply_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _requests(spark, tables_dir)


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.check_batch(_requests(spark, tables_dir), f"{new_run_dir(spark, 'validate-requests')}/rejects")


def harmonize_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnscope.sources.tables import ADDONS

    return scoring.harmonize_services(_requests(spark, tables_dir)).select(
        "request_id", "phone_service", "multiple_lines", "internet_service", *ADDONS
    )


def estimate_total_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.estimate_total_charges(_requests(spark, tables_dir)).select(
        "request_id", "total_charges", "estimated"
    )


# --- explanations of the frozen linear model ------------------------------


def _linear(spark: SparkSession, tables_dir: str) -> explain.LinearModel:
    return explain.LinearModel.from_table(read_table(spark, tables_dir, "linear_model"))


def linear_attributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explain.linear_attributions(_wide(spark, tables_dir), _linear(spark, tables_dir))


def active_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explain.active_factors(_wide(spark, tables_dir), _linear(spark, tables_dir))


def reason_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explain.reason_codes(_wide(spark, tables_dir), _linear(spark, tables_dir))


def recommend_action(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explain.recommend_actions(_wide(spark, tables_dir))


def new_customer_selection():
    """The check selection: new month-to-month subscribers without tech support."""
    from pyspark.sql import functions as F

    return (F.col("tenure") < 6) & (F.col("contract") == "Month-to-month") & (F.col("tech_support") == "No")


def explain_selected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explain.explain_selected(
        _wide(spark, tables_dir), _linear(spark, tables_dir), new_customer_selection()
    )


def global_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explain.global_importance(_wide(spark, tables_dir), _linear(spark, tables_dir))


def attribution_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    wide, model = _wide(spark, tables_dir), _linear(spark, tables_dir)
    positions = explain.top_slot_indexes(explain.global_importance(wide, model), model)
    return explain.attribution_summary(wide, model, positions)


def feature_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explain.feature_labels(read_table(spark, tables_dir, "linear_model"))


# --- exploratory statistics -------------------------------------------------


def overall_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.overall_kpis(_wide(spark, tables_dir))


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.class_balance(_wide(spark, tables_dir))


def class_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.class_histograms(_wide(spark, tables_dir))


def churn_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.churn_by_category(_wide(spark, tables_dir))


def _features_with_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.engineered_with_label(_wide(spark, tables_dir))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.correlation_matrix(_features_with_label(spark, tables_dir))


def target_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.target_correlation(correlation_matrix(spark, tables_dir))


def collinear_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.collinear_pairs(correlation_matrix(spark, tables_dir))


def segment_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.segment_pivot(_wide(spark, tables_dir))


def worst_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.worst_segment(segment_pivot(spark, tables_dir))


def service_depth_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.service_depth_curve(_wide(spark, tables_dir))


def mrr_lost_by_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.mrr_lost_by_contract(_wide(spark, tables_dir))


def feature_separation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.feature_separation(_features_with_label(spark, tables_dir))


def flag_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.flag_lift(_features_with_label(spark, tables_dir))


def engineer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnscope.functions.features import engineer_features as engineer

    return engineer(_wide(spark, tables_dir))


# --- splitting, preprocessing and models ------------------------------------


def _model_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.model_rows(_wide(spark, tables_dir), _scores(spark, tables_dir))


def _stored_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model rows, written once, as a fit reads them many times."""
    path = f"{new_run_dir(spark, 'model-rows')}/rows"
    _model_rows(spark, tables_dir).write.parquet(path)
    return spark.read.parquet(path)


def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pyspark.sql import functions as F

    return _wide(spark, tables_dir).select("customer_id", F.col("churn_flag"))


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prep.stratified_split(_wide(spark, tables_dir)).select("customer_id", "churn_flag", "split")


def _train_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pyspark.sql import functions as F

    return _model_rows(spark, tables_dir).where(F.col("split") == "train")


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _train_rows(spark, tables_dir).select("customer_id", "churn_flag")
    return prep.stratified_folds(rows).select("customer_id", "churn_flag", "fold")


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _model_rows(spark, tables_dir)
    pre = prep.Preprocessor.fit(rows.where("split = 'train'"))
    return prep.standard_scale_long(engineer_features(spark, tables_dir), pre)


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    pre = prep.Preprocessor.fit(_train_rows(spark, tables_dir))
    return prep.one_hot_slots(spark, pre)


def model_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    pre = prep.Preprocessor.fit(_train_rows(spark, tables_dir))
    return pre.transform(engineer_features(spark, tables_dir), vector_col=None).select("customer_id", "features")


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prep.class_weights(_train_rows(spark, tables_dir).select("churn_flag"))


def sample_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prep.sample_rows(_wide(spark, tables_dir), 300).select("customer_id", "churn_flag")


def _test_scores(spark: SparkSession, tables_dir: str, name: str, settings) -> DataFrame:
    from pyspark.sql import functions as F

    rows = _stored_rows(spark, tables_dir)
    model = models.fit(name, rows.where(F.col("split") == "train"), s=settings)
    return model.score(rows.where(F.col("split") == "test")).select("customer_id", "churn_flag", "probability")


def logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _test_scores(spark, tables_dir, "logistic_regression", models.FULL)


def random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _test_scores(spark, tables_dir, "random_forest", models.FULL)


def boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows scored by boosted trees that draw rows and slots once for each tree."""
    found = _tuning(spark, tables_dir)
    params = models.default_params("boosted_trees", models.FULL)
    model = tuning.trained(spark, found.sample, [tuning.Fit("boosted_trees", params)], found.ledger)[0]
    return model.score(found.test).select("customer_id", "churn_flag", "probability")


def rbf_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _test_scores(spark, tables_dir, "rbf_svm", models.FULL)


def knn_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _test_scores(spark, tables_dir, "knn", models.FULL)


# --- comparison, tuning and the training workflow -----------------------------


def _ledger(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/finished-fits"


def _tuning(spark: SparkSession, tables_dir: str) -> tuning.Tuning:
    """Tuning over the split and folds that are stored with earlier scores."""
    return tuning.Tuning(_model_rows(spark, tables_dir), _ledger(spark))


def _own_tuning(spark: SparkSession, tables_dir: str) -> tuning.Tuning:
    """Tuning over the library's own split and folds."""
    return tuning.Tuning(tuning.workflow_rows(_wide(spark, tables_dir)), _ledger(spark))


def cross_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    found = _tuning(spark, tables_dir)
    rows = [(name, len(found.folds), *means.values()) for name, means in found.cross_validated().items()]
    metrics = ", ".join(f"cv_{m} double" for m in ("roc_auc", "recall", "precision", "f1"))
    return spark.createDataFrame(rows, f"model_name string, folds int, {metrics}")


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tuning.leaderboard(_tuning(spark, tables_dir))


def random_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    trials = [t | {"params": models.params_text(t["params"])} for t in _tuning(spark, tables_dir).trials()]
    return spark.createDataFrame(trials, "model_name string, trial int, params string, cv_roc_auc double, best boolean")


def select_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    chosen = _tuning(spark, tables_dir).choice()
    row = (chosen["model_name"], chosen["cv_roc_auc"], models.params_text(chosen["params"]))
    return spark.createDataFrame([row], "model_name string, tuned_cv_roc_auc double, params string")


def out_of_fold_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tuning(spark, tables_dir).out_of_fold().drop("monthly_charges")


def compare_imbalance(spark: SparkSession, tables_dir: str) -> DataFrame:
    found = _tuning(spark, tables_dir).imbalance()
    rows = [(name, m["roc_auc"], m["recall"], m["f1"]) for name, m in found.items()]
    return spark.createDataFrame(rows, "strategy string, cv_roc_auc double, cv_recall double, cv_f1 double")


def smote_oversample(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pyspark.sql import functions as F

    train = _stored_rows(spark, tables_dir).where(F.col("split") == "train")
    pre = prep.Preprocessor.fit(train)
    matrix = pre.transform(train, vector_col=None).select("customer_id", "churn_flag", "features")
    return training.smote(matrix)


def train_churn_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tuning.train_churn_model(_own_tuning(spark, tables_dir), new_run_dir(spark, "churn-model"))


def model_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settings, threshold and expected value of the trained model, as stored with it."""
    folder = new_run_dir(spark, "churn-model")
    tuning.train_churn_model(_own_tuning(spark, tables_dir), folder)
    return spark.read.parquet(f"{folder}/card")


def candidate_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tuning.candidate_bundles(_own_tuning(spark, tables_dir), new_run_dir(spark, "candidates"))


def score_book_trained(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save a model, then score the book with the saved one at the threshold on its card."""
    folder = new_run_dir(spark, "churn-model")
    tuning.train_churn_model(_own_tuning(spark, tables_dir), folder)
    return tuning.score_book(spark, _wide(spark, tables_dir), folder, new_run_dir(spark, "book"))


# --- jobs that write their results --------------------------------------------


def load_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnscope.plans import load
    from churnscope.sources.tables import table_path

    extract = warehouse.read_extract(spark, table_path(tables_dir, "subscriber_extract"))
    return load.load_warehouse(spark, extract, new_run_dir(spark, "warehouse"))


def cascade_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pyspark.sql import functions as F

    from churnscope.plans import load

    tables = read_warehouse(spark, tables_dir)
    ids = tables["customers"].where(F.col("tenure") < 0).select("customer_id")
    return load.cascade_delete(spark, tables, ids, new_run_dir(spark, "cascade-delete"))


def business_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnscope.plans import reports

    return reports.business_report(spark, tables_dir, new_run_dir(spark, "business-report"))


def eda_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnscope.plans import reports

    return reports.eda_report(spark, tables_dir, new_run_dir(spark, "eda-report"))


def score_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnscope.plans import book

    return book.run_score_book(spark, _wide(spark, tables_dir), _linear(spark, tables_dir), new_run_dir(spark, "score-book"))


def explain_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    import os


    wide, model = _wide(spark, tables_dir), _linear(spark, tables_dir)
    out = new_run_dir(spark, "explain-report")
    importance = explain.global_importance(wide, model)
    importance.write.mode("overwrite").parquet(os.path.join(out, "global_importance"))
    stored = spark.read.parquet(os.path.join(out, "global_importance"))
    positions = explain.top_slot_indexes(stored, model)
    explain.attribution_summary(wide, model, positions).write.mode("overwrite").parquet(
        os.path.join(out, "attribution_summary")
    )
    explain.explain_selected(wide, model, new_customer_selection()).write.mode("overwrite").parquet(
        os.path.join(out, "explain_selected")
    )
    return stored.select("rank", "label", "mean_abs_shap").orderBy("rank")


def build_training_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnscope.plans import training as plan

    return plan.build_training_sets(spark, _wide(spark, tables_dir), new_run_dir(spark, "training-sets"))


def model_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnscope.plans import training as plan

    return plan.model_bundle(spark, _wide(spark, tables_dir), new_run_dir(spark, "model-bundle"))


def score_request_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnscope.sources.tables import table_path
    from churnscope.streaming import requests

    return requests.score_request_stream(
        spark, table_path(tables_dir, "scoring_requests"), _linear(spark, tables_dir), new_run_dir(spark, "request-stream")
    )


def _explained(spark: SparkSession, tables_dir: str, name: str, params: dict) -> DataFrame:
    """Every customer_360 row with the attributions and the probability of a tree model."""
    found = _tuning(spark, tables_dir)
    model = tuning.trained(spark, found.sample, [tuning.Fit(name, params)], found.ledger)[0]
    matrix = model.pre.transform(engineer_features(spark, tables_dir), vector_col=None).select("customer_id", "features")
    # Explaining costs far more than moving rows, so every core gets its share.
    spread = matrix.repartition(spark.sparkContext.defaultParallelism)
    return model.explain(model.outputs(spread))


def tree_attributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact Shapley values of the shipped forest for every customer_360 row."""
    found = _explained(spark, tables_dir, "random_forest", models.SHIPPED_FOREST_PARAMS)
    return found.select("customer_id", "base_value", "attributions")


def boosted_attributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact Shapley values of the boosted trees' log-odds for every customer_360 row."""
    from pyspark.sql import functions as F

    found = _explained(spark, tables_dir, "boosted_trees", models.default_params("boosted_trees", models.FULL))
    p = F.col("probability")
    return found.select(
        "customer_id", "base_value", "attributions", F.log(p / (1 - p)).alias("log_odds"), p.alias("churn_probability")
    )


def kernel_attributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kernel Shapley estimates of the logistic candidate for every customer_360 row."""
    from pyspark.sql import functions as F

    from churnscope.operators import kernel_shap

    rows = _model_rows(spark, tables_dir)
    train = rows.where(F.col("split") == "train")
    fitted = models.fit("logistic_regression", train, None, models.FULL)
    train_matrix = fitted.pre.transform(train, vector_col=None).select("features")
    matrix = fitted.pre.transform(engineer_features(spark, tables_dir), vector_col=None)
    return kernel_shap.kernel_attributions(matrix, fitted.model, train_matrix)


# --- the extract steps on their own ---------------------------------------------


def _extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnscope.sources.tables import table_path

    return warehouse.read_extract(spark, table_path(tables_dir, "subscriber_extract"))


def read_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw extract read with an explicit all-string schema."""
    return _extract(spark, tables_dir)


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extract with warehouse (snake_case) column names, values untouched."""
    return warehouse.rename_columns(_extract(spark, tables_dir))


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed extract: numeric text coerced, churn_flag derived, other text as sent."""
    return warehouse.typed_extract(_extract(spark, tables_dir))


def derive_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each extract row's id, churn text and 0/1 label."""
    from pyspark.sql import functions as F

    renamed = warehouse.rename_columns(_extract(spark, tables_dir))
    return renamed.select("customer_id", "churn", warehouse.derive_label(F.col("churn")).alias("churn_flag"))


def normalize_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the four tables the passing extract rows split into."""
    from functools import reduce

    from pyspark.sql import functions as F

    from churnscope.plans.load import checked_extract
    from churnscope.sources.tables import WIDE_COLUMNS

    passing = checked_extract(_extract(spark, tables_dir)).where(F.size("errors") == 0).select(*WIDE_COLUMNS)
    parts = [
        t.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, t in warehouse.normalize_tables(passing).items()
    ]
    return reduce(DataFrame.unionByName, parts)


# --- updates, rejects and checks of running models ----------------------------------


def merge_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse after the extract was merged into it, with what happened to each row."""
    from churnscope.plans import load

    return load.merge_extract(
        spark, read_warehouse(spark, tables_dir), _extract(spark, tables_dir), new_run_dir(spark, "merged-warehouse")
    )


def load_warehouse_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract rows that the load holds back, as sent, with the rules they break."""
    from churnscope.plans import load

    folder = new_run_dir(spark, "warehouse")
    load.load_warehouse(spark, _extract(spark, tables_dir), folder)
    return spark.read.parquet(f"{folder}/quarantine")


def score_book_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Book rows that nightly scoring rejects, as stored, with every error."""
    from churnscope.plans import book

    folder = new_run_dir(spark, "score-book")
    book.run_score_book(spark, _wide(spark, tables_dir), _linear(spark, tables_dir), folder)
    return spark.read.parquet(f"{folder}/rejects")


def request_stream_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid scoring requests, as received, that the request stream set aside."""
    from churnscope.sources.tables import table_path
    from churnscope.streaming import requests

    folder = new_run_dir(spark, "request-stream")
    requests.score_request_stream(spark, table_path(tables_dir, "scoring_requests"), _linear(spark, tables_dir), folder)
    return requests.read_rejects(spark, f"{folder}/out").drop("batch")


def current_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest prediction of every customer that sent a valid request."""
    from churnscope.sources.tables import table_path
    from churnscope.streaming import current_risk as stream

    source = table_path(tables_dir, "scoring_requests")
    return stream.current_risk(spark, source, _linear(spark, tables_dir), new_run_dir(spark, "current-risk"))


def holdout_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged subscribers, divided into those to contact and a holdout; the arms are stored."""
    from churnscope.plans import experiment

    folder = f"{new_run_dir(spark, 'holdout')}/arms"
    experiment.assign_arms(score_book(spark, tables_dir)).write.parquet(folder)
    return spark.read.parquet(folder)


def calibration_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.calibration_curve(_scores(spark, tables_dir))


def auc_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.auc_difference(_scores(spark, tables_dir))


# --- planning the outreach ------------------------------------------------------


def call_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged subscribers, the most valuable call first."""
    from churnscope.plans import outreach

    folder = f"{new_run_dir(spark, 'call-list')}/ranges"
    return outreach.call_list(spark, score_book(spark, tables_dir), folder)


def offer_simulation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every subscriber's risk after each retention offer that would change the plan."""
    from churnscope.plans import outreach

    return outreach.offer_simulation(_wide(spark, tables_dir), _linear(spark, tables_dir))


def risk_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combinations of up to three attributes whose subscribers churn most."""
    from churnscope.operators import segments

    return segments.risk_segments(_wide(spark, tables_dir))


def request_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly distance between the mix of valid scoring requests and the book."""
    from churnscope.operators import segments

    log = read_table(spark, tables_dir, "scoring_requests")
    defaulted = scoring.apply_defaults(log, keep=("request_id", "received_at"))
    valid = scoring.with_validation(defaulted).where("valid").drop("errors", "valid")
    return segments.request_drift(valid, _wide(spark, tables_dir))
