"""Explanations of a linear churn model: attributions, factors, reasons and actions.

A linear model on standardised slots has exact Shapley values in closed
form: slot i contributes ``coefficient_i * (x_i - center_i) / scale_i`` to
the log-odds, on top of the intercept. The model is a bounded table of
parameters (one row per slot), so it is read once, checked for size, and
turned into literal Column expressions: explaining the whole book is then
a projection with no shuffle, and reasons per subscriber are array
functions on each row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.features import CATEGORICAL_FEATURES, FLAG_FEATURES, NUMERIC_FEATURES, engineer_features
from churnscope.functions.labels import (
    action_text,
    indicator_parts,
    recommend_action,
    slot_concept,
    slot_concept_col,
    slot_label,
    slot_label_col,
)
from churnscope.functions.rounding import round_half_up

# Largest model accepted as literal expressions.
MAX_SLOTS = 4096


@dataclass(frozen=True)
class Slot:
    index: int
    name: str
    center: float
    scale: float
    coefficient: float

    @property
    def indicator(self) -> tuple[str, str] | None:
        return None if self.name in NUMERIC_FEATURES else indicator_parts(self.name)


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    slots: tuple[Slot, ...]

    @classmethod
    def from_table(cls, table: DataFrame) -> LinearModel:
        """Read a (slot_index, slot_name, center, scale, coefficient) table; -1 is the intercept."""
        rows = table.select("slot_index", "slot_name", "center", "scale", "coefficient").limit(MAX_SLOTS + 2)
        got = rows.collect()
        if len(got) > MAX_SLOTS + 1:
            raise ValueError(f"linear model has more than {MAX_SLOTS} slots")
        intercept = sum(r["coefficient"] for r in got if r["slot_index"] == -1)
        slots = tuple(
            Slot(r["slot_index"], r["slot_name"], r["center"], r["scale"], r["coefficient"])
            for r in sorted(got, key=lambda r: r["slot_index"])
            if r["slot_index"] >= 0
        )
        return cls(intercept, slots)

    def x(self, slot: Slot) -> Column:
        """Unscaled slot value over an engineered feature frame."""
        parts = slot.indicator
        if parts is None:
            return F.col(slot.name).cast("double")
        column, level = parts
        return F.coalesce((F.col(column) == level).cast("double"), F.lit(0.0))

    def attribution(self, slot: Slot) -> Column:
        return F.lit(slot.coefficient) * (self.x(slot) - F.lit(slot.center)) / F.lit(slot.scale)

    def attributions(self) -> Column:
        return F.array(*[self.attribution(s) for s in self.slots])

    def active(self, slot: Slot) -> Column:
        """Whether a slot describes a fact the subscriber has."""
        if slot.indicator is not None:
            return self.x(slot) == 1.0
        if slot.name in FLAG_FEATURES:
            return F.col(slot.name) != 0
        return F.lit(True)


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def with_linear_scores(features: DataFrame, model: LinearModel) -> DataFrame:
    """Add base_value, attributions, log_odds and churn_probability to engineered rows."""
    base = F.lit(model.intercept)
    scored = features.withColumn("attributions", model.attributions()).withColumn("base_value", base)
    log_odds = F.aggregate("attributions", F.col("base_value"), lambda acc, a: acc + a)
    return scored.withColumn("log_odds", log_odds).withColumn("churn_probability", sigmoid(F.col("log_odds")))


def linear_attributions(wide: DataFrame, model: LinearModel) -> DataFrame:
    """Per-slot log-odds attributions and churn probability of every row."""
    scored = with_linear_scores(engineer_features(wide), model)
    return scored.select("customer_id", "base_value", "attributions", "log_odds", "churn_probability")


def factor_structs(model: LinearModel) -> Column:
    """Every slot as a struct (with its activity), from engineered features plus attributions.

    Slot constants (index, name, concept, label) are literal arrays zipped
    with the per-row arrays, which keeps the generated code small.
    """
    slots = model.slots
    values = [
        round_half_up(F.col(s.name).cast("double"), 2) if s.indicator is None else F.lit(None).cast("double")
        for s in slots
    ]
    texts = [F.lit(None).cast("string") if s.indicator is None else F.lit("yes") for s in slots]
    return F.arrays_zip(
        F.lit([s.index for s in slots]).alias("slot_index"),
        F.lit([s.name for s in slots]).alias("feature"),
        F.lit([slot_concept(s.name) for s in slots]).alias("concept"),
        F.lit([slot_label(s.name) for s in slots]).alias("label"),
        F.col("attributions").alias("raw_impact"),
        F.array(*values).alias("value"),
        F.array(*texts).alias("value_text"),
        F.array(*[model.active(s) for s in slots]).alias("active"),
    )


def active_factor_array(model: LinearModel) -> Column:
    return F.filter(factor_structs(model), lambda f: f["active"])


def active_factors(wide: DataFrame, model: LinearModel) -> DataFrame:
    """Long rows of the factors each subscriber actually has, with display values."""
    scored = with_linear_scores(engineer_features(wide), model)
    exploded = scored.select("customer_id", F.inline(active_factor_array(model)))
    return exploded.select(
        "customer_id",
        "feature",
        "concept",
        round_half_up("raw_impact", 4).alias("impact"),
        "value",
        "value_text",
    )


def with_reasons(scored: DataFrame, model: LinearModel, top_n: int = 3) -> DataFrame:
    """Add ``risk_factors`` and ``protective_factors`` to rows carrying attributions.

    Active factors are walked by |impact| (ties by slot), keeping only the
    first factor of each concept whatever its sign; up to ``top_n`` of each
    sign are kept, in walk order. A zero impact takes its concept but joins
    neither list. Which slots belong to a concept is known from the model, so
    the first factor of a concept is the least of a few (-|impact|, slot)
    pairs, and only one pair per concept is sorted.
    """
    by_concept: dict[str, list[Column]] = {}
    for at, slot in enumerate(model.slots):
        pair = F.struct((-F.abs(F.col("attributions")[at])).alias("strength"), F.lit(at).alias("at"))
        by_concept.setdefault(slot_concept(slot.name), []).append(F.when(model.active(slot), pair))
    strongest = [F.least(*pairs) if len(pairs) > 1 else pairs[0] for pairs in by_concept.values()]
    numbers = [F.lit(None).cast("double") if s.indicator else F.col(s.name).cast("double") for s in model.slots]
    staged = scored.withColumn("_kept", F.array_sort(F.array_compact(F.array(*strongest)))).withColumn(
        "_numbers", F.array(*numbers)
    )
    names = F.lit([s.name for s in model.slots])
    labels = F.lit([slot_label(s.name) for s in model.slots])
    texts = F.array(*[F.lit("yes" if s.indicator else None).cast("string") for s in model.slots])

    def entry(f: Column) -> Column:
        return F.struct(
            names[f["at"]].alias("feature"),
            labels[f["at"]].alias("label"),
            round_half_up(F.col("attributions")[f["at"]], 4).alias("impact"),
            round_half_up(F.col("_numbers")[f["at"]], 2).alias("value"),
            texts[f["at"]].alias("value_text"),
        )

    def strongest_where(sign: Callable[[Column], Column]) -> Column:
        chosen = F.filter("_kept", lambda f: sign(F.col("attributions")[f["at"]]))
        return F.transform(F.slice(chosen, 1, top_n), entry)

    return (
        staged.withColumn("risk_factors", strongest_where(lambda impact: impact > 0))
        .withColumn("protective_factors", strongest_where(lambda impact: impact < 0))
        .drop("_kept", "_numbers")
    )


def reason_codes(wide: DataFrame, model: LinearModel, top_n: int = 3) -> DataFrame:
    """Top risk and protective reasons per subscriber, one per concept."""
    scored = with_reasons(with_linear_scores(engineer_features(wide), model), model, top_n)
    return scored.select(
        "customer_id",
        round_half_up("churn_probability", 4).alias("churn_probability"),
        "risk_factors",
        "protective_factors",
    )


def action_of_wide(wide: DataFrame) -> Column:
    """Playbook action code from wide-view columns plus an engineered ``total_services``."""
    return recommend_action(
        F.col("contract"),
        F.col("tenure"),
        F.col("tech_support"),
        F.col("internet_service"),
        F.col("payment_method"),
        F.col("monthly_charges"),
        F.col("total_services"),
    )


def recommend_actions(wide: DataFrame) -> DataFrame:
    """Recommended retention action per subscriber; first matching rule wins."""
    from churnscope.functions.features import count_yes
    from churnscope.sources.tables import ADDONS

    staged = wide.withColumn("total_services", count_yes(ADDONS))
    code = action_of_wide(staged)
    return staged.select("customer_id", code.alias("action_code"), action_text(code).alias("action_text"))


def explain_selected(wide: DataFrame, model: LinearModel, predicate: Column) -> DataFrame:
    """Reasons and action of the selected subscribers, next to their actual churn."""
    chosen = wide.where(predicate)
    staged = chosen.select(
        "customer_id",
        "churn",
        F.col("tenure").alias("_tenure_raw"),
        F.col("monthly_charges").alias("_monthly_raw"),
        *[c for c in chosen.columns if c not in ("customer_id", "churn", "churn_flag")],
    )
    feats = engineer_features(staged, keep=("customer_id", "churn", "_tenure_raw", "_monthly_raw"))
    scored = with_reasons(with_linear_scores(feats, model), model)
    code = recommend_action(
        F.col("contract"),
        F.col("_tenure_raw"),
        F.col("tech_support"),
        F.col("internet_service"),
        F.col("payment_method"),
        F.col("_monthly_raw"),
        F.col("total_services"),
    )
    return scored.select(
        "customer_id",
        "churn",
        round_half_up("churn_probability", 4).alias("churn_probability"),
        "risk_factors",
        "protective_factors",
        code.alias("action_code"),
    )


def slot_importance(wide: DataFrame, model: LinearModel) -> DataFrame:
    """Mean |attribution| per slot over every row: one global aggregate, 54 output rows."""
    scored = with_linear_scores(engineer_features(wide), model)
    means = scored.agg(*[F.avg(F.abs(F.col("attributions")[i])).alias(f"m{i}") for i in range(len(model.slots))])
    entries = F.array(
        *[
            F.struct(
                F.lit(s.index).alias("slot_index"),
                F.lit(s.name).alias("feature"),
                F.lit(slot_label(s.name)).alias("label"),
                F.col(f"m{i}").alias("mean_abs"),
            )
            for i, s in enumerate(model.slots)
        ]
    )
    return means.select(F.inline(entries))


def global_importance(wide: DataFrame, model: LinearModel, top: int = 15) -> DataFrame:
    """The ``top`` display labels by mean |attribution|; slots sharing a label keep the maximum."""
    per_slot = slot_importance(wide, model)
    per_label = per_slot.groupBy("label").agg(
        F.max("mean_abs").alias("mean_abs"),
        F.min("slot_index").alias("slot_index"),
        F.min_by("feature", "slot_index").alias("feature"),
    )
    # The ranking runs over one row per label, a table bounded by the model's width.
    order = Window.orderBy(F.desc("mean_abs"), F.asc("slot_index"))
    ranked = per_label.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(
        F.col("rank").cast("int"),
        "feature",
        "label",
        round_half_up("mean_abs", 4).alias("mean_abs_shap"),
    ).orderBy("rank")


def top_slot_indexes(importance: DataFrame, model: LinearModel) -> list[int]:
    """Positions of the slots behind a global-importance table (both slots of a shared label)."""
    labels = {r["label"] for r in importance.select("label").collect()}
    return [i for i, s in enumerate(model.slots) if slot_label(s.name) in labels]


def attribution_summary(wide: DataFrame, model: LinearModel, positions: list[int]) -> DataFrame:
    """Per row and chosen slot: unscaled value and attribution (summary-plot data)."""
    scored = with_linear_scores(engineer_features(wide), model)
    entries = F.array(
        *[
            F.struct(
                F.lit(model.slots[i].name).alias("feature"),
                model.x(model.slots[i]).alias("value"),
                F.col("attributions")[i].alias("impact"),
            )
            for i in positions
        ]
    )
    return scored.select("customer_id", F.inline(entries))


def feature_labels(linear_model: DataFrame) -> DataFrame:
    """Dimension table: slot index and name with readable label and business concept."""
    slots = linear_model.where(F.col("slot_index") >= 0).select("slot_index", "slot_name")
    name = F.col("slot_name")
    return slots.select(
        "slot_index",
        "slot_name",
        slot_label_col(name).alias("label"),
        slot_concept_col(name).alias("concept"),
    )


def _linear_attribution_ctes() -> str:
    """CTEs ending in ``a(rid, customer_id, slot_index, slot_name, x, attr)`` and ``f`` (features)."""
    from churnscope.functions.features import engineer_features_sql

    wide = """
      SELECT c.customer_id, c.gender, c.senior_citizen, c.partner, c.dependents, c.tenure,
             s.phone_service, s.multiple_lines, s.internet_service, s.online_security,
             s.online_backup, s.device_protection, s.tech_support, s.streaming_tv,
             s.streaming_movies, a.contract, a.paperless_billing, a.payment_method,
             a.monthly_charges, a.total_charges, ch.churn, ch.churn_flag
      FROM customers c JOIN services s USING (customer_id)
      JOIN accounts a USING (customer_id) JOIN churn_status ch USING (customer_id)"""
    numeric = " UNION ALL ".join(
        f"SELECT rid, '{c}' AS slot, CAST({c} AS DOUBLE) AS x FROM f" for c in NUMERIC_FEATURES
    )
    indicators = " UNION ALL ".join(
        f"SELECT rid, '{c}_' || {c} AS slot, 1.0 AS x FROM f WHERE {c} IS NOT NULL" for c in CATEGORICAL_FEATURES
    )
    return f"""
WITH v AS ({wide}), r AS (SELECT row_number() OVER () AS rid, * FROM v),
f AS ({engineer_features_sql('r', ('rid', 'customer_id'))}),
xs AS ({numeric} UNION ALL {indicators}),
lm AS (SELECT * FROM linear_model WHERE slot_index >= 0),
b AS (SELECT coefficient AS intercept FROM linear_model WHERE slot_index = -1),
a AS (
  SELECT f.rid, f.customer_id, lm.slot_index, lm.slot_name, coalesce(xs.x, 0.0) AS x,
         lm.coefficient * (coalesce(xs.x, 0.0) - lm.center) / lm.scale AS attr
  FROM f CROSS JOIN lm LEFT JOIN xs ON xs.rid = f.rid AND xs.slot = lm.slot_name
)"""


def _linear_attributions_sql() -> str:
    return _linear_attribution_ctes() + """
SELECT customer_id, (SELECT intercept FROM b) AS base_value,
       list(attr ORDER BY slot_index) AS attributions,
       (SELECT intercept FROM b) + sum(attr) AS log_odds,
       1 / (1 + exp(-((SELECT intercept FROM b) + sum(attr)))) AS churn_probability
FROM a GROUP BY rid, customer_id
"""


def _slot_case_sql(name: str, of_slot) -> str:
    """CASE over every slot of the frozen model that has a value under ``of_slot``."""
    levels = {
        "contract": ("Month-to-month", "One year", "Two year"),
        "internet_service": ("DSL", "Fiber optic", "No"),
        "payment_method": ("Bank transfer (automatic)", "Credit card (automatic)", "Electronic check", "Mailed check"),
        "tenure_group": ("0-12", "13-24", "25-48", "49+"),
        "gender": ("Male", "Female"),
    }
    either = ("Yes", "No", "No internet service", "No phone service")
    slots = [*NUMERIC_FEATURES, *(f"{c}_{v}" for c in CATEGORICAL_FEATURES for v in levels.get(c, either))]
    return f"CASE {name} " + " ".join(f"WHEN '{s}' THEN '{of_slot(s)}'" for s in slots) + f" ELSE {name} END"


def _label_sql(name: str) -> str:
    return _slot_case_sql(name, slot_label)


def _concept_sql(name: str) -> str:
    return _slot_case_sql(name, slot_concept)


def _active_factors_sql() -> str:
    numeric = ", ".join(f"'{c}'" for c in NUMERIC_FEATURES)
    flags = ", ".join(f"'{c}'" for c in FLAG_FEATURES)
    return _linear_attribution_ctes() + f"""
SELECT customer_id, slot_name AS feature, {_concept_sql('slot_name')} AS concept,
       CAST(round(CAST(CAST(attr AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS impact,
       CASE WHEN slot_name IN ({numeric}) THEN CAST(round(CAST(CAST(x AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS value,
       CASE WHEN slot_name IN ({numeric}) THEN NULL ELSE 'yes' END AS value_text
FROM a
WHERE CASE WHEN slot_name NOT IN ({numeric}) THEN x = 1.0
           WHEN slot_name IN ({flags}) THEN x <> 0
           ELSE true END
"""


def _global_importance_sql() -> str:
    return _linear_attribution_ctes() + f""",
per_slot AS (
  SELECT slot_index, slot_name, {_label_sql('slot_name')} AS label, avg(abs(attr)) AS mean_abs
  FROM a GROUP BY slot_index, slot_name
), per_label AS (
  SELECT label, max(mean_abs) AS mean_abs, min(slot_index) AS slot_index,
         arg_min(slot_name, slot_index) AS feature
  FROM per_slot GROUP BY label
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY mean_abs DESC, slot_index ASC) AS rank FROM per_label
)
SELECT CAST(rank AS INTEGER) AS rank, feature, label,
       CAST(round(CAST(CAST(mean_abs AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS mean_abs_shap
FROM ranked WHERE rank <= 15 ORDER BY rank
"""


ACTIVE_FACTORS_SQL = _active_factors_sql()
GLOBAL_IMPORTANCE_SQL = _global_importance_sql()
LINEAR_ATTRIBUTIONS_SQL = _linear_attributions_sql()


def _recommend_action_sql() -> str:
    from churnscope.functions.features import YES_STRIPPED
    from churnscope.functions.labels import ACTIONS
    from churnscope.sources.tables import ADDONS

    total = " + ".join(
        f"coalesce(CAST(regexp_full_match({a}, '{YES_STRIPPED[1:-1]}') AS INTEGER), 0)" for a in ADDONS
    )
    texts = " ".join(f"WHEN '{code}' THEN '{text}'" for code, text in ACTIONS)
    return f"""
WITH v AS (
  SELECT c.customer_id, c.tenure, s.internet_service, s.tech_support, a.contract, a.payment_method,
         a.monthly_charges, {total} AS total_services
  FROM customers c JOIN services s USING (customer_id)
  JOIN accounts a USING (customer_id) JOIN churn_status ch USING (customer_id)
), coded AS (
  SELECT customer_id,
         CASE WHEN coalesce(contract = 'Month-to-month' AND tenure < 12, false) THEN 'offer_term_contract'
              WHEN coalesce(tech_support = 'No' AND internet_service IS DISTINCT FROM 'No', false)
                THEN 'bundle_tech_support'
              WHEN coalesce(payment_method IN ('Electronic check', 'Mailed check'), false) THEN 'move_to_autopay'
              WHEN coalesce(internet_service = 'Fiber optic' AND monthly_charges > 80, false)
                THEN 'line_check_plan_review'
              WHEN total_services <= 1 THEN 'add_protection'
              ELSE 'courtesy_call' END AS action_code
  FROM v
)
SELECT customer_id, action_code, CASE action_code {texts} END AS action_text FROM coded
"""


RECOMMEND_ACTION_SQL = _recommend_action_sql()
