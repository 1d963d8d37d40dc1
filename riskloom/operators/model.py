"""Linear (logistic) models stored as parameter tables, and scoring with them.

A model is a small table with one row per parameter::

    param_id, model_id, block (num | cat | emb | intercept), feature, category,
    output_name, fill_number, fill_text, center, scale, weight

``num`` rows standardise a numeric column (after filling nulls), ``cat`` rows
are one-hot levels of a categorical column, ``emb`` rows standardise element i
of a vector column (feature ``emb_i``) and the intercept row holds the bias.
The same layout is produced by training and read from external model tables,
so one scorer serves both.

Scoring compiles the parameters into one column expression per row: it is a
projection inside whole-stage code generation, with no shuffle and no Python.
The parameters themselves come to the driver; their number is the model's
feature count, independent of the data, and is checked against a limit.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from dataclasses import dataclass, field
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PARAM_SCHEMA = (
    "param_id bigint, model_id string, block string, feature string, category string, "
    "output_name string, fill_number double, fill_text string, center double, scale double, "
    "weight double"
)
PARAM_COLUMNS = [f.split()[0] for f in PARAM_SCHEMA.split(", ")]
_EMB = re.compile(r"^emb_(\d+)$")


@dataclass(frozen=True)
class Param:
    param_id: int
    block: str
    feature: str | None
    category: str | None
    output_name: str
    fill_number: float | None
    fill_text: str | None
    center: float | None
    scale: float | None
    weight: float


@dataclass
class LinearModel:
    model_id: str
    params: list[Param]
    dropped: list[str] = field(default_factory=list)
    encoder: str | None = None  # of the vectors that the emb parameters were fitted on

    @classmethod
    def from_encoder_table(cls, table: DataFrame) -> "LinearModel":
        """The model of a table that names its encoder and has no fill values or output names."""
        rows = table.orderBy("param_id").collect()
        encoders = {r["encoder"] for r in rows}
        if len(encoders) != 1:
            raise ValueError(f"expected the parameters of one encoder, found {sorted(map(str, encoders))}")
        params = []
        for r in rows:
            level = r["category"] if r["block"] == "cat" else None
            name = "intercept" if r["block"] == "intercept" else f"{r['block']}__{r['feature']}"
            params.append(Param(r["param_id"], r["block"], r["feature"], level,
                                name if level is None else f"{name}_{level}", None, None,
                                r["center"], r["scale"], r["weight"]))
        return cls("requests", params, encoder=encoders.pop())

    @classmethod
    def from_table(cls, table: DataFrame, model_id: str) -> "LinearModel":
        rows = (table.where(F.col("model_id") == model_id).select(*PARAM_COLUMNS[:1], *PARAM_COLUMNS[2:])
                .orderBy("param_id").collect())
        if not rows:
            raise ValueError(f"no parameters for model {model_id}")
        params = [Param(**{k: r[k] for k in Param.__dataclass_fields__}) for r in rows]
        return cls(model_id, params)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        data = [(p.param_id, self.model_id, p.block, p.feature, p.category, p.output_name,
                 p.fill_number, p.fill_text, p.center, p.scale, p.weight) for p in self.params]
        return spark.createDataFrame(data, PARAM_SCHEMA)

    @property
    def intercept(self) -> float:
        return sum(p.weight for p in self.params if p.block == "intercept")

    @property
    def terms(self) -> list[Param]:
        """Non-intercept parameters in param_id order (the feature order)."""
        return [p for p in self.params if p.block != "intercept"]

    def input_columns(self) -> list[str]:
        return list(dict.fromkeys(p.feature for p in self.terms if p.block in ("num", "cat") and p.feature))


def feature_value(p: Param, vector_col: str | None = None, impute: bool = True) -> Column:
    """The transformed value of one parameter's feature for each row.

    num / emb: (x - center) / scale with x filled by fill_number when null
    (``impute``); cat: 1.0 when the (filled) value equals the level, else 0.0.
    A parameter without a feature reads a null value (so only its fill
    applies), and a value that still cannot be computed (a null center or
    scale, an unfilled null) counts as 0: it adds nothing to the margin.
    """
    if p.block == "num":
        x = F.col(p.feature).cast("double") if p.feature else F.lit(None).cast("double")
        if impute and p.fill_number is not None:
            x = F.coalesce(x, F.lit(float(p.fill_number)))
        z = (x - _lit(p.center)) / _lit(p.scale)
    elif p.block == "cat":
        v = F.col(p.feature).cast("string") if p.feature else F.lit(None).cast("string")
        if impute and p.fill_text is not None:
            v = F.coalesce(v, F.lit(p.fill_text))
        return F.when(v == F.lit(p.category), F.lit(1.0)).otherwise(F.lit(0.0))
    elif p.block == "emb":
        if vector_col is None:
            raise ValueError("model has vector parameters; pass the vector column")
        m = _EMB.match(p.feature or "")
        e = (F.try_element_at(F.col(vector_col), F.lit(int(m.group(1)) + 1)).cast("double") if m
             else F.lit(None).cast("double"))
        if p.fill_number is not None:
            e = F.coalesce(e, F.lit(float(p.fill_number)))
        z = (e - _lit(p.center)) / _lit(p.scale)
    else:
        raise ValueError(f"unknown block {p.block}")
    return F.coalesce(F.nanvl(z, F.lit(None).cast("double")), F.lit(0.0))


def _lit(v) -> Column:
    return F.lit(None).cast("double") if v is None else F.lit(float(v))


def balanced_sum(exprs: list[Column]) -> Column:
    """Sum of many columns as a balanced tree, keeping the expression shallow."""
    if not exprs:
        return F.lit(0.0)
    while len(exprs) > 1:
        exprs = [exprs[i] + exprs[i + 1] if i + 1 < len(exprs) else exprs[i] for i in range(0, len(exprs), 2)]
    return exprs[0]


def number_of(text: Column, numbers: dict[str, float]) -> Column:
    """The number that ``numbers`` has for a text, or null.

    Spark searches a map from end to end, so the texts are spread over as many maps as there are
    texts; a row then costs the same for any number of them. The maps are one constant in the plan.
    """
    if not numbers:
        return F.lit(None).cast("double")
    maps: dict[int, dict[str, float]] = defaultdict(dict)
    for key, number in numbers.items():
        maps[crc32(key.encode()) % len(numbers)][key] = float(number)
    table = F.from_json(F.lit(json.dumps([maps[i] for i in range(len(numbers))])), "array<map<string,double>>")
    return F.try_element_at(F.get(table, (F.crc32(text) % len(numbers)).cast("int")), text)


def _level_weights(params: list[Param], impute: bool) -> Column:
    """Weight of the row's level for one categorical column: a single lookup, 0 when unseen."""
    p0 = params[0]
    v = F.col(p0.feature).cast("string") if p0.feature else F.lit(None).cast("string")
    if impute and p0.fill_text is not None:
        v = F.coalesce(v, F.lit(p0.fill_text))
    weights: dict[str, float] = {}
    for p in params:
        if p.category is not None:
            weights[p.category] = weights.get(p.category, 0.0) + float(p.weight)
    return F.coalesce(number_of(v, weights), F.lit(0.0))


def margin_expr(model: LinearModel, vector_col: str | None = None, impute: bool = True) -> Column:
    """Log-odds: intercept plus every weighted feature value.

    The levels of a categorical column (with one fill value) add one
    lookup, not one comparison each, so large vocabularies keep the
    expression small and a row's work the same.
    """
    terms = [F.lit(float(p.weight)) * feature_value(p, vector_col, impute)
             for p in model.terms if p.block != "cat"]
    groups: dict[tuple, list[Param]] = {}
    for p in model.terms:
        if p.block == "cat":
            groups.setdefault((p.feature, p.fill_text if impute else None), []).append(p)
    terms += [_level_weights(g, impute) for g in groups.values()]
    return F.lit(float(model.intercept)) + balanced_sum(terms)


def probability(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def score(df: DataFrame, model: LinearModel, vector_col: str | None = None, impute: bool = True,
          keep: list[str] | None = None) -> DataFrame:
    """Add margin, failure_probability and predicted_label (1 when p > 0.5)."""
    keep = df.columns if keep is None else keep
    scored = df.select(*keep, margin_expr(model, vector_col, impute).alias("margin"))
    p = probability(F.col("margin"))
    return scored.withColumn("failure_probability", p).withColumn(
        "predicted_label", (F.col("failure_probability") > 0.5).cast("int"))
