"""Suggested hazard class and UN number for declarations that lack them.

Two naive Bayes models (one per attribute) learn from declarations that do
state the attribute. Features of a declaration: the words of its product
name (the catalog name of its SKU when the declaration has none), its
normalized battery attributes, and its product id, so that a product's other
declarations vote for their own values. Labels are normalized the way a
data steward would (hazard class trimmed, UN number trimmed and upper case),
so suggestions come out in clean form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazmart.operators import naive_bayes
from hazmart.operators.relational import materialize
from hazmart.sources.tables import Inputs

DECLARATION_KEY: tuple[str, ...] = ("product_id", "sku", "supplier_id", "class_id", "declared_at")

IMPUTATION_COLUMNS: tuple[str, ...] = (
    *DECLARATION_KEY, "hazard_class", "suggested_hazard_class", "hazard_class_confidence",
    "un_number", "suggested_un_number", "un_number_confidence",
)


def _tagged(name: str, col: str) -> F.Column:
    value = F.lower(F.trim(F.col(col)))
    return F.when(value.isNotNull() & (value != ""), F.concat(F.lit(name + ":"), value))


def declaration_features(declarations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct declarations with their feature array and normalized labels."""
    names = catalog.select("sku", F.col("product_name").alias("catalog_name")).where(
        F.col("catalog_name").isNotNull()).groupBy("sku").agg(F.min("catalog_name").alias("catalog_name"))
    rows = declarations.join(names, "sku", "left").withColumn(
        "name", F.coalesce(F.col("product_name"), F.col("catalog_name")))
    words = F.filter(F.split(F.lower(F.coalesce(F.col("name"), F.lit(""))), "[^a-z0-9]+"),
                     lambda w: F.length(w) > 1)
    attributes = F.array(
        _tagged("battery", "battery_included"), _tagged("lithium", "lithium_battery"),
        _tagged("composition", "battery_composition"),
        F.concat(F.lit("product:"), F.col("product_id").cast("string")))
    features = F.array_distinct(F.filter(F.concat(F.transform(words, lambda w: F.concat(F.lit("word:"), w)),
                                                  attributes), lambda x: x.isNotNull()))
    # A row id that treats NULL key parts as values, for joins between the stages.
    row_id = F.sha2(F.to_json(F.struct(*DECLARATION_KEY, "hazard_class", "un_number")), 256)
    return rows.select(
        row_id.alias("row_id"), *DECLARATION_KEY, "hazard_class", "un_number", features.alias("features"),
        F.nullif(F.trim(F.col("hazard_class")), F.lit("")).alias("class_label"),
        F.nullif(F.upper(F.trim(F.col("un_number"))), F.lit("")).alias("un_label"),
    ).distinct()


def model_features(rows: DataFrame, label: str) -> DataFrame:
    """Rows with the feature array of one model: the shared features plus the other attribute.

    The UN number and the hazard class predict each other strongly (a class
    3 liquid is rarely a lithium battery), so each model also sees the
    declaration's value of the other attribute, never its own.
    """
    other = "un_label" if label == "class_label" else "class_label"
    tag = F.when(F.col(other).isNotNull(), F.concat(F.lit(other + ":"), F.col(other)))
    return rows.withColumn("model_features", F.filter(F.concat("features", F.array(tag)), lambda x: x.isNotNull()))


def hazard_class_imputation(inputs: Inputs) -> DataFrame:
    """Declarations missing a hazard class or UN number, with suggested values and confidences."""
    # Four stages read the feature table: materialize it once in the shared
    # checkpoint folder instead of recomputing the catalog join each time.
    rows = materialize(declaration_features(inputs["hazmat_classification"], inputs["catalog_product"]))
    keys = ["row_id"]
    class_rows, un_rows = model_features(rows, "class_label"), model_features(rows, "un_label")
    class_model = naive_bayes.train(class_rows, "model_features", "class_label")
    un_model = naive_bayes.train(un_rows, "model_features", "un_label")
    gaps = rows.where(F.col("class_label").isNull() | F.col("un_label").isNull())
    classes = naive_bayes.suggest(class_rows.where(F.col("class_label").isNull()), keys, "model_features",
                                  class_model)
    numbers = naive_bayes.suggest(un_rows.where(F.col("un_label").isNull()), keys, "model_features", un_model)
    out = (gaps.select("row_id", *DECLARATION_KEY, "hazard_class", "un_number")
           .join(classes.withColumnsRenamed({"suggestion": "suggested_hazard_class",
                                             "confidence": "hazard_class_confidence"}), keys, "left")
           .join(numbers.withColumnsRenamed({"suggestion": "suggested_un_number",
                                             "confidence": "un_number_confidence"}), keys, "left"))
    return out.select(*IMPUTATION_COLUMNS)
