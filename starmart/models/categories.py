"""Category suggestions from a product's text and attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starmart.operators.joins import lookup
from starmart.operators.tables import ensure_min_partitions
from starmart.sources.scratch import checkpointed

_TEXT_FIELDS = {
    "name": "concat_ws(' ', ProductName, ModelName)",
    "text": "coalesce(ProductDescription, '')",
}
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_ATTRIBUTES = {
    "line": "lower(trim(ProductLine))",
    "colour": "lower(trim(Color))",
    "size": "lower(trim(Size))",
    "price": "floor(2 * ln(ListPrice))",
    "weight": "floor(2 * ln(Weight))",
    "days": "DaysToManufacture",
}
# Every product has this feature, so its counts give the number of products per category.
_WILDCARD = "'*'"


def suggest_categories(products: DataFrame, smoothing: float = 0.5) -> DataFrame:
    """Return each raw product's known category and its leave-one-out naive Bayes prediction.

    The model consists of feature counts per category, so a product is excluded from its own prediction
    by subtracting its counts. This gives a held-out prediction for every product from a single fit.
    """
    features = checkpointed(_extract_features(ensure_min_partitions(products)))
    occurrences = features.selectExpr(
        "ProdutoKey",
        "known",
        "size(features) AS length",
        "explode(features) AS feature",
    )
    counts = checkpointed(
        occurrences.groupBy("feature", F.expr("known AS category")).count()
    )
    vocab_size = counts.selectExpr("count(DISTINCT feature)").first()[0]
    labelled_counts = counts.filter("category IS NOT NULL")

    self_count = "int(known <=> category)"
    evidence = (
        lookup(occurrences, labelled_counts, "feature")
        .groupBy("ProdutoKey", "known", "length", "category")
        .agg(
            # Sum as decimals so the score does not depend on summation order.
            F.expr(
                f"sum(CAST(log1p((count - {self_count}) / {smoothing}) AS decimal(8, 5))) AS evidence"
            ),
            F.expr(
                f"max(count - {self_count}) FILTER (WHERE feature = {_WILDCARD}) AS peers"
            ),
        )
    )
    category_totals = labelled_counts.groupBy("category").agg(
        F.expr("sum(count) AS volume")
    )
    score = f"double(evidence) - length * ln(volume - {self_count} * length + {smoothing * vocab_size})"
    best_category = f"min_by(category, struct(-({score}), category))"
    return (
        lookup(evidence, category_totals, "category")
        .groupBy("ProdutoKey", F.expr("known AS known_category_key"))
        .agg(
            F.expr(
                f"{best_category} FILTER (WHERE peers > 0) AS predicted_category_key"
            )
        )
    )


def held_out_accuracy(suggestions: DataFrame) -> Row:
    """Return the number of `products` with a known category and the `accuracy` of their predictions."""
    labelled = suggestions.filter("known_category_key IS NOT NULL")
    is_correct = "int(known_category_key <=> predicted_category_key)"
    return labelled.selectExpr(
        "count(*) AS products", f"avg({is_correct}) AS accuracy"
    ).first()


def _extract_features(products: DataFrame) -> DataFrame:
    """Extract each product's distinct features: the words in its untruncated text fields, and its attribute values."""
    word_exprs = (
        f"transform(regexp_extract_all(lower({text}), r'{_WORD_PATTERN}', 0), word -> concat('{field}:', word))"
        for field, text in _TEXT_FIELDS.items()
    )
    attr_exprs = ", ".join(
        f"concat('{field}=', {value})" for field, value in _ATTRIBUTES.items()
    )
    return products.selectExpr(
        "ProductKey AS ProdutoKey",
        "ProductCategoryKey AS known",
        f"array_distinct(concat({', '.join(word_exprs)}, array_compact(array({_WILDCARD}, {attr_exprs})))) AS features",
    )
