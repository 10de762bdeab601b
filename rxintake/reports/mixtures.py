"""Reports on the fingerprints, recipes and ingredients of pharmacy-compounded mixtures."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxintake.functions.compounds import get_compounds, fingerprint, ingredient_code
from rxintake.functions.lists import size_or_zero
from rxintake.functions.text import parse_iso_date
from rxintake.message import GUID
from rxintake.operators.similarity import find_similar_pairs
from rxintake.operators.skew import with_rank_by_count
from rxintake.storage import stage


def select_mixtures(dispensations: DataFrame) -> DataFrame:
    """Select dispensations with a GUID and compounds; add ``n_compounds`` and ``compoundsID``."""
    compounds = get_compounds()
    mixtures = dispensations.where(
        F.col(GUID).isNotNull() & (size_or_zero(compounds) > 0)
    )
    return mixtures.withColumns(
        {"n_compounds": size_or_zero(compounds), "compoundsID": fingerprint(compounds)}
    )


def build_recipe_catalogue(products: DataFrame) -> DataFrame:
    """Aggregate products by ``compoundsID`` and rank the recipes by dispensation count."""
    recipes = (
        products.where(F.col("compoundsID").isNotNull())
        .groupBy("compoundsID")
        .agg(
            F.count_distinct(GUID).alias("n_dispensations"),
            F.count_distinct("nihiiPharmacyNumber").alias("n_pharmacies"),
            F.count_distinct("patient").alias("n_patients"),
            F.min(parse_iso_date("messageCreateDate")).alias("first_date"),
            F.max(parse_iso_date("messageCreateDate")).alias("last_date"),
        )
    )
    return with_rank_by_count(stage(recipes), "n_dispensations", "popularity_rank")


def find_similar_recipes(
    dispensations: DataFrame, threshold: Fraction = Fraction(3, 5)
) -> DataFrame:
    """Find all recipe pairs whose ingredient sets have Jaccard similarity >= ``threshold``."""
    ingredients = F.sort_array(
        F.array_distinct(F.transform(get_compounds(), ingredient_code))
    )
    recipes = (
        select_mixtures(dispensations)
        .groupBy(F.col("compoundsID").alias("recipe"))
        .agg(F.min(ingredients).alias("ingredients"))
    )
    return find_similar_pairs(stage(recipes), "recipe", "ingredients", threshold)


def summarize_ingredient_usage(current_dispensations: DataFrame) -> DataFrame:
    """Aggregate current dispensations by ingredient and unit, using exact decimal sums."""
    compound = F.col("compound")
    kind = F.when(compound["substance"].isNotNull(), "substance").otherwise(
        "medicinalproduct"
    )
    ingredients = current_dispensations.withColumn(
        "compound", F.explode(get_compounds())
    ).select(
        GUID,
        "nihiiPharmacyNumber",
        kind.alias("kind"),
        ingredient_code(compound).alias("code"),
        "compound.quantity.unit",
        compound["quantity"]["decimal"].cast("decimal(28, 6)").alias("quantity"),
    )
    return ingredients.groupBy("kind", "code", "unit").agg(
        F.count("*").alias("n_compounds"),
        F.count_distinct(GUID).alias("n_dispensations"),
        F.count_distinct("nihiiPharmacyNumber").alias("n_pharmacies"),
        F.sum("quantity").cast("double").alias("total_quantity"),
    )
