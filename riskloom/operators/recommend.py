"""Item-based collaborative filtering on ownership data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, collect_set, explode, sort_array, sqrt

from riskloom.operators.joins import attach, with_totals
from riskloom.operators.ranking import top_k_per_group
from riskloom.runtime.workspace import materialize

OWNERSHIP_COLUMNS = ("catalogue", "owner", "item")


def build_owner_baskets(ownership_df: DataFrame) -> DataFrame:
    """Collect distinct items into a sorted ``basket`` per ``catalogue`` and ``owner``."""
    grouped_by_owner = ownership_df.dropna().groupBy("catalogue", "owner")
    return grouped_by_owner.agg(sort_array(collect_set("item")).alias("basket"))


def item_similarity(basket_counts_df: DataFrame) -> DataFrame:
    """Compute the cosine ``similarity`` of each co-occurring (``item``, ``other``) pair.

    Owner vectors are L2-normalized, which down-weights large baskets. The input has one row per
    distinct ``basket`` with its ``count``, so cost depends on the catalogue, not the owner count.
    """
    basket_items_df = basket_counts_df.selectExpr(
        "*", "count / size(basket) as weight", "explode(basket) as item"
    )
    norms_df = basket_items_df.groupBy("catalogue", "item").agg(
        sqrt(F.sum("weight")).alias("length")
    )
    grouped_pairs = basket_items_df.withColumn("other", explode("basket")).groupBy(
        "catalogue", "item", "other"
    )
    dot_products_df = attach(
        grouped_pairs.agg(F.sum("weight").alias("dot")), norms_df, ["catalogue", "item"]
    )
    other_norms_df = norms_df.toDF("catalogue", "other", "other_length")
    return attach(dot_products_df, other_norms_df, ["catalogue", "other"]).selectExpr(
        "catalogue", "item", "other", "dot / (length * other_length) as similarity"
    )


def recommend(ownership_df: DataFrame, k: int = 3) -> DataFrame:
    """Recommend the top ``k`` items each owner does not have, with ``position`` and ``score``.

    An item's score is the similarity-weighted mean of the owner's vector. Ties are broken by
    ascending item. Identical baskets get identical recommendations, so each is scored only once.
    """
    basket_keys = ["catalogue", "basket"]
    owner_baskets_df = materialize(build_owner_baskets(ownership_df))
    basket_counts_df = materialize(owner_baskets_df.groupBy(*basket_keys).count())
    similarity_df = materialize(item_similarity(basket_counts_df))
    weights_df = with_totals(
        similarity_df, similarity_df, ["catalogue", "item"], total=F.sum("similarity")
    )
    owned_items_df = basket_counts_df.select(
        *basket_keys, explode("basket").alias("other")
    )
    related_items_df = attach(
        owned_items_df, weights_df, ["catalogue", "other"], "inner"
    ).selectExpr(
        *basket_keys, "item", "similarity / total / sqrt(size(basket)) as score"
    )

    # Unrelated items score 0 and rank by name, so each catalogue's first few suffice as fallbacks.
    max_basket_size = basket_counts_df.selectExpr(
        "coalesce(max(size(basket)), 0)"
    ).first()[0]
    fallback_items_df = top_k_per_group(
        similarity_df.filter("item = other"),
        ["catalogue"],
        ["item"],
        k + max_basket_size,
    )
    fallback_items_df = fallback_items_df.groupBy("catalogue").agg(
        sort_array(collect_list("item")).alias("firsts")
    )
    unrelated_items_df = attach(
        basket_counts_df, fallback_items_df, "catalogue"
    ).selectExpr(
        *basket_keys,
        f"explode(slice(array_except(firsts, basket), 1, {k})) as item",
        "0D as score",
    )

    candidates_df = related_items_df.unionByName(unrelated_items_df).filter(
        "not array_contains(basket, item)"
    )
    scores_df = candidates_df.groupBy(*basket_keys, "item").agg(
        F.sum("score").alias("score")
    )
    top_k_df = top_k_per_group(
        scores_df, basket_keys, [F.round("score", 9).desc(), "item"], k
    )
    recommendations_df = attach(
        owner_baskets_df, materialize(top_k_df), basket_keys, "inner"
    )
    return recommendations_df.select("catalogue", "owner", "position", "item", "score")
