"""Item master, per-SKU sales metrics and keyword-based categories."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hallmark.functions.columns import ratio
from hallmark.operators.ranking import global_positions
from hallmark.session import checkpoint_root

# Default naming conventions of the chain's catalogue: (metal, keyword in the
# upper-cased name, category, priority; the lowest priority wins).
DEFAULT_CATEGORY_RULES = (
    ("Gold", "PAYAL", "Anklets", 1), ("Gold", "KADA", "Bangles", 1), ("Gold", "BRACELET", "Bracelets", 1),
    ("Gold", "CHAIN", "Chains", 1), ("Gold", "COIN", "Coins", 1), ("Gold", "JHUMKI", "Earrings", 1),
    ("Gold", "MURTI", "Idols", 1), ("Gold", "SUTRA", "Mangalsutra", 1), ("Gold", "HAAR", "Necklaces", 1),
    ("Gold", "NATH", "Nose Pins", 1), ("Gold", "LOCKET", "Pendants", 1), ("Gold", "RING", "Rings", 2),
    ("Silver", "PAYAL", "Anklets", 1), ("Silver", "KADA", "Bangles", 1), ("Silver", "BRACELET", "Bracelets", 1),
    ("Silver", "CHAIN", "Chains", 1), ("Silver", "COIN", "Coins", 1), ("Silver", "JHUMKI", "Earrings", 1),
    ("Silver", "MURTI", "Idols", 1), ("Silver", "HAAR", "Necklaces", 1), ("Silver", "NATH", "Nose Pins", 1),
    ("Silver", "LOCKET", "Pendants", 1), ("Silver", "DEEPA", "Pooja Articles", 1),
    ("Silver", "METTI", "Toe Rings", 1), ("Silver", "BOWL", "Utensils", 1), ("Silver", "RING", "Rings", 2),
)
METAL_ORDER = ("Gold", "Silver")


def item_master(catalogue: DataFrame) -> DataFrame:
    """Gold items then silver items by serial, each with ``item_key`` = metal-serial."""
    metal_rank = F.when(F.col("metal") == METAL_ORDER[0], 0).when(F.col("metal") == METAL_ORDER[1], 1).otherwise(2)
    base = catalogue.select(
        "item_id", F.concat_ws("-", F.col("metal"), F.col("serial").cast("string")).alias("item_key"), "metal",
        "serial", "item_name", F.coalesce("item_category", F.lit("Other")).alias("item_category"),
        "avg_weight_per_pc", metal_rank.alias("_metal_rank"))
    ordered = global_positions(base, [F.col("_metal_rank").asc(), F.col("serial").asc(), F.col("item_id").asc()],
                               position_col="display_order")
    return ordered.select("item_id", "item_key", "metal", "serial", "item_name", "item_category",
                          "avg_weight_per_pc", "display_order")


def item_metrics(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Pieces, weight and amount sold per SKU, weight per piece and share of its metal's amount."""
    per = lines.groupBy("item_id").agg(
        F.sum("quantity").alias("pieces"),
        F.coalesce(F.sum("weight_grams"), F.lit(0).cast("decimal(28,3)")).cast("decimal(28,3)").alias("net_weight"),
        F.sum("final_price").alias("amount"))
    per = per.join(catalogue.select("item_id", "metal"), "item_id", "left")
    metal_totals = per.groupBy("metal").agg(F.sum("amount").alias("_metal_amount"))
    out = per.join(metal_totals, "metal", "left")
    weight = F.when(F.col("pieces") != 0, ratio(F.col("net_weight"), F.col("pieces"))) \
        .otherwise(F.col("net_weight").cast("double"))
    return out.select("item_id", "metal", "pieces", "net_weight", "amount", weight.alias("avg_weight_per_pc"),
                      ratio(F.col("amount"), F.col("_metal_amount")).alias("sales_weight"))


def rules_table(spark: SparkSession, rules: Iterable[tuple[str, str, str, int]]) -> DataFrame:
    return spark.createDataFrame(list(rules), "metal string, keyword string, category string, priority int")


def item_categories(catalogue: DataFrame, rules: DataFrame) -> DataFrame:
    """Category of each SKU from keyword rules on its upper-cased name, per metal; 'Other' without a match.

    The rule list is small and supplied by the caller, so it is broadcast;
    a match is an equi-join on metal plus a ``contains`` test.
    """
    items = catalogue.select("item_id", "metal", "item_name", F.col("item_category").alias("stored_category"))
    r = F.broadcast(rules.select("metal", F.upper("keyword").alias("_kw"), "category", "priority"))
    hits = items.join(r, (items.metal == r.metal) & F.upper(items.item_name).contains(r._kw)) \
        .groupBy("item_id").agg(F.min_by("category", F.struct("priority", "category")).alias("_derived"))
    return items.join(hits, "item_id", "left").select(
        "item_id", "metal", "item_name", "stored_category",
        F.coalesce("_derived", F.lit("Other")).alias("derived_category"))


def learning_items(catalogue: DataFrame, held_out_every: int = 5) -> DataFrame:
    """Categorised SKUs (item_id, metal, item_name, item_category), ``held_out`` where the serial is divisible by the given number."""
    return catalogue.where("item_category is not null").select(
        "item_id", "metal", "item_name", "item_category", (F.col("serial") % held_out_every == 0).alias("held_out"))


def learn_category_rules(items: DataFrame, least_share: float = 0.8, least_items: int = 2) -> DataFrame:
    """Keyword rules for :func:`item_categories`, learned from categorised names: (metal, priority, keyword, category, items, correct).

    A keyword is a word of some name. It speaks for a category by the share of names with it that are of
    this category, times the share of the category's names that have it; so a word of all a category's names
    and no others comes first, and words that fell into one category by chance come last. Each
    round takes every category's best word whose names are of the category to ``least_share`` or more, then sets the names
    it decides aside, since RING can only speak for rings once EARRING has taken the earrings. What no
    word decides gets the commonest category left, by a rule with an empty keyword. ``items`` and
    ``correct`` count the names that each rule decides when the rules are applied.
    """
    checkpoint_root(items.sparkSession)
    names = items.select("item_id", "metal", F.col("item_category").alias("category"), F.upper("item_name").alias("name"))
    words = names.select("item_id", "metal", "category", F.explode(F.array_distinct(F.split("name", r"\s+"))).alias("word")).where("word <> ''")
    # A keyword may also stand inside longer words, so names are looked up by all parts of their words.
    parts = F.expr("flatten(transform(sequence(1, length(word)), i -> transform(sequence(1, length(word) - i + 1), n -> substring(word, i, n))))")
    hits = words.select("item_id", "metal", "category", F.explode(parts).alias("keyword")).join(
        words.select("metal", F.col("word").alias("keyword")).distinct(), ["metal", "keyword"]).distinct().checkpoint()
    left, rules, number = names.select("item_id", "metal", "category"), None, 0
    while True:
        number += 1
        found = hits.join(left.select("item_id"), "item_id", "left_semi").groupBy("metal", "keyword", "category").agg(F.count("*").alias("n"))
        of_word = found.groupBy("metal", "keyword").agg(F.sum("n").alias("with_word"))
        of_category = left.groupBy("metal", "category").agg(F.count("*").alias("in_category"))
        score = F.col("n") * F.col("n") / (F.col("with_word") * F.col("in_category"))
        best = (found.join(of_word, ["metal", "keyword"]).join(of_category, ["metal", "category"])
                .where((F.col("n") >= least_items) & (F.col("n") >= least_share * F.col("with_word"))).withColumn("score", score)
                .groupBy("metal", "category").agg(F.max_by(F.struct("keyword", "score"), F.struct("score", F.length("keyword"), "keyword")).alias("b"))
                .select("metal", "category", "b.*").withColumn("round", F.lit(number)).checkpoint())
        if best.isEmpty():
            break
        rules = best if rules is None else rules.unionByName(best)
        decided = hits.join(best.select("metal", "keyword").distinct(), ["metal", "keyword"], "left_semi").select("item_id")
        left = left.join(decided, "item_id", "left_anti").checkpoint()
    rest = left.groupBy("metal", "category").agg(F.count("*").alias("n")).groupBy("metal").agg(
        F.max_by("category", F.struct("n", "category")).alias("category")).select(
        "metal", "category", F.lit("").alias("keyword"), F.lit(0.0).alias("score"), F.lit(number).alias("round"))
    rules = rest if rules is None else rules.unionByName(rest)
    order = Window.partitionBy("metal").orderBy("round", F.desc("score"), "keyword", "category")
    rules = rules.select("metal", "keyword", "category", F.row_number().over(order).cast("long").alias("priority")).checkpoint()
    matches = hits.select("item_id", "metal", "keyword").unionByName(names.select("item_id", "metal", F.lit("").alias("keyword")))
    first = matches.join(rules, ["metal", "keyword"]).groupBy("item_id").agg(F.min("priority").alias("priority"))
    counts = names.join(first, "item_id").withColumnRenamed("category", "own").join(rules, ["metal", "priority"]).groupBy(
        "metal", "priority", "keyword", "category").agg(F.count("*").alias("items"), F.count_if(F.col("own") == F.col("category")).alias("correct"))
    return counts


def rule_accuracy(items: DataFrame, rules: DataFrame) -> DataFrame:
    """Per metal, the share of held-out SKUs that ``rules`` place right, beside always answering the commonest category."""
    placed = item_categories(items.where("held_out"), rules).withColumnRenamed("stored_category", "item_category")
    usual = items.where("not held_out").groupBy("metal", "item_category").agg(F.count("*").alias("n")).groupBy("metal").agg(
        F.max_by("item_category", F.struct("n", "item_category")).alias("usual"))
    answers = {"accuracy": "derived_category", "commonest_accuracy": "usual"}
    return placed.join(usual, "metal", "left").groupBy("metal").agg(F.count("*").alias("held_out_items"), *(
        F.avg((F.col("item_category") == F.col(answer)).cast("double")).alias(name) for name, answer in answers.items()))
