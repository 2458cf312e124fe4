"""Item jobs: the item master, per-SKU sales metrics and keyword categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hallmark.operators import items as it
from hallmark.plans import common
from hallmark.plans.common import CLEAN_LINES_SQL


def build_item_master(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Gold items then silver items with metal-local serials, weight per piece and default category. The table is written to ``out_dir``."""
    return common.written(it.item_master(common.catalogue(spark, root)), "build_item_master", out_dir)


BUILD_ITEM_MASTER_SQL = """SELECT item_id, metal || '-' || CAST(serial AS VARCHAR) AS item_key, metal, serial, item_name,
       coalesce(item_category, 'Other') AS item_category, avg_weight_per_pc,
       CAST(row_number() OVER (ORDER BY CASE WHEN metal = 'Gold' THEN 0 WHEN metal = 'Silver' THEN 1 ELSE 2 END,
                                        serial, item_id) AS BIGINT) AS display_order
FROM catalogue"""


def item_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Pieces, weight and amount sold per SKU across the chain, with its share of the metal's amount."""
    lines = common.sales(spark, root, ["item_id", "quantity", "weight_grams", "final_price"])
    return it.item_metrics(lines, common.catalogue(spark, root))


ITEM_METRICS_SQL = f"""WITH {CLEAN_LINES_SQL},
p AS (SELECT L.item_id, k.metal, CAST(sum(L.quantity) AS BIGINT) AS pieces,
             CAST(coalesce(sum(L.weight_grams), 0) AS DECIMAL(28,3)) AS net_weight, sum(L.final_price) AS amount
      FROM L LEFT JOIN catalogue k USING (item_id) GROUP BY ALL),
t AS (SELECT metal, sum(amount) AS total FROM p GROUP BY ALL)
SELECT p.item_id, p.metal, pieces, net_weight, amount,
       CASE WHEN pieces <> 0 THEN CAST(net_weight AS DOUBLE) / CAST(pieces AS DOUBLE) ELSE CAST(net_weight AS DOUBLE) END
         AS avg_weight_per_pc,
       CASE WHEN CAST(t.total AS DOUBLE) = 0 THEN NULL ELSE CAST(amount AS DOUBLE) / CAST(t.total AS DOUBLE) END AS sales_weight
FROM p LEFT JOIN t ON t.metal IS NOT DISTINCT FROM p.metal"""


def item_categories(spark: SparkSession, root: str, rules=it.DEFAULT_CATEGORY_RULES) -> DataFrame:
    """Category of every SKU from keyword rules on its name and metal, defaulting to Other."""
    return it.item_categories(common.catalogue(spark, root), it.rules_table(spark, rules))


def _rules_values(rules) -> str:
    return ", ".join(f"('{m}', '{k}', '{c}', {p})" for m, k, c, p in rules)


ITEM_CATEGORIES_SQL = f"""WITH r AS (SELECT * FROM (VALUES {_rules_values(it.DEFAULT_CATEGORY_RULES)}) t(metal, keyword, category, priority)),
h AS (SELECT k.item_id, arg_min(r.category, (r.priority, r.category)) AS derived
      FROM catalogue k JOIN r ON r.metal = k.metal AND contains(upper(k.item_name), upper(r.keyword)) GROUP BY ALL)
SELECT k.item_id, k.metal, k.item_name, k.item_category AS stored_category, coalesce(h.derived, 'Other') AS derived_category
FROM catalogue k LEFT JOIN h USING (item_id)"""


def learned_category_rules(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Keyword rules learned from the catalogue's own names, for use in :func:`item_categories`.

    Their accuracy on SKUs that were held out of learning is written as table ``category_rule_accuracy``.
    """
    items = it.learning_items(common.catalogue(spark, root))
    rules = common.written(it.learn_category_rules(items.where("not held_out")), "learned_category_rules", out_dir)
    common.written(it.rule_accuracy(items, rules), "category_rule_accuracy", out_dir)
    return rules.select("metal", "priority", "keyword", "category", "items", "correct")
