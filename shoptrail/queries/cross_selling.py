"""Cross-selling queries for items that are bought or browsed together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import associations, communities, graphs
from shoptrail.operators.sessions import view_transitions
from shoptrail.queries.common import WITH_LOG, log_events


def _pairs_sql(column: str) -> str:
    """Return CTEs for user baskets of `column` (`owned`) and their pairs in both orders (`pairs`)."""
    return f"""{WITH_LOG},
owned AS (SELECT DISTINCT user_id, {column} AS item FROM buys WHERE {column} IS NOT NULL),
counted AS (SELECT *, count(*) OVER (PARTITION BY item) AS buyers FROM owned),
pairs AS (
    SELECT a.item AS item_a, b.item AS item_b, a.buyers AS n_a, b.buyers AS n_b,
           count(*) AS pair_users
    FROM counted a JOIN counted b ON a.user_id = b.user_id AND a.item <> b.item
    GROUP BY ALL
)"""


WITH_ITEM_PAIRS = _pairs_sql("item_id")
_BASKET_COUNT = "(SELECT count(DISTINCT user_id) FROM owned)"
_RULE_MEASURES = f"""pair_users, pair_users / {_BASKET_COUNT} AS support, pair_users / n_a AS confidence,
       pair_users * {_BASKET_COUNT} / (n_a * n_b) AS lift
FROM pairs"""


def item_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support, confidence and lift for every pair of items bought by the same user."""
    return associations.item_associations(log_events(spark, data_dir))


ITEM_ASSOCIATIONS_SQL = f"{WITH_ITEM_PAIRS} SELECT item_a, item_b, {_RULE_MEASURES}"


def item_associations_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-purchase association rules among the 50 best sellers."""
    return associations.best_seller_associations(log_events(spark, data_dir))


ITEM_ASSOCIATIONS_TOP_SQL = f"""{WITH_ITEM_PAIRS},
best AS (
    SELECT item_id FROM buys GROUP BY item_id QUALIFY rank() OVER (ORDER BY count(*) DESC) <= 50
)
SELECT item_a, item_b, {_RULE_MEASURES}
WHERE item_a IN (FROM best) AND item_b IN (FROM best)"""


def category_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute association rules between categories, for use when item pairs are too sparse."""
    return associations.category_associations(log_events(spark, data_dir))


CATEGORY_ASSOCIATIONS_SQL = f"""{_pairs_sql("category_id")}
SELECT item_a AS category_a, item_b AS category_b, {_RULE_MEASURES}"""


def similar_items_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs with at least three buyers each and a Jaccard similarity of at least 0.25."""
    return associations.similar_items(log_events(spark, data_dir))


SIMILAR_ITEMS_APPROX_SQL = f"""{WITH_ITEM_PAIRS}
SELECT item_a, item_b, pair_users, pair_users / (n_a + n_b - pair_users) AS jaccard
FROM pairs WHERE item_a < item_b AND n_a >= 3 AND n_b >= 3 AND jaccard >= 0.25"""


def also_bought_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to 10 items that each buyer has not bought, ranked by co-purchase counts."""
    return associations.also_bought(log_events(spark, data_dir))


ALSO_BOUGHT_RECOMMENDATIONS_SQL = f"""{WITH_ITEM_PAIRS},
neighbours AS (
    SELECT * FROM pairs
    QUALIFY row_number() OVER (PARTITION BY item_a ORDER BY pair_users DESC, item_b) <= 20
),
candidates AS (
    SELECT user_id, item_b AS item, CAST(sum(pair_users) AS BIGINT) AS score
    FROM owned JOIN neighbours ON item_a = owned.item GROUP BY user_id, item_b
)
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item) AS INT) AS rec_rank,
       item AS item_id, score
FROM candidates ANTI JOIN owned USING (user_id, item)
QUALIFY rec_rank <= 10"""


def basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules of any length with a confidence of at least 0.5."""
    return associations.basket_rules(log_events(spark, data_dir))


BASKET_RULES_SQL = f"""{WITH_LOG},
owned AS (SELECT DISTINCT user_id, item_id AS item FROM buys),
needed AS (SELECT greatest(5, ({_BASKET_COUNT} + 999) // 1000) AS users),
singles AS (
    SELECT item, list(user_id) AS users FROM owned GROUP BY item HAVING count(*) >= (FROM needed)
),
frequent(items, users) AS (
    SELECT [item], users FROM singles
    UNION ALL
    SELECT list_append(items, item), list(user_id)
    FROM (SELECT items, unnest(users) AS user_id FROM frequent) JOIN owned USING (user_id)
    WHERE item > items[-1]
    GROUP BY items, item HAVING count(*) >= (FROM needed)
),
rules AS (
    SELECT items, len(users) AS rule_users, unnest(items) AS consequent
    FROM frequent WHERE len(items) > 1
)
SELECT array_to_string(a.items, ',') AS antecedent, consequent, rule_users,
       rule_users / {_BASKET_COUNT} AS support, rule_users / len(a.users) AS confidence,
       rule_users * {_BASKET_COUNT} / (len(a.users) * len(c.users)) AS lift
FROM rules r
JOIN frequent a ON a.items = list_filter(r.items, lambda x: x <> consequent)
JOIN singles c ON c.item = consequent
WHERE 2 * rule_users >= len(a.users)"""


def copurchase_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item bundles as the connected components formed by strong co-purchase edges."""
    return graphs.copurchase_bundles(log_events(spark, data_dir))


COPURCHASE_COMPONENTS_SQL = f"""{WITH_ITEM_PAIRS},
links AS MATERIALIZED (
    SELECT item_a, item_b FROM pairs WHERE pair_users >= 2 AND 5 * pair_users >= greatest(n_a, n_b)
),
bundles(item_id, bundle_id) USING KEY (item_id) AS (
    SELECT DISTINCT item_a, item_a FROM links
    UNION ALL
    SELECT item_b, min(changed.bundle_id)
    FROM bundles changed JOIN links ON item_a = changed.item_id
    JOIN recurring.bundles known ON known.item_id = item_b AND changed.bundle_id < known.bundle_id
    GROUP BY item_b
)
SELECT *, count(*) OVER (PARTITION BY bundle_id) AS bundle_size FROM bundles"""


def copurchase_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every purchased item to a co-purchase community, regardless of category."""
    return communities.copurchase_communities(log_events(spark, data_dir))


def item_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's PageRank in the graph of item-to-item view transitions."""
    return graphs.pagerank(view_transitions(log_events(spark, data_dir)))


ITEM_PAGERANK_SQL = f"""{WITH_LOG},
steps AS (
    SELECT lag(item_id) OVER path AS source, item_id AS target,
           event_ts - lag(event_ts) OVER path AS pause
    FROM events WHERE behavior_type = 'pv'
    WINDOW path AS (PARTITION BY user_id ORDER BY event_ts, item_id)
),
edges AS MATERIALIZED (
    SELECT source, target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM steps WHERE source <> target AND pause <= 1800 GROUP BY source, target
),
nodes AS MATERIALIZED (
    SELECT item_id, item_id NOT IN (SELECT source FROM edges) AS dead_end, count(*) OVER () AS n
    FROM (SELECT source AS item_id FROM edges UNION SELECT target FROM edges)
),
scores(iteration, item_id, dead_end, n, score) AS (
    SELECT 0, item_id, dead_end, n, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, item_id, dead_end, n,
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(dead_end, score, 0)) OVER () / n)
    FROM scores LEFT JOIN (
        SELECT target, sum(score * share) AS received
        FROM scores JOIN edges ON source = item_id GROUP BY target
    ) ON target = item_id
    WHERE iteration < 20
)
SELECT item_id, score FROM scores WHERE iteration = 20"""
