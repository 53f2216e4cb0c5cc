"""DuckDB reference SQL for the order and price queries."""

ORDERS_WITHOUT_ITEMS = """
SELECT o_orderkey, o_orderdate, o_custkey, o_orderstatus FROM orders ANTI JOIN lineitem ON l_orderkey = o_orderkey"""

ORDERS_ITEMS_OUTER_JOIN = """
SELECT o_orderkey, o_orderstatus, l_linenumber, l_partkey, l_quantity, l_orderkey NOTNULL AS has_item
FROM orders LEFT JOIN lineitem ON l_orderkey = o_orderkey"""

ORDER_REDUCTIONS = """
SELECT l_orderkey, count(*) AS n_items, sum(l_quantity) AS quantity_sum, product(l_linenumber) AS line_product
FROM lineitem GROUP BY l_orderkey"""

ORDER_PACK_SIZES = """
SELECT l_orderkey, CASE WHEN count(q) > 0 THEN list_reduce(list(q) FILTER (q NOTNULL), lambda a, b: gcd(a, b)) END
           AS pack_size
FROM (SELECT l_orderkey, CASE WHEN TRY_CAST(l_quantity AS INTEGER) = l_quantity THEN abs(l_quantity)::BIGINT END AS q
      FROM lineitem)
GROUP BY l_orderkey"""

LINE_CHARGES = """
SELECT l_orderkey, l_linenumber, l_extendedprice * CASE WHEN l_extendedprice > 1000 THEN 0.05 ELSE 0.1 END AS fee,
       l_extendedprice * 1.1 AS taxed_amount,
       CASE WHEN l_linestatus = 'O' OR l_extendedprice > 500 * l_quantity THEN 0 ELSE 50 END AS delivery_charge,
       l_shipdate::DATE + 1 AS delivery_date
FROM lineitem"""

MAX_PRICE_PER_YEAR = """
SELECT year(o_orderdate)::INTEGER AS price_year, max(o_totalprice) AS max_price
FROM orders WHERE o_orderdate NOTNULL AND NOT isnan(o_totalprice) GROUP BY ALL"""

AVG_PRICE_BY_SIZE = """
SELECT p_size, count(*) AS n_listings, sum(p_retailprice) AS total_price, avg(p_retailprice) AS avg_price
FROM part WHERE p_retailprice NOTNULL GROUP BY p_size"""
