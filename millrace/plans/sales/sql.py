"""DuckDB reference SQL for the sales queries."""

_NUMERIC_COLUMNS = (
    "item_weight",
    "item_visibility",
    "item_mrp",
    "outlet_establishment_year",
    "item_outlet_sales",
)
_CATEGORY_COLUMNS = (
    "item_fat_content",
    "item_type",
    "outlet_size",
    "outlet_location_type",
    "outlet_type",
)

SALES_DESCRIBE = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS n_values, avg({c}) AS mean_value, stddev_samp({c}) AS stddev_value,
               min({c})::DOUBLE AS min_value, max({c})::DOUBLE AS max_value FROM outlet_sales"""
    for c in _NUMERIC_COLUMNS
)

SALES_DISTINCT_COUNTS = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(DISTINCT [{c}]) AS n_distinct, count(*) - count({c}) AS n_null,
               count(*) FILTER ({c}::VARCHAR = '') AS n_empty FROM outlet_sales"""
    for c in (
        *_NUMERIC_COLUMNS,
        *_CATEGORY_COLUMNS,
        "item_identifier",
        "outlet_identifier",
    )
)

SALES_CATEGORY_FREQUENCIES = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS category, count(*) AS n_rows FROM outlet_sales GROUP BY {c}"
    for c in _CATEGORY_COLUMNS
)

SALES_MEAN_BY_OUTLET_TYPE = """
SELECT outlet_type, count(item_outlet_sales) AS n_sales, sum(item_outlet_sales) AS total_sales,
       avg(item_outlet_sales) AS mean_sales
FROM outlet_sales GROUP BY outlet_type"""

_IMPUTED_CTE = """
WITH filled AS (
    SELECT * REPLACE (
        coalesce(item_weight, avg(item_weight) OVER ()) AS item_weight,
        CASE WHEN item_visibility = 0 THEN avg(item_visibility) OVER () ELSE item_visibility END AS item_visibility,
        CASE WHEN outlet_size NOT IN ('', 'NA') THEN outlet_size
             WHEN outlet_type IN ('Grocery Store', 'Supermarket Type1') THEN 'Small'
             WHEN outlet_type IN ('Supermarket Type2', 'Supermarket Type3') THEN 'Medium' END AS outlet_size)
    FROM outlet_sales
)"""

SALES_IMPUTE = f"{_IMPUTED_CTE} SELECT line_id, item_weight, item_visibility, outlet_size FROM filled"

_IS_MISSING = {
    "item_weight": "item_weight ISNULL",
    "item_visibility": "item_visibility = 0",
    "outlet_size": "coalesce(outlet_size, '') IN ('', 'NA')",
}

SALES_MISSING_COUNTS = _IMPUTED_CTE + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, (SELECT count(*) FROM outlet_sales WHERE {condition}) AS n_before,
               (SELECT count(*) FROM filled WHERE {condition}) AS n_after"""
    for c, condition in _IS_MISSING.items()
)

OUTLET_SIZE_BY_MODE = """
WITH modes AS (
    SELECT outlet_type AS kind, outlet_size AS usual FROM outlet_sales WHERE outlet_size NOT IN ('', 'NA')
    GROUP BY outlet_type, outlet_size
    QUALIFY row_number() OVER (PARTITION BY outlet_type ORDER BY count(*) DESC, outlet_size) = 1
)
SELECT line_id, outlet_type, CASE WHEN outlet_size NOT IN ('', 'NA') THEN outlet_size ELSE usual END AS outlet_size
FROM outlet_sales LEFT JOIN modes ON kind IS NOT DISTINCT FROM outlet_type"""

_ONE_HOT_CONDITIONS = {
    "outlet_type_0": "outlet_type = 'Grocery Store'",
    "outlet_type_1": "outlet_type = 'Supermarket Type1'",
    "outlet_type_2": "outlet_type = 'Supermarket Type2'",
    "outlet_type_3": "outlet_type = 'Supermarket Type3'",
    "outlet_size_0": "outlet_size = 'High'",
    "outlet_size_1": "outlet_size = 'Small'",
    "outlet_size_2": "outlet_size = 'Medium'",
    "outlet_location_type_0": "outlet_location_type = 'Tier 1'",
    "outlet_location_type_1": "outlet_location_type = 'Tier 2'",
    "outlet_location_type_2": "outlet_location_type = 'Tier 3'",
    "item_family_0": "item_identifier LIKE 'DR%'",
    "item_family_1": "item_identifier LIKE 'FD%'",
    "item_family_2": "item_identifier LIKE 'NC%'",
    "item_fat_0": "item_fat_content IN ('LF', 'Low Fat', 'low fat')",
    "item_fat_1": "item_fat_content IN ('reg', 'Regular')",
}

SALES_FEATURES = f"""{_IMPUTED_CTE}
SELECT line_id, coalesce(item_weight, 0) AS item_weight, coalesce(item_visibility, 0) AS item_visibility,
       coalesce(item_mrp, 0) AS item_mrp, coalesce(2013 - outlet_establishment_year::DOUBLE, 0) AS outlet_years,
       {", ".join(f"coalesce({condition}, false)::DOUBLE AS {name}" for name, condition in _ONE_HOT_CONDITIONS.items())},
       item_outlet_sales
FROM filled"""

REGRESSION_METRICS = """
WITH predicted AS (
    SELECT item_outlet_sales AS y, avg(y) OVER (PARTITION BY outlet_type) AS p, avg(y) OVER () AS m
    FROM outlet_sales WHERE y NOTNULL
)
SELECT count(*) AS n_rows, avg((y - p) ** 2) AS mse, sqrt(mse) AS rmse,
       CASE WHEN min(y) < max(y) THEN 1 - mse / avg((y - m) ** 2) END AS r2, avg((p - m) ** 2) AS explained_variance
FROM predicted"""

OUTLET_TYPE_GRID = """
SELECT * FROM (SELECT DISTINCT outlet_identifier FROM outlet_sales WHERE outlet_identifier NOTNULL),
              (SELECT DISTINCT item_type FROM outlet_sales WHERE item_type NOTNULL)"""

OUTLET_PRICE_MAP_MERGE = """
WITH latest AS (
    SELECT * FROM outlet_sales WHERE outlet_identifier NOTNULL AND item_type NOTNULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY file_name, outlet_identifier, item_type)
)
SELECT outlet_identifier, item_type,
       if(n.line_id NOTNULL, n.item_identifier, o.item_identifier) AS item_identifier,
       if(n.line_id NOTNULL, n.item_mrp, o.item_mrp) AS item_mrp,
       if(o.line_id NOTNULL, o.item_mrp, 0) AS old_mrp,
       o.line_id NOTNULL AND n.line_id NOTNULL AND o.item_identifier IS NOT DISTINCT FROM n.item_identifier
           AND o.item_mrp IS NOT DISTINCT FROM n.item_mrp AS is_unchanged
FROM (FROM latest WHERE file_name = 'train') o
FULL JOIN (FROM latest WHERE file_name = 'test') n USING (outlet_identifier, item_type)"""

SALES_RECODE_REPORT = """
SELECT CASE item_identifier[:2] WHEN 'FD' THEN 'Food' WHEN 'NC' THEN 'Non-Consumable' WHEN 'DR' THEN 'Drinks'
       END AS item_family,
       CASE WHEN item_fat_content IN ('LF', 'Low Fat', 'low fat') THEN 'Low Fat'
            WHEN item_fat_content IN ('reg', 'Regular') THEN 'Regular' END AS fat_class,
       count(*) AS n_rows, avg(age) AS mean_years, min(age) AS min_years, max(age) AS max_years
FROM (SELECT *, 2013 - outlet_establishment_year::BIGINT AS age FROM outlet_sales) GROUP BY ALL"""
